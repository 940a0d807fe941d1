"""DuckDB reference SQL for the queries in `scores`."""

from moodlake.queries import shared_sql as shared

# Silver rows with mean word weights `m1` and `m2`, null if no word is in that model's vocabulary.
MODEL_SCORES = f"""(
    SELECT * EXCLUDE (digest) FROM silver_posts LEFT JOIN (
        SELECT digest, avg(weight) FILTER (model_version = 'm1') AS m1,
               avg(weight) FILTER (model_version = 'm2') AS m2
        FROM (SELECT md5(clean_content) AS digest, unnest({shared.WORDS}) AS word
              FROM (SELECT DISTINCT clean_content FROM silver_posts))
        JOIN model_weights USING (word) GROUP BY digest) ON digest = md5(clean_content))"""

MAJORITY_VERDICTS = """
SELECT post_id, min(verdict) AS truth
FROM (SELECT post_id, verdict FROM sentiment_labels WHERE verdict IS NOT NULL
      GROUP BY post_id, verdict
      QUALIFY rank() OVER (PARTITION BY post_id ORDER BY count(*) DESC) = 1)
GROUP BY post_id HAVING count(*) = 1
"""

ENRICHED_LAYER = f"SELECT * FROM {shared.scored(shared.SILVER)}"

NEW_POST_SCORES = f"""
SELECT post_id, event_date, clean_content, sentiment_score
FROM {shared.scored("silver_posts")} ANTI JOIN enriched_posts USING (post_id)
WHERE post_id IS NOT NULL
"""

POST_LABELS = f"""
SELECT post_id, event_date, sentiment_score, {shared.label("sentiment_score")} AS sentiment_label
FROM enriched_posts
"""

SCORES_WITH_FALLBACK = f"""
SELECT post_id, event_date, clean_content, coalesce(m2, sentiment_score) AS sentiment_score,
       CASE WHEN m2 IS NULL THEN 'rules' ELSE 'm2' END AS model_version,
       m2 IS NULL AS used_fallback
FROM {shared.scored(MODEL_SCORES)}
"""

AB_SPLIT_SCORES = f"""
SELECT post_id, event_date,
       CASE WHEN ('0x' || md5(post_id)[:8])::BIGINT % 100 < 20 THEN 'b' ELSE 'a' END AS arm,
       CASE arm WHEN 'b' THEN 'm2' ELSE 'm1' END AS model_version,
       coalesce(CASE arm WHEN 'b' THEN m2 ELSE m1 END, 0) AS sentiment_score
FROM {MODEL_SCORES}
"""

MODEL_VERSION_SHIFT = f"""
SELECT {shared.label("old_score")} AS old_label, {shared.label("new_score")} AS new_label,
       count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
       avg(new_score - old_score) AS avg_shift
FROM (SELECT round(coalesce(m1, 0), 9) AS old_score, round(coalesce(m2, 0), 9) AS new_score
      FROM {MODEL_SCORES})
GROUP BY 1, 2
"""

LABEL_AGREEMENT = f"""
SELECT truth, predicted, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY truth) AS share_of_truth,
       count(*) / sum(count(*)) OVER (PARTITION BY predicted) AS share_of_predicted
FROM (SELECT post_id, {shared.label("max(sentiment_score)")} AS predicted
      FROM {shared.scored("silver_posts")} GROUP BY post_id)
JOIN ({MAJORITY_VERDICTS}) USING (post_id)
GROUP BY truth, predicted
"""

THRESHOLD_SWEEP = f"""
SELECT threshold, count(*) AS posts,
       avg(CASE truth WHEN 'positive' THEN score >= threshold
                      WHEN 'negative' THEN score <= -threshold
                      ELSE abs(score) < threshold END::INTEGER) AS accuracy,
       count(*) FILTER (score <= -threshold AND truth <> 'negative') AS false_complaints,
       count(*) FILTER (score > -threshold AND truth = 'negative') AS missed_complaints
FROM (SELECT post_id, max(sentiment_score) AS score, unnest(range(1, 20)) / 20 AS threshold
      FROM {shared.scored("silver_posts")} GROUP BY post_id)
JOIN ({MAJORITY_VERDICTS}) USING (post_id)
GROUP BY threshold
"""

LEXICON_GAPS = f"""
WITH texts AS (
    SELECT list_distinct({shared.WORDS}) AS words,
           list_has_any(words, (SELECT list(token) FROM valence_lexicon WHERE kind = 'word'))
               AS covered
    FROM silver_posts),
counts AS (
    SELECT word, count(*) FILTER (covered IS NOT TRUE) AS uncovered_rows, count(*) AS all_rows
    FROM (SELECT unnest(words) AS word, covered FROM texts)
    WHERE word NOT IN (SELECT token FROM valence_lexicon) GROUP BY word)
SELECT word, (row_number() OVER (ORDER BY uncovered_rows DESC, word))::INTEGER AS rank,
       uncovered_rows, all_rows
FROM counts WHERE uncovered_rows > 0 QUALIFY rank <= 200
"""
