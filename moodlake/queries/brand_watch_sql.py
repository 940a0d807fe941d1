"""DuckDB SQL reference implementations of the `brand_watch` queries."""

from moodlake.queries import shared_sql as shared

MENTIONS = shared.mentions("enriched_posts")

_BRAND_DAYS = shared.post_scores(MENTIONS, "brand, event_date")
_BRAND_WEEKS = shared.post_scores(
    MENTIONS, "brand, date_trunc('week', event_date)::DATE AS week_start"
)
_BRAND_PEOPLE = shared.post_scores(
    f"(FROM {MENTIONS} WHERE author_id IS NOT NULL AND NOT is_bot)", "brand, author_id"
)
_NET_POSTS = "(count(*) FILTER (score >= 0.05) - count(*) FILTER (score <= -0.05))"

BRAND_SENTIMENT_DAILY = f"""
SELECT brand, event_date, count(*) AS posts, avg(score) AS avg_sentiment,
       count(*) FILTER (score >= 0.05) AS positive_posts,
       count(*) FILTER (score <= -0.05) AS negative_posts
FROM {_BRAND_DAYS} GROUP BY ALL
"""

_SENTENCES = rf"""(
    SELECT post_id, event_date, unnest(string_split(regexp_replace(
        clean_content, '([.!?…])([{shared.SPACES}\p{{Lu}}])', '\1' || chr(3) || '\2', 'g'), chr(3)))
        AS clean_content
    FROM enriched_posts WHERE post_id IS NOT NULL)"""

SENTENCE_SENTIMENT = f"""
SELECT brand, event_date, count(*) AS posts, avg(score) AS avg_sentiment,
       count(*) FILTER (score >= 0.05) AS positive_posts,
       count(*) FILTER (score <= -0.05) AS negative_posts
FROM (SELECT brand, event_date, post_id,
             first(sentiment_score ORDER BY abs(sentiment_score) DESC, sentiment_score) AS score
      FROM {shared.scored(shared.mentions(_SENTENCES))} GROUP BY ALL)
GROUP BY ALL
"""

SHARE_OF_VOICE = f"""
WITH scores AS {_BRAND_WEEKS},
grid AS (SELECT DISTINCT brand, unnest((SELECT list(DISTINCT week_start) FROM scores)) AS week_start
         FROM brand_terms)
SELECT brand, week_start, count(score) AS posts,
       count(score) / sum(count(score)) OVER (PARTITION BY week_start) AS share_of_voice,
       {_NET_POSTS} / nullif(count(score), 0) AS net_sentiment
FROM grid LEFT JOIN scores USING (brand, week_start) GROUP BY brand, week_start
"""

SENTIMENT_ALERTS = f"""
SELECT d.brand, d.event_date, d.posts, d.avg_sentiment, count(score) AS baseline_posts,
       avg(score) AS baseline_sentiment,
       d.posts >= 5 AND count(score) >= 5 AND round(d.avg_sentiment - avg(score), 6) <= -0.25
           AS is_alert
FROM ({BRAND_SENTIMENT_DAILY}) d LEFT JOIN {_BRAND_DAYS} p
  ON p.brand = d.brand AND p.event_date BETWEEN d.event_date - 7 AND d.event_date - 1
GROUP BY d.brand, d.event_date, d.posts, d.avg_sentiment
"""

TOP_NEGATIVE_POSTS = f"""
WITH peaks AS (
    SELECT brand, post_id, event_date, {shared.ENGAGEMENT} AS engagement, sentiment_score,
           clean_content
    FROM {MENTIONS} WHERE post_id IS NOT NULL AND sentiment_score <= -0.05
    QUALIFY row_number() OVER (PARTITION BY brand, post_id
        ORDER BY engagement DESC, sentiment_score, event_date, clean_content) = 1)
SELECT brand, (row_number() OVER (PARTITION BY brand
           ORDER BY engagement DESC, sentiment_score, post_id))::INTEGER AS rank,
       post_id, event_date, engagement, sentiment_score, clean_content
FROM peaks QUALIFY rank <= 10
"""

TOP_AUTHORS = f"""
WITH stances AS (
    SELECT brand, author_id, count(*) AS posts, {_NET_POSTS} AS net_posts,
           CASE WHEN net_posts > 0 THEN 'advocate' ELSE 'critic' END AS side
    FROM {_BRAND_PEOPLE} GROUP BY brand, author_id HAVING net_posts <> 0)
SELECT brand, side, (row_number() OVER (PARTITION BY brand, side
           ORDER BY abs(net_posts) DESC, author_id))::INTEGER AS rank,
       author_id, posts, net_posts
FROM stances QUALIFY rank <= 5
"""

SENTIMENT_WORDS = f"""
WITH counts AS (
    SELECT brand, CASE WHEN valence > 0 THEN 'positive' ELSE 'negative' END AS polarity,
           word, valence, count(DISTINCT post_id) AS posts
    FROM (SELECT brand, post_id, unnest({shared.WORDS}) AS word FROM {MENTIONS})
    JOIN valence_lexicon ON token = word
    WHERE kind = 'word' AND valence <> 0 AND post_id IS NOT NULL GROUP BY ALL)
SELECT brand, polarity, (row_number() OVER (PARTITION BY brand, polarity
           ORDER BY posts DESC, word))::INTEGER AS rank,
       word, valence, posts
FROM counts QUALIFY rank <= 10
"""
