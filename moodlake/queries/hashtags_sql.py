"""DuckDB reference SQL for the queries in `hashtags`."""

from moodlake.queries import shared_sql as shared

DAILY_TAG_SENTIMENT = f"""
SELECT event_date, tag_name, count(*) AS posts, avg(score) AS avg_sentiment
FROM {shared.post_scores(shared.tagged("enriched_posts"), "event_date, tag_name")} GROUP BY ALL
"""

TRENDING_TAGS = f"""
WITH daily AS ({DAILY_TAG_SENTIMENT})
SELECT d.event_date, d.tag_name,
       (row_number() OVER (PARTITION BY d.event_date ORDER BY d.posts DESC, d.tag_name))::INTEGER
           AS rank,
       d.posts, coalesce(p.posts, 0) AS previous_posts, d.posts - coalesce(p.posts, 0) AS change
FROM daily d LEFT JOIN daily p ON p.tag_name = d.tag_name AND p.event_date = d.event_date - 1
QUALIFY rank <= 10
"""

TAG_BURSTS = f"""
WITH daily AS ({DAILY_TAG_SENTIMENT})
SELECT d.event_date, d.tag_name, d.posts, coalesce(sum(p.posts), 0)::BIGINT AS prior_posts,
       d.avg_sentiment
FROM daily d LEFT JOIN daily p
  ON p.tag_name = d.tag_name AND p.event_date BETWEEN d.event_date - 7 AND d.event_date - 1
GROUP BY ALL HAVING d.posts >= 5 AND 7 * d.posts >= 3 * prior_posts
"""

_TAG_PAIRS = f"""
uses AS (SELECT DISTINCT post_id, tag_name FROM {shared.tagged("enriched_posts")}
         WHERE post_id IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY tag_name) AS posts FROM uses),
pairs AS (
    SELECT a.tag_name AS tag_a, b.tag_name AS tag_b, count(*) AS posts,
           a.posts AS posts_a, b.posts AS posts_b
    FROM counted a JOIN counted b ON a.post_id = b.post_id AND a.tag_name < b.tag_name
    GROUP BY ALL HAVING count(*) >= 2)"""

TAG_COOCCURRENCE = f"""
WITH {_TAG_PAIRS}
SELECT *, posts * (SELECT count(DISTINCT post_id) FROM uses) / (posts_a * posts_b) AS lift
FROM pairs
"""

TAG_CLUSTERS = f"""
WITH RECURSIVE {_TAG_PAIRS},
links AS (SELECT unnest([tag_a, tag_b]) AS here, unnest([tag_b, tag_a]) AS there FROM pairs
          WHERE 10 * posts >= posts_a + posts_b - posts),
reach AS (
    SELECT DISTINCT tag_name, tag_name AS reached FROM uses
    UNION SELECT tag_name, there FROM reach JOIN links ON here = reached),
clusters AS (SELECT tag_name, min(reached) AS cluster_name FROM reach GROUP BY tag_name)
SELECT tag_name, posts, cluster_name, count(*) OVER (PARTITION BY cluster_name) AS cluster_tags
FROM clusters JOIN (SELECT DISTINCT tag_name, posts FROM counted) USING (tag_name)
"""
