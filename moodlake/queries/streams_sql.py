"""DuckDB reference SQL for the results of the `streams` queries after all input is processed."""

from moodlake.queries import shared_sql as shared
from moodlake.queries.warehouse_sql import STAR_SUMMARY

FIRST_ARRIVALS = f"""
SELECT post_id, topic, "partition", "offset", "timestamp", event_date, content FROM {shared.BRONZE}
QUALIFY post_id IS NULL
     OR row_number() OVER (PARTITION BY post_id ORDER BY {shared.DELIVERY_ORDER}) = 1
"""

POST_SCORES = f"""
SELECT post_id, author_id, event_date, clean_content, sentiment_score
FROM {shared.scored("silver_posts")}
"""

SENTIMENT_WINDOWS = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS row_count,
       avg(sentiment_score) AS avg_sentiment,
       count(*) FILTER (sentiment_score >= 0.05) AS positive_rows,
       count(*) FILTER (sentiment_score <= -0.05) AS negative_rows
FROM (SELECT *, date_trunc('hour', created_at) AS window_start FROM {shared.ENRICHED})
WHERE created_at IS NOT NULL GROUP BY window_start
"""

_RECORD_TEXTS = f"""(
    SELECT post_id, date_trunc('hour', event_timestamp) AS hour_start,
           regexp_replace(coalesce(content, ''), '<[^>]+>', '', 'g') AS clean_content
    FROM {shared.LANDED_RECORDS} WHERE language = 'en')"""

BRAND_HOURS = f"""
SELECT brand, hour_start, count(*) AS posts, avg(score) AS avg_sentiment,
       count(*) FILTER (score <= -0.05) AS negative_posts
FROM {shared.post_scores(shared.mentions(shared.scored(_RECORD_TEXTS)), "brand, hour_start")}
GROUP BY ALL
"""

WINDOW_TOP_TAGS = f"""
WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(earlier) AS window_start, tag_name,
           count(DISTINCT post_id) AS posts
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM {shared.tagged(shared.SILVER)})
    WHERE created_at IS NOT NULL AND post_id IS NOT NULL GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end,
       (row_number() OVER (PARTITION BY window_start ORDER BY posts DESC, tag_name))::INTEGER
           AS rank,
       tag_name, posts
FROM counts QUALIFY rank <= 5
"""

AUTHOR_SESSIONS = f"""
WITH paused AS (
    SELECT author_id, created_at, sentiment_score,
           created_at > lag(created_at) OVER (PARTITION BY author_id ORDER BY created_at)
               + INTERVAL 30 MINUTE AS after_pause
    FROM {shared.ENRICHED} WHERE author_id IS NOT NULL AND created_at IS NOT NULL)
SELECT author_id, min(created_at) AS first_post_at, max(created_at) AS last_post_at,
       count(*) AS row_count, avg(sentiment_score) AS avg_sentiment
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY author_id ORDER BY created_at)
                    AS pauses FROM paused)
GROUP BY author_id, pauses
"""

# Building the star schema incrementally gives the same result as a full build.
INCREMENTAL_STAR_SUMMARY = STAR_SUMMARY
