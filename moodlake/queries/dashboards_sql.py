"""DuckDB reference SQL for the queries in `dashboards`."""

from moodlake.queries import shared_sql as shared

_HOURLY = f"""(SELECT *, date_trunc('hour', created_at) AS hour_start FROM {shared.ENRICHED}
    WHERE created_at IS NOT NULL)"""

SENTIMENT_BY_HOUR = f"""
SELECT hour_start, count(*) AS posts, avg(score) AS avg_sentiment
FROM {shared.post_scores(_HOURLY, "hour_start")} GROUP BY hour_start
"""

SENTIMENT_BY_DAY = f"""
SELECT event_date, count(*) AS posts, avg(score) AS avg_sentiment,
       count(*) FILTER (score >= 0.05) AS positive_posts,
       count(*) FILTER (abs(score) < 0.05) AS neutral_posts,
       count(*) FILTER (score <= -0.05) AS negative_posts
FROM {shared.post_scores("enriched_posts", "event_date")} GROUP BY event_date
"""

SENTIMENT_BY_TAG = f"""
SELECT tag_name, count(*) AS posts, avg(score) AS avg_sentiment
FROM {shared.post_scores(shared.tagged("enriched_posts"), "tag_name")} GROUP BY tag_name
"""

SENTIMENT_BY_AUTHOR = f"""
SELECT author_id, count(*) AS posts, avg(score) AS avg_sentiment, sum(peak)::BIGINT AS engagement
FROM (SELECT author_id, post_id, max(sentiment_score) AS score, max({shared.ENGAGEMENT}) AS peak
      FROM enriched_posts WHERE author_id IS NOT NULL AND post_id IS NOT NULL GROUP BY ALL)
GROUP BY author_id
"""

POST_VOLUME = """
SELECT CASE grouping(y, m, d) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
            ELSE 'all' END AS grain,
       y AS year, m AS month, d AS day,
       count(DISTINCT post_id) AS posts, count(DISTINCT author_id) AS authors
FROM (SELECT *, year(event_date) AS y, month(event_date) AS m, day(event_date) AS d
      FROM enriched_posts WHERE post_id IS NOT NULL)
GROUP BY ROLLUP (y, m, d)
"""

MART_SIZES = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, count(*) AS row_count,
               coalesce(sum(posts), 0)::BIGINT AS posts_sum FROM ({mart_sql})"""
    for table_name, mart_sql in {
        "sentiment_by_hour": SENTIMENT_BY_HOUR,
        "sentiment_by_day": SENTIMENT_BY_DAY,
        "sentiment_by_tag": SENTIMENT_BY_TAG,
        "sentiment_by_author": SENTIMENT_BY_AUTHOR,
        "post_volume_rollup": POST_VOLUME,
    }.items()
)

ROLLING_WEEK = f"""
WITH scores AS {shared.post_scores("enriched_posts", "event_date")},
calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS today
    FROM scores)
SELECT today AS event_date, count(score) FILTER (s.event_date = today) AS posts,
       avg(score) FILTER (s.event_date = today) AS avg_sentiment,
       count(score) AS week_posts, avg(score) AS week_sentiment
FROM calendar LEFT JOIN scores s ON s.event_date BETWEEN today - 6 AND today
GROUP BY today
"""

CLIENT_CUBE = """
SELECT rolled_up, application_name, is_bot, visibility, count(*) AS posts,
       avg(score) AS avg_sentiment
FROM (SELECT grouping(application_name, is_bot, visibility)::INTEGER AS rolled_up,
             application_name, is_bot, visibility, max(sentiment_score) AS score
      FROM enriched_posts WHERE post_id IS NOT NULL
      GROUP BY post_id, CUBE (application_name, is_bot, visibility))
GROUP BY ALL
"""

ENGAGEMENT_BY_SENTIMENT = f"""
SELECT sentiment_label, is_bot, count(*) AS posts, avg(peak) AS avg_engagement,
       median(peak) AS median_engagement, avg((peak > 0)::INTEGER) AS engaged_share
FROM (SELECT {shared.label("max(sentiment_score)")} AS sentiment_label, bool_or(is_bot) AS is_bot,
             max({shared.ENGAGEMENT}) AS peak
      FROM enriched_posts WHERE post_id IS NOT NULL GROUP BY post_id)
GROUP BY ALL
"""

FOLLOWER_GROWTH = """
SELECT author_id, min(event_date) AS first_date, max(event_date) AS last_date,
       arg_min(followers, event_date) AS first_followers,
       arg_max(followers, event_date) AS last_followers,
       (last_followers - first_followers) / (last_date - first_date) AS daily_growth
FROM (SELECT author_id, event_date, max(author_followers_count) AS followers FROM enriched_posts
      WHERE author_id IS NOT NULL AND author_followers_count >= 0 GROUP BY ALL)
GROUP BY author_id HAVING count(*) > 1
"""
