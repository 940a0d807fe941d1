"""DuckDB reference SQL for the `warehouse` queries."""

from moodlake.queries import shared_sql as shared

_PROFILE = """author_id, author_acct, author_name, author_followers_count, author_following_count,
    author_statuses_count, is_bot"""

_LATEST_PROFILE_FIRST = """created_at DESC NULLS LAST, post_id DESC NULLS LAST,
    author_statuses_count DESC NULLS LAST, author_followers_count DESC NULLS LAST,
    author_following_count DESC NULLS LAST, author_name DESC NULLS LAST,
    author_acct DESC NULLS LAST, is_bot DESC"""

_CALENDAR = (
    "year(event_date) AS year, month(event_date) AS month, day(event_date) AS day"
)

DIM_AUTHORS = (
    f"SELECT DISTINCT {_PROFILE} FROM enriched_posts WHERE author_id IS NOT NULL"
)

DIM_DATE = f"SELECT DISTINCT event_date, {_CALENDAR} FROM enriched_posts"

DIM_TAGS = "SELECT DISTINCT tag_name FROM (SELECT unnest(tags) AS tag_name FROM enriched_posts)"

FACT_POSTS = f"""
SELECT post_id, author_id, event_date, created_at, application_name, sentiment_score,
       reblogs_count, favourites_count, replies_count, quotes_count, visibility, language
FROM {shared.ENRICHED}
"""

FACT_POST_TAGS = """
SELECT post_id, unnest(tags) AS tag_name, event_date, sentiment_score FROM enriched_posts
"""

CURRENT_AUTHORS = f"""
SELECT {_PROFILE}, created_at AS last_post_at FROM {shared.ENRICHED} WHERE author_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY {_LATEST_PROFILE_FIRST}) = 1
"""

AUTHOR_HISTORY = f"""
WITH states AS (
    SELECT author_id, created_at, author_acct, author_name, is_bot FROM {shared.ENRICHED}
    WHERE author_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY author_id, created_at
        ORDER BY author_acct DESC NULLS LAST, author_name DESC NULLS LAST, is_bot DESC) = 1),
changes AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY author_id ORDER BY created_at)
    QUALIFY author_acct IS DISTINCT FROM lag(author_acct) OVER w
         OR author_name IS DISTINCT FROM lag(author_name) OVER w
         OR is_bot IS DISTINCT FROM lag(is_bot) OVER w)
SELECT author_id, (row_number() OVER v)::INTEGER AS version, author_acct, author_name, is_bot,
       created_at AS valid_from, lead(created_at) OVER v AS valid_to,
       lead(created_at) OVER v IS NULL AS is_current
FROM changes WINDOW v AS (PARTITION BY author_id ORDER BY created_at)
"""

STAR_JOIN = f"""
SELECT p.post_id, p.author_id, event_date, sentiment_score, {_CALENDAR},
       a.author_acct, a.author_name, a.author_followers_count, a.is_bot
FROM enriched_posts p LEFT JOIN ({CURRENT_AUTHORS}) a ON a.author_id = p.author_id
"""

POSTS_BY_TAG = f"""
WITH best AS (
    SELECT post_id, {shared.ENGAGEMENT} AS engagement, event_date, sentiment_score, author_id
    FROM enriched_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY engagement DESC, event_date DESC,
                               sentiment_score DESC, author_id DESC NULLS LAST) = 1)
SELECT DISTINCT tag_name, best.* FROM {shared.tagged("enriched_posts")} JOIN best USING (post_id)
"""

SLICED_POSTS = f"""
SELECT slice_name, post_id, author_id, event_date, created_at, sentiment_score FROM (
    SELECT 'period' AS slice_name, * FROM {shared.ENRICHED}
    WHERE event_date >= DATE '2025-01-06' AND event_date < DATE '2025-01-13'
    UNION ALL
    SELECT 'hashtags', * FROM {shared.ENRICHED}
    WHERE event_date >= DATE '2025-01-01' AND event_date < DATE '2025-01-20'
      AND list_has_any(tags, ['tech', 'software', 'outage'])
    UNION ALL
    SELECT 'account', * FROM {shared.ENRICHED}
    WHERE author_acct IN ('wirespool', 'velmora') AND list_has_any(tags, ['news', 'local']))
"""

STAR_SUMMARY = f"""
SELECT (SELECT count(*) FROM enriched_posts) AS posts,
       (SELECT count(*) FROM ({DIM_AUTHORS})) AS authors,
       (SELECT count(*) FROM ({FACT_POST_TAGS})) AS tag_rows,
       (SELECT count(*) FROM ({DIM_DATE})) AS dates,
       (SELECT count(*) FROM ({DIM_TAGS})) AS tags
"""

DASHBOARD_PANELS = f"""
WITH tags AS (SELECT DISTINCT post_id, tag_name FROM ({FACT_POST_TAGS}) WHERE tag_name NOT NULL),
selected AS (
    SELECT 'everything' AS request, * FROM enriched_posts
    UNION ALL SELECT 'incident', * FROM enriched_posts
    WHERE event_date >= DATE '2025-01-03' AND event_date < DATE '2025-01-10'
      AND post_id IN (SELECT post_id FROM tags WHERE tag_name IN ('outage', 'tech'))
    UNION ALL SELECT 'watchlist', * FROM enriched_posts
    WHERE event_date >= DATE '2025-01-01' AND author_id IN (
        SELECT author_id FROM enriched_posts WHERE author_acct IN ('wirespool', 'norbelka'))),
grouped AS (
    SELECT request, 'total' AS panel, post_id, sentiment_score FROM selected
    UNION ALL BY NAME
    SELECT request, 'day' AS panel, event_date, post_id, sentiment_score FROM selected
    UNION ALL BY NAME
    SELECT request, 'hashtag' AS panel, tag_name, post_id, sentiment_score
    FROM selected JOIN tags USING (post_id)
    UNION ALL BY NAME
    SELECT request, 'account' AS panel, author_id, post_id, sentiment_score
    FROM selected WHERE author_id NOT NULL)
SELECT * EXCLUDE (post_id, score), count(*) AS posts, avg(score) AS avg_sentiment
FROM {shared.post_scores("grouped", "request, panel, event_date, tag_name, author_id")}
GROUP BY ALL
"""

UNSCORED_STAR_ROW_COUNTS = f"""
WITH enriched_posts AS (SELECT *, NULL AS sentiment_score FROM silver_posts)
SELECT 'fact_posts' AS table_name, count(*) AS row_count, count(*) AS unscored_rows
FROM enriched_posts
UNION ALL SELECT 'fact_post_tags', count(*), count(*) FROM ({FACT_POST_TAGS})
UNION ALL SELECT 'dim_authors', count(*), NULL FROM ({DIM_AUTHORS})
UNION ALL SELECT 'dim_date', count(*), NULL FROM ({DIM_DATE})
UNION ALL SELECT 'dim_tags', count(*), NULL FROM ({DIM_TAGS})
"""


def build_daily_totals_sql(bronze_sql: str) -> str:
    """Build SQL that derives facts from flattened bronze rows and aggregates them by date."""
    return f"""
        SELECT event_date, count(*) AS posts, count(DISTINCT author_id) AS authors,
               sum({shared.ENGAGEMENT})::BIGINT AS engagement,
               avg(sentiment_score) AS avg_sentiment, sum(len(tags))::BIGINT AS tag_rows
        FROM {shared.scored(shared.to_silver(bronze_sql))} GROUP BY event_date"""


DAILY_TOTALS_FROM_RECORDS = build_daily_totals_sql(shared.LANDED_RECORDS)

DAILY_TOTALS_FROM_TIMELINE = build_daily_totals_sql(shared.LANDED_STATUSES)

DEDUPLICATED_FACTS = f"""
SELECT post_id, author_id, event_date, sentiment_score, {shared.ENGAGEMENT} AS engagement,
       len(tags) AS tag_rows
FROM {shared.scored(shared.to_silver(shared.LATEST_DELIVERIES))}
"""

UPSERTED_FACTS = f"""
SELECT post_id, author_id, event_date, sentiment_score,
       reblogs_count, favourites_count, replies_count, quotes_count,
       CASE WHEN NOT incoming THEN 'kept'
            WHEN bool_and(incoming) OVER (PARTITION BY post_id) THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM (SELECT *, false AS incoming FROM enriched_posts
      UNION ALL SELECT *, true FROM {shared.scored("silver_posts")})
WHERE post_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY incoming DESC, favourites_count DESC,
    reblogs_count DESC, replies_count DESC, quotes_count DESC, event_date DESC,
    sentiment_score DESC, author_id DESC NULLS LAST) = 1
"""

UPSERTED_AUTHORS = f"""
SELECT {_PROFILE}, created_at AS last_post_at,
       CASE WHEN NOT incoming THEN 'kept'
            WHEN bool_and(incoming) OVER (PARTITION BY author_id) THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM (SELECT * EXCLUDE (sentiment_score), false AS incoming FROM {shared.ENRICHED}
      UNION ALL SELECT *, true FROM {shared.SILVER})
WHERE author_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY {_LATEST_PROFILE_FIRST}, incoming) = 1
"""
