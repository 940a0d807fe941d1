"""DuckDB reference SQL for the queries in `checks`."""

from moodlake.queries import shared_sql as shared
from moodlake.queries import warehouse_sql as star
from moodlake.schemas import SILVER

REPEATED_KEYS = f"""
SELECT table_name, key_id, tag_name, count(*) AS row_count FROM (
    SELECT 'fact_post_tags' AS table_name, post_id AS key_id, tag_name FROM ({star.FACT_POST_TAGS})
    UNION ALL SELECT 'fact_posts', post_id, NULL FROM enriched_posts
    UNION ALL SELECT 'dim_authors', author_id, NULL FROM ({star.DIM_AUTHORS}))
GROUP BY ALL HAVING count(*) > 1
"""

STAR_INTEGRITY = " UNION ALL ".join(
    f"""SELECT '{relationship}' AS link, count(*) AS child_rows,
               count(*) FILTER (parents = 0) AS unmatched_rows,
               count(*) FILTER (parents > 1) AS ambiguous_rows,
               coalesce(sum(parents), 0)::BIGINT AS matched_pairs
        FROM (SELECT (SELECT count(*) FROM ({parent_sql}) p WHERE p.{join_key} = c.{join_key}) AS parents
              FROM ({child_sql}) c)"""
    for relationship, child_sql, parent_sql, join_key in [
        ("post_author", star.FACT_POSTS, star.DIM_AUTHORS, "author_id"),
        ("post_date", star.FACT_POSTS, star.DIM_DATE, "event_date"),
        ("tag_post", star.FACT_POST_TAGS, star.FACT_POSTS, "post_id"),
        ("tag_name", star.FACT_POST_TAGS, star.DIM_TAGS, "tag_name"),
    ]
)

LAYER_FRESHNESS = f"""
SELECT layer, {shared.utc("newest")} AS latest_at,
       (epoch_us(TIMESTAMP '2025-01-27') - epoch_us(newest)) / 1e6 AS age_seconds,
       coalesce(age_seconds <= 900, false) AS is_fresh
FROM (SELECT 'topic_records' AS layer, max("timestamp") AS newest FROM topic_records
      UNION ALL SELECT 'bronze_posts', max(event_timestamp) FROM bronze_posts
      UNION ALL SELECT 'silver_posts', max(created_at) FROM silver_posts
      UNION ALL SELECT 'enriched_posts', max(created_at) FROM enriched_posts)
"""

OFFSET_FINDINGS = """
WITH landed AS (
    SELECT topic, "partition", "offset" AS here, count(*) AS copies,
           lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS following
    FROM bronze_posts GROUP BY topic, "partition", "offset")
SELECT topic, "partition", here + 1 AS first_offset, following - 1 AS last_offset,
       'gap' AS finding, following - here - 1 AS records
FROM landed WHERE following > here + 1
UNION ALL SELECT topic, "partition", here, here, 'repeat', copies - 1 FROM landed WHERE copies > 1
"""

RECONCILIATION = f"""
SELECT event_date, count(*) AS records, count(*) FILTER (NOT readable) AS unreadable,
       count(*) FILTER (readable AND language IS DISTINCT FROM 'en') AS other_language,
       count(*) FILTER (language = 'en') AS silver_rows,
       count(*) FILTER (language = 'en' AND post_id IS NULL) AS without_id,
       count(DISTINCT post_id) FILTER (language = 'en') AS distinct_posts,
       silver_rows - without_id - distinct_posts AS repeats
FROM {shared.LANDED_RECORDS}
JOIN (SELECT topic, "partition", "offset",
             {shared.json_of_type("TRY(decode(value))", "OBJECT")} IS NOT NULL AS readable
      FROM topic_records) USING (topic, "partition", "offset")
GROUP BY event_date
"""

_BLANK_TESTS = {
    "string": f"regexp_full_match(value, '[{shared.SPACES}]*')",
    "array<string>": "len(value) = 0",
}

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT event_date, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count(value) AS null_rows,
               count(*) FILTER ({_BLANK_TESTS.get(field.dataType.simpleString(), "false")})
                   AS blank_rows,
               (row_count - null_rows - blank_rows) / row_count AS filled_share
        FROM (SELECT event_date, {field.name} AS value FROM silver_posts) GROUP BY event_date"""
    for field in SILVER
    if field.name != "event_date"
)

SCHEMA_DRIFT = f"""
WITH statuses AS (
    SELECT "timestamp", {shared.json_of_type("raw", "OBJECT")} AS status FROM {shared.BRONZE}
    WHERE status IS NOT NULL)
SELECT field,
       CASE json_type(status, '/' || field.replace('~', '~0').replace('/', '~1'))
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS records, count(*) / (SELECT count(*) FROM statuses) AS share,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM (SELECT *, unnest(json_keys(status)) AS field FROM statuses) GROUP BY 1, 2
"""

_NEWEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST" for name in ["created_at", *SILVER.names]
)

NEWEST_POST = f"SELECT * FROM {shared.SILVER} ORDER BY {_NEWEST_FIRST} LIMIT 1"
