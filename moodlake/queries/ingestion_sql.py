"""DuckDB reference SQL for the queries in `ingestion`."""

from moodlake.queries import shared_sql as shared

PUBLISHED_FIELDS = f"""
SELECT page_id, position, coalesce(envelope ->> '$.id', '') AS message_key,
       {shared.ENVELOPE_FIELDS}
FROM (SELECT *, status AS envelope FROM {shared.STATUSES})
"""

STATUSES_SINCE_CURSOR = f"""
SELECT page_id, position, instance, post_id
FROM (SELECT *, status ->> '$.id' AS post_id FROM {shared.STATUSES})
LEFT JOIN poll_cursors USING (instance)
WHERE coalesce(since_id, '') = '' OR length(post_id) > length(since_id)
   OR (length(post_id) = length(since_id) AND post_id > since_id)
"""

NEXT_POLL_CURSOR = f"""
WITH candidates AS (
    SELECT instance, status ->> '$.id' AS id FROM {shared.STATUSES}
    WHERE json_type(status, '$.id') = 'VARCHAR'
    UNION ALL SELECT instance, since_id FROM poll_cursors
    UNION ALL SELECT instance, NULL FROM timeline_pages),
highest AS (
    SELECT instance, first(id ORDER BY length(id) DESC NULLS LAST, id DESC) AS id
    FROM candidates GROUP BY instance)
SELECT instance, saved.since_id AS old_since_id, id AS since_id,
       id IS DISTINCT FROM saved.since_id AS advanced
FROM highest LEFT JOIN poll_cursors saved USING (instance)
"""

POLL_HEALTH_DAILY = f"""
WITH yields AS (
    SELECT page_id, count(*) AS n, list(status ->> '$.id') AS ids
    FROM {shared.STATUSES} GROUP BY page_id),
polls AS (
    SELECT instance, {shared.utc("fetched_at")}::DATE AS poll_date,
           coalesce(http_status < 400, false) AS answered,
           {shared.json_of_type("body", "ARRAY")} IS NOT NULL AS is_array, coalesce(n, 0) AS n, ids
    FROM timeline_pages LEFT JOIN yields USING (page_id))
SELECT instance, poll_date, count(*) AS polls, count(*) FILTER (NOT answered) AS failed_polls,
       count(*) FILTER (answered AND NOT is_array) AS malformed_polls,
       count(*) FILTER (answered AND is_array AND n = 0) AS empty_polls,
       count(*) FILTER (n >= 40) AS full_polls, sum(n)::BIGINT AS statuses,
       len(list_distinct(flatten(list(ids)))) AS distinct_ids
FROM polls GROUP BY instance, poll_date
"""

BRONZE_LAYER = f"SELECT * FROM {shared.LANDED_RECORDS}"

BRONZE_RETENTION = """
SELECT event_date, event_date < DATE '2024-12-28' AS expired, count(*) AS rows_before,
       count(*) FILTER (event_date >= DATE '2024-12-28') AS rows_after
FROM bronze_posts GROUP BY event_date
"""

QUARANTINED_RECORDS = f"""
SELECT topic, "partition", "offset", {shared.utc('"timestamp"')} AS "timestamp",
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'no_value'
            WHEN envelope IS NULL THEN 'malformed'
            WHEN (envelope ->> '$.id') IS NULL THEN 'no_id'
            WHEN {shared.instant("(envelope ->> '$.created_at')")} IS NULL THEN 'bad_time'
       END AS reason,
       octet_length(value) AS value_bytes
FROM (SELECT *, {shared.json_of_type("TRY(decode(value))", "OBJECT")} AS envelope
      FROM topic_records)
WHERE reason IS NOT NULL
"""

LATEST_POSTS = f"""
SELECT post_id, topic, "partition", "offset", "timestamp", event_date, language, content
FROM (FROM {shared.LATEST_DELIVERIES} UNION ALL FROM {shared.BRONZE} WHERE post_id IS NULL)
"""

REDELIVERY_CHANGES = f"""
WITH deliveries AS (
    SELECT DISTINCT post_id, {shared.DELIVERY_ORDER}, content,
           coalesce({shared.counter("status", "favourites_count")}, 0)::BIGINT AS favourites
    FROM (SELECT *, {shared.json_of_type("raw", "OBJECT")} AS status FROM {shared.BRONZE})
    WHERE post_id IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER w AS n, content IS DISTINCT FROM lag(content) OVER w AS differs
    FROM deliveries WINDOW w AS (PARTITION BY post_id ORDER BY {shared.DELIVERY_ORDER}))
SELECT post_id, count(*) AS deliveries, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen, count(*) FILTER (n > 1 AND differs) AS edits,
       arg_max(favourites, n) - arg_min(favourites, n) AS favourites_gain
FROM numbered GROUP BY post_id HAVING count(*) > 1
"""

PLAIN_TEXTS = f"""
WITH stripped AS (
    SELECT *, regexp_replace(regexp_replace(coalesce(content, ''), '</p>|<br( ?/)?>', ' ', 'gi'),
                             '<[^>]+>', '', 'g') AS bare
    FROM {shared.BRONZE})
SELECT topic, "partition", "offset", post_id,
       bare.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
           .replace('&#39;', '''').replace('&apos;', '''').replace('&amp;', '&')
           .regexp_replace('[{shared.SPACES}]+', ' ', 'g').trim(' ') AS plain_text
FROM stripped
"""

LANGUAGE_MIX_DAILY = f"""
SELECT event_date, language, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share,
       language IS NOT DISTINCT FROM 'en' AS kept
FROM {shared.BRONZE} GROUP BY event_date, language
"""

SILVER_LAYER = f"SELECT * FROM {shared.to_silver(shared.BRONZE)}"
