"""DuckDB reference SQL for the queries in `conversations` and their intermediate results."""

from moodlake.queries import shared_sql as shared

_STATUS = shared.json_of_type("raw", "OBJECT")

_POSTS = f"""(
    SELECT post_id, author_id, language, ({_STATUS}) ->> '$.in_reply_to_id' AS parent_id,
           regexp_replace(coalesce(content, ''), '<[^>]+>', '', 'g') AS clean_content
    FROM {shared.LATEST_DELIVERIES})"""

REPLY_THREADS = f"""
WITH RECURSIVE posts AS MATERIALIZED (FROM {shared.scored(_POSTS)}),
threads AS (
    SELECT post_id AS root_id, post_id, 0 AS depth FROM posts
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT post_id FROM posts)
    UNION ALL
    SELECT root_id, p.post_id, depth + 1 FROM threads t JOIN posts p ON p.parent_id = t.post_id)
SELECT root_id, count(*) AS posts, max(depth) AS depth, count(DISTINCT author_id) AS authors,
       avg(sentiment_score) FILTER (language = 'en') AS avg_sentiment
FROM threads JOIN posts USING (post_id) GROUP BY root_id HAVING count(*) > 1
"""

MENTION_LINKS = f"""
SELECT DISTINCT author_id, mentioned_id
FROM (SELECT author_id, unnest(json_extract_string({_STATUS}, '$.mentions[*].id')) AS mentioned_id
      FROM {shared.BRONZE})
WHERE author_id <> mentioned_id
"""
