"""DuckDB SQL fragments shared by the `*_sql` modules.

These are simple reference implementations that share no code with the Spark operators. Timestamps
are returned as timezone-naive UTC.
"""

SPACES = r"\t-\r\x{85}\p{Z}"

ENGAGEMENT = "(reblogs_count::BIGINT + favourites_count + replies_count + quotes_count)"

WORDS = r"regexp_extract_all(lower(clean_content), '[\p{L}\p{N}]+')"

DELIVERY_ORDER = '"timestamp", "partition", "offset", topic'
LATEST_DELIVERY_FIRST = '"timestamp" DESC, "partition" DESC, "offset" DESC, topic DESC'


def utc(timestamp_expr: str) -> str:
    """Build SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def instant(text_expr: str) -> str:
    """Build SQL that parses ISO-8601 text as a timezone-naive UTC timestamp, or null if invalid."""
    iso_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    parsed = utc(f"TRY_CAST({text_expr} AS TIMESTAMPTZ)")
    return (
        f"CASE WHEN regexp_full_match({text_expr}, '{iso_pattern}') THEN {parsed} END"
    )


def json_of_type(text_expr: str, expected_type: str) -> str:
    """Build SQL that parses valid JSON of the expected type (OBJECT or ARRAY), else yields null."""
    parsed = f"TRY_CAST({text_expr} AS JSON)"
    return f"CASE WHEN json_type({parsed}) = '{expected_type}' THEN {parsed} END"


def counter(status_expr: str, json_path: str) -> str:
    """Build SQL that extracts a JSON field if it is an unquoted 32-bit integer, else null."""
    return f"""CASE WHEN json_type({status_expr}, '$.{json_path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST({status_expr} ->> '$.{json_path}' AS INTEGER) END"""


def label(score_expr: str) -> str:
    """Build SQL that maps a score to its sentiment label."""
    return f"""CASE WHEN {score_expr} >= 0.05 THEN 'positive' WHEN {score_expr} <= -0.05 THEN 'negative'
        ELSE 'neutral' END"""


def post_scores(source: str, group_keys: str) -> str:
    """Build SQL that deduplicates posts within each group, keeping the maximum `score`."""
    return f"""(
        SELECT {group_keys}, post_id, max(sentiment_score) AS score
        FROM {source} WHERE post_id IS NOT NULL GROUP BY ALL)"""


def tagged(source: str) -> str:
    """Build SQL that explodes each row into one row per distinct non-null `tag_name`."""
    return f"(SELECT *, unnest(list_distinct(tags)) AS tag_name FROM {source})"


def _mark_mention_boundaries(text_expr: str) -> str:
    """Lowercase text in SQL, marking possible mention starts with chr(1) and ends with chr(2)."""
    marked = rf"regexp_replace(lower({text_expr}), '[^\pL\pN]', chr(2) || '\0' || chr(1), 'g')"
    return f"chr(1) || {marked} || chr(2)"


def mentions(source: str) -> str:
    """Build SQL that joins each row to every `brand` term mentioned in its text."""
    return f"""(
        SELECT * EXCLUDE (needle, haystack)
        FROM (SELECT brand, {_mark_mention_boundaries("term")} AS needle FROM brand_terms WHERE term <> '')
        JOIN (SELECT *, {_mark_mention_boundaries("clean_content")} AS haystack FROM {source})
          ON contains(haystack, needle))"""


STATUSES = f"""(
    SELECT page_id, instance, fetched_at, (place - 1)::INTEGER AS position, status
    FROM (SELECT page_id, instance, fetched_at, unnest(items) AS status,
                 generate_subscripts(items, 1) AS place
          FROM (SELECT *, json_extract({json_of_type("body", "ARRAY")}, '$[*]') AS items
                FROM timeline_pages WHERE http_status < 400))
    WHERE json_type(status) = 'OBJECT')"""

ENVELOPE_FIELDS = """
    envelope ->> '$.id' AS post_id, envelope ->> '$.created_at' AS created_at,
    envelope ->> '$.content' AS content, envelope ->> '$.account.id' AS author_id,
    envelope ->> '$.account.acct' AS author_acct,
    envelope ->> '$.account.display_name' AS author_name,
    envelope ->> '$.visibility' AS visibility, envelope ->> '$.language' AS language"""


def _with_event_time(source: str) -> str:
    return f"""(
        SELECT *, coalesce({instant("created_at")}, "timestamp") AS event_timestamp,
               event_timestamp::DATE AS event_date
        FROM {source})"""


# Bronze rows with a flattened envelope, from topic records, timeline pages and the stored table.

LANDED_RECORDS = _with_event_time(f"""(
    SELECT topic, "partition", "offset", {utc('"timestamp"')} AS "timestamp",
           decode(key) AS key, {ENVELOPE_FIELDS}, envelope ->> '$.raw' AS raw
    FROM (SELECT *, {json_of_type("TRY(decode(value))", "OBJECT")} AS envelope
          FROM topic_records))""")

LANDED_STATUSES = _with_event_time(f"""(
    SELECT {utc("fetched_at")} AS "timestamp", {ENVELOPE_FIELDS}, envelope::VARCHAR AS raw
    FROM (SELECT fetched_at, status AS envelope FROM {STATUSES}))""")

BRONZE = f"""(
    SELECT topic, "partition", "offset", {utc('"timestamp"')} AS "timestamp",
           value.id AS post_id, value.created_at, value.content, value.account.id AS author_id,
           value.account.acct AS author_acct, value.account.display_name AS author_name,
           value.visibility, value.language, value.raw, event_date
    FROM bronze_posts)"""

LATEST_DELIVERIES = f"""(
    SELECT * FROM {BRONZE} WHERE post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY {LATEST_DELIVERY_FIRST}) = 1)"""

SILVER = f"(SELECT * REPLACE ({utc('created_at')} AS created_at) FROM silver_posts)"

ENRICHED = f"(SELECT * REPLACE ({utc('created_at')} AS created_at) FROM enriched_posts)"


def to_silver(source: str) -> str:
    """Build SQL that transforms flattened bronze rows into silver rows."""
    return f"""(
        SELECT post_id, {instant("created_at")} AS created_at,
               regexp_replace(coalesce(content, ''), '<[^>]+>', '', 'g') AS clean_content,
               language, visibility, author_id, author_acct, author_name,
               coalesce({counter("status", "reblogs_count")}, 0) AS reblogs_count,
               coalesce({counter("status", "favourites_count")}, 0) AS favourites_count,
               coalesce({counter("status", "replies_count")}, 0) AS replies_count,
               coalesce({counter("status", "quotes_count")}, 0) AS quotes_count,
               status ->> '$.application.name' AS application_name,
               {counter("status", "account.followers_count")} AS author_followers_count,
               {counter("status", "account.following_count")} AS author_following_count,
               {counter("status", "account.statuses_count")} AS author_statuses_count,
               coalesce((status -> '$.account.bot')::VARCHAR = 'true', false) AS is_bot,
               coalesce([tag ->> '$.name' FOR tag IN json_extract(status, '$.tags[*]')], [])
                   AS tags,
               event_date
        FROM (SELECT *, {json_of_type("raw", "OBJECT")} AS status FROM {source})
        WHERE language = 'en')"""


def _apply_modifier(valence_expr: str, distance: int, weight: float) -> str:
    return f"""CASE before_{distance}
        WHEN 'booster' THEN {valence_expr} + sign({valence_expr}) * 0.293 * {weight}
        WHEN 'dampener' THEN {valence_expr} - sign({valence_expr}) * 0.293 * {weight}
        WHEN 'negator' THEN {valence_expr} * -0.74 ELSE {valence_expr} END"""


def scored(source: str) -> str:
    """Build SQL that adds a rule-based `sentiment_score` computed from `clean_content`."""
    return f"""(
        WITH input AS MATERIALIZED (SELECT * FROM {source}),
        pieces AS (
            SELECT digest, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
            FROM (SELECT DISTINCT md5(clean_content) AS digest,
                         regexp_extract_all(clean_content, '[^{SPACES}]+') AS pieces FROM input)),
        tokens AS (
            SELECT digest, place,
                   regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS bare,
                   CASE WHEN length(bare) < 3 THEN piece ELSE bare END AS spelling,
                   regexp_matches(spelling, '\\p{{Lu}}')
                       AND NOT regexp_matches(spelling, '\\p{{Ll}}') AS capitals
            FROM pieces),
        context AS (
            SELECT digest, place, kind, valence,
                   capitals AND NOT bool_and(capitals) OVER whole AS shouted,
                   lag(kind, 1) OVER ordered AS before_1, lag(kind, 2) OVER ordered AS before_2,
                   lag(kind, 3) OVER ordered AS before_3,
                   min(place) FILTER (lower(spelling) = 'but') OVER whole AS but
            FROM tokens LEFT JOIN valence_lexicon ON token = lower(spelling)
            WINDOW whole AS (PARTITION BY digest), ordered AS (PARTITION BY digest ORDER BY place)),
        valences AS (
            SELECT digest, valence + CASE WHEN shouted THEN sign(valence) * 0.733 ELSE 0 END AS v0,
                   {_apply_modifier("v0", 1, 1.0)} AS v1, {_apply_modifier("v1", 2, 0.95)} AS v2,
                   {_apply_modifier("v2", 3, 0.9)} AS v3,
                   CASE WHEN place < but THEN 0.5 WHEN place > but THEN 1.5 ELSE 1 END AS contrast
            FROM context WHERE kind = 'word'),
        sums AS (SELECT digest, sum(v3 * contrast) AS total FROM valences GROUP BY digest),
        stressed AS (
            SELECT input.*, total, len(regexp_extract_all(clean_content, '[?]')) AS questions,
                   total + sign(total) * (
                       0.292 * least(len(regexp_extract_all(clean_content, '!')), 4)
                       + CASE WHEN questions > 3 THEN 0.96
                              WHEN questions > 1 THEN 0.18 * questions ELSE 0 END) AS s
            FROM input LEFT JOIN sums ON digest = md5(clean_content))
        SELECT * EXCLUDE (total, questions, s),
               CASE WHEN abs(total) >= 1e-9 THEN round(s / sqrt(s * s + 15), 4) ELSE 0 END
                   AS sentiment_score
        FROM stressed)"""
