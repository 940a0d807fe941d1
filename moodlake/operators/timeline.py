"""Parse landed timeline responses into statuses, keyed messages and poll cursors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.payloads import (
    get_variant_text,
    parse_json_document,
    parse_json_objects,
)
from moodlake.functions.posts import id_sort_key
from moodlake.functions.times import utc_date
from moodlake.operators.joins import join_lookup

# Number of statuses requested per poll.
PAGE_SIZE = 40

_ID_ONLY = "struct<id: variant>"

# Status fields copied into the envelope. Variants preserve the original JSON types.
_COPIED_FIELDS = """struct<
    id: variant, created_at: variant, content: variant, account: variant, visibility: variant,
    language: variant
>"""
_COPIED_ACCOUNT_FIELDS = ("id", "acct", "display_name")


def _is_successful_poll() -> Column:
    return F.col("http_status").isNotNull() & (F.col("http_status") < 400)


def _parse_status_ids() -> Column:
    """Parse the body into `id` structs, with nulls for non-objects. Failed polls return null."""
    return F.when(_is_successful_poll(), parse_json_objects(F.col("body"), _ID_ONLY))


def _explode_pages(pages: DataFrame, parsed_body: Column) -> DataFrame:
    return pages.filter(_is_successful_poll()).select(
        "page_id",
        "instance",
        "fetched_at",
        F.posexplode(parsed_body).alias("position", "status"),
    )


def unnest_timeline_pages(pages: DataFrame) -> DataFrame:
    """Return one row per status with page metadata, zero-based `position` and a `status` variant.

    Failed polls, bodies that are not JSON arrays and non-object elements are skipped.
    """
    elements = _explode_pages(
        pages, parse_json_document(F.col("body"), "array<variant>")
    )
    return elements.filter(F.try_variant_get("status", "$", _ID_ONLY).isNotNull())


def status_ids(pages: DataFrame) -> DataFrame:
    """Extract status ids as `post_id` strings. Same rows as `unnest_timeline_pages` but cheaper."""
    elements = _explode_pages(pages, parse_json_objects(F.col("body"), _ID_ONLY))
    return elements.filter(F.col("status").isNotNull()).select(
        "page_id",
        "position",
        "instance",
        get_variant_text(F.col("status.id")).alias("post_id"),
    )


def build_envelope(statuses: DataFrame) -> DataFrame:
    """Replace `status` with `key` (its id as a string) and `envelope` (main fields plus `raw`)."""
    copied_fields = F.col("envelope")
    account = F.struct(
        *(
            F.try_variant_get(copied_fields["account"], f"$.{name}", "variant").alias(
                name
            )
            for name in _COPIED_ACCOUNT_FIELDS
        )
    )
    envelope = copied_fields.withField("account", account).withField(
        "raw", F.col("status")
    )
    key = F.coalesce(get_variant_text(copied_fields["id"]), F.lit(""))
    return (
        statuses.withColumn(
            "envelope", F.try_variant_get("status", "$", _COPIED_FIELDS)
        )
        .withColumns({"key": key, "envelope": envelope})
        .drop("status")
    )


def encode_envelope(envelopes: DataFrame) -> DataFrame:
    """Serialise to the UTF-8 `key` and `value` of a message, with missing fields as JSON nulls."""
    value = F.to_json("envelope", {"ignoreNullFields": "false"})
    encoded = {"key": F.col("key").cast("binary"), "value": value.cast("binary")}
    return envelopes.withColumns(encoded).drop("envelope")


def to_messages(pages: DataFrame) -> DataFrame:
    """Build one publishable message per status, without deduplicating."""
    return encode_envelope(build_envelope(unnest_timeline_pages(pages)))


def filter_since_cursor(statuses: DataFrame, cursors: DataFrame) -> DataFrame:
    """Keep statuses whose `post_id` exceeds their instance's cursor, or all if it has no cursor."""
    saved_cursors = cursors.filter(F.col("since_id") != "").select(
        "instance", "since_id"
    )
    is_newer = id_sort_key(F.col("post_id")) > id_sort_key(F.col("since_id"))
    with_cursor = join_lookup(statuses, saved_cursors, "instance", "left")
    return with_cursor.filter(F.col("since_id").isNull() | is_newer).select(
        *statuses.columns
    )


def next_cursor(pages: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the previous cursor and highest known id for each instance with pages or a cursor.

    Cursors never decrease. Non-string ids are ignored because the server only uses string ids.
    """
    status_id = F.col("status.id")
    is_string = F.schema_of_variant(status_id) == "STRING"
    fetched_ids = pages.select(
        "instance", F.explode_outer(_parse_status_ids()).alias("status")
    ).select(
        "instance", F.when(is_string, get_variant_text(status_id)).alias("candidate")
    )
    saved_cursors = cursors.select(
        "instance",
        F.col("since_id").alias("candidate"),
        F.col("since_id").alias("old_since_id"),
    )
    max_ids = (
        fetched_ids.unionByName(saved_cursors, allowMissingColumns=True)
        .groupBy("instance")
        .agg(
            F.max("old_since_id").alias("old_since_id"),
            F.max(id_sort_key(F.col("candidate")))["id"].alias("since_id"),
        )
    )
    return max_ids.withColumn(
        "advanced", ~F.col("since_id").eqNullSafe(F.col("old_since_id"))
    )


def poll_health(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Aggregate poll outcomes and status counts per instance and day.

    A full page suggests that more statuses were posted between two polls than fit on one page.
    """
    statuses = F.filter(_parse_status_ids(), lambda element: element.isNotNull())
    polls = pages.select(
        "instance",
        utc_date(F.col("fetched_at")).alias("poll_date"),
        _is_successful_poll().alias("succeeded"),
        F.transform(statuses, lambda status: get_variant_text(status["id"])).alias(
            "ids"
        ),
    )
    exploded = polls.withColumn("size", F.array_size("ids")).select(
        "instance",
        "poll_date",
        "succeeded",
        "size",
        F.posexplode_outer("ids").alias("at", "id"),
    )
    # Count each poll once via its first row, which exists even if the poll has no statuses.
    is_first_row = F.coalesce(F.col("at") == 0, F.lit(True))
    size = F.col("size")
    return exploded.groupBy("instance", "poll_date").agg(
        F.count_if(is_first_row).alias("polls"),
        F.count_if(is_first_row & ~F.col("succeeded")).alias("failed_polls"),
        F.count_if(is_first_row & F.col("succeeded") & size.isNull()).alias(
            "malformed_polls"
        ),
        F.count_if(size == 0).alias("empty_polls"),
        F.count_if(is_first_row & (size >= page_size)).alias("full_polls"),
        F.count("at").alias("statuses"),
        F.count_distinct("id").alias("distinct_ids"),
    )
