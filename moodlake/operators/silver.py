"""The silver layer: flattened posts with HTML stripped, filtered to the scored languages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions.payloads import parse_envelope, parse_status, extract_tag_names
from moodlake.functions.text import strip_html
from moodlake.functions.times import event_timestamp, parse_created_at
from moodlake.operators.bronze import DELIVERY_ORDER, envelope_fields
from moodlake.operators.grouping import max_row_per_key
from moodlake.schemas import ENGAGEMENT_COUNTERS, SILVER

ENGLISH = ("en",)


def filter_language(posts: DataFrame, languages: Sequence[str] = ENGLISH) -> DataFrame:
    """Filter posts to the given languages by exact match: `EN` and `en-US` do not match `en`."""
    return posts.filter(F.col("language").isin(*languages))


def engagement_counts(status: Column) -> dict[str, Column]:
    """Extract a parsed status's four engagement counters; missing or invalid values become 0."""
    return {
        counter: F.coalesce(status[counter], F.lit(0))
        for counter in ENGAGEMENT_COUNTERS
    }


def author_profile(status: Column) -> dict[str, Column]:
    """Extract client and account details from a parsed status. Unknown counts stay null, not 0."""
    account = status["account"]
    return {
        "application_name": status["application"]["name"],
        "author_followers_count": account["followers_count"],
        "author_following_count": account["following_count"],
        "author_statuses_count": account["statuses_count"],
        "is_bot": F.coalesce(account["bot"], F.lit(False)),
    }


def to_silver(bronze: DataFrame, languages: Sequence[str] = ENGLISH) -> DataFrame:
    """Return one silver row per delivery in the given languages, including duplicates.

    Supports streaming. There is no shuffle, and the language filter is pushed down to the Parquet
    scan.
    """
    return _refine_deliveries(
        filter_language(_flatten_bronze(bronze), languages)
    ).select(*SILVER.names)


def to_deduplicated_silver(
    bronze: DataFrame, languages: Sequence[str] = ENGLISH
) -> DataFrame:
    """Deduplicate to the latest silver row per non-null post id, then filter by its language."""
    return filter_language(latest_deliveries(bronze, languages), languages).select(
        *SILVER.names
    )


def latest_deliveries(
    bronze: DataFrame, languages: Sequence[str] = ENGLISH
) -> DataFrame:
    """Return the ordering and silver columns of the latest delivery per non-null post id.

    Rows are parsed and projected before deduplication, so the large raw status is never shuffled.
    Deliveries in other languages are returned without their text and counters.
    """
    in_languages = F.col("language").isin(*languages)
    deliveries = (
        _flatten_bronze(bronze)
        .filter(F.col("post_id").isNotNull())
        .withColumns(
            {name: F.when(in_languages, F.col(name)) for name in ("raw", "content")}
        )
    )
    parsed = _refine_deliveries(deliveries).select(*DELIVERY_ORDER, *SILVER.names)
    return max_row_per_key(parsed, "post_id", DELIVERY_ORDER)


def texts_from_records(
    records: DataFrame, languages: Sequence[str] = ENGLISH
) -> DataFrame:
    """Extract `post_id`, `event_timestamp` and `clean_content` directly from raw records."""
    schema = "struct<id: string, created_at: string, content: string, language: string>"
    # Unpack with a generator to block filter pushdown, which would parse each record twice.
    unpacked = F.inline(F.array(parse_envelope(F.col("value"), schema)))
    envelopes = records.select("timestamp", unpacked)
    return filter_language(envelopes, languages).select(
        F.col("id").alias("post_id"),
        event_timestamp(F.col("created_at"), F.col("timestamp")).alias(
            "event_timestamp"
        ),
        strip_html(F.col("content")).alias("clean_content"),
    )


def language_mix(bronze: DataFrame, languages: Sequence[str] = ENGLISH) -> DataFrame:
    """Count daily records by declared language, with their share and whether silver keeps them."""
    counts = bronze.groupBy(
        "event_date", F.col("value.language").alias("language")
    ).agg(F.count("*").alias("records"))
    day_total = F.sum("records").over(Window.partitionBy("event_date"))
    return counts.select(
        "*",
        (F.col("records") / day_total).alias("share"),
        F.coalesce(F.col("language").isin(*languages), F.lit(False)).alias("kept"),
    )


def _flatten_bronze(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        *DELIVERY_ORDER, *envelope_fields(F.col("value")), "value.raw", "event_date"
    )


def _refine_deliveries(deliveries: DataFrame) -> DataFrame:
    status = F.col("status")
    return deliveries.withColumn("status", parse_status(F.col("raw"))).withColumns(
        {
            "created_at": parse_created_at(F.col("created_at")),
            "clean_content": strip_html(F.col("content")),
            "tags": extract_tag_names(status["tags"]),
            **engagement_counts(status),
            **author_profile(status),
        }
    )
