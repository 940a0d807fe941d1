"""Data quality checks and profiling for the layers. Violations are returned as rows, not raised."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from moodlake.functions.payloads import json_type, parse_json_document, parse_envelope
from moodlake.functions.text import is_blank
from moodlake.functions.times import event_timestamp, seconds_between, utc_date
from moodlake.operators.grouping import union_all
from moodlake.operators.silver import ENGLISH
from moodlake.operators.star import Star
from moodlake.sources.scratch import materialize

# Foreign keys of the star schema: name -> (child table, parent table, join key).
STAR_FOREIGN_KEYS = {
    "post_author": ("fact_posts", "dim_authors", "author_id"),
    "post_date": ("fact_posts", "dim_date", "event_date"),
    "tag_post": ("fact_post_tags", "fact_posts", "post_id"),
    "tag_name": ("fact_post_tags", "dim_tags", "tag_name"),
}

# Offsets are sorted in blocks of 2^20.
OFFSET_BLOCK_BITS = 20


def check_unique(rows: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate keys with their `row_count`, treating null as a regular key value."""
    counts = rows.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return counts.filter(F.col("row_count") > 1)


def check_star_keys(star: Star) -> DataFrame:
    """Return duplicate keys in the three star schema tables whose keys should be unique."""

    def find_duplicates(table: str, key: str, *extra_keys: str) -> DataFrame:
        tag_name = F.col(extra_keys[0]) if extra_keys else F.lit(None).cast("string")
        return check_unique(star[table], key, *extra_keys).select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("key_id"),
            tag_name.alias("tag_name"),
            "row_count",
        )

    return union_all(
        [
            find_duplicates("fact_posts", "post_id"),
            find_duplicates("fact_post_tags", "post_id", "tag_name"),
            find_duplicates("dim_authors", "author_id"),
        ]
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Count child rows with no parent or multiple parents, and the rows a join would produce.

    Multiplies per-key counts instead of running the join, whose size can be quadratic.
    """
    all_keys = child.select(key, F.lit(True).alias("is_child")).unionByName(
        parent.filter(F.col(key).isNotNull()).select(
            key, F.lit(False).alias("is_child")
        )
    )
    key_counts = all_keys.groupBy(key).agg(
        F.count_if("is_child").alias("children"),
        F.count_if(~F.col("is_child")).alias("parents"),
    )
    child_count = F.col("children")
    parent_count = F.col("parents")
    totals = {
        "child_rows": child_count,
        "unmatched_rows": F.when(parent_count == 0, child_count),
        "ambiguous_rows": F.when(parent_count > 1, child_count),
        "matched_pairs": child_count * parent_count,
    }
    return key_counts.agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in totals.items())
    )


def check_star_foreign_keys(star: Star) -> DataFrame:
    """Run `check_foreign_key` on each of the star schema's four foreign keys."""
    return union_all(
        check_foreign_key(star[child], star[parent], key).select(
            F.lit(fk_name).alias("link"), "*"
        )
        for fk_name, (child, parent, key) in STAR_FOREIGN_KEYS.items()
    )


def check_freshness(
    rows: DataFrame, time_column: str, as_of: dt.datetime, max_age: dt.timedelta
) -> DataFrame:
    """Return one row: the latest timestamp, its age at `as_of` and whether it is within `max_age`.

    A table with no timestamps is considered stale.
    """
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    age = seconds_between(F.col("latest_at"), F.lit(as_of))
    return rows.agg(F.max(time_column).alias("latest_at")).select(
        "latest_at",
        age.alias("age_seconds"),
        F.coalesce(age <= max_age.total_seconds(), F.lit(False)).alias("is_fresh"),
    )


def check_offsets(bronze: DataFrame) -> DataFrame:
    """Find missing offset ranges (`gap`) and duplicate offsets (`repeat`).

    A topic has few partitions, so each is split into offset blocks that are sorted in parallel.
    Gaps between blocks are then detected from each block's minimum and maximum offset alone.
    """
    log_keys = ("topic", "partition")
    offset = F.col("offset")
    offset_counts = bronze.groupBy(*log_keys, "offset").agg(
        F.count("*").alias("copies")
    )
    window = Window.partitionBy(
        *log_keys, F.shiftright(offset, OFFSET_BLOCK_BITS)
    ).orderBy(offset)
    with_adjacent = offset_counts.withColumns(
        {"before": F.lag(offset).over(window), "after": F.lead(offset).over(window)}
    )
    # Skip offsets inside a contiguous run, leaving only gaps, duplicates and block boundaries.
    is_skippable = (
        (F.col("before") == offset - 1) & F.isnotnull("after") & (F.col("copies") == 1)
    )
    candidates = materialize(
        with_adjacent.filter(~is_skippable.eqNullSafe(True)), "offsets"
    )

    bounds = candidates.filter(F.isnull("before") | F.isnull("after"))
    block_starts = (
        bounds.withColumn(
            "end", F.lag(offset).over(Window.partitionBy(*log_keys).orderBy(offset))
        )
        .filter(F.isnull("before"))
        .select(*log_keys, "offset", F.col("end").alias("before"))
    )
    offset_pairs = candidates.select(*log_keys, "offset", "before").unionByName(
        block_starts
    )
    gap_size = offset - F.col("before") - 1
    gaps = offset_pairs.filter(gap_size > 0).select(
        *log_keys, F.col("before") + 1, offset - 1, F.lit("gap"), gap_size
    )
    duplicates = candidates.filter(F.col("copies") > 1).select(
        *log_keys, offset, offset, F.lit("repeat"), F.col("copies") - 1
    )
    output_columns = (*log_keys, "first_offset", "last_offset", "finding", "records")
    return gaps.toDF(*output_columns).unionByName(duplicates.toDF(*output_columns))


def reconcile_records(
    records: DataFrame, languages: Sequence[str] = ENGLISH
) -> DataFrame:
    """Reconcile record counts per date: unparseable, filtered out, missing id, duplicate, kept."""
    envelope = F.col("envelope")
    schema = "struct<id: string, created_at: string, language: string>"
    matches_language = F.coalesce(envelope["language"].isin(*languages), F.lit(False))
    classified = records.withColumn(
        "envelope", parse_envelope(F.col("value"), schema)
    ).select(
        utc_date(event_timestamp(envelope["created_at"], F.col("timestamp"))).alias(
            "event_date"
        ),
        envelope.isNotNull().alias("readable"),
        matches_language.alias("kept"),
        F.when(matches_language, envelope["id"]).alias("post_id"),
    )
    return classified.groupBy("event_date").agg(
        F.count("*").alias("records"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.count_if(F.col("readable") & ~F.col("kept")).alias("other_language"),
        F.count_if("kept").alias("silver_rows"),
        (F.count_if("kept") - F.count("post_id")).alias("without_id"),
        F.count_distinct("post_id").alias("distinct_posts"),
        (F.count("post_id") - F.count_distinct("post_id")).alias("repeats"),
    )


def column_profile(rows: DataFrame, group_key: str = "event_date") -> DataFrame:
    """Count null and blank values in every non-grouping column, per group, in a single scan."""

    def is_blank_value(field: StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, StringType):
            return value.isNotNull() & is_blank(value)
        return (
            F.array_size(value) == 0
            if isinstance(field.dataType, ArrayType)
            else F.lit(False)
        )

    stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count_if(F.isnull(field.name)).alias("null_rows"),
            F.count_if(is_blank_value(field)).alias("blank_rows"),
        )
        for field in rows.schema
        if field.name != group_key
    ]
    counts = rows.groupBy(group_key).agg(
        F.count("*").alias("row_count"), F.array(*stats).alias("all")
    )
    populated_count = F.col("row_count") - F.col("null_rows") - F.col("blank_rows")
    return counts.select(group_key, "row_count", F.inline("all")).select(
        group_key,
        "column_name",
        "row_count",
        "null_rows",
        "blank_rows",
        (populated_count / F.col("row_count")).alias("filled_share"),
    )


def schema_drift(bronze: DataFrame) -> DataFrame:
    """Report frequency and first/last seen time per top-level raw status field and JSON type."""
    status = parse_json_document(F.col("value.raw"), "map<string, variant>")
    status_schema = F.transform(
        F.map_entries(status),
        lambda entry: F.struct(
            entry["key"].alias("field"), json_type(entry["value"]).alias("json_type")
        ),
    )
    # There are few distinct schemas, so aggregate by schema before exploding into fields.
    schemas = bronze.groupBy(status_schema.alias("shape")).agg(
        F.count("*").alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    # Append a null sentinel to each parsed schema to count the statuses in the same pass.
    fields = schemas.select(
        "*", F.inline(F.array_append(F.array_distinct("shape"), F.lit(None)))
    )
    field_stats = fields.groupBy("field", "json_type").agg(
        F.sum("records").alias("records"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    field_stats = materialize(field_stats, "status-fields")
    status_count = field_stats.filter(F.isnull("field")).select("records").scalar()
    return field_stats.filter(F.isnotnull("field")).select(
        "field",
        "json_type",
        "records",
        (F.col("records") / status_count).alias("share"),
        "first_seen",
        "last_seen",
    )


def describe_columns(rows: DataFrame) -> str:
    """Format the column names and types, one column per line."""
    return "\n".join(f"{name} {dtype}" for name, dtype in rows.dtypes)


def preview_layer(
    rows: DataFrame, n: int = 1, time_column: str = "created_at"
) -> DataFrame:
    """Return the latest `n` rows, breaking ties on the other columns for a deterministic result."""
    sort_columns = [
        time_column,
        *(name for name in rows.columns if name != time_column),
    ]
    return rows.orderBy(*(F.desc_nulls_last(name) for name in sort_columns)).limit(n)
