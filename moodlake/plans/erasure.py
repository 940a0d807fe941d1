"""Process erasure requests by deleting accounts' posts and profiles from every layer."""

import hashlib
import json
import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.operators.grouping import union_all
from moodlake.operators.joins import broadcast_if_small
from moodlake.plans import gold
from moodlake.plans.lake import Lake
from moodlake.plans.live_marts import live_marts_folder, reload_marts
from moodlake.session import run_concurrently
from moodlake.sources import appends, files, layers, rewrites, streamed
from moodlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Layer name -> (schema, account handle column, account id column).
_LAYERS = {
    "bronze": (schemas.BRONZE, "value.account.acct", "value.account.id"),
    "silver": (schemas.SILVER, "author_acct", "author_id"),
    "enriched": (schemas.ENRICHED, "author_acct", "author_id"),
}


def erase_accounts(
    spark: SparkSession, lake: Lake, handles: Collection[str]
) -> DataFrame:
    """Delete all rows matching the handles or an account id linked to them in any layer.

    Only affected date partitions are rewritten, including expired ones. Gold and any existing
    dashboard tables are then rebuilt from the remaining enriched rows.
    Returns `rows_before` and `rows_after` per `table_name` and `event_date`.

    Id digests are checkpointed first, so rerunning an interrupted erasure still matches the ids
    of rows already deleted. Logs a warning for staging directories left by interrupted jobs.
    """
    paths = {name: getattr(lake, name) for name in _LAYERS}
    paths = {name: path for name, path in paths.items() if files.exists(spark, path)}
    if "enriched" not in paths:
        raise ValueError(f"there is no enriched layer at {lake.enriched}")
    for path in paths.values():
        appends.recover_pending_appends(spark, path)
        layers.require_rewritable(spark, path)
        rewrites.recover_pending_rewrites(spark, path, layers.DATE_COLUMN)
    counts_before = materialize(
        _row_counts(spark, lake, paths, "rows_before"), "row-counts"
    )

    requested = _resolve_id_digests(spark, lake, paths, handles)
    tasks = [
        partial(_erase_from_layer, spark, *layer, handles, requested)
        for layer in paths.items()
    ]
    run_concurrently(spark, tasks)
    if streamed.has_stream_writer(spark, facts_path := f"{lake.gold}/fact_posts"):
        dates = layers.list_partitions(spark, facts_path)
        gold.refresh_gold_dates(spark, lake.enriched, lake.gold, dates)
    else:
        gold.build_gold(spark, lake.enriched, lake.gold)
    remaining = layers.read_layer(spark, lake.enriched, schemas.ENRICHED)
    if gold.MARTS.keys() & set(files.list_names(spark, lake.gold)):
        gold.refresh_marts(remaining, lake.gold)
    reload_marts(remaining, lake.gold)

    for staging_dir in _find_stale_staging_dirs(spark, lake, paths):
        log.warning(
            "%s may still hold data of erased accounts; have it purged", staging_dir
        )

    group_cols = ["table_name", "event_date"]
    counts = union_all(
        [counts_before, _row_counts(spark, lake, paths, "rows_after")],
        fill_missing=True,
    )
    sums = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("rows_before", "rows_after")
    ]
    return counts.groupBy(group_cols).agg(*sums)


def _stored(spark: SparkSession, name: str, path: str) -> DataFrame:
    return layers.read_layer(spark, path, _LAYERS[name][0], with_expired=True)


def _matches_handles(layer: str, handles: Collection[str]) -> Column:
    return F.col(_LAYERS[layer][1]).isin(list(handles))


def _id_digest(layer: str) -> Column:
    return F.sha2(_LAYERS[layer][2], 256).alias("id_digest")


def _resolve_id_digests(
    spark: SparkSession, lake: Lake, paths: dict[str, str], handles: Collection[str]
) -> DataFrame:
    """Checkpoint and return the handles' id digests, including those from earlier attempts."""
    request_id = hashlib.sha256(json.dumps(sorted(set(handles))).encode()).hexdigest()
    checkpoint_path = f"{lake.checkpoints}/erasures/{request_id}"
    digests = union_all(
        _stored(spark, name, path)
        .filter(_matches_handles(name, handles))
        .select(_id_digest(name))
        for name, path in paths.items()
    )
    layers.append_to_layer(
        digests.dropna().distinct(), checkpoint_path, partition_by=None
    )
    return broadcast_if_small(layers.read_layer(spark, checkpoint_path, digests.schema))


def _erase_from_layer(
    spark: SparkSession,
    name: str,
    path: str,
    handles: Collection[str],
    requested: DataFrame,
) -> None:
    existing = _stored(spark, name, path)
    joined = existing.join(requested, _id_digest(name) == F.col("id_digest"), "left")
    should_erase = _matches_handles(name, handles).eqNullSafe(True) | F.isnotnull(
        "id_digest"
    )
    if dates := layers.collect_partition_values(
        joined.filter(should_erase), layers.DATE_COLUMN
    ):
        retained = joined.filter(
            F.col(layers.DATE_COLUMN).isin(dates) & ~should_erase
        ).drop("id_digest")
        rewrites.rewrite_partitions(retained, path, layers.DATE_COLUMN, dates)


def _find_stale_staging_dirs(
    spark: SparkSession, lake: Lake, paths: dict[str, str]
) -> list[str]:
    """List staging directories left by interrupted rewrites or appends. No job reads them."""
    live_mart_paths = files.list_paths(spark, live_marts_folder(lake.gold), "*")
    table_paths = [
        *paths.values(),
        *(f"{lake.gold}/{name}" for name in schemas.STAR_SCHEMAS),
        *live_mart_paths,
        *(
            subdir
            for root in live_mart_paths
            for subdir in files.list_paths(spark, root, "[^._]*")
        ),
    ]
    return [
        staging_dir
        for table_path in table_paths
        for staging_root in (
            rewrites.get_staging_dir(table_path),
            f"{table_path}/{layers.APPENDING}",
        )
        for staging_dir in files.list_paths(spark, staging_root, "*")
    ]


def _row_counts(
    spark: SparkSession, lake: Lake, paths: dict[str, str], count_col: str
) -> DataFrame:
    tables = {name: _stored(spark, name, path) for name, path in paths.items()}
    for name, schema in schemas.STAR_SCHEMAS.items():
        tables[name] = layers.read_layer_or_empty(spark, f"{lake.gold}/{name}", schema)
    projections = (
        df.select(F.lit(name).alias("table_name"), *({"event_date"} & set(df.columns)))
        for name, df in tables.items()
    )
    df = union_all(projections, fill_missing=True)
    return df.groupBy("table_name", "event_date").agg(F.count("*").alias(count_col))
