"""Build the enriched layer by adding sentiment scores to silver posts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.models.serving import VersionedModel, score_with_model
from moodlake.operators.grouping import union_all
from moodlake.operators.joins import join_lookup
from moodlake.operators.scoring import Scorer, enrich_posts
from moodlake.schemas import ENRICHED, SILVER
from moodlake.sources import appends, layers
from moodlake.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


def enrich_layer(
    spark: SparkSession, silver_path: str, enriched_path: str, scorer: Scorer
) -> int:
    """Score all silver posts, overwrite the enriched layer and return the number of rows written.

    Nothing is written if silver is empty. Date-partitioned input is scored without a shuffle.
    """
    layers.require_disjoint_paths(spark, silver_path, enriched_path)
    silver = layers.read_layer(spark, silver_path, SILVER)
    if silver.isEmpty():
        log.info("%s is empty, so there is nothing to score", silver_path)
        return 0
    scored = enrich_posts(layers.spread(silver, silver_path), scorer)
    layers.write_layer(
        scored, enriched_path, grouped=layers.is_partitioned(spark, silver_path)
    )
    row_count = layers.read_layer(spark, enriched_path, ENRICHED).count()
    log.info("scored %d posts into %s", row_count, enriched_path)
    return row_count


def enrich_with_model(
    spark: SparkSession,
    silver_path: str,
    enriched_path: str,
    model: VersionedModel,
    fallback: Scorer | None = None,
) -> None:
    """Score all silver posts with a versioned model and overwrite the enriched layer.

    Scoring completes before the write starts. If the model fails on every post, this raises
    `RuntimeError` and leaves the layer unchanged.
    """
    layers.require_disjoint_paths(spark, silver_path, enriched_path)
    silver = layers.spread(layers.read_layer(spark, silver_path, SILVER), silver_path)
    with scratch_scope(spark):
        scored = materialize(score_with_model(silver, model, fallback), "scored-posts")
        if scored.agg(F.bool_and("used_fallback")).first()[0]:
            raise RuntimeError(f"model {model.version} scored none of the posts")
        layers.write_layer(scored.drop("used_fallback"), enriched_path)


def enrich_new_posts(
    silver: DataFrame,
    enriched_path: str,
    scorer: Scorer,
    history: DataFrame | None = None,
) -> None:
    """Score and append the deliveries of posts that are not yet in the enriched layer.

    `history` contains scored posts stored elsewhere, such as in an archive. Rows without an id
    are skipped because later runs cannot match them. The layers are compared by id only, then
    silver is semi-joined to the usually small set of new ids. The append is atomic.
    """
    spark = silver.sparkSession
    layers.require_batch_table(spark, enriched_path)
    batch_id = appends.count_batches(spark, enriched_path)
    scored_dfs = [layers.read_layer_or_empty(spark, enriched_path, ENRICHED)]
    if history is not None:
        scored_dfs.append(history)
    with scratch_scope(spark):
        new_ids = materialize(_unscored_ids(silver, scored_dfs), "new-posts")
        new_posts = join_lookup(silver, new_ids, "post_id", "left_semi")
        appends.append_idempotent(
            enrich_posts(new_posts, scorer), enriched_path, batch_id
        )


def _unscored_ids(silver: DataFrame, scored_dfs: list[DataFrame]) -> DataFrame:
    """Return the silver post ids that have not been scored.

    Uses an aggregation instead of an anti-join so duplicate ids are combined before the shuffle.
    """

    def flag_ids(posts: DataFrame, is_scored: bool) -> DataFrame:
        return posts.select("post_id", F.lit(is_scored).alias("is_scored")).dropna()

    all_ids = union_all(
        [flag_ids(silver, False), *(flag_ids(posts, True) for posts in scored_dfs)]
    )
    posts = all_ids.groupBy("post_id").agg(F.bool_or("is_scored").alias("is_scored"))
    return posts.filter(~F.col("is_scored")).select("post_id")
