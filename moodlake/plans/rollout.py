"""Roll out model versions to an enriched layer, recording each score's provenance in gold."""

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.models.serving import VersionedModel, score_ab
from moodlake.operators.scoring import Scorer
from moodlake.plans.gold import build_gold
from moodlake.sources.appends import append_idempotent


def roll_out(
    posts: DataFrame,
    enriched_path: str,
    gold_path: str,
    name: str,
    *,
    a: VersionedModel,
    b: VersionedModel,
    percent_b: int,
    fallback: Scorer | None = None,
) -> None:
    """Score silver posts with `score_ab`, append them to the enriched layer, and rebuild gold.

    This adds `arm` and `model_version` to the schemas of the layer and `fact_posts` for all
    readers. Existing rows are unchanged and read as null in those columns. The append is idempotent
    per `name`, so rerunning a rollout, for example after an interruption, adds no duplicates.
    """
    scored = score_ab(posts, a, b, percent_b, fallback)
    enriched = scored.select(*schemas.ENRICHED.names, *schemas.PROVENANCE.names)
    append_idempotent(enriched, enriched_path, f"rollout-{quote(name, safe='')}")
    build_gold(posts.sparkSession, enriched_path, gold_path)


def scores_by_version(facts: DataFrame) -> DataFrame:
    """Return the fact row count and mean score per date, arm and model version."""
    return facts.groupBy("event_date", *schemas.PROVENANCE.names).agg(
        F.count("*").alias("row_count"), F.avg("sentiment_score").alias("avg_sentiment")
    )
