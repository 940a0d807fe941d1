"""Three-class sentiment classifier trained on human ratings."""

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.text import LETTER_OR_DIGIT, normalize_text
from moodlake.operators.ratings import LABELS, majority_verdicts
from moodlake.sources.scratch import materialize
from moodlake.sources.tables import create_literal_df

log = logging.getLogger(__name__)

# Matches words (including contractions), emoji, emoticons and clause-ending punctuation.
_TOKEN_PATTERN = rf"{LETTER_OR_DIGIT}+(?:'t)?|\p{{So}}|[:;=]-?[()/d]|[.,!?…]"
_LINK_OR_HANDLE_PATTERN = r"https?://\S+|@\w+"
_CLAUSE_DELIMITERS = (".", ",", "!", "?", "…", "but")
_NEGATIONS = (
    "cannot",
    "dont",
    "isnt",
    "neither",
    "never",
    "no",
    "nor",
    "not",
    "without",
)
_NEGATION_WINDOW = 3


def train_and_label(
    posts: DataFrame,
    votes: DataFrame,
    test_from: dt.date,
    models_path: str,
    version: str,
) -> DataFrame:
    """Train and save a model, label every post with the saved model and log its test accuracy."""
    examples = split_posts(posts, votes, test_from)
    train_classifier(examples.filter(F.col("split") == "train"), models_path, version)
    predictions = classify(examples, models_path, version).drop("clean_content")
    log.info(
        "test accuracy of %s: %s",
        version,
        accuracy(predictions.filter(F.col("split") == "test")),
    )
    return predictions


def split_posts(posts: DataFrame, votes: DataFrame, test_from: dt.date) -> DataFrame:
    """Return one row per post with its `clean_content`, majority-vote `truth` label and `split`.

    Rated posts first seen on or after `test_from` are held out as `test` for out-of-time
    evaluation. Earlier rated posts are `train`, and the rest are `unlabeled`.
    """
    texts = (
        posts.filter(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(
            F.max("clean_content").alias("clean_content"),
            F.min("event_date").alias("first_seen"),
        )
    )
    split = (
        F.when(F.isnull("truth"), "unlabeled")
        .when(F.col("first_seen") >= F.lit(test_from), "test")
        .otherwise("train")
    )
    joined_df = texts.join(majority_verdicts(votes), "post_id", "left")
    examples = joined_df.select(
        "post_id", split.alias("split"), "truth", "clean_content"
    )
    return materialize(examples, "examples")


def train_classifier(examples: DataFrame, models_path: str, version: str) -> None:
    """Fit a model to rows of `clean_content` and `truth`, and save it under a new version.

    Terms are hashed, so the model size is fixed regardless of vocabulary size.
    """
    # Add one empty example per label so the model has all three classes even with few ratings.
    placeholders = create_literal_df(
        examples.sparkSession,
        ({"clean_content": "", "truth": label} for label in LABELS),
        "clean_content: string, truth: string",
    )
    label = F.array_position(F.lit(list(LABELS)), F.col("truth")) - 1
    tokenized_df = _with_terms(
        examples.select(*placeholders.columns).union(placeholders)
    )
    train_df = materialize(
        tokenized_df.select("terms", label.alias("label")), "training-terms"
    )
    stages = [
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=2**16, binary=True
        ),
        LogisticRegression(
            family="multinomial",
            regParam=1 / train_df.count(),
            standardization=False,
            maxIter=30,
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    model.save(f"{models_path}/{version}")


def classify(posts: DataFrame, models_path: str, version: str) -> DataFrame:
    """Add a saved model's `predicted` label and `confidence`, based only on the text."""
    model = PipelineModel.load(f"{models_path}/{version}")
    return model.transform(_with_terms(posts)).select(
        *posts.columns,
        F.lit(list(LABELS))[F.col("prediction").cast("int")].alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of rows where `predicted` equals `truth`, or None for empty input."""
    return predictions.agg(
        F.avg((F.col("predicted") == F.col("truth")).cast("int"))
    ).first()[0]


def _with_terms(posts: DataFrame) -> DataFrame:
    """Add `terms`: the text's tokens, prefixed if they closely follow a negation in the clause."""
    text = F.regexp_replace(
        F.lower(normalize_text(F.col("clean_content"))), _LINK_OR_HANDLE_PATTERN, " "
    )
    tokens = F.regexp_extract_all(
        F.replace(text, F.lit("’"), F.lit("'")), F.lit(_TOKEN_PATTERN), 0
    )

    def mark_scope_boundary(token: Column) -> Column:
        is_negation = token.isin(*_NEGATIONS) | token.endswith("n't")
        return F.when(is_negation, True).when(token.isin(*_CLAUSE_DELIMITERS), False)

    def prefix_if_negated(token: Column, position: Column) -> Column:
        preceding = [
            F.get("scopes", position - lag) for lag in range(1, _NEGATION_WINDOW + 1)
        ]
        return F.when(F.coalesce(*preceding), F.concat(F.lit("not "), token)).otherwise(
            token
        )

    terms = F.when(
        F.array_contains("scopes", True), F.transform("tokens", prefix_if_negated)
    )
    return (
        posts.withColumn("tokens", tokens)
        .withColumn("scopes", F.transform("tokens", mark_scope_boundary))
        .withColumn("terms", F.coalesce(terms, "tokens"))
    )
