"""Rule-based sentiment scoring for batch and streaming DataFrames."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions import sentiment
from moodlake.functions.columns import with_pushdown_barrier
from moodlake.functions.sentiment import SentimentRules
from moodlake.functions.text import words
from moodlake.operators.vocabulary import Vocabulary


class Scorer(Protocol):
    """Text scoring interface shared by rule-based scorers, word models and Python models."""

    def score(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Return all rows with the added double column `output_col`, null where scoring failed."""


class RuleScorer:
    """Scores texts from -1 to 1 with a lexicon of (token, kind, valence) and the core rules.

    The rules cover capitals, boosters, dampeners, negation, "but" and emphatic punctuation. A
    score depends on the text alone and is never null: blank text scores 0.
    """

    def __init__(
        self, lexicon: DataFrame, rules: SentimentRules = SentimentRules()
    ) -> None:
        self._rules = rules
        role = sentiment.lexicon_role(F.col("kind"), F.col("valence"), rules)
        self._vocabulary = Vocabulary(lexicon, F.col("token"), role)

    def score(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Return all rows with the score of `text` in `output_col`."""
        tokenised = (
            df.withColumn("_text", text)
            .withColumn("_tokens", sentiment.tokens(F.col("_text")))
            .withColumn(
                "_lowered", F.transform("_tokens", lambda token: F.lower(token))
            )
        )
        with_roles = self._vocabulary.look_up(tokenised, F.col("_lowered"), "_roles")
        valences = sentiment.token_valences(
            F.col("_tokens"), F.col("_lowered"), F.col("_roles"), self._rules
        )
        emphasis = sentiment.punctuation_emphasis(F.col("_text"), self._rules)
        score = sentiment.compound_score(F.col("_sum"), F.col("_emphasis"), self._rules)
        return (
            with_roles.withColumns(
                {"_sum": sentiment.total(valences), "_emphasis": emphasis}
            )
            .withColumn(output_col, with_pushdown_barrier(score))
            .drop("_text", "_tokens", "_lowered", "_roles", "_sum", "_emphasis")
        )


def enrich_posts(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Add `sentiment_score` for each post's `clean_content`, keeping every row and column."""
    return scorer.score(posts, F.col("clean_content"), "sentiment_score")


def lexicon_gaps(posts: DataFrame, lexicon: DataFrame, k: int = 200) -> DataFrame:
    """Return the `k` most frequent out-of-vocabulary words in posts with no sentiment word."""
    vocabulary = Vocabulary(lexicon, F.col("token"), F.col("kind") == "word")
    post_words = posts.select(
        F.array_distinct(words(F.col("clean_content"))).alias("word")
    )
    with_matches = vocabulary.look_up(post_words, F.col("word"), "is_rated")
    has_sentiment_word = F.coalesce(F.array_contains("is_rated", True), F.lit(False))
    occurrences = with_matches.withColumn("covered", has_sentiment_word).select(
        "covered", F.inline(F.arrays_zip("word", "is_rated"))
    )
    counts = (
        occurrences.filter(F.col("is_rated").isNull())
        .groupBy("word")
        .agg(
            F.count_if(~F.col("covered")).alias("uncovered_rows"),
            F.count("*").alias("all_rows"),
        )
    )
    sort_order = [F.desc("uncovered_rows"), F.asc("word")]
    top_words = counts.filter(F.col("uncovered_rows") > 0).orderBy(*sort_order).limit(k)
    # The unpartitioned window is safe because the limit leaves at most k rows.
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return top_words.select("word", rank.alias("rank"), "uncovered_rows", "all_rows")
