"""Sentiment models backed by a table of word weights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.columns import with_pushdown_barrier
from moodlake.functions.sentiment import total
from moodlake.functions.text import words
from moodlake.operators.vocabulary import Vocabulary


class WordModel:
    """A single model version loaded from a (model_version, word, weight) table.

    A text's score is the mean weight of its in-vocabulary word occurrences. If there are none,
    the model cannot score the text and the score is null.
    """

    def __init__(self, weights: DataFrame, version: str) -> None:
        self.version = version
        version_weights = weights.filter(F.col("model_version") == version)
        self._vocabulary = Vocabulary(version_weights, F.col("word"), F.col("weight"))

    def score(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Return all rows with the score of `text` in `output_col`."""
        matched = F.col("_known")
        return (
            self._vocabulary.look_up(df, words(text), "_weights")
            .withColumn("_known", F.array_compact("_weights"))
            .withColumn(
                output_col,
                with_pushdown_barrier(
                    F.try_divide(total(matched), F.array_size(matched))
                ),
            )
            .drop("_weights", "_known")
        )
