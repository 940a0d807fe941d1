"""Quality rules whose thresholds adapt to each language and source. DataFrame functions only.

Typical word lengths and symbol ratios differ between German and English, and between a forum and an
archive of papers. Each signal therefore gets a quantile sketch per language and source, and a
document fails if it is an outlier within its own group. Unlike percentile cutoffs, these outlier
bounds reject nothing from a clean group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.columns import bind_once
from moodlake.llm import quantile_sketch
from moodlake.llm.frames import (
    DOCUMENT_KEY,
    Steps,
    document_key_columns,
    unused_column_name,
    join_document_results,
)
from moodlake.operators.joins import join_lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two `text_counts` fields, and whether low or high outliers are rejected.

    `least_spread` is a floor on the spread for groups whose values barely vary, such as ratios that
    are nearly always zero.
    """

    name: str
    count: str
    per: str
    least_spread: float
    low: bool = False
    high: bool = True


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.25, low=True),
    QualitySignal("symbols_per_word", "n_symbols", "n_words", 0.015),
    QualitySignal(
        "letter_share", "n_letters", "word_chars", 0.04, low=True, high=False
    ),
    QualitySignal("capital_share", "n_capitals", "word_chars", 0.04),
    QualitySignal("duplicate_line_share", "n_dup_lines", "n_lines", 0.06),
    QualitySignal("repeated_word_share", "n_repeat_words", "n_words", 0.055),
)


def assess_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    tolerance: float = 8.0,
    min_group: int = 30,
) -> DataFrame:
    """Assess each row's `text` against the other documents with the same `lang` and `source`.

    Returns `doc_id`, `text_hash`, the fields of `text_counts`, and:

    - `base_failed`: under 50 words, or more than half of them in repeated word trigrams. This
      includes null and empty texts. These documents are excluded when computing outlier bounds.
    - `failed_signals`: signals more than `tolerance` spreads from their group's median. The spread
      is the distance to the nearer quartile, so outliers on one side don't widen it.
    - `kept`: true if the document passes both checks.

    A group with fewer than `min_group` documents falls back to its language's bounds, or to the
    corpus bounds if the language is also too small. A null `lang` or `source` is grouped like any
    other value.
    """
    with Steps(docs.sparkSession) as steps:
        counts_df = docs.select(
            *document_key_columns(),
            "lang",
            "source",
            F.inline(F.array(text_counts(F.col("text")))),
        )
        is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
            "n_words"
        )
        counts_df = counts_df.withColumn(
            "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
        )
        counts_df = steps.result(counts_df, "text-counts")
        bounds_df = steps.result(
            _compute_outlier_bounds(counts_df, signals, tolerance, min_group, steps),
            "fences",
        )

    joined_df = join_lookup(
        counts_df.withColumn("group", _group_key()), bounds_df, "group", "left"
    )
    failure_cols = [
        F.when(
            ~_signal_ratio(signal).between(
                F.col(signal.name).low, F.col(signal.name).high
            ),
            signal.name,
        )
        for signal in signals
    ]
    output_cols = [name for name in counts_df.columns if name not in ("lang", "source")]
    assessed_df = joined_df.select(
        *output_cols, F.array_compact(F.array(*failure_cols)).alias("failed_signals")
    )
    return assessed_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_signals") == 0)
    )


def filter_quality(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows that pass `assess_quality` with these settings, with all their columns."""
    rejected_df = (
        assess_quality(docs, **settings).filter(~F.col("kept")).select(*DOCUMENT_KEY)
    )
    keep_col = unused_column_name(docs)
    flagged_df = join_document_results(
        docs, rejected_df.distinct(), lambda match: {keep_col: match.isNull()}
    )
    return flagged_df.filter(F.col(keep_col)).drop(keep_col)


def text_counts(text: Column) -> Column:
    """Return a struct of counts over the full text. Words split on ASCII whitespace; null has none.

    `n_words`; `word_chars` (code points in words); `n_symbols` (any of #*$%&|<>); `n_letters`;
    `n_capitals`; `n_lines` (non-blank); `n_dup_lines` (non-blank duplicates of an earlier line);
    `n_repeat_words` (words in a word trigram that occurs at least twice).
    """
    text = F.coalesce(text, F.lit(""))
    normalized_text = F.regexp_replace(text, r"[\x09-\x0D]", " ")
    parts = F.struct(
        F.array_remove(F.split(normalized_text, " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias(
            "lines"
        ),
        F.length(text).alias("chars"),
    )

    def count_chars_excluding(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    def build_counts(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.concat_ws("", parts.words)),
            "n_symbols": parts.chars - count_chars_excluding(f"[{_SYMBOLS}]+"),
            "n_letters": count_chars_excluding(r"[^\p{L}\p{M}]+"),
            "n_capitals": parts.chars - count_chars_excluding(r"\p{Lu}+"),
            "n_lines": F.size(parts.lines),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return bind_once(parts, build_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting 64-bit hashes finds all repeats in O(n log n)."""

    def hash_trigram(word: Column, i: Column) -> Column:
        return F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        repeats = F.filter(
            sorted_trigrams,
            lambda x, i: (x.hash == F.get(sorted_trigrams, i - 1).hash)
            | (x.hash == F.get(sorted_trigrams, i + 1).hash),
        )
        word_indices = F.transform(repeats, lambda x: F.array(x.at, x.at + 1, x.at + 2))
        return F.size(F.array_distinct(F.flatten(word_indices)))

    def count_from_hashes(hashes: Column) -> Column:
        trigrams = F.transform(
            hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            bind_once(F.sort_array(trigrams), count_covered_words)
        )

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return bind_once(F.transform(start_words, hash_trigram), count_from_hashes)


def _signal_ratio(signal: QualitySignal) -> Column:
    return F.try_divide(signal.count, signal.per)


def _group_key() -> Column:
    return F.struct("lang", "source")


def _compute_outlier_bounds(
    counts_df: DataFrame,
    signals: Sequence[QualitySignal],
    tolerance: float,
    min_group: int,
    steps: Steps,
) -> DataFrame:
    """Return one row per `group`, with a column of `low` and `high` bounds for each signal."""
    signal_values = F.create_map(
        *(
            col
            for signal in signals
            for col in (F.lit(signal.name), _signal_ratio(signal))
        )
    )
    values_df = counts_df.filter(~F.col("base_failed")).select(
        _group_key().alias("group"),
        F.struct("lang").alias("language"),
        F.explode(signal_values).alias("signal", "value"),
    )
    levels = (["group", "language", "signal"], ["language", "signal"], ["signal"])
    sketches_df = steps.table(
        quantile_sketch.sketch(values_df, levels[0], "value"), "sketches"
    )

    def compute_stats(
        group_cols: list[str], output_col: str, min_count: int
    ) -> DataFrame:
        probabilities = {"lower": 0.25, "median": 0.5, "upper": 0.75}
        quartiles_df = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches_df, group_cols), group_cols, probabilities
        )
        median = F.col("median")
        spread = F.least(median - F.col("lower"), F.col("upper") - median).alias(
            "spread"
        )
        level_stats = F.when(F.col("count") >= min_count, F.struct(median, spread))
        return quartiles_df.select(*group_cols, level_stats.alias(output_col))

    stats_df = (
        compute_stats(levels[0], "of_group", min_group)
        .join(compute_stats(levels[1], "of_language", min_group), levels[1])
        .join(F.broadcast(compute_stats(levels[2], "of_corpus", 0)), levels[2])
    )
    stats = F.coalesce("of_group", "of_language", "of_corpus")

    def build_bounds(signal: QualitySignal) -> Column:
        max_deviation = tolerance * F.greatest(stats.spread, F.lit(signal.least_spread))
        low = stats.median - max_deviation if signal.low else F.lit(float("-inf"))
        high = stats.median + max_deviation if signal.high else F.lit(float("inf"))
        bounds = F.struct(low.alias("low"), high.alias("high"))
        return F.max(F.when(F.col("signal") == signal.name, bounds)).alias(signal.name)

    return stats_df.groupBy("group").agg(*map(build_bounds, signals))
