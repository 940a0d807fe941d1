"""Deduplicate lines across a corpus by exact match or small edit distance.

If a line is split into `max_edits` + 1 segments, any similar line contains at least one of them
unchanged and near its original position. Segments are therefore indexed by line length and segment
number, and each line probes the index with a few of its substrings. This implements Li, Deng, Wang
and Feng, "Pass-Join", VLDB 2011, using only DataFrame functions.

The join runs in two passes: a hash-only pass over all lines to find the few candidates, then a pass
over those candidates with the columns needed for verification.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.columns import bind_once
from moodlake.llm.edit_distance import (
    MAX_SUPPORTED_EDITS,
    banded_edit_distance,
    character_parity,
)
from moodlake.llm.frames import (
    DOCUMENT_KEY,
    Steps,
    corpus_sort_key,
    document_key_columns,
    join_on_skewed_keys,
    join_document_results,
)
from moodlake.operators.joins import broadcast_if_small

# Lines that share a segment are joined in salted buckets of roughly this size.
LINES_PER_PART = 1000

# Line equality is determined by two 64-bit hashes.
_LINE_KEY = ["line_hash", "line_check"]


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20
) -> DataFrame:
    """Remove each line that is within `max_edits` character edits of an earlier line in the input.

    Lines are delimited by \\n and sorted by corpus order (see `frames`), then by line number. An
    earlier line counts as a match even if it is itself removed.

    Short lines often match by chance, so the edit threshold scales down when the shorter of two
    lines is under `min_chars` characters: by default to one edit under 20 characters and zero under
    10. Exact duplicates are removed at any length, except short blank lines between paragraphs.

    Returns every row, with `text` cleaned and the zero-based line numbers in `removed_lines`.
    A null text stays null, and a text with all its lines removed becomes empty.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS or min_chars <= max_edits:
        raise ValueError(
            f"max_edits must lie between 0 and {MAX_SUPPORTED_EDITS}, and below min_chars"
        )
    lines = _explode_lines(docs, min_chars)
    with Steps(docs.sparkSession) as steps:
        candidate_hashes = steps.table(
            _find_candidate_lines(lines, max_edits, min_chars), "meeting-lines"
        )
        candidates = lines.join(
            broadcast_if_small(candidate_hashes), "line_hash", "left_semi"
        )
        candidates = candidates.groupBy(*_LINE_KEY, "line").agg(
            F.min("place").alias("place")
        )
        candidates = candidates.withColumn("parity", character_parity(F.col("line")))
        candidates = steps.table(candidates, "lines")
        near_duplicates = _find_near_duplicates(candidates, max_edits, min_chars, steps)

        positions = steps.table(lines.drop("line"), "line-places")
        duplicates_by_doc = (
            _find_exact_duplicates(positions)
            .union(near_duplicates)
            .select("place.*")
            .groupBy(*DOCUMENT_KEY)
        )
        line_numbers = F.sort_array(F.collect_set("number")).alias("numbers")
        dedup_results = steps.result(
            duplicates_by_doc.agg(line_numbers), "repeated-lines"
        )

    return join_document_results(
        docs,
        dedup_results,
        lambda result: {
            "text": F.when(result.isNull(), F.col("text")).otherwise(
                _remove_lines(result.numbers)
            ),
            "removed_lines": F.coalesce(result.numbers, F.array().cast("array<int>")),
        },
    )


def _explode_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    keyed_docs = docs.select(*document_key_columns(), "text")
    lines = keyed_docs.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return lines.filter(
        F.col("line").rlike(r"\S") | (F.length("line") >= min_chars)
    ).select(
        F.xxhash64("line").alias("line_hash"),
        F.xxhash64(F.lit(1), "line").alias("line_check"),
        corpus_sort_key("number").alias("place"),
        "line",
    )


def _remove_lines(line_numbers: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.transform(remaining_indices, lambda index: F.get(lines, index))

    return F.array_join(bind_once(F.split("text", "\n"), get_remaining_lines), "\n")


def _find_exact_duplicates(positions: DataFrame) -> DataFrame:
    """Return the positions of all but the first occurrence of each line."""
    first_occurrences = positions.groupBy(*_LINE_KEY).agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    duplicates = join_on_skewed_keys(
        positions, first_occurrences.filter(F.col("n") > 1), *_LINE_KEY
    )
    return duplicates.filter(F.col("place") > F.col("first")).select("place")


def _max_edits_for_length(length: Column, max_edits: int, min_chars: int) -> Column:
    """Return the edit distance threshold for a pair whose shorter line has this length."""
    return F.least(
        F.floor(length.cast("long") * max_edits / min_chars), F.lit(max_edits)
    )


def _with_segment_keys(
    lines: DataFrame,
    segment_specs: list[tuple[int, int, int]],
    max_edits: int,
    min_chars: int,
) -> DataFrame:
    """Return one row with a join `key` per line and (length_diff, segment_index, shift) spec.

    The key matches the index key of a line `length_diff` characters shorter whose segment at
    `segment_index` appears in this line, offset by `shift`. A spec is skipped if it needs more edits
    than that line allows, or if that line allows none, since exact duplicates are found separately.
    """

    def build_key(length_diff: int, segment_index: int, shift: int) -> Column:
        length = F.greatest(F.col("length") - length_diff, F.lit(0))
        allowed_edits = _max_edits_for_length(length, max_edits, min_chars)
        num_segments = allowed_edits + 1
        start, end = (
            F.floor(length * i / num_segments).cast("int")
            for i in (segment_index, segment_index + 1)
        )
        segment = F.substring("line", start + shift + 1, end - start)
        required_edits = max(segment_index + abs(length_diff - shift), 1)
        return F.when(
            allowed_edits >= required_edits,
            F.xxhash64(length, F.lit(segment_index), segment),
        )

    with_length = lines.withColumn("length", F.length("line").cast("long"))
    with_keys = with_length.withColumn(
        "key", F.explode(F.array(*(build_key(*spec) for spec in segment_specs)))
    )
    return with_keys.filter(F.isnotnull("key"))


def _build_segment_index(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    segment_specs = [(0, segment_index, 0) for segment_index in range(max_edits + 1)]
    return _with_segment_keys(lines, segment_specs, max_edits, min_chars)


def _build_probe_keys(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Build probe keys that match every similar line of equal or shorter length.

    At least one unchanged segment has no more edits than segments before it, and likewise after it.
    This bounds its shift from both ends of the line.
    """
    segment_specs = [
        (length_diff, segment_index, shift)
        for length_diff in range(max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]
    return _with_segment_keys(lines, segment_specs, max_edits, min_chars)


def _find_candidate_lines(
    lines: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the hashes of lines that match a different line, on either the probe or index side.

    Every line matches its own segments, so the min and max hash per key are enough to detect this.
    """
    min_hash = F.min("line_hash").alias("low")
    max_hash = F.max("line_hash").alias("high")
    indexed = (
        _build_segment_index(lines, max_edits, min_chars)
        .groupBy("key")
        .agg(min_hash, max_hash)
    )
    hits = (
        _build_probe_keys(lines, max_edits, min_chars)
        .select("key", "line_hash")
        .join(indexed, "key")
    )
    non_self_hits = hits.filter(
        (F.col("low") != F.col("high")) | (F.col("low") != F.col("line_hash"))
    )
    return non_self_hits.select(
        F.explode(F.array("line_hash", "low")).alias("line_hash")
    ).distinct()


def _find_near_duplicates(
    lines: DataFrame, max_edits: int, min_chars: int, steps: Steps
) -> DataFrame:
    """Return the positions of distinct lines that are near-duplicates of an earlier line.

    One match is enough, so each line is first compared only with the earliest candidate per key, which
    resolves large clusters in linear time. Unmatched lines are compared with all earlier candidates.
    """
    limits = max_edits, min_chars
    entry = F.struct("place", "parity").alias("entry")
    indexed = _build_segment_index(lines, *limits).select(
        "key", F.lit(True).alias("indexed"), entry
    )
    probes = _build_probe_keys(lines, *limits).select(
        "key", F.lit(False).alias("indexed"), entry
    )
    entries = steps.table(
        indexed.union(probes.join(indexed, "key", "left_semi")), "segments"
    )

    join_keys = ["key", "indexed"]
    num_buckets = F.ceil(F.count("*") / LINES_PER_PART).alias("parts")
    key_stats = steps.table(
        entries.groupBy(*join_keys).agg(F.min("entry").alias("earlier"), num_buckets),
        "lists",
    )
    candidates = entries.withColumn("indexed", ~F.col("indexed")).join(
        key_stats, join_keys
    )
    candidates = candidates.filter(F.col("earlier.place") < F.col("entry.place"))
    matched = steps.table(_verify(candidates, lines, *limits), "near-lines")

    unmatched = candidates.join(
        matched, F.col("entry.place") == F.col("place"), "left_anti"
    ).select(
        *join_keys,
        "entry",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
    )
    other_entries = entries.join(key_stats, join_keys).filter(
        F.col("entry.place") > F.col("earlier.place")
    )
    other_entries = other_entries.select(
        *join_keys,
        F.col("entry").alias("earlier"),
        F.pmod(F.xxhash64("entry"), "parts").alias("part"),
    )
    return matched.union(
        _verify(unmatched.join(other_entries, [*join_keys, "part"]), lines, *limits)
    )


def _verify(
    candidates: DataFrame, lines: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the positions of entries within the edit distance threshold of an `earlier` candidate."""
    entry, earlier = F.col("entry"), F.col("earlier")
    parity_filter = (
        F.bit_count(entry.parity.bitwiseXOR(earlier.parity)) <= 2 * max_edits
    )
    pairs = candidates.filter(parity_filter & (earlier.place < entry.place))
    pairs = pairs.select(
        entry.place.alias("place"), earlier.place.alias("other_place")
    ).distinct()
    texts = lines.select("place", "line")
    with_texts = pairs.join(texts, "place").join(
        texts.toDF("other_place", "other_line"), "other_place"
    )
    distance = banded_edit_distance(F.col("line"), F.col("other_line"), max_edits)
    allowed_edits = _max_edits_for_length(
        F.least(F.length("line"), F.length("other_line")), max_edits, min_chars
    )
    return with_texts.filter(distance <= allowed_edits).select("place").distinct()
