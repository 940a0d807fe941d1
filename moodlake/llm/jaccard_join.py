"""Group near-duplicate documents using an exact Jaccard join with adaptive prefix filtering.

With shingles sorted by ascending frequency, two similar sets share at least one prefix shingle. If
both prefixes are extended by k - 1 shingles, they share at least k. A cost estimate selects k per
set, following Wang, Li and Feng, "Can We Beat the Prefix Filtering?", SIGMOD 2012.

Only connected components are needed, so pairs within a known group are skipped. Identical sets are
deduplicated before the join. Each set is first compared with one pivot per prefix shingle, which
resolves large clusters in linear time. All remaining cross-group candidates are then verified.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.columns import bind_once
from moodlake.llm.arrays import split_batches
from moodlake.llm.components import find_component_roots
from moodlake.llm.frames import (
    DOCUMENT_KEY,
    Steps,
    corpus_sort_key,
    document_key_columns,
    join_on_skewed_keys,
    unused_column_name,
    join_document_results,
)
from moodlake.llm.postings import Postings, find_shared_postings
from moodlake.llm.shingles import shingle_sets

# Per-shingle cost of verifying a pair, relative to the cost of comparing one prefix shingle.
VERIFY_COST = 5

# Each prefix shingle's posting list is joined in buckets of roughly this many entries. Lists with
# multiple buckets are also partitioned by set size, into bands that each span _BAND_FACTOR.
ENTRIES_PER_PART = 1000
_BAND_FACTOR = 1.02

# Run more pivot rounds while the estimated candidate pairs per prefix entry exceed this limit.
PAIRS_PER_ENTRY = 100

_SHINGLE_BATCH_BYTES = 1 << 17


@dataclass(frozen=True)
class _JaccardBounds:
    """A Jaccard similarity threshold and the integer filter bounds derived from it."""

    threshold: Fraction
    width: int
    most_matches: int

    def slack(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.floor(
            size.cast("long") * (denominator - numerator) / denominator
        ).cast("int")

    def overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap at which two sets of these sizes meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.ceil(
            (size.cast("long") + other_size) * numerator / (numerator + denominator)
        )

    def largest_partner(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a similar set whose first match is at `position` in this set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            F.floor(
                (size - position).cast("long") * (numerator + denominator) / numerator
            )
            - size
        )


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, max_matches: int = 8
) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard similarity >= `threshold`.

    For every row, returns `doc_id`, `text_hash`, `n_shingles`, `component_id` (the minimum id in its
    connected component) and `kept`, true for the group's first row in corpus order (see `frames`).
    `max_matches` caps the number of prefix matches a set can require and never affects the result.

    Texts that are null or contain no words have no shingles, match nothing and are kept.
    `component_id` is null only if all ids in the group are null. Shingles are compared by 64-bit
    hashes; see `shingles`.
    """
    if not 0 < threshold <= 1 or width < 1 or max_matches < 1:
        raise ValueError(
            "threshold must lie in (0, 1]; width and most_matches must be positive"
        )
    rule = _JaccardBounds(
        Fraction(threshold).limit_denominator(10_000), width, max_matches
    )
    texts = docs.select(*document_key_columns(), "text")
    with Steps(docs.sparkSession) as steps:
        schema = "doc_id long, text_hash long, n_shingles long, digest binary"
        profiles = texts.mapInArrow(
            partial(_compute_shingle_profiles, width=width), schema
        )
        profiles = steps.table(profiles, "profiles")
        by_digest = profiles.filter(F.col("n_shingles") > 0).groupBy(
            "digest", "n_shingles"
        )
        sets = by_digest.agg(F.min(corpus_sort_key()).alias("place"))
        # Sort within partitions so that a retried task assigns the same ids.
        set_id = F.monotonically_increasing_id()
        sets = sets.sortWithinPartitions("digest").withColumn("item", set_id)
        sets = steps.table(sets, "shingle-sets")

        num_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
        postings_fn = partial(_build_postings, width=width)
        shared_postings, postings_table = find_shared_postings(
            _get_representative_texts(sets, texts), postings_fn, num_shingles, steps
        )
        prefixes = steps.table(_build_prefixes(shared_postings, rule), "prefixes")
        steps.release(postings_table)

        candidate_texts = steps.table(
            _get_representative_texts(sets.join(prefixes, "item", "left_semi"), texts),
            "texts",
        )
        roots = _cluster_similar_sets(prefixes, candidate_texts, rule, steps)
        return steps.result(
            _assign_components(profiles, sets, roots), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the first row of each group from `find_near_duplicate_groups`, preserving all columns.

    Rows without words belong to no group and are always kept.
    """
    groups = find_near_duplicate_groups(docs, threshold, width).filter(
        F.col("n_shingles") > 0
    )
    dedup_results = groups.groupBy(*DOCUMENT_KEY, "kept").agg(
        F.count("*").alias("rows")
    )
    temp_col = unused_column_name(docs)
    status = F.col(temp_col)
    annotated = join_document_results(
        docs, dedup_results, lambda result: {temp_col: result}
    )
    deduplicated = annotated.filter(status.isNull() | status.kept & (status.rows == 1))
    if dedup_results.filter(F.col("kept") & (F.col("rows") > 1)).count():
        exact_duplicates = annotated.filter(status.kept & (status.rows > 1))
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates([temp_col]))
    return deduplicated.drop(temp_col)


def _compute_shingle_profiles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _SHINGLE_BATCH_BYTES):
        hashes, offsets = shingle_sets(batch["text"], width)
        digests = [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        keys = {name: batch[name] for name in DOCUMENT_KEY}
        yield pa.record_batch(
            {**keys, "n_shingles": np.diff(offsets), "digest": digests}
        )


def _build_postings(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Postings]:
    for batch in split_batches(batches, "text", _SHINGLE_BATCH_BYTES):
        hashes, offsets = shingle_sets(batch["text"], width)
        sizes = np.diff(offsets)
        yield Postings(
            hashes, np.repeat(batch["item"].to_numpy(), sizes), np.repeat(sizes, sizes)
        )


def _get_representative_texts(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one (item, text) row per set. Deduplication and the join share a single shuffle."""

    def select_with_join_key(
        df: DataFrame, sort_key: Column, value_col: str
    ) -> DataFrame:
        return df.select(F.to_json(sort_key).alias("document"), value_col)

    distinct_texts = select_with_join_key(
        texts, corpus_sort_key(), "text"
    ).dropDuplicates(["document"])
    return distinct_texts.join(
        select_with_join_key(sets, F.col("place"), "item"), "document"
    ).select("item", "text")


def _build_prefixes(shared_postings: DataFrame, rule: _JaccardBounds) -> DataFrame:
    """Return the required number of `matches` and the prefix `keys` for each candidate set.

    Shingles unique to a set sort first. Only their count is stored, in `unshared`.
    """
    size, tokens = F.col("size"), F.col("tokens")
    candidate_sets = (
        shared_postings.repartition("item")
        .groupBy("item", F.col("payload").alias("size"))
        .agg(F.collect_list(F.struct("copies", "key")).alias("tokens"))
        .withColumn("unshared", size - F.size(tokens))
        .filter(F.col("unshared") <= rule.slack(size))
    )
    base_length = rule.slack(size) - F.col("unshared")

    def count_prefix_hits(frequencies: Column, matches: Column) -> Column:
        return F.aggregate(
            F.slice(frequencies, 1, base_length + matches),
            F.lit(0.0),
            lambda acc, freq: acc + freq - 1,
        )

    def estimate_cost(frequencies: Column, matches: Column) -> Column:
        # A candidate needs at least `matches` prefix hits to reach verification.
        num_candidates = count_prefix_hits(frequencies, F.lit(1))
        num_verified = F.least(
            num_candidates, count_prefix_hits(frequencies, matches) / matches
        )
        return (
            num_candidates * (base_length + matches) + num_verified * size * VERIFY_COST
        )

    def select_min_cost_prefix(sorted_tokens: Column) -> Column:
        match_counts = F.sequence(F.lit(1), F.lit(rule.most_matches))
        costs = F.transform(
            match_counts, lambda matches: estimate_cost(sorted_tokens.copies, matches)
        )
        return bind_once(
            bind_once(
                costs,
                lambda values: F.array_position(values, F.array_min(values)).cast(
                    "int"
                ),
            ),
            lambda matches: F.struct(
                matches.alias("matches"),
                F.slice(sorted_tokens.key, 1, base_length + matches).alias("keys"),
            ),
        )

    best_prefix = F.inline(
        F.array(bind_once(F.sort_array(tokens), select_min_cost_prefix))
    )
    return candidate_sets.select("item", "size", "unshared", best_prefix)


def _cluster_similar_sets(
    prefixes: DataFrame, texts: DataFrame, rule: _JaccardBounds, steps: Steps
) -> DataFrame:
    """Return the connected components of similar sets as (node, root) rows."""
    min_prefix = F.slice("keys", 1, rule.slack(F.col("size")) - F.col("unshared") + 1)
    entries = prefixes.select(
        "item", "size", "unshared", F.posexplode(min_prefix).alias("at", "key")
    )
    entries = entries.withColumn("at", F.col("unshared") + F.col("at"))

    def find_similar_pairs(candidates: DataFrame) -> DataFrame:
        return _verify(_filter_candidate_pairs(candidates, prefixes, rule), texts, rule)

    # Prefer the original text as the pivot: it has fewer unique shingles than its edited copies.
    unshared_ratio = F.col("unshared") / F.col("size")
    pivot_edges = find_similar_pairs(
        _pair_with_pivots(entries.withColumn("group", F.col("item")), unshared_ratio)
    )
    pivot_edges = steps.table(pivot_edges, "pivot-links")
    # Sets linked to the same pivot share a group, and a partial grouping is enough to prune pairs.
    roots = pivot_edges.groupBy("item").agg(
        F.max(F.struct("count", "other_item")).other_item
    )
    edges = pivot_edges.drop("count")
    prev_num_pairs = float("inf")
    for iteration in count():
        unresolved = steps.table(
            _filter_multi_group_entries(entries, roots, rule), "prefix-lists"
        )
        pair_estimate = F.sum(
            F.when(~F.col("in_majority"), F.col("listed")).cast("double")
        )
        num_entries, num_pairs = unresolved.agg(F.count("*"), pair_estimate).first()
        if not num_entries:
            return find_component_roots(edges, steps)
        if (
            num_pairs <= PAIRS_PER_ENTRY * num_entries
            or num_pairs > 0.75 * prev_num_pairs
        ):
            remaining_edges = find_similar_pairs(_pair_across_groups(unresolved, rule))
            return find_component_roots(
                edges.union(remaining_edges.drop("count")), steps
            )
        new_edges = find_similar_pairs(
            _pair_with_pivots(unresolved, F.xxhash64("item", F.lit(iteration)))
        )
        edges = roots = find_component_roots(
            edges.union(new_edges.drop("count")), steps
        )
        prev_num_pairs = num_pairs


def _entry_struct(*extra_cols: str) -> Column:
    return F.struct("item", "size", "at", "group", *extra_cols)


def _pair_with_pivots(entries: DataFrame, priority: Column) -> DataFrame:
    """Pair each entry (`one`) with the pivot for its shingle (`other`)."""
    sort_key = F.struct(
        priority.alias("priority"), -F.col("size"), _entry_struct().alias("entry")
    )
    pivots = entries.groupBy("key").agg(F.min(sort_key).entry.alias("other"))
    return join_on_skewed_keys(
        entries.select("key", _entry_struct().alias("one")), pivots, "key"
    )


def _filter_multi_group_entries(
    entries: DataFrame, roots: DataFrame, rule: _JaccardBounds
) -> DataFrame:
    """Keep entries whose shingle occurs in multiple groups and that pass the positional filter."""
    grouped = entries.join(roots.toDF("item", "root"), "item", "left")
    grouped = grouped.withColumn("group", F.coalesce("root", "item")).drop("root")
    group_stats = grouped.groupBy("key", "group").agg(
        F.count("*").alias("members"), F.min("size").alias("smallest")
    )
    key_stats = group_stats.groupBy("key").agg(
        F.sum("members").alias("listed"),
        F.min("smallest").alias("smallest"),
        F.max(F.struct("members", "group")).alias("majority"),
    )
    has_multiple_groups = F.col("majority.members") < F.col("listed")
    multi_group_entries = join_on_skewed_keys(
        grouped, key_stats.filter(has_multiple_groups), "key"
    )
    candidates = multi_group_entries.filter(
        rule.largest_partner(F.col("size"), F.col("at")) >= F.col("smallest")
    )
    in_majority = F.col("group") == F.col("majority.group")
    return candidates.withColumn("in_majority", in_majority).drop("majority")


def _pair_across_groups(entries: DataFrame, rule: _JaccardBounds) -> DataFrame:
    """For each shingle, pair entries outside its largest group with entries of compatible size."""
    num_buckets = F.ceil(F.col("listed") / ENTRIES_PER_PART)
    size = F.col("size")
    entry = _entry_struct("in_majority")

    def get_first_cell(set_size: Column) -> Column:
        return F.when(
            num_buckets > 1, F.floor(F.log(_BAND_FACTOR, set_size)) * num_buckets
        ).otherwise(0)

    min_size = F.greatest(size - rule.slack(size), "smallest")
    last_cell = (
        get_first_cell(rule.largest_partner(size, F.col("at"))) + num_buckets - 1
    )
    probes = entries.filter(~F.col("in_majority")).select(
        "key",
        F.explode(F.sequence(get_first_cell(min_size), last_cell)).alias("cell"),
        entry.alias("one"),
    )
    cell = get_first_cell(size) + F.pmod(F.xxhash64("item"), num_buckets)
    salted_entries = entries.select("key", cell.alias("cell"), entry.alias("other"))
    is_canonical_pair = F.col("other.in_majority") | (
        F.col("one.item") < F.col("other.item")
    )
    return probes.join(salted_entries, ["key", "cell"]).filter(is_canonical_pair)


def _filter_candidate_pairs(
    candidates: DataFrame, prefixes: DataFrame, rule: _JaccardBounds
) -> DataFrame:
    """Return the cross-group pairs with enough prefix matches, along with their occurrence counts.

    Extended prefixes are compared only if the first match passes the positional filter in both sets.
    """
    left, right = F.col("one"), F.col("other")
    min_overlap = rule.overlap(left["size"], right["size"])
    positional_filter = (left.at <= left["size"] - min_overlap) & (
        right.at <= right["size"] - min_overlap
    )
    pairs = candidates.filter((left.group != right.group) & positional_filter)
    pairs = pairs.groupBy(
        left.item.alias("item"), right.item.alias("other_item")
    ).count()
    for join_key, side in (("item", "one"), ("other_item", "other")):
        prefix = prefixes.select(
            F.col("item").alias(join_key), F.struct("*").alias(side)
        )
        pairs = pairs.join(prefix, join_key)

    required_matches = F.least(left.matches, right.matches, min_overlap)
    left_keys, right_keys = (
        F.slice(
            side["keys"],
            1,
            (side["size"] - min_overlap + required_matches - side.unshared).cast("int"),
        )
        for side in (left, right)
    )
    # Two shingles in one set can collide on the same key, in which case both may be matches.
    matches = F.size(left_keys) - F.size(F.array_except(left_keys, right_keys))
    return pairs.filter(matches >= required_matches).select(
        "item", "other_item", "count"
    )


def _verify(pairs: DataFrame, texts: DataFrame, rule: _JaccardBounds) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold."""
    threshold, width = rule.threshold, rule.width

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _SHINGLE_BATCH_BYTES):
            encoded_texts = pa.concat_arrays(
                [batch["text"], batch["other_text"]]
            ).dictionary_encode()
            hashes, offsets = shingle_sets(encoded_texts.dictionary, width)
            sets = np.split(hashes, offsets[1:-1])
            is_similar = []
            for left, right in encoded_texts.indices.to_numpy().reshape(2, -1).T:
                overlap = len(
                    np.intersect1d(sets[left], sets[right], assume_unique=True)
                )
                is_similar.append(
                    overlap
                    >= threshold * (len(sets[left]) + len(sets[right]) - overlap)
                )
            yield batch.select(["item", "other_item", "count"]).filter(
                pa.array(is_similar)
            )

    other_texts = texts.toDF("other_item", "other_text")
    with_texts = pairs.join(texts, "item").join(other_texts, "other_item")
    return with_texts.mapInArrow(
        filter_similar_pairs, "item long, other_item long, count long"
    )


def _assign_components(
    profiles: DataFrame, sets: DataFrame, roots: DataFrame
) -> DataFrame:
    grouped = sets.join(roots.toDF("item", "root"), "item", "left").select(
        "digest", "place", F.coalesce("root", "item").alias("root")
    )
    representatives = grouped.groupBy("root").agg(F.min("place").alias("leader"))
    representative_by_digest = join_on_skewed_keys(
        grouped, representatives, "root"
    ).select("digest", "leader")
    representative = F.coalesce("leader", corpus_sort_key())
    return profiles.join(representative_by_digest, "digest", "left").select(
        *DOCUMENT_KEY,
        "n_shingles",
        representative.doc_id.alias("component_id"),
        (representative == corpus_sort_key()).alias("kept"),
    )
