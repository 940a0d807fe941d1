"""Pack documents into training windows that each mix the sources in fixed token proportions.

Each source is a queue of tokens. In every round of a deficit round-robin (Shreedhar and Varghese,
SIGCOMM 1995) a queue is credited its share of a window, sends as many whole blocks of tokens as it
has credit for, and keeps the rest as its deficit. The tokens sent, in order, fill the windows.

The number of tokens a queue has sent depends only on the round number. Each task can therefore
compute the deficits for its documents independently, and the output matches a sequential pass.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlake.llm import arrays
from moodlake.llm.frames import Steps, nested_literal
from moodlake.llm.tokens import tokenize

# Each queue is split into 2 ** _LANE_BITS buckets (lanes) to compute offsets in parallel.
_LANE_BITS = 16
_ID_BYTES_PER_STEP = 1 << 19

_PIECES_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class RoundRobinSchedule:
    """A deficit round-robin schedule: queue sizes, credit per round and block size, in tokens."""

    totals: np.ndarray
    quanta: np.ndarray
    block: int

    def sent(self, rounds: np.ndarray, queues: np.ndarray | int) -> np.ndarray:
        """Return the number of tokens each queue has sent after `rounds` complete rounds."""
        num_blocks = np.floor(rounds * self.quanta[queues] / self.block)
        return np.minimum(num_blocks * self.block, self.totals[queues]).astype(np.int64)

    def round_of(self, token_offsets: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which each queue sends the token at the given offset."""
        required_credit = (token_offsets // self.block + 1) * self.block
        rounds = np.ceil(required_credit / self.quanta[queues]).astype(np.int64) - 1
        # Rounding can put the estimate off by one, so correct it against `sent`.
        rounds -= self.sent(rounds, queues) > token_offsets
        return rounds + (self.sent(rounds + 1, queues) <= token_offsets)

    def position(
        self, token_offsets: np.ndarray, queues: np.ndarray, rounds: np.ndarray
    ) -> np.ndarray:
        """Return each token's global position: the number of tokens all queues send before it."""
        positions = token_offsets.copy()
        for other in range(len(self.totals)):
            positions += self.sent(rounds + (other < queues), other) * (other != queues)
        return positions


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    weights: Mapping[str, float] | None = None,
    window: int = 2048,
    end_id: int = 1,
    block: int = 64,
    max_queues: int = 256,
) -> DataFrame:
    """Tokenize each row, append `end_id` and split the tokens into pieces that fill windows.

    `weights` sets the listed sources' share of each window. Other sources split the remainder in
    proportion to their size, so by default every window matches the corpus mix. A queue always lags
    its share by less than one `block`; larger blocks give fewer, longer pieces. Once a queue is
    empty the others take over its share, so no token is dropped or repeated and only the last
    window is short. Weighted sources and the `max_queues` largest each get a queue. The rest,
    including null, share one queue in which a second round-robin interleaves their blocks, so each
    keeps its share regardless of the number of sources.

    Returns a row per piece: `doc_id`, `source`, `doc_tokens`, `start` and `length` in the document,
    `sequence_id`, `offset` in that window, and `ids` as little-endian unsigned 32-bit integers. A
    null or empty text yields only `end_id`. Duplicate rows are each packed. Within a queue,
    documents are in a pseudorandom order that doesn't depend on the partitioning.
    """
    if window < 1 or block < 1:
        raise ValueError("window and block must be positive")
    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), "text"
    )
    with Steps(docs.sparkSession) as steps:
        tokenized_df = tokenize(texts_df, tokenizer_path, end_id)
        tokenized_df = tokenized_df.withColumn("draw", F.xxhash64("doc_id", "ids"))
        tokenized_df = steps.result(tokenized_df, "tokens")
    sources, totals, shares = _plan_queues(tokenized_df, weights or {}, max_queues)
    schedule = RoundRobinSchedule(totals, shares * window, block)

    # Queue 0 is the shared queue.
    queue_id = F.zeroifnull(
        F.array_position(nested_literal(sources, "array<string>"), F.col("source"))
    )
    chunks_df = tokenized_df.withColumns(
        {
            "queue": queue_id,
            "start": F.lit(0).cast("long"),
            "length": F.col("doc_tokens"),
        }
    )
    if totals[0] and len(sources) >= max_queues:
        is_shared = F.col("queue") == 0
        chunks_df = chunks_df.filter(~is_shared).unionByName(
            _interleave_sources(chunks_df.filter(is_shared), block)
        )
    queued_df = _with_offsets(chunks_df, "queue")
    return queued_df.mapInArrow(
        partial(_split_into_pieces, rota=schedule, window=window), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble the pieces from `pack_documents` into one row per window.

    Returns `sequence_id`, `n_tokens`, `piece_offsets` and `ids`. A short window is padded with
    `pad_id`, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, window - F.col("n_tokens")
    ).otherwise(0)
    # Cast to string to repeat and concatenate bytes in linear time; they need not be valid UTF-8.
    padding = F.repeat(
        F.lit(pad_id.to_bytes(4, "little")).cast("string"), pad_length.cast("int")
    )
    ids = F.concat_ws("", F.col("pieces.ids").cast("array<string>"), padding).cast(
        "binary"
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        ids.alias("ids"),
    )


def _plan_queues(
    tokenized_df: DataFrame, weights: Mapping[str, float], max_queues: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the sources of queues 1 and up, and the token count and share of every queue."""
    if min(weights.values(), default=1) <= 0 or sum(weights.values()) > 1 + 1e-9:
        raise ValueError("weights must be positive and sum to 1 at most")
    sizes = tokenized_df.filter(F.isnotnull("source")).groupBy("source")
    sizes = sizes.agg(F.sum("doc_tokens").alias("tokens"))
    ranked_df = sizes.orderBy(
        ~F.col("source").isin(list(weights)), F.desc("tokens"), "source"
    )
    token_counts = dict(sorted(ranked_df.take(max_queues + len(weights))))
    total_tokens = tokenized_df.agg(F.sum("doc_tokens")).first()[0] or 0
    totals = np.array(
        [total_tokens - sum(token_counts.values()), *token_counts.values()], np.int64
    )

    shares = np.array([0.0, *(weights.get(source, 0.0) for source in token_counts)])
    is_unweighted = (shares == 0) & (totals > 0)
    remaining_share = 1 - shares.sum()
    if is_unweighted.any() and remaining_share <= 1e-9:
        raise ValueError(
            "the weights leave no share for the sources that they don't name"
        )
    shares[is_unweighted] = (
        remaining_share * totals[is_unweighted] / max(totals[is_unweighted].sum(), 1)
    )
    return list(token_counts), totals, shares / (shares.sum() or 1)


def _with_offsets(df: DataFrame, queue_col: str) -> DataFrame:
    """Add `ahead`, each row's token offset within its queue, using a two-level prefix sum."""
    df = df.withColumn("lane", F.shiftright("draw", 64 - _LANE_BITS))
    preceding_rows = (Window.unboundedPreceding, -1)
    lanes_df = df.groupBy(queue_col, "lane").agg(F.sum("length").alias("tokens"))
    queue_window = (
        Window.partitionBy(queue_col).orderBy("lane").rowsBetween(*preceding_rows)
    )
    lane_start = F.zeroifnull(F.sum("tokens").over(queue_window))
    lanes_df = lanes_df.select(queue_col, "lane", lane_start.alias("ahead"))
    lane_window = Window.partitionBy(queue_col, "lane").orderBy(
        "draw", "doc_id", "source", "start"
    )
    offset_in_lane = F.zeroifnull(
        F.sum("length").over(lane_window.rowsBetween(*preceding_rows))
    )
    return df.join(lanes_df, [queue_col, "lane"]).withColumn(
        "ahead", F.col("ahead") + offset_in_lane
    )


def _interleave_sources(docs: DataFrame, block: int) -> DataFrame:
    """Split documents at their source's block boundaries and set `draw` to each block's send time.

    A source earns credit in proportion to its size and sends a block once it has enough. Initial
    credit is jittered per source so that small sources are not all scheduled at the end.
    """
    # Wrap the source in a struct to get a null-safe join key.
    keyed_df = docs.withColumn("owner", F.struct("source"))
    totals_df = keyed_df.groupBy("owner").agg(F.sum("length").alias("total"))
    offsets_df = _with_offsets(keyed_df, "owner").join(totals_df, "owner").drop("owner")
    chunks_df = offsets_df.mapInArrow(partial(_blocks, block=block), offsets_df.schema)

    block_start = F.col("ahead") - F.col("ahead") % block
    jitter = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    send_time = (
        block_start + jitter * F.least(F.col("total") - block_start, F.lit(block))
    ) / F.col("total")
    return chunks_df.withColumn(
        "draw", ((send_time - 0.5) * 2.0**63).cast("long")
    ).select(docs.columns)


def _blocks(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "ids", _ID_BYTES_PER_STEP):
        row_offsets, sizes = (batch[name].to_numpy() for name in ("ahead", "length"))
        rows, token_offsets, lengths = _split_at_multiples(row_offsets, sizes, block)
        id_bytes = arrays.flatten_binary_column(batch["ids"])[0]
        bounds = arrays.lengths_to_offsets(lengths)
        ids = arrays.to_binary_column(
            id_bytes.view(f"<u{len(id_bytes) // bounds[-1]}"), bounds
        )
        updates = {
            "ahead": token_offsets,
            "start": token_offsets - row_offsets[rows],
            "length": lengths,
            "ids": ids,
        }
        names = batch.schema.names
        yield pa.record_batch(
            [updates[n] if n in updates else batch[n].take(rows) for n in names], names
        )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], rota: RoundRobinSchedule, window: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "ids", _ID_BYTES_PER_STEP):
        queues, row_offsets, sizes = (
            batch[name].to_numpy() for name in ("queue", "ahead", "length")
        )
        rows, token_offsets, lengths = _split_at_multiples(
            row_offsets, sizes, rota.block
        )
        rounds = rota.round_of(token_offsets, queues[rows])
        positions = rota.position(token_offsets, queues[rows], rounds)

        # Merge a document's consecutively sent blocks into one piece, split at window boundaries.
        run_starts = arrays.find_run_offsets(rows, positions - token_offsets)[:-1]
        run_ids, starts, lengths = _split_at_multiples(
            positions[run_starts], np.add.reduceat(lengths, run_starts), window
        )
        rows, bounds = rows[run_starts][run_ids], arrays.lengths_to_offsets(lengths)
        id_bytes = arrays.flatten_binary_column(batch["ids"])[0]
        ids = id_bytes.view(f"<u{len(id_bytes) // bounds[-1]}").astype("<u4")
        batch_to_doc_shifts = (
            batch["start"].to_numpy() - arrays.lengths_to_offsets(sizes)[:-1]
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(rows)
                    for name in ("doc_id", "source", "doc_tokens")
                },
                "start": bounds[:-1] + batch_to_doc_shifts[rows],
                "length": lengths,
                "sequence_id": starts // window,
                "offset": starts % window,
                "ids": arrays.to_binary_column(ids, bounds),
            }
        )


def _split_at_multiples(
    starts: np.ndarray, lengths: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges at multiples of `step` and return each chunk's range index, start and length."""
    ends = starts + lengths
    counts = (ends - 1) // step - starts // step + 1
    range_ids = arrays.lengths_to_run_ids(counts)
    bins = arrays.concat_ranges(starts // step, counts)
    chunk_starts = np.maximum(bins * step, starts[range_ids])
    return (
        range_ids,
        chunk_starts,
        np.minimum((bins + 1) * step, ends[range_ids]) - chunk_starts,
    )
