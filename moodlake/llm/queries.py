"""Queries that run each corpus operator with default settings on the tables in a directory."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm import byte_bpe
from moodlake.llm.arrays import flatten_list_column
from moodlake.llm.embedding_dedup import find_embedding_duplicate_groups
from moodlake.llm.jaccard_join import find_near_duplicate_groups
from moodlake.llm.language_id import identify_language, train_language_filters
from moodlake.llm.line_dedup import remove_repeated_lines
from moodlake.llm.main_text import extract_main_text
from moodlake.llm.packing import pack_documents
from moodlake.llm.quality import assess_quality
from moodlake.llm.substring_dedup import remove_repeated_substrings
from moodlake.llm.tokens import get_vocabulary_path
from moodlake.llm.toxicity import train_and_score
from moodlake.sources.layers import spread
from moodlake.sources.tables import get_table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a table, distributing a single-file input across the cores."""
    path = get_table_path(data_dir, table_name)
    return spread(spark.read.parquet(path), path)


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. Deterministic, and false for null IDs."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings; return per-document stats and a hash of the result."""
    deduped_df = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    zero = F.lit(0).cast("long")
    removed_bytes = F.aggregate(
        "removed_spans", zero, lambda acc, span: acc + span.end - span.start
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a fifth of the IDs are held out for evaluation."""
    is_held_out = _in_fold(5, 0)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    _, scores = train_and_score(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches (cosine similarity >= 0.95), group and keep flag."""
    return find_embedding_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_checksums(
        pack_documents(docs, get_vocabulary_path(TOKENIZER_FILE))
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add `ids_crc32` to packed pieces so that readers can verify their token IDs."""
    checksum = F.crc32("ids").alias("ids_crc32")
    document_cols = ["doc_id", "start", "length", checksum, "doc_tokens"]
    return pieces.select(*document_cols, "sequence_id", "offset", "source", "ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the IDs are held out for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(3, 1)
    predictions = identify_language(
        docs, train_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    deduped_df = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    num_removed = F.size("removed_lines").cast("long")
    return deduped_df.select("doc_id", num_removed.alias("n_removed_lines"), "text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    vocabulary = byte_bpe.Vocabulary.load(get_vocabulary_path(RANKS_FILE))

    @F.arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_column(id_lists)
        ids_per_row = np.split(ids.astype("<u4"), offsets[1:])[:-1]
        return pa.array(
            [hashlib.sha256(token_ids).hexdigest() for token_ids in ids_per_row],
            pa.string(),
        )

    return byte_bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on 5-word shingles."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, keep flag and failed adaptive rules."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_signals", ",").alias("failed_signals"),
    )
