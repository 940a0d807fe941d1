"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. Every stage
except the last preserves its input columns and keeps `n_chars` in sync with the text.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.frames import Steps, rewrite_texts
from moodlake.llm.jaccard_join import drop_near_duplicates
from moodlake.llm.line_dedup import remove_repeated_lines
from moodlake.llm.packing import pack_documents
from moodlake.llm.quality import filter_quality
from moodlake.llm.queries import TOKENIZER_FILE, read_corpus_table, with_checksums
from moodlake.llm.substring_dedup import remove_repeated_substrings
from moodlake.llm.tokens import get_vocabulary_path
from moodlake.session import build_session
from moodlake.sources.scratch import scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return filter_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then drop null or blank documents."""
    return _drop_empty_documents(rewrite_texts(docs, remove_repeated_lines))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate substrings, keeping the first occurrence, then drop null or blank documents."""
    return _drop_empty_documents(rewrite_texts(docs, remove_repeated_substrings))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into chunks packed into windows that preserve the source mix."""
    return with_checksums(pack_documents(docs, get_vocabulary_path(TOKENIZER_FILE)))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging results as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Steps(spark) as steps:
        for name, stage in STAGES[:-1]:
            previous_docs, docs = docs, steps.stage(
                lambda: stage(spark, docs, sf_dir), name
            )
            steps.release(previous_docs)
        return STAGES[-1][1](spark, docs, sf_dir)


def _drop_empty_documents(docs: DataFrame) -> DataFrame:
    non_empty_docs = docs.filter(F.col("text").rlike(r"\S"))
    return non_empty_docs.withColumn("n_chars", F.length("text").cast("long"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a text corpus."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
