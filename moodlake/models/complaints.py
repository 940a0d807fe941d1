"""Unsupervised topic clustering of negative posts about each brand."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StopWordsRemover,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions.text import LETTER_OR_DIGIT, words
from moodlake.operators.brands import negative_mentions
from moodlake.operators.grouping import top_per_group
from moodlake.operators.joins import join_lookup
from moodlake.sources.scratch import materialize

NO_TOPIC = -1

_LINK_HANDLE_OR_ENTITY_PATTERN = r"(?U)https?://\S+|@\w+|&\w+;"

# Keep contractions as single tokens so that "don't" matches the stop word list.
_WORD_PATTERN = rf"{LETTER_OR_DIGIT}+(?:'\p{{L}}+)?"


def complaint_topics(
    posts: DataFrame,
    terms: DataFrame,
    topics: int = 12,
    num_keywords: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Summarize negative posts per brand and topic: count, sentiment, keywords and an example.

    A single k-means model is fitted across all brands, which makes topics comparable between brands
    and avoids task skew from a dominant brand. Each complaint is assigned exactly one topic; those
    with no informative words get topic -1. Keywords are selected per brand and topic.
    """
    complaints = (
        negative_mentions(posts, terms)
        .groupBy("brand", "post_id")
        .agg(F.min(F.struct("sentiment_score", "clean_content")).alias("worst"))
        .select("brand", "post_id", "worst.*")
        .withColumn("words", _extract_content_words(F.col("clean_content")))
    )
    complaints = materialize(complaints, "complaints")
    by_complaint = _extract_weighted_words(complaints, terms).groupBy(
        "brand", "post_id"
    )
    word_bags = by_complaint.agg(
        F.collect_list(F.struct("word", "rarity")).alias("bag")
    )
    assignments = _cluster_topics(
        materialize(word_bags, "complaint-words"), topics, seed
    )
    clustered_df = complaints.drop("words").join(
        assignments, ["brand", "post_id"], "left"
    )
    return _summarize_topics(
        materialize(clustered_df.fillna({"topic": NO_TOPIC}), "complaint-topics"),
        num_keywords,
    )


def _extract_content_words(text: Column) -> Column:
    """Return the distinct words in a text, excluding links, handles and HTML entities."""
    cleaned_text = F.regexp_replace(F.lower(text), _LINK_HANDLE_OR_ENTITY_PATTERN, " ")
    return F.array_distinct(F.regexp_extract_all(cleaned_text, F.lit(_WORD_PATTERN), 0))


def _extract_weighted_words(complaints: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each complaint's words with their IDF (`rarity`), minus stop words and brand names.

    Frequent words are down-weighted but never dropped, since they may describe the largest topic.
    """
    occurrences = complaints.select(
        "brand", "post_id", F.explode("words").alias("word")
    )
    doc_frequency = F.col("count") / complaints.count()
    brand_words = terms.select(F.explode(words(F.col("term"))).alias("word"))
    idf_weights = (
        occurrences.filter(
            ~F.col("word").isin(StopWordsRemover.loadDefaultStopWords("english"))
        )
        .groupBy("word")
        .count()
        .join(brand_words, "word", "left_anti")
        .select("word", (1 - F.log(doc_frequency)).alias("rarity"))
    )
    return join_lookup(occurrences, materialize(idf_weights, "telling-words"), "word")


def _cluster_topics(word_bags: DataFrame, topics: int, seed: int) -> DataFrame:
    if word_bags.isEmpty():
        return word_bags.withColumn("topic", F.lit(NO_TOPIC))
    hashed_df = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=2**14
    ).transform(word_bags.withColumn("words", F.col("bag.word")))
    idf_weights = 1 + IDF(inputCol="counts").fit(hashed_df).idf.toArray()
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="weights"
    )
    normalizer = Normalizer(inputCol="weights", outputCol="features")
    vectors = normalizer.transform(idf_scaler.transform(hashed_df))
    kmeans = KMeans(
        k=topics, seed=seed, maxIter=15, distanceMeasure="cosine", predictionCol="topic"
    )
    return kmeans.fit(vectors).transform(vectors).select(*word_bags.columns, "topic")


def _summarize_topics(clustered_df: DataFrame, num_keywords: int) -> DataFrame:
    group_keys = ["brand", "topic"]
    weights = (
        clustered_df.select(*group_keys, F.inline("bag"))
        .groupBy(*group_keys, "word")
        .agg((F.count("*") * F.max("rarity")).alias("weight"))
    )
    top_words = top_per_group(
        weights, group_keys, [F.desc("weight"), "word"], num_keywords
    )
    sorted_words = F.array_sort(F.collect_list(F.struct("rank", "word")))["word"]
    topic_keywords = top_words.groupBy(*group_keys).agg(
        F.array_join(sorted_words, ", ").alias("keywords")
    )
    topic_stats = clustered_df.groupBy(*group_keys).agg(
        F.count("*").alias("posts"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.min(F.struct("sentiment_score", "post_id", "clean_content")).alias("example"),
    )
    return topic_stats.join(topic_keywords, group_keys, "left").select(
        *group_keys,
        F.coalesce("keywords", F.lit("")).alias("keywords"),
        "posts",
        (F.col("posts") / F.sum("posts").over(Window.partitionBy("brand"))).alias(
            "share"
        ),
        "avg_sentiment",
        F.col("example.post_id").alias("example_post_id"),
        F.col("example.clean_content").alias("example_text"),
    )
