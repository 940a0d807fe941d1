"""Graph analysis of posts and accounts: reply threads and the mention network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions.payloads import get_variant_text, parse_json_document
from moodlake.functions.text import strip_html
from moodlake.operators.bronze import DELIVERY_ORDER
from moodlake.operators.graphs import find_roots, pagerank
from moodlake.operators.grouping import max_row_per_key
from moodlake.operators.joins import join_lookup
from moodlake.operators.scoring import Scorer
from moodlake.operators.silver import ENGLISH
from moodlake.sources.scratch import materialize


def reply_threads(bronze: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the size, depth, author count and mean score of each thread of two or more posts.

    Posts are deduplicated to their latest delivery. A post whose parent was never ingested is
    treated as a thread root. Threads include all languages, but only English posts are scored.
    """
    posts = materialize(_latest_posts(bronze), "thread-posts")
    known_ids = posts.select(F.col("post_id").alias("parent_id"))
    replies = posts.filter(F.col("parent_id").isNotNull()).select(
        "post_id", "parent_id"
    )
    edges = join_lookup(replies, known_ids, "parent_id", "left_semi").select(
        "post_id", "parent_id"
    )
    descendants = find_roots(edges).toDF("post_id", "root_id", "depth")
    roots = descendants.select(F.col("root_id").alias("post_id"), "root_id").distinct()
    thread_posts = posts.join(
        descendants.unionByName(roots, allowMissingColumns=True), "post_id"
    )
    # Most posts are not in a thread, so score only after the join has filtered them out.
    text = F.col("text")
    threads = scorer.score(thread_posts, text, "score").groupBy("root_id")
    return threads.agg(
        F.count("*").alias("posts"),
        F.max("depth").cast("int").alias("depth"),
        F.count_distinct("author_id").alias("authors"),
        F.avg(F.when(text.isNotNull(), F.col("score"))).alias("avg_sentiment"),
    )


def _latest_posts(bronze: DataFrame) -> DataFrame:
    """Return each post's latest parent, author and `text`, which is null unless in English."""
    is_english = F.col("value.language").isin(*ENGLISH)
    status = parse_json_document(F.col("value.raw"), "struct<in_reply_to_id: string>")
    deliveries = bronze.filter(F.col("value.id").isNotNull()).select(
        *DELIVERY_ORDER,
        F.col("value.id").alias("post_id"),
        F.col("value.account.id").alias("author_id"),
        status["in_reply_to_id"].alias("parent_id"),
        F.when(is_english, strip_html(F.col("value.content"))).alias("text"),
    )
    return max_row_per_key(deliveries, "post_id", DELIVERY_ORDER).drop(*DELIVERY_ORDER)


def mention_links(bronze: DataFrame) -> DataFrame:
    """Return distinct (author_id, mentioned_id) edges, excluding self-mentions."""
    status = parse_json_document(F.col("value.raw"), "struct<mentions: array<variant>>")
    mentions = bronze.select(
        F.col("value.account.id").alias("author_id"),
        F.explode(status["mentions"]).alias("mention"),
    )
    edges = mentions.select(
        "author_id", get_variant_text(F.col("mention"), "$.id").alias("mentioned_id")
    )
    return edges.filter(F.col("author_id") != F.col("mentioned_id")).distinct()


def mention_influence(bronze: DataFrame) -> DataFrame:
    """Compute each account's PageRank in the mention network and how many accounts mention it."""
    return pagerank(mention_links(bronze)).toDF(
        "author_id", "mentioned_by", "influence"
    )
