"""Hashtag co-occurrence and topic clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.operators.graphs import connected_components
from moodlake.operators.joins import choose_join, join_lookup
from moodlake.operators.marts import explode_tags
from moodlake.sources.scratch import materialize

# Posts with more tags than this are split into blocks of about this size for separate tasks.
TAGS_PER_BLOCK = 256


def tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Return every pair of hashtags that co-occurs in at least two posts, with its lift.

    A post's tags are the union of the tags across all its deliveries.
    """
    post_tags = _with_blocks(_get_distinct_post_tags(posts))
    tagged_post_count = post_tags.agg(F.count_distinct("post_id")).scalar()
    count_product = F.col("posts_a").cast("double") * F.col("posts_b")
    pairs = _count_repeated_pairs(post_tags, _tag_totals(post_tags))
    return pairs.withColumn(
        "lift", F.col("posts").cast("double") * tagged_post_count / count_product
    )


def tag_clusters(posts: DataFrame, min_overlap: float = 0.1) -> DataFrame:
    """Cluster hashtags into topics, each named after its lexicographically smallest tag.

    Two tags are linked if they share at least two posts and their Jaccard similarity is at least
    `min_overlap`. Each connected component is a topic; an isolated tag is its own topic.

    Tags with an identical set of two or more posts are linked and share all their other links.
    Only the smallest (canonical) one is paired, avoiding quadratic work on copy-pasted tag lists.
    """
    post_tags = _get_distinct_post_tags(posts)
    tags = _with_canonical_tags(post_tags)
    tag_aliases = tags.filter(F.col("twin") != F.col("tag_name")).select(
        "tag_name", "twin"
    )
    canonical_post_tags = _with_blocks(
        join_lookup(post_tags, tag_aliases, "tag_name", "left_anti")
    )
    union_size = F.col("posts_a") + F.col("posts_b") - F.col("posts")
    pairs = _count_repeated_pairs(canonical_post_tags, _tag_totals(canonical_post_tags))
    edges = pairs.filter(F.col("posts") / union_size >= min_overlap).select(
        "tag_a", "tag_b"
    )
    components = connected_components(edges.union(tag_aliases)).toDF(
        "tag_name", "cluster_name"
    )
    sizes = components.groupBy("cluster_name").agg(F.count("*").alias("cluster_tags"))
    return tags.join(
        join_lookup(components, sizes, "cluster_name"), "tag_name", "left"
    ).select(
        "tag_name",
        "posts",
        F.coalesce("cluster_name", "tag_name").alias("cluster_name"),
        F.coalesce("cluster_tags", F.lit(1)).alias("cluster_tags"),
    )


def _get_distinct_post_tags(posts: DataFrame) -> DataFrame:
    post_tags = explode_tags(posts.filter(F.col("post_id").isNotNull()))
    return materialize(post_tags.select("post_id", "tag_name").distinct(), "post-tags")


def _with_canonical_tags(uses: DataFrame) -> DataFrame:
    """Count each tag's `posts` and, if two or more, find the smallest tag with the same post set.

    Post sets are compared by their size and two sums of 64-bit hashes.
    """
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), "post_id").cast("decimal(28)"))
        for seed in range(2)
    ]
    tags = uses.groupBy("tag_name").agg(
        F.count("*").alias("posts"), F.array(*hash_sums).alias("digest")
    )
    by_post_set = tags.filter(F.col("posts") > 1).groupBy("posts", "digest")
    canonical = by_post_set.agg(F.min("tag_name").alias("twin"))
    return materialize(
        tags.join(canonical, ["posts", "digest"], "left").drop("digest"), "tag-twins"
    )


def _with_blocks(post_tags: DataFrame) -> DataFrame:
    """Add each post's number of tag `blocks` to distinct (post_id, tag_name) rows."""
    blocks = post_tags.groupBy("post_id").agg(
        F.ceil(F.count("*") / TAGS_PER_BLOCK).alias("blocks")
    )
    wide_posts = materialize(blocks.filter(F.col("blocks") > 1), "wide-posts")
    return join_lookup(post_tags, wide_posts, "post_id", "left").fillna({"blocks": 1})


def _tag_totals(post_tags: DataFrame) -> DataFrame:
    """Return each tag's post count and its `widest` post (most blocks, then highest id)."""
    totals = post_tags.groupBy("tag_name").agg(
        F.count("*").alias("posts"),
        F.max(F.struct("blocks", "post_id")).alias("widest"),
    )
    return materialize(totals, "tag-totals")


def _count_repeated_pairs(post_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Return exact co-occurrence counts for tag pairs that share at least two posts.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): each tag's widest post is
    excluded from candidate generation. Tags with two common posts still co-occur in the narrower
    one, so no qualifying pair is missed, while single-use tags and the widest posts generate no
    candidates. The only common post that can be excluded for a pair is the narrower of its tags'
    two widest posts, so a single lookup corrects the count.
    """
    repeated_tags = tags.filter(F.col("posts") > 1).select(
        "tag_name",
        "posts",
        F.col("widest.blocks").alias("widest_blocks"),
        F.col("widest.post_id").alias("widest_post"),
    )
    join = choose_join(repeated_tags)
    enriched = join(post_tags, repeated_tags, "tag_name", "inner")
    candidates = _count_tag_pairs(
        enriched.filter(F.col("post_id") != F.col("widest_post"))
    )
    widest_posts = repeated_tags.select(
        F.col("widest_post").alias("post_id")
    ).distinct()
    widest_post_tags = join(post_tags, widest_posts, "post_id", "left_semi").select(
        F.col("post_id").alias("widest_post"),
        F.col("tag_name").alias("second_tag"),
        F.lit(1).alias("sat_out"),
    )
    first = F.struct(
        F.col("first_tag").alias("tag"), F.col("first_posts").alias("posts")
    )
    second = F.struct(
        F.col("second_tag").alias("tag"), F.col("second_posts").alias("posts")
    )
    a = F.least(first, second)
    b = F.greatest(first, second)
    pairs = candidates.join(
        widest_post_tags, ["widest_post", "second_tag"], "left"
    ).select(
        a["tag"].alias("tag_a"),
        b["tag"].alias("tag_b"),
        (F.col("meetings") + F.coalesce("sat_out", F.lit(0))).alias("posts"),
        a["posts"].alias("posts_a"),
        b["posts"].alias("posts_b"),
    )
    return pairs.filter(F.col("posts") > 1)


def _count_tag_pairs(post_tags: DataFrame) -> DataFrame:
    """Count co-occurrences per tag pair; the first tag is the one with the narrower widest post.

    Each group holds at most two blocks of one post, so its size is bounded for any number of tags.
    """
    replicated = post_tags.withColumn(
        "block", F.pmod(F.xxhash64("tag_name"), "blocks")
    ).withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tag_struct = F.struct("widest_blocks", "widest_post", "tag_name", "posts", "block")
    block_pairs = replicated.groupBy(
        "post_id",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    ).agg(F.collect_list(tag_struct).alias("members"))
    matches_block_pair = (F.col("low") == F.col("high")) | (
        F.col("a.block") != F.col("b.block")
    )
    return (
        block_pairs.withColumn("a", F.explode("members"))
        .withColumn("b", F.explode("members"))
        .filter((F.col("a") < F.col("b")) & matches_block_pair)
        .groupBy(
            F.col("a.tag_name").alias("first_tag"),
            F.col("b.tag_name").alias("second_tag"),
            F.col("a.posts").alias("first_posts"),
            F.col("b.posts").alias("second_posts"),
            F.col("a.widest_post").alias("widest_post"),
        )
        .agg(F.count("*").alias("meetings"))
    )
