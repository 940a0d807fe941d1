"""Dashboard panel queries that read only the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.operators.grouping import union_all
from moodlake.operators.joins import join_lookup
from moodlake.operators.marts import mean_sentiment, post_scores
from moodlake.operators.star import PostFilter, Star
from moodlake.sources.scratch import materialize


def dashboard_panels(star: Star, post_filter: PostFilter) -> DataFrame:
    """Compute distinct post count and mean score in `total` and by `day`, `hashtag` and `account`.

    Posts match on hashtags from any of their deliveries, and accounts on any current or past
    handle. The hashtag panel shows all tags of the selected posts, not just those in the filter.
    Each post uses its maximum score per group; facts without a post id and empty groups are
    excluded.
    """
    selected_posts = post_scores(
        _filter_facts(star, post_filter), "event_date", "author_id"
    )
    selected_posts = materialize(selected_posts, "selected-posts")
    post_tags = star["fact_post_tags"].select("post_id", "tag_name").dropna().distinct()
    tagged_posts = post_scores(selected_posts).join(post_tags, "post_id")

    def build_panel(name: str, df: DataFrame, *keys: str) -> DataFrame:
        return mean_sentiment(df.withColumn("panel", F.lit(name)), "panel", *keys)

    panels = [
        build_panel("total", selected_posts),
        build_panel("day", selected_posts, "event_date"),
        build_panel("hashtag", tagged_posts, "tag_name"),
        build_panel(
            "account",
            selected_posts.filter(F.col("author_id").isNotNull()),
            "author_id",
        ),
    ]
    return union_all(panels, fill_missing=True).select(
        "panel", "event_date", "tag_name", "author_id", "posts", "avg_sentiment"
    )


def _filter_facts(star: Star, post_filter: PostFilter) -> DataFrame:
    facts = star["fact_posts"].filter(
        PostFilter(post_filter.start, post_filter.end).condition()
    )
    for table, column, filter_values, join_key in (
        ("dim_authors", "author_acct", post_filter.accounts, "author_id"),
        ("fact_post_tags", "tag_name", post_filter.tags, "post_id"),
    ):
        if filter_values is not None:
            keys = (
                star[table]
                .filter(F.col(column).isin(list(filter_values)))
                .select(join_key)
                .distinct()
            )
            facts = join_lookup(
                facts, materialize(keys, "wanted-keys"), join_key, "left_semi"
            )
    return facts
