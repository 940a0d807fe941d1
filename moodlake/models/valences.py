"""Learn word weights from human ratings to extend the lexicon with network-specific slang."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions.text import words
from moodlake.operators.joins import choose_join
from moodlake.operators.ratings import LABELS, rated_posts
from moodlake.operators.scoring import RuleScorer, enrich_posts
from moodlake.sources.scratch import materialize, replace_materialized

MAX_VALENCE = 4.0

# The solver stops when the loss is provably within this relative tolerance of the minimum.
_LOSS_TOLERANCE = 0.005


def learn_valences(
    posts: DataFrame,
    votes: DataFrame,
    lexicon: DataFrame,
    min_posts: int = 5,
    penalty: float = 5.0,
) -> DataFrame:
    """Fit a ridge regression `weight` for each word in at least `min_posts` rated posts.

    The features are a post's distinct words, and the target is 1, 0 or -1 for a positive, neutral
    or negative label. The loss is the squared error plus `penalty` times the squared weights.
    `standard_error` approximates the weight a word of that frequency would get by chance alone.
    """
    target = F.array_position(F.lit(list(LABELS)), F.col("truth")) - 2
    by_post = rated_posts(posts, votes).groupBy(
        "post_id", target.cast("double").alias("target")
    )
    examples = materialize(
        by_post.agg(F.array_distinct(words(F.max("clean_content"))).alias("words")),
        "rated-texts",
    )
    word_counts = (
        examples.select(F.explode("words").alias("word"), "target")
        .groupBy("word")
        .agg(F.count("*").alias("posts"), F.sum("target").alias("target_sum"))
    )
    vocabulary = materialize(
        word_counts.filter(F.col("posts") >= min_posts), "listed-words"
    )

    weights = _solve_ridge_regression(examples, vocabulary, penalty)
    lexicon_words = lexicon.select(
        F.col("token").alias("word"), F.lit(True).alias("known")
    )
    target_rms = examples.agg(F.sqrt(F.avg(F.pow("target", 2)))).scalar()
    word_stats = vocabulary.join(weights, "word").join(lexicon_words, "word", "left")
    return word_stats.select(
        "word",
        "posts",
        F.isnotnull("known").alias("in_lexicon"),
        "weight",
        (target_rms * F.sqrt("posts") / (F.col("posts") + penalty)).alias(
            "standard_error"
        ),
    )


def learn_slang(posts: DataFrame, votes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Extend the lexicon with words learned from the rated posts that it scores as 0.

    Other posts are excluded because their known words mask the effect of unknown ones.
    """
    zero_scored = enrich_posts(posts, RuleScorer(lexicon)).filter(
        F.col("sentiment_score") == 0
    )
    return extend_lexicon(lexicon, learn_valences(zero_scored, votes, lexicon))


def extend_lexicon(
    lexicon: DataFrame, weights: DataFrame, min_valence: float = 1.0
) -> DataFrame:
    """Append significant new words from `learn_valences` to the lexicon, flagged as `learnt`.

    A weight of 1, enough to determine a label on its own, maps to the maximum valence. A word must
    reach `min_valence` and be three standard errors from zero; weaker weights are mostly noise.
    """
    weight = F.col("weight")
    magnitude = F.round(F.least(F.abs(weight), F.lit(1.0)) * MAX_VALENCE, 1)
    is_significant = (magnitude >= min_valence) & (
        F.abs(weight) >= 3 * F.col("standard_error")
    )
    new_entries = weights.filter(~F.col("in_lexicon") & is_significant).select(
        F.col("word").alias("token"),
        F.lit("word").alias("kind"),
        (F.signum(weight) * magnitude).alias("valence"),
        F.lit(True).alias("learnt"),
    )
    return lexicon.withColumn("learnt", F.lit(False)).unionByName(new_entries)


def _solve_ridge_regression(
    examples: DataFrame, vocabulary: DataFrame, penalty: float
) -> DataFrame:
    """Solve the normal equations by preconditioned conjugate gradients, with one row per word.

    The weights stay distributed regardless of vocabulary size; only scalar sums reach the driver.
    """
    weight = F.col("weight")
    residual = F.col("residual")
    direction = F.col("direction")
    scaled_residual = residual / (F.col("posts") + penalty)
    initial_loss = examples.agg(F.zeroifnull(F.sum(F.pow("target", 2)))).first()[0]
    state = checkpoint = vocabulary.withColumns(
        {"weight": F.lit(0.0), "residual": F.col("target_sum"), "direction": F.lit(0.0)}
    )
    join = choose_join(state)
    post_words = examples.select("post_id", F.explode("words").alias("word"))
    prev_norm = 1.0
    while True:
        norm, max_loss_gap, loss_reduction = state.agg(
            F.sum(residual * scaled_residual),
            F.sum(residual * residual) / penalty,
            F.sum(weight * (F.col("target_sum") + residual)),
        ).first()
        if not norm or max_loss_gap <= _LOSS_TOLERANCE * (
            initial_loss - loss_reduction
        ):
            return state.select("word", "weight")

        state = state.withColumn(
            "direction", scaled_residual + direction * (norm / prev_norm)
        )
        by_word = (
            join(post_words, state.select("word", "direction"), "word", "inner")
            .groupBy("post_id")
            .agg(
                F.sum(direction).alias("change"), F.collect_list("word").alias("words")
            )
            .select(F.explode("words").alias("word"), "change")
            .groupBy("word")
            .agg(F.sum("change").alias("change"))
        )
        checkpoint = replace_materialized(
            checkpoint, state.join(by_word, "word"), "word-weights"
        )
        curvature = F.col("change") + penalty * direction
        step_size = norm / checkpoint.agg(F.sum(direction * curvature)).first()[0]
        state = checkpoint.withColumns(
            {
                "weight": weight + step_size * direction,
                "residual": residual - step_size * curvature,
            }
        ).drop("change")
        prev_norm = norm
