"""The complete rule set: the core rules plus idioms, emoji and special negations.

Most extensions are vocabulary entries. Each fixed phrase and each emoji is tokenised as a single
token, so it can be assigned a role like any word and scored by the core rules.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions import sentiment
from moodlake.functions.columns import bind_once, with_pushdown_barrier
from moodlake.functions.sentiment import SentimentRules
from moodlake.functions.text import normalize_whitespace
from moodlake.operators.grouping import union_all
from moodlake.operators.vocabulary import Vocabulary
from moodlake.sources.tables import create_literal_df

# Idioms whose sentiment differs from that of their words, with their VADER valences. Phrases that
# are just as often literal, such as "in the red", are left to a user-supplied table.
IDIOMS = {
    "bad ass": 1.5,
    "beating heart": 3.1,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}

# Phrases that dampen the following words, intensify them, or only look like a negation.
HEDGES = ("just enough", "kind of", "kind-of", "sort of", "sort-of")
INTENSIFIERS = ("never so", "never this")
NEGATION_EXCEPTIONS = ("at least", "very least", "without a doubt", "without doubt")
INTENSIFIER_FACTOR = 1.25

# Common emoji by valence. Any other emoji is scored by the lexicon words in its Unicode name.
EMOJI = {
    2.8: "😍🥰😘🤩❤💕💖",
    2.2: "😀😃😄😁😆😊😂🤣🎉🥳🙌💯",
    1.5: "🙂😉😎👍👏👌✨",
    -1.5: "😕🙁😒😟🙄😬👎",
    -2.2: "😞😔😢😩😫😠😨",
    -2.8: "😡🤬😭🤮💔",
}

# Unicode pictograph blocks, and the modifiers that only affect how an emoji is rendered.
_EMOJI_BLOCKS = ((0x2600, 0x27BF), (0x1F300, 0x1FAFF))
_EMOJI_MODIFIERS = r"[\x{200D}\x{FE0E}\x{FE0F}\x{1F3FB}-\x{1F3FF}]"

_ROLE_FIELDS = "valence: double, shift: double, factor: double, reach: int"


class FullRuleScorer:
    """Scores like `RuleScorer`, and also handles:

    - idioms ("to die for"), hedges ("kind of") and emoji;
    - "no", "least" and any "n't" as negations, but not "at least" or "without doubt";
    - "never so" and "never this" as intensifiers, and extra emphasis for all-caps boosters.

    The `idioms` (phrase, valence) and `emoji` (emoji, valence) tables extend and override the
    built-in entries. Overlapping phrases resolve to the leftmost, then longest, match.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        rules: SentimentRules = SentimentRules(),
        idioms: DataFrame | None = None,
        emoji: DataFrame | None = None,
    ) -> None:
        self._rules = rules
        custom_phrases = (
            [] if idioms is None else [row.phrase for row in idioms.collect()]
        )
        self._phrases = [
            *custom_phrases,
            *IDIOMS,
            *HEDGES,
            *INTENSIFIERS,
            *NEGATION_EXCEPTIONS,
        ]
        lexicon = lexicon.select("token", "kind", "valence")
        for table, token_col in ((idioms, "phrase"), (emoji, "emoji")):
            if table is not None:
                entries = table.select(
                    F.col(token_col).alias("token"), F.lit("word"), "valence"
                )
                lexicon = lexicon.join(entries, "token", "left_anti").union(entries)
        self._vocabulary = Vocabulary(
            _build_token_roles(lexicon, rules), F.col("token"), F.col("role")
        )

    def score(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Return all rows with the score of `text` in `output_col`."""
        scored = self.polarity(df, text, output_col)
        return scored.drop("positive_share", "neutral_share", "negative_share")

    def polarity(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add the score and the positive, neutral and negative shares of the text."""
        padded_text = F.col("_text")
        tokens = F.col("_tokens")
        lower_tokens = F.col("_lowered")
        tokenised = (
            df.withColumn("_text", _pad_emoji(text))
            .withColumn("_tokens", sentiment.tokens(padded_text, self._phrases))
            .withColumn("_lowered", F.transform(tokens, lambda token: F.lower(token)))
        )
        roles = _adjust_roles_for_context(
            tokens, lower_tokens, F.col("_listed"), self._rules
        )
        valences = sentiment.token_valences(
            tokens, lower_tokens, F.col("_roles"), self._rules
        )
        nonzero_valences = F.col("_felt")
        emphasis = F.col("_emphasis")
        features = (
            self._vocabulary.look_up(tokenised, lower_tokens, "_listed")
            .withColumn("_roles", roles)
            .withColumn(
                "_felt",
                with_pushdown_barrier(F.filter(valences, lambda valence: valence != 0)),
            )
            .withColumns(
                {
                    "_sum": sentiment.total(nonzero_valences),
                    "_emphasis": sentiment.punctuation_emphasis(text, self._rules),
                    "_weights": _polarity_weights(
                        nonzero_valences, F.array_size(tokens)
                    ),
                }
            )
        )
        return features.select(
            *(name for name in df.columns if name != output_col),
            sentiment.compound_score(F.col("_sum"), emphasis, self._rules).alias(
                output_col
            ),
            *_polarity_shares(F.col("_weights"), emphasis),
        )


def _pad_emoji(text: Column) -> Column:
    blocks = "".join(
        rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in _EMOJI_BLOCKS
    )
    return normalize_whitespace(
        F.regexp_replace(text, f"([{blocks}]){_EMOJI_MODIFIERS}*", " $1 ")
    )


def _build_token_roles(lexicon: DataFrame, rules: SentimentRules) -> DataFrame:
    """Return one role per token, by precedence: lexicon, built-in, then derived from emoji name."""
    role = sentiment.lexicon_role(F.col("kind"), F.col("valence"), rules)
    sources = [
        lexicon.select("token", role.alias("role")),
        _built_in_roles(lexicon, rules),
        _named_emoji_roles(lexicon),
    ]
    ranked = union_all(
        df.withColumn("rank", F.lit(rank)) for rank, df in enumerate(sources)
    )
    return ranked.groupBy("token").agg(F.min_by("role", "rank").alias("role"))


def _built_in_roles(lexicon: DataFrame, rules: SentimentRules) -> DataFrame:
    defaults = {"valence": None, "shift": 0.0, "factor": 1.0, "reach": 0}
    reach = len(rules.shift_by_distance)
    intensifier = {"factor": INTENSIFIER_FACTOR, "reach": reach - 1}
    roles = {
        **{idiom: {"valence": valence} for idiom, valence in IDIOMS.items()},
        **{
            emoji: {"valence": valence}
            for valence, group in EMOJI.items()
            for emoji in group
        },
        **{
            hedge: {"shift": -rules.booster_shift, "reach": reach - 1}
            for hedge in HEDGES
        },
        "never so": {**intensifier, "shift": rules.booster_shift},
        "never this": intensifier,
        "least": {"factor": rules.negation_factor, "reach": 1},
    }
    entries = (
        {"token": token, "role": {**defaults, **role}} for token, role in roles.items()
    )
    schema = f"token: string, role: struct<{_ROLE_FIELDS}>"
    return create_literal_df(lexicon.sparkSession, entries, schema)


def _named_emoji_roles(lexicon: DataFrame) -> DataFrame:
    pictographs = (
        chr(code) for first, last in _EMOJI_BLOCKS for code in range(first, last + 1)
    )
    names = (
        {"emoji": emoji, "name": unicodedata.name(emoji, "").lower()}
        for emoji in pictographs
    )
    name_words = create_literal_df(
        lexicon.sparkSession, names, "emoji: string, name: string"
    ).select("emoji", F.explode(F.split("name", " ")).alias("token"))
    return (
        name_words.join(lexicon.filter(F.col("kind") == "word"), "token")
        .groupBy(F.col("emoji").alias("token"))
        .agg(sentiment.role(F.sum("valence"), 0.0, 1.0, 0).alias("role"))
    )


def _adjust_roles_for_context(
    tokens: Column, lower_tokens: Column, roles: Column, rules: SentimentRules
) -> Column:
    """Adjust the few roles that depend on a token's spelling or neighbours."""
    reach = len(rules.shift_by_distance)

    def adjust_role(role: Column, position: Column, caps_emphasis: Column) -> Column:
        # "no" drops its own valence if the next token has one. Its scope extends past "or"/"nor".
        negation_role = sentiment.role(
            valence=F.when(
                F.get(roles, position + 1)["valence"].isNull(), role["valence"]
            ),
            shift=0.0,
            factor=rules.negation_factor,
            reach=F.when(
                F.get(lower_tokens, position + 2).isin("or", "nor"), 3
            ).otherwise(2),
        )
        boosted_shift = role["shift"] + F.signum(role["shift"]) * caps_emphasis
        return (
            F.when(lower_tokens[position] == "no", negation_role)
            .when(
                role.isNull() & lower_tokens[position].contains("n't"),
                sentiment.role(None, 0.0, rules.negation_factor, reach),
            )
            .when(role.isNull() | (role["shift"] == 0), role)
            .when(
                sentiment.in_capitals(tokens[position]),
                role.withField("shift", boosted_shift),
            )
            .otherwise(role)
        )

    return bind_once(
        sentiment.all_caps_emphasis(tokens, rules),
        lambda caps_emphasis: F.transform(
            roles, lambda role, i: adjust_role(role, i, caps_emphasis)
        ),
    )


def _polarity_weights(nonzero_valences: Column, token_count: Column) -> Column:
    """Sum the positive, neutral and negative weights, each token counting as 1 + abs(valence)."""

    def sum_weights(sign: int) -> Column:
        matching = F.filter(nonzero_valences, lambda valence: valence * sign > 0)
        return F.zeroifnull(
            sentiment.total(F.transform(matching, lambda valence: 1 + F.abs(valence)))
        )

    neutral = F.zeroifnull(token_count - F.array_size(nonzero_valences))
    return F.array(sum_weights(1), neutral, sum_weights(-1))


def _polarity_shares(weights: Column, emphasis: Column) -> list[Column]:
    """Normalise the weights to shares, adding punctuation emphasis to the dominant polarity."""
    positive, neutral, negative = (weights[index] for index in range(3))
    adjusted = {
        "positive_share": positive
        + F.when(positive > negative, emphasis).otherwise(0.0),
        "neutral_share": neutral,
        "negative_share": negative
        + F.when(negative > positive, emphasis).otherwise(0.0),
    }
    total_weight = F.greatest(sum(adjusted.values()), F.lit(1.0))
    return [
        F.round(weight / total_weight, 3).alias(name)
        for name, weight in adjusted.items()
    ]
