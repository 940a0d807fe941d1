"""Rules for combining the lexicon entries of a text's tokens into a sentiment score.

The method and its constants come from Hutto and Gilbert, "VADER: A Parsimonious Rule-based
Model for Sentiment Analysis of Social Media Text", ICWSM 2014.

Every known token has a *role*: its own valence, if any, and how it modifies the sentiment words
that follow it. Within `reach` tokens, it moves their valence away from zero by `shift` and
then multiplies it by `factor`.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlake.functions.columns import bind_once
from moodlake.functions.text import NOT_SPACE, SPACE, count_char


@dataclass(frozen=True)
class SentimentRules:
    """Weights for the scoring rules; the defaults are the published VADER values."""

    capitals_shift: float = 0.733
    booster_shift: float = 0.293
    shift_by_distance: tuple[float, ...] = (1.0, 0.95, 0.9)
    negation_factor: float = -0.74
    before_but: float = 0.5
    after_but: float = 1.5
    per_exclamation: float = 0.292
    max_exclamations: int = 4
    per_question: float = 0.18
    many_questions: float = 0.96
    smoothing: float = 15.0


def tokens(text: Column, phrases: Iterable[str] = ()) -> Column:
    """Tokenize on whitespace and strip leading and trailing ASCII punctuation from each token.

    Punctuation is kept if fewer than three characters would remain, which preserves emoticons.
    Each entry in `phrases` (words separated by single spaces) is treated as one token.
    """
    boundary_char = rf"[^\p{{Punct}}{SPACE}]"
    core = f"{boundary_char}{NOT_SPACE}+{boundary_char}"
    phrase_pattern = "|".join(
        map(re.escape, sorted(filter(None, phrases), key=len, reverse=True))
    )
    if phrase_pattern:
        core = rf"(?i:{phrase_pattern})(?=\p{{Punct}}*+(?!{NOT_SPACE}))|{core}"
    pattern = rf"(?:\p{{Punct}}++(?={core}))?({core}|{NOT_SPACE}+){NOT_SPACE}*"
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def role(
    valence: Column | float | None,
    shift: Column | float,
    factor: Column | float,
    reach: Column | int,
) -> Column:
    """Build a token's role struct from its four fields."""
    return F.struct(
        F.lit(valence).cast("double").alias("valence"),
        F.lit(shift).alias("shift"),
        F.lit(factor).alias("factor"),
        F.lit(reach).alias("reach"),
    )


def lexicon_role(kind: Column, valence: Column, rules: SentimentRules) -> Column:
    """Build the role for a lexicon entry of kind `word`, `booster`, `dampener` or `negator`."""
    direction = F.when(kind == "booster", 1).when(kind == "dampener", -1).otherwise(0)
    return role(
        valence=F.when(kind == "word", valence),
        shift=direction * rules.booster_shift,
        factor=F.when(kind == "negator", rules.negation_factor).otherwise(1.0),
        reach=F.when(kind == "word", 0).otherwise(len(rules.shift_by_distance)),
    )


def in_capitals(token: Column) -> Column:
    """Return true if the token has uppercase letters and no lowercase letters."""
    return (token == F.upper(token)) & (token != F.lower(token))


def all_caps_emphasis(text_tokens: Column, rules: SentimentRules) -> Column:
    """Return the valence boost for all-caps tokens, or 0 if every token is all caps."""
    return F.when(F.forall(text_tokens, in_capitals), 0.0).otherwise(
        rules.capitals_shift
    )


def token_valences(
    text_tokens: Column, lower_tokens: Column, roles: Column, rules: SentimentRules
) -> Column:
    """Return each token's context-adjusted valence, or null for tokens without a valence."""
    distances = F.lit(list(range(1, len(rules.shift_by_distance) + 1)))
    decay = F.lit(list(rules.shift_by_distance))

    def adjust_valence(
        token_role: Column, position: Column, features: Column
    ) -> Column:
        def apply_modifier(valence: Column, distance: Column) -> Column:
            modifier = F.get(roles, position - distance)
            shift = (
                F.signum(valence) * modifier["shift"] * F.element_at(decay, distance)
            )
            modified = (valence + shift) * modifier["factor"]
            return F.when(distance <= modifier["reach"], modified).otherwise(valence)

        caps_boost = F.when(
            in_capitals(text_tokens[position]), features["stress"]
        ).otherwise(0.0)
        boosted = token_role["valence"] + F.signum(token_role["valence"]) * caps_boost
        but_position = features["but"]
        contrast = (
            F.when(but_position < 0, 1.0)
            .when(position < but_position, rules.before_but)
            .when(position > but_position, rules.after_but)
            .otherwise(1.0)
        )
        return F.when(
            token_role["valence"].isNotNull(),
            F.aggregate(distances, boosted, apply_modifier) * contrast,
        )

    text_features = F.struct(
        all_caps_emphasis(text_tokens, rules).alias("stress"),
        (F.array_position(lower_tokens, "but") - 1).alias("but"),
    )
    return bind_once(
        text_features,
        lambda features: F.transform(
            roles, lambda x, i: adjust_valence(x, i, features)
        ),
    )


def total(values: Column) -> Column:
    """Sum an array's non-null doubles from left to right."""
    return F.aggregate(
        F.array_compact(values), F.lit(0.0), lambda acc, value: acc + value
    )


def punctuation_emphasis(text: Column, rules: SentimentRules) -> Column:
    """Return the boost to a text's valence sum from exclamation and repeated question marks."""
    exclamations = F.least(count_char(text, "!"), F.lit(rules.max_exclamations))
    questions = count_char(text, "?")
    return exclamations * rules.per_exclamation + (
        F.when(questions < 2, 0.0)
        .when(questions <= 3, questions * rules.per_question)
        .otherwise(rules.many_questions)
    )


def compound_score(
    valence_sum: Column, emphasis: Column, rules: SentimentRules
) -> Column:
    """Apply emphasis and normalize the valence sum to [-1, 1]; return 0 for a null or zero sum."""
    emphasised = valence_sum + F.signum(valence_sum) * emphasis
    score = emphasised / F.sqrt(emphasised * emphasised + rules.smoothing)
    return F.when(F.abs(valence_sum) >= 1e-9, F.round(score, 4)).otherwise(0.0)
