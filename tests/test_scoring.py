"""Tests for the rule-based sentiment scorers."""

import math
import string

import pytest
import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.functions.sentiment import SentimentRules
from moodlake.operators import joins, vocabulary
from moodlake.operators.full_rules import FullRuleScorer
from moodlake.operators.scoring import RuleScorer, lexicon_gaps
from moodlake.queries import scores
from moodlake.sources.lexicons import read_lexicon, build_starter_lexicon
from tests.builders import LEXICON, make_post, silver, table
from tests.compare import assert_rows_equal, collect_rows


def score_texts(spark, scorer, texts) -> dict:
    df = table(spark, "text string", [(text,) for text in texts])
    return dict(collect_rows(scorer.score(df, F.col("text"), "score")))


def normalize_score(total: float) -> float:
    return round(total / math.sqrt(total * total + 15), 4)


def compute_reference_score(text: str) -> float:
    """Score the text token by token with a pure Python implementation of the core rules."""
    entries = {token: (kind, valence) for token, kind, valence in LEXICON}
    raw_tokens = regex.findall(r"\P{White_Space}+", text)
    tokens = [
        stripped if len(stripped := raw.strip(string.punctuation)) > 2 else raw
        for raw in raw_tokens
    ]
    lowercase_tokens = [token.lower() for token in tokens]
    total = 0.0
    for index, word in enumerate(lowercase_tokens):
        kind, valence = entries.get(word, (None, 0))
        if kind != "word" or valence == 0:
            continue
        if tokens[index].isupper() and not all(token.isupper() for token in tokens):
            valence += math.copysign(0.733, valence)
        for previous_token, weight in zip(
            reversed(lowercase_tokens[:index]), (1, 0.95, 0.9)
        ):
            shift = math.copysign(0.293, valence) * weight
            valence_by_modifier = {
                "booster": valence + shift,
                "dampener": valence - shift,
                "negator": valence * -0.74,
            }
            valence = valence_by_modifier.get(
                entries.get(previous_token, (None,))[0], valence
            )
        if "but" in lowercase_tokens:
            valence *= 0.5 if index < lowercase_tokens.index("but") else 1.5
        total += valence
    if abs(total) < 1e-9:
        return 0.0
    question_boost = {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(text.count("?"), 0.96)
    return normalize_score(
        total + math.copysign(0.292 * min(text.count("!"), 4) + question_boost, total)
    )


EXPECTED_VALENCE_SUMS = {
    None: 0,
    "": 0,
    " \t ": 0,
    "table!!": 0,
    "good bad!!": 0,
    "VERY PLAIN day": 0,
    "good": 2,
    "GOOD": 2,
    "GOOD 57": 2.733,
    '"good"　day': 2,
    "good…": 0,
    "very good": 2.293,
    "slightly very very bad": -2 - 0.293 * (1 + 0.95 - 0.9),
    "slightly meh": 0.193,
    "not good": -1.48,
    "not a b good": -1.48,
    "not a b c good": 2,
    "good!!": 2.584,
    "good!!!!!!": 3.168,
    "bad?": -2,
    "bad??": -2.36,
    "bad????": -2.96,
    "good BUT bad but good": 1 - 3 + 3,
    "ok :) :D": 1.5 + 2.5 + 0.733,
    "the CAFÉ": 1.733,
}


def test_core_rules_match_hand_computed_scores(spark, scorer):
    expected = {
        text: normalize_score(total) for text, total in EXPECTED_VALENCE_SUMS.items()
    }
    assert score_texts(spark, scorer, EXPECTED_VALENCE_SUMS) == expected


_TOKEN_STRATEGY = st.sampled_from(
    [*(entry[0] for entry in LEXICON), "but", "GOOD", "Bad", "NOT", "😀", "7"]
)
_SEPARATOR_STRATEGY = st.sampled_from(
    [" ", " ", " ", "\t", " ", "! ", "? ", " (", "... ", "", ","]
)
_TEXT_STRATEGY = st.lists(
    st.tuples(_TOKEN_STRATEGY, _SEPARATOR_STRATEGY).map("".join), max_size=12
).map("".join)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(_TEXT_STRATEGY, min_size=80, max_size=80))
def test_core_rules_match_reference_implementation(spark, scorer, texts):
    assert score_texts(spark, scorer, texts) == {
        text: compute_reference_score(text) for text in texts
    }


def test_long_text_is_scored_without_truncation(spark, scorer):
    text = "filler " * 50_000 + "not bad"
    assert score_texts(spark, scorer, [text])[text] == normalize_score(1.48)


def test_rule_weights_are_configurable(spark, lexicon):
    scorer = RuleScorer(
        lexicon, SentimentRules(negation_factor=-1.0, shift_by_distance=(1.0,))
    )
    expected = {"not good": normalize_score(-2), "not that good": normalize_score(2)}
    assert score_texts(spark, scorer, expected) == expected


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_lexicon_too_large_to_inline_produces_same_rows(
    spark, lexicon, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(vocabulary, "MAX_INLINE_WORDS", 3)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    duplicated_df = table(
        spark, "text string", [(text,) for text in EXPECTED_VALENCE_SUMS] * 2
    )
    expected = [
        (text, normalize_score(total)) for text, total in EXPECTED_VALENCE_SUMS.items()
    ] * 2
    assert_rows_equal(
        RuleScorer(lexicon).score(duplicated_df, F.col("text"), "score"), expected
    )


def test_empty_lexicon_scores_zero(spark, lexicon):
    assert score_texts(spark, RuleScorer(lexicon.limit(0)), ["good!"]) == {"good!": 0.0}


def test_full_rules_match_hand_computed_scores(spark):
    extra_valences = {"no": -1.2, "kind": 2.4, "fire": -1.4, "👎": -3.0}
    extra_entries = [
        (token, "word", valence) for token, valence in extra_valences.items()
    ]
    valence_sums = {
        None: 0,
        "this cake is (To Die For)!": 3.292,
        "a bad ass move": 1.5,
        "not the bomb": 3 * -0.74,
        "the bomber": 0,
        "she came in the red car": 0,
        "keys are in the black bag": 0,
        "kind": 2.4,
        "kind \t of good": 2 - 0.293,
        "no": -1.2,
        "no good": -1.48,
        "no fun or good": -1.2 - 1.48,
        "least good": -1.48,
        "at least good": 2,
        "without doubt good": 2,
        "never so good": 2.293 * 1.25,
        "never this bad": -2.5,
        "it wouldn't be good": -1.48,
        "VERY good": 2 + 0.293 + 0.733,
        "good😍😍": 2 + 2.8 + 2.8,
        "👍🏽 ❤️": 1.5 + 2.8,
        "👎": -3,
        "🔥": -1.4,
    }
    scorer = FullRuleScorer(table(spark, schemas.LEXICON, LEXICON + extra_entries))
    assert score_texts(spark, scorer, valence_sums) == {
        text: normalize_score(s) for text, s in valence_sums.items()
    }


def test_idioms_and_emoji_can_be_loaded_from_tables(spark, lexicon):
    phrases = {
        "in the red": -2.0,
        "too good": 1.0,
        "too good to be true": -1.0,
        "a+ job": 3.0,
    }
    idioms = table(spark, schemas.IDIOM, list(phrases.items()))
    emoji = table(spark, schemas.EMOJI, [("😍", 1.0)])
    valence_sums = {
        "we are in the red": -2,
        "Too good to be true.": -1,
        "an A+ job": 3,
        "😍👍": 2.5,
    }
    scorer = FullRuleScorer(lexicon, idioms=idioms, emoji=emoji)
    assert score_texts(spark, scorer, valence_sums) == {
        text: normalize_score(s) for text, s in valence_sums.items()
    }


def test_full_rules_include_core_rules(spark, lexicon):
    expected = {
        text: normalize_score(total) for text, total in EXPECTED_VALENCE_SUMS.items()
    }
    assert (
        score_texts(spark, FullRuleScorer(lexicon), EXPECTED_VALENCE_SUMS) == expected
    )


def test_polarity_shares(spark, lexicon):
    texts = table(
        spark, "text string", [("good day",), ("bad good bad!",), ("",), (None,)]
    )
    shares = (
        FullRuleScorer(lexicon).polarity(texts, F.col("text"), "score").drop("score")
    )
    assert_rows_equal(
        shares,
        [
            ("good day", 0.75, 0.25, 0.0),
            ("bad good bad!", round(3 / 9.292, 3), 0.0, round(6.292 / 9.292, 3)),
            ("", 0.0, 0.0, 0.0),
            (None, 0.0, 0.0, 0.0),
        ],
    )


def test_full_rules_score_all_sample_posts_and_differ_from_core_only_on_extra_rules(
    spark, data_dir
):
    full_rules_df = scores.sentiment_full_rules(spark, data_dir)
    scored_rows = (
        scores.rule_scorer(spark, data_dir)
        .score(full_rules_df, F.col("clean_content"), "core")
        .collect()
    )
    assert (
        len(scored_rows)
        == spark.read.parquet(f"{data_dir}/silver_posts.parquet").count()
    )
    extra_rule_pattern = regex.compile(
        r"\p{So}|(?i:n't|never (so|this))|\b\p{Lu}{2,}\b"
    )
    differing_texts = [
        row.clean_content for row in scored_rows if row.sentiment_score != row.core
    ]
    assert differing_texts and all(
        extra_rule_pattern.search(text) for text in differing_texts
    )
    for row in scored_rows:
        total_share = row.positive_share + row.neutral_share + row.negative_share
        assert -1 <= row.sentiment_score <= 1
        assert total_share == pytest.approx(
            1 if row.clean_content.strip() else 0, abs=0.002
        )


def test_tsv_lexicon_includes_default_modifiers(spark, tmp_path):
    path = tmp_path / "words.txt"
    path.write_text(
        'Good\t1.0\t0.5\t[1, 1]\ngood\t3.0\n:")\t1.0\nvery\t0.3\nno number\n\n'
    )
    expected = {
        "not very good": normalize_score(2.293 * -0.74),
        ':")': normalize_score(1),
    }
    assert (
        score_texts(spark, RuleScorer(read_lexicon(spark, str(path))), expected)
        == expected
    )


def test_starter_lexicon_has_unique_tokens(spark):
    lexicon = build_starter_lexicon(spark)
    assert lexicon.count() == lexicon.select("token").distinct().count()
    assert score_texts(spark, RuleScorer(lexicon), ["good"]) == {
        "good": normalize_score(2)
    }


def test_lexicon_gaps_count_rows_not_occurrences(spark, lexicon):
    texts = ["very zesty zesty", "zesty and good", "snazzy", "", "snazzy"]
    posts = silver(spark, [make_post(None, clean_content=text) for text in texts])
    assert_rows_equal(
        lexicon_gaps(posts, lexicon), [("snazzy", 1, 2, 2), ("zesty", 2, 1, 2)]
    )
