"""Tests for text quality metrics, quantile sketches and adaptive outlier thresholds."""

import numpy as np
import pytest

from moodlake.llm import quality, quantile_sketch
from tests.builders import table
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 3, 1701).tolist()
    rows = [("all", n % 7, value) for n, value in enumerate([*values, None])]
    df = table(spark, "g string, part int, v double", rows)
    sketches_df = quantile_sketch.sketch(df, ["g", "part"], "v")
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99, "top": 1.0}
    actual = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(sketches_df, ["g"]), ["g"], quantiles
    ).first()
    expected = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert actual["count"] == len(values)
    assert list(actual[2:]) == pytest.approx(
        expected, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_counts_match_brute_force_on_edge_case_texts(spark):
    texts = [
        *(
            None,
            "",
            " \n\t",
            "a",
            "a a a a",
            "a b c a b c d",
            "a\xa0b\x0bc\x1fd",
            "#*$%&|<>😀 é",
        ),
        *(
            "x\n\n \n \nx\nx \nx\r\nx",
            "ab c d a bc d",
            "go " * 100_000,
            generate_text(1, 30_000, "a b c"),
        ),
        *(generate_text(2, 49), generate_text(2, 50), generate_text(2, 50)),
    ]
    docs_df = documents(spark, texts, ids=[*range(len(texts) - 2), None, None])
    for row, text in zip(
        collect_sorted(quality.assess_quality(docs_df)), texts, strict=True
    ):
        assert brute_force.text_counts(text).items() <= row.asDict().items()
        assert row.kept == (not row.base_failed)


def test_applies_outlier_thresholds_per_group(spark):
    def make_symbol_text(seed: int) -> str:
        return generate_text(seed, 90).replace("a ", "a % ")

    groups = {
        ("en", "news"): [
            *(generate_text(n, 90) for n in range(40)),
            make_symbol_text(0),
            generate_text(0, 90).upper(),
        ],
        ("en", "sums"): [make_symbol_text(n) for n in range(30)],
        ("en", "tiny"): [generate_text(7, 90), make_symbol_text(7), "too short"],
        (None, None): [
            generate_text(n, 90, "schlacht brunst kraft") for n in range(30)
        ],
    }
    langs, sources, texts = zip(
        *((*key, text) for key in groups for text in groups[key])
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts, lang=langs, source=sources)
    )
    filtered_df = quality.filter_quality(docs_df, tolerance=5)
    assert filtered_df.columns == docs_df.columns
    assert set(range(len(texts))) - {row.doc_id for row in filtered_df.collect()} == {
        40,
        41,
        73,
        74,
    }
