"""Tests for the corpus queries and pipeline on sample and empty tables."""

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from moodlake.llm import queries
from moodlake.llm.frames import Steps
from moodlake.sources.tables import get_table_path
from tests.compare import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)


def column(data_dir: str, table_name: str, column_name: str) -> list:
    """Return a column's values, sorted by the table's first column."""
    arrow_table = pq.read_table(get_table_path(data_dir, table_name))
    return arrow_table.sort_by(arrow_table.column_names[0])[column_name].to_pylist()


def sha256(data) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample):
    return column(sample, "documents", "text")


def test_repeated_substrings(spark, sample, texts):
    expected = brute_force.remove_duplicate_substrings(texts, 100)
    actual = collect_sorted(queries.repeated_substrings(spark, sample))
    assert [
        (row.n_bytes - row.n_removed, row.n_spans, row.kept_sha256) for row in actual
    ] == [
        (len(kept_bytes), len(spans), sha256(kept_bytes))
        for kept_bytes, spans in expected
    ]


def test_near_duplicates(spark, sample, texts):
    actual = collect_sorted(queries.near_duplicates(spark, sample))
    assert [row.component_id for row in actual] == brute_force.find_jaccard_components(
        texts
    )
    assert [row.n_shingles for row in actual] == [
        len(brute_force.get_shingles(t)) for t in texts
    ]


def test_token_digests_and_checksums(spark, sample, texts, ranks_path):
    encoding = brute_force.load_tiktoken_encoding(ranks_path)
    ids = [np.array([*encoding.encode_ordinary(text), 1], "<u4") for text in texts]
    assert [
        row[1:] for row in collect_sorted(queries.token_round_trip(spark, sample))
    ] == [
        (len(token_ids) - 1, sha256(token_ids[:-1]), sha256(text.encode()))
        for token_ids, text in zip(ids, texts)
    ]
    pieces = queries.packed_pieces(spark, sample).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids))
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )


def test_page_texts_extracts_article_content(spark, data_dir):
    def extract_article_text(page: str | None) -> str:
        article_html = "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
        blocks = re.split("</?(?:p|h1|br)>", article_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    actual = collect_sorted(queries.page_texts(spark, data_dir), "page_id")
    assert [row.text for row in actual] == list(
        map(extract_article_text, column(data_dir, "pages", "html"))
    )


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir):
    docs = queries.read_corpus_table(spark, data_dir, "documents").dropna()
    held_out = (
        queries.document_languages(spark, data_dir)
        .where("held_out")
        .join(docs, "doc_id")
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out.collect()]) >= 0.99


def test_quality_rules_match_labels_without_python_udfs(spark, sample):
    verdicts = queries.quality_verdicts(spark, sample)
    labels = queries.read_corpus_table(spark, sample, "labels")
    rows = verdicts.where("NOT base_failed").join(labels, "doc_id").toPandas()
    assert (rows.kept == rows.quality).mean() >= 0.99
    assert not re.search("Python|Arrow", get_physical_plan(verdicts))


@pytest.fixture(scope="module")
def empty_dir(sample, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "embeddings", "pages"):
        pq.write_table(
            pq.read_table(get_table_path(sample, name))[:0],
            get_table_path(output_dir, name),
        )
    return output_dir


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.embedding_duplicates,
        queries.document_languages,
        queries.token_round_trip,
        queries.page_texts,
    ],
    ids=lambda query: query.__name__,
)
def test_query_on_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_each_pipeline_stage_produces_expected_output(spark):
    notice = "This notice is on many of the pages."
    passage = generate_text("passage", 60)
    texts = [
        f"{generate_text(0, 200)}\n{notice}",
        "too short",
        None,
        f"{notice}!\n{generate_text(3, 200)} {passage}",
        f"{generate_text(0, 200)} and a few words more",
        f"{passage}|{generate_text(5, 200)}",
        f"{generate_text(0, 200)}\n{notice}",
    ]
    input_docs = docs = with_conflicting_columns(documents(spark, texts))
    doc_ids_by_stage = []
    with Steps(spark) as steps:
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = steps.table(stage(spark, docs, "unused"), name)
            assert docs.dtypes == input_docs.dtypes
            doc_ids_by_stage.append([row.doc_id for row in collect_sorted(docs)])
        actual = [(row.text, row.n_chars) for row in collect_sorted(docs)]
        pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "unused").collect()
    assert doc_ids_by_stage == [[0, 3, 4, 5, 6], [0, 3, 4, 5], [0, 3, 5], [0, 3, 5]]
    expected_texts = [
        texts[0],
        f"{generate_text(3, 200)} {passage}",
        f"|{generate_text(5, 200)}",
    ]
    assert actual == [(text, len(text)) for text in expected_texts]
    assert {piece.doc_id for piece in pieces} == {0, 3, 5}


def test_duplicate_document_with_short_lines_is_not_packed(spark, tmp_path):
    text = (
        f"{generate_text(0, 100)}\nThe end.\n\n{generate_text(1, 100)}\nAdvertisement"
    )
    docs = documents(spark, [text, text, generate_text(2, 200)])
    docs.write.parquet(get_table_path(str(tmp_path), "documents"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {0, 2}
