"""Operators on tables without rows, and on repeated rows, null ids and columns with clashing names."""

from __future__ import annotations

import pytest
from llm_texts import ODD_TEXTS
from pyspark.sql import functions as F
from shelfwise.llm.main_text import extract_main_text
from shelfwise.llm.near_duplicates import keep_one_of_each_group
from shelfwise.llm.packing import cut_documents, pack_pieces
from shelfwise.llm.paragraph_sketch import compare_versions
from shelfwise.llm.personal_data import mask_personal_data, personal_data_spans
from shelfwise.llm.quality_classifier import TrainingPlan, quality_score, train
from shelfwise.llm.repetition import judge_repetition, keep_unrepetitive
from shelfwise.llm.sentence_pieces import encode_texts
from shelfwise.llm.token_counts import count_tokens
from shelfwise.llm.web_archive import read_archive, write_archive

PAGES = "page_id long, url string, html string, _html string, text string, digest string, payload string, n int"


def pieces(docs, vocabulary):
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        return encode_texts(docs, file.read())


def scored(docs, vocabulary):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    return docs.select("doc_id", quality_score(docs, train(docs, labels, TrainingPlan(epochs=1))).alias("score"))


OPERATORS = {
    "pieces": pieces,
    "repetition": lambda docs, _: judge_repetition(docs),
    "versions": lambda docs, _: compare_versions(docs.withColumn("other", F.col("text")), ["other"]),
    "personal data": lambda docs, _: personal_data_spans(docs),
    "masked": lambda docs, _: docs.select("doc_id", mask_personal_data(docs)),
    "tokens": lambda docs, vocabulary: count_tokens(docs, vocabulary("byte_bpe_50k.json")),
    "quality": scored,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result_and_no_rows_have_none(documents, vocabulary, name):
    assert OPERATORS[name](documents([]), vocabulary).isEmpty()
    rows = [*enumerate(ODD_TEXTS), *enumerate(ODD_TEXTS), (None, "no id"), (None, None)]
    found = OPERATORS[name](documents(rows), vocabulary).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in found) == sorted((i is None, i or 0) for i, _ in rows)
    by_id = {}
    for row in found:
        assert row.doc_id is None or by_id.setdefault(row.doc_id, row) == row


def test_filters_keep_clashing_columns_as_they_are(documents, vocabulary):
    docs = documents([(1, "some words " * 3), (2, " ".join(map(str, range(50))))])
    docs = docs.withColumns({c: F.lit("own") for c in ("_key", "_row", "_text", "_possible", "_bucket", "offset", "hub")})
    for kept in (keep_one_of_each_group(docs), keep_unrepetitive(docs)):
        assert kept.columns == docs.columns and {r._key + r._bucket + r.offset for r in kept.collect()} == {"ownownown"}
    cut = cut_documents(docs, vocabulary("word_bpe_49k.json")).withColumn("offset", F.lit("own"))
    assert {r.offset for r in pack_pieces(cut).collect()} != {"own"}


def test_pages_with_clashing_columns_and_repeated_rows(spark, tmp_path):
    page = "<article>some text</article>"
    rows = [(1, "http://h.example/", page), (1, "http://h.example/", page), (None, None, page), (2, "no address", None)]
    pages = spark.createDataFrame([(*r, "own", "own", "own", "own", 1) for r in rows], PAGES)
    assert sorted((r.page_id or 0, r.text) for r in extract_main_text(pages).collect()) == [
        (0, "some text"), (1, "some text"), (1, "some text"), (2, ""),
    ]
    archived = read_archive(spark, write_archive(pages, str(tmp_path / "full"), "2014-06-30T00:00:00Z")).collect()
    assert sorted((r.record_id or "", r.record_type) for r in archived) == [
        ("", "revisit"), ("1", "response"), ("1", "response"), ("2", "response"),
    ]
    empty = pages.limit(0)
    assert extract_main_text(empty).isEmpty()
    assert read_archive(spark, write_archive(empty, str(tmp_path / "none"), "2014-06-30T00:00:00Z")).isEmpty()
