"""Vocabulary files and small document tables for the corpus tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    """The path of a tokenizer's file by its name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture
def documents(spark):
    """A table of documents from ``(id, text)`` pairs, with columns that operators must not trip over."""

    def build(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, id long, found string, piece int"
        full = [(i, t, None, None, None if t is None else len(t), 7, "x", 3) for i, t in rows]
        return spark.createDataFrame(full, schema)

    return build
