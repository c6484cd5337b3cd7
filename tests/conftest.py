"""Shared fixtures: one local Spark session and libraries built from rows of dicts."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from library_rows import write_tables
from shelfwise.session import build_session
from shelfwise.sources.library import load_library
from shelfwise.sources.schema import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        app_name="shelfwise-tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(spark, tmp_path):
    """Build a library from keyword lists of row dicts and load it."""

    def build(**tables):
        return load_library(spark, write_tables(spark, tmp_path, **tables), tuple(TABLE_SCHEMAS))

    return build
