"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from shelfwise.plans import jobs, reports
from shelfwise.plans.oracles import oracle_queries
from shelfwise.sources.schema import TABLE_SCHEMAS

SQL = oracle_queries()
NAMES = sorted(n for n in SQL if hasattr(reports, n) or hasattr(jobs, n))


def _function(name):
    return getattr(reports, name, None) or getattr(jobs, name)


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(sorted(map(str, v)))
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = data_dir / request.param
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield str(path), con
    con.close()


def test_every_sql_file_names_a_query():
    # These are embedded by other statements.
    helpers = {"category_config", "copy_properties"}
    assert set(SQL) - set(NAMES) == helpers
