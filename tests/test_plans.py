"""Physical plans: no pair-producing joins, Python only where documents are parsed,
and scans that do not multiply with the number of categories."""

from __future__ import annotations

import re

import pytest

from shelfwise.operators import discovery
from shelfwise.operators.categories import DEFAULT_CATEGORIES
from shelfwise.plans import reports
from shelfwise.sources.library import load_library

QUERIES = [
    "location_utilization",
    "overdue_notices",
    "courtesy_notices",
    "overdue_notice_backfill",
    "pickup_notices",
    "daily_checkout_export",
    "holdings_export",
    "bib_categories",
    "new_titles_by_isbn",
    "new_title_feed",
    "new_holds",
    "hold_digests",
    "per_bib_attributes",
    "cover_links",
    "resolved_summaries",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_or_nested_loop_joins(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, str(data_dir / "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan


@pytest.mark.parametrize("name", [q for q in QUERIES if q != "resolved_summaries"])
def test_no_python_in_relational_queries(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, str(data_dir / "sf0.001")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_summary_parsing_is_the_only_python_step(spark, data_dir):
    plan = _plan(reports.resolved_summaries(spark, str(data_dir / "sf0.001")))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def _scans(plan: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan))


def test_scans_do_not_grow_with_categories(spark, data_dir):
    lib = load_library(spark, str(data_dir / "sf0.001"))
    few = [c for c in DEFAULT_CATEGORIES if c.feed_days][:3]
    plan_all = _plan(discovery.new_title_feed(lib))
    plan_few = _plan(discovery.new_title_feed(lib, categories=few))
    for table in ("subfield", "item_record", "bib_record"):
        assert _scans(plan_all, table) == _scans(plan_few, table)
    assert _scans(plan_all, "subfield") <= 2


def test_date_windows_reach_the_scan(spark, data_dir):
    plan = _plan(reports.checkouts_on_day(spark, str(data_dir / "sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(checkout_gmt", plan)
    plan = _plan(reports.incremental_holds(spark, str(data_dir / "sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(placed_gmt", plan)
