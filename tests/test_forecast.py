"""The loan forecast against what was really borrowed, and against rows that it must not know."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from library_rows import bib_id, item_id, meta, utc
from shelfwise.operators.forecast import daily_loans, loan_forecast
from shelfwise.sources.library import load_library

TABLES = ("bib_record", "record_metadata", "bib_record_item_record_link", "loan_history", "checkout")


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_is_closer_than_the_month_before(spark, data_dir, size):
    lib = load_library(spark, str(data_dir / size), TABLES)
    month = date(2014, 6, 1)
    made = daily_loans(lib, month, date(2014, 7, 1)).groupBy("bib_record_id").agg(F.sum("loans").alias("made"))
    judged = loan_forecast(lib, month).join(made, "bib_record_id", "left").fillna(0, ["made"])
    squares = [F.avg((F.col(c) - F.col("made")) ** 2) for c in ("expected_loans", "previous_loans")]
    forecast, naive = judged.agg(*squares).first()
    assert forecast <= 0.8 * naive


def rows(later: bool):
    """Three titles with a copy each; with ``later`` also loans and records of the month itself."""
    months = (3, 4, 5, 6) if later else (3, 4, 5)
    created = [meta(kind, n) | {"creation_date_gmt": utc(2014, 1, 1)} for kind in "bi" for n in (1, 2, 3)]
    created += [meta(kind, 4) | {"creation_date_gmt": utc(2014, 6, 1)} for kind in "bi"] * later
    loans = [
        {"id": 100 * month + 10 * n + k, "item_record_id": item_id(n), "checkout_gmt": utc(2014, month, 1 + k)}
        for month in months for n in (1, 2) for k in range(n * month)
    ]
    return {
        "record_metadata": created,
        "bib_record": [{"record_id": bib_id(n)} for n in (1, 2, 3, 4)],
        "bib_record_item_record_link": [
            {"bib_record_id": bib_id(n), "item_record_id": item_id(n), "bibs_display_order": 0} for n in (1, 2, 3, 4)
        ],
        "loan_history": loans + loans[:5],
        "checkout": loans[-1:],
    }


def test_the_month_itself_changes_nothing(tables):
    before, after = (sorted(tuple(r) for r in loan_forecast(tables(**rows(later))).collect()) for later in (False, True))
    assert before == after
    assert [r[:2] for r in before] == [(bib_id(1), 5), (bib_id(2), 10), (bib_id(3), 0)]
    assert all(r[2] >= 0 for r in before)


def test_no_titles_give_no_forecast(tables):
    assert loan_forecast(tables()).isEmpty()
