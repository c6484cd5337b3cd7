"""Expected loans of every title in a coming month, learned from the month before.

A title's loans follow from how often it was borrowed of late and from how many copies it has. How much
each counts is fitted by least squares to the last full month, for which both figures and outcome are known.
Nothing dated in the forecast month or later is read, so a past month can be forecast to judge the method.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.config import SNAPSHOT_DAY
from shelfwise.functions.dates import day_bounds
from shelfwise.operators.records import primary_links
from shelfwise.session import materialize
from shelfwise.sources.library import Library

#: Days whose loans give a title's present rate.
RECENT_DAYS = 90
#: Days in which a title's first loan is looked for. One that was never lent before is new, and its rate counts from then.
KNOWN_DAYS = 365
#: A new title's rate is taken over at least so many days.
LEAST_DAYS = 15


def month_before(month: date) -> date:
    """The first day of the month before the one that begins on ``month``."""
    return (month - timedelta(days=1)).replace(day=1)


def daily_loans(lib: Library, first: date, end: date) -> DataFrame:
    """``bib_record_id, day, loans``: the loans made of each title from ``first`` until before ``end``."""
    bounds = day_bounds(first)[0], day_bounds(end)[0]
    past, current = (
        lib.between(name, "checkout_gmt", *bounds).select("id", "item_record_id", F.to_date("checkout_gmt").alias("day"))
        for name in ("loan_history", "checkout")
    )
    copies = past.unionByName(current).dropDuplicates(["id"]).groupBy("item_record_id", "day").agg(F.count("*").alias("n"))
    return copies.join(primary_links(lib).distinct(), "item_record_id").groupBy("bib_record_id", "day").agg(F.sum("n").alias("loans"))


def title_figures(lib: Library, daily: DataFrame, month: date) -> DataFrame:
    """What is known of each title when ``month`` begins: ``previous_loans``, ``rate`` and ``copies``.

    ``rate`` is the number of loans in 30 days. Titles and copies that were created later are left out.
    """
    created = lib.record_metadata.filter(F.col("creation_date_gmt") < F.lit(day_bounds(month)[0]))
    titles = created.filter("record_type_code = 'b'").select(F.col("id").alias("bib_record_id"))
    titles = titles.join(lib.bib_record.select(F.col("record_id").alias("bib_record_id")), "bib_record_id", "left_semi")
    items = created.filter("record_type_code = 'i'").select(F.col("id").alias("item_record_id"))
    copies = primary_links(lib).distinct().join(items, "item_record_id", "left_semi")
    copies = copies.groupBy("bib_record_id").agg(F.count("*").alias("copies"))

    age = F.datediff(F.lit(month), "day")
    recent = daily.filter((age > 0) & (age <= KNOWN_DAYS)).groupBy("bib_record_id").agg(
        F.sum(F.when(F.col("day") >= F.lit(month_before(month)), F.col("loans"))).alias("previous_loans"),
        (30 * F.sum(F.when(age <= RECENT_DAYS, F.col("loans"))) / F.greatest(F.lit(LEAST_DAYS), F.least(F.lit(RECENT_DAYS), F.max(age)))).alias("rate"),
    )
    known = titles.join(recent, "bib_record_id", "left").join(copies, "bib_record_id", "left")
    return known.fillna(0, ["previous_loans", "rate", "copies"])


def loan_forecast(lib: Library, month: date = SNAPSHOT_DAY.replace(day=1)) -> DataFrame:
    """``bib_record_id, previous_loans, expected_loans`` of every title that existed when ``month`` (its first day) begins.

    Without titles to learn from, a title is expected to be borrowed at its present rate.
    """
    before = month_before(month)
    daily = materialize(daily_loans(lib, before - timedelta(days=KNOWN_DAYS), month))
    outcome = daily.filter(F.col("day") >= F.lit(before)).groupBy("bib_record_id").agg(F.sum("loans").alias("loans"))
    past = title_figures(lib, daily, before).join(outcome, "bib_record_id", "left").fillna(0, ["loans"])
    past = materialize(past)
    expected = F.col("rate")
    if not past.isEmpty():
        inputs = VectorAssembler(inputCols=["rate", "copies"], outputCol="figures").transform(past)
        fitted = LinearRegression(featuresCol="figures", labelCol="loans").fit(inputs)
        rate, copies = fitted.coefficients
        expected = fitted.intercept + float(rate) * F.col("rate") + float(copies) * F.col("copies")
    return title_figures(lib, daily, month).select(
        "bib_record_id", "previous_loans", F.greatest(F.lit(0.0), expected).alias("expected_loans")
    )
