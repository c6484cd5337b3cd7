"""Column functions on hand-made values, including the odd ones."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions import dates, text
from shelfwise.functions.predicates import call_number_in, code_matches, published_in
from shelfwise.operators.enrichment import parse_summary


def one(spark, col, value, schema):
    return spark.createDataFrame([(value,)], f"v {schema}").select(col(F.col("v")).alias("r")).first()["r"]


def test_notice_and_digest_titles(spark):
    assert one(spark, text.notice_title, "Dune /", "string") == "Dune "
    assert one(spark, text.notice_title, "Dune :", "string") == "Dune :"
    assert one(spark, text.notice_title, "Dune //", "string") == "Dune "
    assert one(spark, text.digest_title, "  Dune : /", "string") == "Dune"
    assert one(spark, text.digest_title, "A.B. : c /.", "string") == "A.B. : c"
    assert one(spark, text.notice_title, None, "string") is None


def test_clean_identifier_and_barcode(spark):
    cases = {
        "080442957X (pbk.)": "080442957X",
        "978-0-1": "978",
        "08044x": "08044",
        " 9780000000001": "",
        "USD 25.00": "",
        "9780٣": "9780",
    }
    for raw, cleaned in cases.items():
        assert one(spark, text.clean_identifier, raw, "string") == cleaned
    assert one(spark, text.clean_barcode, "3 1232 01234 5678", "string") == "31232012345678"
    assert one(spark, text.clean_barcode, "a\tb c", "string") == "a\tbc"


def test_record_label_and_link(spark):
    df = spark.createDataFrame([("p", 1000042), ("b", None)], "t string, n int")
    got = [r[0] for r in df.select(text.record_label(F.col("t"), F.col("n"))).collect()]
    assert got == ["p1000042a", None]
    assert one(spark, text.catalogue_link, 1000007, "int") == "https://catalog.example.org/record/C__Rb1000007"


def test_display_title(spark):
    df = spark.createDataFrame(
        [("Dune", "Herbert"), ("Dune", ""), ("Dune", None), (None, "Herbert"), (None, None), ("Dune", " ")],
        "t string, a string",
    )
    got = [r[0] for r in df.select(text.display_title(F.col("t"), F.col("a"))).collect()]
    assert got == ["Dune / Herbert", "Dune", "Dune", "None / Herbert", None, "Dune /  "]
    got = [r[0] for r in df.select(text.display_title(F.col("t"), F.col("a"), null_title="None")).collect()]
    assert got[4] == "None"


def test_trim_summary_offsets(spark):
    link = "https://catalog.example.org/record/C__Rb1"
    at497 = "x" * 497 + " end"
    at498 = "x" * 498 + " end"
    long = ("word " * 400) + "last"
    df = spark.createDataFrame([(at497,), (at498,), (long,), ("nospace",)], "s string")
    got = [r[0] for r in df.select(text.trim_summary(F.col("s"), F.lit(link))).collect()]
    tail = f"... <a href='{link}'>read more</a>"
    assert got[0] == at497
    assert got[1] == "x" * 498 + tail
    assert got[2] == ("word " * 400)[:-1] + tail
    assert got[3] == "nospace"


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("2.345000"),), (Decimal("0.001250"),), (Decimal("-2.345000"),), (None,)],
        "v decimal(30,6)",
    )
    got = [r[0] for r in df.select(text.money(F.col("v"))).collect()]
    assert got == [Decimal("2.35"), Decimal("0.00"), Decimal("-2.35"), None]
    got = [r[0] for r in df.select(text.money_text(text.money(F.col("v")))).collect()]
    assert got == ["2.35", "0.00", "-2.35", None]


def test_twelve_hour_clock_without_marker(spark):
    df = spark.createDataFrame(
        [(datetime(2014, 6, 30, 13, 5),), (datetime(2014, 6, 30, 0, 5),)], "ts timestamp_ntz"
    )
    got = [r[0] for r in df.select(dates.format_minute(F.col("ts"))).collect()]
    assert got == ["06-30-2014 01:05", "06-30-2014 12:05"]


def test_recency_window(spark):
    from datetime import date

    as_of = date(2014, 6, 30)
    df = spark.createDataFrame(
        [(datetime(2014, 7, 1),), (datetime(2014, 6, 1),), (datetime(2014, 5, 31, 23, 59),), (None,)],
        "ts timestamp_ntz",
    )
    got = [r[0] for r in df.select(dates.within_days(F.col("ts"), as_of, 30)).collect()]
    assert got == [True, True, False, None]


def test_predicates(spark):
    df = spark.createDataFrame(
        [("791.4571 F",), ("791.4572 E",), ("791.4573",), ("92 X",), (None,)], "c string"
    )
    tv = [r[0] for r in df.select(call_number_in(F.col("c"), lo="791.4572", hi="791.4573")).collect()]
    assert tv == [False, True, False, False, None]
    locs = spark.createDataFrame([("MAIN",), ("main",), ("abdf",), (None,)], "l string")
    got = [r[0] for r in locs.select(code_matches(F.col("l"), equals=("main",), contains=("bdf",))).collect()]
    assert got == [False, True, True, None]
    years = spark.createDataFrame([("c2013.",), ("[2014?]",), ("120134",), ("2015",)], "d string")
    got = [r[0] for r in years.select(published_in(F.col("d"), (2013, 2014))).collect()]
    assert got == [True, True, True, False]


def test_parse_summary_documents():
    # Made-up provider documents for the test, including malformed ones.
    two = b"<r><Fld520><a>First</a></Fld520><x><Fld520><a>Second &amp; last</a></Fld520></x></r>"
    assert parse_summary(two) == "Second & last"
    stop = b"<r><Fld520><a>Kept</a></Fld520><Fld520/><Fld520><a>Never</a></Fld520></r>"
    assert parse_summary(stop) == "Kept"
    empty_child = b"<r><Fld520><a>Kept</a></Fld520><Fld520><a></a></Fld520></r>"
    assert parse_summary(empty_child) == "Kept"
    assert parse_summary(b"<r><Fld520><a>cut") == ""
    assert parse_summary(b"<r><Notes/></r>") == ""
    assert parse_summary(None) == ""
