"""Runs without rows, reruns, and inputs that changed between two runs."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from library_rows import bib_id, meta, patron_id, utc, write_tables
from shelfwise.operators.enrichment import parse_summary
from shelfwise.plans import jobs, reports
from shelfwise.sinks.files import xml_escape
from shelfwise.sources.library import load_library
from shelfwise.streaming.hold_digests import delivered_lines, start_hold_digest_stream


def hold(number: int, placed: datetime, patron: int = 1, bib: int = 1) -> dict:
    return {
        "id": number, "patron_record_id": patron_id(patron), "record_id": bib_id(bib), "placed_gmt": placed,
        "is_ill": False, "is_frozen": False, "status": "0", "pickup_location_code": "main",
    }


def title(text: str, order: int = 0) -> dict:
    return {
        "record_id": bib_id(1), "field_type_code": "t", "marc_tag": "245", "tag": "a",
        "display_order": order, "content": text,
    }


#: A made-up address for the tests.
ADDRESS = {
    "record_id": patron_id(1), "record_type_code": "p", "field_type_code": "z", "content": "reader@example.org",
}


def test_a_first_run_without_new_holds_keeps_the_cursor(spark, tmp_path):
    source, state = write_tables(spark, tmp_path / "tables"), str(tmp_path / "state")
    jobs.save_cursor(spark, state, datetime(2014, 6, 23))
    assert jobs.run_hold_confirmations(spark, source, state).collect() == []
    assert jobs.read_cursor(spark, state) == datetime(2014, 6, 23)


def test_a_rerun_that_finds_nobody_clears_the_day(spark, tmp_path):
    day, out = date(2014, 6, 30), str(tmp_path / "out")
    many = [hold(i, utc(2014, 6, 1, 12)) for i in range(120)]
    full = write_tables(spark, tmp_path / "full", holds=many, patron_record=[{"id": patron_id(1), "ptype_code": 1}])
    empty = write_tables(spark, tmp_path / "empty")
    assert jobs.hold_limit_snapshot(spark, empty, str(tmp_path / "new"), day).collect() == []
    jobs.hold_limit_snapshot(spark, full, out, day)
    assert jobs.hold_limit_snapshot(spark, empty, out, day).collect() == []


def test_the_stream_prints_two_forms_of_a_title_once(spark, tmp_path):
    source = write_tables(
        spark, tmp_path / "tables", holds=[hold(1, utc(2014, 6, 25, 12))], subfield_view=[ADDRESS],
        record_metadata=[meta("b", 1), meta("p", 1)], subfield=[title("Dune /"), title("Dune :", 1)],
    )
    empty = write_tables(spark, tmp_path / "empty")
    for name, folder, lines in (("some", source, 1), ("none", empty, 0)):
        outbox = str(tmp_path / name / "outbox")
        start_hold_digest_stream(
            spark, f"{folder}/holds.parquet", load_library(spark, source), outbox, str(tmp_path / name / "checkpoint")
        ).awaitTermination()
        assert delivered_lines(spark, outbox).count() == lines


def test_a_column_lost_between_two_loads_stops_the_second(spark, tmp_path):
    source = write_tables(spark, tmp_path / "tables")
    holds = load_library(spark, source, ("holds",)).raw["holds"]
    spark.createDataFrame([], holds.drop("status").schema).write.mode("overwrite").parquet(f"{source}/holds.parquet")
    with pytest.raises(Exception, match="status"):
        load_library(spark, source, ("holds",))


def test_unreadable_summary_documents_are_empty():
    # Made-up documents: an unknown encoding, and one that breaks off.
    assert parse_summary(b'<?xml version="1.0" encoding="x-none"?><a><Fld520><a>t</a></Fld520></a>') == ""
    assert parse_summary(b"<a><Fld520><a>t</a>") == ""


def test_feeds_take_the_years_of_the_run(spark, tmp_path):
    bib = {"record_id": bib_id(1), "language_code": "eng", "bcode2": "a", "is_suppressed": False}
    published = {"record_id": bib_id(1), "field_type_code": "p", "marc_tag": "260", "tag": "c", "content": "2016."}
    source = write_tables(
        spark, tmp_path / "tables", subfield=[published],
        bib_record=[bib | {"cataloging_date_gmt": utc(2016, 5, 1)}],
    )
    assert reports.published_in_years(spark, source, years=(2015, 2016)).count() == 1
    assert reports.published_in_years(spark, source).count() == 0


def test_only_final_answers_are_kept_and_not_asked_again(spark, data_dir, tmp_path):
    source, out = str(data_dir / "sf0.001"), str(tmp_path / "out")

    # Made-up provider answers: small covers exist, everything else fails for now.
    def stub(url: str):
        return (200, "image/gif", b"x" * 200) if "sc.gif" in url else (503, None, b"")

    first = {r.url for r in jobs.fetch_responses(spark, source, out, fetcher=stub).collect()}
    second = {r.url for r in jobs.fetch_responses(spark, source, out, fetcher=stub).collect()}
    assert second == {url for url in first if "sc.gif" not in url}


def test_xml_text_has_no_forbidden_characters(spark):
    row = spark.createDataFrame([("a\x01b & c",)], "t string").select(xml_escape("t")).first()
    assert row[0] == "ab &amp; c"
