"""Jobs that write files, keep state or stream: read their output back."""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET
from datetime import datetime
from pathlib import Path

import pytest
from library_rows import bib_id, item_id, meta, patron_id, utc
from pyspark.sql import functions as F

from shelfwise.operators import holds
from shelfwise.plans import jobs, reports
from shelfwise.sinks.files import read_named_files
from shelfwise.sources.library import load_library
from shelfwise.streaming.hold_digests import delivered_lines, start_hold_digest_stream


def _files(folder: Path) -> dict[str, list[str]]:
    out = {}
    for part in sorted(folder.glob("file=*/part-*")):
        out[part.parent.name[len("file="):]] = part.read_text(encoding="utf-8").split("\n")[:-1]
    return out


def test_notice_files(spark, data_dir, tmp_path):
    src = str(data_dir / "sf0.01")
    lines = jobs.circulation_notice_files(spark, src, str(tmp_path))
    files = _files(tmp_path)
    assert sorted(files) == sorted(
        ["holds063014.txt", "renew063014.txt"] + [f"overdue063014_{w}.txt" for w in range(1, 8)]
    )
    overdue = reports.overdue_notices(spark, src).collect()
    for w in range(1, 8):
        body = files[f"overdue063014_{w}.txt"]
        assert body[0].startswith("patron_no|item_barcode|title")
        assert len(body) - 1 == sum(1 for r in overdue if r.week == w)
        assert [x.split("|")[0] for x in body[1:]] == sorted(x.split("|")[0] for x in body[1:])
        for x in body[1:]:
            assert len(x.split("|")[5].split(".")[1]) == 2
    pickup = files["holds063014.txt"]
    assert pickup[0] == "title|last_update|item_no|patron_no|pickup_location"
    assert len(pickup) - 1 == reports.pickup_notices(spark, src).count()
    assert lines.count() == sum(len(v) for v in files.values())


def test_quoted_csv_round_trip(spark, tables, tmp_path):
    # A made-up title with a quote, a tab and a pipe, to check the writer escapes them.
    tables(
        record_metadata=[meta("p", 1), meta("i", 1), meta("b", 1)],
        item_record=[{"id": item_id(1), "record_id": item_id(1), "location_code": 'a"b'}],
        bib_record=[{"record_id": bib_id(1), "language_code": "eng"}],
        bib_record_item_record_link=[
            {"bib_record_id": bib_id(1), "item_record_id": item_id(1), "items_display_order": 0, "bibs_display_order": 0}
        ],
        subfield=[{"record_id": bib_id(1), "marc_tag": "092", "tag": "a", "content": 'F "Q"\tx|y'}],
        checkout=[{"id": 1, "patron_record_id": patron_id(1), "item_record_id": item_id(1), "checkout_gmt": utc(2014, 6, 30, 13, 5)}],
    )
    src = str(tmp_path)
    out = tmp_path / "out"
    jobs.daily_checkout_export(spark, src, str(out))
    (part,) = list(out.glob("file=checkouts_20140630.csv/part-*"))
    text = part.read_text(encoding="utf-8")
    assert text.startswith('"RECORD #(PATRON)","OUT DATE","LOCATION"')
    back = spark.read.option("header", True).option("escape", '"').csv(str(part))
    row = back.first()
    assert row["CALL #(BIBLIO)"] == 'F "Q"\tx|y'
    assert row["OUT DATE"] == "06-30-2014 01:05"
    assert row["LOCATION"] == 'a"b'
    assert row["LCCN"] is None or row["LCCN"] == ""


def test_feed_documents_parse(spark, data_dir, tmp_path):
    src = str(data_dir / "sf0.01")
    items = jobs.new_title_rss_feeds(spark, src, str(tmp_path), built_at=datetime(2014, 6, 30, 12))
    files = _files(tmp_path)
    assert len(files) == 29
    by_cat = {}
    for r in items.collect():
        by_cat.setdefault(r.category, []).append(r)
    for name, body in files.items():
        root = ET.fromstring("\n".join(body).encode("utf-8"))
        channel = root.find("channel")
        assert channel.find("title").text.startswith("New ")
        entries = channel.findall("item")
        want = sorted(by_cat.get(name[:-4], []), key=lambda r: r.position)
        assert [e.find("title").text for e in entries] == [r.title for r in want]
        assert [e.find("description").text for e in entries] == [r.description for r in want]


def test_gallery_documents_parse(spark, data_dir, tmp_path):
    src = str(data_dir / "sf0.01")
    jobs.cover_gallery_files(spark, src, str(tmp_path))
    files = _files(tmp_path)
    assert len(files) == 29
    gallery = reports.cover_gallery(spark, src).collect()
    for name, body in files.items():
        objects = json.loads("\n".join(body))
        want = sorted(((r.title, r.img_link, r.link) for r in gallery if r.category == name[:-5]), key=repr)
        assert sorted(((o["title"], o["img_link"], o["link"]) for o in objects), key=repr) == want
        assert all(set(o) == {"title", "img_link", "link"} for o in objects)


def test_search_list_files(spark, data_dir, tmp_path):
    src = str(data_dir / "sf0.001")
    lists = {r.category: r.search_list for r in jobs.new_title_search_lists(spark, src, str(tmp_path)).collect()}
    files = _files(tmp_path)
    assert {k[:-4]: (v[0] if v else "") for k, v in files.items()} == lists
    assert len(lists) == 20
    for k, v in files.items():
        assert len(v) <= 1


def test_hold_limit_history_rerun_replaces_day(spark, data_dir, tmp_path):
    src = str(data_dir / "sf0.001")
    first = jobs.hold_limit_snapshot(spark, src, str(tmp_path)).collect()
    again = jobs.hold_limit_snapshot(spark, src, str(tmp_path)).collect()
    assert sorted(first) == sorted(again)
    assert spark.read.parquet(str(tmp_path / "max_holds")).count() == 1


def test_holdings_parts_concatenate_to_one_file(spark, data_dir, tmp_path):
    src = str(data_dir / "sf0.001")
    rows = jobs.holdings_export(spark, src, str(tmp_path)).count()
    parts = sorted((tmp_path / "holdings_20140630.txt").glob("part-*"))
    text = "".join(p.read_text(encoding="utf-8") for p in parts).split("\n")[:-1]
    assert text[0] == "itemid\tisbn\tbibrecordcallno\tbibrecordid\ttitle"
    assert len(text) - 1 == rows


def test_confirmation_runs_split_at_any_cursor(spark, data_dir, tmp_path):
    src = str(data_dir / "sf0.01")
    state = str(tmp_path / "state")
    jobs.save_cursor(spark, state, datetime(2014, 6, 23))
    first = jobs.run_hold_confirmations(spark, src, state).collect()
    assert jobs.run_hold_confirmations(spark, src, state).collect() == []
    one_run = sorted(first)
    assert one_run == sorted(reports.hold_digests(spark, src).collect())
    # Two runs split at a cursor in the middle deliver the same lines as one.
    lib = load_library(spark, src)
    split = datetime(2014, 6, 27, 12)
    part_a = holds.digest_lines(holds.new_holds(lib, datetime(2014, 6, 23))).filter(F.col("t") <= F.lit(split))
    part_b = holds.digest_lines(holds.new_holds(lib, split))
    whole = holds.digest_lines(holds.new_holds(lib, datetime(2014, 6, 23)))
    assert sorted(part_a.unionByName(part_b).collect()) == sorted(whole.collect())


def test_missing_cursor_stops_the_run(spark, data_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.run_hold_confirmations(spark, str(data_dir / "sf0.001"), str(tmp_path / "none"))


def test_stream_delivers_each_line_once_across_restarts(spark, data_dir, tmp_path):
    src = str(data_dir / "sf0.01")
    holds_df = spark.read.parquet(f"{src}/holds.parquet")
    ids = [r.id for r in holds_df.select("id").distinct().orderBy("id").collect()]
    cut = ids[len(ids) // 2]
    landing = tmp_path / "landing"
    holds_df.filter(F.col("id") <= cut).write.parquet(str(landing / "a"))
    lib = load_library(
        spark, src, ("subfield_view", "record_metadata", "bib_record_item_record_link", "subfield", "varfield")
    )
    outbox, checkpoint = str(tmp_path / "outbox"), str(tmp_path / "checkpoint")
    start_hold_digest_stream(spark, f"{landing}/*", lib, outbox, checkpoint).awaitTermination()
    # Restart with the rest, plus a redelivery of rows already seen.
    holds_df.filter(F.col("id") > cut).write.parquet(str(landing / "b"))
    holds_df.filter(F.col("id") <= cut).limit(50).write.parquet(str(landing / "c"))
    start_hold_digest_stream(spark, f"{landing}/*", lib, outbox, checkpoint).awaitTermination()
    got = delivered_lines(spark, outbox)
    assert got.count() == got.distinct().count()
    want = holds.digest_lines(holds.new_holds(load_library(spark, src), datetime(2014, 6, 23)))
    want = want.select("email", "bib_num", "t", "title").distinct()
    assert sorted(got.collect()) == sorted(want.collect())


def test_stream_with_late_tolerance_bounds_state_and_keeps_lines(spark, data_dir, tmp_path):
    src = str(data_dir / "sf0.001")
    landing = tmp_path / "landing"
    spark.read.parquet(f"{src}/holds.parquet").write.parquet(str(landing / "a"))
    lib = load_library(
        spark, src, ("subfield_view", "record_metadata", "bib_record_item_record_link", "subfield", "varfield")
    )
    outbox = str(tmp_path / "outbox")
    start_hold_digest_stream(
        spark, f"{landing}/*", lib, outbox, str(tmp_path / "checkpoint"), late_tolerance="30 days"
    ).awaitTermination()
    got = delivered_lines(spark, outbox)
    want = holds.digest_lines(holds.new_holds(load_library(spark, src), datetime(2014, 6, 23)))
    assert sorted(got.collect()) == sorted(want.select("email", "bib_num", "t", "title").distinct().collect())


def test_stream_replay_of_an_uncommitted_batch_adds_nothing(spark, data_dir, tmp_path):
    src = str(data_dir / "sf0.001")
    landing = tmp_path / "landing"
    holds_df = spark.read.parquet(f"{src}/holds.parquet")
    holds_df.write.parquet(str(landing / "a"))
    lib = load_library(
        spark, src, ("subfield_view", "record_metadata", "bib_record_item_record_link", "subfield", "varfield")
    )
    outbox, checkpoint = str(tmp_path / "outbox"), tmp_path / "checkpoint"
    start_hold_digest_stream(spark, f"{landing}/*", lib, outbox, str(checkpoint)).awaitTermination()
    before = sorted(delivered_lines(spark, outbox).collect())
    # Simulate a crash after the outbox write but before the batch commit:
    # drop the last commit marker (made by this test's run) and restart.
    commits = sorted((checkpoint / "commits").iterdir(), key=lambda p: int(p.name) if p.name.isdigit() else -1)
    last = [p for p in commits if p.name.isdigit()][-1]
    last.unlink()
    checksum = last.parent / f".{last.name}.crc"
    if checksum.exists():
        checksum.unlink()
    start_hold_digest_stream(spark, f"{landing}/*", lib, outbox, str(checkpoint)).awaitTermination()
    after = sorted(delivered_lines(spark, outbox).collect())
    assert after == before and len(after) == len(set(after))


def test_confirmation_rerun_after_lost_cursor_rewrites_same_digests(spark, data_dir, tmp_path):
    src = str(data_dir / "sf0.001")
    state = tmp_path / "state"
    jobs.save_cursor(spark, str(state), datetime(2014, 6, 23))
    first = sorted(jobs.run_hold_confirmations(spark, src, str(state)).collect())
    # Simulate a failure before the cursor save: remove the newest cursor entry
    # this test's run appended, then run again from the old cursor.
    entries = sorted((state / "cursor").glob("part-*"), key=lambda p: p.stat().st_mtime)
    entries[-1].unlink()
    again = sorted(jobs.run_hold_confirmations(spark, src, str(state)).collect())
    assert again == first
    outbox = spark.read.parquet(str(state / "outbox"))
    assert outbox.count() == len(first)


def test_fetch_asks_each_missing_url_once_and_appends_answers(spark, data_dir, tmp_path):
    src = str(data_dir / "sf0.001")
    asked = tmp_path / "asked"
    asked.mkdir()

    def stub(url: str):
        # Made-up provider answers for the test; each call leaves a marker file.
        (asked / str(abs(hash(url)))).write_text(url)
        return (200, "image/gif", b"x" * 200) if "sc.gif" in url else None

    attempts = jobs.fetch_responses(spark, src, str(tmp_path / "out"), fetcher=stub).collect()
    urls = [a.url for a in attempts]
    assert len(urls) == len(set(urls))
    cached = {r.url for r in spark.read.parquet(f"{src}/responses.parquet").select("url").collect()}
    assert not set(urls) & cached
    assert sorted(p.read_text() for p in asked.iterdir()) == sorted(urls)
    appended = spark.read.parquet(str(tmp_path / "out" / "responses")).collect()
    assert sorted(r.url for r in appended) == sorted(u for u in urls if "sc.gif" in u)
    assert all(r.status_code == 200 and len(r.body) == 200 for r in appended)


def test_shelf_usage_file_has_loans_and_copies_per_location(spark, tables, tmp_path):
    shelves = {1: "afnw", 2: "afnw", 3: "jfic"}
    tables(
        item_record=[{"id": item_id(i), "record_id": item_id(i), "location_code": shelf} for i, shelf in shelves.items()],
        checkout=[{"id": i, "patron_record_id": 1, "item_record_id": item_id(i), "checkout_gmt": utc(2014, 6, 1)} for i in (1, 3)],
    )
    jobs.location_utilization(spark, str(tmp_path), str(tmp_path / "out"))
    (part,) = (tmp_path / "out").glob("file=percent_out.csv/part-*")
    assert part.read_text(encoding="utf-8") == "afnw,1,afnw,2\njfic,1,jfic,1\n"
