"""Search lists that stop reading the catalogue as soon as they are full."""

from __future__ import annotations

import pytest
from library_rows import bib_id, item_id, meta
from shelfwise.operators import discovery
from shelfwise.operators.discovery import highest_numbered_first, new_titles_ranked
from shelfwise.sources.library import load_library

TABLES = ("bib_record", "record_metadata", "bib_record_item_record_link", "item_record", "subfield")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parts_give_the_same_lists_as_the_whole_catalogue(spark, data_dir, folder):
    lib = load_library(spark, str(data_dir / folder), TABLES)
    whole = new_titles_ranked(lib).collect()
    assert sorted(new_titles_ranked(lib, at_once=20).collect()) == sorted(whole) != []


def test_parts_hold_every_title_once(spark, data_dir):
    lib = load_library(spark, str(data_dir / "sf0.01"), TABLES)
    parts = [{r.record_id for r in titles.collect()} for _, titles in highest_numbered_first(lib, 10)]
    everything = {r.record_id for r in lib.bib_record.select("record_id").collect()}
    assert len(parts) == 3 and sum(map(len, parts)) == len(everything) and set().union(*parts) == everything
    assert all(min(high) > max(low) for high, low in zip(parts, parts[1:]))


def test_reading_stops_when_the_lists_are_full(spark, tables, monkeypatch):
    books = range(1, 401)
    lib = tables(
        record_metadata=[meta("b", i) for i in books] + [meta("i", i) for i in books],
        bib_record=[{"record_id": bib_id(i), "language_code": "eng", "bcode2": "l" if i > 3 else "o"} for i in books],
        item_record=[{"id": item_id(i), "record_id": item_id(i), "location_code": "x"} for i in books],
        bib_record_item_record_link=[
            {"bib_record_id": bib_id(i), "item_record_id": item_id(i), "items_display_order": 0, "bibs_display_order": 0}
            for i in books
        ],
        subfield=[{"record_id": bib_id(i), "marc_tag": t, "tag": a, "content": c}
                  for i in books for t, a, c in (("020", "a", f"isbn {i}"), ("260", "c", "c2014."))],
    )
    read = []
    classify = discovery.classified_titles

    def seen(part, wanting, years, titles):
        read.append(([c.slug for c in wanting], part.subfield))
        return classify(part, wanting, years, titles=titles)

    monkeypatch.setattr(discovery, "classified_titles", seen)
    large = [c for c in discovery.DEFAULT_CATEGORIES if c.slug in ("large-type-books", "graphic-novels")]
    found = new_titles_ranked(lib, "isbn", large[:1], k=5, at_once=5)
    assert [(r.rank, r.bib_num, r.identifier) for r in found.orderBy("rank").collect()] == [
        (i + 1, 400 - i, f"isbn {400 - i}") for i in range(5)
    ]
    assert len(read) == 1 and read[0][1].count() < 50
    assert "PushedFilters" in (plan := read[0][1]._jdf.queryExecution().executedPlan().toString())
    assert "GreaterThanOrEqual(record_id" in plan

    read.clear()
    both = new_titles_ranked(lib, "isbn", large, k=5, at_once=5).collect()
    assert sorted(r.bib_num for r in both if r.category == "graphic-novels") == [1, 2, 3]
    assert len(read) > 2 and read[-1][0] == ["graphic-novels"]
