"""Hand-made tables for the edge cases of the reports."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from library_rows import bib_id, item_id, meta, patron_id, utc

from shelfwise.operators import categories, discovery, exports, holds, usage

AS_OF = date(2014, 6, 30)


def _loan(n, item, patron, due, **extra):
    row = {
        "id": n,
        "patron_record_id": patron_id(patron),
        "item_record_id": item_id(item),
        "checkout_gmt": utc(2014, 6, 1, 10),
        "due_gmt": due,
        "loanrule_code_num": 1,
        "renewal_count": 0,
    }
    row.update(extra)
    return row


def _hold(n, patron, record, placed=utc(2014, 6, 1), status="0", is_ill=False):
    return {
        "id": n,
        "patron_record_id": patron_id(patron),
        "record_id": record,
        "placed_gmt": placed,
        "is_ill": is_ill,
        "status": status,
        "pickup_location_code": "main",
    }


def _notice_library(tables, loans, hold_rows):
    return tables(
        record_metadata=[meta("p", 1), meta("i", 1), meta("i", 2), meta("i", 3), meta("b", 1), meta("b", 2), meta("b", 3)],
        patron_record=[{"id": patron_id(1), "ptype_code": 1, "owed_amt": Decimal("2.345000")}],
        item_record=[{"id": item_id(k), "record_id": item_id(k), "location_code": "afnw", "item_status_code": "-"} for k in (1, 2, 3)],
        bib_record_item_record_link=[
            {"bib_record_id": bib_id(k), "item_record_id": item_id(k), "items_display_order": 0, "bibs_display_order": 0}
            for k in (1, 2, 3)
        ],
        varfield=[
            {"id": 10 + k, "record_id": item_id(k), "varfield_type_code": "b", "occ_num": 0, "field_content": f"3 1232 {k}"}
            for k in (1, 2, 3)
        ],
        subfield=[{"record_id": bib_id(k), "marc_tag": "245", "tag": "a", "content": f"Title {k} /"} for k in (1, 2, 3)],
        checkout=loans,
        holds=hold_rows,
    )


def test_hold_limit_rules(tables):
    patrons = [
        {"id": patron_id(1), "ptype_code": 1},
        {"id": patron_id(2), "ptype_code": 1},
        {"id": patron_id(3), "ptype_code": 15},
        {"id": patron_id(4), "ptype_code": None},
    ]
    hold_rows = [_hold(k, 1, bib_id(1)) for k in range(14)] + [_hold(99, 1, bib_id(1), is_ill=True)]
    for p in (2, 3, 4):
        hold_rows += [_hold(p * 100 + k, p, bib_id(1), placed=utc(2014, 6, 20)) for k in range(15)]
    lib = tables(patron_record=patrons, holds=hold_rows)
    got = usage.patrons_at_hold_limit(lib, AS_OF).collect()
    assert [(r.patron_record_id, r.wait_time) for r in got] == [(patron_id(2), 10)]
    summary = usage.hold_limit_summary(lib, AS_OF).collect()
    assert [(r.patrons, r.avg_wait) for r in summary] == [(1, 10.0)]


def test_hold_limit_summary_on_empty_input(tables):
    lib = tables()
    assert [(r.patrons, r.avg_wait) for r in usage.hold_limit_summary(lib, AS_OF).collect()] == [(0, None)]


def test_categories_call_ranges_and_ungated_blu_rays(tables):
    items = {1: "jbdv", 2: "abdf", 3: "advdn", 4: "advdn", 5: "advdn", 6: "advdn"}
    calls = {3: "791.4571 F", 4: "791.4572 E", 5: "791.4573", 6: "92 X"}
    lib = tables(
        bib_record=[{"record_id": bib_id(k), "language_code": "eng", "bcode2": "g"} for k in items],
        item_record=[{"id": item_id(k), "record_id": item_id(k), "location_code": loc} for k, loc in items.items()],
        bib_record_item_record_link=[
            {"bib_record_id": bib_id(k), "item_record_id": item_id(k), "items_display_order": 0, "bibs_display_order": 0}
            for k in items
        ],
        subfield=[{"record_id": bib_id(k), "marc_tag": "092", "tag": "a", "content": c} for k, c in calls.items()],
    )
    got = {(r.category, r.bib_record_id): r.ungated for r in categories.bib_categories(lib).collect()}
    assert got[("blu-rays", bib_id(1))] is True
    assert got[("blu-rays", bib_id(2))] is False
    assert ("tv-series-dvds", bib_id(4)) in got
    assert ("tv-series-dvds", bib_id(3)) not in got and ("adult-nonfiction-dvds", bib_id(3)) not in got
    assert ("tv-series-dvds", bib_id(5)) not in got and ("adult-nonfiction-dvds", bib_id(5)) not in got
    assert ("adult-nonfiction-dvds", bib_id(6)) in got


def test_feed_gates_and_material_only_titles(tables):
    rm = [meta("b", k) for k in (1, 2, 3, 4, 5)]
    bibs = [
        {"record_id": bib_id(1), "bcode2": "g", "cataloging_date_gmt": utc(2005, 1, 1)},  # jbd: ungated
        {"record_id": bib_id(2), "bcode2": "g", "cataloging_date_gmt": utc(2005, 1, 1)},  # abd: gated out
        {"record_id": bib_id(3), "bcode2": "l", "cataloging_date_gmt": utc(2014, 7, 1)},  # no copies
        {"record_id": bib_id(4), "bcode2": "l", "cataloging_date_gmt": utc(2014, 5, 31)},  # age 30
        {"record_id": bib_id(5), "bcode2": "l", "cataloging_date_gmt": None},
    ]
    items = {1: "jbdv", 2: "abdf"}
    lib = tables(
        record_metadata=rm,
        bib_record=bibs,
        item_record=[{"id": item_id(k), "record_id": item_id(k), "location_code": v} for k, v in items.items()],
        bib_record_item_record_link=[
            {"bib_record_id": bib_id(k), "item_record_id": item_id(k), "items_display_order": 0, "bibs_display_order": 0}
            for k in items
        ],
        subfield=[{"record_id": bib_id(k), "marc_tag": "260", "tag": "c", "content": "c2014."} for k in (2, 3, 4, 5)]
        + [{"record_id": bib_id(3), "marc_tag": "020", "tag": "a", "content": "9780000000003"}],
        bib_record_property=[{"bib_record_id": bib_id(k), "best_title": f"T{k}"} for k in range(1, 6)],
    )
    feed = discovery.new_title_feed(lib, AS_OF).collect()
    got = sorted((r.category, r.bib_num, r.isbn) for r in feed)
    assert got == [("blu-rays", 1, None), ("large-type-books", 3, None)]
    ranked = discovery.new_titles_ranked(lib, "isbn").collect()
    assert ranked == []


def test_isbn_list_takes_greatest_020_of_any_letter(spark, tables):
    lib = tables(
        record_metadata=[meta("b", 1), meta("i", 1)],
        bib_record=[{"record_id": bib_id(1), "bcode2": "l"}],
        item_record=[{"id": item_id(1), "record_id": item_id(1), "location_code": "x"}],
        bib_record_item_record_link=[
            {"bib_record_id": bib_id(1), "item_record_id": item_id(1), "items_display_order": 0, "bibs_display_order": 0}
        ],
        subfield=[
            {"record_id": bib_id(1), "marc_tag": "020", "tag": "a", "content": "9780000000001"},
            {"record_id": bib_id(1), "marc_tag": "020", "tag": "c", "content": "USD 25.00"},
            {"record_id": bib_id(1), "marc_tag": "264", "tag": "c", "content": "[2014?]"},
        ],
    )
    ranked = discovery.new_titles_ranked(lib, "isbn")
    assert [(r.category, r.identifier) for r in ranked.collect()] == [("large-type-books", "USD 25.00")]
    lists = {r.category: r.search_list for r in discovery.new_title_search_lists(spark, ranked).collect()}
    assert lists["large-type-books"] == "" and lists["adult-fiction"] == "" and len(lists) == 20


def test_holdings_repeats_multiply_and_barcode_length(tables):
    lib = tables(
        record_metadata=[meta("b", 1)],
        bib_record=[{"record_id": bib_id(1)}],
        item_record=[{"id": item_id(k), "record_id": item_id(k)} for k in (1, 2)],
        bib_record_item_record_link=[
            {"bib_record_id": bib_id(1), "item_record_id": item_id(k), "items_display_order": 0, "bibs_display_order": 0}
            for k in (1, 2)
        ],
        varfield=[
            {"id": 1, "record_id": item_id(1), "varfield_type_code": "b", "occ_num": 0, "field_content": "3 1232 123"},
            {"id": 2, "record_id": item_id(2), "varfield_type_code": "b", "occ_num": 0, "field_content": "3 1232 12"},
        ],
        subfield=[
            {"record_id": bib_id(1), "marc_tag": "020", "tag": "a", "content": "111"},
            {"record_id": bib_id(1), "marc_tag": "020", "tag": "a", "content": "222"},
            {"record_id": bib_id(1), "marc_tag": "024", "tag": "a", "content": "333"},
            {"record_id": bib_id(1), "marc_tag": "024", "tag": "a", "content": "444"},
        ],
    )
    rows = exports.holdings_export(lib).collect()
    assert len(rows) == 4 and {r.barcode for r in rows} == {"3 1232 123"}
    assert sorted(r.isbn_field for r in rows) == ["111", "111", "222", "222"]


def test_cursor_skips_equal_time_and_advances_on_untitled(tables):
    since = datetime(2014, 6, 23)
    lib = tables(
        record_metadata=[meta("b", 1), meta("b", 2), meta("p", 1)],
        subfield_view=[{"record_id": patron_id(1), "record_type_code": "p", "field_type_code": "z", "content": "a@example.org"}],
        subfield=[{"record_id": bib_id(1), "marc_tag": "245", "tag": "a", "content": "Dune /"}],
        holds=[
            _hold(1, 1, bib_id(1), placed=utc(2014, 6, 23)),
            _hold(2, 1, bib_id(1), placed=utc(2014, 6, 24)),
            _hold(3, 1, bib_id(2), placed=utc(2014, 6, 25)),
        ],
    )
    new = holds.new_holds(lib, since)
    assert sorted((r.bib_num, r.title) for r in new.collect()) == [(1, "Dune /"), (2, None)]
    assert holds.next_cursor(new, since).first().cursor == datetime(2014, 6, 25)
    digests = holds.hold_digests(new).collect()
    assert [(d.email, d.n_holds, d.body) for d in digests] == [
        ("a@example.org", 1, "\tDune: https://catalog.example.org/record/C__Rb1\n")
    ]


def test_load_fails_on_missing_or_mistyped_column(spark, tmp_path):
    import pytest

    from shelfwise.sources.library import SchemaMismatch, read_table

    good = spark.createDataFrame([(1, "b", 7)], "id bigint, record_type_code string, record_num int")
    good.write.parquet(str(tmp_path / "record_metadata.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column creation_date_gmt"):
        read_table(spark, str(tmp_path), "record_metadata")
    spark.createDataFrame([("x", 1)], "record_id string, language_code int").write.parquet(
        str(tmp_path / "bib_record.parquet")
    )
    with pytest.raises(SchemaMismatch, match="column record_id is string, declared bigint"):
        read_table(spark, str(tmp_path), "bib_record")


def test_widened_integer_columns_load(spark, tmp_path):
    from shelfwise.sources.library import read_table

    spark.createDataFrame(
        [(1, 2, 3, 0)], "bib_record_id int, item_record_id int, items_display_order int, bibs_display_order int"
    ).write.parquet(str(tmp_path / "bib_record_item_record_link.parquet"))
    row = read_table(spark, str(tmp_path), "bib_record_item_record_link").first()
    assert (row.bib_record_id, row.item_record_id) == (1, 2)
