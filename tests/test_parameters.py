"""Reports follow the parameters that their entry points take."""

from __future__ import annotations

from datetime import date

from library_rows import item_id, patron_id, utc, write_tables

from shelfwise.plans import jobs, reports


def test_entry_points_pass_their_parameters_on(spark, tmp_path):
    folder = write_tables(
        spark,
        tmp_path / "tables",
        patron_record=[{"id": patron_id(1), "ptype_code": 15}, {"id": patron_id(2), "ptype_code": 3}],
        holds=[
            {"id": n, "patron_record_id": patron_id(1 + n % 2), "record_id": 1, "placed_gmt": utc(2014, 6, 1), "is_ill": False}
            for n in range(4)
        ],
        checkout=[{"id": 1, "patron_record_id": patron_id(1), "item_record_id": item_id(1), "due_gmt": utc(2014, 7, 3, 5)}],
        item_record=[{"id": item_id(1), "location_code": "jfic"}],
        subfield=[{"record_id": 1, "marc_tag": "092", "tag": "a", "content": "FICTION"}],
    )
    snapshot = jobs.hold_limit_snapshot(spark, folder, str(tmp_path / "out"), limit=2, exempt_ptype=3)
    assert [r.patron_record_id for r in snapshot.collect()] == [patron_id(1)]
    assert reports.hold_limit_summary(spark, folder, limit=2, exempt_ptype=0).first().patrons == 2
    assert reports.loans_due_offset(spark, folder, date(2014, 6, 30), offsets=(-3,)).count() == 1
    assert reports.call_number_range(spark, folder, "F", "G").count() == 1
    assert reports.items_by_location_code(spark, folder, equals=("jfic",)).count() == 1
