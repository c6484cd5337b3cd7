"""Holds and their titles on hand-made tables."""

from __future__ import annotations

from library_rows import bib_id, item_id, meta, utc
from shelfwise.operators.holds import hold_bibs, hold_queue_sizes
from shelfwise.operators.records import bib_notice_titles


def hold(number: int, record: int, **values) -> dict:
    return {"id": number, "patron_record_id": number, "record_id": record, "placed_gmt": utc(2014, 6, number), **values}


def link(copy: int, title: int, order: int) -> dict:
    return {"bib_record_id": bib_id(title), "item_record_id": item_id(copy), "items_display_order": 0, "bibs_display_order": order}


def held(tables):
    """A title with title-level and copy-level holds, a bound-with copy, and holds on records that are gone."""
    return tables(
        record_metadata=[meta("b", 1), meta("b", 2), meta("i", 1), meta("i", 2)],
        bib_record_item_record_link=[link(1, 1, 0), link(2, 1, 1), link(2, 2, 0)],
        holds=[
            hold(1, bib_id(1), status="0"),
            hold(2, item_id(1), status="i", is_frozen=True),
            hold(3, item_id(2), status="t", is_ill=True),
            hold(3, item_id(2), status="t", is_ill=True),
            hold(4, bib_id(9), status="0"),
            hold(5, item_id(9), status="0"),
        ],
    )


def test_a_hold_on_a_copy_is_for_its_primary_title(tables):
    found = sorted((r.hold_id, r.bib_record_id - bib_id(0), r.level) for r in hold_bibs(held(tables)).collect())
    assert found == [(1, 1, "b"), (2, 1, "i"), (3, 2, "i"), (3, 2, "i")]


def test_queues_count_holds_by_status(tables):
    rows = {r.bib_num: r[2:] for r in hold_queue_sizes(held(tables)).collect()}
    # holds, waiting, ready, in transit, frozen, interlibrary
    assert rows == {1: (2, 1, 1, 0, 1, 0), 2: (2, 0, 0, 2, 0, 2)}


def test_notice_titles_fall_back_to_the_brief_title(tables):
    def title(number, content):
        return {"record_id": bib_id(number), "marc_tag": "245", "tag": "a", "content": content}

    def brief(number, n, content):
        return {"id": n, "record_id": bib_id(number), "varfield_type_code": "t", "occ_num": 0, "field_content": content}

    lib = tables(
        bib_record=[{"record_id": bib_id(i)} for i in range(1, 6)],
        subfield=[title(1, "A life /"), title(2, ""), title(5, "One /"), title(5, "Two")],
        varfield=[brief(1, 1, "brief"), brief(2, 2, "not used"), brief(3, 3, "Brief /"), brief(5, 4, "x"), brief(5, 5, "y")],
    )
    found = sorted((r.record_id - bib_id(0), (r.title or "-").strip()) for r in bib_notice_titles(lib).collect())
    assert found == [(1, "A life"), (2, "-"), (3, "Brief"), (4, "-"), (5, "One"), (5, "One"), (5, "Two"), (5, "Two")]
