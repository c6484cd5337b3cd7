"""The paging list against requests served one after another."""

from __future__ import annotations

from random import Random

from library_rows import bib_id, item_id, meta, utc
from shelfwise.operators.paging import paging_list, served_requests


def serve_in_turn(requests, copies):
    """Each request, in order, takes the lowest copy that suits it and is left."""
    left, served = dict(sorted(copies)), {}
    for hold, record, placed in sorted(requests, key=lambda r: (r[2], r[0])):
        item = next((i for i, title in left.items() if record in (i, title)), None)
        if item is not None:
            served[hold] = item
            del left[item]
    return served


def test_requests_get_the_copies_they_would_get_in_turn(spark):
    pick = Random(3)
    # Title 1 has most copies and requests; some copies have no title.
    titles = [1] * 40 + [2, 2, 3, None]
    copies = [(1000 + i, pick.choice(titles)) for i in range(150)]
    requests = [
        (hold, pick.choice([1, 2, 3, 4]) if pick.random() < 0.5 else 1000 + pick.randrange(170), pick.randrange(60))
        for hold in range(220)
    ]
    found = served_requests(
        spark.createDataFrame(requests, "hold_id long, record_id long, placed_gmt long"),
        spark.createDataFrame(copies, "item long, title long"),
    ).collect()
    expected = serve_in_turn(requests, copies)
    assert {r.hold_id: r.item for r in found} == expected and len(found) == len(expected)


def test_frozen_requests_and_lent_copies_wait(tables):
    def hold(n, record, **other):
        waiting = {"status": "0", "is_ill": False, "is_frozen": False, "pickup_location_code": "main"}
        return {"id": n, "record_id": record, "placed_gmt": utc(2014, 6, n)} | waiting | other

    lib = tables(
        record_metadata=[meta("b", 1), meta("i", 1)],
        item_record=[{"id": item_id(n), "item_status_code": "-", "location_code": "shelf"} for n in (1, 2, 3)],
        bib_record_item_record_link=[
            {"bib_record_id": bib_id(1), "item_record_id": item_id(n), "bibs_display_order": 0} for n in (1, 2)
        ],
        checkout=[{"id": 1, "item_record_id": item_id(2)}],
        subfield=[{"record_id": bib_id(1), "marc_tag": "092", "tag": "a", "content": c} for c in ("A", "b", "B")],
        holds=[
            hold(1, bib_id(1), is_frozen=True),
            hold(2, bib_id(1), is_frozen=None),
            hold(3, bib_id(1)),
            hold(3, bib_id(1)),
            hold(4, bib_id(1)),
            hold(5, item_id(3)),
        ],
    )
    assert {tuple(r) for r in paging_list(lib).collect()} == {
        (3, item_id(1), "i1a", "shelf", "b", None, "main"),
        (5, item_id(3), None, "shelf", None, None, "main"),
    }


def test_nothing_to_fetch(tables):
    assert paging_list(tables()).isEmpty()
