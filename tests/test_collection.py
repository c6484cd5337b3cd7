"""Hand-made cases of the collection reports."""

from __future__ import annotations

from datetime import date

from library_rows import bib_id, item_id, meta, utc

from shelfwise.operators import collection

LINK = {"item_record_id": item_id(1), "bib_record_id": bib_id(1), "items_display_order": 0, "bibs_display_order": 0}
COPY = {"id": item_id(1), "record_id": item_id(1), "location_code": "afnw", "item_status_code": "-"}


def test_turnover_counts_a_loan_once_and_until_its_return(tables):
    loan = {"id": 1, "item_record_id": item_id(1), "checkout_gmt": utc(2014, 1, 31, 23), "returned_gmt": utc(2014, 3, 1)}
    backwards = loan | {"id": 2, "checkout_gmt": utc(2014, 3, 5), "returned_gmt": utc(2014, 1, 2)}
    current = {"id": 3, "item_record_id": item_id(1), "checkout_gmt": utc(2014, 3, 9)}
    lib = tables(item_record=[COPY], loan_history=[loan, loan, backwards], checkout=[current, current | {"id": 1}])
    rows = collection.shelf_turnover(lib, date(2014, 1, 1), date(2014, 4, 1)).orderBy("month").collect()
    assert [(r.loans, r.out_at_end, r.turnover) for r in rows] == [(1, 1, 1.0), (0, 1, 0.0), (2, 1, 2.0), (0, 1, 0.0)]
    assert all(r.material_code is None and r.copies == 1 for r in rows)


def test_wait_percentiles_are_waits_that_occur(tables):
    history = []
    for hold, days in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 20]):
        history.append({"id": 2 * hold, "hold_id": hold, "status": "0", "changed_gmt": utc(2014, 5, 1, 12)})
        history.append({"id": 2 * hold + 1, "hold_id": hold, "status": "i", "changed_gmt": utc(2014, 5, 1 + days)})
    early = {"id": 90, "hold_id": 90, "status": "0", "changed_gmt": utc(2014, 5, 9)}
    history += [early, early | {"id": 91, "status": "b", "changed_gmt": utc(2014, 5, 8)}]
    [row] = collection.hold_wait_times(tables(hold_status_history=history[::-1] + history)).collect()
    assert (row.month, row.requests, row.median_days, row.p90_days) == (date(2014, 5, 1), 10, 5, 9)


def test_stale_copies_wait_since_their_newest_ready_status(tables):
    ready = {"id": 1, "hold_id": 7, "status": "i", "item_record_id": item_id(1), "changed_gmt": utc(2014, 6, 1)}
    lib = tables(
        item_record=[COPY | {"item_status_code": "!"}],
        hold_status_history=[ready | {"id": 2, "hold_id": 8, "changed_gmt": utc(2014, 6, 20, 9)}, ready],
    )
    [row] = collection.stale_hold_shelf(lib, date(2014, 6, 30)).collect()
    assert (row.hold_id, row.days_waiting, row.item_no, row.pickup_location) == (8, 10, None, None)
    assert collection.stale_hold_shelf(lib, date(2014, 6, 27)).isEmpty()


def test_purchase_alerts_ask_for_the_fewest_copies(tables):
    holds = [
        {"id": n, "patron_record_id": n, "record_id": bib_id(1), "placed_gmt": utc(2014, 6, n + 1), "is_ill": False, "status": "0"}
        for n in range(11)
    ]
    lib = tables(
        holds=holds + holds[:3], record_metadata=[meta("b", 1)], item_record=[COPY], bib_record_item_record_link=[LINK]
    )
    [row] = collection.purchase_alerts(lib).collect()
    assert (row.queue, row.copies, row.copies_to_buy, row.title) == (11, 1, 2, None)
    assert collection.purchase_alerts(lib, ratio=11).isEmpty()


def test_weeding_spares_borrowed_and_young_copies(tables):
    created = {1: utc(2010, 1, 1), 2: utc(2010, 1, 1), 3: utc(2010, 1, 1), 4: utc(2014, 3, 1), 5: None}
    old = {"id": 1, "item_record_id": item_id(1), "checkout_gmt": utc(2013, 5, 1), "returned_gmt": utc(2014, 1, 1, 23)}
    lib = tables(
        item_record=[COPY | {"id": item_id(n)} for n in created],
        record_metadata=[meta("i", n) | {"creation_date_gmt": day} for n, day in created.items()],
        loan_history=[old, old, old | {"id": 2, "item_record_id": item_id(2), "returned_gmt": utc(2014, 1, 2)}],
        checkout=[{"id": 3, "item_record_id": item_id(3), "checkout_gmt": utc(2014, 6, 1)}],
    )
    assert [r.item_no for r in collection.weeding_list(lib).collect()] == ["i1a"]
