"""Titles catalogued twice: forms of an ISBN, chains of titles, and the one that stays."""

from __future__ import annotations

from library_rows import bib_id, item_id, meta
from shelfwise.operators.duplicates import duplicate_titles, isbn_key


def test_forms_of_an_isbn_share_a_key(spark):
    keys = {
        "0-306-40615-2 (pbk.)": "030640615",
        "978 0 306 40615 7 :": "030640615",
        "030640615x": "030640615",
        "9791034701234": "979103470123",
        "97803064061": None,
        "0306x06152": None,
        "97803064061571": None,
        "isbn 0306406152": None,
        "": None,
    }
    rows = spark.createDataFrame([(text,) for text in keys], "content string")
    assert {r.content: r.key for r in rows.select("content", isbn_key("content").alias("key")).collect()} == keys


def test_a_chain_of_titles_is_one_group(tables):
    def isbn(title, content):
        return {"record_id": bib_id(title), "marc_tag": "020", "tag": "a", "content": content}

    lib = tables(
        record_metadata=[*(meta("b", n) for n in range(1, 8)), *(meta("i", n) for n in (1, 2, 3))],
        bib_record=[{"record_id": bib_id(n)} for n in range(1, 7)],
        bib_record_property=[{"bib_record_id": bib_id(4), "best_title": "Four"}],
        # 1 - 4 - 2 by two numbers; 3 and 5 have none in common; 6 shares one with a title that was deleted.
        subfield=[
            isbn(1, "0306406152"),
            isbn(1, "0306406152"),
            isbn(4, "9780306406157"),
            isbn(4, "9791034701234"),
            isbn(2, "979-10-347-0123-4"),
            isbn(3, "1111111111"),
            isbn(5, None),
            isbn(6, "2222222222"),
            isbn(7, "2222222222"),
        ],
        item_record=[{"id": item_id(n)} for n in (1, 2)],
        bib_record_item_record_link=[
            {"bib_record_id": bib_id(title), "item_record_id": item_id(item), "bibs_display_order": order}
            for title, item, order in ((4, 1, 0), (2, 2, 0), (1, 2, 1), (1, 3, 0))
        ],
        holds=[{"id": n, "record_id": record} for n, record in ((1, bib_id(4)), (1, bib_id(4)), (2, item_id(1)), (3, bib_id(3)))],
    )
    assert {tuple(r) for r in duplicate_titles(lib).collect()} == {
        (bib_id(1), bib_id(1), None, 0, 0, False),
        (bib_id(2), bib_id(1), None, 1, 0, True),
        (bib_id(4), bib_id(1), "Four", 1, 2, False),
    }
