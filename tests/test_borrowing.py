"""Shared borrowers against a plain count, with a patron who borrowed a large share of all."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import combinations
from random import Random

from shelfwise.operators.borrowing import annual_usage_report, shared_borrowers


def test_shared_borrowers_match_a_count_of_all_pairs(spark):
    pick = Random(1)
    lists = {patron: set(pick.sample(range(200), pick.randrange(1, 9))) for patron in range(60)} | {99: set(range(150))}
    rows = [(patron, title) for patron, titles in lists.items() for title in titles]
    found = shared_borrowers(spark.createDataFrame(rows, "patron long, title long"), block=7).collect()
    expected = Counter(pair for titles in lists.values() for pair in combinations(sorted(titles), 2))
    assert {(r.a, r.b): r.shared for r in found} == expected and len(found) == len(expected)


def test_a_year_without_loans_has_a_grand_total(tables):
    rows = annual_usage_report(tables(), date(2013, 7, 1), date(2014, 6, 30)).collect()
    assert [tuple(r) for r in rows] == [(False, False, False, None, None, None, 0, 0, 0)]
