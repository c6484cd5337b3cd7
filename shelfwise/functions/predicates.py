"""Predicates over codes, call numbers and free-text dates."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def code_matches(
    col: Column | str,
    equals: list[str] | tuple[str, ...] = (),
    prefixes: list[str] | tuple[str, ...] = (),
    contains: list[str] | tuple[str, ...] = (),
) -> Column:
    """Exact, case-sensitive tests; NULL never matches (the result is NULL)."""
    c = _c(col)
    tests = []
    if equals:
        tests.append(c.isin(list(equals)))
    tests += [c.startswith(p) for p in prefixes]
    tests += [c.contains(s) for s in contains]
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def matched_test(
    col: Column | str,
    equals: list[str] | tuple[str, ...] = (),
    prefixes: list[str] | tuple[str, ...] = (),
    contains: list[str] | tuple[str, ...] = (),
) -> Column:
    """Name of the first passing test among equals, prefixes, contains."""
    c = _c(col)
    branches = [
        ("equals", code_matches(c, equals=equals)),
        ("prefixes", code_matches(c, prefixes=prefixes)),
        ("contains", code_matches(c, contains=contains)),
    ]
    out = None
    for name, test in branches:
        out = F.when(test, F.lit(name)) if out is None else out.when(test, F.lit(name))
    return out


def call_number_in(
    col: Column | str,
    prefix: str | None = None,
    lo: str | None = None,
    hi: str | None = None,
) -> Column:
    """Starts with ``prefix``, or lies in ``[lo, hi)`` comparing text in binary order."""
    c = _c(col)
    tests = []
    if prefix is not None:
        tests.append(c.startswith(prefix))
    if lo is not None or hi is not None:
        rng = F.lit(True)
        if lo is not None:
            rng = rng & (c >= F.lit(lo))
        if hi is not None:
            rng = rng & (c < F.lit(hi))
        tests.append(rng)
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def years_pattern(years) -> str:
    """Regular expression that finds any of ``years`` as a substring."""
    return "(" + "|".join(re.escape(str(y)) for y in years) + ")"


def published_in(text: Column | str, years) -> Column:
    """The free-text date contains one of ``years`` anywhere."""
    return _c(text).rlike(years_pattern(years))
