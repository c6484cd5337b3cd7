"""Per-title field lists expand to exactly the rows a chain of left joins gives."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators.records import explode_fields, field_lists
from shelfwise.sources.library import Library
from shelfwise.sources.schema import TABLE_SCHEMAS

VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "a b", ""]))
SUBFIELD_ROW = st.tuples(
    st.integers(1, 3), st.sampled_from(["020", "024", "092", "245"]), st.sampled_from(["a", "c"]), VALUES
)
VARFIELD_ROW = st.tuples(st.integers(1, 3), st.sampled_from(["092", "001", None]), st.sampled_from(["c", "t"]), VALUES)


def _library(spark, sub_rows, var_rows):
    sub = spark.createDataFrame(
        [(r, None, tag, letter, 0, v) for r, tag, letter, v in sub_rows], TABLE_SCHEMAS["subfield"]
    )
    var = spark.createDataFrame(
        [(i, r, t, tag, 0, v) for i, (r, tag, t, v) in enumerate(var_rows)], TABLE_SCHEMAS["varfield"]
    )
    return Library({"subfield": sub, "varfield": var})


def _by_join(titles, sub_rows, var_rows):
    """Left joins, one attribute at a time, in plain Python."""
    selectors = {
        "isbn": lambda r: r[1] == "020" and r[2] == "a",
        "upc": lambda r: r[1] == "024" and r[2] == "a",
        "call_number": lambda r: r[1] == "092" and r[2] == "a",
    }
    out = []
    for title in titles:
        combos = [()]
        for name, sel in selectors.items():
            vals = [r[3] for r in sub_rows if r[0] == title and sel(r)] or [None]
            combos = [c + (v,) for c in combos for v in vals]
        fields = [r[3] for r in var_rows if r[0] == title and r[1] == "092"] or [None]
        out += [(title,) + c + (f,) for c in combos for f in fields]
    return Counter(out)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(SUBFIELD_ROW, max_size=8), st.lists(VARFIELD_ROW, max_size=5))
def test_lists_match_left_joins(spark, sub_rows, var_rows):
    lib = _library(spark, sub_rows, var_rows)
    names = ["isbn", "upc", "call_number", "call_field"]
    titles = spark.createDataFrame([(1,), (2,), (3,)], "record_id bigint")
    lists = field_lists(lib, names)
    got = explode_fields(titles.join(lists, "record_id", "left"), names).select("record_id", *names)
    want = _by_join([1, 2, 3], sub_rows, var_rows)
    assert Counter(tuple(r) for r in got.collect()) == want
    limited = field_lists(lib, names, spark.createDataFrame([(2,)], "record_id bigint"))
    assert {r.record_id for r in limited.collect()} <= {2}
