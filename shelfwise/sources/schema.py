"""Declared schemas of the library system's exported views.

Every table is read with an explicit ``StructType`` so that a renamed or retyped
column fails the load instead of silently turning into NULLs. Timestamps are
stored as UTC instants; :mod:`shelfwise.sources.library` turns them into
zone-free UTC wall-clock values right after the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "record_metadata": _struct(
        ("id", _L),
        ("record_type_code", _S),
        ("record_num", _I),
        ("creation_date_gmt", _TS),
        ("record_last_updated_gmt", _TS),
    ),
    "bib_record": _struct(
        ("record_id", _L),
        ("language_code", _S),
        ("bcode1", _S),
        ("bcode2", _S),
        ("cataloging_date_gmt", _TS),
        ("is_suppressed", _B),
    ),
    "bib_record_property": _struct(
        ("bib_record_id", _L),
        ("best_title", _S),
        ("best_author", _S),
        ("material_code", _S),
        ("publish_year", _I),
    ),
    "item_record": _struct(
        ("id", _L),
        ("record_id", _L),
        ("location_code", _S),
        ("item_status_code", _S),
        ("itype_code_num", _I),
        ("checkout_statistic_group_code_num", _I),
    ),
    "bib_record_item_record_link": _struct(
        ("bib_record_id", _L),
        ("item_record_id", _L),
        ("items_display_order", _I),
        ("bibs_display_order", _I),
    ),
    "patron_record": _struct(
        ("id", _L),
        ("ptype_code", _I),
        ("home_library_code", _S),
        ("owed_amt", T.DecimalType(30, 6)),
        ("expiration_date_gmt", _TS),
    ),
    "checkout": _struct(
        ("id", _L),
        ("patron_record_id", _L),
        ("item_record_id", _L),
        ("checkout_gmt", _TS),
        ("due_gmt", _TS),
        ("loanrule_code_num", _I),
        ("renewal_count", _I),
        ("overdue_count", _I),
    ),
    "holds": _struct(
        ("id", _L),
        ("patron_record_id", _L),
        ("record_id", _L),
        ("placed_gmt", _TS),
        ("is_ill", _B),
        ("is_frozen", _B),
        ("status", _S),
        ("pickup_location_code", _S),
    ),
    "varfield": _struct(
        ("id", _L),
        ("record_id", _L),
        ("varfield_type_code", _S),
        ("marc_tag", _S),
        ("occ_num", _I),
        ("field_content", _S),
    ),
    "subfield": _struct(
        ("record_id", _L),
        ("field_type_code", _S),
        ("marc_tag", _S),
        ("tag", _S),
        ("display_order", _I),
        ("content", _S),
    ),
    "subfield_view": _struct(
        ("record_id", _L),
        ("record_type_code", _S),
        ("field_type_code", _S),
        ("tag", _S),
        ("content", _S),
    ),
    "responses": _struct(
        ("url", _S),
        ("status_code", _I),
        ("content_type", _S),
        ("body", T.BinaryType()),
        ("fetched_gmt", _TS),
    ),
    "loan_history": _struct(
        ("id", _L),
        ("patron_record_id", _L),
        ("item_record_id", _L),
        ("checkout_gmt", _TS),
        ("due_gmt", _TS),
        ("returned_gmt", _TS),
        ("loanrule_code_num", _I),
        ("renewal_count", _I),
    ),
    "hold_status_history": _struct(
        ("id", _L),
        ("hold_id", _L),
        ("status", _S),
        ("item_record_id", _L),
        ("changed_gmt", _TS),
    ),
}

# Histories are kept only by some installations; jobs that read them name them.
HISTORY_TABLES: tuple[str, ...] = ("loan_history", "hold_status_history")

# Tables that a load without names reads.
TABLE_NAMES: tuple[str, ...] = tuple(name for name in TABLE_SCHEMAS if name not in HISTORY_TABLES)

# Stored type -> declared types it may be read as without loss.
_WIDENINGS: dict[str, set[str]] = {
    "int": {"int", "bigint"},
    "smallint": {"smallint", "int", "bigint"},
    "tinyint": {"tinyint", "smallint", "int", "bigint"},
}


def compatible(stored: T.DataType, declared: T.DataType) -> bool:
    """True when a column stored as ``stored`` can be read as ``declared``."""
    if stored == declared:
        return True
    if isinstance(stored, T.TimestampNTZType) and isinstance(declared, T.TimestampType):
        return False
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (
            declared.precision - declared.scale >= stored.precision - stored.scale
            and declared.scale >= stored.scale
        )
    return declared.simpleString() in _WIDENINGS.get(stored.simpleString(), set())
