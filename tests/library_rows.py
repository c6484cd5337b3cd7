"""Rows of small library tables, and a writer for them."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

from shelfwise.sources.schema import TABLE_SCHEMAS


def utc(*parts: int) -> datetime:
    """An aware UTC datetime, as the tables store instants."""
    return datetime(*parts, tzinfo=timezone.utc)


def _row(name: str, values: dict) -> tuple:
    fields = TABLE_SCHEMAS[name].fields
    unknown = set(values) - {f.name for f in fields}
    if unknown:
        raise KeyError(f"{name}: unknown columns {sorted(unknown)}")
    return tuple(values.get(f.name) for f in fields)


def write_tables(spark, folder: Path, **tables: list[dict]) -> str:
    """Write each named table (missing ones empty) as Parquet under ``folder``."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [_row(name, r) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


B = ord("b") << 32
I = ord("i") << 32
P = ord("p") << 32


def bib_id(n: int) -> int:
    return B + n


def item_id(n: int) -> int:
    return I + n


def patron_id(n: int) -> int:
    return P + n


def meta(kind: str, n: int, updated: datetime | None = None) -> dict:
    base = {"b": B, "i": I, "p": P}[kind]
    return {"id": base + n, "record_type_code": kind, "record_num": n, "record_last_updated_gmt": updated}
