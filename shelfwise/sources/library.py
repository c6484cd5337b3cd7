"""The table bundle every job works on, and the loader that builds it.

``load_library(spark, source)`` reads the twelve exported views of the
integrated library system from ``{source}/{table}.parquet`` with declared
schemas. A missing or mistyped column stops the load. Nothing is read eagerly:
each table is a lazy scan, so Catalyst prunes columns and pushes filters into
the Parquet reader for every job.

Timestamps are UTC instants in storage. The jobs reason in UTC calendar days
(due dates, checkout days, catalogue windows), so right after the scan each
timestamp column becomes a ``TIMESTAMP_NTZ`` holding the UTC wall clock. The
conversion is exact arithmetic on epoch microseconds, so the Spark session's
time zone cannot shift a loan onto another day.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.schema import TABLE_NAMES, TABLE_SCHEMAS, compatible

_EPOCH = datetime(1970, 1, 1)

#: The column with the title's record id in the tables whose rows belong to titles.
TITLE_ID = {
    "bib_record": "record_id",
    "bib_record_property": "bib_record_id",
    "bib_record_item_record_link": "bib_record_id",
    "subfield": "record_id",
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def utc_wall_clock(instant: Column) -> Column:
    """UTC instant -> zone-free timestamp of its UTC wall clock (exact)."""
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def as_instant(value: datetime) -> datetime:
    """A naive value is read as UTC; the result is an aware UTC datetime."""
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def _to_wall_clock(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(utc_wall_clock(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is readable."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in by_name:
            problems.append(f"missing column {f.name}")
        elif not compatible(by_name[f.name], f.dataType):
            problems.append(
                f"column {f.name} is {by_name[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


@dataclass
class Library:
    """Lazy scans of the library tables, keyed by table name.

    ``raw`` keeps the scans with timestamps as stored (UTC instants). Jobs use
    :meth:`table`, or :meth:`between` when they only need a time window of a
    large fact table: the window is applied to the stored column, where the
    Parquet reader can skip row groups and a partitioned layout can skip files.
    """

    raw: dict[str, DataFrame]
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = _to_wall_clock(self.raw[name])
        return self._cache[name]

    def between(
        self,
        name: str,
        column: str,
        start: datetime | None = None,
        end: datetime | None = None,
        *,
        start_inclusive: bool = True,
    ) -> DataFrame:
        """Rows whose ``column`` lies in ``[start, end)`` (or ``(start, end)``).

        Bounds are UTC wall-clock values (naive datetimes count as UTC).
        """
        df = self.raw[name]
        c = F.col(column)
        if start is not None:
            lo = F.lit(as_instant(start))
            df = df.filter(c >= lo if start_inclusive else c > lo)
        if end is not None:
            df = df.filter(c < F.lit(as_instant(end)))
        return _to_wall_clock(df)

    def of_titles(self, first: int, last: int) -> Library:
        """The library with only the titles whose record ids lie from ``first`` to ``last``.

        The bounds are applied to the stored ids of the title tables, so the Parquet reader skips other titles.
        """
        kept = {
            name: df.filter(F.col(TITLE_ID[name]).between(first, last)) if name in TITLE_ID else df
            for name, df in self.raw.items()
        }
        return Library(kept)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


def read_table(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema after checking the stored one.

    The stored schema is read from the files at every load, so a table that was
    rewritten without a column stops the job.
    """
    declared = TABLE_SCHEMAS[name]
    path = f"{source.rstrip('/')}/{name}.{fmt}"
    check_schema(name, spark.read.format(fmt).load(path).schema, declared)
    return spark.read.format(fmt).schema(declared).load(path)


def load_library(
    spark: SparkSession,
    source: str,
    tables: tuple[str, ...] | None = None,
    fmt: str = "parquet",
) -> Library:
    """Load the library tables stored as ``{source}/{table}.{fmt}``.

    ``tables`` limits the load to the tables a job reads; the default loads all.
    """
    names = tables or TABLE_NAMES
    return Library({name: read_table(spark, source, name, fmt) for name in names})


def register_views(lib: Library, prefix: str = "") -> None:
    """Register every loaded table as a temporary view for SQL users."""
    for name in lib.raw:
        lib.table(name).createOrReplaceTempView(prefix + name)
