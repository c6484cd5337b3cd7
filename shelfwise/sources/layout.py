"""Bucketed copies of the library tables for joins without shuffles.

Most reports join the catalogue tables on a record id: fields to titles,
titles to their metadata, loans and holds to copies. Saving the tables as
catalog tables bucketed (and sorted) by that id lets Spark join two bucketed
sides with the same bucket count without shuffling either of them. The copy
is made once, after each export of the views; :func:`load_bucketed` then
returns a :class:`Library` that every report accepts unchanged.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfwise.sources.library import Library, check_schema
from shelfwise.sources.schema import TABLE_NAMES, TABLE_SCHEMAS

# The id each table is bucketed on: the key most reports join it on.
BUCKET_KEYS: dict[str, str] = {
    "record_metadata": "id",
    "bib_record": "record_id",
    "bib_record_property": "bib_record_id",
    "item_record": "id",
    "bib_record_item_record_link": "item_record_id",
    "patron_record": "id",
    "checkout": "item_record_id",
    "holds": "record_id",
    "varfield": "record_id",
    "subfield": "record_id",
    "subfield_view": "record_id",
    "responses": "url",
}


def save_bucketed(spark: SparkSession, lib: Library, database: str, buckets: int) -> None:
    """Save every loaded table as ``{database}.{table}``, bucketed and sorted by its key."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, df in lib.raw.items():
        key = BUCKET_KEYS[name]
        (
            df.write.mode("overwrite")
            .format("parquet")
            .bucketBy(buckets, key)
            .sortBy(key)
            .saveAsTable(f"{database}.{name}")
        )


def load_bucketed(spark: SparkSession, database: str, tables: tuple[str, ...] | None = None) -> Library:
    """Load the bucketed copies as a :class:`Library` (schemas checked as on load)."""
    raw = {}
    for name in tables or TABLE_NAMES:
        df = spark.table(f"{database}.{name}")
        check_schema(name, df.schema, TABLE_SCHEMAS[name])
        raw[name] = df.select(*[f.name for f in TABLE_SCHEMAS[name].fields])
    return Library(raw)
