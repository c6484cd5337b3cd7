"""Records that the reports leave out or print wrong, with the reason, as a work list for cataloguers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_barcode, clean_identifier
from shelfwise.operators.records import primary_links, records_of_type, subfields, varfields
from shelfwise.sources.library import Library


def _without(records: DataFrame, known: DataFrame, column: str) -> DataFrame:
    """``record_id`` of the records whose ``column`` is not an ``id`` in ``known``."""
    return records.join(known.select(F.col("id").alias(column)), column, "left_anti").select("record_id")


def shared_barcodes(barcodes: DataFrame) -> DataFrame:
    """``record_id`` of copies with a barcode that another copy has too, spaces aside.

    A barcode is shared if its least and greatest copy differ, so however many copies share it, none meets another.
    """
    cleaned = barcodes.select("record_id", clean_barcode(F.col("content")).alias("barcode")).filter("barcode != ''")
    owners = cleaned.groupBy("barcode").agg(F.min("record_id").alias("first"), F.max("record_id").alias("last"))
    return cleaned.join(owners.filter("first < last"), "barcode", "left_semi").select("record_id")


def record_problems(lib: Library, barcode_length: int = 10) -> DataFrame:
    """``problem, record_id``, once each, of copies, titles, patrons, loans and requests.

    Barcodes shorter than ``barcode_length``, spaces counted, are not sent to vendors.
    """
    copies, titles = lib.item_record.select("id"), lib.bib_record.select(F.col("record_id").alias("id"))
    copy_rows, title_rows = (table.select("id", F.col("id").alias("record_id")) for table in (copies, titles))
    loans = lib.checkout.select(F.col("id").alias("record_id"), "patron_record_id", "item_record_id")
    requests = lib.holds.select(F.col("id").alias("record_id"), F.col("record_id").alias("held"))

    barcodes = lib.varfield.filter("varfield_type_code = 'b'").select("record_id", F.col("field_content").alias("content"))
    barcodes = barcodes.join(copies.withColumnRenamed("id", "record_id"), "record_id", "left_semi")
    full = barcodes.filter(F.length("content") >= barcode_length)
    isbns = subfields(lib, "020", "a").groupBy("record_id").agg(F.max("content").alias("isbn"))
    unusable = isbns.filter(~F.length(clean_identifier(F.col("isbn"))).isin(10, 13))
    named = subfields(lib, "245", "a").unionByName(varfields(lib, None, "t").withColumnRenamed("field_content", "content"))
    known = records_of_type(lib, "b").unionByName(records_of_type(lib, "i"))

    problems = {
        "no primary title": _without(copy_rows, primary_links(lib).select(F.col("item_record_id").alias("id")), "id"),
        "no full barcode": _without(copy_rows, full.select(F.col("record_id").alias("id")), "id"),
        "shared barcode": shared_barcodes(barcodes),
        "unusable ISBN": unusable.join(titles.withColumnRenamed("id", "record_id"), "record_id", "left_semi").select("record_id"),
        "no notice title": _without(title_rows, named.filter("content is not null").select(F.col("record_id").alias("id")), "id"),
        "no patron type": lib.patron_record.filter("ptype_code is null").select(F.col("id").alias("record_id")),
        "unknown patron": _without(loans, lib.patron_record, "patron_record_id"),
        "unknown copy": _without(loans, copies, "item_record_id"),
        "unknown record": _without(requests, known, "held"),
    }
    rows = (found.select(F.lit(problem).alias("problem"), "record_id") for problem, found in problems.items())
    return reduce(DataFrame.unionByName, rows).distinct()
