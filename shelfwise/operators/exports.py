"""Vendor exports: the day's checkouts and the barcoded holdings.

Both exports print one row per combination of a title's repeated fields
(call numbers, control numbers, LCCNs, ISBNs, UPCs), exactly as the vendors
have always received them; nothing is deduplicated. Each repeated attribute is
a filtered scan of ``subfield`` or ``varfield`` joined on the title id, so
Catalyst pushes the tag tests into the scans and prunes every other column.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.config import SNAPSHOT_DAY
from shelfwise.functions.dates import day_bounds, format_minute
from shelfwise.functions.text import record_label
from shelfwise.operators.records import explode_fields, field_lists, records_of_type
from shelfwise.sources.library import Library

DAILY_CHECKOUT_HEADER = (
    "RECORD #(PATRON)",
    "OUT DATE",
    "LOCATION",
    "MAT TYPE",
    "OUT LOC",
    "RECORD #(ITEM)",
    "CALL #(BIBLIO)",
    "OCLC #",
    "RECORD #(BIBLIO)",
    "LCCN",
    "LANG",
)
HOLDINGS_HEADER = ("itemid", "isbn", "bibrecordcallno", "bibrecordid", "title")


def daily_checkout_export(
    lib: Library, as_of: date = SNAPSHOT_DAY, distinct: bool = False
) -> DataFrame:
    """Loans made on ``as_of`` with patron, copy and title attributes.

    One row per loan row, per link of its copy to a catalogued title (any
    display order) and per combination of the title's call numbers (092$a and
    the whole 092 field), control numbers and LCCNs (010 field and 010$a).
    ``distinct`` drops repeated output rows.
    """
    start, end = day_bounds(as_of)
    loans = lib.between("checkout", "checkout_gmt", start, end).select(
        "patron_record_id", "item_record_id", "checkout_gmt"
    )
    patron_nums = records_of_type(lib, "p").select(
        F.col("id").alias("patron_record_id"), F.col("record_num").alias("patron_num")
    )
    items = lib.item_record.select(
        F.col("id").alias("item_record_id"),
        "location_code",
        "checkout_statistic_group_code_num",
    )
    item_nums = records_of_type(lib, "i").select(
        F.col("id").alias("item_record_id"), F.col("record_num").alias("item_num")
    )
    links = lib.bib_record_item_record_link.select("bib_record_id", "item_record_id")
    bibs = lib.bib_record.select(F.col("record_id").alias("bib_record_id"), "language_code")
    props = lib.bib_record_property.select("bib_record_id", "material_code")
    bib_nums = records_of_type(lib, "b").select(
        F.col("id").alias("bib_record_id"), F.col("record_num").alias("bib_num")
    )
    rows = (
        loans.join(patron_nums, "patron_record_id")
        .join(items, "item_record_id")
        .join(item_nums, "item_record_id")
        .join(links, "item_record_id")
        .join(bibs, "bib_record_id")
    )
    # The day's titles' fields, from one pass over each field table.
    names = ["call_number", "call_field", "control_number", "lccn_field", "lccn"]
    day_titles = loans.select("item_record_id").join(links, "item_record_id").select(
        F.col("bib_record_id").alias("record_id")
    )
    lists = field_lists(lib, names, day_titles).withColumnRenamed("record_id", "bib_record_id")
    rows = explode_fields(
        rows.join(props, "bib_record_id", "left")
        .join(bib_nums, "bib_record_id", "left")
        .join(lists, "bib_record_id", "left"),
        names,
    )
    out = rows.select(
        record_label("p", F.col("patron_num")).alias("patron_record_num"),
        format_minute(F.col("checkout_gmt")).alias("checkout_date"),
        F.col("location_code").alias("item_location"),
        F.col("material_code").alias("material_type"),
        F.col("checkout_statistic_group_code_num").alias("item_checkout_location"),
        record_label("i", F.col("item_num")).alias("item_record_num"),
        F.coalesce("call_number", "call_field").alias("call_number"),
        F.col("control_number").alias("oclc_number"),
        record_label("b", F.col("bib_num")).alias("bib_record_number"),
        F.coalesce("lccn", "lccn_field").alias("lccn"),
        F.col("language_code").alias("language"),
    )
    return out.distinct() if distinct else out


def holdings_export(lib: Library, min_barcode_len: int = 10, distinct: bool = False) -> DataFrame:
    """Every barcoded copy whose primary title has an ISBN or UPC.

    One row per title, primary copy, barcode, and combination of the title's
    020$a, 024$a, 092$a and 092 field rows, kept when the raw barcode has at
    least ``min_barcode_len`` characters (spaces count) and the combination has
    an ISBN or a UPC. The ISBN wins over the UPC; both are sent uncleaned.
    ``distinct`` drops repeated output rows.

    The title fields come from one pass over ``subfield`` and one over
    ``varfield`` (per-title lists), joined once and expanded per combination.
    """
    link = lib.bib_record_item_record_link
    primary = link.filter(link.bibs_display_order == 0).select("bib_record_id", "item_record_id")
    bibs = lib.bib_record.select(F.col("record_id").alias("bib_record_id"))
    items = lib.item_record.select(F.col("record_id").alias("item_record_id"))
    vf = lib.varfield
    barcodes = vf.filter(
        (vf.varfield_type_code == "b") & (F.length(vf.field_content) >= min_barcode_len)
    ).select(F.col("record_id").alias("item_record_id"), F.col("field_content").alias("barcode"))
    lists = (
        field_lists(lib, ["isbn", "upc", "call_number", "call_field"])
        .filter((F.size("isbn") > 0) | (F.size("upc") > 0))
        .withColumnRenamed("record_id", "bib_record_id")
    )
    bib_nums = records_of_type(lib, "b").select(
        F.col("id").alias("bib_record_id"), F.col("record_num").alias("bib_num")
    )
    props = lib.bib_record_property.select("bib_record_id", "best_title")
    # Copy-keyed joins first, then every title-keyed join on one partitioning.
    copies = primary.join(items, "item_record_id").join(barcodes, "item_record_id")
    titled = copies.join(bibs, "bib_record_id").join(lists, "bib_record_id")
    rows = explode_fields(titled, ["isbn", "upc"]).filter(
        F.col("isbn").isNotNull() | F.col("upc").isNotNull()
    )
    rows = (
        explode_fields(rows, ["call_number", "call_field"])
        .join(bib_nums, "bib_record_id", "left")
        .join(props, "bib_record_id", "left")
    )
    out = rows.select(
        "barcode",
        F.coalesce("isbn", "upc").alias("isbn_field"),
        F.coalesce("call_number", "call_field").alias("call_number"),
        record_label("b", F.col("bib_num")).alias("bib_num"),
        F.col("best_title").alias("title"),
    )
    return out.distinct() if distinct else out


def exportable_items(lib: Library, min_barcode_len: int = 10) -> DataFrame:
    """Distinct copies the holdings export may send, with their primary title."""
    link = lib.bib_record_item_record_link
    primary = link.filter(link.bibs_display_order == 0).select("bib_record_id", "item_record_id")
    vf = lib.varfield
    barcoded = vf.filter(
        (vf.varfield_type_code == "b") & (F.length(vf.field_content) >= min_barcode_len)
    ).select(F.col("record_id").alias("item_record_id"))
    sf = lib.subfield
    identified = sf.filter(
        sf.marc_tag.isin("020", "024") & (sf.tag == "a")
    ).select(F.col("record_id").alias("bib_record_id"))
    items = lib.item_record.select(F.col("id").alias("item_record_id"))
    return (
        items.join(barcoded, "item_record_id", "left_semi")
        .join(primary, "item_record_id")
        .join(identified, "bib_record_id", "left_semi")
        .select("item_record_id", "bib_record_id")
        .distinct()
    )

