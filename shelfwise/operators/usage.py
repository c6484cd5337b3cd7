"""Shelf usage and hold-limit reports.

``location_utilization`` answers "how much of each shelf is out?".
The hold-limit reports find patrons at the request limit and how long ago they
placed their newest request, to decide whether the limit should be raised.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.config import SNAPSHOT_DAY
from shelfwise.functions.dates import days_between
from shelfwise.sources.library import Library


def location_utilization(
    lib: Library, with_percent: bool = False, include_idle: bool = False
) -> DataFrame:
    """Current loans and total copies per location code.

    Both sides are grouped before the join, so the join sees one row per
    location. By default locations with no loans, the NULL location and loans
    whose copy is missing give no row; ``include_idle`` keeps every location
    with copies (0 loans), and ``with_percent`` adds the share of copies out.
    """
    items = lib.item_record.select(F.col("id").alias("item_record_id"), "location_code")
    loans = (
        lib.checkout.select("item_record_id")
        .join(items, "item_record_id")
        .groupBy("location_code")
        .agg(F.count(F.lit(1)).alias("checked_out"))
    )
    copies = items.groupBy("location_code").agg(F.count(F.lit(1)).alias("total_items"))
    if include_idle:
        joined = copies.filter(F.col("location_code").isNotNull()).join(loans, "location_code", "left")
    else:
        joined = loans.join(copies, "location_code")
    cols = [
        "location_code",
        F.coalesce(F.col("checked_out"), F.lit(0)).alias("checked_out"),
        "total_items",
    ]
    if with_percent:
        cols.append(
            F.round(F.coalesce(F.col("checked_out"), F.lit(0)) * 100.0 / F.col("total_items"), 2).alias(
                "percent_out"
            )
        )
    return joined.select(*cols).orderBy("location_code")


def non_ill_holds(lib: Library) -> DataFrame:
    """Holds whose interlibrary-loan flag is false; NULL fails."""
    h = lib.holds
    return h.filter(h.is_ill == F.lit(False))


def patron_hold_counts(lib: Library) -> DataFrame:
    """Per patron: number of non-interlibrary holds and the date of the newest.

    A plain grouped aggregate: partial counts are combined map-side, so a
    patron with many requests costs no more than one with few.
    """
    return non_ill_holds(lib).groupBy("patron_record_id").agg(
        F.count(F.lit(1)).alias("holds"),
        F.max(F.to_date("placed_gmt")).alias("last_hold"),
    )


def patrons_at_hold_limit(
    lib: Library,
    as_of: date = SNAPSHOT_DAY,
    limit: int = 15,
    exempt_ptype: int = 15,
) -> DataFrame:
    """Non-exempt patrons with at least ``limit`` non-interlibrary holds.

    ``wait_time`` is the number of days from the newest such hold to ``as_of``.
    A NULL patron type fails the exemption test.
    """
    counts = patron_hold_counts(lib).filter(F.col("holds") >= limit)
    patrons = lib.patron_record.filter(F.col("ptype_code") != exempt_ptype).select(
        F.col("id").alias("patron_record_id")
    )
    return counts.join(patrons, "patron_record_id").select(
        F.lit(as_of).alias("as_of"),
        "patron_record_id",
        days_between(as_of, F.col("last_hold")).alias("wait_time"),
    )


def hold_limit_summary(
    lib: Library,
    as_of: date = SNAPSHOT_DAY,
    limit: int = 15,
    exempt_ptype: int = 15,
) -> DataFrame:
    """Count and mean wait of the patrons at the limit; always exactly one row."""
    at_limit = patrons_at_hold_limit(lib, as_of, limit, exempt_ptype)
    return at_limit.agg(
        F.count(F.lit(1)).alias("patrons"),
        F.avg(F.col("wait_time").cast("double")).alias("avg_wait"),
    ).select(F.lit(as_of).alias("as_of"), "patrons", "avg_wait")
