"""Reports for managing the collection: turnover, waits, shelf clearing, buying and weeding.

They read the loan and hold histories next to the current tables. Repeated rows of
a history (same id) count once, whatever order they arrive in.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.config import SNAPSHOT_DAY
from shelfwise.functions.dates import age_days
from shelfwise.functions.text import record_label
from shelfwise.operators.holds import READY_STATUSES, hold_targets
from shelfwise.operators.records import primary_links, subfields
from shelfwise.operators.usage import non_ill_holds
from shelfwise.sources.library import Library

#: Status codes of copies that can serve a request: available, on the hold shelf, in transit.
SERVING_STATUSES = ("-", "!", "t")


def copy_titles(lib: Library) -> DataFrame:
    """``item_record_id, bib_record_id``: one primary title per copy, the lowest if it has several."""
    return primary_links(lib).groupBy("item_record_id").agg(F.min("bib_record_id").alias("bib_record_id"))


def with_title(lib: Library, copies: DataFrame, *properties: str) -> DataFrame:
    """``copies`` with the primary title's id and properties, NULL when unknown."""
    known = lib.bib_record_property.select("bib_record_id", *properties)
    return copies.join(copy_titles(lib), "item_record_id", "left").join(known, "bib_record_id", "left")


def item_labels(lib: Library) -> DataFrame:
    """``item_record_id, item_no, creation_date_gmt`` of every copy, with its printed number."""
    rm = lib.record_metadata
    return rm.filter(rm.record_type_code == "i").select(
        F.col("id").alias("item_record_id"),
        record_label(F.col("record_type_code"), F.col("record_num")).alias("item_no"),
        "creation_date_gmt",
    )


def shelf_turnover(
    lib: Library, first_month: date = date(2013, 7, 1), last_month: date = date(2014, 6, 1)
) -> DataFrame:
    """Per month, shelf location and material: copies, loans made, copies out at its end, loans per copy.

    Every pair that has copies gives a row for every month. Copies without a
    location are left out. Loans are counted by the months of their start and
    return first, so what is spread over the months are counts, not loans.
    """
    first, last = F.lit(first_month.replace(day=1)), F.lit(last_month.replace(day=1))
    items = lib.item_record.filter("location_code is not null").select(
        F.col("id").alias("item_record_id"), "location_code"
    )
    shelved = with_title(lib, items, "material_code").select("item_record_id", "location_code", "material_code")

    returned = lib.loan_history.select("id", F.lit(0).alias("open"), "item_record_id", "checkout_gmt", "returned_gmt")
    current = lib.checkout.select(
        "id", F.lit(1).alias("open"), "item_record_id", "checkout_gmt", F.lit(None).cast("timestamp_ntz").alias("returned_gmt")
    )
    loans = (
        returned.unionByName(current)
        .groupBy("id")
        .agg(F.min(F.struct("open", "item_record_id", "checkout_gmt", "returned_gmt")).alias("loan"))
        .select(
            "loan.item_record_id",
            F.trunc("loan.checkout_gmt", "month").alias("made"),
            F.trunc("loan.returned_gmt", "month").alias("ended"),
        )
        # A return dated before the loan ends it in the month it was made.
        .withColumn("ended", F.expr("if(ended < made, made, ended)"))
    )
    counted = loans.join(shelved, "item_record_id").groupBy("location_code", "material_code", "made", "ended").count()
    # A loan without a start was made in no month; least() skips the NULL of loans still out.
    counted = counted.filter("made is not null")
    start, end = F.greatest("made", first), F.least("ended", last)
    spread = counted.filter(start <= end).withColumn("month", F.explode(F.sequence(start, end, F.expr("interval 1 month"))))
    per_month = spread.groupBy("month", "location_code", "material_code").agg(
        F.sum(F.when(F.col("month") == F.col("made"), F.col("count"))).alias("_loans"),
        F.sum(F.when(~F.col("month").eqNullSafe(F.col("ended")), F.col("count"))).alias("_out"),
    )

    pairs = shelved.groupBy("location_code", "material_code").agg(F.count("*").alias("copies"))
    grid = pairs.withColumn("month", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
    g, m = grid.alias("g"), per_month.alias("m")
    same = (
        (F.col("g.month") == F.col("m.month"))
        & (F.col("g.location_code") == F.col("m.location_code"))
        & F.col("g.material_code").eqNullSafe(F.col("m.material_code"))
    )
    made = F.coalesce("m._loans", F.lit(0))
    return g.join(m, same, "left").select(
        "g.month",
        "g.location_code",
        "g.material_code",
        "g.copies",
        made.alias("loans"),
        F.coalesce("m._out", F.lit(0)).alias("out_at_end"),
        (made / F.col("g.copies")).alias("turnover"),
    )


def hold_wait_times(lib: Library) -> DataFrame:
    """Days from request to ready copy, per month of readiness and material: number, median, 90th percentile.

    Percentiles are waits that occur: the smallest that covers the share. They come
    from counts per wait, so a busy month is never gathered in one task.
    """
    h = lib.hold_status_history
    ready = F.when(h.status.isin(*READY_STATUSES), F.struct("changed_gmt", "id", "item_record_id"))
    waits = (
        h.filter(h.status.isin("0", *READY_STATUSES))
        .groupBy("hold_id")
        .agg(F.min(F.when(h.status == "0", h.changed_gmt)).alias("placed"), F.min(ready).alias("ready"))
        .filter("ready.changed_gmt >= placed")
        .select(
            F.col("ready.item_record_id").alias("item_record_id"),
            F.trunc("ready.changed_gmt", "month").alias("month"),
            F.datediff("ready.changed_gmt", "placed").alias("wait"),
        )
    )
    counts = with_title(lib, waits, "material_code").groupBy("month", "material_code", "wait").agg(F.count("*").alias("n"))
    group = Window.partitionBy("month", "material_code")
    shares = counts.withColumn("requests", F.sum("n").over(group)).withColumn(
        "covered", 100 * F.sum("n").over(group.orderBy("wait"))
    )
    return shares.groupBy("month", "material_code").agg(
        F.max("requests").alias("requests"),
        F.min(F.expr("if(covered >= 50 * requests, wait, null)")).alias("median_days"),
        F.min(F.expr("if(covered >= 90 * requests, wait, null)")).alias("p90_days"),
    )


def stale_hold_shelf(lib: Library, as_of: date = SNAPSHOT_DAY, pickup_days: int = 7) -> DataFrame:
    """Copies on the hold shelf for more than ``pickup_days`` days, with the request they were set aside for.

    The wait starts with the copy's newest ready status, even if that request was
    cancelled later. Copies without one are not listed.
    """
    h = lib.hold_status_history
    newest = (
        h.filter(h.status.isin(*READY_STATUSES))
        .groupBy("item_record_id")
        .agg(F.max(F.struct("changed_gmt", "id", "hold_id")).alias("ready"))
        .select("item_record_id", "ready.hold_id", F.col("ready.changed_gmt").alias("ready_gmt"))
    )
    shelf = lib.item_record.filter("item_status_code = '!'").select(F.col("id").alias("item_record_id"))
    waiting = shelf.join(newest, "item_record_id").withColumn("days_waiting", age_days("ready_gmt", as_of))
    waiting = waiting.filter(F.col("days_waiting") > pickup_days)
    pickup = lib.holds.select(F.col("id").alias("hold_id"), "pickup_location_code")
    pickup = pickup.join(waiting.select("hold_id"), "hold_id", "left_semi")
    pickup = pickup.groupBy("hold_id").agg(F.min("pickup_location_code").alias("pickup_location"))
    return (
        with_title(lib, waiting, "best_title")
        .join(item_labels(lib), "item_record_id", "left")
        .join(pickup, "hold_id", "left")
        .select(
            "item_record_id", "item_no", F.col("best_title").alias("title"), "pickup_location", "hold_id", "ready_gmt", "days_waiting"
        )
    )


def purchase_alerts(lib: Library, ratio: int = 5) -> DataFrame:
    """Titles with more than ``ratio`` waiting requests per copy, and how many copies would settle that.

    Requests are counted per requested record before the join, so a bestseller's
    queue meets its title as one row.
    """
    queues = (
        non_ill_holds(lib)
        .filter("status = '0'")
        .groupBy("record_id")
        .agg(F.count_distinct("id").alias("queue"), F.min("placed_gmt").alias("oldest_request"))
        .join(hold_targets(lib), "record_id")
        .groupBy("bib_record_id", "bib_num")
        .agg(F.sum("queue").alias("queue"), F.min("oldest_request").alias("oldest_request"))
    )
    serving = lib.item_record.filter(F.col("item_status_code").isin(*SERVING_STATUSES))
    copies = (
        primary_links(lib)
        .join(serving.select(F.col("id").alias("item_record_id")), "item_record_id", "left_semi")
        .groupBy("bib_record_id")
        .agg(F.count_distinct("item_record_id").alias("copies"))
    )
    titles = lib.bib_record_property.select("bib_record_id", F.col("best_title").alias("title"))
    return (
        queues.join(copies, "bib_record_id", "left")
        .fillna(0, ["copies"])
        .filter(F.col("queue") > ratio * F.col("copies"))
        .join(titles, "bib_record_id", "left")
        .withColumn("copies_to_buy", F.ceil(F.col("queue") / ratio) - F.col("copies"))
        .select("bib_record_id", "bib_num", "title", "queue", "copies", "copies_to_buy", "oldest_request")
    )


def weeding_list(lib: Library, as_of: date = SNAPSHOT_DAY, idle_days: int = 180) -> DataFrame:
    """Copies on the shelf that are at least ``idle_days`` old and were not on loan in that time.

    ``call_number`` is the greatest one of the copy's primary title. A copy whose
    age is unknown is not listed.
    """
    idle_since = as_of - timedelta(days=idle_days)
    shelf = lib.item_record.filter("item_status_code = '-'").select(F.col("id").alias("item_record_id"), "location_code")
    returns = lib.loan_history.groupBy("item_record_id").agg(F.max("returned_gmt").alias("last_returned"))
    idle = (
        shelf.join(lib.checkout.select("item_record_id"), "item_record_id", "left_anti")
        .join(item_labels(lib).filter(F.to_date("creation_date_gmt") <= F.lit(idle_since)), "item_record_id")
        .join(returns, "item_record_id", "left")
        .filter(F.col("last_returned").isNull() | (F.to_date("last_returned") <= F.lit(idle_since)))
    )
    numbers = subfields(lib, "092", "a").groupBy(F.col("record_id").alias("bib_record_id"))
    return (
        with_title(lib, idle, "best_title")
        .join(numbers.agg(F.max("content").alias("call_number")), "bib_record_id", "left")
        .select("item_record_id", "item_no", "location_code", "call_number", F.col("best_title").alias("title"), "last_returned")
    )
