"""What patrons borrow: titles that go together, places in hold queues, and the year's figures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import day_bounds
from shelfwise.operators.collection import SERVING_STATUSES
from shelfwise.operators.holds import hold_bibs
from shelfwise.operators.numbering import numbered
from shelfwise.operators.records import primary_links
from shelfwise.operators.usage import non_ill_holds
from shelfwise.session import materialize
from shelfwise.sources.library import Library


def borrowed_titles(lib: Library) -> DataFrame:
    """Distinct ``patron, title`` of past and open loans whose patron is known."""
    loans = lib.loan_history.select("patron_record_id", "item_record_id").unionByName(
        lib.checkout.select("patron_record_id", "item_record_id")
    )
    titles = loans.dropna(subset=["patron_record_id"]).distinct().join(primary_links(lib), "item_record_id")
    return titles.select(F.col("patron_record_id").alias("patron"), F.col("bib_record_id").alias("title")).distinct()


def shared_borrowers(borrowed: DataFrame, block: int = 500) -> DataFrame:
    """``a, b, shared``: how many patrons borrowed both titles, for each two titles with ``a < b`` that share one.

    A patron's titles are cut into blocks of about ``block``. Each pair of blocks is joined on its own, so the pairs of
    one who borrowed thousands spread over many tasks. The counts are partly summed before they are shuffled.
    """
    sizes = borrowed.groupBy("patron").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = borrowed.join(sizes.filter("blocks > 1"), "patron", "left").fillna(1, ["blocks"])
    own = F.pmod(F.xxhash64("title"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = placed.select("patron", own.alias("i"), others.alias("j"), F.col("title").alias("a"))
    second = placed.select("patron", others.alias("i"), own.alias("j"), F.col("title").alias("b"))
    return first.join(second, ["patron", "i", "j"]).filter("a < b").groupBy("a", "b").agg(F.count("*").alias("shared"))


def reading_suggestions(lib: Library, k: int = 10, min_shared: int = 2) -> DataFrame:
    """Per title, the ``k`` others that its borrowers most distinctively borrowed too.

    ``score`` is the number of shared borrowers over the geometric mean of both titles' borrowers. Titles with
    fewer than ``min_shared`` borrowers cannot share so many, and are left out before the pairs are counted.
    """
    borrowed = materialize(borrowed_titles(lib))
    borrowers = borrowed.groupBy("title").agg(F.count("*").alias("n")).filter(F.col("n") >= min_shared)
    pairs = shared_borrowers(borrowed.join(borrowers.select("title"), "title", "left_semi"))
    pairs = pairs.filter(F.col("shared") >= min_shared)
    both = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    found = (
        pairs.select("shared", both)
        .join(borrowers.select(F.col("title").alias("a"), F.col("n").alias("n_a")), "a")
        .join(borrowers.select(F.col("title").alias("b"), F.col("n").alias("n_b")), "b")
    )
    # Among the partners of one title its own borrowers are the same, so they do not change the order.
    best = Window.partitionBy("a").orderBy((F.col("shared") * F.col("shared") / F.col("n_b")).desc(), "b")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        F.col("a").alias("bib_record_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("b").alias("suggested_bib_record_id"),
        F.col("shared").alias("shared_patrons"),
        (F.col("shared") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("score"),
    )


def hold_queue_positions(lib: Library) -> DataFrame:
    """The place of every waiting request in its title's queue, and the days it will probably take.

    A title's mean loan time, times the place, over the copies that can serve it. The requests
    are numbered by ranges, so a bestseller's queue is no single task's work.
    """
    waiting = non_ill_holds(lib).filter("status = '0'").dropDuplicates(["id"])
    waiting = hold_bibs(lib, waiting).select("hold_id", "bib_record_id", "patron_record_id", "placed_gmt").distinct()
    order = [F.col("placed_gmt"), F.col("hold_id")]
    placed = materialize(numbered(waiting, "bib_record_id", order, "position", few_groups=False))
    queues = placed.groupBy("bib_record_id").agg(F.count("*").alias("queue"))

    links = primary_links(lib).distinct().join(queues.select("bib_record_id"), "bib_record_id", "left_semi")
    serving = lib.item_record.filter(F.col("item_status_code").isin(*SERVING_STATUSES))
    copies = links.join(serving.select(F.col("id").alias("item_record_id")).distinct(), "item_record_id")
    copies = copies.groupBy("bib_record_id").agg(F.count("*").alias("copies"))
    loans = lib.loan_history.dropDuplicates(["id"]).join(links, "item_record_id")
    seconds = F.avg((F.unix_micros(F.col("returned_gmt").cast("timestamp")) - F.unix_micros(F.col("checkout_gmt").cast("timestamp"))) / 1e6)
    days = loans.groupBy("bib_record_id").agg((seconds / 86_400).alias("loan_days"))
    return (
        placed.join(queues, "bib_record_id")
        .join(copies, "bib_record_id", "left")
        .join(days, "bib_record_id", "left")
        .select(
            "hold_id",
            "bib_record_id",
            "patron_record_id",
            F.col("position").cast("long").alias("position"),
            "queue",
            F.coalesce("copies", F.lit(0).cast("long")).alias("copies"),
            (F.col("position") * F.col("loan_days") / F.col("copies")).alias("expected_days"),
        )
    )


#: The columns of the yearly figures, and what tells that a row is broken down by them.
BREAKDOWN = {"home_library_code": "per_library", "ptype_code": "per_ptype", "material_code": "per_material"}


def annual_usage_report(lib: Library, first: date, last: date) -> DataFrame:
    """Loans, borrowers and titles from ``first`` to ``last`` by home library, patron type and material, with all subtotals.

    Loans are first reduced to the different borrowers and titles of each combination. Only these small
    tables are expanded to the eight breakdowns.
    """
    start, end = day_bounds(first)[0], day_bounds(last)[1]
    columns = ["id", "patron_record_id", "item_record_id", "checkout_gmt"]
    returned, current = (lib.between(name, "checkout_gmt", start, end).select(*columns) for name in ("loan_history", "checkout"))
    loans = returned.unionByName(current.join(lib.loan_history.select("id"), "id", "left_anti"))
    patrons = lib.patron_record.select(F.col("id").alias("patron_record_id"), "home_library_code", "ptype_code")
    titles = primary_links(lib).groupBy("item_record_id").agg(F.min("bib_record_id").alias("bib_record_id"))
    facts = materialize(
        loans.dropDuplicates(["id"])
        .join(patrons, "patron_record_id", "left")
        .join(titles, "item_record_id", "left")
        .join(lib.bib_record_property.select("bib_record_id", "material_code"), "bib_record_id", "left")
        .groupBy(*BREAKDOWN, F.col("patron_record_id").alias("borrower"), F.col("bib_record_id").alias("title"))
        .agg(F.count("*").alias("loans"))
    )
    flags = [(F.grouping(column) == 0).alias(flag) for column, flag in BREAKDOWN.items()]
    totals = facts.groupBy(*BREAKDOWN).agg(F.sum("loans").alias("loans")).cube(*BREAKDOWN).agg(*flags, F.sum("loans").alias("loans"))
    parts = [totals.withColumns({"borrowers": F.lit(0), "titles": F.lit(0)})]
    for name, column in (("borrowers", "borrower"), ("titles", "title")):
        counts = facts.select(*BREAKDOWN, column).distinct().cube(*BREAKDOWN).agg(*flags, F.count_distinct(column).alias(name))
        parts.append(counts.withColumns({n: F.lit(0) for n in ("loans", "borrowers", "titles") if n != name}))
    none = {flag: F.lit(False) for flag in BREAKDOWN.values()} | {n: F.lit(0) for n in ("loans", "borrowers", "titles")}
    none |= {column: F.lit(None).cast(facts.schema[column].dataType) for column in BREAKDOWN}
    parts.append(lib.checkout.sparkSession.range(1).select(*(value.alias(name) for name, value in none.items())))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(*BREAKDOWN.values(), *BREAKDOWN).agg(*(F.sum(n).alias(n) for n in ("loans", "borrowers", "titles")))
