"""The list of copies to fetch from the shelves for waiting requests.

Requests are served in the order they were placed, and each takes the lowest suitable copy
that is left. Served one after another, a bestseller's queue would be one long loop. But who takes a copy
depends on two numbers only: how many requests for the title came before the first request for this very copy, and
how many of them took lower copies. The first comes from numbering the requests over many tasks. The
second is a running total over a title's copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.collection import copy_titles, item_labels, with_title
from shelfwise.operators.numbering import numbered
from shelfwise.operators.records import subfields
from shelfwise.operators.usage import non_ill_holds
from shelfwise.session import materialize
from shelfwise.sources.library import Library


def deal_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``place`` of the request for the title that takes each copy, null if none does.

    Rows are ``title, item, earlier`` in order of title and copy. ``earlier`` counts the requests for the title that
    can have the copy: those placed before the first request for the copy itself, or all without one. Only
    the running total of a title is kept, however many copies it has.
    """
    title, served = None, 0
    for batch in batches:
        places = []
        for own, earlier in zip(batch["title"].to_pylist(), batch["earlier"].to_pylist()):
            if own != title:
                title, served = own, 0
            taken = earlier > served
            served += taken
            places.append(served if taken else None)
        yield pa.RecordBatch.from_arrays(
            [batch["title"], batch["item"], pa.array(places, pa.int32())], names=["title", "item", "place"]
        )


def served_requests(requests: DataFrame, copies: DataFrame) -> DataFrame:
    """``hold_id, item``: the copy that each request gets, if one is left for it.

    ``requests`` has ``hold_id, record_id, placed_gmt``, each request once; ``copies`` has ``item, title``, each free
    copy once, with a null title if unknown. A request's record is a title or a copy.
    """
    # Titles and copies share one id space, so a copy without a title can be a group of its own.
    copies = materialize(copies.select("item", F.coalesce("title", "item").alias("title")))
    placed = F.struct("placed_gmt", "hold_id")
    # Of the requests for one copy only the first can get it.
    for_copy = (
        requests.join(copies, requests.record_id == copies.item)
        .groupBy("title", "item")
        .agg(F.min(placed).alias("placed"))
    )
    with_copies = copies.filter("title != item").select("title").distinct()
    for_title = requests.join(with_copies, requests.record_id == with_copies.title).select(
        "title", F.lit(None).cast("long").alias("item"), placed.alias("placed")
    )
    queue = materialize(for_copy.unionByName(for_title))
    # Requests for a title and for its copies are numbered apart, the latter under the negative id, and then together.
    apart = queue.withColumn("line", F.when(F.col("item").isNull(), F.col("title")).otherwise(-F.col("title")))
    apart = numbered(apart, "line", [F.col("placed")], "place", few_groups=False)
    both = materialize(numbered(apart, "title", [F.col("placed")], "among_all", few_groups=False))

    first = both.filter("item is not null").select("item", "placed.hold_id", (F.col("among_all") - F.col("place")).alias("before"))
    lines = both.filter("item is null").select("title", "place", "placed.hold_id")
    lengths = lines.groupBy("title").agg(F.max("place").alias("all"))
    wanted = (
        copies.join(first.select("item", "before"), "item", "left")
        .join(lengths, "title", "left")
        .select("title", "item", F.coalesce("before", "all").alias("earlier"))
        .dropna()
    )
    dealt = wanted.repartition("title").sortWithinPartitions("title", "item")
    dealt = materialize(dealt.mapInArrow(deal_copies, "title long, item long, place int"))
    by_title = dealt.dropna().join(lines, ["title", "place"]).select("hold_id", "item")
    return by_title.unionByName(dealt.filter("place is null").join(first, "item").select("hold_id", "item"))


def paging_list(lib: Library) -> DataFrame:
    """Copies to fetch from the shelves, each with the request it is for, its shelf and its pickup location.

    Waiting requests are neither frozen nor interlibrary loans. Free copies are available by their status and not on
    loan. A copy serves requests for itself and for its primary title. Unknown details are NULL.
    """
    waiting = non_ill_holds(lib).filter("status = '0' and not is_frozen").dropDuplicates(["id"])
    waiting = waiting.withColumnRenamed("id", "hold_id")
    shelf = lib.item_record.filter("item_status_code = '-'").select(F.col("id").alias("item_record_id"), "location_code")
    free = shelf.join(lib.checkout.select("item_record_id"), "item_record_id", "left_anti")
    titled = free.join(copy_titles(lib), "item_record_id", "left")
    served = served_requests(
        waiting.select("hold_id", "record_id", "placed_gmt"),
        titled.select(F.col("item_record_id").alias("item"), F.col("bib_record_id").alias("title")),
    ).withColumnRenamed("item", "item_record_id")
    numbers = subfields(lib, "092", "a").groupBy(F.col("record_id").alias("bib_record_id"))
    return (
        with_title(lib, served.join(free, "item_record_id"), "best_title")
        .join(waiting.select("hold_id", "pickup_location_code"), "hold_id")
        .join(item_labels(lib), "item_record_id", "left")
        .join(numbers.agg(F.max("content").alias("call_number")), "bib_record_id", "left")
        .select(
            "hold_id",
            "item_record_id",
            "item_no",
            "location_code",
            "call_number",
            F.col("best_title").alias("title"),
            F.col("pickup_location_code").alias("pickup_location"),
        )
    )
