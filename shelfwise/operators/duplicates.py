"""Titles that were catalogued more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.operators.holds import hold_bibs
from shelfwise.operators.records import primary_links, subfields
from shelfwise.session import materialize
from shelfwise.sources.library import Library


def isbn_key(content: Column | str) -> Column:
    """What the 10- and 13-digit forms of an ISBN have in common, NULL if ``content`` begins with neither.

    Both forms of a book share nine digits. Only the 978 range has a 10-digit form, so
    other 13-digit numbers keep all but their check digit.
    """
    run = F.regexp_extract(F.regexp_replace(content, "[- ]", ""), "^[0-9xX]*", 0)
    return (
        F.when(run.rlike("^[0-9]{9}[0-9xX]$"), F.substring(run, 1, 9))
        .when(run.rlike("^978[0-9]{10}$"), F.substring(run, 4, 9))
        .when(run.rlike("^[0-9]{13}$"), F.substring(run, 1, 12))
    )


def duplicate_groups(lib: Library) -> DataFrame:
    """``bib_record_id, group_id``: the titles that share an ISBN with another, directly or through others.

    Each title is linked to the lowest one with the same ISBN only, so a number that was given to
    thousands of titles makes thousands of links and not their square.
    """
    titles = lib.bib_record.select(F.col("record_id").alias("bib_record_id"))
    keys = subfields(lib, "020", "a").select(F.col("record_id").alias("bib_record_id"), isbn_key("content").alias("key"))
    keys = materialize(keys.dropna().distinct().join(titles, "bib_record_id", "left_semi"))
    lowest = keys.groupBy("key").agg(F.min("bib_record_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    links = keys.join(lowest, "key").select(F.col("bib_record_id").alias("a"), "b").filter("a != b")
    return connected_components(links).select(F.col("node").alias("bib_record_id"), F.col("component").alias("group_id"))


def duplicate_titles(lib: Library) -> DataFrame:
    """Titles catalogued more than once, with their copies and requests, and the one of each group to ``keep``.

    The title with the most copies stays, the lowest among equals, so that the fewest copies must be moved.
    """
    found = materialize(duplicate_groups(lib))
    ids = found.select("bib_record_id")
    items = lib.item_record.select(F.col("id").alias("item_record_id"))
    copies = primary_links(lib).join(ids, "bib_record_id", "left_semi").join(items, "item_record_id", "left_semi")
    copies = copies.distinct().groupBy("bib_record_id").agg(F.count("*").alias("copies"))
    requests = hold_bibs(lib).select("bib_record_id", "hold_id").join(ids, "bib_record_id", "left_semi")
    requests = requests.distinct().groupBy("bib_record_id").agg(F.count("*").alias("requests"))
    counted = materialize(
        found.join(copies, "bib_record_id", "left").join(requests, "bib_record_id", "left").fillna(0, ["copies", "requests"])
    )
    kept = counted.groupBy("group_id").agg(F.max(F.struct("copies", (-F.col("bib_record_id")).alias("lowest"))).alias("best"))
    kept = kept.select((-F.col("best.lowest")).alias("bib_record_id"), F.lit(True).alias("keep"))
    titles = lib.bib_record_property.select("bib_record_id", F.col("best_title").alias("title"))
    return (
        counted.join(kept, "bib_record_id", "left")
        .join(titles, "bib_record_id", "left")
        .select("bib_record_id", "group_id", "title", "copies", "requests", F.coalesce("keep", F.lit(False)).alias("keep"))
    )
