"""Titles that came back lately and can be borrowed now, for a display of ideas to take home."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.config import CATALOGUE_RECORD_URL, SNAPSHOT_DAY
from shelfwise.functions.dates import day_bounds
from shelfwise.functions.provider import ProviderAddresses
from shelfwise.functions.text import catalogue_link
from shelfwise.operators.categories import DEFAULT_CATEGORIES, classified_titles, feed_categories
from shelfwise.operators.enrichment import title_cover_links
from shelfwise.operators.records import primary_links, records_of_type
from shelfwise.session import materialize
from shelfwise.sources.library import Library


def returned_titles(lib: Library, as_of: date = SNAPSHOT_DAY, days: int = 7) -> DataFrame:
    """``record_id, returned_gmt`` of titles with a copy that came back in the last ``days`` days and is free now.

    The days end with ``as_of``. A copy is free if its status is available and no loan is open. ``returned_gmt`` is
    the newest return of such a copy.
    """
    start, _ = day_bounds(as_of - timedelta(days=days - 1))
    _, end = day_bounds(as_of)
    returned = lib.between("loan_history", "returned_gmt", start, end)
    returned = returned.groupBy("item_record_id").agg(F.max("returned_gmt").alias("returned_gmt"))
    available = lib.item_record.filter(F.col("item_status_code") == "-").select(F.col("id").alias("item_record_id"))
    free = returned.join(available, "item_record_id", "left_semi").join(lib.checkout, "item_record_id", "left_anti")
    return (
        free.join(primary_links(lib), "item_record_id")
        .groupBy(F.col("bib_record_id").alias("record_id"))
        .agg(F.max("returned_gmt").alias("returned_gmt"))
    )


def recently_returned_gallery(
    lib: Library,
    as_of: date = SNAPSHOT_DAY,
    days: int = 7,
    addresses: ProviderAddresses = ProviderAddresses(),
    answers: DataFrame | None = None,
    link_base: str = CATALOGUE_RECORD_URL,
) -> DataFrame:
    """The titles of :func:`returned_titles` that have a medium cover, once per feed category they belong to.

    ``category, bib_record_id, bib_num, title, img_link, link, returned_gmt``. Only the
    returned titles are classified and looked up at the provider. ``answers`` is an index of the responses.
    """
    titles = materialize(returned_titles(lib, as_of, days))
    covers = title_cover_links(lib, addresses, titles, answers).filter("medium_cover is not null")
    covered = materialize(covers.select(F.col("bib_record_id").alias("record_id"), F.col("medium_cover").alias("img_link")))
    matches = classified_titles(lib, feed_categories(DEFAULT_CATEGORIES), titles=covered)
    names = lib.bib_record_property.select(F.col("bib_record_id").alias("record_id"), F.col("best_title").alias("title"))
    numbers = records_of_type(lib, "b").select(F.col("id").alias("record_id"), F.col("record_num").alias("bib_num"))
    return (
        matches.select("category", F.col("bib_record_id").alias("record_id"))
        .join(covered, "record_id")
        .join(titles, "record_id")
        .join(numbers, "record_id")
        .join(names, "record_id", "left")
        .select(
            "category",
            F.col("record_id").alias("bib_record_id"),
            "bib_num",
            "title",
            "img_link",
            catalogue_link(F.col("bib_num"), link_base).alias("link"),
            "returned_gmt",
        )
    )
