"""New-title discovery: search lists and feeds per collection category.

Both start from :func:`classified_titles`: the category matches of every title
with the facts these reports need (greatest ISBN and UPC, whether a
publication date mentions a recent year, whether a copy links to the title),
from one grouped pass over ``subfield``. All categories are computed at once: a
``category`` column replaces one query per category, so the field tables are
scanned once however many categories there are.

Search lists keep the 20 highest-numbered titles per category. The catalogue is read from the
highest record number down until every list is full. The top-k of a part is a
``row_number`` window with a filter, which Spark plans as a partial group
limit before the shuffle: each task forwards at most k rows per category.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.config import NEW_TITLE_YEARS, SNAPSHOT_DAY
from shelfwise.functions.dates import age_days
from shelfwise.functions.predicates import published_in
from shelfwise.functions.text import clean_identifier
from shelfwise.operators.categories import (
    DEFAULT_CATEGORIES,
    category_table,
    classified_titles,
    feed_categories,
    list_categories,
)
from shelfwise.session import materialize
from shelfwise.sources.library import Library


def _bib_nums(lib: Library) -> DataFrame:
    rm = lib.record_metadata
    return rm.filter(rm.record_type_code == "b").select(
        F.col("id").alias("record_id"), F.col("record_num").alias("bib_num")
    )


def highest_numbered_first(lib: Library, at_once: int) -> Iterator[tuple[Library, DataFrame | None]]:
    """The catalogue in parts, from the highest record number down.

    Each part is a library that reads little else, and the ``record_id`` of its titles. The first part has at
    least ``at_once`` titles and each later one about four times as many as all before it, so a reader that stops early
    has read little more than it needed. Titles without a record number come first. A small catalogue is one part, with None for all titles.
    """
    nums = _bib_nums(lib)
    shares = [4.0**-i for i in range(12, 0, -1)]
    count, bounds = nums.agg(F.count("*"), F.percentile_approx("bib_num", [1 - s for s in shares])).first()
    starts = [bound for share, bound in zip(shares, bounds or []) if share * count >= at_once]
    if not starts:
        yield lib, None
        return
    unnumbered = lib.bib_record.select("record_id").join(nums, "record_id", "left_anti")
    if not unnumbered.isEmpty():
        yield lib, unnumbered
    number = F.col("bib_num")
    for start, end in zip([*starts, None], [None, *starts]):
        titles = nums
        if start is not None:
            titles = titles.filter(number > start)
        if end is not None:
            titles = titles.filter(number <= end)
        first, last = titles.agg(F.min("record_id"), F.max("record_id")).first()
        if first is not None:
            yield lib.of_titles(first, last), titles.select("record_id")


def _top_numbered(candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest-numbered rows per category with their ``rank``; unnumbered ones come first."""
    w = Window.partitionBy("category").orderBy(F.col("bib_num").desc_nulls_first(), F.col("record_id").desc())
    return candidates.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def new_titles_ranked(
    lib: Library,
    kind: str | None = None,
    categories=DEFAULT_CATEGORIES,
    years=NEW_TITLE_YEARS,
    k: int = 20,
    at_once: int = 100_000,
) -> DataFrame:
    """``category, rank, bib_num, identifier`` for the ISBN and UPC search lists.

    ``kind`` limits the result to the ``isbn`` or ``upc`` lists; by default
    both are ranked in the same pass. Candidates are classified titles with a
    recent-year publication date, an identifier field and a primary copy
    link; no recency test applies. The ISBN lists take the greatest 020 of any
    subfield letter, so a price can win; the UPC lists take the greatest 024$a.

    Titles are read from the highest record number down, about ``at_once`` at first, and
    only as far as some category still has fewer than ``k``.
    """
    wanting = list_categories(categories, kind)
    isbn_lists = [c.slug for c in wanting if c.list_kind == "isbn"]
    is_isbn = F.col("category").isin(isbn_lists) if isbn_lists else F.lit(False)
    identifier = F.when(is_isbn, F.col("isbn_any")).otherwise(F.col("upc"))
    present = F.when(is_isbn, F.col("has_isbn_field")).otherwise(F.col("has_upc_field"))
    found: DataFrame | None = None
    for part, titles in highest_numbered_first(lib, at_once):
        candidates = (
            classified_titles(part, wanting, years, titles=titles)
            .filter(F.col("recent_year") & present & F.col("has_primary"))
            .select("category", F.col("bib_record_id").alias("record_id"), identifier.alias("identifier"))
            .join(_bib_nums(lib), "record_id", "left")
        )
        top = _top_numbered(candidates, k)
        if titles is None:
            found = top
            break
        top = materialize(top)
        found = top if found is None else found.unionByName(top)
        full = {r["category"] for r in found.groupBy("category").count().filter(F.col("count") >= k).collect()}
        wanting = [c for c in wanting if c.slug not in full]
        if not wanting:
            break
    if titles is not None:
        found = _top_numbered(found.drop("rank"), k)
    return found.select("category", "rank", "bib_num", "identifier")


def new_title_search_lists(
    spark: SparkSession, ranked: DataFrame, categories=DEFAULT_CATEGORIES
) -> DataFrame:
    """One line per list category: cleaned identifiers in rank order, ``' | '``-joined.

    Rows with a NULL identifier are skipped; empty cleaned tokens are kept, so
    separators can be adjacent. A category without identifiers gives ``''``.
    """
    lines = (
        ranked.filter(F.col("identifier").isNotNull())
        .groupBy("category")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("rank", clean_identifier(F.col("identifier")).alias("id")))
            ).alias("_ids")
        )
        .select("category", F.array_join(F.transform("_ids", lambda x: x["id"]), " | ").alias("search_list"))
    )
    cats = category_table(spark, list_categories(categories)).select("category")
    return cats.join(lines, "category", "left").select(
        "category", F.coalesce("search_list", F.lit("")).alias("search_list")
    )


FEED_COLUMNS = (
    "category",
    "bib_num",
    "title",
    "author",
    "isbn",
    "upc",
    "summary",
    "cataloging_date_gmt",
)


def new_title_feed(
    lib: Library,
    as_of: date = SNAPSHOT_DAY,
    categories=DEFAULT_CATEGORIES,
    years=NEW_TITLE_YEARS,
    strict: bool = False,
) -> DataFrame:
    """Feed rows: per feed category, recent-year titles catalogued in its window.

    A title qualifies when its age in days is below the category's window
    (future dates pass, NULL fails) and a publication date mentions a year;
    ungated matches skip both tests unless ``strict``. One row per distinct catalogue summary
    (520$a), NULL when it has none. ISBN and UPC are the greatest 020$a and
    024$a, present only for titles with a primary copy link.
    """
    feeds = feed_categories(categories)
    days = F.create_map(*[x for c in feeds for x in (F.lit(c.slug), F.lit(c.feed_days))])
    candidates = materialize(feed_candidates(lib, as_of, feeds, strict))
    classified = (
        classified_titles(lib, categories, years, strict, candidates)
        .filter(F.col("category").isin([c.slug for c in feeds]))
        .withColumnRenamed("bib_record_id", "record_id")
    )
    window_ok = age_days(F.col("cataloging_date_gmt"), as_of) < days[F.col("category")]
    gated = F.coalesce(window_ok & F.coalesce(F.col("recent_year"), F.lit(False)), F.lit(False))
    qualified = classified.filter(F.col("ungated") | gated)
    sf = lib.subfield
    summaries = (
        sf.filter((sf.marc_tag == "520") & (sf.tag == "a"))
        .select("record_id", F.col("content").alias("summary"))
        .join(candidates, "record_id", "left_semi")
        .distinct()
    )
    props = lib.bib_record_property.select(
        F.col("bib_record_id").alias("record_id"),
        F.col("best_title").alias("title"),
        F.col("best_author").alias("author"),
    )
    rows = (
        qualified.join(_bib_nums(lib), "record_id", "left")
        .join(props, "record_id", "left")
        .join(summaries, "record_id", "left")
    )
    linked = F.col("has_primary")
    return rows.select(
        "category",
        "bib_num",
        "title",
        "author",
        F.when(linked, F.col("isbn")).alias("isbn"),
        F.when(linked, F.col("upc")).alias("upc"),
        "summary",
        "cataloging_date_gmt",
    )


def catalogued_since(lib: Library, as_of: date, n: int) -> DataFrame:
    """Titles whose cataloguing age is below ``n`` days, with the bound on the stored time."""
    start = datetime.combine(as_of, time()) - timedelta(days=n)
    titles = lib.between("bib_record", "cataloging_date_gmt", start)
    return titles.filter(age_days(F.col("cataloging_date_gmt"), as_of) < n)


def feed_candidates(lib: Library, as_of: date, feeds, strict: bool = False) -> DataFrame:
    """``record_id`` of every title that can enter a feed on ``as_of``.

    A title qualifies only if catalogued within the widest feed window or, for
    categories with ungated copies, if it has such a copy. Classifying just
    these titles keeps the daily feed run from grouping the whole catalogue.
    """
    widest = max(c.feed_days for c in feeds)
    recent = catalogued_since(lib, as_of, widest).select("record_id")
    gates = [c.ungated for c in feeds if c.ungated is not None]
    if strict or not gates:
        return recent
    link = lib.bib_record_item_record_link
    primary = link.filter(link.bibs_display_order == 0).select("bib_record_id", "item_record_id")
    items = lib.item_record.select(F.col("record_id").alias("item_record_id"), "location_code")
    loc = F.col("location_code")
    test = gates[0](loc)
    for g in gates[1:]:
        test = test | g(loc)
    ungated = (
        primary.join(items.filter(F.coalesce(test, F.lit(False))), "item_record_id")
        .select(F.col("bib_record_id").alias("record_id"))
    )
    return recent.unionByName(ungated)


def feed_window_counts(
    spark: SparkSession, feed: DataFrame, categories=DEFAULT_CATEGORIES
) -> DataFrame:
    """Per feed category: distinct titles, entries and newest cataloguing time."""
    counts = feed.groupBy("category").agg(
        F.count_distinct("bib_num").alias("titles"),
        F.count(F.lit(1)).alias("entries"),
        F.max("cataloging_date_gmt").alias("newest"),
    )
    cats = category_table(spark, feed_categories(categories)).select("category")
    return cats.join(counts, "category", "left").select(
        "category",
        F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"),
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        "newest",
    )


def recently_catalogued(lib: Library, as_of: date = SNAPSHOT_DAY, n: int = 30) -> DataFrame:
    """Titles whose cataloguing age in days is below ``n`` (future dates count)."""
    age = age_days(F.col("cataloging_date_gmt"), as_of)
    return catalogued_since(lib, as_of, n).select("record_id", "cataloging_date_gmt", age.alias("age_days"))


def published_in_years(lib: Library, years=NEW_TITLE_YEARS) -> DataFrame:
    """Titles whose 260$c or 264$c mentions a year, with the distinct matching texts."""
    sf = lib.subfield
    dates = sf.filter(sf.marc_tag.isin("260", "264") & (sf.tag == "c")).filter(
        published_in(F.col("content"), years)
    )
    return dates.groupBy("record_id").agg(F.collect_set("content").alias("matched_dates"))
