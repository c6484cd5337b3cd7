"""Collection categories and the classifier that assigns titles to them.

A category is a named predicate over a title (language, material code, ISSN),
one of its primary copies (shelf location) and one of its 092$a call numbers.
A title belongs to a category when some pairing of a primary copy (NULL fields
when it has none) with a call number (NULL when none) satisfies the predicate.

Every predicate here is a conjunction of a title test, a copy test and a call
test, so "some pairing passes" splits into "the title test passes, some copy
passes, some call number passes". The classifier therefore needs only one
grouped pass over the copies and one over the call numbers, whatever the
number of categories, and never builds the copy-by-call product.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.config import NEW_TITLE_YEARS
from shelfwise.functions.predicates import call_number_in, code_matches, matched_test, published_in
from shelfwise.sources.library import Library

ColumnTest = Callable[[Column], Column]


@dataclass(frozen=True)
class Category:
    """A collection category.

    ``title`` tests the title row (``language_code``, ``bcode2``,
    ``has_issn``); ``copy`` tests a primary copy's location code; ``call``
    tests one 092$a value; ``ungated`` marks copies whose titles enter the feed
    without the year and recency tests. ``list_kind`` is ``isbn`` or ``upc``
    for categories with a new-item search list; ``feed_title`` and
    ``feed_days`` describe the category's new-title feed, if it has one.
    """

    slug: str
    title: Callable[[], Column] | None = None
    copy: ColumnTest | None = None
    call: ColumnTest | None = None
    ungated: ColumnTest | None = None
    list_kind: str | None = None
    feed_title: str | None = None
    feed_days: int | None = None


def _eng() -> Column:
    return F.col("language_code") == "eng"


def _mat(code: str) -> Callable[[], Column]:
    return lambda: F.col("bcode2") == code


def _eng_mat(code: str) -> Callable[[], Column]:
    return lambda: _eng() & (F.col("bcode2") == code)


def _loc(equals=(), prefixes=(), contains=()) -> ColumnTest:
    return lambda loc: code_matches(loc, equals, prefixes, contains)


def _call_prefix(prefix: str) -> ColumnTest:
    return lambda c: call_number_in(c, prefix=prefix)


# The library's 35 collection categories, in catalogue order: slug, tests,
# search-list kind, feed title and feed window in days.
DEFAULT_CATEGORIES: tuple[Category, ...] = (
    Category("adult-audiobooks", copy=_loc(equals=("acdf", "acdn")), list_kind="isbn"),
    Category("adult-biographies", title=_eng_mat("b"), copy=_loc(equals=("abio", "annw")),
             list_kind="isbn", feed_title="Adult Biographies", feed_days=30),
    Category("adult-cds", title=_eng, copy=_loc(equals=("acd",)),
             list_kind="upc", feed_title="Adult CDs", feed_days=30),
    Category("computer-books", copy=_loc(equals=("ancp",)),
             list_kind="isbn", feed_title="Computer Books", feed_days=30),
    Category("adult-dvds", title=_eng, copy=_loc(prefixes=("advd", "abd")), list_kind="upc"),
    Category("adult-feature-dvds", title=_eng, copy=_loc(contains=("advdf", "abdf")),
             feed_title="Adult Feature DVDs", feed_days=30),
    Category("adult-fiction-audiobooks", copy=_loc(contains=("acdf",)),
             feed_title="Adult Fiction Audiobooks", feed_days=30),
    Category("adult-fiction", copy=_loc(equals=("afnw",)), call=_call_prefix("FICTION"),
             list_kind="isbn", feed_title="Adult Fiction", feed_days=30),
    Category("adult-graphic-novels", copy=_loc(equals=("anfg",)),
             feed_title="Adult Graphic Novels", feed_days=90),
    Category("large-type-books", title=_mat("l"),
             list_kind="isbn", feed_title="Large Type Books", feed_days=30),
    Category("adult-mysteries", copy=_loc(equals=("afnw",)), call=_call_prefix("MYSTERY"),
             list_kind="isbn", feed_title="Adult Mysteries", feed_days=30),
    Category("adult-nonfiction-audiobooks", copy=_loc(contains=("acdn",)),
             feed_title="Adult Nonfiction Audiobooks", feed_days=45),
    Category("adult-nonfiction", title=lambda: _eng_mat("n")() & ~F.col("has_issn"),
             copy=_loc(equals=("annw",)),
             list_kind="isbn", feed_title="Adult Nonfiction", feed_days=30),
    Category("adult-nonfiction-dvds", copy=_loc(equals=("advdn", "abdn")),
             call=lambda c: (c < F.lit("791.4571")) | (c > F.lit("791.4573")),
             feed_title="Adult Nonfiction DVDs", feed_days=90),
    Category("adult-romances", copy=_loc(equals=("afnw",)), call=_call_prefix("ROMANCE"),
             list_kind="isbn", feed_title="Adult Romances", feed_days=30),
    Category("adult-science-fiction", copy=_loc(equals=("afnw",)),
             call=_call_prefix("SCIENCE FICTION"),
             list_kind="isbn", feed_title="Adult Science Fiction", feed_days=30),
    Category("adult-reference-books", copy=_loc(contains=("arf",)),
             feed_title="Adult Reference Books", feed_days=60),
    Category("blu-rays", copy=_loc(prefixes=("abd", "jbd")), ungated=_loc(prefixes=("jbd",)),
             feed_title="Blu-rays", feed_days=60),
    Category("graphic-novels", title=_mat("o"), list_kind="isbn"),
    Category("junior-high-fiction", title=lambda: ~(F.col("bcode2") == "o"),
             copy=_loc(equals=("jfjh",)),
             list_kind="isbn", feed_title="Junior High Fiction", feed_days=60),
    Category("teen-fiction", copy=_loc(equals=("aucf", "zucf")),
             list_kind="isbn", feed_title="Teen Fiction", feed_days=60),
    Category("teen-graphic-novels-manga", copy=_loc(equals=("aucg",)),
             feed_title="Teen Graphic Novels & Manga", feed_days=90),
    Category("teen-video-games", copy=_loc(equals=("avg",)),
             feed_title="Teen Video Games", feed_days=90),
    Category("tv-series-dvds", copy=_loc(contains=("advdn", "abdn")),
             call=lambda c: call_number_in(c, lo="791.4572", hi="791.4573"),
             feed_title="TV Series", feed_days=60),
    Category("video-games", title=_mat("m"), list_kind="upc"),
    Category("youth-audio", title=_mat("i"), copy=_loc(prefixes=("jcd",)), list_kind="isbn"),
    Category("youth-biographies", copy=_loc(equals=("jbio", "jbie")),
             feed_title="Youth Biographies", feed_days=90),
    Category("youth-dvds", title=_eng, copy=_loc(prefixes=("jdvd", "jbd")), list_kind="upc"),
    Category("youth-easy-readers", copy=_loc(equals=("jrd", "jrdn")),
             feed_title="Youth Easy Readers", feed_days=90),
    Category("youth-feature-dvds", copy=_loc(equals=("jdvdf", "jbdv")),
             feed_title="Youth Feature DVDs", feed_days=60),
    Category("youth-fiction-audiobooks", copy=_loc(equals=("jcdf",)),
             feed_title="Youth Fiction Audiobooks", feed_days=90),
    Category("youth-fiction", copy=_loc(equals=("jfic", "jfcm")),
             list_kind="isbn", feed_title="Youth Fiction", feed_days=30),
    Category("youth-nonfiction", copy=_loc(equals=("jnf", "jnfe")),
             list_kind="isbn", feed_title="Youth Nonfiction", feed_days=30),
    Category("youth-picture-books", title=_mat("p"),
             list_kind="isbn", feed_title="Youth Picture Books", feed_days=30),
    Category("youth-video-games", copy=_loc(equals=("jvg",)),
             feed_title="Youth Video Games", feed_days=90),
)


def feed_categories(categories=DEFAULT_CATEGORIES) -> tuple[Category, ...]:
    return tuple(c for c in categories if c.feed_days is not None)


def list_categories(categories=DEFAULT_CATEGORIES, kind: str | None = None) -> tuple[Category, ...]:
    return tuple(
        c for c in categories if c.list_kind is not None and (kind is None or c.list_kind == kind)
    )


def category_table(spark: SparkSession, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """The category configuration as a small DataFrame (one row per category)."""
    schema = T.StructType(
        [
            T.StructField("category", T.StringType(), False),
            T.StructField("list_kind", T.StringType(), True),
            T.StructField("feed_title", T.StringType(), True),
            T.StructField("feed_days", T.IntegerType(), True),
        ]
    )
    rows = [(c.slug, c.list_kind, c.feed_title, c.feed_days) for c in categories]
    return spark.createDataFrame(rows, schema)


def _any(test: Column) -> Column:
    return F.bool_or(F.coalesce(test, F.lit(False)))


def classified_titles(
    lib: Library,
    categories=DEFAULT_CATEGORIES,
    years=None,
    strict: bool = False,
    titles: DataFrame | None = None,
) -> DataFrame:
    """Category matches of every title, with the title facts the new-title reports use.

    ``category, bib_record_id, ungated`` as in :func:`bib_categories`, plus
    ``cataloging_date_gmt``, ``has_primary`` (some copy links to the title as
    its primary title), the greatest ``isbn`` (020$a), ``isbn_any`` (any 020)
    and ``upc`` (024$a), ``has_isbn_field``, ``has_upc_field`` and
    ``recent_year`` (a 260$c or 264$c mentions one of ``years``).

    ``strict`` marks no match as ungated, so every feed title must pass the
    year and recency tests. ``titles`` (a frame with ``record_id``) limits the
    classification to those titles before any grouping.

    One grouped pass over the primary copies and one over ``subfield`` serve
    every category and every fact; columns a caller does not select are pruned
    away by the optimizer.
    """
    years = NEW_TITLE_YEARS if years is None else years
    cats = list(categories)
    link = lib.bib_record_item_record_link
    primary = link.filter(link.bibs_display_order == 0).select("bib_record_id", "item_record_id")
    items = lib.item_record.select(F.col("record_id").alias("item_record_id"), "location_code")
    loc = F.col("location_code")
    copy_aggs = [F.lit(True).alias("has_primary")]
    for k, c in enumerate(cats):
        if c.copy is not None:
            copy_aggs.append(_any(c.copy(loc)).alias(f"copy_{k}"))
        if c.ungated is not None:
            copy_aggs.append(_any(c.ungated(loc)).alias(f"ungated_{k}"))
    wanted = None
    if titles is not None:
        wanted = titles.select(F.col("record_id").alias("bib_record_id")).distinct()
        primary = primary.join(wanted, "bib_record_id", "left_semi")
    copy_flags = (
        primary.join(items, "item_record_id", "left").groupBy("bib_record_id").agg(*copy_aggs)
    )

    tag, letter, content = F.col("marc_tag"), F.col("tag"), F.col("content")
    sf = lib.subfield.filter(tag.isin("092", "022", "020", "024", "260", "264"))
    if wanted is not None:
        sf = sf.join(wanted.withColumnRenamed("bib_record_id", "record_id"), "record_id", "left_semi")
    is_call = (tag == "092") & (letter == "a")
    is_date = tag.isin("260", "264") & (letter == "c")
    field_aggs = [
        _any(tag == "022").alias("has_issn"),
        F.max(F.when((tag == "020") & (letter == "a"), content)).alias("isbn"),
        F.max(F.when(tag == "020", content)).alias("isbn_any"),
        F.max(F.when((tag == "024") & (letter == "a"), content)).alias("upc"),
        _any(tag == "020").alias("has_isbn_field"),
        _any((tag == "024") & (letter == "a")).alias("has_upc_field"),
        _any(is_date & published_in(content, years)).alias("recent_year"),
    ]
    for k, c in enumerate(cats):
        if c.call is not None:
            field_aggs.append(_any(is_call & c.call(content)).alias(f"call_{k}"))
    field_flags = sf.groupBy(F.col("record_id").alias("bib_record_id")).agg(*field_aggs)

    bibs = lib.bib_record.select(
        F.col("record_id").alias("bib_record_id"), "language_code", "bcode2", "cataloging_date_gmt"
    )
    if wanted is not None:
        bibs = bibs.join(wanted, "bib_record_id", "left_semi")
    flagged = (
        bibs.join(copy_flags, "bib_record_id", "left")
        .join(field_flags, "bib_record_id", "left")
        .withColumn("has_issn", F.coalesce(F.col("has_issn"), F.lit(False)))
    )
    matches = []
    for k, c in enumerate(cats):
        cond = F.lit(True)
        if c.title is not None:
            cond = cond & F.coalesce(c.title(), F.lit(False))
        if c.copy is not None:
            cond = cond & F.coalesce(F.col(f"copy_{k}"), F.lit(False))
        if c.call is not None:
            cond = cond & F.coalesce(F.col(f"call_{k}"), F.lit(False))
        ungated = (
            F.coalesce(F.col(f"ungated_{k}"), F.lit(False))
            if c.ungated is not None and not strict
            else F.lit(False)
        )
        matches.append(
            F.when(cond, F.struct(F.lit(c.slug).alias("category"), ungated.alias("ungated")))
        )
    def flag(name: str):
        return F.coalesce(F.col(name), F.lit(False)).alias(name)

    return flagged.select(
        "bib_record_id",
        "cataloging_date_gmt",
        flag("has_primary"),
        "isbn",
        "isbn_any",
        "upc",
        flag("has_isbn_field"),
        flag("has_upc_field"),
        flag("recent_year"),
        F.explode(F.array_compact(F.array(*matches))).alias("m"),
    ).select(
        F.col("m.category").alias("category"),
        "bib_record_id",
        F.col("m.ungated").alias("ungated"),
        "cataloging_date_gmt",
        "has_primary",
        "isbn",
        "isbn_any",
        "upc",
        "has_isbn_field",
        "has_upc_field",
        "recent_year",
    )


def bib_categories(lib: Library, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """``category, bib_record_id, ungated``: every category each title satisfies.

    Tests are exact and case-sensitive and NULL fails every test, negated ones
    included. ``ungated`` is true for matches that skip the feed's year and
    recency tests.
    """
    return classified_titles(lib, categories).select("category", "bib_record_id", "ungated")


def items_by_location_code(
    lib: Library,
    equals: tuple[str, ...] = (),
    prefixes: tuple[str, ...] = (),
    contains: tuple[str, ...] = (),
) -> DataFrame:
    """Copies whose location passes an equals, prefix or contains test."""
    ir = lib.item_record
    loc = F.col("location_code")
    return ir.filter(F.coalesce(code_matches(loc, equals, prefixes, contains), F.lit(False))).select(
        "id", "location_code", matched_test(loc, equals, prefixes, contains).alias("matched")
    )


def call_number_range(
    lib: Library, prefix: str | None = None, lo: str | None = None, hi: str | None = None
) -> DataFrame:
    """Distinct ``record_id, call_number`` (092$a) starting with ``prefix`` or in ``[lo, hi)``."""
    sf = lib.subfield
    calls = sf.filter((sf.marc_tag == "092") & (sf.tag == "a")).select(
        "record_id", F.col("content").alias("call_number")
    )
    return calls.filter(
        F.coalesce(call_number_in(F.col("call_number"), prefix, lo, hi), F.lit(False))
    ).distinct()
