"""Covers and summaries from the content provider, resolved from a response cache.

Feed entries show a small cover and, when the catalogue has no summary, the
provider's summary; the cover carousel shows medium covers. Instead of calling
the provider once per feed row, every distinct URL is fetched once into the
``responses`` table (see :mod:`shelfwise.sources.responses`), and the jobs
here join against that cache:

* a cover URL passes when its cached answer has status 200 and a body over
  100 bytes (smaller bodies are placeholder images);
* a summary document is parsed once per URL by :func:`summary_extracts`, the
  only step that runs Python on the executors (an XML parser over the bytes).

Candidate URLs are laid out long (one row per title and URL, with its
priority) and joined to the cache once; the first passing URL per title wins.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.config import CATALOGUE_RECORD_URL
from shelfwise.functions.provider import ProviderAddresses
from shelfwise.operators.numbering import numbered
from shelfwise.operators.records import bib_max_identifiers
from shelfwise.session import materialize
from shelfwise.functions.text import (
    catalogue_link,
    clean_identifier,
    description_html,
    display_title,
    trim_summary,
)


def passing_covers(answers: DataFrame, min_bytes: int = 100) -> DataFrame:
    """URLs whose cached answer is a real image: status 200, body over ``min_bytes``.

    ``answers`` is the response cache, or its index, which has ``body_bytes`` in place of the bodies
    (see :func:`shelfwise.sources.responses.answer_index`).
    """
    size = F.col("body_bytes") if "body_bytes" in answers.columns else F.octet_length("body")
    return answers.filter((F.col("status_code") == 200) & (size > min_bytes)).select("url")


def first_passing(
    df: DataFrame, keys: list[str], slots: list[tuple[str, list[Column]]], passing: DataFrame
) -> DataFrame:
    """Per distinct ``keys``: for each slot, the first of its URLs that passes.

    ``slots`` is ``[(name, [url, url, ...])]`` in priority order; NULL URLs
    are skipped. All candidates are laid out long and joined to ``passing``
    once. Returns ``keys`` plus one column per slot (NULL when nothing
    passes); key tuples without any candidate URL give no row.
    """
    cands = []
    for name, urls in slots:
        for prio, url in enumerate(urls):
            cands.append(
                F.when(
                    url.isNotNull(),
                    F.struct(F.lit(name).alias("slot"), F.lit(prio).alias("prio"), url.alias("url")),
                )
            )
    long = (
        df.select(*keys)
        .distinct()
        .select(*keys, F.explode(F.array_compact(F.array(*cands))).alias("c"))
        .select(*keys, "c.slot", "c.prio", "c.url")
    )
    ok = passing.select("url").distinct().withColumn("_ok", F.lit(True))
    hits = long.join(ok, "url", "left")
    return hits.groupBy(*keys).agg(
        *[
            F.min(
                F.when((F.col("slot") == name) & F.col("_ok"), F.struct("prio", "url"))
            )["url"].alias(name)
            for name, _ in slots
        ]
    )


def cover_candidates(isbn: Column, upc: Column, addresses: ProviderAddresses = ProviderAddresses()) -> list[tuple[str, list[Column]]]:
    """The small-cover (raw identifiers) and medium-cover (cleaned) URL slots.

    Medium covers skip NULL or empty raw identifiers.
    """
    def nonempty(c: Column) -> Column:
        return F.when(F.length(c) > 0, c)

    return [
        ("small_cover", [addresses.url("small_isbn", isbn), addresses.url("small_upc", upc)]),
        (
            "medium_cover",
            [
                addresses.url("medium_isbn", clean_identifier(nonempty(isbn))),
                addresses.url("medium_upc", clean_identifier(nonempty(upc))),
            ],
        ),
    ]


def cover_links(
    idents: DataFrame, answers: DataFrame, addresses: ProviderAddresses = ProviderAddresses()
) -> DataFrame:
    """``isbn, upc, small_cover, medium_cover`` per distinct identifier pair."""
    pairs = idents.select("isbn", "upc").filter(
        F.col("isbn").isNotNull() | F.col("upc").isNotNull()
    ).distinct()
    return first_passing(
        pairs, ["isbn", "upc"], cover_candidates(F.col("isbn"), F.col("upc"), addresses), passing_covers(answers)
    )


def parse_summary(body: bytes | None) -> str:
    """Summary text of one provider document.

    Scans the ``Fld520`` elements at any depth in document order; each whose
    first child element holds text replaces the value. The first one without a
    child element, or whose first child has no text, stops the scan and keeps
    the value reached. Malformed documents and unknown encodings give ``''``.
    """
    value = ""
    if body is None:
        return value
    try:
        root = ET.fromstring(body)
    except (ET.ParseError, ValueError, TypeError, LookupError):
        return value
    for element in root.iter("Fld520"):
        children = list(element)
        if not children or children[0].text is None:
            break
        value = children[0].text
    return value


@F.pandas_udf(T.StringType())
def _parse_summaries(bodies: pd.Series) -> pd.Series:
    return bodies.map(parse_summary)


def summary_extracts(responses: DataFrame) -> DataFrame:
    """``url, summary`` for every cached summary document (untrimmed), told by its address."""
    return read_summaries(responses.filter(F.col("url").contains("summary.xml")))


def read_summaries(documents: DataFrame) -> DataFrame:
    """``url, summary`` of cached answers that are all summary documents.

    Answers other than status 200 give ``''``. Runs one vectorized Python
    function per batch of documents; each document is parsed once.
    """
    return documents.select(
        "url",
        _parse_summaries(F.when(F.col("status_code") == 200, F.col("body"))).alias("summary"),
    )


def resolved_summaries(
    pairs: DataFrame, responses: DataFrame, addresses: ProviderAddresses = ProviderAddresses()
) -> DataFrame:
    """Provider summary per distinct ``(isbn, upc)`` pair, ISBN first.

    Each document's text is trimmed with a read-more link to its HTML page; a
    URL without a cached answer counts as ``''``. The UPC document is used only
    when the ISBN one gives nothing and the UPC is known.
    """
    p = pairs.select("isbn", "upc").distinct()
    u_isbn, u_upc = addresses.url("summary_isbn", F.col("isbn")), addresses.url("summary_upc", F.col("upc"))
    long = p.select(
        "isbn",
        "upc",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(u_isbn.isNotNull(), F.struct(F.lit(0).alias("prio"), u_isbn.alias("url"))),
                    F.when(u_upc.isNotNull(), F.struct(F.lit(1).alias("prio"), u_upc.alias("url"))),
                )
            )
        ).alias("c"),
    ).select("isbn", "upc", "c.prio", "c.url")
    # Parse only the documents these pairs need, not the whole cache.
    needed = responses.join(long.select("url").distinct(), "url", "left_semi")
    texts = long.join(read_summaries(needed), "url", "left").select(
        "isbn",
        "upc",
        "prio",
        trim_summary(F.coalesce(F.col("summary"), F.lit("")), addresses.summary_page(F.col("url"))).alias("text"),
    )
    best = (
        texts.filter(F.length("text") > 0)
        .groupBy("isbn", "upc")
        .agg(F.min(F.struct("prio", "text"))["text"].alias("summary"))
    )
    return _pair_join(p, best, ["summary"]).select(
        "isbn", "upc", F.coalesce(F.col("summary"), F.lit("")).alias("summary")
    )


def _pair_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    r = right.select(
        F.col("isbn").alias("_r_isbn"), F.col("upc").alias("_r_upc"), *cols
    )
    cond = [left["isbn"].eqNullSafe(r["_r_isbn"]), left["upc"].eqNullSafe(r["_r_upc"])]
    return left.join(r, cond, "left").drop("_r_isbn", "_r_upc")


def feed_items(
    feed: DataFrame,
    responses: DataFrame,
    link_base: str = CATALOGUE_RECORD_URL,
    addresses: ProviderAddresses = ProviderAddresses(),
    answers: DataFrame | None = None,
) -> DataFrame:
    """RSS entries of the feed rows, numbered newest first within each category.

    The cover is the first passing small cover, else the text ``None``; the
    text is the catalogue summary trimmed with a read-more link to the title,
    else the provider summary. The feed rows drive three branches (covers,
    summaries, entries), so they are materialized once. ``answers`` is an index of the responses for the covers.
    """
    feed = materialize(feed)
    pairs = feed.select("isbn", "upc").distinct()
    covers = cover_links(pairs, responses if answers is None else answers, addresses).select("isbn", "upc", "small_cover")
    summaries = resolved_summaries(pairs, responses, addresses).withColumnRenamed("summary", "provider_summary")
    # Numbered before the joins, so that the sort moves only the feed rows.
    newest_first = [F.col("cataloging_date_gmt").desc_nulls_first(), F.col("bib_num").desc(), F.col("summary")]
    entries = numbered(feed, "category", newest_first, "position")
    rows = _pair_join(_pair_join(entries, covers, ["small_cover"]), summaries, ["provider_summary"])
    link = catalogue_link(F.col("bib_num"), link_base)
    own = F.col("summary")
    text = F.when(
        own.isNotNull() & (F.length(own) > 0), trim_summary(own, link)
    ).otherwise(F.coalesce(F.col("provider_summary"), F.lit("")))
    return rows.select(
        "category",
        "position",
        "bib_num",
        display_title(F.col("title"), F.col("author"), null_title="None").alias("title"),
        link.alias("link"),
        description_html(F.coalesce(F.col("small_cover"), F.lit("None")), text).alias("description"),
    )


def cover_gallery(
    feed: DataFrame,
    answers: DataFrame,
    link_base: str = CATALOGUE_RECORD_URL,
    addresses: ProviderAddresses = ProviderAddresses(),
) -> DataFrame:
    """Feed rows that have a passing medium cover, for the cover carousel."""
    feed = materialize(feed)
    pairs = feed.select("isbn", "upc").distinct()
    covers = cover_links(pairs, answers, addresses).select("isbn", "upc", "medium_cover")
    rows = _pair_join(feed, covers, ["medium_cover"]).filter(F.col("medium_cover").isNotNull())
    return rows.select(
        "category",
        "bib_num",
        "title",
        F.col("medium_cover").alias("img_link"),
        catalogue_link(F.col("bib_num"), link_base).alias("link"),
        "cataloging_date_gmt",
    )


def enrichment_urls(feed: DataFrame, addresses: ProviderAddresses = ProviderAddresses()) -> DataFrame:
    """Distinct provider URLs the feed and carousel may ask for, with their kind.

    Summary documents are needed only for rows without a catalogue summary. A
    URL reached in two ways keeps the first kind in the order small cover,
    medium cover, summary.
    """
    isbn, upc = F.col("isbn"), F.col("upc")
    no_summary = F.col("summary").isNull() | (F.col("summary") == "")

    urls = [
        (p, slot, url) for p, (slot, both) in enumerate(cover_candidates(isbn, upc, addresses)) for url in both
    ]
    for name, identifier in (("summary_isbn", isbn), ("summary_upc", upc)):
        urls.append((2, "summary", F.when(no_summary, addresses.url(name, identifier))))
    long = feed.select(
        F.explode(
            F.array_compact(
                F.array(
                    *[
                        F.when(u.isNotNull(), F.struct(F.lit(p).alias("p"), F.lit(k).alias("kind"), u.alias("url")))
                        for p, k, u in urls
                    ]
                )
            )
        ).alias("c")
    ).select("c.p", "c.kind", "c.url")
    return long.groupBy("url").agg(F.min(F.struct("p", "kind"))["kind"].alias("kind"))


def title_identifiers(lib, titles: DataFrame | None = None) -> DataFrame:
    """``record_id, isbn, upc`` of each title that has one of them.

    They are those the feeds use: the greatest 020$a and 024$a of a
    title with a primary copy link. ``titles`` (a frame with ``record_id``) limits the result.
    """
    link = lib.bib_record_item_record_link
    primary = (
        link.filter(link.bibs_display_order == 0)
        .select(F.col("bib_record_id").alias("record_id"))
        .distinct()
    )
    bibs = lib.bib_record.select("record_id")
    if titles is not None:
        bibs = bibs.join(titles.select("record_id"), "record_id", "left_semi")
    return (
        bibs.join(primary, "record_id", "left_semi")
        .join(bib_max_identifiers(lib).select("record_id", "isbn", "upc"), "record_id")
        .filter(F.col("isbn").isNotNull() | F.col("upc").isNotNull())
    )


def title_cover_links(
    lib,
    addresses: ProviderAddresses = ProviderAddresses(),
    titles: DataFrame | None = None,
    answers: DataFrame | None = None,
) -> DataFrame:
    """Per title with an ISBN or UPC: the small and medium cover that pass."""
    idents = title_identifiers(lib, titles)
    covers = cover_links(idents, lib.responses if answers is None else answers, addresses)
    return _pair_join(idents, covers, ["small_cover", "medium_cover"]).select(
        F.col("record_id").alias("bib_record_id"), "isbn", "upc", "small_cover", "medium_cover"
    )


def provider_coverage(lib, addresses: ProviderAddresses = ProviderAddresses()) -> DataFrame:
    """Per material, how many titles have covers and summaries at the provider, and how many it was never asked about.

    ``material_code, titles, small_covers, medium_covers, summaries, unasked``. Titles without an ISBN and UPC are left
    out. Titles that share both identifiers are looked up once.
    """
    idents = materialize(title_identifiers(lib))
    pairs = idents.select("isbn", "upc").distinct()
    isbn, upc = F.col("isbn"), F.col("upc")
    summary = [addresses.url("summary_isbn", isbn), addresses.url("summary_upc", upc)]
    slots = [*cover_candidates(isbn, upc, addresses), ("summary", summary)]
    urls = F.array(*(F.struct(F.lit(slot).alias("slot"), url.alias("url")) for slot, both in slots for url in both))
    asked = pairs.select("isbn", "upc", F.inline(urls)).filter("url is not null")
    asked = materialize(asked.join(lib.responses.select("url").distinct(), "url"))
    covers = passing_covers(lib.responses).distinct()
    documents = lib.responses.join(asked.filter("slot = 'summary'").select("url").distinct(), "url", "left_semi")
    texts = read_summaries(documents).filter("summary != ''").select("url").distinct()
    good = asked.filter("slot != 'summary'").join(covers, "url", "left_semi").unionByName(
        asked.filter("slot = 'summary'").join(texts, "url", "left_semi")
    )
    names = {"small_covers": "small_cover", "medium_covers": "medium_cover", "summaries": "summary"}
    found = good.groupBy("isbn", "upc").agg(*(F.bool_or(F.col("slot") == slot).alias(name) for name, slot in names.items()))
    known = asked.select("isbn", "upc", F.lit(True).alias("asked")).distinct()
    rows = _pair_join(_pair_join(idents, known, ["asked"]), found, list(names))
    material = lib.bib_record_property.select(F.col("bib_record_id").alias("record_id"), "material_code")
    return rows.join(material, "record_id", "left").groupBy("material_code").agg(
        F.count("*").alias("titles"),
        *(F.count_if(F.col(name)).alias(name) for name in names),
        F.count_if(F.col("asked").isNull()).alias("unasked"),
    )


def trimmed_summaries(lib, link_base: str = CATALOGUE_RECORD_URL) -> DataFrame:
    """Every catalogue summary (520$a) trimmed with a read-more link to its title."""
    sf = lib.subfield
    rm = lib.record_metadata
    nums = rm.filter(rm.record_type_code == "b").select(
        F.col("id").alias("record_id"), F.col("record_num")
    )
    summaries = sf.filter(
        (sf.marc_tag == "520") & (sf.tag == "a") & sf.content.isNotNull()
    ).select("record_id", "content")
    link = catalogue_link(F.col("record_num"), link_base)
    return summaries.join(nums, "record_id", "left").select(
        "record_id", "content", trim_summary(F.col("content"), link).alias("trimmed")
    )


def feed_display_titles(lib) -> DataFrame:
    """Display title (``title / author``) of every title."""
    p = lib.bib_record_property
    return p.select(
        "bib_record_id", display_title(F.col("best_title"), F.col("best_author")).alias("display_title")
    )


def catalogue_links(lib, link_base: str = CATALOGUE_RECORD_URL) -> DataFrame:
    """Public catalogue link of every title record."""
    rm = lib.record_metadata
    return rm.filter(rm.record_type_code == "b").select(
        "id", "record_num", catalogue_link(F.col("record_num"), link_base).alias("link")
    )
