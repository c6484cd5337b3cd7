"""Scheduled jobs that write the library's output files and histories.

Each job takes a session, the folder of the tables and an output folder (by
default a fresh folder under the cluster's shared checkpoint folder), writes
its files and returns the rows it wrote as a DataFrame.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.config import (
    CATALOGUE_HOME_URL,
    FIRST_CURSOR,
    LIBRARY_NAME,
    NEW_TITLE_YEARS,
    SNAPSHOT_DAY,
)
from shelfwise.functions.dates import file_stamp
from shelfwise.functions.provider import ProviderAddresses
from shelfwise.functions.text import money_text, render_line
from shelfwise.operators import discovery, enrichment, exports, notices, returns, usage
from shelfwise.operators import holds as holds_ops
from shelfwise.operators.categories import (
    DEFAULT_CATEGORIES,
    category_table,
    feed_categories,
    list_categories,
)
from shelfwise.session import materialize, new_run_dir
from shelfwise.sinks.files import (
    csv_quoted,
    ensure_named_files,
    header_lines,
    number_lines,
    plain,
    write_part,
    write_named_files,
    write_parts_with_header,
    xml_escape,
)
from shelfwise.sources import responses as responses_src
from shelfwise.sources.library import TABLE_NAMES, load_library, register_views

_NOTICE_TABLES = (
    "holds",
    "patron_record",
    "record_metadata",
    "item_record",
    "bib_record_item_record_link",
    "subfield",
    "varfield",
    "checkout",
)


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out if out else new_run_dir(spark, job)


def notice_file_lines(lib, as_of: date = SNAPSHOT_DAY) -> DataFrame:
    """``file, line, text`` of the nine notice files of ``as_of``.

    Pickup, seven overdue weeks and courtesy; pipe-delimited, NULL empty,
    money with two decimals, nothing quoted. Overdue and courtesy lines go by patron. Header lines are
    added by :func:`circulation_notice_files` so that empty files still get one.
    """
    stamp = file_stamp(as_of, "%m%d%y")
    values = [money_text(F.col(c)) if c == "money_owed" else F.col(c) for c in notices.NOTICE_COLUMNS]
    notice = [F.col("patron_no").alias("patron"), render_line(values, "|").alias("text")]
    week = F.concat(F.lit(f"overdue{stamp}_"), F.col("week").cast("string"), F.lit(".txt"))
    pickup = [F.lit(None).cast("string").alias("patron"), render_line([F.col(c) for c in notices.PICKUP_COLUMNS], "|").alias("text")]
    rows = (
        notices.pickup_notices(lib)
        .select(F.lit(f"holds{stamp}.txt").alias("file"), *pickup)
        .unionByName(notices.overdue_notices(lib, as_of).select(week.alias("file"), *notice))
        .unionByName(notices.courtesy_notices(lib, as_of).select(F.lit(f"renew{stamp}.txt").alias("file"), *notice))
    )
    return number_lines(rows, "file", F.col("text"), [F.col("patron"), F.col("text")], first_line=2)


def circulation_notice_files(
    spark: SparkSession, source: str, out: str | None = None, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Write the day's nine notice files; returns their lines."""
    lib = load_library(spark, source, _NOTICE_TABLES)
    stamp = file_stamp(as_of, "%m%d%y")
    notice_header = "|".join(notices.NOTICE_COLUMNS)
    headers = {f"holds{stamp}.txt": "|".join(notices.PICKUP_COLUMNS)}
    headers.update({f"overdue{stamp}_{w}.txt": notice_header for w in notices.OVERDUE_WEEKS})
    headers[f"renew{stamp}.txt"] = notice_header
    lines = materialize(header_lines(spark, headers).unionByName(notice_file_lines(lib, as_of)))
    write_named_files(lines, _out(spark, out, "notices"))
    return lines


def daily_checkout_export(
    spark: SparkSession, source: str, out: str | None = None, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Write the day's checkouts as one fully quoted CSV; returns its rows."""
    lib = load_library(
        spark,
        source,
        ("checkout", "record_metadata", "item_record", "bib_record_item_record_link",
         "bib_record_property", "subfield", "varfield", "bib_record"),
    )
    rows = materialize(exports.daily_checkout_export(lib, as_of))
    name = f"checkouts_{file_stamp(as_of)}.csv"
    header = ",".join('"' + h + '"' for h in exports.DAILY_CHECKOUT_HEADER)
    text = F.concat_ws(",", *[csv_quoted(F.col(c)) for c in rows.columns])
    body = number_lines(rows, F.lit(name), text, [text], first_line=2)
    lines = header_lines(spark, {name: header}).unionByName(body)
    write_named_files(lines, _out(spark, out, "checkout-export"))
    return rows


def holdings_export(
    spark: SparkSession, source: str, out: str | None = None, run_day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Write the holdings export as tab-separated parts; returns its rows.

    The folder is named with the run day; its parts, concatenated in name
    order, form the file (header first). NULL prints empty; nothing is quoted.
    """
    lib = load_library(
        spark,
        source,
        ("bib_record", "record_metadata", "bib_record_item_record_link", "item_record",
         "varfield", "subfield", "bib_record_property"),
    )
    rows = materialize(exports.holdings_export(lib))
    path = f"{_out(spark, out, 'holdings-export')}/holdings_{file_stamp(run_day)}.txt"
    text = F.concat_ws("\t", *[plain(F.col(c)) for c in rows.columns])
    write_parts_with_header(spark, rows, text, "\t".join(exports.HOLDINGS_HEADER), path)
    return rows


def location_utilization(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Overwrite the header-less shelf-usage CSV; returns its rows.

    Each line is the location, its loans, the location again and its copies.
    The result has one row per location code, so it is written as one file.
    """
    lib = load_library(spark, source, ("checkout", "item_record"))
    rows = materialize(usage.location_utilization(lib))
    text = F.concat_ws(
        ",",
        *[plain(F.col(c)) for c in ("location_code", "checked_out", "location_code", "total_items")],
    )
    lines = number_lines(rows, F.lit("percent_out.csv"), text, [F.col("location_code")])
    write_named_files(lines, _out(spark, out, "location-utilization"))
    return rows


def hold_limit_snapshot(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    as_of: date = SNAPSHOT_DAY,
    limit: int = 15,
    exempt_ptype: int = 15,
) -> DataFrame:
    """Append the day's patrons at the hold limit and the summary row to histories.

    Both histories are partitioned by ``as_of``; a rerun for the same day
    replaces that day only. Returns the day's patron rows.
    """
    lib = load_library(spark, source, ("holds", "patron_record"))
    base = _out(spark, out, "hold-limit")
    patrons = usage.patrons_at_hold_limit(lib, as_of, limit, exempt_ptype)
    summary = usage.hold_limit_summary(lib, as_of, limit, exempt_ptype)
    write_part(summary, f"{base}/max_holds", "as_of", str(as_of))
    written = write_part(patrons, f"{base}/patrons_at_max_holds", "as_of", str(as_of))
    return written.select(F.lit(as_of).alias("as_of"), "patron_record_id", "wait_time")


def new_title_search_lists(
    spark: SparkSession, source: str, out: str | None = None, years=NEW_TITLE_YEARS, k: int = 20
) -> DataFrame:
    """Write one single-line text file per search-list category; returns the lines."""
    lib = load_library(
        spark,
        source,
        ("bib_record", "record_metadata", "bib_record_item_record_link", "item_record", "subfield"),
    )
    ranked = discovery.new_titles_ranked(lib, years=years, k=k)
    lists = materialize(discovery.new_title_search_lists(spark, ranked))
    # An empty list is an empty file, not an empty line.
    lines = lists.filter(F.length("search_list") > 0).select(
        F.concat(F.col("category"), F.lit(".txt")).alias("file"),
        F.lit(1).alias("line"),
        F.col("search_list").alias("text"),
    )
    path = _out(spark, out, "search-lists")
    write_named_files(lines, path)
    ensure_named_files(spark, path, [f"{c.slug}.txt" for c in list_categories(DEFAULT_CATEGORIES)])
    return lists


_FEED_TABLES = (
    "bib_record",
    "record_metadata",
    "bib_record_item_record_link",
    "item_record",
    "subfield",
    "bib_record_property",
    "responses",
)


def _provider_answers(lib, fetched: str | None) -> tuple[DataFrame, DataFrame | None]:
    """The provider's responses, with those in the folder ``fetched``, and their index, which is kept beside it."""
    responses = responses_src.with_fetched(lib.responses, fetched)
    return responses, responses_src.answer_index(responses, f"{fetched.rstrip('/')}_index") if fetched else None


def rss_documents(
    spark: SparkSession,
    items: DataFrame,
    built_at: datetime,
    library_name: str = LIBRARY_NAME,
    home: str = CATALOGUE_HOME_URL,
    categories=DEFAULT_CATEGORIES,
) -> DataFrame:
    """``category, xml``: one RSS 2.0 document per feed category, also empty ones.

    Entries keep their position order; markup in titles and descriptions is
    escaped. A feed document is one category's window of new titles.
    """
    built = built_at.astimezone(timezone.utc).strftime("%a, %d %b %Y %H:%M:%S GMT")
    entry = F.concat(
        F.lit("<item><title>"), xml_escape(F.col("title")), F.lit("</title><link>"),
        xml_escape(F.col("link")), F.lit("</link><description>"),
        xml_escape(F.col("description")), F.lit("</description></item>"),
    )
    grouped = items.groupBy("category").agg(
        F.array_sort(F.collect_list(F.struct("position", entry.alias("xml")))).alias("_items")
    )
    cats = category_table(spark, feed_categories(categories)).select("category", "feed_title")
    body = F.array_join(F.transform(F.coalesce("_items", F.array()), lambda x: x["xml"]), "")
    channel = F.concat(
        F.lit('<?xml version="1.0" encoding="utf-8"?>\n<rss version="2.0"><channel><title>'),
        xml_escape(F.concat(F.lit("New "), F.col("feed_title"), F.lit(f" at {library_name}"))),
        F.lit(f"</title><link>{home}</link>"),
        F.lit("<description>These are the lastest titles added to the collection</description>"),
        F.lit(f"<language>eng</language><lastBuildDate>{built}</lastBuildDate>"),
        body,
        F.lit("</channel></rss>"),
    )
    return cats.join(grouped, "category", "left").select("category", channel.alias("xml"))


def new_title_rss_feeds(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    as_of: date = SNAPSHOT_DAY,
    built_at: datetime | None = None,
    years=NEW_TITLE_YEARS,
    fetched: str | None = None,
    addresses: ProviderAddresses = ProviderAddresses(),
) -> DataFrame:
    """Write one RSS document per feed category; returns the feed entries.

    ``fetched`` is the folder where :func:`fetch_responses` keeps its answers. An index beside it spares later
    runs the image bodies.
    """
    lib = load_library(spark, source, _FEED_TABLES)
    responses, answers = _provider_answers(lib, fetched)
    feed = discovery.new_title_feed(lib, as_of, years=years)
    items = materialize(enrichment.feed_items(feed, responses, addresses=addresses, answers=answers))
    docs = rss_documents(spark, items, built_at or datetime.now(timezone.utc))
    lines = docs.select(
        F.concat(F.col("category"), F.lit(".xml")).alias("file"), F.lit(1).alias("line"), F.col("xml").alias("text")
    )
    write_named_files(lines, _out(spark, out, "feeds"))
    return items


def rss_feed_documents(
    spark: SparkSession,
    source: str,
    as_of: date = SNAPSHOT_DAY,
    years=NEW_TITLE_YEARS,
    fetched: str | None = None,
    addresses: ProviderAddresses = ProviderAddresses(),
) -> DataFrame:
    """``category, xml`` RSS documents of every feed category (not written)."""
    lib = load_library(spark, source, _FEED_TABLES)
    responses, answers = _provider_answers(lib, fetched)
    feed = discovery.new_title_feed(lib, as_of, years=years)
    items = enrichment.feed_items(feed, responses, addresses=addresses, answers=answers)
    return rss_documents(spark, items, datetime.now(timezone.utc))


def gallery_documents(
    spark: SparkSession, gallery: DataFrame, categories=DEFAULT_CATEGORIES, newest: str = "cataloging_date_gmt"
) -> DataFrame:
    """``category, json``: a JSON array of covers per feed category (``[]`` if empty), the latest ``newest`` first."""
    grouped = gallery.groupBy("category").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col(newest).isNotNull().alias("_dated"),
                    F.col(newest).alias("_d"),
                    F.struct("title", "img_link", "link").alias("o"),
                )
            ),
            lambda a, b: F.when(a["_dated"] != b["_dated"], F.when(a["_dated"], 1).otherwise(-1))
            .when(a["_d"] > b["_d"], -1)
            .when(a["_d"] < b["_d"], 1)
            .otherwise(0),
        ).alias("_rows")
    )
    cats = category_table(spark, feed_categories(categories)).select("category")
    objects = F.transform(F.coalesce("_rows", F.array()), lambda x: x["o"])
    return cats.join(grouped, "category", "left").select(
        "category", F.to_json(objects, {"ignoreNullFields": "false"}).alias("json")
    )


def cover_gallery_files(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    as_of: date = SNAPSHOT_DAY,
    years=NEW_TITLE_YEARS,
    fetched: str | None = None,
    addresses: ProviderAddresses = ProviderAddresses(),
) -> DataFrame:
    """Write one JSON array per feed category for the cover carousel."""
    lib = load_library(spark, source, _FEED_TABLES)
    responses, answers = _provider_answers(lib, fetched)
    feed = discovery.new_title_feed(lib, as_of, years=years)
    gallery = enrichment.cover_gallery(feed, responses if answers is None else answers, addresses=addresses)
    docs = materialize(gallery_documents(spark, gallery))
    _write_gallery(docs, _out(spark, out, "gallery"))
    return docs


def _write_gallery(docs: DataFrame, path: str) -> None:
    file = F.concat(F.col("category"), F.lit(".json")).alias("file")
    write_named_files(docs.select(file, F.lit(1).alias("line"), F.col("json").alias("text")), path)


def recently_returned_gallery(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    as_of: date = SNAPSHOT_DAY,
    days: int = 7,
    fetched: str | None = None,
    addresses: ProviderAddresses = ProviderAddresses(),
) -> DataFrame:
    """Write one JSON array of returned, free titles with covers per feed category; returns the titles."""
    lib = load_library(spark, source, (*_FEED_TABLES, "loan_history", "checkout"))
    _, answers = _provider_answers(lib, fetched)
    rows = materialize(returns.recently_returned_gallery(lib, as_of, days, addresses, answers))
    _write_gallery(gallery_documents(spark, rows, newest="returned_gmt"), _out(spark, out, "returned-gallery"))
    return rows


def library_load_validation(spark: SparkSession, source: str) -> DataFrame:
    """Load all tables with declared schemas, register them as views, and profile them.

    Per table: rows, exact repeats (rows minus distinct rows, NULLs equal) and
    rows whose first column is NULL. A missing or mistyped column fails the load.
    Rows are counted by a digest. Only those whose digest repeats are compared as a whole, so
    long contents such as images are not shuffled.
    """
    lib = load_library(spark, source)
    register_views(lib)
    parts = []
    for name in TABLE_NAMES:
        df = lib.raw[name]
        digest = F.xxhash64(*df.columns)
        digests = df.select(digest.alias("_digest"), F.col(df.columns[0]).isNull().alias("_no_key")).groupBy("_digest")
        digests = digests.agg(F.count("*").alias("_n"), F.count_if("_no_key").alias("_no_key"))
        parts.append(digests.select(F.lit(name).alias("table_name"), "_n", F.lit(0).alias("_more"), "_no_key"))
        alike = df.withColumn("_digest", digest).join(digests.filter("_n > 1"), "_digest", "left_semi")
        # NULLs are grouped together.
        rows = alike.groupBy(*df.columns).agg((F.count("*") - 1).alias("_more"))
        parts.append(rows.select(F.lit(name).alias("table_name"), F.lit(0).alias("_n"), "_more", F.lit(0).alias("_no_key")))
        # A table without rows has a result too.
        parts.append(spark.range(1).select(F.lit(name).alias("table_name"), *(F.lit(0).alias(c) for c in ("_n", "_more", "_no_key"))))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.sum("_n").alias("row_count"), F.sum("_more").alias("repeated_rows"), F.sum("_no_key").alias("null_key_rows")
    )


# Hold confirmations ------------------------------------------------------------

_HOLD_TABLES = (
    "holds",
    "subfield_view",
    "record_metadata",
    "bib_record_item_record_link",
    "subfield",
    "varfield",
)


def save_cursor(spark: SparkSession, state_dir: str, cursor: datetime) -> None:
    """Append a cursor to the job's cursor log (the newest entry wins)."""
    row = spark.createDataFrame([(cursor,)], "cursor timestamp_ntz")
    row.coalesce(1).write.mode("append").parquet(f"{state_dir}/cursor")


def read_cursor(spark: SparkSession, state_dir: str) -> datetime:
    """The saved cursor; a missing cursor log stops the run."""
    path = f"{state_dir}/cursor"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(f"no saved cursor at {path}")
    value = spark.read.parquet(path).agg(F.max("cursor")).first()[0]
    if value is None:
        raise FileNotFoundError(f"empty cursor log at {path}")
    return value


def run_hold_confirmations(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """One incremental confirmation run over the state in ``state_dir``.

    Reads the saved cursor, writes this run's digests to the outbox under the
    cursor it started from, and only then saves the next cursor. A run that
    fails before the cursor is saved is repeated from the same cursor and
    rewrites the same outbox partition, so no digest is lost or doubled.
    """
    since = read_cursor(spark, state_dir)
    lib = load_library(spark, source, _HOLD_TABLES)
    new = materialize(holds_ops.new_holds(lib, since))
    run_key = since.strftime("%Y%m%dT%H%M%S_%f")
    sent = write_part(holds_ops.hold_digests(new), f"{state_dir}/outbox", "since", run_key)
    cursor = holds_ops.next_cursor(new, since).first()[0]
    save_cursor(spark, state_dir, cursor)
    return sent.select("email", "n_holds", "body")


def hold_confirmation_run(
    spark: SparkSession,
    source: str,
    state_dir: str | None = None,
    first_cursor: datetime = FIRST_CURSOR,
) -> DataFrame:
    """Run the confirmation job; a new state folder starts at ``first_cursor``."""
    if state_dir is None:
        state_dir = new_run_dir(spark, "hold-confirmations")
        save_cursor(spark, state_dir, first_cursor)
    return run_hold_confirmations(spark, source, state_dir)


def fetch_responses(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    as_of: date = SNAPSHOT_DAY,
    fetcher=None,
    years=NEW_TITLE_YEARS,
    addresses: ProviderAddresses = ProviderAddresses(),
    part_urls: int = 10_000,
) -> DataFrame:
    """Fetch the provider URLs the feeds need and the cache lacks, once each.

    Final answers are appended to ``{out}/responses``. Later runs with the same
    ``out`` do not ask for them again, and the feed jobs read them when given that
    folder as ``fetched``. Returns one attempt row per URL (``status_code`` NULL when
    unanswered). Without a fetcher nothing is requested (no provider configured).

    The URLs are asked in parts of about ``part_urls``, and the answers of a part are kept before the next one
    starts. A run that fails loses one part at most; the next run asks for the rest.
    """
    lib = load_library(spark, source, _FEED_TABLES)
    urls = enrichment.enrichment_urls(discovery.new_title_feed(lib, as_of, years=years), addresses)
    base = _out(spark, out, "responses")
    known = responses_src.with_fetched(lib.responses, f"{base}/responses")
    return responses_src.fetch_in_parts(
        urls, known, fetcher or responses_src.offline_fetcher, f"{base}/responses", part_urls
    )
