"""Ready-to-run reports: each takes a session and the folder of the tables.

These are the entry points a scheduler calls. Each loads only the tables it
reads and returns the report as a lazy DataFrame; parameters default to the
snapshot day of the sample tables and are passed explicitly in production.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.config import FIRST_CURSOR, NEW_TITLE_YEARS, SNAPSHOT_DAY
from shelfwise.functions.provider import ProviderAddresses
from shelfwise.operators import (
    borrowing,
    categories,
    collection,
    discovery,
    duplicates,
    enrichment,
    exports,
    forecast,
    holds,
    notices,
    paging,
    records,
    usage,
)
from shelfwise.operators import record_problems as problems
from shelfwise.sources.library import load_library


def location_utilization(spark: SparkSession, source: str) -> DataFrame:
    """Current loans and total copies per shelf location."""
    lib = load_library(spark, source, ("checkout", "item_record"))
    return usage.location_utilization(lib)


def patron_hold_counts(spark: SparkSession, source: str) -> DataFrame:
    """Non-interlibrary holds and newest hold date per patron."""
    return usage.patron_hold_counts(load_library(spark, source, ("holds",)))


def hold_limit_summary(
    spark: SparkSession, source: str, as_of: date = SNAPSHOT_DAY, limit: int = 15, exempt_ptype: int = 15
) -> DataFrame:
    """Count of patrons at the hold limit and their mean wait; one row."""
    lib = load_library(spark, source, ("holds", "patron_record"))
    return usage.hold_limit_summary(lib, as_of, limit, exempt_ptype)


def patrons_at_hold_limit(
    spark: SparkSession, source: str, as_of: date = SNAPSHOT_DAY, limit: int = 15, exempt_ptype: int = 15
) -> DataFrame:
    """Patrons at the hold limit with days since their newest request."""
    lib = load_library(spark, source, ("holds", "patron_record"))
    return usage.patrons_at_hold_limit(lib, as_of, limit, exempt_ptype)


def non_ill_holds(spark: SparkSession, source: str) -> DataFrame:
    """Holds that are not interlibrary loans."""
    lib = load_library(spark, source, ("holds",))
    return usage.non_ill_holds(lib).select(
        "id", "patron_record_id", "record_id", "placed_gmt", "status"
    )


def record_labels(spark: SparkSession, source: str) -> DataFrame:
    """Printed labels of every record."""
    return records.record_labels(load_library(spark, source, ("record_metadata",)))


def bib_field_values(spark: SparkSession, source: str) -> DataFrame:
    """Long table of catalogue attribute values."""
    return records.bib_field_values(load_library(spark, source, ("subfield", "varfield")))


def bib_item_links(spark: SparkSession, source: str, primary_only: bool = True) -> DataFrame:
    """The title–copy bridge, primary links by default."""
    lib = load_library(spark, source, ("bib_record_item_record_link", "item_record"))
    return records.bib_item_links(lib, primary_only)


def bib_max_identifiers(spark: SparkSession, source: str) -> DataFrame:
    """Greatest ISBN and UPC per title."""
    return records.bib_max_identifiers(load_library(spark, source, ("subfield",)))


def bibs_with_isbn(spark: SparkSession, source: str) -> DataFrame:
    """Titles with an ISBN field."""
    return records.bibs_with_isbn(load_library(spark, source, ("bib_record", "subfield")))


def non_serial_bibs(spark: SparkSession, source: str) -> DataFrame:
    """Titles without an ISSN field."""
    return records.non_serial_bibs(load_library(spark, source, ("bib_record", "subfield")))


def bib_notice_titles(spark: SparkSession, source: str) -> DataFrame:
    """Notice titles of every title."""
    lib = load_library(spark, source, ("bib_record", "subfield", "varfield"))
    return records.bib_notice_titles(lib)


def digest_titles(spark: SparkSession, source: str) -> DataFrame:
    """Confirmation titles of every title."""
    return records.digest_titles(load_library(spark, source, ("subfield", "varfield")))


def per_bib_attributes(spark: SparkSession, source: str) -> DataFrame:
    """One row per title with its attribute lists."""
    lib = load_library(
        spark,
        source,
        ("bib_record", "record_metadata", "subfield", "varfield", "bib_record_property"),
    )
    return records.per_bib_attributes(lib)


# Circulation notices -------------------------------------------------------

_NOTICE_TABLES = (
    "checkout",
    "patron_record",
    "record_metadata",
    "item_record",
    "varfield",
    "bib_record_item_record_link",
    "subfield",
    "holds",
)


def overdue_notices(
    spark: SparkSession, source: str, as_of: date = SNAPSHOT_DAY, weeks: tuple[int, ...] = notices.OVERDUE_WEEKS
) -> DataFrame:
    """Overdue notices for ``as_of`` of loans exactly some ``weeks`` late, one to seven by default."""
    return notices.overdue_notices(load_library(spark, source, _NOTICE_TABLES), as_of, weeks)


def courtesy_notices(
    spark: SparkSession, source: str, as_of: date = SNAPSHOT_DAY, days_ahead: int = 2
) -> DataFrame:
    """Courtesy reminders for loans due in exactly ``days_ahead`` days."""
    return notices.courtesy_notices(load_library(spark, source, _NOTICE_TABLES), as_of, days_ahead)


def overdue_notice_backfill(
    spark: SparkSession,
    source: str,
    first: date = date(2014, 6, 1),
    last: date = SNAPSHOT_DAY,
    weeks: tuple[int, ...] = notices.OVERDUE_WEEKS,
) -> DataFrame:
    """Overdue notices of every day from ``first`` to ``last``."""
    lib = load_library(spark, source, _NOTICE_TABLES)
    return notices.overdue_notice_backfill(lib, first, last, weeks)


def pickup_notices(spark: SparkSession, source: str) -> DataFrame:
    """Pickup notices for holds on copies waiting on the hold shelf."""
    lib = load_library(
        spark,
        source,
        ("holds", "patron_record", "record_metadata", "item_record",
         "bib_record_item_record_link", "subfield", "varfield"),
    )
    return notices.pickup_notices(lib)


def holdshelf_items(spark: SparkSession, source: str) -> DataFrame:
    """Copies on the hold shelf with their queue length."""
    return notices.holdshelf_items(load_library(spark, source, ("item_record", "holds")))


def loan_hold_counts(spark: SparkSession, source: str) -> DataFrame:
    """Exact hold-queue sizes per loan and linked title."""
    lib = load_library(spark, source, ("checkout", "bib_record_item_record_link", "holds"))
    return notices.loan_hold_counts(lib)


def loans_due_offset(
    spark: SparkSession,
    source: str,
    as_of: date = SNAPSHOT_DAY,
    offsets: tuple[int, ...] = (7, 14, 21, 28, 35, 42, 49),
) -> DataFrame:
    """Loans due exactly some ``offsets`` of days before ``as_of`` (after it, if negative)."""
    return notices.loans_due_offset(load_library(spark, source, ("checkout",)), as_of, offsets)


def loan_days_late(spark: SparkSession, source: str, as_of: date = SNAPSHOT_DAY) -> DataFrame:
    """Loans per loan rule and days past due."""
    return notices.loan_days_late(load_library(spark, source, ("checkout",)), as_of)


def loans_with_patrons(spark: SparkSession, source: str) -> DataFrame:
    """Loans with patron and copy attributes."""
    lib = load_library(spark, source, ("checkout", "patron_record", "item_record"))
    return notices.loans_with_patrons(lib)


def checkouts_on_day(spark: SparkSession, source: str, as_of: date = SNAPSHOT_DAY) -> DataFrame:
    """Loans made on ``as_of``."""
    return notices.checkouts_on_day(load_library(spark, source, ("checkout",)), as_of)


def clean_barcodes(spark: SparkSession, source: str) -> DataFrame:
    """Copy barcodes without spaces."""
    return notices.clean_barcodes(load_library(spark, source, ("varfield",)))


def loan_date_formats(spark: SparkSession, source: str) -> DataFrame:
    """Printed date labels of every loan."""
    return notices.loan_date_formats(load_library(spark, source, ("checkout",)))


def patron_balances(spark: SparkSession, source: str) -> DataFrame:
    """Patron balances rounded to cents."""
    return notices.patron_balances(load_library(spark, source, ("patron_record",)))


# Vendor exports ------------------------------------------------------------

_EXPORT_TABLES = (
    "bib_record",
    "record_metadata",
    "bib_record_item_record_link",
    "item_record",
    "varfield",
    "subfield",
    "bib_record_property",
    "checkout",
)


def daily_checkout_export(spark: SparkSession, source: str, as_of: date = SNAPSHOT_DAY) -> DataFrame:
    """The day's checkouts with patron, copy and title attributes."""
    return exports.daily_checkout_export(load_library(spark, source, _EXPORT_TABLES), as_of)


def holdings_export(spark: SparkSession, source: str) -> DataFrame:
    """Barcoded copies whose primary title has an ISBN or UPC."""
    return exports.holdings_export(load_library(spark, source, _EXPORT_TABLES))


def exportable_items(spark: SparkSession, source: str) -> DataFrame:
    """Copies the holdings export may send."""
    lib = load_library(
        spark, source, ("item_record", "varfield", "bib_record_item_record_link", "subfield")
    )
    return exports.exportable_items(lib)


# Hold confirmations --------------------------------------------------------

_HOLD_TABLES = (
    "holds",
    "subfield_view",
    "record_metadata",
    "bib_record_item_record_link",
    "subfield",
    "varfield",
)


def new_holds(spark: SparkSession, source: str, since: datetime = FIRST_CURSOR) -> DataFrame:
    """Distinct new non-interlibrary holds after ``since`` with address and title."""
    return holds.new_holds(load_library(spark, source, _HOLD_TABLES), since)


def hold_digests(spark: SparkSession, source: str, since: datetime = FIRST_CURSOR) -> DataFrame:
    """One confirmation body per address for the holds after ``since``."""
    lib = load_library(spark, source, _HOLD_TABLES)
    return holds.hold_digests(holds.new_holds(lib, since))


def hold_cursor_next(spark: SparkSession, source: str, since: datetime = FIRST_CURSOR) -> DataFrame:
    """The cursor a confirmation run after ``since`` saves."""
    lib = load_library(spark, source, _HOLD_TABLES)
    return holds.next_cursor(holds.new_holds(lib, since), since)


def incremental_holds(spark: SparkSession, source: str, since: datetime = FIRST_CURSOR) -> DataFrame:
    """Holds placed strictly after ``since``."""
    return holds.incremental_holds(load_library(spark, source, ("holds",)), since)


def hold_bibs(spark: SparkSession, source: str) -> DataFrame:
    """Every hold resolved to its title."""
    lib = load_library(spark, source, ("holds", "record_metadata", "bib_record_item_record_link"))
    return holds.hold_bibs(lib)


def hold_emails(spark: SparkSession, source: str) -> DataFrame:
    """Holds paired with their patron's e-mail addresses."""
    return holds.hold_emails(load_library(spark, source, ("holds", "subfield_view")))


# Collection categories and new-title discovery -------------------------------

_CATALOGUE_TABLES = (
    "bib_record",
    "record_metadata",
    "bib_record_item_record_link",
    "item_record",
    "subfield",
    "bib_record_property",
)


def bib_categories(spark: SparkSession, source: str) -> DataFrame:
    """Every collection category each title satisfies."""
    lib = load_library(
        spark, source, ("bib_record", "bib_record_item_record_link", "item_record", "subfield")
    )
    return categories.bib_categories(lib)


def new_titles_by_isbn(spark: SparkSession, source: str, years=NEW_TITLE_YEARS, k: int = 20) -> DataFrame:
    """The 20 highest-numbered recent-year titles per ISBN list category."""
    return discovery.new_titles_ranked(load_library(spark, source, _CATALOGUE_TABLES), "isbn", years=years, k=k)


def new_titles_by_upc(spark: SparkSession, source: str, years=NEW_TITLE_YEARS, k: int = 20) -> DataFrame:
    """The 20 highest-numbered recent-year titles per UPC list category."""
    return discovery.new_titles_ranked(load_library(spark, source, _CATALOGUE_TABLES), "upc", years=years, k=k)


def new_title_search_lists(spark: SparkSession, source: str, years=NEW_TITLE_YEARS, k: int = 20) -> DataFrame:
    """One line of cleaned identifiers per search-list category."""
    lib = load_library(spark, source, _CATALOGUE_TABLES)
    ranked = discovery.new_titles_ranked(lib, years=years, k=k)
    return discovery.new_title_search_lists(spark, ranked)


def new_title_feed(
    spark: SparkSession, source: str, as_of: date = SNAPSHOT_DAY, years=NEW_TITLE_YEARS
) -> DataFrame:
    """Feed rows of every feed category for ``as_of``."""
    return discovery.new_title_feed(load_library(spark, source, _CATALOGUE_TABLES), as_of, years=years)


def feed_window_counts(
    spark: SparkSession, source: str, as_of: date = SNAPSHOT_DAY, years=NEW_TITLE_YEARS
) -> DataFrame:
    """Titles, entries and newest cataloguing time per feed category."""
    lib = load_library(spark, source, _CATALOGUE_TABLES)
    return discovery.feed_window_counts(spark, discovery.new_title_feed(lib, as_of, years=years))


def recently_catalogued(
    spark: SparkSession, source: str, as_of: date = SNAPSHOT_DAY, n: int = 30
) -> DataFrame:
    """Titles catalogued fewer than ``n`` days before ``as_of``."""
    return discovery.recently_catalogued(load_library(spark, source, ("bib_record",)), as_of, n)


def published_in_years(spark: SparkSession, source: str, years=NEW_TITLE_YEARS) -> DataFrame:
    """Titles whose publication date mentions a new-title year."""
    return discovery.published_in_years(load_library(spark, source, ("subfield",)), years)


def call_number_range(
    spark: SparkSession, source: str, lo: str = "791.4572", hi: str = "791.4573"
) -> DataFrame:
    """Titles whose call number lies in ``[lo, hi)``, by default that of TV series."""
    return categories.call_number_range(load_library(spark, source, ("subfield",)), lo=lo, hi=hi)


def items_by_location_code(
    spark: SparkSession,
    source: str,
    equals: tuple[str, ...] = ("advdn", "abdn"),
    prefixes: tuple[str, ...] = ("abd", "jbd"),
    contains: tuple[str, ...] = ("dvd",),
) -> DataFrame:
    """Copies whose location code passes one of the tests, by default DVD and Blu-ray shelves."""
    lib = load_library(spark, source, ("item_record",))
    return categories.items_by_location_code(lib, equals, prefixes, contains)


# Covers, summaries and feed entries ------------------------------------------

_FEED_TABLES = _CATALOGUE_TABLES + ("responses",)


def _feed_and_responses(spark: SparkSession, source: str, as_of: date, years=NEW_TITLE_YEARS):
    lib = load_library(spark, source, _FEED_TABLES)
    return lib, discovery.new_title_feed(lib, as_of, years=years), lib.responses


def feed_items(
    spark: SparkSession,
    source: str,
    as_of: date = SNAPSHOT_DAY,
    years=NEW_TITLE_YEARS,
    addresses: ProviderAddresses = ProviderAddresses(),
) -> DataFrame:
    """RSS entries of every feed category."""
    _, feed, responses = _feed_and_responses(spark, source, as_of, years)
    return enrichment.feed_items(feed, responses, addresses=addresses)


def cover_gallery(
    spark: SparkSession,
    source: str,
    as_of: date = SNAPSHOT_DAY,
    years=NEW_TITLE_YEARS,
    addresses: ProviderAddresses = ProviderAddresses(),
) -> DataFrame:
    """Feed rows with a real medium cover, for the carousel."""
    _, feed, responses = _feed_and_responses(spark, source, as_of, years)
    return enrichment.cover_gallery(feed, responses, addresses=addresses).drop("cataloging_date_gmt")


def enrichment_urls(
    spark: SparkSession,
    source: str,
    as_of: date = SNAPSHOT_DAY,
    years=NEW_TITLE_YEARS,
    addresses: ProviderAddresses = ProviderAddresses(),
) -> DataFrame:
    """Distinct provider URLs the feeds and carousel may ask for."""
    lib = load_library(spark, source, _CATALOGUE_TABLES)
    return enrichment.enrichment_urls(discovery.new_title_feed(lib, as_of, years=years), addresses)


def summary_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Summary text of every cached provider summary document."""
    return enrichment.summary_extracts(load_library(spark, source, ("responses",)).responses)


def resolved_summaries(
    spark: SparkSession,
    source: str,
    as_of: date = SNAPSHOT_DAY,
    years=NEW_TITLE_YEARS,
    addresses: ProviderAddresses = ProviderAddresses(),
) -> DataFrame:
    """Provider summary per ISBN and UPC pair of the feed."""
    _, feed, responses = _feed_and_responses(spark, source, as_of, years)
    return enrichment.resolved_summaries(feed, responses, addresses)


def cover_links(
    spark: SparkSession, source: str, addresses: ProviderAddresses = ProviderAddresses()
) -> DataFrame:
    """Small and medium cover per title with an ISBN or UPC."""
    lib = load_library(
        spark, source, ("bib_record", "bib_record_item_record_link", "subfield", "responses")
    )
    return enrichment.title_cover_links(lib, addresses)


def provider_coverage(
    spark: SparkSession, source: str, addresses: ProviderAddresses = ProviderAddresses()
) -> DataFrame:
    """Titles with covers and summaries at the content provider, per material."""
    names = ("bib_record", "bib_record_property", "bib_record_item_record_link", "subfield", "responses")
    return enrichment.provider_coverage(load_library(spark, source, names), addresses)


def trimmed_summaries(spark: SparkSession, source: str) -> DataFrame:
    """Catalogue summaries as the feeds print them."""
    lib = load_library(spark, source, ("subfield", "record_metadata"))
    return enrichment.trimmed_summaries(lib)


def feed_display_titles(spark: SparkSession, source: str) -> DataFrame:
    """Display title of every title."""
    return enrichment.feed_display_titles(load_library(spark, source, ("bib_record_property",)))


def catalogue_links(spark: SparkSession, source: str) -> DataFrame:
    """Public catalogue link of every title."""
    return enrichment.catalogue_links(load_library(spark, source, ("record_metadata",)))


def clean_identifiers(spark: SparkSession, source: str) -> DataFrame:
    """Distinct raw ISBN and UPC values with their cleaned form."""
    return records.clean_identifiers(load_library(spark, source, ("subfield",)))


def hold_queue_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Holds per title by status (waiting, ready, in transit, frozen, interlibrary)."""
    lib = load_library(spark, source, ("holds", "record_metadata", "bib_record_item_record_link"))
    return holds.hold_queue_sizes(lib)


def shelf_turnover(
    spark: SparkSession, source: str, first_month: date = date(2013, 7, 1), last_month: date = date(2014, 6, 1)
) -> DataFrame:
    """Loans, copies out and turnover per month, shelf location and material."""
    names = ("loan_history", "checkout", "item_record", "bib_record_item_record_link", "bib_record_property")
    return collection.shelf_turnover(load_library(spark, source, names), first_month, last_month)


def hold_wait_times(spark: SparkSession, source: str) -> DataFrame:
    """Days until requests are ready, per month and material."""
    names = ("hold_status_history", "bib_record_item_record_link", "bib_record_property")
    return collection.hold_wait_times(load_library(spark, source, names))


def stale_hold_shelf(
    spark: SparkSession, source: str, as_of: date = SNAPSHOT_DAY, pickup_days: int = 7
) -> DataFrame:
    """Copies that outstayed the pickup period on the hold shelf."""
    names = ("item_record", "hold_status_history", "holds", "record_metadata")
    lib = load_library(spark, source, (*names, "bib_record_item_record_link", "bib_record_property"))
    return collection.stale_hold_shelf(lib, as_of, pickup_days)


def purchase_alerts(spark: SparkSession, source: str, ratio: int = 5) -> DataFrame:
    """Titles whose copies cannot serve their waiting requests."""
    names = ("holds", "record_metadata", "bib_record_item_record_link", "item_record", "bib_record_property")
    return collection.purchase_alerts(load_library(spark, source, names), ratio)


def weeding_list(spark: SparkSession, source: str, as_of: date = SNAPSHOT_DAY, idle_days: int = 180) -> DataFrame:
    """Copies on the shelf that nobody has borrowed for a long time."""
    names = ("item_record", "loan_history", "checkout", "record_metadata", "subfield")
    lib = load_library(spark, source, (*names, "bib_record_item_record_link", "bib_record_property"))
    return collection.weeding_list(lib, as_of, idle_days)


def reading_suggestions(spark: SparkSession, source: str, k: int = 10, min_shared: int = 2) -> DataFrame:
    """Titles that the borrowers of each title most distinctively borrowed too."""
    lib = load_library(spark, source, ("loan_history", "checkout", "bib_record_item_record_link"))
    return borrowing.reading_suggestions(lib, k, min_shared)


def hold_queue_positions(spark: SparkSession, source: str) -> DataFrame:
    """Every waiting request's place in its title's queue and its expected wait."""
    names = ("holds", "record_metadata", "bib_record_item_record_link", "item_record", "loan_history")
    return borrowing.hold_queue_positions(load_library(spark, source, names))


def annual_usage_report(
    spark: SparkSession, source: str, first: date = date(2013, 7, 1), last: date = SNAPSHOT_DAY
) -> DataFrame:
    """Loans, borrowers and titles of a year with all subtotals, for the library statistics."""
    names = ("loan_history", "checkout", "patron_record", "bib_record_item_record_link", "bib_record_property")
    return borrowing.annual_usage_report(load_library(spark, source, names), first, last)


def record_problems(spark: SparkSession, source: str, barcode_length: int = 10) -> DataFrame:
    """Records that notices, exports and lists leave out or get wrong, each with the reason."""
    names = ("item_record", "bib_record", "patron_record", "checkout", "holds", "record_metadata")
    lib = load_library(spark, source, (*names, "bib_record_item_record_link", "varfield", "subfield"))
    return problems.record_problems(lib, barcode_length)


def duplicate_titles(spark: SparkSession, source: str) -> DataFrame:
    """Titles catalogued more than once, by shared ISBN, with the record to keep."""
    names = ("bib_record", "subfield", "bib_record_item_record_link", "item_record", "holds", "record_metadata")
    return duplicates.duplicate_titles(load_library(spark, source, (*names, "bib_record_property")))


def paging_list(spark: SparkSession, source: str) -> DataFrame:
    """Copies to fetch from the shelves for waiting requests, the oldest request first."""
    names = ("holds", "checkout", "item_record", "bib_record_item_record_link", "record_metadata")
    return paging.paging_list(load_library(spark, source, (*names, "bib_record_property", "subfield")))


def loan_forecast(spark: SparkSession, source: str, month: date = SNAPSHOT_DAY.replace(day=1)) -> DataFrame:
    """Expected loans of every title in the month that begins on ``month``."""
    names = ("bib_record", "record_metadata", "bib_record_item_record_link", "loan_history", "checkout")
    return forecast.loan_forecast(load_library(spark, source, names), month)
