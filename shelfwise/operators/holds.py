"""Hold confirmations: which new requests to confirm, to whom, and the cursor.

A confirmation run reads the holds placed strictly after a saved cursor,
resolves each to the title it is for (a copy-level hold goes through the copy's
primary title), pairs it with every e-mail address of the patron and builds one
message body per address. The next cursor is the newest placement time the run
processed.

The cursor test is applied to the stored ``placed_gmt`` column, so a run over
a large request table reads only the row groups after the cursor.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.config import CATALOGUE_RECORD_URL, FIRST_CURSOR
from shelfwise.functions.text import catalogue_link, digest_title
from shelfwise.operators.records import bib_title_combos
from shelfwise.sources.library import Library

NEW_HOLD_COLUMNS = ("bib_num", "t", "email", "title")


def hold_targets(lib: Library) -> DataFrame:
    """Map a held record id to the titles it stands for.

    ``record_id, bib_record_id, bib_num, level``: a title maps to itself
    (level ``b``); a copy maps to each primary title that is a title record
    (level ``i``). Other records (volumes, deleted titles) are absent.
    """
    rm = lib.record_metadata
    bibs = rm.filter(rm.record_type_code == "b").select(
        F.col("id").alias("bib_record_id"), F.col("record_num").alias("bib_num")
    )
    items = rm.filter(rm.record_type_code == "i").select(F.col("id").alias("record_id"))
    link = lib.bib_record_item_record_link
    primary = link.filter(link.bibs_display_order == 0).select(
        F.col("item_record_id").alias("record_id"), "bib_record_id"
    )
    title_level = bibs.select(
        F.col("bib_record_id").alias("record_id"), "bib_record_id", "bib_num", F.lit("b").alias("level")
    )
    copy_level = items.join(primary, "record_id").join(bibs, "bib_record_id").select(
        "record_id", "bib_record_id", "bib_num", F.lit("i").alias("level")
    )
    return title_level.unionByName(copy_level)


def hold_bibs(lib: Library, holds: DataFrame | None = None) -> DataFrame:
    """Every hold resolved to its title(s); unresolvable holds drop out.

    The request table is skewed (one bestseller carries a large share of all
    holds). The join is on the held record id; adaptive execution splits the
    hot partition, and the target map has exactly one row per held record.
    """
    h = lib.holds if holds is None else holds
    return h.join(hold_targets(lib), "record_id").select(
        F.col("id").alias("hold_id"),
        "patron_record_id",
        "bib_record_id",
        "level",
        "placed_gmt",
    )


def patron_emails(lib: Library) -> DataFrame:
    """``patron_record_id, email``: every e-mail subfield of a patron, as stored."""
    sv = lib.subfield_view
    return sv.filter((sv.record_type_code == "p") & (sv.field_type_code == "z")).select(
        F.col("record_id").alias("patron_record_id"), F.col("content").alias("email")
    )


def hold_emails(lib: Library) -> DataFrame:
    """Every hold paired with each e-mail address of its patron."""
    return lib.holds.join(patron_emails(lib), "patron_record_id").select(
        F.col("id").alias("hold_id"), "patron_record_id", "email"
    )


def incremental_holds(lib: Library, since: datetime = FIRST_CURSOR) -> DataFrame:
    """Holds placed strictly after ``since`` (a UTC wall-clock time)."""
    return lib.between("holds", "placed_gmt", since, None, start_inclusive=False)


def new_holds_from(lib: Library, holds: DataFrame) -> DataFrame:
    """Distinct ``bib_num, t, email, title`` rows for already-selected holds.

    Interlibrary and unflagged holds are dropped; each remaining hold pairs
    with every address of its patron, resolves to its title(s) and to each
    245$a-by-brief-title combination of that title (title NULL when neither).
    """
    h = holds.filter(F.col("is_ill") == F.lit(False)).select(
        "patron_record_id", "record_id", "placed_gmt"
    )
    targets = hold_targets(lib).select("record_id", "bib_record_id", "bib_num")
    wanted = h.select("record_id").join(targets, "record_id").select(
        F.col("bib_record_id").alias("record_id")
    )
    titles = bib_title_combos(lib, wanted).withColumnRenamed("record_id", "bib_record_id")
    return (
        h.join(patron_emails(lib), "patron_record_id")
        .join(targets, "record_id")
        .join(titles, "bib_record_id", "left")
        .select("bib_num", F.col("placed_gmt").alias("t"), "email", "title")
        .distinct()
    )


def new_holds(lib: Library, since: datetime = FIRST_CURSOR) -> DataFrame:
    """Distinct non-interlibrary holds after ``since`` with address and title."""
    return new_holds_from(lib, incremental_holds(lib, since))


def digest_lines(new: DataFrame, link_base: str = CATALOGUE_RECORD_URL) -> DataFrame:
    """One confirmation line per titled new-hold row.

    ``email, t, bib_num, title, line``: the title is stripped of spaces and
    ISBD punctuation at both ends; the line is a tab, ``title: link`` and a
    line feed.
    """
    titled = new.filter(F.col("title").isNotNull())
    stripped = digest_title(F.col("title"))
    return titled.select(
        "email",
        "t",
        "bib_num",
        stripped.alias("title"),
        F.concat(
            F.lit("\t"), stripped, F.lit(": "), catalogue_link(F.col("bib_num"), link_base), F.lit("\n")
        ).alias("line"),
    )


def hold_digests(new: DataFrame, link_base: str = CATALOGUE_RECORD_URL) -> DataFrame:
    """One message body per address, lines ordered by time, title number, title.

    A digest is one recipient's message, so its lines are gathered into one
    row; the greeting and sender are configuration outside the body.
    """
    lines = digest_lines(new, link_base)
    grouped = lines.groupBy("email").agg(
        F.array_sort(F.collect_list(F.struct("t", "bib_num", "title", "line"))).alias("_lines")
    )
    return grouped.select(
        "email",
        F.size("_lines").cast("int").alias("n_holds"),
        F.array_join(F.transform("_lines", lambda x: x["line"]), "").alias("body"),
    )


def next_cursor(new: DataFrame, since: datetime) -> DataFrame:
    """The newest placement time among ``new`` (titled or not), else ``since``."""
    since_lit = F.lit(since).cast("timestamp_ntz")
    return new.agg(F.max("t").alias("_max")).select(
        F.coalesce(F.greatest(F.col("_max"), since_lit), since_lit).alias("cursor")
    )


# Hold statuses grouped for queue reports: waiting, ready for pickup, in transit.
READY_STATUSES = ("i", "b", "j")


def hold_queue_sizes(lib: Library) -> DataFrame:
    """Per title: its holds (title- and copy-level) by status, for purchasing and staffing.

    ``bib_record_id, bib_num, holds, waiting, ready, in_transit, frozen,
    interlibrary``. Copy-level holds count for the copy's primary title;
    repeated holds rows count each time. Holds are counted per held record
    first (map-side partial counts), so a bestseller's queue reaches the join
    with its titles as one row, then the per-record counts are summed per title.
    """
    status = F.col("status")
    counts = {
        "holds": F.count(F.lit(1)),
        "waiting": F.count(F.when(status == "0", 1)),
        "ready": F.count(F.when(status.isin(list(READY_STATUSES)), 1)),
        "in_transit": F.count(F.when(status == "t", 1)),
        "frozen": F.count(F.when(F.col("is_frozen"), 1)),
        "interlibrary": F.count(F.when(F.col("is_ill"), 1)),
    }
    per_record = lib.holds.groupBy("record_id").agg(*[c.alias(n) for n, c in counts.items()])
    resolved = per_record.join(hold_targets(lib).select("record_id", "bib_record_id", "bib_num"), "record_id")
    return resolved.groupBy("bib_record_id", "bib_num").agg(
        *[F.sum(n).cast("bigint").alias(n) for n in counts]
    )
