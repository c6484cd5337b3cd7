"""Column functions that shape the text printed on notices, exports and feeds.

All are compositions of built-in Spark expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.config import CATALOGUE_RECORD_URL


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def record_label(type_code: Column | str, record_num: Column | str) -> Column:
    """Printed record number such as ``p1000042a``: type letter, number, ``a``.

    No check digit is computed; a NULL part gives NULL.
    """
    tc = F.lit(type_code) if isinstance(type_code, str) and len(type_code) == 1 else _c(type_code)
    return F.concat(tc, _c(record_num).cast("string"), F.lit("a"))


def catalogue_link(record_num: Column | str, base: str = CATALOGUE_RECORD_URL) -> Column:
    """Public catalogue page of a title from its bare record number."""
    return F.concat(F.lit(base), _c(record_num).cast("string"))


def notice_title(title: Column | str) -> Column:
    """Remove trailing ``/`` characters only: ``'Dune /'`` keeps its space."""
    return F.rtrim(_c(title), F.lit("/"))


def digest_title(title: Column | str) -> Column:
    """Strip spaces, ``:``, ``/`` and ``.`` from both ends."""
    return F.btrim(_c(title), F.lit(" :/."))


def clean_barcode(barcode: Column | str) -> Column:
    """Remove every U+0020 space."""
    return F.replace(_c(barcode), F.lit(" "), F.lit(""))


def clean_identifier(value: Column | str) -> Column:
    """Leading run of ASCII digits and capital ``X``, possibly empty."""
    return F.regexp_extract(_c(value), r"^([0-9X]*)", 1)


def display_title(title: Column | str, author: Column | str, null_title: str | None = None) -> Column:
    """``title / author``, or the title alone when the author is NULL or ``''``.

    ``null_title`` is printed in place of a NULL title when given; a NULL title
    with an author shown always prints as ``None``.
    """
    t = _c(title)
    a = _c(author)
    shown = F.concat(F.coalesce(t, F.lit("None")), F.lit(" / "), a)
    alone = t if null_title is None else F.coalesce(t, F.lit(null_title))
    return F.when(F.length(a) > 0, shown).otherwise(alone)


def last_space_offset(text: Column | str) -> Column:
    """0-based character offset of the last space, -1 when there is none."""
    t = _c(text)
    return F.length(t) - F.length(F.substring_index(t, " ", -1)) - 1


def trim_summary(text: Column | str, link: Column | str, min_offset: int = 498) -> Column:
    """Cut at the last space when it lies at ``min_offset`` or later.

    The cut text is followed by ``... <a href='{link}'>read more</a>``; a text
    whose last space comes earlier is returned whole. Offsets count characters.
    """
    t = _c(text)
    pos = last_space_offset(t)
    cut = F.concat(
        F.substring(t, 1, pos),
        F.lit("... <a href='"),
        _c(link),
        F.lit("'>read more</a>"),
    )
    return F.when(pos >= min_offset, cut).otherwise(t)


def description_html(cover: Column | str, text: Column | str) -> Column:
    """Feed entry body: a left-aligned cover image followed by the summary."""
    return F.concat(
        F.lit('<p><img src="'),
        _c(cover),
        F.lit('" align="left" style="margin: 5px;">'),
        _c(text),
        F.lit("</p>"),
    )


def render_line(cols: list[Column | str], sep: str, quote: str = "") -> Column:
    """A row as delimited text: NULL prints empty, nothing is escaped."""
    parts = [F.coalesce(_c(c).cast("string"), F.lit("")) for c in cols]
    if quote:
        parts = [F.concat(F.lit(quote), p, F.lit(quote)) for p in parts]
    return F.concat_ws(sep, *parts)


def money(amount: Column | str, scale: int = 2) -> Column:
    """Round a decimal amount to cents, halves away from zero (exact)."""
    c = _c(amount)
    return F.round(c, scale).cast(f"decimal(30,{scale})")


def money_text(amount: Column | str) -> Column:
    """Amount with exactly two decimals, as printed in notice files."""
    return _c(amount).cast("decimal(30,2)").cast("string")
