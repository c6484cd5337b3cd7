"""Record lookups: public numbers, catalogue fields, the title–copy bridge.

Titles, copies and patrons share one id space. Repeatable MARC attributes live
in long tables (``subfield`` for subfield rows, ``varfield`` for whole fields),
so every lookup here is a filter followed by a join on the record id. Reports
that print one row per stored value join these long tables directly; reports
that need one value per title aggregate them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_identifier, digest_title, notice_title, record_label
from shelfwise.sources.library import Library

# Attributes read from subfield rows: name -> (MARC tag(s), subfield letter or None for any).
SUBFIELD_ATTRIBUTES: dict[str, tuple[tuple[str, ...], str | None]] = {
    "lccn": (("010",), "a"),
    "isbn": (("020",), "a"),
    "isbn_any": (("020",), None),
    "issn": (("022",), None),
    "upc": (("024",), "a"),
    "call_number": (("092",), "a"),
    "title_245": (("245",), "a"),
    "pub_date": (("260", "264"), "c"),
    "summary": (("520",), "a"),
}

# Attributes read from whole varfield rows: name -> (MARC tag or None, varfield type or None).
VARFIELD_ATTRIBUTES: dict[str, tuple[str | None, str | None]] = {
    "control_number": ("001", None),
    "lccn_field": ("010", None),
    "call_field": ("092", None),
    "brief_title": (None, "t"),
}


def records_of_type(lib: Library, type_code: str) -> DataFrame:
    """``id, record_num`` of the records of one type (``b``, ``i`` or ``p``)."""
    rm = lib.record_metadata
    return rm.filter(rm.record_type_code == type_code).select("id", "record_num")


def record_labels(lib: Library) -> DataFrame:
    """Every record with its printed label, such as ``p1000042a``."""
    rm = lib.record_metadata
    return rm.select(
        "id",
        "record_type_code",
        "record_num",
        record_label(F.col("record_type_code"), F.col("record_num")).alias("label"),
    )


def subfields(lib: Library, tags: tuple[str, ...] | str, letter: str | None = None) -> DataFrame:
    """``record_id, content`` of the subfield rows of some tags (and letter)."""
    tags = (tags,) if isinstance(tags, str) else tags
    sf = lib.subfield
    cond = sf.marc_tag.isin(list(tags))
    if letter is not None:
        cond = cond & (sf.tag == letter)
    return sf.filter(cond).select("record_id", "content")


def varfields(lib: Library, marc_tag: str | None = None, type_code: str | None = None) -> DataFrame:
    """``record_id, field_content`` of whole fields by tag, or by type with no tag."""
    vf = lib.varfield
    if marc_tag is not None:
        cond = vf.marc_tag == marc_tag
    else:
        cond = vf.marc_tag.isNull()
    if type_code is not None:
        cond = cond & (vf.varfield_type_code == type_code)
    return vf.filter(cond).select("record_id", "field_content")


def attribute(lib: Library, name: str) -> DataFrame:
    """``record_id, value`` rows of one named attribute, repeats kept."""
    if name in SUBFIELD_ATTRIBUTES:
        tags, letter = SUBFIELD_ATTRIBUTES[name]
        return subfields(lib, tags, letter).withColumnRenamed("content", "value")
    tag, type_code = VARFIELD_ATTRIBUTES[name]
    return varfields(lib, tag, type_code).withColumnRenamed("field_content", "value")


def bib_field_values(lib: Library) -> DataFrame:
    """Long table ``record_id, attribute, value``: one row per stored value.

    Built from one scan of ``subfield`` and one of ``varfield``; a row feeds
    every attribute whose selector it meets (a 020$a row is both ``isbn`` and
    ``isbn_any``).
    """
    sf = lib.subfield
    sub_names = []
    for name, (tags, letter) in SUBFIELD_ATTRIBUTES.items():
        cond = sf.marc_tag.isin(list(tags))
        if letter is not None:
            cond = cond & (sf.tag == letter)
        sub_names.append(F.when(cond, F.lit(name)))
    sub_rows = sf.select(
        "record_id",
        F.explode(F.array_compact(F.array(*sub_names))).alias("attribute"),
        F.col("content").alias("value"),
    )
    vf = lib.varfield
    var_names = []
    for name, (tag, type_code) in VARFIELD_ATTRIBUTES.items():
        cond = (vf.marc_tag == tag) if tag is not None else vf.marc_tag.isNull()
        if type_code is not None:
            cond = cond & (vf.varfield_type_code == type_code)
        var_names.append(F.when(cond, F.lit(name)))
    var_rows = vf.select(
        "record_id",
        F.explode(F.array_compact(F.array(*var_names))).alias("attribute"),
        F.col("field_content").alias("value"),
    )
    return sub_rows.unionByName(var_rows)


def bib_item_links(lib: Library, primary_only: bool = True) -> DataFrame:
    """Links whose copy exists, with the copy's location.

    ``primary_only`` keeps each copy's primary title (display order 0); with
    ``False`` a bound-with copy gives one row per title.
    """
    link = lib.bib_record_item_record_link
    if primary_only:
        link = link.filter(link.bibs_display_order == 0)
    items = lib.item_record.select(F.col("id").alias("item_record_id"), "location_code")
    return link.join(items, "item_record_id").select(
        "bib_record_id", "item_record_id", "bibs_display_order", "location_code"
    )


def primary_links(lib: Library) -> DataFrame:
    """``bib_record_id, item_record_id`` of display-order-0 links (copy need not exist)."""
    link = lib.bib_record_item_record_link
    return link.filter(link.bibs_display_order == 0).select("bib_record_id", "item_record_id")


def bib_title_combos(lib: Library, titles: DataFrame | None = None) -> DataFrame:
    """``record_id, title`` per combination of a title's 245$a and brief-title rows.

    An absent side counts once, so a title with two 245$a rows and one brief
    title gives two rows; one with neither gives no row (a left join from the
    caller then supplies the single NULL row). The 245$a content wins; an empty
    string does not fall back. ``titles`` (a frame with ``record_id``) limits
    both sides to those titles before they are combined, so a daily notice
    run does not combine the title fields of the whole catalogue.
    """
    s = subfields(lib, "245", "a").select(F.col("record_id"), F.col("content").alias("s"))
    v = varfields(lib, None, "t").select(F.col("record_id"), F.col("field_content").alias("v"))
    if titles is not None:
        wanted = titles.select("record_id").distinct()
        s = s.join(wanted, "record_id", "left_semi")
        v = v.join(wanted, "record_id", "left_semi")
    return s.join(v, "record_id", "full_outer").select(
        "record_id", F.coalesce("s", "v").alias("title")
    )


def bib_notice_titles(lib: Library) -> DataFrame:
    """Per title and combination, the notice title (trailing ``/`` removed)."""
    bibs = lib.bib_record.select(F.col("record_id"))
    return bibs.join(bib_title_combos(lib), "record_id", "left").select(
        "record_id", notice_title(F.col("title")).alias("title")
    )


def digest_titles(lib: Library) -> DataFrame:
    """Distinct ``record_id, raw`` titles with their confirmation form."""
    return (
        bib_title_combos(lib)
        .select("record_id", F.col("title").alias("raw"))
        .distinct()
        .withColumn("digest_title", digest_title(F.col("raw")))
    )


def bib_max_identifiers(lib: Library) -> DataFrame:
    """One ISBN and one UPC per title: the greatest stored value, uncleaned."""
    sf = lib.subfield.filter(F.col("marc_tag").isin("020", "024"))
    is020 = sf.marc_tag == "020"
    return sf.groupBy("record_id").agg(
        F.max(F.when(is020 & (sf.tag == "a"), sf.content)).alias("isbn"),
        F.max(F.when(is020, sf.content)).alias("isbn_any"),
        F.max(F.when((sf.marc_tag == "024") & (sf.tag == "a"), sf.content)).alias("upc"),
    )


def bibs_with_isbn(lib: Library) -> DataFrame:
    """Titles with at least one 020 subfield row, with the number of such rows."""
    counts = (
        lib.subfield.filter(F.col("marc_tag") == "020")
        .groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("n_fields"))
    )
    bibs = lib.bib_record.select("record_id")
    # bib_record ids are unique, so the join keeps one row per title.
    return counts.join(bibs, "record_id", "inner").select("record_id", "n_fields")


def non_serial_bibs(lib: Library) -> DataFrame:
    """Titles without any 022 (ISSN) subfield row."""
    serial = lib.subfield.filter(F.col("marc_tag") == "022").select("record_id")
    return lib.bib_record.select("record_id").join(serial, "record_id", "left_anti")


_LIST_ATTRIBUTES = {
    "isbns": "isbn",
    "upcs": "upc",
    "calls": "call_number",
    "pub_dates": "pub_date",
    "summaries": "summary",
    "titles_245": "title_245",
    "brief_titles": "brief_title",
    "control_numbers": "control_number",
    "lccns": "lccn",
}


def per_bib_attributes(lib: Library) -> DataFrame:
    """One row per title with each repeatable attribute gathered as a list.

    One aggregation over the long field table; each list keeps repeats and is
    empty when the title has no such value.
    """
    fv = bib_field_values(lib).filter(
        F.col("attribute").isin(list(_LIST_ATTRIBUTES.values()) + ["issn"])
    )
    aggs = [
        F.collect_list(F.when(F.col("attribute") == attr, F.col("value"))).alias(name)
        for name, attr in _LIST_ATTRIBUTES.items()
    ]
    aggs.append(F.bool_or(F.col("attribute") == "issn").alias("has_issn"))
    lists = fv.groupBy("record_id").agg(*aggs)
    # A title with no field rows still gets empty lists and has_issn false.
    empty = F.array().cast("array<string>")
    bib = lib.bib_record.select(
        F.col("record_id").alias("bib_record_id"),
        "language_code",
        "bcode2",
        "cataloging_date_gmt",
    )
    meta = records_of_type(lib, "b").select(
        F.col("id").alias("bib_record_id"), F.col("record_num").alias("bib_num")
    )
    prop = lib.bib_record_property.select("bib_record_id", "best_title", "best_author")
    out = (
        bib.join(meta, "bib_record_id", "left")
        .join(prop, "bib_record_id", "left")
        .join(lists.withColumnRenamed("record_id", "bib_record_id"), "bib_record_id", "left")
    )
    return out.select(
        "bib_record_id",
        "bib_num",
        "language_code",
        "bcode2",
        "cataloging_date_gmt",
        "best_title",
        "best_author",
        *[F.coalesce(F.col(n), empty).alias(n) for n in _LIST_ATTRIBUTES],
        F.coalesce(F.col("has_issn"), F.lit(False)).alias("has_issn"),
    )


def clean_identifiers(lib: Library) -> DataFrame:
    """Distinct raw ISBN and UPC contents (020 and 024, any letter) and their cleaned form."""
    sf = lib.subfield
    return (
        sf.filter(sf.marc_tag.isin("020", "024"))
        .select("content")
        .distinct()
        .select("content", clean_identifier(F.col("content")).alias("cleaned"))
    )


def field_lists(lib: Library, names: list[str], titles: DataFrame | None = None) -> DataFrame:
    """Per title, one list per named attribute: ``record_id, <name>...``.

    Each list holds ``struct(v)`` entries, one per stored row (a NULL content
    is kept as an entry), so :func:`explode_fields` rebuilds exactly the rows a
    chain of left joins would give, from one scan of ``subfield`` and one of
    ``varfield`` instead of one scan per attribute. ``titles`` (a frame with
    ``record_id``) limits the work to those titles before the grouping.
    """
    parts = []
    sub = {n: SUBFIELD_ATTRIBUTES[n] for n in names if n in SUBFIELD_ATTRIBUTES}
    if sub:
        sf = lib.subfield
        tags = sorted({t for ts, _ in sub.values() for t in ts})
        labels = []
        for name, (ts, letter) in sub.items():
            cond = sf.marc_tag.isin(list(ts))
            if letter is not None:
                cond = cond & (sf.tag == letter)
            labels.append(F.when(cond, F.lit(name)))
        parts.append(
            sf.filter(sf.marc_tag.isin(tags)).select(
                "record_id",
                F.explode(F.array_compact(F.array(*labels))).alias("attribute"),
                F.col("content").alias("value"),
            )
        )
    var = {n: VARFIELD_ATTRIBUTES[n] for n in names if n in VARFIELD_ATTRIBUTES}
    if var:
        vf = lib.varfield
        labels, selector = [], F.lit(False)
        for name, (tag, type_code) in var.items():
            cond = (vf.marc_tag == tag) if tag is not None else vf.marc_tag.isNull()
            if type_code is not None:
                cond = cond & (vf.varfield_type_code == type_code)
            labels.append(F.when(cond, F.lit(name)))
            selector = selector | cond
        parts.append(
            vf.filter(selector).select(
                "record_id",
                F.explode(F.array_compact(F.array(*labels))).alias("attribute"),
                F.col("field_content").alias("value"),
            )
        )
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    if titles is not None:
        long = long.join(titles.select("record_id").distinct(), "record_id", "left_semi")
    attr = F.col("attribute")
    return long.groupBy("record_id").agg(
        *[
            F.collect_list(F.when(attr == n, F.struct(F.col("value").alias("v")))).alias(n)
            for n in names
        ]
    )


def explode_fields(df: DataFrame, names: list[str]) -> DataFrame:
    """One row per combination of the listed attributes' entries.

    An empty or missing list counts once, as NULL, like a left join that
    finds nothing.
    """
    for n in names:
        df = df.withColumn(n, F.explode_outer(F.col(n))).withColumn(n, F.col(n)["v"])
    return df
