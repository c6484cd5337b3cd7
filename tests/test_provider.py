"""Provider addresses of another form, the index of answers, and what the provider covers."""

from __future__ import annotations

import pytest
from library_rows import bib_id, item_id, meta, utc, write_tables
from pyspark.sql import functions as F
from shelfwise.functions.provider import ProviderAddresses
from shelfwise.operators import enrichment
from shelfwise.plans import jobs, reports
from shelfwise.sources.responses import answer_index, fetch_in_parts, with_fetched

#: Made-up addresses with the identifier inside the path.
OTHER = ProviderAddresses(
    *(f"https://p.example/{kind}/{{id}}/{file}?client=x"
      for file in ("small.gif", "medium.gif", "text.xml") for kind in ("isbn", "upc")),
    page=("text.xml", "text.html"),
)


def answer(url: str, body: bytes | None = b"x" * 101, status: int = 200) -> dict:
    return {"url": url, "status_code": status, "body": body, "fetched_gmt": utc(2014, 6, 1)}


@pytest.fixture
def folder(spark, tmp_path):
    titles = range(1, 7)
    isbns = {1: "111 (pbk.)", 2: "222", 3: "333", 5: "", 6: "666"}
    summary = b"<a><Fld520><a>A story.</a></Fld520></a>"
    return write_tables(
        spark,
        tmp_path / "tables",
        record_metadata=[meta("b", i) for i in titles],
        bib_record=[{"record_id": bib_id(i), "language_code": "eng", "bcode2": "l"} for i in titles],
        bib_record_property=[{"bib_record_id": bib_id(i), "best_title": f"t{i}", "material_code": "a" if i < 4 else None} for i in titles],
        item_record=[{"id": item_id(i), "record_id": item_id(i), "item_status_code": "-" if i != 3 else "m"} for i in titles],
        bib_record_item_record_link=[
            {"bib_record_id": bib_id(i), "item_record_id": item_id(i), "items_display_order": 0, "bibs_display_order": 0} for i in titles
        ],
        subfield=[{"record_id": bib_id(i), "marc_tag": "020", "tag": "a", "content": v} for i, v in isbns.items()]
        + [{"record_id": bib_id(2), "marc_tag": "024", "tag": "a", "content": "9 9"}],
        responses=[
            answer("https://p.example/isbn/111/medium.gif?client=x"),
            answer("https://p.example/isbn/111 (pbk.)/text.xml?client=x", summary),
            answer("https://p.example/isbn/222/medium.gif?client=x", b"x" * 100),
            answer("https://p.example/upc/9/medium.gif?client=x"),
            answer("https://p.example/isbn/333/small.gif?client=x", None, 404),
            answer("https://p.example/isbn/666/medium.gif?client=x"),
        ],
        loan_history=[{"id": n, "item_record_id": item_id(i), "checkout_gmt": utc(2014, 6, 1), "returned_gmt": utc(2014, 6, day, 23)}
                      for n, (i, day) in enumerate([(1, 23), (1, 24), (1, 30), (2, 23), (3, 30), (6, 28), (6, 28)])],
        checkout=[{"id": 90, "patron_record_id": 1, "item_record_id": item_id(5), "checkout_gmt": utc(2014, 6, 30)}],
    )


def test_a_template_holds_the_identifier_once():
    with pytest.raises(ValueError, match="small_upc"):
        ProviderAddresses(small_upc="https://p.example/")


def test_coverage_counts_titles_by_their_addresses(spark, folder):
    rows = {r.material_code: r[1:] for r in reports.provider_coverage(spark, folder, OTHER).collect()}
    assert rows == {"a": (3, 0, 2, 1, 0), None: (2, 0, 1, 0, 1)}
    default = {r.material_code: r[1:] for r in reports.provider_coverage(spark, folder).collect()}
    assert default == {"a": (3, 0, 0, 0, 3), None: (2, 0, 0, 0, 2)}


def test_covers_and_summaries_follow_the_templates(spark, folder):
    covers = {r.isbn: r.medium_cover for r in reports.cover_links(spark, folder, OTHER).collect()}
    assert covers["111 (pbk.)"] == "https://p.example/isbn/111/medium.gif?client=x"
    assert covers["222"] == "https://p.example/upc/9/medium.gif?client=x"
    pairs = spark.createDataFrame([("111 (pbk.)", None), ("222", "9 9")], "isbn string, upc string")
    texts = enrichment.resolved_summaries(pairs, spark.read.parquet(f"{folder}/responses.parquet"), OTHER)
    assert {r.isbn: r.summary.startswith("A story.") for r in texts.collect()} == {"111 (pbk.)": True, "222": False}


def test_gallery_shows_returned_titles_that_are_free(spark, folder, tmp_path):
    out = tmp_path / "gallery"
    rows = jobs.recently_returned_gallery(spark, folder, str(out), addresses=OTHER).collect()
    assert sorted((r.bib_num, r.category, r.returned_gmt.day) for r in rows) == [
        (1, "large-type-books", 30), (6, "large-type-books", 28),
    ]
    files = {p.name: "".join(f.read_text() for f in p.glob("part-*")) for p in out.glob("file=*")}
    assert files["file=adult-fiction.json"].strip() == "[]"
    large = files["file=large-type-books.json"]
    assert large.index('"t1"') < large.index('"t6"') and len(files) == 29


def test_the_index_reads_each_body_once(spark, folder, tmp_path):
    responses = spark.read.parquet(f"{folder}/responses.parquet")
    path = str(tmp_path / "index")
    first = answer_index(responses.limit(2), path)
    assert first.count() == 2
    assert answer_index(responses, path).count() == answer_index(responses, path).count() == responses.count()
    index = answer_index(responses, path)
    covers = enrichment.passing_covers(index)
    assert sorted(covers.collect()) == sorted(enrichment.passing_covers(responses).collect())
    pairs = spark.createDataFrame([("111", None)], "isbn string, upc string")
    assert "responses.parquet" not in enrichment.cover_links(pairs, index, OTHER)._jdf.queryExecution().executedPlan().toString()


def test_fetching_goes_on_after_the_parts_that_were_kept(spark, data_dir, tmp_path):
    asked, fixed, out = tmp_path / "asked", tmp_path / "fixed", str(tmp_path / "out")
    asked.mkdir()

    def stub(url: str):
        # Made-up answers; one address makes the run fail until the file `fixed` exists.
        if "mc.gif" in url and not fixed.exists():
            raise RuntimeError("no connection")
        with open(asked / str(abs(hash(url))), "a") as file:
            file.write("x")
        return 404, None, b""

    urls = spark.createDataFrame([(f"https://p.example/{i}/sc.gif", "small_cover") for i in range(60)], "url string, kind string")
    bad = spark.createDataFrame([("https://p.example/mc.gif", "medium_cover")], "url string, kind string")
    known = spark.read.parquet(str(data_dir / "sf0.001" / "responses.parquet"))
    parts = 61 // 4 + 1
    last = bad.filter(F.pmod(F.xxhash64("url"), F.lit(parts)) > 0)
    assert last.count() == 1, "the failing address must not be in the first part"
    with pytest.raises(Exception, match="no connection"):
        fetch_in_parts(urls.unionByName(bad), known, stub, out, 4)
    kept = {r.url for r in spark.read.parquet(out).collect()}
    assert kept
    fixed.touch()
    attempts = fetch_in_parts(urls.unionByName(bad), with_fetched(known, out), stub, out, 4).collect()
    assert {r.url for r in attempts}.isdisjoint(kept) and len(attempts) + len(kept) == 61
    assert spark.read.parquet(out).count() == 61


def test_validation_counts_tables_without_rows(spark, folder):
    found = {r.table_name: r[1:] for r in jobs.library_load_validation(spark, folder).collect()}
    assert len(found) == 12 and found["responses"] == (6, 0, 0) and found["holds"] == (0, 0, 0)
