"""Covers, summaries and feed entries against a row-by-row Python version."""

from __future__ import annotations

import re

import pytest

from shelfwise.operators.enrichment import parse_summary
from shelfwise.plans import reports

BASE = "https://covers.example.net"
LINK = "https://catalog.example.org/record/C__Rb"


def _trim(text: str, url: str) -> str:
    pos = text.rfind(" ")
    if pos >= 498:
        return text[:pos] + f"... <a href='{url}'>read more</a>"
    return text


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request, spark, data_dir):
    src = str(data_dir / request.param)
    responses = {r.url: r for r in spark.read.parquet(f"{src}/responses.parquet").collect()}
    feed = reports.new_title_feed(spark, src).collect()
    return src, responses, feed


def _summary(responses, url):
    r = responses.get(url)
    if r is None or r.status_code != 200:
        return ""
    return parse_summary(bytes(r.body) if r.body is not None else None)


def _provider_summary(responses, isbn, upc):
    text = ""
    if isbn is not None:
        url = f"{BASE}/summary.xml?isbn={isbn}"
        text = _trim(_summary(responses, url), url.replace("summary.xml", "summary.html"))
    if not text and upc is not None:
        url = f"{BASE}/summary.xml?upc={upc}"
        text = _trim(_summary(responses, url), url.replace("summary.xml", "summary.html"))
    return text


def _passes(responses, url):
    r = responses.get(url)
    return r is not None and r.status_code == 200 and r.body is not None and len(r.body) > 100


def test_summary_extracts(spark, world):
    src, responses, _ = world
    got = {r.url: r.summary for r in reports.summary_extracts(spark, src).collect()}
    want = {u: _summary(responses, u) for u in responses if "summary.xml" in u}
    assert got == want


def test_resolved_summaries(spark, world):
    src, responses, feed = world
    got = {(r.isbn, r.upc): r.summary for r in reports.resolved_summaries(spark, src).collect()}
    want = {(f.isbn, f.upc): _provider_summary(responses, f.isbn, f.upc) for f in feed}
    assert got == want


def test_feed_items(spark, world):
    src, responses, feed = world
    got = reports.feed_items(spark, src).collect()
    want = []
    for f in feed:
        link = f"{LINK}{f.bib_num}"
        cover = None
        for kind, value in (("isbn", f.isbn), ("upc", f.upc)):
            if value is not None and cover is None and _passes(responses, f"{BASE}/sc.gif?{kind}={value}"):
                cover = f"{BASE}/sc.gif?{kind}={value}"
        text = _trim(f.summary, link) if f.summary else _provider_summary(responses, f.isbn, f.upc)
        title = f"{f.title if f.title is not None else 'None'} / {f.author}" if f.author else (
            f.title if f.title is not None else "None"
        )
        desc = f'<p><img src="{cover}" align="left" style="margin: 5px;">{text}</p>'
        want.append((f.category, f.bib_num, title, link, desc))
    assert sorted((r.category, r.bib_num, r.title, r.link, r.description) for r in got) == sorted(want)
    # Positions number each category's entries from 1 without gaps.
    by_cat = {}
    for r in got:
        by_cat.setdefault(r.category, []).append(r.position)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in by_cat.values())


def test_cover_gallery(spark, world):
    src, responses, feed = world
    got = reports.cover_gallery(spark, src).collect()
    want = []
    for f in feed:
        img = None
        for kind, value in (("isbn", f.isbn), ("upc", f.upc)):
            if value and img is None:
                url = f"{BASE}/mc.gif?{kind}={re.match('[0-9X]*', value).group(0)}"
                if _passes(responses, url):
                    img = url
        if img:
            want.append((f.category, f.bib_num, f.title, img, f"{LINK}{f.bib_num}"))
    assert sorted(tuple(r) for r in got) == sorted(want)
