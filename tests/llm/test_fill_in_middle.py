"""Rearranged texts against a version that lists all units."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

from llm_texts import ODD_TEXTS
from pyspark.sql import functions as F
from shelfwise.llm import fill_in_middle as module
from shelfwise.llm.fill_in_middle import Markers, Shares, fill_in_middle, restored_text


def expected(number, text, plain=10, suffix_first=20):
    """Units, form and parts of one document."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if number is None else number}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 100 - plain:
        return len(units), "plain", None, None, text
    first, last = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:first], units[first:last], units[last:]))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_cuts_lie_between_units_and_texts_come_back(documents, monkeypatch):
    monkeypatch.setattr(module, "PIECE_BYTES", 300)
    pick = Random(1)
    texts = ["".join(pick.choice("ab zZ@[`{é漢\U0001f600\n<S") for _ in range(pick.randrange(60))) for _ in range(700)]
    texts += [*ODD_TEXTS, "<P>", "a<M>b", "<S" + "a" * 20, "word " * 20_000]
    rows = [*enumerate(texts), (None, "no id here"), (3, texts[3])]
    docs = documents(rows)
    found = fill_in_middle(docs).withColumn("again", restored_text("output", "form")).collect()
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found)
    want = sorted((i is None, i or 0, *expected(i, t or "")) for i, t in rows)
    assert got == want
    by_id = {r.doc_id: r.again for r in found}
    assert all(by_id[i] == (t or "") for i, t in rows)


def test_shares_and_markers_are_free_to_choose(documents):
    docs = documents([(i, f"some text number {i}") for i in range(200)])
    markers = Markers("[pre]", "[suf]", "[mid]")
    found = fill_in_middle(docs, Shares(plain=0, suffix_first=100), markers)
    assert {r.form for r in found.collect()} == {"spm"}
    again = found.join(docs, "doc_id").filter(restored_text("output", "form", markers) == F.col("text"))
    assert again.count() == 200
    assert fill_in_middle(docs, Shares(plain=100)).filter("form != 'plain'").isEmpty()
    assert fill_in_middle(docs.limit(0)).columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert fill_in_middle(docs.limit(0)).isEmpty()
