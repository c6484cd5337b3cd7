"""Fingerprint groups against all pairs."""

from __future__ import annotations

from random import Random

import numpy as np
from llm_texts import ODD_TEXTS
from pyspark.sql import functions as F
from shelfwise.llm.bit_fingerprints import Closeness, close_links, connecting_links, fingerprint_groups
from xxhash import xxh64_intdigest


def fingerprint(text: str | None) -> int:
    """Bits set in more than half of the hashes of four-word shingles."""
    words = (text or "").encode().lower().split()
    size = min(4, len(words))
    hashes = [xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values: list[int], bits: int) -> list[int]:
    """The first place that each value reaches over links."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(values):
            for b, y in enumerate(values):
                if label[b] < label[a] and (x ^ y).bit_count() <= bits:
                    label[a], changed = label[b], True
    return label


def test_groups_match_all_pairs(documents):
    pick = Random(2)
    texts = []
    for _ in range(12):
        words = [pick.choice("abcdefghij") * pick.randrange(1, 5) for _ in range(200)]
        for _ in range(12):
            copy = list(words)
            for _ in range(pick.randrange(5)):
                copy[pick.randrange(len(copy))] = "Edited"
            texts.append(" ".join(copy))
    texts += ODD_TEXTS
    values = [fingerprint(t) for t in texts]
    found = {r.doc_id: r for r in fingerprint_groups(documents(enumerate(texts)), Closeness(part=3)).collect()}
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{v:016x}" for v in values]
    assert [found[i].component_id for i in range(len(texts))] == groups(values, 4)


def test_every_close_pair_is_connected_whatever_bits_differ(spark):
    pick = Random(3)
    values = []
    for _ in range(40):
        start = pick.getrandbits(64)
        values.append(start)
        for _ in range(pick.randrange(8)):
            for bit in pick.sample(range(64), pick.randrange(1, 6)):
                start ^= 1 << bit
            values.append(start)
    values = list(dict.fromkeys(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = close_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), Closeness(part=2)).collect()
    place = {v: i for i, v in enumerate(signed)}
    label = list(range(len(values)))
    for _ in values:
        for link in links:
            a, b = place[link.a], place[link.b]
            label[a] = label[b] = min(label[a], label[b])
    assert label == groups(values, 4)


def test_keys_are_never_broadcast(spark):
    classes = spark.range(100).select(F.col("id").alias("fingerprint"))
    plan = close_links(classes, Closeness())._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_dense_bucket_returns_few_links():
    values = np.arange(1 << 10, dtype=np.uint64)
    a, b = connecting_links(values, np.full(len(values), len(values)), 4)
    assert len(values) - 1 <= len(a) < 4 * len(values)


def test_null_ids_repeated_rows_and_no_documents(documents):
    text = "one two three four five six"
    found = fingerprint_groups(documents([(None, text), (5, text), (5, text), (3, text), (None, "another text")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 3), (3, 3), (5, 3), (5, 3)]
    assert fingerprint_groups(documents([])).isEmpty()
