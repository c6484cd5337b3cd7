"""Document fingerprints that tell two versions' paragraphs apart.

A text is cut into paragraphs: at line feeds, and inside long lines after words
picked by their hash, so an edit moves no cut elsewhere. The digests of the
paragraphs go into an invertible Bloom lookup table: each digest falls into one
cell of each of three rows, and a cell keeps a count, the exclusive or of its
digests and that of their checks. Subtracting the tables of two versions cancels
what they share; peeling cells with a single digest then recovers the paragraphs
that differ. If a table is too small for the difference, a larger one of both texts is tried.

All texts of a batch are built and peeled together with numpy. Each row is
compared with the versions beside it, so nothing is shuffled. Stored fingerprints can also be compared later, without
their texts (``stored_difference``).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shingle_sketch import ODD, WordHashes, mixed
from shelfwise.llm.texts import struct_array, utf8

ROWS = 3

#: Cells in each row of the table that is stored as the fingerprint.
CELLS = 8

#: The bits of the checks that are stored.
STORED_CHECK = np.uint64(0xFFFFFFFF)

#: Words after which a long line is cut on average.
WORDS_PER_CUT = 8


def _checks(digests: np.ndarray) -> np.ndarray:
    return mixed(digests ^ ODD[3])


@dataclass
class Tables:
    """The lookup tables of several texts: arrays by text, row and cell.

    ``check_bits`` marks the bits of the checks that are known; stored tables have the low half.
    """

    counts: np.ndarray
    digests: np.ndarray
    checks: np.ndarray
    check_bits: np.uint64 = np.uint64(0xFFFFFFFFFFFFFFFF)

    @classmethod
    def build(cls, digests: np.ndarray, owner: np.ndarray, texts: int, cells: int) -> Tables:
        """Tables of ``texts`` texts from their paragraph digests."""
        shape = (texts, ROWS, cells)
        tables = cls(np.zeros(shape, np.int64), np.zeros(shape, np.uint64), np.zeros(shape, np.uint64))
        tables.add(digests, owner, np.ones(len(digests), np.int64))
        return tables

    @classmethod
    def read(cls, written: list[str]) -> Tables:
        """Tables from what :meth:`written` made of them, all of one size."""
        stored = np.stack([np.frombuffer(base64.b64decode(text), np.uint8) for text in written])
        cells = stored.shape[1] // (14 * ROWS)
        parts = np.split(stored, [2 * ROWS * cells, 10 * ROWS * cells], axis=1)
        shaped = [
            np.ascontiguousarray(part).view(kind).reshape(len(written), ROWS, cells).astype(wide)
            for part, kind, wide in zip(parts, ("<i2", "<u8", "<u4"), (np.int64, np.uint64, np.uint64))
        ]
        return cls(*shaped, check_bits=STORED_CHECK)

    def add(self, digests: np.ndarray, owner: np.ndarray, times: np.ndarray) -> None:
        """Add digests to the tables of their texts, or with -1 take them out."""
        checks, cells = _checks(digests), np.uint64(self.counts.shape[2])
        for row in range(ROWS):
            at = (owner * ROWS + row) * int(cells) + (mixed(digests + ODD[row]) % cells).astype(np.int64)
            np.add.at(self.counts.reshape(-1), at, times)
            np.bitwise_xor.at(self.digests.reshape(-1), at, digests)
            np.bitwise_xor.at(self.checks.reshape(-1), at, checks)

    def minus(self, other: Tables) -> Tables:
        both = self.check_bits & other.check_bits
        return Tables(self.counts - other.counts, self.digests ^ other.digests, self.checks ^ other.checks, both)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recover what the tables hold: digests, their texts, their signs, and which tables came out empty."""
        digests, owners, signs = [], [], []
        while True:
            pure = (np.abs(self.counts) == 1) & ((self.checks ^ _checks(self.digests)) & self.check_bits == 0)
            owner, row, cell = np.nonzero(pure)
            if not len(owner):
                break
            digest = self.digests[owner, row, cell]
            order = np.lexsort((digest, owner))
            new = (np.diff(digest[order]) != 0) | (np.diff(owner[order]) != 0)
            first = order[np.concatenate(([True], new))]
            owner, digest = owner[first], digest[first]
            sign = self.counts[owner, row[first], cell[first]]
            self.add(digest, owner, -sign)
            digests.append(digest), owners.append(owner), signs.append(sign)
        empty = ~(self.counts.any((1, 2)) | self.digests.any((1, 2)))
        joined = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts])
        return joined(digests, np.uint64), joined(owners, np.int64), joined(signs, np.int64), empty

    def written(self) -> list[str]:
        """Each table as text: counts, digests and the low halves of the checks, in base 64."""
        return [
            base64.b64encode(c.astype("<u2").tobytes() + d.astype("<u8").tobytes() + k.astype("<u4").tobytes()).decode()
            for c, d, k in zip(self.counts, self.digests, self.checks & STORED_CHECK)
        ]


def paragraphs(text: bytes, known) -> np.ndarray:
    """The paragraph digests of a text; the second of two equal paragraphs gets another digest."""
    lines = [words for line in text.split(b"\n") if (words := line.split())]
    if not lines:
        return np.empty(0, np.uint64)
    hashes = known.of([word for words in lines for word in words])
    ends = hashes % np.uint64(WORDS_PER_CUT) == 0
    ends[np.cumsum([len(words) for words in lines]) - 1] = True
    starts = np.concatenate(([0], np.flatnonzero(ends)[:-1] + 1))
    place = np.arange(len(hashes)) - np.repeat(starts, np.diff(np.append(starts, len(hashes))))
    digests = np.sort(mixed(np.add.reduceat(mixed(hashes + place.astype(np.uint64) * ODD[0]), starts)))
    first = np.concatenate(([True], np.diff(digests) != 0))
    repeat = np.arange(len(digests)) - np.maximum.accumulate(np.where(first, np.arange(len(digests)), 0))
    return np.where(repeat > 0, mixed(digests + repeat.astype(np.uint64) * ODD[1]), digests)


def _digests(texts: list[bytes], known, seen: dict[bytes, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The paragraph digests of texts and the number of the text of each; ``seen`` saves repeated work."""
    for text in texts:
        if text not in seen:
            seen[text] = paragraphs(text, known)
    parts = [seen[text] for text in texts]
    return np.concatenate([np.empty(0, np.uint64), *parts]), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def differences(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], texts: int) -> np.ndarray:
    """The number of paragraphs in which each pair of texts differs, by subtracting and peeling."""
    result = np.zeros(texts, np.int64)
    left, cells = np.arange(texts), CELLS
    while len(left):
        place = np.full(texts, -1)
        place[left] = np.arange(len(left))
        tables = []
        for digests, owner in (a, b):
            own = place[owner] >= 0
            tables.append(Tables.build(digests[own], place[owner[own]], len(left), cells))
        _, owner, _, empty = tables[0].minus(tables[1]).peel()
        result[left] = np.bincount(owner, minlength=len(left))
        left, cells = left[~empty], 2 * cells
    return result


def compare_versions(
    docs: DataFrame, versions: list[str], id_col: str = "doc_id", text_col: str = "text", rows: int = 250, cells: int = CELLS
) -> DataFrame:
    """Fingerprints of a text and its ``versions`` columns, and how alike they are.

    Returns ``fingerprint``, and for each version column ``v`` its ``v_fingerprint`` and
    ``v_likeness``: twice the shared paragraphs over all paragraphs of both, 0 to 1.
    Equal texts have equal fingerprints; white space between words does not count. A
    null text is empty, and two empty texts are alike. Repeated rows and null ids are
    kept. ``rows`` texts are compared at a time. ``cells`` is the size of the fingerprints; from stored ones
    about two differing paragraphs per cell can be told.
    """
    fields = ["fingerprint string", *[f"{v}_fingerprint string, {v}_likeness double" for v in versions]]

    @F.arrow_udf(", ".join(fields))
    def compare(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        known = WordHashes()
        for columns in batches:
            starts = range(0, max(1, len(columns[0])), rows)
            yield pa.concat_arrays([one([utf8(c.slice(s, rows)) for c in columns], known) for s in starts])

    def one(columns: list[list[bytes]], known) -> pa.StructArray:
        texts = len(columns[0])
        seen: dict[bytes, np.ndarray] = {}
        digests = [_digests(column, known, seen) for column in columns]
        written = [pa.array(Tables.build(*d, texts, cells).written(), pa.string()) for d in digests]
        sizes = [np.bincount(owner, minlength=texts) for _, owner in digests]
        result = {"fingerprint": written[0]}
        for i, version in enumerate(versions, 1):
            both = sizes[0] + sizes[i]
            shared = both - differences(digests[0], digests[i], texts)
            result[f"{version}_fingerprint"] = written[i]
            result[f"{version}_likeness"] = np.where(both > 0, shared / np.maximum(1, both), 1.0)
        return struct_array(**result)

    found = docs.select(F.col(id_col), compare(text_col, *versions).alias("found"))
    return found.select(id_col, "found.*")


def stored_difference(one: Column | str, other: Column | str) -> Column:
    """How many paragraphs only ``one`` or only the ``other`` version has, from their stored fingerprints alone.

    A struct of ``only_one`` and ``only_other``. Both are null if a fingerprint is null, if they differ in size, or if they
    are too small to tell the differing paragraphs apart; then larger fingerprints of both texts are needed.
    """

    @F.arrow_udf("only_one long, only_other long")
    def subtract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            pairs = list(zip(*(column.to_pylist() for column in columns)))
            counts = np.zeros((2, len(pairs)), np.int64)
            unknown = np.ones(len(pairs), bool)
            sizes = np.array([len(a) if a and b and len(a) == len(b) else 0 for a, b in pairs], np.int64)
            for size in set(sizes[sizes > 0]):
                at = np.flatnonzero(sizes == size)
                first, second = (Tables.read([pairs[i][side] for i in at]) for side in (0, 1))
                _, owner, sign, empty = first.minus(second).peel()
                counts[:, at] = [np.bincount(owner[sign == s], minlength=len(at)) for s in (1, -1)]
                unknown[at] = ~empty
            only_one, only_other = (pa.array(side, mask=unknown) for side in counts)
            yield struct_array(only_one=only_one, only_other=only_other)

    return subtract(one, other)
