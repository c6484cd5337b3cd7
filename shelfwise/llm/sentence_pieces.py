"""SentencePiece encoding and decoding with a unigram language model.

A text is cut into the sequence of pieces whose log scores add up to the most
(Viterbi). The pieces lie in a double-array trie, so each start position finds
all pieces that begin there in one walk. Characters that no piece covers are
written as byte pieces. Spaces are pieces' markers (U+2581), also one before
the text, and decoding turns them back.

A text's best cut is the chain of the best cuts of its words wherever no piece
reaches over a word's start, so words are cut once and remembered by the worker
process. New words are cut together, with one array step for all of them.
The model, a few megabytes, is broadcast; Spark spreads the texts.
"""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import slices, struct_array, utf8
from shelfwise.llm.token_counts import UnitCache

MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM = 1

#: How much worse than the worst piece an uncovered character is.
UNKNOWN_PENALTY = 10.0

#: Bytes of the longest unit that is cut together with others, and how many are at a time.
SHORT_UNIT = 64
UNITS_AT_ONCE = 1 << 15

#: Bytes of a UTF-8 character by its first byte.
WIDTHS = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protocol buffer message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(message):
        tag, at = varint(at)
        kind = tag & 7
        if kind == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = message[at : at + size], at + size
        yield tag >> 3, value


@dataclass
class PieceModel:
    """Pieces with their log scores and kinds, in the order of their ids."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    marker_first: bool = True

    @classmethod
    def parse(cls, model: bytes) -> PieceModel:
        """Read a SentencePiece ``.model`` file.

        A unigram model brings log scores. A BPE model brings the order in
        which its pieces were merged, most frequent first; their log scores
        follow from it by Zipf's law, ``-ln(place)``. Models that rewrite
        characters before encoding are refused.
        """
        pieces, scores, kinds, unigram, marker_first = [], [], [], True, True
        for field, value in _fields(model):
            if field == 1:
                piece = dict(_fields(value))
                pieces.append(piece.get(1, b"").decode())
                scores.append(struct.unpack("<f", piece.get(2, bytes(4)))[0])
                kinds.append(piece.get(3, NORMAL))
            elif field == 2:
                unigram = dict(_fields(value)).get(3, UNIGRAM) == UNIGRAM
            elif field == 3:
                rules = dict(_fields(value))
                marker_first = bool(rules.get(3, 1))
                if rules.get(2) or rules.get(4, 1) or not rules.get(5, 1):
                    raise ValueError("only models that keep all characters and spaces are supported")
        if not unigram:
            normal = [i for i, kind in enumerate(kinds) if kind == NORMAL]
            for place, i in enumerate(normal, 1):
                scores[i] = -math.log(place + 1)
        return cls(pieces, scores, kinds, marker_first)


class DoubleArrayTrie:
    """A trie over byte strings in two arrays: the child of ``node`` by ``byte``
    is ``base[node] + byte`` if ``check`` there names ``node``. ``value`` holds
    the id of the string that ends at a node, or -1.
    """

    def __init__(self, strings: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        ends: list[int] = [-1]
        for string, number in strings.items():
            node = 0
            for byte in string:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = number
        size = 2 * len(children) + 512
        self.base, self.check, self.value = [0] * size, [-1] * size, [-1] * size
        self.check[0] = 0
        # Single children fill the first gap. Others search on from where the
        # last search ended, which leaves some gaps and keeps building linear.
        free, onward, waiting = 1, 1, [(0, 0)]
        while waiting:
            node, at = waiting.pop()
            self.value[at] = ends[node]
            if not children[node]:
                continue
            low = min(children[node])
            if len(children[node]) == 1:
                free = max(free, low + 1)
                while self.check[free] != -1:
                    free += 1
                    self._reach(free)
                base = free - low
            else:
                base, tries = onward, 0
                self._reach(base)
                while any(self.check[base + byte] != -1 for byte in children[node]):
                    base, tries = base + 1, tries + 1
                    self._reach(base)
                if tries > 64:
                    onward = base - 32
            self.base[at] = base
            for byte, child in children[node].items():
                self.check[base + byte] = at
                waiting.append((child, base + byte))

    def _reach(self, base: int) -> None:
        """Make room for all children of ``base``."""
        if base + 256 >= len(self.check):
            more = len(self.check)
            self.base += [0] * more
            self.check += [-1] * more
            self.value += [-1] * more


class PieceCodec:
    """Encodes texts to piece ids and back by a :class:`PieceModel`."""

    def __init__(self, model: PieceModel):
        self.model = model
        used = {p.encode(): i for i, p in enumerate(model.pieces) if model.kinds[i] in (NORMAL, USER_DEFINED)}
        self.trie = DoubleArrayTrie(used)
        self.arrays = [np.array(x) for x in (self.trie.base, self.trie.check, self.trie.value, model.scores)]
        self.unknown = model.kinds.index(UNKNOWN)
        self.bytes = {int(p[1:-1], 16): i for i, p in enumerate(model.pieces) if model.kinds[i] == BYTE}
        self.unknown_score = min(model.scores[i] for i in used.values()) - UNKNOWN_PENALTY
        # Cuts that no piece reaches over: before a marker after another character, around line feeds.
        marked = any(MARKER in p.lstrip(MARKER) for p in map(bytes.decode, used))
        lines = any("\n" in p for p in map(bytes.decode, used))
        stops = "" if lines else "\n"
        self.units = re.compile(
            ("\n|" if stops else "") + (f"[^{stops}]+" if marked else f"{MARKER}*[^{MARKER}{stops}]+|{MARKER}+"),
            re.DOTALL,
        )
        self.written = [
            bytes([int(p[1:-1], 16)]) if kind == BYTE
            else b"" if kind == CONTROL
            else " ⁇ ".encode() if kind == UNKNOWN
            else p.replace(MARKER, " ").encode()
            for p, kind in zip(model.pieces, model.kinds)
        ]

    def cut(self, unit: bytes) -> list[int]:
        """The ids of the best cut of UTF-8 text whose spaces are markers."""
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.model.scores
        size = len(unit)
        best, came = [-math.inf] * (size + 1), [(0, 0)] * (size + 1)
        best[0] = 0.0
        for start in range(size):
            so_far = best[start]
            if so_far == -math.inf:
                continue
            lead = unit[start]
            character = start + (1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            node, covered = 0, False
            for end in range(start, size):
                child = base[node] + unit[end]
                if check[child] != node or not child:
                    break
                node = child
                piece = value[node]
                if piece >= 0:
                    if end + 1 == character:
                        covered = True
                    score = so_far + scores[piece]
                    if score > best[end + 1]:
                        best[end + 1], came[end + 1] = score, (start, piece)
            if not covered and so_far + self.unknown_score > best[character]:
                best[character], came[character] = so_far + self.unknown_score, (start, self.unknown)
        ids: list[int] = []
        at = size
        while at:
            start, piece = came[at]
            if piece == self.unknown and self.bytes:
                ids.extend(self.bytes[b] for b in reversed(unit[start:at]))
            elif not (piece == self.unknown and ids and ids[-1] == piece):
                ids.append(piece)
            at = start
        ids.reverse()
        return ids

    def cut_all(self, units: list[str]) -> Iterator[bytes]:
        """The ids of the best cut of each unit, as 32-bit numbers."""
        for start in range(0, len(units), UNITS_AT_ONCE):
            yield from self._cut_together([u.encode() for u in units[start : start + UNITS_AT_ONCE]])

    def _cut_together(self, units: list[bytes]) -> Iterator[bytes]:
        """Like :meth:`cut`, which does the long units and those with a character that is no piece."""
        base, check, value, scores = self.arrays
        # No piece has the byte 255, so none reaches over a unit's end.
        data = np.frombuffer(b"".join(u + b"\xff" for u in units), np.uint8)
        ends = np.flatnonzero(data == 255)
        firsts = np.concatenate(([0], ends[:-1] + 1))
        leads = (data & 0xC0 != 0x80) & (data != 255)
        best, came, last = np.full(len(data), -math.inf), np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        best[firsts] = 0.0
        covered = np.zeros(len(data), bool)
        short = ends - firsts <= SHORT_UNIT
        starts, stops = firsts[short], ends[short]
        while len(starts):
            start = end = starts[leads[starts]]
            node = np.zeros(len(start), np.int64)
            while len(start):
                child = base[node] + data[end]
                found = np.flatnonzero((check[child] == node) & (child != 0))
                start, end, node = start[found], end[found] + 1, child[found]
                piece = value[node]
                whole = np.flatnonzero(piece >= 0)
                a, b, piece = start[whole], end[whole], piece[whole]
                covered[a[b - a == WIDTHS[data[a]]]] = True
                score = best[a] + scores[piece]
                better = np.flatnonzero(score > best[b])
                b = b[better]
                best[b], came[b], last[b] = score[better], a[better], piece[better]
            going = starts + 1 < stops
            starts, stops = starts[going] + 1, stops[going]
        alone = np.zeros(len(units), bool)
        alone[np.searchsorted(ends, np.flatnonzero(leads & ~covered))] = True
        unit = np.flatnonzero(~alone & (ends > firsts))
        at, steps = ends[unit], [(unit[:0], last[:0])]
        while len(unit):
            steps.append((unit, last[at]))
            going = came[at] > firsts[unit]
            unit, at = unit[going], came[at][going]
        owner, ids = map(np.concatenate, zip(*reversed(steps)))
        found = ids[np.argsort(owner, kind="stable")].astype(np.int32).tobytes()
        start = 0
        for i, end in enumerate((4 * np.cumsum(np.bincount(owner, minlength=len(units)))).tolist()):
            yield np.array(self.cut(units[i]), np.int32).tobytes() if alone[i] else found[start:end]
            start = end

    def split(self, text: str) -> list[str]:
        """The units of a text that can be cut one by one."""
        if not text:
            return []
        text = text.replace(" ", MARKER)
        return self.units.findall(MARKER + text if self.model.marker_first else text)

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        return [piece for unit in self.split(text) for piece in self.cut(unit.encode())]

    def decode(self, ids) -> bytes:
        """The UTF-8 text of piece ids, without the marker before the text."""
        text = b"".join(map(self.written.__getitem__, ids))
        return text[1:] if self.model.marker_first and text[:1] == b" " else text


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's piece ids, and whether they decode to the same text.

    Returns ``piece_ids`` (array of int), ``n_pieces``, ``n_byte_pieces`` (byte
    fallback) and ``round_trip``. A null text is empty and has no pieces. A text
    that holds U+2581 itself decodes to a space there, so ``round_trip`` is false.
    Repeated rows and null ids are kept; other columns of ``docs`` are ignored.
    ``model`` is the content of a ``.model`` file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCodec(PieceModel.parse(model)))

    @F.arrow_udf("piece_ids array<int>, n_pieces long, n_byte_pieces long, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = shared.value
        known = UnitCache(codec.cut_all)
        for batch in batches:
            yield pa.concat_arrays([_encode(utf8(p), codec, known) for p in slices(batch)] or [_encode([], codec, known)])

    found = docs.select(F.col(id_col), encode(F.col(text_col)).alias("found"))
    return found.select(id_col, "found.*")


def _encode(texts: list[bytes], codec: PieceCodec, known: UnitCache) -> pa.StructArray:
    units = [codec.split(text.decode()) for text in texts]
    known.learn(units)
    ids = [np.frombuffer(b"".join(map(known.__getitem__, u)), np.int32) for u in units]
    sizes = np.array([len(i) for i in ids], np.int64)
    is_byte = np.array([kind == BYTE for kind in codec.model.kinds])
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return struct_array(
        piece_ids=pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids])),
        n_pieces=sizes,
        n_byte_pieces=np.array([np.count_nonzero(is_byte[i]) for i in ids], np.int64),
        round_trip=np.array([codec.decode(i.tolist()) == t for i, t in zip(ids, texts)], bool),
    )


def decode_pieces(ids: Column | str, docs: DataFrame, model: bytes) -> Column:
    """The texts of an array column of piece ids; null stays null.

    Byte pieces that form no valid UTF-8 become U+FFFD.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCodec(PieceModel.parse(model)))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = shared.value
        for batch in batches:
            yield pa.array(
                [None if i is None else codec.decode(i).decode(errors="replace") for i in batch.to_pylist()],
                pa.string(),
            )

    return decode(ids)
