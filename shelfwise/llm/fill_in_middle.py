"""Fill-in-the-middle documents: a text is cut at two places and its parts change order.

Cuts fall between units: a run of the letters A to Z is one unit, any other character one of
its own. To cut a text after its k-th unit, its UTF-8 bytes are viewed as 64-bit words, eight at a time.
Arithmetic on whole words marks the last byte of every unit by its top bit, a count of the bits gives each
word's units, and a search in their running total finds the word that holds the k-th. A second, in-word
count finds the byte. No character is looked at alone, and no text is split into a list of units.

Only the places of the cuts come from Python. Texts are cut, joined and
restored by DataFrame functions. A document needs only itself, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import struct_array

#: Bytes of text that are marked at a time, so that the words of a piece stay in the processor's cache.
PIECE_BYTES = 1 << 20

ONES = np.uint64(0x0101010101010101)
TOPS = np.uint64(0x8080808080808080)
LOWS = np.uint64(0x7F7F7F7F7F7F7F7F)


@dataclass(frozen=True)
class Markers:
    """The strings that begin the prefix, the suffix and the middle of a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


@dataclass(frozen=True)
class Shares:
    """Of 100 documents, ``plain`` stay as they are; of 100 others, ``suffix_first`` begin with the suffix.

    ``seed`` and a document's id decide its cuts and its form, so each run repeats them.
    """

    plain: int = 10
    suffix_first: int = 20
    seed: int = 1


def _following(words: np.ndarray) -> np.ndarray:
    """Words in which each byte is the one after it."""
    return (words >> np.uint64(8)) | (np.append(words[1:], np.uint64(0)) << np.uint64(56))


def mark_unit_ends(words: np.ndarray) -> np.ndarray:
    """Set the top bit of each byte that ends a unit, and clear all other bits.

    A letter ends a unit if no letter follows, and any other character ends one with its last byte. Those
    are the bytes that no continuation byte follows and that are not one of two letters side by side.
    """
    folded = (words | (ONES << np.uint64(5))) & LOWS
    from_a, past_z = folded + ONES * np.uint64(0x80 - ord("a")), folded + ONES * np.uint64(0x7F - ord("z"))
    letters = from_a & ~past_z & ~words & TOPS
    continuations = words & ~(words << np.uint64(1)) & TOPS
    return TOPS & ~_following(continuations) & ~(letters & _following(letters))


class UnitEnds:
    """The ends of all units of some texts that lie one after another in ``data``.

    ``bounds`` has the first byte of each text, and the end of the last one.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        words = np.zeros(len(data) // 8 + 1, np.uint64)
        words.view(np.uint8)[: len(data)] = data
        self.marks = mark_unit_ends(words)
        self.marks.view(np.uint8)[bounds[1:][np.diff(bounds) > 0] - 1] = 0x80
        self.until = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)

    def before(self, at: np.ndarray) -> np.ndarray:
        """The number of units that end before each byte."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        own = self.marks[word]
        from_byte = np.bitwise_count(own >> (byte * np.uint64(8)))
        return self.until[word] - from_byte

    def end_of(self, number: np.ndarray) -> np.ndarray:
        """The place after the unit of each number, counted from 1 over all texts."""
        word = np.searchsorted(self.until, number)
        own = self.marks[word]
        rank = (number - self.until[word] + np.bitwise_count(own)).astype(np.uint64)
        # Each byte of `so_far` has the units up to it; a top bit stays where they are at least `rank`.
        so_far = (own >> np.uint64(7)) * ONES
        reached = ((so_far | TOPS) - rank * ONES) & TOPS
        return 8 * word + 8 - np.bitwise_count(reached) + 1


def cut_places(
    data: np.ndarray, bounds: np.ndarray, first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of units n of each text, and the bytes before its two cuts.

    A cut lies after ``first % (n + 1)`` or ``second % (n + 1)`` units, the lesser one first.
    """
    ends = UnitEnds(data, bounds)
    before = ends.before(bounds)
    units = np.diff(before)
    places = []
    for number in np.sort([first % (units + 1), second % (units + 1)], axis=0):
        place = bounds[:-1].copy()
        inside = number > 0
        place[inside] = ends.end_of((before[:-1] + number)[inside])
        places.append(place - bounds[:-1])
    return units, *places


def _pieces(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``PIECE_BYTES``; a longer text is a range of its own."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + PIECE_BYTES, "right")) - 1)
        yield start, stop
        start = stop


def _cuts(text: Column, first: Column, second: Column) -> Column:
    """``units``, and ``first`` and ``second``, the bytes before each cut."""

    @F.arrow_udf("units long, first int, second int")
    def find(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *numbers in batches:
            texts = texts.cast(pa.large_binary())
            _, offsets, data = texts.buffers()
            bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(data or b"", np.uint8)
            numbers = [n.to_numpy() for n in numbers]
            found = [np.zeros((3, 0), np.int64)]
            for start, stop in _pieces(bounds):
                own = bounds[start : stop + 1]
                found.append(cut_places(data[own[0] : own[-1]], own - own[0], *(n[start:stop] for n in numbers)))
            units, first, second = np.concatenate(found, axis=1)
            yield struct_array(units=units, first=first.astype(np.int32), second=second.astype(np.int32))

    return find(text, first, second)


def restored_text(output: Column | str, form: Column | str, markers: Markers = Markers()) -> Column:
    """The text that a document had before it was rearranged, from its output and form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))

    def between(start: str, end: str) -> Column:
        after = F.locate(start, output) + len(start)
        return F.substring(output, after, F.locate(end, output) - after)

    def behind(start: str) -> Column:
        return F.substring(output, F.locate(start, output) + len(start), F.length(output))

    p, s, m = markers.prefix, markers.suffix, markers.middle
    return (
        F.when(form == "psm", F.concat(between(p, s), behind(m), between(s, m)))
        .when(form == "spm", F.concat(between(p, m), behind(m), between(s, p)))
        .otherwise(output)
    )


def fill_in_middle(
    docs: DataFrame,
    shares: Shares = Shares(),
    markers: Markers = Markers(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``, where the
    output is the text itself and the two lengths are null. Texts that are empty or hold a
    marker stay plain. A null text is empty, and a null id counts as an empty one. Repeated rows are kept
    and come out alike; other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{shares.seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    number = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"), *(
        n.alias(f"_h{i}") for i, n in enumerate(number, 1)
    ))
    marked = [F.contains("_text", F.lit(m)) for m in (markers.prefix, markers.suffix, markers.middle)]
    plain = (F.col("_text") == "") | marked[0] | marked[1] | marked[2] | (F.col("_h3") % 100 >= 100 - shares.plain)
    form = F.when(plain, "plain").when(F.col("_h4") % 100 < shares.suffix_first, "spm").otherwise("psm")
    cut = rows.select("_id", "_text", form.alias("form"), _cuts(F.col("_text"), F.col("_h1"), F.col("_h2")).alias("_cut"))
    data, first, second = F.col("_text").cast("binary"), F.col("_cut.first"), F.col("_cut.second")
    parts = cut.select(
        "_id",
        "_text",
        "form",
        F.col("_cut.units").alias("n"),
        F.substring(data, F.lit(1), first).cast("string").alias("_prefix"),
        F.substring(data, first + 1, second - first).cast("string").alias("_middle"),
        F.substring(data, second + 1, F.octet_length("_text") - second).cast("string").alias("_suffix"),
    )
    prefix, suffix, middle = (
        F.concat(F.lit(m), F.col(c))
        for m, c in ((markers.prefix, "_prefix"), (markers.suffix, "_suffix"), (markers.middle, "_middle"))
    )
    output = (
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("_text"))
    )
    length = lambda part: F.when(F.col("form") != "plain", F.length(part).cast("long"))
    return parts.select(
        F.col("_id").alias(id_col),
        "n",
        "form",
        length("_prefix").alias("prefix_chars"),
        length("_middle").alias("middle_chars"),
        output.alias("output"),
    )
