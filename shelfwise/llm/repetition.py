"""Quality rules on repetition inside a text, from a suffix array over its words.

For every text the suffixes of its word sequence are sorted, the longest common
prefixes of neighbouring suffixes are taken, and from their intervals follow
the maximal repeated word sequences. The spans of all repeats of at least
``min_repeat`` words are united. A text fails when the spans cover too large a
part of it or when a single repeat is too long.

The suffix array is built for many texts at once by prefix doubling with
numpy: each round sorts only the suffixes that are not yet told apart, so plain
prose is done after a few rounds and a text that repeats one word costs
log2(words) rounds. Texts are independent of each other, so Spark runs this in
the scan's own partitions and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import code_points, slices, struct_array, utf8

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

#: Words of texts that share one suffix array; a longer text gets its own.
WORDS_AT_ONCE = 200_000

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "longest_repeat long, n_repeats long, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Limits of the rules.

    ``min_words``: shorter texts fail. ``min_repeat``: words from which on a
    repeated sequence counts. ``max_repeat_percent``: most words that repeats
    may cover. ``max_longest_repeat``: longest single repeat, in words; running
    prose does not say that many words twice in a row.
    """

    min_words: int = 20
    min_repeat: int = 8
    max_repeat_percent: int = 30
    max_longest_repeat: int = 50


class _Numbering(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def repeated_prefixes(words: np.ndarray, owner: np.ndarray, least: int) -> np.ndarray:
    """For each position, the longest word sequence from there on that its text has elsewhere too.

    ``words`` are word numbers of all texts in a row, ``owner`` the number of
    the text of each position (rising). Lengths under ``least`` are given as 0.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    key = owner.astype(np.int64) * (int(words.max()) + 1) + words
    suffixes = np.argsort(key, kind="stable")
    first = np.concatenate(([True], np.diff(key[suffixes]) != 0))
    rank = np.empty(n, np.int64)
    rank[suffixes] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    # ranks[j]: equal where the first 2**j words are equal, in the order of the suffixes.
    ranks, step = [rank], 1
    while True:
        single = first & np.append(first[1:], True)
        open_at = np.flatnonzero(~single)
        if not len(open_at):
            break
        at = suffixes[open_at]
        beyond = at + step
        inside = beyond < n
        beyond[~inside] = n - 1
        inside &= owner[beyond] == owner[at]
        key = rank[at] * (n + 1) + np.where(inside, rank[beyond] + 1, 0)
        order = np.argsort(key, kind="stable")
        suffixes[open_at] = at = at[order]
        split = np.concatenate(([True], np.diff(key[order]) != 0))
        first[open_at] = split
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(split, open_at, 0))
        ranks.append(rank)
        step *= 2
    # Longest common prefix of neighbours: add up the steps over which they agree.
    depth = min(len(ranks) - 1, max(0, least.bit_length() - 1))
    known = ranks[depth]
    close = np.flatnonzero(known[suffixes[:-1]] == known[suffixes[1:]])
    a, b = suffixes[close], suffixes[close + 1]
    common = np.zeros(len(close), np.int64)
    for j in range(len(ranks) - 1, -1, -1):
        x, y = a + common, b + common
        inside = np.maximum(x, y) < n
        x, y = np.minimum(x, n - 1), np.minimum(y, n - 1)
        inside &= (owner[x] == owner[a]) & (owner[y] == owner[b])
        common += np.where(inside & (ranks[j][x] == ranks[j][y]), 1 << j, 0)
    common[common < least] = 0
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _block(texts: list[list[bytes]], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Covered words, longest repeat and number of maximal repeats of each text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    number = _Numbering()
    words = np.fromiter((number[w] for t in texts for w in t), np.int64, int(sizes.sum()))
    owner = np.repeat(np.arange(len(texts)), sizes)
    longest = repeated_prefixes(words, owner, least)
    at = np.flatnonzero(longest)
    edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(
        at + longest[at], minlength=len(words) + 1
    )
    covered = np.cumsum(edges)[:-1] > 0
    # A repeat that only continues the one begun a word earlier is not maximal.
    before = np.where(at > 0, longest[at - 1], 0)
    maximal = at[(before != longest[at] + 1) | (owner[at - 1] != owner[at])]
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, owner[at], longest[at])
    return (
        np.bincount(owner[covered], minlength=len(texts)),
        most,
        np.bincount(owner[maximal], minlength=len(texts)),
    )


def _repeats(texts: list[list[bytes]], least: int) -> tuple[np.ndarray, ...]:
    """:func:`_block` over blocks of texts of about :data:`WORDS_AT_ONCE` words."""
    parts, block, size = [], [], 0
    for text in texts:
        if block and size + len(text) > WORDS_AT_ONCE:
            parts.append(_block(block, least))
            block, size = [], 0
        block.append(text)
        size += len(text)
    parts.append(_block(block, least))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def repetition_rules(text: Column | str, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """A struct of the repetition figures and the verdict of a text column.

    Fields: ``n_words``; ``word_chars``, code points in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words that repeats cover; ``longest_repeat``
    in words; ``n_repeats``, maximal repeats by place; ``base_failed``, too few
    words or too much covered; ``kept``, all rules passed.

    A null text counts as empty: no words, so it fails. The texts of a column
    are judged one by one, so repeated rows get the same result.
    """

    @F.arrow_udf(RESULT)
    def rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_judge(utf8(part), limits) for part in slices(batch)]
            yield pa.concat_arrays(parts) if parts else _judge([], limits)

    return rules(text)


def _judge(texts: list[bytes], limits: RepetitionLimits) -> pa.StructArray:
    words = [t.split() for t in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    covered, longest, repeats = _repeats(words, limits.min_repeat)
    failed = (n_words < limits.min_words) | (100 * covered > limits.max_repeat_percent * n_words)
    return struct_array(
        n_words=n_words,
        word_chars=np.array([code_points(t.translate(None, WHITE_SPACE)) for t in texts], np.int64),
        n_symbols=np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
        n_dup_lines=np.array([_duplicate_lines(t) for t in texts], np.int64),
        n_repeat_words=covered,
        longest_repeat=longest,
        n_repeats=repeats,
        base_failed=failed,
        kept=~failed & (longest <= limits.max_longest_repeat),
    )


def judge_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with the figures and verdict of :func:`repetition_rules`.

    Other columns of ``docs`` are ignored, whatever their names. An empty table
    gives an empty result; rows with a null id are kept.
    """
    judged = docs.select(F.col(id_col), repetition_rules(F.col(text_col), limits).alias("rules"))
    return judged.select(id_col, "rules.*")


def keep_unrepetitive(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits(), text_col: str = "text"
) -> DataFrame:
    """The documents that pass the repetition rules, with all their columns."""
    return docs.filter(repetition_rules(F.col(text_col), limits)["kept"])
