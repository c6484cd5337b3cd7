"""Words of a corpus that are one letter apart, found by composing finite-state machines.

The words of a group become a minimised acceptor: equal endings share their states. It is composed with a
transducer that changes, adds or removes one letter, and with the acceptor again. A path through the
composition reads one word on each side, so its accepted paths are the pairs of words that are one edit apart.
Both sides are in the same state until the edit; after it, their endings must be the same. The pairs
are enumerated from these states, and nothing is compared that the acceptor does not hold.

Spark deals the work out by the state that a word's first half leads to: pairs whose edit
comes later share it. Pairs whose edit comes earlier share their last half instead, and are dealt out by that. The words
are counted inside tasks before they are shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import slices, utf8
from shelfwise.session import materialize


@dataclass(frozen=True)
class VariantRule:
    """Which words are compared and when one counts as a variant of another.

    Words have at least ``least_letters`` letters and ``least_count`` occurrences. A word is a variant of
    the most frequent word one edit away if that is at least ``times`` as frequent. ``group`` is the
    largest number of words that are compared at once; ``cached`` bounds the words a task counts before it passes them on.
    """

    least_letters: int = 7
    least_count: int = 2
    times: int = 10
    group: int = 20_000
    cached: int = 200_000


@dataclass(eq=False, slots=True)
class State:
    """A state of an acceptor: whether a word may end here, and the state after each letter."""

    final: bool = False
    arcs: dict[str, State] = field(default_factory=dict)


#: The state after the last letter of a word that no other continues.
END = State(final=True)


def minimised_acceptor(words: list[str]) -> State:
    """The least deterministic acceptor of some words, given in order and each once.

    States are compared from the end of each word, as soon as no further word can change them.
    """
    known: dict[tuple, State] = {(True,): END}
    open_states = [State()]
    previous = ""

    def settle(length: int) -> None:
        while len(open_states) > length + 1:
            state = open_states.pop()
            kind = (state.final, *((letter, id(after)) for letter, after in state.arcs.items()))
            open_states[-1].arcs[previous[len(open_states) - 1]] = known.setdefault(kind, state)

    for word in words:
        shared = len(commonprefix((previous, word)))
        settle(shared)
        open_states += (State() for _ in range(len(word) - shared))
        open_states[-1].final = True
        previous = word
    settle(0)
    return open_states[0]


def one_edit(state: State) -> Iterator[tuple[str, str, State, State]]:
    """The ways on from a state where two words differ first: what each reads, and the states after that."""
    for (one, after_one), (other, after_other) in combinations(state.arcs.items(), 2):
        yield one, other, after_one, after_other
        if other in after_one.arcs:
            yield one + other, other, after_one.arcs[other], after_other
        if one in after_other.arcs:
            yield one, other + one, after_one, after_other.arcs[one]
    if state.final:
        for letter, after in state.arcs.items():
            if after.final:
                yield "", letter, END, END


def common_endings(one: State, other: State) -> list[str]:
    """What can follow both states up to the end of a word."""
    found, letters = [], []
    waiting = [(0, "", one, other)]
    while waiting:
        depth, letter, one, other = waiting.pop()
        letters[depth:] = letter
        if one.final and other.final:
            found.append("".join(letters))
        waiting += (
            (len(letters), letter, after, other.arcs[letter]) for letter, after in one.arcs.items() if letter in other.arcs
        )
    return found


def near_words(words: list[str]) -> Iterator[tuple[str, str]]:
    """Each pair of words that are one letter changed, added or removed apart, once."""
    endings: dict[tuple[int, int], list[str]] = {}
    letters: list[str] = []
    waiting = [(0, "", minimised_acceptor(sorted(words)))]
    while waiting:
        depth, letter, state = waiting.pop()
        letters[depth:] = letter
        if len(state.arcs) + state.final > 1:
            start = "".join(letters)
            for one, other, after_one, after_other in one_edit(state):
                states = id(after_one), id(after_other)
                if states not in endings:
                    endings[states] = common_endings(after_one, after_other)
                for end in endings[states]:
                    yield start + one + end, start + other + end
        waiting += ((len(letters), letter, after) for letter, after in state.arcs.items())


def word_counts(docs: DataFrame, rule: VariantRule, text_col: str) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts."""
    runs = re.compile(f"[a-zÀ-ÿ]{{{rule.least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())]
            batch = pa.RecordBatch.from_arrays(columns, names=["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for part in slices(batch.column(0)):
                for text in utf8(part):
                    found.update(runs.findall(text.lower().decode()))
                    if len(found) > rule.cached:
                        yield counted()
        yield counted()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_pairs(words: DataFrame, rule: VariantRule) -> DataFrame:
    """``word`` and ``near``: every two of the distinct ``word`` values that are one edit apart, both ways round."""

    def halves(length):
        """The first and last half of a word in a pair whose shorter word has ``length`` letters."""
        first = F.floor(length / 2)
        last = F.substring("word", F.length("word") - (length - first) + 1, length - first)
        return [F.struct(length.alias("length"), F.lit(side).alias("side"), half.alias("half"))
                for side, half in (("first", F.substring("word", F.lit(1), first)), ("last", last))]

    length = F.length("word")
    keyed = words.select("word", F.explode(F.array(*halves(length), *halves(length - 1))).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    parts = F.ceil(F.col("size") * 2 / rule.group).cast("int")
    parts = F.when(F.col("size") <= rule.group, 1).otherwise(parts)
    placed = keyed.join(shared.select("key", parts.alias("parts")), "key")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).filter("parts = 1 or own != other")
    groups = placed.groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in batch.column("words"):
                found = list(near_words(words.as_py()))
                if found:
                    one, other = (pa.array(side, pa.string()) for side in zip(*found))
                    yield pa.RecordBatch.from_arrays([one, other], names=["word", "near"])

    found = groups.agg(F.collect_list("word").alias("words")).select("words").mapInArrow(pairs, "word string, near string")
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return found.select(F.inline(both)).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where the steps from ``word`` to ``form`` end.

    A form is many times as frequent as its word, so the steps end, after a number that grows only with the
    logarithm of the corpus. Each round doubles the steps taken.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = after.select("word", "root")
        if after.filter("next is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, rule: VariantRule = VariantRule(), text_col: str = "text") -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word.

    ``n_near`` is the number of words one edit away. ``form`` is the most frequent of them, the first in code-point order
    among equals, if it is frequent enough, and null else. ``root`` is the word that the forms lead to, the
    word itself without one. Words are runs of A-Z, a-z and U+00C0 to U+00FF with only A-Z lower-cased.
    A null text has no words, repeated rows count each, and other columns of ``docs`` are ignored. An empty
    table gives an empty result.
    """
    counts = materialize(word_counts(docs, rule, text_col).filter(F.col("n") >= rule.least_count))
    near = near_pairs(counts.select("word"), rule).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    frequent = -F.col("best.less") >= rule.times * F.col("n")
    found = materialize(
        counts.join(best, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
