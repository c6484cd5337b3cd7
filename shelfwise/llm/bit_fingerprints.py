"""Near-duplicate groups of texts by SimHash fingerprints of 64 bits.

1. Each text has a fingerprint: bit by bit, what most hashes of its word shingles have there. Texts with
   equal fingerprints become one *class*, so copies cost nothing further, however many there are.
2. The 64 bits are cut into blocks. Two fingerprints that differ in a few bits are equal in all other
   blocks. With one key for each choice of blocks that may be the equal ones, every close pair shares a key.
3. The fingerprints that share a key are compared inside tasks. Only the links needed to connect them are
   returned, never all pairs. Large buckets are cut into parts, and each pair of parts is a row of its own.
4. Linked classes are joined into groups with distributed label propagation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwise.llm.texts import slices, utf8
from shelfwise.operators.components import connected_components
from shelfwise.session import materialize

#: Shingle hashes whose bits are counted at a time.
HASHES_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Closeness:
    """Texts are linked if their fingerprints over shingles of ``words`` words differ in at most ``bits`` bits.

    ``blocks`` is the number of blocks a fingerprint is cut into, more than ``bits``. A key holds ``blocks -
    bits`` of them. The default keys have about 27 bits, few enough (35) to store and long enough that
    unrelated texts seldom share one; tables of more than a thousand million different texts
    should take one block more. ``part`` is the largest number of fingerprints of a bucket that are compared at once.
    """

    words: int = 4
    bits: int = 4
    blocks: int = 7
    part: int = 1024

    def masks(self) -> list[int]:
        """The bits of each key, as signed 64-bit numbers."""
        ends = [64 * i // self.blocks for i in range(self.blocks + 1)]
        blocks = [(1 << high) - (1 << low) for low, high in zip(ends, ends[1:])]
        chosen = (sum(some) for some in combinations(blocks, self.blocks - self.bits))
        return [mask - (1 << 64) if mask >> 63 else mask for mask in chosen]


def text_fingerprint(text: bytes, size: int) -> int:
    """The fingerprint of a UTF-8 text as an unsigned number, 0 without words.

    Shingles count as often as they occur. A text of fewer words is one shingle as a whole.
    """
    words = text.lower().split()
    size = min(size, len(words))
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(size)))), repeat(42))
    set_bits, total = np.zeros(64, np.int64), max(0, len(words) - size + 1)
    while len(some := np.fromiter(islice(hashes, HASHES_AT_ONCE), ">u8")):
        set_bits += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > total).tobytes())


def fingerprints(text: Column | str, size: int) -> Column:
    """The fingerprints of a text column, as signed 64-bit numbers; 0 for a null text."""

    @F.arrow_udf("long")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [text_fingerprint(text, size) for part in slices(batch) for text in utf8(part)]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return of_texts(text)


def connecting_links(values: np.ndarray, ends: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of close pairs that connect, in each bucket, all that are connected by close pairs.

    ``values`` are the fingerprints (unsigned) of some buckets one after another, and ``ends`` has for each value the end of
    its bucket. Every value is compared with the one 1, 2, 3 ... places on, in all buckets at once. A
    pair is left out if earlier ones already connect it.
    """
    label = np.arange(len(values))
    left = label
    found = [(left[:0], left[:0])]
    step = 0
    while len(left):
        step += 1
        left = left[left + step < ends[left]]
        a = left[np.bitwise_count(values[left] ^ values[left + step]) <= bits]
        a = a[label[a] != label[a + step]]
        if len(a):
            b = a + step
            found.append((a, b))
            least = np.minimum(label[a], label[b])
            for ends_of in (a, b, label[a], label[b]):
                np.minimum.at(label, ends_of, least)
            label = label[label]
    return tuple(map(np.concatenate, zip(*found)))


def close_links(classes: DataFrame, rule: Closeness) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints that connect all close ones among ``classes`` (``fingerprint``)."""
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(rule.masks())]
    keyed = classes.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    parts = F.ceil(F.col("size") / rule.part).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    # Spark takes the exploded keys for as small as the table they come from, and would broadcast them.
    placed = keyed.hint("merge").join(shared.select("key", parts.alias("parts")), "key").withColumn("own", own)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    buckets = (
        placed.filter("parts = 1 or own != other")
        .groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("found"))
        .select("found")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch.column("found")):
                values = some.flatten().to_numpy()
                sizes = some.value_lengths().to_numpy()
                a, b = connecting_links(values.view(np.uint64), np.repeat(np.cumsum(sizes), sizes), rule.bits)
                yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], names=["a", "b"])

    return buckets.mapInArrow(compare, "a long, b long")


def fingerprint_groups(
    docs: DataFrame, rule: Closeness = Closeness(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    ``component_id`` is the smallest id reachable over links between close fingerprints, itself included.
    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text that is null or has no
    words has the fingerprint zero and is linked like any other. Repeated rows are kept; a row with a null
    id links nothing and has the component of its fingerprint, null if no other row has it. Other columns of
    ``docs`` are ignored, and an empty table gives an empty result.
    """
    texts = materialize(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), rule.words).alias("fingerprint")))
    classes = materialize(texts.dropna(subset=["id"]).groupBy("fingerprint").agg(F.min("id").alias("first")))
    links = materialize(close_links(classes, rule).distinct())
    for end in ("a", "b"):
        ids = classes.select(F.col("fingerprint").alias(end), F.col("first").alias(f"first_{end}"))
        links = links.join(ids.hint("merge"), end)
    labels = connected_components(links.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    groups = classes.hint("merge").join(labels.withColumnRenamed("node", "first"), "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return texts.join(groups.hint("merge"), "fingerprint", "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
