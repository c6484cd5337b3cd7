"""Near-duplicate groups of texts by HyperMinHash sketches and exact confirmation.

1. Each text becomes its set of word shingles, a sketch of it, and one key per
   band of sketch registers. Texts with equal sets become one *class*, so exact
   copies cost nothing further, however many there are.
2. Classes that share a band key are candidates. In each such bucket the class
   with the most bucket neighbours is the hub; the classes around one hub, over
   all its buckets, form a family. Every candidate pair lies in a family.
3. Families are compared on their full sets inside tasks, and only enough links
   to connect what is similar are returned, never all pairs. A large family is
   cut into blocks, and each pair of blocks is a task group of bounded size.
4. Linked classes are joined into groups with distributed label propagation.

Sketches only choose what to compare and skip hopeless pairs; each link is decided by exact set sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.id_filter import mark_possible
from shelfwise.llm.shingle_sketch import (
    SketchShape,
    WordHashes,
    band_keys,
    set_digest,
    shingle_set,
    similarity,
    sketch,
)
from shelfwise.llm.texts import slices, struct_array, utf8
from shelfwise.operators.components import connected_components
from shelfwise.session import materialize

#: Standard errors below the threshold at which an estimate still leads to a comparison.
ESTIMATE_MARGIN = 6.0


@dataclass(frozen=True)
class Similarity:
    """When two texts are near duplicates: their shingle sets of ``words`` words
    have a Jaccard similarity of at least ``percent`` percent. ``block`` is the
    number of classes of a large family that one task group takes from each side.
    """

    words: int = 5
    percent: int = 80
    shape: SketchShape = SketchShape()
    block: int = 500


def _sets(texts: list[bytes], size: int, known) -> list[np.ndarray]:
    """Shingle sets of texts, after lower-casing A-Z."""
    return [shingle_set(known.of(text.lower().split()), size) for text in texts]


def _lists(arrays: list[np.ndarray], kind) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, kind), *arrays]))


def text_sketches(docs: DataFrame, rule: Similarity, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_shingles``, ``class_key`` (null for empty sets), ``registers`` and ``bands`` of each text."""

    @F.arrow_udf("n_shingles long, class_key binary, registers binary, bands array<long>")
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordHashes()
        for batch in batches:
            yield pa.concat_arrays([one(utf8(part), known) for part in slices(batch)] or [one([], known)])

    def one(texts: list[bytes], known) -> pa.StructArray:
        sets = _sets(texts, rule.words, known)
        registers = [sketch(s, rule.shape) if len(s) else None for s in sets]
        return struct_array(
            n_shingles=np.array([len(s) for s in sets], np.int64),
            class_key=pa.array([set_digest(s) if len(s) else None for s in sets], pa.binary()),
            registers=pa.array([None if r is None else r.tobytes() for r in registers], pa.binary()),
            bands=_lists([np.empty(0, np.int64) if r is None else band_keys(r, rule.shape) for r in registers], np.int64),
        )

    found = docs.select(F.col(id_col).alias("id"), sketches(F.col(text_col)).alias("found"))
    return found.select("id", "found.*")


def families(classes: DataFrame) -> DataFrame:
    """``hub`` and ``id`` of the candidates of ``classes`` (``id``, ``bands``); a hub is a member too."""
    keys = classes.select("id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    keys = materialize(keys.join(shared, "band"))
    neighbours = keys.groupBy("id").agg(F.sum("size").alias("neighbours"))
    hubs = (
        keys.join(neighbours, "id")
        .groupBy("band")
        .agg(F.max(F.struct("neighbours", "id")).alias("hub"))
        .select("band", F.col("hub.id").alias("hub"))
    )
    return keys.join(hubs, "band").select("hub", "id").distinct()


def links_within(sets: list[np.ndarray], registers: np.ndarray, rule: Similarity) -> np.ndarray:
    """For each set, the first one that it is linked with over links among these sets.

    Sets whose sketches resemble no other one are left out. Intersection sizes
    come from products of 0/1 matrices over slices of the shingles that at least
    two sets have.
    """
    everyone = np.arange(len(sets))
    least = rule.percent / 100
    least -= ESTIMATE_MARGIN * np.sqrt(least * (1 - least) / registers.shape[1])
    hopeful = np.flatnonzero([np.count_nonzero(similarity(r[None], registers) >= least) > 1 for r in registers])
    if len(hopeful) < 2:
        return everyone
    sets = [sets[i] for i in hopeful]
    everyone[hopeful] = hopeful[_linked_with(sets, rule.percent)]
    return everyone


def _linked_with(sets: list[np.ndarray], percent: int) -> np.ndarray:
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    shingles, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((n, n), np.float32)
    repeated = count > 1
    place = np.cumsum(repeated) - 1
    keep = repeated[at]
    owner, at = owner[keep], place[at[keep]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    width = 8192
    for start in range(0, int(repeated.sum()), width):
        low, high = np.searchsorted(at, (start, start + width))
        has = np.zeros((n, width), np.float32)
        has[owner[low:high], at[low:high] - start] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None] - common
    linked = (100 * common.astype(np.float64) >= percent * union) & (union > 0)
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        least = np.where(linked, label[None], n).min(1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def family_links(members: DataFrame, rule: Similarity) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar classes of each family.

    ``members`` has ``hub``, ``id``, ``registers`` and ``shingles``.
    """
    sizes = members.groupBy("hub").agg(F.ceil(F.count("*") / rule.block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = members.join(sizes, "hub").withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.withColumn("other", other).filter("blocks = 1 or own != other").select(
        "hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "registers", "shingles"
    )
    ids = members.schema["id"].dataType

    def compare(group: pa.Table) -> pa.Table:
        shingles = group.column("shingles").combine_chunks()
        sets = np.split(shingles.flatten().to_numpy(), np.cumsum(shingles.value_lengths().to_numpy())[:-1])
        registers = np.frombuffer(b"".join(group.column("registers").to_pylist()), np.uint16).reshape(len(sets), -1)
        label = links_within(sets, registers, rule)
        at = np.flatnonzero(label != np.arange(len(label)))
        id_column = group.column("id")
        return pa.table({"a": id_column.take(at), "b": id_column.take(label[at])})

    schema = f"a {ids.simpleString()}, b {ids.simpleString()}"
    return placed.groupBy("hub", "low", "high").applyInArrow(compare, schema)


def near_duplicate_groups(
    docs: DataFrame, rule: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` of every document.

    ``component_id`` is the smallest id reachable over links, itself included;
    ``kept`` marks the document of that id. Words are runs of characters other than
    ASCII white space, with A-Z lower-cased. A null text, or one without words, has
    no shingles and is linked with nothing. Rows that share an id count as one
    document. A row with a null id has a null component and is kept. Other columns
    of ``docs`` are ignored, and an empty table gives an empty result.
    """
    texts = materialize(text_sketches(docs, rule, id_col, text_col))
    classes = materialize(
        texts.filter("class_key is not null and id is not null").groupBy("class_key").agg(F.min("id").alias("class"))
    )
    own = classes.select("class_key", F.col("class").alias("id"))
    distinct = texts.join(own, ["class_key", "id"], "left_semi").select("id", "registers", "bands")
    candidates = materialize(families(distinct))

    @F.arrow_udf("array<long>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordHashes()
        for batch in batches:
            sets = [s for part in slices(batch) for s in _sets(utf8(part), rule.words, known)]
            yield _lists([s.view(np.int64) for s in sets], np.int64)

    wanted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text"))
    wanted = mark_possible(wanted, candidates, "id", "_possible").filter("_possible")
    wanted = wanted.join(candidates.select("id").distinct(), "id", "left_semi")
    sets = wanted.select("id", shingles("_text").alias("shingles"))
    sketched = texts.join(own, ["class_key", "id"], "left_semi").select("id", "registers")
    members = candidates.join(sketched, "id").join(sets, "id")
    labels = connected_components(materialize(family_links(members, rule)))
    return (
        texts.select("id", "n_shingles", "class_key")
        .join(classes, "class_key", "left")
        .join(labels.withColumnRenamed("node", "class"), "class", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component", "class", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def keep_one_of_each_group(
    docs: DataFrame, rule: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without those that duplicate another one, with all their columns.

    Documents are told apart by id and text: of rows that repeat both one is kept, and rows
    that share only an id are judged each by its text. Rows with a null id are all kept.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = docs.select(
        F.when(F.col(id_col).isNotNull(), key).alias("_key"), F.col(text_col).alias("_text"), F.struct("*").alias("_row")
    )
    groups = near_duplicate_groups(keyed, rule, "_key", "_text").filter("_key is not null")
    found = groups.groupBy("_key").agg(F.count("*").alias("rows"), F.bool_and("kept").alias("kept"))
    found = materialize(found.filter("rows > 1 or not kept"))
    marked = mark_possible(keyed.select("_key", "_row"), found.select(F.col("_key").alias("id")), "_key", "_possible")
    marked = marked.withColumn("_possible", F.col("_possible") & F.col("_key").isNotNull())
    doubtful = marked.filter("_possible").dropDuplicates(["_key"]).join(found.filter("not kept"), "_key", "left_anti")
    return marked.filter("not _possible").select("_row.*").union(doubtful.select("_row.*"))
