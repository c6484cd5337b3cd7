"""Text quality scores from a factorisation machine.

A text is described by its hashed words, statistics of its structure and metadata
columns. The model adds a weight per feature and, for every pair of features, the
product of their low-rank vectors. The sum over all pairs takes linear time:
half of the squared sum less the sum of squares, per rank.

Training uses a sample of the labelled texts, bounded by ``TrainingPlan.most_rows``,
whose features the executors compute; only those come to the driver. The model has a fixed
size and is broadcast, so scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shingle_sketch import WordHashes
from shelfwise.llm.texts import slices, utf8
from shelfwise.session import materialize

#: Hashed word features come after the structure and metadata features.
WORD_BITS = 16

STRUCTURE = (
    "constant", "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "other_mark_share",
    "repeated_words", "repeated_lines", "single_character_words", "marked_word_ends", "log_line_length",
)
LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
UPPER, DIGITS, SPACE = bytes(range(65, 91)), b"0123456789", b" \t\n\x0b\x0c\r"
SYMBOLS, PLAIN_MARKS = b"#*$%&|<>", b".,;:'\"-()?"
MARKED_ENDS = b"!#*$%&|<>"


@dataclass(frozen=True)
class TrainingPlan:
    """How the model is fitted: at most ``most_rows`` labelled texts, chosen by a hash of
    their ids, ``rank`` numbers per feature vector, and the gradient steps."""

    most_rows: int = 6000
    rank: int = 6
    epochs: int = 5
    batch: int = 64
    rate: float = 0.08
    seed: int = 11


def structure(text: bytes, words: list[bytes], distinct: int) -> list[float]:
    """The values of :data:`STRUCTURE` for one text, each about 0 to 1."""
    size, n = max(1, len(text)), max(1, len(words))
    share = lambda characters: (len(text) - len(text.translate(None, characters))) / size
    lines = text.split(b"\n")
    marks = len(text.translate(None, LETTERS + DIGITS + SPACE + SYMBOLS + PLAIN_MARKS)) / size
    return [
        1.0,
        min(1.0, np.log1p(len(words)) / 10),
        min(2.0, size / n / 10),
        share(UPPER),
        share(DIGITS) * 4,
        min(1.0, share(SYMBOLS) * 4),
        min(1.0, marks * 4),
        1 - distinct / n,
        1 - len(set(lines)) / len(lines),
        sum(len(w) == 1 for w in words) / n,
        sum(w[-1] in MARKED_ENDS for w in words) / n,
        min(1.0, np.log1p(size / len(lines)) / 10),
    ]


def _features(texts: list[bytes], metadata: np.ndarray, known) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Feature numbers and values of each text."""
    places, values = [], []
    first_word = len(STRUCTURE) + metadata.shape[1]
    for text, extra in zip(texts, metadata):
        hashed = known.of(text.lower().split()) >> np.uint64(64 - WORD_BITS)
        # A text's word part has length 1, whatever the number of its words.
        distinct = np.unique(hashed).astype(np.int64)
        places.append(np.concatenate([np.arange(first_word), first_word + distinct]))
        weight = np.full(len(distinct), 1 / np.sqrt(max(1, len(distinct))))
        values.append(np.concatenate([structure(text, text.split(), len(distinct)), extra, weight]))
    return places, values


def _metadata(columns: list[pa.Array], rows: int) -> np.ndarray:
    """Metadata as ``log(1 + x) / 10``; null and negative values are 0."""
    if not columns:
        return np.zeros((rows, 0))
    numbers = [np.array(c.cast(pa.float64()).fill_null(0.0)) for c in columns]
    return np.log1p(np.maximum(0, np.nan_to_num(np.stack(numbers, 1)))) / 10


@dataclass
class FactorisationMachine:
    """A weight and a vector of ``rank`` numbers for each feature."""

    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, places: list[np.ndarray], values: list[np.ndarray]) -> np.ndarray:
        """Log odds of label 1 for texts given by their features."""
        if not places:
            return np.empty(0)
        at, x = np.concatenate(places), np.concatenate(values)
        starts = np.cumsum([0, *map(len, places[:-1])])
        scaled = self.vectors[at] * x[:, None]
        total = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled * scaled, starts)
        return np.add.reduceat(self.weights[at] * x, starts) + 0.5 * (total * total - squares).sum(1)

    @classmethod
    def fit(cls, places: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, size: int, plan: TrainingPlan):
        """Fit by adaptive gradient steps on the logistic loss; both labels weigh the same in total."""
        random = np.random.default_rng(plan.seed)
        model = cls(np.zeros(size), random.normal(0, 0.01, (size, plan.rank)))
        seen_w, seen_v = np.full(size, 1e-6), np.full((size, plan.rank), 1e-6)
        ones = labels.sum()
        weight = np.where(labels == 1, 0.5 / max(1, ones), 0.5 / max(1, len(labels) - ones)) * len(labels)
        for _ in range(plan.epochs):
            order = random.permutation(len(labels))
            for start in range(0, len(order), plan.batch):
                rows = order[start : start + plan.batch]
                at, x = np.concatenate([places[i] for i in rows]), np.concatenate([values[i] for i in rows])
                sizes = np.array([len(places[i]) for i in rows])
                starts = np.cumsum(sizes) - sizes
                scaled = model.vectors[at] * x[:, None]
                total = np.add.reduceat(scaled, starts)
                pairs = 0.5 * (total * total - np.add.reduceat(scaled * scaled, starts)).sum(1)
                margin = np.add.reduceat(model.weights[at] * x, starts) + pairs
                error = weight[rows] * (1 / (1 + np.exp(-margin)) - labels[rows]) / len(rows)
                slope = np.repeat(error, sizes) * x
                used, where = np.unique(at, return_inverse=True)
                step_w = np.bincount(where, slope, len(used)) + 1e-6 * model.weights[used]
                seen_w[used] += step_w**2
                model.weights[used] -= plan.rate * step_w / np.sqrt(seen_w[used])
                pull = slope[:, None] * (np.repeat(total, sizes, 0) - scaled)
                step_v = np.stack([np.bincount(where, p, len(used)) for p in pull.T], 1) + 1e-5 * model.vectors[used]
                seen_v[used] += step_v**2
                model.vectors[used] -= 0.3 * plan.rate * step_v / np.sqrt(seen_v[used])
        return cls(model.weights.astype(np.float32), model.vectors.astype(np.float32))


def train(
    docs: DataFrame,
    labels: DataFrame,
    plan: TrainingPlan = TrainingPlan(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata: tuple[str, ...] = (),
) -> FactorisationMachine:
    """Fit the model to the labelled texts.

    Rows of ``labels`` with a null id or label are left out. Without any usable label, or with
    labels of one kind only, the model still fits and leans to that kind.
    """
    sample = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
        .dropna()
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(plan.most_rows)
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), *[F.col(m) for m in metadata])
    chosen = texts.join(materialize(sample), "_id").select("_id", "_label", "_text", *metadata)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for part in slices(batch):
                extra = _metadata([part.column(m) for m in metadata], len(part))
                places, values = _features(utf8(part.column("_text")), extra, known)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": part.column("_id").cast(pa.string()),
                        "label": part.column("_label"),
                        "places": pa.array([p.astype(np.int32).tobytes() for p in places], pa.binary()),
                        "values": pa.array([v.astype(np.float32).tobytes() for v in values], pa.binary()),
                    }
                )

    found = chosen.mapInArrow(describe, "id string, label int, places binary, values binary").toArrow()
    found = found.sort_by([("id", "ascending"), ("values", "ascending")])  # the order of rows must not change the model
    size = len(STRUCTURE) + len(metadata) + (1 << WORD_BITS)
    return FactorisationMachine.fit(
        [np.frombuffer(p, np.int32) for p in found.column("places").to_pylist()],
        [np.frombuffer(v, np.float32).astype(np.float64) for v in found.column("values").to_pylist()],
        np.array(found.column("label"), np.float64),
        size,
        plan,
    )


def quality_score(docs: DataFrame, model: FactorisationMachine, text_col: str = "text", metadata: tuple[str, ...] = ()) -> Column:
    """The probability of label 1 for each text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        known = WordHashes()
        for columns in batches:
            texts, *extra = columns if metadata else (columns,)
            scores = []
            for start in range(0, len(texts), 500):
                part = utf8(texts.slice(start, 500))
                features = _features(part, _metadata([e.slice(start, 500) for e in extra], len(part)), known)
                scores.append(1 / (1 + np.exp(-shared.value.margins(*features))))
            yield pa.array(np.concatenate(scores) if scores else np.empty(0))

    return score(F.col(text_col), *[F.col(m) for m in metadata])
