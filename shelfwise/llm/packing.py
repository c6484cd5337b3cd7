"""Packing of tokenized documents into training sequences by vector best fit.

A document's token ids, closed by an end id, are cut into pieces of at most one
sequence. The pieces then go into sequences that have several capacities: tokens,
documents, and attention cost (the sum of the squared piece lengths). From the
largest piece to the smallest, each goes to that open sequence which can hold it
under every capacity and which it fits best.

Pieces are dealt at random into groups of about ``group_pieces``, and each
group is packed in one task. Only ids and lengths are shuffled. A group leaves at
most a few sequences half empty, so the number of sequences stays within a small
fraction of a percent of what a single global packing reaches, at any size.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import slices, utf8
from shelfwise.llm.token_counts import load_tokenizer, read_text
from shelfwise.session import materialize

ID = np.dtype("<u4")


@dataclass(frozen=True)
class SequenceLimits:
    """Capacities of a sequence and how the best fit is chosen.

    ``documents`` and ``attention`` of None are no limits. ``weights`` are those of
    the three capacities in ``score``: "norm" takes the sequence whose weighted
    rest is least after placing, "dot" the one whose weighted rest
    points most in the direction of the piece.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    score: str = "norm"
    group_pieces: int = 20_000

    def capacities(self) -> np.ndarray:
        """Tokens, documents and attention cost that a sequence can take at most."""
        documents = self.documents or self.tokens
        return np.array([self.tokens, documents, self.attention or self.tokens**2], np.float64)


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for characters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


#: Stands for the end of a word in :func:`_word_encoding`; no word of letters holds it.
WORD_END = "\0"


def _word_encoding(definition: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """An encoding of single words by the tokenizer's own merges, and its ids in the vocabulary.

    It applies the merges by rank and gives the tokenizer's ids for a word of
    letters that needs no normalizing, several times faster than the full tokenizer.
    """
    model = json.loads(definition)["model"]
    suffix, characters = model["end_of_word_suffix"], _byte_characters()
    byte_of = {c: bytes([b]) for b, c in characters.items()}
    tokens = [characters[b] for b in range(256)] + [characters[b] + suffix for b in range(256)]
    tokens += ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]

    def written(token: str) -> bytes:
        ended = token.endswith(suffix)
        return b"".join(map(byte_of.__getitem__, token.removesuffix(suffix))) + WORD_END.encode() * ended

    ranks = {written(token): rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
    return encoding, np.array([model["vocab"].get(token, 0) for token in tokens], ID)


#: Marks that never share a pre-token with the letters before them.
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~\\"


class WordIds(dict):
    """The ids of words as bytes; unknown words are encoded when first asked for.

    Marks that follow a letter are a pre-token of their own, so words that differ
    only in them share the ids of their letters. Starts anew after ``entries``
    words, which bounds the memory and changes no result.
    """

    def __init__(self, definition: str, entries: int = 400_000):
        super().__init__()
        self.tokenizer, self.entries = load_tokenizer(definition), entries
        self.letters, vocabulary = _word_encoding(definition)
        self.written = [number.tobytes() for number in vocabulary]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.entries:
            self.clear()
        stem = word.rstrip(MARKS)
        # Lower-casing can end a stem in a combining mark, which the marks after it would join.
        if stem and stem != word and b"<|" not in word and stem.decode().lower()[-1].isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        else:
            text = word.decode()
            if text.isalpha() and text == text.lower() and (text.isascii() or is_normalized("NFC", text)):
                ids = b"".join(map(self.written.__getitem__, self.letters.encode_ordinary(text + WORD_END)))
            else:
                ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()
        self[word] = ids
        return ids


def tokenized(docs: DataFrame, tokenizer_file: str, text: Column | str = "text") -> Column:
    """A text column's token ids as binary, little-endian unsigned 32-bit.

    For tokenizers that drop white space and lower-case, where each word is
    encoded alone. The ids are those of ``Tokenizer.encode`` without added
    special tokens. A null text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_text(tokenizer_file))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordIds(shared.value)
        for batch in batches:
            parts = []
            for part in slices(batch):
                # Special strings are told apart by case, so their texts keep it.
                texts = (t if b"<|" in t else t.lower() for t in utf8(part))
                parts.append(pa.array([b"".join(map(known.__getitem__, t.split())) for t in texts], pa.binary()))
            yield pa.concat_arrays(parts or [pa.array([], pa.binary())])

    return encode(text)


def cut_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The pieces of every document: ``piece`` (from 0), ``start``, ``length`` and ``ids``.

    ``ids`` are binary, little-endian unsigned 32-bit, and end with ``end_id``. Only
    documents longer than a sequence are cut, into pieces of a whole sequence
    and a last one. A null or empty text has one piece, the end id. Repeated rows
    are separate documents; other columns of ``docs`` are ignored.
    """
    end = F.lit(np.array([end_id], ID).tobytes())
    size = 4 * sequence_tokens
    ids = docs.select(F.col(id_col), F.concat(tokenized(docs, tokenizer_file, F.col(text_col)), end).alias("_ids"))
    places = F.sequence(F.lit(0), ((F.octet_length("_ids") - 1) / size).cast("int"))
    return ids.select(id_col, "_ids", F.explode(places).alias("piece")).select(
        id_col,
        "piece",
        (F.col("piece").cast("long") * sequence_tokens).alias("start"),
        (F.least(F.lit(size), F.octet_length("_ids") - F.col("piece") * size) / 4).cast("long").alias("length"),
        F.substring("_ids", F.col("piece") * size + 1, F.lit(size)).alias("ids"),
    )


def best_fit(lengths: np.ndarray, limits: SequenceLimits) -> np.ndarray:
    """The sequence number of each piece."""
    capacity = limits.capacities()
    weights = np.array(limits.weights)[:, None]
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2]) / capacity[:, None]
    order = np.argsort(-lengths, kind="stable")
    smallest = lengths.min() / capacity[0] if len(lengths) else 0
    result = np.empty(len(lengths), np.int64)
    rest, number = np.empty((3, 1024)), np.empty(1024, np.int64)
    n_open = n_all = 0
    slack = 1e-9
    for at in order:
        need = needs[:, at : at + 1]
        left = rest[:, :n_open] - need
        cost = (weights * left * left).sum(0) if limits.score == "norm" else -(weights * need * rest[:, :n_open]).sum(0)
        cost[left.min(0) < -slack] = np.inf
        best = int(cost.argmin()) if n_open else -1
        if best < 0 or cost[best] == np.inf:
            if n_open == rest.shape[1]:
                rest, number = np.hstack([rest, rest]), np.hstack([number, number])
            best, n_open, n_all = n_open, n_open + 1, n_all + 1
            rest[:, best], number[best] = 1.0, n_all - 1
        rest[:, best] -= need[:, 0]
        result[at] = number[best]
        if rest[0, best] < smallest - slack or rest[1, best] < 1 / capacity[1] - slack:
            n_open -= 1
            rest[:, best], number[best] = rest[:, n_open], number[n_open]
    return result


def pack_pieces(pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place in the sequence, without gaps) to pieces.

    All columns of ``pieces`` are kept, so leave out token ids that are not
    needed any more. No length may exceed a sequence. Rows with a null length
    count as 0 tokens. Columns that ``pieces`` has under the two names are replaced. An empty table gives an empty
    result. Without limits on documents and attention cost only the tokens bind.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    groups = max(1, -(-pieces.count() // limits.group_pieces))
    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))

    def pack(group: pa.Table) -> pa.Table:
        number = group.column("_group")[0].as_py()
        lengths = np.array(group.column(length_col).fill_null(0), np.int64)
        sequence = best_fit(lengths, limits)
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.concatenate(([True], np.diff(sequence[order]) != 0))
        offset = np.empty(len(lengths), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        packed = group.drop_columns(["_group"])
        packed = packed.append_column("sequence_id", pa.array((number << 32) + sequence))
        return packed.append_column("offset", pa.array(offset))

    return dealt.groupBy("_group").applyInArrow(pack, schema)
