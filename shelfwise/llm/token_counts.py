"""Token counts of texts by a two-tier lookup of their pre-tokens.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then encodes
each of them alone, so a text has as many tokens as its pre-tokens together.
Two tables give the counts. The first is broadcast: the pre-tokens that the
tokenizer's vocabulary holds, which are the frequent ones of a large corpus;
the vocabulary bounds its size. What it lacks is encoded by the tokenizer and
kept in a cache of the worker process. No pre-token is ever shuffled.

The unit of lookup is a run of white space with the characters up to the next
one. The tokenizer never joins characters across the start of such a run, so
it encodes the unit alone as it does inside its text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.texts import slices, struct_array, utf8

#: Units that a worker process remembers before it starts anew.
CACHE_ENTRIES = 500_000

#: White space of Unicode, as tokenizers split at it.
SPACE = "\t-\r \x85\xa0  -     　"

UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: White space that is not a single space or line feed between two words, and
#: the separators whose kind depends on the library.
UNEVEN = re.compile(
    rb"[ \n][ \n]|[ \n]\Z|\A[ \n]|[\t\x0b-\r\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|"
    rb"\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)


class UnitCache(dict):
    """What a function gives for units of text, remembered up to a bound.

    ``frequent`` stays for good; the rest is dropped when ``entries`` more are
    reached, which bounds the memory and changes no result.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], Iterable[Any]],
        frequent: dict[bytes, Any] | None = None,
        entries: int = CACHE_ENTRIES,
    ):
        super().__init__(frequent or {})
        self.encode, self.frequent, self.most = encode, frequent or {}, len(self) + entries

    def learn(self, texts: list[list[bytes]]) -> None:
        """Make every unit of ``texts`` known; unknown ones are encoded together."""
        wanted = set().union(*texts)
        new = [unit for unit in wanted if unit not in self]
        if len(self) + len(new) > self.most:
            self.clear()
            self.update(self.frequent)
            new = [unit for unit in wanted if unit not in self]
        self.update(zip(new, self.encode(new)))


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from the text of its JSON file; it runs on the task's own thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_text(path: str) -> str:
    """The contents of a vocabulary file on the machine that plans the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


# Units are stored without the space before them, since most have one. A key
# that starts with a space stands for the text after it.


def _keys(text: bytes) -> list[bytes]:
    """The keys of a text's units; see :func:`_unit` for what they stand for."""
    if UNEVEN.search(text):
        units = (u.encode() for u in UNITS.findall(text.decode()))
        return [u[1:] if u[:1] == b" " and u[1:2] not in b" \n" else b" " + u for u in units]
    first, *rest = text.replace(b"\n", b" \n").split(b" ")
    return [b" " + first, *rest] if first else rest


def _unit(key: bytes) -> str:
    """The text that a key stands for."""
    if key[:1] == b" ":
        return key[1:].decode()
    return key.decode() if key[:1] == b"\n" else " " + key.decode()


def _counter(tokenizer: Tokenizer) -> Callable[[list[bytes]], Iterable[int]]:
    def count(keys: list[bytes]) -> Iterable[int]:
        units = [_unit(k) for k in keys]
        return map(len, tokenizer.encode_batch_fast(units, add_special_tokens=False))

    return count


def frequent_counts(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Token counts of the pre-tokens in the tokenizer's own vocabulary, by key."""
    words = (tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size()))
    keys = sorted({w[1:].encode() for w in words if re.fullmatch(f" [^{SPACE}�]+", w)})
    return dict(zip(keys, _counter(tokenizer)(keys)))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every text of ``docs``.

    Counts are those of ``Tokenizer.encode`` without added special tokens,
    truncation or padding; special strings inside a text count as the library
    counts them. A null text is empty: 0 bytes, 0 tokens. Repeated rows and
    null ids are kept; other columns of ``docs`` are ignored.
    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer, read
    where the job is planned.
    """
    definition = read_text(tokenizer_file)
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, frequent_counts(load_tokenizer(definition)))
    )

    @F.arrow_udf("n_bytes long, n_tokens long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        definition, frequent = shared.value
        tokenizer = load_tokenizer(definition)
        known = UnitCache(_counter(tokenizer), frequent)
        for batch in batches:
            yield pa.concat_arrays([_count(utf8(part), known) for part in slices(batch)] or [_count([], known)])

    found = docs.select(F.col(id_col), counts(F.col(text_col)).alias("found"))
    return found.select(id_col, "found.*")


def _count(texts: list[bytes], known: UnitCache) -> pa.StructArray:
    keys = [_keys(text) for text in texts]
    known.learn(keys)
    return struct_array(
        n_bytes=np.array([len(t) for t in texts], np.int64),
        n_tokens=np.array([sum(map(known.__getitem__, k)) for k in keys], np.int64),
    )
