"""Token operators against the tokenizers' own libraries."""

from __future__ import annotations

import random
import struct

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm_texts import ODD_TEXTS
from shelfwise.llm.packing import SequenceLimits, best_fit, cut_documents, pack_pieces
from shelfwise.llm.sentence_pieces import PieceCodec, PieceModel, decode_pieces, encode_texts
from shelfwise.llm.token_counts import count_tokens


def test_token_counts_are_the_library_s(documents, vocabulary):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    got = count_tokens(documents(enumerate(ODD_TEXTS)), vocabulary("byte_bpe_50k.json")).collect()
    for row in got:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.n_bytes == len(text.encode())
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False)), text[:40]


def test_pieces_join_to_the_library_s_ids_and_fill_sequences(documents, vocabulary):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces = cut_documents(documents(enumerate(ODD_TEXTS)), vocabulary("word_bpe_49k.json"), sequence_tokens=64)
    found: dict[int, list[int]] = {}
    for row in pieces.orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        own = found.setdefault(row.doc_id, [])
        assert row.start == len(own) and row.length == len(ids) <= 64
        own += ids
    for number, text in enumerate(ODD_TEXTS):
        assert found[number] == library.encode(text or "", add_special_tokens=False).ids + [0], (text or "")[:40]
    packed = pack_pieces(pieces.drop("ids"), SequenceLimits(tokens=64)).collect()
    assert len(packed) == pieces.count()
    sequences: dict[int, list] = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for own in sequences.values():
        ends = 0
        for offset, length in sorted(own):
            assert offset == ends
            ends += length
        assert ends <= 64


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_every_capacity_holds(score):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    limits = SequenceLimits(tokens=100, documents=3, attention=6000, score=score)
    lengths = lengths[lengths**2 <= 6000]
    sequence = best_fit(lengths, limits)
    assert np.bincount(sequence, lengths).max() <= 100
    assert np.bincount(sequence).max() <= 3
    assert np.bincount(sequence, lengths**2.0).max() <= 6000


def test_packing_of_no_documents(documents, vocabulary):
    assert pack_pieces(cut_documents(documents([]), vocabulary("word_bpe_49k.json")).drop("ids")).count() == 0


def _message(number: int, content: bytes) -> bytes:
    """A protocol buffer field with a length below 2**14."""
    size = len(content)
    return bytes([number << 3 | 2]) + (bytes([size]) if size < 128 else bytes([size & 127 | 128, size >> 7])) + content


def _unigram_model() -> bytes:
    """A small made-up unigram model file with byte fallback."""
    pick = random.Random(4)
    words = {"▁", "▁▁", *"abcdé."} | {
        pick.choice(("", "▁")) + "".join(pick.choice("abcdé") for _ in range(pick.randrange(2, 5))) for _ in range(150)
    }
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256))]
    pieces += [(word, -pick.uniform(1, 9), 1) for word in sorted(words)]
    model = b"".join(
        _message(1, _message(1, p.encode()) + b"\x15" + struct.pack("<f", s) + bytes([3 << 3, kind])) for p, s, kind in pieces
    )
    trainer = bytes([3 << 3, 1]) + bytes([35 << 3 & 127 | 128, 35 << 3 >> 7, 1])
    rules = _message(1, b"identity") + bytes([3 << 3, 1, 4 << 3, 0, 5 << 3, 1])
    return model + _message(2, trainer) + _message(3, rules)


def test_best_cuts_are_those_of_the_library():
    model = _unigram_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    codec = PieceCodec(PieceModel.parse(model))
    pick = random.Random(9)
    for _ in range(400):
        text = "".join(pick.choice("abcdé.   \nZ漢") for _ in range(pick.randrange(40)))
        # Cuts that differ only in the order of their pieces are equally good.
        assert sorted(codec.encode(text)) == sorted(library.encode(text)), repr(text)
        assert codec.decode(codec.encode(text)).decode() == text


def test_words_are_cut_together_as_they_are_alone(monkeypatch):
    codec = PieceCodec(PieceModel.parse(_unigram_model()))
    pick = random.Random(5)
    units = ["▁" * pick.randrange(3) + "".join(pick.choice("abcdé.") for _ in range(pick.randrange(1, 20))) for _ in range(500)]
    odd = ["漢", "ab漢cd", "Z", "ab" * 3000, "\0a", "\n"]
    alone, cut = [], codec.cut
    monkeypatch.setattr(codec, "cut", lambda unit: alone.append(unit.decode()) or cut(unit))
    found = list(codec.cut_all(units + odd))
    assert [np.frombuffer(ids, np.int32).tolist() for ids in found] == [cut(u.encode()) for u in units + odd]
    assert alone == odd and list(codec.cut_all([])) == []


def test_encoded_texts_decode_to_themselves(documents, vocabulary):
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = documents(enumerate(ODD_TEXTS))
    encoded = encode_texts(docs, model)
    assert encoded.filter("not round_trip").count() == 0
    decoded = encoded.withColumn("again", decode_pieces(F.col("piece_ids"), docs, model))
    for row in decoded.collect():
        assert row.again == (ODD_TEXTS[row.doc_id] or "") and row.n_pieces == len(row.piece_ids)
