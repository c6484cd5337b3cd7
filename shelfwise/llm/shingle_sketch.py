"""Shingle sets of texts and their HyperMinHash sketches.

A shingle is a run of ``words_per_shingle`` words; a shorter text is one shingle
as a whole. Shingles are 64-bit hashes. The hash range is parted into buckets, and each
bucket keeps its least hash in 16 bits: the number of leading zeros and ten
mantissa bits. The share of equal registers of two sketches estimates the Jaccard
similarity of their sets, less the share that is equal by chance.

An empty bucket takes the register of another one, by a fixed order of
preference of its own, so sketches of short texts compare like those of long ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

MANTISSA_BITS = 10

#: Chance that two different least hashes of a bucket have the same register.
REGISTER_COLLISION = 0.169 / (1 << MANTISSA_BITS)

ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly; a one-to-one function."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """The 64-bit hashes of words, remembered up to a number of entries."""

    def __init__(self, entries: int = 300_000):
        super().__init__()
        self.entries = entries

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.entries:
            self.clear()
        self[word] = number = xxh3_64_intdigest(word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        """The hashes of a sequence of words."""
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of a word-hash sequence, sorted; none without words."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = mixed(total + words[i : len(words) - size + 1 + i] * ODD[i % 4])
    return np.unique(total + np.uint64(size))


def set_digest(shingles: np.ndarray) -> bytes:
    """A 128-bit digest that equal sets share."""
    return xxh3_128_digest(shingles.tobytes())


@dataclass(frozen=True)
class SketchShape:
    """Buckets of a sketch: ``bands`` bands of ``rows`` registers each.

    Sets of similarity s share a whole band with a chance of
    ``1 - (1 - s**rows)**bands``; at 0.8 the default misses 3 in a million.
    """

    bands: int = 32
    rows: int = 5

    @property
    def registers(self) -> int:
        return self.bands * self.rows


@lru_cache
def _tables(registers: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the buckets, and each bucket's order of preference among the others."""
    starts = np.array([-(-(i << 64) // registers) for i in range(registers)], np.uint64)
    preference = np.random.default_rng(7).random((registers, registers)).argsort(1).astype(np.int16)
    return starts, preference


def sketch(shingles: np.ndarray, shape: SketchShape) -> np.ndarray:
    """The registers of a sorted set with at least one shingle."""
    starts, preference = _tables(shape.registers)
    at = np.searchsorted(shingles, starts)
    filled = at < np.append(at[1:], len(shingles))
    position = shingles[at[filled]] * np.uint64(shape.registers)
    fraction, exponent = np.frexp(position.astype(np.float64))
    registers = np.empty(shape.registers, np.uint16)
    registers[filled] = ((64 - exponent) << MANTISSA_BITS) + ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(int)
    empty = np.flatnonzero(~filled)
    if len(empty):
        donors = np.flatnonzero(filled)
        registers[empty] = registers[donors[preference[np.ix_(empty, donors)].argmin(1)]]
    return registers


def band_keys(registers: np.ndarray, shape: SketchShape) -> np.ndarray:
    """One signed 64-bit key for each band of registers."""
    bands = registers.reshape(shape.bands, shape.rows).astype(np.uint64)
    total = np.arange(shape.bands, dtype=np.uint64)
    for row in bands.T:
        total = mixed(total * ODD[0] + row + ODD[1])
    return total.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketches (rows), less the chance collisions."""
    equal = (a == b).mean(1)
    return np.clip((equal - REGISTER_COLLISION) / (1 - REGISTER_COLLISION), 0.0, 1.0)
