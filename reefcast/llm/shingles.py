"""Hashed word shingles of whole texts, in array operations."""

from __future__ import annotations

import numpy as np

from reefcast.llm.blocks import mix

WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# A random number for each byte, A-Z like a-z.
_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_VALUE[65:91] = _VALUE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def _power(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        steps = np.full(max(1024, 2 * length), _BASE)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    solid = ~_SPACE[data]
    starts = np.flatnonzero(solid & np.concatenate(([True], ~solid[:-1]))) if len(data) else np.empty(0, np.int64)
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    inside = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = np.where(solid[starts[0] :], _VALUE[data[starts[0] :]], np.uint64(0)) * _power(int(lengths.max()))[inside]
    return mix(np.add.reduceat(values, starts - starts[0]))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of five-word shingles; of all words as one if there are fewer."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(WORDS, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        total = total * _BASE + words[i : len(words) - width + 1 + i]
    return np.unique(mix(total))
