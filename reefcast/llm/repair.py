"""Re-Pair grammar compression of token-id sequences.

Frequent pairs of neighbouring symbols are replaced by new symbols, again and again, until
no pair is frequent enough. A shard stores the rules (left and right symbol of each new
one), the remaining symbols and where each document's begin; the lengths that symbols
expand to then allow decoding any stretch without the rest. One round replaces all frequent
pairs at once instead of only the most frequent one, which keeps the work in array
operations. Pairs never reach over the end of a document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Symbols are stored in 16 bits: token ids below, new symbols from the vocabulary's size on.
MAX_SYMBOLS = 1 << 16
MIN_COUNT = 24
# A round that removes a smaller share of the symbols is the last one.
MIN_GAIN = 0.03
HASH_BITS = 20


@dataclass
class Grammar:
    """`first`: number of the first new symbol; rule i makes symbol `first + i`."""

    first: int
    left: np.ndarray
    right: np.ndarray

    def lengths(self) -> np.ndarray:
        """How many ids each symbol expands to."""
        out = np.ones(self.first + len(self.left), np.int64)
        for i, (a, b) in enumerate(zip(self.left.tolist(), self.right.tolist())):
            out[self.first + i] = out[a] + out[b]
        return out

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that `symbols` stand for."""
        lengths = self.lengths()
        own = lengths[self.first :]
        starts = np.concatenate(([0], np.cumsum(own)))
        table = np.empty(starts[-1], np.uint32)
        for i, (a, b) in enumerate(zip(self.left.tolist(), self.right.tolist())):
            at = starts[i]
            for s in (a, b):
                n = lengths[s]
                table[at : at + n] = s if s < self.first else table[starts[s - self.first] : starts[s - self.first] + n]
                at += n
        sizes = lengths[symbols]
        ends = np.cumsum(sizes)
        out = np.repeat(symbols, sizes).astype(np.uint32)
        made = np.flatnonzero(out >= self.first)
        if len(made):
            inside = made - np.repeat(ends - sizes, sizes)[made]
            out[made] = table[starts[out[made] - self.first] + inside]
        return out

    def expand_range(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Ids `start` to `stop` (exclusive) of the expansion, from the symbols they need."""
        ends = np.cumsum(self.lengths()[symbols])
        a, b = np.searchsorted(ends, [start, max(start, stop - 1)], "right")
        skipped = int(ends[a - 1]) if a else 0
        return self.expand(symbols[a : b + 1])[start - skipped : stop - skipped]


def compress(ids: np.ndarray, vocabulary: int, end: int = 0, min_count: int = MIN_COUNT) -> tuple[Grammar, np.ndarray]:
    """Grammar and remaining symbols of `ids`, all below `vocabulary`; `end` closes documents."""
    s = ids.astype(np.uint32)
    lefts, rights, made = [], [], 0
    while vocabulary + made < MAX_SYMBOLS and len(s) > 1:
        pair = (s[:-1].astype(np.uint64) << np.uint64(32)) | s[1:]
        pair[(s[:-1] == end) | (s[1:] == end)] = 0
        slot = ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)).astype(np.int32)
        kept = np.zeros(1 << HASH_BITS, np.uint64)
        kept[slot] = pair  # one pair for each slot; the others have another chance next round
        hit = (kept[slot] == pair) & (pair != 0)
        counts = np.bincount(slot[hit], minlength=1 << HASH_BITS)
        frequent = np.flatnonzero(counts >= min_count)
        if not len(frequent):
            break
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")][: MAX_SYMBOLS - vocabulary - made]
        number = np.zeros(1 << HASH_BITS, np.uint32)
        number[frequent] = np.arange(vocabulary + made, vocabulary + made + len(frequent), dtype=np.uint32)
        at = np.flatnonzero(hit & (number[slot] > 0))
        # Of pairs that overlap in a row, every other one is replaced, from the left.
        new_run = np.concatenate(([True], np.diff(at) != 1))
        at = at[(at - at[np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))]) % 2 == 0]
        lefts.append((kept[frequent] >> np.uint64(32)).astype(np.uint32))
        rights.append(kept[frequent].astype(np.uint32))
        s[at] = number[slot[at]]
        rest = np.ones(len(s), bool)
        rest[at + 1] = False
        s = s[rest]
        made += len(frequent)
        if len(at) < MIN_GAIN * len(rest):
            break
    empty = [np.empty(0, np.uint32)]
    return Grammar(vocabulary, np.concatenate(lefts or empty), np.concatenate(rights or empty)), s
