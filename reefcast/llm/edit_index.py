"""Words one edit apart, found in a full-text index of the words, both ends to middle.

The words stand in one text, each between delimiters, whose suffixes are sorted. All places
that continue a pattern to the left are an interval of suffix ranks, and one more letter
narrows it by two binary searches. A search matches a word's last half exactly from its end
and goes on to its start with one letter left out, put in or replaced. An index of the
reversed words finds errors in the other half the same way. All words are searched at once.
"""

from __future__ import annotations

import numpy as np


class EditIndex:
    """An index of distinct `words`, for searches from the end of a word to its start."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.lengths[:-1] + 1))) + 1
        # 0 is the delimiter; the letters that occur are numbered from 1.
        raw = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        self.alphabet, text = np.unique(raw, return_inverse=True)
        self.text = text.astype(np.int64)
        self.n = len(text)
        order = self._suffixes()
        self.before = self.text[order - 1]
        # Ranks of the suffixes after each letter, letter by letter.
        self.places = np.sort(self.before * self.n + np.arange(self.n))
        word_at = np.zeros(self.n, np.int64)
        word_at[self.starts] = np.arange(len(words))
        self.first_letters = np.flatnonzero(self.before == 0)
        self.word_of = word_at[order[self.first_letters]]

    def _suffixes(self) -> np.ndarray:
        """Starts of the suffixes in order; delimiters differ, the earlier one is the smaller."""
        delimiter = self.text == 0
        rank = np.where(delimiter, np.cumsum(delimiter) - 1, self.text + np.count_nonzero(delimiter))
        width = 1
        while True:
            later = np.concatenate((rank[width:] + 1, np.zeros(min(width, self.n), np.int64)))[: self.n]
            key = rank * (self.n + len(self.alphabet) + 2) + later
            order = np.argsort(key, kind="stable")
            key = key[order]
            rank = np.empty(self.n, np.int64)
            rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
            if rank[order[-1]] == self.n - 1:
                return order
            width *= 2

    def _left(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter to the left."""
        return np.searchsorted(self.places, letter * self.n + low), np.searchsorted(self.places, letter * self.n + high)

    def _letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for the letters that stand before some place of each interval."""
        width, size = high - low, len(self.alphabet)
        wide = np.flatnonzero(width > size)
        narrow = np.flatnonzero(width <= size)
        of = np.repeat(narrow, width[narrow])
        place = np.arange(len(of)) - np.repeat(np.cumsum(width[narrow]) - width[narrow], width[narrow]) + low[of]
        found = np.unique(of * size + self.before[place])
        found = np.concatenate((found, (wide[:, None] * size + np.arange(size)).ravel()))
        found = found[found % size > 0]
        return found // size, found % size

    def _finish(self, word: np.ndarray, left: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Matches the `left` first letters of each word exactly; pairs (word, found word)."""
        pairs = [np.empty((0, 2), np.int64)]
        while len(word):
            done = left == 0
            a, b = np.searchsorted(self.first_letters, low[done]), np.searchsorted(self.first_letters, high[done])
            hit = b > a
            pairs.append(np.column_stack((word[done][hit], self.word_of[a[hit]])))
            word, left, low, high = (x[~done] for x in (word, left, low, high))
            low, high = self._left(self.text[self.starts[word] + left - 1], low, high)
            alive = high > low
            word, left, low, high = word[alive], left[alive] - 1, low[alive], high[alive]
        return np.concatenate(pairs)

    def near(self) -> np.ndarray:
        """Distinct pairs (i, j) of words one edit apart that share the last (length of i - 1) // 2 letters."""
        word, left = np.arange(len(self.lengths)), self.lengths.copy()
        low, high = np.zeros(len(word), np.int64), np.full(len(word), np.count_nonzero(self.text == 0))
        exact = self.lengths - (self.lengths - 1) // 2
        pairs = []
        while len(word):
            ready = left <= exact[word]
            own = np.flatnonzero(ready)
            of, letter = self._letters(low[own], high[own])
            of = own[of]
            new_low, new_high = self._left(letter, low[of], high[of])
            # One letter more than the word has.
            pairs.append(self._finish(word[of], left[of], new_low, new_high))
            # Another letter in place of the next one.
            other = left[of] > 0
            other[other] = self.text[self.starts[word[of[other]]] + left[of[other]] - 1] != letter[other]
            pairs.append(self._finish(word[of[other]], left[of[other]] - 1, new_low[other], new_high[other]))
            # One letter less.
            less = own[left[own] > 0]
            pairs.append(self._finish(word[less], left[less] - 1, low[less], high[less]))
            on = left > 0
            word, left, low, high = (x[on] for x in (word, left, low, high))
            low, high = self._left(self.text[self.starts[word] + left - 1], low, high)
            left = left - 1
        found = np.concatenate(pairs) if pairs else np.empty((0, 2), np.int64)
        return np.unique(found, axis=0)
