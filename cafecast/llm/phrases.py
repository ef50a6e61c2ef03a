"""An FM-index over word numbers: which phrases occur in a text, and where.

The suffixes of a text are sorted, and the words that stand before them are kept in a wavelet tree.
A phrase is searched from its last word to its first; each step narrows the range of suffixes that
start with the words so far by two rank queries.  Positions are kept for a sample of the suffixes;
the others are found by stepping back word by word to a sampled one.  All phrases and all occurrences
take each step together as numpy arrays.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


class WaveletTree:
    """The bits of a sequence of numbers, highest first, the numbers being split by each bit in turn."""

    def __init__(self, values: np.ndarray, top: int):
        self.levels = []
        for shift in range(max(1, int(top).bit_length()) - 1, -1, -1):
            ones = (values >> shift & 1).astype(bool)
            counts = np.zeros(len(values) + 1, np.int32)
            np.cumsum(ones, out=counts[1:])
            self.levels.append((shift, counts, len(values) - int(counts[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each value occurs before the position ``end``."""
        start = np.zeros_like(end)
        for shift, counts, zeros in self.levels:
            one = (value >> shift & 1).astype(bool)
            start = np.where(one, zeros + counts[start], start - counts[start])
            end = np.where(one, zeros + counts[end], end - counts[end])
        return end - start

    def __getitem__(self, place: np.ndarray) -> np.ndarray:
        value = np.zeros_like(place)
        for _, counts, zeros in self.levels:
            one = counts[place + 1] > counts[place]
            value = value * 2 + one
            place = np.where(one, zeros + counts[place], place - counts[place])
        return value


class PhraseIndex:
    """An index of ``text``, an array of word numbers from 1 to ``top`` in which 0 ends a passage.

    No phrase runs across a 0, and the last entry must be one.
    """

    def __init__(self, text: np.ndarray, top: int):
        n, breaks = len(text), text == 0
        # Breaks differ from each other, so no two suffixes agree beyond the end of a passage.
        rank = np.where(breaks, np.cumsum(breaks) - 1, text + int(breaks.sum())).astype(np.int64)
        span = 1
        while True:
            after = np.zeros(n, np.int64)
            after[:n - span] = rank[span:] + 1
            key = rank * (int(rank.max()) + 2) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
            if rank[order[-1]] == n - 1:
                break
            span *= 2
        opens = np.concatenate([[True], text[:-1] == 0])
        self.before = WaveletTree(text[order - 1], top)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        kept = (order % SAMPLE == 0) | opens[order]
        self.sampled = np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of one length as rows: the range of suffixes that starts with each (empty if it is absent)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.smaller[-1])
        alive = np.arange(len(phrases))
        for word in phrases.T[::-1]:
            word = word[alive]
            low[alive] = self.smaller[word] + self.before.rank(word, low[alive])
            high[alive] = self.smaller[word] + self.before.rank(word, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """The text positions of suffixes."""
        place, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        left = np.arange(len(place))
        while len(left):
            left = left[self.sampled[place[left] + 1] == self.sampled[place[left]]]
            word = self.before[place[left]]
            place[left] = self.smaller[word] + self.before.rank(word, place[left])
            steps[left] += 1
        return self.positions[self.sampled[place]] + steps
