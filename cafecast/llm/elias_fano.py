"""Elias-Fano coding of ascending numbers: about two bits and the logarithm of the mean gap for each.

The low bits of the numbers stand side by side; the high bits are counted in unary, a one for each
number and a zero for each step of the high part.  Where the i-th one lies gives the i-th number, so any
number can be read without the others.
"""

from __future__ import annotations

import numpy as np

_PLACES = np.arange(64, dtype=np.uint64)


class EliasFano:
    """Ascending numbers from 0 to 2**63 - 1 that are read back by index."""

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray):
        self.count, self.width, self.low, self.high = count, width, low, high
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        count = len(values)
        width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low = (values[:, None] >> _PLACES[:width] & np.uint64(1)).astype(np.uint8)
        places = (values >> np.uint64(width)) + np.arange(count, dtype=np.uint64)
        high = np.zeros(int(places[-1]) // 64 + 1 if count else 0, np.uint64)
        np.bitwise_or.at(high, places >> np.uint64(6), np.uint64(1) << (places & np.uint64(63)))
        return cls(count, width, np.packbits(low.ravel(), bitorder="little"), high)

    def select(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given indexes."""
        word = np.searchsorted(self.ones, index, "right") - 1
        bits = (self.high[word][:, None] >> _PLACES & np.uint64(1)).astype(np.int8)
        place = np.argmax(np.cumsum(bits, axis=1) > (index - self.ones[word])[:, None], axis=1)
        at = index[:, None] * self.width + np.arange(self.width)
        low = (self.low[at >> 3] >> (at & 7) & 1).astype(np.int64) << np.arange(self.width)
        return (word * 64 + place - index << self.width) + low.sum(axis=1)

    def __bytes__(self) -> bytes:
        head = np.array([self.count, self.width, len(self.low), len(self.high)], "<u8")
        return head.tobytes() + self.low.tobytes() + self.high.astype("<u8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, width, low, high = (int(x) for x in np.frombuffer(data, "<u8", 4))
        return cls(count, width, np.frombuffer(data, np.uint8, low, 32), np.frombuffer(data, "<u8", high, 32 + low))
