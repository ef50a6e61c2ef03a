"""Vectorised text primitives shared by the operators that run numpy inside Spark tasks.

Texts arrive as Arrow string arrays.  Their UTF-8 bytes are viewed as one numpy array and cut
into slices of a bounded number of bytes (a longer text is a slice of its own) and, where asked for, of rows, so
memory does not depend on how many rows a batch holds.  Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
HASHED_BYTES = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Slice(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: their bytes and the n + 1 offsets of the texts in them."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a slice: 64-bit hashes, byte positions, and where each text's words begin (n + 1 entries)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES, rows: int | None = None) -> Iterator[Slice]:
    """Cut a batch of texts into slices of about ``limit`` bytes and at most ``rows`` rows."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts), first + (rows or len(texts)))
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fold_case() -> np.ndarray:
    """For each byte its lower-case form, A to Z only."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def delimiters(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


SPACES = delimiters((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = delimiters((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))  # after lower-casing
_LETTER = mix(fold_case().astype(np.uint64) + np.uint64(1))


class _Powers(dict):
    """Powers of the hash base and of its inverse, by length; made anew where a task arrives, not sent along."""

    def __missing__(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        up, down = np.full(size, _STEP), np.full(size, _UNSTEP)
        up[0] = down[0] = 1
        self.clear()
        self[size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self[size]

    def __reduce__(self):
        return _Powers, ()


_POWERS = _Powers()


def find_words(part: Slice, delimiter: np.ndarray) -> Words:
    """Words between delimiter bytes, hashed without regard to the case of A to Z; none spans two texts."""
    data, bounds = part.data, part.bounds
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64))
    inside = ~delimiter[fold_case()[data]]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begin[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # a few words at a time, as sums take many times the memory of the text
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + HASHED_BYTES, "right")))
        low, high = starts[first], ends[last - 1]
        up, down = _POWERS[1 << max(HASHED_BYTES.bit_length() - 1, int(high - low - 1).bit_length())]
        sums = np.zeros(high - low + 1, np.uint64)
        np.multiply(_LETTER[data[low:high]], up[:high - low], out=sums[1:])
        np.cumsum(sums[1:], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))
        first = last
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def gram_counts(codes: np.ndarray, bounds: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """Per text, how often each hashed run of ``size`` codes occurs: a (texts, buckets) array."""
    texts = len(bounds) - 1
    if len(codes) < size:
        return np.zeros((texts, buckets), np.int64)
    span = len(codes) - size + 1
    value = np.zeros(span, np.uint32)
    for i in range(size):
        value = value * np.uint32(0x01000193) + codes[i:i + span].astype(np.uint32) + np.uint32(1)
    value = (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - (buckets - 1).bit_length())
    text = np.repeat(np.arange(texts), np.diff(bounds))[:span]
    inside = np.arange(span) + size <= bounds[text + 1]
    return np.bincount((text * buckets + value)[inside], minlength=texts * buckets).reshape(texts, buckets)


def ragged(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """A list array from concatenated values and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values))
