"""Hashing all words of a column of texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a longer text is hashed by itself.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_ANY = np.arange(256)
LOWER_CASE = np.where((_ANY >= 65) & (_ANY <= 90), _ANY + 32, _ANY)
IS_BLANK = np.isin(_ANY, [9, 10, 11, 12, 13, 32])
IS_MARK = (_ANY < 128) & ~(((LOWER_CASE >= 97) & (LOWER_CASE <= 122)) | ((_ANY >= 48) & (_ANY <= 57)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = np.full(n, _BASE, np.uint64)
    inverse = np.full(n, pow(_BASE, -1, 2 ** 64), np.uint64)
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


_POWERS = _powers(CHUNK_BYTES)


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with their UTF-8 bytes (about a chunk each) and the rows' offsets in them; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class Words(NamedTuple):
    """All words of some texts: 64-bit hashes, places in the data, and each text's first word number (the total last)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes, none of which equals a word's hash."""
        cut = np.minimum(self.starts + size, self.ends)
        return mix((self.sums[cut] - self.sums[self.starts]) * self.inverse[self.starts] + np.uint64(1))


def hash_words(data: np.ndarray, offsets: np.ndarray, splits: np.ndarray = IS_BLANK) -> Words:
    """Hash every word of the texts in ``data``, A-Z as a-z.

    ``splits`` marks the bytes between words. A word's hash is a polynomial in
    its bytes, read off a running sum, so the cost is a few passes over the
    bytes.
    """
    power, inverse = _POWERS if len(data) < CHUNK_BYTES else _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER_CASE[data] + 1).astype(np.uint64) * power[:len(data)], out=sums[1:])
    inside = ~splits[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.r_[True, ~inside][:-1]))
    ends = np.flatnonzero(inside & (edge[1:] | np.r_[~inside, True][1:])) + 1
    return Words(mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends, np.searchsorted(starts, offsets), sums, inverse)


def hash_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place of the data, as far as they fit."""
    power, inverse = _POWERS if len(data) < CHUNK_BYTES else _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverse[:max(0, len(data) + 1 - size)])
