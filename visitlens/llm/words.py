"""Word and window hashes of whole Arrow text columns, computed with numpy.

A word's hash depends only on its bytes, so equal words get equal hashes in every task, on
every machine. Hashes are 64 bits wide; an operator that must be exact compares the words too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: bytes hashed at a time; a word longer than this makes its own block longer
BLOCK_BYTES = 1 << 20
#: text bytes that a task works on at a time, whatever the size of its Arrow batches
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: separators of words that are runs of anything but a space, a tab or a line break
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: separators of words that are runs of digits, letters and anything beyond ASCII
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


class Words(NamedTuple):
    """The words of a text column; word ``i`` is ``data[start[i]:end[i]]``."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: of each text's first word, and one more for the end
    offset: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offset)

    def left(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        return np.repeat(self.offset[1:], self.counts()) - np.arange(len(self.hash))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can choose a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(separators: np.ndarray, fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    values[separators] = 0
    return values


def _powers(base: int, n: int, _kept: dict = {}) -> np.ndarray:
    if base not in _kept or len(_kept[base]) < n:
        powers = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        powers[0] = 1
        _kept[base] = np.cumprod(powers, dtype=np.uint64)
    return _kept[base]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offset in them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def scan_words(texts: pa.Array, separators: np.ndarray, fold_case: bool = False) -> Words:
    """Find and hash the words of every text. ``fold_case`` takes A-Z for a-z."""
    data, offsets = text_buffers(texts)
    values = _byte_values(separators, fold_case)
    hashes, starts, ends = [], [], []
    at, stop = int(offsets[0]), int(offsets[-1])
    while at < stop:
        to = min(at + BLOCK_BYTES, stop)
        if to < stop:  # a block ends where no word goes on
            text_end = int(offsets[np.searchsorted(offsets, to)])
            while to < text_end and not (gap := separators[data[to:to + BLOCK_BYTES]]).any():
                to = min(to + BLOCK_BYTES, text_end)
            if to < text_end:
                to = min(to + int(gap.argmax()), text_end)
        block = data[at:to]
        inside = ~separators[block]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, to)] - at
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        begin = np.flatnonzero(first)
        if len(begin):
            n = len(block)
            sums = np.add.reduceat(values[block] * _powers(_BASE, n)[:n], begin)
            hashes.append(mix(sums * _powers(_BASE_INVERSE, n)[begin]))
            starts.append(begin + at)
            ends.append(np.flatnonzero(last) + 1 + at)
        at = to
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), data)
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), start, np.concatenate(ends),
                 np.searchsorted(start, offsets), data)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each word on; the last ``size - 1`` have none."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return mix(total)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches where their texts exceed :data:`SLICE_BYTES`, so memory stays bounded."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(sizes):
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to
