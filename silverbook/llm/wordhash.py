"""Hashes of words and byte ranges, computed for a whole Arrow batch at once.

A polynomial prefix hash over the bytes of a batch gives the hash of any byte
range by one subtraction, so words, n-grams and windows are hashed by numpy
without a Python object for each of them. Arithmetic is modulo 2**64 and every
hash is mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts are hashed in slices of about this size; a longer text is a slice of its own

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept for the next slice."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class TextSlice:
    """The bytes of consecutive texts with their prefix hash. Null texts are empty."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = pa.array(texts.fill_null(""), pa.large_string()) if texts.null_count else texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
        self.offsets = bounds - bounds[0]
        self.bytes = raw[bounds[0] : bounds[-1]]
        if fold_case:
            self.bytes = _LOWER[self.bytes]
        n = len(self.bytes)
        self._prefix = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.bytes] * _power_table(_BASE, n), out=self._prefix[1:])
        self._inverse = _power_table(_BASE_INVERSE, n + 1)

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each byte range ``[start, end)``; equal bytes give equal hashes."""
        return mix((self._prefix[ends] - self._prefix[starts]) * self._inverse[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the white-space separated words, and the words before each text.

        The last array has one entry more than there are texts: text ``i``
        owns the words ``[before[i], before[i + 1])``.
        """
        solid = ~_WHITE[self.bytes]
        n = len(solid)
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.offsets] = True
        left, right = edge[:n].copy(), edge[1:].copy()
        left[1:] |= ~solid[:-1]
        right[:-1] |= ~solid[1:]
        starts, ends = np.flatnonzero(solid & left), np.flatnonzero(solid & right) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of a slice have about ``size`` bytes together."""
    for batch in batches:
        lengths = batch.column(text).cast(pa.large_string()).fill_null("")
        total = np.cumsum([0, *pa.compute.binary_length(lengths).to_numpy(zero_copy_only=False)])
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(total, total[start] + size, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def ngrams(words: np.ndarray, before: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n`` consecutive words from each word on, and the n-grams before each text.

    A text with fewer than ``n`` words, but at least one, has a single n-gram of all its words.
    """
    counts = np.diff(before)
    texts = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - before[:-1][texts]
    span = np.minimum(counts, n)[texts]
    starts = np.flatnonzero(place + span <= counts[texts])
    h = np.zeros(len(starts), dtype=np.uint64)
    for i in range(n):
        inside = i < span[starts]
        h = np.where(inside, mix(h + words[np.minimum(starts + i, len(words) - 1)] + np.uint64(i + 1)), h)
    return h, np.searchsorted(starts, before)
