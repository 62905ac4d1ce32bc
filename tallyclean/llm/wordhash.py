"""Word and shingle hashes of whole Arrow batches of texts, without a loop over words.

Words are runs of characters other than the space and the control characters
tab to carriage return.  A word's 64-bit hash is a polynomial over random values
of its bytes; running sums give every word's hash at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWERED = _BYTE_VALUES.copy()
_LOWERED[65:91] = _BYTE_VALUES[97:123]
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 14


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Tables:
    """Powers of the base and of its inverse, as long as the longest chunk so far."""

    up = _powers(_BASE, _CHUNK + 1)
    down = _powers(pow(_BASE, -1, 2**64), _CHUNK + 1)

    @classmethod
    def cover(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            return _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        return cls.up, cls.down


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and where each begins (one more entry for the end); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def by_bytes(batches: Iterator[pa.RecordBatch], limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of a single longer text.

    Arrays with an entry for each byte or word then need little memory, however many texts arrive at once.
    """
    for batch in batches:
        ends = text_bytes(batch.column("text"))[1][1:]
        first = 0
        while first < len(batch):
            start = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, start + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the index of each text's first word (one more for the end).

    With ``lower`` the letters A to Z count as a to z.
    """
    data, at = text_bytes(texts)
    values = _LOWERED if lower else _BYTE_VALUES
    n = len(data)
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < n]
    begins[edges] = inside[edges]  # a text begins a new word even where the last one ended without a space
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(begins), np.uint64)
    first = 0
    while first < len(begins):
        start = begins[first]
        last = max(first + 1, int(np.searchsorted(ends, start + _CHUNK, "right")))
        stop = ends[last - 1]
        up, down = _Tables.cover(stop - start + 1)
        sums = np.zeros(stop - start + 1, np.uint64)
        np.cumsum(values[data[start:stop]] * up[: stop - start], out=sums[1:])
        b, e = begins[first:last] - start, ends[first:last] - start
        hashes[first:last] = (sums[e] - sums[b]) * down[b]
        first = last
    return mix(hashes), np.searchsorted(begins, at)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, ascending, of the runs of ``size`` words of one text; fewer words make one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, np.uint64(size))
    for k in range(size):
        runs = runs * np.uint64(_BASE) + words[k : len(words) - size + 1 + k]
    runs = np.sort(mix(runs))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
