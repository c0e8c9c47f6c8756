"""Vectorised word tables and hashes over the raw bytes of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        inverse = pow(_BASE, -1, 1 << 64)
        _POWERS[:] = []
        for base in (_BASE, inverse):
            steps = np.full(n, base, np.uint64)
            steps[:1] = 1
            _POWERS.append(np.cumprod(steps, dtype=np.uint64))
    return _POWERS[0], _POWERS[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, offsets) of consecutive rows of about ``limit`` bytes; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    cuts = [0, *(1 + np.flatnonzero(np.diff(sizes // limit))), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            part = texts.slice(a, b - a)
            offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
            held = part.buffers()[2]
            data = np.frombuffer(held, np.uint8) if held and held.size else np.zeros(0, np.uint8)
            yield a, data[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; runs end where documents do."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before, after = np.r_[False, inside[:-1]], np.r_[inside[1:], False]
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words: runs of bytes other than space and the controls from tab to carriage return."""
    return spans(~_BLANK[data], offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``data``."""
    up, down = _powers(max(len(data), SLICE_BYTES) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in order, and how many each document has.

    A document with fewer words has one shingle of all its words, or none if it has no word.
    """
    starts, ends = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    n = np.diff(first)
    rolled = np.zeros(len(words), np.uint64)
    last = np.repeat(first[1:], n)
    at = np.arange(len(words))
    for k in range(size):
        use = at + k < last
        factor = np.uint64(pow(_BASE, 3 * k + 5, 1 << 64))
        rolled[use] += words[at[use] + k] * factor
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    keep = at - np.repeat(first[:-1], n) < np.repeat(counts, n)
    return mix(rolled[keep]), counts


def per_document(values: np.ndarray, counts: np.ndarray, ufunc: np.ufunc, empty) -> np.ndarray:
    """Reduce the consecutive ``values`` of each document; ``empty`` for documents without any."""
    out = np.full(len(counts), empty, values.dtype)
    some = counts > 0
    if some.any():
        out[some] = ufunc.reduceat(values, (np.cumsum(counts) - counts)[some])
    return out
