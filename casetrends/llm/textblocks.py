"""Words and shingles of many texts at once, as numpy arrays over UTF-8 bytes.

Arrow hands a batch of texts over as one byte buffer with offsets. Working on
that buffer keeps the per-text cost of Python out of the hot path: a block of
about a megabyte of text is lower-cased, cut into words and hashed by a few
vector operations. Texts are never cut; a text longer than a block is a block of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# White space is the six ASCII characters; every other byte belongs to a word.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Digits, lower-case ASCII letters and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler, so that sums and low bits of hashes are usable."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums whose differences hash any substring of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(len(data))[0], out=sums[1:])
    return sums


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a column of texts into blocks: first and past-last row, bytes, row offsets. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        last = min(last, n)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, fold: np.ndarray = LOWER) -> tuple[np.ndarray, ...]:
    """Row, hash, start and end of every word of a block, its bytes replaced by ``fold`` (A-Z in lower case by default)."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none.astype(np.uint64), none, none
    low = fold[data]
    inside = in_word[low]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | breaks[1:-1]
    ends[:-1] &= ~inside[1:] | breaks[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = running_hash(low)
    hashes = mix((sums[end] - sums[start]) * powers(len(data))[1][start] + (end - start).astype(np.uint64))
    return np.searchsorted(offsets, start, side="right") - 1, hashes, start, end


def shingles(row: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each run of ``size`` words; a row with fewer words has all of them as one run."""
    n = len(word)
    if not n:
        return row, word
    runs = np.zeros(n, dtype=np.uint64)
    length = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, n)):
        same = row[k:] == row[: n - k]
        runs[: n - k][same] += word[k:][same] * powers(k + 2)[0][k + 1]
        length[: n - k][same] += np.uint64(1)
    first = np.ones(n, dtype=bool)
    first[1:] = row[1:] != row[:-1]
    keep = (length == size) | first
    return row[keep], mix(runs[keep] + length[keep])
