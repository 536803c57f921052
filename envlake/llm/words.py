"""Whole-column word tables in numpy: word bounds, word hashes and character n-grams of an Arrow text column.

A text column arrives in Arrow batches. Working on the column's one byte buffer instead of on Python
strings keeps the cost per word at a few vector operations. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_SPACE, _EDGE = 32, 10

#: Bytes to word bytes: A-Z become a-z, other ASCII except digits and a-z becomes a space, the rest stays.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else _SPACE
                 for b in range(256)], dtype=np.uint8)


def by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows of at most `limit` bytes; a longer text is a run of its own."""
    return by_size(texts, pc.binary_length(texts), limit)


def by_size(rows: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Cut a column into runs of rows whose sizes add up to at most `limit`, or of one row."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(rows):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield rows.slice(first, last - first)
        first = last
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its rows in them; a null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of `values` (one or two dimensions) between neighbouring offsets; an empty row sums to 0."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), np.result_type(values.dtype, np.int64 if values.dtype.kind in "bui" else values.dtype))
    full = np.flatnonzero(np.diff(offsets) > 0)
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], axis=0, dtype=out.dtype)
    return out


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand and kept per process."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            n = max(n, 2 * len(cls.up), SLICE_BYTES + 1)
            cls.up, cls.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))
                                for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        return cls.up, cls.down


_MIX = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Words:
    """Words of a run of texts: their bytes, bounds and 64-bit hashes; `offsets` has each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text, after FOLD. `lower` also lower-cases letters outside ASCII."""
    raw, rows = text_bytes(pc.utf8_lower(texts) if lower else texts)
    data = FOLD[raw]
    inside = np.concatenate([[False], data != _SPACE, [False]])
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # a word may not run on into the next text
    cuts = rows[1:-1][inside[rows[1:-1]] & inside[rows[1:-1] + 1]]
    starts[cuts], ends[cuts] = True, True
    start, end = np.flatnonzero(starts[:-1] if len(data) else starts[:0]), np.flatnonzero(ends)
    return Words(data, start, end, np.searchsorted(start, rows), range_hashes(data, start, end))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges data[start:end], from one running sum over the data."""
    up, down = _Powers.get(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_MIX[data] * up[:len(data)], dtype=np.uint64)])
    return mixed((total[end] - total[start]) * down[start])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The position of each distinct word's first occurrence, and every word's number among the distinct ones."""
    codes, first = numbered(words.hashes)
    return first, codes


def numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each hash among the distinct ones, and where each distinct one comes first."""
    codes, found = pd.factorize(hashes)
    first = np.zeros(len(found), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, first


def grams(words: Words, chosen: np.ndarray, sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte n-grams of the chosen words, edges marked: (number of the word in `chosen`, hash bucket)."""
    lengths = words.end[chosen] - words.start[chosen] + 1
    at = np.cumsum(lengths) - lengths
    source = np.repeat(words.start[chosen] - at - 1, lengths) + np.arange(lengths.sum())
    text = words.data[np.maximum(source, 0)]
    text[at] = _EDGE
    text = np.concatenate([text, [_EDGE]]).astype(np.uint32)
    edges = np.cumsum(text == _EDGE)
    owners, buckets = [], []
    for n in sizes:
        if len(text) < n:
            continue
        m = len(text) - n + 1
        ok = np.flatnonzero(edges[n - 2:n - 2 + m] == edges[:m])  # no edge inside the gram
        h = np.full(len(ok), n, np.uint32)
        for k in range(n):
            h = (h ^ text[ok + k]) * np.uint32(0x01000193)
            h ^= h >> np.uint32(15)
        owners.append(edges[ok] - 1)
        buckets.append((h * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits))
    return (np.concatenate(owners), np.concatenate(buckets)) if owners else (np.zeros(0, np.int64), np.zeros(0, np.uint32))


def word_values(words: Words, sizes: tuple[int, ...], table: np.ndarray, mean: bool = False) -> np.ndarray:
    """For every word the sum (or mean) of its n-grams' rows in `table`; each distinct word is read once."""
    bits = len(table).bit_length() - 1
    first, codes = distinct(words)
    owner, bucket = grams(words, first, sizes, bits)
    rows = table.reshape(len(table), -1)
    sums = np.stack([np.bincount(owner, rows[bucket, k], len(first)) for k in range(rows.shape[1])], axis=1)
    if mean:
        sums /= np.maximum(np.bincount(owner, minlength=len(first)), 1)[:, None]
    return sums[codes].astype(np.float32)
