"""Hashes of the words and word shingles of whole texts, for a batch at a time.

A word is a run of characters other than ASCII white space, with A-Z read as
a-z.  Hashing works on the UTF-8 bytes of many texts at once: a running sum of
byte values times powers of an odd base gives every word's hash by
subtraction, so there is no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Odd 64-bit constants: the base of the running sum, and one factor per word of a shingle or context.
BASE = 0x9E3779B97F4A7C15
FACTOR = 0xD6E8FEB86659FD93
# Hashing takes up to about 40 bytes of memory for each byte of a block.
BLOCK_BYTES = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(FACTOR)
    return h ^ (h >> np.uint64(29))


@lru_cache(1)
def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(BASE))


@lru_cache(4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(size, BASE, dtype=np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's offsets in it (null: empty)."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of at most ``size`` bytes together: first row, bytes, offsets.

    A longer text forms a block of its own.
    """
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, and the index of each text's first word."""
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _powers(max(BLOCK_BYTES, 1 << max(1, len(data) - 1).bit_length()))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return hashes, start, end, np.searchsorted(start, offsets)


def joined(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words, by the position of the first."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, factor = np.zeros(n, np.uint64), 1
    for i in range(width):
        factor = factor * FACTOR % (1 << 64)
        out += hashes[i : i + n] * np.uint64(factor)
    return mix(out)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words is one shingle."""
    for _, data, offsets in blocks(texts):
        hashes, _, _, first = words(data, offsets)
        shingles = joined(hashes, width)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield np.unique(shingles[a : b - width + 1])
            elif b > a:
                yield joined(hashes[a:b], int(b - a))
            else:
                yield np.zeros(0, np.uint64)
