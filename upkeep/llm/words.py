"""Vectorized word splitting and hashing over Arrow text columns.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``;
``A-Z`` are lower-cased.  Words are identified by 64-bit hashes of their UTF-8
bytes.  Texts are handled whole, in slices of whole texts that keep the
temporary arrays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 4096

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z hash as a-z
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
ASCII_NON_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of consecutive texts: hash and text index of each, byte bounds, and the bytes."""

    first_text: int
    n_texts: int
    text: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``, kept for reuse up to the slice size."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        have = np.cumprod(factors, dtype=np.uint64)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Byte data and offsets of a text column; null reads as the empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with about ``max_bytes`` each; a longer text stands alone."""
    a, n = 0, len(offsets) - 1
    while a < n:
        b = int(np.searchsorted(offsets, offsets[a] + max_bytes, "right")) - 1
        b = min(max(b, a + 1), a + SLICE_TEXTS, n)
        yield a, b
        a = b


def words(texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES, between: np.ndarray = _IS_SPACE) -> Iterator[Words]:
    """The words of every text, slice by slice; ``between`` marks the bytes that separate words."""
    data, offsets = utf8(texts)
    for a, b in slices(offsets, max_bytes):
        part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        solid = ~between[part]
        padded = np.zeros(len(part) + 2, bool)
        padded[1:-1] = solid
        opens, closes = solid & ~padded[:-2], solid & ~padded[2:]
        inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(part))]
        opens[inner] = solid[inner]
        closes[inner - 1] = solid[inner - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * powers(_BASE, len(part)), out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * powers(_BASE_INVERSE, len(part) + 1)[start])
        text = np.searchsorted(bounds, start, "right") - 1
        yield Words(a, b - a, text, hashes, start, end, part)


def word_strings(w: Words, index: np.ndarray) -> pa.Array:
    """The lower-cased words at ``index`` as an Arrow column."""
    lengths = w.end[index] - w.start[index]
    offsets = np.zeros(len(index) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    take = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - w.start[index], lengths)
    data = w.data[take]
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(index), pa.py_buffer(offsets), pa.py_buffer(data))
