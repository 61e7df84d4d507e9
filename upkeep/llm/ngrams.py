"""Hashed character n-grams of the words in a slice of texts."""

from __future__ import annotations

import numpy as np

from upkeep.llm.words import Words, powers

_BASE = 0xA0761D6478BD642F
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z


def character_ngrams(w: Words, sizes: tuple[int, ...], bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each size, the n-grams' buckets (``2**bits`` of them) and the number of the word that each lies in.

    An n-gram is a run of UTF-8 bytes of one word with a mark at either end, so
    word starts and ends are told apart from the same letters inside a word.
    """
    lengths = w.end - w.start + 1
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    take = np.arange(bounds[-1]) + np.repeat(w.start - 1 - bounds[:-1], lengths)
    codes = _CODES[w.data[take]]
    codes[bounds[:-1]] = 1
    n = len(codes)
    sums = np.zeros(n + 2, np.uint64)
    np.cumsum(codes * powers(_BASE, n), out=sums[1:-1])
    sums[-1:] = sums[-2:-1] + powers(_BASE, n + 1)[-1:]
    border = np.repeat(bounds[1:], lengths)
    word = np.repeat(np.arange(len(lengths)), lengths)
    place, back = np.arange(n), powers(_INVERSE, n)

    buckets, owners = [], []
    for size in sizes:
        at = np.flatnonzero(place + (size - 1) <= border)
        h = (sums[at + size] - sums[at]) * back[at] + np.uint64(size)
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        buckets.append((h >> np.uint64(64 - bits)).astype(np.int32))
        owners.append(word[at])
    return buckets, owners
