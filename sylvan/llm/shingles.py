"""Word shingles of texts as sets of 64-bit hashes, with NumPy."""

from __future__ import annotations

import numpy as np

_SEED = np.random.default_rng(20_240_517)
_BYTE = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = _SEED.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of the base and of its inverse modulo 2**64, as many as asked for so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up), 1 << 16)
            grow = lambda b: np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]))
            self.up, self.down = grow(_BASE), grow(_INVERSE)
        return self.up[:n], self.down[:n]


POWERS = Powers()


def hash_words(data: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, begin, end) of each word of a text's UTF-8 bytes; words are split at ASCII white space.

    ``codes`` has an odd 64-bit number for each byte; bytes with one number count as equal.
    """
    inside = np.concatenate([[False], ~_BLANK[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    up, down = POWERS(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts, ends


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for each word of a text's UTF-8 bytes; A-Z count as a-z."""
    return hash_words(data, _BYTE)[0]


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """The sorted distinct hashes of runs of ``words`` words; a shorter text is one run, an empty one has none."""
    if not text:
        return np.zeros(0, np.uint64)
    h = word_hashes(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8))
    if not len(h):
        return h
    run = min(words, len(h))
    n = len(h) - run + 1
    joined = np.full(n, np.uint64(run))
    for j in range(run):
        joined += h[j : j + n] * _STEP[j]
    return np.unique(mix(joined))
