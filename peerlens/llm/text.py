"""Vectorised hashing of the words of a text.

Words are the runs of characters other than space and U+0009 to U+000D.  All
hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}
# Longer texts compute their powers anew, so that one of them doesn't hold memory for good.
_KEPT_POWERS = 1 << 20
# Odd multipliers that tell the places of an n-gram apart.
PLACES = np.array([pow(0xD1342543DE82EF95, k + 1, 1 << 64) for k in range(16)], np.uint64)


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, at least n of them."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 4096), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= _KEPT_POWERS:
            _powers[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def lower_ascii(points: np.ndarray) -> np.ndarray:
    """A to Z lower-cased, everything else as it is."""
    return np.where(points - np.uint32(65) < 26, points + np.uint32(32), points)


def word_bounds(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each word, and the one after its last."""
    inside = np.zeros(len(points) + 2, np.int8)
    inside[1:-1] = (points != 32) & (points - np.uint32(9) > 4)
    change = np.flatnonzero(np.diff(inside))
    return change[0::2], change[1::2]


def word_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's characters, from one running sum over the text."""
    n = len(points)
    sums = np.zeros(n + 1, np.uint64)
    letters = mix(points.astype(np.uint64) + np.uint64(1))
    np.cumsum(letters * _power(_BASE, n)[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, n + 1)[starts])


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of n neighbouring items."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:m] * PLACES[0]
    for k in range(1, n):
        total = total + hashes[k : m + k] * PLACES[k]
    return mix(total)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, sorted; A to Z count as a to z.

    A text with fewer words gives one hash of them all, one without words none.
    """
    if not text:
        return np.zeros(0, np.uint64)
    points = lower_ascii(code_points(text))
    words = word_hashes(points, *word_bounds(points))
    if 0 < len(words) < size:
        return mix(grams(words, len(words)) + np.uint64(len(words)))
    return np.unique(grams(words, size))
