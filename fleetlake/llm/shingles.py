"""Hashes of word n-grams, computed for many texts at once with NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_U = np.uint64
#: Bytes after lower-casing A-Z, plus one; zero between words.
_VALUE = np.array([0 if b in b" \t\n\v\f\r" else (b | 32 if 65 <= b <= 90 else b) + 1 for b in range(256)], np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. n-1`` modulo 2**64, kept for later calls."""
    if len(_powers.get(base, ())) < n:
        size = 1 << max(n - 1, 1).bit_length()
        factors = np.full(size, base, _U)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def shingle_sets(texts: Sequence[str | None], words: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``words``-grams.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with
    fewer words has one hash, of all of them; without any word, none.
    """
    data = [(t or "").encode() for t in texts]
    value = _VALUE[np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)]
    inside = value != 0
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    summed = np.cumsum(value * _power(_BASE, len(value)))
    word = mixed((summed[end - 1] - summed[start - 1]) * _power(_INVERSE, len(value))[start])
    bounds = np.searchsorted(start, np.cumsum([1, *(len(d) + 1 for d in data)]))
    grams = np.zeros(max(len(word) - words + 1, 0), _U)
    for i in range(words):
        grams += word[i : i + len(grams)] * _U(2 * i + 3)
        grams = mixed(grams)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= words:
            found.append(np.unique(grams[a : b - words + 1]))
        else:
            whole = np.full(min(b - a, 1), b - a, _U)
            for w in word[a:b]:
                whole = mixed(whole * _U(3) + w)
            found.append(whole)
    return found
