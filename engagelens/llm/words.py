"""Words of many texts at once, as 64-bit fingerprints, straight from their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z to a-z; bytes of other letters stay as they are
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """The value of each byte inside a word, after lower-casing A-Z; 0 for bytes that end a word."""
    inside = np.zeros(256, bool)
    for first, last in ranges:
        inside[first:last + 1] = True
    return np.where(inside[_FOLD], _BYTE_VALUES[_FOLD], np.uint64(0))


#: Everything but ASCII white space.
SPACED = byte_class((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))
#: Digits, letters a-z (of either case) and every character beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    """Powers of an odd number modulo 2^64, and of its inverse, for n positions."""
    global _powers, _inverses
    if len(_powers) < n:
        inverse = np.uint64(pow(int(_ODD), -1, 2**64))
        _powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, _ODD))))
        _inverses = np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, inverse))))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def fingerprints(data: np.ndarray, ends: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words of concatenated texts, and the n + 1 offsets of each text's words.

    ``data`` and ``ends`` are as :func:`.common.utf8` gives them. A word never goes on into the
    next text.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    _grow(n)
    values = kind[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[:-1][np.diff(ends) > 0]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    values *= _powers[:n]
    words = np.add.reduceat(values, starts) * _inverses[starts]
    return mix(words), np.searchsorted(starts, ends)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the ``length`` words from each position on (positions near the end fall off)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, length):
        out *= _ODD
        out += words[k:k + n]
    return mix(out)


def ranges(data: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Fingerprints of byte ranges of one text buffer; equal bytes give equal values wherever they stand."""
    _grow(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[:len(data)], out=sums[1:])
    return mix((sums[stop] - sums[first]) * _inverses[first])
