"""Vectorised hashes of substrings and words of UTF-8 texts, equal on every machine.

The hash of a substring is a polynomial of its bytes modulo 2**64, read off prefix
sums, so any number of substrings of any length costs one array operation. It is
not meant to withstand texts built to collide.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C13)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.Generator(np.random.PCG64(12)).integers(1, 1 << 63, 256, np.uint64)
LOWER = np.arange(256)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if n <= 1 << 24:
            _powers[int(base)] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class Prefixes:
    """Prefix sums of one byte string; ``lower`` hashes A-Z as a-z."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        values = BYTE_VALUES[LOWER] if lower else BYTE_VALUES
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _power(BASE, len(data)), dtype=np.uint64, out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from ``start`` up to, not including, ``end``."""
        raw = (self.sums[end] - self.sums[start]) * _power(INVERSE, len(self.sums))[start]
        return mix(raw + (end - start).astype(np.uint64))


def as_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes other than ASCII white space."""
    inside = np.concatenate(([False], ~SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def exact_word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash per word, for counting equal words.

    Eight bytes at a time are mixed before they are summed. The polynomial of ``Prefixes`` maps
    some words of 1,024 letters or more to one value, for instance the Thue-Morse words.
    """
    pieces = (end - start + 7) // 8
    first = np.cumsum(pieces) - pieces
    number = np.arange(pieces.sum()) - np.repeat(first, pieces)
    at = np.repeat(start, pieces) + 8 * number
    unused = 8 - np.minimum(np.repeat(end, pieces) - at, 8)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[at]
    eights &= ~np.uint64(0) >> (8 * unused).astype(np.uint64)
    mixed = mix(eights + (number + 1).astype(np.uint64) * BASE)
    return mix(np.add.reduceat(mixed, first) + (end - start).astype(np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, ignoring the case of A-Z."""
    data = as_bytes(text)
    start, end = word_bounds(data)
    return Prefixes(data, lower=True).hashes(start, end) if len(start) else np.empty(0, np.uint64)


def occurrence_labelled(values: np.ndarray) -> np.ndarray:
    """Make repeated values differ by their occurrence number, so that all are distinct."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(values) else np.empty(0, bool)
    if first.all():
        return values
    place = np.arange(len(values))
    number = np.empty(len(values), np.uint64)
    number[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return np.where(number > 0, mix(values + number * BASE), values)
