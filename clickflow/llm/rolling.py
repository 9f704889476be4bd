"""Hashes of every window of a sequence, in a few array operations.

The hash of a window is the polynomial of its values modulo 2**64, read off one
running sum, so equal windows hash alike wherever they begin.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
STEP = 1 << 12


def _first_powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Powers:
    """Powers of ``base`` modulo 2**64, each the product of one from a table of the first ``STEP`` and one of their multiples."""

    def __init__(self, base: int):
        self.low, self.leap = _first_powers(base, STEP), pow(base, STEP, 1 << 64)

    def upto(self, n: int) -> np.ndarray:
        """The first ``n`` powers."""
        return np.multiply.outer(_first_powers(self.leap, -(-n // STEP)), self.low).ravel()[:n]

    def at(self, exponents: np.ndarray) -> np.ndarray:
        high = _first_powers(self.leap, int(exponents.max(initial=0)) // STEP + 1)
        return self.low[exponents % STEP] * high[exponents // STEP]


POWERS, INVERSES = Powers(BASE), Powers(pow(BASE, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values that makes every bit depend on all."""
    x = values ^ (values >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


SCRAMBLED = mixed(np.arange(1, 257, dtype=np.uint64))


class Hashes:
    """Window hashes over ``values``: bytes, or 64-bit numbers that are scrambled already."""

    def __init__(self, values: np.ndarray):
        self.upto = np.zeros(len(values) + 1, np.uint64)
        terms = SCRAMBLED[values] if values.dtype == np.uint8 else values
        np.cumsum(terms * POWERS.upto(len(values)), out=self.upto[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the windows from ``start`` up to and without ``end``."""
        return mixed((self.upto[end] - self.upto[start]) * INVERSES.at(start))

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all windows of ``size`` values, in order."""
        n = max(0, len(self.upto) - size)
        return mixed((self.upto[size:] - self.upto[:n]) * INVERSES.upto(n)) if n else np.zeros(0, np.uint64)
