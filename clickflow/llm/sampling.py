"""Picking the same few positions wherever a passage occurs."""

from __future__ import annotations

import numpy as np


def smallest_within(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` neighbouring hashes, the position of the smallest one.

    Equal runs pick the same place, so comparing the picked positions finds all
    equal runs with about ``2 / (width + 1)`` of the positions.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    # The position takes the place of the low half, which makes the leftmost of equal hashes the smallest.
    low = np.uint64((1 << 32) - 1)
    best = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    if size < width:
        best = np.minimum(best[:n], best[width - size:width - size + n])
    return (best[:n] & low).astype(np.int64)
