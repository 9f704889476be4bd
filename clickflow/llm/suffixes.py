"""Suffix arrays by induced sorting, as array operations.

A suffix is smaller or larger than the one after it.  Where a smaller one follows
a larger one stands a leftmost smaller suffix.  Once these are sorted, one scan
over the first characters upwards places all larger suffixes and one downwards
all smaller ones.  The leftmost smaller suffixes are sorted in the same way by
their text up to the next one, then recursively by twice as many of these pieces.
"""

from __future__ import annotations

import numpy as np

from clickflow.llm.rolling import Hashes, mixed


def smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """Marks suffixes smaller than the next one; the last character is the smallest and counts as smaller."""
    rises = np.append(text[:-1] < text[1:], True)
    differs = np.append(text[:-1] != text[1:], True)
    at = np.where(differs, np.arange(len(text)), len(text))
    return rises[np.minimum.accumulate(at[::-1])[::-1]]  # equal characters are like the first different one after them


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, alphabet: int) -> np.ndarray:
    """Positions of all suffixes in order, from the leftmost smaller ones in order."""
    def place(found: np.ndarray, kind: bool, into: list[list[np.ndarray]]) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        if len(before):
            chars = text[before]
            before = before[np.argsort(chars, kind="stable")]
            ends = np.cumsum(np.bincount(chars))
            for c in np.flatnonzero(np.bincount(chars)):
                into[c].append(before[ends[c - 1] if c else 0:ends[c]])

    def scan(parts: list[np.ndarray], kind: bool, into: list[list[np.ndarray]]) -> None:
        done = 0
        while done < len(parts):  # placing adds more parts where a character repeats
            found, done = np.concatenate(parts[done:]), len(parts)
            place(found, kind, into)

    first = text[leftmost]
    leftmost = leftmost[np.argsort(first, kind="stable")]
    ends = np.cumsum(np.bincount(first, minlength=alphabet))
    larger, lesser = [[] for _ in range(alphabet)], [[] for _ in range(alphabet)]
    for c in range(alphabet):
        scan(larger[c], False, larger)
        place(leftmost[ends[c - 1] if c else 0:ends[c]], False, larger)
    for c in reversed(range(alphabet)):
        scan(lesser[c], True, lesser)
        if larger[c]:
            place(np.concatenate(larger[c])[::-1], True, lesser)
    parts = [p for c in range(alphabet) for p in [*larger[c], *(x[::-1] for x in reversed(lesser[c]))]]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def sort_names(names: np.ndarray, step: int, enough: int) -> np.ndarray:
    """Ranks of all suffixes of ``names`` by their first ``enough`` names, given ranks by the first ``step``."""
    if step >= enough or len(names) == names.max(initial=-1) + 1:
        return names
    later = np.append(names[step:] + 1, np.zeros(min(step, len(names)), np.int64))
    _, longer = np.unique(names * (len(names) + 2) + later, return_inverse=True)
    return sort_names(longer, 2 * step, enough)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the suffixes of ``text`` in the order of their first ``depth`` characters.

    ``text`` holds small positive integers and ends with its only 0.
    """
    text = text.astype(np.uint16)
    alphabet, smaller = int(text.max()) + 1, smaller_suffixes(text)
    is_leftmost = smaller.copy()
    is_leftmost[0] = False
    is_leftmost[1:] &= ~smaller[:-1]
    leftmost = np.flatnonzero(is_leftmost)
    if len(leftmost) > 1:
        order = induce(text, smaller, leftmost, alphabet)
        order = np.append(len(text) - 1, order[is_leftmost[order]])
        # Pieces reach up to and including the first character of the next one.
        until = np.minimum(leftmost[np.minimum(np.searchsorted(leftmost, order) + 1, len(leftmost) - 1)] + 1, len(text))
        hashes = Hashes(mixed(text.astype(np.uint64) + np.uint64(1))).between(order, np.maximum(until, order + 1))
        names = np.zeros(len(text), np.int64)
        names[order] = np.cumsum(np.append(False, (hashes[1:] != hashes[:-1]) | (np.diff(until - order) != 0)))
        leftmost = leftmost[np.argsort(sort_names(names[leftmost], 1, depth), kind="stable")]
    return induce(text, smaller, leftmost, alphabet)


def shared_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each position in ``order`` after the first, whether its suffix shares ``length`` characters with the one before."""
    hashes = Hashes(mixed(text.astype(np.uint64) + np.uint64(1))).between(order, order + length)
    return hashes[1:] == hashes[:-1]
