"""Removing passages of words that occur more than once.

Level-wise doubling finds all repeated windows of a given length.  The first
level looks at short windows.  Only where these are repeated are windows of
twice the length looked at, and so on up to the full length or until nothing is
left.  On the levels below the full length, each window is represented by its
shorter window with the smallest hash: a repeated window has a repeated
representative, so none is lost, and few keys are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickflow.llm.blocks import Block, answers, repeated_keys, stored_blocks, with_answers
from clickflow.llm.rolling import Hashes, mixed
from clickflow.llm.sampling import smallest_within
from clickflow.llm.words import word_spans

WINDOW = 35
FIRST_LEVEL = 9


def levels(window: int, first: int = FIRST_LEVEL) -> list[int]:
    """Window lengths from short to full, each at most twice the one before."""
    sizes = [window]
    while sizes[0] > first:
        sizes.insert(0, (sizes[0] + 1) // 2)
    return sizes


class Words:
    """The words of a block and, level by level, the windows that may be repeated."""

    def __init__(self, packed: bytes, window: int):
        self.block, self.window = Block.read(packed), window
        starts, stops, self.counts = word_spans(self.block.text, self.block.ends, self.block.sizes)
        self.hashes = Hashes(Hashes(self.block.text).between(starts, stops))
        # Windows lie within one text.
        last = np.repeat(np.cumsum(self.counts), self.counts)
        self.open = np.flatnonzero(np.arange(len(starts)) + window <= last)

    def keys(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys to compare at this level, and for each open window the position of its key."""
        hashes = self.hashes.windows(size)
        if size == self.window:
            return hashes[self.open], np.arange(len(self.open))
        picked, which = np.unique(smallest_within(hashes, self.window - size + 1)[self.open], return_inverse=True)
        return mixed(hashes[picked]), which  # the smallest hashes, spread again over all values

    def narrow(self, size: int, parts: list[dict] | None, ranges: int) -> None:
        """Keeps the windows whose key is repeated."""
        keys, which = self.keys(size)
        self.open = self.open[answers(keys, parts, ranges)[which]]

    def covered(self) -> np.ndarray:
        """Marks the words that the open windows cover."""
        change = np.zeros(self.counts.sum() + 1, np.int64)
        change[self.open] += 1
        np.subtract.at(change, self.open + self.window, 1)
        return np.cumsum(change[:-1]) > 0


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of each row of ``docs`` without its repeated passages.

    A word goes if a window of ``window`` words around it also occurs elsewhere,
    in the same or another row; every occurrence goes, and windows are judged
    on the texts as given.  ``text`` holds the words left, joined by single spaces.

    Rows are texts of their own, repeated ids included; a null text counts as
    empty, texts shorter than a window are kept, and columns beside ``doc_id``
    and ``text`` are ignored.  Windows are compared by 64-bit hashes.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks, ranges = stored_blocks(docs.select("doc_id", "text"), "substring-dedup")
    sizes, looks = levels(window), blocks

    def narrowed(row: dict, upto: int) -> Words:
        words = Words(row["docs"], window)
        for level in range(upto):
            words.narrow(sizes[level], row[f"level_{level}"], ranges)
        return words

    for level, size in enumerate(sizes):
        found = repeated_keys(looks, lambda row, n=level, s=size: narrowed(row, n).keys(s)[0], ranges, f"level_{level}")
        looks = with_answers(looks, found, f"level_{level}")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                words = narrowed(batch.slice(i, 1).to_pylist()[0], len(sizes))
                gone, ends, texts = words.covered(), np.cumsum(words.counts), []
                removed = np.diff(np.append(0, np.append(0, np.cumsum(gone))[ends]))
                data = words.block.text.tobytes()
                for end, size, last, n, r in zip(words.block.ends, words.block.sizes, ends, words.counts, removed):
                    kept = data[end - size:end].split()
                    texts.append(b" ".join(compress(kept, ~gone[last - n:last]) if r else kept))
                yield pa.RecordBatch.from_arrays(
                    [words.block.rows["doc_id"], pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return looks.mapInArrow(remove, f"doc_id {id_type}, n_words bigint, n_removed bigint, text string")
