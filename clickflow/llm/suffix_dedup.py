"""Removing byte strings that already occur in an earlier document, by suffix arrays.

Every 50-byte string is represented by the short string in it with the smallest
hash.  Where that one occurs more than once, its surroundings are copied to a
shard chosen by its hash, so equal 50-byte strings always meet in one shard.  Several
shards travel together, since every block sends something to each of them.  A
shard sorts the suffixes of its text by induced sorting; neighbours in that order
that share 50 bytes are copies, and all but those of the smallest document id are
removed.  Surroundings that are equal as a whole are sorted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow.llm.blocks import Block, answers, range_ends, repeated_keys, stored_blocks, with_answers
from clickflow.llm.rolling import Hashes, mixed
from clickflow.llm.sampling import smallest_within
from clickflow.llm.suffixes import shared_prefixes, suffix_order

LENGTH = 50
SHORT = 20
# Several numbers are kept for each byte of a block, so blocks are small.
BLOCK_BYTES = 1 << 20
# Shards of about a megabyte in each range of keys; a block sends the text for all of them in one piece.
SHARDS_PER_RANGE = 12


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions from each start on, ``sizes`` of them."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class Strings:
    """The strings of ``length`` bytes in a block that may be copies."""

    def __init__(self, packed: bytes, length: int):
        self.block, self.length, short = Block.read(packed), length, min(SHORT, length)
        block = self.block
        self.open = spread(block.ends - block.sizes, np.maximum(block.sizes - length + 1, 0))
        hashes = Hashes(block.text).windows(short)
        self.picked = smallest_within(hashes, length - short + 1)[self.open]
        first = np.flatnonzero(np.diff(self.picked, prepend=-1))  # neighbours share a representative
        self.keys = mixed(hashes[self.picked[first]])  # the smallest hashes, spread again over all values
        self.starts, self.counts = self.open[first], np.diff(np.append(first, len(self.open)))

    def narrow(self, parts: list[dict] | None, ranges: int, shards: int) -> np.ndarray:
        """Keeps surroundings of repeated representatives and picks those to send, in shard order; returns where each shard ends.

        Equal surroundings within the block are sent once, for the smallest of
        their documents.  Text that repeats one word over and over has many.
        """
        kept = np.flatnonzero(answers(self.keys, parts, ranges))
        kept = kept[np.argsort(self.keys[kept], kind="stable")]
        keys, self.starts, self.counts = self.keys[kept], self.starts[kept], self.counts[kept]
        ids = self.block.rows["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        owners = ids[np.searchsorted(self.block.ends, self.starts, side="right")]
        whole = Hashes(self.block.text).between(self.starts, self.starts + self.counts + self.length - 1) ^ self.counts.astype(np.uint64)
        order = np.lexsort((owners, whole, keys))
        new = np.append(True, (whole[order[1:]] != whole[order[:-1]]) | (keys[order[1:]] != keys[order[:-1]]))[:len(order)]
        self.sent, self.like = order[new], np.empty(len(order), np.int64)
        self.like[order] = np.cumsum(new) - 1
        self.owners, self.later = owners[self.sent], owners > owners[self.sent][self.like]
        return range_ends(keys[self.sent], shards)

    def removed(self, verdicts: list[dict] | None) -> np.ndarray:
        """Marks the bytes that the strings found to be copies cover."""
        counts = self.counts[self.sent]
        copies, done = np.zeros(counts.sum(), bool), 0
        for v in sorted(verdicts or [], key=lambda v: v["range"]):
            copies[done:done + v["strings"]] = np.unpackbits(np.frombuffer(v["bits"], np.uint8))[:v["strings"]]
            done += v["strings"]
        found = copies[spread((np.cumsum(counts) - counts)[self.like], self.counts)] | np.repeat(self.later, self.counts)
        at = spread(self.starts, self.counts)[found]
        change = np.zeros(len(self.block.text) + 1, np.int64)
        change[at] += 1
        np.subtract.at(change, at + self.length, 1)
        return np.cumsum(change[:-1]) > 0


def earliest(text: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes within the pieces of ``text``, the smallest owner of an equal one."""
    ends = np.cumsum(sizes)
    joined = np.zeros(len(text) + len(sizes) + 1, np.int64)
    joined[spread(ends - sizes + np.arange(len(sizes)), sizes)] = text.astype(np.int64) + 2
    joined[ends + np.arange(len(sizes))] = 1
    order = suffix_order(joined, length)
    whole, owner = np.zeros(len(joined), bool), np.zeros(len(joined), owners.dtype)
    at = spread(ends - sizes + np.arange(len(sizes)), sizes - length + 1)
    whole[at], owner[at] = True, np.repeat(owners, sizes - length + 1)
    order = order[whole[order]]
    groups = np.flatnonzero(np.append(True, ~shared_prefixes(joined, order, length)))
    least = np.minimum.reduceat(owner[order], groups)
    owner[order] = np.repeat(least, np.diff(np.append(groups, len(order))))
    return owner[at]


def copied(text: np.ndarray, size: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Marks the strings of ``length`` bytes within the surroundings in ``text`` that an equal one with a smaller owner precedes."""
    ends = np.cumsum(size)
    hashes = Hashes(text).between(ends - size, ends) ^ size.astype(np.uint64)
    # Equal surroundings are sorted once, for the smallest of their documents.
    order = np.lexsort((owners, hashes))
    new = np.append(True, hashes[order[1:]] != hashes[order[:-1]])
    once, which = order[new], np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    found = earliest(text[spread(ends[once] - size[once], size[once])], size[once], owners[once], length)
    strings = size - length + 1
    begin = np.cumsum(strings[once]) - strings[once]
    return found[spread(begin[which], strings)] < np.repeat(owners, strings)


def _judge(length: int):
    def judge(pieces: pa.Table) -> pa.Table:
        rows = pieces.to_pylist()
        sizes = [np.frombuffer(r["sizes"], np.int32).astype(np.int64) for r in rows]
        owners = np.concatenate([np.frombuffer(r["owners"], np.int64) for r in rows])
        text = np.concatenate([np.frombuffer(pa.decompress(r["text"], int(s.sum()), "zstd"), np.uint8) for r, s in zip(rows, sizes)])
        size, parts = np.concatenate(sizes), np.concatenate([np.frombuffer(r["parts"], np.int32) for r in rows])
        shard = np.repeat(np.arange(len(parts)) % SHARDS_PER_RANGE, parts)
        strings = size - length + 1
        begin, first = np.cumsum(size) - size, np.cumsum(strings) - strings
        copies = np.zeros(strings.sum(), bool)
        for own in (np.flatnonzero(shard == k) for k in range(SHARDS_PER_RANGE)):
            if len(own):
                copies[spread(first[own], strings[own])] = copied(text[spread(begin[own], size[own])], size[own], owners[own], length)
        counts = np.array([(s - length + 1).sum() for s in sizes])
        bits = [np.packbits(b).tobytes() for b in np.split(copies, np.cumsum(counts)[:-1])]
        pa.default_memory_pool().release_unused()
        return pa.table({"block": pieces["block"], "range": pieces["range"], "bits": pa.array(bits, pa.binary()), "strings": pa.array(counts, pa.int32())})

    return judge


def without_earlier_strings(docs: DataFrame, length: int = LENGTH, carried: list[str] | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, text`` of each row of ``docs`` without strings of earlier documents.

    A byte goes if a string of ``length`` bytes around it also occurs in a row
    with a smaller ``doc_id`` (an integer; null counts as the smallest).
    Strings are judged on the texts as given.  ``text`` is binary, since a cut
    may fall within a character; ``n_spans`` counts the cuts.  A null text
    counts as empty, rows with equal ids leave each other alone, and columns
    beside ``doc_id`` and ``text`` are ignored, but those named in ``carried``
    come back in the struct ``row``.
    """
    kept = [F.struct(*carried).alias("row")] if carried else []
    blocks, ranges = stored_blocks(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *kept), "suffix-dedup", BLOCK_BYTES)
    shards = ranges * SHARDS_PER_RANGE
    seen = repeated_keys(blocks, lambda row: Strings(row["docs"], length).keys, ranges, "seen", exact=False)
    looks = with_answers(blocks, seen, "seen")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                strings = Strings(row["docs"], length)
                ends, block = np.append(0, strings.narrow(row["seen"], ranges, shards)), strings.block
                parts, borders = np.diff(ends).astype(np.int32).reshape(ranges, SHARDS_PER_RANGE), ends[::SHARDS_PER_RANGE]
                out = []
                for r in np.flatnonzero(np.diff(borders)):
                    some = slice(borders[r], borders[r + 1])
                    starts, sizes = strings.starts[strings.sent[some]], strings.counts[strings.sent[some]] + length - 1
                    text = pa.compress(block.text[spread(starts, sizes)].tobytes(), "zstd", asbytes=True)
                    out.append((row["block"], int(r), parts[r].tobytes(), strings.owners[some].tobytes(), sizes.astype(np.int32).tobytes(), text))
                yield pa.RecordBatch.from_pylist([dict(zip(PIECES.names, o)) for o in out], PIECES)

    found = looks.mapInArrow(send, "block bigint, range int, parts binary, owners binary, sizes binary, text binary").groupBy("range").applyInArrow(
        _judge(length), "block bigint, range int, bits binary, strings int")
    verdicts = found.groupBy("block").agg(F.collect_list(F.struct("range", "bits", "strings")).alias("copies")).checkpoint()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                strings = Strings(row["docs"], length)
                strings.narrow(row["seen"], ranges, shards)
                gone, block = strings.removed(row["copies"]), strings.block
                n_removed, n_spans, texts = [], [], []
                for start, end in zip(block.ends - block.sizes, block.ends):
                    own = gone[start:end]
                    n_removed.append(int(own.sum()))
                    n_spans.append(int((own & ~np.append(False, own[:-1])).sum()) if n_removed[-1] else 0)
                    texts.append(block.text[start:end][~own].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [block.rows["doc_id"], pa.array(block.sizes), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()),
                     pa.array(texts, pa.binary()), *([block.rows["row"]] if carried else [])], names)

    schema = StructType.fromDDL("doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, text binary")
    if kept:
        schema = schema.add("row", docs.select(*kept).schema["row"].dataType)
    names = schema.names
    return with_answers(looks, verdicts, "copies").mapInArrow(remove, schema)


PIECES = pa.schema([("block", pa.int64()), ("range", pa.int32()), ("parts", pa.binary()),
                    ("owners", pa.binary()), ("sizes", pa.binary()), ("text", pa.binary())])


def whole_characters(text: Column) -> Column:
    """Binary text as a string, without the characters that a cut has split."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([None if x is None else x.decode("utf-8", "ignore") for x in rows.to_pylist()], pa.string())

    return decode(text)
