"""Documents in compressed blocks, and keys counted across blocks.

Finding repeated passages takes several looks at every text.  Documents are
therefore packed into blocks of a few megabytes and stored once.  A look at a
block yields many 64-bit keys, which travel as arrays: one row for each block
and range of key values, 8 bytes a key.  The answer for each key is one bit.

A block sends a key once however often it holds it, so a passage that a third of
all documents share costs one key per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import run_dir

BLOCK_BYTES = 2 << 20
# Blocks whose keys meet in one range on average; bounds the memory of a task.
BLOCKS_PER_RANGE = 16
# Answers up to this size in all go to every task, so that documents stay where they are.
SENT_BYTES = 64 << 20
OPTIONS = pa.ipc.IpcWriteOptions(compression="zstd")


@dataclass
class Block:
    """The texts of a block end to end as bytes; text i spans ``ends[i] - sizes[i]`` to ``ends[i]``."""

    rows: pa.RecordBatch
    text: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def read(packed: bytes) -> Block:
        rows = pa.ipc.open_stream(packed).read_next_batch()
        texts = rows["text"]
        ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1).astype(np.int64)
        data = texts.buffers()[2]
        return Block(rows, np.frombuffer(data, np.uint8, ends[-1]) if data and ends[-1] else np.zeros(0, np.uint8),
                     ends[1:], np.diff(ends))


def _pack(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    part, count = TaskContext.get().partitionId(), 0
    for batch in batches:
        texts = pa.array(batch["text"].fill_null(""), pa.string())
        sizes = np.cumsum(np.diff(np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)))
        at = 0
        while at < len(batch):
            upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + block_bytes)))
            # Taking rows copies them, so that a block doesn't carry its batch along.
            rows = batch.set_column(batch.schema.get_field_index("text"), "text", texts).take(pa.array(range(at, min(upto, len(batch)))))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=OPTIONS) as out:
                out.write_batch(rows)
            yield pa.RecordBatch.from_arrays([pa.array([(part << 32) + count]), pa.array([sink.getvalue().to_pybytes()])], ["block", "docs"])
            at, count = upto, count + 1


def stored_blocks(docs: DataFrame, job: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``block, docs`` of all rows of ``docs`` (``doc_id, text`` and what else it has), kept in the shared folder, and the number of key ranges.

    Storing them fixes which documents a block holds, whatever is computed again later.
    """
    path = run_dir(docs.sparkSession, job)
    docs.mapInArrow(lambda batches: _pack(batches, block_bytes), "block bigint, docs binary").write.parquet(path)
    blocks = docs.sparkSession.read.parquet(path)
    return blocks, 1 + blocks.select("block").count() // BLOCKS_PER_RANGE


def range_ends(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of key values ends in the sorted ``keys``."""
    borders = np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64)
    return np.append(np.searchsorted(keys, borders), len(keys))


def answers(keys: np.ndarray, parts: list[dict] | None, ranges: int) -> np.ndarray:
    """For each of ``keys``, whether it is repeated: in this block, or by the answers in another."""
    unique, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated, ends = counts > 1, range_ends(unique, ranges)
    bits = {p["range"]: np.unpackbits(np.frombuffer(p["bits"], np.uint8)).astype(bool) for p in parts or []}
    for r, end in enumerate(ends):
        start = ends[r - 1] if r else 0
        if end > start:
            repeated[start:end] |= bits[r][:end - start]
    return repeated[inverse]


def _shared(group: pa.Table, kind: type) -> pa.Table:
    """Marks the keys of one range that more than one block holds."""
    sent = [np.frombuffer(k.as_py(), kind) for k in group["keys"]]
    keys = np.concatenate(sent)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:]] |= same
    found[order[:-1]] |= same
    bits = [np.packbits(b).tobytes() for b in np.split(found, np.cumsum([len(k) for k in sent])[:-1])]
    return pa.table({"block": group["block"], "range": group["range"], "bits": pa.array(bits, pa.binary())})


def repeated_keys(looks: DataFrame, keys_of: Callable[[dict], np.ndarray], ranges: int, name: str, exact: bool = True) -> DataFrame:
    """``block`` and, in column ``name``, the answers for the keys that ``keys_of`` finds in each row of ``looks``.

    If not ``exact``, half of each key travels, and a few keys more may count as repeated.
    """
    kind = np.uint64 if exact else np.uint32

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                keys = np.unique(keys_of(row))
                ends = np.append(0, range_ends(keys, ranges))
                parts = pa.Array.from_buffers(pa.binary(), ranges, [None, pa.py_buffer((kind().itemsize * ends).astype(np.int32)), pa.py_buffer(keys.astype(kind))])
                sent = pa.RecordBatch.from_arrays(
                    [pa.array(np.full(ranges, row["block"])), pa.array(np.arange(ranges, dtype=np.int32)), parts], ["block", "range", "keys"])
                yield sent.filter(pa.array(np.diff(ends) > 0))
            pa.default_memory_pool().release_unused()

    sent = looks.mapInArrow(send, "block bigint, range int, keys binary")
    found = sent.groupBy("range").applyInArrow(lambda group: _shared(group, kind), "block bigint, range int, bits binary")
    return found.groupBy("block").agg(F.collect_list(F.struct("range", "bits")).alias(name)).checkpoint()


def with_answers(looks: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """``looks`` with column ``name`` of ``found``, the answers for each block; null where a block has none."""
    size = found.agg(F.sum(F.aggregate(name, F.lit(0).cast("bigint"), lambda total, part: total + F.length(part["bits"])))).first()[0]
    return looks.join(F.broadcast(found) if (size or 0) <= SENT_BYTES else found, "block", "left")
