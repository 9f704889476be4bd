"""Split each key's events into visits wherever the time between two events is too long.

Events are range-sorted by key and time once, so one key (a crawler) may span many
partitions.  Each partition is read in order with the running state of a visit in hand:
its start, its number of events so far and the last event.  A first pass gives the
state at the end of each partition, one row each; from these follows the state in which every
partition begins, and the second pass fills in the visits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from clickflow.session import shared_dir


@dataclass(frozen=True)
class Visit:
    """A visit up to its latest event; times are in microseconds."""

    key: str
    last: int
    start: int
    events: int
    value: str | None

    def goes_on(self, key: str, time: int, gap: int) -> bool:
        return key == self.key and time - self.last <= gap


def _numbered(batch: pa.RecordBatch, before: Visit | None, key: str, time: str, value: str, gap: int) -> tuple[Visit, list[pa.Array]]:
    """The visit at the end of ``batch``, and start, position and previous value of each event."""
    keys, values = batch[key], batch[value]
    times = batch[time].cast(pa.int64()).to_numpy()
    begins = np.ones(len(batch), bool)
    begins[1:] = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False) | (np.diff(times) > gap)
    begins[0] = before is None or not before.goes_on(keys[0].as_py(), int(times[0]), gap)
    rows = np.arange(len(batch))
    first = np.maximum.accumulate(np.where(begins, rows, -1))
    starts, positions = times[first], rows - first + 1
    if before is not None:
        starts = np.where(first < 0, before.start, starts)
        positions = np.where(first < 0, rows + 1 + before.events, positions)
    previous = pa.concat_arrays([pa.array([before.value if before else None], values.type), values[:-1]])
    previous = pc.if_else(pa.array(begins), pa.scalar(None, values.type), previous)
    end = Visit(keys[-1].as_py(), int(times[-1]), int(starts[-1]), int(positions[-1]), values[-1].as_py())
    return end, [pa.array(starts).cast(batch[time].type), pa.array(positions), previous]


def with_visits(events: DataFrame, key: str, time: str, ties: list[str], value: str | None = None, gap_seconds: int = 1800) -> DataFrame:
    """``events`` with ``visit_start``, ``position`` (from 1) and ``previous``, the ``value`` of the event before in the same visit.

    A visit of a ``key`` begins with its first event and with each one more than ``gap_seconds`` after the
    one before, in order of ``time`` and then ``ties``.  ``key`` is a string, ``time`` a timestamp and ``value`` a string
    (by default the key); events without key or time are left out.
    """
    value = value or key
    shared_dir(events.sparkSession)
    ordered = events.dropna(subset=[key, time]).orderBy(key, time, *ties).checkpoint()
    gap = gap_seconds * 1_000_000

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = visit = None
        for batch in filter(len, batches):
            first = first or (batch[key][0].as_py(), batch[time].cast(pa.int64())[0].as_py())
            visit, _ = _numbered(batch, visit, key, time, value, gap)
        if visit:
            row = {"part": TaskContext.get().partitionId(), "first_key": first[0], "first_time": first[1], **vars(visit)}
            yield pa.RecordBatch.from_pylist([row], schema=to_arrow_schema(schema))

    schema = T.StructType.fromDDL(
        "part bigint, first_key string, first_time bigint, key string, last bigint, start bigint, events bigint, value string")
    entered, visit = {}, None
    for row in ordered.select(*{key, time, value}).mapInArrow(ends, schema).orderBy("part").collect():  # one row a partition
        entered[row.part] = visit
        end = Visit(row.key, row.last, row.start, row.events, row.value)
        whole = row.start == row.first_time and row.key == row.first_key  # the last visit is also the first one here
        if visit and whole and visit.goes_on(row.first_key, row.first_time, gap):
            end = replace(end, start=visit.start, events=visit.events + end.events)
        visit = end

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visit = entered.get(TaskContext.get().partitionId())
        for batch in filter(len, batches):
            visit, found = _numbered(batch, visit, key, time, value, gap)
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names)

    names = [*ordered.columns, "visit_start", "position", "previous"]
    fields = [*ordered.schema.fields, T.StructField("visit_start", ordered.schema[time].dataType), T.StructField("position", T.LongType()),
              T.StructField("previous", ordered.schema[value].dataType)]
    return ordered.mapInArrow(number, T.StructType(fields))
