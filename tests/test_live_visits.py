"""Live visits from records in any order and any batches, against a plain loop.  All records are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickflow.streaming.sinks import run_available
from clickflow.streaming.visits import follow_visits, live_user_visits, visit_table

T0 = dt.datetime(2026, 3, 2, 8)
SCHEMA = "key binary, timestamp timestamp"
GAP = dt.timedelta(minutes=30)


def expected(records: list[tuple]) -> set:
    latest = max(t for _, t in records)
    found = []
    for key, t in sorted((k.decode("utf-8", "replace"), t) for k, t in records if k is not None):
        if found and found[-1][0] == key and t - found[-1][2] <= GAP:
            found[-1][2:] = [t, found[-1][3] + 1]
        else:
            found.append([key, t, t, 1])
    return {(*v, latest - v[2] > GAP) for v in found}


@pytest.mark.parametrize("seed, per_batch", [(0, 1), (1, 3)])
def test_visits_do_not_depend_on_order_or_batches(spark, scratch, seed, per_batch):
    rng = random.Random(seed)
    times = [T0 + dt.timedelta(seconds=rng.choice([0, 0, 1]) + 900 * rng.randrange(60)) for _ in range(120)]
    records = [(rng.choice([b"u1", b"u1", b"u2", b"u\xff", None]), t) for t in times]
    seen = []
    for part in (records[:50], records[50:90], records[90:]):  # the job stops after each part and starts again
        for i in range(0, len(part), 20):
            spark.createDataFrame(part[i:i + 20], SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        seen += part
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", per_batch).parquet(f"{scratch}/in")
        run_available(follow_visits(stream, f"{scratch}/out"))
        found = [tuple(r) for r in visit_table(spark, f"{scratch}/out").collect()]
        assert len(found) == len(set(found)) and set(found) == expected(seen)


def test_closed_visits_leave_the_state(spark, scratch):
    for seconds in (0, 1800, 10_000):
        spark.createDataFrame([(b"u", T0 + dt.timedelta(seconds=seconds))], SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in")
        run_available(follow_visits(stream, f"{scratch}/out"))
    states = spark.read.parquet(f"{scratch}/out/open").where("key is not null").collect()
    assert sorted((r.batch, r.records) for r in states) == [(0, 1), (1, 2), (2, 1)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_visits_of_the_message_log(spark, data_root, tables):
    rows = pq.read_table(Path(data_root / tables / "kafka_messages.parquet")).to_pylist()
    found = {tuple(r) for r in live_user_visits(spark, str(data_root / tables)).collect()}
    assert found == expected([(r["key"], r["timestamp"].replace(tzinfo=None)) for r in rows])
