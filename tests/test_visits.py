"""Visits over sorted partitions, against a plain loop."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clickflow.operators.visits import with_visits
from clickflow.plans.visits import page_moves, retention, visits_by_source

T0 = dt.datetime(2026, 3, 1)
SCHEMA = "client string, at timestamp, n bigint, page string"


def expected(rows: list[tuple], gap: int = 1800) -> list[tuple]:
    found, last = [], None
    for client, at, n, page in sorted(r for r in rows if r[0] is not None and r[1] is not None):
        if last and last[0] == client and (at - last[1]).total_seconds() <= gap:
            start, position, previous = last[2], last[3] + 1, last[4]
        else:
            start, position, previous = at, 1, None
        found.append((client, at, n, page, start, position, previous))
        last = client, at, start, position, page
    return found


@pytest.mark.parametrize("clients, batch", [(1, 10_000), (3, 7), (200, 50)])
def test_visits_span_partitions_and_batches(spark, clients, batch):
    rng = random.Random(clients)
    rows = [(f"c{rng.randrange(clients)}", T0 + dt.timedelta(seconds=rng.choice([0, 1, 1800, 1801]) + 1200 * rng.randrange(900)), n,
             rng.choice(["/", "/a", None])) for n in range(2000)]
    rows += [(None, T0, 1, "/"), ("c0", None, 2, "/")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = with_visits(spark.createDataFrame(rows, SCHEMA), "client", "at", ["n"], "page")
        assert found.rdd.getNumPartitions() > 1
        assert sorted(found.collect(), key=lambda r: (r[0], r[1], r[2])) == expected(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_one_visit_longer_than_a_partition(spark):
    # Every hit follows the one before within the gap, so the visit runs through all partitions.
    rows = [("c", T0 + dt.timedelta(seconds=60 * n), n, f"/{n}") for n in range(4000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = with_visits(spark.createDataFrame(rows, SCHEMA), "client", "at", ["n"])
        assert found.rdd.getNumPartitions() > 2
        assert {(r.visit_start, r.position - r.n) for r in found.collect()} == {(T0, 1)}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_events(spark):
    assert with_visits(spark.createDataFrame([], SCHEMA), "client", "at", ["n"], "page").collect() == []


@pytest.fixture()
def lines(spark):
    """Two visits of one client and one of another, made up for the test; one line is stored twice, one is malformed."""
    hits = [("1.1.1.1", "10:00:00 +0000", "/a", ' "-" "x"'), ("1.1.1.1", "10:30:00 +0000", "/a", ' "http://r/" "x"'), ("1.1.1.1", "11:00:01 +0000", "/b", ""),
            ("2.2.2.2", "23:30:00 -0500", "/b", ""), ("2.2.2.2", "23:30:00 -0500", "", "")]
    rows = [("web", "f", n, f'{ip} - - [01/Mar/2026:{at}] "GET {page} H" 200 5{rest}') for n, (ip, at, page, rest) in enumerate(hits)]
    return spark.createDataFrame(rows + rows[:1], "server string, file_name string, line_no bigint, line string")


def test_moves_entries_and_exits(lines):
    assert sorted(map(repr, map(tuple, page_moves(lines).collect()))) == sorted(map(repr, [
        (None, "/a", 1), ("/a", "/a", 1), ("/a", None, 1), (None, "/b", 2), ("/b", None, 2)]))


def test_sources_and_returning_visitors(lines):
    assert {tuple(r) for r in visits_by_source(lines).collect()} == {("-", 1, 2, 0), (None, 2, 2, 2)}
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert {tuple(r) for r in retention(lines).collect()} == {(first, first, 1), (second, second, 1)}
