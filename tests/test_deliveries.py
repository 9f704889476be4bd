"""Tables kept current from input that arrives bit by bit.  The log lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import time

import pytest

from clickflow.plans.visitors import take_delivery, visitor_table
from clickflow.streaming.intake import LINE_SCHEMA, intake_totals, run_until, start_intake

T0 = dt.datetime(2026, 3, 2, 8)
SCHEMA = "server string, file_name string, line_no bigint, line string"


def log_lines() -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for n in rng.sample(range(100_000), 300):
        at = T0 + dt.timedelta(seconds=rng.randrange(10**6))
        line = f'10.0.0.{rng.randrange(9)} - - [{at:%d/%b/%Y:%H:%M:%S} +0100] "GET / H" 200 5'
        rows.append(("web", f"f{rng.randrange(2)}", n, line if n % 10 else line + " "))
    return rows


def visitors_of(rows: list[tuple]) -> dict:
    found = {}
    for _, _, _, line in {r[1:3]: r for r in rows}.values():
        if not line.endswith(" "):
            at = dt.datetime.strptime(line[line.index("[") + 1:line.index(" +0100")], "%d/%b/%Y:%H:%M:%S") - dt.timedelta(hours=1)
            first, last, hits = found.get(client := line.split()[0], (at, at, 0))
            found[client] = min(first, at), max(last, at), hits + 1
    return found


@pytest.mark.parametrize("seed", range(2))
def test_visitors_do_not_depend_on_the_deliveries(spark, scratch, seed):
    rng, rows = random.Random(seed), log_lines()
    assert visitor_table(spark, scratch).collect() == []
    deliveries = [rng.sample(rows, 150), rows[:100], [], rows[:100], rows + rows[:50]]
    rng.shuffle(deliveries)
    seen = []
    for delivery in deliveries:
        take_delivery(spark.createDataFrame(delivery, SCHEMA), scratch)
        seen += delivery
        assert {r.client_ip: tuple(r)[1:] for r in visitor_table(spark, scratch).collect()} == visitors_of(seen)


def test_a_failed_delivery_leaves_the_table_alone(spark, scratch, monkeypatch):
    rows = log_lines()
    take_delivery(spark.createDataFrame(rows[:100], SCHEMA), scratch)

    def fail(*_):
        raise OSError("the shared folder is full")

    monkeypatch.setattr("clickflow.plans.visitors.finish_run", fail)
    with pytest.raises(OSError):
        take_delivery(spark.createDataFrame(rows, SCHEMA), scratch)
    monkeypatch.undo()
    assert {r.client_ip: tuple(r)[1:] for r in visitor_table(spark, scratch).collect()} == visitors_of(rows[:100])
    take_delivery(spark.createDataFrame(rows, SCHEMA), scratch)
    assert {r.client_ip: tuple(r)[1:] for r in visitor_table(spark, scratch).collect()} == visitors_of(rows)


@pytest.mark.parametrize("interval, max_files", [("1 second", 1), ("2 seconds", 50)])
def test_intake_runs_until_told_and_goes_on_after_a_restart(spark, scratch, interval, max_files):
    def deliver(*rows: tuple[int, str]) -> None:
        data = [(T0 + dt.timedelta(seconds=s), v) for s, v in rows]
        spark.createDataFrame(data, LINE_SCHEMA).repartition(2).write.mode("append").parquet(f"{scratch}/in")

    def totals() -> set:
        return {((r.minute - T0).total_seconds(), r.lines, r.words) for r in intake_totals(spark, f"{scratch}/out").collect()}

    deliver((0, "a b"), (59, " "), (60, ""))
    service = start_intake(spark, f"{scratch}/in", f"{scratch}/out", interval, max_files)
    service.processAllAvailable()
    assert totals() == {(0, 2, 2), (60, 1, 1)}
    deliver((300, "x"), (1, "late  line"), (1, "late  line"))  # arrives while the service runs
    asked = []

    def told() -> bool:
        asked.append(time.monotonic())
        return totals() == {(0, 4, 8), (60, 1, 1), (300, 1, 1)}

    run_until(service, told, 0.2)
    assert not service.isActive and len(asked) > 1
    deliver((61, "after the stop"))
    again = start_intake(spark, f"{scratch}/in", f"{scratch}/out", interval, max_files)
    run_until(again, lambda: again.processAllAvailable() is None)
    assert totals() == {(0, 4, 8), (60, 2, 4), (300, 1, 1)}
