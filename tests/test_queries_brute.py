"""Jobs without reference SQL, checked against brute-force answers in Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickflow.plans import access_log
from clickflow.streaming import access, kafka, wordcounts
from tests.compare import duck


@pytest.fixture(params=["sf0.001", "odd"])
def table_dir(request, data_root) -> str:
    """The smallest scale and the odd-rows copy (repeated rows, null keys and values)."""
    folder = data_root / request.param
    if not folder.exists():
        pytest.skip(f"no {request.param} tables")
    return str(folder)


def _table(base: str, name: str):
    return pq.read_table(Path(base) / f"{name}.parquet").to_pylist()


def _tokens(value: str) -> list[str]:
    stripped = value.rstrip(" ")
    if stripped == "" and value != "":
        return []
    return stripped.split(" ")


def _within(est: int, exact: int, tol: float) -> bool:
    return abs(est - exact) <= tol * exact


def test_page_unique_visitors_approx_within_bounds(spark, medium_dir):
    exact = {r.target: r.visitors for r in access_log.page_unique_visitors(spark, medium_dir).collect()}
    est = {r.target: r.visitors_est for r in access_log.page_unique_visitors_approx(spark, medium_dir).collect()}
    assert set(est) == set(exact)
    close = sum(_within(est[t], exact[t], 0.05) for t in exact)
    assert close >= 0.95 * len(exact)
    assert all(_within(est[t], exact[t], 0.15) and est[t] >= 1 for t in exact)


def test_daily_unique_visitors_approx_within_bounds(spark, medium_dir):
    sql = """
      SELECT CAST(timezone('UTC', try_strptime(regexp_extract(line, '\\[([^]]+)\\]', 1), '%d/%b/%Y:%H:%M:%S %z')) AS DATE) d,
             count(DISTINCT split_part(line, ' ', 1)) n
      FROM access_lines WHERE regexp_full_match(line, '^([^ ]+) ([^ ]+) ([^ ]+) \\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$')
      GROUP BY 1"""
    exact = {d: n for d, n in duck(medium_dir).execute(sql).fetchall() if d is not None}
    est = {r.day: r.visitors_est for r in access_log.daily_unique_visitors_approx(spark, medium_dir).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[d], exact[d], 0.05) for d in exact)


def test_stream_unique_visitors_approx_within_bounds(spark, medium_dir):
    sql = """
      WITH f AS (SELECT CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END f FROM access_lines),
      d AS (SELECT CAST(timezone('UTC', try_strptime(substr(f[4] || ' ' || f[5], 2, 26), '%d/%b/%Y:%H:%M:%S %z')) AS DATE) AS day, f[1] AS client
            FROM f WHERE regexp_full_match(f[4] || ' ' || f[5], '\\[[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\\]'))
      SELECT day, count(DISTINCT client) FROM d WHERE day IS NOT NULL GROUP BY 1"""
    exact = dict(duck(medium_dir).execute(sql).fetchall())
    est = {r.day: r.visitors_est for r in access.access_stream_unique_visitors_approx(spark, medium_dir).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[d], exact[d], 0.05) for d in exact)


def test_key_partition_profile_laws(spark, table_dir):
    rows = _table(table_dir, "access_lines")
    per_server = Counter(r["server"] for r in rows)
    profile = access_log.key_partition_profile(spark, table_dir).collect()
    assert sum(r.rows for r in profile) == len(rows)
    assert all(0 <= r.partition_id < 3 for r in profile)
    sizes = sorted(per_server.values())
    for r in profile:
        reachable = {0}
        for s in sizes:
            reachable |= {x + s for x in reachable}
        assert r.rows in reachable


def _records(base: str):
    return _table(base, "kafka_messages")


def _dec(b):
    return None if b is None else b.decode("utf-8", "replace")


def test_kafka_record_decode_matches_python(spark, table_dir):
    expected = Counter(
        (r["topic"], r["partition"], r["offset"], _dec(r["key"]), _dec(r["value"])) for r in _records(table_dir)
    )
    got = Counter((r.topic, r.partition, r.offset, r.key, r.value)
                  for r in kafka.kafka_record_decode(spark, table_dir).collect())
    assert got == expected


def _window_start(ts, seconds: int):
    epoch = int(ts.timestamp() * 1_000_000)
    step = seconds * 1_000_000
    return epoch - epoch % step


def _micros(naive_utc: dt.datetime) -> int:
    return int(naive_utc.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_kafka_interval_word_count_matches_python(spark, table_dir):
    expected = Counter()
    for r in _records(table_dir):
        if r["topic"] == "feed.text" and r["value"] is not None:
            start = _window_start(r["timestamp"], 5)
            for w in _tokens(_dec(r["value"])):
                expected[(start, w)] += 1
    got = {(_micros(r.window_start), r.word): r["count"]
           for r in kafka.kafka_interval_word_count(spark, table_dir).collect()}
    assert got == dict(expected)


def test_kafka_hot_words_match_python(spark, table_dir):
    counts = Counter()
    for r in _records(table_dir):
        if r["topic"] == "feed.search" and r["value"] is not None:
            start = _window_start(r["timestamp"], 5)
            for w in _tokens(_dec(r["value"])):
                counts[(start, w)] += 1
                counts[(start - 5_000_000, w)] += 1
    per_window = defaultdict(list)
    for (start, w), c in counts.items():
        per_window[start].append((-c, w))
    expected = set()
    for start, items in per_window.items():
        for pos, (neg, w) in enumerate(sorted(items)[:3], start=1):
            expected.add((start, pos, w, -neg))
    got = {(_micros(r.window_start), r.position, r.word, r["count"])
           for r in kafka.kafka_hot_words(spark, table_dir).collect()}
    assert got == expected


def test_kafka_receiver_word_count_matches_python(spark, table_dir):
    expected = Counter()
    for r in _records(table_dir):
        if r["topic"] in ("feed.text", "feed.search") and r["value"] is not None:
            expected.update(_tokens(_dec(r["value"])))
    got = {r.word: r["count"] for r in kafka.kafka_receiver_word_count(spark, table_dir).collect()}
    assert got == dict(expected)


def test_kafka_key_state_matches_python(spark, table_dir):
    best, counts = {}, Counter()
    for r in _records(table_dir):
        if r["key"] is None:
            continue
        k = _dec(r["key"])
        counts[k] += 1
        order = (r["timestamp"], r["topic"], r["partition"], r["offset"])
        if k not in best or order > best[k][0]:
            best[k] = (order, _dec(r["value"]))
    got = {r.key: (r.records, r.last_timestamp, r.last_value) for r in kafka.kafka_key_state(spark, table_dir).collect()}
    assert set(got) == set(counts)
    for k, (n, ts, value) in got.items():
        assert n == counts[k]
        assert value == best[k][1]
        assert ts.replace(tzinfo=best[k][0][0].tzinfo) == best[k][0][0]


def test_socket_batch_export_sums_to_running_totals(spark, table_dir):
    exported = Counter()
    for r in wordcounts.socket_batch_export(spark, table_dir).collect():
        exported[r.word] += r["count"]
    expected = Counter()
    for r in _table(table_dir, "socket_lines"):
        expected.update(_tokens(r["value"]))
    assert exported == expected
