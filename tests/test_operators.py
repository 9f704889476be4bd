"""Operators: range joins, top-k, per-group ranks, window helpers, partitioning, user functions."""

from __future__ import annotations

import contextlib
import io
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickflow.operators import (
    global_row_number, partition_profile, range_join, range_join_next, register_mean, register_upper,
    repartition_by_key, top_k, top_n_per_group, window_global_agg,
)

def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


G4_RANGES = [(10, 19, "A"), (30, 39, "B"), (50, 50, "C")]


def _ranges(spark, rows=G4_RANGES):
    return spark.createDataFrame(rows, "lo long, hi long, tag string")


def _keys(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "k long")


def test_range_join_known_answers(spark):
    out = range_join(_keys(spark, [5, 10, 19, 25, 50, 99, None]), _ranges(spark), "k", "lo", "hi", "left")
    got = sorted((r.k if r.k is not None else -1, r.tag) for r in out.collect())
    assert got == [(-1, None), (5, None), (10, "A"), (19, "A"), (25, None), (50, "C"), (99, None)]


def test_range_join_next_known_answers(spark):
    shuffled = list(reversed(G4_RANGES))
    out = range_join_next(_keys(spark, [5, 10, 19, 25, 50, 99, None]), _ranges(spark, shuffled), "k", "lo", "hi")
    got = sorted((r.k if r.k is not None else -1, r.tag) for r in out.collect())
    assert got == [(-1, None), (5, "A"), (10, "A"), (19, "A"), (25, "B"), (50, "C"), (99, "C")]


def test_range_join_matches_brute_force_and_avoids_nested_loops(spark):
    rng = random.Random(7)
    ranges, pos = [], 0
    for i in range(300):
        pos += rng.randint(1, 200_000)
        width = rng.choice([0, 1, 10, 70_000, 300_000])
        ranges.append((pos, pos + width, f"r{i}"))
        pos += width
    ranges.append((2**31 - 5, 2**31 + 5, "cross"))
    keys = [rng.randint(0, pos + 10) for _ in range(2000)] + [2**31, 0] + [None] * 300
    r, k = _ranges(spark, ranges), _keys(spark, keys)
    expected = Counter(
        (row.k, row.tag) for row in k.join(r, F.col("k").between(F.col("lo"), F.col("hi")), "left").collect()
    )
    for max_rows in (2_000_000, 0):
        joined = range_join(k, r, "k", "lo", "hi", "left", max_broadcast_rows=max_rows)
        assert Counter((row.k, row.tag) for row in joined.collect()) == expected
        plan = plan_text(joined)
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_range_join_next_matches_brute_force(spark):
    rng = random.Random(11)
    ranges, pos = [], 1000
    for i in range(200):
        pos += rng.randint(1, 5000)
        width = rng.randint(0, 3000)
        ranges.append((pos, pos + width, f"r{i}"))
        pos += width
    keys = [rng.randint(0, pos + 5000) for _ in range(1500)]
    starts = sorted(ranges)

    def pick(key):
        for lo, hi, tag in starts:
            if lo <= key <= hi:
                return tag
        above = [t for lo, hi, t in starts if lo > key]
        return above[0] if above else starts[-1][2]

    out = range_join_next(_keys(spark, keys), _ranges(spark, ranges), "k", "lo", "hi")
    assert sorted((r.k, r.tag) for r in out.collect()) == sorted((key, pick(key)) for key in keys)


def test_top_n_per_group_keeps_ties(spark):
    # Class scores with ties; the top three by rank keep both 99s and the 78.
    rows = [(1, "a", 80), (1, "b", 78), (1, "c", 95), (2, "d", 74), (2, "e", 92),
            (3, "f", 99), (3, "g", 99), (3, "h", 45), (3, "i", 55), (3, "j", 78)]
    df = spark.createDataFrame(rows, "clazz long, name string, score long")
    out = top_n_per_group(df, ["clazz"], [F.col("score").desc()], 3)
    got = sorted((r.clazz, r.name, r.score, r.rank) for r in out.collect())
    assert got == [(1, "a", 80, 2), (1, "b", 78, 3), (1, "c", 95, 1), (2, "d", 74, 2), (2, "e", 92, 1),
                   (3, "f", 99, 1), (3, "g", 99, 1), (3, "j", 78, 3)]


def test_top_k_positions(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), ("d", 5)], "k string, n long")
    out = top_k(df, [F.col("n").desc(), F.col("k").asc()], 3)
    assert [(r.position, r.k) for r in out.orderBy("position").collect()] == [(1, "d"), (2, "a"), (3, "b")]


def test_global_row_number_matches_single_window(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), rng.choice(["x", "y", None, "z"])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "v long, s string").repartition(7)
    order = [F.col("v").desc(), F.col("s").asc_nulls_first()]
    got = global_row_number(df, order, "pos")
    expected = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert Counter(got.collect()) == Counter(expected.collect())
    positions = sorted(r.pos for r in got.collect())
    assert positions == list(range(1, 3001))


def test_window_global_agg(spark):
    df = spark.createDataFrame([(1,), (2,), (6,)], "v long")
    out = window_global_agg(df, {"n": F.count(F.lit(1)), "m": F.avg("v")})
    assert sorted((r.v, r.n, r.m) for r in out.collect()) == [(1, 3, 3.0), (2, 3, 3.0), (6, 3, 3.0)]


def test_repartition_keeps_keys_together(spark):
    df = spark.createDataFrame([(k % 5, i) for i, k in enumerate(range(200))], "key int, v int")
    spread = repartition_by_key(df, 3, "key")
    placed = spread.select("key", F.spark_partition_id().alias("p")).distinct().collect()
    assert len({r.key for r in placed}) == len(placed)
    profile = partition_profile(spread).collect()
    assert sum(r.rows for r in profile) == 200 and all(0 <= r.partition_id < 3 for r in profile)


def test_mean_merges_partial_sums_and_counts(spark):
    register_mean(spark, "mean_merge")
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "salary long").repartition(1)
    parts = df.withColumn("p", F.when(F.col("salary") == 10, 1).otherwise(0))
    parts.createOrReplaceTempView("salaries_under_test")
    got = spark.sql(
        "SELECT mean_merge(s, n) AS m FROM (SELECT p, sum(CAST(salary AS DECIMAL(38,0))) s, count(salary) n "
        "FROM salaries_under_test GROUP BY p)"
    ).first().m
    assert got == 4.0
    empty = spark.sql("SELECT mean_merge(CAST(NULL AS DECIMAL(38,0)), CAST(0 AS BIGINT)) AS m").first().m
    assert empty is None


def test_registered_upper_is_callable_from_sql(spark):
    register_upper(spark, "to_upper")
    assert spark.sql("SELECT to_upper('straße') AS u, to_upper(CAST(NULL AS STRING)) AS n").first() == ("STRASSE", None)


def test_window_helpers_follow_sql_default_frame(spark):
    from clickflow.operators import (
        window_dense_rank, window_first_value, window_lag, window_last_value, window_lead, window_rank,
        window_row_number, window_running,
    )
    from clickflow.plans.scores import class_extremes, peer_stats

    # Scores with ties and a null name, in two classes.
    rows = [(1, "a", 80), (1, "b", 78), (1, "c", 95), (1, None, 95), (2, "d", 74), (2, "e", 92),
            (3, "f", 99), (3, "g", 99), (3, "h", 45), (3, "i", 55), (3, "j", 78), (3, "j", 78)]
    df = spark.createDataFrame(rows, "clazz long, name string, score long")
    desc = [F.col("score").desc()]
    by_name = [F.col("score").desc(), F.col("name").asc_nulls_first()]
    out = window_rank(df, ["clazz"], desc)
    out = window_dense_rank(out, ["clazz"], desc)
    out = window_running(out, ["clazz"], desc, F.count(F.lit(1)), "running_count")
    out = window_running(out, ["clazz"], desc, F.sum("score"), "running_sum")
    out = window_running(out, ["clazz"], desc, F.max("score"), "running_max")
    out = window_running(out, ["clazz"], desc, F.min("score"), "running_min")
    out = window_first_value(out, ["clazz"], by_name, "name", "top_name")
    out = window_last_value(out, ["clazz"], by_name, "name", "bottom_name")
    out = window_lag(out, ["clazz"], by_name, "score", "prev", 1, -1)
    out = window_lead(out, ["clazz"], by_name, "score", "next", 1, -1)
    out = window_row_number(out, ["clazz"], by_name)
    got = {(r.clazz, r.name, r.score): r for r in out.collect()}

    stats = {(r.clazz, r.score): r for r in peer_stats(df).collect()}
    ends = {r.clazz: r for r in class_extremes(df).collect()}
    for (clazz, name, score), r in got.items():
        s = stats[(clazz, score)]
        assert (r.rank, r.dense_rank, r.running_count, r.running_sum, r.running_max, r.running_min) == (
            s.rank, s.dense_rank, s.running_count, s.running_sum, s.running_max, s.running_min)
        assert (r.top_name, r.bottom_name) == (ends[clazz].top_name, ends[clazz].bottom_name)
    assert got[(1, None, 95)].top_name is None and got[(1, None, 95)].prev == -1
    assert got[(1, "c", 95)].prev == 95 and got[(3, "h", 45)].next == -1
    assert sorted(r.row_number for r in out.collect() if r.clazz == 3) == [1, 2, 3, 4, 5, 6]


def test_row_number_within_and_shift_match_windows_with_a_hot_group(spark):
    from clickflow.operators import row_number_within, shifted_within

    rng = random.Random(5)
    # Group 0 holds most rows; names repeat so some rows tie completely.
    rows = [(0 if rng.random() < 0.7 else rng.randint(1, 20), rng.randint(0, 30), rng.choice(["a", "b", None]))
            for _ in range(4000)]
    df = spark.createDataFrame(rows, "g long, v long, s string").repartition(9)
    order = [F.col("v").desc(), F.col("s").asc_nulls_first()]
    numbered = row_number_within(df, ["g"], order, "rn")
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.withColumn("rn", F.row_number().over(w))
    assert Counter(numbered.collect()) == Counter(expected.select(*numbered.columns).collect())
    lagged = shifted_within(numbered, ["g"], "rn", "v", "prev", 1, -1)
    led = shifted_within(numbered, ["g"], "rn", "v", "next", -1, -1)
    want_lag = Counter((r.g, r.v, r.s, r.prev) for r in df.withColumn("prev", F.lag("v", 1, -1).over(w)).collect())
    want_lead = Counter((r.g, r.v, r.s, r.next) for r in df.withColumn("next", F.lead("v", 1, -1).over(w)).collect())
    assert Counter((r.g, r.v, r.s, r.prev) for r in lagged.collect()) == want_lag
    assert Counter((r.g, r.v, r.s, r.next) for r in led.collect()) == want_lead


def test_client_sessions_split_only_on_gaps_over_the_limit(spark):
    from clickflow.plans.access_log import sessions_of_clients

    def line(ip, stamp, zone="+0000"):
        # Made-up access line for the test.
        return f'{ip} - - [{stamp} {zone}] "GET /p HTTP/1.1" 200 1 "-" "A"'

    rows = [
        ("f", 1, "s", line("1.1.1.1", "01/Mar/2026:10:00:00")),
        ("f", 2, "s", line("1.1.1.1", "01/Mar/2026:10:30:00")),    # exactly 30 min later: same visit
        ("f", 3, "s", line("1.1.1.1", "01/Mar/2026:11:00:01")),    # 30 min 1 s: new visit
        ("f", 3, "s", line("1.1.1.1", "01/Mar/2026:11:00:01")),    # shipped twice: counted once
        ("g", 1, "t", line("1.1.1.1", "01/Mar/2026:06:10:00", "-0500")),  # 11:10 UTC: same visit
        ("f", 4, "s", line("2.2.2.2", "01/Mar/2026:10:00:00")),
        ("f", 5, "s", "not a log line"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, server string, line string")
    got = sorted((r.client_ip, r.session_start.isoformat(), r.session_end.isoformat(), r.hits)
                 for r in sessions_of_clients(df, 1800).collect())
    assert got == [
        ("1.1.1.1", "2026-03-01T10:00:00", "2026-03-01T10:30:00", 2),
        ("1.1.1.1", "2026-03-01T11:00:01", "2026-03-01T11:10:00", 2),
        ("2.2.2.2", "2026-03-01T10:00:00", "2026-03-01T10:00:00", 1),
    ]
