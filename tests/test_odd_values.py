"""Values that look right but aren't, and rows that loads set aside.  All input here is made up for the tests."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from clickflow.operators.rangejoin import range_join_next
from clickflow.plans.access_log import referrer_hosts, unique_visitors_approx
from clickflow.plans.geo import parse_range_lines, usable_ranges
from clickflow.plans.scores import read_score_rows, score_rows, top3_scores, with_peer_stat
from clickflow.sources.sinks import read_pair_lines, sink_text
from clickflow.streaming.ranking import SNAPSHOT_BATCHES, top_k_stream

HIT = '1.2.3.4 - - [02/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "agent"'


def _lines(spark, *lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


@pytest.mark.parametrize("word", ["a\rb", "a\x85b", "a b", "a,b", "\r"])
def test_pair_lines_keep_every_word(spark, scratch, word):
    sink_text(spark.createDataFrame([(word, 3)], "word string, count bigint"), "word", "count", scratch + "/out")
    assert [tuple(r) for r in read_pair_lines(spark, scratch + "/out", "word", "count").collect()] == [(word, 3)]


def test_odd_score_lines_leave_the_ranks_of_others_alone(spark):
    good = [f'{{"clazz": 1, "name": "n{s}", "score": {s}}}' for s in (100, 99, 20, 20, 5)]
    odd = ['{"clazz": 2, "name": "x", "score": 7.5}', '{"clazz": 2, "name": "x", "score": "x"}', '{"clazz": 1, "Name": "y", "name": 7, "score": 1}']
    expected = [("n100", 100, 1), ("n20", 20, 3), ("n20", 20, 3), ("n99", 99, 2)]
    for lines in (good, good + odd):
        assert sorted((r.name, r.score, r["rank"]) for r in top3_scores(score_rows(_lines(spark, *lines))).collect()) == expected
    assert [r.name for r in score_rows(_lines(spark, odd[2])).collect()] == [None]


def test_score_rows_stay_where_they_are(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = score_rows(_lines(spark, '{"clazz": 1, "name": "a", "score": 3}'))
        plan = with_peer_stat(rows, "rank")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_an_empty_client_counts_as_a_visitor(spark):
    line = HIT.removeprefix("1.2.3.4")  # begins with a space: the client is empty
    assert [r.visitors_est for r in unique_visitors_approx(_lines(spark, line)).collect()] == [1]


def test_a_reversed_range_gives_no_second_row(spark):
    ranges = spark.createDataFrame([(100, 199), (300, 120), (400, 499)], "s bigint, e bigint")
    facts = spark.createDataFrame([(150,), (250,), (600,)], "k bigint")
    found = sorted((r.k, r.s) for r in range_join_next(facts, ranges, "k", "s", "e").collect())
    assert [k for k, _ in found] == [150, 250, 600] and found[0] == (150, 100)


def test_unusable_range_lines_are_marked_and_left_out(spark):
    def line(start, end):
        return "|".join(["1", "0.0.0.1", start, end, *"abcdefghi", "10.5", "50.5"])

    lines = _lines(spark, line("1", "9"), line("1", "9"), line("NULL", "9"), line("1\r", "9"), "# header")
    assert sorted(r.usable for r in parse_range_lines(lines).collect()) == [False, False, False, True]
    assert [(r.ip_start, r.ip_end) for r in usable_ranges(lines).collect()] == [(1, 9)]


def test_many_batches_rank_like_one(spark, scratch):
    for i in range(SNAPSHOT_BATCHES + 3):
        spark.createDataFrame([("g", f"w{i % 4}"), ("g", "w1"), ("h", f"v{i}")], "grp string, word string").coalesce(1).write.mode("append").parquet(scratch + "/in")

    def ranking(files: int, out: str):
        stream = spark.readStream.schema("grp string, word string").option("maxFilesPerTrigger", files).parquet(scratch + "/in")
        counts = stream.groupBy("grp", "word").agg(F.count(F.lit(1)).alias("count"))
        return sorted(tuple(r) for r in top_k_stream(spark, counts, scratch + out, ["grp"], "word", "count", 2).collect())

    assert ranking(1, "/many") == ranking(1000, "/one")


def test_scores_read_through_their_inferred_schema(spark):
    odd = ['{"clazz": "x", "score": 1}', '{"clazz": 1, "score": 1.5}', '{"clazz": 1, "Score": 2}', "[1]", "{", '{"CLAZZ": {}, "clazz": 2, "score": 3}']
    good = ['{"clazz": 1, "name": "a", "score": 5, "Name": 7}', '{"score": 4, "clazz": 1}', '{"clazz": 1, "name": null, "score": 4}']
    rows = read_score_rows(_lines(spark, *odd, *good))
    assert rows.schema.simpleString() == "struct<clazz:bigint,name:string,score:bigint>"
    assert Counter(map(tuple, rows.collect())) == Counter([(2, None, 3), (1, "a", 5), (1, None, 4), (1, None, 4)])
    assert read_score_rows(_lines(spark, *odd[:5])).collect() == []


def test_missing_referrer_before_a_line_break(spark):
    rows = referrer_hosts(_lines(spark, 'i - - [t z] "GET / H" 200 1 "-"\r x', 'i - - [t z] "GET / H" 200 1 "-" x')).collect()
    assert {r.host: r.hits for r in rows} == {"-": 2}
