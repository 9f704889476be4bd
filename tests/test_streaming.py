"""Streaming jobs on small line files: intervals, running totals, sliding windows, restarts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import SparkSession

from clickflow.streaming.sinks import file_sink, run_available
from clickflow.streaming.wordcounts import (
    WINDOW_KEYS, count_stream, export_batches, hot_word_stream, interval_counts, running_counts,
    running_word_totals, sliding_counts, word_events,
)

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
SCHEMA = "arrived_at TIMESTAMP, value STRING"


def deliver(spark: SparkSession, folder: str, rows: list[tuple[int, str]]) -> None:
    """Write lines arriving at T0 + seconds as one new file of the stream."""
    data = [(T0 + dt.timedelta(seconds=s), v) for s, v in rows]
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def stream(spark: SparkSession, folder: str):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def at(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def g5_input(spark, folder):
    deliver(spark, folder, [(1, "a b a")])
    deliver(spark, folder, [(6, "b c")])
    deliver(spark, folder, [(11, "c")])


def test_interval_counts(spark, scratch):
    g5_input(spark, f"{scratch}/in")
    words = word_events(stream(spark, f"{scratch}/in"), "value", "arrived_at")
    got = count_stream(spark, interval_counts(words, "5 seconds"), f"{scratch}/job", WINDOW_KEYS)
    assert {(r.window_start, r.window_end, r.word, r["count"]) for r in got.collect()} == {
        (at(0), at(5), "a", 2), (at(0), at(5), "b", 1),
        (at(5), at(10), "b", 1), (at(5), at(10), "c", 1), (at(10), at(15), "c", 1),
    }


def test_sliding_counts(spark, scratch):
    g5_input(spark, f"{scratch}/in")
    words = word_events(stream(spark, f"{scratch}/in"), "value", "arrived_at")
    got = count_stream(spark, sliding_counts(words, "10 seconds", "5 seconds"), f"{scratch}/job", WINDOW_KEYS)
    by_end = Counter()
    for r in got.collect():
        by_end[(r.window_end, r.word)] = r["count"]
    assert by_end == Counter({
        (at(5), "a"): 2, (at(5), "b"): 1,
        (at(10), "a"): 2, (at(10), "b"): 2, (at(10), "c"): 1,
        (at(15), "b"): 1, (at(15), "c"): 2,
        (at(20), "c"): 1,
    })


def test_late_rows_are_not_dropped(spark, scratch):
    deliver(spark, f"{scratch}/in", [(3600, "x")])
    deliver(spark, f"{scratch}/in", [(1, "late")])
    words = word_events(stream(spark, f"{scratch}/in"), "value", "arrived_at")
    got = count_stream(spark, interval_counts(words, "5 seconds"), f"{scratch}/job", WINDOW_KEYS)
    assert {(r.window_start, r.word) for r in got.collect()} == {(at(3600), "x"), (at(0), "late")}


def test_running_totals_survive_restart(spark, scratch):
    source = f"{scratch}/in"
    deliver(spark, source, [(1, "a b a")])
    first = {r.word: r["count"] for r in running_word_totals(spark, source, f"{scratch}/job").collect()}
    assert first == {"a": 2, "b": 1}
    deliver(spark, source, [(6, "b c")])
    deliver(spark, source, [(11, "c  ")])
    again = {r.word: r["count"] for r in running_word_totals(spark, source, f"{scratch}/job").collect()}
    assert again == {"a": 2, "b": 2, "c": 2}
    idle = {r.word: r["count"] for r in running_word_totals(spark, source, f"{scratch}/job").collect()}
    assert idle == again


def test_hot_words_rank_within_each_window(spark, scratch):
    deliver(spark, f"{scratch}/in", [(1, "b a c d a b a"), (2, ""), (6, "z")])
    words = word_events(stream(spark, f"{scratch}/in"), "value", "arrived_at")
    got = hot_word_stream(spark, interval_counts(words, "5 seconds"), f"{scratch}/job", 3)
    assert sorted((r.window_start, r.position, r.word, r["count"]) for r in got.collect()) == [
        (at(0), 1, "a", 3), (at(0), 2, "b", 2), (at(0), 3, "", 1), (at(5), 1, "z", 1),
    ]


def test_batch_export_is_per_batch(spark, scratch):
    g5_input(spark, f"{scratch}/in")
    got = export_batches(spark, stream(spark, f"{scratch}/in"), f"{scratch}/job")
    rows = sorted((r.batch_id, r.word, r["count"]) for r in got.collect())
    assert rows == [(0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "c", 1), (2, "c", 1)]


def test_file_sink_writes_each_row_once_across_restarts(spark, scratch):
    deliver(spark, f"{scratch}/in", [(1, "a"), (2, "b")])
    run_available(file_sink(stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck"))
    deliver(spark, f"{scratch}/in", [(3, "c")])
    run_available(file_sink(stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck"))
    run_available(file_sink(stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck"))
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/out").collect()) == ["a", "b", "c"]


def test_running_counts_equal_batch_counts(spark, scratch):
    g5_input(spark, f"{scratch}/in")
    words = word_events(stream(spark, f"{scratch}/in"), "value")
    got = count_stream(spark, running_counts(words), f"{scratch}/job", ["word"])
    batch = running_counts(word_events(spark.read.schema(SCHEMA).parquet(f"{scratch}/in"), "value"))
    assert sorted(got.collect()) == sorted(batch.collect())


def test_custom_state_matches_native_running_counts(spark, scratch):
    from clickflow.streaming.state import COUNT_OUTPUT, COUNT_STATE, add_counts, stream_update_state

    g5_input(spark, f"{scratch}/in")
    words = word_events(stream(spark, f"{scratch}/in"), "value")
    custom = stream_update_state(words, ["word"], add_counts, COUNT_STATE, COUNT_OUTPUT)
    got = count_stream(spark, custom, f"{scratch}/job", ["word"])
    assert {r.word: r["count"] for r in got.collect()} == {"a": 2, "b": 2, "c": 2}


def test_hot_words_stay_exact_when_late_files_reorder_earlier_windows(spark, scratch):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rng = random.Random(9)
    vocabulary = ["a", "b", "c", "d", "e", ""]
    for _ in range(6):
        # Each file holds lines for all of the first 30 seconds, so later files revise earlier windows.
        deliver(spark, f"{scratch}/in", [(rng.randint(0, 29), " ".join(rng.choices(vocabulary, k=rng.randint(1, 4))))
                                         for _ in range(15)])
    words = word_events(stream(spark, f"{scratch}/in"), "value", "arrived_at")
    got = hot_word_stream(spark, sliding_counts(words, "10 seconds", "5 seconds"), f"{scratch}/job", 3)

    batch_words = word_events(spark.read.schema(SCHEMA).parquet(f"{scratch}/in"), "value", "arrived_at")
    counts = batch_words.groupBy(F.window("ts", "10 seconds", "5 seconds").alias("w"), "word").count()
    order = Window.partitionBy("w").orderBy(F.col("count").desc(), F.col("word").asc())
    expected = counts.withColumn("p", F.row_number().over(order)).where("p <= 3")
    assert sorted((r.window_start, r.position, r.word, r["count"]) for r in got.collect()) == sorted(
        (r.w.start, r.p, r.word, r["count"]) for r in expected.collect())
