"""Sources and sinks: text round trips, catalog tables, JDBC, delimited and JSON scans."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from clickflow.sources import (
     read_pair_lines, sink_text,
    
)


def test_text_sink_round_trip_and_refuses_existing_folder(spark, scratch):
    rows = [("/a,b", 3), ("(x)", 1), ("", 2), ("/ü中", 5)]
    df = spark.createDataFrame(rows, "k string, v long")
    sink_text(df, "k", "v", f"{scratch}/out", order=[F.col("v").desc()])
    lines = [r.value for r in spark.read.text(f"{scratch}/out").collect()]
    assert lines == ["(/ü中,5)", "(/a,b,3)", "(,2)", "((x),1)"]
    assert sorted(read_pair_lines(spark, f"{scratch}/out", "k", "v").collect()) == sorted(rows)
    with pytest.raises(Exception):
        sink_text(df, "k", "v", f"{scratch}/out")


def test_text_folder_stream_counts_new_files(spark, scratch):
    from clickflow.streaming.sources import stream_lines
    from clickflow.streaming.wordcounts import count_stream, running_counts, word_events

    folder = f"{scratch}/incoming"
    spark.createDataFrame([("a b a",)], "value string").coalesce(1).write.text(folder)
    lines = stream_lines(spark, "text", folder)
    got = count_stream(spark, running_counts(word_events(lines, "value")), f"{scratch}/job", ["word"])
    assert {r.word: r["count"] for r in got.collect()} == {"a": 2, "b": 1}


@pytest.fixture()
def person_database():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def _persons(spark, url):
    return {tuple(r) for r in spark.read.jdbc(url, "person").collect()}
