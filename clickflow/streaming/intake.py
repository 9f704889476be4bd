"""A service that takes in lines as they arrive and keeps totals per minute current.

It starts a batch at a fixed interval, takes in a limited number of files each time and runs until it is
told to stop.  Totals live in the checkpointed state and every batch writes the minutes it changed to a
folder of its own, so a stop at any moment loses and repeats nothing: the next start goes on from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.text import tokens
from clickflow.streaming.sinks import changelog, current_rows, run_every

LINE_SCHEMA = "arrived_at TIMESTAMP, value STRING"


def minute_totals(lines: DataFrame) -> DataFrame:
    """Lines and words per UTC minute of ``arrived_at``; a null value has no words and late lines count too."""
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("arrived_at") / 60) * 60)
    words = F.when(F.col("value").isNotNull(), F.size(tokens("value"))).otherwise(0)
    return lines.groupBy(minute.alias("minute")).agg(F.count(F.lit(1)).alias("lines"), F.sum(words).alias("words"))


def start_intake(spark: SparkSession, source: str, out: str, interval: str = "5 seconds", max_files: int = 100) -> StreamingQuery:
    """Start taking in the line files that are or will be in ``source``, at most ``max_files`` each ``interval``.

    ``out`` keeps the totals; starting again with the same folder continues them.
    """
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)
    return run_every(changelog(minute_totals(lines), f"{out}/log", f"{out}/checkpoint"), interval)


def run_until(query: StreamingQuery, told: Callable[[], bool], look_every: float = 1.0) -> None:
    """Leave ``query`` running until ``told()`` is true, then let its current batch end and stop it.

    A query that fails meanwhile raises its error here.
    """
    while not told():
        if query.awaitTermination(look_every):
            return
    while query.status["isTriggerActive"]:
        if query.awaitTermination(look_every / 10):
            return
    query.stop()


def intake_totals(spark: SparkSession, out: str) -> DataFrame:
    """The table per minute as of the last finished batch, also while the service runs."""
    return current_rows(spark, f"{out}/log", ["minute"]).select("minute", "lines", "words")
