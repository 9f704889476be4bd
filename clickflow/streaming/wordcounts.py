"""Word counts over line streams: per interval, sliding window, running totals, hot words.

Windows are aligned to the Unix epoch and hold ``start <= t < end``.  By
default no watermark is set, so late rows are never dropped and every window
stays open; pass ``watermark`` (a delay such as ``'1 hour'``) to bound the
state, accepting that rows later than the delay may be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.text import tokens
from clickflow.session import run_dir
from clickflow.sources.tables import stream_table
from clickflow.streaming.ranking import top_k_stream
from clickflow.streaming.sinks import batches, changelog, current_rows, run_available

WINDOW_KEYS = ["window_start", "word"]


def word_events(stream: DataFrame, value: str = "value", ts: str | None = None) -> DataFrame:
    """One row per token of each record's text, with its time when ``ts`` is given."""
    cols = [F.col(ts).alias("ts")] if ts else []
    return stream.select(*cols, F.explode(tokens(F.col(value))).alias("word"))


def _windowed(words: DataFrame, window: F.Column, watermark: str | None) -> DataFrame:
    if watermark:
        words = words.withWatermark("ts", watermark)
    return words.groupBy(window.alias("w"), "word").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
    )


def interval_counts(words: DataFrame, interval: str = "5 seconds", watermark: str | None = None) -> DataFrame:
    """Counts per tumbling interval and word; each interval is counted afresh."""
    return _windowed(words, F.window("ts", interval), watermark)


def sliding_counts(words: DataFrame, length: str = "10 seconds", slide: str = "5 seconds",
                   watermark: str | None = None) -> DataFrame:
    """Counts per sliding window and word; with 10 s / 5 s each row is in two windows."""
    return _windowed(words, F.window("ts", length, slide), watermark)


def running_counts(words: DataFrame) -> DataFrame:
    """Totals per word since the start of the stream; words never expire."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def rank_windows(counts: DataFrame, k: int | None = 3, key: str = "window_start",
                 extra: list[str] | None = None) -> DataFrame:
    """Top ``k`` words of each window (all if ``k`` is None), by count then word."""
    order = Window.partitionBy(key).orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("position", F.row_number().over(order))
    if k is not None:
        ranked = ranked.where(F.col("position") <= k)
    cols = [key, *(extra or []), F.col("position").cast("int").alias("position"), "word", "count"]
    return ranked.select(*cols)


def count_stream(spark: SparkSession, counts: DataFrame, out: str, keys: list[str]) -> DataFrame:
    """Run an update-mode aggregate to the end of the available input; return its current rows."""
    run_available(changelog(counts, out + "/log", out + "/checkpoint"))
    return current_rows(spark, out + "/log", keys).select(*counts.columns)


def hot_word_stream(spark: SparkSession, counts: DataFrame, out: str, k: int = 3,
                    mode: str = "update") -> DataFrame:
    """The top ``k`` words of every window, kept current as micro-batches arrive.

    Each micro-batch ranks only the windows it touched (see
    :mod:`clickflow.streaming.ranking`).  For counts built with a watermark
    pass ``mode='append'``: each window is ranked once, when it closes.
    """
    ranked = top_k_stream(spark, counts, out, ["window_start"], "word", "count", k, ["window_end"], mode)
    return ranked.select("window_start", "window_end", "position", "word", "count")


# --- jobs over the socket_lines table read as a stream ---------------------

def _socket_words(spark: SparkSession, base: str) -> DataFrame:
    return word_events(stream_table(spark, base, "socket_lines"), "value", "arrived_at")


def socket_interval_word_count(spark: SparkSession, base: str) -> DataFrame:
    counts = interval_counts(_socket_words(spark, base), "5 seconds")
    return count_stream(spark, counts, run_dir(spark, "socket_interval_word_count"), WINDOW_KEYS)


def socket_sliding_word_count(spark: SparkSession, base: str) -> DataFrame:
    counts = sliding_counts(_socket_words(spark, base), "10 seconds", "5 seconds")
    return count_stream(spark, counts, run_dir(spark, "socket_sliding_word_count"), WINDOW_KEYS)


def socket_running_word_count(spark: SparkSession, base: str) -> DataFrame:
    counts = running_counts(_socket_words(spark, base))
    return count_stream(spark, counts, run_dir(spark, "socket_running_word_count"), ["word"])


def socket_hot_words(spark: SparkSession, base: str) -> DataFrame:
    counts = sliding_counts(_socket_words(spark, base), "10 seconds", "5 seconds")
    return hot_word_stream(spark, counts, run_dir(spark, "socket_hot_words"), 3)


def running_word_totals(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Process the line files now in ``source`` into running totals kept under ``out``.

    Call again after more files arrive: the checkpoint under ``out`` makes
    the restarted query keep its totals and read only the new files.
    """
    schema = "arrived_at TIMESTAMP, value STRING"
    lines = spark.readStream.schema(schema).parquet(source)
    return count_stream(spark, running_counts(word_events(lines, "value")), out, ["word"])


def export_batches(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write each micro-batch's word counts to ``out/batch=<id>``; return all exported rows.

    A replayed batch overwrites its own folder, so the export is idempotent.
    """
    def per_batch(batch: DataFrame) -> DataFrame:
        return running_counts(word_events(batch, "value"))

    run_available(changelog(lines, out + "/export", out + "/checkpoint", "append", transform=per_batch))
    return batches(spark, out + "/export").select(F.col("batch").cast("bigint").alias("batch_id"), "word", "count")


def socket_batch_export(spark: SparkSession, base: str) -> DataFrame:
    return export_batches(spark, stream_table(spark, base, "socket_lines"), run_dir(spark, "socket_batch_export"))
