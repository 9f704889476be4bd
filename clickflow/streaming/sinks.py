"""Idempotent streaming sinks and readers of their current results.

A *changelog* keeps one folder per micro-batch, ``batch=<id>``, overwritten
if the batch is replayed after a failure.  In update mode each batch holds
the keys it changed, so the current table is the latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH = "batch"


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer``, process everything available now, and wait for the end."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_every(writer: DataStreamWriter, interval: str) -> StreamingQuery:
    """Start ``writer`` as a service that takes in what has arrived every ``interval`` until it is stopped."""
    return writer.trigger(processingTime=interval).start()


def seed_log(stream: DataFrame, out: str) -> None:
    """An empty batch folder, so the log is readable before any batch ran (kept on restart)."""
    spark = stream.sparkSession
    spark.createDataFrame([], stream.schema).write.mode("ignore").parquet(f"{out}/{BATCH}=-1")


def changelog(stream: DataFrame, out: str, checkpoint: str, mode: str = "update",
              transform: Callable[[DataFrame], DataFrame] | None = None) -> DataStreamWriter:
    """Write each micro-batch (optionally transformed) to ``out/batch=<id>``."""
    probe = transform(stream) if transform else stream
    seed_log(probe, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{out}/{BATCH}={batch_id}")

    return stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)


def current_rows(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The latest row per key in a changelog: the current state of an update-mode result."""
    log = spark.read.parquet(out)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def batches(spark: SparkSession, out: str) -> DataFrame:
    """Every batch's rows with its ``batch`` id (the seed batch excluded)."""
    return spark.read.parquet(out).where(F.col(BATCH) >= 0)


def file_sink(stream: DataFrame, out: str, checkpoint: str, fmt: str = "parquet") -> DataStreamWriter:
    """Append to a folder of files; the sink's own log commits each batch exactly once."""
    return (
        stream.writeStream.format(fmt).outputMode("append")
        .option("path", out).option("checkpointLocation", checkpoint)
    )
