"""Cleaning a captured message log in Kafka's record schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import run_dir
from clickflow.sources.tables import read_table

MESSAGE = ["topic", "key", "value", "timestamp"]


def unique_messages(records: DataFrame) -> DataFrame:
    """One record for each message, the one with the smallest partition and offset, and its number of ``copies``.

    Records are copies of a message if topic, key bytes, value bytes and timestamp are equal, null
    being equal to null.  Copies are merged before the shuffle as far as a task holds them, and the
    keys spread by their whole content, so a busy user's messages aren't gathered in one task.
    """
    place = F.min(F.struct("partition", "offset", "timestampType")).alias("_kept")
    return records.groupBy(*MESSAGE).agg(place, F.count(F.lit(1)).alias("copies")).select(*MESSAGE, "_kept.*", "copies")


def clean_message_log(records: DataFrame, out: str) -> DataFrame:
    """Write the kept records, bytes unchanged, to the new folder ``out`` and read them back."""
    unique_messages(records).write.mode("errorifexists").parquet(out)
    return records.sparkSession.read.parquet(out)


def kafka_unique_messages(spark: SparkSession, base: str) -> DataFrame:
    """The message log without producer retries: where each message is kept and how often it was sent."""
    kept = clean_message_log(read_table(spark, base, "kafka_messages"), run_dir(spark, "kafka_unique_messages"))
    return kept.select("topic", "partition", "offset", "timestamp", "copies")
