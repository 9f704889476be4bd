"""Stream readers: line streams, Kafka topics, and replays of captured tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.text import decode_utf8
from clickflow.sources.tables import stream_table


def stream_lines(spark: SparkSession, fmt: str = "text", path: str | None = None, **options) -> DataFrame:
    """An unbounded stream of text lines (column ``value``).

    ``fmt='text'`` watches a folder for new files; other formats, such as
    ``socket`` with ``host`` and ``port``, pass their options through.
    """
    reader = spark.readStream.format(fmt).options(**options)
    return reader.load(path) if path else reader.load()


def kafka_stream(spark: SparkSession, servers: str, topics: list[str], starting_offsets: str = "earliest",
                 **options) -> DataFrame:
    """Subscribe to Kafka topics by name; records carry Kafka's schema.

    Needs the Spark Kafka connector on the classpath.  Consumed offsets are
    recorded in the checkpoint of the query that reads this stream.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .options(**options)
        .load()
    )


def replay_topics(spark: SparkSession, base: str, table: str, topics: list[str]) -> DataFrame:
    """Records of ``topics`` from a captured table in Kafka's record schema, as a stream."""
    return stream_table(spark, base, table).where(F.col("topic").isin(*topics))


def decode_records(records: DataFrame) -> DataFrame:
    """Kafka records with key and value decoded from UTF-8 (ill-formed bytes → U+FFFD)."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        decode_utf8(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"),
    )
