"""Jobs over message streams in Kafka's record schema.

The registered jobs replay a captured table of records as a file stream; the
same transforms run unchanged on :func:`clickflow.streaming.sources.kafka_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import run_dir
from clickflow.streaming.sinks import file_sink, run_available
from clickflow.streaming.sources import decode_records, replay_topics
from clickflow.streaming.wordcounts import (
    WINDOW_KEYS, count_stream, hot_word_stream, interval_counts, running_counts, sliding_counts, word_events,
)

TEXT_TOPIC = "feed.text"
SEARCH_TOPIC = "feed.search"
TOPICS = [TEXT_TOPIC, SEARCH_TOPIC]
RECORD_TABLE = "kafka_messages"


def message_words(records: DataFrame) -> DataFrame:
    """Tokens of the decoded message values with the record timestamp; null values give none."""
    decoded = decode_records(records).where(F.col("value").isNotNull())
    return word_events(decoded, "value", "timestamp")


def store_records(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Decode every record and append it to a file sink; return what the sink holds."""
    run_available(file_sink(decode_records(records), out + "/records", out + "/checkpoint"))
    return spark.read.parquet(out + "/records")


def key_state(records: DataFrame) -> DataFrame:
    """Per decoded key: record count, latest timestamp and the value of the latest record.

    The latest record is the greatest by (timestamp, topic, partition,
    offset).  Update mode emits only the keys a batch touched.
    """
    decoded = decode_records(records).where(F.col("key").isNotNull())
    order = F.struct("timestamp", "topic", "partition", "offset")
    return decoded.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("timestamp").alias("last_timestamp"),
        F.max_by(F.struct(F.col("value").alias("v")), order).getField("v").alias("last_value"),
    )


def reading_progress(records: DataFrame) -> DataFrame:
    """Per topic and partition, the smallest and largest offset consumed and the number of records."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("records"))


def receive_and_count(spark: SparkSession, streams: list[DataFrame], out: str) -> DataFrame:
    """Merge reader streams, log every received record durably, then count its words.

    The first query appends each decoded record (its key included) to a file
    log, committed exactly once per batch; the second streams from that log
    and keeps running word totals.  Counting therefore only ever sees
    records that are already stored.
    """
    merged = streams[0]
    for s in streams[1:]:
        merged = merged.unionByName(s)
    log = out + "/received"
    run_available(file_sink(decode_records(merged), log, out + "/receive_checkpoint"))
    received = spark.readStream.schema(spark.read.parquet(log).schema).parquet(log)
    words = word_events(received.where(F.col("value").isNotNull()), "value")
    return count_stream(spark, running_counts(words), out + "/totals", ["word"])


# --- jobs over the kafka_messages table read as a stream -------------------

def kafka_record_decode(spark: SparkSession, base: str) -> DataFrame:
    records = replay_topics(spark, base, RECORD_TABLE, TOPICS)
    return store_records(spark, records, run_dir(spark, "kafka_record_decode"))


def kafka_interval_word_count(spark: SparkSession, base: str) -> DataFrame:
    words = message_words(replay_topics(spark, base, RECORD_TABLE, [TEXT_TOPIC]))
    counts = interval_counts(words, "5 seconds")
    return count_stream(spark, counts, run_dir(spark, "kafka_interval_word_count"), WINDOW_KEYS)


def kafka_hot_words(spark: SparkSession, base: str) -> DataFrame:
    words = message_words(replay_topics(spark, base, RECORD_TABLE, [SEARCH_TOPIC]))
    counts = sliding_counts(words, "10 seconds", "5 seconds")
    return hot_word_stream(spark, counts, run_dir(spark, "kafka_hot_words"), 3)


def kafka_receiver_word_count(spark: SparkSession, base: str) -> DataFrame:
    readers = [replay_topics(spark, base, RECORD_TABLE, [t]) for t in TOPICS]
    return receive_and_count(spark, readers, run_dir(spark, "kafka_receiver_word_count"))


def kafka_key_state(spark: SparkSession, base: str) -> DataFrame:
    state = key_state(replay_topics(spark, base, RECORD_TABLE, TOPICS))
    return count_stream(spark, state, run_dir(spark, "kafka_key_state"), ["key"])


def kafka_topic_lag(spark: SparkSession, base: str) -> DataFrame:
    """How far reading has come in each topic and partition, kept as stream state."""
    progress = reading_progress(replay_topics(spark, base, RECORD_TABLE, TOPICS))
    return count_stream(spark, progress, run_dir(spark, "kafka_topic_lag"), ["topic", "partition"])
