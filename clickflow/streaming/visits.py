"""Users' visits followed live over a message stream.

A visit is a run of a user's records with at most 30 minutes between neighbours.  Open visits are the job's
state: every batch starts from those that the batch before left, extends them with its
records, and moves visits whose user has been silent for too long to a table of closed ones.  No record is too late:
one that belongs to a closed visit brings it back to be corrected, and may join it to others.

Records of a user within one slot as long as the allowed gap always share a visit, so they are first merged per slot.
A busy user thus counts as a few rows, however many records a batch holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickflow.functions.text import decode_utf8
from clickflow.session import run_dir
from clickflow.streaming.kafka import RECORD_TABLE, TOPICS
from clickflow.streaming.sinks import BATCH, run_available
from clickflow.streaming.sources import replay_topics

GAP_SECONDS = 1800
VISIT = ["key", "visit_start", "visit_end", "records"]
SCHEMA = "key string, visit_start timestamp, visit_end timestamp, records bigint"


def _later(time: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + seconds * 1_000_000)


def visit_parts(records: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Records merged per decoded key and slot of time; those without a key are a key of their own."""
    slot = F.floor(F.unix_micros("timestamp") / (gap_seconds * 1_000_000))
    return records.groupBy(decode_utf8("key").alias("key"), slot.alias("_slot")).agg(
        F.min("timestamp").alias("visit_start"), F.max("timestamp").alias("visit_end"), F.count(F.lit(1)).alias("records")).drop("_slot")


def joined_parts(parts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Whole visits from parts, joining those of a key with at most ``gap_seconds`` between them."""
    in_order = Window.partitionBy("key").orderBy("visit_start", "visit_end")
    reached = F.max("visit_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("visit_start") > _later(F.col("_reached"), gap_seconds), F.lit(True)).cast("int")
    numbered = parts.withColumn("_reached", reached).withColumn("_visit", F.sum(begins).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("key", "_visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("records").alias("records")).drop("_visit")


def follow_visits(records: DataFrame, out: str, gap_seconds: int = GAP_SECONDS) -> DataStreamWriter:
    """Keep the visits of ``records`` (``key`` bytes and ``timestamp``) current under ``out``.

    ``open`` holds the state after each batch, with the latest record time in the row without a key;
    ``closed`` logs the closed visits that a batch added or changed, with no records
    where a visit has gone into another one.  A repeated batch writes the same again.
    """
    spark = records.sparkSession
    nothing = spark.createDataFrame([], SCHEMA)
    nothing.write.mode("ignore").parquet(f"{out}/open/{BATCH}=-1")
    nothing.write.mode("ignore").parquet(f"{out}/closed/{BATCH}=-1")

    def step(batch: DataFrame, batch_id: int) -> None:
        parts = visit_parts(batch, gap_seconds).select(VISIT).persist()
        before = spark.read.schema(SCHEMA).parquet(f"{out}/open/{BATCH}={batch_id - 1}")
        known = before.where("key is null").agg(F.max("visit_end")).first()[0]
        latest = parts.unionByName(before).agg(F.max("visit_end").alias("visit_end"))
        new, still_open = parts.where("key is not null"), before.where("key is not null")
        late = new.where(F.col("visit_start") < F.lit(known))
        earliest = late.agg(_later(F.min("visit_start"), -gap_seconds)).first()[0]
        back = nothing
        if earliest is not None:
            log = spark.read.parquet(f"{out}/closed").where((F.col(BATCH) < batch_id) & (F.col("visit_end") >= F.lit(earliest)))
            back = latest_visits(log).join(late.select("key").distinct(), "key", "left_semi")
        visits = joined_parts(new.unionByName(still_open).unionByName(back), gap_seconds).persist()
        silent = F.col("visit_end") < _later(F.lit(latest.first()[0]), -gap_seconds)
        closed = visits.where(silent)
        merged = back.join(closed, ["key", "visit_start"], "left_anti").select(*VISIT[:3], F.lit(0).cast("bigint").alias("records"))
        closed.select(VISIT).unionByName(merged).write.mode("overwrite").parquet(f"{out}/closed/{BATCH}={batch_id}")
        clock = latest.select(F.lit(None).cast("string").alias("key"), F.col("visit_end").alias("visit_start"), "visit_end",
                              F.lit(0).cast("bigint").alias("records"))
        visits.where(~silent).select(VISIT).unionByName(clock).write.mode("overwrite").parquet(f"{out}/open/{BATCH}={batch_id}")
        visits.unpersist()
        parts.unpersist()

    return records.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(step)


def latest_visits(log: DataFrame) -> DataFrame:
    """The closed visits that a log of changes leaves."""
    latest = log.groupBy("key", "visit_start").agg(F.max_by(F.struct("visit_end", "records"), F.col(BATCH)).alias("_v"))
    return latest.select("key", "visit_start", "_v.*").where("records > 0")


def visit_table(spark: SparkSession, out: str) -> DataFrame:
    """All visits as of the last batch: ``key, visit_start, visit_end, records, closed``."""
    state = spark.read.parquet(f"{out}/open")
    still_open = state.where(F.col(BATCH) == state.agg(F.max(BATCH)).first()[0]).where("key is not null").select(VISIT)
    return latest_visits(spark.read.parquet(f"{out}/closed")).withColumn("closed", F.lit(True)).unionByName(
        still_open.withColumn("closed", F.lit(False)))


def live_user_visits(spark: SparkSession, base: str) -> DataFrame:
    """Visits of every message user; a visit is closed once the stream is 30 minutes past its end."""
    out = run_dir(spark, "live_user_visits")
    run_available(follow_visits(replay_topics(spark, base, RECORD_TABLE, TOPICS), out))
    return visit_table(spark, out)
