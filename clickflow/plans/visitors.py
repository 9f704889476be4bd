"""A stored table of all visitors, kept up to date from deliveries of the access log.

Deliveries may overlap, repeat or come late.  Beside the visitors, the store remembers which
lines it has counted: one bit a line, in blocks of 32,768 lines of a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.plans.access_log import distinct_hits
from clickflow.session import shared_dir
from clickflow.sources.versions import finish_run, finished_runs, new_run, stored_part

BLOCK_LINES = 32_768
VISITORS = "client_ip string, first_seen timestamp, last_seen timestamp, hits bigint"


def _in_block() -> Column:
    return F.pmod("line_no", F.lit(BLOCK_LINES))


def _is_set(bits: Column, position: Column) -> Column:
    """Whether a bitmap holds ``position``."""
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def merged_visitors(*tables: DataFrame) -> DataFrame:
    """One row per client from visitor tables that count different hits."""
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    return rows.groupBy("client_ip").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("hits").alias("hits"))


def take_delivery(lines: DataFrame, store: str) -> None:
    """Merge the hits of ``lines`` that no earlier delivery held into the visitor table under ``store``.

    The new table and the record of its lines become current together.  After a
    failure the old table stands, and the delivery can be taken again.
    """
    spark = lines.sparkSession
    shared_dir(spark)
    runs, run = finished_runs(spark, store), new_run()
    hits = distinct_hits(lines, F.col("client_ip"), F.col("ts")).withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES))
    counted = stored_part(spark, store, "counted", runs)
    if counted is not None:
        before = counted.withColumnsRenamed({"file_name": "_file", "block": "_block"})
        known = (F.col("file_name") == F.col("_file")) & (F.col("block") == F.col("_block")) & _is_set(F.col("bits"), _in_block())
        hits = hits.join(before, known, "left_anti")
    fresh = hits.checkpoint()
    fresh.groupBy("file_name", "block").agg(F.bitmap_construct_agg(_in_block()).alias("bits")).write.parquet(f"{store}/counted/{run}")
    new = fresh.select("client_ip", F.col("ts").alias("first_seen"), F.col("ts").alias("last_seen"), F.lit(1).cast("bigint").alias("hits"))
    merged_visitors(visitor_table(spark, store), new).write.parquet(f"{store}/visitors/{run}")
    finish_run(spark, store, len(runs), run)


def visitor_table(spark: SparkSession, store: str) -> DataFrame:
    """The current visitors: ``client_ip, first_seen, last_seen, hits``; no rows before the first delivery."""
    stored = stored_part(spark, store, "visitors", finished_runs(spark, store)[-1:])
    return spark.createDataFrame([], VISITORS) if stored is None else stored
