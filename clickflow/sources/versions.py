"""Stored tables that are replaced as a whole, version by version.

A run writes its files to folders of its own and then adds one line to a list of finished runs.  Readers
follow the list, so they never see a half-written version, and what a failed run
left behind is ignored.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

FINISHED = "version bigint, run string"


def finished_runs(spark: SparkSession, store: str) -> list[str]:
    """Names of the runs whose versions count, oldest first."""
    path = f"{store}/finished"
    spark.createDataFrame([], FINISHED).write.mode("ignore").parquet(path)
    return [r.run for r in spark.read.schema(FINISHED).parquet(path).orderBy("version").collect()]


def new_run() -> str:
    return uuid.uuid4().hex


def finish_run(spark: SparkSession, store: str, version: int, run: str) -> None:
    """Make what ``run`` wrote the current version."""
    spark.createDataFrame([(version, run)], FINISHED).coalesce(1).write.mode("append").parquet(f"{store}/finished")


def stored_part(spark: SparkSession, store: str, part: str, runs: list[str]) -> DataFrame | None:
    """What ``runs`` wrote as ``part``, or None without any run."""
    return spark.read.parquet(*[f"{store}/{part}/{run}" for run in runs]) if runs else None
