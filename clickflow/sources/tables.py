"""Parquet tables of raw input, read in batch or as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Files one micro-batch takes in, so that a backlog is worked off in several.
MAX_FILES = 1000


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of a table; projections and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Read a table as a file stream: every file present or added later is read once.

    The file source needs a folder or a glob, so a single-file table is named
    through a one-file glob.  The schema is taken from the batch table.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
