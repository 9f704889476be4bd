"""Text sinks of (key,count) lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sink_text(df: DataFrame, key: str, value: str, path: str, order: list[Column] | None = None) -> None:
    """Write one ``(key,value)`` line per row to a new folder; fail if it exists.

    With ``order`` the rows are range-partitioned and sorted, so the part
    files read in sequence give the rows in that order.
    """
    lines = df.select(F.format_string("(%s,%s)", F.col(key), F.col(value)).alias("value"), *(order or []))
    if order:
        lines = lines.orderBy(*order)
    lines.select("value").write.mode("errorifexists").text(path, lineSep="\n")


def read_pair_lines(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read ``(key,value)`` lines back; the key may hold anything but a line feed."""
    raw = spark.read.text(path, lineSep="\n")
    pattern = r"(?s)^\((.*),(-?[0-9]+)\)\z"
    return raw.select(
        F.regexp_extract("value", pattern, 1).alias(key),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias(value),
    )
