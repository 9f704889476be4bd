"""Hash partitioning by key and a per-partition row report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_by_key(df: DataFrame, n: int, key: str) -> DataFrame:
    """Hash-partition into exactly ``n`` partitions; equal keys share a partition.

    A repartition with an explicit count is never coalesced by adaptive
    execution, so the partition count holds.
    """
    return df.repartition(n, F.col(key))


def partition_profile(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per partition ``(partition_id, rows)``: a skew report.

    With ``weight`` each row counts as that many rows (for pre-counted
    input).  Counted with a partial aggregate in the tasks that hold the
    partitions, so only one row per partition moves.
    """
    amount = F.sum(F.col(weight)).cast("bigint") if weight else F.count(F.lit(1))
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(amount.alias("rows"))
