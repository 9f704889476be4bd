"""Functions registered for SQL: an upper-case scalar and a mergeable mean.

The scalar is a SQL-bodied function, so queries that call it keep it inside
generated code.  The mean is split the way a user-defined aggregate works:
native ``sum`` and ``count`` build partial states in every task (map-side,
no Python), and the registered Python function merges the partial states of
a group and finishes the mean.  A group's merge sees one row per input
partition, never the group's raw rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_upper(spark: SparkSession, name: str = "to_upper") -> str:
    """Register ``name(s STRING) -> STRING``, the locale-independent full upper case."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN upper(s)")
    return name


@F.pandas_udf(T.DoubleType())
def mean_udaf(partial_sum: pd.Series, partial_count: pd.Series) -> float:
    """Merge (sum, count) partial states and finish the mean; null for no values."""
    n = int(partial_count.fillna(0).sum())
    if n == 0:
        return None
    return float(partial_sum.dropna().sum()) / n


def register_mean(spark: SparkSession, name: str = "mean_merge") -> str:
    """Register the mean's merge-and-finish step as an aggregate callable from SQL.

    Call it on partial states, e.g.::

        SELECT dept, mean_merge(s, n) FROM (
          SELECT dept, spark_partition_id() AS p, sum(salary) AS s, count(salary) AS n
          FROM employees GROUP BY dept, p) GROUP BY dept
    """
    spark.udf.register(name, mean_udaf)
    return name


def partial_mean_states(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key and input partition, the (sum, count) state of ``value`` (nulls skipped)."""
    return df.groupBy(*keys, F.spark_partition_id().alias("_part")).agg(
        F.sum(F.col(value).cast("decimal(38,0)")).alias("_sum"), F.count(F.col(value)).alias("_count")
    )


def merged_mean(keys: list[str]) -> Column:
    return mean_udaf(F.col("_sum"), F.col("_count"))
