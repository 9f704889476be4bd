"""Window-function helpers: ranks, running aggregates, offsets, whole-group values.

Every window here is partitioned by the caller's keys.
:func:`row_number_within`, :func:`global_row_number`, :func:`shifted_within`
and :func:`window_global_agg` compute the same values without a window, so
that no group (or whole table) has to be sorted by a single task.  With an ordering and no explicit frame the
SQL default applies: ``RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW``, so
rows with equal order values (peers) share running values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickflow.session import shared_dir


def ordered_window(keys: list[str], order: list[Column]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order)


def window_rank(df: DataFrame, keys, order, name: str = "rank") -> DataFrame:
    return df.withColumn(name, F.rank().over(ordered_window(keys, order)))


def window_row_number(df: DataFrame, keys, order, name: str = "row_number") -> DataFrame:
    return df.withColumn(name, F.row_number().over(ordered_window(keys, order)))


def window_dense_rank(df: DataFrame, keys, order, name: str = "dense_rank") -> DataFrame:
    return df.withColumn(name, F.dense_rank().over(ordered_window(keys, order)))


def window_running(df: DataFrame, keys, order, agg: Column, name: str) -> DataFrame:
    """Running aggregate (count, sum, min, max, avg...) over the default frame; peers share it."""
    return df.withColumn(name, agg.over(ordered_window(keys, order)))


def window_first_value(df: DataFrame, keys, order, value: str, name: str) -> DataFrame:
    return df.withColumn(name, F.first_value(F.col(value)).over(ordered_window(keys, order)))


def window_last_value(df: DataFrame, keys, order, value: str, name: str, whole_group: bool = True) -> DataFrame:
    """Last value of the frame; ``whole_group`` widens the frame to the whole partition."""
    w = ordered_window(keys, order)
    if whole_group:
        w = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumn(name, F.last_value(F.col(value)).over(w))


def window_lag(df: DataFrame, keys, order, value: str, name: str, offset: int = 1, default=None) -> DataFrame:
    return df.withColumn(name, F.lag(F.col(value), offset, default).over(ordered_window(keys, order)))


def window_lead(df: DataFrame, keys, order, value: str, name: str, offset: int = 1, default=None) -> DataFrame:
    return df.withColumn(name, F.lead(F.col(value), offset, default).over(ordered_window(keys, order)))


def window_partition_agg(df: DataFrame, keys: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Each group's aggregates on every row of the group (no ordering, whole-group frame)."""
    w = Window.partitionBy(*keys)
    return df.select("*", *[agg.over(w).alias(name) for name, agg in aggs.items()])


def window_global_agg(df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    """The table's aggregates on every row, like ``agg() OVER ()``.

    Each value is a scalar subquery: computed once by a partially
    aggregated one-row query (subqueries over the same input are merged
    into one aggregate) and placed on every row, instead of moving the whole
    table into one window task.
    """
    return df.select("*", *[df.agg(agg).scalar().alias(name) for name, agg in aggs.items()])


def row_number_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "row_number") -> DataFrame:
    """1-based position of every row in ``order`` within its ``keys`` group (the whole table if none).

    Same result as ``row_number()`` over ``Window.partitionBy(keys).orderBy(order)``,
    but no group is ever sorted by one task: a global sort on (keys, order)
    range-partitions the rows, so a group holding a third of the table spans
    many partitions.  The sorted rows are checkpointed to the shared folder,
    so every later pass sees the same partitions.  Each partition numbers its
    rows; the per-(partition, group) row counts, one row each, give the
    offsets.  Rows that tie on every ``order`` column may take their
    positions in either order.
    """
    shared_dir(df.sparkSession)
    part = F.spark_partition_id()
    ordered = df.orderBy(*[F.col(k).asc() for k in keys], *order).checkpoint(eager=True)
    local = ordered.select(
        "*",
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)).alias("_idx"),
    )
    spans = local.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        "_part", *keys, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    # One offsets row per (partition, group): adaptive execution broadcasts it
    # when small and otherwise joins on (partition, group), which is balanced.
    return (
        local.join(offsets, ["_part", *keys])
        .withColumn(name, F.col("_offset") + F.col("_idx") - F.col("_first") + 1)
        .drop("_part", "_idx", "_offset", "_first")
    )


def global_row_number(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """1-based position of every row in ``order`` over the whole table (see :func:`row_number_within`)."""
    return row_number_within(df, [], order, name)


def shifted_within(numbered: DataFrame, keys: list[str], position: str, value: str, name: str,
                   offset: int = 1, default=None) -> DataFrame:
    """``lag`` (positive ``offset``) or ``lead`` (negative) of ``value`` by position within ``keys``.

    An equi-join on (keys, position - offset): positions are unique within a
    group, so the join keys spread evenly however large a group is.
    """
    other = numbered.select(
        *keys, (F.col(position) + offset).alias(position), F.col(value).alias("_shifted")
    )
    joined = numbered.join(other, [*keys, position], "left")
    fill = F.lit(default) if default is not None else F.lit(None)
    return joined.withColumn(name, F.coalesce(F.col("_shifted"), fill)).drop("_shifted")
