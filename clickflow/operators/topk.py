"""Top-k rows overall and per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, position: str | None = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, optionally numbered 1..k.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: every task keeps its
    own k best rows and only those reach the final merge.  Give a total order
    (add a tie-break) for a deterministic answer.
    """
    best = df.orderBy(*order).limit(k)
    if position is None:
        return best
    # The numbering runs over the k rows that remain, in one small task.
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def rank_within(keys: list[str], order: list[Column]) -> Column:
    """``rank()`` within ``keys`` in ``order``: ties share a rank and leave a gap."""
    return F.rank().over(Window.partitionBy(*keys).orderBy(*order))


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int = 3,
                    rank_col: str = "rank", dense: bool = False) -> DataFrame:
    """Rows ranked at most ``n`` within each group; ties can give more than ``n``.

    Filtering a rank lets Spark insert a WindowGroupLimit before the shuffle,
    so each task forwards only its own top rows per group.
    """
    fn = F.dense_rank() if dense else F.rank()
    ranked = df.withColumn(rank_col, fn.over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= n)
