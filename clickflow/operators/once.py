"""Evaluate expensive column expressions exactly once per row.

The optimizer pushes filters below projections by copying the projected
expressions into the filter, so a filter on a parsed field re-runs the parse
(once in the filter, again in the projection).  Producing the columns through
a one-element generator stops that: filters are not pushed through a
generator's output, so the parse runs once and later steps read its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` added, each evaluated once per row.

    Existing columns pass beside the generator, so unused ones are still
    pruned from the scan and filters on them still reach it.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*[F.col(c) for c in df.columns], F.inline(F.array(packed)))
