"""Interval lookups: match a key against [start, end] ranges without a nested loop.

A plain ``key BETWEEN start AND end`` join plans a nested-loop join.  Here the
key space is cut into bins of ``2**bin_bits`` values; each range is exploded
into the bins it touches and the join is an equi-join on the bin plus the
bounds test.  A key lies in exactly one bin, so no match is duplicated.  For
disjoint IPv4 ranges and 16-bit bins the exploded table grows by at most
65,536 rows over the range count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BIN_BITS = 16
# Range tables up to this many exploded rows are broadcast to every task;
# larger ones are joined by shuffling both sides on the bin.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Facts with a null key are spread over this many empty bins in a shuffled join.
NULL_KEY_BINS = 1024


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    The row count is one small job over ``df``; callers pass a table whose
    size does not follow the fact table (a dimension), so the check is cheap.
    """
    small = df.count() <= max_rows
    return (F.broadcast(df) if small else df), small


def _binned(ranges: DataFrame, start: str, end: str, bin_bits: int) -> DataFrame:
    return ranges.withColumn(
        "_bin",
        F.explode(F.sequence(F.shiftright(F.col(start), bin_bits), F.shiftright(F.col(end), bin_bits))),
    )


def range_join(
    facts: DataFrame,
    ranges: DataFrame,
    key: str,
    start: str,
    end: str,
    how: str = "left",
    bin_bits: int = DEFAULT_BIN_BITS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join each fact to every range with ``start <= key <= end``.

    ``how='left'`` keeps unmatched facts (and facts with a null key) with null
    range columns; ``how='inner'`` drops them.  Overlapping ranges give one
    row per match.  Column names of ``ranges`` must not clash with ``facts``.
    The range table is broadcast when its exploded size passes the check;
    otherwise both sides shuffle on the bin (adaptive execution splits a hot
    bin) and facts with a null key are spread instead of piling up.
    """
    binned = _binned(ranges.where(F.col(start) <= F.col(end)), start, end, bin_bits)
    right, broadcast = bounded_broadcast(binned, max_broadcast_rows)
    bin_of_key = F.shiftright(F.col(key), bin_bits)
    if not broadcast:
        # Shuffled join: facts with a null key would all land in one partition;
        # spread them over negative bins, which no range occupies.
        spread = -1 - F.pmod(F.hash(*[F.col(c) for c in facts.columns]), F.lit(NULL_KEY_BINS))
        bin_of_key = F.coalesce(bin_of_key, spread.cast("bigint"))
    left = facts.withColumn("_bin", bin_of_key)
    cond = (left["_bin"] == right["_bin"]) & F.col(key).between(F.col(start), F.col(end))
    return left.join(right, cond, how).drop(left["_bin"]).drop(right["_bin"])


def widen_to_next(
    ranges: DataFrame, start: str, end: str, low: int = 0, high: int = 2**32 - 1,
    bin_bits: int = DEFAULT_BIN_BITS,
) -> DataFrame:
    """Stretch disjoint ranges so that they tile ``[low, high]`` upward.

    Each range's lower bound moves down to just above the previous range's
    end, so a key in a gap falls to the next range up; the first range
    reaches down to ``low`` and the last up to ``high``.  Adds columns
    ``_lo`` and ``_hi``.  The previous end is found within the start bin by a
    window partitioned on the bin, and across bins from per-bin maxima: the
    only unpartitioned step runs over at most ``2**(32-bin_bits)`` bin rows,
    however many ranges there are.
    """
    # A reversed range holds no key, so it must not push the next range's lower bound back.
    ranges = ranges.withColumn(end, F.greatest(F.col(end), F.col(start) - 1))
    with_bin = ranges.withColumn("_sbin", F.shiftright(F.col(start), bin_bits))
    in_bin = Window.partitionBy("_sbin").orderBy(F.col(start))
    with_prev = with_bin.withColumn("_prev_in_bin", F.lag(F.col(end)).over(in_bin))
    per_bin = with_bin.groupBy("_sbin").agg(F.max(end).alias("_bin_max"))
    carry = per_bin.withColumn(
        "_carry", F.max("_bin_max").over(Window.orderBy("_sbin").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_sbin", "_carry")
    last_start = ranges.agg(F.max(start)).scalar()
    return (
        with_prev.join(F.broadcast(carry), "_sbin")
        .withColumn("_prev_end", F.coalesce(F.col("_prev_in_bin"), F.col("_carry")))
        .withColumn("_lo", F.coalesce(F.col("_prev_end") + 1, F.lit(low).cast("bigint")))
        .withColumn("_hi", F.when(F.col(start) == last_start, F.lit(high).cast("bigint")).otherwise(F.col(end)))
        .drop("_sbin", "_prev_in_bin", "_carry", "_prev_end")
    )


def range_join_next(
    facts: DataFrame,
    ranges: DataFrame,
    key: str,
    start: str,
    end: str,
    low: int = 0,
    high: int = 2**32 - 1,
    bin_bits: int = DEFAULT_BIN_BITS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Forward as-of lookup over disjoint ranges: the range holding the key,
    else the next range up, else the last range.

    A key below every range gets the first range.  Facts with a null key keep
    null range columns.  Range order in the input does not matter.  Keys lie in
    ``[low, high]``, whose ``(high - low) >> bin_bits`` bins (65,536 for IPv4)
    bound the table of bins that is broadcast.
    """
    widened = widen_to_next(ranges, start, end, low, high, bin_bits)
    joined = range_join(facts, widened, key, "_lo", "_hi", "left", bin_bits, max_broadcast_rows)
    return joined.drop("_lo", "_hi")
