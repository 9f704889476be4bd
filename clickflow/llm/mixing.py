"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in shuffled order.  A document's virtual finish
time is the number of words its source has sent up to and including it, divided
by the source's target, so all sources reach their targets at time 1.  The
documents of all sources are sorted by finish time and the mix ends where the
word budget is used up.  A source whose target exceeds its size sends its
documents again, up to ``MOST_REPEATS`` times.

Running totals come from range-sorted rows and per-partition sums, so no source
is ever sorted or summed by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.words import word_count
from clickflow.session import numbered_rows, shared_dir

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Sum of ``value`` up to and including each row, in ``order`` within ``keys`` (which hold no nulls).

    The rows are range-sorted and checkpointed, summed within each partition,
    and raised by the sums of the partitions before.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*keys, *order).checkpoint().withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ordered.groupBy("_part", *keys).agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_part", *keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    return (
        ordered.withColumn("_within", F.sum(value).over(within))
        .join(offsets, ["_part", *keys])
        .withColumn(name, F.col("_offset") + F.col("_within"))
        .drop("_part", "_within", "_offset")
    )


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source: ``source, source_no, source_size, target``.

    Sources in code point order, null last, take the weights in turn.  The
    targets share the words of all sources by weight; one that would exceed
    ``repeats`` times its source's size stops there and the others share the
    rest.  With sources sorted by limit per weight, the common level is the
    largest of the levels reached when the first k sources are at their limits.
    """
    numbered = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    turn = (F.col("source_no") - 1) % len(weights) + 1
    limited = numbered.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))).withColumn(
        "_limit", repeats * F.col("source_size"))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_no")
    table = Window.partitionBy()
    full = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = limited.withColumn("_level", (F.sum("source_size").over(table) - full) / open_weight)
    target = F.least(F.col("_limit").cast("double"), F.max("_level").over(table) * F.col("_weight"))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def fair_queue_mix(docs: DataFrame, size: Column | None = None, weights: tuple[float, ...] = WEIGHTS,
                   repeats: int = MOST_REPEATS, carried: tuple[str, ...] = ()) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored
    but for those named in ``carried``, which come back as they are.
    Returns ``doc_id, size, source_size, target, copies, taken``: ``copies`` is
    how often the mix holds the document and ``taken`` its words in all copies.
    The shuffle order is a hash of the id, so reruns agree; equal rows are
    interchangeable.  Documents without words are never taken, a null source is
    a source of its own, and an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    size = word_count(docs["text"]) if size is None else size
    sized = docs.select("doc_id", "source", size.alias("size"), *carried).checkpoint()
    targets = source_targets(sized, weights, repeats)
    queued = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_no", "source_size", "target", F.xxhash64("doc_id").alias("_turn"), *carried)
    sent = running_total(queued, ["source_no"], ["_turn", "doc_id", "size"], "size", "_sent").checkpoint()

    def finish(earlier_rounds: Column) -> Column:
        return F.try_divide(earlier_rounds * F.col("source_size") + F.col("_sent"), F.col("target"))

    rounds = F.ceil(F.try_divide("target", "source_size")).cast("int")
    copies = sent.where("size > 0").select(
        "size", "doc_id", F.explode(F.sequence(F.lit(0), F.least(rounds, F.lit(repeats)) - 1)).alias("_round"),
        "source_size", "_sent", "target").select("size", "doc_id", finish(F.col("_round")).alias("_finish"))
    budget = sized.agg(F.sum("size")).first()[0]
    queue = running_total(copies, [], ["_finish", "doc_id"], "size", "_used")
    # The mix ends before the first document that no longer fits.
    end = queue.where(F.col("_used") > F.lit(budget)).agg(F.min("_finish")).first()[0]
    taken = [F.when((F.col("size") > 0) & (finish(F.lit(i)) < F.lit(float("inf") if end is None else end)) & (F.lit(i) < rounds), 1)
             .otherwise(0) for i in range(repeats)]
    return sent.withColumn("copies", sum(taken[1:], taken[0])).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *carried)


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    rows = numbered_rows(docs)
    mix = fair_queue_mix(rows, None, weights, repeats, ("_row",)).where("copies > 0")
    taken = mix.select("_row", F.explode(F.sequence(F.lit(1), "copies")).alias("_taken"))
    return rows.join(taken, "_row").select(docs.columns)
