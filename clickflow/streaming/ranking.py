"""Keep the top k items of every group current over a stream of growing counts.

Counts from an update-mode aggregation only grow.  An item that did not change
in a micro-batch was already beaten by each item of its group's previous top k,
and those can only have gained since, so the new top k lies within the previous
top k plus the items that changed.  Each micro-batch therefore ranks only the
groups it touched, from its own changed rows and the stored ranking of those
groups, instead of re-ranking every group's full counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.streaming.sinks import BATCH, seed_log, current_rows, run_available

# Every so many batches the whole ranking is written, so a batch reads at most this many earlier ones.
SNAPSHOT_BATCHES = 10


def _rank(rows: DataFrame, group: list[str], extra: list[str], item: str, value: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col(item).asc())
    ranked = rows.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select(*group, *extra, F.col("position").cast("int"), item, value)


def top_k_stream(spark: SparkSession, counts: DataFrame, out: str, group: list[str], item: str, value: str,
                 k: int, extra: list[str] | None = None, mode: str = "update") -> DataFrame:
    """Run ``counts`` to the end of the available input, keeping the top ``k`` ``item`` per ``group``.

    ``mode='update'`` (default) ranks only the groups each micro-batch
    touched, as described above.  ``mode='append'`` is for counts built
    with a watermark: each group arrives once, final, and is ranked as is.
    Returns the current ranking ``(group..., extra..., position, item, value)``.
    """
    extra = list(extra or [])
    ranking = out + "/ranking"
    seed_log(_rank(counts, group, extra, item, value, k), ranking)

    keys, values = [*group, "position"], [*extra, item, value]

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*group, *extra, item, value)
        if mode == "update" and batch_id > 0:
            # The ranking as of the previous batch; a replayed batch ignores its own earlier attempt.
            # Batch ids continue across restarts, so only a query's first batch has nothing stored.
            snapshot = (batch_id - 1) // SNAPSHOT_BATCHES * SNAPSHOT_BATCHES
            log = spark.read.parquet(ranking).where((F.col(BATCH) >= snapshot) & (F.col(BATCH) < batch_id))
            latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
            stored = latest.select(*group, *[F.col(f"_v.{c}").alias(c) for c in values])
            whole = batch_id % SNAPSHOT_BATCHES == 0
            previous = stored if whole else stored.join(rows.select(*group).distinct(), group, "left_semi")
            rows = rows.unionByName(previous).groupBy(*group, *extra, item).agg(F.max(value).alias(value))
        _rank(rows, group, extra, item, value, k).write.mode("overwrite").parquet(f"{ranking}/{BATCH}={batch_id}")

    writer = counts.writeStream.outputMode(mode).option("checkpointLocation", out + "/checkpoint").foreachBatch(step)
    run_available(writer)
    return current_rows(spark, ranking, [*group, "position"]).select(*group, *extra, "position", item, value)
