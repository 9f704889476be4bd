"""Class score jobs: ranks, running aggregates, offsets and whole-class values.

Score rows are the JSON object lines with integer ``clazz`` and ``score``
(``name`` is its string or null); repeated lines are repeated rows.

Most window results here depend only on a row's (clazz, score): with the SQL
default frame, rows with equal scores (peers) share their rank and running
values.  Those jobs aggregate to one row per (clazz, score) first (map-side
partial counts), compute the window over that small table, and join the
result back to the rows.  Jobs whose answer depends on row positions
(row_number, lag, lead) number the rows from a range-sorted checkpoint and
join neighbours on (clazz, position).  Either way a class holding a third of
all rows is never sorted by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.operators.once import compute_once
from clickflow.operators.windows import global_row_number, row_number_within, shifted_within, window_global_agg
from clickflow.operators.rangejoin import bounded_broadcast
from clickflow.session import shared_dir
from clickflow.sources.files import infer_json_schema, scan_json_lines, sql_over_views
from clickflow.sources.tables import read_table

SCORE_COLUMNS = ["clazz", "name", "score"]

# Scores of the top three ranks per class, ties sharing a rank, as SQL over the ``score`` view.  Ranks are
# taken over distinct scores, so the ties of a large class are never gathered in one task.
CLASS_TOP3_SQL = """
SELECT clazz, score, CAST(1 + coalesce(better, 0) AS INT) AS rank
FROM (
  SELECT clazz, score, sum(count(*)) OVER (
    PARTITION BY clazz ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS better
  FROM score
  GROUP BY clazz, score
)
WHERE coalesce(better, 0) < 3
"""


def integer_member(v: Column, key: str) -> Column:
    """Member ``key`` of a JSON object if it is a 64-bit integer, else null."""
    member = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(member) == "BIGINT", member.cast("bigint"))


def string_member(v: Column, key: str) -> Column:
    """Member ``key`` of a JSON object if it is a string, else null."""
    member = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", member.cast("string"))


def parsed_objects(lines: DataFrame) -> DataFrame:
    """Lines that are JSON objects, parsed once into variant column ``_v``."""
    parsed = compute_once(lines.select("line"), _v=F.try_parse_json(F.col("line")))
    return parsed.where(F.schema_of_variant("_v").startswith("OBJECT")).select("_v")


def score_objects(lines: DataFrame) -> DataFrame:
    """Lines that are JSON objects, as ``(clazz, name, score)`` with non-integers null."""
    return parsed_objects(lines).select(
        integer_member(F.col("_v"), "clazz").alias("clazz"),
        string_member(F.col("_v"), "name").alias("name"),
        integer_member(F.col("_v"), "score").alias("score"),
    )


def score_rows(lines: DataFrame) -> DataFrame:
    """Score rows: JSON objects with integer clazz and score."""
    return score_objects(lines).where(F.col("clazz").isNotNull() & F.col("score").isNotNull())


def read_score_rows(lines: DataFrame) -> DataFrame:
    """The rows of :func:`score_rows`, read through the schema inferred from them.

    Other lines and other members have no say in the schema.  A name is text, whatever type is inferred for it.
    """
    v = F.col("_v")
    valid = parsed_objects(lines).where(integer_member(v, "clazz").isNotNull() & integer_member(v, "score").isNotNull())
    inferred = infer_json_schema(valid, parsed="_v").where(F.col("column_name").isin(SCORE_COLUMNS)).collect()
    types = {"clazz": "BIGINT", "name": "STRING", "score": "BIGINT"} | {r.column_name: r.data_type for r in inferred}
    rows = scan_json_lines(valid, schema=", ".join(f"{c} {types[c]}" for c in SCORE_COLUMNS), parsed="_v")
    return rows.withColumn("name", F.col("name").cast("string"))


def peer_stats(rows: DataFrame) -> DataFrame:
    """Per (clazz, score), descending: rank, dense rank and running count/sum/min/max.

    The frame runs from the best score through the current score's peers.
    """
    per_score = rows.groupBy("clazz", "score").agg(F.count(F.lit(1)).alias("_n"))
    down = Window.partitionBy("clazz").orderBy(F.col("score").desc())
    upto = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_count = F.sum("_n").over(upto)
    running_sum = F.sum(F.col("_n") * F.col("score")).over(upto)
    return per_score.select(
        "clazz",
        "score",
        (running_count - F.col("_n") + 1).cast("int").alias("rank"),
        F.row_number().over(down).cast("int").alias("dense_rank"),
        running_count.cast("bigint").alias("running_count"),
        running_sum.cast("bigint").alias("running_sum"),
        (running_sum / running_count).cast("double").alias("running_avg"),
        F.max("score").over(upto).alias("running_max"),
        F.col("score").alias("running_min"),
    )


def with_peer_stat(rows: DataFrame, stat: str) -> DataFrame:
    """Every score row with one peer statistic joined on (clazz, score)."""
    return with_statistics(rows, peer_stats(rows).select("clazz", "score", stat), ["clazz", "score"]).select(*SCORE_COLUMNS, stat)


def with_statistics(rows: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``stats``, one row per ``keys``, to the rows without moving these.

    The statistics are checkpointed and counted; they are broadcast unless they
    are too many, in which case both sides are shuffled.
    """
    shared_dir(rows.sparkSession)
    return rows.join(bounded_broadcast(stats.checkpoint())[0], keys)


def position_order() -> list[Column]:
    """Score descending, then name ascending with null names first."""
    return [F.col("score").desc(), F.col("name").asc_nulls_first()]


def class_extremes(rows: DataFrame) -> DataFrame:
    """Per class, the name of its first and last row in :func:`position_order`.

    ``min``/``max`` over (-score, name present, name) pick the same rows as a
    first_value/last_value over the whole class, but aggregate map-side.
    """
    key = F.struct((-F.col("score")).alias("s"), F.col("name").isNotNull().alias("p"), F.col("name").alias("n"))
    return rows.groupBy("clazz").agg(
        F.min(key).getField("n").alias("top_name"), F.max(key).getField("n").alias("bottom_name")
    )


def class_aggregates(rows: DataFrame) -> DataFrame:
    """Every score row with its class's row count, maximum and mean.

    A grouped aggregate joined back instead of a window over each whole class.
    """
    per_class = rows.groupBy("clazz").agg(
        F.count(F.lit(1)).alias("class_rows"), F.max("score").alias("class_max"),
        F.avg("score").cast("double").alias("class_avg"),
    )
    return with_statistics(rows, per_class, ["clazz"]).select(*SCORE_COLUMNS, "class_rows", "class_max", "class_avg")


# --- jobs over the score_json table ---------------------------------------

def _rows(spark: SparkSession, base: str) -> DataFrame:
    return score_rows(read_table(spark, base, "score_json"))


def score_schema_inference(spark: SparkSession, base: str) -> DataFrame:
    """Inferred schema of the score JSON lines, one row per top-level key."""
    objects = parsed_objects(read_table(spark, base, "score_json"))
    return infer_json_schema(objects, parsed="_v")


def class_top3_scores(spark: SparkSession, base: str) -> DataFrame:
    """Rows with the top three scores per class, ranked by SQL over a view of the score rows."""
    return top3_scores(read_score_rows(read_table(spark, base, "score_json")))


def top3_scores(rows: DataFrame) -> DataFrame:
    ranks = sql_over_views(rows.sparkSession, CLASS_TOP3_SQL, score=rows)
    return with_statistics(rows, ranks, ["clazz", "score"]).select(*SCORE_COLUMNS, "rank")


def class_max_score(spark: SparkSession, base: str) -> DataFrame:
    objects = score_objects(read_table(spark, base, "score_json")).where(F.col("clazz").isNotNull())
    return objects.groupBy("clazz").agg(F.max("score").alias("max_score"), F.count(F.lit(1)).alias("rows"))


def score_rank_all(spark: SparkSession, base: str) -> DataFrame:
    return with_peer_stat(_rows(spark, base), "rank")


def score_dense_rank(spark: SparkSession, base: str) -> DataFrame:
    return with_peer_stat(_rows(spark, base), "dense_rank")


def score_running_count(spark: SparkSession, base: str) -> DataFrame:
    return with_peer_stat(_rows(spark, base), "running_count")


def score_running_sum(spark: SparkSession, base: str) -> DataFrame:
    return with_peer_stat(_rows(spark, base), "running_sum")


def score_running_avg(spark: SparkSession, base: str) -> DataFrame:
    return with_peer_stat(_rows(spark, base), "running_avg")


def score_running_max(spark: SparkSession, base: str) -> DataFrame:
    return with_peer_stat(_rows(spark, base), "running_max")


def score_running_min(spark: SparkSession, base: str) -> DataFrame:
    return with_peer_stat(_rows(spark, base), "running_min")


def numbered_rows(rows: DataFrame) -> DataFrame:
    """Score rows with their 1-based ``row_number`` in :func:`position_order` within the class.

    Computed without a per-class window, so a class holding most rows is
    still numbered by many tasks.
    """
    return row_number_within(rows, ["clazz"], position_order(), "row_number")


def score_row_number(spark: SparkSession, base: str) -> DataFrame:
    rows = numbered_rows(_rows(spark, base))
    return rows.select(*SCORE_COLUMNS, F.col("row_number").cast("int"))


def score_lag(spark: SparkSession, base: str) -> DataFrame:
    rows = shifted_within(numbered_rows(_rows(spark, base)), ["clazz"], "row_number", "score", "prev_score", 1, -1)
    return rows.select(*SCORE_COLUMNS, F.col("prev_score").cast("bigint"))


def score_lead(spark: SparkSession, base: str) -> DataFrame:
    rows = shifted_within(numbered_rows(_rows(spark, base)), ["clazz"], "row_number", "score", "next_score", -1, -1)
    return rows.select(*SCORE_COLUMNS, F.col("next_score").cast("bigint"))


def score_first_value(spark: SparkSession, base: str) -> DataFrame:
    rows = _rows(spark, base)
    return with_statistics(rows, class_extremes(rows).select("clazz", "top_name"), ["clazz"]).select(*SCORE_COLUMNS, "top_name")


def score_last_value(spark: SparkSession, base: str) -> DataFrame:
    rows = _rows(spark, base)
    return with_statistics(rows, class_extremes(rows).select("clazz", "bottom_name"), ["clazz"]).select(*SCORE_COLUMNS, "bottom_name")


def score_table_aggregates(spark: SparkSession, base: str) -> DataFrame:
    rows = _rows(spark, base)
    return window_global_agg(rows, {
        "total_rows": F.count(F.lit(1)), "max_score": F.max("score"),
        "min_score": F.min("score"), "avg_score": F.avg("score").cast("double"),
    })


def score_class_aggregates(spark: SparkSession, base: str) -> DataFrame:
    return class_aggregates(_rows(spark, base))


def score_global_row_number(spark: SparkSession, base: str) -> DataFrame:
    rows = _rows(spark, base)
    order = [F.col("score").desc(), F.col("clazz").asc(), F.col("name").asc_nulls_first()]
    numbered = global_row_number(rows, order, "position")
    return numbered.select(F.col("position").cast("bigint"), *SCORE_COLUMNS)
