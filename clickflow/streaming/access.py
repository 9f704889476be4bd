"""Access log and HTTP capture jobs over streams of log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.net import ipv4_to_long
from clickflow.operators.once import compute_once
from clickflow.operators.rangejoin import range_join
from clickflow.plans.access_log import access_fields, logged_day
from clickflow.plans.geo import usable_ranges
from clickflow.session import run_dir
from clickflow.sources.tables import read_table, stream_table
from clickflow.streaming.ranking import top_k_stream
from clickflow.streaming.sinks import file_sink, run_available
from clickflow.streaming.wordcounts import count_stream

# Capture time at the start of field 0: yyyyMMddHHmmss with a real date.
CAPTURE_TIME = r"^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"


def stream_page_views(lines: DataFrame) -> DataFrame:
    """Running views per raw request target (field 6, lines with at least 7 fields)."""
    f = access_fields(lines)
    return (
        f.where(F.col("_n") >= 7).select(F.get("_f", 6).alias("path"))
        .groupBy("path").agg(F.count(F.lit(1)).alias("views"))
    )


def daily_referrer_hits(lines: DataFrame) -> DataFrame:
    """Hits per (UTC day of logged time, raw referrer) over lines with more than 10 fields."""
    f = compute_once(access_fields(lines).where(F.col("_n") > 10), day=logged_day(F.col("_f")))
    return (
        f.select("day", F.get("_f", 10).alias("referrer"))
        .where(F.col("day").isNotNull())
        .groupBy("day", "referrer").agg(F.count(F.lit(1)).alias("hits"))
    )


def daily_visitor_estimates(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct clients per UTC day of logged time.

    The state per day is one compact HLL sketch (``2**lg_k`` registers at
    most, about 0.8% relative standard error for ``lg_k=14``), merged across
    micro-batches; late lines update their day's sketch.
    """
    f = access_fields(lines)
    days = compute_once(f, day=logged_day(F.col("_f")))
    return (
        days.select("day", F.get("_f", 0).alias("client"))
        .where(F.col("day").isNotNull())
        .groupBy("day").agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("client"), lg_k)).alias("visitors_est"))
    )


def path_referrer_rows(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, path, referrer`` of lines with more than 10 fields."""
    f = access_fields(lines, "file_name", "line_no")
    return f.where(F.col("_n") > 10).select(
        "file_name", "line_no", F.get("_f", 6).alias("path"), F.get("_f", 10).alias("referrer")
    )


def geo_daily_counts(capture: DataFrame, ranges: DataFrame) -> DataFrame:
    """Hits per (capture day, location) for lines with a capture time and an address in a range.

    The static range table is joined to each micro-batch (broadcast when its
    checked size allows).
    """
    f = F.split(F.col("line"), r"\|", -1)
    rows = capture.select(F.get(f, 0).alias("_t"), F.get(f, 1).alias("_ip"))
    timed = rows.where(F.col("_t").rlike(CAPTURE_TIME)).select(
        F.try_to_date(F.substring("_t", 1, 8), "yyyyMMdd").alias("day"),
        ipv4_to_long(F.col("_ip")).alias("ip_long"),
    ).where(F.col("day").isNotNull() & F.col("ip_long").isNotNull())
    located = range_join(timed, ranges.select("ip_start", "ip_end", "longitude", "latitude"),
                         "ip_long", "ip_start", "ip_end", "inner")
    return located.groupBy("day", "longitude", "latitude").agg(F.count(F.lit(1)).alias("hits"))


# --- jobs over the tables read as streams ----------------------------------

def access_stream_page_views(spark: SparkSession, base: str) -> DataFrame:
    counts = stream_page_views(stream_table(spark, base, "access_lines"))
    return count_stream(spark, counts, run_dir(spark, "access_stream_page_views"), ["path"])


def access_stream_top_referrers(spark: SparkSession, base: str) -> DataFrame:
    counts = daily_referrer_hits(stream_table(spark, base, "access_lines"))
    out = run_dir(spark, "access_stream_top_referrers")
    return top_k_stream(spark, counts, out, ["day"], "referrer", "hits", 10)


def access_stream_unique_visitors_approx(spark: SparkSession, base: str) -> DataFrame:
    counts = daily_visitor_estimates(stream_table(spark, base, "access_lines"))
    return count_stream(spark, counts, run_dir(spark, "access_stream_unique_visitors_approx"), ["day"])


def access_stream_file_sink(spark: SparkSession, base: str) -> DataFrame:
    rows = path_referrer_rows(stream_table(spark, base, "access_lines"))
    out = run_dir(spark, "access_stream_file_sink")
    run_available(file_sink(rows, out + "/files", out + "/checkpoint"))
    return spark.read.parquet(out + "/files")


def http_stream_geo_counts(spark: SparkSession, base: str) -> DataFrame:
    ranges = usable_ranges(read_table(spark, base, "ip_ranges"))
    counts = geo_daily_counts(stream_table(spark, base, "http_lines"), ranges)
    return count_stream(spark, counts, run_dir(spark, "http_stream_geo_counts"), ["day", "longitude", "latitude"])
