"""Web access log jobs: page views, referrers, clients, status codes, typed loads.

Two readings of a line are used, as each report needs:

* **Field reports** split the raw line on single spaces like a JVM
  ``String.split`` and take fields by position (6 = request target,
  8 = status, 10 = quoted referrer), counting every row, repeats included.
* **Hit reports** keep only well-formed combined-log lines, count each
  (file_name, line_no) once even when a log chunk was shipped twice, and
  use the logged time converted to UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.text import concat_label, split_fields
from clickflow.functions.weblog import clf_time_from_fields, parse_access_lines
from clickflow.operators.once import compute_once
from clickflow.operators.partitioning import partition_profile, repartition_by_key
from clickflow.operators.topk import top_k, top_n_per_group
from clickflow.operators.visits import with_visits
from clickflow.session import run_dir
from clickflow.sources.sinks import read_pair_lines, sink_text
from clickflow.sources.tables import read_table

HIT_COLUMNS = [
    "file_name", "line_no", "server", "client_ip", "user_name", "ts", "method",
    "target", "protocol", "status", "bytes", "referrer", "agent",
]

SECONDS_PER_DAY = 86400


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts) -> F.Column:
    """Timestamp truncated to the whole UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def access_fields(lines: DataFrame, *extra: str) -> DataFrame:
    """Each line with its space-split fields in ``_f`` and their count in ``_n``.

    The split runs once per line even though later filters test ``_n``.
    """
    split = compute_once(lines.select(*extra, "line"), _f=split_fields(F.col("line"), " "))
    return split.select(*extra, "_f", F.size("_f").alias("_n"))


def parsed_hits(lines: DataFrame) -> DataFrame:
    """Every row with its parse: ``valid`` plus the typed hit columns."""
    return parse_access_lines(lines.select("file_name", "line_no", "server", "line"))


def distinct_hits(lines: DataFrame, *columns: F.Column) -> DataFrame:
    """Well-formed hits with ``columns``, one per (file_name, line_no).

    Rows sharing (file_name, line_no) are whole copies, so their parsed
    fields agree and a ``distinct`` on (file_name, line_no) plus the derived
    columns keeps one of them.  Lines are parsed before the shuffle, and
    only the key and the requested fields move, through a hash aggregate.
    """
    hits = parsed_hits(lines).where("valid")
    return hits.select("file_name", "line_no", *columns).distinct()


# --- field reports ---------------------------------------------------------

def page_views(lines: DataFrame) -> DataFrame:
    """Hits per raw request target (field 6); lines with fewer than 7 fields are skipped."""
    f = access_fields(lines)
    return (
        f.where(F.col("_n") >= 7)
        .select(F.get("_f", 6).alias("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def referrer_hits(lines: DataFrame) -> DataFrame:
    """Hits per raw quoted referrer (field 10) over lines with more than 10 fields."""
    f = access_fields(lines)
    return (
        f.where(F.col("_n") > 10)
        .select(F.get("_f", 10).alias("referrer"))
        .groupBy("referrer")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def top_referrers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` referrers with most hits, ties broken by referrer, with a count label."""
    best = top_k(referrer_hits(lines), [F.col("hits").desc(), F.col("referrer").asc()], k)
    return best.select(
        F.col("position").cast("int"), "referrer", "hits", concat_label("hits", "referrer").alias("label")
    )


def top_pages_by_referrer(lines: DataFrame, n: int = 3) -> DataFrame:
    """Per referrer, the targets it sends most hits to, ranked with ties sharing a rank."""
    f = access_fields(lines)
    pairs = (
        f.where(F.col("_n") > 10)
        .select(F.get("_f", 10).alias("referrer"), F.get("_f", 6).alias("target"))
        .groupBy("referrer", "target")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    ranked = top_n_per_group(pairs, ["referrer"], [F.col("hits").desc()], n)
    return ranked.select("referrer", "target", "hits", F.col("rank").cast("int"))


def client_hits(lines: DataFrame) -> DataFrame:
    """Lines per client (text before the first space) over non-empty lines."""
    return (
        lines.where(F.col("line") != "")
        .select(F.substring_index("line", " ", 1).alias("client"))
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def top_clients(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest clients with their share of all counted lines."""
    per_client = client_hits(lines)
    total = per_client.agg(F.sum("hits")).scalar()
    best = top_k(per_client, [F.col("hits").desc(), F.col("client").asc()], k)
    return best.select(
        F.col("position").cast("int"), "client", "hits", (F.col("hits") / total).alias("share")
    )


def status_counts(lines: DataFrame) -> DataFrame:
    """Lines per raw status field (field 8) over lines with at least 9 fields."""
    f = access_fields(lines)
    return (
        f.where(F.col("_n") >= 9)
        .select(F.get("_f", 8).alias("status"))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def unique_visitors(lines: DataFrame) -> DataFrame:
    """Exact distinct clients (field 0) and views per target (field 6)."""
    f = access_fields(lines)
    return (
        f.where(F.col("_n") >= 7)
        .select(F.get("_f", 6).alias("target"), F.get("_f", 0).alias("client"))
        .groupBy("target")
        .agg(F.count_distinct("client").alias("visitors"), F.count(F.lit(1)).alias("views"))
    )


def unique_visitors_approx(lines: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct clients per target with mergeable HLL sketches.

    A sketch stays small (exact list mode) for targets with few visitors and
    is capped at ``2**lg_k`` registers, so many small groups cost little;
    ``lg_k=12`` gives about 1.6% relative standard error.  Sketches hold hashes,
    since they would skip an empty client.
    """
    f = access_fields(lines)
    return (
        f.where(F.col("_n") >= 7)
        .select(F.get("_f", 6).alias("target"), F.get("_f", 0).alias("client"))
        .groupBy("target")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("client"), lg_k)).alias("visitors_est"))
    )


# Scheme, optional user info, then the host of a URL, as written.
URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def referrer_hosts(lines: DataFrame) -> DataFrame:
    """Hits per referring host over lines with more than 10 fields.

    The host is taken from the quoted referrer URL as written (case kept);
    a carriage return after the quote is ignored, ``"-"`` stays ``-`` and a referrer that is not a URL has a null host.
    """
    f = access_fields(lines)
    referrer = F.regexp_replace(F.get("_f", 10), r'^"|"\r?\z', "")
    host = F.when(referrer == "-", F.lit("-")).otherwise(
        F.nullif(F.regexp_extract(referrer, URL_HOST, 1), F.lit(""))
    )
    return (
        f.where(F.col("_n") > 10).select(host.alias("host"))
        .groupBy("host").agg(F.count(F.lit(1)).alias("hits"))
    )


# --- hit reports -----------------------------------------------------------

def daily_views(lines: DataFrame) -> DataFrame:
    """Views per UTC day and request target over distinct well-formed hits."""
    hits = distinct_hits(lines, utc_day(F.col("ts")).alias("day"), F.col("target"))
    return hits.groupBy("day", "target").agg(F.count(F.lit(1)).alias("views"))


def hourly_server_hits(lines: DataFrame) -> DataFrame:
    """Hits and bytes per server and UTC hour over distinct well-formed hits."""
    hits = distinct_hits(lines, F.col("server"), utc_hour(F.col("ts")).alias("hour"), F.col("bytes"))
    return hits.groupBy("server", "hour").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("bytes").alias("bytes")
    )


def hourly_status_classes(lines: DataFrame) -> DataFrame:
    """Hits per UTC hour and status class (``2xx`` ... ``5xx``) over distinct well-formed hits."""
    status_class = F.concat(F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx"))
    hits = distinct_hits(lines, utc_hour(F.col("ts")).alias("hour"), status_class.alias("status_class"))
    return hits.groupBy("hour", "status_class").agg(
        F.count(F.lit(1)).alias("hits")
    )


def sessions_of_clients(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits per client: distinct well-formed hits split where the logged time jumps by more than the gap.

    Rows ``(client_ip, session_start, session_end, hits)``.  One sorted pass finds the visits
    (see :mod:`clickflow.operators.visits`), so a crawler holding a large share of
    the log is still handled by many tasks.
    """
    hits = distinct_hits(lines, F.col("client_ip"), F.col("ts"))
    visits = with_visits(hits, "client_ip", "ts", ["file_name", "line_no"], gap_seconds=gap_seconds)
    return visits.groupBy("client_ip", F.col("visit_start").alias("session_start")).agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("hits"))


def daily_visitors_approx(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct clients per UTC day over well-formed lines (~0.8% error)."""
    hits = parsed_hits(lines).where("valid")
    return hits.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("client_ip"), lg_k)).alias("visitors_est")
    )


def logged_day(fields: F.Column) -> F.Column:
    """UTC day of the bracketed time in fields 3 and 4, null if they are not a time."""
    return utc_day(clf_time_from_fields(fields))


def load_hits(lines: DataFrame, out: str) -> DataFrame:
    """Write the typed hit table and the set-aside malformed lines under ``out``.

    One pass parses every distinct (file_name, line_no) and writes both kinds
    of row, partitioned by ``valid``: typed columns for well-formed lines,
    ``file_name, line_no, line`` for the rest.  Returns the typed table.
    """
    once = lines.select("file_name", "line_no", "server", "line").distinct()
    parsed = parsed_hits(once).withColumn("line", F.when(~F.col("valid"), F.col("line")))
    parsed.write.mode("errorifexists").partitionBy("valid").parquet(out)
    stored = parsed.sparkSession.read.parquet(out)
    return stored.where(F.col("valid").cast("boolean")).select(*HIT_COLUMNS)


def rejected_lines(spark: SparkSession, out: str) -> DataFrame:
    """Malformed lines set aside by :func:`load_hits`."""
    return spark.read.parquet(out).where(~F.col("valid").cast("boolean")).select("file_name", "line_no", "line")


# --- jobs over the access_lines table -------------------------------------

def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "access_lines")


def page_view_report(spark: SparkSession, base: str) -> DataFrame:
    """Hits per raw request target, written as ``(path,views)`` lines to a new folder."""
    out = run_dir(spark, "page_view_report")
    sink_text(page_views(_lines(spark, base)), "path", "views", out)
    return read_pair_lines(spark, out, "path", "views")


def top_referrer_report(spark: SparkSession, base: str) -> DataFrame:
    """The ten referrers sending most hits, each labelled with its count."""
    return top_referrers(_lines(spark, base), 10)


def top_pages_per_referrer(spark: SparkSession, base: str) -> DataFrame:
    return top_pages_by_referrer(_lines(spark, base), 3)


def top_client_ips(spark: SparkSession, base: str) -> DataFrame:
    """The ten busiest client addresses (crawler spotting)."""
    return top_clients(_lines(spark, base), 10)


def status_code_counts(spark: SparkSession, base: str) -> DataFrame:
    return status_counts(_lines(spark, base))


def page_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    return unique_visitors(_lines(spark, base))


def page_unique_visitors_approx(spark: SparkSession, base: str) -> DataFrame:
    return unique_visitors_approx(_lines(spark, base))


def referrer_domain_hits(spark: SparkSession, base: str) -> DataFrame:
    """Hits per referring host: which sites send traffic, whatever the page."""
    return referrer_hosts(_lines(spark, base))


def hourly_status_mix(spark: SparkSession, base: str) -> DataFrame:
    """Hits per UTC hour and status class, for error-rate monitoring."""
    return hourly_status_classes(_lines(spark, base))


def daily_page_views(spark: SparkSession, base: str) -> DataFrame:
    return daily_views(_lines(spark, base))


def client_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Visits of each client address, split at 30-minute gaps of logged time."""
    return sessions_of_clients(_lines(spark, base), 1800)


def hourly_hits(spark: SparkSession, base: str) -> DataFrame:
    return hourly_server_hits(_lines(spark, base))


def daily_unique_visitors_approx(spark: SparkSession, base: str) -> DataFrame:
    return daily_visitors_approx(_lines(spark, base))


def access_log_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed hit table of the access log; malformed lines are kept apart."""
    return load_hits(_lines(spark, base), run_dir(spark, "access_log_load"))


def server_partition_profile(lines: DataFrame, n: int = 3) -> DataFrame:
    """Rows per partition when the log is hash-partitioned by server into ``n`` parts.

    A row's partition depends only on its server, so rows are first counted
    per server (map-side) and the per-server counts are what get
    repartitioned: the same placement as moving every row, without
    shuffling the log itself.
    """
    per_server = lines.groupBy("server").agg(F.count(F.lit(1)).alias("_n"))
    spread = repartition_by_key(per_server, n, "server")
    return partition_profile(spread, weight="_n").select(F.col("partition_id").cast("int"), "rows")


def key_partition_profile(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Rows per partition after hash-partitioning the log by server into ``n`` parts."""
    return server_partition_profile(_lines(spark, base), n)
