"""IP geolocation: load the range table, look up addresses, report coverage.

Ranges come from a pipe-delimited file: field 2 and 3 are the inclusive start
and end as decimal integers, 13 and 14 the longitude and latitude as text.  A
line is usable with at least 15 fields and integer fields 2 and 3; a repeated
line gives one range.  Lookups use the binned range join of
:mod:`clickflow.operators.rangejoin`, and reports that only need counts
aggregate the log per address first, so a crawler sending a tenth of all
lines becomes one row before any shuffle or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.net import ipv4_to_long
from clickflow.functions.text import split_fields
from clickflow.operators.once import compute_once
from clickflow.operators.rangejoin import DEFAULT_BIN_BITS, range_join, range_join_next
from clickflow.session import run_dir
from clickflow.sources.tables import read_table

DECIMAL = r"^[0-9]+\z"
RANGE_COLUMNS = ["ip_start", "ip_end", "start_text", "longitude", "latitude"]


def parse_range_lines(lines: DataFrame) -> DataFrame:
    """Distinct range lines with their typed fields and a ``usable`` flag."""
    f = F.split(F.col("line"), r"\|", -1)
    start_ok = F.get(f, 2).rlike(DECIMAL) & F.get(f, 2).try_cast("bigint").isNotNull()
    end_ok = F.get(f, 3).rlike(DECIMAL) & F.get(f, 3).try_cast("bigint").isNotNull()
    usable = F.coalesce((F.size(f) >= 15) & start_ok & end_ok, F.lit(False))
    return lines.select("line").distinct().select(
        "line",
        usable.alias("usable"),
        F.when(usable, F.get(f, 2).try_cast("bigint")).alias("ip_start"),
        F.when(usable, F.get(f, 3).try_cast("bigint")).alias("ip_end"),
        F.when(usable, F.get(f, 1)).alias("start_text"),
        F.when(usable, F.get(f, 13)).alias("longitude"),
        F.when(usable, F.get(f, 14)).alias("latitude"),
    )


def usable_ranges(lines: DataFrame) -> DataFrame:
    """Usable ranges ``(ip_start, ip_end, start_text, longitude, latitude)``."""
    return parse_range_lines(lines).where("usable").select(*RANGE_COLUMNS)


def overlapping_ranges(ranges: DataFrame, bin_bits: int = DEFAULT_BIN_BITS) -> DataFrame:
    """Ranges that start at or before the end of a range with a smaller start.

    The highest earlier end is found inside each start bin by a window
    partitioned on the bin, and across bins from per-bin maxima; only the
    per-bin step (at most ``2**(32-bin_bits)`` rows) is unpartitioned.
    """
    b = ranges.withColumn("_sbin", F.shiftright("ip_start", bin_bits))
    earlier = Window.partitionBy("_sbin").orderBy("ip_start", "ip_end").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = b.groupBy("_sbin").agg(F.max("ip_end").alias("_m"))
    carry = per_bin.select(
        "_sbin", F.max("_m").over(Window.orderBy("_sbin").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    return (
        b.withColumn("_prev", F.max("ip_end").over(earlier))
        .join(F.broadcast(carry), "_sbin")
        .where(F.greatest("_prev", "_carry") >= F.col("ip_start"))
        .drop("_sbin", "_prev", "_carry")
    )


def load_ranges(lines: DataFrame, out: str) -> DataFrame:
    """Write usable ranges and rejected lines under ``out``; fail on overlapping ranges.

    A usable range also needs ``start <= end``.  Rejected lines (header,
    malformed, reversed) are kept with their text in ``out/valid=false``.
    """
    parsed = parse_range_lines(lines)
    parsed = parsed.withColumn("usable", F.col("usable") & (F.col("ip_start") <= F.col("ip_end")))
    parsed.select(
        F.when(~F.col("usable"), F.col("line")).alias("line"),
        *[F.when(F.col("usable"), F.col(c)).alias(c) for c in RANGE_COLUMNS],
        F.col("usable").alias("valid"),
    ).write.mode("errorifexists").partitionBy("valid").parquet(out)
    stored = lines.sparkSession.read.parquet(out)
    ranges = stored.where(F.col("valid").cast("boolean")).select(*RANGE_COLUMNS)
    clashes = overlapping_ranges(ranges).limit(5).collect()
    if clashes:
        raise ValueError(f"IP ranges overlap, for example {[tuple(r) for r in clashes]}")
    return ranges


def capture_addresses(http_lines: DataFrame) -> DataFrame:
    """Capture rows that have an address field, with ``ip`` and ``ip_long``."""
    f = F.split(F.col("line"), r"\|", -1)
    return (
        http_lines.select("capture_file", f.alias("_f"))
        .where(F.size("_f") >= 2)
        .select("capture_file", F.get("_f", 1).alias("ip"))
        .withColumn("ip_long", ipv4_to_long(F.col("ip")))
    )


def _location(ranges: DataFrame) -> DataFrame:
    return ranges.select("ip_start", "ip_end", "longitude", "latitude")


def locate(http_lines: DataFrame, range_lines: DataFrame) -> DataFrame:
    """Each capture row with the range holding its address, nulls if none."""
    facts = capture_addresses(http_lines)
    joined = range_join(facts, _location(usable_ranges(range_lines)), "ip_long", "ip_start", "ip_end", "left")
    return joined.select("capture_file", "ip", "ip_long", "ip_end", "longitude", "latitude")


def locate_next(http_lines: DataFrame, range_lines: DataFrame) -> DataFrame:
    """Each capture row with the range holding its address, else the next one up, else the last."""
    facts = capture_addresses(http_lines)
    joined = range_join_next(facts, _location(usable_ranges(range_lines)), "ip_long", "ip_start", "ip_end")
    return joined.select("capture_file", "ip", "ip_long", "ip_end", "longitude", "latitude")


def coverage(http_lines: DataFrame, range_lines: DataFrame) -> DataFrame:
    """Capture lines per lookup outcome: invalid, inside, gap, below or above."""
    f = F.split(F.col("line"), r"\|", -1)
    per_ip = (
        http_lines.select(ipv4_to_long(F.get(f, 1)).alias("ip_long"))
        .groupBy("ip_long")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    ranges = _location(usable_ranges(range_lines))
    lowest, highest = ranges.agg(F.min("ip_start")).scalar(), ranges.agg(F.max("ip_end")).scalar()
    hit = range_join(per_ip.where(F.col("ip_long").isNotNull()), ranges.select("ip_start", "ip_end"),
                     "ip_long", "ip_start", "ip_end", "left")
    inside = hit.groupBy("ip_long", "lines").agg(F.max(F.col("ip_start").isNotNull()).alias("_in"))
    outcome = (
        F.when(F.col("ip_long").isNull(), "invalid")
        .when(F.col("_in"), "inside")
        .when(F.col("ip_long") < lowest, "below")
        .when(F.col("ip_long") > highest, "above")
        .otherwise("gap")
    )
    labelled = (
        inside.unionByName(per_ip.where(F.col("ip_long").isNull()).withColumn("_in", F.lit(False)))
        .select(outcome.alias("outcome"), "lines")
    )
    counts = labelled.groupBy("outcome").agg(F.sum("lines").alias("lines"))
    total = counts.agg(F.sum("lines")).scalar()
    return counts.select("outcome", "lines", (F.col("lines") / total).alias("share"))


def hits_per_location(http_lines: DataFrame, range_lines: DataFrame) -> DataFrame:
    """Located capture rows per (longitude, latitude), plus one null row for the rest."""
    per_ip = capture_addresses(http_lines).groupBy("ip_long").agg(F.count(F.lit(1)).alias("_n"))
    joined = range_join(per_ip, _location(usable_ranges(range_lines)), "ip_long", "ip_start", "ip_end", "left")
    return joined.groupBy("longitude", "latitude").agg(F.sum("_n").alias("hits"))


def client_ranges(access_lines: DataFrame, range_lines: DataFrame) -> DataFrame:
    """Every distinct valid client address of the access log with each range holding it."""
    first = F.get(split_fields(F.col("line"), " "), 0)
    clients = (
        access_lines.where(F.col("line") != "")
        .select(first.alias("client_ip"))
        .groupBy("client_ip")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("client_ip", ipv4_to_long(F.col("client_ip")).alias("ip_long"))
        .where(F.col("ip_long").isNotNull())
    )
    joined = range_join(clients, _location(usable_ranges(range_lines)), "ip_long", "ip_start", "ip_end", "left")
    return joined.select("client_ip", "ip_long", "ip_start", "ip_end", "longitude", "latitude")


def views_by_client_location(access_lines: DataFrame, range_lines: DataFrame) -> DataFrame:
    """Page views (lines with at least 7 fields) per location of the client address.

    Views are counted per address first, so the join sees one row per
    distinct client.  Views from invalid or unlocated addresses form one row
    with null longitude and latitude.
    """
    f = split_fields(F.col("line"), " ")
    per_ip = (
        compute_once(access_lines.select("line"), _f=f)
        .where(F.size("_f") >= 7)
        .select(ipv4_to_long(F.get("_f", 0)).alias("ip_long"))
        .groupBy("ip_long").agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = range_join(per_ip, _location(usable_ranges(range_lines)), "ip_long", "ip_start", "ip_end", "left")
    return joined.groupBy("longitude", "latitude").agg(F.sum("_n").alias("views"))


# --- jobs over the tables --------------------------------------------------

def ip_range_load(spark: SparkSession, base: str) -> DataFrame:
    return load_ranges(read_table(spark, base, "ip_ranges"), run_dir(spark, "ip_range_load"))


def ip_location_lookup(spark: SparkSession, base: str) -> DataFrame:
    return locate(read_table(spark, base, "http_lines"), read_table(spark, base, "ip_ranges"))


def ip_location_next_range(spark: SparkSession, base: str) -> DataFrame:
    return locate_next(read_table(spark, base, "http_lines"), read_table(spark, base, "ip_ranges"))


def ip_lookup_coverage(spark: SparkSession, base: str) -> DataFrame:
    return coverage(read_table(spark, base, "http_lines"), read_table(spark, base, "ip_ranges"))


def views_per_location(spark: SparkSession, base: str) -> DataFrame:
    return hits_per_location(read_table(spark, base, "http_lines"), read_table(spark, base, "ip_ranges"))


def access_client_ranges(spark: SparkSession, base: str) -> DataFrame:
    return client_ranges(read_table(spark, base, "access_lines"), read_table(spark, base, "ip_ranges"))


def access_location_views(spark: SparkSession, base: str) -> DataFrame:
    """Page views per client location of the web access log."""
    return views_by_client_location(read_table(spark, base, "access_lines"), read_table(spark, base, "ip_ranges"))
