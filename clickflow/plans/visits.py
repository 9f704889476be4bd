"""Visits to the site: paths, moves between pages, sources of visits and returning visitors.

A hit is one distinct (file_name, line_no) with a well-formed access line.  A client's hits form a
visit until more than 30 minutes pass between two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.importance import node_importance
from clickflow.operators.visits import with_visits
from clickflow.plans.access_log import distinct_hits, parsed_hits, utc_day
from clickflow.sources.tables import read_table

GAP_SECONDS = 1800


def visit_hits(lines: DataFrame, *columns: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Every hit with its visit: ``client_ip, ts, target``, further ``columns``, ``visit_start, position, previous``.

    ``previous`` is the target of the hit before it in the visit.
    """
    hits = distinct_hits(lines, *[F.col(c) for c in ("client_ip", "ts", "target", *columns)])
    return with_visits(hits, "client_ip", "ts", ["file_name", "line_no"], "target", gap_seconds)


def page_paths(lines: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The request targets of each visit in order, one row for each hit."""
    return visit_hits(lines, gap_seconds=gap_seconds).select("client_ip", "visit_start", "position", "ts", "target")


def page_moves(lines: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """How often visitors move from one target to the next: ``from_target, to_target, moves``.

    A null ``from_target`` is an entry, a null ``to_target`` an exit.  Every hit of a target is left once,
    so its exits are its hits less the moves from it to other hits.
    """
    moves = visit_hits(lines, gap_seconds=gap_seconds).groupBy(
        F.col("previous").alias("from_target"), F.col("target").alias("to_target")).agg(F.count(F.lit(1)).alias("moves")).checkpoint()
    ends = F.array(F.struct(F.col("to_target").alias("from_target"), F.col("moves").alias("_left")),
                   F.struct("from_target", (-F.col("moves")).alias("_left")))
    exits = moves.select(F.inline(ends)).where("from_target is not null").groupBy("from_target").agg(F.sum("_left").alias("moves")).where("moves > 0")
    return moves.unionByName(exits.withColumn("to_target", F.lit(None).cast("string")))


def importance_of_pages(lines: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``target, importance``: the share of the site's traffic that flows to each page, directly and through other pages."""
    moves = visit_hits(lines, gap_seconds=gap_seconds).groupBy(F.col("previous").alias("a"), F.col("target").alias("b")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    found = node_importance(moves.where("a is not null"), moves.select(F.col("b").alias("node")).distinct())
    return found.withColumnRenamed("node", "target")


def visits_by_source(lines: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Visits per referrer of their first hit: ``source, visits, hits, single_hit_visits``; null where the line has no referrer."""
    hits = visit_hits(lines, "referrer", gap_seconds=gap_seconds)
    visits = hits.groupBy("client_ip", "visit_start").agg(
        F.min_by("referrer", "position").alias("source"), F.count(F.lit(1)).alias("hits"))
    return visits.groupBy("source").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("hits").alias("hits"), F.count_if(F.col("hits") == 1).alias("single_hit_visits"))


def retention(lines: DataFrame) -> DataFrame:
    """Of the visitors first seen on ``first_day``, how many are active on ``day``.

    Each visitor's days are gathered in one set, merged before the shuffle, so a crawler moves as one short array per task.
    """
    days = parsed_hits(lines).where("valid").groupBy("client_ip").agg(F.collect_set(utc_day(F.col("ts"))).alias("_days"))
    return days.select(F.array_min("_days").alias("first_day"), F.explode("_days").alias("day")).groupBy("first_day", "day").agg(
        F.count(F.lit(1)).alias("visitors"))


# --- jobs over the access_lines table -------------------------------------

def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "access_lines")


def session_page_paths(spark: SparkSession, base: str) -> DataFrame:
    """The ordered request targets of each client visit, however long it is."""
    return page_paths(_lines(spark, base))


def session_page_flow(spark: SparkSession, base: str) -> DataFrame:
    """Moves from each page to the next within a visit, with entries and exits."""
    return page_moves(_lines(spark, base))


def page_importance(spark: SparkSession, base: str) -> DataFrame:
    """How much of the site's traffic flows to each page, directly and through other pages."""
    return importance_of_pages(_lines(spark, base))


def visit_sources(spark: SparkSession, base: str) -> DataFrame:
    """Visits that each referrer brings, and how much those visitors then view."""
    return visits_by_source(_lines(spark, base))


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many of the visitors first seen on a day come back on each later day."""
    return retention(_lines(spark, base))
