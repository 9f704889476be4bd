"""Importance of nodes by the traffic that reaches them, directly and through other nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import shared_dir


def node_importance(moves: DataFrame, nodes: DataFrame, follow: float = 0.85, error: float = 1e-4) -> DataFrame:
    """``node, importance`` of every row of ``nodes`` (``node``, distinct), given ``moves`` (``a, b, n``: n moves from a to b).

    A reader steps along a move with probability ``follow``, each single one being equally likely, and otherwise, or
    where none leads out, to any node.  ``importance`` is the long-run share of steps that end in a node; it sums to 1
    and has a relative error of at most ``error``.  An empty table gives no rows.

    Up to a common factor, importance is the sum of what reaches a node over paths of every length.  Each round
    adds the paths one move longer.  Once all nodes gain or lose at similar rates from round to round, the highest and lowest
    rate bound all that is still to come, so few rounds are needed.
    """
    shared_dir(moves.sparkSession)
    out = moves.groupBy("a").agg(F.sum("n").alias("_out"))
    shares = moves.join(out, "a").select("a", "b", (follow * F.col("n") / F.col("_out")).alias("share")).checkpoint()
    state = nodes.select("node", F.lit(1.0).alias("total"), F.lit(1.0).alias("latest")).checkpoint()
    while True:
        arriving = shares.join(state.select(F.col("node").alias("a"), "latest"), "a").where("latest > 0").groupBy(
            F.col("b").alias("node")).agg(F.sum(F.col("share") * F.col("latest")).alias("_next"))
        moved = state.join(arriving, "node", "left").withColumn("_next", F.coalesce("_next", F.lit(0.0))).checkpoint()
        rate = F.col("_next") / F.col("latest")
        found = moved.where("latest > 0").agg(F.min(rate).alias("low"), F.max(rate).alias("high"), F.sum("_next").alias("all")).first()
        if not found["all"]:  # no path is longer, or there are no nodes
            rest = most = F.lit(0.0)
        else:
            # What is still to come reaches a node at most at the highest rate, and never exceeds what comes to all of them.
            everything = F.lit(found["all"] / (1 - follow))
            most = F.least(everything, F.col("_next") / (1 - found.high)) if found.high < 1 else everything
            least = F.col("_next") / (1 - min(found.low, follow))
            rest = (least + F.greatest(most, least)) / 2
            most = F.greatest(most, least) - rest
        # Half of the allowed error is for the total that importance is divided by.
        worst = moved.agg(F.max(most / (F.col("total") + rest))).first()[0]
        if worst is None or worst <= error / 2:
            result = moved.select("node", (F.col("total") + rest).alias("_value"))
            everything = result.agg(F.sum("_value")).first()[0] or 1.0
            return result.select("node", (F.col("_value") / F.lit(everything)).alias("importance"))
        state = moved.select("node", (F.col("total") + F.col("_next")).alias("total"), F.col("_next").alias("latest"))
