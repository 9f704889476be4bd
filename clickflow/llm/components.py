"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a, b``): the smallest node that can be reached.

    Each round joins every group to its smallest neighbouring group and on to the
    end of that chain, until no link leaves a group.
    """
    links = links.where("a != b").checkpoint()
    both = links.select(F.col("a").alias("node"), "b").union(links.select(F.col("b").alias("node"), F.col("a").alias("b")))
    nodes = both.groupBy("node").agg(F.least("node", F.min("b")).alias("component")).checkpoint()
    while True:
        a, b = nodes.toDF("a", "ca"), nodes.toDF("b", "cb")
        open_links = links.join(a, "a").join(b, "b").where("ca != cb")
        moves = open_links.groupBy(F.greatest("ca", "cb").alias("component")).agg(F.min(F.least("ca", "cb")).alias("to")).checkpoint()
        if moves.isEmpty():
            return nodes
        further = True
        while further:  # each time twice as far
            onward = moves.select(F.col("component").alias("to"), F.col("to").alias("next"))
            moves = moves.select("component", "to").join(onward, "to", "left").select(
                "component", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")).checkpoint()
            further = not moves.where("moved").isEmpty()
        nodes = nodes.join(moves, "component", "left").select("node", F.coalesce("to", "component").alias("component")).checkpoint()
