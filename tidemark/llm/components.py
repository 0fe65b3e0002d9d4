"""Connected components of a link table, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give every node of ``links`` the smallest node that it reaches.

    Returns (node, root).  Each round points all neighbours of a node at the
    smallest of them, first towards larger nodes and then towards smaller
    ones, until nothing changes; the number of rounds grows with the logarithm
    of the longest chain.  A hub is never gathered: its smallest neighbour is
    an aggregate, joined back.  Rounds are cut by ``checkpoint``.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    edges = edges.checkpoint()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Larger neighbours of u move to the smallest node around u.
        large = (
            both.join(both.groupBy("u").agg(F.min("v").alias("m")), "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
            .distinct()
        )
        # So do its smaller neighbours and u itself.
        small = large.join(large.groupBy("u").agg(F.min("v").alias("m")), "u")
        edges = (
            small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        ).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
