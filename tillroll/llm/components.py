"""Connected components of a link table, by distributed rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: rows (node, component).

    ``links`` has the columns ``a`` and ``b``; direction, repeats and loops don't matter, and
    links with a null end are left out. Nodes without links are absent. Rounds alternate
    between tying each node's larger neighbours to its smallest one and tying all its
    neighbours to it, until the links are stars. The number of rounds follows the logarithm
    of the number of nodes, and every round shuffles the links that are left.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # Large star: every larger neighbour of a node joins the smallest of its neighbourhood.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        # Small star: the smaller neighbours of a node, and the node, join the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                           F.struct("a", F.col("m").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        after = stored(small, "links")
        changed = after.exceptAll(edges).limit(1).count() + edges.exceptAll(after).limit(1).count()
        discard(edges)
        edges = after
        if not changed:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
