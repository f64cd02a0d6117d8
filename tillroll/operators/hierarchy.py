"""Org-chart operators over path-encoded trees (``/`` is the root, ``/3/1/`` a node).

The ancestor relation is built as an equi-join: every node emits one row per proper
ancestor path (as many rows as its depth), which then joins the nodes on path equality.
No theta join or cross product is needed, and the root, which is everyone's ancestor,
is met through partial aggregation rather than one oversized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import parent_path, path_depth


def ancestor_paths(node: str = "org_node"):
    """Array of the proper ancestor paths of a node, root first (empty for the root)."""
    segs = F.filter(F.split(F.col(node), "/"), lambda s: s != "")
    depth = F.size(segs)

    def prefix(i):
        return F.when(i == 0, F.lit("/")).otherwise(
            F.concat(F.lit("/"), F.array_join(F.slice(segs, 1, i), "/"), F.lit("/")))

    return F.when(depth == 0, F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(0), depth - 1), prefix))


def with_parent(df: DataFrame, node: str = "org_node", name: str = "parent_path") -> DataFrame:
    return df.withColumn(name, parent_path(node))


def classify_nodes(df: DataFrame, key: str, node: str = "org_node") -> DataFrame:
    """Label each node 'Root' (the path '/'), 'Inner' (some row's parent is it) or 'Leaf'."""
    nodes = df.filter(F.col(node).isNotNull())
    parents = nodes.select(parent_path(node).alias("_p")).filter(F.col("_p").isNotNull()).distinct()
    joined = nodes.join(parents, nodes[node] == parents["_p"], "left")
    kind = (F.when(F.col(node) == "/", "Root").when(F.col("_p").isNotNull(), "Inner").otherwise("Leaf"))
    return joined.select(key, node, kind.alias("node_type"))


def descendant_stats(df: DataFrame, key: str, node: str = "org_node") -> DataFrame:
    """Per node with someone below it: direct reports, all reports below, and the depth below.

    A node B is below A when A's path is a proper prefix of B's path; members whose
    intermediate manager is missing still count.
    """
    nodes = df.filter(F.col(node).isNotNull()).select(node, path_depth(node).alias("_depth"))
    below = nodes.select(F.explode(ancestor_paths(node)).alias("_anc"), "_depth")
    per_ancestor = below.groupBy("_anc").agg(
        F.count(F.lit(1)).alias("total_reports"),
        F.count(F.when(F.col("_depth") == path_depth("_anc") + 1, True)).alias("direct_reports"),
        F.max("_depth").alias("_max_depth"),
    )
    heads = df.filter(F.col(node).isNotNull()).select(key, node)
    return heads.join(per_ancestor, heads[node] == per_ancestor["_anc"]).select(
        key,
        F.col("direct_reports").cast("bigint"),
        F.col("total_reports").cast("bigint"),
        (F.col("_max_depth") - path_depth(node)).cast("int").alias("depth_below"),
    )


def level_counts(df: DataFrame, key: str, levels: list[int], node: str = "org_node") -> DataFrame:
    """Per top-level division (depth 1), distinct members at each depth in ``levels``.

    Members are counted per division before meeting the division rows, so the join is
    between two small tables; missing levels give 0.
    """
    nodes = df.filter(F.col(node).isNotNull())
    depth = path_depth(node)
    members = nodes.filter(depth.isin(levels)).select(
        F.regexp_extract(F.col(node), r"^/[^/]+/", 0).alias("_division"), depth.alias("_depth"), key)
    counts = members.groupBy("_division").pivot("_depth", levels).agg(F.count_distinct(key))
    divisions = nodes.filter(depth == 1)
    joined = divisions.join(counts, divisions[node] == counts["_division"], "left")
    level_cols = [F.coalesce(F.col(str(lv)), F.lit(0)).cast("bigint").alias(f"level{lv}") for lv in levels]
    return joined.select("*", *level_cols).drop("_division", *[str(lv) for lv in levels])


def reachable(links: DataFrame) -> DataFrame:
    """All pairs (below, above) joined by a chain of ``links``, which have these two columns.

    Every round doubles the length of the chains that are covered, so cycles end, too. Meant
    for graphs such as roles within roles, where the pairs are far fewer than the members.
    """
    pairs = links.distinct().checkpoint()
    known = -1
    while (count := pairs.count()) != known:
        known = count
        longer = pairs.alias("a").join(pairs.alias("b"), F.col("a.above") == F.col("b.below")).select("a.below", "b.above")
        pairs = pairs.union(longer).distinct().checkpoint()
    return pairs
