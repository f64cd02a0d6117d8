"""Ranks within groups and top distinct values, without per-group single-task windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_position


def rank_within(df: DataFrame, group: str, order_by: list[Column], name: str = "n") -> DataFrame:
    """Number rows 1.. within each group in the total order ``order_by``.

    A window partitioned by the group would sort a whole group on one task, and a few
    groups can hold most rows. Instead rows get a global position in (group, order) and
    each group's first position, from a table with one row per group, is subtracted.
    """
    positioned = with_position(df, [F.col(group), *order_by], "_pos")
    firsts = positioned.groupBy(group).agg(F.min("_pos").alias("_first"))
    return positioned.join(firsts, group).withColumn(
        name, (F.col("_pos") - F.col("_first") + 1).cast("int")).drop("_pos", "_first")


def top_distinct_values(df: DataFrame, value: str, n: int) -> DataFrame:
    """Rows whose ``value`` is among the ``n`` highest distinct non-null values, ties kept.

    The distinct values are reduced to ``n`` before they meet the rows, so the joined
    side has at most ``n`` rows and can always be broadcast.
    """
    top = df.select(value).filter(F.col(value).isNotNull()).distinct().orderBy(F.col(value).desc()).limit(n)
    return df.join(F.broadcast(top), value, "left_semi")


def leader_per_group(counts: DataFrame, group: str, member: str, count: str) -> DataFrame:
    """Per group: number of members and the member with the largest count (ties: smallest member)."""
    best = F.max(F.struct(F.col(count), (-F.col(member)).alias("_neg")))
    return counts.groupBy(group).agg(F.count(F.lit(1)).alias("members"), best.alias("_best")).select(
        group, "members", (-F.col("_best._neg")).alias(member))
