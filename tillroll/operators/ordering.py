"""Positions in a global order, computed without funnelling rows through one task.

``with_position`` numbers rows 1..N in a total order. A window without PARTITION BY
would move every row into a single partition; instead the rows are range-partitioned
and sorted by the order (one shuffle), each row gets its index inside its partition,
and a table with one row per partition supplies the running offset. That table has as
many rows as there are partitions, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order_by: list[Column], name: str = "sort_pos") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order_by``.

    ``order_by`` must be a total order (end it with a key) for positions to be unique.
    The sorted rows are checkpointed so both passes see the same partitioning, also
    after an executor is lost.
    """
    from tillroll.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    staged = (
        df.orderBy(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = (
        staged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
    )
    numbered = staged.join(F.broadcast(offsets.select("_pid", "_first", "_before")), "_pid")
    pos = (F.col("_mid") - F.col("_first") + F.col("_before") + 1).cast("bigint")
    return numbered.withColumn(name, pos).drop("_pid", "_mid", "_first", "_before")


def top_n(df: DataFrame, n: int, order_by: list[Column], name: str = "rank", offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+n`` of a total order, numbered in ``name``.

    Spark plans ``orderBy().limit()`` as a per-partition top-k merged on one task, so
    only ``offset + n`` rows ever leave the executors.
    """
    head = df.orderBy(*order_by).limit(offset + n)
    ranked = head.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    return ranked.filter(F.col(name) > offset)
