"""Key checks: duplicate or null primary keys, and references without a parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values held by two or more rows, plus the null key if any row has one.

    ``row_count`` counts rows; ``distinct_rows`` counts different rows among them (1 means
    exact repeats only). The rows are shuffled once, by the key: whole-row groups are
    then formed inside each partition, since partitioning by the key already clusters
    every group of whole rows.
    """
    cols = df.columns
    whole_rows = df.repartition(key).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole_rows.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
    return per_key.filter((F.col("row_count") >= 2) | F.col(key).isNull())


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_key: str, link: str) -> DataFrame:
    """Non-null child values with no parent row: ``link``, the value as text, and its row count.

    Child values are counted first (a map-side combined aggregation), so the anti-join
    sees one row per distinct value, however hot a value is.
    """
    counts = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    keys = parent.select(F.col(parent_key).alias(column))
    orphans = counts.join(keys, column, "left_anti")
    return orphans.select(F.lit(link).alias("link"), F.col(column).cast("string").alias("child_value"),
                          F.col("row_count").cast("bigint"))
