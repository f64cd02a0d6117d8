"""Number-theory helpers over integer columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prime_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` that are prime, as column ``value``.

    A value v > 1 is prime when no d from 2 to sqrt(v) divides it. Every distinct value tries
    its own divisors, so the work is spread over the cluster and nothing is joined.
    """
    values = df.select(F.col(column).cast("long").alias("value")).filter(F.col("value") > 1).distinct()
    value = F.col("value")
    divisors = F.sequence(F.lit(2).cast("long"), F.greatest(F.lit(2).cast("long"), F.ceil(F.sqrt(value))))
    return values.filter(F.forall(divisors, lambda d: (value % d != 0) | (d >= value)))


def joined_in_order(df: DataFrame, column: str, sep: str = "&") -> DataFrame:
    """One row: the values of ``column`` in ascending order joined by ``sep``, and their count."""
    quoted = sep.replace("\\", "\\\\").replace("'", "\\'")
    ordered = F.expr(f"listagg(CAST(`{column}` AS STRING), '{quoted}') WITHIN GROUP (ORDER BY `{column}`)")
    return df.agg(ordered.alias("joined"), F.count(F.lit(1)).alias("values"))
