"""Sums, conditional sums and shares of a total."""

from __future__ import annotations

import decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rounded_ratio(part: Column, whole: Column, places: int = 2) -> Column:
    """``part / whole`` of exact numbers, rounded half-up once; null when ``whole`` is 0 or null.

    A decimal division already rounds to a few places, so the quotient is taken in whole
    numbers of the last place wanted.
    """
    halves = F.abs(part) * F.lit(2 * 10**places) + F.abs(whole)
    steps = F.call_function("div", halves, F.nullif(F.abs(whole) * F.lit(2), F.lit(0)))
    value = steps.cast("decimal(20,0)") * F.lit(decimal.Decimal(1).scaleb(-places))
    return F.when((part < 0) != (whole < 0), -value).otherwise(value)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 x part / whole`` rounded half-up; null when ``whole`` is 0 or null."""
    return rounded_ratio(part * F.lit(100), whole, places)


def share_of_total(df: DataFrame, group: Column, count_name: str, pct_name: str) -> DataFrame:
    """Rows per group and their percentage of all rows.

    The grand total is a scalar subquery, evaluated once and used by every group.
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias(count_name))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.select("*", percent(F.col(count_name), total).cast("decimal(38,2)").alias(pct_name))


def conditional_shares(df: DataFrame, key: str, category: Column, value: str, wanted: dict[str, str]) -> DataFrame:
    """Per ``key``: for each output name -> category value, the sum of ``value`` in that
    category (0 if none) and its percentage of the key's total over all categories."""
    sums = [F.sum(F.when(category == cat, F.col(value)).otherwise(F.lit(0))).alias(f"{out}_sales")
            for out, cat in wanted.items()]
    agg = df.groupBy(key).agg(*sums, F.sum(value).alias("_total"))
    pcts = [percent(F.col(f"{out}_sales"), F.col("_total")).cast("decimal(38,2)").alias(f"{out}_pct")
            for out in wanted]
    return agg.select(key, *[F.col(f"{out}_sales").cast("decimal(38,4)") for out in wanted], *pcts)


def weighted_mean(value: Column, weight: Column, places: int = 2) -> Column:
    """``sum(value x weight) / sum(weight)`` rounded half-up once; null when the weights sum to 0."""
    return rounded_ratio(F.sum(value * weight), F.sum(weight), places)
