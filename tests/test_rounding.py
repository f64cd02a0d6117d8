"""Shares and weighted means are rounded once, from the exact quotient."""

from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators.shares import percent, weighted_mean


def test_percent_rounds_the_exact_quotient(spark):
    rows = [("29.3349997", "100"), ("1", "3"), ("-1", "8"), ("1", "0"), (None, "5")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        F.col("a").cast("decimal(20,7)").alias("a"), F.col("b").cast("decimal(20,7)").alias("b"))
    got = [r[0] for r in df.select(percent(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("29.33"), Decimal("33.33"), Decimal("-12.50"), None, None]


def test_weighted_mean_rounds_the_exact_quotient(spark):
    df = spark.createDataFrame([(Decimal("1.0000"), 1), (Decimal("1.0050"), 999999)], "v decimal(19,4), w int")
    got = df.agg(weighted_mean(F.col("v"), F.col("w").cast("decimal(10,0)"))).first()[0]
    assert got == Decimal("1.00")
