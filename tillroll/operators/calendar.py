"""Calendar dimension: one row per day with its parts and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import is_weekend, month_name, week_of_year, weekday_name


def calendar_days(years: DataFrame, year: str = "year") -> DataFrame:
    """Every day of each year in ``years`` (one row per distinct year in, 365 or 366 out)."""
    y = years.select(F.col(year).cast("int").alias("_y")).filter(F.col("_y").isNotNull()).distinct()
    start = F.make_date(F.col("_y"), F.lit(1), F.lit(1))
    end = F.make_date(F.col("_y"), F.lit(12), F.lit(31))
    return y.select(F.explode(F.sequence(start, end)).alias("date"))


def calendar_attributes(days: DataFrame, d: str = "date") -> DataFrame:
    """Add the calendar columns to a DataFrame of dates."""
    c = F.col(d)
    return days.select(
        c.alias("date"),
        F.dayofmonth(c).alias("day"),
        F.month(c).alias("month"),
        month_name(c).alias("month_name"),
        F.quarter(c).alias("quarter"),
        F.year(c).alias("year"),
        weekday_name(c).alias("weekday_name"),
        is_weekend(c).alias("is_weekend"),
        F.dayofweek(c).alias("day_of_week"),
        F.dayofyear(c).alias("day_of_year"),
        week_of_year(c).alias("week_of_year"),
        F.lit(False).alias("is_holiday"),
    )
