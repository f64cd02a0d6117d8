"""Runs of consecutive days ("islands")."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_islands(df: DataFrame, by: list[str], day: str) -> DataFrame:
    """Group each key's distinct days into maximal runs of consecutive days.

    Each day is a task from that day to the next. One row per run: ``by`` columns,
    ``start_date`` (first day), ``end_date`` (last day + 1), ``duration`` (end - start + 1
    days, so one day gives 2) and ``label`` ('yyyy-MM-dd yyyy-MM-dd').

    Days are de-duplicated per key before the window, so the window's input per key is
    bounded by the calendar, not by how many rows a busy key has. Consecutive days share
    ``day - row_number``, which identifies the run.
    """
    days = df.select(*by, F.col(day).cast("date").alias("_d")).filter(F.col("_d").isNotNull()).distinct()
    w = Window.partitionBy(*by).orderBy("_d")
    keyed = days.withColumn("_run", F.date_sub(F.col("_d"), F.row_number().over(w).cast("int")))
    runs = keyed.groupBy(*by, "_run").agg(F.min("_d").alias("start_date"), F.max("_d").alias("_last"))
    end = F.date_add(F.col("_last"), 1)
    return runs.select(
        *by,
        F.col("start_date"),
        end.alias("end_date"),
        (F.datediff(end, F.col("start_date")) + 1).cast("int").alias("duration"),
        F.concat_ws(" ", F.date_format("start_date", "yyyy-MM-dd"), F.date_format(end, "yyyy-MM-dd")).alias("label"),
    )
