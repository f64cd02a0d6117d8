"""Totals report: detail rows, a subtotal after each group and a grand total last."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_position


def rollup_report(df: DataFrame, group: str, item: str, measure: str, label: str = "Total",
                  names: tuple[str, str, str] = ("product_category", "product_name", "total_sales")) -> DataFrame:
    """Sum ``measure`` by (group, item) with a subtotal per group and a grand total.

    Rolled-up or null dimension values read ``label``. ``level`` is 'detail', 'subtotal'
    or 'total'; ``sort_pos`` orders groups by their label, details by item label, each
    group's subtotal after its details and the grand total last. The grand total is
    computed from the subtotals, so it exists (with a null sum) even for empty input.
    """
    from tillroll.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    g_name, i_name, m_name = names
    rolled = df.rollup(group, item).agg(
        F.sum(measure).alias("_sum"), F.grouping(group).alias("_gg"), F.grouping(item).alias("_gi"))
    parts = rolled.filter(F.col("_gg") == 0).checkpoint(eager=True)
    total = parts.filter(F.col("_gi") == 1).agg(F.sum("_sum").alias("_sum")).select(
        F.lit(None).cast(df.schema[group].dataType).alias(group), F.lit(None).cast(df.schema[item].dataType).alias(item),
        "_sum", F.lit(1).alias("_gg"), F.lit(1).alias("_gi"))
    rows = parts.unionByName(total)
    level = F.when(F.col("_gg") == 1, "total").when(F.col("_gi") == 1, "subtotal").otherwise("detail")
    g_label = F.when(F.col("_gg") == 1, F.lit(label)).otherwise(F.coalesce(F.col(group), F.lit(label)))
    i_label = F.when(F.col("_gi") == 1, F.lit(label)).otherwise(F.coalesce(F.col(item), F.lit(label)))
    labelled = rows.select(level.alias("level"), g_label.alias(g_name), i_label.alias(i_name),
                           F.col("_sum").alias(m_name), "_gg", "_gi", F.col(group).alias("_g"), F.col(item).alias("_i"))
    order = [F.col("_gg"), F.col(g_name), F.col("_g").asc_nulls_first(), F.col("_gi"), F.col(i_name),
             F.col("_i").asc_nulls_first()]
    return with_position(labelled, order).select("sort_pos", "level", g_name, i_name, m_name)
