"""Temporary views over one source, for Spark SQL users."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.sources.schemas import TABLES
from tillroll.sources.tables import Tables


def register_reporting_views(spark: SparkSession, source, as_of=None) -> list[str]:
    """Register the three reporting views; yesterday's orders are those before ``as_of``."""
    from tillroll.plans import reports

    t = Tables.of(spark, source)
    views = {
        "customer_orders_view": reports.customer_orders_view(spark, t),
        "customer_orders_yesterday": reports.customer_orders_yesterday(spark, t, as_of),
        "active_products_view": reports.active_products_view(spark, t),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def register_views(spark: SparkSession, source) -> list[str]:
    """Register each table under its name, the de-duplicated ``orders`` and ``lines``, and
    the reporting views; return the view names. Views are lazy: SQL over them is
    planned together with the view bodies, so filters still reach the scans."""
    t = Tables.of(spark, source)
    names = []
    for name in TABLES:
        t.raw(name).createOrReplaceTempView(name)
        names.append(name)
    for name, df in {"orders": t.orders(), "lines": t.lines()}.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names + register_reporting_views(spark, t)
