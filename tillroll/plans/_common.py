"""Shared pieces of the report plans: table access and default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import folded, line_total
from tillroll.sources import Tables


def tables(spark, source) -> Tables:
    """``source`` is a folder of Parquet tables, a mapping of DataFrames or a Tables."""
    return Tables.of(spark, source)


def priced_lines(t: Tables) -> DataFrame:
    """Distinct order lines with their ``line_total``."""
    return t.lines().withColumn("line_total", line_total())


def stock_on_hand(t: Tables) -> DataFrame:
    """Units of each product over all its locations; repeated inventory rows count once."""
    return t.inventory.dropDuplicates(["product_id", "location_id"]).groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("stock"))


def _most_frequent(df: DataFrame, key: str) -> str | None:
    row = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .orderBy(F.col("count").desc(), F.col(key))
        .select(key)
        .first()
    )
    return None if row is None else row[0]


def busiest_city(t: Tables) -> str | None:
    """Default city for the city reports: the one with the most buyer addresses."""
    cities = t.buyers.select(F.explode("addresses").alias("a")).select(folded("a.city").alias("city"))
    return _most_frequent(cities, "city")


def best_selling_name(t: Tables) -> str | None:
    """Default product name for the product reports: the name on the most order lines."""
    names = t.order_lines.select("product_id").join(
        t.products.select("product_id", folded("name").alias("name")), "product_id"
    )
    return _most_frequent(names, "name")


def busiest_vendor(t: Tables) -> str | None:
    """Default vendor name: the one offering the most products."""
    vendors = t.products.select(F.explode("vendors").alias("v")).select(folded("v.vendor_name").alias("vendor"))
    return _most_frequent(vendors, "vendor")


# SQL pieces shared by the result-stating SQL beside each query (DuckDB dialect).
ORDERS_SQL = "(SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY sales_order_id) = 1)"
LINES_SQL = "(SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1)"
LINE_TOTAL_SQL = (
    "round(CAST(order_qty AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(17,4)) "
    "* CAST(1 - unit_price_discount AS DECIMAL(9,4)), 4)"
)
DEFAULT_CITY_SQL = (
    "(SELECT c FROM (SELECT lower(trim(a.city)) c, count(*) n FROM buyers, unnest(addresses) u(a) "
    "WHERE a.city IS NOT NULL GROUP BY 1) ORDER BY n DESC, c LIMIT 1)"
)
DEFAULT_PRODUCT_NAME_SQL = (
    "(SELECT c FROM (SELECT lower(trim(p.name)) c, count(*) n FROM order_lines l JOIN products p "
    "USING (product_id) WHERE p.name IS NOT NULL GROUP BY 1) ORDER BY n DESC, c LIMIT 1)"
)
DEFAULT_VENDOR_SQL = (
    "(SELECT c FROM (SELECT lower(trim(v.vendor_name)) c, count(*) n FROM products, unnest(vendors) u(v) "
    "WHERE v.vendor_name IS NOT NULL GROUP BY 1) ORDER BY n DESC, c LIMIT 1)"
)
