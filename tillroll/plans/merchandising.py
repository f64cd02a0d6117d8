"""What to offer together and what to buy next."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans._common import stock_on_hand, tables
from tillroll.sources import commit_parquet_set


def product_recommendations(spark, source, n: int = 5) -> DataFrame:
    """For every product, the ``n`` products most similar to it by the orders that hold both.

    Similarity is the share of orders with both products among those with at least one. Pairs
    are formed within an order only. Lines and pairs are dealt out by their number, so a task's
    share doesn't grow with the table.
    """
    t = tables(spark, source)
    baskets = (t.by_order(t.order_lines.select("sales_order_id", "product_id"))
               .join(t.order_headers.select("sales_order_id"), "sales_order_id", "left_semi").distinct())
    # Pairs with unknown products go when they meet these counts, so lines needn't be shuffled by product.
    orders = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
              .join(t.products.select("product_id"), "product_id", "left_semi"))
    left, right = (baskets.select("sales_order_id", F.col("product_id").alias(c)) for c in ("a", "b"))
    held = F.count(F.lit(1))
    met = baskets.groupBy("sales_order_id").agg((held * (held - 1) / 2).alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
    together = (t.dealt(left.join(right, "sales_order_id").where("a < b"), int(met), "a", "b")
                .groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together")))
    counted = t.dealt(together, int(met), "a").join(orders.toDF("a", "orders_a"), "a")
    scored = (t.dealt(counted, int(met), "b").join(orders.toDF("b", "orders_b"), "b")
              .withColumn("similarity", F.col("orders_together") / (F.col("orders_a") + F.col("orders_b") - F.col("orders_together"))))
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
                                  F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id")))).alias("pair")
    best_first = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "companion_id")
    companions = scored.select(both_ways, "orders_together", "similarity").select("pair.*", "orders_together", "similarity")
    return (t.dealt(companions, 2 * int(met), "product_id")
            .withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= n)
            .select("product_id", "position", "companion_id", "orders_together", "similarity"))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT sales_order_id AS o, product_id AS p FROM order_lines
           WHERE sales_order_id IN (SELECT sales_order_id FROM order_headers) AND product_id IN (SELECT product_id FROM products)),
c AS (SELECT p, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT x.p AS product_id, y.p AS companion_id, count(*) AS orders_together FROM b x JOIN b y ON x.o = y.o AND x.p <> y.p GROUP BY 1, 2),
s AS (SELECT t.*, orders_together / (c.n + d.n - orders_together) AS similarity
      FROM t JOIN c ON c.p = product_id JOIN c d ON d.p = companion_id)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS position, companion_id, orders_together, similarity FROM s
WINDOW w AS (PARTITION BY product_id ORDER BY similarity DESC, companion_id) QUALIFY row_number() OVER w <= 5
"""


def purchase_plan(spark, source, output: str | None = None) -> DataFrame:
    """Next purchase orders: what each product lacks to its reorder point, from its fastest vendor.

    Discontinued products aren't bought again. Products that no vendor offers stay in the plan
    without a vendor. With ``output``, one committed run holds ``purchase_lines``, ordered by
    vendor, and ``without_vendor``.
    """
    t = tables(spark, source)
    offers = F.transform(F.filter("vendors", lambda v: v["vendor_id"].isNotNull()), lambda v: F.struct(
        v["lead_days"].isNull().alias("unknown"), v["lead_days"].alias("lead_days"), v["vendor_id"].alias("vendor_id")))
    stock = F.coalesce("stock", F.lit(0))
    low = (t.products.where(F.col("discontinued_date").isNull() & (F.col("reorder_point") > 0))
           .select("product_id", "reorder_point", "standard_cost", F.array_min(offers).alias("offer"))
           .join(stock_on_hand(t), "product_id", "left").where(stock < F.col("reorder_point"))
           .withColumn("quantity", (F.col("reorder_point") - stock).cast("bigint")))
    plan = low.select("product_id", "quantity", "offer.vendor_id", "offer.lead_days",
                      (F.col("quantity").cast("decimal(18,0)") * F.col("standard_cost")).cast("decimal(38,4)").alias("cost"))
    if output:
        bought = plan.where(F.col("vendor_id").isNotNull())
        run = commit_parquet_set({"purchase_lines": bought.orderBy("vendor_id", "product_id"),
                                  "without_vendor": plan.where(F.col("vendor_id").isNull())}, output)
        return spark.read.parquet(os.path.join(run, "purchase_lines"), os.path.join(run, "without_vendor"))
    return plan


PURCHASE_PLAN_SQL = """
WITH s AS (SELECT product_id, sum(quantity) AS stock FROM (SELECT DISTINCT product_id, location_id, quantity FROM inventory) GROUP BY 1),
p AS (SELECT *, CAST(reorder_point - coalesce(stock, 0) AS BIGINT) AS quantity FROM products LEFT JOIN s USING (product_id)
      WHERE discontinued_date IS NULL AND reorder_point > coalesce(stock, 0) AND reorder_point > 0),
v AS (SELECT product_id, v.vendor_id, v.lead_days FROM products, unnest(vendors) u(v) WHERE v.vendor_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY v.lead_days NULLS LAST, v.vendor_id) = 1)
SELECT product_id, quantity, vendor_id, lead_days, CAST(quantity * standard_cost AS DECIMAL(38,4)) AS cost
FROM p LEFT JOIN v USING (product_id)
"""
