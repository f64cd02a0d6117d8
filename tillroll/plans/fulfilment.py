"""From stock to shelf to archive: reserve stock, plan reorder points, put old orders and customers away."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans._common import tables
from tillroll.sources import Tables, commit_parquet_set, committed_parts


def reserve_stock(spark, source, output: str | None = None) -> DataFrame:
    """Which location serves how much of every unshipped order line, first come, first served.

    Lines queue by order date, order and line. A line takes the stretch of its product's stock that
    follows what earlier lines ordered, and locations are stretches of the same stock, so that
    overlaps give the quantities. Queues are summed per day first: no product's lines need one task.
    With ``output``, one committed run holds ``reservations``, ``stock_left`` per product and
    location, and ``shortages``, the lines that got less than ordered.
    """
    t = tables(spark, source)
    unshipped = F.col("ship_date").isNull()
    lines = (t.lines(unshipped).where("order_qty > 0").join(t.orders(unshipped).select("sales_order_id", "order_date"), "sales_order_id")
             .select("line_id", "sales_order_id", "product_id", "order_qty", "order_date", F.to_date("order_date").alias("day")))
    earlier_days = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (lines.groupBy("product_id", "day").agg(F.sum("order_qty").alias("ordered"))
            .select("product_id", "day", F.coalesce(F.sum("ordered").over(earlier_days), F.lit(0)).alias("before")))
    so_far = Window.partitionBy("product_id", "day").orderBy("order_date", "sales_order_id", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    queue = (lines.withColumn("within", F.sum("order_qty").over(so_far)).join(days, ["product_id", "day"])
             .select("line_id", "sales_order_id", "product_id", "order_qty", (F.col("before") + F.col("within")).alias("end")))
    quantity = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).cast("long")
    stock = t.inventory.dropDuplicates(["product_id", "location_id"]).select("product_id", "location_id", quantity.alias("stock"))
    filled = stock.withColumn("stock_end", F.sum("stock").over(Window.partitionBy("product_id").orderBy("location_id")))
    shelves = filled.groupBy("product_id").agg(F.collect_list(F.struct("location_id", "stock", "stock_end")).alias("shelves"))
    start = F.col("end") - F.col("order_qty")
    served = F.filter(F.transform("shelves", lambda s: F.struct(s["location_id"].alias("location_id"), (
        F.least(s["stock_end"], "end") - F.greatest(s["stock_end"] - s["stock"], start)).cast("int").alias("quantity"))), lambda s: s["quantity"] > 0)
    placed = queue.join(shelves, "product_id", "left").withColumn("served", served)

    def reserved(lines: DataFrame) -> DataFrame:
        return lines.select("line_id", F.explode("served").alias("s")).select("line_id", "s.*")

    if output:
        got = F.coalesce(F.aggregate("served", F.lit(0), lambda total, s: total + s["quantity"]), F.lit(0))
        ordered = queue.groupBy("product_id").agg(F.max("end").alias("ordered"))
        left = F.least("stock", F.greatest(F.col("stock_end") - F.coalesce("ordered", F.lit(0)), F.lit(0))).cast("int")
        run = commit_parquet_set({
            "reservations": reserved(placed),
            "stock_left": filled.join(ordered, "product_id", "left").select("product_id", "location_id", left.alias("quantity")),
            "shortages": placed.select("line_id", "sales_order_id", "product_id", (F.col("order_qty") - got).alias("missing")).where("missing > 0"),
        }, output)
        return spark.read.parquet(os.path.join(run, "reservations"))
    return reserved(placed)


RESERVE_STOCK_SQL = """
WITH o AS (SELECT DISTINCT sales_order_id, order_date FROM order_headers WHERE ship_date IS NULL),
l AS (SELECT DISTINCT line_id, sales_order_id, product_id, order_qty AS q FROM order_lines WHERE order_qty > 0),
d AS (SELECT line_id, product_id, q, sum(q) OVER (PARTITION BY product_id ORDER BY order_date, sales_order_id, line_id ROWS UNBOUNDED PRECEDING) AS e
      FROM l JOIN o USING (sales_order_id)),
s AS (SELECT DISTINCT product_id, location_id, greatest(coalesce(quantity, 0), 0) AS n FROM inventory),
i AS (SELECT *, sum(n) OVER (PARTITION BY product_id ORDER BY location_id) AS f FROM s)
SELECT line_id, location_id, CAST(least(e, f) - greatest(e - q, f - n) AS INTEGER) AS quantity
FROM d JOIN i USING (product_id) WHERE least(e, f) > greatest(e - q, f - n)
"""


def reorder_points(spark, source, percent: float = 95) -> DataFrame:
    """Stock level at which to reorder each product, so that it lasts until the vendor delivers.

    The level covers the demand of ``percent`` per cent of all stretches of as many days as the
    fastest vendor needs. Demand per stretch changes only where a day with sales enters or leaves it,
    so the rows per product follow its days with sales.
    """
    t = tables(spark, source)
    first, last = t.order_headers.agg(F.to_date(F.min("order_date")), F.to_date(F.max("order_date"))).first()
    days = (last - first).days + 1 if first else 0
    lead = F.array_min(F.filter(F.transform("vendors", lambda v: v["lead_days"]), lambda d: d > 0))
    products = (t.products.where(F.col("discontinued_date").isNull()).select("product_id", "reorder_point", lead.alias("lead_days"))
                .where(F.col("lead_days") <= days).withColumn("windows", days + 1 - F.col("lead_days")))
    sold = (t.lines().select("sales_order_id", "product_id", "order_qty")
            .join(t.orders().select("sales_order_id", F.datediff("order_date", F.lit(first)).alias("day")), "sales_order_id")
            .groupBy("product_id", "day").agg(F.sum("order_qty").alias("quantity")))
    enters = F.struct(F.greatest(F.col("day") - F.col("lead_days") + 1, F.lit(0)).alias("start"), F.col("quantity").alias("change"))
    leaves = F.struct((F.col("day") + 1).alias("start"), (-F.col("quantity")).alias("change"))
    changes = (sold.join(products, "product_id").select("product_id", "windows", F.explode(F.array(enters, leaves)).alias("c"))
               .where("c.start < windows").select("product_id", "c.*")
               .union(products.select("product_id", F.lit(0), F.lit(0).cast("long"))))
    by_start = Window.partitionBy("product_id").orderBy("start")
    stretches = (changes.groupBy("product_id", "start").agg(F.sum("change").alias("change"))
                 .select("product_id", "start", F.sum("change").over(by_start).alias("demand"), F.lead("start").over(by_start).alias("next"))
                 .join(products, "product_id").withColumn("n", F.coalesce("next", "windows") - F.col("start")))
    levels = stretches.groupBy("product_id", "lead_days", "windows", F.greatest("demand", F.lit(0)).alias("level")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("demand") <= F.col("reorder_point"), F.col("n")).otherwise(0)).alias("met"))
    covered = levels.withColumn("up_to", F.sum("n").over(Window.partitionBy("product_id").orderBy("level")))
    enough = F.min(F.when(F.col("up_to") * 100 >= F.col("windows") * percent, F.col("level"))) if percent > 0 else F.lit(0).cast("long")
    return covered.groupBy("product_id", "lead_days", "windows").agg(enough.alias("recommended"), F.sum("met").alias("met")).select(
        "product_id", "lead_days", "recommended", (F.col("met") / F.col("windows")).alias("covered"))


REORDER_POINTS_SQL = """
WITH o AS (SELECT DISTINCT sales_order_id, CAST(order_date AS DATE) AS day FROM order_headers),
l AS (SELECT DISTINCT line_id, sales_order_id, product_id, order_qty FROM order_lines),
d AS (SELECT product_id, day, sum(order_qty) AS q FROM l JOIN o USING (sales_order_id) GROUP BY ALL),
p AS (SELECT product_id, reorder_point, list_min([v.lead_days FOR v IN vendors IF v.lead_days > 0]) AS n
      FROM products WHERE discontinued_date IS NULL),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS start, max(day) AS final FROM o),
w AS (SELECT p.product_id, n, reorder_point, start, coalesce(sum(q), 0) AS demand
      FROM p JOIN c ON start + n - 1 <= final LEFT JOIN d ON d.product_id = p.product_id AND d.day BETWEEN start AND start + n - 1 GROUP BY ALL),
r AS (SELECT *, count(*) OVER (PARTITION BY product_id ORDER BY demand) AS up_to, count(*) OVER (PARTITION BY product_id) AS windows FROM w)
SELECT product_id, n AS lead_days, CAST(min(greatest(demand, 0)) FILTER (up_to * 100 >= windows * 95) AS BIGINT) AS recommended,
       avg(CASE WHEN demand <= reorder_point THEN 1.0 ELSE 0.0 END) AS covered
FROM r GROUP BY ALL
"""


def archive_orders(spark, source, cutoff: str = "2021-01-01", output: str | None = None) -> DataFrame:
    """Shipped orders from before ``cutoff``, each with its buyer's name and its lines in one record.

    With ``output``, one committed run holds the ``archive`` and the live ``order_headers`` and
    ``order_lines`` without it, so that every order is in one of them at any time. Later runs go on
    from these live tables and add to the archive; ``source`` then gives buyers and products only.
    """
    t = tables(spark, source)
    earlier = committed_parts(spark, output) if output else []
    if earlier:
        kept = {name: spark.read.parquet(os.path.join(earlier[-1], name)) for name in ("order_headers", "order_lines")}
        t = Tables(spark, {**kept, "buyers": t.buyers, "products": t.products})
    old = F.col("ship_date").isNotNull() & (F.col("order_date") < F.lit(cutoff).cast("timestamp_ntz"))
    line = F.struct("line_id", "product_id", F.col("name").alias("product_name"), "order_qty", "unit_price", "unit_price_discount")
    lines = (t.lines(old).join(t.products.select("product_id", "name"), "product_id", "left")
             .groupBy("sales_order_id").agg(F.sort_array(F.collect_list(line)).alias("lines")))
    company = F.coalesce("store_name", F.concat("last_name", F.lit(" "), "first_name"))
    archive = (t.orders(old).select("sales_order_id", "order_date", "customer_id", "total_due")
               .join(t.buyers.select("customer_id", company.alias("company_name")), "customer_id", "left")
               .join(lines, "sales_order_id", "left")
               .select("sales_order_id", "order_date", "customer_id", "company_name", "total_due",
                       F.coalesce("lines", F.array().cast(lines.schema["lines"].dataType)).alias("lines")))
    if output:
        gone = t.order_headers.where(old).select("sales_order_id")
        if earlier:
            archive = spark.read.parquet(os.path.join(earlier[-1], "archive")).union(archive)
        run = commit_parquet_set({"archive": archive, "order_headers": t.order_headers.where(~F.coalesce(old, F.lit(False))),
                                  "order_lines": t.order_lines.join(gone, "sales_order_id", "left_anti").select(t.order_lines.columns)},
                                 output, mode="overwrite")
        return spark.read.parquet(os.path.join(run, "archive"))
    return archive


ARCHIVE_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT sales_order_id, order_date, customer_id, total_due FROM order_headers
           WHERE ship_date IS NOT NULL AND order_date < TIMESTAMP '2021-01-01'),
l AS (SELECT DISTINCT line_id, sales_order_id, product_id, order_qty, unit_price, unit_price_discount FROM order_lines),
n AS (SELECT sales_order_id, list({'line_id': line_id, 'product_id': product_id, 'product_name': name, 'order_qty': order_qty,
             'unit_price': unit_price, 'unit_price_discount': unit_price_discount} ORDER BY line_id) AS lines
      FROM l LEFT JOIN products USING (product_id) GROUP BY 1)
SELECT sales_order_id, order_date, customer_id, coalesce(store_name, last_name || ' ' || first_name) AS company_name, total_due, coalesce(lines, []) AS lines
FROM o LEFT JOIN buyers USING (customer_id) LEFT JOIN n USING (sales_order_id)
"""


def erase_inactive_customers(spark, source, cutoff: str = "2022-01-01", output: str | None = None) -> DataFrame:
    """Private buyers without orders or changes since ``cutoff``, whose personal data is to be erased.

    With ``output``, one committed run holds ``buyers`` and ``order_headers`` without that data,
    so that nobody is erased in one table only, and ``erased``, the buyers concerned. Places, dates
    and amounts stay, and so do all sales figures.
    """
    t = tables(spark, source)
    limit = F.lit(dt.datetime.fromisoformat(cutoff).isoformat(" ")).cast("timestamp_ntz")
    quiet = t.buyers.where(F.col("person_id").isNotNull() & (F.col("modified_at") < limit)).select("customer_id")
    orders = t.order_headers.select("customer_id", "sales_order_id", "order_date").join(quiet, "customer_id", "left_semi").distinct()
    placed = orders.groupBy("customer_id").agg(F.max("order_date").alias("last_order"), F.count("*").alias("orders"))
    erased = quiet.join(placed, "customer_id", "left").where(F.col("last_order").isNull() | (F.col("last_order") < limit)).select(
        "customer_id", "last_order", F.coalesce("orders", F.lit(0)).alias("orders"))
    if output:
        marked = erased.select("customer_id", F.lit(True).alias("gone"))

        def without(table: DataFrame, changed: dict) -> DataFrame:
            """The table with other values in the rows of erased buyers."""
            both = table.join(marked, "customer_id", "left")
            return both.select(*[F.when(F.col("gone"), changed[c].cast(table.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                                 if c in changed else c for c in table.columns])

        null = F.lit(None)
        place = F.col("ship_to").withField("address_id", null.cast("long")).withField("address_line1", null.cast("string"))
        run = commit_parquet_set({
            "buyers": without(t.buyers, {"first_name": null, "last_name": null, "phones": null, "addresses": F.array()}),
            "order_headers": without(t.order_headers, {"comment": null, "ship_to": place}), "erased": erased}, output, mode="overwrite")
        return spark.read.parquet(os.path.join(run, "erased"))
    return erased


ERASE_INACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, max(order_date) AS last_order, count(DISTINCT sales_order_id) AS orders
FROM buyers b LEFT JOIN order_headers USING (customer_id)
WHERE person_id IS NOT NULL AND b.modified_at < TIMESTAMP '2022-01-01'
GROUP BY 1 HAVING max(order_date) IS NULL OR max(order_date) < TIMESTAMP '2022-01-01'
"""
