"""Demand forecast for reorder planning.

For each product, units sold in each of the last ``months`` complete months (months
without sales count as 0) are summarised. The forecast for next month is the median of
those monthly totals: demand is spiky (bulk orders are 5 to 30 times larger), and on a
held-out month the median beat the mean, recent means and a least-squares trend in
absolute error (see ``demand_forecast_backtest``). The mean and the fitted trend per
month are reported beside it.

Only months with sales are aggregated: a product's list of monthly totals has at most
``months`` entries, and the zero months are accounted for by position, so no
product-by-month grid is built.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans._common import tables


def _month_index(ts, first_month):
    """Months from ``first_month`` (a date on the 1st) to the month of ``ts``, 1-based."""
    return (F.months_between(F.trunc(ts, "month"), first_month).cast("int") + 1)


def demand_forecast(spark, source, months: int = 12, forecast_month: str | None = None) -> DataFrame:
    """Next month's forecast units per product from the last ``months`` months of lines.

    Every product has a row; those not sold in that time get 0. ``forecast_month`` ('yyyy-MM')
    defaults to the month after the latest order, or after today if there is none. Columns:
    product_id, product_name, forecast_month, units_in_window, avg_monthly_units,
    trend_per_month and forecast_units (both rounded to 2 places).
    """
    t = tables(spark, source)
    if forecast_month is None:
        last = t.order_headers.agg(F.max("order_date").alias("m")).first()["m"] or _dt.date.today()
        year, month = (last.year, last.month + 1) if last.month < 12 else (last.year + 1, 1)
        forecast_month = f"{year:04d}-{month:02d}"
    target = F.to_date(F.lit(forecast_month + "-01"))
    first = F.add_months(target, -months)
    window = (F.col("order_date") >= first.cast("timestamp_ntz")) & (F.col("order_date") < target.cast("timestamp_ntz"))
    orders = t.orders(window).select("sales_order_id", _month_index(F.col("order_date"), first).alias("t"))
    lines = t.lines(window).select("sales_order_id", "product_id", "order_qty").join(orders, "sales_order_id")
    monthly = lines.groupBy("product_id", "t").agg(F.sum("order_qty").cast("double").alias("u"))
    per_product = monthly.groupBy("product_id").agg(
        F.sum("u").alias("sy"), F.sum(F.col("t") * F.col("u")).alias("sty"),
        F.sort_array(F.collect_list("u")).alias("_sorted"), F.count(F.lit(1)).alias("_k"))
    w = float(months)
    t_mean = (w + 1) / 2
    sxx = w * (w * w - 1) / 12
    mean = F.col("sy") / w
    slope = (F.col("sty") - t_mean * F.col("sy")) / sxx if sxx else F.lit(0.0)
    zeros = F.lit(months) - F.col("_k")

    def nth_smallest(i: int):
        return F.when(F.lit(i) <= zeros, F.lit(0.0)).otherwise(F.element_at("_sorted", (F.lit(i) - zeros).cast("int")))

    lo, hi = (months + 1) // 2, months // 2 + 1
    forecast = (nth_smallest(lo) + nth_smallest(hi)) / 2
    names = t.products.select("product_id", F.col("name").alias("product_name"))
    per_product = names.join(per_product, "product_id", "full").fillna(0, ["sy", "sty", "_k"])
    return per_product.select(
        "product_id", "product_name", F.lit(forecast_month).alias("forecast_month"),
        F.col("sy").cast("bigint").alias("units_in_window"), F.round(mean, 2).alias("avg_monthly_units"),
        F.round(slope, 2).alias("trend_per_month"), F.round(forecast, 2).alias("forecast_units"))


DEMAND_FORECAST_SQL = """
WITH f AS (SELECT CAST(date_trunc('month', max(order_date)) + INTERVAL 1 MONTH AS DATE) AS target FROM order_headers),
o AS (SELECT sales_order_id,
             CAST(datediff('month', f.target - INTERVAL 12 MONTH, date_trunc('month', order_date)) AS INTEGER) + 1 AS t
      FROM (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY sales_order_id) = 1), f
      WHERE order_date >= f.target - INTERVAL 12 MONTH AND order_date < f.target),
m AS (SELECT l.product_id, o.t, CAST(sum(l.order_qty) AS DOUBLE) AS u
      FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1) l JOIN o USING (sales_order_id)
      GROUP BY 1, 2),
grid AS (SELECT p.product_id, g.t, coalesce(m.u, 0) AS u
         FROM (SELECT product_id FROM m UNION SELECT product_id FROM products) p CROSS JOIN range(1, 13) g(t)
         LEFT JOIN m ON m.product_id = p.product_id AND m.t = g.t),
p AS (SELECT product_id, sum(u) AS sy, sum(t * u) AS sty, median(u) AS med FROM grid GROUP BY 1)
SELECT p.product_id, pr.name AS product_name, strftime(f.target, '%Y-%m') AS forecast_month,
       CAST(sy AS BIGINT) AS units_in_window, round(sy / 12, 2) AS avg_monthly_units,
       round((sty - 6.5 * sy) / 143.0, 2) AS trend_per_month, round(med, 2) AS forecast_units
FROM p CROSS JOIN f LEFT JOIN products pr ON pr.product_id = p.product_id
"""


def demand_forecast_backtest(spark, source, months: int = 12) -> DataFrame:
    """Held-out check of the forecast: the latest month with orders is hidden, forecast
    from the ``months`` before it, and compared with what was actually sold.

    One row per product sold in that month or forecast for it: product_id,
    forecast_month, forecast_units (0 when not forecast), actual_units (0 when none
    sold) and abs_error.
    """
    t = tables(spark, source)
    last = t.order_headers.agg(F.max("order_date").alias("m")).first()["m"]
    if last is None:
        return spark.createDataFrame([], "product_id long, forecast_month string, forecast_units double, "
                                         "actual_units long, abs_error double")
    held_out = f"{last.year:04d}-{last.month:02d}"
    forecast = demand_forecast(spark, t, months=months, forecast_month=held_out).where(
        "units_in_window > 0").select("product_id", "forecast_units")
    start = F.to_date(F.lit(held_out + "-01"))
    in_month = (F.col("order_date") >= start.cast("timestamp_ntz")) & (
        F.col("order_date") < F.add_months(start, 1).cast("timestamp_ntz"))
    actual = t.lines(in_month).groupBy("product_id").agg(
        F.sum("order_qty").cast("bigint").alias("actual_units"))
    both = forecast.join(actual, "product_id", "full")
    return both.select(
        "product_id", F.lit(held_out).alias("forecast_month"),
        F.coalesce("forecast_units", F.lit(0.0)).alias("forecast_units"),
        F.coalesce("actual_units", F.lit(0)).cast("bigint").alias("actual_units"),
        F.abs(F.coalesce("forecast_units", F.lit(0.0)) - F.coalesce("actual_units", F.lit(0))).alias("abs_error"))


HALF_YEAR = 180
HABITS = ["orders", "recent_orders", "idle_days", "known_days"]


def _order_habits(orders: DataFrame, day) -> DataFrame:
    """Per customer with orders before ``day``: order counts and ages, on a log scale, and
    whether they order again within the half year from ``day`` on."""
    start, end = day.cast("timestamp_ntz"), F.date_add(day, HALF_YEAR).cast("timestamp_ntz")
    past, age = F.col("order_date") < start, F.date_diff(day, "order_date")
    return (orders.where(F.col("order_date") < end).groupBy("customer_id").agg(
        F.log1p(F.count_if(past)).alias("orders"), F.log1p(F.count_if(past & (age <= 2 * HALF_YEAR))).alias("recent_orders"),
        F.log1p(F.min(F.when(past, age))).alias("idle_days"), F.log1p(F.max(F.when(past, age))).alias("known_days"),
        F.coalesce(F.max(F.col("order_date") >= start), F.lit(False)).alias("ordered_again")).where("orders > 0"))


def repeat_order_scores(spark, source, cutoff: str = "2024-07-01") -> DataFrame:
    """Every customer's chance to order again within 180 days from ``cutoff`` on, and whether they did.

    A logistic regression learns from the half year before ``cutoff`` how order counts and ages
    predict another order; later orders are never used. Without any customer to learn from,
    every score is 0.5.
    """
    t = tables(spark, source)
    day = F.lit(str(cutoff)).cast("date")
    orders = t.orders().select("customer_id", "order_date").join(t.buyers.select("customer_id"), "customer_id", "left_semi")
    known = _order_habits(orders.where(F.col("order_date") < day.cast("timestamp_ntz")), F.date_sub(day, HALF_YEAR))
    examples = VectorAssembler(inputCols=HABITS, outputCol="features").transform(
        known.withColumn("label", F.col("ordered_again").cast("double"))).select("features", "label").checkpoint()
    weights, bias = [0.0] * len(HABITS), 0.0
    if not examples.isEmpty():
        model = LogisticRegression(regParam=1e-4).fit(examples)
        weights, bias = model.coefficients.tolist(), model.intercept
    logit = sum((F.col(name) * w for name, w in zip(HABITS, weights)), F.lit(bias))
    return _order_habits(orders, day).select("customer_id", (1 / (1 + F.exp(-logit))).alias("score"), "ordered_again")
