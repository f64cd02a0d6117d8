"""Analytical reports: islands, rankings, pivots, trees, shares and sketches.

Each is a function ``(spark, source, **parameters) -> DataFrame`` over the retailer's
tables, built from the operators in ``tillroll.operators``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import folded, full_name, line_total, parent_path
from tillroll.operators import hierarchy, ranking, shares
from tillroll.operators.islands import date_islands as _date_islands
from tillroll.operators.ordering import with_position
from tillroll.plans._common import LINE_TOTAL_SQL, LINES_SQL, ORDERS_SQL, priced_lines, stock_on_hand, tables

_PARENT_SQL = "CASE WHEN org_node = '/' THEN NULL ELSE regexp_replace(org_node, '[^/]+/$', '') END"
_DEPTH_SQL = "(length(org_node) - length(replace(org_node, '/', '')) - 1)"


def date_islands(spark, source) -> DataFrame:
    """Per customer, runs of consecutive order days with start, end, length and label."""
    oh = tables(spark, source).order_headers
    return _date_islands(oh, ["customer_id"], "order_date")


DATE_ISLANDS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS d FROM order_headers),
r AS (SELECT customer_id, d, d - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY d) AS INTEGER) AS g FROM d),
i AS (SELECT customer_id, min(d) AS s, max(d) + 1 AS e FROM r GROUP BY customer_id, g)
SELECT customer_id, s AS start_date, e AS end_date, CAST(e - s + 1 AS INTEGER) AS duration,
       strftime(s, '%Y-%m-%d') || ' ' || strftime(e, '%Y-%m-%d') AS label FROM i
"""


def _outranked_edges(t) -> DataFrame:
    s = t.staff
    emp = s.select("employee_id", full_name("first_name", "last_name").alias("employee_name"),
                   "hire_date", parent_path("org_node").alias("parent"))
    sup = s.filter(F.col("org_node").isNotNull()).select(
        F.col("org_node").alias("parent"), F.col("employee_id").alias("supervisor_id"),
        F.col("hire_date").alias("supervisor_hire_date"))
    return emp.join(sup, "parent").filter(F.col("supervisor_hire_date") > F.col("hire_date")).select(
        "employee_id", "employee_name", "supervisor_id", "supervisor_hire_date")


def outranked_by_neighbor(spark, source) -> DataFrame:
    """Employees whose direct supervisor was hired later, latest supervisor hire first."""
    edges = _outranked_edges(tables(spark, source))
    order = [F.col("supervisor_hire_date").desc(), F.col("employee_id"), F.col("supervisor_id")]
    return with_position(edges, order).select(
        "sort_pos", "employee_id", "employee_name", "supervisor_id", "supervisor_hire_date")


_OUTRANKED_SQL = f"""
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name, s.employee_id AS supervisor_id,
       s.hire_date AS supervisor_hire_date
FROM (SELECT *, {_PARENT_SQL} AS parent FROM staff) e JOIN staff s ON s.org_node = e.parent
WHERE s.hire_date > e.hire_date
"""

OUTRANKED_BY_NEIGHBOR_SQL = f"""
SELECT row_number() OVER (ORDER BY supervisor_hire_date DESC, employee_id, supervisor_id) AS sort_pos, *
FROM ({_OUTRANKED_SQL})
"""


def outranked_by_neighbor_asc(spark, source) -> DataFrame:
    """Employees hired before their direct supervisor, earliest supervisor hire first."""
    edges = _outranked_edges(tables(spark, source))
    order = [F.col("supervisor_hire_date"), F.col("employee_id"), F.col("supervisor_id")]
    return with_position(edges, order).select(
        "sort_pos", "employee_id", "employee_name", "supervisor_id", "supervisor_hire_date")


OUTRANKED_BY_NEIGHBOR_ASC_SQL = f"""
SELECT row_number() OVER (ORDER BY supervisor_hire_date, employee_id, supervisor_id) AS sort_pos, *
FROM ({_OUTRANKED_SQL})
"""


def symmetric_pairs(spark, source) -> DataFrame:
    """Elective pairs ranked first-and-second by one student and the other way by another."""
    c = tables(spark, source).choices.select("student_id", "subject_id", "preference").distinct()
    first = c.filter(F.col("preference") == 1).select("student_id", F.col("subject_id").alias("x"))
    second = c.filter(F.col("preference") == 2).select("student_id", F.col("subject_id").alias("y"))
    pairs = first.join(second, "student_id").select("x", "y").distinct()
    reverse = pairs.select(F.col("y").alias("x"), F.col("x").alias("y"))
    return pairs.filter(F.col("x") <= F.col("y")).join(reverse, ["x", "y"], "left_semi")


SYMMETRIC_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT a.subject_id AS x, b.subject_id AS y FROM choices a JOIN choices b USING (student_id)
           WHERE a.preference = 1 AND b.preference = 2)
SELECT x, y FROM r WHERE x <= y AND EXISTS (SELECT 1 FROM r r2 WHERE r2.x = r.y AND r2.y = r.x)
"""


def multi_fact_totals(spark, source, fanout: bool = False) -> DataFrame:
    """Per category: line quantity and revenue, and count and quantity of insert requests.

    Each fact is summed per product on its own and only then combined, so the totals are
    true sums rather than products of two fact tables joined together. ``fanout=True``
    reproduces what joining both facts per product before summing would report: each
    side's per-product sums multiplied by the other side's row count (at least 1),
    computed from the same per-product sums without building the joined rows.
    """
    t = tables(spark, source)
    lines = priced_lines(t).groupBy("product_id").agg(
        F.sum("order_qty").cast("bigint").alias("total_quantity"),
        F.sum("line_total").alias("total_revenue"), F.count(F.lit(1)).alias("_line_rows"))
    reqs = t.requests_of("insert").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("requested_quantity"))
    both = lines.join(reqs, "product_id", "full")
    line_mult = F.greatest(F.coalesce("requests", F.lit(0)), F.lit(1)) if fanout else F.lit(1)
    req_mult = F.greatest(F.coalesce("_line_rows", F.lit(0)), F.lit(1)) if fanout else F.lit(1)
    per_product = both.select(
        "product_id",
        (F.coalesce("total_quantity", F.lit(0)) * line_mult).alias("total_quantity"),
        (F.coalesce("total_revenue", F.lit(0)) * line_mult).alias("total_revenue"),
        (F.coalesce("requests", F.lit(0)) * req_mult).alias("requests"),
        (F.coalesce("requested_quantity", F.lit(0)) * req_mult).alias("requested_quantity"))
    cats = t.products.filter(F.col("category").isNotNull()).select("product_id", "category")
    per_cat = per_product.join(cats, "product_id").groupBy("category").agg(
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_revenue").cast("decimal(38,4)").alias("total_revenue"),
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("requested_quantity").cast("bigint").alias("requested_quantity"),
    )
    return per_cat.filter((F.col("total_quantity") > 0) | (F.col("total_revenue") > 0)
                          | (F.col("requests") > 0) | (F.col("requested_quantity") > 0))


MULTI_FACT_TOTALS_SQL = f"""
WITH l AS (SELECT p.category, CAST(sum(order_qty) AS BIGINT) AS q, sum({LINE_TOTAL_SQL}) AS r
           FROM {LINES_SQL} x JOIN products p USING (product_id) WHERE p.category IS NOT NULL GROUP BY 1),
rq AS (SELECT p.category, CAST(count(*) AS BIGINT) AS n, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS q
       FROM (SELECT * FROM line_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1) x
       JOIN products p USING (product_id)
       WHERE lower(trim(action)) = 'insert' AND p.category IS NOT NULL GROUP BY 1)
SELECT category, coalesce(l.q, 0) AS total_quantity, CAST(coalesce(l.r, 0) AS DECIMAL(38,4)) AS total_revenue,
       coalesce(rq.n, 0) AS requests, coalesce(rq.q, 0) AS requested_quantity
FROM l FULL JOIN rq USING (category)
WHERE coalesce(l.q, 0) > 0 OR coalesce(l.r, 0) > 0 OR coalesce(rq.n, 0) > 0 OR coalesce(rq.q, 0) > 0
"""


def daily_leaders(spark, source) -> DataFrame:
    """Per order day: distinct sales people and the one with the most orders (ties: lowest id)."""
    t = tables(spark, source)
    orders = t.order_headers.filter(F.col("sales_person_id").isNotNull()).select(
        "sales_order_id", F.to_date("order_date").alias("order_day"), "sales_person_id").distinct()
    counts = orders.groupBy("order_day", "sales_person_id").agg(F.count(F.lit(1)).alias("n"))
    leaders = ranking.leader_per_group(counts, "order_day", "sales_person_id", "n")
    names = t.staff.select(F.col("employee_id").alias("sales_person_id"),
                           full_name("first_name", "last_name").alias("employee_name"))
    return leaders.join(names, "sales_person_id", "left").select(
        "order_day", F.col("members").alias("unique_sellers"), F.col("sales_person_id").alias("employee_id"),
        "employee_name")


DAILY_LEADERS_SQL = """
WITH o AS (SELECT DISTINCT sales_order_id, CAST(order_date AS DATE) AS d, sales_person_id FROM order_headers
           WHERE sales_person_id IS NOT NULL),
c AS (SELECT d, sales_person_id, count(*) AS n FROM o GROUP BY 1, 2),
r AS (SELECT d, sales_person_id, count(*) OVER (PARTITION BY d) AS u,
             row_number() OVER (PARTITION BY d ORDER BY n DESC, sales_person_id) AS rn FROM c)
SELECT r.d AS order_day, CAST(r.u AS BIGINT) AS unique_sellers, r.sales_person_id AS employee_id,
       s.first_name || ' ' || s.last_name AS employee_name
FROM r LEFT JOIN staff s ON s.employee_id = r.sales_person_id WHERE rn = 1
"""


def manhattan_extent(spark, source) -> DataFrame:
    """Range of list price plus range of standard cost, to four decimals."""
    p = tables(spark, source).products
    extent = (F.max("list_price") - F.min("list_price")) + (F.max("standard_cost") - F.min("standard_cost"))
    return p.agg(F.round(extent, 4).cast("decimal(38,4)").alias("manhattan_distance"))


MANHATTAN_EXTENT_SQL = """
SELECT CAST(round((max(list_price) - min(list_price)) + (max(standard_cost) - min(standard_cost)), 4)
            AS DECIMAL(38,4)) AS manhattan_distance FROM products
"""

DEFAULT_BRANCHES = ("CSE", "ECE", "MECH", "CIVIL", "EEE", "CCE")


def rank_pivot(spark, source, branches: tuple[str, ...] = DEFAULT_BRANCHES) -> DataFrame:
    """Student names sorted within each branch, one column per branch, row n = n-th name."""
    p = tables(spark, source).pupils
    keys = [b.lower() for b in branches]
    tagged = p.select(folded("branch").alias("_b"), "student_name", "student_id").filter(F.col("_b").isin(keys))
    numbered = ranking.rank_within(tagged, "_b", [F.col("student_name"), F.col("student_id")], "n")
    pivoted = numbered.groupBy("n").pivot("_b", keys).agg(F.first("student_name"))
    return pivoted.select(F.col("n").cast("int"), *[F.col(k) for k in keys])


RANK_PIVOT_SQL = """
WITH r AS (SELECT lower(trim(branch)) AS b, student_name,
                  row_number() OVER (PARTITION BY lower(trim(branch)) ORDER BY student_name, student_id) AS n
           FROM pupils WHERE lower(trim(branch)) IN ('cse', 'ece', 'mech', 'civil', 'eee', 'cce'))
SELECT CAST(n AS INTEGER) AS n,
       max(CASE WHEN b = 'cse' THEN student_name END) AS cse, max(CASE WHEN b = 'ece' THEN student_name END) AS ece,
       max(CASE WHEN b = 'mech' THEN student_name END) AS mech, max(CASE WHEN b = 'civil' THEN student_name END) AS civil,
       max(CASE WHEN b = 'eee' THEN student_name END) AS eee, max(CASE WHEN b = 'cce' THEN student_name END) AS cce
FROM r GROUP BY n
"""


def classify_tree_nodes(spark, source) -> DataFrame:
    """Each org-chart position as Root, Inner or Leaf."""
    return hierarchy.classify_nodes(tables(spark, source).staff, "employee_id")


CLASSIFY_TREE_NODES_SQL = f"""
SELECT employee_id, org_node,
       CASE WHEN org_node = '/' THEN 'Root'
            WHEN org_node IN (SELECT {_PARENT_SQL} FROM staff WHERE org_node IS NOT NULL AND org_node <> '/') THEN 'Inner'
            ELSE 'Leaf' END AS node_type
FROM staff WHERE org_node IS NOT NULL
"""


def hierarchy_level_counts(spark, source) -> DataFrame:
    """Per division under the chief, distinct staff at each of the next four levels."""
    s = tables(spark, source).staff
    counted = hierarchy.level_counts(s, "employee_id", [2, 3, 4, 5])
    return counted.select(
        F.col("employee_id").alias("division_id"), F.col("org_node").alias("division_code"),
        full_name("first_name", "last_name").alias("head_name"), "level2", "level3", "level4", "level5")


HIERARCHY_LEVEL_COUNTS_SQL = f"""
WITH m AS (SELECT employee_id, org_node, {_DEPTH_SQL} AS dep FROM staff WHERE org_node IS NOT NULL)
SELECT d.employee_id AS division_id, d.org_node AS division_code, s.first_name || ' ' || s.last_name AS head_name,
  CAST(count(DISTINCT CASE WHEN m.dep = 2 THEN m.employee_id END) AS BIGINT) AS level2,
  CAST(count(DISTINCT CASE WHEN m.dep = 3 THEN m.employee_id END) AS BIGINT) AS level3,
  CAST(count(DISTINCT CASE WHEN m.dep = 4 THEN m.employee_id END) AS BIGINT) AS level4,
  CAST(count(DISTINCT CASE WHEN m.dep = 5 THEN m.employee_id END) AS BIGINT) AS level5
FROM m d JOIN staff s ON s.employee_id = d.employee_id
LEFT JOIN m ON starts_with(m.org_node, d.org_node) AND m.dep BETWEEN 2 AND 5
WHERE d.dep = 1
GROUP BY d.employee_id, d.org_node, s.first_name, s.last_name
"""


def category_shares(spark, source) -> DataFrame:
    """Per category, line revenue shipped by ground and by air, as sums and percentages."""
    t = tables(spark, source)
    orders = t.orders().select("sales_order_id", folded("ship_method").alias("method"))
    prods = t.products.filter(F.col("category").isNotNull()).select("product_id", "category")
    joined = priced_lines(t).join(orders, "sales_order_id").join(prods, "product_id")
    return shares.conditional_shares(joined, "category", F.col("method"), "line_total",
                                     {"ground": "ground", "air": "air"})


CATEGORY_SHARES_SQL = f"""
WITH x AS (SELECT p.category, lower(trim(o.ship_method)) AS m, {LINE_TOTAL_SQL} AS v
           FROM {LINES_SQL} l JOIN products p USING (product_id) JOIN {ORDERS_SQL} o USING (sales_order_id)
           WHERE p.category IS NOT NULL)
SELECT category, CAST(sum(CASE WHEN m = 'ground' THEN v ELSE 0 END) AS DECIMAL(38,4)) AS ground_sales,
       CAST(sum(CASE WHEN m = 'air' THEN v ELSE 0 END) AS DECIMAL(38,4)) AS air_sales,
       CAST(round(100 * sum(CASE WHEN m = 'ground' THEN v ELSE 0 END) / nullif(sum(v), 0), 2) AS DECIMAL(38,2)) AS ground_pct,
       CAST(round(100 * sum(CASE WHEN m = 'air' THEN v ELSE 0 END) / nullif(sum(v), 0), 2) AS DECIMAL(38,2)) AS air_pct
FROM x GROUP BY category
"""


def monthly_ratio(spark, source) -> DataFrame:
    """Freight as a percentage of total due per order, with the order month."""
    o = tables(spark, source).orders()
    return o.select(
        "sales_order_id", F.date_format("order_date", "yyyy-MM").alias("month"),
        F.col("freight").alias("cost"), F.col("total_due").alias("revenue"),
        shares.percent(F.col("freight"), F.col("total_due")).cast("decimal(38,2)").alias("ratio"))


MONTHLY_RATIO_SQL = f"""
SELECT sales_order_id, strftime(order_date, '%Y-%m') AS month, freight AS cost, total_due AS revenue,
       CAST(round(freight * 100 / nullif(total_due, 0), 2) AS DECIMAL(38,2)) AS ratio
FROM {ORDERS_SQL}
"""


def headcount_share(spark, source) -> DataFrame:
    """Students per branch (trimmed, upper case) and their share of all students."""
    p = tables(spark, source).pupils
    return shares.share_of_total(p, F.upper(F.trim("branch")).alias("branch"), "headcount", "percentage_headcount")


HEADCOUNT_SHARE_SQL = """
SELECT upper(trim(branch)) AS branch, CAST(count(*) AS BIGINT) AS headcount,
       CAST(round(100 * count(*) / (SELECT count(*) FROM pupils), 2) AS DECIMAL(38,2)) AS percentage_headcount
FROM pupils GROUP BY 1
"""


def top_dense_ranks(spark, source, n: int = 5) -> DataFrame:
    """Students whose GPA is among the ``n`` highest distinct GPA values, ties included."""
    p = tables(spark, source).pupils
    return ranking.top_distinct_values(p, "gpa", n).select("student_id", "student_name", "gpa", "branch", "section")


TOP_DENSE_RANKS_SQL = """
SELECT student_id, student_name, gpa, branch, section FROM pupils
WHERE gpa IN (SELECT DISTINCT gpa FROM pupils WHERE gpa IS NOT NULL ORDER BY gpa DESC LIMIT 5)
"""


def weighted_average(spark, source) -> DataFrame:
    """Quantity-weighted average unit price per product subcategory and order month."""
    t = tables(spark, source)
    months = t.orders().select("sales_order_id", F.date_format("order_date", "yyyy-MM").alias("month"))
    prods = t.products.filter(F.col("subcategory").isNotNull()).select("product_id", "subcategory")
    joined = t.lines().join(months, "sales_order_id").join(prods, "product_id")
    mean = shares.weighted_mean(F.col("unit_price"), F.col("order_qty").cast("decimal(10,0)"))
    return joined.groupBy("subcategory", "month").agg(
        mean.cast("decimal(10,2)").alias("weighted_avg_price"))


WEIGHTED_AVERAGE_SQL = f"""
SELECT p.subcategory, strftime(o.order_date, '%Y-%m') AS month,
       CAST(CASE WHEN sum(l.order_qty) <> 0 THEN
         ((200 * CAST(sum(l.unit_price * l.order_qty) * 10000 AS HUGEINT) + sum(l.order_qty) * 10000)
          // (2 * sum(l.order_qty) * 10000)) / 100 END AS DECIMAL(10,2)) AS weighted_avg_price
FROM {LINES_SQL} l JOIN products p USING (product_id) JOIN {ORDERS_SQL} o USING (sales_order_id)
WHERE p.subcategory IS NOT NULL GROUP BY 1, 2
"""


def dropped_digit_error(spark, source) -> DataFrame:
    """How far the integer mean quantity falls when every digit 0 is dropped from quantities."""
    lines = tables(spark, source).lines()
    stripped = F.replace(F.col("order_qty").cast("string"), F.lit("0"), F.lit(""))
    dropped = F.when(stripped == "", F.lit(0)).otherwise(stripped.cast("bigint"))
    agg = lines.agg(F.sum("order_qty").alias("a_sum"), F.sum(dropped).alias("b_sum"), F.count(F.lit(1)).alias("n"))
    a = F.when(F.col("n") > 0, (F.col("a_sum") / F.col("n")).cast("bigint"))
    b = F.when(F.col("n") > 0, (F.col("b_sum") / F.col("n")).cast("bigint"))
    return agg.select((F.ceil(a) - b).cast("bigint").alias("error_amount"))


DROPPED_DIGIT_ERROR_SQL = f"""
SELECT CAST(ceil(trunc(sum(order_qty) / count(*))) - trunc(sum(CAST(coalesce(nullif(replace(CAST(order_qty AS VARCHAR), '0', ''), ''), '0') AS BIGINT)) / count(*)) AS BIGINT) AS error_amount
FROM {LINES_SQL}
"""


def org_chart_span(spark, source) -> DataFrame:
    """Per manager: direct reports, all reports below, and how many levels lie below."""
    return hierarchy.descendant_stats(tables(spark, source).staff, "employee_id")


ORG_CHART_SPAN_SQL = f"""
WITH m AS (SELECT employee_id, org_node, {_DEPTH_SQL} AS dep, {_PARENT_SQL} AS parent FROM staff WHERE org_node IS NOT NULL)
SELECT a.employee_id, CAST(count(CASE WHEN b.parent = a.org_node THEN 1 END) AS BIGINT) AS direct_reports,
       CAST(count(*) AS BIGINT) AS total_reports, CAST(max(b.dep) - a.dep AS INTEGER) AS depth_below
FROM m a JOIN m b ON starts_with(b.org_node, a.org_node) AND length(b.org_node) > length(a.org_node)
GROUP BY a.employee_id, a.dep
"""


def customer_order_summary(spark, source) -> DataFrame:
    """Per known customer with orders: first and last order, orders, amount due, lines, products.

    Orders and lines are aggregated per customer before meeting the buyer table.
    """
    t = tables(spark, source)
    orders = t.orders()
    per_orders = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("orders"), F.sum("total_due").alias("total_due"))
    line_owner = t.lines().select("sales_order_id", "product_id").join(
        orders.select("sales_order_id", "customer_id"), "sales_order_id")
    per_lines = line_owner.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("product_id").alias("products"))
    known = per_orders.join(t.buyers.select("customer_id"), "customer_id", "left_semi")
    return known.join(per_lines, "customer_id", "left").select(
        "customer_id", "first_order", "last_order", "orders", F.col("total_due").cast("decimal(29,4)"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"))


CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH o AS (SELECT * FROM {ORDERS_SQL} WHERE customer_id IN (SELECT customer_id FROM buyers)),
a AS (SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
             CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_due) AS DECIMAL(29,4)) AS total_due FROM o GROUP BY 1),
b AS (SELECT o.customer_id, count(*) AS lines, count(DISTINCT l.product_id) AS products
      FROM {LINES_SQL} l JOIN o USING (sales_order_id) GROUP BY 1)
SELECT a.*, CAST(coalesce(b.lines, 0) AS BIGINT) AS lines, CAST(coalesce(b.products, 0) AS BIGINT) AS products
FROM a LEFT JOIN b USING (customer_id)
"""


def _day_after_last_order(t) -> str:
    row = t.order_headers.agg(F.date_add(F.max(F.to_date("order_date")), 1).alias("d")).first()
    return str(row["d"] or _dt.date.today())


def reorder_alerts(spark, source, as_of: str | None = None) -> DataFrame:
    """Products whose stock across locations is below the reorder point, with units sold in
    the 90 days before ``as_of`` (default: the day after the latest order)."""
    t = tables(spark, source)
    as_of = _day_after_last_order(t) if as_of is None else str(as_of)
    end = F.lit(as_of).cast("date").cast("timestamp_ntz")
    start = F.date_sub(F.lit(as_of).cast("date"), 90).cast("timestamp_ntz")
    prods = t.products.filter(F.col("reorder_point") > 0).select(
        "product_id", F.col("name").alias("product_name"), "reorder_point")
    low = prods.join(stock_on_hand(t), "product_id", "left").withColumn("stock", F.coalesce("stock", F.lit(0)).cast("bigint")).filter(
        F.col("stock") < F.col("reorder_point"))
    recent = (F.col("order_date") >= start) & (F.col("order_date") < end)
    sold = t.lines(recent).groupBy("product_id").agg(
        F.sum("order_qty").cast("bigint").alias("sold_90d"))
    return low.join(sold, "product_id", "left").select(
        "product_id", "product_name", "stock", "reorder_point",
        F.coalesce("sold_90d", F.lit(0)).cast("bigint").alias("sold_90d"))


REORDER_ALERTS_SQL = f"""
WITH cut AS (SELECT CAST(max(CAST(order_date AS DATE)) + 1 AS TIMESTAMP) AS e FROM order_headers),
s AS (SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS stock
      FROM (SELECT DISTINCT product_id, location_id, quantity FROM inventory) GROUP BY 1),
sold AS (SELECT l.product_id, CAST(sum(l.order_qty) AS BIGINT) AS q FROM {LINES_SQL} l
         WHERE l.sales_order_id IN (SELECT sales_order_id FROM order_headers, cut
                                    WHERE order_date >= e - INTERVAL 90 DAY AND order_date < e)
         GROUP BY 1)
SELECT p.product_id, p.name AS product_name, coalesce(s.stock, 0) AS stock, p.reorder_point,
       coalesce(sold.q, 0) AS sold_90d
FROM products p LEFT JOIN s USING (product_id) LEFT JOIN sold USING (product_id)
WHERE p.reorder_point > 0 AND coalesce(s.stock, 0) < p.reorder_point
"""


def role_memberships(spark, source, user_name: str | None = None) -> DataFrame:
    """Access audit: every role that each database user holds, directly or through other roles.

    One row per user and role; ``direct`` tells whether the user is a member of the role
    itself. Memberships of principals that no longer exist are left out. ``user_name`` limits
    the audit to users of that name, compared without case and outer spaces.
    """
    t = tables(spark, source)
    kind = F.col("principal_type")
    users = t.principals.filter(kind == "user").select(F.col("principal_id").alias("user_id"), F.col("name").alias("user_name"))
    if user_name is not None:
        users = users.filter(folded("user_name") == folded(F.lit(user_name)))
    roles = t.principals.filter(kind == "role").select(F.col("principal_id").alias("role_id"), F.col("name").alias("role_name"))
    grants = t.role_members.select(F.col("member_principal_id").alias("member"), F.col("role_principal_id").alias("role_id")).join(
        roles.select("role_id"), "role_id", "left_semi")
    inner = grants.join(roles.select(F.col("role_id").alias("member")), "member", "left_semi")
    nested = hierarchy.reachable(inner.select("member", "role_id").toDF("below", "above"))
    held = grants.join(users.select(F.col("user_id").alias("member")), "member", "left_semi").select("member", "role_id").distinct()
    inherited = held.join(nested, held["role_id"] == nested["below"]).select("member", F.col("above").alias("role_id"))
    every = held.withColumn("direct", F.lit(True)).union(inherited.withColumn("direct", F.lit(False)))
    return (every.groupBy(F.col("member").alias("user_id"), "role_id").agg(F.max("direct").alias("direct"))
            .join(users.distinct(), "user_id").join(roles.distinct(), "role_id")
            .select("user_id", "user_name", "role_id", "role_name", "direct"))


ROLE_MEMBERSHIPS_SQL = """
WITH RECURSIVE u AS (SELECT DISTINCT principal_id, name FROM principals WHERE principal_type = 'user'),
r AS (SELECT DISTINCT principal_id, name FROM principals WHERE principal_type = 'role'),
g AS (SELECT DISTINCT member_principal_id AS member, role_principal_id AS role_id FROM role_members
      WHERE role_principal_id IN (SELECT principal_id FROM r)),
h AS (SELECT member AS user_id, role_id, true AS direct FROM g WHERE member IN (SELECT principal_id FROM u)
      UNION SELECT h.user_id, g.role_id, false FROM h JOIN g ON g.member = h.role_id)
SELECT h.user_id, u.name AS user_name, h.role_id, r.name AS role_name, bool_or(h.direct) AS direct
FROM h JOIN u ON u.principal_id = h.user_id JOIN r ON r.principal_id = h.role_id GROUP BY ALL
"""


# ---------------------------------------------------------------- sketches

def approx_distinct_buyers_by_day(spark, source, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per order day (HyperLogLog++, relative error ``rsd``)."""
    oh = tables(spark, source).order_headers
    return oh.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_buyers"))


def approx_order_value_quantiles(spark, source, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order total due per year.

    ``percentile_approx`` returns values taken from the data, with rank error at most
    ``1 / accuracy`` of the year's orders.
    """
    o = tables(spark, source).orders()
    q = F.percentile_approx("total_due", [0.5, 0.9, 0.99], accuracy)
    return o.groupBy(F.year("order_date").alias("year")).agg(q.alias("_q")).select(
        "year", F.col("_q")[0].cast("decimal(19,4)").alias("p50"), F.col("_q")[1].cast("decimal(19,4)").alias("p90"),
        F.col("_q")[2].cast("decimal(19,4)").alias("p99"))


def heavy_hitter_products(spark, source, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all distinct order lines, with their line counts.

    Counting per product is a map-side combined aggregation whose output is bounded by the
    catalogue, so the counts are exact at no extra cost over a sketch; the grand total is
    a scalar subquery.
    """
    lines = tables(spark, source).lines().select("product_id")
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("approx_lines") >= total * F.lit(share)).select("product_id", "approx_lines")


HEAVY_HITTER_PRODUCTS_SQL = f"""
SELECT product_id, CAST(count(*) AS BIGINT) AS approx_lines FROM {LINES_SQL} GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM {LINES_SQL})
"""


def exact_distinct_buyers_by_day(spark, source) -> DataFrame:
    """Exact distinct customers per order day, the count the estimate is checked against."""
    oh = tables(spark, source).order_headers
    return oh.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count_distinct("customer_id").alias("buyers"))


def order_value_ranks(spark, source) -> DataFrame:
    """Each order's total due with its rank among its year's orders (for checking quantiles)."""
    o = tables(spark, source).orders().select(F.year("order_date").alias("year"), "total_due")
    w = Window.partitionBy("year").orderBy("total_due")
    return o.select("year", "total_due", F.rank().over(w).alias("rank"), F.count(F.lit(1)).over(
        Window.partitionBy("year")).alias("n"))


def prime_quantities(spark, source, sep: str = "&") -> DataFrame:
    """The distinct order-line quantities that are prime numbers, ascending, joined by ``sep``."""
    from tillroll.operators.numbers import joined_in_order, prime_values

    primes = prime_values(tables(spark, source).order_lines, "order_qty")
    return joined_in_order(primes, "value", sep).select(F.col("joined").alias("primes"),
                                                       F.col("values").alias("prime_count"))


PRIME_QUANTITIES_SQL = """
WITH v AS (SELECT DISTINCT CAST(order_qty AS BIGINT) AS v FROM order_lines WHERE order_qty > 1),
p AS (SELECT v FROM v WHERE NOT EXISTS (
        SELECT 1 FROM range(2, CAST(floor(sqrt((SELECT max(v) FROM v))) AS BIGINT) + 1) r(d)
        WHERE r.d * r.d <= v.v AND v.v % r.d = 0))
SELECT string_agg(CAST(v AS VARCHAR), '&' ORDER BY v) AS primes, CAST(count(*) AS BIGINT) AS prime_count FROM p
"""


def team_sales(spark, source) -> DataFrame:
    """Sales of each manager's whole team, summed up the org chart.

    An order belongs to the sales person it names. Everyone whose org-chart path starts with
    a manager's path is in the team, also if a manager in between has left. Sales are summed
    per person before they are added to each of the (few) paths above.
    """
    t = tables(spark, source)
    sellers = t.staff.filter("is_sales_person").select(F.col("employee_id").alias("sales_person_id"))
    own = (t.orders(F.col("sales_person_id").isNotNull()).join(sellers, "sales_person_id").groupBy("sales_person_id")
           .agg(F.sum("total_due").cast("decimal(38,4)").alias("own_sales"), F.count(F.lit(1)).alias("own_orders")))
    none = F.lit(0).cast("decimal(38,4)")
    people = t.staff.filter(F.col("org_node").isNotNull()).select("employee_id", "org_node").join(
        own, F.col("employee_id") == F.col("sales_person_id"), "left").select(
        "employee_id", "org_node", F.coalesce("own_sales", none).alias("own_sales"),
        F.coalesce("own_orders", F.lit(0)).cast("bigint").alias("own_orders"))
    depth = F.size(F.split("org_node", "/")) - 1
    above = F.transform(F.sequence(F.lit(1), depth - 1), lambda i: F.concat(F.array_join(F.slice(F.split("org_node", "/"), F.lit(1), i), "/"), F.lit("/")))
    below = people.filter(depth > 1).select(F.explode(above).alias("org_node"), "own_sales", "own_orders").groupBy("org_node").agg(
        F.sum("own_sales").alias("below_sales"), F.sum("own_orders").alias("below_orders"))
    return people.join(below, "org_node").select(
        "employee_id", "own_sales", (F.col("own_sales") + F.col("below_sales")).cast("decimal(38,4)").alias("team_sales"),
        (F.col("own_orders") + F.col("below_orders")).cast("bigint").alias("team_orders"))


TEAM_SALES_SQL = f"""
WITH own AS (SELECT s.employee_id, s.org_node, coalesce(sum(o.total_due), 0) AS v, count(o.sales_order_id) AS n
             FROM staff s LEFT JOIN {ORDERS_SQL} o ON o.sales_person_id = s.employee_id AND s.is_sales_person GROUP BY 1, 2)
SELECT a.employee_id, CAST(a.v AS DECIMAL(38,4)) AS own_sales, CAST(a.v + sum(b.v) AS DECIMAL(38,4)) AS team_sales,
       CAST(a.n + sum(b.n) AS BIGINT) AS team_orders
FROM own a JOIN own b ON starts_with(b.org_node, a.org_node) AND length(b.org_node) > length(a.org_node)
GROUP BY a.employee_id, a.v, a.n
"""


def customer_retention(spark, source) -> DataFrame:
    """Per month of first order, how many of those customers order again in each later month.

    Orders are reduced to one row per customer and month first; what follows is bounded by
    the number of months.
    """
    headers = tables(spark, source).order_headers
    month = F.trunc("order_date", "month").alias("month")
    active = headers.select("customer_id", month).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    counts = active.join(cohorts, "customer_id").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"))
    last = headers.agg(F.trunc(F.max("order_date"), "month")).scalar()
    grid = sizes.select("cohort_month", "customers", F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_after"), "customers",
        filled.alias("active"), (filled / F.col("customers")).alias("retention"))


CUSTOMER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM order_headers),
c AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS customers FROM c GROUP BY 1),
g AS (SELECT s.*, CAST(unnest(generate_series(cohort_month, (SELECT max(m) FROM a), INTERVAL 1 MONTH)) AS DATE) AS m FROM s),
n AS (SELECT c.cohort_month, a.m, count(*) AS active FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, CAST(datediff('month', g.cohort_month, g.m) AS INTEGER) AS months_after, g.customers,
       coalesce(n.active, 0) AS active, coalesce(n.active, 0) / g.customers AS retention
FROM g LEFT JOIN n ON n.cohort_month = g.cohort_month AND n.m = g.m
"""
