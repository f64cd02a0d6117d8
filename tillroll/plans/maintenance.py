"""Order and stock maintenance jobs driven by the change-request table.

Requests are applied as if one at a time in ``request_id`` order, but the work is
set-based: inserts go through ordered admission per product, updates and deletes are
windows over their (order, product) key, and the mixed nightly run replays per product.

Each job returns its per-request outcomes. With ``output`` it also commits the changed
tables (``order_lines``, ``inventory``, ...) and the outcomes as one run under a single
commit record, so readers never see tables that disagree with each other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import merge
from tillroll.operators.admission import admit_in_order
from tillroll.operators.replay import new_line_id, replay_requests
from tillroll.plans._common import LINES_SQL, tables
from tillroll.sources import commit_parquet_set, committed_parts

REQUESTS_SQL = "(SELECT * FROM line_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)"


def _commit_state(spark, output: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Commit the changed tables and the outcomes as one run; return the committed outcomes."""
    run = commit_parquet_set(frames, output)
    return spark.read.parquet(os.path.join(run, "outcomes"))


def _stock(inventory: DataFrame) -> DataFrame:
    """Per product: the smallest non-null quantity over its inventory rows."""
    return inventory.filter(F.col("quantity").isNotNull()).groupBy("product_id").agg(
        F.min("quantity").alias("start"))


def _new_lines(accepted: DataFrame) -> DataFrame:
    """Order-line rows for accepted insert requests."""
    return accepted.select(
        new_line_id(F.col("request_id")).alias("line_id"), "sales_order_id", "product_id",
        F.col("quantity").alias("order_qty"), F.col("price").cast("decimal(19,4)").alias("unit_price"),
        F.col("disc").cast("decimal(19,4)").alias("unit_price_discount"), F.lit(1).alias("special_offer_id"),
        F.col("requested_at").alias("modified_at"))


def lower_stock(inventory: DataFrame, used: DataFrame, column: str = "quantity") -> DataFrame:
    """Lower every row's ``column`` by the product's total in ``used`` (product_id, units)."""
    return merge.update_from(inventory, used, ["product_id"], {column: F.col(column) - F.col("units")})


def decide_inserts(inserts: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Decide insert requests (one per request_id) in order against inventory stock.

    Returns the requests with ``accepted``, ``remaining`` (stock left after an accepted
    request), ``reorder_point`` and ``list_price``.
    """
    prods = products.select("product_id", "list_price", "reorder_point", F.lit(True).alias("_known"))
    reqs = inserts.join(prods, "product_id", "left")
    decided = admit_in_order(
        reqs.select(F.col("product_id").alias("key"), F.col("request_id").alias("seq"), F.col("quantity").alias("qty"),
                    F.col("_known").isNotNull().alias("valid")),
        _stock(inventory).select(F.col("product_id").alias("key"), "start"))
    return reqs.join(decided.withColumnRenamed("seq", "request_id"), "request_id")


def insert_outcomes(decided: DataFrame) -> DataFrame:
    """Outcome rows of decided insert requests."""
    return decided.select(
        "request_id", F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("status"),
        F.col("remaining").cast("int").alias("remaining_stock"),
        F.when(F.col("accepted"), F.col("remaining") < F.col("reorder_point")).alias("below_reorder"))


def stock_after_inserts(decided: DataFrame, inventory: DataFrame) -> DataFrame:
    """Inventory with every row of a product lowered by its accepted quantity."""
    used = decided.filter("accepted").groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return lower_stock(inventory, used)


def insert_order_lines_inventory(spark, source) -> DataFrame:
    """Inventory after all accepted insert requests: every row of a product lowered by
    the quantities accepted for it."""
    t = tables(spark, source)
    return stock_after_inserts(decide_inserts(t.requests_of("insert"), t.inventory, t.products), t.inventory)


def replayed_order_lines(spark, source) -> DataFrame:
    """Order lines as they stand after the nightly replay of every change request."""
    t = tables(spark, source)
    return replay_requests(t.requests(), t.lines(), t.orders(), t.inventory, t.products)[0]


def insert_order_lines(spark, source, output: str | None = None) -> DataFrame:
    """Apply insert requests in order against stock; one outcome row per request.

    Stock is the smallest non-null quantity over the product's inventory rows. A request
    is rejected for an unknown product, a missing or non-positive quantity, no stock or
    too little stock, and then uses none. Accepted lines lower every inventory row of the
    product; ``below_reorder`` flags stock left under the reorder point.
    """
    t = tables(spark, source)
    joined = decide_inserts(t.requests_of("insert"), t.inventory, t.products)
    outcomes = insert_outcomes(joined)
    if output:
        accepted = joined.filter("accepted").select(
            "request_id", "sales_order_id", "product_id", "quantity", "requested_at",
            F.coalesce("unit_price", "list_price").alias("price"), F.coalesce("discount", F.lit(0)).alias("disc"))
        run = commit_parquet_set({
            "order_lines": t.order_lines.unionByName(_new_lines(accepted)),
            "inventory": stock_after_inserts(joined, t.inventory),
            "outcomes": outcomes,
        }, output)
        return spark.read.parquet(os.path.join(run, "outcomes"))
    return outcomes


INSERT_ORDER_LINES_SQL = f"""
WITH RECURSIVE ins AS (SELECT request_id, product_id, quantity FROM {REQUESTS_SQL} WHERE lower(trim(action)) = 'insert'),
s AS (SELECT product_id, min(quantity) AS s FROM inventory WHERE quantity IS NOT NULL GROUP BY 1),
v AS (SELECT i.request_id, i.product_id, i.quantity, s.s,
             row_number() OVER (PARTITION BY i.product_id ORDER BY i.request_id) AS rn
      FROM ins i JOIN products p USING (product_id) JOIN s USING (product_id) WHERE i.quantity > 0),
walk AS (
  SELECT product_id, rn, request_id, CASE WHEN quantity <= s THEN s - quantity ELSE s END AS bal,
         quantity <= s AS acc FROM v WHERE rn = 1
  UNION ALL
  SELECT v.product_id, v.rn, v.request_id, CASE WHEN v.quantity <= w.bal THEN w.bal - v.quantity ELSE w.bal END,
         v.quantity <= w.bal
  FROM walk w JOIN v ON v.product_id = w.product_id AND v.rn = w.rn + 1)
SELECT i.request_id, CASE WHEN w.acc THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN w.acc THEN CAST(w.bal AS INTEGER) END AS remaining_stock,
       CASE WHEN w.acc THEN w.bal < p.reorder_point END AS below_reorder
FROM ins i LEFT JOIN walk w USING (request_id) LEFT JOIN products p ON p.product_id = i.product_id
"""


INSERT_ORDER_LINES_INVENTORY_SQL = f"""
WITH o AS ({INSERT_ORDER_LINES_SQL}),
r AS (SELECT request_id, product_id, quantity FROM {REQUESTS_SQL} WHERE lower(trim(action)) = 'insert'),
used AS (SELECT r.product_id, sum(r.quantity) AS u FROM o JOIN r USING (request_id) WHERE o.status = 'accepted'
         GROUP BY 1)
SELECT i.product_id, i.location_id, i.shelf, i.bin, CAST(i.quantity - coalesce(used.u, 0) AS INTEGER) AS quantity,
       i.modified_at
FROM inventory i LEFT JOIN used USING (product_id)
"""


def stock_checked_insert(spark, source, output: str | None = None) -> DataFrame:
    """Insert requested lines when the product's units in stock cover the quantity.

    Unknown products and missing or non-positive quantities are rejected; null units in
    stock let every request pass and stay null.
    """
    t = tables(spark, source)
    ins = t.requests_of("insert")
    prods = t.products.select("product_id", "list_price", "units_in_stock", F.lit(True).alias("_known"))
    reqs = ins.join(prods, "product_id", "left")
    decided = admit_in_order(
        reqs.select(F.col("product_id").alias("key"), F.col("request_id").alias("seq"), F.col("quantity").alias("qty"),
                    F.col("_known").isNotNull().alias("valid")),
        t.products.select(F.col("product_id").alias("key"), F.col("units_in_stock").alias("start")),
        null_passes=True)
    joined = reqs.join(decided.withColumnRenamed("seq", "request_id"), "request_id")
    outcomes = joined.select(
        "request_id", F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("status"),
        F.col("remaining").cast("int").alias("stock_after"))
    if output:
        accepted = joined.filter("accepted").select(
            "request_id", "sales_order_id", "product_id", "quantity", "requested_at",
            F.coalesce("unit_price", "list_price").alias("price"), F.coalesce("discount", F.lit(0)).alias("disc"))
        used = accepted.groupBy("product_id").agg(F.sum("quantity").alias("units"))
        return _commit_state(spark, output, {
            "order_lines": t.order_lines.unionByName(_new_lines(accepted)),
            "products": lower_stock(t.products, used, "units_in_stock"),
            "outcomes": outcomes,
        })
    return outcomes


STOCK_CHECKED_INSERT_SQL = f"""
WITH RECURSIVE ins AS (SELECT request_id, product_id, quantity FROM {REQUESTS_SQL} WHERE lower(trim(action)) = 'insert'),
v AS (SELECT i.request_id, i.product_id, i.quantity, p.units_in_stock AS s,
             row_number() OVER (PARTITION BY i.product_id ORDER BY i.request_id) AS rn
      FROM ins i JOIN products p USING (product_id) WHERE i.quantity > 0 AND p.units_in_stock IS NOT NULL),
walk AS (
  SELECT product_id, rn, request_id, CASE WHEN quantity <= s THEN s - quantity ELSE s END AS bal,
         quantity <= s AS acc FROM v WHERE rn = 1
  UNION ALL
  SELECT v.product_id, v.rn, v.request_id, CASE WHEN v.quantity <= w.bal THEN w.bal - v.quantity ELSE w.bal END,
         v.quantity <= w.bal
  FROM walk w JOIN v ON v.product_id = w.product_id AND v.rn = w.rn + 1)
SELECT i.request_id,
       CASE WHEN w.acc OR (p.product_id IS NOT NULL AND p.units_in_stock IS NULL AND i.quantity > 0)
            THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN w.acc THEN CAST(w.bal AS INTEGER) END AS stock_after
FROM ins i LEFT JOIN walk w USING (request_id) LEFT JOIN products p ON p.product_id = i.product_id
"""


def update_order_lines(spark, source, output: str | None = None) -> DataFrame:
    """Apply update requests in order; stock moves by the change in quantity.

    A request targets all lines of its (order, product); none means 'rejected'. Updates
    never add or remove lines, so whether a key has lines is fixed, and the quantity an
    update replaces is the last non-null quantity of earlier updates on the key, else the
    key's smallest original quantity: a window per key, never per product.
    """
    t = tables(spark, source)
    lines = t.lines()
    ups = t.requests_of("update")
    keys = ["sales_order_id", "product_id"]
    current = lines.groupBy(*keys).agg(F.min("order_qty").alias("_init_min"))
    w = Window.partitionBy(*keys).orderBy("request_id")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    old = F.coalesce(F.last("quantity", ignorenulls=True).over(earlier), F.col("_init_min"))
    staged = ups.join(current, keys, "left").withColumn("_old", old).withColumn(
        "_new", F.coalesce(F.col("quantity"), F.col("_old")))
    found = F.col("_init_min").isNotNull()
    outcomes = staged.select(
        "request_id", F.when(found, "updated").otherwise("rejected").alias("status"),
        F.when(found, F.col("_old") - F.col("_new")).cast("int").alias("stock_change"))
    if output:
        patches = ups.join(current.select(*keys), keys, "left_semi").groupBy(*keys).agg(
            F.max_by("quantity", F.when(F.col("quantity").isNotNull(), F.col("request_id"))).alias("_q"),
            F.max_by("unit_price", F.when(F.col("unit_price").isNotNull(), F.col("request_id"))).alias("_p"),
            F.max_by("discount", F.when(F.col("discount").isNotNull(), F.col("request_id"))).alias("_d"))
        patched = merge.update_from(lines, patches, keys, {
            "order_qty": F.coalesce("_q", "order_qty"), "unit_price": F.coalesce("_p", "unit_price"),
            "unit_price_discount": F.coalesce("_d", "unit_price_discount")})
        moved = staged.filter(found).groupBy("product_id").agg((-F.sum(F.col("_old") - F.col("_new"))).alias("units"))
        return _commit_state(spark, output, {"order_lines": patched, "inventory": lower_stock(t.inventory, moved),
                                      "outcomes": outcomes})
    return outcomes


UPDATE_ORDER_LINES_SQL = f"""
WITH u AS (SELECT * FROM {REQUESTS_SQL} WHERE lower(trim(action)) = 'update'),
c AS (SELECT sales_order_id, product_id, min(order_qty) AS m FROM {LINES_SQL} GROUP BY 1, 2),
s AS (SELECT u.request_id, c.m,
             coalesce(last(u.quantity IGNORE NULLS) OVER (PARTITION BY u.sales_order_id, u.product_id ORDER BY u.request_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), c.m) AS old, u.quantity
      FROM u LEFT JOIN c USING (sales_order_id, product_id))
SELECT request_id, CASE WHEN m IS NOT NULL THEN 'updated' ELSE 'rejected' END AS status,
       CASE WHEN m IS NOT NULL THEN CAST(old - coalesce(quantity, old) AS INTEGER) END AS stock_change
FROM s
"""


def delete_order_lines(spark, source, output: str | None = None) -> DataFrame:
    """Apply delete requests in order: code 0 if the (order, product) had a line just
    before, else -1 (so a repeated request gets -1). Stock is not restored."""
    t = tables(spark, source)
    keys = ["sales_order_id", "product_id"]
    lines = t.lines()
    present = lines.select(*keys).distinct().withColumn("_had", F.lit(True))
    dels = t.requests_of("delete").join(present, keys, "left")
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("request_id")) == 1
    outcomes = dels.select("request_id", F.when(F.col("_had").isNotNull() & first, 0).otherwise(-1).alias("code"))
    if output:
        gone = dels.filter(F.col("_had").isNotNull()).select(*keys).distinct()
        return _commit_state(spark, output, {"order_lines": merge.delete_keys(t.order_lines, gone, keys),
                                      "outcomes": outcomes})
    return outcomes


DELETE_ORDER_LINES_SQL = f"""
WITH d AS (SELECT * FROM {REQUESTS_SQL} WHERE lower(trim(action)) = 'delete'),
p AS (SELECT DISTINCT sales_order_id, product_id FROM order_lines)
SELECT d.request_id,
       CASE WHEN p.sales_order_id IS NOT NULL AND row_number() OVER (PARTITION BY d.sales_order_id, d.product_id
            ORDER BY d.request_id) = 1 THEN 0 ELSE -1 END AS code
FROM d LEFT JOIN p ON p.sales_order_id = d.sales_order_id AND p.product_id = d.product_id
"""


def _requested_orders(t, order_ids):
    if order_ids is None:
        return t.line_requests.select("sales_order_id").filter(F.col("sales_order_id").isNotNull()).distinct()
    return t.spark.createDataFrame([(int(i),) for i in order_ids], "sales_order_id long")


def get_order_lines(spark, source, order_ids: list[int] | None = None) -> DataFrame:
    """All lines of the requested orders (default: every order named in the request table)."""
    t = tables(spark, source)
    wanted = _requested_orders(t, order_ids)
    return t.lines().join(wanted, "sales_order_id", "left_semi").select(
        "line_id", "sales_order_id", "product_id", "order_qty", "unit_price", "unit_price_discount")


GET_ORDER_LINES_SQL = f"""
SELECT line_id, sales_order_id, product_id, order_qty, unit_price, unit_price_discount FROM {LINES_SQL}
WHERE sales_order_id IN (SELECT sales_order_id FROM line_requests)
"""


def get_order_lines_outcomes(spark, source, order_ids: list[int] | None = None) -> DataFrame:
    """Per requested order: code 0, or 1 with a message when it has no lines."""
    t = tables(spark, source)
    wanted = _requested_orders(t, order_ids)
    has = t.order_lines.select("sales_order_id").distinct().withColumn("_has", F.lit(True))
    joined = wanted.join(has, "sales_order_id", "left")
    return joined.select(
        "sales_order_id", F.when(F.col("_has").isNotNull(), 0).otherwise(1).alias("code"),
        F.when(F.col("_has").isNull(), F.format_string("No lines found for order %d", F.col("sales_order_id")))
        .alias("message"))


GET_ORDER_LINES_OUTCOMES_SQL = """
SELECT DISTINCT r.sales_order_id, CASE WHEN l.sales_order_id IS NULL THEN 1 ELSE 0 END AS code,
       CASE WHEN l.sales_order_id IS NULL THEN 'No lines found for order ' || r.sales_order_id END AS message
FROM line_requests r LEFT JOIN (SELECT DISTINCT sales_order_id FROM order_lines) l USING (sales_order_id)
WHERE r.sales_order_id IS NOT NULL
"""


def cascade_delete(spark, source, output: str | None = None) -> DataFrame:
    """Delete requested orders that exist together with all their lines; one row per
    deleted order with the number of line rows (repeats included) removed."""
    t = tables(spark, source)
    requested = t.requests_of("delete_order").select("sales_order_id")
    headers, lines, report = merge.cascade_delete(t.order_headers, t.order_lines, requested, "sales_order_id")
    if output:
        return _commit_state(spark, output, {"order_headers": headers, "order_lines": lines, "outcomes": report})
    return report


CASCADE_DELETE_SQL = f"""
WITH d AS (SELECT DISTINCT sales_order_id FROM {REQUESTS_SQL} WHERE lower(trim(action)) = 'delete_order'
           AND sales_order_id IN (SELECT sales_order_id FROM order_headers))
SELECT d.sales_order_id, CAST(count(l.sales_order_id) AS BIGINT) AS lines_deleted
FROM d LEFT JOIN order_lines l USING (sales_order_id) GROUP BY 1
"""


def apply_line_requests(spark, source, output: str | None = None, chunk: int | None = None) -> DataFrame:
    """Nightly run: apply every order-line request in request_id order against lines,
    headers and stock; one outcome row per request.

    With ``output``, requests are applied in chunks of ``chunk`` consecutive request ids
    (all at once by default). After each chunk the new lines, headers, inventory, the chunk's
    outcomes and its requests with unknown actions are committed together. A later call, be it
    a restart or the next night, goes on after the last committed request, from the committed
    tables and the orders, lines and stock places that the source has gained since. A request whose id is not
    above those already applied is not taken up.
    """
    t = tables(spark, source)
    requests = t.requests()
    if not output:
        lines, headers, inventory, outcomes = replay_requests(
            requests, t.lines(), t.orders(), t.inventory, t.products)
        return outcomes

    runs_path = os.path.join(output, "runs")
    bounds = requests.agg(F.min("request_id").alias("lo"), F.max("request_id").alias("hi")).first()
    runs = committed_parts(spark, runs_path)
    if bounds["lo"] is None and not runs:
        return spark.createDataFrame([], "request_id long, action string, outcome string")
    start, last = bounds["lo"], -1 if bounds["hi"] is None else bounds["hi"]
    if runs:
        start = spark.read.parquet(os.path.join(runs[-1], "progress")).first()["next_request_id"]
    step = chunk or max(last - start + 1, 1)
    known = ["insert", "update", "delete", "delete_order"]
    while start <= last:
        stop = start + step
        lines, headers, inventory = t.lines(), t.orders(), t.inventory
        places = ["product_id", "location_id"]
        loaded = {"loaded_lines": lines.select("line_id"), "loaded_orders": headers.select("sales_order_id"),
                  "loaded_places": inventory.select(*places)}
        if runs:
            state = {name: spark.read.parquet(os.path.join(runs[-1], name))
                     for name in ("order_lines", "order_headers", "inventory", *loaded)}
            lines = state["order_lines"].unionByName(lines.join(state["loaded_lines"], "line_id", "left_anti"))
            headers = state["order_headers"].unionByName(headers.join(state["loaded_orders"], "sales_order_id", "left_anti"))
            inventory = state["inventory"].unionByName(inventory.join(state["loaded_places"], places, "left_anti"))
        part = requests.filter((F.col("request_id") >= start) & (F.col("request_id") < stop))
        new_lines, new_headers, new_inventory, outcomes = replay_requests(
            part, lines, headers, inventory, t.products)
        progress = spark.createDataFrame([(int(stop),)], "next_request_id long")
        # One commit record covers the new tables, the chunk's outcomes and the progress
        # marker, so a restart sees either the whole chunk or none of it.
        commit_parquet_set({"order_lines": new_lines, "order_headers": new_headers, "inventory": new_inventory,
                            "outcomes": outcomes, "progress": progress, **loaded,
                            "quarantine": part.filter(~F.col("action").isin(known) | F.col("action").isNull())}, runs_path)
        runs = committed_parts(spark, runs_path)
        start = stop
    return spark.read.parquet(*[os.path.join(r, "outcomes") for r in runs])


def quarantined_requests(spark, output: str) -> DataFrame:
    """Requests with unknown actions from all committed runs at ``output``."""
    runs = committed_parts(spark, os.path.join(output, "runs"))
    if not runs:
        raise FileNotFoundError(f"no committed run under {output}")
    return spark.read.parquet(*[os.path.join(r, "quarantine") for r in runs])


def apply_line_requests_tables(spark, output: str) -> dict[str, DataFrame]:
    """The order lines, headers and inventory committed by the latest run at ``output``."""
    runs = committed_parts(spark, os.path.join(output, "runs"))
    if not runs:
        raise FileNotFoundError(f"no committed run under {output}")
    return {name: spark.read.parquet(os.path.join(runs[-1], name))
            for name in ("order_lines", "order_headers", "inventory")}
