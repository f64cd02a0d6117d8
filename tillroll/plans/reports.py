"""Sales, product and organisation reports.

Each report is a function ``(spark, source, **parameters) -> DataFrame`` where ``source``
is a folder of the retailer's Parquet tables (or a ``Tables``). Reports are lazy: nothing
runs until the caller acts on the result.

Plan shape, for large tables: fact tables (order headers and lines) are de-duplicated on
their key and aggregated *before* they meet a dimension, so a hot customer or product
meets the join as one pre-aggregated row. Catalogue tables (products, staff, inventory)
are left to Spark's size-checked broadcast (``spark.sql.autoBroadcastJoinThreshold``,
re-checked at runtime by adaptive execution) instead of being forced into broadcasts.
Text matches fold case and spaces only on the text attribute, never on join keys, so
filters on keys and dates still reach the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import folded, folded_rtrim, full_name, int_mean, parent_path
from tillroll.operators.ordering import top_n, with_position
from tillroll.plans._common import (
    DEFAULT_PRODUCT_NAME_SQL, DEFAULT_CITY_SQL, DEFAULT_VENDOR_SQL, LINE_TOTAL_SQL, LINES_SQL, ORDERS_SQL,
    best_selling_name, busiest_city, busiest_vendor, priced_lines, tables,
)


def _private_buyers(t):
    return t.buyers.filter(F.col("person_id").isNotNull())


def _addresses(t):
    """One row per element of a buyer's address list."""
    return t.buyers.select("customer_id", "store_name", "person_id", "first_name", "last_name",
                           F.explode("addresses").alias("a"))


def _customers_who_bought(t, product_name: str) -> DataFrame:
    """Distinct customer_id with an order holding a line of a product with that name."""
    wanted = t.products.filter(folded("name") == folded(F.lit(product_name))).select("product_id")
    order_ids = t.order_lines.join(wanted, "product_id", "left_semi").select("sales_order_id")
    return t.order_headers.join(order_ids, "sales_order_id", "left_semi").select("customer_id").distinct()


# ---------------------------------------------------------------- customers

def all_customers(spark, source) -> DataFrame:
    """Every buyer once, all columns exactly as stored (the load checks the schema)."""
    return tables(spark, source).buyers


ALL_CUSTOMERS_SQL = "SELECT * FROM buyers"


def customers_by_store_name(spark, source, suffix: str = "Outlet") -> DataFrame:
    """Customers whose store name ends with ``suffix``, ignoring case and trailing spaces."""
    b = tables(spark, source).buyers
    match = F.endswith(folded_rtrim("store_name"), F.lower(F.lit(suffix)))
    return b.filter(F.col("store_name").isNotNull() & match).select(
        "customer_id", F.col("store_name").alias("company_name"))


CUSTOMERS_BY_STORE_NAME_SQL = """
SELECT customer_id, store_name AS company_name FROM buyers
WHERE store_name IS NOT NULL AND suffix(lower(rtrim(store_name)), lower('Outlet'))
"""


def customers_in_cities(spark, source, cities: list[str] | None = None) -> DataFrame:
    """One row per buyer address in one of ``cities`` (trimmed, any case).

    Without ``cities`` the report looks at the city with the most buyer addresses.
    """
    t = tables(spark, source)
    if cities is None:
        cities = [busiest_city(t)]
    wanted = [c.strip().lower() for c in cities if c is not None]
    return _addresses(t).filter(folded("a.city").isin(wanted)).select(
        "customer_id", "store_name", "a.address_id", "a.city", "a.state_province", "a.postal_code")


CUSTOMERS_IN_CITIES_SQL = f"""
SELECT customer_id, store_name, a.address_id, a.city, a.state_province, a.postal_code
FROM buyers, unnest(addresses) u(a)
WHERE lower(trim(a.city)) = {DEFAULT_CITY_SQL}
"""


def customers_in_countries(spark, source, countries: tuple[str, ...] = ("United Kingdom", "United States")) -> DataFrame:
    """One row per buyer address in one of ``countries`` (trimmed, any case)."""
    t = tables(spark, source)
    wanted = [c.strip().lower() for c in countries if c is not None]
    return _addresses(t).filter(folded("a.country_region").isin(wanted)).select(
        "customer_id", "store_name", "a.address_id", "a.city", "a.state_province", "a.country_region")


CUSTOMERS_IN_COUNTRIES_SQL = """
SELECT customer_id, store_name, a.address_id, a.city, a.state_province, a.country_region
FROM buyers, unnest(addresses) u(a)
WHERE lower(trim(a.country_region)) IN ('united kingdom', 'united states')
"""


def customers_with_orders(spark, source) -> DataFrame:
    """Buyers with at least one order, with their store name."""
    t = tables(spark, source)
    return t.buyers.join(t.order_headers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", "store_name")


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT customer_id, store_name FROM buyers b
WHERE EXISTS (SELECT 1 FROM order_headers o WHERE o.customer_id = b.customer_id)
"""


def customers_without_orders(spark, source) -> DataFrame:
    """Private buyers (with a person record) who never ordered."""
    t = tables(spark, source)
    return _private_buyers(t).join(t.order_headers.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id", "first_name", "last_name")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, first_name, last_name FROM buyers b
WHERE person_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.customer_id = b.customer_id)
"""


def city_product_buyers(spark, source, city: str | None = None, product_name: str | None = None) -> DataFrame:
    """Private buyers with an address in ``city`` who ordered a product named ``product_name``.

    Defaults: the city with the most buyer addresses and the name on the most order lines.
    """
    t = tables(spark, source)
    city = busiest_city(t) if city is None else city
    product_name = best_selling_name(t) if product_name is None else product_name
    in_city = _addresses(t).filter(F.col("person_id").isNotNull() & (folded("a.city") == folded(F.lit(city))))
    buyers = in_city.join(_customers_who_bought(t, product_name), "customer_id", "left_semi")
    return buyers.select(
        "customer_id", "first_name", "last_name", F.col("a.city").alias("city"),
        F.lit(product_name).alias("product_name"),
    ).dropDuplicates(["customer_id", "city"])


CITY_PRODUCT_BUYERS_SQL = f"""
WITH bought AS (
  SELECT DISTINCT o.customer_id FROM order_headers o JOIN order_lines l USING (sales_order_id)
  JOIN products p USING (product_id) WHERE lower(trim(p.name)) = {DEFAULT_PRODUCT_NAME_SQL})
SELECT DISTINCT b.customer_id, b.first_name, b.last_name, a.city, {DEFAULT_PRODUCT_NAME_SQL} AS product_name
FROM buyers b, unnest(b.addresses) u(a)
WHERE b.person_id IS NOT NULL AND lower(trim(a.city)) = {DEFAULT_CITY_SQL}
  AND b.customer_id IN (SELECT customer_id FROM bought)
"""


def product_buyers(spark, source, product_name: str | None = None) -> DataFrame:
    """Private buyers who ordered any product named ``product_name`` (default: the best seller)."""
    t = tables(spark, source)
    product_name = best_selling_name(t) if product_name is None else product_name
    return _private_buyers(t).join(_customers_who_bought(t, product_name), "customer_id", "left_semi").select(
        "customer_id", "first_name", "last_name")


PRODUCT_BUYERS_SQL = f"""
SELECT customer_id, first_name, last_name FROM buyers
WHERE person_id IS NOT NULL AND customer_id IN (
  SELECT o.customer_id FROM order_headers o JOIN order_lines l USING (sales_order_id)
  JOIN products p USING (product_id) WHERE lower(trim(p.name)) = {DEFAULT_PRODUCT_NAME_SQL})
"""


def orders_per_contact(spark, source) -> DataFrame:
    """Orders per private buyer's folded full name; namesakes merge.

    Orders are counted per customer first, so the join meets one row per customer.
    """
    t = tables(spark, source)
    per_customer = (
        t.order_headers.select("sales_order_id", "customer_id").distinct()
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    )
    named = t.buyers.filter(
        F.col("person_id").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
    ).select("customer_id", F.concat(folded("first_name"), F.lit(" "), folded("last_name")).alias("contact_name"))
    return named.join(per_customer, "customer_id").groupBy("contact_name").agg(
        F.sum("n").cast("bigint").alias("number_of_orders"))


ORDERS_PER_CONTACT_SQL = """
SELECT lower(trim(b.first_name)) || ' ' || lower(trim(b.last_name)) AS contact_name,
       CAST(count(DISTINCT o.sales_order_id) AS BIGINT) AS number_of_orders
FROM buyers b JOIN order_headers o USING (customer_id)
WHERE b.person_id IS NOT NULL AND b.first_name IS NOT NULL AND b.last_name IS NOT NULL
GROUP BY 1
"""


def frequent_contacts(spark, source, above: int = 3) -> DataFrame:
    """Contact names with more than ``above`` orders."""
    return orders_per_contact(spark, source).filter(F.col("number_of_orders") > above)


FREQUENT_CONTACTS_SQL = f"SELECT * FROM ({ORDERS_PER_CONTACT_SQL}) WHERE number_of_orders > 3"


def orders_without_phone_type(spark, source, phone_type: str = "Fax") -> DataFrame:
    """Orders of private buyers with no phone of ``phone_type`` (trimmed, any case)."""
    t = tables(spark, source)
    wanted = folded(F.lit(phone_type))
    has_type = F.coalesce(F.exists("phones", lambda p: folded(p["phone_type"]) == wanted), F.lit(False))
    people = _private_buyers(t).filter(~has_type).select("customer_id", "first_name", "last_name")
    orders = t.orders().select("sales_order_id", "order_date", "customer_id")
    return orders.join(people, "customer_id").select(
        "sales_order_id", "order_date", "customer_id", "first_name", "last_name")


ORDERS_WITHOUT_PHONE_TYPE_SQL = f"""
SELECT o.sales_order_id, o.order_date, o.customer_id, b.first_name, b.last_name
FROM {ORDERS_SQL} o JOIN buyers b USING (customer_id)
WHERE b.person_id IS NOT NULL
  AND coalesce(len(list_filter(b.phones, lambda p: lower(trim(p.phone_type)) = 'fax')), 0) = 0
"""


def top_customers(spark, source, n: int = 10, offset: int = 0) -> DataFrame:
    """A page of known customers ranked by total amount due (ranks offset+1..offset+n)."""
    t = tables(spark, source)
    spent = t.orders().groupBy("customer_id").agg(F.sum("total_due").alias("total_spent"))
    known = spent.join(t.buyers.select("customer_id"), "customer_id", "left_semi")
    ranked = top_n(known, n, [F.col("total_spent").desc(), F.col("customer_id")], offset=offset)
    return ranked.select("rank", "customer_id", "total_spent")


TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank, customer_id, total_spent
FROM (SELECT customer_id, sum(total_due) AS total_spent FROM {ORDERS_SQL}
      WHERE customer_id IN (SELECT customer_id FROM buyers) GROUP BY 1)
ORDER BY total_spent DESC, customer_id LIMIT 10
"""


def best_customer(spark, source) -> DataFrame:
    """The customer with the most orders (ties: smallest id), known to the buyer table or not."""
    t = tables(spark, source)
    counts = t.order_headers.select("sales_order_id", "customer_id").distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_count"))
    return counts.orderBy(F.col("orders_count").desc(), F.col("customer_id")).limit(1)


BEST_CUSTOMER_SQL = """
SELECT customer_id, CAST(count(DISTINCT sales_order_id) AS BIGINT) AS orders_count
FROM order_headers GROUP BY 1 ORDER BY orders_count DESC, customer_id LIMIT 1
"""


# ---------------------------------------------------------------- orders

def first_order(spark, source) -> DataFrame:
    """The earliest order (ties: smallest id), all header columns."""
    oh = tables(spark, source).order_headers
    return oh.orderBy(F.col("order_date"), F.col("sales_order_id")).limit(1)


FIRST_ORDER_SQL = "SELECT * FROM order_headers ORDER BY order_date, sales_order_id LIMIT 1"


def largest_order_by_lines(spark, source) -> DataFrame:
    """The known order whose line totals sum highest (ties: smallest id)."""
    t = tables(spark, source)
    sums = priced_lines(t).groupBy("sales_order_id").agg(F.sum("line_total").alias("total_order_value"))
    known = sums.join(t.orders().select("sales_order_id", "order_date"), "sales_order_id")
    return known.orderBy(F.col("total_order_value").desc(), F.col("sales_order_id")).limit(1).select(
        "order_date", "sales_order_id", F.col("total_order_value").cast("decimal(38,4)"))


LARGEST_ORDER_BY_LINES_SQL = f"""
SELECT o.order_date, o.sales_order_id, CAST(s.total AS DECIMAL(38,4)) AS total_order_value
FROM (SELECT sales_order_id, sum({LINE_TOTAL_SQL}) AS total FROM {LINES_SQL} GROUP BY 1) s
JOIN {ORDERS_SQL} o USING (sales_order_id)
ORDER BY s.total DESC, o.sales_order_id LIMIT 1
"""


def largest_order_by_total(spark, source) -> DataFrame:
    """Date and amount of the order with the largest total due (ties: smallest id)."""
    oh = tables(spark, source).order_headers
    return oh.orderBy(F.col("total_due").desc(), F.col("sales_order_id")).limit(1).select(
        "sales_order_id", "order_date", "total_due")


LARGEST_ORDER_BY_TOTAL_SQL = """
SELECT sales_order_id, order_date, total_due FROM order_headers
ORDER BY total_due DESC, sales_order_id LIMIT 1
"""


def order_avg_quantity(spark, source) -> DataFrame:
    """Integer mean line quantity per order, truncated toward zero."""
    lines = tables(spark, source).lines()
    agg = lines.groupBy("sales_order_id").agg(F.sum("order_qty").alias("q"), F.count(F.lit(1)).alias("n"))
    return agg.select("sales_order_id", int_mean(F.col("q"), F.col("n")).alias("avg_quantity"))


ORDER_AVG_QUANTITY_SQL = f"""
SELECT sales_order_id, CAST(trunc(sum(order_qty) / count(*)) AS BIGINT) AS avg_quantity
FROM {LINES_SQL} GROUP BY 1
"""


def order_quantity_range(spark, source) -> DataFrame:
    """Smallest and largest line quantity per order (repeats cannot change either)."""
    lines = tables(spark, source).order_lines
    return lines.groupBy("sales_order_id").agg(F.min("order_qty").alias("min_qty"), F.max("order_qty").alias("max_qty"))


ORDER_QUANTITY_RANGE_SQL = """
SELECT sales_order_id, min(order_qty) AS min_qty, max(order_qty) AS max_qty FROM order_lines GROUP BY 1
"""


def bulk_orders(spark, source, above: int = 300) -> DataFrame:
    """Orders whose total line quantity is above ``above``; orders without a header count."""
    lines = tables(spark, source).lines()
    sums = lines.groupBy("sales_order_id").agg(F.sum("order_qty").cast("bigint").alias("total_quantity"))
    return sums.filter(F.col("total_quantity") > above)


BULK_ORDERS_SQL = f"""
SELECT sales_order_id, CAST(sum(order_qty) AS BIGINT) AS total_quantity FROM {LINES_SQL}
GROUP BY 1 HAVING sum(order_qty) > 300
"""


def orders_since(spark, source, since: str = "1996-12-31") -> DataFrame:
    """Orders placed at or after midnight of ``since``."""
    oh = tables(spark, source).order_headers
    start = F.lit(since).cast("date").cast("timestamp_ntz")
    return oh.filter(F.col("order_date") >= start).select(
        "sales_order_id", "order_date", "customer_id", "total_due").dropDuplicates(["sales_order_id"])


ORDERS_SINCE_SQL = f"""
SELECT sales_order_id, order_date, customer_id, total_due FROM {ORDERS_SQL}
WHERE order_date >= TIMESTAMP '1996-12-31 00:00:00'
"""


def orders_above_total(spark, source, above: float = 200) -> DataFrame:
    """Orders whose total due is above ``above``."""
    oh = tables(spark, source).order_headers
    return oh.filter(F.col("total_due") > F.lit(above)).select(
        "sales_order_id", "order_date", "customer_id", "total_due").dropDuplicates(["sales_order_id"])


ORDERS_ABOVE_TOTAL_SQL = f"""
SELECT sales_order_id, order_date, customer_id, total_due FROM {ORDERS_SQL} WHERE total_due > 200
"""


def orders_shipped_to(spark, source, country: str = "Canada") -> DataFrame:
    """Orders whose ship-to country is ``country`` (trimmed, any case)."""
    oh = tables(spark, source).order_headers
    return oh.filter(folded("ship_to.country_region") == folded(F.lit(country))).select(
        "sales_order_id", "order_date", "ship_to.address_line1", "ship_to.country_region",
    ).dropDuplicates(["sales_order_id"])


ORDERS_SHIPPED_TO_SQL = f"""
SELECT sales_order_id, order_date, ship_to.address_line1 AS address_line1,
       ship_to.country_region AS country_region
FROM {ORDERS_SQL} WHERE lower(trim(ship_to.country_region)) = 'canada'
"""


def sales_by_country(spark, source) -> DataFrame:
    """Total amount due per ship-to country (trimmed, lower case)."""
    orders = tables(spark, source).orders()
    return (
        orders.filter(F.col("ship_to.country_region").isNotNull())
        .groupBy(folded("ship_to.country_region").alias("country"))
        .agg(F.sum("total_due").alias("total_sales"))
    )


SALES_BY_COUNTRY_SQL = f"""
SELECT lower(trim(ship_to.country_region)) AS country, sum(total_due) AS total_sales
FROM {ORDERS_SQL} WHERE ship_to.country_region IS NOT NULL GROUP BY 1
"""


def top_countries(spark, source, n: int = 10) -> DataFrame:
    """The ``n`` ship-to countries with the highest total amount due."""
    ranked = top_n(sales_by_country(spark, source), n, [F.col("total_sales").desc(), F.col("country")])
    return ranked.select("rank", "country", "total_sales")


TOP_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, country) AS INTEGER) AS rank, country, total_sales
FROM ({SALES_BY_COUNTRY_SQL}) ORDER BY total_sales DESC, country LIMIT 10
"""


def total_revenue(spark, source) -> DataFrame:
    """Total amount due over distinct orders; one row, null when there are none."""
    return tables(spark, source).orders().agg(F.sum("total_due").alias("total_revenue"))


TOTAL_REVENUE_SQL = f"SELECT sum(total_due) AS total_revenue FROM {ORDERS_SQL}"


def sales_by_employee(spark, source) -> DataFrame:
    """Total amount due per sales person (staff flagged as sales people only)."""
    t = tables(spark, source)
    per_person = t.orders().filter(F.col("sales_person_id").isNotNull()).groupBy("sales_person_id").agg(
        F.sum("total_due").alias("total_sales"))
    sellers = t.staff.filter(F.col("is_sales_person")).select(F.col("employee_id").alias("sales_person_id"))
    return per_person.join(sellers, "sales_person_id", "left_semi").select(
        F.col("sales_person_id").alias("employee_id"), "total_sales")


SALES_BY_EMPLOYEE_SQL = f"""
SELECT sales_person_id AS employee_id, sum(total_due) AS total_sales FROM {ORDERS_SQL}
WHERE sales_person_id IN (SELECT employee_id FROM staff WHERE is_sales_person) GROUP BY 1
"""


def employee_orders_for_accounts(spark, source, low: str = "A", high: str = "AO") -> DataFrame:
    """Orders per sales person for customers whose account number lies in [low, high],
    compared ignoring case and trailing spaces."""
    t = tables(spark, source)
    acct = folded_rtrim("account_number")
    customers = t.buyers.filter(acct.between(folded_rtrim(F.lit(low)), folded_rtrim(F.lit(high)))).select("customer_id")
    orders = t.order_headers.select("sales_order_id", "customer_id", "sales_person_id").filter(
        F.col("sales_person_id").isNotNull()).distinct()
    sellers = t.staff.filter(F.col("is_sales_person")).select(F.col("employee_id").alias("sales_person_id"))
    counted = (
        orders.join(customers, "customer_id", "left_semi")
        .groupBy("sales_person_id").agg(F.count(F.lit(1)).alias("order_count"))
        .join(sellers, "sales_person_id", "left_semi")
    )
    return counted.select(F.col("sales_person_id").alias("employee_id"), "order_count")


EMPLOYEE_ORDERS_FOR_ACCOUNTS_SQL = f"""
SELECT o.sales_person_id AS employee_id, CAST(count(*) AS BIGINT) AS order_count
FROM {ORDERS_SQL} o JOIN buyers b USING (customer_id)
WHERE lower(rtrim(b.account_number)) BETWEEN 'a' AND 'ao'
  AND o.sales_person_id IN (SELECT employee_id FROM staff WHERE is_sales_person)
GROUP BY 1
"""


def product_postal_codes(spark, source, product_name: str | None = None) -> DataFrame:
    """Distinct ship-to postal codes of orders holding a product named ``product_name``."""
    t = tables(spark, source)
    product_name = best_selling_name(t) if product_name is None else product_name
    wanted = t.products.filter(folded("name") == folded(F.lit(product_name))).select("product_id")
    order_ids = t.order_lines.join(wanted, "product_id", "left_semi").select("sales_order_id")
    orders = t.order_headers.select("sales_order_id", F.col("ship_to.postal_code").alias("postal_code")).filter(
        F.col("postal_code").isNotNull())
    return orders.join(order_ids, "sales_order_id", "left_semi").select("postal_code").distinct()


PRODUCT_POSTAL_CODES_SQL = f"""
SELECT DISTINCT o.ship_to.postal_code AS postal_code FROM order_headers o
WHERE o.ship_to.postal_code IS NOT NULL AND o.sales_order_id IN (
  SELECT l.sales_order_id FROM order_lines l JOIN products p USING (product_id)
  WHERE lower(trim(p.name)) = {DEFAULT_PRODUCT_NAME_SQL})
"""


def products_shipped_to(spark, source, country: str = "France") -> DataFrame:
    """Distinct product names (as stored) shipped to ``country``."""
    t = tables(spark, source)
    order_ids = t.order_headers.filter(folded("ship_to.country_region") == folded(F.lit(country))).select(
        "sales_order_id")
    product_ids = t.order_lines.join(order_ids, "sales_order_id", "left_semi").select("product_id").distinct()
    return t.products.join(product_ids, "product_id", "left_semi").select(
        F.col("name").alias("product_name")).distinct()


PRODUCTS_SHIPPED_TO_SQL = """
SELECT DISTINCT p.name AS product_name FROM products p WHERE p.product_id IN (
  SELECT l.product_id FROM order_lines l JOIN order_headers o USING (sales_order_id)
  WHERE lower(trim(o.ship_to.country_region)) = 'france')
"""


def discontinued_products_ordered(spark, source, start: str = "2021-01-01", end: str = "2021-12-31") -> DataFrame:
    """Products with a sell-end date ordered between midnight of ``start`` and of ``end``."""
    t = tables(spark, source)
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.lit(end).cast("date").cast("timestamp_ntz")
    orders = t.order_headers.filter(F.col("order_date").between(lo, hi)).select("sales_order_id", "order_date")
    ended = t.products.filter(F.col("sell_end_date").isNotNull()).select(
        "product_id", F.col("name").alias("product_name"), "sell_end_date")
    lines = t.order_lines.select("sales_order_id", "product_id").join(ended.select("product_id"), "product_id", "left_semi")
    pairs = lines.join(orders, "sales_order_id").select("product_id", "order_date").distinct()
    return pairs.join(ended, "product_id").select("product_id", "product_name", "sell_end_date", "order_date")


DISCONTINUED_PRODUCTS_ORDERED_SQL = """
SELECT DISTINCT p.product_id, p.name AS product_name, p.sell_end_date, o.order_date
FROM order_lines l JOIN order_headers o USING (sales_order_id) JOIN products p USING (product_id)
WHERE p.sell_end_date IS NOT NULL
  AND o.order_date BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2021-12-31 00:00:00'
"""


# ---------------------------------------------------------------- products

def products_sorted(spark, source) -> DataFrame:
    """All products by name (any case, trailing spaces ignored), then id, with their position."""
    p = tables(spark, source).products.select("product_id", "name", "product_number", "list_price", "category")
    ordered = with_position(p, [folded_rtrim("name"), F.col("product_id")])
    return ordered.select("sort_pos", "product_id", "name", "product_number", "list_price", "category")


PRODUCTS_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY lower(rtrim(name)), product_id) AS sort_pos,
       product_id, name, product_number, list_price, category
FROM products
"""


def products_by_name(spark, source, prefix: str = "A") -> DataFrame:
    """Products whose stored name starts with ``prefix``, any case."""
    p = tables(spark, source).products
    return p.filter(F.startswith(F.lower("name"), F.lower(F.lit(prefix)))).select(
        "product_id", "name", "list_price", "color", "size")


PRODUCTS_BY_NAME_SQL = """
SELECT product_id, name, list_price, color, size FROM products WHERE starts_with(lower(name), lower('A'))
"""


def products_never_ordered(spark, source) -> DataFrame:
    """Products on no order line."""
    t = tables(spark, source)
    return t.products.join(t.order_lines.select("product_id"), "product_id", "left_anti").select(
        "product_id", F.col("name").alias("product_name"))


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT product_id, name AS product_name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)
"""


def order_product_names(spark, source) -> DataFrame:
    """Every distinct order line of a known product, with the product's name."""
    t = tables(spark, source)
    names = t.products.select("product_id", F.col("name").alias("product_name"))
    return t.lines().join(names, "product_id").select("line_id", "sales_order_id", "product_name")


ORDER_PRODUCT_NAMES_SQL = f"""
SELECT l.line_id, l.sales_order_id, p.name AS product_name FROM {LINES_SQL} l JOIN products p USING (product_id)
"""


def revenue_by_product(spark, source) -> DataFrame:
    """Line revenue per folded product name; lines are summed per product before the join."""
    t = tables(spark, source)
    per_product = priced_lines(t).groupBy("product_id").agg(F.sum("line_total").alias("revenue"))
    names = t.products.select("product_id", folded("name").alias("product_name"))
    return per_product.join(names, "product_id").groupBy("product_name").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("total_revenue"))


REVENUE_BY_PRODUCT_SQL = f"""
SELECT lower(trim(p.name)) AS product_name, CAST(sum({LINE_TOTAL_SQL}) AS DECIMAL(38,4)) AS total_revenue
FROM {LINES_SQL} l JOIN products p USING (product_id) GROUP BY 1
"""


def vendor_products(spark, source, vendor_name: str | None = None) -> DataFrame:
    """Products offered by a vendor named ``vendor_name`` (default: the vendor with most offers)."""
    t = tables(spark, source)
    vendor_name = busiest_vendor(t) if vendor_name is None else vendor_name
    wanted = folded(F.lit(vendor_name))
    offered = F.coalesce(F.exists("vendors", lambda v: folded(v["vendor_name"]) == wanted), F.lit(False))
    return t.products.filter(offered).select(
        "product_id", F.col("name").alias("product_name"), F.col("category").alias("category_name"))


VENDOR_PRODUCTS_SQL = f"""
SELECT product_id, name AS product_name, category AS category_name FROM products
WHERE product_id IN (SELECT product_id FROM products, unnest(vendors) u(v)
                     WHERE lower(trim(v.vendor_name)) = {DEFAULT_VENDOR_SQL})
"""


def products_per_vendor(spark, source) -> DataFrame:
    """Number of distinct products each vendor offers."""
    p = tables(spark, source).products
    offers = p.select("product_id", F.explode("vendors").alias("v")).select("v.vendor_id", "product_id")
    return offers.filter(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.count_distinct("product_id").alias("product_count"))


PRODUCTS_PER_VENDOR_SQL = """
SELECT v.vendor_id, CAST(count(DISTINCT product_id) AS BIGINT) AS product_count
FROM products, unnest(vendors) u(v) WHERE v.vendor_id IS NOT NULL GROUP BY 1
"""


def low_stock_products(spark, source, below: int = 10, reorder_point: int = 0) -> DataFrame:
    """Inventory rows under ``below`` units for products whose reorder point is ``reorder_point``."""
    t = tables(spark, source)
    stock = t.inventory.filter(F.col("quantity") < below).dropDuplicates(["product_id", "location_id"])
    prods = t.products.filter(F.col("reorder_point") == reorder_point).select(
        "product_id", F.col("name").alias("product_name"), "safety_stock_level", "reorder_point")
    return stock.join(prods, "product_id").select(
        "product_id", "location_id", "product_name", F.col("quantity").alias("units_in_stock"),
        "safety_stock_level", "reorder_point")


LOW_STOCK_PRODUCTS_SQL = """
SELECT DISTINCT i.product_id, i.location_id, p.name AS product_name, i.quantity AS units_in_stock,
       p.safety_stock_level, p.reorder_point
FROM inventory i JOIN products p USING (product_id) WHERE i.quantity < 10 AND p.reorder_point = 0
"""


# ---------------------------------------------------------------- staff and org chart

def _org(t):
    return t.staff.filter(F.col("org_node").isNotNull())


def _direct_report_counts(t) -> DataFrame:
    reports = _org(t).select(parent_path("org_node").alias("org_node")).filter(F.col("org_node").isNotNull())
    return reports.groupBy("org_node").agg(F.count(F.lit(1)).alias("n"))


def manager_report_counts(spark, source) -> DataFrame:
    """Direct reports per manager on the org chart."""
    t = tables(spark, source)
    counts = _direct_report_counts(t)
    return _org(t).join(counts, "org_node").select(
        F.col("employee_id").alias("manager_id"), full_name("first_name", "last_name").alias("manager_name"),
        F.col("n").alias("num_employees"))


_PARENT_SQL = "CASE WHEN org_node = '/' THEN NULL ELSE regexp_replace(org_node, '[^/]+/$', '') END"

MANAGER_REPORT_COUNTS_SQL = f"""
SELECT m.employee_id AS manager_id, m.first_name || ' ' || m.last_name AS manager_name,
       CAST(count(*) AS BIGINT) AS num_employees
FROM staff m JOIN (SELECT {_PARENT_SQL} AS parent FROM staff WHERE org_node IS NOT NULL) r
  ON r.parent = m.org_node
GROUP BY 1, 2
"""


def managers_with_many_reports(spark, source, above: int = 4) -> DataFrame:
    """Managers with more than ``above`` direct reports."""
    t = tables(spark, source)
    counts = _direct_report_counts(t).filter(F.col("n") > above)
    return _org(t).join(counts, "org_node").select("employee_id", F.col("n").alias("reports"))


MANAGERS_WITH_MANY_REPORTS_SQL = f"""
SELECT manager_id AS employee_id, num_employees AS reports FROM ({MANAGER_REPORT_COUNTS_SQL}) WHERE num_employees > 4
"""


def employee_supervisors(spark, source) -> DataFrame:
    """Each employee with their direct supervisor, if any (one row per supervisor found)."""
    s = tables(spark, source).staff
    emp = s.select(
        "employee_id", F.col("first_name").alias("employee_first_name"),
        F.col("last_name").alias("employee_last_name"), parent_path("org_node").alias("parent"))
    sup = s.filter(F.col("org_node").isNotNull()).select(
        F.col("org_node").alias("parent"), F.col("employee_id").alias("supervisor_id"),
        F.col("first_name").alias("supervisor_first_name"), F.col("last_name").alias("supervisor_last_name"))
    return emp.join(sup, "parent", "left").select(
        "employee_id", "employee_first_name", "employee_last_name",
        "supervisor_id", "supervisor_first_name", "supervisor_last_name")


EMPLOYEE_SUPERVISORS_SQL = f"""
SELECT e.employee_id, e.first_name AS employee_first_name, e.last_name AS employee_last_name,
       s.employee_id AS supervisor_id, s.first_name AS supervisor_first_name, s.last_name AS supervisor_last_name
FROM (SELECT *, {_PARENT_SQL} AS parent FROM staff) e LEFT JOIN staff s ON s.org_node = e.parent
"""


def employees_by_first_name(spark, source, fragment: str = "a") -> DataFrame:
    """Employees whose first name contains ``fragment``, any case."""
    s = tables(spark, source).staff
    return s.filter(F.contains(F.lower("first_name"), F.lower(F.lit(fragment)))).select(
        "employee_id", "first_name", "last_name")


EMPLOYEES_BY_FIRST_NAME_SQL = """
SELECT employee_id, first_name, last_name FROM staff WHERE contains(lower(first_name), lower('a'))
"""


# ---------------------------------------------------------------- views

def customer_orders_view(spark, source, where: Column | None = None) -> DataFrame:
    """Order lines with company name, order date, product and undiscounted line price.

    Orders meet buyers first (the smaller fact), then lines, then the product catalogue. With
    ``where``, only orders whose headers meet that condition take part.
    """
    t = tables(spark, source)
    company = F.coalesce(F.col("store_name"), F.concat(F.col("last_name"), F.lit(" "), F.col("first_name")))
    buyers = t.buyers.select("customer_id", company.alias("company_name"))
    orders = t.orders(where).select(F.col("sales_order_id"), "order_date", "customer_id").join(buyers, "customer_id")
    products = t.products.select("product_id", F.col("name").alias("product_name"))
    lines = t.lines(where).select("line_id", "sales_order_id", "product_id", "order_qty", "unit_price")
    joined = lines.join(orders, "sales_order_id").join(products, "product_id")
    return joined.select(
        "line_id", "company_name", F.col("sales_order_id").alias("order_id"), "order_date", "product_id",
        "product_name", F.col("order_qty").alias("quantity"), "unit_price",
        (F.col("order_qty").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(30,4)").alias("total_price"),
    )


CUSTOMER_ORDERS_VIEW_SQL = f"""
SELECT l.line_id, coalesce(b.store_name, b.last_name || ' ' || b.first_name) AS company_name,
       o.sales_order_id AS order_id, o.order_date, l.product_id, p.name AS product_name,
       l.order_qty AS quantity, l.unit_price,
       CAST(CAST(l.order_qty AS DECIMAL(10,0)) * l.unit_price AS DECIMAL(30,4)) AS total_price
FROM {LINES_SQL} l JOIN {ORDERS_SQL} o USING (sales_order_id) JOIN buyers b ON b.customer_id = o.customer_id
JOIN products p ON p.product_id = l.product_id
"""


def customer_orders_yesterday(spark, source, as_of: str | _dt.date | None = None) -> DataFrame:
    """Rows of the customer order view dated exactly midnight of the day before ``as_of``
    (default today). Orders later that day are not included."""
    as_of = _dt.date.today() if as_of is None else as_of
    midnight = F.date_sub(F.lit(str(as_of)).cast("date"), 1).cast("timestamp_ntz")
    return customer_orders_view(spark, source, F.col("order_date") == midnight)


def active_products_view(spark, source) -> DataFrame:
    """Product-vendor pairs of categorised, not discontinued products."""
    p = tables(spark, source).products.filter(
        F.col("subcategory_id").isNotNull() & F.col("category").isNotNull() & F.col("discontinued_date").isNull())
    offers = p.select(
        "product_id", F.col("name").alias("product_name"),
        F.coalesce(F.col("size"), F.lit("N/A")).alias("quantity_per_unit"),
        F.col("list_price").alias("unit_price"), F.col("category").alias("category_name"),
        F.explode("vendors").alias("v"))
    return offers.groupBy("product_id", F.col("v.vendor_id").alias("vendor_id")).agg(
        F.first("product_name").alias("product_name"), F.first("quantity_per_unit").alias("quantity_per_unit"),
        F.first("unit_price").alias("unit_price"), F.min("v.vendor_name").alias("company_name"),
        F.first("category_name").alias("category_name"))


ACTIVE_PRODUCTS_VIEW_SQL = """
SELECT product_id, v.vendor_id, any_value(name) AS product_name, any_value(coalesce(size, 'N/A')) AS quantity_per_unit,
       any_value(list_price) AS unit_price, min(v.vendor_name) AS company_name, any_value(category) AS category_name
FROM products, unnest(vendors) u(v)
WHERE subcategory_id IS NOT NULL AND category IS NOT NULL AND discontinued_date IS NULL
GROUP BY product_id, v.vendor_id
"""


def format_date_mdy(spark, source) -> DataFrame:
    """Order dates as ``MM/dd/yyyy`` text."""
    from tillroll.functions import date_mdy

    return tables(spark, source).order_headers.select("sales_order_id", date_mdy("order_date").alias(
        "order_date_mdy")).dropDuplicates(["sales_order_id"])


FORMAT_DATE_MDY_SQL = "SELECT DISTINCT sales_order_id, strftime(order_date, '%m/%d/%Y') AS order_date_mdy FROM order_headers"


def format_date_ymd(spark, source) -> DataFrame:
    """Order dates as ``yyyyMMdd`` text."""
    from tillroll.functions import date_ymd

    return tables(spark, source).order_headers.select("sales_order_id", date_ymd("order_date").alias(
        "order_date_ymd")).dropDuplicates(["sales_order_id"])


FORMAT_DATE_YMD_SQL = "SELECT DISTINCT sales_order_id, strftime(order_date, '%Y%m%d') AS order_date_ymd FROM order_headers"


def shipping_performance(spark, source) -> DataFrame:
    """Per order month: orders, orders shipped, average days from order to shipment,
    shipments after the due date, and orders not shipped yet (distinct orders)."""
    o = tables(spark, source).orders()
    days = F.datediff(F.to_date("ship_date"), F.to_date("order_date"))
    shipped = F.col("ship_date").isNotNull()
    return o.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(shipped, True)).alias("shipped"),
        F.round(F.avg(F.when(shipped, days)), 2).alias("avg_days_to_ship"),
        F.count(F.when(shipped & (F.col("ship_date") > F.col("due_date")), True)).alias("late"),
        F.count(F.when(~shipped, True)).alias("unshipped"))


SHIPPING_PERFORMANCE_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(ship_date) AS BIGINT) AS shipped,
       round(avg(CASE WHEN ship_date IS NOT NULL
                      THEN datediff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE)) END), 2) AS avg_days_to_ship,
       CAST(count(CASE WHEN ship_date > due_date THEN 1 END) AS BIGINT) AS late,
       CAST(count(CASE WHEN ship_date IS NULL THEN 1 END) AS BIGINT) AS unshipped
FROM {ORDERS_SQL} GROUP BY 1
"""
