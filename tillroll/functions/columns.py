"""Column helpers where the retailer's rules differ from Spark's defaults.

All of them are native Column expressions, so they stay inside whole-stage codegen and
Catalyst can push simple ones into scans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text

def folded(c) -> Column:
    """Text trimmed of surrounding spaces and lower-cased: the comparison key for names,
    cities, countries, actions and methods, whose stored case and padding vary."""
    return F.lower(F.trim(col(c)))


def folded_rtrim(c) -> Column:
    """Lower case with trailing spaces removed; leading spaces still count."""
    return F.lower(F.rtrim(col(c)))


def full_name(first, last) -> Column:
    """``first + ' ' + last``; null when either part is null (plain concatenation, which
    does not skip nulls the way ``concat_ws`` would)."""
    return F.concat(col(first), F.lit(" "), col(last))


# ---------------------------------------------------------------- money

def line_total(qty="order_qty", price="unit_price", discount="unit_price_discount") -> Column:
    """``qty x price x (1 - discount)``, rounded half-up to 4 decimals, exactly.

    The operands are narrowed first so the product has scale 8 within 38 digits; Spark
    would otherwise drop digits before the final rounding and could round twice.
    """
    exact = (
        col(qty).cast("decimal(10,0)")
        * col(price).cast("decimal(17,4)")
        * (F.lit(1) - col(discount)).cast("decimal(9,4)")
    )
    return F.round(exact, 4).cast("decimal(38,4)")


def int_mean(total: Column, count: Column) -> Column:
    """Integer mean truncated toward zero: the average of integers kept an integer, as the
    order-quantity reports define it."""
    return F.when(count != 0, (total / count).cast("bigint"))


# ---------------------------------------------------------------- org chart paths

def parent_path(node) -> Column:
    """The path of the node one level up: ``/3/1/`` -> ``/3/``; the root ``/`` has none."""
    n = col(node)
    return F.when(n == "/", F.lit(None).cast("string")).otherwise(F.regexp_replace(n, "[^/]+/$", ""))


def path_depth(node) -> Column:
    """Number of segments of a path: ``/`` is 0, ``/3/`` is 1, ``/3/1/`` is 2."""
    n = col(node)
    return (F.length(n) - F.length(F.replace(n, F.lit("/"), F.lit(""))) - 1).cast("int")


# ---------------------------------------------------------------- calendar

def week_of_year(d) -> Column:
    """Sunday-based week number in which 1 January is week 1 (runs to 53 or 54)."""
    d = col(d)
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return ((F.dayofyear(d) + first_weekday - 2) / 7).cast("int") + 1


def month_name(d) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(col(d), "MMMM")


def weekday_name(d) -> Column:
    """Full English weekday name, such as ``Sunday``."""
    return F.date_format(col(d), "EEEE")


def is_weekend(d) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(col(d)).isin(1, 7)


def date_mdy(d) -> Column:
    """A date as ``MM/dd/yyyy`` text."""
    return F.date_format(col(d), "MM/dd/yyyy")


def date_ymd(d) -> Column:
    """A date as compact ``yyyyMMdd`` text."""
    return F.date_format(col(d), "yyyyMMdd")
