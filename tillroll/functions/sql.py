"""The column helpers as SQL functions, for users who write Spark SQL.

They are SQL-bodied temporary functions (``CREATE TEMPORARY FUNCTION ... RETURN``), so
Catalyst inlines them like any built-in expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    "format_date_mdy": "(d TIMESTAMP_NTZ) RETURNS STRING RETURN date_format(d, 'MM/dd/yyyy')",
    "format_date_ymd": "(d TIMESTAMP_NTZ) RETURNS STRING RETURN date_format(d, 'yyyyMMdd')",
    "parent_path": ("(node STRING) RETURNS STRING RETURN "
                    "CASE WHEN node = '/' THEN NULL ELSE regexp_replace(node, '[^/]+/$', '') END"),
    "path_depth": "(node STRING) RETURNS INT RETURN CAST(length(node) - length(replace(node, '/', '')) - 1 AS INT)",
    "sunday_week": ("(d DATE) RETURNS INT RETURN "
                    "CAST((dayofyear(d) + dayofweek(trunc(d, 'year')) - 2) DIV 7 + 1 AS INT)"),
    "line_total": ("(qty INT, price DECIMAL(19,4), discount DECIMAL(19,4)) RETURNS DECIMAL(38,4) RETURN "
                   "CAST(round(CAST(qty AS DECIMAL(10,0)) * CAST(price AS DECIMAL(17,4)) "
                   "* CAST(1 - discount AS DECIMAL(9,4)), 4) AS DECIMAL(38,4))"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions; return their names."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)
