"""Checked loading of the retailer tables, and their de-duplicated forms.

A ``Tables`` object stands for one folder of Parquet tables (``<folder>/<name>.parquet``)
or for a mapping of ready DataFrames, which tests use. Every load is checked against the
declared schema (names and types; nullability is not compared) and raises
``SchemaMismatch`` rather than coercing.

Several tables carry exact repeats of rows. The promises that make de-duplication cheap:
rows of ``order_headers`` equal in ``sales_order_id`` are copies, and so are rows of
``order_lines`` equal in ``line_id``, ``line_requests`` in ``request_id`` and
``allotment_requests`` in ``request_id``. De-duplicating on the key alone therefore keeps
exactly one copy, and shuffles on the key rather than on the whole row. Headers and
lines both come out hash-partitioned by ``sales_order_id``, so joining them needs no
further exchange.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import DDL, schema_of


# Removing repeats takes about half a kilobyte of a task's memory for each order line.
LINES_PER_TASK = 250_000


class SchemaMismatch(ValueError):
    """A table's stored schema differs from its declaration."""


def _shape(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` unchanged if it has exactly the declared columns and types."""
    want = _shape(schema_of(name))
    got = _shape(df.schema)
    if want != got:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(f"table {name}: expected {want}; missing or retyped {missing}; unexpected {extra}")
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and check its schema."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    return check_schema(df, name)


class Tables:
    """The retailer tables of one source, loaded lazily and checked once.

    ``distinct`` says that no row is repeated, as in published tables; then nothing is
    de-duplicated again.
    """

    def __init__(self, spark: SparkSession, source: str | Mapping[str, DataFrame], distinct: bool = False):
        self.spark = spark
        self.distinct = distinct
        self._source = source
        self._cache: dict[str, DataFrame] = {}
        self._lines: int | None = None

    @classmethod
    def of(cls, spark: SparkSession, source) -> "Tables":
        return source if isinstance(source, Tables) else cls(spark, source)

    def raw(self, name: str) -> DataFrame:
        if name not in DDL:
            raise KeyError(f"unknown table {name}")
        if name not in self._cache:
            if isinstance(self._source, Mapping):
                self._cache[name] = check_schema(self._source[name], name)
            else:
                self._cache[name] = read_table(self.spark, self._source, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in DDL:
            raise AttributeError(name)
        return self.raw(name)

    def dealt(self, df: DataFrame, rows: int, *keys: str) -> DataFrame:
        """``df`` of about ``rows`` rows, dealt out by ``keys`` in as many parts as they need.

        So a task's share stays the same however many rows there are. As long as about one share
        for each core will do, Spark chooses the number. It is never below the session's number
        of shuffle partitions, or joins by the same keys would shuffle the rows again.
        """
        parts = -(-rows // LINES_PER_TASK)
        if parts <= 2 * self.spark.sparkContext.defaultParallelism:
            return df.repartition(*keys)
        return df.repartition(max(parts, int(self.spark.conf.get("spark.sql.shuffle.partitions"))), *keys)

    def by_order(self, df: DataFrame) -> DataFrame:
        """Order lines dealt out by sales_order_id; published ones lie in buckets by order already."""
        if self.distinct:
            return df
        if self._lines is None:
            self._lines = self.raw("order_lines").count()
        return self.dealt(df, self._lines, "sales_order_id")

    # De-duplicated views: one row per key, relying on the promise that rows equal in
    # the key are exact copies.
    def orders(self, where: Column | None = None) -> DataFrame:
        """One row per sales_order_id, of the orders that meet ``where``.

        Copies are equal in every column, so the condition comes first and reaches the scan.
        """
        headers = self.raw("order_headers")
        wanted = headers if where is None else headers.filter(where)
        return wanted if self.distinct else wanted.dropDuplicates(["sales_order_id"])

    def lines(self, where: Column | None = None) -> DataFrame:
        """One row per line_id, hash-partitioned by sales_order_id; with ``where``, a condition on
        order headers, only the lines of orders that meet it.

        Copies of a line share its order, so de-duplicating on (sales_order_id, line_id)
        inside partitions already clustered by order keeps one copy, and the result is
        ready for joins and aggregations by order without a second shuffle of the
        largest table. The ids of wanted orders filter the lines before that shuffle: Spark
        broadcasts them, or where they are too many, a Bloom filter of them.
        """
        lines = self.raw("order_lines")
        if where is not None:
            wanted = self.raw("order_headers").filter(where).select("sales_order_id")
            lines = lines.join(wanted, "sales_order_id", "left_semi").select(lines.columns)
        return lines if self.distinct else self.by_order(lines).dropDuplicates(["sales_order_id", "line_id"])

    def requests(self) -> DataFrame:
        """Order-line change requests, one per request_id, with the action trimmed and lower-cased."""
        return (
            self.raw("line_requests")
            .dropDuplicates(["request_id"])
            .withColumn("action", F.lower(F.trim("action")))
        )

    def requests_of(self, action: str) -> DataFrame:
        """Requests of one kind of action."""
        kind = F.lower(F.trim("action"))
        return (self.raw("line_requests").filter(kind == action).dropDuplicates(["request_id"])
                .withColumn("action", kind))
