"""Incremental jobs on Structured Streaming.

Sources are the same Parquet tables read as file streams: a table folder
``<folder>/<name>/`` that receives new part files, or a single ``<folder>/<name>.parquet``
file. Each job runs until the data available at start has been processed
(``trigger(availableNow=True)``); run it again, with the same checkpoint, to pick up
files that arrived since. The streaming checkpoint and the committed output tables live
under the shared checkpoint folder unless the caller names other folders.

Every row counts once, however often and however late it is delivered again: Spark's state
store keeps the ids it has seen, on disk. A micro-batch then commits all that it changes as one run
under one record, so its tables always agree. A batch that is repeated after a stop
finds its record and changes nothing.

* ``daily_revenue`` adds up lines per order day. A line that comes before its order waits
  until the order is there.
* ``stock_admission`` and ``allotment_history`` decide requests in order of their ids. New requests of
  a product or student go on from what is stored for it. Only if one should have come before
  requests already decided are all of that product's or student's decided again.
  Readers take the newest version of each row; every ``COMPACT_AFTER`` runs they are merged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import folded, line_total
from tillroll.operators import history
from tillroll.plans._common import tables
from tillroll.plans.maintenance import decide_inserts, insert_outcomes, lower_stock
from tillroll.session import scratch_path
from tillroll.sources import commit_parquet_set, committed_batch, committed_parts, schema_of, stored


FILES_PER_TRIGGER = 1000


def _is_folder(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None,
                 layout: str = "auto") -> DataFrame:
    """A table read as a file stream with its declared schema.

    ``layout`` is ``"folder"`` for ``<folder>/<name>/`` or ``<folder>/<name>.parquet/``
    receiving part files, ``"file"`` for a single ``<folder>/<name>.parquet``, or ``"auto"``
    to look through Spark's file system. At most ``files_per_trigger`` files (default
    1000) go into one micro-batch, so a large backlog is worked off in bounded batches.
    """
    reader = spark.readStream.schema(schema_of(name)).option(
        "maxFilesPerTrigger", files_per_trigger or FILES_PER_TRIGGER)
    folders = [p for p in (os.path.join(folder, name), os.path.join(folder, f"{name}.parquet")) if _is_folder(spark, p)]
    if layout == "folder" or (layout == "auto" and folders):
        return reader.parquet(folders[0] if folders else os.path.join(folder, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
COMPACT_AFTER = 20


def _run(stream: DataFrame, key: str, apply, output: str, checkpoint: str | None) -> None:
    """Pass each micro-batch of rows with a new ``key`` to ``apply`` until all available data is done."""
    spark = stream.sparkSession

    def once(batch: DataFrame, batch_id: int) -> None:
        if batch_id > committed_batch(spark, output):
            apply(stored(batch, "batch"), batch_id)

    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = (stream.dropDuplicates([key]).writeStream.foreachBatch(once).trigger(availableNow=True)
                 .option("checkpointLocation", checkpoint or os.path.join(output, "_checkpoint")).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _written(spark: SparkSession, output: str, name: str, ddl: str) -> DataFrame:
    """All rows of a table in the committed runs at ``output``."""
    parts = [os.path.join(part, name) for part in committed_parts(spark, output)]
    return spark.read.schema(ddl).parquet(*parts) if parts else spark.createDataFrame([], ddl)


def _newest(rows: DataFrame, group: str) -> DataFrame:
    """The rows of each ``group`` from the last batch that wrote it."""
    last = rows.groupBy(group).agg(F.max("batch").alias("last"))
    return rows.join(last, group).where("batch = last").select(rows.columns)


def daily_revenue(spark, source, stream_folder: str | None = None, output: str | None = None,
                  checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Revenue and distinct lines per order day from order lines arriving as a stream.

    Lines may arrive long after their order, before it, or more than once. ``output`` holds the
    totals per day and the lines that still wait for their order; each call looks for their orders again.
    """
    t = tables(spark, source)
    output = output or scratch_path(spark, "daily-revenue")
    days = t.orders().select("sales_order_id", F.to_date("order_date").alias("order_day"))

    def added(lines: DataFrame) -> dict[str, DataFrame]:
        dated = lines.join(days, "sales_order_id", "left")
        return {"days": dated.where("order_day IS NOT NULL").groupBy("order_day").agg(
                    F.sum("amount").cast("decimal(38,4)").alias("revenue"), F.count(F.lit(1)).alias("lines")),
                "waiting": dated.where("order_day IS NULL").select("sales_order_id", "amount")}

    def add(batch: DataFrame, batch_id: int) -> None:
        commit_parquet_set(added(batch), output, batch=batch_id)

    lines = table_stream(spark, stream_folder or source, "order_lines", files_per_trigger)
    _run(lines.select("line_id", "sales_order_id", line_total().cast("decimal(38,4)").alias("amount")), "line_id", add, output, checkpoint)
    found = added(_written(spark, output, "waiting", WAITING))
    totals = _written(spark, output, "days", REVENUE).unionByName(found["days"]).groupBy("order_day").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.sum("lines").alias("lines"))
    commit_parquet_set({"days": totals, "waiting": found["waiting"]}, output, mode="overwrite")
    return _written(spark, output, "days", REVENUE)


REVENUE = "order_day date, revenue decimal(38,4), lines long"
WAITING = "sales_order_id long, amount decimal(38,4)"
OUTCOMES = "request_id long, status string, remaining_stock int, below_reorder boolean"


def _late(new: DataFrame, last: DataFrame, group: str) -> DataFrame:
    """Groups with a new request that belongs before the last one decided for them."""
    first = new.groupBy(group).agg(F.min("request_id").alias("first"))
    return first.join(last, group).where("first < last_request").select(group)


def _compact(spark: SparkSession, output: str, versions: dict[str, tuple[str, str | None]]) -> None:
    """Merge the runs at ``output`` into one that holds the newest rows of each table, once there are many."""
    if len(committed_parts(spark, output)) > COMPACT_AFTER:
        rows = {name: (_written(spark, output, name, ddl), group) for name, (ddl, group) in versions.items()}
        commit_parquet_set({name: df if group is None else _newest(df, group) for name, (df, group) in rows.items()},
                           output, mode="overwrite", batch=committed_batch(spark, output))


def stock_admission(spark, source, stream_folder: str | None = None, output: str | None = None,
                    checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Admit insert requests arriving as a stream against stock, in request_id order.

    After the whole request table has arrived, the outcomes equal those of the batch
    insert job. ``output`` holds the requests, their outcomes and what each product's accepted
    requests use, from which ``admitted_stock`` gives the inventory.
    """
    t = tables(spark, source)
    output = output or scratch_path(spark, "stock-admission")
    inventory, products = t.inventory, t.products
    wanted = "request_id long, sales_order_id long, product_id long, quantity int"
    versions = {"arrived": (wanted, None), "outcomes": (f"{OUTCOMES}, batch int", "request_id"), "used": (USED, "product_id")}

    def decide(batch: DataFrame, batch_id: int) -> None:
        used = _newest(_written(spark, output, "used", USED), "product_id")
        late = stored(_late(batch, used, "product_id"), "late")
        requests = batch
        if not late.isEmpty():
            earlier = _written(spark, output, "arrived", wanted).join(late, "product_id", "left_semi")
            requests = batch.unionByName(earlier.select(batch.columns))
        going_on = used.join(late, "product_id", "left_anti").join(batch, "product_id", "left_semi")
        decided = stored(decide_inserts(requests, lower_stock(inventory, going_on.select("product_id", "units")), products), "decided")
        taken = decided.where("product_id IS NOT NULL").groupBy("product_id").agg(
            F.coalesce(F.sum(F.when(F.col("accepted"), F.col("quantity"))), F.lit(0)).alias("taken"), F.max("request_id").alias("newest"))
        now = taken.join(going_on, "product_id", "left").select(
            "product_id", (F.col("taken") + F.coalesce("units", F.lit(0))).alias("units"), F.col("newest").alias("last_request"))
        commit_parquet_set({"arrived": batch, "outcomes": insert_outcomes(decided).withColumn("batch", F.lit(batch_id)),
                            "used": now.withColumn("batch", F.lit(batch_id))}, output, batch=batch_id)

    requests = table_stream(spark, stream_folder or source, "line_requests", files_per_trigger).filter(folded("action") == "insert")
    _run(requests.select("request_id", "sales_order_id", "product_id", "quantity"), "request_id", decide, output, checkpoint)
    _compact(spark, output, versions)
    return _newest(_written(spark, output, "outcomes", versions["outcomes"][0]), "request_id").drop("batch")


USED = "product_id long, units long, last_request long, batch int"


def admitted_stock(spark, source, output: str) -> DataFrame:
    """Current inventory after the requests that ``stock_admission`` accepted at ``output``."""
    used = _newest(_written(spark, output, "used", USED), "product_id")
    return lower_stock(tables(spark, source).inventory, used.select("product_id", "units"))


def allotment_history(spark, source, stream_folder: str | None = None, output: str | None = None,
                      checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Keep the allotment history current as change requests arrive as a stream.

    After the whole request table has arrived, the history equals the batch result. ``output``
    holds the requests and the newest history of every student who made one.
    """
    t = tables(spark, source)
    output = output or scratch_path(spark, "allotment-history")
    start = t.allotments
    wanted, history_ddl = "request_id long, student_id long, subject_id string", "student_id long, subject_id string, is_valid boolean, batch int"
    versions = {"arrived": (wanted, None), "history": (history_ddl, "student_id"), "last": (LAST, "student_id")}

    def current() -> DataFrame:
        changed = _newest(_written(spark, output, "history", history_ddl), "student_id").drop("batch")
        return start.join(changed.select("student_id").distinct(), "student_id", "left_anti").unionByName(changed)

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = _newest(_written(spark, output, "last", LAST), "student_id")
        late = stored(_late(batch, last, "student_id"), "late")
        base, requests = current().join(batch, "student_id", "left_semi"), batch
        if not late.isEmpty():
            earlier = _written(spark, output, "arrived", wanted).join(late, "student_id", "left_semi")
            requests = batch.unionByName(earlier.select(batch.columns))
            base = base.join(late, "student_id", "left_anti").unionByName(start.join(late, "student_id", "left_semi"))
        redone = history.apply_change_requests(base, requests, "student_id", "subject_id", "is_valid", "request_id")
        newest = requests.groupBy("student_id").agg(F.max("request_id").alias("last_request"))
        commit_parquet_set({"arrived": batch, "history": redone.withColumn("batch", F.lit(batch_id)),
                            "last": newest.withColumn("batch", F.lit(batch_id))}, output, batch=batch_id)

    requests = table_stream(spark, stream_folder or source, "allotment_requests", files_per_trigger)
    _run(requests.select("request_id", "student_id", "subject_id"), "request_id", apply, output, checkpoint)
    _compact(spark, output, versions)
    return current()


LAST = "student_id long, last_request long, batch int"


def stream_daily_revenue(spark, source) -> DataFrame:
    """Revenue per order day from order lines read as a stream (whole table)."""
    return daily_revenue(spark, source)


def stream_stock_admission(spark, source) -> DataFrame:
    """Insert-request admission from the request table read as a stream (whole table)."""
    return stock_admission(spark, source)


def stream_allotment_history(spark, source) -> DataFrame:
    """Allotment history from change requests read as a stream (whole table)."""
    return allotment_history(spark, source)


STREAM_DAILY_REVENUE_SQL = """
SELECT CAST(o.order_date AS DATE) AS order_day,
       CAST(sum(round(CAST(l.order_qty AS DECIMAL(10,0)) * CAST(l.unit_price AS DECIMAL(17,4))
                      * CAST(1 - l.unit_price_discount AS DECIMAL(9,4)), 4)) AS DECIMAL(38,4)) AS revenue,
       CAST(count(*) AS BIGINT) AS lines
FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1) l
JOIN (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY sales_order_id) = 1) o USING (sales_order_id)
GROUP BY 1
"""


def _stream_sql():
    from tillroll.plans.electives import APPLY_CHANGE_REQUESTS_SQL
    from tillroll.plans.maintenance import INSERT_ORDER_LINES_SQL

    return INSERT_ORDER_LINES_SQL, APPLY_CHANGE_REQUESTS_SQL


STREAM_STOCK_ADMISSION_SQL, STREAM_ALLOTMENT_HISTORY_SQL = _stream_sql()
