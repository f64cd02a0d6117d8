"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tillroll.session import bound_batches, scratch_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that this process wrote, by the table read back from them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: later steps don't compute ``df`` again, also if executors are lost.
    So nothing needs the shuffle files of the write again, and Spark removes them at its end,
    not only when the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    bound_batches(spark)
    path = scratch_path(spark, purpose)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` returned, once no later step reads them."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
