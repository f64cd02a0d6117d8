"""Committed writes: a table folder holds immutable snapshots plus a commit log.

``commit_parquet`` writes a DataFrame to a fresh ``<path>/run-<id>`` folder and only then
appends one record to ``<path>/_commits``. A record either replaces the table (mode
``overwrite``) or adds rows to it (mode ``append``). ``read_committed`` reads the latest
replacing snapshot together with every append committed after it. A job stopped half way leaves a snapshot folder without a commit
record, which readers never see; rerunning writes a new snapshot, so output is neither
partial nor doubled. The same holds on object stores, where renames are not atomic.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import scratch_path

RECORD = "run_id string, snapshot string, mode string, batch long"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a scratch table under the shared checkpoint folder and read it back.

    Like a checkpoint this cuts the lineage, also if executors are lost. In addition later steps read
    only the columns they need, and Spark knows the table's size when it chooses a join.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def commit_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as a new committed part of the table at ``path``; return its folder.

    ``mode="overwrite"`` makes it the whole table; ``mode="append"`` adds its rows.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown mode {mode}")
    run_id = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    target = os.path.join(path, f"run-{run_id}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    _record(df.sparkSession, path, run_id, target, mode, None)
    return target


def committed_parts(spark: SparkSession, path: str) -> list[str]:
    """Folders making up the committed table: the latest overwrite and later appends."""
    commits = _commits(spark, path)
    if commits is None:
        return []
    since = commits.agg(F.max(F.when(F.col("mode") == "overwrite", F.col("run_id")))).first()[0] or ""
    return [row["snapshot"] for row in commits.where(F.col("run_id") >= since).orderBy("run_id").select("snapshot").collect()]


def committed_batch(spark: SparkSession, path: str) -> int:
    """Number of the last micro-batch committed at ``path``, -1 if there is none."""
    commits = _commits(spark, path)
    newest = None if commits is None else commits.agg(F.max("batch")).first()[0]
    return -1 if newest is None else newest


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    """The commit log; None for a table never committed, which has no such folder."""
    try:
        return spark.read.schema(RECORD).json(os.path.join(path, "_commits"))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _record(spark: SparkSession, path: str, *values) -> None:
    spark.createDataFrame([values], RECORD).coalesce(1).write.mode("append").json(os.path.join(path, "_commits"))


def is_committed(spark: SparkSession, path: str) -> bool:
    return bool(committed_parts(spark, path))


def read_committed(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed table at ``path`` (latest overwrite plus later appends)."""
    parts = committed_parts(spark, path)
    if not parts:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    return spark.read.parquet(*parts)


def write_bucketed(df: DataFrame, path: str, column: str, buckets: int) -> None:
    """Write ``df`` so that rows with the same ``column`` lie in the same of ``buckets`` files.

    Spark writes buckets for tables only, so a definition exists while it writes.
    """
    table = f"bucketed_{uuid.uuid4().hex}"
    df.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column).option("path", path).saveAsTable(table)
    df.sparkSession.sql(f"DROP TABLE {table}")


def read_bucketed(spark: SparkSession, path: str, ddl: str, column: str, buckets: int) -> DataFrame:
    """Read what ``write_bucketed`` wrote; joins and sums by ``column`` then need no shuffle."""
    table = f"bucketed_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet CLUSTERED BY ({column}) SORTED BY ({column}) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(table)


def commit_parquet_set(frames: dict[str, DataFrame], path: str, bucketed: dict[str, tuple[str, int]] | None = None,
                       mode: str = "append", batch: int | None = None) -> str:
    """Write several tables as one run ``<path>/run-<id>/<name>`` under a single commit record.

    ``bucketed`` names tables to write in buckets, with the column and the number of them.
    ``batch`` is the micro-batch that the run holds; ``mode="overwrite"`` lets the run replace all
    before it. Either every table of the run is visible to readers or none is, which lets a job
    keep tables that must agree (lines, stock, outcomes, progress) in step.
    """
    run_id = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    target = os.path.join(path, f"run-{run_id}")
    spark = None
    for name, df in frames.items():
        if name in (bucketed or {}):
            write_bucketed(df, os.path.join(target, name), *bucketed[name])
        else:
            df.write.mode("errorifexists").parquet(os.path.join(target, name))
        spark = df.sparkSession
    _record(spark, path, run_id, target, mode, batch)
    return target
