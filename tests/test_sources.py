"""Checked loading and committed writes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tillroll.sources import (
    SchemaMismatch, Tables, commit_parquet, commit_parquet_set, committed_parts, read_committed, read_table,
)


def test_schema_check_rejects_retyped_or_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="schema-")
    good = read_table(spark, data_dir("sf0.001"), "staff")
    good.withColumn("hire_date", F.col("hire_date").cast("string")).write.parquet(os.path.join(folder, "staff.parquet"))
    with pytest.raises(SchemaMismatch):
        Tables(spark, folder).staff
    good.drop("job_title").write.parquet(os.path.join(folder, "pupils.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "pupils")


def test_uncommitted_snapshot_is_invisible_and_appends_add(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="commit-"), "t")
    first = spark.range(3)
    commit_parquet(first, path)
    spark.range(100, 105).write.parquet(os.path.join(path, "run-99999999T000000000000-stopped"))
    assert sorted(r[0] for r in read_committed(spark, path).collect()) == [0, 1, 2]
    commit_parquet(spark.range(10, 12), path, mode="append")
    assert sorted(r[0] for r in read_committed(spark, path).collect()) == [0, 1, 2, 10, 11]
    commit_parquet(spark.range(7, 8), path)
    assert [r[0] for r in read_committed(spark, path).collect()] == [7]


def test_table_set_commits_together(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="set-"), "runs")
    run = commit_parquet_set({"a": spark.range(2), "b": spark.range(5)}, path)
    assert committed_parts(spark, path) == [run]
    assert spark.read.parquet(os.path.join(run, "b")).count() == 5
