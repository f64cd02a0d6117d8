"""Streaming jobs equal their batch results when rows arrive out of order and twice,
and a rerun from the same checkpoint applies nothing twice."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tests.tables import TS, header, line, make_tables, product, request, stock
from tillroll.functions import line_total
from tillroll.plans import electives, maintenance
from tillroll.sources import Tables, committed_parts
from tillroll.sources import writes
from tillroll.streaming import jobs


def _split_into_files(spark, df, folder, name, parts):
    """Write ``df`` as several files under ``folder/name``: shuffled order, some rows twice."""
    target = os.path.join(folder, name)
    shuffled = df.unionByName(df.sample(fraction=0.05, seed=3)).orderBy(F.rand(7))
    shuffled.repartition(parts).write.parquet(target)
    return target


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_revenue_stream_equals_batch(spark):
    src = data_dir("sf0.001")
    t = Tables(spark, src)
    work = tempfile.mkdtemp(prefix="stream-rev-")
    _split_into_files(spark, t.order_lines, work, "order_lines", 4)
    got = jobs.daily_revenue(spark, src, stream_folder=work, output=os.path.join(work, "out"), files_per_trigger=1)
    days = t.orders().select("sales_order_id", F.to_date("order_date").alias("order_day"))
    want = t.lines().join(days, "sales_order_id").groupBy("order_day").agg(
        F.sum(line_total()).cast("decimal(38,4)").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    assert _bag(got.select("order_day", "revenue", "lines")) == _bag(want)
    again = jobs.daily_revenue(spark, src, stream_folder=work, output=os.path.join(work, "out"))
    assert _bag(again.select("order_day", "revenue", "lines")) == _bag(want)


def test_stock_admission_stream_equals_batch(spark):
    src = data_dir("sf0.001")
    t = Tables(spark, src)
    work = tempfile.mkdtemp(prefix="stream-stock-")
    _split_into_files(spark, t.line_requests, work, "line_requests", 3)
    got = jobs.stock_admission(spark, src, stream_folder=work, output=os.path.join(work, "out"), files_per_trigger=1)
    assert _bag(got) == _bag(maintenance.insert_order_lines(spark, src))
    again = jobs.stock_admission(spark, src, stream_folder=work, output=os.path.join(work, "out"))
    assert _bag(again) == _bag(got)
    decided = maintenance.decide_inserts(t.requests_of("insert"), t.inventory, t.products)
    written = jobs.admitted_stock(spark, src, os.path.join(work, "out"))
    assert _bag(written) == _bag(maintenance.stock_after_inserts(decided, t.inventory))


def test_allotment_history_stream_equals_batch(spark, monkeypatch):
    src = data_dir("sf0.001")
    t = Tables(spark, src)
    work = tempfile.mkdtemp(prefix="stream-hist-")
    _split_into_files(spark, t.allotment_requests, work, "allotment_requests", 3)
    got = jobs.allotment_history(spark, src, stream_folder=work, output=os.path.join(work, "out"),
                                 files_per_trigger=1)
    assert _bag(got) == _bag(electives.apply_change_requests(spark, src))
    monkeypatch.setattr(jobs, "COMPACT_AFTER", 1)
    again = jobs.allotment_history(spark, src, stream_folder=work, output=os.path.join(work, "out"))
    assert len(committed_parts(spark, os.path.join(work, "out"))) == 1
    assert _bag(again) == _bag(electives.apply_change_requests(spark, src))


def test_stock_admission_retried_batch_loses_and_repeats_nothing(spark, monkeypatch):
    src = data_dir("sf0.001")
    t = Tables(spark, src)
    work = tempfile.mkdtemp(prefix="stream-retry-")
    _split_into_files(spark, t.line_requests, work, "line_requests", 3)
    real = jobs.decide_inserts
    calls = {"n": 0}

    def fail_second_batch(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped")  # simulated crash after the batch recorded its requests
        return real(*args, **kwargs)

    monkeypatch.setattr(jobs, "decide_inserts", fail_second_batch)
    out = os.path.join(work, "out")
    try:
        jobs.stock_admission(spark, src, stream_folder=work, output=out, files_per_trigger=1)
        raised = False
    except Exception:
        raised = True
    assert raised
    monkeypatch.setattr(jobs, "decide_inserts", real)
    got = jobs.stock_admission(spark, src, stream_folder=work, output=out, files_per_trigger=1)
    assert _bag(got) == _bag(maintenance.insert_order_lines(spark, src))


def test_daily_revenue_picks_up_new_files_from_its_checkpoint(spark):
    src = data_dir("sf0.001")
    t = Tables(spark, src)
    work = tempfile.mkdtemp(prefix="stream-incr-")
    target = os.path.join(work, "order_lines")
    early, late = t.order_lines.randomSplit([0.6, 0.4], seed=5)
    early.repartition(2).write.parquet(target)
    out = os.path.join(work, "out")
    jobs.daily_revenue(spark, src, stream_folder=work, output=out)
    # Later deliveries: the rest of the lines plus a repeat of some early ones.
    late.unionByName(early.limit(50)).repartition(2).write.mode("append").parquet(target)
    got = jobs.daily_revenue(spark, src, stream_folder=work, output=out)
    days = t.orders().select("sales_order_id", F.to_date("order_date").alias("order_day"))
    want = t.lines().join(days, "sales_order_id").groupBy("order_day").agg(
        F.sum(line_total()).cast("decimal(38,4)").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    assert _bag(got.select("order_day", "revenue", "lines")) == _bag(want)


def test_late_orders_and_late_repeats_count_once(spark, tmp_path):
    """A line comes before its order, and is delivered again long after both."""
    headers, lines = [header(1), header(2, day=TS(2021, 5, 2))], [line(1, 1, 1, qty=2), line(2, 2, 1)]
    folder, out = str(tmp_path), str(tmp_path / "out")

    def deliver(known, rows):
        tables = make_tables(spark, order_headers=known, order_lines=rows)
        tables.order_lines.coalesce(1).write.mode("append").parquet(f"{folder}/order_lines")
        return [(r["order_day"].day, float(r["revenue"]), r["lines"]) for r in jobs.daily_revenue(
            spark, tables, stream_folder=folder, output=out).orderBy("order_day").collect()]

    assert deliver(headers[:1], lines) == [(1, 20.0, 1)]
    assert deliver(headers[:1], lines[:1]) == [(1, 20.0, 1)]
    assert deliver(headers, []) == [(1, 20.0, 1), (2, 10.0, 1)]
    assert deliver(headers, lines) == [(1, 20.0, 1), (2, 10.0, 1)]


def test_outcomes_and_stock_agree_after_a_stop(spark, tmp_path, monkeypatch):
    """The second batch stops while its tables are written. The third request belongs before the second."""
    tables = make_tables(spark, products=[product(1)], inventory=[stock(1, 1, 10)])
    folder, out = str(tmp_path), str(tmp_path / "out")

    def deliver(*requests):
        rows = make_tables(spark, line_requests=list(requests)).line_requests
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/line_requests")

    def state():
        outcomes = jobs.stock_admission(spark, tables, stream_folder=folder, output=out).collect()
        return ({r["request_id"]: r["remaining_stock"] for r in outcomes},
                jobs.admitted_stock(spark, tables, out).first()["quantity"])

    deliver(request(1, "insert", 1, 1, 4))
    assert state() == ({1: 6}, 6)
    deliver(request(5, "insert", 1, 1, 5))
    real = writes._record
    monkeypatch.setattr(writes, "_record", lambda *args: 1 / 0)
    with pytest.raises(Exception):
        state()
    assert jobs.admitted_stock(spark, tables, out).first()["quantity"] == 6
    monkeypatch.setattr(writes, "_record", real)
    assert state() == ({1: 6, 5: 1}, 1)
    deliver(request(3, "insert", 1, 1, 6), request(1, "insert", 1, 1, 4))
    assert state() == ({1: 6, 3: 0, 5: None}, 0)
