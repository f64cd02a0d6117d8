"""Approximate queries stay within their stated error against exact answers."""

from collections import defaultdict

from pyspark.sql import functions as F

from tests.helpers import data_dir
from tillroll.plans import analytics
from tillroll.sources import Tables


def test_distinct_buyers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    approx = {r["order_day"]: r["approx_buyers"] for r in analytics.approx_distinct_buyers_by_day(spark, folder).collect()}
    exact = {r["order_day"]: r["buyers"] for r in analytics.exact_distinct_buyers_by_day(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_are_order_totals_within_rank_error(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    totals = defaultdict(list)
    for r in t.orders().select(F.year("order_date").alias("y"), "total_due").collect():
        totals[r["y"]].append(r["total_due"])
    for r in analytics.approx_order_value_quantiles(spark, folder).collect():
        values = sorted(totals[r["year"]])
        n = len(values)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            assert lo <= (q + 0.01) * n + 1 and hi >= (q - 0.01) * n - 1


def test_heavy_hitters_report_every_product_over_one_percent(spark):
    folder = data_dir("sf0.01")
    lines = Tables(spark, folder).lines()
    n = lines.count()
    exact = {r["product_id"]: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["approx_lines"] for r in analytics.heavy_hitter_products(spark, folder).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)
    assert 10007 in got
