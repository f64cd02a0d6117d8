"""Order lines are dealt out by their number, so that no task's share grows with the table."""

import pytest

from tests.tables import header, line, make_tables, product, request
from tillroll.plans import analytics, fulfilment, maintenance, merchandising, reports
from tillroll.sources import tables

QUERIES = [
    reports.revenue_by_product,
    maintenance.get_order_lines,
    maintenance.update_order_lines,
    reports.customer_orders_view,
    maintenance.delete_order_lines,
    fulfilment.reorder_points,
    analytics.customer_order_summary,
    analytics.weighted_average,
    analytics.category_shares,
    fulfilment.archive_orders,
    analytics.multi_fact_totals,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_parts_follow_the_number_of_lines(spark, monkeypatch, query):
    monkeypatch.setattr(tables, "LINES_PER_TASK", 10)
    t = make_tables(spark, order_lines=[line(i, i % 50, 1) for i in range(250)], order_headers=[header(i) for i in range(50)],
                    products=[product(1)], line_requests=[request(1, "update", 1, 1, 2), request(2, "delete", 2, 1)])
    plan = query(spark, t)._jdf.queryExecution().executedPlan().toString()
    assert ", 25), REPARTITION_BY_NUM" in plan


def test_few_lines_leave_the_number_to_spark(spark):
    t = make_tables(spark, order_lines=[line(1, 1, 1), line(1, 1, 1)])
    assert "REPARTITION_BY_NUM" not in t.lines()._jdf.queryExecution().executedPlan().toString()
    assert t.lines().count() == 1


def test_pairs_of_products_are_dealt_out_by_their_number(spark, monkeypatch):
    """50 orders hold the same five products, so there are 500 pairs to count."""
    monkeypatch.setattr(tables, "LINES_PER_TASK", 10)
    t = make_tables(spark, order_lines=[line(i, i % 50, i // 50) for i in range(250)], order_headers=[header(i) for i in range(50)],
                    products=[product(i) for i in range(5)])
    found = merchandising.product_recommendations(spark, t)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert ", 25), REPARTITION_BY_NUM" in plan and ", 50), REPARTITION_BY_NUM" in plan and ", 100), REPARTITION_BY_NUM" in plan
    assert {tuple(r) for r in found.collect()} == {(a, p + 1, b, 50, 1.0) for a in range(5) for p, b in enumerate(sorted({*range(5)} - {a}))}
