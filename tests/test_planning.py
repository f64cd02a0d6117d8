"""Published tables, repeat-order scores, purchase lines and role audits."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import data_dir, diff, spark_rows
from tests.tables import header, line, make_tables, product, stock
from tillroll.plans import analytics, forecast, merchandising, reports


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Chance that a positive scores above a negative; ties count half."""
    _, rank, counts = np.unique(scores, return_inverse=True, return_counts=True)
    middle = (np.cumsum(counts) - (counts - 1) / 2)[rank]
    positive = labels.sum()
    return (middle[labels].sum() - positive * (positive + 1) / 2) / (positive * (len(labels) - positive))


def test_repeat_scores_rank_and_fit_customers(spark):
    folder = data_dir("sf0.1")
    scores = forecast.repeat_order_scores(spark, folder)
    past = spark.read.parquet(f"{folder}/order_headers.parquet").where("order_date < '2024-07-01'").groupBy("customer_id").agg(
        F.count_distinct("sales_order_id").alias("n"))
    rows = scores.join(past, "customer_id").toPandas()
    again = rows["ordered_again"].to_numpy()
    assert len(rows) == scores.count() and rows["score"].between(0, 1).all()
    assert auc(rows["score"].to_numpy(), again) >= auc(rows["n"].to_numpy(), again) - 0.02
    assert abs(rows["score"].mean() - again.mean()) < 0.1


def test_repeat_scores_ignore_later_orders_and_need_no_history(spark):
    buyers = [{"customer_id": 1}, {"customer_id": 2}]
    orders = [header(1, 1, dt.datetime(2024, 6, 30)), header(2, 2, dt.datetime(2024, 7, 1))]
    assert spark_rows(forecast.repeat_order_scores(spark, make_tables(spark, buyers=buyers, order_headers=orders))) == [(1, 0.5, False)]
    assert spark_rows(forecast.repeat_order_scores(spark, make_tables(spark))) == []


def test_purchase_plan_takes_the_fastest_vendor(spark, tmp_path):
    def offer(vendor, days):
        return {"vendor_id": vendor, "vendor_name": "V", "lead_days": days}

    products = [product(1, reorder_point=10, vendors=[offer(3, None), offer(9, 4), offer(7, 4), offer(None, 1)]),
                product(2, reorder_point=5), product(3, reorder_point=5), product(4, reorder_point=5, discontinued_date=dt.datetime(2020, 1, 1))]
    tables = make_tables(spark, products=products, inventory=[stock(1, 1, 4), stock(1, 1, 4), stock(1, 2, None), stock(3, 1, 5)])
    want = [(1, 6, 7, 4, 30.0), (2, 5, None, None, 25.0)]
    assert diff(spark_rows(merchandising.purchase_plan(spark, tables)), want) == ""
    assert diff(spark_rows(merchandising.purchase_plan(spark, tables, str(tmp_path / "plan"))), want) == ""


def test_roles_are_held_through_other_roles(spark):
    """The users and roles are made up for this test."""
    principals = [{"principal_id": i, "name": name, "principal_type": kind} for i, name, kind in
                  [(1, "Ann", "user"), (2, "Bo", "user"), (10, "reader", "role"), (11, "writer", "role"), (12, "owner", "role")]]
    members = [(10, 11), (11, 12), (12, 10), (12, 1), (12, 1), (99, 1), (10, 2), (10, 77)]
    tables = make_tables(spark, principals=principals,
                         role_members=[{"role_principal_id": r, "member_principal_id": m} for r, m in members])
    got = spark_rows(analytics.role_memberships(spark, tables, user_name=" ann"))
    assert [(row[3], row[4]) for row in got] == [("reader", False), ("writer", False), ("owner", True)]


def test_orders_of_yesterday_are_those_of_midnight(spark):
    """Checked by hand: the day before 2 March 2022, at midnight, for known buyers and products."""
    day = dt.datetime(2022, 3, 1)
    orders = [header(1, 1, day), header(1, 1, day), header(2, 1, day + dt.timedelta(hours=9)), header(3, 2, day),
              header(4, 1, day - dt.timedelta(days=1)), header(5, 9, day)]
    lines = [line(10, 1, 1, qty=3, price="2.5"), line(10, 1, 1, qty=3, price="2.5"), line(11, 1, 8), line(12, 2, 1), line(13, 3, 1),
             line(14, 4, 1), line(15, 5, 1)]
    tables = make_tables(spark, order_headers=orders, order_lines=lines, products=[product(1, "Tent")], buyers=[
        {"customer_id": 1, "store_name": "Hill Shop"}, {"customer_id": 2, "first_name": "Ann", "last_name": "Lee"}])
    found = spark_rows(reports.customer_orders_yesterday(spark, tables, as_of="2022-03-02"))
    assert found == [(10, "Hill Shop", 1, day.isoformat(), 1, "Tent", 3, 2.5, 7.5),
                     (13, "Lee Ann", 3, day.isoformat(), 1, "Tent", 1, 10.0, 10.0)]


def test_every_product_has_a_forecast(spark):
    tables = make_tables(spark, products=[product(1, "Tent"), product(2, "Stove")], order_lines=[line(1, 1, 1, qty=12)],
                         order_headers=[header(1, day=dt.datetime(2022, 3, 5)), header(2, day=dt.datetime(2023, 6, 1))])
    rows = [(r["product_id"], r["units_in_window"], r["forecast_units"]) for r in forecast.demand_forecast(spark, tables).collect()]
    assert sorted(rows) == [(1, 0, 0.0), (2, 0, 0.0)]
    assert forecast.demand_forecast(spark, make_tables(spark, products=[product(1)])).first()["forecast_units"] == 0
