"""Hand-worked cases of the stock, archive and erasure jobs, and the tables that they write."""

import datetime as dt
import os

from tests.helpers import spark_rows
from tests.tables import header, line, make_tables, product, stock
from tillroll.plans import fulfilment
from tillroll.sources import committed_parts


def table(spark, output, name):
    return spark.read.parquet(os.path.join(committed_parts(spark, output)[-1], name))


def test_stock_serves_lines_in_order(spark, tmp_path):
    day = dt.datetime(2024, 3, 1)
    orders = [header(1, day=day), header(2, day=day + dt.timedelta(hours=5)), header(2, day=day + dt.timedelta(hours=5)),
              header(3, day=day + dt.timedelta(days=2)), header(4, day=dt.datetime(2023, 1, 1), ship_date=day)]
    lines = [line(30, 1, 7, qty=3), line(20, 2, 7, qty=4), line(20, 2, 7, qty=4), line(10, 3, 7, qty=6), line(40, 4, 7, qty=5),
             line(50, 1, 8, qty=2), line(60, 1, 7, qty=0), line(70, 99, 7, qty=1)]
    tables = make_tables(spark, order_headers=orders, order_lines=lines,
                         inventory=[stock(7, 6, 4), stock(7, 1, 5), stock(7, 1, 5), stock(7, 2, None), stock(7, 3, -2), stock(9, 1, 3)])
    want = [(10, 6, 2), (20, 1, 2), (20, 6, 2), (30, 1, 3)]
    output = str(tmp_path / "reserved")
    assert spark_rows(fulfilment.reserve_stock(spark, tables)) == spark_rows(fulfilment.reserve_stock(spark, tables, output)) == want
    assert {tuple(r) for r in table(spark, output, "stock_left").collect()} == {(7, 1, 0), (7, 2, 0), (7, 3, 0), (7, 6, 0), (9, 1, 3)}
    assert {tuple(r) for r in table(spark, output, "shortages").collect()} == {(10, 3, 7, 4), (50, 1, 8, 2)}


def test_reorder_point_covers_the_wanted_share_of_days(spark):
    """Ten days with 8 units on the third and 1 on the last; the vendor needs two days: nine stretches, two with 8, one with 1."""
    start = dt.datetime(2024, 1, 1)
    days = [header(i, day=start + dt.timedelta(days=i, hours=i)) for i in range(10)]
    vendor = [{"vendor_id": 1, "vendor_name": "V", "lead_days": n} for n in (0, 2, 5, None)]
    tables = make_tables(spark, order_headers=days, order_lines=[line(1, 2, 1, qty=8), line(2, 9, 1)], products=[
        product(1, vendors=vendor, reorder_point=1), product(2, vendors=vendor), product(3), product(4, vendors=[dict(vendor[1], lead_days=11)])])
    levels = {p: {r["product_id"]: r["recommended"] for r in fulfilment.reorder_points(spark, tables, p).collect()} for p in (0, 60, 70, 95)}
    assert levels == {0: {1: 0, 2: 0}, 60: {1: 0, 2: 0}, 70: {1: 1, 2: 0}, 95: {1: 8, 2: 0}}
    assert {r["product_id"]: round(r["covered"], 6) for r in fulfilment.reorder_points(spark, tables).collect()} == {1: round(7 / 9, 6), 2: 1.0}


def test_orders_are_live_or_archived_after_every_run(spark, tmp_path):
    old, new = dt.datetime(2020, 12, 31, 23), dt.datetime(2021, 1, 1)
    orders = [header(1, day=old, ship_date=new), header(1, day=old, ship_date=new), header(2, day=old), header(3, day=new, ship_date=new),
              header(4, 9, day=old, ship_date=new)]
    tables = make_tables(spark, order_headers=orders, order_lines=[line(2, 1, 5), line(1, 1, 6), line(1, 1, 6), line(3, 2, 5), line(4, 77, 5)],
                         products=[product(5, "Tent")], buyers=[{"customer_id": 1, "first_name": "Ann", "last_name": "Lee"}])
    output = str(tmp_path / "archive")
    for cutoff, archived in (("2021-01-01", [1, 4]), ("2021-01-01", [1, 4]), ("2021-01-02", [1, 3, 4])):
        rows = sorted(fulfilment.archive_orders(spark, tables, cutoff, output).collect())
        assert [r["sales_order_id"] for r in rows] == archived
        assert (rows[0]["company_name"], [(x["line_id"], x["product_name"]) for x in rows[0]["lines"]]) == ("Lee Ann", [(1, None), (2, "Tent")])
        assert (rows[-1]["company_name"], rows[-1]["lines"]) == (None, [])
        assert {r[0] for r in table(spark, output, "order_headers").select("sales_order_id").collect()} == {1, 2, 3, 4} - set(archived)
        assert {r[0] for r in table(spark, output, "order_lines").select("line_id").collect()} == {3, 4}


def test_inactive_private_buyers_are_erased_everywhere(spark, tmp_path):
    """The people and addresses are made up for this test."""
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2022, 1, 1)
    home = {"address_id": 5, "address_type": "Home", "address_line1": "1 Elm Row", "city": "Oslo"}
    person = {"first_name": "Ann", "last_name": "Lee", "phones": [], "addresses": [home], "modified_at": old}
    buyers = [dict(person, customer_id=i, person_id=None if i == 4 else i) for i in (1, 2, 3, 4)] + [
        dict(person, customer_id=5, person_id=5, modified_at=new)]
    orders = [header(1, 1, old, comment="Ring twice", ship_to=home), header(1, 1, old, comment="Ring twice", ship_to=home), header(2, 1, old),
              header(3, 2, old, comment="Keep"), header(4, 2, new), header(5, 4, old, ship_to=home)]
    tables, output = make_tables(spark, buyers=buyers, order_headers=orders), str(tmp_path / "erased")
    rows = fulfilment.erase_inactive_customers(spark, tables, output=output).collect()
    assert {tuple(r) for r in rows} == {(1, old, 2), (3, None, 0)}
    left, headers = table(spark, output, "buyers"), table(spark, output, "order_headers")
    assert (left.schema, headers.schema) == (tables.buyers.schema, tables.order_headers.schema)
    assert {r["customer_id"]: (r["first_name"], r["phones"], len(r["addresses"])) for r in left.collect()} == {
        **dict.fromkeys([1, 3], (None, None, 0)), **dict.fromkeys([2, 4, 5], ("Ann", [], 1))}
    cleaned = [(r["sales_order_id"], r["comment"], r["ship_to"] and (r["ship_to"]["address_line1"], r["ship_to"]["city"])) for r in headers.collect()]
    assert sorted(cleaned, key=lambda r: r[0]) == [
        (1, None, (None, "Oslo")), (1, None, (None, "Oslo")), (2, None, None), (3, "Keep", None), (4, None, None), (5, None, ("1 Elm Row", "Oslo"))]
    again = fulfilment.erase_inactive_customers(spark, {"buyers": left, "order_headers": headers}).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in rows}
