"""Hand-worked cases, on small tables built here, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from tests.tables import (
    D, TS, choice, elective, header, line, make_tables, product, pupil, request, staff, stock,
)
from tillroll.operators.calendar import calendar_attributes, calendar_days
from tillroll.operators.rollup import rollup_report
from tillroll.plans import analytics, electives, maintenance, reports


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_date_islands_counts_each_day_once(spark):
    days = [1, 2, 3, 13, 14, 28, 30]
    hdrs = [header(i, customer=7, day=TS(2015, 10, d)) for i, d in enumerate(days)]
    hdrs += [header(100, customer=7, day=TS(2015, 10, 2, 15, 30)), header(0, customer=7, day=TS(2015, 10, 1))]
    t = make_tables(spark, order_headers=hdrs)
    got = rows(analytics.date_islands(spark, t), "start_date", "end_date", "duration", "label")
    assert got == [
        (dt.date(2015, 10, 1), dt.date(2015, 10, 4), 4, "2015-10-01 2015-10-04"),
        (dt.date(2015, 10, 13), dt.date(2015, 10, 15), 3, "2015-10-13 2015-10-15"),
        (dt.date(2015, 10, 28), dt.date(2015, 10, 29), 2, "2015-10-28 2015-10-29"),
        (dt.date(2015, 10, 30), dt.date(2015, 10, 31), 2, "2015-10-30 2015-10-31"),
    ]


def test_symmetric_pairs(spark):
    # Student 1 ranks (20, 20); 2 ranks (20, 21); 3 ranks (23, 22); 4 ranks (22, 23); 5 ranks (21, 20).
    picks = [(1, "20", "20"), (2, "20", "21"), (3, "23", "22"), (4, "22", "23"), (5, "21", "20")]
    cs = [c for s, a, b in picks for c in (choice(s, a, 1), choice(s, b, 2))] + [choice(1, "20", 1)]
    got = rows(analytics.symmetric_pairs(spark, make_tables(spark, choices=cs)), "x", "y")
    assert got == [("20", "20"), ("20", "21"), ("22", "23")]


def test_rank_pivot_pads_with_null(spark):
    ps = [pupil(1, 9.0, "Samantha", "CSE"), pupil(2, 9.0, "Jenny", " cse"), pupil(3, 8.0, "Ashley", "ECE"),
          pupil(4, 8.0, "Ketty", "ECE"), pupil(5, 8.0, "Christeen", "ECE"), pupil(6, 7.0, "Meera", "MECH")]
    df = analytics.rank_pivot(spark, make_tables(spark, pupils=ps), branches=("CSE", "ECE", "MECH"))
    assert rows(df, "n", "cse", "ece", "mech") == [
        (1, "Jenny", "Ashley", "Meera"), (2, "Samantha", "Christeen", None), (3, None, "Ketty", None)]


def test_classify_tree_nodes_and_org_span(spark):
    st = [staff(5, "/"), staff(2, "/1/"), staff(8, "/2/"), staff(1, "/1/1/"), staff(3, "/1/2/"),
          staff(6, "/2/1/"), staff(9, "/2/2/"), staff(10, "/4/7/"), staff(11, None)]
    t = make_tables(spark, staff=st)
    kinds = dict(rows(analytics.classify_tree_nodes(spark, t), "employee_id", "node_type"))
    assert kinds == {5: "Root", 2: "Inner", 8: "Inner", 1: "Leaf", 3: "Leaf", 6: "Leaf", 9: "Leaf", 10: "Leaf"}
    span = rows(analytics.org_chart_span(spark, t), "employee_id", "direct_reports", "total_reports", "depth_below")
    # The root's manager of /4/ is missing, yet /4/7/ still counts below the root.
    assert span == [(2, 2, 2, 1), (5, 2, 7, 2), (8, 2, 2, 1)]


def test_hierarchy_level_counts(spark):
    st = [staff(1, "/", "Chief", "One"), staff(2, "/1/", "Monika", "A"), staff(3, "/1/1/"), staff(4, "/1/1/1/"),
          staff(5, "/1/1/2/"), staff(6, "/1/1/1/1/"), staff(7, "/2/", "Samantha", "B"), staff(8, "/2/5/9/")]
    got = rows(analytics.hierarchy_level_counts(spark, make_tables(spark, staff=st)),
               "division_id", "head_name", "level2", "level3", "level4", "level5")
    assert got == [(2, "Monika A", 1, 2, 1, 0), (7, "Samantha B", 0, 1, 0, 0)]


def test_headcount_share(spark):
    ps = [pupil(i, 1.0, branch=b) for i, b in enumerate(["A1"] * 2 + ["A2"] * 3 + ["A3"] * 3 + [" a3"] + ["A4"])]
    got = rows(analytics.headcount_share(spark, make_tables(spark, pupils=ps)), "branch", "headcount",
               "percentage_headcount")
    assert got == [("A1", 2, D("20.00")), ("A2", 3, D("30.00")), ("A3", 4, D("40.00")), ("A4", 1, D("10.00"))]


def test_top_dense_ranks_keeps_ties_and_skips_null(spark):
    gpas = [7.0, 9.0, 8.0, 9.5, 8.5, 7.5, 9.2, 9.2, None]
    ps = [pupil(i + 1, g) for i, g in enumerate(gpas)]
    got = rows(analytics.top_dense_ranks(spark, make_tables(spark, pupils=ps)), "student_id")
    assert got == [(2,), (3,), (4,), (5,), (7,), (8,)]


def test_dropped_digit_error(spark):
    ls = [line(i, 1, 1, qty=q) for i, q in enumerate([50000, 60000, 70000, 80000, 90000])]
    got = analytics.dropped_digit_error(spark, make_tables(spark, order_lines=ls)).first()[0]
    assert got == 69993
    ls = [line(1, 1, 1, qty=0), line(2, 1, 1, qty=101), line(2, 1, 1, qty=101)]
    assert analytics.dropped_digit_error(spark, make_tables(spark, order_lines=ls)).first()[0] == 45


def test_weighted_average_and_category_shares(spark):
    ps = [product(1, subcategory="Bikes", category="Bikes"), product(2, subcategory=None, category="Parts")]
    hs = [header(1, day=TS(2025, 1, 5), ship_method=" ground"), header(2, day=TS(2025, 1, 9), ship_method="AIR"),
          header(3, day=TS(2025, 2, 1), ship_method="FREIGHT")]
    ls = [line(1, 1, 1, qty=160, price="5000"), line(2, 2, 1, qty=170, price="6000"),
          line(3, 3, 1, qty=165, price="5500"), line(4, 3, 2, qty=1, price="10")]
    t = make_tables(spark, products=ps, order_headers=hs, order_lines=ls)
    got = rows(analytics.weighted_average(spark, t), "subcategory", "month", "weighted_avg_price")
    assert got == [("Bikes", "2025-01", D("5515.15")), ("Bikes", "2025-02", D("5500.00"))]
    shares = {r["category"]: r for r in analytics.category_shares(spark, t).collect()}
    bikes = shares["Bikes"]
    assert bikes["ground_sales"] == D("800000.0000") and bikes["air_sales"] == D("1020000.0000")
    assert bikes["ground_pct"] == D("29.33") and bikes["air_pct"] == D("37.40")
    assert shares["Parts"]["ground_pct"] == D("0.00")


def test_manhattan_extent_empty_is_null(spark):
    t = make_tables(spark)
    assert analytics.manhattan_extent(spark, t).first()[0] is None


def test_reports_text_rules(spark):
    buyers = [
        {"customer_id": 1, "account_number": "ac00000123", "store_name": "North Outlet  ", "addresses": [],
         "modified_at": TS(2020, 1, 1)},
        {"customer_id": 2, "account_number": "A00000123", "store_name": "  south OUTLET", "addresses": [],
         "modified_at": TS(2020, 1, 1)},
        {"customer_id": 3, "account_number": "AO00000123", "store_name": "Outlets", "addresses": [],
         "modified_at": TS(2020, 1, 1)},
        {"customer_id": 4, "account_number": " AC00000001", "store_name": None, "addresses": [],
         "modified_at": TS(2020, 1, 1)},
        {"customer_id": 5, "account_number": None, "addresses": [], "modified_at": TS(2020, 1, 1)},
    ]
    st = [staff(9, "/", sales=True), staff(8, "/1/", sales=False)]
    hs = [header(i, customer=i, sales_person_id=9) for i in range(1, 6)] + [header(6, customer=1, sales_person_id=8)]
    t = make_tables(spark, buyers=buyers, staff=st, order_headers=hs)
    assert rows(reports.customers_by_store_name(spark, t), "customer_id") == [(1,), (2,)]
    assert rows(reports.employee_orders_for_accounts(spark, t), "employee_id", "order_count") == [(9, 2)]


def test_order_avg_quantity_truncates(spark):
    ls = [line(1, 1, 1, qty=1), line(2, 1, 1, qty=2), line(2, 1, 1, qty=2), line(3, 2, 1, qty=5)]
    got = rows(reports.order_avg_quantity(spark, make_tables(spark, order_lines=ls)), "sales_order_id", "avg_quantity")
    assert got == [(1, 1), (2, 5)]


def test_top_customers_pages(spark):
    buyers = [{"customer_id": c, "addresses": [], "modified_at": TS(2020, 1, 1)} for c in (1, 2, 3, 4)]
    hs = [header(1, 1, total="50"), header(2, 2, total="70"), header(3, 3, total="70"), header(4, 4, total="10"),
          header(5, 99, total="999"), header(5, 99, total="999")]
    t = make_tables(spark, buyers=buyers, order_headers=hs)
    got = rows(reports.top_customers(spark, t, n=2, offset=1), "rank", "customer_id")
    assert got == [(2, 3), (3, 1)]


def test_products_sorted_positions(spark):
    ps = [product(3, "beta"), product(1, "Alpha  "), product(2, "alpha"), product(4, " Zed")]
    got = rows(reports.products_sorted(spark, make_tables(spark, products=ps)), "sort_pos", "product_id")
    assert got == [(1, 4), (2, 1), (3, 2), (4, 3)]


def test_insert_admission_rejected_use_no_stock(spark):
    ps = [product(1, reorder_point=3), product(2)]
    inv = [stock(1, 1, 10), stock(1, 2, 12), stock(1, 2, 12), stock(2, 1, None)]
    reqs = [request(1, "insert", 1, 1, 7), request(2, " INSERT", 1, 1, 5), request(3, "insert", 1, 1, 3),
            request(3, "insert", 1, 1, 3), request(4, "insert", 1, 2, 1), request(5, "insert", 1, 77, 1),
            request(6, "insert", 1, 1, None)]
    t = make_tables(spark, products=ps, inventory=inv, line_requests=reqs)
    got = rows(maintenance.insert_order_lines(spark, t), "request_id", "status", "remaining_stock", "below_reorder")
    assert got == [(1, "accepted", 3, False), (2, "rejected", None, None), (3, "accepted", 0, True),
                   (4, "rejected", None, None), (5, "rejected", None, None), (6, "rejected", None, None)]


def test_stock_checked_insert_null_stock_passes(spark):
    ps = [product(1, units_in_stock=50), product(2, units_in_stock=None)]
    reqs = [request(1, "insert", 101, 1, 5), request(2, "insert", 101, 2, 500), request(3, "insert", 101, 1, 46)]
    t = make_tables(spark, products=ps, line_requests=reqs)
    got = rows(maintenance.stock_checked_insert(spark, t), "request_id", "status", "stock_after")
    assert got == [(1, "accepted", 45), (2, "accepted", None), (3, "rejected", None)]


def test_update_moves_stock_without_check(spark):
    ls = [line(1, 10, 1, qty=2), line(2, 10, 1, qty=4)]
    reqs = [request(1, "update", 10, 1, 9), request(2, "update", 10, 1, None, price="3"), request(3, "update", 11, 1, 1)]
    t = make_tables(spark, order_lines=ls, line_requests=reqs, inventory=[stock(1, 1, 5)])
    got = rows(maintenance.update_order_lines(spark, t), "request_id", "status", "stock_change")
    assert got == [(1, "updated", -7), (2, "updated", 0), (3, "rejected", None)]


def test_delete_twice(spark):
    ls = [line(1, 10, 1), line(2, 10, 1)]
    reqs = [request(1, "delete", 10, 1), request(2, "delete", 10, 1), request(3, "delete", 10, 2)]
    t = make_tables(spark, order_lines=ls, line_requests=reqs)
    assert rows(maintenance.delete_order_lines(spark, t), "request_id", "code") == [(1, 0), (2, -1), (3, -1)]


def test_replay_sees_earlier_requests(spark):
    ps = [product(1)]
    hs = [header(10), header(11)]
    ls = [line(1, 11, 1, qty=2)]
    reqs = [request(1, "insert", 10, 1, 4), request(2, "update", 10, 1, 6), request(3, "delete", 10, 1),
            request(4, "delete", 10, 1), request(5, "delete_order", 11), request(6, "update", 11, 1, 1),
            request(7, "delete_order", 11), request(8, "upsert", 11, 1, 1), request(9, "insert", 10, 1, 5)]
    t = make_tables(spark, products=ps, order_headers=hs, order_lines=ls, line_requests=reqs,
                    inventory=[stock(1, 1, 10)])
    got = rows(maintenance.apply_line_requests(spark, t), "request_id", "outcome")
    assert got == [(1, "accepted"), (2, "updated"), (3, "deleted"), (4, "not_found"), (5, "deleted"),
                   (6, "rejected"), (7, "not_found"), (8, "rejected"), (9, "rejected")]


def test_allocation_second_choice_beats_weaker_first_choice(spark):
    ps = [pupil(1, 9.0), pupil(2, 8.0), pupil(3, 7.0), pupil(4, None)]
    cs = [choice(1, "X", 1), choice(2, "X", 1), choice(2, "Y", 2), choice(3, "Y", 1), choice(4, "Y", 1)]
    t = make_tables(spark, pupils=ps, choices=cs, electives=[elective("X", 1), elective("Y", 1)])
    got = rows(electives.allocate_by_priority(spark, t), "student_id", "subject_id")
    assert got == [(1, "X"), (2, "Y"), (3, None), (4, None)]


def test_allocation_fixture_everyone_first_choice(spark):
    gpas = {159103041: 9.2, 159103036: 8.9, 159103039: 7.9, 159103038: 7.1, 159103040: 5.6, 159103037: 5.2}
    orders = {159103041: "12345", 159103036: "12345", 159103039: "45123", 159103038: "34512",
              159103040: "51234", 159103037: "23451"}
    cs = [choice(s, f"PO149{d}", i + 1) for s, o in orders.items() for i, d in enumerate(o)]
    es = [elective(f"PO149{i}", n) for i, n in zip(range(1, 6), [2, 119, 90, 50, 60])]
    t = make_tables(spark, pupils=[pupil(s, g) for s, g in gpas.items()], choices=cs, electives=es)
    allotted, unallotted, remaining = electives.allocation_result(spark, t)
    assert dict(rows(allotted, "student_id", "subject_id")) == {
        159103041: "PO1491", 159103036: "PO1491", 159103039: "PO1494", 159103038: "PO1493",
        159103040: "PO1495", 159103037: "PO1492"}
    assert unallotted.count() == 0
    assert rows(remaining, "subject_id", "seats_left") == [
        ("PO1491", 0), ("PO1492", 118), ("PO1493", 89), ("PO1494", 49), ("PO1495", 59)]


def test_history_requests_a_b_b_a(spark):
    hist = [{"student_id": 1, "subject_id": "A", "is_valid": True},
            {"student_id": 2, "subject_id": "P", "is_valid": True}, {"student_id": 2, "subject_id": "Q", "is_valid": True}]
    reqs = [{"request_id": i, "student_id": 1, "subject_id": s, "requested_at": TS(2024, 1, i + 1)}
            for i, s in enumerate(["A", "B", "B", "A"], start=1)]
    reqs += [{"request_id": 9, "student_id": 2, "subject_id": "P", "requested_at": TS(2024, 2, 1)},
             {"request_id": 10, "student_id": 3, "subject_id": None, "requested_at": TS(2024, 2, 1)}]
    t = make_tables(spark, allotments=hist, allotment_requests=reqs)
    got = rows(electives.apply_change_requests(spark, t), "student_id", "subject_id", "is_valid")
    assert got == [(1, "A", False), (1, "A", True), (1, "B", False), (2, "P", False), (2, "P", True),
                   (2, "Q", False)]


def test_calendar_weeks(spark):
    years = spark.createDataFrame([(2020,), (2000,), (2021,), (2020,)], "year int")
    cal = {r["date"]: r for r in calendar_attributes(calendar_days(years)).collect()}
    y2020 = [r for d, r in cal.items() if d.year == 2020]
    assert len(y2020) == 366 and sum(r["is_weekend"] for r in y2020) == 104
    jan1 = cal[dt.date(2020, 1, 1)]
    assert (jan1["weekday_name"], jan1["day_of_week"], jan1["week_of_year"]) == ("Wednesday", 4, 1)
    assert cal[dt.date(2020, 1, 5)]["week_of_year"] == 2
    assert (cal[dt.date(2020, 12, 31)]["day_of_year"], cal[dt.date(2020, 12, 31)]["week_of_year"]) == (366, 53)
    assert cal[dt.date(2000, 12, 31)]["week_of_year"] == 54
    assert cal[dt.date(2021, 1, 1)]["week_of_year"] == 1
    assert cal[dt.date(2020, 1, 1)]["month_name"] == "January" and not jan1["is_holiday"]


def test_rollup_fixture_and_empty(spark):
    data = [("Electronics", "Laptop", 1000), ("Electronics", "Phone", 800), ("Electronics", "Tablet", 500),
            ("Clothing", "Shirt", 300), ("Clothing", "Pants", 400), ("Furniture", "Sofa", 1200),
            ("Furniture", "Bed", 900)]
    df = spark.createDataFrame([(c, n, D(v)) for c, n, v in data], "c string, n string, v decimal(10,2)")
    got = [(r["product_category"], r["product_name"], int(r["total_sales"]))
           for r in rollup_report(df, "c", "n", "v").orderBy("sort_pos").collect()]
    assert got == [("Clothing", "Pants", 400), ("Clothing", "Shirt", 300), ("Clothing", "Total", 700),
                   ("Electronics", "Laptop", 1000), ("Electronics", "Phone", 800), ("Electronics", "Tablet", 500),
                   ("Electronics", "Total", 2300), ("Furniture", "Bed", 900), ("Furniture", "Sofa", 1200),
                   ("Furniture", "Total", 2100), ("Total", "Total", 5100)]
    empty = rollup_report(df.limit(0), "c", "n", "v").collect()
    assert [(r["level"], r["product_category"], r["product_name"], r["total_sales"]) for r in empty] == [
        ("total", "Total", "Total", None)]


def test_cascade_delete_counts_repeated_lines(spark):
    hs = [header(1), header(2)]
    ls = [line(1, 1, 1), line(1, 1, 1), line(2, 1, 2), line(3, 2, 1)]
    reqs = [request(1, "delete_order", 1), request(2, "DELETE_ORDER ", 1), request(3, "delete_order", 5)]
    t = make_tables(spark, order_headers=hs, order_lines=ls, line_requests=reqs)
    assert rows(maintenance.cascade_delete(spark, t), "sales_order_id", "lines_deleted") == [(1, 3)]


def test_prime_values_up_to_1000(spark):
    from tillroll.operators.numbers import joined_in_order, prime_values

    df = spark.range(2, 1001).withColumnRenamed("id", "num")
    row = joined_in_order(prime_values(df, "num"), "value").first()
    assert row["values"] == 168
    assert row["joined"].startswith("2&3&5&7&11&") and row["joined"].endswith("&991&997")


def test_multi_fact_totals_fanout(spark):
    ps = [product(1, category="Bikes")]
    ls = [line(1, 1, 1, qty=3), line(2, 1, 1, qty=4), line(2, 1, 1, qty=4)]
    reqs = [request(1, "insert", 1, 1, 1), request(2, "insert", 1, 1, 2), request(3, " insert", 1, 1, 3)]
    t = make_tables(spark, products=ps, order_lines=ls, line_requests=reqs)
    cols = ("total_quantity", "total_revenue", "requests", "requested_quantity")
    assert rows(analytics.multi_fact_totals(spark, t), *cols) == [(7, D("70.0000"), 3, 6)]
    assert rows(analytics.multi_fact_totals(spark, t, fanout=True), *cols) == [(21, D("210.0000"), 6, 12)]


def test_sql_functions_and_views(spark):
    from tillroll.functions.sql import register_sql_functions
    from tillroll.sources.views import register_views

    register_sql_functions(spark)
    got = spark.sql("SELECT format_date_mdy(TIMESTAMP_NTZ '2024-03-07 10:15:00') AS a, "
                    "format_date_ymd(TIMESTAMP_NTZ '2024-03-07 10:15:00') AS b, parent_path('/3/1/') AS c, "
                    "parent_path('/') AS d, sunday_week(DATE '2000-12-31') AS e, "
                    "line_total(3, 1.3333, 0.1) AS f").first()
    assert tuple(got) == ("03/07/2024", "20240307", "/3/", None, 54, D("3.5999"))
    t = make_tables(spark, order_headers=[header(1), header(1), header(2)])
    assert "orders" in register_views(spark, t)
    assert spark.sql("SELECT count(*) FROM orders").first()[0] == 2


def test_insert_output_writes_lines_and_stock_together(spark, tmp_path):
    ps = [product(1, list_price=D("12.5000"))]
    reqs = [request(1, "insert", 10, 1, 4), request(2, "insert", 10, 1, 9), request(3, "insert", 11, 1, 2, price="3")]
    t = make_tables(spark, products=ps, order_lines=[line(50, 9, 1)], inventory=[stock(1, 1, 7), stock(1, 2, 20)],
                    line_requests=reqs)
    out = str(tmp_path / "inserts")
    outcomes = maintenance.insert_order_lines(spark, t, output=out)
    assert rows(outcomes, "request_id", "status") == [(1, "accepted"), (2, "rejected"), (3, "accepted")]
    from tillroll.sources import committed_parts

    run = committed_parts(spark, out)[-1]
    written = spark.read.parquet(f"{run}/order_lines")
    assert rows(written, "line_id", "sales_order_id", "order_qty", "unit_price") == [
        (-4, 11, 2, D("3.0000")), (-2, 10, 4, D("12.5000")), (50, 9, 1, D("10.0000"))]
    assert rows(spark.read.parquet(f"{run}/inventory"), "location_id", "quantity") == [(1, 1), (2, 14)]


def test_forecast_beats_forecasting_nothing_on_a_held_out_month(spark):
    from tests.helpers import data_dir
    from tillroll.plans import forecast

    for scale in ("sf0.01", "sf0.1"):
        bt = forecast.demand_forecast_backtest(spark, data_dir(scale))
        r = bt.agg(F.avg("abs_error").alias("mae"), F.avg(F.col("actual_units").cast("double")).alias("zero")).first()
        assert r["mae"] < 0.9 * r["zero"]
