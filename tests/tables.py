"""Build small retailer tables with the declared schemas, for tests.

Every product, order, person and request built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.sources import TABLES, Tables, schema_of

D = Decimal
TS = dt.datetime


def make_tables(spark, **rows) -> Tables:
    """Tables from lists of dicts (missing columns are null, missing tables empty)."""
    frames = {}
    for name in TABLES:
        schema = schema_of(name)
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables(spark, frames)


def product(pid, name="Widget", **kw):
    base = {"product_id": pid, "product_number": f"P{pid}", "name": name, "list_price": D("10.0000"),
            "standard_cost": D("5.0000"), "sell_start_date": TS(2019, 1, 1), "safety_stock_level": 1,
            "reorder_point": 0, "vendors": [], "modified_at": TS(2020, 1, 1)}
    base.update(kw)
    return base


def header(oid, customer=1, day=TS(2021, 5, 1), total="100", **kw):
    base = {"sales_order_id": oid, "order_date": day, "due_date": day, "status": 5, "online_order": True,
            "customer_id": customer, "ship_method": "GROUND", "tax_amt": D("0"), "freight": D("1"),
            "total_due": D(total), "modified_at": day}
    base.update(kw)
    return base


def line(lid, oid, pid, qty=1, price="10", discount="0", **kw):
    base = {"line_id": lid, "sales_order_id": oid, "product_id": pid, "order_qty": qty, "unit_price": D(price),
            "unit_price_discount": D(discount), "special_offer_id": 1, "modified_at": TS(2021, 5, 1)}
    base.update(kw)
    return base


def request(rid, action, oid, pid=None, qty=None, price=None, discount=None):
    return {"request_id": rid, "requested_at": TS(2022, 1, 1) + dt.timedelta(minutes=rid), "action": action,
            "sales_order_id": oid, "product_id": pid, "quantity": qty,
            "unit_price": None if price is None else D(price), "discount": None if discount is None else D(discount)}


def stock(pid, loc, qty):
    return {"product_id": pid, "location_id": loc, "shelf": "A", "bin": 1, "quantity": qty,
            "modified_at": TS(2020, 1, 1)}


def staff(eid, node, first="F", last="L", hired=dt.date(2020, 1, 1), sales=False):
    return {"employee_id": eid, "first_name": first, "last_name": last, "job_title": "Clerk", "org_node": node,
            "hire_date": hired, "is_sales_person": sales, "current_flag": True}


def pupil(sid, gpa, name=None, branch="CSE"):
    return {"student_id": sid, "student_name": name or f"S{sid}", "gpa": gpa, "branch": branch, "section": "A",
            "enrolled_on": dt.date(2020, 1, 1)}


def choice(sid, subject, pref):
    return {"student_id": sid, "subject_id": subject, "preference": pref, "submitted_at": TS(2020, 1, 1)}


def elective(subject, seats):
    return {"subject_id": subject, "subject_name": subject, "max_seats": seats, "remaining_seats": seats}
