"""Plain sequential models of the order-dependent jobs, one request at a time.

They are deliberately naive (dicts and loops over collected rows) and only used by the
tests, on small tables, to check the distributed jobs.
"""

from __future__ import annotations


def _norm(a):
    return None if a is None else a.strip().lower()


def replay_line_requests(requests, lines, headers, inventory, products):
    """Outcome per request_id for the mixed request replay."""
    lines = {r["line_id"]: dict(r) for r in lines}
    headers = {r["sales_order_id"] for r in headers}
    inv = [dict(r) for r in inventory]
    prods = {r["product_id"]: r for r in products}
    seen = set()
    out = {}
    for r in sorted(requests, key=lambda x: x["request_id"]):
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        action, o, p, q = _norm(r["action"]), r["sales_order_id"], r["product_id"], r["quantity"]
        if action == "insert":
            stock = [i["quantity"] for i in inv if i["product_id"] == p and i["quantity"] is not None]
            s = min(stock) if stock else None
            if p in prods and q is not None and q > 0 and s is not None and s >= q:
                for i in inv:
                    if i["product_id"] == p and i["quantity"] is not None:
                        i["quantity"] -= q
                new_id = max(lines, default=0) + 10**12 + r["request_id"]
                price = r["unit_price"] if r["unit_price"] is not None else prods[p]["list_price"]
                disc = r["discount"] if r["discount"] is not None else 0
                lines[new_id] = {"line_id": new_id, "sales_order_id": o, "product_id": p, "order_qty": q,
                                 "unit_price": price, "unit_price_discount": disc}
                out[r["request_id"]] = "accepted"
            else:
                out[r["request_id"]] = "rejected"
        elif action == "update":
            target = [x for x in lines.values() if x["sales_order_id"] == o and x["product_id"] == p]
            if not target:
                out[r["request_id"]] = "rejected"
                continue
            old = min(x["order_qty"] for x in target)
            new = q if q is not None else old
            for x in target:
                if q is not None:
                    x["order_qty"] = q
                if r["unit_price"] is not None:
                    x["unit_price"] = r["unit_price"]
                if r["discount"] is not None:
                    x["unit_price_discount"] = r["discount"]
            for i in inv:
                if i["product_id"] == p and i["quantity"] is not None:
                    i["quantity"] += old - new
            out[r["request_id"]] = "updated"
        elif action == "delete":
            target = [k for k, x in lines.items() if x["sales_order_id"] == o and x["product_id"] == p]
            for k in target:
                del lines[k]
            out[r["request_id"]] = "deleted" if target else "not_found"
        elif action == "delete_order":
            if o in headers:
                headers.discard(o)
                for k in [k for k, x in lines.items() if x["sales_order_id"] == o]:
                    del lines[k]
                out[r["request_id"]] = "deleted"
            else:
                out[r["request_id"]] = "not_found"
        else:
            out[r["request_id"]] = "rejected"
    return out, lines, headers, inv


def allocate_serially(pupils, choices, electives):
    """student_id -> subject_id (None if unallotted), serving students one at a time."""
    seats = {e["subject_id"]: e["remaining_seats"] for e in electives}
    known = {p["student_id"] for p in pupils}
    prefs: dict = {}
    for c in {(c["student_id"], c["subject_id"], c["preference"]) for c in choices}:
        if c[0] in known and c[1] in seats:
            prefs.setdefault(c[0], []).append((c[2], c[1]))
    order = sorted(pupils, key=lambda p: (p["gpa"] is None, -(p["gpa"] or 0.0), p["student_id"]))
    result = {}
    for p in order:
        sid = p["student_id"]
        result[sid] = None
        for _, subject in sorted(prefs.get(sid, [])):
            if seats[subject] > 0:
                seats[subject] -= 1
                result[sid] = subject
                break
    return result


def apply_history(history, requests):
    """History rows (student_id, subject_id, is_valid) after applying requests one at a time."""
    rows = [dict(r) for r in history]
    seen = set()
    for r in sorted(requests, key=lambda x: x["request_id"]):
        if r["request_id"] in seen or r["subject_id"] is None:
            seen.add(r["request_id"])
            continue
        seen.add(r["request_id"])
        s, x = r["student_id"], r["subject_id"]
        current = [row for row in rows if row["student_id"] == s and row["is_valid"]]
        if not current:
            rows.append({"student_id": s, "subject_id": x, "is_valid": True})
        elif any(row["subject_id"] != x for row in current):
            for row in current:
                row["is_valid"] = False
            rows.append({"student_id": s, "subject_id": x, "is_valid": True})
    return rows
