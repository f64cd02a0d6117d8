"""Order-dependent jobs against plain sequential models, on random small inputs."""

import random
from collections import Counter

import pytest

from tests.sequential_models import allocate_serially, apply_history, replay_line_requests
from tests.tables import TS, choice, elective, header, line, make_tables, product, pupil, request, stock
from tillroll.operators import admission, allocation, replay
from tillroll.operators.admission import admit_in_order
from tillroll.operators.replay import replay_requests
from tillroll.plans import electives, maintenance

SEEDS = [1, 2, 3]


def _sequential_admission(reqs, balances, null_passes):
    bal = dict(balances)
    out = {}
    for key, seq, qty, valid in sorted(reqs, key=lambda r: r[1]):
        ok = valid and qty is not None and qty > 0
        b = bal.get(key)
        if not ok:
            out[seq] = (False, None)
        elif b is None:
            out[seq] = (null_passes, None)
        elif b >= qty:
            bal[key] = b - qty
            out[seq] = (True, b - qty)
        else:
            out[seq] = (False, None)
    return out


@pytest.mark.parametrize("seed", SEEDS)
@pytest.mark.parametrize("null_passes", [False, True])
def test_admission_matches_sequential(spark, seed, null_passes):
    rnd = random.Random(seed)
    keys = list(range(6))
    balances = [(k, rnd.choice([None, 0, 5, 20, 200])) for k in keys]
    reqs = [(rnd.choice(keys + [None]), s, rnd.choice([None, -1, 0, 1, 3, 7, 15]), rnd.random() > 0.1)
            for s in rnd.sample(range(1000), 120)]
    req_df = spark.createDataFrame(reqs, "key long, seq long, qty long, valid boolean")
    bal_df = spark.createDataFrame(balances, "key long, start long")
    got = {r["seq"]: (r["accepted"], r["remaining"])
           for r in admit_in_order(req_df.repartition(5), bal_df, null_passes).collect()}
    assert got == _sequential_admission(reqs, balances, null_passes)


@pytest.mark.parametrize("seed", SEEDS)
def test_replay_matches_sequential(spark, seed):
    rnd = random.Random(seed)
    orders, prods = list(range(1, 9)), list(range(1, 5))
    ps = [product(p) for p in prods[:-1]]
    hs = [header(o) for o in orders[:-1]]
    ls = [line(i, rnd.choice(orders), rnd.choice(prods), qty=rnd.randint(1, 5)) for i in range(1, 25)]
    ls += ls[:3]
    inv = [stock(p, loc, rnd.choice([None, 3, 10, 30])) for p in prods for loc in (1, 2)]
    actions = ["insert", " Insert", "update", "UPDATE ", "delete", "delete_order", "upsert"]
    reqs = []
    for rid in rnd.sample(range(1, 500), 90):
        action = rnd.choice(actions)
        pid = None if action.strip() == "delete_order" else rnd.choice(prods)
        reqs.append(request(rid, action, rnd.choice(orders), pid, rnd.choice([None, 0, 1, 2, 4, 9]),
                            rnd.choice([None, "7.5"]), rnd.choice([None, "0.10"])))
    reqs += reqs[:5]
    t = make_tables(spark, products=ps, order_headers=hs, order_lines=ls, inventory=inv, line_requests=reqs)
    got = {r["request_id"]: r["outcome"] for r in maintenance.apply_line_requests(spark, t).collect()}
    want, want_lines, want_headers, want_inv = replay_line_requests(
        reqs, [dict(x) for x in {x["line_id"]: x for x in ls}.values()], hs, inv, ps)
    assert got == want
    lines, headers, inventory, _ = replay_requests(t.requests(), t.lines(), t.orders(), t.inventory, t.products)
    shape = ("sales_order_id", "product_id", "order_qty", "unit_price", "unit_price_discount")
    assert Counter(tuple(r[c] for c in shape) for r in lines.collect()) == Counter(
        tuple(x[c] for c in shape) for x in want_lines.values())
    assert {r[0] for r in headers.select("sales_order_id").collect()} == set(want_headers)
    assert Counter((r["product_id"], r["location_id"], r["quantity"]) for r in inventory.collect()) == Counter(
        (i["product_id"], i["location_id"], i["quantity"]) for i in want_inv)


@pytest.mark.parametrize("seed", SEEDS)
def test_chunked_replay_resumes_after_a_stop(spark, seed, monkeypatch, tmp_path):
    rnd = random.Random(seed)
    ps = [product(p) for p in (1, 2)]
    hs = [header(o) for o in (1, 2, 3)]
    ls = [line(i, rnd.choice([1, 2, 3]), rnd.choice([1, 2]), qty=rnd.randint(1, 4)) for i in range(1, 12)]
    reqs = [request(rid, rnd.choice(["insert", "update", "delete", "delete_order"]), rnd.choice([1, 2, 3, 4]),
                    rnd.choice([1, 2]), rnd.choice([None, 1, 3])) for rid in range(1, 41)]
    reqs = [dict(r, product_id=None) if r["action"] == "delete_order" else r for r in reqs]
    t = make_tables(spark, products=ps, order_headers=hs, order_lines=ls, line_requests=reqs,
                    inventory=[stock(1, 1, 8), stock(2, 1, 5)])
    out = str(tmp_path / "nightly")
    calls = {"n": 0}
    real = maintenance.replay_requests

    def stop_on_third_chunk(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("stopped")  # simulated crash between chunks
        return real(*args, **kwargs)

    monkeypatch.setattr(maintenance, "replay_requests", stop_on_third_chunk)
    with pytest.raises(RuntimeError):
        maintenance.apply_line_requests(spark, t, output=out, chunk=10)
    monkeypatch.setattr(maintenance, "replay_requests", real)
    resumed = maintenance.apply_line_requests(spark, t, output=out, chunk=10)
    ids = [r["request_id"] for r in resumed.collect()]
    assert sorted(ids) == list(range(1, 41))
    whole = {r["request_id"]: r["outcome"] for r in maintenance.apply_line_requests(spark, t).collect()}
    assert {r["request_id"]: r["outcome"] for r in resumed.collect()} == whole
    final = maintenance.apply_line_requests_tables(spark, out)
    lines, headers, inventory, _ = replay_requests(t.requests(), t.lines(), t.orders(), t.inventory, t.products)
    assert Counter(tuple(r[1:4]) for r in final["order_lines"].collect()) == Counter(
        tuple(r[1:4]) for r in lines.collect())
    assert sorted(final["inventory"].select("quantity").collect()) == sorted(inventory.select("quantity").collect())


def test_second_night_takes_new_orders_and_requests(spark, tmp_path):
    """Lines deleted or changed on the first night stay so; new ones can be updated at once."""
    out = str(tmp_path / "nightly")
    common = {"products": [product(1)], "inventory": [stock(1, 1, 8)]}
    headers, lines = [header(1), header(2)], [line(1, 1, 1, qty=2), line(2, 2, 1, qty=1)]
    first = [request(1, "delete", 1, 1), request(2, "update", 2, 1, 3), request(3, "merge", 2, 1)]
    maintenance.apply_line_requests(spark, make_tables(
        spark, order_headers=headers, order_lines=lines, line_requests=first, **common), output=out)
    second = first + [request(4, "update", 3, 1, 2), request(5, "split", 3, 1), request(6, "delete", 1, 1)]
    outcomes = maintenance.apply_line_requests(spark, make_tables(
        spark, order_headers=headers + [header(3)], order_lines=lines + [line(3, 3, 1, qty=1)], line_requests=second,
        **common), output=out)
    assert {r["request_id"]: r["outcome"] for r in outcomes.collect()} == {
        1: "deleted", 2: "updated", 3: "rejected", 4: "updated", 5: "rejected", 6: "not_found"}
    final = maintenance.apply_line_requests_tables(spark, out)
    assert {(r["line_id"], r["order_qty"]) for r in final["order_lines"].collect()} == {(2, 3), (3, 2)}
    assert {r["sales_order_id"] for r in final["order_headers"].collect()} == {1, 2, 3}
    assert {r["request_id"] for r in maintenance.quarantined_requests(spark, out).collect()} == {3, 5}


def test_second_night_takes_new_stock_and_keeps_line_ids_apart(spark, tmp_path):
    """A line inserted on the first night keeps its id for itself; a product stocked since can be ordered."""
    out = str(tmp_path / "nightly")
    common = {"products": [product(1), product(2)], "order_headers": [header(1)]}
    lines, places = [line(1, 1, 1, qty=2)], [stock(1, 1, 8)]
    first = [request(1, "insert", 1, 1, 3), request(2, "insert", 1, 2, 1)]
    maintenance.apply_line_requests(spark, make_tables(
        spark, order_lines=lines, inventory=places, line_requests=first, **common), output=out)
    outcomes = maintenance.apply_line_requests(spark, make_tables(
        spark, order_lines=lines + [line(2, 1, 1, qty=7), line(3, 1, 1, qty=9)], inventory=places + [stock(2, 1, 5)],
        line_requests=first + [request(3, "insert", 1, 2, 4)], **common), output=out)
    assert {r["request_id"]: r["outcome"] for r in outcomes.collect()} == {1: "accepted", 2: "rejected", 3: "accepted"}
    final = maintenance.apply_line_requests_tables(spark, out)
    found = final["order_lines"].collect()
    assert len({r["line_id"] for r in found}) == len(found) == 5
    assert sorted(r["order_qty"] for r in found) == [2, 3, 4, 7, 9]
    assert {(r["product_id"], r["quantity"]) for r in final["inventory"].collect()} == {(1, 5), (2, 1)}


@pytest.mark.parametrize("seed", SEEDS)
def test_allocation_matches_serial(spark, seed):
    rnd = random.Random(seed)
    subjects = [f"S{i}" for i in range(5)]
    ps = [pupil(i, rnd.choice([None, 6.0, 7.5, 7.5, 8.0, 9.1])) for i in range(1, 61)]
    cs = []
    for p in ps:
        for pref, s in enumerate(rnd.sample(subjects + ["UNKNOWN"], rnd.randint(0, 4)), start=1):
            cs.append(choice(p["student_id"], s, pref))
    cs += cs[:4] + [choice(999, "S1", 1)]
    es = [elective(s, rnd.choice([0, 1, 2, 5, 9])) for s in subjects]
    t = make_tables(spark, pupils=ps, choices=cs, electives=es)
    got = {r["student_id"]: r["subject_id"] for r in electives.allocate_by_priority(spark, t).collect()}
    assert got == allocate_serially(ps, cs, es)
    allotted, _, remaining = electives.allocation_result(spark, t)
    used = Counter(r["subject_id"] for r in allotted.collect())
    assert all(used[e["subject_id"]] <= max(e["remaining_seats"], 0) for e in es)


def test_later_rounds_carry_displaced_applicants_only(spark, monkeypatch):
    """All made-up pupils want the same subjects in the same order, so each round fills one."""
    subjects = [f"S{i}" for i in range(6)]
    ps = [pupil(i, 8.0 if i % 3 else 9.0) for i in range(60)]
    cs = [choice(p["student_id"], s, n) for p in ps for n, s in enumerate(subjects)]
    es = [elective(s, 7) for s in subjects]
    rounds, real = [], allocation.stored

    def counted(df, purpose):
        table = real(df, purpose)
        rounds.append((purpose, table.count()))
        return table

    monkeypatch.setattr(allocation, "stored", counted)
    monkeypatch.setattr(allocation, "MERGED_ROUNDS", 3)
    t = make_tables(spark, pupils=ps, choices=cs, electives=es)
    got = {r["student_id"]: r["subject_id"] for r in electives.allocate_by_priority(spark, t).collect()}
    assert got == allocate_serially(ps, cs, es)
    asked = [n for purpose, n in rounds if purpose == "asking"]
    assert asked == [60, 53, 46, 39, 32, 25, 0]


@pytest.mark.parametrize("seed", SEEDS)
def test_history_matches_sequential(spark, seed):
    rnd = random.Random(seed)
    subjects = ["A", "B", "C"]
    hist = [{"student_id": rnd.randint(1, 6), "subject_id": rnd.choice(subjects), "is_valid": rnd.random() < 0.6}
            for _ in range(15)]
    reqs = [{"request_id": rid, "student_id": rnd.randint(1, 8), "subject_id": rnd.choice(subjects + [None]),
             "requested_at": TS(2024, 1, 1)} for rid in rnd.sample(range(1, 400), 40)]
    reqs += reqs[:3]
    t = make_tables(spark, allotments=hist, allotment_requests=reqs)
    got = Counter(tuple(r) for r in electives.apply_change_requests(spark, t).collect())
    want = Counter((r["student_id"], r["subject_id"], r["is_valid"]) for r in apply_history(hist, reqs))
    assert got == want


def test_admission_hot_key_across_batches(spark):
    rnd = random.Random(11)
    reqs = [(7, s, rnd.choice([1, 2, 3, 50, 400]), rnd.random() > 0.02) for s in range(20000)]
    reqs += [(8, 20000 + s, 1, True) for s in range(10)]
    balances = [(7, 9000), (8, 3)]
    req_df = spark.createDataFrame(reqs, "key long, seq long, qty long, valid boolean")
    bal_df = spark.createDataFrame(balances, "key long, start long")
    got = {r["seq"]: (r["accepted"], r["remaining"]) for r in admit_in_order(req_df, bal_df).collect()}
    assert got == _sequential_admission(reqs, balances, False)


@pytest.fixture
def many_blocks(spark):
    """Keep small partitions apart, so that one key's requests spread over several."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "24"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("seed", SEEDS)
def test_keys_spread_over_blocks_match_sequential(spark, seed, many_blocks):
    rnd = random.Random(seed)
    reqs = [(rnd.choice([1, 1, 1, 2, 3, 4]), s, rnd.choice([None, 0, 1, 2, 5, 9, 40, 300]), rnd.random() > 0.05)
            for s in rnd.sample(range(5000), 900)]
    balances = [(1, rnd.choice([150, 2000, 10**6])), (2, 7), (3, None), (4, 0)]
    req_df = spark.createDataFrame(reqs, "key long, seq long, qty long, valid boolean")
    bal_df = spark.createDataFrame(balances, "key long, start long")
    got = {r["seq"]: (r["accepted"], r["remaining"]) for r in admit_in_order(req_df, bal_df).collect()}
    assert got == _sequential_admission(reqs, balances, False)


def test_rounds_follow_the_bits_of_the_balance(spark, many_blocks, monkeypatch):
    # Small requests alternate with ones that no longer fit after the first.
    reqs = [(1, s, 1 if s % 2 else 60, True) for s in range(400)]
    rounds = []
    real = admission._decide
    monkeypatch.setattr(admission, "_decide", lambda starts: rounds.append(1) or real(starts))
    got = {r["seq"]: (r["accepted"], r["remaining"]) for r in admit_in_order(
        spark.createDataFrame(reqs, "key long, seq long, qty long, valid boolean"),
        spark.createDataFrame([(1, 100)], "key long, start long")).collect()}
    assert got == _sequential_admission(reqs, [(1, 100)], False)
    assert len(rounds) <= (100).bit_length() + 1


@pytest.mark.parametrize("seed", SEEDS)
def test_mixed_requests_of_one_product_spread_over_blocks(spark, seed, many_blocks, monkeypatch):
    """Updates give stock back, so later inserts fit again; nearly all requests name one product."""
    rnd = random.Random(seed)
    orders = list(range(1, 40))
    ls = [line(i, rnd.choice(orders), rnd.choice([1, 1, 2]), qty=rnd.randint(1, 9)) for i in range(1, 90)]
    reqs = [request(rid, rnd.choice(["insert", "insert", "update", "update", "delete", "delete_order"]), rnd.choice(orders),
                    rnd.choice([1] * 9 + [2]), rnd.choice([None, 1, 2, 5, 12])) for rid in rnd.sample(range(1, 5000), 1200)]
    reqs = [dict(r, product_id=None) if r["action"] == "delete_order" else r for r in reqs]
    hs, ps, inv = [header(o) for o in orders], [product(1), product(2)], [stock(1, 1, rnd.choice([6, 300])), stock(2, 1, 9)]
    t = make_tables(spark, products=ps, order_headers=hs, order_lines=ls, inventory=inv, line_requests=reqs)
    scans, real = [], replay._decide
    monkeypatch.setattr(replay, "_decide", lambda starts: scans.append(len(starts)) or real(starts))
    got = {r["request_id"]: r["outcome"] for r in maintenance.apply_line_requests(spark, t).collect()}
    assert got == replay_line_requests(reqs, ls, hs, inv, ps)[0]
    assert scans[1] > 10 and len(scans) <= max(scans) + 1


@pytest.mark.parametrize("seed", SEEDS)
def test_repeating_the_last_request_changes_nothing(spark, seed):
    rnd = random.Random(seed)
    hist = [{"student_id": s, "subject_id": rnd.choice("ABC"), "is_valid": True} for s in range(1, 6)]
    reqs = [{"request_id": rid, "student_id": rnd.randint(1, 5), "subject_id": rnd.choice("ABC"),
             "requested_at": TS(2024, 1, 1)} for rid in range(1, 30)]
    once = make_tables(spark, allotments=hist, allotment_requests=reqs)
    last = dict(reqs[-1], request_id=1000)
    again = make_tables(spark, allotments=hist, allotment_requests=reqs + [last])
    first = Counter(tuple(r) for r in electives.apply_change_requests(spark, once).collect())
    second = Counter(tuple(r) for r in electives.apply_change_requests(spark, again).collect())
    assert first == second
