"""Repaired conversations against a plain search, on made-up chat turns."""

import hashlib
import itertools
import random

from tillroll.llm import conversation_repair as cr


def plain_search(codes):
    """Least cost and audit, row by row, keeping the best way to each last row."""
    def with_inserts(best):
        for _ in range(4):
            for last, (cost, audit) in list(best.items()):
                option = (cost + cr.INSERT, audit + "I")
                best[cr.NEXT[last]] = min(best.get(cr.NEXT[last], option), option)
        return best

    best = with_inserts({cr.NOTHING: (0, "")})
    for code in codes:
        after = {}
        for last, (cost, audit) in best.items():
            for before, role, price, edit in cr.moves(code):
                if before == last:
                    option = (cost + price, audit + edit)
                    after[role] = min(after.get(role, option), option)
        best = with_inserts(after)
    return min(best[last] for last in (cr.NOTHING, cr.ASSISTANT) if last in best)


def test_the_cheapest_edits_are_found():
    rng = random.Random(0)
    short = ["".join(codes) for size in range(4) for codes in itertools.product("uasoUAS-", repeat=size)]
    longer = ["".join(rng.choice("uauauasoUAO-") for _ in range(rng.randrange(5, 60))) for _ in range(500)]
    for codes in short + longer:
        assert cr.cheapest_edits(codes) == plain_search(codes), codes


def test_a_very_long_conversation():
    cost, audit = cr.cheapest_edits("ua" * 20_000 + "u")
    assert (cost, audit) == (3, "K" * 40_001 + "I")


def repaired(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")
    diagnosis = cr.diagnose(table)
    lines = cr.repair(table, diagnosis)
    return ({r["conv_id"]: r for r in diagnosis.collect()}, sorted(map(tuple, lines.collect())),
            dict(map(tuple, cr.conversation_digests(lines).collect())))


def test_faults_edits_and_rows(spark):
    """Made-up turns; the last column only clashes with a name used inside."""
    rows = [
        (1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hello?", ""), (1, 2, "user", "Hello?", ""), (1, 5, "assistant", "Hi", ""),
        (2, 0, "user", " \n", ""), (2, None, "user", None, ""),
        (3, 4, None, "No role.", ""), (3, 5, "user", "Yes. ", ""),
        (4, None, "assistant", "A.", ""), (4, None, "assistant", "B.", ""),
    ]
    found, lines, digests = repaired(spark, rows)
    facts = lambda i: [found[i][name] for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")]
    assert facts(1) == [2, 0, 1, 1, 1, 7, "KKDK"]
    assert facts(2) == [0, 2, 0, 0, 1, 8, "DD"]
    assert facts(3) == [0, 0, 0, 0, 1, 6, "RR"]
    assert facts(4) == [0, 0, 0, 0, 1, 3, "RK"]
    assert [row for row in lines if row[0] in (1, 3)] == [
        (1, 1, "K", "system", "Be kind."), (1, 2, "K", "user", "Hello?"), (1, 3, "K", "assistant", "Hi"),
        (3, 1, "R", "user", "No role."), (3, 2, "R", "assistant", "Yes. ")]
    assert digests[1] == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi").hexdigest() and 2 not in digests


def test_an_empty_table(spark):
    assert repaired(spark, []) == ({}, [], {})
