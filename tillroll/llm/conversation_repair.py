"""Mend conversations so that user and assistant take turns, with as few edits as possible.

Every edit has a price. Rows and roles span a lattice whose paths are the possible repairs;
Dijkstra's search runs from both of its ends at once and finds the cheapest one. The search
sees one letter for each row. Texts are never gathered: they are streamed past the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The role that a new or changed row takes after each kind of last row.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Where an unchanged row may follow, and what it leaves as the last row.
KEPT = {"s": {NOTHING: SYSTEM}, "u": dict.fromkeys((NOTHING, SYSTEM, ASSISTANT), USER), "a": {USER: ASSISTANT}}

# Spark puts null turns first.
ORDER = ("turn", "role", "digest")


@lru_cache(maxsize=64)
def moves(code: str) -> list[tuple[int, int, int, str]]:
    """Edits of one row as (last row before, last row after, cost, initial of the edit).

    ``code`` is the initial of the row's role, upper case if its text is truncated, or ``-``
    for a row that must be deleted. The empty code stands for an inserted row.
    """
    if not code:
        return [(last, role, INSERT, "I") for last, role in NEXT.items()]
    found = [(last, last, DELETE, "D") for last in NEXT]
    if code != "-":
        extra = TRUNCATED if code.isupper() else 0
        found += [(last, role, extra, "K") for last, role in KEPT.get(code.lower(), {}).items()]
        found += [(last, role, REROLE + extra, "R") for last, role in NEXT.items()]
    return found


def steps(codes: str, place: tuple[int, int], back: bool) -> Iterator[tuple[tuple[int, int], int, str]]:
    """Neighbours of a place (rows done, last row) in the lattice, with cost and edit."""
    row, last = place
    here, there = (1, 0) if back else (0, 1)
    for move in moves(""):
        if move[here] == last:
            yield (row, move[there]), move[2], move[3]
    if back and row > 0 or not back and row < len(codes):
        for move in moves(codes[row - back]):
            if move[here] == last:
                yield (row - 1 if back else row + 1, move[there]), move[2], move[3]


@lru_cache(maxsize=10_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Least cost of a repair, and the initials of its edits, the least in ASCII order if several cost the same."""
    ends = [[(0, NOTHING)], [(len(codes), NOTHING), (len(codes), ASSISTANT)]]
    costs = [dict.fromkeys(places, 0) for places in ends]
    heaps = [[(0, place) for place in places] for places in ends]
    settled, best = [], 0 if not codes else float("inf")
    # Go on while a crossing may still cost as little as the best one: all cheapest paths are needed.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = heaps[1][0][0] < heaps[0][0][0]
        cost, place = heappop(heaps[back])
        known, others = costs[back], costs[not back]
        if cost > known[place]:
            continue
        if not back:
            settled.append(place)
        for after, price, _ in steps(codes, place, back):
            if cost + price < known.get(after, float("inf")):
                known[after] = cost + price
                heappush(heaps[back], (cost + price, after))
                best = min(best, cost + price + others.get(after, float("inf")))
    # What is left to pay from each place on a cheapest path: known behind the crossings, passed on before them.
    left = costs[1]
    for place in reversed(settled):
        rest = best - costs[0][place]
        if any(left.get(after) == rest - price for after, price, _ in steps(codes, place, False)):
            left[place] = rest
    place, edits = (0, NOTHING), []
    while place[0] < len(codes) or left[place]:
        edit, place = min((edit, after) for after, price, edit in steps(codes, place, False)
                          if left.get(after) == left[place] - price)
        edits.append(edit)
    return best, "".join(edits)


def has_text(text: Column) -> Column:
    """Whether a text has a character other than white space of ASCII."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def diagnose(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and ``cost`` and ``audit`` of its cheapest repair.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. Rows are taken by turn,
    null turns first, then by role and by a digest of the text. Columns: ``gaps``, turns missing
    between the first and the last; ``blank``, ``duplicate`` and ``truncated``, rows by their first
    fault; ``illegal``, neighbouring rows whose roles may not follow each other; ``audit``, the
    initials of the edits (Keep, Rerole, Delete, Insert) in order.

    Null texts are blank and a null role counts as an empty one. Repeated rows are duplicates.
    A conversation's row takes some tens of bytes here however long its text is.
    """
    rows = ordered_columns(rows)
    seen = Window.partitionBy("conv_id").orderBy(*ORDER)
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(*ORDER)
    initial, before = F.substring("role", 1, 1), F.lag(F.substring("role", 1, 1)).over(seen)
    pair, last_turn = F.concat(before, initial), F.lag("turn").over(seen)
    marked = rows.select(
        "conv_id", "turn", "role", "digest", ~has_text(F.col("text")) | F.col("text").isNull(),
        ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).toDF("conv_id", "turn", "role", "digest", "is_blank", "is_open")
    judged = marked.select(
        "conv_id", "turn", F.row_number().over(seen).alias("position"), initial.alias("initial"), "is_blank", "is_open",
        (F.row_number().over(same) > 1).alias("is_repeat"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("is_illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(last_turn)).alias("is_new_turn"))
    blank, repeat = F.col("is_blank"), ~F.col("is_blank") & F.col("is_repeat")
    cut = ~F.col("is_blank") & ~F.col("is_repeat") & F.col("is_open")
    known = F.when(F.col("initial").isin(*KEPT), F.col("initial")).otherwise("o")
    code = F.when(blank | repeat, "-").when(cut, F.upper(known)).otherwise(known)

    @F.pandas_udf("cost long, audit string")
    def plan(codes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cheapest_edits(c) for c in codes], columns=["cost", "audit"])

    found = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("is_new_turn"), F.lit(0)).cast("long").alias("gaps"),
        F.count_if(blank).alias("blank"), F.count_if(repeat).alias("duplicate"), F.count_if(cut).alias("truncated"),
        F.count_if("is_illegal").alias("illegal"), F.array_sort(F.collect_list(F.struct("position", code.alias("code")))).alias("codes"))
    planned = plan(F.array_join("codes.code", ""))
    return found.withColumn("plan", planned).select(*found.columns[:-1], "plan.*")


def ordered_columns(rows: DataFrame) -> DataFrame:
    """The columns of a conversation's rows, with a digest that tells texts apart."""
    return rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "text",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))


def repair(rows: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """The rows of the repaired conversations: conv_id, position, edit, role, text.

    ``diagnosis`` is the result of ``diagnose(rows)``. Inserted rows have an empty text. One task
    reads a conversation's rows in order and holds one of them at a time.
    """
    audits = diagnosis.select("conv_id", F.lit(True).alias("leads"), F.col("audit").alias("text"))
    stream = (ordered_columns(rows).withColumn("leads", F.lit(False)).unionByName(audits, allowMissingColumns=True)
              .repartition("conv_id").sortWithinPartitions("conv_id", F.desc("leads"), *ORDER))
    return stream.select("conv_id", "leads", "role", "text").mapInPandas(
        edited, "conv_id long, position long, edit string, role string, text string")


def edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply edits to rows in order; the edits of a conversation come before its rows."""
    edits, at, position, last = "", 0, 0, NOTHING
    for batch in batches:
        out = []

        def put(conv_id, edit, role, text):
            nonlocal position, last
            new = NEXT[last]
            last = KEPT[role[0]][last] if edit == "K" else new
            position += 1
            out.append((conv_id, position, edit, role if edit == "K" else "user" if new == USER else "assistant", text))

        for conv_id, leads, role, text in zip(batch["conv_id"], batch["leads"], batch["role"], batch["text"]):
            if leads:
                edits, at, position, last = text, 0, 0, NOTHING
            else:
                if edits[at] != "D":
                    put(conv_id, edits[at], role, text)
                at += 1
            while at < len(edits) and edits[at] == "I":
                put(conv_id, "I", None, "")
                at += 1
        yield pd.DataFrame(out, columns=["conv_id", "position", "edit", "role", "text"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines, in hexadecimal."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            out = []
            for conv_id, line in zip(batch["conv_id"], batch["line"]):
                if digest is None or conv_id != current:
                    if digest is not None:
                        out.append((current, digest.hexdigest()))
                    current, digest = conv_id, sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pd.DataFrame(out, columns=["conv_id", "sha256"])
        if digest is not None:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "sha256"])

    lines = repaired.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInPandas(hashed, "conv_id long, sha256 string")
