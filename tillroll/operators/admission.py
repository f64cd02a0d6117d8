"""Ordered admission of requests against a running balance (stock, seats).

Requests for one key are decided in sequence order: a request is accepted when the
balance covers its quantity, and only accepted requests consume. A running sum cannot
express this, because a rejected request uses nothing (stock 10, requests 7, 5, 3:
accept, reject, accept).

Plan:

* Requests failing their own checks, and requests against an unknown balance, are
  decided row by row with no state.
* All others are range-partitioned by (key, sequence), so a key with many requests is
  spread over several partitions, called its blocks. Each block is scanned in order from
  the balance at its start, with memory for one Arrow batch, all blocks at once.
* The balance at the start of a key's later blocks comes from summaries of its blocks.
  While a balance lies in the band from 2^k up to 2^(k+1), every request below 2^k is
  accepted, and accepting one from the band itself makes the balance leave it. A block's
  sums per band therefore tell whether the balance stays in its band, and what is left.
  Only a block where it leaves the band is scanned ahead of the others. That happens at
  most once per band, so the rounds are bounded by the bits of the largest balance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

_WINDOW = 4096


def _decide_run(q: np.ndarray, balance: int, accepted: np.ndarray, remaining: np.ndarray) -> int:
    """Decide one key's requests ``q`` (in order) from ``balance``; return what is left of it.

    Vectorised: requests above the balance are skipped with a mask, and a run of
    requests whose running total fits is accepted at once with a cumulative sum. Each
    step either accepts at least one request or moves past a window of rejections, so
    the work is linear in the requests plus a window per accepted run.
    """
    i, m = 0, len(q)
    while i < m:
        window = q[i:i + _WINDOW]
        fits = np.flatnonzero(window <= balance)
        if fits.size == 0:
            i += len(window)
            continue
        i += int(fits[0])
        totals = np.cumsum(q[i:i + _WINDOW])
        taken = int(np.searchsorted(totals, balance, side="right"))
        accepted[i:i + taken] = True
        remaining[i:i + taken] = balance - totals[:taken]
        balance -= totals[taken - 1]
        i += taken
    return balance


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[tuple[int, int]]]]:
    """Each batch with the edges of its runs of equal keys."""
    for batch in batches:
        keys = batch["key"].to_numpy()
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)]).tolist()
        yield batch, list(zip(heads, heads[1:] + [len(keys)]))


def _decide(starts: dict[tuple, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Scan of sorted blocks; ``starts`` holds the balance at the start of a (key, block) if
    it isn't the key's own."""
    def scan(batches):
        key = balance = None
        for batch, runs in _pieces(batches):
            keys, blocks, start, qty = (batch[c].to_numpy() for c in ("key", "block", "start", "qty"))
            accepted, remaining = np.zeros(len(batch), bool), np.zeros(len(batch), np.int64)
            for lo, hi in runs:
                if keys[lo] != key:
                    key = keys[lo]
                    balance = starts.get((key, blocks[lo]), start[lo])
                balance = _decide_run(qty[lo:hi], balance, accepted[lo:hi], remaining[lo:hi])
            yield pd.DataFrame({"key": keys, "seq": batch["seq"], "accepted": accepted,
                                "remaining": pd.arrays.IntegerArray(remaining, ~accepted)})
    return scan


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per key of a block and band k: ``below``, the sum of its requests under 2^k, and
    ``needs``, the least balance at its start that lets a request of the band in."""
    found = {}
    for batch, runs in _pieces(batches):
        for lo, hi in runs:
            key, block, start = (batch[c].iloc[lo] for c in ("key", "block", "start"))
            bands = max(int(start), 0).bit_length()
            _, _, below, needs = found.setdefault(key, (block, start, [0] * bands, [2**63 - 1] * bands))
            qty = batch["qty"].to_numpy()[lo:hi]
            for k in range(bands):
                used = below[k] + np.cumsum(np.where(qty < 1 << k, qty, 0))
                inside = qty >> k == 1
                needs[k] = min(needs[k], int((qty + used)[inside].min(initial=2**63 - 1)))
                below[k] = int(used[-1])
    yield pd.DataFrame([(key, *rest) for key, rest in found.items()], columns=["key", "block", "start", "below", "needs"])


def _block_starts(staged: DataFrame) -> dict[tuple, int]:
    """Balance at the start of every block of the keys that have more than one.

    Such a key fills a partition or crosses its edge, so there are at most two blocks of them
    per partition. That bounds what the summaries bring to the driver.
    """
    kind = staged.schema["key"].dataType.simpleString()
    spread = staged.groupBy("key").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high")
    keys = [r["key"] for r in spread.select("key").collect()]
    if not keys:
        return {}
    chains = defaultdict(list)
    for row in staged.where(F.col("key").isin(keys)).mapInPandas(
            _summarise, f"key {kind}, block int, start long, below array<long>, needs array<long>").collect():
        chains[row["key"]].append(row)
    for chain in chains.values():
        chain.sort(key=lambda row: row["block"])
    starts = {}
    reached = {key: (0, chain[0]["start"]) for key, chain in chains.items()}
    while reached:
        leaving = {}
        for key, (at, balance) in reached.items():
            for i, row in enumerate(chains[key][at:], start=at):
                starts[key, row["block"]] = balance
                k = balance.bit_length() - 1
                if balance <= 0:
                    continue
                if balance - row["below"][k] < 1 << k or row["needs"][k] <= balance:
                    leaving[key] = i
                    break
                balance -= row["below"][k]
        leaving = {key: i for key, i in leaving.items() if i + 1 < len(chains[key])}
        if not leaving:
            break
        ahead = staged.sparkSession.createDataFrame(
            [(key, chains[key][i]["block"]) for key, i in leaving.items()], f"key {kind}, block int")
        left = (staged.join(F.broadcast(ahead), ["key", "block"], "left_semi")
                .mapInPandas(_decide(starts), f"key {kind}, seq long, accepted boolean, remaining long")
                .groupBy("key").agg(F.min("remaining").alias("left")).collect())
        reached = {row["key"]: (leaving[row["key"]] + 1, row["left"]) for row in left}
    return starts


def admit_in_order(requests: DataFrame, balances: DataFrame, null_passes: bool = False) -> DataFrame:
    """Decide requests in order against per-key balances.

    ``requests``: columns ``key``, ``seq`` (unique), ``qty`` and ``valid`` (requests that
    fail their own checks are rejected and consume nothing). ``balances``: ``key`` and
    ``start`` (null when unknown). A null balance accepts every valid request when
    ``null_passes``, else rejects it. Returns ``seq``, ``accepted`` and ``remaining``
    (the balance after an accepted request; null when rejected or unknown).
    """
    ok = F.coalesce(F.col("valid"), F.lit(False)) & F.col("qty").isNotNull() & (F.col("qty") > 0)
    reqs = requests.select("key", "seq", "qty", ok.alias("valid")).join(
        balances.select("key", "start"), "key", "left")
    stateless = reqs.filter(~F.col("valid") | F.col("start").isNull()).select(
        "seq", (F.col("valid") & F.lit(null_passes)).alias("accepted"), F.lit(None).cast("long").alias("remaining"))
    checkpoint_root(requests.sparkSession)
    staged = (reqs.filter(F.col("valid") & F.col("start").isNotNull())
              .select("key", F.col("seq").cast("long"), F.col("qty").cast("long"), F.col("start").cast("long"))
              .repartitionByRange("key", "seq").sortWithinPartitions("key", "seq")
              .withColumn("block", F.spark_partition_id()).checkpoint())
    kind = staged.schema["key"].dataType.simpleString()
    decided = staged.mapInPandas(_decide(_block_starts(staged)), f"key {kind}, seq long, accepted boolean, remaining long")
    return stateless.unionByName(decided.drop("key"))
