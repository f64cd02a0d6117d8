"""Find near-duplicate vectors with a robust-pruned graph over cluster shards.

Vectors are dealt to the shards of their nearest centroids, so shards overlap. Each shard
builds a flat graph whose edges are pruned to point in different directions, and searches it
for every vector: greedily from the medoid, then wider from each neighbour within range. What
the shards find is united, so that a region, all vectors that reach each other, may span many
shards. The recall of the regions is audited against brute force. If it falls short, other
centroids are drawn, and their finds add to the earlier ones. At last the vectors of every
region are compared in double precision, which verifies and counts the links.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.storage import stored

LAST_ID = 2**63 - 1
OVERLAP = 4
DEGREE, BEAM = 12, 8
# Cosines this close to the threshold may round to either side of it, so an audit leaves them out.
ROUNDING = 1e-12


def unit_rows(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors as rows of length one in double precision; shorter ones are padded with zeros."""
    if len(vectors) and all(len(v) == size for v in vectors):
        rows = np.stack(vectors.to_numpy()).astype(float)
    else:
        rows = np.zeros((len(vectors), size))
        for i, v in enumerate(vectors):
            rows[i, :len(v)] = v
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pruned_neighbours(scores: np.ndarray, degree: int = DEGREE, slack: float = 1.2) -> np.ndarray:
    """Graph of one shard: up to ``degree`` neighbours of each row, -1 where there are fewer.

    ``scores`` holds the cosines of the shard's rows. Of the nearest candidates the closest
    stays, and those that are closer to it than to the row, by the factor ``slack``, go; then
    the next closest stays, and so on.
    """
    n = len(scores)
    width = min(n - 1, 2 * degree)
    if width < 1:
        return np.full((n, 1), -1)
    rows = np.arange(n)
    others = scores.copy()
    others[rows, rows] = -np.inf
    near = np.argpartition(others, n - width, axis=1)[:, n - width:]
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(others, near, 1), axis=1, kind="stable"), 1)
    own = 2 - 2 * np.take_along_axis(scores, near, 1)
    alive, kept = np.ones((n, width), bool), np.full((n, degree), -1)
    for k in range(min(degree, width)):
        first = alive.argmax(axis=1)
        some = alive[rows, first]
        if not some.any():
            break
        chosen = near[rows, first]
        kept[some, k] = chosen[some]
        alive &= slack * (2 - 2 * scores[near, chosen[:, None]]) > own
        alive[rows, first] = False
    return kept


def range_search(scores: np.ndarray, graph: np.ndarray, least: float, beam: int = BEAM) -> np.ndarray:
    """Matrix of the rows whose cosine is at least ``least``, as found by walking the graph."""
    n = len(scores)
    found, seen, rows = np.zeros((n, n), bool), np.zeros((n, n), bool), np.arange(n)
    medoid = int(scores.sum(axis=0).argmax())
    beam_at, beam_score, opened = np.full((n, beam), medoid), np.full((n, beam), -np.inf), np.ones((n, beam), bool)
    beam_score[:, 0], opened[:, 0], seen[:, medoid] = scores[medoid], False, True
    found[:, medoid] = scores[medoid] >= least
    while not opened.all():
        best = np.where(opened, -np.inf, beam_score).argmax(axis=1)
        active = rows[~opened[rows, best]]
        best = best[active]
        opened[active, best] = True
        reached = graph[beam_at[active, best]]
        new = (reached >= 0) & ~seen[active[:, None], reached]
        score = np.where(new, scores[active[:, None], reached], -np.inf)
        who, where = np.nonzero(new)
        seen[active[who], reached[who, where]] = True
        hit = score[who, where] >= least
        found[active[who[hit]], reached[who[hit], where[hit]]] = True
        all_score = np.concatenate([beam_score[active], score], axis=1)
        top = np.argpartition(-all_score, beam - 1, axis=1)[:, :beam]
        beam_score[active] = np.take_along_axis(all_score, top, 1)
        beam_at[active] = np.take_along_axis(np.concatenate([beam_at[active], reached], axis=1), top, 1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], ~new], axis=1), top, 1)
    # Every vector is in its own range, so the search also widens from the vector itself.
    found[rows, rows] = True
    who, at = np.nonzero(found)
    while len(who):
        reached = graph[at]
        who = np.repeat(who, reached.shape[1])
        reached = reached.ravel()
        new = (reached >= 0) & (scores[who, reached] >= least) & ~found[who, reached]
        pairs = np.unique(who[new] * n + reached[new])
        who, at = pairs // n, pairs % n
        found[who, at] = True
    found |= found.T
    found[rows, rows] = False
    return found


def _smallest_linked(links: np.ndarray) -> np.ndarray:
    """Smallest row reachable over the links of one shard, for every row."""
    label, left = np.arange(len(links)), links.any(axis=1)
    for start in np.flatnonzero(left):
        if left[start]:
            front = np.zeros(len(links), bool)
            front[start] = True
            while front.any():
                left &= ~front
                label[front] = start
                front = links[front].any(axis=0) & left
    return label


def _part(rows: np.ndarray, parts: int, seed: int) -> np.ndarray:
    """Number below ``parts``, or little more, for each row; rows that point the same way often share it."""
    rng, part = np.random.default_rng(seed), np.zeros(len(rows), np.int64)
    while parts > 1:
        axes = rng.normal(size=(rows.shape[1], min(64, -(-parts // 2))))
        along = rows @ axes
        part = part * 128 + np.concatenate([along, -along], axis=1).argmax(axis=1)
        parts //= 128
    return part


def _ties(classes: DataFrame, size: int, least: float, shard_rows: int, centroids: np.ndarray, seed: int) -> DataFrame:
    """Rows (a, b) that tie every class with a neighbour in range to one that it reaches in a shard."""
    shared = classes.sparkSession.sparkContext.broadcast(centroids)
    overlap = min(OVERLAP, len(centroids))

    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        scores = unit_rows(vectors, size) @ shared.value.T
        return pd.Series(list(np.argpartition(-scores, overlap - 1, axis=1)[:, :overlap].astype(np.int32)))

    dealt = stored(classes.select("node", "vector", nearest("vector").alias("shards")), "shards")
    members = dealt.select("node", "vector", F.explode("shards").alias("shard"))
    # At most one row per centroid.
    sizes = members.groupBy("shard").count().where(F.col("count") > 3 * shard_rows).collect()
    crowded = {r["shard"]: -(-r["count"] // shard_rows) for r in sizes}

    @F.pandas_udf("long")
    def part(vectors: pd.Series, shards: pd.Series) -> pd.Series:
        parts, shards = np.zeros(len(shards), np.int64), shards.to_numpy()
        for shard in set(shards.tolist()) & set(crowded):
            own = shards == shard
            parts[own] = _part(unit_rows(vectors[own], size) - shared.value[shard], crowded[shard], seed * len(centroids) + shard)
        return pd.Series(parts)

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        rows, nodes = unit_rows(shard["vector"], size), shard["node"].to_numpy()
        scores = rows @ rows.T
        tied = _smallest_linked(range_search(scores, pruned_neighbours(scores), least))
        some = tied != np.arange(len(tied))
        return pd.DataFrame({"a": nodes[some], "b": nodes[tied[some]]})

    members = members.withColumn("part", part("vector", "shard") if crowded else F.lit(0))
    return stored(members.groupBy("shard", "part").applyInPandas(search, "a long, b long"), "ties")


def audited_recall(placed: DataFrame, size: int, least: float, queries: int = 1000) -> float:
    """Share of the true links of some classes that stay inside one region.

    The queries are a bounded draw; they are compared with all classes.
    """
    drawn = placed.orderBy(F.xxhash64("node")).limit(queries).select("node", "vector", "region").toPandas()
    wanted, nodes, regions = unit_rows(drawn["vector"], size), drawn["node"].to_numpy(), drawn["region"].to_numpy()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                close = unit_rows(batch["vector"], size) @ wanted.T >= least + ROUNDING
                close &= batch["node"].to_numpy()[:, None] != nodes
                met = close & (batch["region"].to_numpy()[:, None] == regions)
                yield pd.DataFrame({"links": [close.sum()], "met": [met.sum()]})

    counts = placed.select("node", "vector", "region").mapInPandas(count, "links long, met long")
    links, met = counts.agg(F.sum("links"), F.sum("met")).first()
    return met / links if links else 1.0


def _verified(placed: DataFrame, size: int, least: float, block_rows: int) -> DataFrame:
    """Links of every class within its region, by comparing the region's vectors: rows (node, links).

    Small regions share a task. Large ones are cut into blocks, and a task compares two blocks.
    """
    sizes = placed.groupBy("region").agg(F.count("*").alias("members")).where("members > 1")
    members = (placed.join(sizes, "region").withColumn("blocks", F.ceil(F.col("members") / block_rows))
               .withColumn("block", F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    # Regions of one block are dealt to tasks by their number.
    task = F.when(F.col("blocks") > 1, F.col("region")).otherwise(F.pmod(F.xxhash64("region"), F.lit(1024)))
    members = members.select("region", "node", "vector", "copies", "block", task.alias("task"), (F.col("blocks") > 1).alias("large"),
                             F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["region", "block"])
        rows, nodes, copies, blocks = unit_rows(frame["vector"], size), *(frame[c].to_numpy() for c in ("node", "copies", "block"))
        links = np.zeros(len(rows), np.int64)
        edges = [0, *np.flatnonzero(np.diff(frame["region"].to_numpy())) + 1, len(rows)]
        across = frame["low"].iloc[0] != frame["high"].iloc[0]
        for start, end in itertools.pairwise(edges):
            middle = start + int(np.searchsorted(blocks[start:end], blocks[start], "right"))
            for at in range(start, middle if across else end, 512):
                mine = slice(at, min(at + 512, middle if across else end))
                theirs = slice(middle if across else start, end)
                close = rows[mine] @ rows[theirs].T >= least
                if across:
                    links[theirs] += copies[mine] @ close
                else:
                    close[np.arange(mine.stop - at), np.arange(at - start, mine.stop - start)] = False
                links[mine] += close @ copies[theirs]
        return pd.DataFrame({"node": nodes, "links": links})

    found = members.groupBy("large", "task", "low", "high").applyInPandas(compare, "node long, links long")
    return found.groupBy("node").agg(F.sum("links").alias("links"))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9,
                 shard_rows: int = 1000, max_centroids: int = 20_000, recall: float = 0.98, into: str = "near") -> DataFrame:
    """Add a struct column (n_links, component_id, kept) to ``vectors``.

    Two rows are linked if the cosine of their vectors, in double precision, is at least
    ``least``. ``component_id`` is the smallest id reachable over links; ``kept`` marks the row
    with that id. Equal vectors are searched once and counted as often as they occur.

    A vector that is null, empty or zero, or holds a null or a non-finite number, links with
    nothing. A shorter vector counts as padded with zeros. A null id orders last, and its
    component id is null if no other is reachable. Repeated rows count as rows. The centroids
    are a draw of at most ``max_centroids`` rows; every row is indexed, and a shard that grows
    beyond three times ``shard_rows`` is split by direction. A column named like ``into`` is
    replaced.
    """
    plain = vectors.drop(into)
    row = F.struct(*[plain[c] for c in plain.columns]).alias("row")
    vector = plain[vector_col]
    if dict(plain.dtypes)[vector_col] != "array<float>":
        vector = vector.cast("array<double>")
    sound = F.coalesce(F.exists(vector, lambda x: x != 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))
    rows = plain.select(row, F.coalesce(plain[id_col].cast("long"), F.lit(LAST_ID)).alias("key"), F.when(sound, vector).alias("vector"))
    # Classes are numbered by a fingerprint; a second one keeps different vectors apart.
    prints = [F.xxhash64("vector").alias("node"), F.hash("vector").alias("check")]
    classes = stored(rows.where(F.col("vector").isNotNull()).groupBy(*prints).agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("key").alias("key")), "vector-classes")
    count, size = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    placed, ties = classes.withColumn("region", F.col("node")), None
    wanted = min(max_centroids, -(-count * OVERLAP // shard_rows))
    for draw in itertools.count(1) if count else ():
        drawn = classes.orderBy(F.xxhash64("node", F.lit(draw))).limit(wanted).select("vector").toPandas()
        found = _ties(classes, size, least, shard_rows, unit_rows(drawn["vector"], size), draw)
        ties = found if ties is None else ties.union(found)
        regions = connected_components(ties).withColumnRenamed("component", "region")
        placed = stored(classes.join(regions, "node", "left").withColumn("region", F.coalesce("region", "node")), "regions")
        if audited_recall(placed, size, least) >= recall:
            break
    lowest = placed.groupBy("region").agg(F.min("key").alias("least"))
    links = _verified(placed, size, least, 8 * shard_rows) if count else placed.select("node", F.lit(0).alias("links"))
    placed = placed.join(lowest, "region").join(links, "node", "left").select(
        "node", "check", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "least")
    joined = rows.select("row", "key", F.when(F.col("vector").isNotNull(), prints[0]).alias("node"),
                         F.when(F.col("vector").isNotNull(), prints[1]).alias("check")).join(placed, ["node", "check"], "left")
    lowest = F.coalesce("least", "key")
    result = F.struct(F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.when(lowest != LAST_ID, lowest).alias("component_id"),
                      (F.col("key") == lowest).alias("kept"))
    return joined.select("row", result.alias("result")).select("row.*", F.col("result").alias(into))
