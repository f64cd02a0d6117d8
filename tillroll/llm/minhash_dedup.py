"""Find near-duplicate documents with a chosen-path set similarity join and an exact one.

A document is its set of word shingles. In each of several independent trees, a node splits
its documents by the shingle that comes first under a random order, so similar documents
mostly go the same way. Small nodes are compared exhaustively, large ones split again.
This links most groups cheaply. An exact join over the rarest shingles of every document then
finds all pairs that are still apart, so no link between two groups is missed.
Candidate pairs are confirmed on the full sets before they link anything.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import text_parts
from tillroll.llm.components import connected_components
from tillroll.llm.fingerprints import Fingerprints, mix
from tillroll.llm.repeats import LAST_ID, keyed
from tillroll.llm.storage import discard, stored
from tillroll.llm.suffix_array import spread

TREES, DEPTH, LEAF = 12, 4, 32
BUCKET_BITS = 20
_ORDERS = np.random.default_rng(5).integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def word_runs(texts: Iterable[str | None], words: int) -> np.ndarray:
    """Fingerprints of all runs of ``words`` words in each text, repeats included, with A-Z lower-cased.

    A shorter text is one run, and a text without words has none.
    """
    split = [found for text in texts if (found := (text or "").encode("utf-8", "surrogatepass").lower().split())]
    if not split:
        return np.empty(0, np.uint64)
    data = b" ".join(chain.from_iterable(split))
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = np.concatenate([[0], spaces + 1]), np.append(spaces, len(data))
    sizes = np.array([len(found) for found in split])
    runs = np.maximum(sizes - words + 1, 1)
    first = spread(np.cumsum(sizes) - sizes, runs)
    return Fingerprints(data).of(starts[first], ends[first + np.repeat(np.minimum(sizes, words), runs) - 1])


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct fingerprints of all runs of ``words`` words of a text."""
    return np.unique(word_runs([text], words))


def _buckets(found: np.ndarray) -> np.ndarray:
    return (mix(found) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _commonness(rows: DataFrame, words: int) -> np.ndarray:
    """How often the shingles of each bucket occur in all ``rows``.

    This only sets the order in which shingles count as rare. Any order gives the same links;
    a good one keeps shingles that many documents share out of the exact join.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for texts in text_parts(batch.column("text"), 1 << 16):
                np.add.at(total, _buckets(word_runs(texts, words)), 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": some.astype(np.int32), "n": total[some]})

    found = rows.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = stored(found, "commonness")
    counts = found.toArrow()
    discard(found)
    common = np.zeros(1 << BUCKET_BITS, np.int64)
    common[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return common


def _described(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Set size, two fingerprints of the set, the chosen shingle of every tree and level, and the rarest shingles.

    Two sets that are similar enough share one of their ``rare`` shingles, which stand in one
    order for all sets.
    """
    common = rows.sparkSession.sparkContext.broadcast(_commonness(rows, words))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                found = shingles(text, words)
                chosen = [int((found * order).min() >> np.uint64(32)) for order in _ORDERS] if len(found) else None
                # A similar set holds at least ``percent`` per cent of this one, so it can't miss all of these.
                rare = found[np.argsort(common.value[_buckets(found)], kind="stable")[:len(found) + 1 + -percent * len(found) // 100]]
                out.append((len(found), int(found.sum().view(np.int64)), int(mix(found).sum().view(np.int64)), chosen, rare.view(np.int64)))
            yield pd.DataFrame(out, columns=["n", "sum", "mixed", "chosen", "rare"]).assign(
                key=batch["key"].to_numpy(), digest=batch["digest"].to_numpy())

    return stored(rows.select("key", "digest", "text").mapInPandas(
        describe, "n long, sum long, mixed long, chosen array<long>, rare array<long>, key long, digest long"), "shingle-sets")


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, meetings) that share a small tree node, or a large one's centre."""
    level = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
        t.alias("tree"), F.slice("chosen", t * DEPTH + 1, DEPTH).alias("ways")))
    open_ = (sets.select("node", "key", "n", F.explode(level).alias("at"))
             .select("node", "key", "n", "at.tree", "at.ways", F.xxhash64("at.tree", F.col("at.ways")[0]).alias("path")))
    pairs, levels = None, []
    for depth in range(1, DEPTH + 1):
        members = open_.groupBy("path").agg(F.count("*").alias("members"), F.min(F.struct("key", "node", "n")).alias("first"),
                                            F.min(F.struct(F.xxhash64("node", "path"), "node", "n")).alias("any"))
        open_ = stored(open_.join(members.where("members > 1"), "path"), "tree-nodes")
        levels.append(open_)
        small = open_.where(F.col("members") <= LEAF).select("path", "node", "n")
        left, right = small.toDF("path", "a", "na"), small.toDF("path", "b", "nb")
        met = left.join(right, "path").where("a < b")
        if depth == DEPTH:
            # What never separates is a large group of near copies: each meets two centres.
            large = open_.where(F.col("members") > LEAF)
            for centre in ("first", "any"):
                met = met.unionByName(large.select("path", F.least("node", f"{centre}.node").alias("a"), F.col("n").alias("na"),
                                                   F.greatest("node", f"{centre}.node").alias("b"),
                                                   F.col(f"{centre}.n").alias("nb")).where("a < b"))
        else:
            open_ = (open_.where(F.col("members") > LEAF).select("node", "key", "n", "tree", "ways", "path")
                     .withColumn("path", F.xxhash64("path", F.col("ways")[depth])))
        met = met.where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")).select("a", "b")
        pairs = met if pairs is None else pairs.union(met)
    met = stored(pairs.groupBy("a", "b").agg(F.count("*").alias("meetings")), "candidates")
    discard(*levels)
    return met


def _still_apart(sets: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that no links have joined yet, with all that can be similar enough among them.

    The first rare shingle that two sets share bounds what they have in common: nothing before
    it, and at most the rest of the smaller one. Pairs below the bound are left out.
    """
    placed = sets.select("node", "n", F.posexplode("rare").alias("at", "shingle")).repartition("shingle")
    held = placed.groupBy("shingle").agg(F.count("*").alias("members")).where("members > 1").select("shingle")
    shared = stored(placed.join(held, "shingle").join(parts.toDF("node", "part"), "node", "left")
                    .withColumn("part", F.coalesce("part", "node")), "rare-shingles")
    # The largest part of a shingle's holders is never compared with itself.
    main = (shared.groupBy("shingle", "part").agg(F.count("*").alias("members")).groupBy("shingle")
            .agg(F.max_by("part", "members").alias("main"), F.count("*").alias("parts")).where("parts > 1").select("shingle", "main"))
    mixed = stored(shared.join(main, "shingle").select("shingle", "node", "n", "at", "part", (F.col("part") == F.col("main")).alias("main")),
                   "mixed-shingles")
    smaller = mixed.where((100 + percent) * (F.col("n") - F.col("at")) >= 2 * percent * F.col("n")).toDF("shingle", "a", "na", "at_a", "pa", "main_a")
    larger = mixed.toDF("shingle", "b", "nb", "at_b", "pb", "main_b")
    fits = (F.expr("pa <> pb and na <= nb")
            & ((100 + percent) * F.least(F.col("na") - F.col("at_a"), F.col("nb") - F.col("at_b")) >= percent * (F.col("na") + F.col("nb"))))
    met = [left.join(right, (left["shingle"] == right["shingle"]) & fits).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
           for left, right in ((smaller.where("not main_a"), larger), (smaller.where("main_a"), larger.where("not main_b")))]
    apart = stored(met[0].union(met[1]).distinct(), "still-apart")
    discard(shared, mixed)
    return apart


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for lefts, rights in batches:
            found = []
            for left, right in zip(lefts, rights):
                a, b = shingles(left, words), shingles(right, words)
                both = len(np.intersect1d(a, b, assume_unique=True))
                found.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pd.Series(found, dtype=bool)

    left, right = texts.toDF("a", "left"), texts.toDF("b", "right")
    return pairs.select("a", "b").join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
                    into: str = "near") -> DataFrame:
    """Add a struct column (n_shingles, component_id, kept) to ``docs``.

    Rows are linked if their sets of ``words``-word shingles share ``percent`` per cent of
    their union. ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the row with that id. Rows with equal sets are one node of the search.

    A row without words is linked with nothing. A null id orders last; a component of such
    rows only has a null id, and all of them are kept. Rows with equal ids and texts get equal
    results. A column named like ``into`` is replaced.
    """
    rows = keyed(docs.drop(into), id_col, text_col)
    described = _described(rows, words, percent)
    same = ["n", "sum", "mixed"]
    sets = stored(described.where("n > 0").groupBy(*same).agg(F.min(F.struct("key", "digest")).alias("first"),
                                                              F.first("chosen").alias("chosen"), F.first("rare").alias("rare"))
                  .select(*same, F.col("first.key").alias("key"), F.col("first.digest").alias("node"), "chosen", "rare"), "sets")
    told = stored(described.select("key", "digest", "n", "sum", "mixed"), "set-sizes")
    discard(described)

    def texts_of(pairs: DataFrame) -> DataFrame:
        involved = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct().join(
            sets.select(F.col("node").alias("digest"), "key"), "digest")
        return stored(rows.select("digest", "key", "text").join(involved, ["digest", "key"]).dropDuplicates(["digest"])
                      .select("digest", "text"), "texts")

    pairs = _candidates(sets, percent)
    texts = texts_of(pairs)
    # First the best partner of every node; then the pairs that would still join two components,
    # of those that met in the trees, and at last of all.
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("meetings", "a")).alias("a"))
    links = stored(_confirmed(best, texts, words, percent), "links")
    parts = connected_components(links)
    apart = (pairs.join(best.select("a", "b"), ["a", "b"], "left_anti")
             .join(parts.toDF("a", "part_a"), "a", "left").join(parts.toDF("b", "part_b"), "b", "left")
             .where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b")).select("a", "b"))
    links = stored(links.union(_confirmed(apart, texts, words, percent)), "links")
    discard(pairs, texts)
    rest = _still_apart(sets, connected_components(links), percent)
    texts = texts_of(rest)
    parts = connected_components(links.union(_confirmed(rest, texts, words, percent)))
    discard(rest, texts)
    placed = sets.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("key").alias("least"))
    group = placed.join(least, "component").select(*same, "least")
    found = (told.join(group, same, "left").select("key", "digest", "n", F.coalesce("least", "key").alias("least"))
             .dropDuplicates(["key", "digest"]))
    found = stored(found, "groups")
    discard(sets, told)
    result = F.struct(F.col("n").alias("n_shingles"), F.when(F.col("least") != LAST_ID, F.col("least")).alias("component_id"),
                      (F.col("key") == F.col("least")).alias("kept"))
    return rows.select("row", "key", "digest").join(found, ["key", "digest"]).select(
        "row", result.alias("result")).select("row.*", F.col("result").alias(into))


def first_of_each(near: Column) -> Column:
    """Whether a row stays when one of each group of near duplicates is kept."""
    return near["kept"]
