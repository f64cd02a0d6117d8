"""Remove passages that stand in earlier documents, by relative Lempel-Ziv parsing.

The reference is the collection itself: an index, in blocks spread over the cluster, gives
the first place of every repeated phrase. Each document is parsed against it. Neighbouring
phrases whose first places are neighbours, too, extend one factor, a copy of a stretch of an
earlier document. Where phrases with the same anchor differ, a factor may end inside one;
there every window is looked up by itself, so no repeated window is missed at the edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.repeats import Cut, keyed, shared_phrases

RESULT = ("n_words long, n_removed long, kept string, "
          "factors array<struct<start: int, size: int, source: long, source_start: int>>")


def join_factors(spans: list[tuple[int, int, int, int]], window: int) -> list[dict[str, int]]:
    """Greedily extend runs of windows (start, windows, source, source start) into factors in words."""
    factors: list[list[int]] = []
    for start, size, source, at in sorted(spans):
        last = factors[-1] if factors else None
        if last and last[2] == source and start - last[0] == at - last[3] and start <= last[0] + last[1]:
            last[1] = max(last[1], start + size - last[0])
        else:
            factors.append([start, size, source, at])
    return [{"start": a, "size": n + window - 1, "source": s, "source_start": b} for a, n, s, b in factors]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50,
                   into: str = "dedup") -> DataFrame:
    """Add a struct column (n_words, n_removed, kept, factors) to ``docs``.

    A word is removed if it lies in ``window`` consecutive words that also stand in a row with
    a smaller id. Words are runs of characters other than ASCII white space, compared as they
    are; ``kept`` joins the rest by one space. ``factors`` are the copied stretches in words,
    with the id and word position they are copied from.

    A null text has no words. Rows with a null id come after all others, and rows with equal
    ids don't count as earlier than each other. A column named like ``into`` is replaced.
    """
    cut = Cut(window, max(1, window // 5), by_word=True)
    rows = keyed(docs.drop(into), id_col, text_col)
    phrases = shared_phrases(rows, cut, with_prints=True)
    place = F.struct("key", "start")
    index = phrases.groupBy("anchor", "phrase").agg(F.min(place).alias("first"))
    mixed = index.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    edges = (phrases.join(index.join(mixed, "anchor"), ["anchor", "phrase"]).where(place == F.col("first"))
             .select("anchor", "phrase", "key", "start", F.posexplode("prints").alias("at", "print"))
             .select("anchor", "phrase", "key", "at", "print", (F.col("start") + F.col("at")).alias("start")))
    origin = edges.groupBy("print").agg(F.min(place).alias("source"), F.max("key").alias("last")).where("source.key < last")
    hits = (edges.join(origin, "print").where("source.key < key")
            .groupBy("anchor", "phrase").agg(F.collect_list(F.struct("at", "source")).alias("hits")))
    parsed = phrases.drop("prints").join(index.join(hits, ["anchor", "phrase"], "left"), ["anchor", "phrase"])
    whole = F.array(F.struct("start", "size", F.col("first.key").alias("source"), F.col("first.start").alias("source_start")))
    single = F.transform("hits", lambda h: F.struct(
        (F.col("start") + h["at"]).alias("start"), F.lit(1).alias("size"), h["source"]["key"].alias("source"),
        h["source"]["start"].alias("source_start")))
    spans = (parsed.select("digest", F.explode(F.when(F.col("key") > F.col("first.key"), whole).otherwise(single)).alias("span"))
             .groupBy("digest").agg(F.collect_list("span").alias("spans")))
    firsts = rows.groupBy("digest").agg(F.min("key").alias("holder"))
    known = firsts.join(spans, "digest", "left")

    @F.pandas_udf(RESULT)
    def remove(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, key, holder, starts, sizes, sources, places in zip(*batch):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                if key > holder:
                    found = [(0, len(words) - window + 1, holder, 0)] if len(words) >= window else []
                else:
                    found = [] if starts is None else list(zip(starts, sizes, sources, places))
                factors = join_factors(found, window)
                gone = np.zeros(len(words) + 1, np.int64)
                for f in factors:
                    gone[f["start"]] += 1
                    gone[f["start"] + f["size"]] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                kept = b" ".join([w for w, x in zip(words, gone.tolist()) if not x] if factors else words)
                out.append((len(words), int(gone.sum()), kept.decode("utf-8", "surrogatepass"), factors))
            yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept", "factors"])

    result = remove(F.col("row")[text_col], "key", "holder", "spans.start", "spans.size", "spans.source", "spans.source_start")
    done = rows.select("row", "key", "digest").join(known, "digest").select("row", result.alias("result"))
    return done.select("row.*", F.col("result").alias(into))
