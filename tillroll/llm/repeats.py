"""Phrases that texts share, as the common ground of the passage-level operators.

Every window of a text picks an anchor, a k-gram that equal windows pick alike. Neighbouring
windows with the same anchor form a phrase. Only phrases whose anchor stands in other texts
can hold repeated windows, so everything else is dropped before any text moves. Exact copies
of a text are represented by the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import Fingerprints, anchor_runs
from tillroll.llm.storage import stored

LAST_ID = 2**63 - 1


@dataclass(frozen=True)
class Cut:
    """How texts are cut into units: words, or bytes; and the window and k-gram in units."""

    window: int
    gram: int
    by_word: bool

    def units(self, text: str | None) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The units of a text in a row, with their start and end positions."""
        data = (text or "").encode("utf-8", "surrogatepass")
        if not self.by_word:
            at = np.arange(len(data))
            return data, at, at + 1
        data = b" ".join(data.split())
        spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
        return data, np.concatenate([[0], spaces + 1])[:len(spaces) + bool(data)], np.concatenate([spaces, [len(data)]])[:len(spaces) + bool(data)]

    def phrases(self, text: str | None):
        """Unit edges, fingerprints, and of each phrase: first window, end, anchor's place, anchor."""
        data, starts, ends = self.units(text)
        if len(starts) < self.window:
            return None
        prints = Fingerprints(data)
        grams = prints.of(starts[:len(starts) - self.gram + 1], ends[self.gram - 1:])
        first, last, at = anchor_runs(grams, self.window - self.gram + 1)
        return starts, ends, prints, first, last, at, grams[at].view(np.int64)


def text_key(text: Column) -> Column:
    """Fingerprint of a whole text; a null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows packed into ``row``, beside their order key, text and text fingerprint.

    Packing keeps columns of any name out of the way. A null id orders after all others.
    """
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    text = docs[text_col]
    return docs.select(row, F.coalesce(docs[id_col].cast("long"), F.lit(LAST_ID)).alias("key"), text.alias("text"),
                       text_key(text).alias("digest"))


def shared_phrases(rows: DataFrame, cut: Cut, with_prints: bool) -> DataFrame:
    """Phrases whose anchor stands in more than one text, or twice in one.

    Rows are (key, digest, start, size, pick, anchor, phrase) with the first holder of each distinct
    text; ``size`` counts windows, ``pick`` is the place of the anchor in the phrase, and
    ``phrase`` is the fingerprint of all units. ``with_prints`` adds those of its windows (``prints``).
    """
    slim = rows.select("key", "digest", "text")

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(p := cut.phrases(text)) and np.unique(p[-1], return_counts=True) for text in batch["text"]]
            sizes = [0 if a is None else len(a[0]) for a in found]
            found = [(np.empty(0, np.int64), np.empty(0, np.int64)), *[a for a in found if a is not None]]
            yield pd.DataFrame({"anchor": np.concatenate([a for a, _ in found]), "twice": np.concatenate([n for _, n in found]) > 1,
                                "digest": np.repeat(batch["digest"].to_numpy(), sizes)})

    placed = slim.select("digest", "text").mapInPandas(anchors, "anchor long, twice boolean, digest long")
    spread = placed.groupBy("anchor").agg(F.min("digest").alias("low"), F.max("digest").alias("high"), F.max("twice").alias("twice"))
    repeated = spread.where("low < high" if cut.by_word else "low < high or twice").select("anchor")
    wanted = placed.join(repeated, "anchor").groupBy("digest").agg(F.collect_set("anchor").alias("anchors"))
    firsts = slim.groupBy("digest").agg(F.min("key").alias("key"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, more = [], []
            for key, digest, text, wanted in zip(batch["key"], batch["digest"], batch["text"], batch["anchors"]):
                starts, ends, prints, first, last, at, anchor = cut.phrases(text)
                keep = np.isin(anchor, wanted)
                first, last, at, anchor = first[keep], last[keep], at[keep], anchor[keep]
                whole = prints.of(starts[first], ends[last + cut.window - 2]).view(np.int64)
                parts.append(np.stack([np.full(len(first), key), np.full(len(first), digest), first, last - first, at - first, anchor, whole]))
                if with_prints:
                    windows = prints.of(starts[:len(starts) - cut.window + 1], ends[cut.window - 1:]).view(np.int64)
                    more += [windows[a:b] for a, b in zip(first.tolist(), last.tolist())]
            if parts:
                columns = dict(zip(("key", "digest", "start", "size", "pick", "anchor", "phrase"), np.concatenate(parts, axis=1)))
                yield pd.DataFrame(columns | ({"prints": more} if with_prints else {}))

    found = slim.join(wanted.join(firsts, "digest"), ["digest", "key"]).select("key", "digest", "text", "anchors").mapInPandas(
        describe, "key long, digest long, start int, size int, pick int, anchor long, phrase long"
        + ", prints array<long>" * with_prints)
    return stored(found, "phrases")
