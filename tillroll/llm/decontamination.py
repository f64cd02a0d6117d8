"""Find benchmark passages in documents with one automaton over all benchmark windows.

Benchmark items are cut into windows of consecutive words. The windows become one
Aho-Corasick automaton over word numbers, so a text is scanned once, whatever the number of
items, and each hit is mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of digits, letters and every character beyond ASCII, with A-Z lower-cased.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
RESULT = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start: int, end: int>>"


def words_of(text: str | None) -> list[bytes]:
    """Normalised words of a text, as UTF-8; none for null."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


class WindowAutomaton:
    """An automaton over the word windows of benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            size = min(window, len(ids))
            for at in range(len(ids) - size + 1 if ids else 0):
                windows.setdefault(tuple(ids[at:at + size]), set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, owners in windows.items():
            self.automaton.add_word(key, (len(key), owners))
        self.empty = not windows
        if windows:
            self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, int, list[str], list[dict[str, int]]]:
        """Word count, words inside a window, items found, and hit spans in characters."""
        words = words_of(text)
        if self.empty or not words:
            return len(words), 0, [], []
        number = self.numbers.get
        edges, items = None, set()
        for last, (size, owners) in self.automaton.iter(tuple([number(w, 0) for w in words])):
            if edges is None:
                edges = np.zeros(len(words) + 1, np.int64)
            edges[last - size + 1] += 1
            edges[last + 1] -= 1
            items |= owners
        if edges is None:
            return len(words), 0, [], []
        hit = np.cumsum(edges[:-1]) > 0
        change = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
        places = [m.span() for m in WORD.finditer(text)]
        spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(change[::2], change[1::2])]
        return len(words), int(hit.sum()), sorted(i for i in items if i is not None), spans


def benchmark_hits(spark: SparkSession, text: Column, benchmark: DataFrame, window: int = 13,
                   id_col: str = "item_id", text_col: str = "text", max_mb: int = 256) -> Column:
    """Struct column (n_words, n_hit, items, spans) for a text.

    A window is ``window`` consecutive words of an item; a shorter item is one window. Every
    document word inside an occurrence of a window counts as hit. ``items`` holds the ids, as
    strings and sorted, of the items with such windows; ``spans`` the hit character ranges of
    the original text. A null text has no words. Items without words match nothing, repeated
    items count once, and an item without an id marks words but isn't listed.

    The benchmark is a test set that every executor holds. One with more than ``max_mb`` of
    text is refused: scan it in parts, one column for each.
    """
    size = benchmark.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    if size > max_mb << 20:
        raise ValueError(f"the benchmark holds {size >> 20} MB of text, over max_mb={max_mb}; scan it in parts")
    items = spark.sparkContext.broadcast(
        [tuple(r) for r in benchmark.select(F.col(id_col).cast("string"), text_col).distinct().collect()])

    @F.pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = WindowAutomaton(items.value, window)
        for texts in batches:
            yield pd.DataFrame([automaton.scan(t) for t in texts], columns=["n_words", "n_hit", "items", "spans"])

    return scan(text)


def is_contaminated(hits: Column, one_in: int = 20) -> Column:
    """Whether one word in ``one_in`` or more, and one at least, lies in a benchmark window."""
    return (hits["n_hit"] > 0) & (one_in * hits["n_hit"] >= hits["n_words"])
