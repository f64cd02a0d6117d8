"""Rearrange texts so that a model learns to fill in a missing middle.

Every text is cut at two random places into prefix, middle and suffix, and written with the
middle last. The cuts fall between characters, or between words. They are found on the UTF-8
bytes of many texts at once: a wavelet matrix over the classes of these bytes answers how
many units start before a place, and bisection on these counts finds the place of a unit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

INNER, SPACE, WORD_START, OTHER = range(4)
UNITS = {"character": (SPACE, WORD_START, OTHER), "word": (WORD_START,)}
MARKS = ("<P>", "<S>", "<M>")

BYTE_CLASSES = np.full(256, OTHER, np.uint8)
BYTE_CLASSES[0x80:0xC0] = INNER
BYTE_CLASSES[[0x20, *range(0x09, 0x0E)]] = SPACE


class WaveletMatrix:
    """Counts how often each symbol stands before a place; ``symbols`` lie below ``2 ** bits``."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How many times ``symbol`` stands before each place."""
        first, places = np.zeros(1, np.int64), places.astype(np.int64)
        for bit, words, before, zeros in self.levels:
            ones = [before[at >> 6] + np.bitwise_count(words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
                    for at in (first, places)]
            first, places = ((zeros + ones[0], zeros + ones[1]) if symbol >> bit & 1 else (first - ones[0], places - ones[1]))
        return places - first


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Class of every byte; a word starts after white space or where a text starts."""
    classes = BYTE_CLASSES[data]
    after_space = np.concatenate([[True], classes[:-1] == SPACE]) if len(data) else np.empty(0, bool)
    after_space[starts[starts < len(data)]] = True
    classes[after_space & (classes == OTHER)] = WORD_START
    return classes


def cut_places(texts: list[bytes | None], first: np.ndarray, second: np.ndarray, unit: str) -> pd.DataFrame:
    """Units of each text, and where two cuts fall that leave a random number of units before them.

    A cut leaves ``draw % (units + 1)`` units before it. Places count bytes; ``*_chars`` count characters.
    """
    ends = np.cumsum([len(t or b"") for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    data = np.frombuffer(b"".join(t or b"" for t in texts), np.uint8)
    matrix = WaveletMatrix(byte_classes(data, starts), 2)

    def count(places, of=unit):
        return sum(matrix.rank(c, places) for c in UNITS[of])

    before, units = count(starts), count(ends) - count(starts)
    draws = np.sort([first % (units + 1), second % (units + 1)], axis=0)
    cuts = []
    for wanted in draws:
        low, high = starts.copy(), ends.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = count(middle) - before <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        cuts.append(low)
    chars = [count(at, "character") for at in (starts, *cuts)]
    return pd.DataFrame({"units": units, "first": cuts[0] - starts, "second": cuts[1] - starts,
                         "prefix_chars": chars[1] - chars[0], "middle_chars": chars[2] - chars[1]})


def fill_in_middle(text: Column, key: Column, unit: str = "character", epoch: int = 1, percent: int = 90,
                   suffix_first_percent: int = 20) -> Column:
    """Struct column (units, form, prefix_chars, middle_chars, output) for a text.

    ``percent`` of the texts are cut, the others stay ``plain``. Of those that are cut,
    ``suffix_first_percent`` have the form ``spm`` (suffix, prefix, middle), the others ``psm``.
    A mark stands before each part. All draws come from a digest of ``epoch`` and ``key``, so a
    rerun gives the same result, and another epoch cuts elsewhere.

    A null text counts as empty. Empty texts and texts that hold a mark stay plain, so that
    ``restore`` always gives the text back; their ``prefix_chars`` and ``middle_chars`` are null.
    ``units`` counts the text's characters (code points) or its words, which white space of ASCII
    parts. Whole texts are cut, however long; a batch of them is held in memory once, with half a
    byte of counts for every byte. Rows with a null key draw alike.
    """
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]

    @F.pandas_udf("units long, first int, second int, prefix_chars long, middle_chars long")
    def places(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        return cut_places(list(texts), first.to_numpy(), second.to_numpy(), unit)

    whole = F.coalesce(text, F.lit(""))
    data, at = whole.cast("binary"), places(whole.cast("binary"), draws[0], draws[1])
    prefix, middle, suffix = (
        F.substring(data, start, size).cast("string") for start, size in (
            (F.lit(1), at["first"]), (at["first"] + 1, at["second"] - at["first"]), (at["second"] + 1, F.octet_length(data))))
    marked = [whole.contains(mark) for mark in MARKS]
    form = (F.when((whole == "") | marked[0] | marked[1] | marked[2] | (draws[2] % 100 >= percent), "plain")
            .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    p, s, m = map(F.lit, MARKS)
    output = (F.when(form == "plain", whole).when(form == "spm", F.concat(s, suffix, p, prefix, m, middle))
              .otherwise(F.concat(p, prefix, s, suffix, m, middle)))
    cut = form != "plain"
    return F.struct(at["units"].alias("units"), form.alias("form"), F.when(cut, at["prefix_chars"]).alias("prefix_chars"),
                    F.when(cut, at["middle_chars"]).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    parts = F.split(output, "|".join(MARKS))
    return (F.when(form == "plain", output).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.concat(parts[1], parts[3], parts[2])))
