"""Remove byte strings that stand earlier in the collection, found with suffix arrays.

Repeated strings can only lie in phrases that share an anchor. Phrases that are equal as a
whole are settled by their first place. The others are cut into pieces around a common core,
and the different pieces with one core become one block. A suffix array of the block brings
equal strings next to each other, whatever surrounds them. Cores with very many different
pieces don't become a block: their windows are grouped one by one, across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import Fingerprints
from tillroll.llm.repeats import Cut, keyed, shared_phrases
from tillroll.llm.storage import discard, stored
from tillroll.llm.suffix_array import spread, suffix_arrays

STARTS, PIECES, CROWD = 32, 50_000, 2_000
# Pieces that are sorted at once take some hundred bytes of memory for each of theirs.
SORTED_BYTES = 1 << 18
# Rows of the result that are built at once.
CLEANED = 200
COLUMNS = ["key", "digest", "start", "size", "core", "piece"]
RESULT = "n_bytes long, n_removed long, spans array<struct<start: int, end: int>>, kept binary"
RESULT_TYPE = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                         ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept", pa.binary())])


def repeated_starts(blocks: list[pd.DataFrame], window: int) -> pd.DataFrame:
    """Starts of the strings of ``window`` bytes that stand earlier in the same block.

    A block has the columns key, digest, start and data: pieces, with the place of their first
    byte and the fingerprint of their text. The result names the text by its fingerprint.
    """
    symbols, lengths, keys, digests, starts, room = [], [], [], [], [], []
    for block in blocks:
        size = 0
        for key, digest, start, data in zip(block["key"], block["digest"], block["start"], block["data"]):
            symbols += [np.frombuffer(data, np.uint8).astype(np.int64) + 2, [1]]
            keys.append(np.full(len(data) + 1, key))
            digests.append(np.full(len(data) + 1, digest))
            starts.append(np.arange(start, start + len(data) + 1))
            room.append(np.arange(len(data), -1, -1))
            size += len(data) + 1
        symbols.append([0])
        for column in (keys, digests, starts, room):
            column.append([0])
        lengths.append(size + 1)
    text, lengths = np.concatenate(symbols), np.array(lengths)
    keys, digests, starts, room = (np.concatenate(x) for x in (keys, digests, starts, room))
    order = suffix_arrays(text, lengths)
    order = order[room[order] >= window]
    prints = Fingerprints((text.astype(np.uint8)).tobytes())
    owner = np.repeat(np.arange(len(lengths)), lengths)[order]
    same = prints.of(order, order + window)
    run = np.cumsum((np.diff(owner, prepend=-1) != 0) | np.append(True, same[1:] != same[:-1]))
    found = pd.DataFrame({"run": run, "key": keys[order], "digest": digests[order], "start": starts[order]})
    found = found.drop_duplicates(["run", "digest", "start"]).sort_values(["run", "key", "start"])
    return found[found["run"].duplicated()][["digest", "start"]]


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 100,
                          into: str = "dedup") -> DataFrame:
    """Add a struct column (n_bytes, n_removed, spans, kept) to ``docs``.

    A byte of a text's UTF-8 form is removed if it lies in a string of ``window`` bytes that
    also starts earlier: in a row with a smaller id, or further left in the same row. ``spans``
    are the removed runs of bytes and ``kept`` the remaining bytes, which may split a character.

    A null text is empty. Rows with a null id come after all others. Of rows with one id, only
    repeats within each text count. A column named like ``into`` is replaced.
    """
    gram = max(1, window // 4)
    rows = keyed(docs.drop(into), id_col, text_col)
    phrases = shared_phrases(rows, Cut(window, gram, by_word=False), with_prints=False)
    place = F.struct("key", "start")
    index = phrases.groupBy("anchor", "phrase").agg(F.min(place).alias("first"))
    mixed = index.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    whole = phrases.join(index, ["anchor", "phrase"]).where(place > F.col("first")).select("digest", "start", "size")
    whole = stored(whole, "whole-phrases")
    firsts = phrases.join(index.join(mixed, "anchor"), ["anchor", "phrase"]).where(place == F.col("first"))

    wanted = firsts.groupBy("digest", "key").agg(F.collect_set(F.struct("start", "size", "pick")).alias("phrases"))

    def cut_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, pieces = [], []
            for key, digest, text, *phrases in zip(*(batch[c] for c in batch)):
                data = text.encode("utf-8", "surrogatepass")
                start, size, pick = (np.asarray(x, np.int64) for x in phrases)
                # Windows are dealt by how far before the anchor they start, alike in all texts.
                low = (pick - size + 1) // STARTS
                count = pick // STARTS - low + 1
                near = spread(low, count) * STARTS
                start, end, anchor = (np.repeat(x, count) for x in (start, start + size, start + pick))
                first, last = np.maximum(start, anchor - near - STARTS + 1), np.minimum(end - 1, anchor - near)
                prints = Fingerprints(data)
                core = prints.of(anchor - near, anchor - near - STARTS + 1 + window).view(np.int64) ^ near
                piece = prints.of(first, last + window).view(np.int64)
                parts.append(np.stack([np.full(len(first), key), np.full(len(first), digest), first, last - first + 1, core, piece]))
                pieces += [data[a:b] for a, b in zip(first.tolist(), (last + window).tolist())]
                if len(pieces) >= PIECES:
                    yield pd.DataFrame(dict(zip(COLUMNS, np.concatenate(parts, axis=1))) | {"data": pieces})
                    parts, pieces = [], []
            if parts:
                yield pd.DataFrame(dict(zip(COLUMNS, np.concatenate(parts, axis=1))) | {"data": pieces})

    holding = rows.select("key", "digest", "text").join(wanted, ["digest", "key"])
    pieces = stored(holding.select("key", "digest", "text", "phrases.start", "phrases.size", "phrases.pick").mapInPandas(
        cut_pieces, "key long, digest long, start int, size int, core long, piece long, data binary"), "pieces")
    discard(phrases)
    known = pieces.groupBy("core", "piece").agg(F.min(place).alias("first"))
    unlike = known.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
    equal = pieces.join(known, ["core", "piece"]).where(place > F.col("first")).select("digest", "start", "size")
    different = pieces.join(known.join(unlike, "core"), ["core", "piece"]).where(place == F.col("first"))
    blocks = (different.where(F.col("n") <= CROWD).select("core", "key", "digest", "start", "data")
              .repartition("core").sortWithinPartitions("core"))

    def cut_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, digest, start, data in zip(*(batch[c] for c in batch)):
                at = np.arange(len(data) - window + 1)
                yield pd.DataFrame({"key": key, "digest": digest, "start": (start + at).astype(np.int32),
                                    "print": Fingerprints(data).of(at, at + window).view(np.int64)})

    crowded = stored(different.where(F.col("n") > CROWD).select("key", "digest", "start", "data").mapInPandas(
        cut_windows, "key long, digest long, start int, print long"), "windows")
    earliest = crowded.groupBy("print").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("print", "first")
    single = crowded.join(earliest, "print").where(place > F.col("first")).select("digest", "start", F.lit(1).alias("size"))

    def sort_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch])
            open_ = batch["core"] == batch["core"].iloc[-1] if len(batch) else []
            rest = batch[open_]
            blocks, size = [], 0
            for _, block in batch[~open_].groupby("core"):
                blocks.append(block)
                size += int(block["data"].str.len().sum())
                if size >= SORTED_BYTES:
                    yield repeated_starts(blocks, window)
                    blocks, size = [], 0
            if blocks:
                yield repeated_starts(blocks, window)
        if rest is not None and len(rest):
            yield repeated_starts([rest], window)

    sorted_ = blocks.mapInPandas(sort_blocks, "digest long, start int").withColumn("size", F.lit(1))
    repeats = stored(equal.union(single).union(sorted_.select("digest", "start", "size")), "repeats")
    discard(pieces, crowded)
    spans = whole.union(repeats).groupBy("digest").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    holders = rows.groupBy("digest").agg(F.min("key").alias("holder"))
    found = holders.join(spans, "digest", "left")

    def cleaned(text: str | None, key: int, holder: int, starts: list[int] | None, sizes: list[int] | None) -> dict:
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        edges = np.zeros(len(data) + 1, np.int64)
        if key > holder and len(data) >= window:
            edges[0], edges[-1] = 1, -1
        elif key == holder and starts is not None:
            starts = np.array(starts, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + np.array(sizes, np.int64) + window - 1, -1)
        gone = np.cumsum(edges)[:-1] > 0
        change = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))).tolist()
        return {"n_bytes": len(data), "n_removed": int(gone.sum()), "kept": data[~gone].tobytes(),
                "spans": [{"start": a, "end": b} for a, b in zip(change[::2], change[1::2])]}

    @F.arrow_udf(RESULT)
    def remove(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [pa.array(map(cleaned, *[column[at:at + CLEANED].to_pylist() for column in batch]), RESULT_TYPE)
                     for at in range(0, len(batch[0]), CLEANED)]
            yield pa.concat_arrays([pa.array([], RESULT_TYPE), *parts])

    result = remove(F.col("row")[text_col], "key", "holder", "spans.start", "spans.size")
    done = rows.select("row", "key", "digest").join(found, "digest").select("row", result.alias("result"))
    return done.select("row.*", F.col("result").alias(into))
