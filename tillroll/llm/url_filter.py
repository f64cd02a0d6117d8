"""Allow or block URLs by rules on a host and a path, found in a sorted digest array.

The rules lie in one file: sorted 64-bit xxhash digests, then the full rule strings.
Every task memory-maps the file, looks up all candidate prefixes of its URLs with one
vectorised binary search, and compares the stored string before it believes a digest.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillroll.session import scratch_path

HEADER = struct.Struct("<qq")


def pack_digests(entries: Mapping[str, int]) -> bytes:
    """The file image of a digest array: counts, digests, string offsets, values, strings."""
    rows = sorted((xxhash.xxh64_intdigest(k.encode()), k.encode(), v) for k, v in entries.items())
    offsets = np.concatenate([[0], np.cumsum([len(k) for _, k, _ in rows], dtype=np.int64)]).astype(np.int64)
    return b"".join([
        HEADER.pack(len(rows), int(offsets[-1])),
        np.array([d for d, _, _ in rows], np.uint64).tobytes(),
        offsets.tobytes(),
        np.array([v for _, _, v in rows], np.int64).tobytes(),
        b"".join(k for _, k, _ in rows),
    ])


class DigestArray:
    """A memory-mapped digest array; ``find`` returns the value of each key, or -1."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            n, size = HEADER.unpack(file.read(HEADER.size))
        at = HEADER.size

        def part(kind, count):
            nonlocal at
            if not count:
                return np.empty(0, kind)
            mapped = np.memmap(path, kind, "r", at, (count,))
            at += mapped.nbytes
            return mapped

        self.digests, self.offsets = part(np.uint64, n), part(np.int64, n + 1)
        self.values, self.strings = part(np.int64, n), part(np.uint8, size)

    def find(self, keys: list[bytes]) -> np.ndarray:
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        first = np.searchsorted(self.digests, digests)
        found = np.full(len(keys), -1, np.int64)
        hits = np.flatnonzero(first < len(self.digests))
        for i in hits[self.digests[first[hits]] == digests[hits]]:
            at = first[i]
            while at < len(self.digests) and self.digests[at] == digests[i]:
                if self.strings[self.offsets[at]:self.offsets[at + 1]].tobytes() == keys[i]:
                    found[i] = self.values[at]
                    break
                at += 1
        return found


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased.

    Empty for a null URL and for one without ``://``.
    """
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_verdict(spark: SparkSession, host: Column, path: Column, rules: Mapping[str, str],
                default: str = "allow") -> Column:
    """Struct column (rule, verdict) for a host and a path.

    ``rules`` maps ``host/path`` to a verdict. A rule fits its host and every subdomain if
    the path starts with the rule's path. The longest fitting rule wins; among equally long
    ones the one with the longer host. Without a fitting rule, or for a null host or path,
    ``rule`` is null and ``verdict`` is ``default``. The rules are configuration: they pass
    through the driver once and reach the executors as a file that Spark distributes.
    """
    names = sorted(rules)
    verdicts = [rules[name] for name in names]
    lengths = sorted({len(name) - name.index("/") for name in names})
    store = scratch_path(spark, "url-rules") + f"/{uuid.uuid4().hex}.digests"
    target = spark._jvm.org.apache.hadoop.fs.Path(store)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(pack_digests({name: i for i, name in enumerate(names)})))
    out.close()
    spark.sparkContext.addFile(store)
    file = store.rsplit("/", 1)[1]

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = DigestArray(SparkFiles.get(file))
        for hosts, paths in batches:
            keys, owners = [], []
            for row, (h, p) in enumerate(zip(hosts, paths)):
                labels = (h or "").split(".")
                for at in range(len(labels)):
                    suffix = ".".join(labels[at:])
                    for length in lengths:
                        if p is not None and length <= len(p):
                            keys.append((suffix + p[:length]).encode())
                            owners.append(row)
            best = [-1] * len(hosts)
            for row, rule in zip(owners, index.find(keys)):
                # Hosts come longest first, so an equally long later rule never wins.
                if rule >= 0 and (best[row] < 0 or len(names[rule]) > len(names[best[row]])):
                    best[row] = int(rule)
            yield pd.DataFrame({"rule": [names[b] if b >= 0 else None for b in best],
                                "verdict": [verdicts[b] if b >= 0 else default for b in best]})

    return judge(host, path)
