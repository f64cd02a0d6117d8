"""Change requests against a history table with a current flag (type-2 style, no dates).

Applied one at a time, request (key, x) appends (key, x, current) when the key has no
current row; when some current row holds another value it first closes every current
row; otherwise it changes nothing.

After any request the key's current value is exactly x, so, in request order, a
request changes something precisely when its value differs from the previous request's
value (or, for the first request, from the key's starting current value). The start is
the common value of the current rows, nothing when there are none, and a value that
differs from everything when current rows disagree. Kept requests become rows; the last
kept one per key is current and the key's older current rows are closed. Everything is
a window per key ordered by request, whose size is the key's own request count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DISAGREE = "\u0000disagreeing current rows"


def apply_change_requests(history: DataFrame, requests: DataFrame, key: str, value: str, flag: str,
                          seq: str) -> DataFrame:
    """Return the history after applying ``requests`` (one per ``seq``) in ``seq`` order.

    Existing rows are all kept, repeats included; only their ``flag`` may change.
    Requests with a null value are skipped.
    """
    current = history.filter(F.col(flag)).groupBy(key).agg(
        F.count_distinct(value).alias("_kinds"), F.min(value).alias("_only"))
    start = current.select(key, F.when(F.col("_kinds") == 1, F.col("_only")).otherwise(F.lit(_DISAGREE)).alias("_start"))
    reqs = requests.filter(F.col(value).isNotNull()).select(key, value, seq)
    w = Window.partitionBy(key).orderBy(seq)
    prev = F.coalesce(F.lag(value).over(w), F.col("_start"))
    kept = reqs.join(start, key, "left").withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col(value)))
    last = kept.groupBy(key).agg(F.max(seq).alias("_last"))
    appended = kept.join(last, key).select(key, value, (F.col(seq) == F.col("_last")).alias(flag))
    changed = last.select(key, F.lit(True).alias("_changed"))
    closed = history.join(changed, key, "left").select(
        *[F.when(F.col("_changed").isNotNull(), F.lit(False)).otherwise(F.col(flag)).alias(flag) if c == flag
          else F.col(c) for c in history.columns])
    return closed.unionByName(appended.select(*history.columns))
