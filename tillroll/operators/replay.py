"""Replay of mixed order-line requests (insert, update, delete, delete_order) in order.

Every request must see the effects of all earlier ones. The coupling is local:

* lines are addressed by (order, product), stock by product, headers by order;
* an insert needs its product's stock; an update moves that stock by the change in
  quantity of its (order, product) lines; deletes touch only their lines;
* a delete_order removes one order's lines across products but never touches stock, and
  only its first request on an existing header takes effect.

Each effective delete_order is copied to every (order, product) key of that order that has
requests; orders' untouched keys are purged with a plain anti-join.

The replay has two steps. ``decided_inserts`` settles which inserts find enough stock. It
needs a product's requests in order, but not on one task: they are cut into blocks, which are
all scanned at once from a guess of the stock and lines at their start, and scanned again
until the guesses agree with what earlier blocks leave. After that every key can be replayed
on its own, in a ``mapInPandas`` scan sorted by key and request id that holds one key's state.

That scan emits four kinds of record: a request outcome, a key's final state (whether
its original lines survive and the patch to apply to them), a surviving inserted line,
and a key's total stock change. Spark then rebuilds lines, headers and inventory
with joins.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

# Stands for a missing quantity, and for the quantity of a key without lines.
NOTHING = -2**63
FAR = 2**62
REQUEST = ("product_id long, request_id long, block int, kind string, sales_order_id long, qty long, initial long, "
           "held long, start long, accepted boolean")
DECIDED = f"{REQUEST}, changed boolean, slack long, gap long, left long"

RECORDS = (
    "rec string, request_id long, sales_order_id long, product_id long, outcome string, alive boolean, "
    "qty long, price decimal(19,4), disc decimal(19,4), line_id long, at timestamp_ntz, delta long"
)


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


class _Key:
    __slots__ = ("init_n", "init_min", "init_alive", "patch_q", "patch_p", "patch_d", "inserted")

    def __init__(self, init_n, init_min):
        self.init_n = int(init_n or 0)
        self.init_min = init_min
        self.init_alive = self.init_n > 0
        self.patch_q = None
        self.patch_p = None
        self.patch_d = None
        self.inserted = []  # [line_id, qty, price, disc, at]

    def live(self) -> bool:
        return self.init_alive or bool(self.inserted)

    def min_qty(self):
        values = [row[1] for row in self.inserted]
        if self.init_alive:
            values.append(self.patch_q if self.patch_q is not None else self.init_min)
        values = [v for v in values if v is not None]
        return min(values) if values else None


class _Row:
    __slots__ = _FIELDS = ("product_id", "request_id", "kind", "sales_order_id", "quantity", "unit_price", "discount",
                           "requested_at", "init_n", "init_min", "list_price", "accepted", "new_line_id")


def _rows(pdf: pd.DataFrame):
    """Rows of a batch as light objects, reading each column once as a Python list."""
    columns = [pdf[name].tolist() for name in _Row._FIELDS]
    row = _Row()
    for values in zip(*columns):
        for name, value in zip(_Row._FIELDS, values):
            setattr(row, name, value)
        yield row


def _after(kind: str, held: int, qty: int, accepted: bool) -> int:
    """The smallest quantity on a key's lines after a request, from the one before it."""
    if kind == "insert":
        return held if not accepted else qty if held == NOTHING else min(held, qty)
    if kind == "update":
        return held if NOTHING in (held, qty) else qty
    return NOTHING


def _held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Set ``held`` to the smallest quantity that the key's lines have before each request."""
    key, now = None, NOTHING
    for batch in batches:
        held = []
        columns = ("product_id", "sales_order_id", "kind", "qty", "accepted", "initial")
        for product, order, kind, qty, accepted, initial in zip(*(batch[c].tolist() for c in columns)):
            if (product, order) != key:
                key, now = (product, order), initial
            held.append(now)
            now = _after(kind, now, qty, accepted)
        yield batch.assign(held=held)


def _decide(starts: dict[tuple[int, int], int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Scan of blocks of requests; ``starts`` holds the stock at the start of a (product, block)
    if it isn't the product's own. A key's first request in a block says what its lines hold."""
    def scan(batches):
        place, stock, keys = None, 0, {}
        for batch in batches:
            decided = []
            columns = ("product_id", "block", "sales_order_id", "kind", "qty", "held", "start", "accepted")
            for product, block, order, kind, qty, held, start, before in zip(*(batch[c].tolist() for c in columns)):
                if (product, block) != place:
                    place, keys = (product, block), {}
                    stock = starts.get(place, start)
                held = keys.get(order, held)
                accepted, slack, gap = False, FAR, FAR
                if kind == "insert" and qty > 0:
                    accepted = stock >= qty
                    if accepted:
                        stock -= qty
                        slack = stock
                    else:
                        gap = qty - stock
                elif kind == "update" and held != NOTHING and qty != NOTHING:
                    stock += held - qty
                keys[order] = _after(kind, held, qty, accepted)
                decided.append((accepted, accepted != before, slack, gap, stock))
            accepted, changed, slack, gap, left = zip(*decided) if decided else [()] * 5
            yield batch.assign(accepted=accepted, changed=changed, slack=slack, gap=gap, left=left)
    return scan


def _next_starts(blocks: list[Row], used: list[int]) -> tuple[list[int], bool]:
    """Stock at the start of each of a product's blocks, and whether their decisions hold from there.

    ``used`` are the starts of the last scan. A block's decisions hold for a start that is lower
    by no more than the ``slack`` after an accepted request, and higher by less than the ``gap`` that
    a rejected one met. Otherwise what the block left in the last scan is the best guess.
    """
    start, starts, hold = used[0], [], True
    for block, before in zip(blocks, used):
        starts.append(start)
        shift = start - before
        fits = -block["slack"] <= shift < block["gap"]
        start, hold = block["left"] + shift * fits, hold and fits
    return starts, hold


def decided_inserts(events: DataFrame) -> DataFrame:
    """Which insert requests are accepted: request_id, for those that find enough stock.

    ``events``: the ordered requests of products with known stock, with columns product_id,
    request_id, kind ('insert', 'update', 'delete' or 'purge'), sales_order_id, qty, ``initial``
    (the smallest quantity on the key's lines at first) and ``start`` (the product's stock).
    Missing numbers are NOTHING.

    A first scan settles all products that lie in one block. For the others, scans go on
    until no decision changes and every block starts from what the one before it leaves. Each
    scan settles one more block at least, and mostly all that are left, as decisions rarely hang
    on a few units of stock. The driver sees a few numbers for each block of these products,
    of which a partition holds two at most.
    """
    order, keys = ["block", "product_id", "request_id"], ["product_id", "sales_order_id"]
    columns = [column.split()[0] for column in REQUEST.split(", ")]
    rows = (events.withColumns({"held": F.col("initial"), "accepted": F.lit(False)})
            .repartitionByRange("product_id", "request_id").withColumn("block", F.spark_partition_id())
            .sortWithinPartitions(*order).select(columns))
    starts, accepted = {}, []
    while True:
        rows = rows.mapInPandas(_decide(starts), DECIDED).checkpoint()
        blocks = rows.groupBy("product_id", "block").agg(
            F.first("start").alias("start"), F.max_by("left", "request_id").alias("left"),
            F.max("changed").alias("changed"), F.min("slack").alias("slack"), F.min("gap").alias("gap"))
        spread = blocks.groupBy("product_id").agg(
            F.array_sort(F.collect_list(F.struct("block", "start", "left", "changed", "slack", "gap"))).alias("blocks"))
        following = {}
        for product, found in spread.where(F.size("blocks") > 1).collect():
            places = [(product, block["block"]) for block in found]
            after, hold = _next_starts(found, [starts.get(place, found[0]["start"]) for place in places])
            if not (starts and hold) or any(block["changed"] for block in found):
                following |= dict(zip(places, after))
        unsettled = F.col("product_id").isin(list({product for product, _ in following}))
        accepted.append(rows.where(F.col("accepted") & ~unsettled).select("request_id"))
        if not following:
            return reduce(DataFrame.unionAll, accepted)
        starts = following
        rows = (rows.where(unsettled).select(columns).repartition(*keys).sortWithinPartitions(*keys, "request_id")
                .mapInPandas(_held, REQUEST).repartition("block").sortWithinPartitions(*order))


def _replay(batches):
    """Replay the requests of one (product, order) key after the other."""
    at = k = None
    delta = 0
    out: list[dict] = []

    def emit_key():
        product, order = at
        out.append({"rec": "stock", "product_id": product, "delta": delta})
        out.append({"rec": "key", "sales_order_id": order, "product_id": product, "alive": k.init_alive,
                    "qty": k.patch_q, "price": k.patch_p, "disc": k.patch_d})
        for line_id, q, p, d, when in k.inserted:
            out.append({"rec": "line", "sales_order_id": order, "product_id": product, "line_id": line_id,
                        "qty": q, "price": p, "disc": d, "at": when})

    for pdf in batches:
        for row in _rows(pdf):
            if (row.product_id, row.sales_order_id) != at:
                if at is not None:
                    emit_key()
                at, delta = (row.product_id, row.sales_order_id), 0
                k = _Key(_none(row.init_n), _none(row.init_min))
            kind = row.kind
            qty = _none(row.quantity)
            qty = None if qty is None else int(qty)
            if kind == "insert":
                if row.accepted:
                    delta -= qty
                    price = _none(row.unit_price)
                    price = _none(row.list_price) if price is None else price
                    disc = _none(row.discount)
                    disc = decimal.Decimal(0) if disc is None else disc
                    k.inserted.append([int(row.new_line_id), qty, price, disc, row.requested_at])
                out.append({"rec": "outcome", "request_id": row.request_id,
                            "outcome": "accepted" if row.accepted else "rejected"})
            elif kind == "update":
                if k.live():
                    old = k.min_qty()
                    delta += (old or 0) - ((qty if qty is not None else old) or 0)
                    price = _none(row.unit_price)
                    disc = _none(row.discount)
                    if k.init_alive:
                        k.patch_q = qty if qty is not None else k.patch_q
                        k.patch_p = price if price is not None else k.patch_p
                        k.patch_d = disc if disc is not None else k.patch_d
                    for ins in k.inserted:
                        ins[1] = qty if qty is not None else ins[1]
                        ins[2] = price if price is not None else ins[2]
                        ins[3] = disc if disc is not None else ins[3]
                    outcome = "updated"
                else:
                    outcome = "rejected"
                out.append({"rec": "outcome", "request_id": row.request_id, "outcome": outcome})
            elif kind == "delete":
                found = k.live()
                k.init_alive = False
                k.inserted = []
                out.append({"rec": "outcome", "request_id": row.request_id,
                            "outcome": "deleted" if found else "not_found"})
            elif kind == "purge":
                k.init_alive = False
                k.inserted = []
            if len(out) >= 4096:
                yield _frame(out)
                out = []
    if at is not None:
        emit_key()
    if out:
        yield _frame(out)


_COLUMNS = ["rec", "request_id", "sales_order_id", "product_id", "outcome", "alive", "qty", "price", "disc",
            "line_id", "at", "delta"]


def _frame(records: list[dict]) -> pd.DataFrame:
    """Records as an all-object frame, so a column that is null in every record of a
    batch keeps its declared type instead of turning into floating-point NaN."""
    return pd.DataFrame([[r.get(c) for c in _COLUMNS] for r in records], columns=_COLUMNS, dtype=object)


def new_line_id(request_id: Column) -> Column:
    """Id of the line that an accepted insert request adds; the source's own ids are positive."""
    return -1 - request_id


def replay_requests(requests: DataFrame, lines: DataFrame, headers: DataFrame, inventory: DataFrame,
                    products: DataFrame):
    """Apply ``requests`` (one per request_id, ``action`` already trimmed and lower-cased)
    in request_id order to distinct ``lines``, distinct ``headers`` and ``inventory``.

    Returns ``(lines, headers, inventory, outcomes)``; outcomes hold request_id, action
    and outcome ('accepted'/'rejected' for insert, 'updated'/'rejected' for update,
    'deleted'/'not_found' for delete and delete_order, 'rejected' for anything else).
    """
    spark = requests.sparkSession
    from tillroll.session import checkpoint_root

    checkpoint_root(spark)
    reqs = requests.select("request_id", "requested_at", "action", "sales_order_id", "product_id", "quantity",
                           "unit_price", F.col("discount").cast("decimal(19,4)").alias("discount"))
    line_kinds = ["insert", "update", "delete"]

    # delete_order: only the first request on an existing header takes effect.
    drops = reqs.filter(F.col("action") == "delete_order")
    first = F.row_number().over(Window.partitionBy("sales_order_id").orderBy("request_id")) == 1
    header_ids = headers.select("sales_order_id", F.lit(True).alias("_exists"))
    drops = drops.join(header_ids, "sales_order_id", "left").withColumn(
        "_effective", first & F.col("_exists").isNotNull())
    drop_outcomes = drops.select("request_id", "action", F.when(
        F.col("_effective"), "deleted").otherwise("not_found").alias("outcome"))
    dropped = drops.filter("_effective").select("sales_order_id", "request_id")

    # Requests that never reach a product partition.
    other_outcomes = reqs.filter(~F.col("action").isin(line_kinds + ["delete_order"]) | F.col("action").isNull()).select(
        "request_id", "action", F.lit("rejected").alias("outcome"))
    no_product = reqs.filter(F.col("action").isin(line_kinds) & F.col("product_id").isNull()).select(
        "request_id", "action", F.when(F.col("action") == "delete", "not_found").otherwise("rejected").alias("outcome"))

    events = reqs.filter(F.col("action").isin(line_kinds) & F.col("product_id").isNotNull()).withColumnRenamed(
        "action", "kind")
    touched = events.select("sales_order_id", "product_id").distinct()
    purges = dropped.join(touched, "sales_order_id").select(
        "request_id", F.lit(None).cast("timestamp_ntz").alias("requested_at"), F.lit("purge").alias("kind"),
        "sales_order_id", "product_id", F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("decimal(19,4)").alias("unit_price"), F.lit(None).cast("decimal(19,4)").alias("discount"))
    events = events.unionByName(purges)

    initial = lines.join(touched, ["sales_order_id", "product_id"], "left_semi").groupBy(
        "sales_order_id", "product_id").agg(F.count(F.lit(1)).alias("init_n"), F.min("order_qty").alias("init_min"))
    stock0 = inventory.filter(F.col("quantity").isNotNull()).groupBy("product_id").agg(F.min("quantity").alias("start"))
    prods = products.select("product_id", "list_price", F.lit(True).alias("known"))
    known = events.join(initial, ["sales_order_id", "product_id"], "left").join(prods, "product_id", "left")
    stocked = known.filter("known").join(stock0, "product_id").select(
        "product_id", "request_id", "kind", "sales_order_id", F.col("start").cast("long"),
        *(F.coalesce(F.col(c).cast("long"), F.lit(NOTHING)).alias(name) for c, name in (("quantity", "qty"), ("init_min", "initial"))))
    accepted = decided_inserts(stocked).withColumn("accepted", F.lit(True))
    staged = known.join(accepted, "request_id", "left").select(
        "product_id", "request_id", "kind", "sales_order_id", "quantity", "unit_price", "discount", "requested_at",
        "init_n", "init_min", "list_price", (F.col("accepted").isNotNull() & (F.col("kind") == "insert")).alias("accepted"),
        new_line_id(F.col("request_id")).alias("new_line_id"))
    keys = ["product_id", "sales_order_id"]
    records = (staged.repartition(*keys).sortWithinPartitions(*keys, "request_id")
               .mapInPandas(_replay, RECORDS).checkpoint(eager=True))

    kinds = events.select("request_id", F.col("kind").alias("action")).filter(F.col("action") != "purge")
    line_outcomes = records.filter(F.col("rec") == "outcome").select("request_id", "outcome").join(kinds, "request_id")
    outcomes = (line_outcomes.select("request_id", "action", "outcome")
                .unionByName(drop_outcomes).unionByName(other_outcomes).unionByName(no_product))

    # One pass over the lines: a touched key keeps its lines only if they survived the
    # replay (with the key's patch applied); an untouched key loses them only if its
    # order was deleted.
    key_state = records.filter(F.col("rec") == "key").select(
        "sales_order_id", "product_id", F.col("alive").alias("_alive"), F.col("qty").alias("_q"),
        F.col("price").alias("_p"), F.col("disc").alias("_d"), F.lit(True).alias("_touched"))
    dropped_orders = dropped.select("sales_order_id").distinct().withColumn("_dropped", F.lit(True))
    marked = lines.join(key_state, ["sales_order_id", "product_id"], "left").join(
        dropped_orders, "sales_order_id", "left")
    keep = F.when(F.col("_touched").isNotNull(), F.col("_alive")).otherwise(F.col("_dropped").isNull())
    kept = marked.filter(keep).select(
        "line_id", "sales_order_id", "product_id",
        F.coalesce(F.col("_q").cast("int"), F.col("order_qty")).alias("order_qty"),
        F.coalesce("_p", "unit_price").alias("unit_price"),
        F.coalesce("_d", "unit_price_discount").alias("unit_price_discount"),
        "special_offer_id", "modified_at")
    inserted = records.filter(F.col("rec") == "line").select(
        "line_id", "sales_order_id", "product_id", F.col("qty").cast("int").alias("order_qty"),
        F.col("price").alias("unit_price"), F.col("disc").alias("unit_price_discount"),
        F.lit(1).alias("special_offer_id"), F.col("at").alias("modified_at"))
    new_lines = kept.select(*lines.columns).unionByName(inserted.select(*lines.columns))

    new_headers = headers.join(dropped_orders.select("sales_order_id"), "sales_order_id", "left_anti")
    deltas = records.filter(F.col("rec") == "stock").groupBy("product_id").agg(F.sum("delta").alias("_delta"))
    new_inventory = inventory.join(deltas, "product_id", "left").select(
        *[(F.col("quantity") + F.coalesce("_delta", F.lit(0))).cast("int").alias("quantity") if c == "quantity"
          else F.col(c) for c in inventory.columns])
    return new_lines, new_headers, new_inventory, outcomes
