"""Replaying lot, sale, void and edit records together, in arrival order.

A sale takes stock that earlier lot records created and locks the lots it
takes from; a void unlocks them again.  So the records of a product are folded
in ``seq`` order.  Products are folded together where a valid record may move a
lot or a sale from one to the other; all other products go in parallel.

Catalogue records play no part: archived products still trade, and no record
can name a product that the catalogue did not hold at the start.

Most records are sale requests that no later record names.  In large groups of
linked products, they are gathered into rows of many requests, one product each,
before the fold.  It posts all requests of a product that arrived since its stock
was last looked at in one step, a run, and notes which lots the run took from.
What each request took from which lot is worked out after the fold, in parallel.

The state of a fold is its lots, the number of allocations that lock each of
them, and the sales that later records void or edit; all other sales leave it
as soon as they are posted.
"""

from __future__ import annotations

import heapq
import struct
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StringType, StructField, StructType

from lotwise.functions.exprs import landed_cost, strict_date
from lotwise.operators.folds import sorted_fold
from lotwise.operators.graph import connected_components
from lotwise.operators.validate import distinct_records, lot_reason, sale_reason, validate_lots, validate_sales
from lotwise.session import stored

K_PRODUCT, K_LOT, K_SALE, K_EVENT = 0, 1, 2, 3
SOURCE_LOT, SOURCE_SALE, SOURCE_CHANGE = "lot_changes", "sale_requests", "sale_changes"

# One table for all that a fold returns; ``row`` says what a row is:
#   outcome     of a record
#   lot         left at the end: id (target_id), product, units left, cost of one (cogs), day, allocations that lock it
#   sale        standing at the end: id (target_id), product, units, cost of goods
#   allocation  of such a sale (target_id) from a lot: units, cost of one (cogs)
#   lot_units   open units that lot records added to a product, net
#   movement    what a record (seq) that succeeded added to a product's open units and to their value (cogs), at
#               ``updated``; fields_seq names the record whose sale fields it replaced (only if asked for)
# ``fields_seq`` names the record that holds the current fields (-1: the opening
# lot); ``created`` and ``updated`` are microseconds (-1: as in the opening lot).
REPLAYED = StructType(
    [
        StructField("row", StringType()),
        StructField("seq", LongType()),
        StructField("table_name", StringType()),
        StructField("op", StringType()),
        StructField("target_id", LongType()),
        StructField("status", StringType()),
        StructField("reason", StringType()),
        StructField("units", LongType()),
        StructField("cogs", DoubleType()),
        StructField("product_id", LongType()),
        StructField("lot_id", LongType()),
        StructField("fields_seq", LongType()),
        StructField("created", LongType()),
        StructField("updated", LongType()),
        StructField("day", LongType()),
        StructField("locks", LongType()),
    ]
)

# A run of requests for one product (row 'run'; ``reason`` is that of the refused ones).  Columns of 8-byte numbers, one after the other:
#   requests   number, time and accepted units of each request (0: refused)
#   lots       that the run took from in turn: id, units, cost of one
_RUN = StructType([StructField("requests", BinaryType()), StructField("lots", BinaryType())])
# Requests for one product in one row of a fold: ``requests`` holds the number, time and quantity of each.
MANY_REQUESTS = "requests"
_GATHERED = "comp long, product_id long, seq long, requests binary"
REQUESTS_PER_ROW, LARGE_GROUP = 5_000, 100_000
_ROWS_PER_FRAME, _REQUESTS_PER_FRAME = 10_000, 100_000

# What rows about requests state.
_REQUEST = {"table_name": SOURCE_SALE, "op": "request"}
_OUTCOME = ("seq", "target_id", "status", "reason", "units", "cogs", "product_id")
_SOLD = ("target_id", "units", "cogs", "product_id", "fields_seq", "created")
_MOVED = ("seq", "target_id", "product_id", "updated", "units", "cogs")

_COLS = ["comp", "kind", "seq", "source", "op", "target", "product_id", "day", "qty", "cost", "vreason", "named", "at", "lot", "created", "locks"]
_SALE_FIELDS = ["seq", "product_id", "sale_date", "quantity_sold", "sale_price_php", "delivery_cost_php", "notes", "received_at"]


@dataclass(slots=True)
class _Lot:
    product: int
    day: int
    left: int
    cost: float
    fields_seq: int
    created: int
    updated: int
    locks: int = 0


@dataclass(slots=True)
class _Sale:
    product: int
    units: int
    taken: list[tuple[int, int, float]]
    fields_seq: int
    created: int

    @property
    def cogs(self) -> float:
        return sum(units * cost for _, units, cost in self.taken)


def _columns(tables: Sequence[bytes]) -> np.ndarray:
    """The three columns of tables that hold theirs one after the other."""
    return np.concatenate([np.frombuffer(table, "int64").reshape(3, -1) for table in tables], axis=1)


def _admitted(quantities: np.ndarray, stock: int) -> np.ndarray:
    """Units that each request gets if it is met in full or not at all, in order."""
    given = np.zeros_like(quantities)
    for i in np.flatnonzero(quantities <= stock).tolist():
        units = int(quantities[i])
        if units <= stock:
            given[i] = units
            stock -= units
    return given


class _Waiting:
    """Requests for one product in order of arrival (number, time, quantity), of which the first ``done`` are posted."""

    __slots__ = ("table", "totals", "done")

    def __init__(self, requests: bytes):
        self.table = _columns([requests])
        self.totals = np.cumsum(self.table[2])
        self.done = 0


class _Books:
    """Lots and sales of the products that are folded together."""

    def __init__(self, runs: list[tuple]):
        self.products: set[int] = set()
        self.lots: dict[int, _Lot] = {}
        self.sales: dict[int, _Sale] = {}
        self.open: dict[int, int] = defaultdict(int)
        self.lot_units: dict[int, int] = defaultdict(int)
        # Per product (day, id) of lots that may hold units; checked when popped.
        self.queues: dict[int, list[tuple[int, int]]] = defaultdict(list)
        # Per product, open units and their value that the record at hand added.
        self.moved: dict[int, list] = {}
        self.waiting: dict[int, _Waiting] = {}
        self.runs = runs

    def receive(self, product: int, requests: bytes) -> None:
        """Let requests wait until the stock of their product matters."""
        self.catch_up(product)
        self.waiting[product] = _Waiting(requests)

    def catch_up(self, product: int, seq: int | None = None) -> None:
        """Post the waiting requests for a product that arrived before ``seq``, or all."""
        waiting = self.waiting.get(product)
        if waiting is None:
            return
        start, count = waiting.done, len(waiting.totals)
        end = count if seq is None else int(waiting.table[0].searchsorted(seq))
        if end == count:
            del self.waiting[product]
        if end == start:
            return
        waiting.done = end
        run, totals, reason = waiting.table[:, start:end], waiting.totals[start:end], None
        before = int(waiting.totals[start - 1]) if start else 0
        takers, needed = run[1], int(totals[-1]) - before
        stock = self.open[product] if product in self.products else 0
        if needed > stock:
            reason = self.refusal(product, needed)
            run = np.stack([run[0], run[1], _admitted(run[2], stock)])
            met = run[2] > 0
            takers, totals, needed, before = run[1][met], np.cumsum(run[2][met]), int(run[2].sum()), 0
        taken = self.take(product, needed, -1)
        first = 0
        for lot_id, units, _ in taken:
            # The requests that got the first and the last of these units, and all between them, lock the lot.
            before += units
            needed -= units
            last = int(totals.searchsorted(before)) if needed else len(totals) - 1
            lot = self.lots[lot_id]
            lot.locks += last - first
            lot.updated = int(takers[last])
            first = last + 1 if needed and totals[last] == before else last
        lot_ids, lot_units, lot_costs = zip(*taken) if taken else ((), (), ())
        n = len(taken)
        lots = struct.pack(f"={2 * n}q{n}d", *lot_ids, *lot_units, *lot_costs)
        self.runs.append((int(run[0, 0]), product, reason, run.tobytes(), lots))

    def _shift(self, lot: _Lot, before: int, after: int) -> None:
        """Note that a lot holds ``after`` units and no longer ``before``."""
        units = max(after, 0) - max(before, 0)
        self.open[lot.product] += units
        moved = self.moved.setdefault(lot.product, [0, 0.0])
        moved[0] += units
        if units:
            moved[1] += units * lot.cost

    def place(self, lot_id: int, lot: _Lot) -> int:
        """Put a lot on the shelf; returns its open units."""
        self.lots[lot_id] = lot
        self._shift(lot, 0, lot.left)
        heapq.heappush(self.queues[lot.product], (lot.day, lot_id))
        return max(lot.left, 0)

    def unplace(self, lot_id: int) -> None:
        lot = self.lots.pop(lot_id)
        self._shift(lot, lot.left, 0)
        self.lot_units[lot.product] -= max(lot.left, 0)

    def take(self, product: int, needed: int, at: int) -> list[tuple[int, int, float]]:
        """Take units from the oldest lots first: lot, units and cost of one.

        Nearly all records come here, so lots are changed in place.
        """
        queue, lots, taken = self.queues[product], self.lots, []
        units_moved, value_moved = self.moved.get(product, (0, 0.0))
        wanted = needed
        while needed > 0 and queue:
            day, lot_id = queue[0]
            lot = lots.get(lot_id)
            if lot is None or lot.left <= 0 or lot.product != product or lot.day != day:
                heapq.heappop(queue)
                continue
            units = needed if needed < lot.left else lot.left
            lot.left -= units
            lot.locks += 1
            lot.updated = at
            value_moved -= units * lot.cost
            taken.append((lot_id, units, lot.cost))
            needed -= units
        self.open[product] -= wanted - needed
        self.moved[product] = [units_moved - wanted + needed, value_moved]
        return taken

    def _move(self, lot_id: int, units: int) -> None:
        """Return ``units`` to a lot, or take them if negative."""
        lot = self.lots[lot_id]
        before = lot.left
        lot.left += units
        lot.locks += 1 if units < 0 else -1
        self._shift(lot, before, lot.left)
        if before <= 0 < lot.left:
            heapq.heappush(self.queues[lot.product], (lot.day, lot_id))

    def add_taken(self, r: dict) -> None:
        """Note what a sale of an earlier fold took from one lot."""
        sale = self.sales.setdefault(r["target"], _Sale(r["product_id"], 0, [], r["seq"], r["created"]))
        sale.units += r["qty"]
        sale.taken.append((r["lot"], r["qty"], r["cost"]))

    def give_back(self, sale: _Sale) -> None:
        for lot_id, units, _ in sale.taken:
            self._move(lot_id, units)

    def take_again(self, sale: _Sale) -> None:
        for lot_id, units, _ in sale.taken:
            self._move(lot_id, -units)

    def stamp(self, sale: _Sale, at: int) -> None:
        for lot_id, _, _ in sale.taken:
            self.lots[lot_id].updated = at

    def lot_record(self, r: dict) -> tuple[str, str | None, int, float]:
        lot, reason = self.lots.get(r["target"]), None
        if r["op"] in ("update", "delete"):
            reason = "not_found" if lot is None else "locked" if lot.locks else None
        reason = reason or r["vreason"]
        if reason is None and r["op"] != "delete" and r["product_id"] not in self.products:
            reason = "unknown_product"
        if reason is None and r["op"] == "add" and lot is not None:
            reason = "lot_exists"
        if reason:
            return "rejected", reason, 0, 0.0
        if lot is not None:
            self.unplace(r["target"])
        if r["op"] == "delete":
            return "applied", None, 0, 0.0
        created = r["at"] if lot is None else lot.created
        new = _Lot(r["product_id"], r["day"], r["qty"], r["cost"], r["seq"], created, r["at"])
        self.lot_units[new.product] += self.place(r["target"], new)
        return "applied", None, new.left, 0.0

    def refusal(self, product: int, needed: int) -> str | None:
        """Why a valid request cannot be met, if it cannot."""
        if product not in self.products:
            return "unknown_product"
        return "insufficient_stock" if self.open[product] < needed else None

    def sale_change(self, r: dict) -> tuple[str, str | None, int, float]:
        sale = self.sales.get(r["target"])
        if r["op"] not in ("void", "edit"):
            return "rejected", "bad_op", 0, 0.0
        if sale is None:
            return "rejected", "not_found", 0, 0.0
        if r["op"] == "void":
            self.give_back(sale)
            self.stamp(sale, r["at"])
            del self.sales[r["target"]]
            return "voided", None, sale.units, sale.cogs
        if r["vreason"] or r["product_id"] not in self.products:
            return "rejected", r["vreason"] or "unknown_product", 0, 0.0
        self.give_back(sale)
        if self.open[r["product_id"]] < r["qty"]:
            self.take_again(sale)
            return "rejected", "insufficient_stock", 0, 0.0
        self.stamp(sale, r["at"])
        new = _Sale(r["product_id"], r["qty"], self.take(r["product_id"], r["qty"], r["at"]), r["seq"], sale.created)
        self.sales[r["target"]] = new
        return "edited", None, new.units, new.cogs

    def closing_rows(self) -> Iterator[tuple]:
        """Lots, added units and the sales that records named, once no request waits."""
        for product in list(self.waiting):
            self.catch_up(product)
        for lot_id, x in self.lots.items():
            yield ("lot", -1, None, None, lot_id, None, None, x.left, x.cost, x.product, -1, x.fields_seq, x.created, x.updated, x.day, x.locks)
        for product, units in self.lot_units.items():
            yield ("lot_units", -1, None, None, -1, None, None, units, None, product, -1, -1, -1, -1, -1, -1)
        for sale_id, sale in self.sales.items():
            yield ("sale", -1, None, None, sale_id, None, None, sale.units, sale.cogs, sale.product, -1, sale.fields_seq, sale.created, -1, -1, -1)
            for lot_id, units, cost in sale.taken:
                yield ("allocation", -1, None, None, sale_id, None, None, units, cost, sale.product, lot_id, -1, -1, -1, -1, -1)


def _table(stated: dict[str, Sequence], n: int, **same: str) -> pd.DataFrame:
    """``n`` rows of :data:`REPLAYED` that state only some columns; ``same`` holds what they have in common."""
    types = {LongType(): "int64", DoubleType(): "float64"}
    columns = {}
    for field in REPLAYED:
        kind = types.get(field.dataType, "object")
        if field.name in stated:
            columns[field.name] = np.array(stated[field.name], dtype=kind)
        else:
            columns[field.name] = np.full(n, same.get(field.name, -1 if kind == "int64" else None), dtype=kind)
    return pd.DataFrame(columns)


def _frame(rows: Sequence[tuple], names: tuple[str, ...], **same: str) -> pd.DataFrame:
    """As :func:`_table`, from tuples of ``names``; requests are many, so whole columns are made at once."""
    return _table(dict(zip(names, zip(*rows))), len(rows), **same)


def _run_frames(runs: list[tuple]) -> Iterator[pd.DataFrame]:
    """All ``runs``, which are then forgotten."""
    for part in batched(runs, _ROWS_PER_FRAME):
        requests, lots = zip(*(run[3:] for run in part))
        yield _frame([run[:3] for run in part], ("seq", "product_id", "reason"), row="run").assign(requests=requests, lots=lots)
    runs.clear()


def _replay_fold(batches: Iterator[pd.DataFrame], movements: bool = False) -> Iterator[pd.DataFrame]:
    runs: list[tuple] = []
    comp, books = None, _Books(runs)
    for batch in batches:
        rows: list[tuple] = []
        requests, sold, allocated, moved = [], [], [], []
        for i, values in enumerate(zip(*(batch[c].tolist() for c in _COLS), strict=True)):
            group, kind, seq, source, op, target, product, day, needed, cost, reason, named, at, _, created, locks = values
            if group != comp:
                for row in books.closing_rows():
                    rows.append(row)
                    if len(rows) == _ROWS_PER_FRAME:
                        yield _frame(rows, REPLAYED.names)
                        rows.clear()
                comp, books = group, _Books(runs)
            if op == MANY_REQUESTS:
                books.receive(product, batch["requests"].iat[i])
                continue
            if kind == K_EVENT and source == SOURCE_SALE:
                if reason is None and product in books.waiting:
                    books.catch_up(product, seq)
                reason = reason or books.refusal(product, needed)
                if reason:
                    requests.append((seq, target, "rejected", reason, 0, 0.0, product))
                    continue
                books.moved.clear()
                taken = books.take(product, needed, at)
                cogs = sum([units * cost for _, units, cost in taken])
                requests.append((seq, target, "accepted", None, needed, cogs, product))
                if named:
                    books.sales[target] = _Sale(product, needed, taken, seq, at)
                else:
                    sold.append((target, needed, cogs, product, seq, at))
                    allocated.extend([(target, product, *part) for part in taken])
                if movements:
                    moved.append((seq, target, product, at, *books.moved[product]))
                continue
            if kind == K_LOT:
                books.place(target, _Lot(product, day, needed, cost, seq, created, at, locks))
                continue
            if kind == K_PRODUCT:
                books.products.add(product)
                continue
            r = dict(zip(_COLS, values, strict=True))
            if r["kind"] == K_SALE:
                books.add_taken(r)
                continue
            replaced = books.sales.get(r["target"]) if r["source"] == SOURCE_CHANGE else None
            concerned = replaced if r["source"] == SOURCE_CHANGE else books.lots.get(r["target"])
            if concerned:
                books.catch_up(concerned.product, seq)
            books.catch_up(product, seq)
            books.moved.clear()
            if r["source"] == SOURCE_LOT:
                result = books.lot_record(r)
            else:
                result = books.sale_change(r)
            rows.append(("outcome", r["seq"], r["source"], r["op"], r["target"], *result, r["product_id"], -1, -1, -1, -1, -1, -1))
            if movements and result[0] != "rejected":
                for product, (units, value) in books.moved.items():
                    fields = replaced.fields_seq if replaced and replaced.product == product else -1
                    rows.append(("movement", r["seq"], r["source"], r["op"], r["target"], None, None, units, value, product, -1, fields, -1, r["at"], -1, -1))
        yield _frame(rows, REPLAYED.names)
        yield from _run_frames(runs)
        yield _frame(requests, _OUTCOME, row="outcome", **_REQUEST)
        yield _frame(sold, _SOLD, row="sale")
        yield _frame(allocated, ("target_id", "product_id", "lot_id", "units", "cogs"), row="allocation")
        if movements:
            yield _frame(moved, _MOVED, row="movement", **_REQUEST)
    for left in batched(books.closing_rows(), _ROWS_PER_FRAME):
        yield _frame(left, REPLAYED.names)
    yield from _run_frames(runs)


def _fold_to_runs(batches: Iterator[pd.DataFrame], movements: bool) -> Iterator[pd.DataFrame]:
    """The fold with the columns of runs in every row."""
    for frame in _replay_fold(batches, movements):
        if len(frame):
            yield frame if "requests" in frame else frame.assign(**dict.fromkeys(_RUN.names))


def _settle_runs(batches: Iterator[pd.DataFrame], movements: bool) -> Iterator[pd.DataFrame]:
    """What each request of a run came to: the rows that it would have in a fold of single requests."""
    for batch in batches:
        lengths = batch["requests"].map(len) // 24
        for _, runs in batch.groupby(lengths.cumsum() // _REQUESTS_PER_FRAME):
            yield from _settled(runs, lengths[runs.index], movements)


def _settled(runs: pd.DataFrame, lengths: pd.Series, movements: bool) -> Iterator[pd.DataFrame]:
    seqs, times, accepted = _columns(runs["requests"])
    lot_ids, lot_units, lot_costs = _columns(runs["lots"])
    products, reasons = runs["product_id"].repeat(lengths).to_numpy(), runs["reason"].repeat(lengths).to_numpy()
    # The accepted units of a run are those it took from lots, so both divide the same line.
    ends, lot_ends = np.cumsum(accepted), np.cumsum(lot_units)
    cuts = np.union1d(ends, lot_ends)
    cuts = cuts[cuts > 0].astype("int64")
    units, request, lot = np.diff(cuts, prepend=0), ends.searchsorted(cuts), lot_ends.searchsorted(cuts)
    costs = lot_costs.view("float64")[lot]
    cogs = np.bincount(request, units * costs, len(seqs))
    met = accepted > 0
    status, reasons = np.where(met, "accepted", "rejected"), np.where(met, None, reasons)
    yield _table(dict(zip(_OUTCOME, (seqs, seqs, status, reasons, accepted, cogs, products))), len(seqs), row="outcome", **_REQUEST)
    sold = [x[met] for x in (seqs, accepted, cogs, products, seqs, times)]
    yield _table(dict(zip(_SOLD, sold)), len(sold[0]), row="sale")
    taken = {"target_id": seqs[request], "product_id": products[request], "lot_id": lot_ids[lot], "units": units, "cogs": costs}
    yield _table(taken, len(cuts), row="allocation")
    if movements:
        moved = [x[met] for x in (seqs, seqs, products, times, -accepted, -cogs)]
        yield _table(dict(zip(_MOVED, moved)), len(moved[0]), row="movement", **_REQUEST)


@dataclass(frozen=True)
class Replay:
    """The stored result of a replay, and the tables that it came from.

    Lots and sales are joined by shuffles, since their compressed files look small
    enough to broadcast long before their rows are.
    """

    rows: DataFrame
    lots_before: DataFrame
    lot_changes: DataFrame
    sale_requests: DataFrame
    sale_changes: DataFrame

    def _rows(self, row: str) -> DataFrame:
        return self.rows.where(F.col("row") == row)

    @property
    def outcomes(self) -> DataFrame:
        """``seq, table_name, op, target_id, status, reason, units, cogs`` of every distinct record.

        ``target_id`` is a lot or a sale; ``status`` is 'applied', 'accepted',
        'voided', 'edited' or 'rejected'; ``units`` are those left in the lot,
        sold or returned.
        """
        target = F.when(F.col("target_id") != -1, F.col("target_id")).alias("target_id")
        return self._rows("outcome").select("seq", "table_name", "op", target, "status", "reason", "units", "cogs")

    @property
    def lot_units(self) -> DataFrame:
        """``product_id, lot_units``: open units that lot records added, less those they removed."""
        return self._rows("lot_units").select("product_id", F.col("units").alias("lot_units"))

    @property
    def lots(self) -> DataFrame:
        """The lots at the end, as ``purchase_batches``; every change of stock or fields moves ``updated_at``."""
        left = self._rows("lot").select(
            F.col("target_id").alias("id"), F.col("units").alias("remaining_qty"), "fields_seq",
            F.when(F.col("created") != -1, F.timestamp_micros("created")).alias("created"),
            F.when(F.col("updated") != -1, F.timestamp_micros("updated")).alias("updated"),
        ).hint("merge")
        columns = self.lots_before.columns
        opening = self.lots_before.drop("remaining_qty").join(left.where("fields_seq = -1").drop("fields_seq"), "id")
        from_records = left.where("fields_seq <> -1").join(
            validate_lots(self.lot_changes).withColumnRenamed("seq", "fields_seq"), "fields_seq"
        )
        # An updated opening lot keeps the time it was first written.
        first_written = self.lots_before.select("id", "created_at")
        recorded = from_records.join(first_written.hint("merge"), "id", "left").withColumn("updated_at", F.col("updated"))
        return (
            opening.withColumn("updated_at", F.coalesce("updated", "updated_at"))
            .select(columns)
            .unionByName(recorded.withColumn("created_at", F.coalesce("created", "created_at")).select(columns))
        )

    @property
    def movements(self) -> DataFrame:
        """What every record that succeeded added to the open units of a product, and to their value.

        ``replaced_seq`` names the record that held the sale's fields before, if
        it was a sale of this product.  ``product_id`` is -1 for lots without one.
        """
        return self._rows("movement").select(
            "product_id", "seq", "table_name", "op", F.timestamp_micros("updated").alias("received_at"), F.col("units").alias("units_change"),
            F.col("cogs").alias("value_change"), F.when(F.col("fields_seq") != -1, F.col("fields_seq")).alias("replaced_seq"),
        )

    @property
    def stated_sales(self) -> DataFrame:
        """The typed fields of every valid sale request and edit, by ``seq``."""
        edits = self.sale_changes.where("op = 'edit'").select(_SALE_FIELDS)
        return validate_sales(self.sale_requests.select(_SALE_FIELDS)).unionByName(validate_sales(edits)).where("valid")

    @property
    def sales(self) -> DataFrame:
        """The sales standing at the end, as the ledger's ``sales``, with their ``cogs``."""
        standing = self._rows("sale").select(
            F.col("target_id").alias("id"), F.col("fields_seq").alias("seq"), "cogs",
            F.when(F.col("created") != -1, F.timestamp_micros("created")).alias("created_at"),
        )
        return standing.hint("merge").join(self.stated_sales, "seq").select("id", *_SALE_FIELDS[1:-1], "created_at", "cogs")

    @property
    def allocations(self) -> DataFrame:
        """What each standing sale took from which lot, as ``sale_batch_allocations``."""
        return self._rows("allocation").select(
            F.col("target_id").alias("sale_id"), F.col("lot_id").alias("batch_id"),
            F.col("units").alias("units_taken"), F.col("cogs").alias("landed_cost_per_unit_php"),
        )


def _known(column: str | Column, otherwise: int = -1) -> Column:
    """An integer without nulls, as folds need it."""
    return F.coalesce(column, F.lit(otherwise)).cast("long")


def opening_lots(lots: DataFrame) -> DataFrame:
    """Lots of the ledger as a fold leaves them: rows of :data:`REPLAYED`."""
    stated = {
        "row": F.lit("lot"), "target_id": F.col("id"), "product_id": _known("product_id"), "units": _known("remaining_qty", 0),
        "cogs": landed_cost(), "day": _known(F.unix_date("purchase_date"), 0), "locks": _known(F.lit(0)),
    }
    unset = lambda f: F.lit(-1 if f.dataType == LongType() else None).cast(f.dataType)
    return lots.select(*(stated.get(f.name, unset(f)).alias(f.name) for f in REPLAYED))


def rows_in_order(
    products: DataFrame, lots: DataFrame, taken: DataFrame | None, lot_changes: DataFrame, sale_requests: DataFrame, sale_changes: DataFrame
) -> DataFrame:
    """What a fold starts from and every distinct record, with the group of products (``comp``) that each belongs to.

    ``lots`` are rows of :data:`REPLAYED`.  So is ``taken``: the allocations of
    earlier sales that the records name, with ``fields_seq`` and ``created`` of the sale.
    ``home`` is the product that a record's lot or sale belongs to, negative if there is none.

    Lots and requests are joined by shuffles: their compressed files look small
    enough to broadcast long before their rows are.
    """
    lrec, srec, crec = (distinct_records(x) for x in (lot_changes, sale_requests, sale_changes))
    named = crec.select(F.col("sale_seq").alias("_named")).distinct()
    no_text, no_cost = F.lit(None).cast("string"), F.lit(None).cast("double")

    # A lot's home is its opening product, else the first product its records name.
    first_named = lrec.filter(F.col("product_id").isNotNull()).groupBy(F.col("lot_id").alias("_fl")).agg(
        F.min_by("product_id", "seq").alias("_first_p")
    )
    lot_home = lots.select(F.col("target_id").alias("_lid"), F.when(F.col("product_id") != -1, F.col("product_id")).alias("_lp"))
    lot_events = (
        lrec.join(lot_home.hint("merge"), F.col("lot_id") == F.col("_lid"), "left")
        .join(first_named.hint("merge"), F.col("lot_id") == F.col("_fl"), "left")
        .select(
            "seq", F.lit(SOURCE_LOT).alias("source"), "op", _known("lot_id").alias("target"),
            _known("product_id").alias("product_id"),
            _known(F.unix_date(strict_date("purchase_date")), 0).alias("day"), _known("quantity", 0).alias("qty"),
            landed_cost(
                "unit_price_aud", "exchange_rate", F.coalesce("shipping_aud", F.lit(0.0)),
                F.coalesce("customs_php", F.lit(0.0)), "quantity",
            ).alias("cost"),
            lot_reason().alias("vreason"), F.lit(False).alias("named"), _known(F.unix_micros("received_at")).alias("at"),
            # Records of a lot that never has a product need no state: a key of their own.
            F.coalesce("_lp", "_first_p", -_known("lot_id") - 2).alias("home"), F.lit(True).alias("movable"),
        )
    )
    sale_events = srec.join(named.hint("merge"), F.col("seq") == F.col("_named"), "left").select(
        "seq", F.lit(SOURCE_SALE).alias("source"), F.lit("request").alias("op"), F.col("seq").alias("target"),
        _known("product_id").alias("product_id"), F.lit(0).cast("long").alias("day"), _known("quantity_sold", 0).alias("qty"),
        no_cost.alias("cost"), sale_reason().alias("vreason"), F.col("_named").isNotNull().alias("named"),
        _known(F.unix_micros("received_at")).alias("at"), F.coalesce("product_id", -F.col("seq") - 2).alias("home"),
    )
    origin = srec.select(F.col("seq").alias("_sid"), F.col("product_id").alias("_p0"), sale_reason().isNull().alias("_valid"))
    if taken is not None:
        origin = origin.unionByName(taken.select(F.col("target_id").alias("_sid"), F.col("product_id").alias("_p0"), F.lit(True).alias("_valid")).distinct())
    change_events = crec.join(origin.hint("merge"), F.col("sale_seq") == F.col("_sid"), "left").select(
        "seq", F.lit(SOURCE_CHANGE).alias("source"), "op", _known("sale_seq").alias("target"),
        _known(F.when(F.col("op") == "edit", F.col("product_id"))).alias("product_id"), F.lit(0).cast("long").alias("day"),
        _known("quantity_sold", 0).alias("qty"), no_cost.alias("cost"), F.when(F.col("op") == "edit", sale_reason()).alias("vreason"),
        F.lit(False).alias("named"), _known(F.unix_micros("received_at")).alias("at"),
        F.coalesce("_p0", -F.col("seq") - 2).alias("home"), F.coalesce("_valid", F.lit(False)).alias("movable"),
    )
    # Only a valid record that names another product of the catalogue can move a lot or a sale.
    moves = lot_events.unionByName(change_events).where("movable and vreason is null and home >= 0 and product_id >= 0 and home <> product_id")
    links = moves.select(F.col("home").alias("src"), F.col("product_id").alias("dst")).distinct()
    comps = connected_components(links.join(products.select(F.col("id").alias("dst")), "dst", "left_semi"))
    comps = comps.select(F.col("node").alias("_node"), F.col("component").alias("_comp"))

    def tagged(rows: DataFrame, kind: int) -> DataFrame:
        placed = rows.join(comps, F.col("home") == F.col("_node"), "left")
        added = {"comp": F.coalesce("_comp", "home"), "kind": F.lit(kind).cast("long")}
        missing = {c: _known(F.lit(None)) for c in ("lot", "created", "locks") if c not in rows.columns}
        return placed.withColumns(added | missing).select(*_COLS, "home")

    def opening(rows: DataFrame, **columns: Column) -> DataFrame:
        blank = dict.fromkeys(("source", "op", "vreason"), no_text) | dict.fromkeys(("seq", "target", "day", "qty", "at", "lot", "created", "locks"), _known(F.lit(None)))
        return rows.select(*(c.alias(n) for n, c in (blank | {"cost": no_cost, "named": F.lit(False)} | columns).items()))

    product_rows = opening(products, product_id=F.col("id"), home=F.col("id"))
    lot_rows = opening(
        lots, product_id=F.col("product_id"), home=F.col("product_id"), target=F.col("target_id"), seq=F.col("fields_seq"),
        day=F.col("day"), qty=F.col("units"), cost=F.col("cogs"), at=F.col("updated"), created=F.col("created"), locks=F.col("locks"),
    )
    rows = tagged(product_rows, K_PRODUCT).unionByName(tagged(lot_rows, K_LOT))
    if taken is not None:
        sale_rows = opening(
            taken, product_id=F.col("product_id"), home=F.col("product_id"), target=F.col("target_id"), seq=F.col("fields_seq"),
            qty=F.col("units"), cost=F.col("cogs"), lot=F.col("lot_id"), created=F.col("created"),
        )
        rows = rows.unionByName(tagged(sale_rows, K_SALE))
    for events in (lot_events, sale_events, change_events):
        rows = rows.unionByName(tagged(events, K_EVENT))
    return rows


def _gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for the requests of a product and part that follow each other in a batch."""
    for batch in batches:
        groups = batch[["product_id", "part"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]).any(axis=1)][: len(batch)])
        columns = batch[["seq", "at", "qty"]].to_numpy("int64").T
        requests = [columns[:, a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(batch)])]
        yield batch.iloc[starts][["comp", "product_id", "seq"]].assign(requests=requests)


def _gathered(requests: DataFrame, requests_per_row: int) -> DataFrame:
    """Valid requests as rows of many; products with over ``requests_per_row`` have theirs in several parts, by ``seq``."""
    counts = requests.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_lo"), F.max("seq").alias("_hi"))
    busy = counts.where(F.col("_n") > requests_per_row).select(
        F.col("product_id").alias("_busy"), "_lo", F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.ceil(F.col("_n") / requests_per_row)).alias("_width")
    )
    part = F.coalesce(F.floor((F.col("seq") - F.col("_lo")) / F.col("_width")), F.lit(0)).alias("part")
    parts = requests.join(F.broadcast(busy), F.col("product_id") == F.col("_busy"), "left").select("comp", "product_id", part, "seq", "at", "qty")
    return sorted_fold(parts, ["product_id", "part"], ["seq"], _gather, _GATHERED).select(
        "*", F.col("seq").alias("target"), F.lit(K_EVENT).cast("long").alias("kind"), F.lit(SOURCE_SALE).alias("source"), F.lit(MANY_REQUESTS).alias("op"),
        *(_known(F.lit(None)).alias(c) for c in ("day", "qty", "at", "lot", "created", "locks")), F.lit(False).alias("named"),
    )


def fold_rows(rows: DataFrame, movements: bool = False, large_group: int = LARGE_GROUP, requests_per_row: int = REQUESTS_PER_ROW) -> DataFrame:
    """Apply records to what each group starts from; the result is stored.

    Groups with over ``large_group`` requests have theirs gathered.
    """
    rows = stored(rows.select(_COLS), "records")
    # Products, lots and earlier sales come first, then records by seq.
    keys = ["comp"], ["kind", "seq", "target"]
    plain = (F.col("kind") == K_EVENT) & (F.col("source") == SOURCE_SALE) & F.col("vreason").isNull() & ~F.col("named")
    sizes = rows.where(plain).groupBy("comp").agg(F.count(F.lit(1)).alias("_n"))
    large = stored(sizes.where(F.col("_n") > large_group).select(F.col("comp").alias("_large")), "large-groups")
    if large.isEmpty():
        return stored(sorted_fold(rows, *keys, partial(_replay_fold, movements=movements), REPLAYED), "replay")
    marked = rows.join(F.broadcast(large), F.col("comp") == F.col("_large"), "left")
    gathered = plain & F.col("_large").isNotNull()
    ordered = marked.where(~F.coalesce(gathered, F.lit(False))).drop("_large").unionByName(
        _gathered(marked.where(gathered), requests_per_row), allowMissingColumns=True
    )
    schema = StructType(REPLAYED.fields + _RUN.fields)
    folded = stored(sorted_fold(ordered, *keys, partial(_fold_to_runs, movements=movements), schema), "replay")
    runs = folded.where("row = 'run'").repartition("product_id", "seq")
    settled = stored(runs.mapInPandas(partial(_settle_runs, movements=movements), REPLAYED), "requests")
    return folded.where("row <> 'run'").select(REPLAYED.names).unionByName(settled)


def replay_changes(
    products: DataFrame, lots: DataFrame, lot_changes: DataFrame, sale_requests: DataFrame, sale_changes: DataFrame,
    movements: bool = False,
) -> Replay:
    """Apply every distinct record of the three change tables to the opening lots, each as the books then stand.

    :attr:`Replay.movements` has rows only if ``movements`` is set.
    """
    rows = rows_in_order(products, opening_lots(lots), None, lot_changes, sale_requests, sale_changes)
    return Replay(fold_rows(rows, movements), lots, lot_changes, sale_requests, sale_changes)
