"""Posting sale requests against stock: admission and FIFO allocation.

Semantics
---------
Per product, valid sale requests are taken in arrival order (``seq``).  A
request is accepted only when the product exists (archived products
included) and the product's open units -- the remaining quantity of its lots
with ``remaining_qty > 0``, less what earlier accepted requests took --
cover all of it.  A rejected request takes nothing, so a later, smaller one
can still pass.  An accepted request takes ``min(needed, remaining)`` from
the open lots in ``(purchase_date, id)`` order and freezes each lot's landed
cost on the allocation.  ``sale_date`` plays no part.

Plan
----
1. One shuffle.  Product markers, open lots and valid requests are unioned
   into one narrow stream, hash-partitioned by ``product_id`` and sorted by
   ``(product_id, kind, order keys)``.  Sorting within partitions is an
   external sort, so a hot product spills rather than failing.  Copies of a
   retried request end up side by side, and the fold takes the first.
2. Admission fold (``mapInPandas``).  The only order-dependent step.  The
   fold streams through the sorted partition carrying O(1) state per
   product -- whether it exists, its open units and the units accepted so
   far -- so no product's rows are ever held in memory together.  For every
   lot it emits the lot's start on the product's unit line; for every
   request its decision and, if accepted, its start on the same line.
3. Allocation sweep (JVM only).  On each product's unit line a lot covers
   ``(lo, lo + remaining]`` and an accepted sale ``(lo, lo + quantity]``.
   The endpoints of both are sorted descending within the partition the
   fold left behind (no new shuffle); a running ``last(ignorenulls)`` gives
   the sale and lot covering each segment, and ``lead`` its lower end.  A
   segment is one allocation; its length is ``units_taken``.  This is one
   sort per product with no quadratic overlap join and no per-unit rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lotwise.functions.exprs import landed_cost
from lotwise.operators.folds import sorted_fold
from lotwise.operators.prefix import ROWS_PER_CHUNK, chunk_of, chunked_running_sum
from lotwise.operators.ranges import bucket_width, overlap_join
from lotwise.operators.validate import distinct_records, validate_sales
from lotwise.session import stored
from lotwise.sources.ledger import Ledger

KIND_PRODUCT, KIND_LOT, KIND_SALE = 0, 1, 2

_FOLD_OUT = StructType(
    [
        StructField("product_id", LongType()),
        StructField("kind", LongType()),
        StructField("key", LongType()),
        StructField("qty", LongType()),
        StructField("cost", DoubleType()),
        StructField("accepted", BooleanType()),
        StructField("reason", StringType()),
        StructField("available", LongType()),
        StructField("lo", LongType()),
        StructField("sale_date", DateType()),
        StructField("sale_price_php", DoubleType()),
        StructField("delivery_cost_php", DoubleType()),
        StructField("notes", StringType()),
        StructField("received_at", TimestampType()),
    ]
)


def open_lots(lots: DataFrame) -> DataFrame:
    """Lots with units left (``remaining_qty > 0``)."""
    return lots.filter(F.col("remaining_qty") > 0)


def _admission_fold(batches):
    """Stream through rows sorted by (product_id, kind, k1, k2).

    State per product: exists, open units, units accepted, lot line end and
    the last request, whose copies follow it.
    """
    current = None
    last = None
    exists = False
    stock = 0
    taken = 0
    lot_end = 0
    for pdf in batches:
        n = len(pdf)
        pids = pdf["product_id"].tolist()
        kinds = pdf["kind"].tolist()
        keys = pdf["key"].tolist()
        qtys = pdf["qty"].tolist()
        accepted = [None] * n
        reason = [None] * n
        available = [None] * n
        lo = [None] * n
        keep = np.ones(n, dtype=bool)
        for i in range(n):
            pid = pids[i]
            if pid != current:
                current, last, exists, stock, taken, lot_end = pid, None, False, 0, 0, 0
            kind = kinds[i]
            if kind == KIND_PRODUCT:
                exists = True
                keep[i] = False
            elif kind == KIND_LOT:
                lo[i] = lot_end
                lot_end += qtys[i]
                stock += qtys[i]
            elif keys[i] == last:
                keep[i] = False
            else:
                last = keys[i]
                q = qtys[i]
                if not exists:
                    accepted[i] = False
                    reason[i] = "unknown_product"
                else:
                    avail = stock - taken
                    available[i] = avail
                    if q <= avail:
                        accepted[i] = True
                        lo[i] = taken
                        taken += q
                    else:
                        accepted[i] = False
                        reason[i] = "insufficient_stock"
        out = pd.DataFrame(
            {
                "product_id": pdf["product_id"],
                "kind": pdf["kind"],
                "key": pdf["key"],
                "qty": pdf["qty"],
                "cost": pdf["cost"],
                "accepted": pd.array(accepted, dtype="boolean"),
                "reason": pd.array(reason, dtype="object"),
                "available": pd.array(available, dtype="Int64"),
                "lo": pd.array(lo, dtype="Int64"),
                "sale_date": pdf["sale_date"],
                "sale_price_php": pdf["sale_price_php"],
                "delivery_cost_php": pdf["delivery_cost_php"],
                "notes": pdf["notes"],
                "received_at": pdf["received_at"],
            }
        )
        yield out[keep]


def admission_stream(products: DataFrame, lots: DataFrame, valid_sales: DataFrame) -> DataFrame:
    """Run the admission fold; one output row per open lot and per distinct request."""
    null = F.lit(None)
    marker = products.select(
        F.col("id").alias("product_id"),
        F.lit(KIND_PRODUCT).cast("long").alias("kind"),
        F.lit(0).cast("long").alias("k1"),
        F.col("id").alias("key"),
        F.lit(0).cast("long").alias("qty"),
        null.cast("double").alias("cost"),
        null.cast("date").alias("sale_date"),
        null.cast("double").alias("sale_price_php"),
        null.cast("double").alias("delivery_cost_php"),
        null.cast("string").alias("notes"),
        null.cast("timestamp").alias("received_at"),
    )
    lot_rows = open_lots(lots).select(
        "product_id",
        F.lit(KIND_LOT).cast("long").alias("kind"),
        F.unix_date("purchase_date").cast("long").alias("k1"),
        F.col("id").alias("key"),
        F.col("remaining_qty").alias("qty"),
        landed_cost().alias("cost"),
        null.cast("date").alias("sale_date"),
        null.cast("double").alias("sale_price_php"),
        null.cast("double").alias("delivery_cost_php"),
        null.cast("string").alias("notes"),
        null.cast("timestamp").alias("received_at"),
    )
    sale_rows = valid_sales.select(
        "product_id",
        F.lit(KIND_SALE).cast("long").alias("kind"),
        F.col("seq").alias("k1"),
        F.col("seq").alias("key"),
        F.col("quantity_sold").alias("qty"),
        null.cast("double").alias("cost"),
        "sale_date",
        "sale_price_php",
        "delivery_cost_php",
        "notes",
        "received_at",
    )
    stream = (
        marker.unionByName(lot_rows)
        .unionByName(sale_rows)
        .repartition("product_id")
        .sortWithinPartitions("product_id", "kind", "k1", "key")
        .drop("k1")
    )
    return stream.mapInPandas(_admission_fold, _FOLD_OUT)


def allocation_sweep(folded: DataFrame) -> DataFrame:
    """Allocations from the unit-line intervals the fold produced.

    Runs in the partitioning the fold left behind (hash of ``product_id``),
    so the windows add a sort but no shuffle.
    """
    points = folded.filter((F.col("kind") == KIND_LOT) | F.col("accepted")).select(
        "product_id",
        (F.col("lo") + F.col("qty")).alias("pos"),
        "kind",
        F.when(F.col("kind") == KIND_SALE, F.col("key")).alias("sale_id"),
        F.when(
            F.col("kind") == KIND_LOT,
            F.struct(F.col("key").alias("id"), F.col("cost").alias("cost")),
        ).alias("lot"),
    )
    order = Window.partitionBy("product_id").orderBy(F.desc("pos"), F.asc("kind"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = points.select(
        "product_id",
        "pos",
        F.last("sale_id", ignorenulls=True).over(running).alias("sale_id"),
        F.last("lot", ignorenulls=True).over(running).alias("lot"),
        F.coalesce(F.lead("pos").over(order), F.lit(0).cast("long")).alias("lo"),
    )
    return segments.filter(
        (F.col("pos") > F.col("lo")) & F.col("sale_id").isNotNull() & F.col("lot").isNotNull()
    ).select(
        "sale_id",
        F.col("lot.id").alias("batch_id"),
        "product_id",
        (F.col("pos") - F.col("lo")).alias("units_taken"),
        F.col("lot.cost").alias("landed_cost_per_unit_php"),
    )


_DECIDED_COLS = (
    "seq", "product_id", "quantity_sold", "accepted", "reason", "available", "lo",
    "sale_date", "sale_price_php", "delivery_cost_php", "notes", "received_at",
)


def fold_decisions(folded: DataFrame) -> DataFrame:
    """Request rows of the admission fold in the common decided layout."""
    return folded.filter(F.col("kind") == KIND_SALE).select(
        F.col("key").alias("seq"),
        "product_id",
        F.col("qty").alias("quantity_sold"),
        "accepted",
        "reason",
        "available",
        "lo",
        "sale_date",
        "sale_price_php",
        "delivery_cost_php",
        "notes",
        "received_at",
    )


@dataclass(frozen=True)
class Posting:
    """Result of posting sale requests; every member is a lazy DataFrame.

    ``validated`` holds the typed requests with their copies.  ``decided``
    holds one row per distinct valid request: its decision, the units
    accepted before it on its product's unit line (``lo``, when accepted)
    and its typed fields.  ``allocation_rows`` holds the allocations.
    """

    ledger: Ledger
    validated: DataFrame
    decided: DataFrame
    allocation_rows: DataFrame
    now: object = None

    @cached_property
    def decisions(self) -> DataFrame:
        """Requests that reached admission: seq, product_id, accepted, reason, available."""
        return self.decided.select("seq", "product_id", "quantity_sold", "accepted", "reason", "available")

    @cached_property
    def admission(self) -> DataFrame:
        """Valid requests of existing products with their availability."""
        return self.decisions.filter(F.col("reason").isNull() | (F.col("reason") == "insufficient_stock")).select(
            "seq", "product_id", "quantity_sold", "accepted", "available"
        )

    @cached_property
    def allocations(self) -> DataFrame:
        """One row per (sale_id, batch_id) with units taken and frozen unit cost."""
        return self.allocation_rows

    def with_stored_allocations(self) -> Posting:
        """The same posting for callers that need the allocations, or the lots they leave, several times."""
        return replace(self, allocation_rows=stored(self.allocation_rows, "allocations"))

    @cached_property
    def sales(self) -> DataFrame:
        """Posted sales in the ledger's ``sales`` layout; id is the request seq."""
        return self.decided.filter(F.col("accepted")).select(
            F.col("seq").alias("id"),
            "product_id",
            "sale_date",
            "quantity_sold",
            "sale_price_php",
            "delivery_cost_php",
            "notes",
            F.col("received_at").alias("created_at"),
        )

    @cached_property
    def lots(self) -> DataFrame:
        """Lots after depletion, with ``updated_at`` moved to the posting time."""
        return deplete(self.ledger.purchase_batches, self.allocations, self.now)

    @cached_property
    def status(self) -> DataFrame:
        """One row per distinct request: status, reason, available, lots_used, cogs."""
        per_sale = self.allocations.groupBy("sale_id").agg(
            F.count(F.lit(1)).alias("lots_used"),
            F.sum(F.col("units_taken") * F.col("landed_cost_per_unit_php")).alias("cogs"),
        )
        decided = self.decisions.select(
            "seq",
            F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
            "reason",
            F.when(F.col("reason") == "insufficient_stock", F.col("available")).alias("available"),
        )
        invalid = distinct_records(self.validated.filter(~F.col("valid"))).select(
            "seq",
            F.lit("rejected").alias("status"),
            "reason",
            F.lit(None).cast("long").alias("available"),
        )
        return (
            decided.unionByName(invalid)
            .join(per_sale, F.col("seq") == F.col("sale_id"), "left")
            .select(
                "seq",
                "status",
                "reason",
                "available",
                F.coalesce("lots_used", F.lit(0).cast("long")).alias("lots_used"),
                F.coalesce("cogs", F.lit(0.0)).alias("cogs"),
            )
        )

    @cached_property
    def posted_ledger(self) -> Ledger:
        """The ledger after posting: new sales, allocations and depleted lots."""
        return self.ledger.replace(
            purchase_batches=self.lots,
            sales=self.ledger.sales.unionByName(self.sales),
            sale_batch_allocations=self.ledger.sale_batch_allocations.unionByName(
                self.allocations.drop("product_id")
            ),
        )


def deplete(lots: DataFrame, allocations: DataFrame, now=None) -> DataFrame:
    """Subtract allocated units from each lot's ``remaining_qty``."""
    taken = allocations.groupBy(F.col("batch_id").alias("id")).agg(
        F.sum("units_taken").alias("_taken")
    )
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return (
        lots.join(taken, "id", "left")
        .withColumn("remaining_qty", F.col("remaining_qty") - F.coalesce("_taken", F.lit(0)))
        .withColumn(
            "updated_at",
            F.when(F.col("_taken") > 0, stamp).otherwise(F.col("updated_at")),
        )
        .drop("_taken")
        .select(*lots.columns)
    )


def _tail_fold(batches):
    """Accept tail requests in seq order while the product's small remainder covers them."""
    current = None
    left = 0
    for pdf in batches:
        pids = pdf["product_id"].tolist()
        qtys = pdf["quantity_sold"].tolist()
        starts = pdf["a_f"].tolist()
        accepted = []
        for pid, q, a_f in zip(pids, qtys, starts):
            if pid != current:
                current, left = pid, a_f
            if q <= left:
                accepted.append(True)
                left -= q
            else:
                accepted.append(False)
        yield pd.DataFrame({"seq": pdf["seq"], "tail_accepted": accepted})


_TAIL_OUT = StructType([StructField("seq", LongType()), StructField("tail_accepted", BooleanType())])


def split_admission(products: DataFrame, lots: DataFrame, valid: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Admission without holding a product in one task.

    With ``C`` the running total of requested units in seq order and ``S``
    the product's open units, every request before the first one with
    ``C > S`` is accepted.  From that first overflow on, the availability
    ``a_f`` only shrinks, so only requests with ``quantity <= a_f`` can ever
    be accepted; those few go through a sequential fold, and everything
    else is refused.  What is available to a request follows from a running
    total of the accepted units.  Running totals are chunked, so a hot
    product spreads over many tasks.

    Requests are stored once, since each step reads a few of their columns.
    """
    known = products.select(F.col("id").alias("_known")).distinct()
    requests = distinct_records(valid).join(known, F.col("product_id") == F.col("_known"), "left")
    requests = stored(requests.withColumn("_known", F.col("_known").isNotNull()), "requests")
    chunked = requests.withColumn("_chunk", chunk_of(requests, "seq", rows_per_chunk))
    candidates = chunked.filter("_known")
    stock = open_lots(lots).groupBy(F.col("product_id").alias("_sp")).agg(
        F.sum("remaining_qty").cast("long").alias("_stock")
    )
    narrow = candidates.select("product_id", "_chunk", "seq", "quantity_sold")
    cum = chunked_running_sum(narrow, "product_id", "_chunk", ["seq"], "quantity_sold", "_cum").join(
        stock, F.col("product_id") == F.col("_sp"), "left"
    )
    units = F.coalesce("_stock", F.lit(0).cast("long"))
    # One row per product whose requests exceed its stock: the first that does, and the units left to it.
    overflow = stored(
        cum.filter(F.col("_cum") > units).groupBy(F.col("product_id").alias("_fp")).agg(
            F.min("seq").alias("_f_seq"), F.min_by(units - F.col("_cum") + F.col("quantity_sold"), "seq").alias("_a_f")
        ),
        "overflow",
    )
    tail = narrow.join(overflow, F.col("product_id") == F.col("_fp")).filter(
        (F.col("seq") >= F.col("_f_seq")) & (F.col("quantity_sold") <= F.col("_a_f"))
    )
    # Stock only falls from here, so of each size only the first
    # floor(units left / size) requests can still pass: first those of each
    # chunk, then those of the product.
    reachable = tail
    for within in (["product_id", "quantity_sold", "_chunk"], ["product_id", "quantity_sold"]):
        nth = F.row_number().over(Window.partitionBy(*within).orderBy("seq"))
        reachable = reachable.withColumn("_nth", nth).filter(F.col("_nth") * F.col("quantity_sold") <= F.col("_a_f"))
    reachable = reachable.select("product_id", "seq", "quantity_sold", F.col("_a_f").alias("a_f"))
    picked = stored(
        sorted_fold(reachable, ["product_id"], ["seq"], _tail_fold, _TAIL_OUT).filter("tail_accepted").select(
            F.col("seq").alias("_ps")
        ),
        "late-passes",
    )
    passes = F.col("_f_seq").isNull() | (F.col("seq") < F.col("_f_seq")) | F.col("_ps").isNotNull()
    taking = (
        candidates.join(overflow, F.col("product_id") == F.col("_fp"), "left")
        .join(picked, F.col("seq") == F.col("_ps"), "left")
        .withColumn("_taken", F.when(passes, F.col("quantity_sold")).otherwise(F.lit(0).cast("long")))
        .drop("_fp", "_f_seq", "_a_f", "_ps")
    )
    running = chunked_running_sum(taking, "product_id", "_chunk", ["seq"], "_taken", "_end").join(
        stock, F.col("product_id") == F.col("_sp"), "left"
    )
    accepted, before = F.col("_taken") > 0, F.col("_end") - F.col("_taken")
    decided = running.withColumns(
        {
            "accepted": accepted,
            "reason": F.when(~accepted, F.lit("insufficient_stock")),
            "available": units - before,
            "lo": F.when(accepted, before),
        }
    )
    unknown = requests.filter("not _known").withColumns(
        {
            "accepted": F.lit(False),
            "reason": F.lit("unknown_product"),
            "available": F.lit(None).cast("long"),
            "lo": F.lit(None).cast("long"),
        }
    )
    return decided.select(*_DECIDED_COLS).unionByName(unknown.select(*_DECIDED_COLS))


def lot_intervals(lots: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Open lots on each product's unit line, FIFO order: ``product_id, batch_id, lo, hi, cost``."""
    open_ = open_lots(lots).withColumn("_day", F.unix_date("purchase_date").cast("long"))
    chunked = open_.withColumn("_chunk", chunk_of(open_, "_day", rows_per_chunk))
    cum = chunked_running_sum(chunked, "product_id", "_chunk", ["purchase_date", "id"], "remaining_qty", "_hi")
    return cum.select(
        "product_id",
        F.col("id").alias("batch_id"),
        (F.col("_hi") - F.col("remaining_qty")).alias("lo"),
        F.col("_hi").alias("hi"),
        landed_cost().alias("cost"),
    )


def allocate_intervals(decided: DataFrame, line: DataFrame) -> DataFrame:
    """Allocations as overlaps of accepted sales with lots on the unit line."""
    sales = decided.filter(F.col("accepted")).select(
        "product_id", F.col("seq").alias("sale_id"), "lo", (F.col("lo") + F.col("quantity_sold")).alias("hi")
    )
    pairs = overlap_join(sales, line, "product_id", bucket_width(line, "product_id"))
    return pairs.select(
        "sale_id",
        "batch_id",
        "product_id",
        F.col("overlap").alias("units_taken"),
        F.col("cost").alias("landed_cost_per_unit_php"),
    )


def post_sales(
    ledger: Ledger,
    requests: DataFrame,
    now=None,
    materialize_fold: bool = False,
    method: str = "auto",
    rows_per_chunk: int = ROWS_PER_CHUNK,
    hot_threshold: int | None = None,
) -> Posting:
    """Validate, admit and allocate raw sale requests against a ledger.

    ``requests`` has the layout of the ``sale_requests`` table; repeated
    ``seq`` rows count once.

    Two plans give the same result:

    * ``'fold'``: one shuffle, one ordered fold per product and a boundary
      sweep.  Fewest shuffles, but each product stays in one task.
    * ``'split'``: chunked running totals, a sequential fold only over the
      few requests that could still pass after a product's first overflow,
      and an interval-overlap join; every product, however hot, spreads
      over many tasks, at the price of more shuffles.

    ``'auto'`` (the default) counts requests per product and sends products
    with more than ``hot_threshold`` (default ``rows_per_chunk``) requests
    through the split plan and all others through the fold; with no hot
    product it is the fold alone.

    With ``materialize_fold`` the fold's output is stored once, so the
    outputs built from it do not each recompute it; the split plan's
    decisions and allocations are always stored.
    """
    # Copies of a request are left to the plans, which bring them together anyway.
    validated = validate_sales(requests, dedupe=False)
    valid = validated.filter(F.col("valid")).drop("valid")
    products, lots = ledger.products, ledger.purchase_batches
    hot = None
    if method == "auto":
        threshold = hot_threshold if hot_threshold is not None else rows_per_chunk
        # Raw rows suffice for a hotness threshold (retried copies are few),
        # and counting them needs only a pruned scan and partial aggregation.
        counts = requests.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
        hot = stored(counts.filter(F.col("_n") > threshold).select(F.col("product_id").alias("_hot")), "busy-products")
        if hot.isEmpty():
            method, hot = "fold", None
        else:
            method = "hybrid"

    def keep(df: DataFrame, col: str, how: str) -> DataFrame:
        return df if hot is None else df.join(hot, F.col(col) == F.col("_hot"), how)

    decided_parts, alloc_parts = [], []
    if method in ("fold", "hybrid"):
        folded = admission_stream(
            keep(products, "id", "left_anti"), keep(lots, "product_id", "left_anti"),
            keep(valid, "product_id", "left_anti"),
        )
        if materialize_fold:
            folded = stored(folded, "posting")
        decided_parts.append(fold_decisions(folded))
        alloc_parts.append(allocation_sweep(folded))
    if method in ("split", "hybrid"):
        hot_products = keep(products, "id", "left_semi")
        hot_lots = keep(lots, "product_id", "left_semi")
        decided = split_admission(hot_products, hot_lots, keep(valid, "product_id", "left_semi"), rows_per_chunk)
        # The split plan is many joins deep; its lineage is always cut.
        decided = stored(decided, "decisions")
        line = stored(lot_intervals(hot_lots, rows_per_chunk), "lots")
        allocations = stored(allocate_intervals(decided, line), "allocations")
        decided_parts.append(decided)
        alloc_parts.append(allocations)
    if not decided_parts:
        raise ValueError(f"unknown posting method {method!r}")
    decided, allocations = decided_parts[0], alloc_parts[0]
    for d, a in zip(decided_parts[1:], alloc_parts[1:]):
        decided = decided.unionByName(d)
        allocations = allocations.unionByName(a)
    return Posting(ledger=ledger, validated=validated, decided=decided, allocation_rows=allocations, now=now)
