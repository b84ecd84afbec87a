"""Voids and edits of posted sales.

A void returns each allocation's units to its lot and removes the sale.
An edit releases the sale's units, checks that the (possibly new) product's
open lots cover the new quantity, and re-allocates first-in first-out; if
they cannot, the old state is restored exactly.  No other sale is
re-costed.  Changes apply in arrival order, each seeing the earlier ones.

Plan
----
* Changes to sales that were never posted are rejected without state.
* An edit can move a sale to another product, which ties the two products'
  histories together.  Products are grouped into connected components of
  "an edit may move a sale from p to q"; each component is folded on its
  own, components in parallel.
* The fold's state is bounded by the change volume, not by the ledger:
  the affected sales and their allocations, the lots those allocations
  reference, each touched product's total open units, and only the
  first-in first-out prefix of open lots that could ever be reached -- the
  lots starting before the total new quantity that edits ask of the
  product.  Released units go back to referenced lots, which are in the
  state; every edit is covered within the prefix, so lots beyond it are
  never touched.
"""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lotwise.functions.exprs import empty_to_null, landed_cost, strict_date
from lotwise.operators.folds import sorted_fold
from lotwise.operators.graph import connected_components
from lotwise.operators.prefix import chunk_of, chunked_running_sum
from lotwise.operators.validate import distinct_records, sale_reason
from lotwise.session import stored

K_PRODUCT, K_LOT, K_ALLOC, K_SALE, K_CHANGE = 0, 1, 2, 3, 4

_OUT = StructType(
    [
        StructField("row_type", StringType()),
        StructField("seq", LongType()),
        StructField("op", StringType()),
        StructField("sale_seq", LongType()),
        StructField("status", StringType()),
        StructField("reason", StringType()),
        StructField("units", LongType()),
        StructField("cogs", DoubleType()),
        StructField("lots_used", LongType()),
        StructField("cogs_after", DoubleType()),
        StructField("lot_id", LongType()),
        StructField("product_id", LongType()),
        StructField("remaining_qty", LongType()),
        StructField("sale_date", DateType()),
        StructField("quantity_sold", LongType()),
        StructField("sale_price_php", DoubleType()),
        StructField("delivery_cost_php", DoubleType()),
        StructField("notes", StringType()),
        StructField("landed_cost_per_unit_php", DoubleType()),
    ]
)

_IN_COLS = [
    "comp", "kind", "k1", "k2", "product_id", "lot_id", "day", "qty", "cost", "sale_id",
    "op", "vreason", "known", "sale_date", "sale_price_php", "delivery_cost_php", "notes",
]


def _change_fold(batches):
    comp = None
    state = None

    def fresh():
        return {"open": {}, "lots": {}, "order": {}, "sales": {}}

    def emit(rows, **kw):
        rows.append(kw)

    def flush(rows, st):
        for lid, lot in st["lots"].items():
            emit(rows, row_type="lot", lot_id=lid, product_id=lot["product"], remaining_qty=lot["remaining"])
        for sid, sale in st["sales"].items():
            emit(rows, row_type="sale", sale_seq=sid, product_id=sale["product"], sale_date=sale["date"],
                 quantity_sold=sale["qty"], sale_price_php=sale["price"], delivery_cost_php=sale["delivery"],
                 notes=sale["notes"])
            for lid, units, cost in sale["allocs"]:
                emit(rows, row_type="alloc", sale_seq=sid, lot_id=lid, units=units, landed_cost_per_unit_php=cost)

    for pdf in batches:
        rows: list[dict] = []
        cols = {c: pdf[c].tolist() for c in _IN_COLS}
        for i in range(len(pdf)):
            if cols["comp"][i] != comp:
                if state is not None:
                    flush(rows, state)
                comp, state = cols["comp"][i], fresh()
            kind = cols["kind"][i]
            if kind == K_PRODUCT:
                state["open"][cols["product_id"][i]] = cols["qty"][i]
            elif kind == K_LOT:
                lid, pid = cols["lot_id"][i], cols["product_id"][i]
                state["lots"][lid] = {"product": pid, "remaining": cols["qty"][i], "cost": cols["cost"][i]}
                bisect.insort(state["order"].setdefault(pid, []), (cols["day"][i], lid))
            elif kind == K_ALLOC:
                sale = state["sales"].setdefault(cols["sale_id"][i], {"allocs": []})
                sale["allocs"].append((cols["lot_id"][i], cols["qty"][i], cols["cost"][i]))
            elif kind == K_SALE:
                sale = state["sales"].setdefault(cols["sale_id"][i], {"allocs": []})
                sale.update(product=cols["product_id"][i], date=cols["sale_date"][i], qty=cols["qty"][i],
                            price=cols["sale_price_php"][i], delivery=cols["delivery_cost_php"][i],
                            notes=cols["notes"][i])
            else:
                _apply_change(state, cols, i, rows)
        yield _frame(rows)
    if state is not None:
        rows = []
        flush(rows, state)
        yield _frame(rows)


def _release(state, sale):
    for lid, units, _cost in sale["allocs"]:
        lot = state["lots"][lid]
        lot["remaining"] += units
        state["open"][lot["product"]] = state["open"].get(lot["product"], 0) + units


def _take(state, sale):
    for lid, units, _cost in sale["allocs"]:
        lot = state["lots"][lid]
        lot["remaining"] -= units
        state["open"][lot["product"]] = state["open"].get(lot["product"], 0) - units


def _allocate(state, product, need):
    allocs = []
    for _day, lid in state["order"].get(product, []):
        if need == 0:
            break
        lot = state["lots"][lid]
        if lot["remaining"] <= 0:
            continue
        units = min(need, lot["remaining"])
        allocs.append((lid, units, lot["cost"]))
        need -= units
    return allocs


def _cogs(sale):
    return sum(units * cost for _lid, units, cost in sale["allocs"])


def _apply_change(state, cols, i, rows):
    seq, op, sid = cols["k1"][i], cols["op"][i], cols["sale_id"][i]
    sale = state["sales"].get(sid)
    exists = sale is not None and "product" in sale
    out = {"row_type": "change", "seq": seq, "op": op, "sale_seq": sid}
    if op == "void":
        if not exists:
            out.update(status="rejected", reason="not_found", units=0, cogs=0.0, lots_used=0)
        else:
            units = sum(u for _l, u, _c in sale["allocs"])
            cogs = _cogs(sale)
            _release(state, sale)
            del state["sales"][sid]
            out.update(status="voided", units=units, cogs=cogs, lots_used=0)
        out["cogs_after"] = None
    elif op == "edit":
        if not exists:
            out.update(status="rejected", reason="not_found", lots_used=0, cogs_after=None)
        elif cols["vreason"][i] is not None:
            out.update(status="rejected", reason=cols["vreason"][i], lots_used=0, cogs_after=_cogs(sale))
        elif not cols["known"][i]:
            out.update(status="rejected", reason="unknown_product", lots_used=0, cogs_after=_cogs(sale))
        else:
            product, need = cols["product_id"][i], cols["qty"][i]
            _release(state, sale)
            if state["open"].get(product, 0) < need:
                _take(state, sale)
                out.update(status="rejected", reason="insufficient_stock", lots_used=0, cogs_after=_cogs(sale))
            else:
                allocs = _allocate(state, product, need)
                sale.update(product=product, date=cols["sale_date"][i], qty=need,
                            price=cols["sale_price_php"][i], delivery=cols["delivery_cost_php"][i],
                            notes=cols["notes"][i], allocs=allocs)
                _take(state, sale)
                cogs = _cogs(sale)
                out.update(status="edited", cogs=cogs, lots_used=len(allocs), cogs_after=cogs)
    else:
        out.update(status="rejected", reason="bad_op", lots_used=0,
                   cogs_after=_cogs(sale) if exists else None)
    rows.append(out)


def _frame(rows):
    names = [f.name for f in _OUT.fields]
    data = {n: [r.get(n) for r in rows] for n in names}
    frame = pd.DataFrame(
        {
            n: pd.array(v, dtype="Int64") if isinstance(_OUT[n].dataType, LongType)
            else pd.array(v, dtype="object")
            for n, v in data.items()
        }
    )
    for n in ("cogs", "cogs_after", "sale_price_php", "delivery_cost_php", "landed_cost_per_unit_php"):
        frame[n] = pd.to_numeric(frame[n], errors="coerce")
    return frame


def apply_sale_changes(
    products: DataFrame,
    lots: DataFrame,
    sales: DataFrame,
    allocations: DataFrame,
    changes: DataFrame,
    ops: tuple[str, ...] = ("void", "edit"),
) -> DataFrame:
    """Fold sale changes in ``seq`` order against a posted ledger.

    ``lots`` is the lot table as it stands; ``sales`` and ``allocations``
    the posted sales (``id`` = request seq) and their allocations.  Returns
    rows tagged ``row_type``: 'change' (one per distinct record: status,
    reason, units, cogs, lots_used, cogs_after) and, for every sale, lot
    and allocation the changes touched, its final state ('sale', 'lot',
    'alloc').
    """
    recs = distinct_records(changes).filter(F.col("op").isin(*ops) if ops else F.lit(True))
    known = products.select(F.col("id").alias("_kp")).distinct()
    recs = recs.join(known, F.col("product_id") == F.col("_kp"), "left").select(
        "seq",
        "op",
        "sale_seq",
        "product_id",
        sale_reason().alias("vreason"),
        F.col("_kp").isNotNull().alias("known"),
        strict_date("sale_date").alias("sale_date"),
        "quantity_sold",
        "sale_price_php",
        F.coalesce("delivery_cost_php", F.lit(0.0)).alias("delivery_cost_php"),
        empty_to_null("notes").alias("notes"),
    )
    posted_ids = sales.select(F.col("id").alias("_sid"), F.col("product_id").alias("_p0"))
    # The sales' compressed file looks small enough to broadcast long before its rows are.
    with_sale = stored(recs.join(posted_ids.hint("merge"), F.col("sale_seq") == F.col("_sid"), "left"), "sale-changes")
    orphan = with_sale.filter(F.col("_sid").isNull())
    live = with_sale.filter(F.col("_sid").isNotNull())

    movable = live.filter((F.col("op") == "edit") & F.col("vreason").isNull() & F.col("known"))
    edges = movable.select(F.col("_p0").alias("src"), F.col("product_id").alias("dst"))
    comps = connected_components(edges).select(F.col("node").alias("_node"), F.col("component").alias("_comp"))

    affected = stored(
        sales.join(live.select(F.col("sale_seq").alias("_a")).distinct(), F.col("id") == F.col("_a"), "left_semi"), "changed-sales"
    )
    affected_allocs = stored(
        allocations.join(affected.select(F.col("id").alias("_a"), F.col("product_id").alias("_ap")).hint("merge"), F.col("sale_id") == F.col("_a")),
        "changed-allocations",
    )
    # Products the fold must know: original products of affected sales and edit targets.
    touched = affected.select(F.col("product_id").alias("pid")).unionByName(
        movable.select(F.col("product_id").alias("pid"))
    ).distinct()
    open_lots = lots.filter(F.col("remaining_qty") > 0)
    open_total = open_lots.groupBy(F.col("product_id").alias("pid")).agg(F.sum("remaining_qty").alias("_open"))
    product_rows = touched.join(open_total, "pid", "left").select(
        F.col("pid").alias("product_id"), F.coalesce("_open", F.lit(0)).cast("long").alias("qty")
    )
    demand = movable.groupBy(F.col("product_id").alias("_dp")).agg(F.sum("quantity_sold").alias("_demand"))
    demanded = open_lots.join(demand, F.col("product_id") == F.col("_dp"))
    # Running totals in chunks of purchase days, so a product with very
    # many lots is not one task.
    demanded = demanded.withColumn("_day", F.unix_date("purchase_date").cast("long"))
    demanded = demanded.withColumn("_chunk", chunk_of(demanded, "_day"))
    prefix = (
        chunked_running_sum(demanded, "product_id", "_chunk", ["purchase_date", "id"], "remaining_qty", "_end")
        .filter(F.col("_end") - F.col("remaining_qty") < F.col("_demand"))
        .select("id")
    )
    referenced = affected_allocs.select(F.col("batch_id").alias("id"))
    state_lots = lots.join(prefix.unionByName(referenced).distinct(), "id", "left_semi")

    null_s, null_d, null_b = F.lit(None).cast("string"), F.lit(None).cast("double"), F.lit(None).cast("boolean")
    zero = F.lit(0).cast("long")

    def shape(df, home, kind, k1, k2, **cols):
        base = {
            "kind": F.lit(kind).cast("long"), "k1": k1, "k2": k2, "product_id": zero, "lot_id": zero,
            "day": zero, "qty": zero, "cost": null_d, "sale_id": zero, "op": null_s, "vreason": null_s,
            "known": F.lit(False), "sale_date": F.lit(None).cast("date"), "sale_price_php": null_d,
            "delivery_cost_php": null_d, "notes": null_s,
        }
        base.update(cols)
        return df.select(F.col(home).alias("home"), *[v.alias(k) for k, v in base.items()])

    p_rows = shape(product_rows, "product_id", K_PRODUCT, F.col("product_id"), zero,
                   product_id=F.col("product_id"), qty=F.col("qty"))
    l_rows = shape(
        state_lots, "product_id", K_LOT, F.col("id"), zero,
        product_id=F.col("product_id"), lot_id=F.col("id"), day=F.unix_date("purchase_date").cast("long"),
        qty=F.col("remaining_qty"), cost=landed_cost(),
    )
    a_rows = shape(
        affected_allocs, "_ap", K_ALLOC, F.col("sale_id"), F.col("batch_id"),
        lot_id=F.col("batch_id"), qty=F.col("units_taken"), cost=F.col("landed_cost_per_unit_php"),
        sale_id=F.col("sale_id"),
    )
    s_rows = shape(
        affected, "product_id", K_SALE, F.col("id"), zero,
        product_id=F.col("product_id"), qty=F.col("quantity_sold"), sale_id=F.col("id"),
        sale_date=F.col("sale_date"), sale_price_php=F.col("sale_price_php"),
        delivery_cost_php=F.col("delivery_cost_php"), notes=F.col("notes"),
    )
    c_rows = shape(
        live, "_p0", K_CHANGE, F.col("seq"), zero,
        product_id=F.coalesce("product_id", zero), qty=F.coalesce("quantity_sold", zero),
        sale_id=F.col("sale_seq"), op=F.col("op"), vreason=F.col("vreason"), known=F.col("known"),
        sale_date=F.col("sale_date"), sale_price_php=F.col("sale_price_php"),
        delivery_cost_php=F.col("delivery_cost_php"), notes=F.col("notes"),
    )
    stream = p_rows.unionByName(l_rows).unionByName(a_rows).unionByName(s_rows).unionByName(c_rows)
    # Rows belong to their product's component, or to the product itself when unlinked.
    stream = stream.join(comps, F.col("home") == F.col("_node"), "left").withColumn("comp", F.coalesce("_comp", "home"))
    folded = sorted_fold(stream.select(_IN_COLS), ["comp"], ["kind", "k1", "k2"], _change_fold, _OUT)

    rejected = orphan.select(
        F.lit("change").alias("row_type"),
        "seq",
        "op",
        "sale_seq",
        F.lit("rejected").alias("status"),
        F.when(F.col("op").isin("void", "edit"), F.lit("not_found")).otherwise(F.lit("bad_op")).alias("reason"),
        zero.alias("units"),
        F.lit(0.0).alias("cogs"),
        zero.alias("lots_used"),
        null_d.alias("cogs_after"),
    )
    return folded.unionByName(rejected, allowMissingColumns=True)


def void_outcomes(result: DataFrame) -> DataFrame:
    c = result.filter((F.col("row_type") == "change") & (F.col("op") == "void"))
    return c.select(
        "seq",
        "sale_seq",
        "status",
        "reason",
        F.coalesce("units", F.lit(0).cast("long")).alias("units_returned"),
        F.coalesce("cogs", F.lit(0.0)).alias("cogs_reversed"),
    )


def edit_outcomes(result: DataFrame) -> DataFrame:
    c = result.filter((F.col("row_type") == "change") & (F.col("op") == "edit"))
    return c.select(
        "seq",
        "sale_seq",
        "status",
        "reason",
        F.when(F.col("status") == "edited", F.col("cogs")).alias("new_cogs"),
        F.coalesce("lots_used", F.lit(0).cast("long")).alias("lots_used"),
    )


def change_outcomes(result: DataFrame) -> DataFrame:
    c = result.filter(F.col("row_type") == "change")
    return c.select("seq", "op", "sale_seq", "status", "reason", "cogs_after")


def ledger_after(products, lots, sales, allocations, result: DataFrame, now=None):
    """Lots, sales and allocations after the changes: touched rows replaced.

    Lots whose units changed take ``now`` (by default the current time) as their ``updated_at``.
    """
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    lot_rows = result.filter(F.col("row_type") == "lot").select(
        F.col("lot_id").alias("_lid"), F.col("remaining_qty").alias("_rem")
    )
    changed = F.col("_rem") != F.col("remaining_qty")
    new_lots = lots.join(lot_rows, F.col("id") == F.col("_lid"), "left").withColumns(
        {
            "updated_at": F.when(changed, stamp).otherwise(F.col("updated_at")),
            "remaining_qty": F.coalesce("_rem", "remaining_qty"),
        }
    ).select(*lots.columns)
    touched = result.filter(F.col("row_type") == "change").select(F.col("sale_seq").alias("_t")).distinct()
    kept_sales = sales.join(touched, F.col("id") == F.col("_t"), "left_anti")
    new_sales = kept_sales.unionByName(
        result.filter(F.col("row_type") == "sale").join(
            sales.select(F.col("id").alias("_sid"), "created_at"), F.col("sale_seq") == F.col("_sid")
        ).select(
            F.col("sale_seq").alias("id"), "product_id", "sale_date", "quantity_sold", "sale_price_php",
            "delivery_cost_php", "notes", "created_at",
        )
    )
    kept_allocs = allocations.join(touched, F.col("sale_id") == F.col("_t"), "left_anti")
    new_allocs = kept_allocs.unionByName(
        result.filter(F.col("row_type") == "alloc").select(
            F.col("sale_seq").alias("sale_id"), F.col("lot_id").alias("batch_id"),
            F.col("units").alias("units_taken"), "landed_cost_per_unit_php",
        ),
        allowMissingColumns=True,
    )
    return new_lots, new_sales, new_allocs
