"""Plain-Python, record-by-record rendering of the catalogue and lot rules."""

from __future__ import annotations

import math
import os

import pandas as pd

from lotwise.plans import ledger_sql
from tests.compare import run_sql
from tests.sheet_reference import strict_date, trim


def _v(x):
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if x is pd.NA:
        return None
    return x


def _read(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _clean(r):
    sku = _v(r.sku)
    name = _v(r.name)
    sku = trim(sku) if sku is not None else None
    name = trim(name) if name is not None else None
    cat = _v(r.category)
    desc = _v(r.description)
    unit = _v(r.unit)
    return (sku or None, name or None, cat or None, desc or None, unit or "piece")


def add_products(data_dir):
    products = _read(data_dir, "products")
    changes = _read(data_dir, "product_changes").sort_values("seq")
    taken = set(products.sku)
    out = []
    for r in changes[changes.op == "add"].itertuples():
        sku, name, cat, desc, unit = _clean(r)
        if not sku or not name:
            status, reason = "rejected", "missing_field"
        elif sku in taken:
            status, reason = "rejected", "sku_exists"
        else:
            status, reason = "added", None
            taken.add(sku)
        out.append({"seq": r.seq, "status": status, "reason": reason, "sku": sku, "name": name,
                    "category": cat, "description": desc, "unit": unit})
    return pd.DataFrame(out, columns=["seq", "status", "reason", "sku", "name", "category", "description", "unit"])


def update_products(data_dir):
    products = _read(data_dir, "products")
    changes = _read(data_dir, "product_changes").sort_values("seq")
    state = {p.id: dict(sku=p.sku, name=p.name, category=_v(p.category), description=_v(p.description),
                        unit=p.unit, active=bool(p.is_active)) for p in products.itertuples()}
    owner = {}
    for pid, s in state.items():
        owner.setdefault(s["sku"], set()).add(pid)
    out = []
    for r in changes[changes.op == "update"].itertuples():
        sku, name, cat, desc, unit = _clean(r)
        pid = _v(r.product_id)
        found = pid is not None and pid in state and state[pid]["active"]
        if not sku or not name:
            reason = "missing_field"
        elif not found:
            reason = "not_found"
        elif owner.get(sku, set()) - {pid}:
            reason = "sku_exists"
        else:
            reason = None
            old = state[pid]["sku"]
            owner.get(old, set()).discard(pid)
            owner.setdefault(sku, set()).add(pid)
            state[pid].update(sku=sku, name=name, category=cat, description=desc, unit=unit)
        s = state[pid] if found else None
        out.append({"seq": r.seq, "product_id": pid, "status": "updated" if reason is None else "rejected",
                    "reason": reason,
                    **{k: (s[k] if s else None) for k in ("sku", "name", "category", "description", "unit")}})
    return pd.DataFrame(out, columns=["seq", "product_id", "status", "reason", "sku", "name", "category",
                                      "description", "unit"])


def _lot_reason(r):
    if r.op not in ("add", "update"):
        return None if r.op == "delete" else "bad_op"
    pid, d, q, p, x = _v(r.product_id), _v(r.purchase_date), _v(r.quantity), _v(r.unit_price_aud), _v(r.exchange_rate)
    if not pid or not d or not q or not p or not x:
        return "missing_field"
    if q < 0:
        return "bad_quantity"
    if strict_date(d) is None:
        return "bad_date"
    return None


def apply_lot_changes(data_dir):
    products = set(_read(data_dir, "products").id)
    after = run_sql(data_dir, ledger_sql.LOT_STOCK_AFTER_SALES_SQL)
    alloc = run_sql(data_dir, ledger_sql.FIFO_ALLOCATIONS_SQL)
    locked = set(alloc.batch_id)
    lots = {int(r.id): {"remaining": int(r.remaining_qty_after), "locked": int(r.id) in locked}
            for r in after.itertuples()}
    changes = _read(data_dir, "lot_changes").drop_duplicates("seq").sort_values("seq")
    out = []
    for r in changes.itertuples():
        lid = int(r.lot_id)
        cur = lots.get(lid)
        v = _lot_reason(r)
        known = _v(r.product_id) in products
        reason = None
        if r.op == "add":
            if v:
                reason = v
            elif not known:
                reason = "unknown_product"
            elif cur is not None:
                reason = "lot_exists"
            else:
                lots[lid] = {"remaining": int(r.quantity), "locked": False}
        elif r.op == "update":
            if cur is None:
                reason = "not_found"
            elif cur["locked"]:
                reason = "locked"
            elif v:
                reason = v
            elif not known:
                reason = "unknown_product"
            else:
                cur["remaining"] = int(r.quantity)
        elif r.op == "delete":
            if cur is None:
                reason = "not_found"
            elif cur["locked"]:
                reason = "locked"
            else:
                del lots[lid]
        else:
            reason = "bad_op"
        now = lots.get(lid)
        out.append({"seq": r.seq, "op": r.op, "lot_id": lid, "status": "applied" if reason is None else "rejected",
                    "reason": reason, "remaining_qty": now["remaining"] if now else None})
    return pd.DataFrame(out, columns=["seq", "op", "lot_id", "status", "reason", "remaining_qty"])


def validate_product_records(data_dir):
    changes = _read(data_dir, "product_changes")
    out = []
    for r in changes.itertuples():
        sku = trim(_v(r.sku)) if _v(r.sku) is not None else None
        name = trim(_v(r.name)) if _v(r.name) is not None else None
        pid = _v(r.product_id)
        if r.op in ("add", "update"):
            if not sku or not name:
                reason = "missing_field"
            elif r.op == "update" and pid is None:
                reason = "missing_id"
            else:
                reason = None
        elif r.op == "archive":
            reason = "missing_id" if pid is None else None
        else:
            reason = "bad_op"
        out.append({"seq": r.seq, "op": r.op, "product_id": pid, "valid": reason is None, "reason": reason,
                    "sku": sku, "name": name, "category": _v(r.category) or None,
                    "description": _v(r.description) or None, "unit": _v(r.unit) or "piece"})
    return pd.DataFrame(out, columns=["seq", "op", "product_id", "valid", "reason", "sku", "name", "category",
                                      "description", "unit"])


def _posted(data_dir):
    """Posted ledger from the reference SQL: lots after posting, sales, allocations."""
    after = run_sql(data_dir, ledger_sql.LOT_STOCK_AFTER_SALES_SQL)
    lots_raw = _read(data_dir, "purchase_batches").set_index("id")
    alloc = run_sql(data_dir, ledger_sql.FIFO_ALLOCATIONS_SQL)
    sales = run_sql(data_dir, ledger_sql.SALE_PROFIT_SQL)
    lots = {}
    for r in after.itertuples():
        b = lots_raw.loc[r.id]
        cost = b.unit_price_aud * b.exchange_rate + b.shipping_aud * b.exchange_rate / b.quantity \
            + b.customs_php / b.quantity
        lots[int(r.id)] = {"product": int(r.product_id), "remaining": int(r.remaining_qty_after),
                           "key": (b.purchase_date, int(r.id)), "cost": cost}
    allocs = {}
    for a in alloc.itertuples():
        allocs.setdefault(int(a.sale_id), []).append((int(a.batch_id), int(a.units_taken), a.landed_cost_per_unit_php))
    posted = {int(s.id): {"product": int(s.product_id), "allocs": allocs.get(int(s.id), [])} for s in sales.itertuples()}
    return lots, posted


def _edit_reason(r):
    pid, d, q, p = _v(r.product_id), _v(r.sale_date), _v(r.quantity_sold), _v(r.sale_price_php)
    if not pid or not d or not q or not p:
        return "missing_field"
    if q < 0:
        return "bad_quantity"
    if strict_date(d) is None:
        return "bad_date"
    return None


def sale_changes(data_dir, ops):
    """Apply voids and/or edits one by one; returns outcome rows."""
    products = set(_read(data_dir, "products").id)
    lots, sales = _posted(data_dir)
    by_product = {}
    for lid, lot in lots.items():
        by_product.setdefault(lot["product"], []).append(lid)
    for pid in by_product:
        by_product[pid].sort(key=lambda lid: lots[lid]["key"])

    def open_units(pid):
        return sum(max(lots[lid]["remaining"], 0) for lid in by_product.get(pid, []) if lots[lid]["remaining"] > 0)

    changes = _read(data_dir, "sale_changes").drop_duplicates("seq").sort_values("seq")
    out = []
    for r in changes[changes.op.isin(ops)].itertuples():
        sid = int(r.sale_seq)
        sale = sales.get(sid)
        row = {"seq": r.seq, "op": r.op, "sale_seq": sid}
        if r.op == "void":
            if sale is None:
                row.update(status="rejected", reason="not_found", units=0, cogs=0.0, cogs_after=None)
            else:
                for lid, u, _c in sale["allocs"]:
                    lots[lid]["remaining"] += u
                row.update(status="voided", reason=None, units=sum(u for _l, u, _c in sale["allocs"]),
                           cogs=sum(u * c for _l, u, c in sale["allocs"]), cogs_after=None)
                del sales[sid]
        else:
            cur = None if sale is None else sum(u * c for _l, u, c in sale["allocs"])
            reason = "not_found" if sale is None else _edit_reason(r)
            if reason is None and _v(r.product_id) not in products:
                reason = "unknown_product"
            if reason is None:
                for lid, u, _c in sale["allocs"]:
                    lots[lid]["remaining"] += u
                pid, need = int(r.product_id), int(r.quantity_sold)
                if open_units(pid) < need:
                    for lid, u, _c in sale["allocs"]:
                        lots[lid]["remaining"] -= u
                    reason = "insufficient_stock"
                else:
                    new = []
                    for lid in by_product.get(pid, []):
                        if need == 0:
                            break
                        if lots[lid]["remaining"] <= 0:
                            continue
                        t = min(need, lots[lid]["remaining"])
                        lots[lid]["remaining"] -= t
                        need -= t
                        new.append((lid, t, lots[lid]["cost"]))
                    sales[sid] = {"product": pid, "allocs": new}
                    cogs = sum(u * c for _l, u, c in new)
                    row.update(status="edited", reason=None, cogs=cogs, lots_used=len(new), cogs_after=cogs)
            if reason is not None:
                row.update(status="rejected", reason=reason, cogs=None, lots_used=0, cogs_after=cur)
        out.append(row)
    return pd.DataFrame(out)


def void_sales(data_dir):
    d = sale_changes(data_dir, ("void",))
    return pd.DataFrame({"seq": d.seq, "sale_seq": d.sale_seq, "status": d.status, "reason": d.reason,
                         "units_returned": d.units, "cogs_reversed": d.cogs})


def edit_sales(data_dir):
    d = sale_changes(data_dir, ("edit",))
    return pd.DataFrame({"seq": d.seq, "sale_seq": d.sale_seq, "status": d.status, "reason": d.reason,
                         "new_cogs": d.cogs.where(d.status == "edited"), "lots_used": d.lots_used})


def apply_sale_changes(data_dir):
    d = sale_changes(data_dir, ("void", "edit"))
    return pd.DataFrame({"seq": d.seq, "op": d.op, "sale_seq": d.sale_seq, "status": d.status,
                         "reason": d.reason, "cogs_after": d.cogs_after})
