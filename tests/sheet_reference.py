"""A plain-Python, row-by-row rendering of the sheet import rules.

It reads the same Parquet tables with pandas and applies every rule in a
simple sequential loop, so that the Spark jobs can be checked against an
implementation that shares none of their code or plan.
"""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import re
import unicodedata

import pandas as pd

FLOAT_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INT_RE = re.compile(r"^[+-]?[0-9]+")
NOTE = "Imported from Google Sheets"


def is_ws(c: str) -> bool:
    return c in " \t\n\x0b\x0c\r﻿" or unicodedata.category(c) in ("Zs", "Zl", "Zp")


def trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and is_ws(s[i]):
        i += 1
    while j > i and is_ws(s[j - 1]):
        j -= 1
    return s[i:j]


def fnum(s):
    m = FLOAT_RE.match(s)
    return float(m.group(0)) if m else None


def inum(s):
    m = INT_RE.match(s)
    return int(m.group(0)) if m else None


def strict_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def sku_base(name: str) -> str:
    up = name.upper()
    kept = "".join(c for c in up if ("A" <= c <= "Z") or ("0" <= c <= "9") or is_ws(c))
    kept = trim(kept)
    out, prev_ws = [], False
    for c in kept:
        if is_ws(c):
            if not prev_ws:
                out.append("-")
            prev_ws = True
        else:
            out.append(c)
            prev_ws = False
    return "".join(out)[:20]


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def run(data_dir: str) -> dict[str, pd.DataFrame]:
    lines = pd.read_parquet(os.path.join(data_dir, "sheet_lines.parquet"))
    uploads = pd.read_parquet(os.path.join(data_dir, "sheet_uploads.parquet"))
    products = pd.read_parquet(os.path.join(data_dir, "products.parquet"))
    lines = lines.drop_duplicates(["sheet_id", "line_no"]).sort_values(["sheet_id", "line_no"])

    parsed, rows = [], []
    for sheet_id, grp in lines.groupby("sheet_id", sort=True):
        nonblank = [(ln, text) for ln, text in zip(grp.line_no, grp.line) if trim(text) != ""]
        for row_no, (line_no, text) in enumerate(nonblank, start=1):
            if row_no == 1:
                continue
            cells = next(csv.reader([text], quotechar='"', doublequote=True))
            cells = [trim(c) for c in cells[:19]] + [""] * max(0, 19 - len(cells))
            parsed.append({"sheet_id": sheet_id, "row_no": row_no, "line_no": int(line_no),
                           **{f"c{i}": cells[i] for i in range(19)}})
            q = inum(cells[4]) or 0
            sold = inum(cells[5]) or 0
            rem = inum(cells[6])
            if rem is None:
                rem = max(0, q - sold)
            rate = fnum(cells[18])
            status = "no_name" if cells[0] == "" else ("no_quantity" if q <= 0 else "kept")
            leftover = False
            for i in (2, 7, 10, 18):
                m = FLOAT_RE.match(cells[i])
                leftover |= cells[i] != "" and (not m or len(m.group(0)) < len(cells[i]))
            for i in (4, 5, 6):
                m = INT_RE.match(cells[i])
                leftover |= cells[i] != "" and (not m or len(m.group(0)) < len(cells[i]))
            rows.append({
                "sheet_id": sheet_id, "row_no": row_no, "name": cells[0],
                "category": cells[1] or None,
                "unit_price_aud": fnum(cells[2]) or 0.0, "quantity": q, "sold_quantity": sold,
                "remaining_qty": rem, "shipping_aud": fnum(cells[7]) or 0.0,
                "selling_price_php": fnum(cells[10]) or 0.0,
                "exchange_rate": rate if rate else None, "status": status, "_leftover": leftover,
            })

    warnings = []
    for r in rows:
        if r["status"] == "no_quantity":
            warnings.append({"sheet_id": r["sheet_id"], "row_no": r["row_no"], "kind": "skipped_quantity", "name": r["name"]})
        if r["status"] == "kept" and r["_leftover"]:
            warnings.append({"sheet_id": r["sheet_id"], "row_no": r["row_no"], "kind": "leftover_text", "name": r["name"]})

    detected = {}
    for r in rows:
        detected.setdefault(r["sheet_id"], None)
    for r in sorted(rows, key=lambda r: (r["sheet_id"], r["row_no"])):
        if r["status"] != "no_name" and r["exchange_rate"] is not None:
            detected[r["sheet_id"]] = r["exchange_rate"]

    up = {u.sheet_id: u for u in uploads.itertuples()}
    filled = []
    for r in rows:
        if r["status"] != "kept":
            continue
        u = up.get(r["sheet_id"])
        default = _none(u.default_rate) if u is not None else None
        if r["exchange_rate"] is not None:
            rate, src = r["exchange_rate"], "row"
        elif default:
            rate, src = default, "default"
        elif detected.get(r["sheet_id"]) is not None:
            rate, src = detected[r["sheet_id"]], "detected"
        else:
            rate, src = None, None
        filled.append({**r, "rate": rate, "source": src})

    skus = []
    by_sheet: dict[str, list] = {}
    for r in filled:
        by_sheet.setdefault(r["sheet_id"], []).append(r)
    sku_of = {}
    for sheet_id, rs in by_sheet.items():
        taken = set()
        for r in sorted(rs, key=lambda r: r["row_no"]):
            base = sku_base(r["name"])
            sku, k = base, 1
            while sku in taken:
                k += 1
                sku = f"{base}-{k}"
            taken.add(sku)
            sku_of[(sheet_id, r["row_no"])] = sku
            skus.append({"sheet_id": sheet_id, "row_no": r["row_no"], "sku_base": base, "sku": sku})

    checks = []
    for u in uploads.itertuples():
        kept = by_sheet.get(u.sheet_id, [])
        if not kept:
            reason = "no_rows"
        elif strict_date(_none(u.purchase_date)) is None:
            reason = "no_purchase_date"
        elif any(r["sold_quantity"] > 0 for r in kept) and strict_date(_none(u.sale_date)) is None:
            reason = "no_sale_date"
        elif any(r["rate"] is None for r in kept):
            reason = "missing_rate"
        else:
            reason = None
        checks.append({"sheet_id": u.sheet_id, "ok": reason is None, "reason": reason})

    preview = []
    for sheet_id in sorted({r["sheet_id"] for r in rows}):
        kept = by_sheet.get(sheet_id, [])
        with_sales = [r for r in kept if r["sold_quantity"] > 0]
        preview.append({"sheet_id": sheet_id, "rows": len(kept), "rows_with_sales": len(with_sales),
                        "units_sold": sum(r["sold_quantity"] for r in with_sales),
                        "missing_rate": any(r["rate"] is None for r in kept)})

    ok = {c["sheet_id"] for c in checks if c["ok"]}
    order = sorted((u for u in uploads.itertuples() if u.sheet_id in ok), key=lambda u: (u.uploaded_at, u.sheet_id))
    cat_sku = {}
    cat_name = {}
    for p in products.sort_values("id").itertuples():
        cat_sku.setdefault(p.sku, p.id)
        cat_name.setdefault(p.name, p.id)
    new_sku, new_name = {}, {}
    resolved, lots, sales = [], [], []
    for u in order:
        for r in sorted(by_sheet[u.sheet_id], key=lambda r: r["row_no"]):
            sku = sku_of[(u.sheet_id, r["row_no"])]
            if sku in cat_sku:
                m, pid, creator = "sku", cat_sku[sku], (None, None)
            elif sku in new_sku:
                m, pid, creator = "sku", None, new_sku[sku]
            elif r["name"] in cat_name:
                m, pid, creator = "name", cat_name[r["name"]], (None, None)
            elif r["name"] in new_name:
                m, pid, creator = "name", None, new_name[r["name"]]
            else:
                m, pid, creator = "created", None, (u.sheet_id, r["row_no"])
                new_sku[sku] = creator
                new_name.setdefault(r["name"], creator)
            resolved.append({"sheet_id": u.sheet_id, "row_no": r["row_no"], "sku": sku, "matched_by": m,
                             "product_id": pid, "creator_sheet_id": creator[0], "creator_row_no": creator[1]})
            cost = r["unit_price_aud"] * r["rate"] + r["shipping_aud"] * r["rate"] / r["quantity"]
            lots.append({"sheet_id": u.sheet_id, "row_no": r["row_no"],
                         "purchase_date": strict_date(u.purchase_date), "quantity": r["quantity"],
                         "remaining_qty": r["remaining_qty"], "unit_price_aud": r["unit_price_aud"],
                         "exchange_rate": r["rate"], "shipping_aud": r["shipping_aud"], "customs_php": 0.0,
                         "landed_cost_per_unit_php": cost})
            if r["sold_quantity"] > 0 and r["selling_price_php"] > 0:
                sales.append({"sheet_id": u.sheet_id, "row_no": r["row_no"],
                              "sale_date": strict_date(_none(u.sale_date)),
                              "quantity_sold": r["sold_quantity"], "sale_price_php": r["selling_price_php"],
                              "delivery_cost_php": 0.0, "notes": NOTE, "units_taken": r["sold_quantity"],
                              "landed_cost_per_unit_php": cost,
                              "revenue": r["sold_quantity"] * r["selling_price_php"],
                              "cogs": r["sold_quantity"] * cost})

    counts = []
    for c in checks:
        res = [x for x in resolved if x["sheet_id"] == c["sheet_id"]]
        n_sales = sum(1 for s in sales if s["sheet_id"] == c["sheet_id"])
        counts.append({"sheet_id": c["sheet_id"], "status": "imported" if c["ok"] else "failed",
                       "reason": c["reason"],
                       "products": sum(1 for x in res if x["matched_by"] == "created"),
                       "skipped_products": sum(1 for x in res if x["matched_by"] != "created"),
                       "batches": len(res), "sales": n_sales})

    def frame(records, cols):
        return pd.DataFrame.from_records(records, columns=cols)

    return {
        "parsed": frame(parsed, ["sheet_id", "row_no", "line_no"] + [f"c{i}" for i in range(19)]),
        "rows": frame(rows, ["sheet_id", "row_no", "name", "category", "unit_price_aud", "quantity",
                             "sold_quantity", "remaining_qty", "shipping_aud", "selling_price_php",
                             "exchange_rate", "status"]),
        "warnings": frame(warnings, ["sheet_id", "row_no", "kind", "name"]),
        "detected": frame([{"sheet_id": k, "detected_rate": v} for k, v in detected.items()],
                          ["sheet_id", "detected_rate"]),
        "skus": frame(skus, ["sheet_id", "row_no", "sku_base", "sku"]),
        "checks": frame(checks, ["sheet_id", "ok", "reason"]),
        "filled": frame([{k: f[k] for k in ("sheet_id", "row_no", "rate", "source")} for f in filled],
                        ["sheet_id", "row_no", "rate", "source"]),
        "preview": frame(preview, ["sheet_id", "rows", "rows_with_sales", "units_sold", "missing_rate"]),
        "resolved": frame(resolved, ["sheet_id", "row_no", "sku", "matched_by", "product_id",
                                     "creator_sheet_id", "creator_row_no"]),
        "lots": frame(lots, ["sheet_id", "row_no", "purchase_date", "quantity", "remaining_qty",
                             "unit_price_aud", "exchange_rate", "shipping_aud", "customs_php",
                             "landed_cost_per_unit_php"]),
        "sales": frame(sales, ["sheet_id", "row_no", "sale_date", "quantity_sold", "sale_price_php",
                               "delivery_cost_php", "notes", "units_taken", "landed_cost_per_unit_php",
                               "revenue", "cogs"]),
        "counts": frame(counts, ["sheet_id", "status", "reason", "products", "skipped_products",
                                 "batches", "sales"]),
    }
