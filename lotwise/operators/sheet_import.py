"""Resolving sheet rows to products, and loading sheets into the ledger.

Resolution rule: rows of importable sheets are taken in upload order
(``uploaded_at, sheet_id, row_no``).  A row matches the product whose SKU
equals its generated SKU (catalogue, archived included, or created by an
earlier row); else the product with exactly its name (the catalogue's
lowest id, else the earliest created); else it creates a product.

Only rows that match nothing in the catalogue ("free" rows) can create
products, and a free row creates exactly when no earlier creator shares
its SKU or its name.  That is a greedy matching over rows seen as edges
between a SKU and a name, and it is solved in parallel rounds: a pending
row that is the earliest pending row for both its SKU and its name
certainly creates; it then blocks every later row sharing either.  Each
round is two aggregations and a few joins, and most rows settle in the
first round.  Lineage is cut between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.exprs import landed_cost
from lotwise.operators.sheets import IMPORTED_SALE_NOTE
from lotwise.session import materialize

_ORDER = ("uploaded_at", "sheet_id", "row_no")


def _order_key(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in _ORDER])


def greedy_creators(free: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Free rows that create a product: ``sheet_id, row_no, sku, name, o``."""
    pending = materialize(free.select("sheet_id", "row_no", "sku", "name", _order_key().alias("o")))
    chosen_parts = []
    for _ in range(max_rounds):
        if pending.isEmpty():
            break
        first_sku = pending.groupBy("sku").agg(F.min("o").alias("_min_sku"))
        first_name = pending.groupBy("name").agg(F.min("o").alias("_min_name"))
        flagged = (
            pending.join(first_sku, "sku")
            .join(first_name, "name")
            .withColumn("_chosen", (F.col("o") == F.col("_min_sku")) & (F.col("o") == F.col("_min_name")))
            .drop("_min_sku", "_min_name")
        )
        flagged = materialize(flagged)
        chosen = flagged.filter("_chosen").drop("_chosen")
        chosen_parts.append(chosen)
        rest = (
            flagged.filter(~F.col("_chosen"))
            .drop("_chosen")
            .join(chosen.select("sku"), "sku", "left_anti")
            .join(chosen.select("name"), "name", "left_anti")
        )
        pending = materialize(rest)
    else:
        raise RuntimeError("product resolution did not settle")
    if not chosen_parts:
        return pending
    out = chosen_parts[0]
    for part in chosen_parts[1:]:
        out = out.unionByName(part)
    return out


def resolve_products(importable: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each importable row to a product, or make it create one.

    ``importable`` holds ``sheet_id, row_no, uploaded_at, sku, name`` (plus
    any other columns, carried along).  Adds ``matched_by`` ('sku', 'name'
    or 'created'), ``product_id`` (catalogue id, else null) and
    ``creator_sheet_id, creator_row_no`` (the creating row, null for
    catalogue matches).
    """
    by_sku = catalogue.groupBy(F.col("sku").alias("_cat_sku")).agg(F.min("id").alias("_sku_id"))
    by_name = catalogue.groupBy(F.col("name").alias("_cat_name")).agg(F.min("id").alias("_name_id"))
    rows = (
        importable.withColumn("o", _order_key())
        .join(by_sku, F.col("sku") == F.col("_cat_sku"), "left")
        .join(by_name, F.col("name") == F.col("_cat_name"), "left")
        .drop("_cat_sku", "_cat_name")
    )
    free = rows.filter(F.col("_sku_id").isNull() & F.col("_name_id").isNull())
    creators = greedy_creators(free.select("sheet_id", "row_no", "uploaded_at", "sku", "name"))
    cre_sku = creators.select(
        F.col("sku").alias("_cs_sku"),
        F.col("o").alias("_cs_o"),
        F.col("sheet_id").alias("_cs_sheet"),
        F.col("row_no").alias("_cs_row"),
    )
    cre_name = creators.select(
        F.col("name").alias("_cn_name"),
        F.col("o").alias("_cn_o"),
        F.col("sheet_id").alias("_cn_sheet"),
        F.col("row_no").alias("_cn_row"),
    )
    joined = rows.join(
        cre_sku, (F.col("sku") == F.col("_cs_sku")) & (F.col("_cs_o") < F.col("o")), "left"
    ).join(cre_name, (F.col("name") == F.col("_cn_name")) & (F.col("_cn_o") < F.col("o")), "left")
    by_cat_sku = F.col("_sku_id").isNotNull()
    by_new_sku = F.col("_cs_sheet").isNotNull()
    by_cat_name = F.col("_name_id").isNotNull()
    by_new_name = F.col("_cn_sheet").isNotNull()
    matched_by = (
        F.when(by_cat_sku | by_new_sku, F.lit("sku"))
        .when(by_cat_name | by_new_name, F.lit("name"))
        .otherwise(F.lit("created"))
    )
    product_id = F.when(by_cat_sku, F.col("_sku_id")).when(~by_new_sku & by_cat_name, F.col("_name_id"))
    creator_sheet = (
        F.when(by_cat_sku, F.lit(None))
        .when(by_new_sku, F.col("_cs_sheet"))
        .when(by_cat_name, F.lit(None))
        .when(by_new_name, F.col("_cn_sheet"))
        .otherwise(F.col("sheet_id"))
    )
    creator_row = (
        F.when(by_cat_sku, F.lit(None))
        .when(by_new_sku, F.col("_cs_row"))
        .when(by_cat_name, F.lit(None))
        .when(by_new_name, F.col("_cn_row"))
        .otherwise(F.col("row_no"))
    )
    return joined.select(
        *importable.columns,
        matched_by.alias("matched_by"),
        product_id.cast("long").alias("product_id"),
        creator_sheet.cast("string").alias("creator_sheet_id"),
        creator_row.cast("long").alias("creator_row_no"),
    )


def opening_lots(resolved: DataFrame) -> DataFrame:
    """One opening lot per resolved row; remaining quantity taken from the sheet unchecked."""
    cost = landed_cost("unit_price_aud", "rate", "shipping_aud", None, "quantity")
    return resolved.select(
        "sheet_id",
        "row_no",
        "purchase_date",
        "quantity",
        "remaining_qty",
        "unit_price_aud",
        F.col("rate").alias("exchange_rate"),
        "shipping_aud",
        F.lit(0.0).alias("customs_php"),
        cost.alias("landed_cost_per_unit_php"),
    )


def historical_sales(lots: DataFrame, resolved: DataFrame) -> DataFrame:
    """Sales a sheet reports as made: sold > 0 and price > 0, wholly from their own lot."""
    extra = resolved.select(
        F.col("sheet_id").alias("_s"), F.col("row_no").alias("_r"), "sold_quantity", "selling_price_php", "sale_date"
    )
    joined = lots.join(extra, (F.col("sheet_id") == F.col("_s")) & (F.col("row_no") == F.col("_r")))
    sold = joined.filter((F.col("sold_quantity") > 0) & (F.col("selling_price_php") > 0))
    return sold.select(
        "sheet_id",
        "row_no",
        "sale_date",
        F.col("sold_quantity").alias("quantity_sold"),
        F.col("selling_price_php").alias("sale_price_php"),
        F.lit(0.0).alias("delivery_cost_php"),
        F.lit(IMPORTED_SALE_NOTE).alias("notes"),
        F.col("sold_quantity").alias("units_taken"),
        "landed_cost_per_unit_php",
        (F.col("sold_quantity") * F.col("selling_price_php")).alias("revenue"),
        (F.col("sold_quantity") * F.col("landed_cost_per_unit_php")).alias("cogs"),
    )


def ordinal_ids(df: DataFrame, base: int) -> DataFrame:
    """Add ``new_id``: base + 1, base + 2... in upload order (uploaded_at, sheet_id, row_no).

    A global ``row_number`` would run in one task.  Instead rows are counted
    per sheet, a window over that small per-sheet table gives each sheet
    its offset, and ``row_number`` runs within each sheet.
    """
    per_sheet = df.groupBy("uploaded_at", "sheet_id").agg(F.count(F.lit(1)).alias("_n"))
    ws = Window.orderBy("uploaded_at", "sheet_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_sheet.select(
        F.col("sheet_id").alias("_o_sheet"), F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_offset")
    )
    wr = Window.partitionBy("sheet_id").orderBy("row_no")
    out = df.join(offsets, F.col("sheet_id") == F.col("_o_sheet"))
    return out.withColumn(
        "new_id", (F.lit(base) + F.col("_offset") + F.row_number().over(wr)).cast("long")
    ).drop("_o_sheet", "_offset")
