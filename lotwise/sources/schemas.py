"""Fixed schemas of every table the library reads or writes.

Schemas are declared, never inferred: a reader that infers types from data
breaks the day a column holds only nulls.  Money and rates are doubles,
quantities and ids 64-bit integers, times UTC timestamps.
"""

from __future__ import annotations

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


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


L, S, D, B, DT, TS = LongType(), StringType(), DoubleType(), BooleanType(), DateType(), TimestampType()

# ---- ledger at rest -------------------------------------------------------

PRODUCTS = _schema(
    ("id", L, False),
    ("sku", S, False),
    ("name", S, False),
    ("category", S, True),
    ("description", S, True),
    ("unit", S, False),
    ("is_active", B, False),
    ("created_at", TS, False),
    ("updated_at", TS, False),
)

PURCHASE_BATCHES = _schema(
    ("id", L, False),
    ("product_id", L, False),
    ("purchase_date", DT, False),
    ("quantity", L, False),
    ("remaining_qty", L, False),
    ("unit_price_aud", D, False),
    ("exchange_rate", D, False),
    ("shipping_aud", D, False),
    ("customs_php", D, False),
    ("notes", S, True),
    ("created_at", TS, False),
    ("updated_at", TS, False),
)

SALES = _schema(
    ("id", L, False),
    ("product_id", L, False),
    ("sale_date", DT, False),
    ("quantity_sold", L, False),
    ("sale_price_php", D, False),
    ("delivery_cost_php", D, False),
    ("notes", S, True),
    ("created_at", TS, False),
)

SALE_BATCH_ALLOCATIONS = _schema(
    ("sale_id", L, False),
    ("batch_id", L, False),
    ("units_taken", L, False),
    ("landed_cost_per_unit_php", D, False),
)

EXCHANGE_RATE_CACHE = _schema(
    ("id", L, False),
    ("rate", D, False),
    ("fetched_at", TS, False),
)

# ---- change records and raw inputs ---------------------------------------

SALE_REQUESTS = _schema(
    ("seq", L, False),
    ("product_id", L, True),
    ("sale_date", S, True),
    ("quantity_sold", L, True),
    ("sale_price_php", D, True),
    ("delivery_cost_php", D, True),
    ("notes", S, True),
    ("received_at", TS, False),
)

SALE_CHANGES = _schema(
    ("seq", L, False),
    ("op", S, False),
    ("sale_seq", L, False),
    ("product_id", L, True),
    ("sale_date", S, True),
    ("quantity_sold", L, True),
    ("sale_price_php", D, True),
    ("delivery_cost_php", D, True),
    ("notes", S, True),
    ("received_at", TS, False),
)

LOT_CHANGES = _schema(
    ("seq", L, False),
    ("op", S, False),
    ("lot_id", L, False),
    ("product_id", L, True),
    ("purchase_date", S, True),
    ("quantity", L, True),
    ("unit_price_aud", D, True),
    ("exchange_rate", D, True),
    ("shipping_aud", D, True),
    ("customs_php", D, True),
    ("notes", S, True),
    ("received_at", TS, False),
)

PRODUCT_CHANGES = _schema(
    ("seq", L, False),
    ("op", S, False),
    ("product_id", L, True),
    ("sku", S, True),
    ("name", S, True),
    ("category", S, True),
    ("description", S, True),
    ("unit", S, True),
    ("received_at", TS, False),
)

SHEET_UPLOADS = _schema(
    ("sheet_id", S, False),
    ("uploaded_at", TS, False),
    ("file_name", S, False),
    ("purchase_date", S, True),
    ("sale_date", S, True),
    ("default_rate", D, True),
)

SHEET_LINES = _schema(
    ("sheet_id", S, False),
    ("line_no", L, False),
    ("line", S, False),
)

RATE_PAYLOADS = _schema(
    ("id", L, False),
    ("pair", S, False),
    ("fetched_at", TS, False),
    ("status", L, False),
    ("payload", S, True),
)

# Posted sales with their costs, as the sales reports read them.
POSTED_SALES = _schema(
    ("id", L, True),
    ("product_id", L, True),
    ("product_name", S, True),
    ("sku", S, True),
    ("sale_date", DT, True),
    ("quantity_sold", L, True),
    ("sale_price_php", D, True),
    ("delivery_cost_php", D, True),
    ("revenue", D, True),
    ("cogs", D, True),
    ("gross_profit", D, True),
    ("net_profit", D, True),
    ("allocation_rows", L, True),
)

TABLES: dict[str, StructType] = {
    "posted_sales": POSTED_SALES,
    "products": PRODUCTS,
    "purchase_batches": PURCHASE_BATCHES,
    "sales": SALES,
    "sale_batch_allocations": SALE_BATCH_ALLOCATIONS,
    "exchange_rate_cache": EXCHANGE_RATE_CACHE,
    "sale_requests": SALE_REQUESTS,
    "sale_changes": SALE_CHANGES,
    "lot_changes": LOT_CHANGES,
    "product_changes": PRODUCT_CHANGES,
    "sheet_uploads": SHEET_UPLOADS,
    "sheet_lines": SHEET_LINES,
    "rate_payloads": RATE_PAYLOADS,
}

LEDGER_TABLES = (
    "products",
    "purchase_batches",
    "sales",
    "sale_batch_allocations",
    "exchange_rate_cache",
)


def required_columns(schema: StructType) -> list[str]:
    """Columns the schema marks non-null."""
    return [f.name for f in schema.fields if not f.nullable]
