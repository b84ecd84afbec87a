"""Typing and validation of raw change records.

Each validator returns one row per distinct record with ``valid`` and the
first failing rule in ``reason`` (null when valid), so that callers can
split the result into accepted rows and a quarantine.  Retried records
repeat whole rows under the same ``seq``; they are collapsed first.

Rules follow the ledger's data-entry checks: a required field fails when it
is null, zero or the empty string; quantities must be positive; dates must
be real calendar dates written ``YYYY-MM-DD``.  Negative prices pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.exprs import (
    empty_to_null,
    falsy_number,
    falsy_text,
    is_blank,
    strict_date,
    utrim,
)


def distinct_records(df: DataFrame, key: str = "seq") -> DataFrame:
    """Collapse retried records: rows sharing the key are copies, keep one.

    A plain ``dropDuplicates`` on the key: partial aggregation runs before
    the shuffle, so a key repeated many times costs one row per map task.
    """
    return df.dropDuplicates([key])


def first_failing(*rules: tuple[Column, str]) -> Column:
    """The reason of the first rule whose condition holds, else null."""
    out = None
    for cond, reason in rules:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def sale_reason(
    product_id: str = "product_id",
    sale_date: str = "sale_date",
    quantity_sold: str = "quantity_sold",
    sale_price_php: str = "sale_price_php",
) -> Column:
    """First failing sale rule: missing_field, bad_quantity or bad_date."""
    missing = (
        falsy_number(product_id)
        | falsy_text(sale_date)
        | falsy_number(quantity_sold)
        | falsy_number(sale_price_php)
    )
    return first_failing(
        (missing, "missing_field"),
        (F.col(quantity_sold) < 0, "bad_quantity"),
        (strict_date(sale_date).isNull(), "bad_date"),
    )


def validate_sales(requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """Type and check sale records.

    Output: ``seq, valid, reason, product_id, sale_date (date, null unless
    valid), quantity_sold, sale_price_php, delivery_cost_php (null -> 0),
    notes (empty -> null), received_at``.
    """
    df = distinct_records(requests) if dedupe else requests
    reason = sale_reason()
    return df.select(
        "seq",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        "product_id",
        F.when(reason.isNull(), strict_date("sale_date")).alias("sale_date"),
        "quantity_sold",
        "sale_price_php",
        F.coalesce("delivery_cost_php", F.lit(0.0)).alias("delivery_cost_php"),
        empty_to_null("notes").alias("notes"),
        "received_at",
    )


def lot_reason(op: str = "op") -> Column:
    """First failing lot rule for add and update records; bad_op for unknown ops."""
    missing = (
        falsy_number("product_id")
        | falsy_text("purchase_date")
        | falsy_number("quantity")
        | falsy_number("unit_price_aud")
        | falsy_number("exchange_rate")
    )
    field_rules = first_failing(
        (missing, "missing_field"),
        (F.col("quantity") < 0, "bad_quantity"),
        (strict_date("purchase_date").isNull(), "bad_date"),
    )
    return (
        F.when(F.col(op).isin("add", "update"), field_rules)
        .when(F.col(op) == "delete", F.lit(None).cast("string"))
        .otherwise(F.lit("bad_op"))
    )


def validate_lots(changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Type and check lot records (add, update, delete).

    Output: ``seq, op, lot_id, valid, reason, product_id, purchase_date,
    quantity, unit_price_aud, exchange_rate, shipping_aud, customs_php,
    notes, received_at``; shipping and customs default to 0.
    """
    df = distinct_records(changes) if dedupe else changes
    reason = lot_reason()
    return df.select(
        "seq",
        "op",
        "lot_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        "product_id",
        F.when(reason.isNull(), strict_date("purchase_date")).alias("purchase_date"),
        "quantity",
        "unit_price_aud",
        "exchange_rate",
        F.coalesce("shipping_aud", F.lit(0.0)).alias("shipping_aud"),
        F.coalesce("customs_php", F.lit(0.0)).alias("customs_php"),
        empty_to_null("notes").alias("notes"),
        "received_at",
    )


def product_reason(op: str = "op") -> Column:
    text_missing = is_blank("sku") | is_blank("name")
    return (
        F.when(
            F.col(op).isin("add", "update"),
            first_failing(
                (text_missing, "missing_field"),
                ((F.col(op) == "update") & F.col("product_id").isNull(), "missing_id"),
            ),
        )
        .when(
            F.col(op) == "archive",
            F.when(F.col("product_id").isNull(), F.lit("missing_id")),
        )
        .otherwise(F.lit("bad_op"))
    )


def validate_products(changes: DataFrame) -> DataFrame:
    """Type and check catalogue records (add, update, archive).

    SKU and name are trimmed (Unicode spaces included); empty category or
    description becomes null and an empty unit becomes 'piece'.
    """
    reason = product_reason()
    sku = utrim("sku")
    name = utrim("name")
    return changes.select(
        "seq",
        "op",
        "product_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        sku.alias("sku"),
        name.alias("name"),
        empty_to_null("category").alias("category"),
        empty_to_null("description").alias("description"),
        F.coalesce(empty_to_null("unit"), F.lit("piece")).alias("unit"),
        "received_at",
    )
