"""Data-quality checks over the ledger and its change records.

The ledger's key, uniqueness, not-null, positive-quantity and
foreign-key rules are checked as distributed jobs (aggregations and anti
joins) that report the offending rows instead of refusing to load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.sources.schemas import PRODUCTS, PURCHASE_BATCHES, required_columns


def _violations(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("id").alias("row_id"))


def _duplicates(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` value occurs at least twice (one row per offending row)."""
    repeated = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    ).filter("_n > 1")
    return df.join(repeated, F.col(col) == F.col("_v"), "left_semi")


def _nulls(df: DataFrame, required: list[str]) -> DataFrame:
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    return df.filter(cond)


def check_constraints(products: DataFrame, lots: DataFrame) -> DataFrame:
    """One row per (table_name, rule, row_id) that breaks a rule."""
    ids = products.select(F.col("id").alias("_pid")).distinct()
    parts = [
        _violations(_duplicates(products, "id"), "products", "duplicate_id"),
        _violations(_duplicates(products, "sku"), "products", "duplicate_sku"),
        _violations(_nulls(products, required_columns(PRODUCTS)), "products", "null_required"),
        _violations(_duplicates(lots, "id"), "purchase_batches", "duplicate_id"),
        _violations(_nulls(lots, required_columns(PURCHASE_BATCHES)), "purchase_batches", "null_required"),
        _violations(lots.filter(F.col("quantity") <= 0), "purchase_batches", "nonpositive_quantity"),
        _violations(
            lots.filter(F.col("product_id").isNotNull()).join(
                ids, F.col("product_id") == F.col("_pid"), "left_anti"
            ),
            "purchase_batches",
            "orphan_product",
        ),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def repeated_records(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Per table: rows, distinct keys, keys seen twice or more, and extra rows."""
    parts = []
    for name, df in tables.items():
        per_key = df.groupBy(F.col(keys[name]).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_keys"),
                F.count_if(F.col("_n") > 1).alias("repeated_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_keys",
                "repeated_keys",
                (F.col("rows") - F.col("distinct_keys")).alias("extra_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def unknown_change_targets(
    products: DataFrame,
    lots: DataFrame,
    sale_requests: DataFrame,
    sale_changes: DataFrame,
    lot_changes: DataFrame,
    product_changes: DataFrame,
) -> DataFrame:
    """Change records naming a sale, lot or product that does not exist."""
    sale_ids = sale_requests.select(F.col("seq").alias("_t")).distinct()
    lot_ids = lots.select(F.col("id").alias("_t")).unionByName(
        lot_changes.filter(F.col("op") == "add").select(F.col("lot_id").alias("_t"))
    ).distinct()
    product_ids = products.select(F.col("id").alias("_t")).distinct()
    sales = (
        sale_changes.dropDuplicates(["seq"])
        .join(sale_ids, F.col("sale_seq") == F.col("_t"), "left_anti")
        .select("seq", F.lit("sale").alias("kind"), F.col("sale_seq").alias("target_id"))
    )
    lot = (
        lot_changes.dropDuplicates(["seq"])
        .filter(F.col("op").isin("update", "delete"))
        .join(lot_ids, F.col("lot_id") == F.col("_t"), "left_anti")
        .select("seq", F.lit("lot").alias("kind"), F.col("lot_id").alias("target_id"))
    )
    prod = (
        product_changes.dropDuplicates(["seq"])
        .filter(F.col("op").isin("update", "archive"))
        .join(product_ids, F.col("product_id") == F.col("_t"), "left_anti")
        .select("seq", F.lit("product").alias("kind"), F.col("product_id").alias("target_id"))
    )
    return sales.unionByName(lot).unionByName(prod)
