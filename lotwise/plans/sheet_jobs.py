"""Jobs that clean, check and import uploaded inventory sheets.

Inputs are ``sheet_lines`` (one physical CSV line per row) and
``sheet_uploads`` (the form sent with each sheet).  Every job rebuilds the
same lazy chain -- parse, type and screen, fill rates, check, generate SKUs,
resolve products -- and returns the step it is named after.
``import_and_write`` runs the whole import and writes a new ledger.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.exprs import landed_cost
from lotwise.operators import sheet_import as SI
from lotwise.operators import sheets as SH
from lotwise.session import materialize
from lotwise.sources.ledger import read_ledger, write_ledger
from lotwise.sources.tables import read_table, write_table


@dataclass
class SheetImport:
    """The import chain over one set of uploads; members are lazy DataFrames."""

    lines: DataFrame
    uploads: DataFrame
    catalogue: DataFrame

    @cached_property
    def parsed(self) -> DataFrame:
        return SH.parse_sheet_lines(self.lines)

    @cached_property
    def rows(self) -> DataFrame:
        # Typed rows feed every later step several times; cut here once.
        return materialize(SH.normalize_rows(self.parsed))

    @cached_property
    def filled(self) -> DataFrame:
        return SH.fill_rates(self.rows, self.uploads)

    @cached_property
    def checks(self) -> DataFrame:
        return SH.validate_uploads(self.uploads, self.filled)

    @cached_property
    def skus(self) -> DataFrame:
        return SH.assign_skus(self.rows)

    @cached_property
    def importable(self) -> DataFrame:
        ok = self.checks.filter("ok").select(
            F.col("sheet_id").alias("_ok_sheet"), "uploaded_at", "purchase_date", "sale_date"
        )
        skus = self.skus.select(F.col("sheet_id").alias("_k_sheet"), F.col("row_no").alias("_k_row"), "sku")
        return (
            self.filled.join(ok, F.col("sheet_id") == F.col("_ok_sheet"))
            .join(skus, (F.col("sheet_id") == F.col("_k_sheet")) & (F.col("row_no") == F.col("_k_row")))
            .drop("_ok_sheet", "_k_sheet", "_k_row")
        )

    @cached_property
    def resolved(self) -> DataFrame:
        return materialize(SI.resolve_products(self.importable, self.catalogue))

    @cached_property
    def lots(self) -> DataFrame:
        return SI.opening_lots(self.resolved)

    @cached_property
    def sales(self) -> DataFrame:
        return SI.historical_sales(self.lots, self.resolved)

    @cached_property
    def counts(self) -> DataFrame:
        per_sheet = self.resolved.groupBy(F.col("sheet_id").alias("_r_sheet")).agg(
            F.count_if(F.col("matched_by") == "created").alias("_created"),
            F.count_if(F.col("matched_by") != "created").alias("_skipped"),
            F.count(F.lit(1)).alias("_batches"),
        )
        sales = self.sales.groupBy(F.col("sheet_id").alias("_s_sheet")).agg(F.count(F.lit(1)).alias("_sales"))
        zero = F.lit(0).cast("long")
        return (
            self.checks.join(per_sheet, F.col("sheet_id") == F.col("_r_sheet"), "left")
            .join(sales, F.col("sheet_id") == F.col("_s_sheet"), "left")
            .select(
                "sheet_id",
                F.when(F.col("ok"), F.lit("imported")).otherwise(F.lit("failed")).alias("status"),
                "reason",
                F.when(F.col("ok"), F.coalesce("_created", zero)).otherwise(zero).alias("products"),
                F.when(F.col("ok"), F.coalesce("_skipped", zero)).otherwise(zero).alias("skipped_products"),
                F.when(F.col("ok"), F.coalesce("_batches", zero)).otherwise(zero).alias("batches"),
                F.when(F.col("ok"), F.coalesce("_sales", zero)).otherwise(zero).alias("sales"),
            )
        )


def sheet_import(spark: SparkSession, data_dir: str) -> SheetImport:
    return SheetImport(
        lines=read_table(spark, data_dir, "sheet_lines"),
        uploads=read_table(spark, data_dir, "sheet_uploads"),
        catalogue=read_table(spark, data_dir, "products"),
    )


def parse_sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional rows of 19 trimmed cells, blank lines and header dropped."""
    return sheet_import(spark, data_dir).parsed


def empty_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets with under two non-blank lines (nothing to import)."""
    return SH.sheet_line_counts(read_table(spark, data_dir, "sheet_lines")).filter("empty")


def normalize_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows with status 'kept', 'no_name' or 'no_quantity'."""
    return sheet_import(spark, data_dir).rows.drop("leftover_text")


def import_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows skipped for quantity and kept rows with leftover text in numbers."""
    return SH.import_warnings(sheet_import(spark, data_dir).rows)


def detect_sheet_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet: the last non-zero rate among named rows."""
    return SH.detect_rate(sheet_import(spark, data_dir).rows)


def assign_sheet_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated SKU per kept row, unique within its sheet."""
    return sheet_import(spark, data_dir).skus


def validate_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: can it be imported, and if not why."""
    return sheet_import(spark, data_dir).checks.select("sheet_id", "ok", "reason")


def fill_sheet_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate per kept row and where it came from."""
    return sheet_import(spark, data_dir).filled.select(
        "sheet_id", "row_no", "rate", F.col("rate_source").alias("source")
    )


def import_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet: rows to load, rows with sales, units sold, missing rate."""
    imp = sheet_import(spark, data_dir)
    return SH.preview(imp.rows, imp.filled)


def resolve_sheet_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product match of each importable row: by SKU, by name, or created."""
    return sheet_import(spark, data_dir).resolved.select(
        "sheet_id", "row_no", "sku", "matched_by", "product_id", "creator_sheet_id", "creator_row_no"
    )


def opening_lots_from_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One opening lot per importable row."""
    return sheet_import(spark, data_dir).lots


def historical_sales_from_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales the sheets report as made, each from its own row's lot."""
    return sheet_import(spark, data_dir).sales


def import_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: imported or failed, with counts of products, lots and sales."""
    return sheet_import(spark, data_dir).counts


def import_and_write(spark: SparkSession, data_dir: str, out_dir: str, now=None) -> DataFrame:
    """Import every passing sheet and write the new ledger under ``out_dir``.

    Created products, lots and sales take ids above the ledger's current
    highest, in upload order.  Warnings are written per sheet and row.
    Returns the per-upload counts.
    """
    imp = sheet_import(spark, data_dir)
    ledger = read_ledger(spark, data_dir)
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")

    def high(df: DataFrame) -> int:
        return df.agg(F.max("id")).first()[0] or 0

    resolved = imp.resolved
    creators = SI.ordinal_ids(resolved.filter(F.col("matched_by") == "created"), high(ledger.products))
    new_products = creators.select(
        F.col("new_id").alias("id"),
        "sku",
        "name",
        "category",
        F.lit(None).cast("string").alias("description"),
        F.lit("piece").alias("unit"),
        F.lit(True).alias("is_active"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )
    creator_ids = creators.select(
        F.col("sheet_id").alias("_c_sheet"), F.col("row_no").alias("_c_row"), F.col("new_id").alias("_c_id")
    )
    with_product = resolved.join(
        creator_ids,
        (F.col("creator_sheet_id") == F.col("_c_sheet")) & (F.col("creator_row_no") == F.col("_c_row")),
        "left",
    ).withColumn("resolved_product_id", F.coalesce("product_id", "_c_id"))
    lots = SI.ordinal_ids(with_product, high(ledger.purchase_batches))
    new_lots = lots.select(
        F.col("new_id").alias("id"),
        F.col("resolved_product_id").alias("product_id"),
        "purchase_date",
        "quantity",
        "remaining_qty",
        "unit_price_aud",
        F.col("rate").alias("exchange_rate"),
        "shipping_aud",
        F.lit(0.0).alias("customs_php"),
        F.lit(None).cast("string").alias("notes"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )
    sold = lots.filter((F.col("sold_quantity") > 0) & (F.col("selling_price_php") > 0)).drop("new_id")
    sold = SI.ordinal_ids(sold, high(ledger.sales))
    lot_ids = lots.select(F.col("sheet_id").alias("_l_sheet"), F.col("row_no").alias("_l_row"), F.col("new_id").alias("batch_id"))
    sold = sold.join(lot_ids, (F.col("sheet_id") == F.col("_l_sheet")) & (F.col("row_no") == F.col("_l_row")))
    new_sales = sold.select(
        F.col("new_id").alias("id"),
        F.col("resolved_product_id").alias("product_id"),
        "sale_date",
        F.col("sold_quantity").alias("quantity_sold"),
        F.col("selling_price_php").alias("sale_price_php"),
        F.lit(0.0).alias("delivery_cost_php"),
        F.lit(SH.IMPORTED_SALE_NOTE).alias("notes"),
        stamp.alias("created_at"),
    )
    new_allocs = sold.select(
        F.col("new_id").alias("sale_id"),
        "batch_id",
        F.col("sold_quantity").alias("units_taken"),
        landed_cost("unit_price_aud", "rate", "shipping_aud", None, "quantity").alias("landed_cost_per_unit_php"),
    )
    new_ledger = ledger.replace(
        products=ledger.products.unionByName(new_products),
        purchase_batches=ledger.purchase_batches.unionByName(new_lots),
        sales=ledger.sales.unionByName(new_sales),
        sale_batch_allocations=ledger.sale_batch_allocations.unionByName(new_allocs),
    )
    write_ledger(new_ledger, out_dir)
    write_table(SH.import_warnings(imp.rows), out_dir, "import_warnings")
    write_table(imp.counts, out_dir, "import_counts")
    return spark.read.parquet(f"{out_dir}/import_counts.parquet")
