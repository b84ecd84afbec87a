"""Bulk import of inventory spreadsheets.

An upload is a CSV sheet plus a form (purchase date, sale date, optional
fallback rate).  The sheet is positional: the first non-blank line is a
header, and cells 0 name, 1 category, 2 unit price AUD, 4 quantity,
5 sold, 6 remaining, 7 shipping AUD, 10 selling price PHP and 18 rate are
used.  Numbers are read by their leading numeric text, so '1,200.50' reads
1 and '$300' reads nothing; such leftovers are reported as warnings.

Every sheet is cleaned independently and in parallel.  Only product
resolution crosses sheets -- a row can match a product that an earlier
sheet created -- and it is solved in rounds rather than row by row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lotwise.functions.exprs import (
    float_leftover,
    float_prefix,
    int_leftover,
    int_prefix,
    sku_base,
    strict_date,
    utrim,
)
from lotwise.operators.folds import sorted_fold

N_CELLS = 19
CELLS = [f"c{i}" for i in range(N_CELLS)]
FLOAT_CELLS = ("c2", "c7", "c10", "c18")
INT_CELLS = ("c4", "c5", "c6")

# Note stored on sales that an import records as already made.
IMPORTED_SALE_NOTE = "Imported from Google Sheets"

_CSV_SCHEMA = ", ".join(f"{c} STRING" for c in CELLS)
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def parse_sheet_lines(lines: DataFrame) -> DataFrame:
    """Positional rows of 19 trimmed text cells per sheet.

    Blank lines (Unicode white space included) are dropped; the rest are
    numbered ``row_no`` from 1 in ``line_no`` order.  Row 1 is the header and
    yields nothing, so a sheet with under two such lines yields no rows.
    Cells follow standard CSV quoting: a quoted cell may hold commas and a
    doubled quote stands for one quote.  Missing cells are empty strings.
    """
    distinct = lines.dropDuplicates(["sheet_id", "line_no"])
    nonblank = distinct.filter(utrim("line") != "")
    w = Window.partitionBy("sheet_id").orderBy("line_no")
    numbered = nonblank.withColumn("row_no", F.row_number().over(w).cast("long"))
    cells = F.from_csv(F.col("line"), _CSV_SCHEMA, _CSV_OPTIONS)
    body = numbered.filter(F.col("row_no") > 1).select("sheet_id", "row_no", "line_no", cells.alias("_c"))
    return body.select(
        "sheet_id",
        "row_no",
        "line_no",
        *[utrim(F.coalesce(F.col(f"_c.{c}"), F.lit(""))).alias(c) for c in CELLS],
    )


def sheet_line_counts(lines: DataFrame) -> DataFrame:
    """Non-blank lines per sheet; ``empty`` flags sheets with under two."""
    distinct = lines.dropDuplicates(["sheet_id", "line_no"])
    counts = distinct.groupBy("sheet_id").agg(F.count_if(utrim("line") != "").alias("nonblank_lines"))
    return counts.withColumn("empty", F.col("nonblank_lines") < 2)


def normalize_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows with a screening ``status``: 'no_name', 'no_quantity' or 'kept'."""
    quantity, sold = (F.coalesce(int_prefix(c), F.lit(0).cast("long")) for c in ("c4", "c5"))
    rate = float_prefix("c18")
    status = (
        F.when(F.col("c0") == "", F.lit("no_name"))
        .when(quantity <= 0, F.lit("no_quantity"))
        .otherwise(F.lit("kept"))
    )
    leftover = F.lit(False)
    for c in FLOAT_CELLS:
        leftover = leftover | float_leftover(c)
    for c in INT_CELLS:
        leftover = leftover | int_leftover(c)
    return parsed.select(
        "sheet_id",
        "row_no",
        F.col("c0").alias("name"),
        F.when(F.col("c1") != "", F.col("c1")).alias("category"),
        F.coalesce(float_prefix("c2"), F.lit(0.0)).alias("unit_price_aud"),
        quantity.alias("quantity"),
        sold.alias("sold_quantity"),
        F.coalesce(int_prefix("c6"), F.greatest(F.lit(0).cast("long"), quantity - sold)).alias("remaining_qty"),
        F.coalesce(float_prefix("c7"), F.lit(0.0)).alias("shipping_aud"),
        F.coalesce(float_prefix("c10"), F.lit(0.0)).alias("selling_price_php"),
        F.when(rate != 0, rate).alias("exchange_rate"),
        status.alias("status"),
        leftover.alias("leftover_text"),
    )


def import_warnings(rows: DataFrame) -> DataFrame:
    """Rows skipped for quantity, and kept rows whose numbers had leftover text."""
    skipped = rows.filter(F.col("status") == "no_quantity").select(
        "sheet_id", "row_no", F.lit("skipped_quantity").alias("kind"), "name"
    )
    leftovers = rows.filter((F.col("status") == "kept") & F.col("leftover_text")).select(
        "sheet_id", "row_no", F.lit("leftover_text").alias("kind"), "name"
    )
    return skipped.unionByName(leftovers)


def detect_rate(rows: DataFrame) -> DataFrame:
    """Per sheet: the rate of the last named row that has one (not a forward fill)."""
    candidate = F.when(
        (F.col("status") != "no_name") & F.col("exchange_rate").isNotNull(),
        F.struct("row_no", "exchange_rate"),
    )
    return rows.groupBy("sheet_id").agg(F.max(candidate).alias("_last")).select(
        "sheet_id", F.col("_last.exchange_rate").alias("detected_rate")
    )


def fill_rates(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Rate per kept row: its own, else the upload's default, else the detected one."""
    kept = rows.filter(F.col("status") == "kept")
    defaults = uploads.select(
        F.col("sheet_id").alias("_u_sheet"),
        F.when(F.col("default_rate") != 0, F.col("default_rate")).alias("_default"),
    )
    detected = detect_rate(rows).withColumnRenamed("sheet_id", "_d_sheet")
    joined = kept.join(defaults, F.col("sheet_id") == F.col("_u_sheet"), "left").join(
        detected, F.col("sheet_id") == F.col("_d_sheet"), "left"
    )
    source = (
        F.when(F.col("exchange_rate").isNotNull(), F.lit("row"))
        .when(F.col("_default").isNotNull(), F.lit("default"))
        .when(F.col("detected_rate").isNotNull(), F.lit("detected"))
    )
    return joined.select(
        *kept.columns,
        F.coalesce("exchange_rate", "_default", "detected_rate").alias("rate"),
        source.alias("rate_source"),
    )


_SKU_OUT = StructType(
    [
        StructField("sheet_id", StringType()),
        StructField("row_no", LongType()),
        StructField("sku_base", StringType()),
        StructField("sku", StringType()),
    ]
)


def _sku_fold(batches):
    """Within one (sheet, root) group, give each row the first free SKU."""
    current = None
    taken: set[str] = set()
    next_suffix: dict[str, int] = {}
    for pdf in batches:
        sheets = pdf["sheet_id"].tolist()
        roots = pdf["_root"].tolist()
        bases = pdf["sku_base"].tolist()
        skus = []
        for sheet, root, base in zip(sheets, roots, bases):
            if (sheet, root) != current:
                current, taken, next_suffix = (sheet, root), set(), {}
            sku = base
            if sku in taken:
                # Suffixes below next_suffix[base] are already taken, so the
                # search resumes there: linear in the group, not quadratic.
                k = next_suffix.get(base, 2)
                sku = f"{base}-{k}"
                while sku in taken:
                    k += 1
                    sku = f"{base}-{k}"
                next_suffix[base] = k + 1
            taken.add(sku)
            skus.append(sku)
        yield pd.DataFrame(
            {"sheet_id": pdf["sheet_id"], "row_no": pdf["row_no"], "sku_base": pdf["sku_base"], "sku": skus}
        )


def assign_skus(rows: DataFrame) -> DataFrame:
    """SKU per kept row, unique within its sheet in row order.

    The base is the SKU stem of the name; a later row with a taken base gets
    the first free ``base-2``, ``base-3``...  A generated SKU always keeps
    its base's root (the base without trailing ``-digits`` parts), so
    clashes stay within a (sheet, root) group and each group is folded on
    its own, in parallel.
    """
    kept = rows.filter(F.col("status") == "kept").select(
        "sheet_id", "row_no", sku_base("name").alias("sku_base")
    )
    keyed = kept.withColumn("_root", F.regexp_replace("sku_base", r"(-[0-9]+)+$", ""))
    return sorted_fold(keyed, ["sheet_id", "_root"], ["row_no"], _sku_fold, _SKU_OUT)


def validate_uploads(uploads: DataFrame, filled: DataFrame) -> DataFrame:
    """Per upload: ``ok`` and the first failing reason.

    'no_rows' without kept rows, 'no_purchase_date' without a real purchase
    date, 'no_sale_date' when sold units need a sale date, 'missing_rate'
    when a kept row has no rate.
    """
    per_sheet = filled.groupBy(F.col("sheet_id").alias("_f_sheet")).agg(
        F.count(F.lit(1)).alias("_kept"),
        F.bool_or(F.col("sold_quantity") > 0).alias("_has_sold"),
        F.bool_or(F.col("rate").isNull()).alias("_no_rate"),
    )
    joined = uploads.join(per_sheet, F.col("sheet_id") == F.col("_f_sheet"), "left")
    reason = (
        F.when(F.coalesce("_kept", F.lit(0)) == 0, F.lit("no_rows"))
        .when(strict_date("purchase_date").isNull(), F.lit("no_purchase_date"))
        .when(F.col("_has_sold") & strict_date("sale_date").isNull(), F.lit("no_sale_date"))
        .when(F.col("_no_rate"), F.lit("missing_rate"))
    )
    return joined.select(
        "sheet_id",
        reason.isNull().alias("ok"),
        reason.alias("reason"),
        "uploaded_at",
        strict_date("purchase_date").alias("purchase_date"),
        strict_date("sale_date").alias("sale_date"),
    )


def preview(rows: DataFrame, filled: DataFrame) -> DataFrame:
    """Per sheet with parsed rows: kept rows, rows with sales, units sold, missing rate."""
    sheets = rows.select("sheet_id").distinct()
    agg = filled.groupBy(F.col("sheet_id").alias("_f_sheet")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sold_quantity") > 0).alias("rows_with_sales"),
        F.sum(F.when(F.col("sold_quantity") > 0, F.col("sold_quantity"))).alias("units_sold"),
        F.bool_or(F.col("rate").isNull()).alias("missing_rate"),
    )
    zero = F.lit(0).cast("long")
    return sheets.join(agg, F.col("sheet_id") == F.col("_f_sheet"), "left").select(
        "sheet_id",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("rows_with_sales", zero).alias("rows_with_sales"),
        F.coalesce("units_sold", zero).alias("units_sold"),
        F.coalesce("missing_rate", F.lit(False)).alias("missing_rate"),
    )
