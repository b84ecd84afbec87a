"""Jobs that load folders of landed files into typed tables and report what they found."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import sheets as SH
from lotwise.session import new_location
from lotwise.sources.files import read_record_lines, read_sheet_files
from lotwise.sources.schemas import TABLES
from lotwise.sources.tables import write_table

RECORD_TABLES = ("product_changes", "lot_changes", "sale_requests", "sale_changes")


def load_sheet_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the ``.csv`` inventory sheets of ``folder``; report each file.

    The typed rows of all files are written to ``out_dir`` as ``sheet_rows``.
    Per file: ``status`` is 'empty' with under two lines that are not blank,
    'no_rows' if no row can be imported, else 'loaded'; ``rows`` can be
    imported, ``skipped_rows`` lack a quantity; ``detected_rate`` is the last
    exchange rate that a named row states.
    """
    out_dir = out_dir or new_location(spark, "sheet-files")
    lines = read_sheet_files(spark, folder)
    rows = spark.read.parquet(write_table(SH.normalize_rows(SH.parse_sheet_lines(lines)), out_dir, "sheet_rows"))
    counts = rows.groupBy("sheet_id").agg(
        F.count_if(F.col("status") == "kept").alias("rows"), F.count_if(F.col("status") == "no_quantity").alias("skipped_rows")
    )
    status = F.when(F.col("empty"), "empty").when(F.coalesce("rows", F.lit(0)) == 0, "no_rows").otherwise("loaded")
    return (
        SH.sheet_line_counts(lines).join(counts, "sheet_id", "left").join(SH.detect_rate(rows), "sheet_id", "left")
        .select("sheet_id", status.alias("status"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "skipped_rows")), "detected_rate")
    )


def load_record_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load change records from JSON Lines in ``folder/<table>``; report how well each column is filled.

    Typed records are written to ``out_dir`` under their table's name and
    lines that cannot be read as ``<table>_unreadable``.  Per table and
    column: ``loaded`` and ``unreadable`` lines of the table, ``filled``
    values that are not null, and ``distinct_values`` among them.
    """
    out_dir = out_dir or new_location(spark, "record-files")
    reports = []
    for name in RECORD_TABLES:
        schema = TABLES[name]
        lines = read_record_lines(spark, f"{folder}/{name}", schema)
        typed = lines.where("not unreadable").select(*(F.col(f"record.{c}").alias(c) for c in schema.names))
        records = spark.read.parquet(write_table(typed, out_dir, name))
        rejected = spark.read.parquet(write_table(lines.where("unreadable").select("line"), out_dir, f"{name}_unreadable"))
        found = records.agg(
            F.count("*").alias("loaded"),
            F.lit(rejected.count()).alias("unreadable"),
            *(F.struct(F.count(c).alias("filled"), F.count_distinct(c).alias("distinct_values")).alias(f"of_{c}") for c in schema.names),
        )
        columns = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"of_{c}").alias("found")) for c in schema.names))
        reports.append(
            found.select("loaded", "unreadable", F.explode(columns).alias("x"))
            .select(F.lit(name).alias("table_name"), "x.column_name", "loaded", "unreadable", "x.found.filled", "x.found.distinct_values")
        )
    return reduce(DataFrame.unionByName, reports)
