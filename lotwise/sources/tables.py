"""Readers and writers for ledger tables stored as Parquet.

A table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
part files).  Readers apply the declared schema so that Parquet column
pruning and filter pushdown reach the scan; a table that is absent starts
empty with its schema.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lotwise.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, missing_ok: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    Missing tables come back empty (with the schema) when ``missing_ok``.
    """
    schema = TABLES[name]
    try:
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    except AnalysisException as exc:
        if missing_ok and "PATH_NOT_FOUND" in (exc.getCondition() or str(exc)):
            return spark.createDataFrame([], schema)
        raise


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    try:
        spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in (exc.getCondition() or str(exc)):
            return False
        raise


def write_table(df: DataFrame, out_dir: str, name: str) -> str:
    """Write a table to a new location; never overwrites an existing path."""
    path = table_path(out_dir, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_report(df: DataFrame, path: str) -> str:
    """Write a report as JSON records (one object per line)."""
    df.write.mode("errorifexists").json(path)
    return path
