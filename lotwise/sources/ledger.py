"""The ledger: the five tables that make up the state of the books.

``Ledger`` is an immutable value.  Operators never modify a ledger; they
return a new one, and ``write_ledger`` stores it in a new folder so that a
reader of the old one is never disturbed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lotwise.sources.schemas import LEDGER_TABLES, TABLES
from lotwise.sources.tables import read_table, write_table


@dataclass(frozen=True)
class Ledger:
    products: DataFrame
    purchase_batches: DataFrame
    sales: DataFrame
    sale_batch_allocations: DataFrame
    exchange_rate_cache: DataFrame

    def replace(self, **tables: DataFrame) -> "Ledger":
        return replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in LEDGER_TABLES}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLES[name])


def read_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Read the five ledger tables with their schemas; absent ones start empty."""
    return Ledger(**{name: read_table(spark, data_dir, name) for name in LEDGER_TABLES})


def write_ledger(ledger: Ledger, out_dir: str) -> dict[str, str]:
    """Write every table of the ledger under ``out_dir`` (a new folder)."""
    return {name: write_table(df, out_dir, name) for name, df in ledger.tables().items()}
