"""Jobs applying sale voids and edits to the posted ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import sale_changes as SC
from lotwise.plans.ledger_jobs import posting
from lotwise.session import materialize, stored
from lotwise.sources.ledger import write_ledger
from lotwise.sources.tables import read_table, write_table


def _run(spark: SparkSession, data_dir: str, ops: tuple[str, ...]) -> DataFrame:
    p = posting(spark, data_dir).with_stored_allocations()
    return SC.apply_sale_changes(
        p.ledger.products, stored(p.lots, "lots"), p.sales, p.allocations, read_table(spark, data_dir, "sale_changes"), ops
    )


def void_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each void: units returned and cost of goods reversed."""
    return SC.void_outcomes(_run(spark, data_dir, ("void",)))


def edit_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each edit (voids ignored): new cost of goods and lots used."""
    return SC.edit_outcomes(_run(spark, data_dir, ("edit",)))


def apply_sale_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of voids and edits together in arrival order."""
    return SC.change_outcomes(_run(spark, data_dir, ("void", "edit")))


def apply_and_write(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Post sales, apply voids and edits, and write the new ledger and rejects."""
    p = posting(spark, data_dir)
    result = materialize(
        SC.apply_sale_changes(
            p.ledger.products, p.lots, p.sales, p.allocations, read_table(spark, data_dir, "sale_changes")
        )
    )
    lots, sales, allocs = SC.ledger_after(p.ledger.products, p.lots, p.sales, p.allocations, result)
    write_ledger(p.ledger.replace(purchase_batches=lots, sales=sales, sale_batch_allocations=allocs), out_dir)
    outcomes = SC.change_outcomes(result)
    write_table(outcomes.filter("status = 'rejected'"), out_dir, "sale_change_rejects")
    return outcomes
