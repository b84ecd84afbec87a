"""Jobs over change records: catalogue and lot maintenance, checks.

Lot and sale records apply to the posted ledger -- the opening ledger after
all sale requests are posted -- so that allocations lock lots and edits
find their sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import catalogue as C
from lotwise.operators import lot_changes as LC
from lotwise.operators import quality as Q
from lotwise.operators.validate import distinct_records, validate_lots, validate_products
from lotwise.plans.ledger_jobs import posting
from lotwise.session import materialize
from lotwise.sources.tables import read_table, write_table


def validate_lot_records(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed lot records with ``valid`` and the first failing ``reason``."""
    out = validate_lots(read_table(spark, data_dir, "lot_changes")).drop("notes", "received_at")
    if quarantine_dir:
        write_table(out.filter(~F.col("valid")), quarantine_dir, "lot_quarantine")
    return out


def validate_product_records(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed catalogue records with ``valid`` and the first failing ``reason``."""
    out = validate_products(read_table(spark, data_dir, "product_changes")).drop("received_at")
    if quarantine_dir:
        write_table(out.filter(~F.col("valid")), quarantine_dir, "product_quarantine")
    return out


def add_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each product add record."""
    out = C.add_products(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "product_changes"))
    return out.drop("received_at")


def update_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each product update record and the fields after it."""
    return C.apply_updates(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "product_changes"))


def archive_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each product archive record."""
    out = C.archive_products(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "product_changes"))
    return out.drop("received_at")


def apply_lot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each lot record against the posted ledger, in arrival order."""
    p = posting(spark, data_dir)
    out = LC.apply_lot_changes(
        p.lots, p.allocations, p.ledger.products, read_table(spark, data_dir, "lot_changes")
    )
    return out.drop("exists_after")


def locked_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot update and delete records split into locked and free."""
    p = posting(spark, data_dir)
    return LC.locked_lots(p.ledger.purchase_batches, p.allocations, read_table(spark, data_dir, "lot_changes"))


def check_constraints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of the ledger at rest that break a key, not-null, quantity or foreign-key rule."""
    out = Q.check_constraints(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "purchase_batches"))
    if out_dir:
        write_table(out, out_dir, "constraint_violations")
    return out


def unknown_change_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records naming a sale, lot or product that does not exist."""
    t = {n: read_table(spark, data_dir, n) for n in (
        "products", "purchase_batches", "sale_requests", "sale_changes", "lot_changes", "product_changes")}
    return Q.unknown_change_targets(
        t["products"], t["purchase_batches"], t["sale_requests"], t["sale_changes"], t["lot_changes"],
        t["product_changes"],
    )


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retried records per change table, before they are collapsed."""
    keys = {
        "sale_requests": "seq",
        "sale_changes": "seq",
        "lot_changes": "seq",
        "product_changes": "seq",
        "rate_payloads": "id",
    }
    return Q.repeated_records({n: read_table(spark, data_dir, n) for n in keys}, keys)


def availability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock each sale edit could use on its own, against the posted ledger."""
    p = posting(spark, data_dir)
    edits = distinct_records(read_table(spark, data_dir, "sale_changes")).filter(
        (F.col("op") == "edit") & F.col("product_id").isNotNull()
    )
    stock = p.lots.filter(F.col("remaining_qty") > 0).groupBy(F.col("product_id").alias("_sp")).agg(
        F.sum("remaining_qty").alias("_open")
    )
    sales = p.sales.select(F.col("id").alias("_sid"), F.col("product_id").alias("_old_p"), F.col("quantity_sold").alias("_old_q"))
    j = edits.join(stock, F.col("product_id") == F.col("_sp"), "left").join(
        sales, F.col("sale_seq") == F.col("_sid"), "left"
    )
    back = F.when(F.col("_old_p") == F.col("product_id"), F.col("_old_q")).otherwise(F.lit(0))
    available = (F.coalesce("_open", F.lit(0)) + back).cast("long")
    return j.select(
        "seq",
        "sale_seq",
        "product_id",
        "quantity_sold",
        available.alias("available"),
        (F.col("quantity_sold").isNotNull() & (available >= F.col("quantity_sold"))).alias("enough"),
    )


def apply_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every catalogue record in one arrival order, and the product's fields after it."""
    out = C.apply_records(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "product_changes"))
    return out.drop("received_at")


def apply_catalogue_and_write(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Apply product adds, updates and archives in one order; write the products and the rejects.

    Returns every record's outcome with ``status`` 'added', 'updated',
    'archived' or 'rejected'.
    """
    products = read_table(spark, data_dir, "products")
    outcomes = materialize(C.apply_records(products, read_table(spark, data_dir, "product_changes")))
    write_table(C.catalogue_after(products, outcomes), out_dir, "products")
    write_table(outcomes.where("status = 'rejected'"), out_dir, "product_rejects")
    done = F.when(F.col("op") == "add", "added").when(F.col("op") == "update", "updated").otherwise("archived")
    return outcomes.withColumn("status", F.when(F.col("status") == "applied", done).otherwise(F.col("status"))).drop("received_at")


def apply_lot_changes_and_write(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Post sales, apply lot records in order, write the lots and the rejects.

    A lot whose last applied record is an add or update takes that record's
    fields with ``remaining_qty`` reset to its quantity and ``updated_at``
    at the record's arrival; a deleted lot is dropped; other lots keep
    their posted state.  Returns every record's outcome.
    """
    p = posting(spark, data_dir)
    raw = read_table(spark, data_dir, "lot_changes")
    outcomes = materialize(LC.apply_lot_changes(p.lots, p.allocations, p.ledger.products, raw))
    records = validate_lots(raw)
    applied = outcomes.filter(F.col("status") == "applied").select("seq", "lot_id", "op")
    last = applied.groupBy(F.col("lot_id").alias("_lid")).agg(F.max_by(F.struct("seq", "op"), "seq").alias("_last"))
    final = last.join(records.drop("op", "lot_id"), F.col("_last.seq") == F.col("seq"))
    replaced = final.filter(F.col("_last.op") != "delete").select(
        F.col("_lid").alias("id"), "product_id", "purchase_date", "quantity",
        F.col("quantity").alias("remaining_qty"), "unit_price_aud", "exchange_rate", "shipping_aud",
        "customs_php", "notes", F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
    )
    untouched = p.lots.join(last, F.col("id") == F.col("_lid"), "left_anti")
    kept_created = p.lots.select(F.col("id").alias("_cid"), F.col("created_at").alias("_cat"))
    replaced = replaced.join(kept_created, F.col("id") == F.col("_cid"), "left").withColumn(
        "created_at", F.coalesce("_cat", "created_at")
    ).drop("_cid", "_cat")
    write_table(untouched.unionByName(replaced), out_dir, "purchase_batches")
    write_table(outcomes.filter(F.col("status") == "rejected").drop("exists_after"), out_dir, "lot_rejects")
    return outcomes.drop("exists_after")
