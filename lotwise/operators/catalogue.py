"""Catalogue maintenance from product change records: add, update, archive.

Records are applied in arrival order (``seq``), each seeing the ones before
it.  On their own, adds and archives need no loop: an add succeeds exactly
when it is valid and the earliest valid add of a SKU the catalogue does not
hold, and an archive exactly when it is the earliest archive of an active
product.  Updates can free a SKU for a later record, so claims on SKUs are
settled in rounds (see ``apply_records``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.validate import distinct_records, validate_products
from lotwise.session import materialize


def _trimmed(changes: DataFrame, op: str) -> DataFrame:
    v = validate_products(changes.filter(F.col("op") == op))
    return v.withColumn("sku", F.when(F.col("sku") != "", F.col("sku"))).withColumn(
        "name", F.when(F.col("name") != "", F.col("name"))
    )


def add_products(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Outcome of each add record: 'added' or 'rejected' with a reason.

    Reasons: 'missing_field' (blank SKU or name after trimming) and
    'sku_exists' (the SKU is in the catalogue, archived included, or was
    added by an earlier record).
    """
    adds = _trimmed(changes, "add")
    in_catalogue = catalogue.select(F.col("sku").alias("_cat_sku")).distinct()
    first = Window.partitionBy("sku").orderBy("seq")
    valid = adds.filter("valid").join(in_catalogue, F.col("sku") == F.col("_cat_sku"), "left")
    ranked = valid.withColumn("_rank", F.row_number().over(first))
    decided = ranked.select(
        "seq",
        F.when(F.col("_cat_sku").isNull() & (F.col("_rank") == 1), F.lit("added"))
        .otherwise(F.lit("rejected"))
        .alias("status"),
        F.when(F.col("_cat_sku").isNull() & (F.col("_rank") == 1), F.lit(None).cast("string"))
        .otherwise(F.lit("sku_exists"))
        .alias("reason"),
        "sku",
        "name",
        "category",
        "description",
        "unit",
        "received_at",
    )
    invalid = adds.filter(~F.col("valid")).select(
        "seq",
        F.lit("rejected").alias("status"),
        F.lit("missing_field").alias("reason"),
        "sku",
        "name",
        "category",
        "description",
        "unit",
        "received_at",
    )
    return decided.unionByName(invalid)


def archive_products(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Outcome of each archive record: the earliest archive of an active product wins."""
    archives = changes.filter(F.col("op") == "archive").select("seq", "product_id", "received_at")
    active = catalogue.filter("is_active").select(F.col("id").alias("_active_id"))
    first = Window.partitionBy("product_id").orderBy("seq")
    ranked = archives.join(active, F.col("product_id") == F.col("_active_id"), "left").withColumn(
        "_rank", F.row_number().over(first)
    )
    ok = F.col("_active_id").isNotNull() & (F.col("_rank") == 1)
    return ranked.select(
        "seq",
        "product_id",
        F.when(ok, F.lit("archived")).otherwise(F.lit("rejected")).alias("status"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit("not_found")).alias("reason"),
        "received_at",
    )


def _settle_skus(catalogue: DataFrame, claims: DataFrame) -> DataFrame:
    """Which of the ``claims`` (``seq, actor, sku``) on a SKU succeed: ``seq, taken``.

    An actor is a product, or an add record.  A claim succeeds unless another
    actor holds the SKU at that moment; the actor then gives up the one it had.
    So a claim can be settled once no earlier open claim is by the same actor,
    for the same SKU, by the actor that holds this SKU now, or for the SKU
    that its own actor would give up.  Every round
    settles at least the earliest open claim, and mostly almost all.  Only
    products that claim a SKU or hold a claimed one take part.
    """
    claims = materialize(claims)
    held = catalogue.select(_actor("id").alias("actor"), "sku")
    held = materialize(
        held.join(claims.select("sku").distinct(), "sku", "left_semi")
        .unionByName(held.join(claims.select("actor").distinct(), "actor", "left_semi"))
        .distinct()
    )
    waiting, settled = claims, []
    while not waiting.isEmpty():
        by_actor = waiting.groupBy("actor").agg(F.min("seq").alias("first_by_actor"))
        by_sku = waiting.groupBy("sku").agg(F.min("seq").alias("first_by_sku"))
        holders = held.join(by_actor, "actor", "left").select(
            "sku", F.col("actor").alias("holder"), F.col("first_by_actor").alias("first_by_holder")
        )
        given_up = held.join(by_sku, "sku").select("actor", F.col("first_by_sku").alias("first_for_given_up"))
        ready = (F.col("seq") == F.col("first_by_actor")) & (F.col("seq") == F.col("first_by_sku"))
        ready &= F.coalesce((F.col("holder") == F.col("actor")) | (F.col("seq") < F.col("first_by_holder")), F.lit(True))
        ready &= F.coalesce(F.col("seq") <= F.col("first_for_given_up"), F.lit(True))
        judged = materialize(
            waiting.join(by_actor, "actor").join(by_sku, "sku").join(holders, "sku", "left").join(given_up, "actor", "left").select(
                "seq", "actor", "sku", ready.alias("ready"), F.coalesce(F.col("holder") != F.col("actor"), F.lit(False)).alias("taken")
            )
        )
        now = judged.where("ready")
        settled.append(now.select("seq", "taken"))
        if len(settled) == 20:
            # Long chains of records take many rounds; their plans must not add up.
            settled = [materialize(reduce(DataFrame.unionByName, settled))]
        moved = now.where("not taken").select("actor", "sku")
        held = materialize(held.join(moved, "actor", "left_anti").unionByName(moved))
        waiting = judged.where("not ready").select("seq", "actor", "sku")
    return reduce(DataFrame.unionByName, settled, claims.select("seq", F.lit(False).alias("taken")).limit(0))


def _actor(product_id: str) -> Column:
    return F.concat(F.lit("product "), F.col(product_id).cast("string"))


FIELDS = ("sku", "name", "category", "description", "unit")


def apply_records(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Outcome of every catalogue record, each seeing all earlier ones, whatever their kind.

    Reasons, in this order: 'bad_op' (neither add, update nor archive),
    'missing_field' (blank SKU or name), 'not_found' (no active product of
    ``catalogue``) and 'sku_exists' (another product holds the SKU then).
    Archived products keep their SKU.

    Returns ``seq, op, product_id, status ('applied' or 'rejected'), reason,
    sku, name, category, description, unit, is_active, received_at``: the
    fields, after the record, of the product added or else of the one that
    ``product_id`` names; null if there is none.
    """
    base = catalogue.select(F.col("id").alias("product_id"), F.struct(*FIELDS).alias("base"), F.col("is_active").alias("was_active"))
    archived = changes.where("op = 'archive'").groupBy("product_id").agg(F.min("seq").alias("archived_at"))
    records = distinct_records(validate_products(changes)).withColumn("fields", F.struct(*FIELDS)).drop("valid", *FIELDS[1:])
    records = records.join(base, "product_id", "left").join(archived, "product_id", "left")
    # An archive succeeds if it is the first one of an active product, so it needs no rounds.
    active = F.coalesce(F.col("was_active") & (F.col("archived_at").isNull() | (F.col("seq") <= F.col("archived_at"))), F.lit(False))
    early = F.when(F.col("reason").isin("bad_op", "missing_field"), F.col("reason")).when((F.col("op") != "add") & ~active, F.lit("not_found"))
    records = materialize(records.withColumn("early", early))
    actor = F.when(F.col("op") == "add", F.concat(F.lit("add "), F.col("seq").cast("string"))).otherwise(_actor("product_id"))
    claims = records.where("early is null and op <> 'archive'").select("seq", actor.alias("actor"), "sku")
    judged = records.join(_settle_skus(catalogue, claims), "seq", "left").withColumn(
        "reason", F.coalesce("early", F.when(F.col("taken"), F.lit("sku_exists")))
    )
    so_far = Window.partitionBy("product_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    updated = F.last(F.when((F.col("op") == "update") & F.col("reason").isNull(), F.col("fields")), ignorenulls=True).over(so_far)
    added = F.when(F.col("reason").isNull(), F.col("fields"))
    after = F.when(F.col("op") == "add", added).when(F.col("base").isNotNull(), F.coalesce(updated, "base"))
    is_active = F.when(F.col("op") == "add", F.when(F.col("reason").isNull(), F.lit(True))).otherwise(
        F.col("was_active") & (F.col("archived_at").isNull() | (F.col("seq") < F.col("archived_at")))
    )
    return judged.withColumn("after", after).select(
        "seq",
        "op",
        "product_id",
        F.when(F.col("reason").isNull(), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        *(F.col(f"after.{c}").alias(c) for c in FIELDS),
        is_active.alias("is_active"),
        "received_at",
    )


def catalogue_after(products: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``products`` after the records judged in ``outcomes`` (:func:`apply_records`), added ones included.

    Added products take ids above the catalogue's highest, rising with
    arrival, and ``created_at`` from the record's arrival.  Applied updates
    and archives move ``updated_at`` to theirs.
    """
    applied = outcomes.where("status = 'applied'")
    above = (products.agg(F.max("id")).first()[0] or 0) + 1 - (outcomes.agg(F.min("seq")).first()[0] or 0)
    added = applied.where("op = 'add'").select(
        (F.col("seq") + above).alias("id"), *FIELDS, "is_active",
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
    )
    last = applied.where("op <> 'add'").groupBy(F.col("product_id").alias("id")).agg(
        F.max_by(F.struct(*FIELDS, "is_active", F.col("received_at").alias("updated_at")), "seq").alias("now")
    )
    changed = products.select("id", "created_at").join(last, "id").select(
        "id", *(f"now.{c}" for c in (*FIELDS, "is_active")), "created_at", "now.updated_at"
    )
    return products.join(last, "id", "left_anti").unionByName(changed).unionByName(added)


def still_active(products: DataFrame, changes: DataFrame) -> DataFrame:
    """``id`` of the ``products`` that are active after all catalogue records: an archive of an active one always succeeds."""
    archived = changes.where("op = 'archive'").select(F.col("product_id").alias("id"))
    return products.where("is_active").select("id").join(archived, "id", "left_anti")


def apply_updates(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Outcome of each update record when no other records are applied.

    Returns ``seq, product_id, status ('updated' or 'rejected'), reason, sku,
    name, category, description, unit``: the fields of the active product
    after the record, null if there is none.
    """
    out = apply_records(catalogue, changes.where("op = 'update'"))
    return out.select(
        "seq",
        "product_id",
        F.when(F.col("status") == "applied", F.lit("updated")).otherwise(F.col("status")).alias("status"),
        "reason",
        *(F.when(F.col("is_active"), F.col(c)).alias(c) for c in FIELDS),
    )
