"""Applying lot add, update and delete records to a posted ledger.

Every rule for a lot record depends only on that lot's own history --
whether the lot exists, whether allocations lock it, how many units it
holds -- plus the static catalogue.  So records are folded per ``lot_id``
in ``seq`` order with three values of state, in parallel across lots.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from lotwise.operators.folds import sorted_fold
from lotwise.operators.validate import validate_lots

_OUT = StructType(
    [
        StructField("seq", LongType()),
        StructField("op", StringType()),
        StructField("lot_id", LongType()),
        StructField("status", StringType()),
        StructField("reason", StringType()),
        StructField("remaining_qty", LongType()),
        StructField("exists_after", BooleanType()),
    ]
)

_INITIAL, _RECORD = 0, 1


def _lot_fold(batches):
    current = None
    exists = False
    locked = False
    remaining = None
    for pdf in batches:
        out = {k: [] for k in ("seq", "op", "lot_id", "status", "reason", "remaining_qty", "exists_after")}
        cols = [pdf[c].tolist() for c in ("lot_id", "kind", "seq", "op", "valid_reason", "known_product",
                                           "quantity", "init_remaining", "init_locked")]
        for lot_id, kind, seq, op, vreason, known, qty, init_rem, init_locked in zip(*cols):
            if lot_id != current:
                current, exists, locked, remaining = lot_id, False, False, None
            if kind == _INITIAL:
                exists, locked, remaining = True, bool(init_locked), int(init_rem)
                continue
            reason = None
            if op == "add":
                if vreason is not None:
                    reason = vreason
                elif not known:
                    reason = "unknown_product"
                elif exists:
                    reason = "lot_exists"
                else:
                    exists, locked, remaining = True, False, int(qty)
            elif op == "update":
                if not exists:
                    reason = "not_found"
                elif locked:
                    reason = "locked"
                elif vreason is not None:
                    reason = vreason
                elif not known:
                    reason = "unknown_product"
                else:
                    remaining = int(qty)
            elif op == "delete":
                if not exists:
                    reason = "not_found"
                elif locked:
                    reason = "locked"
                else:
                    exists, remaining = False, None
            else:
                reason = "bad_op"
            out["seq"].append(seq)
            out["op"].append(op)
            out["lot_id"].append(lot_id)
            out["status"].append("applied" if reason is None else "rejected")
            out["reason"].append(reason)
            out["remaining_qty"].append(remaining if exists else None)
            out["exists_after"].append(exists)
        yield pd.DataFrame(
            {
                "seq": pd.array(out["seq"], dtype="Int64"),
                "op": pd.array(out["op"], dtype="object"),
                "lot_id": pd.array(out["lot_id"], dtype="Int64"),
                "status": pd.array(out["status"], dtype="object"),
                "reason": pd.array(out["reason"], dtype="object"),
                "remaining_qty": pd.array(out["remaining_qty"], dtype="Int64"),
                "exists_after": pd.array(out["exists_after"], dtype="boolean"),
            }
        )


def apply_lot_changes(lots: DataFrame, allocations: DataFrame, products: DataFrame, changes: DataFrame) -> DataFrame:
    """Outcome of every distinct lot record, in order, against ``lots``.

    ``lots`` is the lot table as it stands (after posting), ``allocations``
    the allocations that lock lots.  Returns ``seq, op, lot_id, status,
    reason, remaining_qty`` (the lot's units after the record, null when it
    does not exist then) and ``exists_after``.
    """
    records = validate_lots(changes)
    known = products.select(F.col("id").alias("_pid")).distinct()
    recs = records.join(known, F.col("product_id") == F.col("_pid"), "left").select(
        "lot_id",
        F.lit(_RECORD).alias("kind"),
        "seq",
        "op",
        F.when(F.col("op").isin("add", "update"), F.col("reason")).alias("valid_reason"),
        F.col("_pid").isNotNull().alias("known_product"),
        F.coalesce("quantity", F.lit(0).cast("long")).alias("quantity"),
        F.lit(0).cast("long").alias("init_remaining"),
        F.lit(False).alias("init_locked"),
    )
    lock = allocations.groupBy(F.col("batch_id").alias("_bid")).agg(F.count(F.lit(1)).alias("_n"))
    initial = lots.join(lock, F.col("id") == F.col("_bid"), "left").select(
        F.col("id").alias("lot_id"),
        F.lit(_INITIAL).alias("kind"),
        F.lit(-1).cast("long").alias("seq"),
        F.lit(None).cast("string").alias("op"),
        F.lit(None).cast("string").alias("valid_reason"),
        F.lit(False).alias("known_product"),
        F.lit(0).cast("long").alias("quantity"),
        F.col("remaining_qty").alias("init_remaining"),
        (F.coalesce("_n", F.lit(0)) > 0).alias("init_locked"),
    )
    # Only lots named by a record need their initial state in the fold.
    named = recs.select(F.col("lot_id").alias("_named")).distinct()
    initial = initial.join(named, F.col("lot_id") == F.col("_named"), "left_semi")
    stream = initial.unionByName(recs)
    # Integer columns reach pandas without nulls, so 64-bit values never
    # pass through floating point.
    return sorted_fold(stream, ["lot_id"], ["kind", "seq"], _lot_fold, _OUT)


def locked_lots(lots: DataFrame, allocations: DataFrame, changes: DataFrame) -> DataFrame:
    """Update and delete records split by whether allocations lock their lot."""
    recs = changes.dropDuplicates(["seq"]).filter(F.col("op").isin("update", "delete"))
    counts = allocations.groupBy(F.col("batch_id").alias("_bid")).agg(F.count(F.lit(1)).alias("_n"))
    ids = lots.select(F.col("id").alias("_lid")).distinct()
    n = F.coalesce("_n", F.lit(0)).cast("long")
    return (
        recs.join(counts, F.col("lot_id") == F.col("_bid"), "left")
        .join(ids, F.col("lot_id") == F.col("_lid"), "left")
        .select(
            "seq",
            "op",
            "lot_id",
            F.col("_lid").isNotNull().alias("exists"),
            (n > 0).alias("locked"),
            n.alias("allocations"),
        )
    )
