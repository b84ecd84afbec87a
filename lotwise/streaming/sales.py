"""Streaming validation and posting of sale requests.

Requests land continuously, in any order and any split.  Retried copies are
collapsed by ``seq`` with Spark's streaming de-duplication.

What is posted always equals one posting of all landed requests in ``seq``
order.  For each product the sinks hold the last ``seq`` posted and the units
left in its lots:

* requests that follow a product's last ``seq`` are posted against what its
  lots still hold;
* if a request lands after later ones of its product, all landed requests of
  that product are posted again from its opening lots, and the new outcomes
  take the place of the old ones.

Both happen in one posting for each micro-batch, which reads only the products
that the micro-batch names.  Readers keep the newest outcome of each request.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from lotwise.operators.posting import post_sales
from lotwise.operators.validate import validate_sales
from lotwise.session import stored
from lotwise.sources.ledger import Ledger
from lotwise.sources.schemas import SALES, TABLES
from lotwise.streaming.common import batch_writer, kept_in, read_sink

_BATCH = StructField("batch", IntegerType())
STATUS = "seq long, status string, reason string, available long, lots_used long, cogs double"
ALLOCATIONS = "sale_id long, batch_id long, product_id long, units_taken long, landed_cost_per_unit_php double"
TOTALS = "product_id long, units_sold long, revenue double, cogs double, delivery_costs double"
_SUMS = ["units_sold", "revenue", "cogs", "delivery_costs"]

VALIDATED_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("valid", BooleanType()),
        StructField("reason", StringType()),
        StructField("product_id", LongType()),
        StructField("sale_date", DateType()),
        StructField("quantity_sold", LongType()),
        StructField("sale_price_php", DoubleType()),
        StructField("delivery_cost_php", DoubleType()),
        StructField("notes", StringType()),
    ]
)


def validation_stream(requests: DataFrame, valid_sink: str, quarantine_sink: str, checkpoint: str):
    """Validate records as they land; valid and quarantined rows go to separate sinks."""
    checked = validate_sales(requests.dropDuplicates(["seq"]), dedupe=False).drop("received_at")
    writer = batch_writer(
        {"valid": valid_sink, "quarantine": quarantine_sink},
        lambda df, _id: {"valid": df.filter("valid"), "quarantine": df.filter(~F.col("valid"))},
    )
    return checked.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)


def _product(column: str = "product_id") -> Column:
    """The product a row belongs to, -1 for those that name none."""
    return F.coalesce(F.col(column), F.lit(-1)).cast("long").alias("product")


def _newest(rows: DataFrame, key: str) -> DataFrame:
    """The row of the latest micro-batch for each ``key``."""
    columns = [c for c in rows.columns if c not in (key, "batch")]
    return rows.groupBy(key).agg(F.max_by(F.struct(*columns), "batch").alias("newest"), F.max("batch").alias("batch")).select(key, "newest.*", "batch")


def posting_stream(spark: SparkSession, requests: DataFrame, ledger: Ledger, sink_dir: str, checkpoint: str):
    """Post requests as they land against ``ledger``; returns the writer and its sinks.

    The sinks ``status``, ``allocations``, ``sales`` and ``totals`` are read
    with :func:`posted`; the others hold the state.
    """
    sinks = {k: os.path.join(sink_dir, k) for k in ("requests", "products", "lots", "status", "allocations", "sales", "totals")}
    log_schema = StructType([*TABLES["sale_requests"].fields, StructField("product", LongType()), _BATCH])

    def build(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        def before(name: str, schema) -> DataFrame:
            return read_sink(spark, sinks[name], schema).where(F.col("batch") < batch_id)

        def kept(name: str, rows: DataFrame) -> DataFrame:
            return kept_in(sinks[name], batch_id, rows)

        new = kept("requests", batch.withColumn("product", _product()))
        last = before("products", "product long, last_seq long, batch int").groupBy("product").agg(F.max("last_seq").alias("last_seq"))
        named = new.groupBy("product").agg(F.min("seq").alias("first"), F.max("seq").alias("highest"))
        touched = stored(
            named.join(last, "product", "left").select(
                "product", F.coalesce(F.col("first") < F.col("last_seq"), F.lit(False)).alias("again"), F.greatest("highest", "last_seq").alias("last_seq")
            ),
            "touched",
        )
        landed = before("requests", log_schema).drop("batch").join(touched.where("again"), "product", "left_semi")
        left = before("lots", "id long, remaining_qty long, batch int").groupBy("id").agg(F.max_by("remaining_qty", "batch").alias("left"))
        units = F.when(F.col("again"), F.col("remaining_qty")).otherwise(F.coalesce("left", "remaining_qty"))
        lots = ledger.purchase_batches
        lots_now = lots.withColumn("product", _product()).join(touched, "product").join(left, "id", "left").withColumn("remaining_qty", units)
        products = ledger.products.join(touched, F.col("id") == F.col("product"), "left_semi")
        posting = post_sales(
            ledger.replace(products=products, purchase_batches=stored(lots_now.select(lots.columns), "lots")),
            new.unionByName(landed.select(new.columns)).drop("product"),
            materialize_fold=True,
        )
        posting = replace(posting, allocation_rows=kept("allocations", posting.allocations))
        status = kept("status", posting.status)
        sales = posting.sales.join(status.select(F.col("seq").alias("id"), "cogs"), "id")
        # Earlier totals of products that are posted again count as nothing, but are still replaced.
        earlier = _newest(before("totals", f"{TOTALS}, batch int"), "product_id").join(touched, F.col("product_id") == F.col("product"))
        earlier = earlier.select("product_id", *(F.when(F.col("again"), 0).otherwise(F.col(c)).alias(c) for c in _SUMS))
        posted_now = sales.select(
            "product_id", F.col("quantity_sold").alias("units_sold"), (F.col("sale_price_php") * F.col("quantity_sold")).alias("revenue"),
            "cogs", F.col("delivery_cost_php").alias("delivery_costs"),
        )
        return {
            "products": touched.select("product", "last_seq"),
            "lots": posting.lots.select("id", "remaining_qty"),
            "sales": sales,
            "totals": posted_now.unionByName(earlier).groupBy("product_id").agg(*(F.sum(c).alias(c) for c in _SUMS)),
        }

    stream = requests.dropDuplicates(["seq"])
    return stream.writeStream.foreachBatch(batch_writer(sinks, build)).option("checkpointLocation", checkpoint), sinks


def posted(spark: SparkSession, sinks: dict[str, str], name: str) -> DataFrame:
    """What has been posted so far, corrected outcomes replaced: ``status``, ``allocations``, ``sales`` or ``totals``."""
    if name == "totals":
        return _newest(read_sink(spark, sinks[name], f"{TOTALS}, batch int"), "product_id").drop("batch")
    status = _newest(read_sink(spark, sinks["status"], f"{STATUS}, batch int"), "seq")
    if name == "status":
        return status.drop("batch")
    # A sale and its allocations come from the same micro-batch as its request's newest outcome.
    schema, key = (f"{ALLOCATIONS}, batch int", "sale_id") if name == "allocations" else (StructType([*SALES.fields, StructField("cogs", DoubleType()), _BATCH]), "id")
    return read_sink(spark, sinks[name], schema).join(status.select(F.col("seq").alias(key), "batch"), [key, "batch"], "left_semi").drop("batch")
