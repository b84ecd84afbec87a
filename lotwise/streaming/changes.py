"""The whole ledger kept current from streams of lot, sale, void and edit records.

Records land continuously, in any order and any split.  What the sinks hold
always equals one replay of all landed records in ``seq`` order.

The state is what a replay leaves behind: lots with the number of allocations
that lock them, standing sales, and what each took from which lot.  Records that
follow all earlier ones of their products, lots and sales continue from there.  A
micro-batch loads open lots of the products it names, and only those used-up lots
and earlier sales that its records refer to.

If a record lands after later ones, its products are replayed from their opening
lots, together with all products that records may have moved a lot or a sale to.

Rows are never changed: each micro-batch adds new ones, marks those it replaces
as gone, and readers keep the newest.  A replayed micro-batch replaces its own
earlier attempt.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from lotwise.operators.replay import K_EVENT, K_LOT, K_PRODUCT, REPLAYED, SOURCE_CHANGE, SOURCE_LOT, SOURCE_SALE, Replay, fold_rows, opening_lots, rows_in_order
from lotwise.session import stored
from lotwise.sources.schemas import TABLES
from lotwise.streaming.common import batch_writer, read_sink

SOURCES = (SOURCE_LOT, SOURCE_SALE, SOURCE_CHANGE)
ROWS = ("outcome", "lot", "sale", "allocation", "lot_units")
SINKS = ("records", "seen", *ROWS)

_BATCH = StructField("batch", IntegerType())
_STORED = StructType([*REPLAYED.fields, StructField("gone", BooleanType()), _BATCH])
_SEEN = "about string, id long, last_seq long, batch int"
_RECORDS = StructType(
    [StructField("source", StringType()), *{f.name: f for name in SOURCES for f in TABLES[name]}.values(), _BATCH]
)


def _newest(rows: DataFrame, *key: str) -> DataFrame:
    """The latest row of each key, without keys whose latest row is gone."""
    columns = [c for c in rows.columns if c not in key]
    latest = F.max_by(F.struct(*columns), F.struct("batch", ~F.col("gone"))).alias("latest")
    return rows.groupBy(*key).agg(latest).select(*key, "latest.*").where("not gone")


def _allocations(allocations: DataFrame, sales: DataFrame) -> DataFrame:
    """The rows of ``allocations`` that belong to ``sales``: both come from the same micro-batch."""
    return allocations.join(sales.select("target_id", "batch").hint("merge"), ["target_id", "batch"], "left_semi")


def _about(events: DataFrame) -> DataFrame:
    """``seq, source, about, id``: the products, the lot and the sale that each record concerns."""
    thing = F.when(F.col("source") == SOURCE_LOT, "lot").otherwise("sale")
    pairs = [(F.lit("product"), "home"), (F.lit("product"), "product_id"), (thing, "target")]
    exploded = F.explode(F.array(*(F.struct(a.alias("about"), F.col(i).alias("id")) for a, i in pairs)))
    return events.select("seq", "source", exploded.alias("x")).select("seq", "source", "x.*").where("id >= 0")


def apply_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, products: DataFrame, lots: DataFrame, sinks: dict[str, str], movements: bool = False
) -> dict[str, DataFrame]:
    """What the records of ``batch`` add to each of the ``sinks``, which hold all batches with a lower id.

    ``source`` names the table of a record.  With ``movements``, the result has those of the replay too.
    """

    def before(name: str, schema=_STORED) -> DataFrame:
        return read_sink(spark, sinks[name], schema).where(F.col("batch") < batch_id)

    def tables(rows: DataFrame) -> list[DataFrame]:
        return [rows.where(F.col("source") == name).select(TABLES[name].names) for name in SOURCES]

    new = stored(batch, "landed")
    lot_changes, requests, sale_changes = tables(new)

    # Where the named sales and lots stand.
    named = sale_changes.select(F.col("sale_seq").alias("target_id")).distinct()
    sales = _newest(before("sale").join(named, "target_id", "left_semi"), "target_id")
    sales = stored(sales.select("target_id", "batch", "fields_seq", "created"), "named-sales")
    taken = _allocations(before("allocation"), sales).drop("fields_seq", "created").join(sales.drop("batch").hint("merge"), "target_id")
    taken = stored(taken.select(REPLAYED.names), "named-allocations")
    first = opening_lots(lots)
    unchanged = first.withColumns({"gone": F.lit(False), "batch": F.lit(-1)})
    lots_now = _newest(unchanged.unionByName(before("lot")), "target_id").select(REPLAYED.names)
    referred = lot_changes.select(F.col("lot_id").alias("target_id")).union(taken.select("lot_id")).distinct().withColumn("referred", F.lit(True))
    lots_now = stored(lots_now.join(referred, "target_id", "left").where("units > 0 or referred").select(REPLAYED.names), "lots")

    rows = rows_in_order(products, lots_now, taken, lot_changes, requests, sale_changes)
    events = stored(rows.where(F.col("kind") == K_EVENT), "events")
    start = rows.where(F.col("kind") != K_EVENT).join(events.select("comp").distinct(), "comp", "left_semi")

    # A record is late if a later one about the same product, lot or sale has been applied.
    about = _about(events)
    last = before("seen", _SEEN).groupBy("about", "id").agg(F.max("last_seq").alias("last_seq"))
    late = stored(about.join(last, ["about", "id"]).where("last_seq > seq").select("seq").distinct(), "late")
    replaced = [
        start.where(F.col("kind") == K_LOT).select(F.lit("lot").alias("row"), F.col("target").alias("target_id")),
        taken.select(F.lit("sale").alias("row"), "target_id").distinct(),
    ]
    restarted = None
    if not late.isEmpty():
        landed = before("records", _RECORDS).drop("batch").unionByName(new)
        history = stored(rows_in_order(products, first, None, *tables(landed)), "history")
        groups = history.where(F.col("kind") == K_EVENT).join(late, "seq", "left_semi").select("comp").distinct()
        again = stored(history.join(groups, "comp", "left_semi"), "again")
        restarted = again.where(F.col("kind").isin(K_PRODUCT, K_LOT)).select("product_id").distinct()
        events = events.join(again.where(F.col("kind") == K_EVENT).select("seq"), "seq", "left_anti")
        start = start.join(restarted, "product_id", "left_anti")
        rows = start.unionByName(events).unionByName(again)
        replaced += [before(row).join(restarted, "product_id", "left_semi").select("row", "target_id").distinct() for row in ("lot", "sale")]
    else:
        rows = start.unionByName(events)

    done = fold_rows(rows, movements).withColumn("gone", F.lit(False))
    gone = reduce(DataFrame.unionByName, replaced).distinct().withColumn("gone", F.lit(True))
    if restarted is not None:
        gone = gone.unionByName(restarted.select(F.lit("lot_units").alias("row"), "product_id", F.lit(True).alias("gone")), allowMissingColumns=True)
    done = done.unionByName(gone, allowMissingColumns=True)
    # Requests need no entry of their own: a later record about the sale finds its product.
    own = (F.col("source") == SOURCE_SALE) & (F.col("about") == "sale")
    return {
        "records": new,
        "seen": about.where(~own).groupBy("about", "id").agg(F.max("seq").alias("last_seq")),
        **{row: done.where(F.col("row") == row) for row in (*ROWS, *(["movement"] if movements else []))},
    }


def change_stream(spark: SparkSession, records: dict[str, DataFrame], products: DataFrame, lots: DataFrame, sinks: dict[str, str], checkpoint: str):
    """Apply the streams ``records``, named as in :data:`SOURCES`, to the opening ``lots``; returns the writer."""

    def build(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return apply_batch(spark, batch, batch_id, products, lots, sinks)

    tagged = [records[name].withColumn("source", F.lit(name)) for name in SOURCES]
    stream = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged).dropDuplicates(["source", "seq"])
    return stream.writeStream.foreachBatch(batch_writer(sinks, build)).option("checkpointLocation", checkpoint)


def replayed(spark: SparkSession, sinks: dict[str, str], lots: DataFrame, until: int | None = None) -> Replay:
    """The books after all records applied so far, or up to the batch ``until``; ``lots`` are the opening ones."""

    def so_far(name: str, schema=_STORED) -> DataFrame:
        found = read_sink(spark, sinks[name], schema)
        return found if until is None else found.where(F.col("batch") <= until)

    stored = {row: so_far(row) for row in ROWS}
    sales = _newest(stored["sale"], "target_id")
    # Products without a record so far keep their opening lots.
    unchanged = opening_lots(lots).withColumns({"gone": F.lit(False), "batch": F.lit(-1)})
    restarts = stored["lot_units"].where("gone").groupBy("product_id").agg(F.max("batch").alias("since"))
    units = stored["lot_units"].where("not gone").join(restarts, "product_id", "left").where("since is null or batch >= since")
    rows = [
        _newest(stored["outcome"], "table_name", "seq"),
        _newest(unchanged.unionByName(stored["lot"]), "target_id"),
        sales,
        _allocations(stored["allocation"], sales),
        units,
    ]
    records = so_far("records", _RECORDS)
    landed = [records.where(F.col("source") == name).select(TABLES[name].names) for name in SOURCES]
    together = reduce(DataFrame.unionByName, (r.select(REPLAYED.names) for r in rows))
    return Replay(together, lots, *landed)


def sink_paths(folder: str) -> dict[str, str]:
    """Where the sinks lie below ``folder``."""
    return {name: os.path.join(folder, name) for name in SINKS}
