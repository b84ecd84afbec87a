"""Sharding over fixed virtual slots, balanced by bytes and rebalanced with few moves.

Records are hashed into thousands of slots, whose number never changes.  A
small map says which shard holds each slot.  To rebalance after growth or to
add a shard, only the map is edited: overfull shards give up their smallest
slots, and every other record stays where it is.  Each edit is a new version
of the map; the older ones stay readable.

Everything is built-in DataFrame functions.  The greedy choice of shards runs
over one row per slot, so its size does not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.sources.tables import write_table

SLOTS = 8192


def sized(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` for every document.

    ``size`` is the UTF-8 length of the text plus 1; a null text counts as
    empty.  The slot depends on ``doc_id`` and text, so neither a repeated id
    nor a repeated text gathers in one slot; rows equal in both do.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(slots)).cast("int"))


def _least_loaded(loads: Column) -> Column:
    return (F.array_position(loads, F.array_min(loads)) - 1).cast("int")


def edit_slot_map(records: DataFrame, shards: int, slots: int = SLOTS, current: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: ``version, virtual_slot, shard, bytes, records`` for every slot.

    ``records`` are :func:`sized`.  With a ``current`` map each shard keeps
    its largest slots up to an equal share of all bytes and only the rest are
    given out again, the largest first and each to the least loaded shard;
    shards from ``shards`` on lose all their slots.  Without one, all slots
    are given out.
    """
    spark = records.sparkSession
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))
    every = spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot")).join(totals, "virtual_slot", "left").na.fill(0)
    if current is None:
        placed = every.withColumns({"held_by": F.lit(None).cast("int"), "version": F.lit(1)})
    else:
        old = current.select("virtual_slot", F.col("shard").alias("held_by"))
        placed = every.join(old, "virtual_slot", "left").withColumn("version", F.lit(current.first().version + 1))
    # One row for each slot: these windows and the list below have a fixed size.
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    kept_bytes = F.sum("bytes").over(Window.partitionBy("held_by").orderBy(F.desc("bytes"), "virtual_slot"))
    stays = F.coalesce((F.col("held_by") < shards) & (kept_bytes <= share), F.lit(False))
    placed = placed.withColumn("kept", F.when(stays, F.col("held_by")))
    slot = F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "kept", "bytes", "records", "version")
    listed = placed.groupBy().agg(F.sort_array(F.collect_list(slot)).alias("all"))
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.aggregate("all", F.lit(0).cast("long"), lambda total, x: total + F.when(x.kept == s, x.bytes).otherwise(0)),
    )
    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("chosen"))

    def give(state: Column, x: Column) -> Column:
        to = F.coalesce(x.kept, _least_loaded(state.loads))
        more = F.transform(state.loads, lambda load, s: load + F.when(x.kept.isNull() & (s == to), x.bytes).otherwise(0))
        return F.struct(more.alias("loads"), F.concat(state.chosen, F.array(to)).alias("chosen"))

    chosen = F.aggregate("all", start, give, lambda state: state.chosen)
    return (
        listed.select(F.explode(F.arrays_zip("all", chosen.alias("shard"))).alias("x"))
        .select("x.all.version", "x.all.virtual_slot", "x.shard", "x.all.bytes", "x.all.records")
    )


def save_slot_map(slot_map: DataFrame, folder: str) -> DataFrame:
    """Write one version of the map as a table of its own in ``folder``, and read it back."""
    path = write_table(slot_map.coalesce(1), folder, f"slot-map-{slot_map.first().version:06}")
    return slot_map.sparkSession.read.parquet(path)


def place_in_shards(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` (:func:`sized`) with their ``shard`` and ``slot``, their place there, from 0 without gaps.

    Places follow the virtual slots of the shard and, inside one, ``doc_id``.
    Rows are numbered inside virtual slots only, never in a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select("virtual_slot", "shard", "version", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = records.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(starts), "virtual_slot").withColumn("slot", F.col("start") + F.col("place")).drop("start", "place")
