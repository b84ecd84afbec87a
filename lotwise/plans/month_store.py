"""The books closed month by month on a stored ledger.

A month is over once a record of a later month has arrived.  It is then closed:
its records are applied to the ledger of the month before, and what they change
is written below the folder of the books, once.  Later runs start from there,
so a new month costs its own records and not the whole history.

Each table in that folder holds one part (``batch=<year * 12 + month>``) for each
month; the ledger of a month's end is the newest row of every lot and sale up to
it.  ``sums``, written last, marks a month as closed.  If a run is cut short
within a month, the next one stops at the parts that it left: remove them first.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import closing
from lotwise.operators.replay import Replay
from lotwise.sources.tables import read_table
from lotwise.streaming.changes import SOURCES, apply_batch, replayed, sink_paths
from lotwise.streaming.common import read_sink

SUMS_SCHEMA = "month date, purchases_php double, revenue double, cogs double, delivery_costs double"


def _number(month: dt.date) -> int:
    return month.year * 12 + month.month


def _sinks(books_dir: str) -> dict[str, str]:
    return sink_paths(books_dir) | {name: os.path.join(books_dir, name) for name in ("movement", "sums")}


def close_months(spark: SparkSession, data_dir: str, books_dir: str, months: DataFrame) -> DataFrame:
    """Close all ``months`` but the last, which may still get records; returns the sums of each month.

    Months that ``books_dir`` holds already are read, not worked out again.
    """
    products, lots = read_table(spark, data_dir, "products"), read_table(spark, data_dir, "purchase_batches")
    tables = {name: read_table(spark, data_dir, name) for name in SOURCES}
    tagged = [table.withColumn("source", F.lit(name)) for name, table in tables.items()]
    records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    sinks = _sinks(books_dir)
    closed = read_sink(spark, sinks["sums"], SUMS_SCHEMA).agg(F.max("month")).first()[0]
    # One row for each calendar month.
    calendar = sorted(r.month for r in months.collect())
    sums = None
    for month in calendar:
        if closed and month <= closed:
            continue
        own = records.where(closing.month_of("received_at") == F.lit(month)).dropDuplicates(["source", "seq"])
        parts = apply_batch(spark, own, _number(month), products, lots, sinks, movements=True)
        found = Replay(parts["outcome"].drop("gone").unionByName(parts["movement"].drop("gone")), lots, *tables.values())
        posted = found.outcomes.where("status in ('accepted', 'edited')")
        only = months.where(F.col("month") == F.lit(month))
        sums = only.join(closing.month_sums(found.movements, posted, found.stated_sales), "month", "left").na.fill(0.0)
        if month != calendar[-1]:
            for name, part in (parts | {"sums": sums}).items():
                part.write.mode("errorifexists").parquet(os.path.join(sinks[name], f"batch={_number(month)}"))
    stored = read_sink(spark, sinks["sums"], SUMS_SCHEMA).drop("batch")
    return stored if sums is None else stored.unionByName(sums)


def ledger_at_month_end(spark: SparkSession, data_dir: str, books_dir: str, month: dt.date) -> Replay:
    """Lots, standing sales and allocations as they were at the end of a closed ``month``."""
    return replayed(spark, _sinks(books_dir), read_table(spark, data_dir, "purchase_batches"), until=_number(month))
