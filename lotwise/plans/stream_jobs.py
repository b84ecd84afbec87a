"""Streaming jobs, run until they have caught up with their input.

Each job reads its tables as streams, keeps its state in a checkpoint and
writes idempotent sinks; the returned DataFrame is the sink's content once
the stream has drained the input available now.  Pass the same
``work_dir`` again to resume a stopped job from its checkpoint without
posting anything twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators.closing import closing_report
from lotwise.operators.replay import Replay
from lotwise.session import new_location
from lotwise.sources.ledger import read_ledger
from lotwise.sources.tables import read_table
from lotwise.streaming import changes as SC
from lotwise.streaming import rates as SR
from lotwise.streaming import sales as SS
from lotwise.streaming import sheets as SSh
from lotwise.streaming.common import read_sink, run_until_caught_up, stream_table


def _work(spark: SparkSession, work_dir: str | None, label: str) -> str:
    return work_dir or new_location(spark, label)


def stream_sale_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Validated sale records, valid and quarantined sinks together."""
    work = _work(spark, work_dir, "stream-sale-validation")
    valid, quarantine = os.path.join(work, "valid"), os.path.join(work, "quarantine")
    source = stream_table(spark, data_dir, "sale_requests", max_files_per_trigger)
    writer = SS.validation_stream(source, valid, quarantine, os.path.join(work, "checkpoint"))
    run_until_caught_up(writer.trigger(availableNow=True).start())
    cols = [f.name for f in SS.VALIDATED_SCHEMA.fields]
    return read_sink(spark, valid, SS.VALIDATED_SCHEMA).select(*cols).unionByName(
        read_sink(spark, quarantine, SS.VALIDATED_SCHEMA).select(*cols)
    )


def _post(spark, data_dir, work, max_files_per_trigger):
    source = stream_table(spark, data_dir, "sale_requests", max_files_per_trigger)
    ledger = read_ledger(spark, data_dir)
    writer, sinks = SS.posting_stream(spark, source, ledger, os.path.join(work, "sinks"), os.path.join(work, "checkpoint"))
    run_until_caught_up(writer.trigger(availableNow=True).start())
    return sinks


def stream_record_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Decision per distinct request, posted continuously; the same as one posting in seq order."""
    work = _work(spark, work_dir, "stream-record-sales")
    return SS.posted(spark, _post(spark, data_dir, work, max_files_per_trigger), "status")


def stream_product_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-product stock and sales totals, kept current as requests are posted."""
    work = _work(spark, work_dir, "stream-product-totals")
    return product_totals(spark, data_dir, SS.posted(spark, _post(spark, data_dir, work, max_files_per_trigger), "totals"))


def product_totals(spark: SparkSession, data_dir: str, totals: DataFrame) -> DataFrame:
    """Sales totals joined to opening stock."""
    lots = read_table(spark, data_dir, "purchase_batches")
    stock = lots.groupBy(F.col("product_id").alias("_lp")).agg(
        F.coalesce(F.sum(F.when(F.col("remaining_qty") > 0, F.col("remaining_qty"))), F.lit(0)).alias("_open")
    )
    joined = stock.join(totals, F.col("_lp") == F.col("product_id"), "full")
    zero = F.lit(0).cast("long")
    units = F.coalesce("units_sold", zero)
    revenue = F.coalesce("revenue", F.lit(0.0))
    cogs = F.coalesce("cogs", F.lit(0.0))
    delivery = F.coalesce("delivery_costs", F.lit(0.0))
    return joined.select(
        F.coalesce("_lp", "product_id").alias("product_id"),
        (F.coalesce("_open", zero) - units).cast("long").alias("stock_on_hand"),
        units.alias("units_sold"),
        revenue.alias("revenue"),
        cogs.alias("cogs"),
        delivery.alias("delivery_costs"),
        (revenue - cogs - delivery).alias("net_profit"),
    )


def stream_rates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The live quote feed thinned per pair with the 60-minute rule."""
    work = _work(spark, work_dir, "stream-rates")
    sink = os.path.join(work, "kept")
    source = stream_table(spark, data_dir, "rate_payloads", max_files_per_trigger)
    writer = SR.thinning_stream(source, sink, os.path.join(work, "checkpoint"))
    run_until_caught_up(writer.trigger(availableNow=True).start())
    return SR.current_kept(read_sink(spark, sink, "pair string, id long, us long, rate double, batch int"))


def stream_sheet_import(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-upload import counts; sheets count in upload order, however their lines and forms land."""
    work = _work(spark, work_dir, "stream-sheet-import")
    sinks = {k: os.path.join(work, k) for k in SSh.SINKS}
    forms, lines = (stream_table(spark, data_dir, name, max_files_per_trigger) for name in ("sheet_uploads", "sheet_lines"))
    writer = SSh.import_stream(spark, forms, lines, read_table(spark, data_dir, "products"), sinks, os.path.join(work, "checkpoint"))
    run_until_caught_up(writer.trigger(availableNow=True).start())
    return SSh.imported(spark, sinks)


def _apply_changes(spark: SparkSession, data_dir: str, work: str, max_files_per_trigger: int | None) -> Replay:
    records = {name: stream_table(spark, data_dir, name, max_files_per_trigger) for name in SC.SOURCES}
    products, lots = (read_table(spark, data_dir, name) for name in ("products", "purchase_batches"))
    sinks = SC.sink_paths(os.path.join(work, "sinks"))
    writer = SC.change_stream(spark, records, products, lots, sinks, os.path.join(work, "checkpoint"))
    run_until_caught_up(writer.trigger(availableNow=True).start())
    return SC.replayed(spark, sinks, lots)


def stream_change_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Outcome of every lot, sale, void and edit record, applied as they land; the same as one replay in seq order."""
    return _apply_changes(spark, data_dir, _work(spark, work_dir, "stream-change-log"), max_files_per_trigger).outcomes


def stream_closing_books(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stock, sales and profit per product, kept current through lot records, voids and edits."""
    books = _apply_changes(spark, data_dir, _work(spark, work_dir, "stream-closing-books"), max_files_per_trigger)
    return closing_report(read_table(spark, data_dir, "products"), books.lots_before, books.lots, books.sales, books.lot_units)
