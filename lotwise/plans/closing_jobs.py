"""Jobs that rebuild the ledger from all change records in arrival order, and report on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.exprs import utc_date
from lotwise.operators import closing
from lotwise.operators.catalogue import apply_records, catalogue_after, still_active
from lotwise.operators.rates import latest_rate, parse_rate_quotes
from lotwise.operators.replay import Replay, replay_changes
from lotwise.plans.file_jobs import RECORD_TABLES
from lotwise.plans.month_store import close_months
from lotwise.session import materialize
from lotwise.sources.tables import read_table, write_table

LOT_PAIR = "AUD/PHP"


def _replay(spark: SparkSession, data_dir: str, movements: bool = False) -> Replay:
    names = ("products", "purchase_batches", "lot_changes", "sale_requests", "sale_changes")
    return replay_changes(*(read_table(spark, data_dir, name) for name in names), movements=movements)


def _still_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return still_active(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "product_changes"))


def replay_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every lot, sale and sale-change record, applied together in arrival order."""
    return _replay(spark, data_dir).outcomes


def closing_books(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Opening stock, lot records, sales, closing stock and profit of every product.

    With ``out_dir`` the rebuilt ledger is written there too: products (added
    ones included), lots, sales, allocations, and the rejected records.
    """
    replay = _replay(spark, data_dir)
    before = read_table(spark, data_dir, "products")
    outcomes = materialize(apply_records(before, read_table(spark, data_dir, "product_changes")))
    products = catalogue_after(before, outcomes)
    if out_dir:
        write_table(products, out_dir, "products")
        write_table(replay.lots, out_dir, "purchase_batches")
        write_table(replay.sales.drop("cogs"), out_dir, "sales")
        write_table(replay.allocations, out_dir, "sale_batch_allocations")
        write_table(replay.outcomes.where("status = 'rejected'"), out_dir, "rejects")
        write_table(outcomes.where("status = 'rejected'"), out_dir, "product_rejects")
    own = products.join(before.select("id"), "id", "left_semi")
    return closing.closing_report(own, replay.lots_before, replay.lots, replay.sales, replay.lot_units)


def days_of_cover(spark: SparkSession, data_dir: str, days: int = 90, as_of: str | None = None) -> DataFrame:
    """Days that each active product's stock lasts at its recent rate of sale.

    ``as_of`` is by default the day on which the last sale request arrived.
    """
    replay = _replay(spark, data_dir)
    day = as_of or replay.sale_requests.agg(utc_date(F.max("received_at"))).first()[0]
    return closing.days_of_cover(_still_active(spark, data_dir), replay.lots, replay.sales, F.lit(day).cast("date"), days)


def restock_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active product's last price against the cost of buying its latest lot again at today's rate."""
    replay = _replay(spark, data_dir)
    now = latest_rate(parse_rate_quotes(read_table(spark, data_dir, "rate_payloads"))).where(F.col("pair") == LOT_PAIR).first()
    return closing.restock_margin(_still_active(spark, data_dir), replay.lots, replay.sales, now and now.rate)


def stock_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movement of stock per product, with the balance and its value after it."""
    replay = _replay(spark, data_dir, movements=True)
    return closing.stock_card(replay.lots_before, replay.movements)


def currency_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's profit, divided into what trade earned and what the exchange rate's move since purchase added."""
    replay = _replay(spark, data_dir)
    quotes = parse_rate_quotes(read_table(spark, data_dir, "rate_payloads")).where(F.col("pair") == LOT_PAIR)
    return closing.currency_effect(replay.sales, replay.allocations, replay.lots, quotes)


def month_end_close(spark: SparkSession, data_dir: str, books_dir: str | None = None) -> DataFrame:
    """Opening stock value, purchases, cost of sales, closing value and profit of every month of arrival.

    With ``books_dir``, the ledger of each month's end is stored there, and
    months that it holds already are not worked out again.
    """
    months = closing.months_of(reduce(DataFrame.unionByName, (read_table(spark, data_dir, name).select("received_at") for name in RECORD_TABLES)))
    opening_value = read_table(spark, data_dir, "purchase_batches").agg(F.sum(closing.open_value())).first()[0] or 0.0
    if books_dir:
        sums = close_months(spark, data_dir, books_dir, months)
    else:
        replay = _replay(spark, data_dir, movements=True)
        sums = closing.month_sums(replay.movements, replay.outcomes.where("status in ('accepted', 'edited')"), replay.stated_sales)
    return closing.month_end_report(sums, opening_value, months)
