"""Jobs over the ledger after posting all sale requests.

Each public function takes ``(spark, data_dir, ...)``, reads the tables it
needs from ``data_dir`` and returns one result DataFrame.  The opening
ledger is the catalogue (``products``) and the stock lots
(``purchase_batches``); ``sale_requests`` are posted against it first-in
first-out.  ``post_and_write`` also writes the new ledger and the rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import inventory as inv
from lotwise.operators import reports as rep
from lotwise.operators.posting import Posting, post_sales
from lotwise.operators.validate import distinct_records, validate_sales
from lotwise.sources.ledger import read_ledger, write_ledger
from lotwise.sources.schemas import LEDGER_TABLES
from lotwise.functions.exprs import margin_pct
from lotwise.sources.tables import read_table, table_exists, write_report, write_table


def posting(spark: SparkSession, data_dir: str, product_id: int | None = None) -> Posting:
    """Post every sale request of ``data_dir`` against its opening ledger.

    With ``product_id``, only that product's lots and requests are read:
    posting one product does not depend on the others.

    The fold's output is materialized once, since nearly every job reads
    it more than once (sales, allocations, depleted lots).
    """
    ledger, requests = read_ledger(spark, data_dir), read_table(spark, data_dir, "sale_requests")
    if product_id is not None:
        own = F.col("product_id") == product_id
        ledger, requests = ledger.replace(purchase_batches=ledger.purchase_batches.where(own)), requests.where(own)
    return post_sales(ledger, requests, materialize_fold=True)


def _profit_rows(spark, data_dir, product_id=None, start=None, end=None, posted: Posting | None = None):
    """Posted sales with their profit: read from a posted ledger, worked out from requests elsewhere."""
    if table_exists(spark, data_dir, "posted_sales"):
        return rep.filter_sales(read_table(spark, data_dir, "posted_sales"), product_id, start, end)
    p = posted or posting(spark, data_dir)
    return rep.sale_profit(p.sales, p.allocations, p.ledger.products, product_id, start, end)


# ---- loading and validation ------------------------------------------------


def load_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the ledger with fixed schemas (missing tables start empty).

    Returns ``table_name, row_count``; with ``out_dir`` the typed snapshot
    is also written there.
    """
    ledger = read_ledger(spark, data_dir)
    if out_dir:
        write_ledger(ledger, out_dir)
    counts = [
        ledger.tables()[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in LEDGER_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def validate_sale_records(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed sale records with ``valid`` and the first failing ``reason``."""
    out = validate_sales(read_table(spark, data_dir, "sale_requests")).drop("received_at")
    if quarantine_dir:
        write_table(out.filter(~F.col("valid")), quarantine_dir, "sale_quarantine")
    return out


def sale_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each request as a prospective sale, without touching stock."""
    req = distinct_records(read_table(spark, data_dir, "sale_requests"))
    q, p = F.col("quantity_sold"), F.col("sale_price_php")
    revenue = F.when(q.isNotNull() & (q != 0) & p.isNotNull() & (p != 0), q * p)
    return req.select(
        "seq",
        revenue.alias("revenue"),
        (revenue - F.coalesce("delivery_cost_php", F.lit(0.0))).alias("net_after_delivery"),
    )


# ---- posting -------------------------------------------------------------


def record_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision per distinct request: status, reason, available, lots_used, cogs."""
    return posting(spark, data_dir).status


def post_and_write(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Post all requests, write the new ledger and the rejects under ``out_dir``.

    The posted sales keep their request ``seq`` as id; allocations are keyed
    by ``(sale_id, batch_id)`` with frozen landed cost; lots carry their
    depleted ``remaining_qty``.

    ``posted_sales`` holds each sale with its cost and profit, in order of date.
    Sales reports on ``out_dir`` read it and do not post the sales again; a date
    range skips the parts of the table outside it.
    """
    p = posting(spark, data_dir)
    write_ledger(p.posted_ledger, out_dir)
    rows = rep.sale_profit(p.sales, p.allocations, p.ledger.products)
    write_table(rows.repartitionByRange("sale_date", "id").sortWithinPartitions("sale_date", "product_id"), out_dir, "posted_sales")
    write_table(p.status.filter(F.col("status") == "rejected"), out_dir, "sale_rejects")
    return spark.read.parquet(f"{out_dir}/sale_rejects.parquet")


def sale_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission of valid requests of known products: accepted and available."""
    return posting(spark, data_dir).admission


def fifo_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot allocations of every accepted sale with frozen landed cost."""
    return posting(spark, data_dir).allocations


def rejected_demand_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: requests refused for lack of stock and units short."""
    d = posting(spark, data_dir).decisions.filter(F.col("reason") == "insufficient_stock")
    return d.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rejected_requests"),
        F.sum("quantity_sold").alias("rejected_units"),
        F.sum(F.col("quantity_sold") - F.col("available")).alias("units_short"),
    )


# ---- lots ----------------------------------------------------------------


def _lots_after(spark, data_dir) -> DataFrame:
    p = posting(spark, data_dir)
    return inv.lot_stock_after(p.ledger.purchase_batches, p.allocations)


def lot_landed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed cost per unit, total landed cost and remaining value per lot."""
    return inv.lot_costs(read_table(spark, data_dir, "purchase_batches"))


def lot_stock_after_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining quantity of every lot after all accepted sales."""
    return _lots_after(spark, data_dir).select(
        "id", "product_id", "remaining_qty", "units_allocated", "remaining_qty_after", "changed"
    )


def lot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full, Partial or Depleted per lot after posting."""
    return inv.with_lot_status(_lots_after(spark, data_dir))


def lot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot: quantity against remaining plus allocated after posting."""
    return inv.reconcile_lots(_lots_after(spark, data_dir))


def cost_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: opening stock value = cost of goods + closing value."""
    return inv.cost_conservation(_lots_after(spark, data_dir))


def lot_list(spark: SparkSession, data_dir: str, product_id: int | None = None) -> DataFrame:
    """Every lot, or those of one product, after posting with product name, SKU and landed costs."""
    p = posting(spark, data_dir, product_id)
    return inv.lot_list(p.lots, p.ledger.products)


def lot_breakdown(spark: SparkSession, data_dir: str, product_id: int | None = None) -> DataFrame:
    """Open lots per active product, or of one, in FIFO order, nested."""
    p = posting(spark, data_dir, product_id)
    return inv.lot_breakdown(p.ledger.products, p.lots)


# ---- inventory -----------------------------------------------------------


def inventory_valuation(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Stock and value per active product after posting, with status."""
    p = posting(spark, data_dir)
    out = inv.inventory_valuation(p.ledger.products, p.lots)
    if report_path:
        write_report(out, report_path)
    return out


def product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock, units bought and lot count per active product, open lots only."""
    p = posting(spark, data_dir)
    return inv.product_stock(p.ledger.products, p.lots)


def stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active products out of stock or below 5 units."""
    p = posting(spark, data_dir)
    return inv.stock_alerts(inv.inventory_valuation(p.ledger.products, p.lots))


def inventory_snapshot(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """First ``n`` products of the valuation by name (a dashboard panel)."""
    return inventory_valuation(spark, data_dir).select(
        "id", "name", "stock_on_hand", "inventory_value_php", "status"
    ).limit(n)


def inventory_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stock value, active products and units on hand."""
    p = posting(spark, data_dir)
    return inv.inventory_total(inv.inventory_valuation(p.ledger.products, p.lots))


# ---- profit --------------------------------------------------------------


def sale_profit(spark: SparkSession, data_dir: str, product_id=None, start=None, end=None) -> DataFrame:
    """Per posted sale: revenue, FIFO cost of goods and profit, newest first."""
    rows = _profit_rows(spark, data_dir, product_id, start, end)
    return rep.newest_first(rows.drop("allocation_rows"))


def pnl_summary(spark: SparkSession, data_dir: str, start=None, end=None, report_path: str | None = None) -> DataFrame:
    """One-row profit and loss, each sale counted once."""
    out = rep.pnl(_profit_rows(spark, data_dir), start, end)
    if report_path:
        write_report(out, report_path)
    return out


def pnl_summary_fanout(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """One-row profit and loss counting a sale once per allocation row."""
    return rep.pnl(_profit_rows(spark, data_dir), start, end, fanout=True)


def profit_by_product(spark: SparkSession, data_dir: str, start=None, end=None, report_path: str | None = None) -> DataFrame:
    """Per-product profit, best net profit first."""
    out = rep.pnl_by_product(_profit_rows(spark, data_dir), start, end)
    if report_path:
        write_report(out, report_path)
    return out


def profit_by_product_fanout(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per-product profit counting a sale once per allocation row."""
    return rep.pnl_by_product(_profit_rows(spark, data_dir), start, end, fanout=True)


def monthly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and loss per calendar month of sale date."""
    return rep.monthly_pnl(_profit_rows(spark, data_dir))


def profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per product category, uncategorised products together."""
    return rep.profit_by_category(_profit_rows(spark, data_dir), read_table(spark, data_dir, "products"))


def sales_totals(spark: SparkSession, data_dir: str, product_id=None, start=None, end=None) -> DataFrame:
    """Revenue, net profit and margin over the filtered sale list."""
    return rep.sales_totals(_profit_rows(spark, data_dir, product_id, start, end))


def recent_sales(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most recent posted sales with their profit."""
    rows = rep.newest_first(_profit_rows(spark, data_dir))
    return rows.select("id", "product_name", "sale_date", "quantity_sold", "revenue", "net_profit").limit(n)


def avg_revenue_per_sale(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Average revenue per posted sale in an optional date range."""
    return rep.avg_revenue_per_sale(rep.pnl(_profit_rows(spark, data_dir), start, end))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of sales and stock."""
    p = posting(spark, data_dir)
    rows = _profit_rows(spark, data_dir, posted=p)
    sales = rows.agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("net_profit"), F.lit(0.0)).alias("net_profit"),
        F.count(F.lit(1)).alias("total_sales"),
        F.coalesce(F.sum("quantity_sold"), F.lit(0).cast("long")).alias("total_units"),
    )
    stock = inv.inventory_total(inv.inventory_valuation(p.ledger.products, p.lots))
    # Two single-row aggregates side by side: stack them and take each
    # column from the row that has it, which needs no join.
    both = sales.unionByName(stock, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in sales.columns + stock.columns]
    )
    return both.select(
        "total_revenue",
        "net_profit",
        margin_pct("net_profit", "total_revenue").alias("net_margin_pct"),
        "total_sales",
        "total_units",
        "inventory_value_php",
        "active_products",
    )


def approx_daily_products_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and approximate distinct products per sale date."""
    return rep.daily_products_sold(_profit_rows(spark, data_dir))


def backdated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted sales by days between sale date and arrival."""
    p = posting(spark, data_dir)
    rows = rep.sale_profit(
        p.sales.withColumnRenamed("created_at", "received_at"),
        p.allocations,
        p.ledger.products,
        keep=("received_at",),
    )
    return rep.backdated_sales(rows)


def stock_aging(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Open stock per product by lot age band after posting.

    ``as_of`` defaults to the latest purchase date in the lots, so the
    report is reproducible for a given data folder.
    """
    p = posting(spark, data_dir)
    if as_of is None:
        as_of = p.ledger.purchase_batches.agg(F.max("purchase_date")).first()[0]
    return inv.stock_aging(p.lots, as_of)
