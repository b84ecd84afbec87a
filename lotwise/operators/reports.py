"""Profit reports over posted sales.

Every report starts from ``sale_profit``: one row per posted sale with its
revenue, FIFO cost of goods (summed from its allocations) and profit.
Allocations are aggregated per sale *before* they meet the sales, so a sale
spread over several lots is counted once.  The ``fanout`` variants
reproduce the older report that joined sales to allocations and summed
afterwards, repeating a sale's revenue, units and delivery once per lot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.exprs import margin_pct, utc_date


def _date_lit(value) -> Column:
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def filter_sales(
    sales: DataFrame,
    product_id: int | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Optional product match and inclusive date range on ``sale_date``."""
    out = sales
    if product_id is not None:
        out = out.filter(F.col("product_id") == F.lit(product_id))
    if start is not None:
        out = out.filter(F.col("sale_date") >= _date_lit(start))
    if end is not None:
        out = out.filter(F.col("sale_date") <= _date_lit(end))
    return out


def cost_per_sale(allocations: DataFrame) -> DataFrame:
    """``sale_id, cogs, allocation_rows`` from allocation rows."""
    return allocations.groupBy("sale_id").agg(
        F.sum(F.col("units_taken") * F.col("landed_cost_per_unit_php")).alias("cogs"),
        F.count(F.lit(1)).alias("allocation_rows"),
    )


def sale_profit(
    sales: DataFrame,
    allocations: DataFrame,
    products: DataFrame,
    product_id: int | None = None,
    start=None,
    end=None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Per posted sale: revenue, FIFO cost of goods, gross and net profit.

    Sales join their product (inner, archived included) and their summed
    allocations (left: a sale with no allocation costs 0).  Extra sale
    columns named in ``keep`` are carried along.
    """
    chosen = filter_sales(sales, product_id, start, end)
    names = products.select(
        F.col("id").alias("_pid"), F.col("name").alias("product_name"), "sku"
    )
    cost = cost_per_sale(allocations)
    revenue = F.col("sale_price_php") * F.col("quantity_sold")
    cogs = F.coalesce(F.col("cogs"), F.lit(0.0))
    return (
        chosen.join(names, F.col("product_id") == F.col("_pid"))
        .join(cost, F.col("id") == F.col("sale_id"), "left")
        .select(
            "id",
            "product_id",
            "product_name",
            "sku",
            "sale_date",
            "quantity_sold",
            "sale_price_php",
            "delivery_cost_php",
            revenue.alias("revenue"),
            cogs.alias("cogs"),
            (revenue - cogs).alias("gross_profit"),
            (revenue - cogs - F.col("delivery_cost_php")).alias("net_profit"),
            F.coalesce("allocation_rows", F.lit(0).cast("long")).alias("allocation_rows"),
            *keep,
        )
    )


def newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("sale_date"), F.desc("id"))


def _weights(fanout: bool) -> Column:
    """How many times a sale's own columns are counted."""
    if fanout:
        return F.greatest(F.col("allocation_rows"), F.lit(1)).cast("long")
    return F.lit(1).cast("long")


def _totals(fanout: bool) -> list[Column]:
    w = _weights(fanout)
    return [
        F.count(F.lit(1)).alias("total_sales"),
        F.coalesce(F.sum(F.col("quantity_sold") * w), F.lit(0).cast("long")).alias("total_units_sold"),
        F.coalesce(F.sum(F.col("revenue") * w), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("cogs"), F.lit(0.0)).alias("total_cogs"),
        F.coalesce(F.sum(F.col("delivery_cost_php") * w), F.lit(0.0)).alias("total_delivery_costs"),
    ]


def pnl(profit_rows: DataFrame, start=None, end=None, fanout: bool = False) -> DataFrame:
    """Always exactly one row of totals; zeros when nothing matches."""
    rows = filter_sales(profit_rows, None, start, end)
    agg = rows.agg(*_totals(fanout))
    gross = F.col("total_revenue") - F.col("total_cogs")
    net = gross - F.col("total_delivery_costs")
    return agg.select(
        "total_sales",
        "total_units_sold",
        "total_revenue",
        "total_cogs",
        gross.alias("gross_profit"),
        "total_delivery_costs",
        net.alias("net_profit"),
        margin_pct(gross, "total_revenue").alias("gross_margin_pct"),
        margin_pct(net, "total_revenue").alias("net_margin_pct"),
        _date_lit(start).alias("from_date"),
        _date_lit(end).alias("to_date"),
    )


def pnl_by_product(profit_rows: DataFrame, start=None, end=None, fanout: bool = False) -> DataFrame:
    """Per product with a sale in range, archived included, best net profit first."""
    rows = filter_sales(profit_rows, None, start, end)
    w = _weights(fanout)
    agg = rows.groupBy("product_id").agg(
        F.first("sku").alias("sku"),
        F.first("product_name").alias("product_name"),
        F.count(F.lit(1)).alias("sales_count"),
        F.sum(F.col("quantity_sold") * w).alias("units_sold"),
        F.sum(F.col("revenue") * w).alias("revenue"),
        F.sum("cogs").alias("cogs"),
        F.sum(F.col("delivery_cost_php") * w).alias("delivery_costs"),
    )
    gross = F.col("revenue") - F.col("cogs")
    net = gross - F.col("delivery_costs")
    return agg.select(
        "product_id",
        "sku",
        "product_name",
        "sales_count",
        "units_sold",
        "revenue",
        "cogs",
        gross.alias("gross_profit"),
        "delivery_costs",
        net.alias("net_profit"),
        margin_pct(gross, "revenue").alias("gross_margin_pct"),
        margin_pct(net, "revenue").alias("net_margin_pct"),
    ).orderBy(F.desc("net_profit"), F.asc("product_id"))


def monthly_pnl(profit_rows: DataFrame) -> DataFrame:
    """Totals per calendar month of sale date (month = its first day)."""
    agg = profit_rows.groupBy(F.trunc("sale_date", "month").alias("month")).agg(*_totals(False))
    gross = F.col("total_revenue") - F.col("total_cogs")
    net = gross - F.col("total_delivery_costs")
    return agg.select(
        "month",
        "total_sales",
        "total_units_sold",
        "total_revenue",
        "total_cogs",
        gross.alias("gross_profit"),
        "total_delivery_costs",
        net.alias("net_profit"),
        margin_pct(net, "total_revenue").alias("net_margin_pct"),
    ).orderBy("month")


def profit_by_category(profit_rows: DataFrame, products: DataFrame) -> DataFrame:
    """Totals per current product category; uncategorised products form one group."""
    cats = products.select(F.col("id").alias("_pid"), "category")
    agg = (
        profit_rows.join(cats, F.col("product_id") == F.col("_pid"))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("sales_count"),
            F.sum("quantity_sold").alias("units_sold"),
            F.sum("revenue").alias("revenue"),
            F.sum("cogs").alias("cogs"),
            F.sum("net_profit").alias("net_profit"),
        )
    )
    return agg.withColumn("net_margin_pct", margin_pct("net_profit", "revenue"))


def sales_totals(profit_rows: DataFrame) -> DataFrame:
    """Revenue, net profit and net margin over already filtered profit rows."""
    agg = profit_rows.agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("net_profit"), F.lit(0.0)).alias("net_profit"),
    )
    return agg.withColumn("net_margin_pct", margin_pct("net_profit", "revenue"))


def avg_revenue_per_sale(pnl_row: DataFrame) -> DataFrame:
    """``total_revenue / total_sales``; null with no sales."""
    return pnl_row.select(
        "total_sales",
        "total_revenue",
        F.try_divide(F.col("total_revenue"), F.col("total_sales").cast("double")).alias("avg_revenue"),
    )


def daily_products_sold(profit_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact sale count and approximate distinct products per sale date.

    HyperLogLog++ keeps a fixed-size sketch per date, so the aggregation's
    memory does not grow with the number of products.
    """
    return profit_rows.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct("product_id", rsd).alias("approx_products"),
    )


def backdated_sales(profit_rows: DataFrame) -> DataFrame:
    """Posted sales by days between sale date and arrival (UTC date of received_at)."""
    lag = F.datediff(utc_date("received_at"), F.col("sale_date")).cast("long")
    return profit_rows.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("revenue").alias("revenue"),
    )
