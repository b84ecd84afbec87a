"""Reports over the books after all change records are applied."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.exprs import landed_cost, margin_pct, utc_date
from lotwise.operators.prefix import ROWS_PER_CHUNK, chunk_of, chunked_running_sums

_UNITS = ("opening_units", "lot_units", "units_sold", "closing_units")
_PESOS = ("closing_value_php", "revenue", "cogs", "delivery_costs")


def closing_report(products: DataFrame, lots_before: DataFrame, lots: DataFrame, sales: DataFrame, lot_units: DataFrame) -> DataFrame:
    """How opening stock, lot records and sales lead to closing stock and profit, per row of ``products``.

    Open units are ``remaining_qty`` where positive, at landed cost.  For
    every product ``opening_units + lot_units - units_sold = closing_units``.
    """
    left = F.col("remaining_qty")
    entries = [
        lots_before.where(left > 0).select("product_id", left.alias("opening_units")),
        lots.where(left > 0).select("product_id", left.alias("closing_units"), (left * landed_cost()).alias("closing_value_php")),
        lot_units,
        sales.select(
            "product_id", F.col("quantity_sold").alias("units_sold"), (F.col("quantity_sold") * F.col("sale_price_php")).alias("revenue"),
            "cogs", F.col("delivery_cost_php").alias("delivery_costs"),
        ),
    ]
    # One table of entries needs one shuffle, after partial sums.
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), entries)
    sums = together.groupBy("product_id").agg(*(F.sum(c).alias(c) for c in (*_UNITS, *_PESOS)))
    named = products.select(F.col("id").alias("product_id"), "sku", "name", "is_active")
    profit = F.col("revenue") - F.col("cogs") - F.col("delivery_costs")
    return (
        named.join(sums, "product_id", "left").na.fill(0, [*_UNITS, *_PESOS])
        .select("product_id", "sku", "name", "is_active", *_UNITS, *_PESOS, profit.alias("net_profit"))
    )


def days_of_cover(active: DataFrame, lots: DataFrame, sales: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    """How long the stock of each ``active`` product (``id``) lasts at its rate of sale in the ``days`` up to ``as_of``.

    ``days_left`` is null for a product without sales in that time.
    """
    recent = (F.col("sale_date") > F.date_sub(as_of, days)) & (F.col("sale_date") <= as_of)
    entries = lots.where("remaining_qty > 0").select("product_id", F.col("remaining_qty").alias("stock_on_hand")).unionByName(
        sales.where(recent).select("product_id", F.col("quantity_sold").alias("units_sold")), allowMissingColumns=True
    )
    sums = entries.groupBy("product_id").agg(F.sum("stock_on_hand").alias("stock_on_hand"), F.sum("units_sold").alias("units_sold"))
    every = active.select(F.col("id").alias("product_id")).join(sums, "product_id", "left").na.fill(0)
    left = F.try_divide(F.col("stock_on_hand") * F.lit(float(days)), F.col("units_sold").cast("double"))
    return every.select("product_id", "stock_on_hand", "units_sold", left.alias("days_left"))


def restock_margin(active: DataFrame, lots: DataFrame, sales: DataFrame, rate: float | None) -> DataFrame:
    """Last sale price of each ``active`` product (``id``) against its latest lot bought again at today's ``rate``.

    Products that never had a lot have no row.  Without a rate or a sale, the
    figures that need it are null.
    """
    latest = lots.groupBy("product_id").agg(
        F.max_by(
            F.struct(F.col("id").alias("lot_id"), landed_cost(exchange_rate=F.lit(rate).cast("double")).alias("restock_cost_php")),
            F.struct("purchase_date", "id"),
        ).alias("lot")
    )
    prices = sales.groupBy("product_id").agg(F.max_by("sale_price_php", F.struct("sale_date", "id")).alias("last_price_php"))
    profit = F.col("last_price_php") - F.col("restock_cost_php")
    return (
        active.select(F.col("id").alias("product_id")).join(latest, "product_id").join(prices, "product_id", "left")
        .select("product_id", "lot.*", "last_price_php").withColumn("restock_profit_php", profit)
        .withColumn("restock_margin_pct", F.when(profit.isNotNull(), margin_pct("restock_profit_php", "last_price_php")))
    )


def open_value() -> Column:
    """Value of a lot's open units at landed cost."""
    return F.when(F.col("remaining_qty") > 0, F.col("remaining_qty") * landed_cost())


def stock_card(lots_before: DataFrame, movements: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Every movement of stock with the product's open units and their value after it.

    ``movements`` are those of a replay that started from ``lots_before``.
    Balances are running sums in chunks, so a product that holds most of the
    records spreads over many tasks.
    """
    opening = lots_before.where("remaining_qty > 0").groupBy(F.coalesce("product_id", F.lit(-1)).alias("product_id")).agg(
        F.sum("remaining_qty").alias("opening_units"), F.sum(open_value()).alias("opening_value")
    )
    chunked = movements.withColumn("_chunk", chunk_of(movements, "seq", rows_per_chunk))
    sums = {"units_moved": "units_change", "value_moved": "value_change"}
    balance = chunked_running_sums(chunked, "product_id", "_chunk", ["seq"], sums).join(opening, "product_id", "left")
    units = F.coalesce("opening_units", F.lit(0)) + F.col("units_moved")
    value = F.coalesce("opening_value", F.lit(0.0)) + F.col("value_moved")
    return balance.select(
        F.when(F.col("product_id") != -1, F.col("product_id")).alias("product_id"), "seq",
        F.when(F.col("op") == "request", "sale").otherwise(F.col("op")).alias("op"), "units_change",
        units.alias("units_after"), F.when(units == 0, 0.0).otherwise(value).alias("value_after_php"),
    )


def month_of(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def months_of(records: DataFrame) -> DataFrame:
    """Every ``month`` from the first to the last ``received_at`` of ``records``."""
    span = records.agg(month_of(F.min("received_at")).alias("first"), month_of(F.max("received_at")).alias("last")).where("first is not null")
    return span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))


_MONTH_SUMS = ("purchases_php", "revenue", "cogs", "delivery_costs")


def month_sums(movements: DataFrame, posted: DataFrame, stated_sales: DataFrame) -> DataFrame:
    """Per month of arrival, what its records added to stock value, revenue, cost of goods and delivery costs.

    ``posted`` holds the ``seq`` of every accepted sale and edit, ``stated_sales``
    the fields that each of them stated.  An edit adds its own figures and takes
    those it replaces back; a void takes them back.
    """
    bought = F.col("table_name") == "lot_changes"
    stock = movements.select(
        month_of("received_at").alias("month"), F.when(bought, F.col("value_change")).alias("purchases_php"),
        F.when(~bought, -F.col("value_change")).alias("cogs"),
    )
    taken_back = movements.where("replaced_seq is not null").select(
        F.col("replaced_seq").alias("seq"), F.lit(-1).alias("sign"), F.col("received_at").alias("at")
    )
    entries = posted.select("seq", F.lit(1).alias("sign")).unionByName(taken_back, allowMissingColumns=True)
    sales = entries.join(stated_sales, "seq").select(
        month_of(F.coalesce("at", "received_at")).alias("month"),
        (F.col("sign") * F.col("quantity_sold") * F.col("sale_price_php")).alias("revenue"),
        (F.col("sign") * F.col("delivery_cost_php")).alias("delivery_costs"),
    )
    together = stock.unionByName(sales, allowMissingColumns=True)
    return together.groupBy("month").agg(*(F.sum(c).alias(c) for c in _MONTH_SUMS))


def month_end_report(sums: DataFrame, opening_value: float, months: DataFrame) -> DataFrame:
    """How each of ``months`` leads from opening to closing stock value, and its profit.

    ``sums`` are those of :func:`month_sums`; a month without any shows its
    opening value and zeros.  The window runs over months, not over records.
    """
    every = months.join(sums, "month", "left").na.fill(0.0, _MONTH_SUMS)
    so_far = F.sum(F.col("purchases_php") - F.col("cogs")).over(Window.orderBy("month"))
    change = F.col("purchases_php") - F.col("cogs")
    closing = F.lit(opening_value) + so_far
    return every.select(
        "month", (closing - change).alias("opening_value_php"), *_MONTH_SUMS,
        (F.col("revenue") - F.col("cogs") - F.col("delivery_costs")).alias("net_profit"), closing.alias("closing_value_php"),
    ).select("month", "opening_value_php", *_MONTH_SUMS, "net_profit", "closing_value_php")


def rate_of_day(quotes: DataFrame, days: DataFrame) -> DataFrame:
    """``day, day_rate``: for each of ``days`` the last quote before its end; days before the first quote have no row.

    The quotes of one pair are first reduced to one a day, so the window runs
    over calendar days.
    """
    last = quotes.groupBy(utc_date("fetched_at").alias("day")).agg(F.max_by("rate", F.struct("fetched_at", "id")).alias("rate"))
    calendar = days.select("day", F.lit(True).alias("asked")).unionByName(last, allowMissingColumns=True)
    by_day = calendar.groupBy("day").agg(F.max("asked").alias("asked"), F.max("rate").alias("rate"))
    in_force = F.last("rate", ignorenulls=True).over(Window.orderBy("day"))
    return by_day.select("day", "asked", in_force.alias("day_rate")).where("asked and day_rate is not null").drop("asked")


def currency_effect(sales: DataFrame, allocations: DataFrame, lots: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per month of sale, the profit that trade earned and what the move of the exchange rate since purchase added.

    A unit gains what its lot's landed cost would have risen by at the rate of
    the day of sale.  Sales on days without a rate gain nothing and count as
    ``unrated_units``.
    """
    day = F.col("sale_date").alias("day")
    rates = rate_of_day(quotes, sales.select(day).distinct())
    # The gain is linear in the two rates, so allocations are summed per sale before they meet the day's rate.
    at_lot_rate = allocations.join(lots.withColumnRenamed("id", "batch_id"), "batch_id").groupBy("sale_id").agg(
        F.sum(F.col("units_taken") * landed_cost(exchange_rate=F.lit(1.0), customs_php=None)).alias("spent_aud"),
        F.sum(F.col("units_taken") * landed_cost(customs_php=None)).alias("spent_php"),
    )
    rated = sales.select("id", day, "quantity_sold", "sale_price_php", "delivery_cost_php", "cogs").join(rates, "day", "left")
    gains = rated.join(at_lot_rate, F.col("id") == F.col("sale_id"), "left").select(
        F.trunc("day", "month").alias("month"), "quantity_sold", F.when(F.col("day_rate").isNull(), F.col("quantity_sold")).otherwise(0).alias("unrated"),
        (F.col("quantity_sold") * F.col("sale_price_php") - F.col("cogs") - F.col("delivery_cost_php")).alias("profit"),
        F.coalesce(F.col("spent_aud") * F.col("day_rate") - F.col("spent_php"), F.lit(0.0)).alias("gain"),
    )
    sums = gains.groupBy("month").agg(
        F.sum("quantity_sold").alias("units_sold"), F.sum("unrated").alias("unrated_units"), F.sum("profit").alias("net_profit"),
        F.sum("gain").alias("currency_gain_php"),
    )
    return sums.withColumn("trading_profit_php", F.col("net_profit") - F.col("currency_gain_php"))
