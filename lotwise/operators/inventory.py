"""Stock on hand, valuation, alerts and lot views.

Stock is valued at each lot's frozen landed cost; later exchange-rate
quotes never revalue it.  Only open lots (``remaining_qty > 0``) count as
stock.  Archived products leave the stock views but stay in lot lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.exprs import landed_cost, lot_status, stock_status


def active_products(products: DataFrame) -> DataFrame:
    return products.filter(F.col("is_active"))


def lot_costs(lots: DataFrame) -> DataFrame:
    """Per lot: landed cost per unit, total landed cost, value of remaining units."""
    cost = landed_cost()
    return lots.select(
        "id",
        "product_id",
        cost.alias("landed_cost_per_unit_php"),
        (cost * F.col("quantity")).alias("total_landed_cost_php"),
        (F.col("remaining_qty") * cost).alias("remaining_value_php"),
    )


def open_stock_by_product(lots: DataFrame) -> DataFrame:
    """Per product over open lots: units, units bought, lot count and value."""
    return (
        lots.filter(F.col("remaining_qty") > 0)
        .groupBy("product_id")
        .agg(
            F.sum("remaining_qty").alias("stock_on_hand"),
            F.sum("quantity").alias("total_purchased"),
            F.count(F.lit(1)).alias("batch_count"),
            F.sum(F.col("remaining_qty") * landed_cost()).alias("inventory_value_php"),
        )
    )


def _with_stock(products: DataFrame, lots: DataFrame) -> DataFrame:
    stock = open_stock_by_product(lots).withColumnRenamed("product_id", "_pid")
    return active_products(products).join(stock, F.col("id") == F.col("_pid"), "left")


def by_name(df: DataFrame) -> DataFrame:
    return df.orderBy("name", "id")


def inventory_valuation(products: DataFrame, lots: DataFrame, threshold: int = 5) -> DataFrame:
    """Per active product (those with no lots included): stock, value, average cost, status."""
    joined = _with_stock(products, lots)
    stock = F.coalesce("stock_on_hand", F.lit(0).cast("long"))
    value = F.coalesce("inventory_value_php", F.lit(0.0))
    return by_name(
        joined.select(
            "id",
            "sku",
            "name",
            "category",
            "unit",
            stock.alias("stock_on_hand"),
            value.alias("inventory_value_php"),
            F.when(stock > 0, value / stock).otherwise(F.lit(0.0)).alias("avg_landed_cost_php"),
            stock_status(stock, threshold).alias("status"),
        )
    )


def product_stock(products: DataFrame, lots: DataFrame) -> DataFrame:
    """Per active product: stock, units bought and lot count, over open lots only.

    Depleted lots count neither in ``total_purchased`` nor in ``batch_count``.
    """
    joined = _with_stock(products, lots)
    zero = F.lit(0).cast("long")
    return by_name(
        joined.select(
            "id",
            "sku",
            "name",
            F.coalesce("stock_on_hand", zero).alias("stock_on_hand"),
            F.coalesce("total_purchased", zero).alias("total_purchased"),
            F.coalesce("batch_count", zero).alias("batch_count"),
        )
    )


def stock_alerts(valuation: DataFrame, threshold: int = 5) -> DataFrame:
    """Active products below the threshold: out of stock first, then low."""
    alert = F.when(F.col("stock_on_hand") == 0, F.lit("out_of_stock")).otherwise(F.lit("low_stock"))
    return (
        valuation.filter(F.col("stock_on_hand") < threshold)
        .select("id", "sku", "name", "stock_on_hand", alert.alias("alert"))
        .orderBy(F.col("stock_on_hand") > 0, "name", "id")
    )


def inventory_total(valuation: DataFrame) -> DataFrame:
    """Total stock value, active product count and units on hand."""
    return valuation.agg(
        F.coalesce(F.sum("inventory_value_php"), F.lit(0.0)).alias("inventory_value_php"),
        F.count(F.lit(1)).alias("active_products"),
        F.coalesce(F.sum("stock_on_hand"), F.lit(0).cast("long")).alias("units_on_hand"),
    )


def lot_list(lots: DataFrame, products: DataFrame) -> DataFrame:
    """Every lot of a known product with name, SKU and landed costs, newest first."""
    names = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"), "sku")
    cost = landed_cost()
    return (
        lots.join(names, F.col("product_id") == F.col("_pid"))
        .select(
            "id",
            "product_id",
            "product_name",
            "sku",
            "purchase_date",
            "quantity",
            "remaining_qty",
            cost.alias("landed_cost_per_unit_php"),
            (cost * F.col("quantity")).alias("total_landed_cost_php"),
        )
        .orderBy(F.desc("purchase_date"), F.desc("id"))
    )


def lot_breakdown(products: DataFrame, lots: DataFrame) -> DataFrame:
    """Per active product with open lots: the lots in FIFO order, nested."""
    cost = landed_cost()
    open_ = lots.filter(F.col("remaining_qty") > 0).select(
        "product_id",
        F.struct(
            F.col("purchase_date").alias("purchase_date"),
            F.col("id").alias("id"),
            F.col("remaining_qty").alias("remaining_qty"),
            cost.alias("landed_cost_per_unit_php"),
            (F.col("remaining_qty") * cost).alias("remaining_value_php"),
        ).alias("lot"),
    )
    nested = open_.groupBy("product_id").agg(F.array_sort(F.collect_list("lot")).alias("_lots"))
    lots_col = F.transform(
        "_lots",
        lambda x: F.struct(
            x["id"].alias("id"),
            x["purchase_date"].alias("purchase_date"),
            x["remaining_qty"].alias("remaining_qty"),
            x["landed_cost_per_unit_php"].alias("landed_cost_per_unit_php"),
            x["remaining_value_php"].alias("remaining_value_php"),
        ),
    )
    return active_products(products).join(nested, F.col("id") == F.col("product_id")).select(
        "product_id",
        "sku",
        "name",
        F.size("_lots").cast("long").alias("open_lots"),
        lots_col.alias("lots"),
    )


def lot_stock_after(lots_before: DataFrame, allocations: DataFrame) -> DataFrame:
    """Per lot: stored remaining, units allocated and remaining after allocation."""
    taken = allocations.groupBy(F.col("batch_id").alias("_bid")).agg(
        F.sum("units_taken").alias("_taken")
    )
    units = F.coalesce("_taken", F.lit(0).cast("long"))
    return lots_before.join(taken, F.col("id") == F.col("_bid"), "left").select(
        "id",
        "product_id",
        "quantity",
        "remaining_qty",
        units.alias("units_allocated"),
        (F.col("remaining_qty") - units).alias("remaining_qty_after"),
        (units > 0).alias("changed"),
        "purchase_date",
        "unit_price_aud",
        "exchange_rate",
        "shipping_aud",
        "customs_php",
    )


def with_lot_status(after: DataFrame) -> DataFrame:
    return after.select(
        "id",
        "quantity",
        "remaining_qty_after",
        lot_status("remaining_qty_after", "quantity").alias("status"),
    )


def reconcile_lots(after: DataFrame) -> DataFrame:
    """Purchased units against remaining plus allocated, per lot."""
    imbalance = F.col("quantity") - F.col("remaining_qty_after") - F.col("units_allocated")
    return after.select(
        "id",
        "quantity",
        F.col("units_allocated").alias("allocated"),
        F.col("remaining_qty_after").alias("remaining_after"),
        imbalance.alias("imbalance"),
        (imbalance == 0).alias("balanced"),
    )


def cost_conservation(after: DataFrame) -> DataFrame:
    """Per product: opening value = cost of goods + closing value, up to rounding.

    Opening value counts lots open before posting; closing value the same
    lots after it.
    """
    cost = landed_cost()
    opened = F.col("remaining_qty") > 0
    agg = after.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(opened, F.col("remaining_qty") * cost)), F.lit(0.0)).alias("opening_value"),
        F.coalesce(F.sum(F.col("units_allocated") * cost), F.lit(0.0)).alias("cogs"),
        F.coalesce(F.sum(F.when(opened, F.col("remaining_qty_after") * cost)), F.lit(0.0)).alias("closing_value"),
    )
    return agg.withColumn(
        "difference", F.col("opening_value") - F.col("cogs") - F.col("closing_value")
    )


# Age bands of open stock, in days since purchase: upper bounds, inclusive.
AGE_BANDS = ((30, "0-30"), (90, "31-90"), (180, "91-180"), (365, "181-365"))
OLDEST_BAND = "over-365"


def stock_aging(lots: DataFrame, as_of) -> DataFrame:
    """Open units and value per product and age band of their lots on ``as_of``.

    Slow stock shows up as units in the older bands; value is at frozen
    landed cost.
    """
    age = F.datediff(F.lit(as_of).cast("date"), F.col("purchase_date"))
    band = F.lit(OLDEST_BAND)
    for upper, label in reversed(AGE_BANDS):
        band = F.when(age <= upper, F.lit(label)).otherwise(band)
    open_ = lots.filter(F.col("remaining_qty") > 0)
    return open_.groupBy("product_id", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("open_lots"),
        F.sum("remaining_qty").alias("units"),
        F.sum(F.col("remaining_qty") * landed_cost()).alias("value_php"),
    )
