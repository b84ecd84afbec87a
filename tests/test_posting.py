"""FIFO posting: a worked example, brute force, and the three plans agreeing."""

import collections
import datetime as dt
import os

import pandas as pd
import pytest

from lotwise.operators import inventory as inv
from lotwise.operators import reports as rep
from lotwise.operators.posting import post_sales
from lotwise.sources.ledger import Ledger, empty_table
from lotwise.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1)

# Invented catalogue, lots and requests: four products (one without lots,
# one archived), five lots and six requests.
PRODUCTS = [
    (1, "RS-1", "Runner Shoe", "Footwear", None, "pair", True, T0, T0),
    (2, "CB-1", "Canvas Bag", "Bags", None, "piece", True, T0, T0),
    (3, "WC-1", "Wool Cap", None, None, "piece", True, T0, T0),
    (4, "OS-1", "Old Stock", None, None, "piece", False, T0, T0),
]
LOTS = [
    (1, 1, dt.date(2024, 1, 10), 10, 10, 20.0, 38.0, 50.0, 100.0),
    (2, 1, dt.date(2024, 1, 5), 5, 5, 18.0, 40.0, 0.0, 0.0),
    (3, 1, dt.date(2024, 1, 10), 4, 4, 25.0, 36.0, 10.0, 40.0),
    (4, 2, dt.date(2024, 2, 1), 8, 8, 10.0, 37.5, 16.0, 80.0),
    (5, 4, dt.date(2024, 1, 1), 3, 3, 5.0, 40.0, 0.0, 0.0),
]
REQUESTS = [
    (1, 1, "2024-02-10", 7, 1500.0, 100.0),
    (2, 1, "2024-02-11", 20, 1500.0, 0.0),
    (3, 1, "2024-02-01", 9, 1400.0, 50.0),
    (4, 2, "2024-01-20", 8, 450.0, 0.0),
    (5, 4, "2024-03-01", 1, 300.0, 20.0),
    (6, 3, "2024-03-02", 1, 100.0, 0.0),
]

PLANS = [dict(method="fold"), dict(method="split", rows_per_chunk=2), dict(method="auto", hot_threshold=1, rows_per_chunk=2)]


def _ledger(spark):
    products = spark.createDataFrame(PRODUCTS, empty_table(spark, "products").schema)
    lots = spark.createDataFrame(
        [(*row, None, T0, T0) for row in LOTS], empty_table(spark, "purchase_batches").schema
    )
    return Ledger(
        products=products,
        purchase_batches=lots,
        sales=empty_table(spark, "sales"),
        sale_batch_allocations=empty_table(spark, "sale_batch_allocations"),
        exchange_rate_cache=empty_table(spark, "exchange_rate_cache"),
    )


def _requests(spark, rows=REQUESTS):
    return spark.createDataFrame(
        [(*r, None, T0) for r in rows], empty_table(spark, "sale_requests").schema
    )


@pytest.mark.parametrize("plan", PLANS, ids=[p["method"] for p in PLANS])
def test_worked_example(spark, plan):
    ledger = _ledger(spark)
    p = post_sales(ledger, _requests(spark), **plan)
    status = {r.seq: r for r in p.status.collect()}
    assert status[2].reason == "insufficient_stock" and status[2].available == 12
    assert status[6].reason == "insufficient_stock" and status[6].available == 0
    assert {s for s, r in status.items() if r.status == "accepted"} == {1, 3, 4, 5}
    alloc = {(r.sale_id, r.batch_id): r.units_taken for r in p.allocations.collect()}
    assert alloc == {(1, 2): 5, (1, 1): 2, (3, 1): 8, (3, 3): 1, (4, 4): 8, (5, 5): 1}
    assert status[1].cogs == pytest.approx(5520) and status[3].cogs == pytest.approx(8680)
    profit = rep.sale_profit(p.sales, p.allocations, ledger.products)
    net = {r.id: r.net_profit for r in profit.collect()}
    assert net == pytest.approx({1: 4880, 3: 3870, 4: -80, 5: 80})
    total = rep.pnl(profit).collect()[0]
    assert (total.total_sales, total.total_units_sold) == (4, 25)
    assert (total.total_revenue, total.total_cogs, total.net_profit) == pytest.approx((27000, 18080, 8750))
    fan = rep.pnl(profit, fanout=True).collect()[0]
    assert (fan.total_units_sold, fan.total_revenue, fan.net_profit) == pytest.approx((41, 50100, 31700))
    window = rep.pnl(profit, start="2024-02-01", end="2024-02-10").collect()[0]
    assert (window.total_sales, window.total_units_sold, window.net_profit) == pytest.approx((2, 16, 8750))
    empty = rep.pnl(profit, start="2030-01-01").collect()[0]
    assert (empty.total_sales, empty.total_revenue, empty.gross_margin_pct) == (0, 0.0, 0.0)
    by_product = [r.product_id for r in rep.pnl_by_product(profit).collect()]
    assert by_product == [1, 4, 2]
    val = {r.id: r for r in inv.inventory_valuation(ledger.products, p.lots).collect()}
    assert (val[1].stock_on_hand, val[1].avg_landed_cost_php, val[1].status) == (3, pytest.approx(1000), "low")
    assert val[3].stock_on_hand == 0 and 4 not in val
    stock = {r.id: r for r in inv.product_stock(ledger.products, p.lots).collect()}
    assert (stock[1].total_purchased, stock[1].batch_count) == (4, 1)


def _brute_force(data_dir):
    products = set(pd.read_parquet(os.path.join(data_dir, "products.parquet")).id)
    lots = pd.read_parquet(os.path.join(data_dir, "purchase_batches.parquet"))
    lots = lots[lots.remaining_qty > 0].sort_values(["product_id", "purchase_date", "id"])
    queue = collections.defaultdict(list)
    for r in lots.itertuples():
        queue[r.product_id].append([r.id, r.remaining_qty])
    req = pd.read_parquet(os.path.join(data_dir, "sale_requests.parquet")).drop_duplicates("seq").sort_values("seq")
    alloc = {}
    for r in req.itertuples():
        pid, q, d, price = r.product_id, r.quantity_sold, r.sale_date, r.sale_price_php
        if pd.isna(pid) or pd.isna(q) or pd.isna(price) or not pid or not q or not price or q < 0 or not d:
            continue
        try:
            if len(d) != 10 or dt.date.fromisoformat(d).isoformat() != d:
                continue
        except ValueError:
            continue
        if pid not in products or sum(l[1] for l in queue[pid]) < q:
            continue
        for lot in queue[pid]:
            if q == 0:
                break
            take = min(q, lot[1])
            if take:
                alloc[(r.seq, lot[0])] = take
                lot[1] -= take
                q -= take
    return alloc


@pytest.mark.parametrize("plan", PLANS, ids=[p["method"] for p in PLANS])
def test_plans_match_brute_force_on_odd_tables(spark, odd_dir, plan):
    from lotwise.sources.ledger import read_ledger

    plan = dict(plan, rows_per_chunk=500) if plan["method"] != "fold" else plan
    if plan["method"] == "auto":
        plan["hot_threshold"] = 1000
    p = post_sales(read_ledger(spark, odd_dir), read_table(spark, odd_dir, "sale_requests"), **plan)
    got = {(r.sale_id, r.batch_id): r.units_taken for r in p.allocations.collect()}
    assert got == _brute_force(odd_dir)


def test_laws_hold(spark, small_dir):
    from lotwise.sources.ledger import read_ledger

    p = post_sales(read_ledger(spark, small_dir), read_table(spark, small_dir, "sale_requests"))
    alloc = p.allocations.toPandas()
    sales = p.sales.toPandas().set_index("id")
    taken = alloc.groupby("sale_id").units_taken.sum()
    assert (taken == sales.quantity_sold.loc[taken.index]).all()
    assert set(taken.index) == set(sales.index)
    after = inv.lot_stock_after(p.ledger.purchase_batches, p.allocations).toPandas()
    assert (after[after.remaining_qty >= 0].remaining_qty_after >= 0).all()
    adm = p.admission.toPandas().sort_values("seq")
    for _, grp in adm.groupby("product_id"):
        avail = grp.available.tolist()
        for i in range(len(avail) - 1):
            step = grp.quantity_sold.iloc[i] if grp.accepted.iloc[i] else 0
            assert avail[i + 1] == avail[i] - step


def test_busy_unknown_product_keeps_every_request(spark, small_dir):
    """Requests for an id outside the catalogue are refused, however many there are."""
    from lotwise.sources.ledger import read_ledger

    requests = read_table(spark, small_dir, "sale_requests").limit(0)
    row = dict(product_id=987654321, sale_date="2024-01-01", quantity_sold=1, sale_price_php=1.0)
    made = spark.createDataFrame([{"seq": k, **row} for k in range(9)] + [{"seq": 9, **row, "product_id": 1}], "seq long, product_id long, sale_date string, quantity_sold long, sale_price_php double")
    p = post_sales(read_ledger(spark, small_dir), requests.unionByName(made, allowMissingColumns=True), hot_threshold=2)
    decided = {r.seq: r.reason for r in p.decided.collect()}
    assert set(decided) == set(range(10))
    assert {decided[k] for k in range(9)} == {"unknown_product"}


def test_busy_products_read_each_request_a_few_times(spark):
    """The plan for busy products stores what it needs more than once."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    # Invented requests, each twice, of 1 to 5 units for a stock of 19.
    rows = [(k, 1, "2024-02-10", 1 + k % 5, 100.0, 0.0) for k in range(1, 201)]
    requests = _requests(spark, rows + rows)
    p = post_sales(_ledger(spark), requests.mapInPandas(counted, requests.schema), hot_threshold=10, rows_per_chunk=20)
    accepted = {r.seq: r.available for r in p.admission.where("accepted").collect()}
    assert accepted == {1: 19, 2: 17, 3: 14, 4: 10, 5: 5, 6: 4, 10: 2, 15: 1}
    assert sum(r.units_taken for r in p.allocations.collect()) == 19
    assert read.value <= 4 * 400


def test_stored_allocations_are_read_and_not_worked_out_again(spark, capsys):
    p = post_sales(_ledger(spark), _requests(spark))
    kept = p.with_stored_allocations()
    capsys.readouterr()
    kept.allocations.explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "Window" not in plan
    assert sorted(kept.allocations.collect()) == sorted(p.allocations.collect())
