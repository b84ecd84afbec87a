"""Tables that grow with the books do not pass through the driver as broadcasts."""

import datetime as dt

from pyspark.sql import functions as F

from lotwise.operators import sale_changes
from lotwise.operators.prefix import chunked_running_sum
from lotwise.operators.ranges import bucket_width, overlap_join
from lotwise.operators.replay import REPLAYED, Replay, opening_lots, rows_in_order
from lotwise.operators.sale_changes import apply_sale_changes
from lotwise.sources.ledger import empty_table
from lotwise.streaming.changes import _allocations

T0 = dt.datetime(2024, 1, 1)


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_requests_are_not_broadcast_to_find_the_sale_of_a_change(spark, capsys):
    tables = {name: empty_table(spark, name) for name in ("products", "purchase_batches", "lot_changes", "sale_requests", "sale_changes")}
    products, lots, lot_changes, requests, changes = tables.values()
    rows = rows_in_order(products, opening_lots(lots), None, lot_changes, requests, changes)
    plan = _plan(rows.where("source = 'sale_changes'"), capsys)
    assert "SortMergeJoin [sale_seq" in plan and "BroadcastHashJoin [sale_seq" not in plan


def test_standing_sales_are_not_broadcast_to_find_their_allocations(spark, capsys):
    rows = spark.createDataFrame([(1, 0), (2, 0)], "target_id long, batch int")
    found = _allocations(rows, rows.where("target_id = 1"))
    assert "BroadcastHashJoin" not in _plan(found, capsys)
    assert [r.target_id for r in found.collect()] == [1]


def test_posted_sales_are_not_broadcast_and_allocations_are_read_once(spark, capsys, monkeypatch):
    plans = {}

    def noted(df, label, store=sale_changes.stored):
        plans[label] = _plan(df, capsys)
        return store(df, label)

    monkeypatch.setattr(sale_changes, "stored", noted)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    # An invented sale of 2 units that is voided.
    sales = spark.createDataFrame([(1, 1, dt.date(2024, 1, 2), 2, 10.0, 0.0, None, T0)], empty_table(spark, "sales").schema)
    taken = "sale_id long, batch_id long, product_id long, units_taken long, landed_cost_per_unit_php double"
    allocations = spark.createDataFrame([(1, 7, 1, 2, 3.0)], taken).drop("product_id")
    lots = spark.createDataFrame(
        [(7, 1, dt.date(2024, 1, 1), 5, 3, 1.0, 3.0, 0.0, 0.0, None, T0, T0)], empty_table(spark, "purchase_batches").schema
    )
    change = spark.createDataFrame([{"seq": 2, "op": "void", "sale_seq": 1}], "seq long, op string, sale_seq long")
    changes = empty_table(spark, "sale_changes").unionByName(change, allowMissingColumns=True)
    counted_rows = allocations.mapInPandas(counted, allocations.schema)
    result = apply_sale_changes(empty_table(spark, "products"), lots, sales, counted_rows, changes)
    outcomes = sale_changes.void_outcomes(result).collect()
    assert [(r.status, r.units_returned, r.cogs_reversed) for r in outcomes] == [("voided", 2, 6.0)]
    assert read.value == 1
    assert "BroadcastHashJoin [sale_seq" not in plans["sale-changes"]


def test_offsets_of_running_sums_are_not_broadcast(spark, capsys):
    rows = spark.range(3).selectExpr("id div 2 as product", "id % 2 as chunk", "id as seq", "5 + id as units")
    summed = chunked_running_sum(rows, "product", "chunk", ["seq"], "units", "so_far")
    assert "BroadcastHashJoin" not in _plan(summed, capsys)
    assert sorted((r.seq, r.so_far) for r in summed.collect()) == [(0, 5), (1, 11), (2, 7)]


def test_lots_are_not_broadcast_to_find_those_that_a_sale_took(spark, capsys):
    sales = spark.range(2).selectExpr("id div 2 as product", "10 + id as sale", "3 * id as lo", "3 + 6 * id as hi")
    lots = spark.range(2).selectExpr("id div 2 as product", "7 + id as lot", "5 * id as lo", "5 + 4 * id as hi")
    pairs = overlap_join(sales, lots, "product", bucket_width(lots, "product"))
    plan = _plan(pairs, capsys)
    assert any("SortMergeJoin" in line and "_bucket" in line for line in plan.splitlines())
    assert sorted((r.sale, r.lot, r.overlap) for r in pairs.collect()) == [(10, 7, 3), (11, 7, 2), (11, 8, 4)]


def test_lots_and_sales_of_the_books_are_not_broadcast(spark, capsys):
    rows = spark.range(1).select(*(F.col("id").cast(f.dataType).alias(f.name) for f in REPLAYED))
    books = Replay(rows, *(empty_table(spark, name) for name in ("purchase_batches", "lot_changes", "sale_requests", "sale_changes")))
    for table in (books.lots, books.sales):
        plan = _plan(table, capsys)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
