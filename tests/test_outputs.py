"""Nested and written outputs: lot breakdown, JSON reports and quarantined records."""

import pytest

from lotwise.plans import change_jobs, ledger_jobs, ledger_sql
from lotwise.sources.tables import table_path
from tests.compare import duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_lot_breakdown_rows(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = {}
    rows = duck(data_dir).execute(f"""
        SELECT p.id, p.sku, p.name, b.id, b.purchase_date, a.remaining_qty_after,
               b.unit_price_aud * b.exchange_rate + b.shipping_aud * b.exchange_rate / b.quantity + b.customs_php / b.quantity
        FROM ({ledger_sql.LOT_STOCK_AFTER_SALES_SQL}) a JOIN purchase_batches b USING (id) JOIN products p ON p.id = b.product_id
        WHERE p.is_active AND a.remaining_qty_after > 0 ORDER BY b.purchase_date, b.id""").fetchall()
    for product, sku, name, *lot in rows:
        want.setdefault((product, sku, name), []).append(lot)
    got = ledger_jobs.lot_breakdown(spark, data_dir).collect()
    assert len(got) == len(want) > 0
    for r in got:
        lots = want[r.product_id, r.sku, r.name]
        assert r.open_lots == len(lots)
        assert [[x.id, x.purchase_date, x.remaining_qty] for x in r.lots] == [x[:3] for x in lots]
        assert [x.landed_cost_per_unit_php for x in r.lots] == pytest.approx([x[3] for x in lots])
        assert [x.remaining_value_php for x in r.lots] == pytest.approx([x[2] * x[3] for x in lots])


def test_json_report_holds_the_result(spark, small_dir, tmp_path):
    path = str(tmp_path / "valuation")
    result = ledger_jobs.inventory_valuation(spark, small_dir, report_path=path)
    written = spark.read.schema(result.schema).json(path)
    assert result.count() == written.count() > 0
    assert sorted(map(str, written.collect())) == sorted(map(str, result.collect()))


@pytest.mark.parametrize(
    "job,name",
    [
        (ledger_jobs.validate_sale_records, "sale_quarantine"),
        (change_jobs.validate_lot_records, "lot_quarantine"),
        (change_jobs.validate_product_records, "product_quarantine"),
    ],
)
def test_invalid_records_are_set_aside(spark, odd_dir, tmp_path, job, name):
    result = job(spark, odd_dir, quarantine_dir=str(tmp_path)).where("not valid")
    aside = spark.read.parquet(table_path(str(tmp_path), name))
    assert {(r.seq, r.reason) for r in aside.collect()} == {(r.seq, r.reason) for r in result.collect()} != set()


@pytest.mark.parametrize("job", [ledger_jobs.lot_list, ledger_jobs.lot_breakdown])
def test_lots_of_one_product(spark, small_dir, job):
    everything = job(spark, small_dir).collect()
    for product in (1, everything[-1].product_id):
        assert job(spark, small_dir, product_id=product).collect() == [r for r in everything if r.product_id == product]
    assert job(spark, small_dir, product_id=-5).count() == 0
