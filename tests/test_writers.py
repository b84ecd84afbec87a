"""Jobs that write a new ledger write what the matching queries report."""

import pandas as pd

import pytest

from lotwise.plans import ledger_jobs, sale_change_jobs, sheet_jobs
from tests.compare import assert_same_rows


def _read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def test_post_and_write(spark, small_dir, tmp_path):
    out = str(tmp_path / "posted")
    ledger_jobs.post_and_write(spark, small_dir, out)
    status = ledger_jobs.record_sales(spark, small_dir).toPandas()
    sales = _read(out, "sales")
    allocs = _read(out, "sale_batch_allocations")
    lots = _read(out, "purchase_batches")
    assert set(sales.id) == set(status[status.status == "accepted"].seq)
    assert len(allocs) == len(ledger_jobs.fifo_allocation(spark, small_dir).toPandas())
    after = ledger_jobs.lot_stock_after_sales(spark, small_dir).toPandas().set_index("id")
    assert (lots.set_index("id").remaining_qty == after.remaining_qty_after.loc[lots.id].values).all()
    rejects = _read(out, "sale_rejects")
    assert len(rejects) == (status.status == "rejected").sum()


def test_apply_and_write(spark, small_dir, tmp_path):
    out = str(tmp_path / "changed")
    outcomes = sale_change_jobs.apply_and_write(spark, small_dir, out).toPandas()
    sales = _read(out, "sales")
    allocs = _read(out, "sale_batch_allocations")
    posted = ledger_jobs.sale_profit(spark, small_dir).toPandas()
    voided = set(outcomes[outcomes.status == "voided"].sale_seq)
    assert set(sales.id) == set(posted.id) - voided
    assert set(allocs.sale_id) <= set(sales.id)
    per_sale = allocs.groupby("sale_id").units_taken.sum()
    assert (per_sale == sales.set_index("id").quantity_sold.loc[per_sale.index]).all()
    lots = _read(out, "purchase_batches")
    assert (lots[lots.id.isin(allocs.batch_id)].remaining_qty >= 0).all()


def test_import_and_write(spark, small_dir, tmp_path):
    out = str(tmp_path / "imported")
    counts = sheet_jobs.import_and_write(spark, small_dir, out).toPandas()
    products = _read(out, "products")
    lots = _read(out, "purchase_batches")
    sales = _read(out, "sales")
    allocs = _read(out, "sale_batch_allocations")
    before = {t: len(_read(small_dir, t)) for t in ("products", "purchase_batches")}
    assert len(products) == before["products"] + counts.products.sum()
    assert len(lots) == before["purchase_batches"] + counts.batches.sum()
    assert len(sales) == counts.sales.sum() == len(allocs)
    assert products.id.is_unique and lots.id.is_unique and sales.id.is_unique
    assert set(lots.product_id) <= set(products.id) | set(_read(small_dir, "purchase_batches").product_id)
    assert len(_read(out, "import_warnings")) > 0


@pytest.fixture(scope="module")
def posted(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("ledger") / "posted")
    ledger_jobs.post_and_write(spark, small_dir, out)
    return out


@pytest.mark.parametrize("job", ["sale_profit", "pnl_summary", "pnl_summary_fanout", "profit_by_product", "avg_revenue_per_sale", "sales_totals"])
@pytest.mark.parametrize("dates", [{}, {"start": "2024-03-05", "end": "2024-06-30"}], ids=["all", "range"])
def test_reports_on_a_posted_ledger(spark, small_dir, posted, job, dates):
    report = getattr(ledger_jobs, job)
    assert_same_rows(report(spark, posted, **dates).toPandas(), report(spark, small_dir, **dates).toPandas())


@pytest.mark.parametrize("job", ["profit_by_category", "monthly_pnl", "dashboard_kpis"])
def test_overviews_of_a_posted_ledger(spark, small_dir, posted, job):
    report = getattr(ledger_jobs, job)
    assert_same_rows(report(spark, posted).toPandas(), report(spark, small_dir).toPandas())


def test_date_range_reaches_the_scan_of_a_posted_ledger(spark, posted, capsys):
    ledger_jobs.pnl_summary(spark, posted, start="2024-03-05", end="2024-06-30").explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(sale_date,2024-03-05)" in plan and "LessThanOrEqual(sale_date,2024-06-30)" in plan
    assert "SortMergeJoin" not in plan and "Python" not in plan and "InPandas" not in plan
