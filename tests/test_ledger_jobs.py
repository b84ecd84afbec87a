"""Ledger jobs against their reference SQL, on the small and the odd tables."""

import pytest

from lotwise.plans import ledger_jobs as J
from lotwise.plans import ledger_sql as S
from tests.compare import assert_same_rows, run_sql

CASES = [
    # job, reference SQL, key, ordered
    (J.validate_sale_records, S.VALIDATED_SALE_RECORDS_SQL, ["seq"], False),
    (J.sale_quote, S.SALE_QUOTE_SQL, ["seq"], False),
    (J.record_sales, S.SALE_DECISIONS_SQL, ["seq"], False),
    (J.sale_admission, S.SALE_ADMISSION_SQL, ["seq"], False),
    (J.fifo_allocation, S.FIFO_ALLOCATIONS_SQL, ["sale_id", "batch_id"], False),
    (J.rejected_demand_by_product, S.REJECTED_DEMAND_SQL, ["product_id"], False),
    (J.lot_landed_cost, S.LOT_LANDED_COST_SQL, ["id"], False),
    (J.lot_stock_after_sales, S.LOT_STOCK_AFTER_SALES_SQL, ["id"], False),
    (J.lot_status, S.LOT_STATUS_SQL, ["id"], False),
    (J.lot_reconciliation, S.LOT_RECONCILIATION_SQL, ["id"], False),
    (J.cost_conservation, S.COST_CONSERVATION_SQL, ["product_id"], False),
    (J.lot_list, S.LOT_LIST_SQL, ["id"], True),
    (J.inventory_valuation, S.INVENTORY_VALUATION_SQL, ["id"], True),
    (J.product_stock, S.PRODUCT_STOCK_SQL, ["id"], True),
    (J.stock_alerts, S.STOCK_ALERTS_SQL, ["id"], True),
    (J.inventory_snapshot, S.INVENTORY_SNAPSHOT_SQL, ["id"], True),
    (J.inventory_total, S.INVENTORY_TOTAL_SQL, None, False),
    (J.sale_profit, S.SALE_PROFIT_SQL, ["id"], True),
    (J.pnl_summary, S.PNL_SUMMARY_SQL, None, False),
    (J.pnl_summary_fanout, S.PNL_SUMMARY_FANOUT_SQL, None, False),
    (J.profit_by_product, S.PROFIT_BY_PRODUCT_SQL, ["product_id"], False),
    (J.profit_by_product_fanout, S.PROFIT_BY_PRODUCT_FANOUT_SQL, ["product_id"], False),
    (J.monthly_pnl, S.MONTHLY_PNL_SQL, ["month"], True),
    (J.profit_by_category, S.PROFIT_BY_CATEGORY_SQL, ["category"], False),
    (J.sales_totals, S.SALES_TOTALS_SQL, None, False),
    (J.recent_sales, S.RECENT_SALES_SQL, ["id"], True),
    (J.avg_revenue_per_sale, S.AVG_REVENUE_PER_SALE_SQL, None, False),
    (J.dashboard_kpis, S.DASHBOARD_KPIS_SQL, None, False),
    (J.backdated_sales, S.BACKDATED_SALES_SQL, ["lag_days"], False),
    (J.stock_aging, S.STOCK_AGING_SQL, ["product_id", "age_band"], False),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,key,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, which, job, sql, key, ordered):
    data_dir = request.getfixturevalue(which)
    got = job(spark, data_dir).toPandas()
    want = run_sql(data_dir, sql)
    assert_same_rows(got, want, key=key, ordered=ordered)


def test_daily_products_sold_within_five_percent(spark, small_dir):
    got = J.approx_daily_products_sold(spark, small_dir).toPandas().set_index("sale_date")
    want = run_sql(small_dir, S.DAILY_PRODUCTS_SOLD_SQL)
    assert len(got) == len(want)
    for _, row in want.iterrows():
        g = got.loc[row["sale_date"].date()]
        assert g["sales"] == row["sales"]
        assert abs(g["approx_products"] - row["approx_products"]) <= 0.05 * row["approx_products"]


def test_load_ledger_counts_tables(spark, small_dir):
    got = {r.table_name: r.row_count for r in J.load_ledger(spark, small_dir).collect()}
    want = run_sql(small_dir, "SELECT (SELECT count(*) FROM products) p, (SELECT count(*) FROM purchase_batches) b")
    assert got["products"] == want.p[0]
    assert got["purchase_batches"] == want.b[0]
    assert got["sales"] == got["sale_batch_allocations"] == got["exchange_rate_cache"] == 0
