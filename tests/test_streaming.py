"""Streaming jobs equal their batch counterparts, across splits and restarts."""

import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest

from lotwise.operators import posting
from lotwise.plans import closing_jobs as C
from lotwise.plans import ledger_jobs as L
from lotwise.plans import rate_jobs as R
from lotwise.plans import sheet_jobs as SJ
from lotwise.plans import stream_jobs as S
from lotwise.session import stored
from lotwise.streaming import sales
from lotwise.streaming.sales import posted
from tests.compare import assert_same_rows

STATIC = ("products", "purchase_batches", "sheet_uploads", "sheet_lines", "rate_payloads", "sale_requests")


def _staged(src_dir, dst_dir, table, parts, order=None, first=None, landing="forward", moving=()):
    """Copy the tables to ``dst_dir``, splitting ``table`` into part files.

    ``landing`` sets the files' times: later parts later (forward), earlier
    (reversed), or all at once (equal); streams take files by time.

    ``order`` sorts rows before splitting (descending fetch time makes
    quotes arrive after later-fetched ones); ``first`` keeps only that many
    parts for now, so a later call can add the rest.
    """
    os.makedirs(dst_dir, exist_ok=True)
    for t in STATIC:
        if t not in (table, *moving) and not os.path.exists(os.path.join(dst_dir, f"{t}.parquet")):
            shutil.copy(os.path.join(src_dir, f"{t}.parquet"), os.path.join(dst_dir, f"{t}.parquet"))
    table_data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    if order is not None:
        table_data = table_data.sort_by([(order[0], "ascending" if order[1] else "descending")])
    folder = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table_data.num_rows // parts)
    for i in range(first or parts):
        chunk = table_data.slice(i * size, size)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        at = 1_700_000_000 + 60 * {"forward": i, "reversed": parts - i, "equal": 0}[landing]
        os.utime(path, (at, at))
    return dst_dir


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_validation_equals_batch(spark, request, tmp_path, which):
    src = request.getfixturevalue(which)
    data = _staged(src, str(tmp_path / "data"), "sale_requests", 3)
    got = S.stream_sale_validation(spark, data, str(tmp_path / "work"), max_files_per_trigger=1).toPandas()
    want = L.validate_sale_records(spark, src).toPandas()
    assert_same_rows(got, want, key=["seq"])


@pytest.mark.parametrize(("which", "landing"), [("small_dir", "forward"), ("odd_dir", "reversed"), ("small_dir", "equal")])
def test_stream_posting_equals_batch_across_restart(spark, request, tmp_path, which, landing):
    src = request.getfixturevalue(which)
    data = str(tmp_path / "data")
    work = str(tmp_path / "work")
    # Four files in seq order, which land in one order or another; stop after two, resume.
    order = ("seq", landing == "forward")
    _staged(src, data, "sale_requests", 4, order=order, first=2, landing=landing)
    S.stream_record_sales(spark, data, work, max_files_per_trigger=1).count()
    _staged(src, data, "sale_requests", 4, order=order, landing=landing)
    got = S.stream_record_sales(spark, data, work, max_files_per_trigger=1).toPandas()
    want = L.posting(spark, src)
    assert_same_rows(got, want.status.toPandas(), key=["seq"])
    sinks = {k: os.path.join(work, "sinks", k) for k in ("status", "allocations")}
    allocations = posted(spark, sinks, "allocations").toPandas()
    assert_same_rows(allocations, want.allocations.select(*allocations.columns).toPandas(), key=["sale_id", "batch_id"])


def test_stream_totals_equal_batch(spark, small_dir, tmp_path):
    data = _staged(small_dir, str(tmp_path / "data"), "sale_requests", 3, order=("seq", False))
    got = S.stream_product_totals(spark, data, str(tmp_path / "work"), max_files_per_trigger=1).toPandas()
    profit = L.sale_profit(spark, small_dir).toPandas()
    after = L.lot_stock_after_sales(spark, small_dir).toPandas()
    sums = profit.groupby("product_id").agg(
        units_sold=("quantity_sold", "sum"), revenue=("revenue", "sum"), cogs=("cogs", "sum"),
        delivery_costs=("delivery_cost_php", "sum"),
    )
    stock = after[after.remaining_qty > 0].groupby("product_id").remaining_qty_after.sum().rename("stock_on_hand")
    ids = sorted(set(after.product_id) | set(profit.product_id))
    want = pd.DataFrame({"product_id": ids}).set_index("product_id").join(stock).join(sums).fillna(0).reset_index()
    want["net_profit"] = want.revenue - want.cogs - want.delivery_costs
    want = want[["product_id", "stock_on_hand", "units_sold", "revenue", "cogs", "delivery_costs", "net_profit"]]
    want = want.astype({"stock_on_hand": "int64", "units_sold": "int64"})
    assert_same_rows(got, want, key=["product_id"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_rates_equal_batch_with_late_quotes(spark, request, tmp_path, which):
    src = request.getfixturevalue(which)
    # Newest quotes first: every later file holds quotes fetched earlier.
    data = _staged(src, str(tmp_path / "data"), "rate_payloads", 3, order=("fetched_at", False))
    got = S.stream_rates(spark, data, str(tmp_path / "work"), max_files_per_trigger=1).toPandas()
    want = R.thin_rate_quotes(spark, src).toPandas()
    assert_same_rows(got, want, key=["id"])


@pytest.mark.parametrize(("which", "landing"), [("small_dir", "forward"), ("odd_dir", "reversed"), ("small_dir", "equal")])
def test_stream_sheet_import_equals_batch(spark, request, tmp_path, which, landing):
    """Forms and lines land in parts of their own, with a restart in between."""
    src = request.getfixturevalue(which)
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    for first in (1, None):
        for table, order in (("sheet_uploads", "uploaded_at"), ("sheet_lines", "line_no")):
            _staged(src, data, table, 2, order=(order, landing == "forward"), first=first, landing=landing, moving=("sheet_uploads", "sheet_lines"))
        got = S.stream_sheet_import(spark, data, work, max_files_per_trigger=1).toPandas()
    want = SJ.import_sheets(spark, src).toPandas()
    assert_same_rows(got, want, key=["sheet_id"])


@pytest.mark.parametrize(("which", "landing"), [("small_dir", "forward"), ("odd_dir", "reversed"), ("small_dir", "equal")])
def test_stream_change_log_equals_replay(spark, request, tmp_path, which, landing):
    """Lot, sale and change records land in parts of their own, with a restart in between."""
    src = request.getfixturevalue(which)
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    for first in (1, None):
        for table in ("lot_changes", "sale_requests", "sale_changes"):
            _staged(src, data, table, 3, order=("seq", landing == "forward"), first=first, landing=landing, moving=("sale_requests",))
        got = S.stream_change_log(spark, data, work, max_files_per_trigger=1).toPandas()
    assert_same_rows(got, C.replay_change_log(spark, src).toPandas(), key=["table_name", "seq"])
    books = S.stream_closing_books(spark, data, work).toPandas().set_index("product_id")
    want = C.closing_books(spark, src).toPandas().set_index("product_id")
    figures = [c for c in want.columns if c not in ("sku", "name", "is_active")]
    assert_same_rows(books[figures].reset_index(), want[figures].reset_index(), key=["product_id"])


def test_streamed_folder_is_read_by_uri(spark, small_dir, tmp_path):
    from lotwise.sources.tables import read_table
    from lotwise.streaming.common import run_until_caught_up, stream_table

    table = read_table(spark, small_dir, "rate_payloads")
    table.repartition(3).write.parquet(str(tmp_path / "data" / "rate_payloads.parquet"))
    for folder, out in ((tmp_path / "data", "folder"), (small_dir, "file")):
        rows = stream_table(spark, f"file://{folder}", "rate_payloads")
        writer = rows.writeStream.option("checkpointLocation", str(tmp_path / out / "state")).trigger(availableNow=True)
        run_until_caught_up(writer.start(str(tmp_path / out / "rows")))
        assert spark.read.parquet(str(tmp_path / out / "rows")).count() == table.count()


def test_outputs_of_a_micro_batch_are_stored_only_in_their_sinks(spark, small_dir, monkeypatch):
    labels = []

    def noted(df, label):
        labels.append(label)
        return stored(df, label)

    for module in (posting, sales):
        monkeypatch.setattr(module, "stored", noted)
    assert S.stream_product_totals(spark, small_dir).count() > 0
    assert "posting" in labels and not {"landed", "status", "allocations"} & set(labels)
