"""Books closed month by month equal one replay, and a closed month is not written again."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lotwise.plans import closing_jobs
from lotwise.plans.month_store import ledger_at_month_end
from lotwise.sources.tables import read_table

RECORDS = ("product_changes", "lot_changes", "sale_requests", "sale_changes")


def _data_until(spark, source, folder, end):
    for name in ("products", "purchase_batches", *RECORDS):
        table = read_table(spark, source, name)
        kept = table.where(F.col("received_at") < F.lit(end)) if name in RECORDS else table
        kept.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _files(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(folder) for f in names}


def test_months_are_closed_once(spark, small_dir, tmp_path):
    books = str(tmp_path / "books")
    early = _data_until(spark, small_dir, str(tmp_path / "early"), "2024-03-10 00:00:00")
    later = _data_until(spark, small_dir, str(tmp_path / "later"), "2024-04-20 00:00:00")
    for data_dir, closed in ((early, 2), (later, 3)):
        before = _files(books)
        got = sorted(closing_jobs.month_end_close(spark, data_dir, books).collect())
        want = sorted(closing_jobs.month_end_close(spark, data_dir).collect())
        assert [r.month for r in got] == [r.month for r in want] and len(got) == closed + 1
        for a, b in zip(got, want):
            assert a[1:] == pytest.approx(b[1:], abs=1e-4)
        after = _files(books)
        assert before.items() <= after.items() and len(after) > len(before)

    at_end = ledger_at_month_end(spark, later, books, dt.date(2024, 3, 1))
    whole = closing_jobs.closing_books(spark, _data_until(spark, small_dir, str(tmp_path / "march"), "2024-04-01 00:00:00"), str(tmp_path / "out"))
    assert whole.count() > 0
    for name, rows in (("purchase_batches", at_end.lots), ("sale_batch_allocations", at_end.allocations)):
        want = read_table(spark, str(tmp_path / "out"), name)
        assert sorted(rows.select(want.columns).drop("notes").collect()) == sorted(want.drop("notes").collect())
    assert {r.id for r in at_end.sales.collect()} == {r.id for r in read_table(spark, str(tmp_path / "out"), "sales").collect()}
