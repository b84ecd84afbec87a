"""Change-record jobs against reference SQL or a record-by-record rendering."""

import pytest

from lotwise.plans import change_jobs as J
from lotwise.plans import change_sql as S
from tests import change_reference as R
from tests.compare import assert_same_rows, run_sql

SQL_CASES = [
    (J.validate_lot_records, S.VALIDATED_LOT_RECORDS_SQL, ["seq"]),
    (J.locked_lots, S.LOCKED_LOTS_SQL, ["seq"]),
    (J.check_constraints, S.CONSTRAINT_VIOLATIONS_SQL, ["table_name", "rule", "row_id"]),
    (J.unknown_change_targets, S.UNKNOWN_CHANGE_TARGETS_SQL, ["seq"]),
    (J.repeated_records, S.REPEATED_RECORDS_SQL, ["table_name"]),
    (J.availability_check, S.AVAILABILITY_CHECK_SQL, ["seq"]),
    (J.archive_products, S.ARCHIVE_OUTCOMES_SQL, ["seq"]),
]

PY_CASES = [
    (J.add_products, R.add_products, ["seq"]),
    (J.update_products, R.update_products, ["seq"]),
    (J.apply_lot_changes, R.apply_lot_changes, ["seq"]),
    (J.validate_product_records, R.validate_product_records, ["seq"]),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_change_job_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir).toPandas(), run_sql(data_dir, sql), key=key)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,ref,key", PY_CASES, ids=[c[0].__name__ for c in PY_CASES])
def test_change_job_matches_record_by_record(spark, request, which, job, ref, key):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir).toPandas(), ref(data_dir), key=key)


def test_update_can_take_a_sku_freed_earlier(spark):
    import datetime as dt

    from lotwise.operators import catalogue as C

    # Two products and five update records, made up for the test.
    t = dt.datetime(2024, 1, 1)
    products = spark.createDataFrame(
        [(1, "A", "One", None, None, "piece", True, t, t), (2, "B", "Two", None, None, "piece", True, t, t)],
        "id long, sku string, name string, category string, description string, unit string, is_active boolean, "
        "created_at timestamp, updated_at timestamp",
    )
    changes = spark.createDataFrame(
        [
            (10, "update", 2, "A", "Two", None, None, None, t),  # A still belongs to 1
            (11, "update", 1, "C", "One", None, None, None, t),  # frees A
            (12, "update", 2, "A", "Two", "Cat", None, "box", t),  # now succeeds
            (13, "update", 1, "  ", "One", None, None, None, t),  # blank SKU
            (14, "update", 9, "Z", "Nine", None, None, None, t),  # no such product
        ],
        "seq long, op string, product_id long, sku string, name string, category string, description string, "
        "unit string, received_at timestamp",
    )
    got = {r.seq: r for r in C.apply_updates(products, changes).collect()}
    assert (got[10].status, got[10].reason, got[10].sku) == ("rejected", "sku_exists", "B")
    assert (got[11].status, got[11].sku) == ("updated", "C")
    assert (got[12].status, got[12].sku, got[12].category, got[12].unit) == ("updated", "A", "Cat", "box")
    assert (got[13].reason, got[13].sku) == ("missing_field", "C")
    assert (got[14].reason, got[14].sku) == ("not_found", None)


def test_catalogue_and_lot_writers(spark, small_dir, tmp_path):
    import pandas as pd

    out = str(tmp_path / "catalogue")
    outcomes = J.apply_catalogue_and_write(spark, small_dir, out).toPandas()
    products = pd.read_parquet(f"{out}/products.parquet")
    before = pd.read_parquet(f"{small_dir}/products.parquet")
    added = (outcomes.op == "add") & (outcomes.status == "added")
    assert len(products) == len(before) + added.sum()
    assert products.id.is_unique and products.sku.notna().all()
    archived = outcomes[(outcomes.op == "archive") & (outcomes.status == "archived")].product_id
    assert not products.set_index("id").loc[archived.tolist()].is_active.any()

    out = str(tmp_path / "lots")
    lot_outcomes = J.apply_lot_changes_and_write(spark, small_dir, out).toPandas()
    lots = pd.read_parquet(f"{out}/purchase_batches.parquet")
    assert lots.id.is_unique
    final = lot_outcomes.sort_values("seq").drop_duplicates("lot_id", keep="last").set_index("lot_id")
    present = set(lots.id)
    for lot_id, row in final.iterrows():
        if row.remaining_qty is not None and not pd.isna(row.remaining_qty):
            assert lot_id in present
            assert lots.set_index("id").loc[lot_id].remaining_qty == row.remaining_qty
        else:
            assert lot_id not in present
