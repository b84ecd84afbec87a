"""Sheet import jobs against a plain-Python rendering of the same rules."""

import datetime as dt
from functools import lru_cache

import pytest

from lotwise.operators import sheets as SH
from lotwise.plans import sheet_jobs as J
from tests import sheet_reference
from tests.compare import assert_same_rows

CASES = [
    (J.parse_sheet_lines, "parsed", ["sheet_id", "row_no"]),
    (J.normalize_sheet_rows, "rows", ["sheet_id", "row_no"]),
    (J.import_warnings, "warnings", ["sheet_id", "row_no", "kind"]),
    (J.detect_sheet_rate, "detected", ["sheet_id"]),
    (J.assign_sheet_skus, "skus", ["sheet_id", "row_no"]),
    (J.validate_import, "checks", ["sheet_id"]),
    (J.fill_sheet_rates, "filled", ["sheet_id", "row_no"]),
    (J.import_preview, "preview", ["sheet_id"]),
    (J.resolve_sheet_products, "resolved", ["sheet_id", "row_no"]),
    (J.opening_lots_from_sheets, "lots", ["sheet_id", "row_no"]),
    (J.historical_sales_from_sheets, "sales", ["sheet_id", "row_no"]),
    (J.import_sheets, "counts", ["sheet_id"]),
]


@lru_cache(maxsize=None)
def reference(data_dir):
    return sheet_reference.run(data_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,part,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_sheet_job_matches_reference(spark, request, which, job, part, key):
    data_dir = request.getfixturevalue(which)
    got = job(spark, data_dir).toPandas()
    assert_same_rows(got, reference(data_dir)[part], key=key)


# The sheet below is made up for the test: it exercises quoting, blank
# lines, repeated names, numeric prefixes and a rate taken from a row that
# is itself skipped for quantity.
WORKED_SHEET = [
    'Products,Category,Price,RRP,Stock,Sold,Remaining,Shipping,c8,c9,Selling,c11,c12,c13,c14,c15,c16,c17,Rate',
    'Runner Shoe,Footwear,20,,10,4,6,50,,,1500,,,,,,,,38',
    '"Bag, ""Canvas""",Bags,10,,8,3,,,,,450,,,,,,,,',
    '',
    'Runner Shoe,Footwear,22,,5.9,0,5,,,,,,,,,,,,39',
    'Ghost,,5,,0,,,,,,,,,,,,,,40',
    ',,,,,,,,,,,,,,,,,,99',
    'Gift Box,,"1,200.50",,2,1,,,,,$300,,,,,,,,',
]


def _worked(spark, catalogue_rows=()):
    lines = spark.createDataFrame(
        [("s1", i + 1, text) for i, text in enumerate(WORKED_SHEET)], "sheet_id string, line_no long, line string"
    )
    uploads = spark.createDataFrame(
        [("s1", dt.datetime(2024, 3, 1), "stock.csv", "2024-02-01", "2024-02-20", None)],
        "sheet_id string, uploaded_at timestamp, file_name string, purchase_date string, sale_date string, default_rate double",
    )
    catalogue = spark.createDataFrame(
        list(catalogue_rows),
        "id long, sku string, name string, category string, description string, unit string, is_active boolean, "
        "created_at timestamp, updated_at timestamp",
    )
    return J.SheetImport(lines=lines, uploads=uploads, catalogue=catalogue)


def test_worked_sheet(spark):
    imp = _worked(spark)
    det = imp.rows.transform(SH.detect_rate).collect()[0]
    assert det.detected_rate == 40.0
    warn = {(r.row_no, r.kind) for r in SH.import_warnings(imp.rows).collect()}
    assert warn == {(5, "skipped_quantity"), (4, "leftover_text"), (7, "leftover_text")}
    res = {r.row_no: r for r in imp.resolved.collect()}
    assert {k: (v.sku, v.matched_by) for k, v in res.items()} == {
        2: ("RUNNER-SHOE", "created"),
        3: ("BAG-CANVAS", "created"),
        4: ("RUNNER-SHOE-2", "name"),
        7: ("GIFT-BOX", "created"),
    }
    lots = {r.row_no: r for r in imp.lots.collect()}
    assert (lots[2].quantity, lots[2].remaining_qty, lots[2].exchange_rate) == (10, 6, 38.0)
    assert (lots[3].remaining_qty, lots[3].exchange_rate) == (5, 40.0)
    assert (lots[4].quantity, lots[4].exchange_rate) == (5, 39.0)
    assert (lots[7].unit_price_aud, lots[7].remaining_qty) == (1.0, 1)
    sales = {r.row_no: r for r in imp.sales.collect()}
    assert set(sales) == {2, 3}
    assert sales[2].landed_cost_per_unit_php == pytest.approx(950.0)
    assert sales[3].landed_cost_per_unit_php == pytest.approx(400.0)
    c = imp.counts.collect()[0]
    assert (c.products, c.skipped_products, c.batches, c.sales) == (3, 1, 4, 2)
    p = SH.preview(imp.rows, imp.filled).collect()[0]
    assert (p.rows, p.rows_with_sales, p.units_sold) == (4, 3, 8)


@pytest.mark.parametrize(
    "names,expected",
    [
        (["A", "A", "A 2"], ["A", "A-2", "A-2-2"]),
        (["A 2", "A", "A"], ["A-2", "A", "A-3"]),
        (["T-Shirt (XL)"], ["TSHIRT-XL"]),
        (["Extra Long Product Name Here"] * 2, ["EXTRA-LONG-PRODUCT-N", "EXTRA-LONG-PRODUCT-N-2"]),
        (["???", "???"], ["", "-2"]),
        (["straße"], ["STRASSE"]),
    ],
)
def test_sku_generation(spark, names, expected):
    rows = spark.createDataFrame(
        [("s", i + 2, n, "kept") for i, n in enumerate(names)], "sheet_id string, row_no long, name string, status string"
    )
    got = [r.sku for r in SH.assign_skus(rows).orderBy("row_no").collect()]
    assert got == expected


def test_catalogue_sku_beats_name(spark):
    now = dt.datetime(2024, 1, 1)
    imp = _worked(spark, [
        (7, "BAG-CANVAS", "Something Else", None, None, "piece", False, now, now),
        (3, "X-1", "Runner Shoe", None, None, "piece", True, now, now),
        (9, "X-2", "Runner Shoe", None, None, "piece", True, now, now),
    ])
    res = {r.row_no: (r.matched_by, r.product_id) for r in imp.resolved.collect()}
    assert res[3] == ("sku", 7)
    assert res[2] == ("name", 3)
    assert res[4] == ("name", 3)


def test_rows_that_all_match_the_catalogue_create_nothing(spark):
    from lotwise.operators.sheet_import import resolve_products

    rows = "sheet_id string, row_no long, uploaded_at timestamp, sku string, name string"
    at = dt.datetime(2024, 1, 1)
    catalogue = spark.createDataFrame([(5, "A-1", "Lamp")], "id long, sku string, name string")
    got = resolve_products(spark.createDataFrame([("s", 1, at, "A-1", "x"), ("s", 2, at, "B-1", "Lamp")], rows), catalogue)
    assert [(r.row_no, r.matched_by, r.product_id) for r in got.orderBy("row_no").collect()] == [(1, "sku", 5), (2, "name", 5)]
    assert resolve_products(spark.createDataFrame([], rows), catalogue).collect() == []
