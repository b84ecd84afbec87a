"""Catalogue records of all kinds in one arrival order, against a record-by-record loop."""

from collections import Counter

import pytest

from lotwise.functions.exprs import utrim
from lotwise.operators.catalogue import FIELDS, apply_records
from lotwise.plans.change_jobs import apply_catalogue_and_write
from lotwise.sources.tables import read_table


def one_by_one(products, changes):
    """Outcomes by ``seq``: status, reason, fields and whether active."""
    now = {p["id"]: [*(p[c] for c in FIELDS), p["is_active"]] for p in products}
    added, out = [], {}
    for r in sorted({r["seq"]: r for r in changes}.values(), key=lambda r: r["seq"]):
        mine, reason = now.get(r["product_id"]), None
        new = [r["sku"] or None, r["name"] or None, r["category"] or None, r["description"] or None, r["unit"] or "piece", True]
        holders = [p for p in [*now.values(), *added] if p[0] == new[0] and (r["op"] == "add" or p is not mine)]
        if r["op"] not in ("add", "update", "archive"):
            reason = "bad_op"
        elif r["op"] != "archive" and not (new[0] and new[1]):
            reason = "missing_field"
        elif r["op"] != "add" and not (mine and mine[-1]):
            reason = "not_found"
        elif r["op"] != "archive" and holders:
            reason = "sku_exists"
        elif r["op"] == "add":
            added.append(new)
        elif r["op"] == "update":
            mine[:] = new
        else:
            mine[-1] = False
        after = (new if reason is None else None) if r["op"] == "add" else mine
        out[r["seq"]] = ("rejected" if reason else "applied", reason, *(after or [None] * 6))
    return out


def outcomes(products, changes):
    rows = apply_records(products, changes).collect()
    assert max(Counter(r.seq for r in rows).values(), default=1) == 1
    return {r.seq: (r.status, r.reason, *(r[c] for c in FIELDS), r.is_active) for r in rows}


def expected(products, changes):
    trimmed = changes.withColumns({"sku": utrim("sku"), "name": utrim("name")})
    return one_by_one([r.asDict() for r in products.collect()], [r.asDict() for r in trimmed.collect()])


@pytest.fixture
def crowded(spark, small_dir):
    """Made-up records: few products and SKUs, so that most records depend on earlier ones."""
    products = read_table(spark, small_dir, "products").where("id <= 8").selectExpr("*").withColumn("sku", utrim("sku"))
    products = products.selectExpr("id", "concat('S', id) sku", "name", "category", "description", "unit", "id <> 3 is_active", "created_at", "updated_at")
    changes = spark.range(1, 31).selectExpr(
        "id seq", "element_at(array('update', 'update', 'update', 'add', 'archive', 'x'), if(hash(id, 4) % 15 = 0, 5, if(hash(id) % 31 = 0, 6, 1 + int(abs(hash(id, 1)) % 4)))) op",
        "nullif(abs(hash(id, 2)) % 10, 0L) product_id", "concat(' S', abs(hash(id, 3)) % 14) sku", "if(id % 23 = 0, ' ', concat('n', id)) name",
        "'' category", "cast(null as string) description", "'box' unit", "timestamp_seconds(id) received_at",
    )
    return products, changes.unionByName(changes.where("seq % 5 = 0"))


def test_crowded_records(crowded):
    assert outcomes(*crowded) == expected(*crowded)


def test_odd_tables(spark, odd_dir):
    tables = read_table(spark, odd_dir, "products"), read_table(spark, odd_dir, "product_changes")
    assert outcomes(*tables) == expected(*tables)


def test_no_sku_is_written_twice(spark, crowded, tmp_path):
    for name, table in zip(("products", "product_changes"), crowded, strict=True):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    apply_catalogue_and_write(spark, str(tmp_path), str(tmp_path / "out"))
    written = read_table(spark, str(tmp_path / "out"), "products").collect()
    assert len({r.sku for r in written}) == len({r.id for r in written}) == len(written) > 8
