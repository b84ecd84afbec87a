"""Loading landed .csv sheets and JSON Lines records.  All files are made up for these tests."""

import json

from lotwise.plans.file_jobs import RECORD_TABLES, load_record_files, load_sheet_files

HEADER = "name,category,price,,qty,sold,left,ship,,,sell,,,,,,,,rate"


def test_sheet_files(spark, tmp_path):
    row = 'Mug,"a, b",2.5,,{},1,,,,,9,,,,,,,,{}'
    sheets = {
        "plain.csv": f"{HEADER}\n{row.format(3, 38.5)}\n{row.format(0, 39)}",
        "marked.csv": f"﻿\r\n{HEADER}\r\n\r\n{row.format(3, 38.5)}\r\n{row.format(0, 39)}\r\n\r\n",
        "header.csv": HEADER + "\n\n",
        "blank.csv": " \n\n",
        "unsold.csv": f"{HEADER}\n{row.format('n/a', 'x')}",
        "notes.txt": f"{HEADER}\n{row.format(3, 38.5)}",
    }
    for name, text in sheets.items():
        (tmp_path / name).write_bytes(text.encode())
    found = {r[0]: tuple(r)[1:] for r in load_sheet_files(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert found == {
        "plain": ("loaded", 1, 1, 39.0),
        "marked": ("loaded", 1, 1, 39.0),
        "header": ("empty", 0, 0, None),
        "blank": ("empty", 0, 0, None),
        "unsold": ("no_rows", 0, 1, None),
    }
    assert spark.read.parquet(str(tmp_path / "out" / "sheet_rows.parquet")).count() == 5


def test_record_files(spark, tmp_path):
    at = "2024-03-01T10:20:30.123456Z"
    odd = ' two\nlines, "quotes"   \U0001f600\t'
    sales = [
        {"seq": 9007199254740993, "product_id": 1, "sale_price_php": 0.1, "notes": odd, "received_at": at},
        {"seq": 2, "product_id": 1, "notes": "", "received_at": at},
    ]
    for name in RECORD_TABLES:
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.json").write_text("")
    lines = [*(json.dumps(r, ensure_ascii=False) for r in sales), '{"seq":3,"product_i', "", '{"seq": "x"}', "7"]
    (tmp_path / "sale_requests" / "a.json").write_text("\n".join(lines))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in load_record_files(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert found["sale_requests", "seq"] == (2, 3, 2, 2)
    assert found["sale_requests", "product_id"] == (2, 3, 2, 1)
    assert found["sale_requests", "notes"] == (2, 3, 2, 2)
    assert found["sale_requests", "sale_date"] == (2, 3, 0, 0)
    assert found["lot_changes", "lot_id"] == (0, 0, 0, 0)
    typed = spark.read.parquet(str(tmp_path / "out" / "sale_requests.parquet")).orderBy("seq").collect()[-1]
    assert (typed.seq, typed.notes, typed.sale_price_php, typed.received_at.microsecond) == (9007199254740993, odd, 0.1, 123456)
    assert spark.read.parquet(str(tmp_path / "out" / "sale_requests_unreadable.parquet")).count() == 3
