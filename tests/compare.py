"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "products",
    "purchase_batches",
    "sale_requests",
    "sale_changes",
    "lot_changes",
    "product_changes",
    "sheet_uploads",
    "sheet_lines",
    "rate_payloads",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _ts(v) -> pd.Timestamp:
    t = pd.Timestamp(v)
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t


def _same(a, b, rel=1e-6, abs_=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (dt.date, pd.Timestamp)) or isinstance(b, (dt.date, pd.Timestamp)):
        try:
            return _ts(a) == _ts(b)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, key: list[str] | None = None,
                     ordered: bool = False, skip: tuple[str, ...] = ()) -> None:
    """Equal columns and rows; doubles compared with a small tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = [c for c in got.columns if c not in skip]
    if not ordered:
        sort_by = key or cols
        got = got.sort_values(sort_by, na_position="first", kind="mergesort").reset_index(drop=True)
        want = want.sort_values(sort_by, na_position="first", kind="mergesort").reset_index(drop=True)
    bad = []
    for i in range(len(got)):
        for c in cols:
            if not _same(got.at[i, c], want.at[i, c]):
                bad.append((i, c, got.at[i, c], want.at[i, c]))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, bad
