"""Physical-plan checks: no all-pairs joins, no row-at-a-time Python, pruned scans."""

import contextlib
import inspect
import io
import re

import pytest

from lotwise.plans import change_jobs, closing_jobs, ledger_jobs, rate_jobs, sale_change_jobs, sheet_jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
WRITERS = {"post_and_write", "apply_and_write", "import_and_write", "posting", "sheet_import"}


def _jobs():
    for module in (ledger_jobs, rate_jobs, change_jobs, closing_jobs, sheet_jobs, sale_change_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in WRITERS:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_optional:
                yield f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn


JOBS = sorted(_jobs())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_all_pairs_join_or_row_python(spark, small_dir, name, job):
    plan = _plan(job(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_scans_read_only_needed_columns(spark, small_dir):
    plan = _formatted(ledger_jobs.lot_landed_cost(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("notes" not in s and "created_at" not in s for s in schemas)


def test_date_filter_reaches_the_sale_scan_after_posting(spark, small_dir):
    plan = _plan(ledger_jobs.pnl_summary(spark, small_dir, start="2024-06-01", end="2024-06-30"))
    assert "2024-06-01" in plan or "19875" in plan
