"""Exchange-rate jobs against reference SQL, and the 60-minute rule by hand."""

import datetime as dt
import math
import random

import pytest

from lotwise.operators import rates as R
from lotwise.plans import rate_jobs as J
from lotwise.plans import rate_sql as S
from tests.compare import assert_same_rows, run_sql

CASES = [
    (J.parse_rate_quotes, S.PARSED_RATE_QUOTES_SQL, ["id"]),
    (J.latest_rate, S.LATEST_RATE_SQL, ["pair"]),
    (J.thin_rate_quotes, S.THINNED_QUOTES_SQL, ["id"]),
    (J.rate_gaps, S.RATE_GAPS_SQL, ["pair", "gap_start"]),
    (J.fill_lot_rates, S.FILLED_LOT_RATES_SQL, ["seq"]),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_rate_job_matches_reference_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir).toPandas(), run_sql(data_dir, sql), key=key)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_daily_quantiles_within_rank_tolerance(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = J.daily_rate_quantiles(spark, data_dir).toPandas()
    want = run_sql(data_dir, S.DAILY_RATE_STATS_SQL)
    assert len(got) == len(want)
    ref = {(r.pair, r.day.date()): r for r in want.itertuples()}
    for r in got.itertuples():
        w = ref[(r.pair, r.day)]
        assert r.quotes == w.quotes and r.min_rate == w.min_rate and r.max_rate == w.max_rate
        values = list(w.rates)
        n = len(values)
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= tol


def _quotes(spark, rows):
    return spark.createDataFrame(rows, "pair string, id long, fetched_at timestamp, rate double")


def test_sixty_minute_rule_worked_example(spark):
    # Quotes and lookup times made up for the test.
    day = dt.datetime(2024, 5, 1)
    q = _quotes(spark, [
        ("AUD/PHP", 1, day.replace(hour=10), 38.0),
        ("AUD/PHP", 2, day.replace(hour=10, minute=30), 38.2),
        ("AUD/PHP", 3, day.replace(hour=11), 38.4),
        ("AUD/PHP", 4, day.replace(hour=11, minute=59), 38.5),
    ])
    kept = R.thin_quotes(q)
    assert sorted(r.id for r in kept.collect()) == [1, 3]
    rows = spark.createDataFrame(
        [(k, day.replace(hour=h, minute=m)) for k, (h, m) in enumerate([(9, 0), (10, 59), (11, 59), (12, 0)])],
        "k long, ts timestamp",
    )
    got = {r.k: r for r in R.rate_as_of(rows, "ts", kept).collect()}
    assert got[0].quote_rate is None
    assert got[1].quote_rate == 38.0 and got[1].quote_age_minutes < 60
    assert got[2].quote_rate == 38.4 and got[2].quote_age_minutes < 60
    assert got[3].quote_rate == 38.4 and got[3].quote_age_minutes == 60


def test_just_under_an_hour_is_dropped_and_later_days_see_last_quote(spark):
    # Quotes made up for the test.
    t0 = dt.datetime(2024, 5, 1, 10)
    q = _quotes(spark, [
        ("AUD/PHP", 1, t0, 38.0),
        ("AUD/PHP", 2, t0 + dt.timedelta(minutes=59, seconds=59), 38.1),
        ("AUD/PHP", 3, t0 + dt.timedelta(minutes=60), 38.2),
        ("AUD/USD", 4, t0 + dt.timedelta(minutes=1), 0.66),
    ])
    kept = R.thin_quotes(q)
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4]
    later = spark.createDataFrame([(1, t0 + dt.timedelta(days=3))], "k long, ts timestamp")
    r = R.rate_as_of(later, "ts", kept.filter("pair = 'AUD/PHP'")).collect()[0]
    assert r.quote_id == 3


@pytest.mark.parametrize("ttl", [7, 60, 2000])
def test_thinning_across_days_equals_one_pass(spark, ttl):
    """Made-up quotes: busy hours, silent days and ties, for clocks shorter and longer than a day."""
    draw = random.Random(ttl)
    times = [draw.choice([0, 1, 2, 29, 30, 62]) * 86_400 + draw.choice([draw.randrange(86_400), 86_399, 0, 1800]) for _ in range(900)]
    quotes = [(draw.choice(["A/B", "A/C"]), k, t - 2 * 86_400, 1.5) for k, t in enumerate(times)]
    want, last = set(), {}
    for pair, k, t, _ in sorted(quotes, key=lambda q: (q[2], q[1])):
        if pair not in last or t - last[pair] >= ttl * 60:
            want.add(k)
            last[pair] = t
    table = spark.createDataFrame(quotes, "pair string, id long, t long, rate double").selectExpr("pair", "id", "timestamp_seconds(t) fetched_at", "rate")
    kept = R.thin_quotes(table, ttl).collect()
    assert len(kept) == len(want) and {r.id for r in kept} == want
