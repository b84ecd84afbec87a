"""Replaying all change records, against a loop that applies one record after the other."""

import datetime as dt
import sys
from bisect import bisect_left
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwise.operators import closing, replay
from lotwise.operators.replay import K_EVENT, K_LOT, K_PRODUCT, replay_changes
from lotwise.operators.validate import validate_lots, validate_sales
from lotwise.plans import closing_jobs, ledger_jobs, rate_jobs
from lotwise.session import stored
from lotwise.sources.tables import read_table
from tests.test_catalogue_order import expected as catalogue_outcomes

TABLES = ("products", "purchase_batches", "lot_changes", "sale_requests", "sale_changes")


def cost(lot, rate=None):
    rate = rate or lot["exchange_rate"]
    return lot["unit_price_aud"] * rate + lot["shipping_aud"] * rate / lot["quantity"] + lot["customs_php"] / lot["quantity"]


class Simulation:
    """The books as plain dictionaries; every record looks through all lots of its product."""

    def __init__(self, spark, data_dir):
        t = {n: read_table(spark, data_dir, n) for n in TABLES}
        self.known = {r.id for r in t["products"].collect()}
        self.lots = {r.id: r.asDict() | {"locks": 0} for r in t["purchase_batches"].collect()}
        self.by_product = defaultdict(set)
        for lot in self.lots.values():
            self.by_product[lot["product_id"]].add(lot["id"])
        self.opening, self.lot_units, self.sales, self.outcomes = self.stock(), defaultdict(int), {}, {}
        changes = t["sale_changes"].dropDuplicates(["seq"]).select("seq", "op", "sale_seq")
        records = [("lot", r.asDict()) for r in validate_lots(t["lot_changes"]).collect()]
        records += [("sale", r.asDict() | {"op": "request", "sale_seq": r.seq}) for r in validate_sales(t["sale_requests"]).collect()]
        records += [("sale", r.asDict()) for r in validate_sales(t["sale_changes"].drop("op", "sale_seq")).join(changes, "seq").collect()]
        self.card, self.months = {}, defaultdict(lambda: defaultdict(float))
        for kind, r in sorted(records, key=lambda x: x[1]["seq"]):
            old = self.lots.get(r["lot_id"]) if kind == "lot" else self.sales.get(r["sale_seq"])
            named = None if r["op"] in ("void", "delete") else r["product_id"]
            concerned = {named, old and old["product_id"]} - {None}
            before = {k: self.shelf(k) for k in concerned}
            takings = old if kind == "sale" else None
            reason = self.lot(r) if kind == "lot" else self.sale(r)
            self.outcomes[r["seq"]] = reason
            if reason is None:
                self.note(kind, r, before, takings)

    def shelf(self, product):
        lots = [x for k in self.by_product[product] if (x := self.lots[k])["remaining_qty"] > 0]
        return sum(x["remaining_qty"] for x in lots), sum(x["remaining_qty"] * cost(x) for x in lots)

    def note(self, kind, r, before, old):
        month = self.months[r["received_at"].date().replace(day=1)]
        for product, (units, value) in before.items():
            now = self.shelf(product)
            self.card[product, r["seq"]] = ("sale" if r["op"] == "request" else r["op"], now[0] - units, *now)
            month["purchases_php" if kind == "lot" else "stock_sold"] += now[1] - value
        for sign, sale in ((-1, old), (1, self.sales.get(r["sale_seq"]) if kind == "sale" else None)):
            if sale:
                month["revenue"] += sign * sale["quantity_sold"] * sale["sale_price_php"]
                month["delivery_costs"] += sign * sale["delivery_cost_php"]

    def stock(self):
        open_units = defaultdict(int)
        for lot in self.lots.values():
            open_units[lot["product_id"]] += max(lot["remaining_qty"], 0)
        return open_units

    def lot(self, r):
        old = self.lots.get(r["lot_id"])
        if r["op"] != "add" and r["reason"] != "bad_op" and (old is None or old["locks"]):
            return "locked" if old else "not_found"
        if r["reason"] or r["op"] != "delete" and r["product_id"] not in self.known:
            return r["reason"] or "unknown_product"
        if r["op"] == "add" and old:
            return "lot_exists"
        if old:
            self.by_product[old["product_id"]].remove(old["id"])
            self.lot_units[old["product_id"]] -= max(old["remaining_qty"], 0)
            del self.lots[old["id"]]
        if r["op"] != "delete":
            created = old["created_at"] if old else r["received_at"]
            self.lots[r["lot_id"]] = r | {"id": r["lot_id"], "remaining_qty": r["quantity"], "locks": 0, "created_at": created, "updated_at": r["received_at"]}
            self.by_product[r["product_id"]].add(r["lot_id"])
            self.lot_units[r["product_id"]] += r["quantity"]
        return None

    def move(self, taken, sign, at=None):
        for lot_id, units in taken:
            self.lots[lot_id]["remaining_qty"] += sign * units
            self.lots[lot_id]["locks"] -= sign
            self.lots[lot_id]["updated_at"] = at or self.lots[lot_id]["updated_at"]

    def sale(self, r):
        old = self.sales.get(r["sale_seq"])
        if r["op"] not in ("request", "void", "edit"):
            return "bad_op"
        if r["op"] != "request" and old is None:
            return "not_found"
        if r["op"] == "void":
            self.move(old["taken"], 1, r["received_at"])
            del self.sales[r["sale_seq"]]
            return None
        if r["reason"] or r["product_id"] not in self.known:
            return r["reason"] or "unknown_product"
        if old:
            self.move(old["taken"], 1)
        lots = [x for k in self.by_product[r["product_id"]] if (x := self.lots[k])["remaining_qty"] > 0]
        if sum(x["remaining_qty"] for x in lots) < r["quantity_sold"]:
            if old:
                self.move(old["taken"], -1)
            return "insufficient_stock"
        taken, needed = [], r["quantity_sold"]
        for lot in sorted(lots, key=lambda x: (x["purchase_date"], x["id"])):
            if needed:
                taken.append((lot["id"], min(needed, lot["remaining_qty"])))
                needed -= taken[-1][1]
        if old:
            self.move(old["taken"], 0, r["received_at"])
        self.move(taken, -1, r["received_at"])
        cogs = sum(units * cost(self.lots[k]) for k, units in taken)
        self.sales[r["sale_seq"]] = r | {"taken": taken, "cogs": cogs}
        return None


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def simulated(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, Simulation(spark, data_dir)


def test_ledger_equals_the_simulation(spark, simulated, tmp_path):
    data_dir, want = simulated
    report = {r.product_id: r for r in closing_jobs.closing_books(spark, data_dir, str(tmp_path / "out")).collect()}
    written = {n: read_table(spark, str(tmp_path / "out"), n).collect() for n in ("purchase_batches", "sales", "sale_batch_allocations")}

    fields = ("product_id", "purchase_date", "quantity", "remaining_qty", "unit_price_aud", "exchange_rate", "shipping_aud", "customs_php", "notes", "created_at", "updated_at")
    assert {r.id: tuple(r[c] for c in fields) for r in written["purchase_batches"]} == {k: tuple(x[c] for c in fields) for k, x in want.lots.items()}
    fields = ("product_id", "sale_date", "quantity_sold", "sale_price_php", "delivery_cost_php", "notes")
    assert {r.id: tuple(r[c] for c in fields) for r in written["sales"]} == {k: tuple(x[c] for c in fields) for k, x in want.sales.items()}
    taken = sorted((r.sale_id, r.batch_id, r.units_taken) for r in written["sale_batch_allocations"])
    assert taken == sorted((k, *x) for k, sale in want.sales.items() for x in sale["taken"])

    closing, units, cogs, revenue = want.stock(), defaultdict(int), defaultdict(float), defaultdict(float)
    for sale in want.sales.values():
        units[sale["product_id"]] += sale["quantity_sold"]
        cogs[sale["product_id"]] += sale["cogs"]
        revenue[sale["product_id"]] += sale["quantity_sold"] * sale["sale_price_php"]
    assert set(report) == want.known
    for k, r in report.items():
        assert (r.opening_units, r.lot_units, r.units_sold, r.closing_units) == (want.opening[k], want.lot_units[k], units[k], closing[k])
        assert r.opening_units + r.lot_units - r.units_sold == r.closing_units
        assert (r.cogs, r.revenue) == pytest.approx((cogs[k], revenue[k]))
        assert r.net_profit == pytest.approx(revenue[k] - cogs[k] - r.delivery_costs, abs=1e-6)

    products = read_table(spark, data_dir, "products")
    now = {r.id: (r.sku, r.name, r.is_active) for r in products.collect()}
    changes = read_table(spark, data_dir, "product_changes")
    named = {r.seq: r.product_id for r in changes.where("op <> 'add'").collect()}
    for seq, (status, _, sku, name, *_, active) in sorted(catalogue_outcomes(products, changes).items()):
        if status == "applied" and seq in named:
            now[named[seq]] = (sku, name, active)
    assert {k: (r.sku, r.name, r.is_active) for k, r in report.items()} == now


def test_outcomes_equal_the_simulation(spark, simulated):
    data_dir, want = simulated
    rows = closing_jobs.replay_change_log(spark, data_dir).collect()
    assert len(rows) == len(want.outcomes) and {r.seq: r.reason for r in rows} == want.outcomes
    assert all((r.status == "rejected") == (r.reason is not None) for r in rows)


def test_cover_and_restock_margin(spark, simulated):
    data_dir, want = simulated
    archived = {r.product_id for r in read_table(spark, data_dir, "product_changes").where("op = 'archive'").collect()}
    active = {r.id for r in read_table(spark, data_dir, "products").where("is_active").collect()} - archived
    day, stock, sold = dt.date(2024, 6, 30), want.stock(), defaultdict(int)
    for sale in want.sales.values():
        if day - dt.timedelta(30) < sale["sale_date"] <= day:
            sold[sale["product_id"]] += sale["quantity_sold"]
    rows = closing_jobs.days_of_cover(spark, data_dir, days=30, as_of="2024-06-30").collect()
    assert {r.product_id: r[1:] for r in rows} == {k: (stock[k], sold[k], stock[k] * 30 / sold[k] if sold[k] else None) for k in active}

    rate, latest, last = rate_jobs.latest_rate(spark, data_dir).where("pair = 'AUD/PHP'").first().rate, {}, {}
    for lot in sorted(want.lots.values(), key=lambda x: (x["purchase_date"], x["id"])):
        latest[lot["product_id"]] = lot
    for sale_id, sale in sorted(want.sales.items(), key=lambda x: (x[1]["sale_date"], x[0])):
        last[sale["product_id"]] = sale["sale_price_php"]
    rows = closing_jobs.restock_margin(spark, data_dir).collect()
    assert {r.product_id: r.lot_id for r in rows} == {k: x["id"] for k, x in latest.items() if k in active}
    for r in rows:
        again = cost(latest[r.product_id], rate)
        assert r.restock_cost_php == pytest.approx(again) and r.last_price_php == last.get(r.product_id)
        if r.last_price_php is None:
            assert r.restock_profit_php is None and r.restock_margin_pct is None
        else:
            assert r.restock_margin_pct == pytest.approx((r.last_price_php - again) / r.last_price_php * 100 if r.last_price_php > 0 else 0)


def test_stock_card_shows_every_movement(spark, simulated):
    data_dir, want = simulated
    rows = closing_jobs.stock_card(spark, data_dir).collect()
    assert len(rows) == len(want.card)
    for r in rows:
        op, change, units, value = want.card[r.product_id, r.seq]
        assert (r.op, r.units_change, r.units_after) == (op, change, units)
        assert r.value_after_php == pytest.approx(value, abs=1e-5) and (units or r.value_after_php == 0)


def test_stock_card_in_many_chunks(spark, small_dir):
    replay = replay_changes(*(read_table(spark, small_dir, n) for n in TABLES), movements=True)
    whole, chunked = (closing.stock_card(replay.lots_before, replay.movements, n).drop("value_after_php") for n in (10**6, 50))
    assert sorted(whole.collect()) == sorted(chunked.collect())


def test_months_lead_from_opening_to_closing_value(spark, simulated):
    data_dir, want = simulated
    rows = sorted(closing_jobs.month_end_close(spark, data_dir).collect())
    assert set(want.months) <= {r.month for r in rows}
    for r, following in zip(rows, [*rows[1:], None]):
        month = want.months[r.month]
        assert (r.purchases_php, r.cogs) == pytest.approx((month["purchases_php"], -month["stock_sold"]), abs=1e-4)
        assert (r.revenue, r.delivery_costs) == pytest.approx((month["revenue"], month["delivery_costs"]), abs=1e-4)
        assert r.net_profit == pytest.approx(r.revenue - r.cogs - r.delivery_costs, abs=1e-4)
        assert r.opening_value_php + r.purchases_php - r.cogs == pytest.approx(r.closing_value_php)
        assert following is None or following.opening_value_php == pytest.approx(r.closing_value_php)
    assert rows[-1].closing_value_php == pytest.approx(sum(want.shelf(k)[1] for k in list(want.by_product)))


def test_currency_gain_of_each_month(spark, simulated):
    data_dir, want = simulated
    quotes = sorted((q.fetched_at, q.id, q.rate) for q in rate_jobs.parse_rate_quotes(spark, data_dir).where("pair = 'AUD/PHP'").collect())
    times, months = [q[0] for q in quotes], defaultdict(lambda: [0, 0, 0.0, 0.0])
    for sale in want.sales.values():
        found = bisect_left(times, dt.datetime.combine(sale["sale_date"], dt.time()) + dt.timedelta(1))
        month = months[sale["sale_date"].replace(day=1)]
        month[0] += sale["quantity_sold"]
        month[1] += 0 if found else sale["quantity_sold"]
        month[2] += sale["quantity_sold"] * sale["sale_price_php"] - sale["cogs"] - sale["delivery_cost_php"]
        month[3] += sum(n * (cost(want.lots[k], quotes[found - 1][2]) - cost(want.lots[k])) for k, n in sale["taken"]) if found else 0
    rows = closing_jobs.currency_effect(spark, data_dir).collect()
    assert {r.month for r in rows} == set(months)
    for r in rows:
        assert r[1:5] == pytest.approx(tuple(months[r.month]), abs=1e-4)
        assert r.trading_profit_php + r.currency_gain_php == pytest.approx(r.net_profit, abs=1e-6)


def test_requests_alone_replay_as_posting(spark, odd_dir):
    products, lots, lot_changes, requests, sale_changes = (read_table(spark, odd_dir, n) for n in TABLES)
    out = replay_changes(products, lots, lot_changes.limit(0), requests, sale_changes.limit(0)).outcomes.toPandas().set_index("seq")
    want = ledger_jobs.record_sales(spark, odd_dir).toPandas().set_index("seq")
    assert len(out) == len(want)
    assert (out.status.loc[want.index] == want.status).all()
    assert (out.reason.loc[want.index].fillna("") == want.reason.fillna("")).all()
    assert ((out.cogs.loc[want.index] - want.cogs).abs() < 1e-6).all()


def test_books_without_change_records(spark, small_dir, tmp_path):
    for name in ("products", "purchase_batches"):
        read_table(spark, small_dir, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = closing_jobs.closing_books(spark, str(tmp_path)).collect()
    assert rows and all(r.opening_units == r.closing_units and r.lot_units == r.units_sold == r.net_profit == 0 for r in rows)
    assert all(r.units_sold == 0 and r.days_left is None for r in closing_jobs.days_of_cover(spark, str(tmp_path)).collect())
    assert all(r.lot_id and r.restock_cost_php is None for r in closing_jobs.restock_margin(spark, str(tmp_path)).collect())
    for job in (closing_jobs.stock_card, closing_jobs.month_end_close, closing_jobs.currency_effect):
        assert job(spark, str(tmp_path)).isEmpty()


def test_gathered_requests_replay_as_single_ones(spark, odd_dir):
    """With stock that runs out, refused requests, and changes of lots and sales in between."""
    products, lots, *changes = (read_table(spark, odd_dir, n) for n in TABLES)
    scarce = lots.withColumn("remaining_qty", F.col("remaining_qty") % 7)
    for opening in (lots, scarce):
        rows = stored(replay.rows_in_order(products, replay.opening_lots(opening), None, *changes), "rows")
        exact = [c for c in replay.REPLAYED.names if c != "cogs"]
        one, many = (replay.fold_rows(rows, True, large_group=n, requests_per_row=40).select(*exact, F.round("cogs", 4)) for n in (10**9, 0))
        assert "insufficient_stock" in {r.reason for r in one.select("reason").distinct().collect()}
        assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_a_large_group_hands_on_runs_of_requests():
    """The fold of a group goes through its records in order, so requests are not to pass through it one by one."""
    n = 1000
    requests = pd.DataFrame({"comp": 1, "product_id": 1, "part": 0, "seq": range(n), "at": 5, "qty": 1})
    gathered = pd.concat(replay._gather(iter([requests])))
    blank = dict.fromkeys(replay._COLS, -1) | dict(comp=1, product_id=1, source=None, op=None, cost=2.0, vreason=None, named=False, requests=None)
    run = blank | dict(kind=K_EVENT, source="sale_requests", op=replay.MANY_REQUESTS, requests=gathered["requests"].iloc[0])
    start = [blank | {"kind": K_PRODUCT}, blank | {"kind": K_LOT, "target": 7, "qty": n, "locks": 0}]
    rows = pd.concat(replay._fold_to_runs(iter([pd.DataFrame([*start, run])]), False))
    assert len(gathered) == 1 and rows.groupby("row").size().to_dict() == {"run": 1, "lot": 1}
    assert rows.set_index("row").loc["lot", ["units", "locks"]].tolist() == [0, n]
    settled = pd.concat(replay._settle_runs(iter([rows[rows["row"] == "run"]]), False))
    assert settled.groupby("row").size().to_dict() == {"outcome": n, "sale": n, "allocation": n}


def test_a_request_takes_few_steps():
    """Requests are most of all records, and a group of linked products is worked through in order."""
    n = 1000
    blank = dict(comp=1, kind=K_EVENT, seq=-1, source=None, op=None, target=-1, product_id=1, day=0, qty=1, cost=2.0, vreason=None, named=False, at=5, lot=-1, created=-1, locks=0)
    start = [blank | {"kind": K_PRODUCT}, blank | {"kind": K_LOT, "target": 7, "qty": n}]
    requests = [blank | {"seq": i, "target": i, "source": "sale_requests", "op": "request"} for i in range(n)]
    steps = 0

    def count(frame, event, _):
        nonlocal steps
        steps += event == "call" and frame.f_code.co_filename == replay.__file__

    before = sys.getprofile()
    sys.setprofile(count)
    try:
        rows = pd.concat(replay._replay_fold(iter([pd.DataFrame(start + requests)])))
    finally:
        sys.setprofile(before)
    assert rows.groupby("row").size().to_dict() == {"outcome": n, "sale": n, "allocation": n, "lot": 1}
    assert steps < 3 * n
