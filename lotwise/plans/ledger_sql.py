"""Reference SQL (DuckDB dialect) for the ledger jobs.

These statements restate what each job in ``ledger_jobs`` returns, over the
raw tables registered as views under their own names.  They use a
different algorithm from the Spark plans -- a recursive fold for admission
and an interval-overlap join for allocation, where the jobs use a streaming
fold and a boundary sweep -- so agreement between the two is evidence that
both are right.  They are meant for small test tables: the overlap join is
quadratic per product.
"""

from __future__ import annotations

# Distinct requests, typed and checked; reason is the first failing rule.
VALIDATED_SALES_CTE = """
req AS (
    SELECT * EXCLUDE (_d) FROM (
        SELECT *, row_number() OVER (PARTITION BY seq ORDER BY seq) AS _d FROM sale_requests
    ) WHERE _d = 1
),
v AS (
    SELECT
        seq, product_id, quantity_sold, sale_price_php,
        coalesce(delivery_cost_php, 0.0) AS delivery_cost_php,
        CASE WHEN notes = '' THEN NULL ELSE notes END AS notes,
        received_at,
        CASE
            WHEN product_id IS NULL OR product_id = 0 OR sale_date IS NULL OR sale_date = ''
                 OR quantity_sold IS NULL OR quantity_sold = 0
                 OR sale_price_php IS NULL OR sale_price_php = 0 THEN 'missing_field'
            WHEN quantity_sold < 0 THEN 'bad_quantity'
            WHEN NOT regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 OR try_strptime(sale_date, '%Y-%m-%d') IS NULL
                 OR strftime(try_strptime(sale_date, '%Y-%m-%d'), '%Y-%m-%d') <> sale_date
                 THEN 'bad_date'
        END AS reason,
        sale_date AS raw_date
    FROM req
)"""

# Per product, requests in seq order against open stock, as a recursive fold.
ADMISSION_CTE = """
cand AS MATERIALIZED (
    SELECT seq, product_id, quantity_sold,
           row_number() OVER (PARTITION BY product_id ORDER BY seq) AS rn
    FROM v WHERE reason IS NULL AND product_id IN (SELECT id FROM products)
),
stock AS (
    SELECT product_id, sum(remaining_qty) AS units
    FROM purchase_batches WHERE remaining_qty > 0 GROUP BY product_id
),
adm AS (
    SELECT c.product_id, c.rn, c.seq, c.quantity_sold,
           coalesce(s.units, 0)::BIGINT AS available,
           c.quantity_sold <= coalesce(s.units, 0) AS accepted
    FROM cand c LEFT JOIN stock s USING (product_id) WHERE c.rn = 1
    UNION ALL
    SELECT c.product_id, c.rn, c.seq, c.quantity_sold,
           (a.available - CASE WHEN a.accepted THEN a.quantity_sold ELSE 0 END)::BIGINT,
           c.quantity_sold <= a.available - CASE WHEN a.accepted THEN a.quantity_sold ELSE 0 END
    FROM adm a JOIN cand c ON c.product_id = a.product_id AND c.rn = a.rn + 1
)"""

# Allocation as the overlap of intervals on each product's unit line.
ALLOCATION_CTE = """
acc AS (
    SELECT product_id, seq, quantity_sold,
           sum(quantity_sold) OVER (PARTITION BY product_id ORDER BY seq) AS hi
    FROM adm WHERE accepted
),
lotline AS (
    SELECT id, product_id, remaining_qty,
           unit_price_aud * exchange_rate + shipping_aud * exchange_rate / quantity
               + customs_php / quantity AS cost,
           sum(remaining_qty) OVER (PARTITION BY product_id ORDER BY purchase_date, id) AS hi
    FROM purchase_batches WHERE remaining_qty > 0
),
alloc AS (
    SELECT a.seq AS sale_id, l.id AS batch_id, a.product_id,
           (least(a.hi, l.hi) - greatest(a.hi - a.quantity_sold, l.hi - l.remaining_qty))::BIGINT
               AS units_taken,
           l.cost AS landed_cost_per_unit_php
    FROM acc a JOIN lotline l
      ON a.product_id = l.product_id
     AND a.hi - a.quantity_sold < l.hi AND l.hi - l.remaining_qty < a.hi
)"""

POSTED_CTE = """
posted AS (
    SELECT v.seq AS id, v.product_id, try_strptime(v.raw_date, '%Y-%m-%d')::DATE AS sale_date,
           v.quantity_sold, v.sale_price_php, v.delivery_cost_php, v.received_at
    FROM v JOIN adm ON adm.seq = v.seq WHERE adm.accepted
),
per_sale AS (
    SELECT sale_id, sum(units_taken * landed_cost_per_unit_php) AS cogs, count(*) AS n_alloc
    FROM alloc GROUP BY sale_id
),
profit AS (
    SELECT s.id, s.product_id, p.name AS product_name, p.sku, p.category, s.sale_date,
           s.quantity_sold, s.sale_price_php, s.delivery_cost_php, s.received_at,
           s.sale_price_php * s.quantity_sold AS revenue,
           coalesce(c.cogs, 0.0) AS cogs,
           s.sale_price_php * s.quantity_sold - coalesce(c.cogs, 0.0) AS gross_profit,
           s.sale_price_php * s.quantity_sold - coalesce(c.cogs, 0.0) - s.delivery_cost_php AS net_profit,
           greatest(coalesce(c.n_alloc, 0), 1) AS w
    FROM posted s JOIN products p ON p.id = s.product_id
    LEFT JOIN per_sale c ON c.sale_id = s.id
),
after AS (
    SELECT b.*, coalesce(t.taken, 0)::BIGINT AS units_allocated,
           (b.remaining_qty - coalesce(t.taken, 0))::BIGINT AS remaining_after,
           b.unit_price_aud * b.exchange_rate + b.shipping_aud * b.exchange_rate / b.quantity
               + b.customs_php / b.quantity AS cost
    FROM purchase_batches b
    LEFT JOIN (SELECT batch_id, sum(units_taken) AS taken FROM alloc GROUP BY batch_id) t
      ON t.batch_id = b.id
),
valuation AS (
    SELECT p.id, p.sku, p.name, p.category, p.unit,
           coalesce(o.stock, 0)::BIGINT AS stock_on_hand,
           coalesce(o.value, 0.0) AS inventory_value_php,
           CASE WHEN coalesce(o.stock, 0) > 0 THEN o.value / o.stock ELSE 0.0 END AS avg_landed_cost_php,
           CASE WHEN coalesce(o.stock, 0) = 0 THEN 'out_of_stock'
                WHEN o.stock < 5 THEN 'low' ELSE 'in_stock' END AS status,
           coalesce(o.bought, 0)::BIGINT AS total_purchased,
           coalesce(o.lots, 0)::BIGINT AS batch_count
    FROM products p
    LEFT JOIN (
        SELECT product_id, sum(remaining_after) AS stock, sum(remaining_after * cost) AS value,
               sum(quantity) AS bought, count(*) AS lots
        FROM after WHERE remaining_after > 0 GROUP BY product_id
    ) o ON o.product_id = p.id
    WHERE p.is_active
)"""


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",".join(ctes)


_POSTING = _with(VALIDATED_SALES_CTE, ADMISSION_CTE, ALLOCATION_CTE, POSTED_CTE)

VALIDATED_SALE_RECORDS_SQL = _with(VALIDATED_SALES_CTE) + """
SELECT seq, reason IS NULL AS valid, reason, product_id,
       CASE WHEN reason IS NULL THEN try_strptime(raw_date, '%Y-%m-%d')::DATE END AS sale_date,
       quantity_sold, sale_price_php, delivery_cost_php, notes
FROM v"""

SALE_DECISIONS_SQL = _POSTING + """
SELECT v.seq,
       CASE WHEN adm.accepted THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN v.reason IS NOT NULL THEN v.reason
            WHEN adm.seq IS NULL THEN 'unknown_product'
            WHEN NOT adm.accepted THEN 'insufficient_stock' END AS reason,
       CASE WHEN adm.accepted = false THEN adm.available END AS available,
       coalesce(ps.n_alloc, 0)::BIGINT AS lots_used,
       coalesce(ps.cogs, 0.0) AS cogs
FROM v LEFT JOIN adm ON adm.seq = v.seq
LEFT JOIN per_sale ps ON ps.sale_id = v.seq"""

SALE_ADMISSION_SQL = _POSTING + """
SELECT seq, product_id, quantity_sold, accepted, available FROM adm"""

FIFO_ALLOCATIONS_SQL = _POSTING + """
SELECT sale_id, batch_id, product_id, units_taken, landed_cost_per_unit_php FROM alloc"""

REJECTED_DEMAND_SQL = _POSTING + """
SELECT product_id, count(*) AS rejected_requests, sum(quantity_sold) AS rejected_units,
       sum(quantity_sold - available) AS units_short
FROM adm WHERE NOT accepted GROUP BY product_id"""

LOT_LANDED_COST_SQL = """
SELECT id, product_id,
       unit_price_aud * exchange_rate + shipping_aud * exchange_rate / quantity + customs_php / quantity
           AS landed_cost_per_unit_php,
       (unit_price_aud * exchange_rate + shipping_aud * exchange_rate / quantity + customs_php / quantity)
           * quantity AS total_landed_cost_php,
       remaining_qty * (unit_price_aud * exchange_rate + shipping_aud * exchange_rate / quantity
           + customs_php / quantity) AS remaining_value_php
FROM purchase_batches"""

LOT_STOCK_AFTER_SALES_SQL = _POSTING + """
SELECT id, product_id, remaining_qty, units_allocated, remaining_after AS remaining_qty_after,
       units_allocated > 0 AS changed
FROM after"""

LOT_STATUS_SQL = _POSTING + """
SELECT id, quantity, remaining_after AS remaining_qty_after,
       CASE WHEN remaining_after = 0 THEN 'Depleted'
            WHEN remaining_after < quantity THEN 'Partial' ELSE 'Full' END AS status
FROM after"""

LOT_RECONCILIATION_SQL = _POSTING + """
SELECT id, quantity, units_allocated AS allocated, remaining_after,
       quantity - remaining_after - units_allocated AS imbalance,
       quantity - remaining_after - units_allocated = 0 AS balanced
FROM after"""

COST_CONSERVATION_SQL = _POSTING + """
SELECT product_id,
       coalesce(sum(CASE WHEN remaining_qty > 0 THEN remaining_qty * cost END), 0.0) AS opening_value,
       coalesce(sum(units_allocated * cost), 0.0) AS cogs,
       coalesce(sum(CASE WHEN remaining_qty > 0 THEN remaining_after * cost END), 0.0) AS closing_value,
       coalesce(sum(CASE WHEN remaining_qty > 0 THEN remaining_qty * cost END), 0.0)
         - coalesce(sum(units_allocated * cost), 0.0)
         - coalesce(sum(CASE WHEN remaining_qty > 0 THEN remaining_after * cost END), 0.0) AS difference
FROM after GROUP BY product_id"""

LOT_LIST_SQL = _POSTING + """
SELECT a.id, a.product_id, p.name AS product_name, p.sku, a.purchase_date, a.quantity,
       a.remaining_after AS remaining_qty, a.cost AS landed_cost_per_unit_php,
       a.cost * a.quantity AS total_landed_cost_php
FROM after a JOIN products p ON p.id = a.product_id
ORDER BY a.purchase_date DESC, a.id DESC"""

INVENTORY_VALUATION_SQL = _POSTING + """
SELECT id, sku, name, category, unit, stock_on_hand, inventory_value_php, avg_landed_cost_php, status
FROM valuation ORDER BY name, id"""

PRODUCT_STOCK_SQL = _POSTING + """
SELECT id, sku, name, stock_on_hand, total_purchased, batch_count FROM valuation ORDER BY name, id"""

STOCK_ALERTS_SQL = _POSTING + """
SELECT id, sku, name, stock_on_hand,
       CASE WHEN stock_on_hand = 0 THEN 'out_of_stock' ELSE 'low_stock' END AS alert
FROM valuation WHERE stock_on_hand < 5
ORDER BY stock_on_hand > 0, name, id"""

INVENTORY_SNAPSHOT_SQL = _POSTING + """
SELECT id, name, stock_on_hand, inventory_value_php, status FROM valuation ORDER BY name, id LIMIT 6"""

INVENTORY_TOTAL_SQL = _POSTING + """
SELECT coalesce(sum(inventory_value_php), 0.0) AS inventory_value_php, count(*) AS active_products,
       coalesce(sum(stock_on_hand), 0)::BIGINT AS units_on_hand
FROM valuation"""

SALE_PROFIT_SQL = _POSTING + """
SELECT id, product_id, product_name, sku, sale_date, quantity_sold, sale_price_php, delivery_cost_php,
       revenue, cogs, gross_profit, net_profit
FROM profit ORDER BY sale_date DESC, id DESC"""


def _pnl_sql(weight: str) -> str:
    return _POSTING + f"""
SELECT count(*) AS total_sales,
       coalesce(sum(quantity_sold * {weight}), 0)::BIGINT AS total_units_sold,
       coalesce(sum(revenue * {weight}), 0.0) AS total_revenue,
       coalesce(sum(cogs), 0.0) AS total_cogs,
       coalesce(sum(revenue * {weight}), 0.0) - coalesce(sum(cogs), 0.0) AS gross_profit,
       coalesce(sum(delivery_cost_php * {weight}), 0.0) AS total_delivery_costs,
       coalesce(sum(revenue * {weight}), 0.0) - coalesce(sum(cogs), 0.0)
           - coalesce(sum(delivery_cost_php * {weight}), 0.0) AS net_profit,
       CASE WHEN coalesce(sum(revenue * {weight}), 0.0) > 0
            THEN (sum(revenue * {weight}) - sum(cogs)) / sum(revenue * {weight}) * 100 ELSE 0.0 END
           AS gross_margin_pct,
       CASE WHEN coalesce(sum(revenue * {weight}), 0.0) > 0
            THEN (sum(revenue * {weight}) - sum(cogs) - sum(delivery_cost_php * {weight}))
                 / sum(revenue * {weight}) * 100 ELSE 0.0 END AS net_margin_pct,
       NULL::DATE AS from_date, NULL::DATE AS to_date
FROM profit"""


def _by_product_sql(weight: str) -> str:
    return _POSTING + f"""
SELECT product_id, any_value(sku) AS sku, any_value(product_name) AS product_name,
       count(*) AS sales_count,
       sum(quantity_sold * {weight})::BIGINT AS units_sold,
       sum(revenue * {weight}) AS revenue, sum(cogs) AS cogs,
       sum(revenue * {weight}) - sum(cogs) AS gross_profit,
       sum(delivery_cost_php * {weight}) AS delivery_costs,
       sum(revenue * {weight}) - sum(cogs) - sum(delivery_cost_php * {weight}) AS net_profit,
       CASE WHEN sum(revenue * {weight}) > 0
            THEN (sum(revenue * {weight}) - sum(cogs)) / sum(revenue * {weight}) * 100 ELSE 0.0 END
           AS gross_margin_pct,
       CASE WHEN sum(revenue * {weight}) > 0
            THEN (sum(revenue * {weight}) - sum(cogs) - sum(delivery_cost_php * {weight}))
                 / sum(revenue * {weight}) * 100 ELSE 0.0 END AS net_margin_pct
FROM profit GROUP BY product_id
ORDER BY net_profit DESC, product_id"""


PNL_SUMMARY_SQL = _pnl_sql("1")
PNL_SUMMARY_FANOUT_SQL = _pnl_sql("w")
PROFIT_BY_PRODUCT_SQL = _by_product_sql("1")
PROFIT_BY_PRODUCT_FANOUT_SQL = _by_product_sql("w")

MONTHLY_PNL_SQL = _POSTING + """
SELECT date_trunc('month', sale_date)::DATE AS month, count(*) AS total_sales,
       sum(quantity_sold)::BIGINT AS total_units_sold, sum(revenue) AS total_revenue,
       sum(cogs) AS total_cogs, sum(revenue) - sum(cogs) AS gross_profit,
       sum(delivery_cost_php) AS total_delivery_costs,
       sum(revenue) - sum(cogs) - sum(delivery_cost_php) AS net_profit,
       CASE WHEN sum(revenue) > 0
            THEN (sum(revenue) - sum(cogs) - sum(delivery_cost_php)) / sum(revenue) * 100 ELSE 0.0 END
           AS net_margin_pct
FROM profit GROUP BY 1 ORDER BY 1"""

PROFIT_BY_CATEGORY_SQL = _POSTING + """
SELECT category, count(*) AS sales_count, sum(quantity_sold)::BIGINT AS units_sold,
       sum(revenue) AS revenue, sum(cogs) AS cogs, sum(net_profit) AS net_profit,
       CASE WHEN sum(revenue) > 0 THEN sum(net_profit) / sum(revenue) * 100 ELSE 0.0 END AS net_margin_pct
FROM profit GROUP BY category"""

SALES_TOTALS_SQL = _POSTING + """
SELECT count(*) AS sales, coalesce(sum(revenue), 0.0) AS revenue,
       coalesce(sum(net_profit), 0.0) AS net_profit,
       CASE WHEN coalesce(sum(revenue), 0.0) > 0 THEN sum(net_profit) / sum(revenue) * 100 ELSE 0.0 END
           AS net_margin_pct
FROM profit"""

RECENT_SALES_SQL = _POSTING + """
SELECT id, product_name, sale_date, quantity_sold, revenue, net_profit
FROM profit ORDER BY sale_date DESC, id DESC LIMIT 5"""

AVG_REVENUE_PER_SALE_SQL = _POSTING + """
SELECT count(*) AS total_sales, coalesce(sum(revenue), 0.0) AS total_revenue,
       CASE WHEN count(*) > 0 THEN coalesce(sum(revenue), 0.0) / count(*) END AS avg_revenue
FROM profit"""

DASHBOARD_KPIS_SQL = _POSTING + """
SELECT coalesce(sum(revenue), 0.0) AS total_revenue, coalesce(sum(net_profit), 0.0) AS net_profit,
       CASE WHEN coalesce(sum(revenue), 0.0) > 0 THEN sum(net_profit) / sum(revenue) * 100 ELSE 0.0 END
           AS net_margin_pct,
       count(*) AS total_sales, coalesce(sum(quantity_sold), 0)::BIGINT AS total_units,
       (SELECT coalesce(sum(inventory_value_php), 0.0) FROM valuation) AS inventory_value_php,
       (SELECT count(*) FROM valuation) AS active_products
FROM profit"""

DAILY_PRODUCTS_SOLD_SQL = _POSTING + """
SELECT sale_date, count(*) AS sales, count(DISTINCT product_id) AS approx_products
FROM profit GROUP BY sale_date"""

BACKDATED_SALES_SQL = _POSTING + """
SELECT (timezone('UTC', received_at)::DATE - sale_date)::BIGINT AS lag_days,
       count(*) AS sales, sum(revenue) AS revenue
FROM profit GROUP BY 1"""

SALE_QUOTE_SQL = _with(VALIDATED_SALES_CTE) + """
SELECT seq,
       CASE WHEN coalesce(quantity_sold, 0) <> 0 AND coalesce(sale_price_php, 0) <> 0
            THEN quantity_sold * sale_price_php END AS revenue,
       CASE WHEN coalesce(quantity_sold, 0) <> 0 AND coalesce(sale_price_php, 0) <> 0
            THEN quantity_sold * sale_price_php - delivery_cost_php END AS net_after_delivery
FROM v"""

STOCK_AGING_SQL = _POSTING + """,
as_of_day AS (SELECT max(purchase_date) AS d FROM purchase_batches),
aged AS (
    SELECT a.product_id, a.remaining_after, a.cost,
           CASE WHEN date_diff('day', a.purchase_date, as_of_day.d) <= 30 THEN '0-30'
                WHEN date_diff('day', a.purchase_date, as_of_day.d) <= 90 THEN '31-90'
                WHEN date_diff('day', a.purchase_date, as_of_day.d) <= 180 THEN '91-180'
                WHEN date_diff('day', a.purchase_date, as_of_day.d) <= 365 THEN '181-365'
                ELSE 'over-365' END AS age_band
    FROM after a, as_of_day WHERE a.remaining_after > 0
)
SELECT product_id, age_band, count(*) AS open_lots, sum(remaining_after)::BIGINT AS units,
       sum(remaining_after * cost) AS value_php
FROM aged GROUP BY product_id, age_band"""
