"""Reference SQL (DuckDB dialect) for the change-record jobs that are set-based."""

from __future__ import annotations

from lotwise.plans.ledger_sql import _POSTING

_WS = r"[\s\p{Z}\x{FEFF}]"

VALIDATED_LOT_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM lot_changes),
c AS (
    SELECT *,
        CASE
            WHEN op IN ('add', 'update') THEN CASE
                WHEN product_id IS NULL OR product_id = 0 OR purchase_date IS NULL OR purchase_date = ''
                     OR quantity IS NULL OR quantity = 0 OR unit_price_aud IS NULL OR unit_price_aud = 0
                     OR exchange_rate IS NULL OR exchange_rate = 0 THEN 'missing_field'
                WHEN quantity < 0 THEN 'bad_quantity'
                WHEN NOT regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     OR try_strptime(purchase_date, '%Y-%m-%d') IS NULL THEN 'bad_date'
            END
            WHEN op = 'delete' THEN NULL
            ELSE 'bad_op'
        END AS reason
    FROM r
)
SELECT seq, op, lot_id, reason IS NULL AS valid, reason, product_id,
       CASE WHEN reason IS NULL THEN try_strptime(purchase_date, '%Y-%m-%d')::DATE END AS purchase_date,
       quantity, unit_price_aud, exchange_rate,
       coalesce(shipping_aud, 0.0) AS shipping_aud, coalesce(customs_php, 0.0) AS customs_php
FROM c"""

LOCKED_LOTS_SQL = _POSTING + """,
rec AS (SELECT DISTINCT ON (seq) * FROM lot_changes WHERE op IN ('update', 'delete')),
n AS (SELECT batch_id, count(*) AS k FROM alloc GROUP BY batch_id)
SELECT rec.seq, rec.op, rec.lot_id,
       rec.lot_id IN (SELECT id FROM purchase_batches) AS "exists",
       coalesce(n.k, 0) > 0 AS locked, coalesce(n.k, 0)::BIGINT AS allocations
FROM rec LEFT JOIN n ON n.batch_id = rec.lot_id"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
    SELECT 'products' AS table_name, 'duplicate_id' AS rule, id AS row_id FROM products
    WHERE id IN (SELECT id FROM products GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'products', 'duplicate_sku', id FROM products
    WHERE sku IN (SELECT sku FROM products GROUP BY sku HAVING count(*) > 1)
    UNION ALL
    SELECT 'products', 'null_required', id FROM products
    WHERE id IS NULL OR sku IS NULL OR name IS NULL OR unit IS NULL OR is_active IS NULL
       OR created_at IS NULL OR updated_at IS NULL
    UNION ALL
    SELECT 'purchase_batches', 'duplicate_id', id FROM purchase_batches
    WHERE id IN (SELECT id FROM purchase_batches GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'purchase_batches', 'null_required', id FROM purchase_batches
    WHERE id IS NULL OR product_id IS NULL OR purchase_date IS NULL OR quantity IS NULL
       OR remaining_qty IS NULL OR unit_price_aud IS NULL OR exchange_rate IS NULL
       OR shipping_aud IS NULL OR customs_php IS NULL OR created_at IS NULL OR updated_at IS NULL
    UNION ALL
    SELECT 'purchase_batches', 'nonpositive_quantity', id FROM purchase_batches WHERE quantity <= 0
    UNION ALL
    SELECT 'purchase_batches', 'orphan_product', id FROM purchase_batches b
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = b.product_id)
)"""

UNKNOWN_CHANGE_TARGETS_SQL = """
SELECT seq, 'sale' AS kind, sale_seq AS target_id FROM (SELECT DISTINCT ON (seq) * FROM sale_changes) c
WHERE NOT EXISTS (SELECT 1 FROM sale_requests r WHERE r.seq = c.sale_seq)
UNION ALL
SELECT seq, 'lot', lot_id FROM (SELECT DISTINCT ON (seq) * FROM lot_changes) c
WHERE op IN ('update', 'delete')
  AND NOT EXISTS (SELECT 1 FROM purchase_batches b WHERE b.id = c.lot_id)
  AND NOT EXISTS (SELECT 1 FROM lot_changes a WHERE a.op = 'add' AND a.lot_id = c.lot_id)
UNION ALL
SELECT seq, 'product', product_id FROM (SELECT DISTINCT ON (seq) * FROM product_changes) c
WHERE op IN ('update', 'archive')
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id)"""


def _repeats(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, sum(n)::BIGINT AS rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, (sum(n) - count(*))::BIGINT AS extra_rows
FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key})"""


REPEATED_RECORDS_SQL = "\nUNION ALL\n".join(
    _repeats(t, k)
    for t, k in (
        ("sale_requests", "seq"),
        ("sale_changes", "seq"),
        ("lot_changes", "seq"),
        ("product_changes", "seq"),
        ("rate_payloads", "id"),
    )
)

AVAILABILITY_CHECK_SQL = _POSTING + """,
e AS (SELECT DISTINCT ON (seq) * FROM sale_changes WHERE op = 'edit' AND product_id IS NOT NULL),
open_units AS (SELECT product_id, sum(remaining_after) AS u FROM after WHERE remaining_after > 0 GROUP BY product_id),
x AS (
    SELECT e.seq, e.sale_seq, e.product_id, e.quantity_sold,
           (coalesce(o.u, 0) + CASE WHEN s.product_id = e.product_id THEN s.quantity_sold ELSE 0 END)::BIGINT
               AS available
    FROM e LEFT JOIN open_units o ON o.product_id = e.product_id
    LEFT JOIN posted s ON s.id = e.sale_seq
)
SELECT seq, sale_seq, product_id, quantity_sold, available,
       quantity_sold IS NOT NULL AND available >= quantity_sold AS enough
FROM x"""

ARCHIVE_OUTCOMES_SQL = """
WITH a AS (
    SELECT seq, product_id,
           row_number() OVER (PARTITION BY product_id ORDER BY seq) AS rn
    FROM product_changes WHERE op = 'archive'
)
SELECT seq, product_id,
       CASE WHEN rn = 1 AND product_id IN (SELECT id FROM products WHERE is_active) THEN 'archived'
            ELSE 'rejected' END AS status,
       CASE WHEN rn = 1 AND product_id IN (SELECT id FROM products WHERE is_active) THEN NULL
            ELSE 'not_found' END AS reason
FROM a"""
