"""Reference SQL (DuckDB dialect) for the exchange-rate jobs.

Thinning is stated as a recursive walk from one kept quote to the next,
independent of the ordered fold the Spark job uses.
"""

from __future__ import annotations

PARSED_QUOTES_CTE = """
pl AS (
    SELECT * EXCLUDE (_d) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY id) AS _d FROM rate_payloads
    ) WHERE _d = 1
),
q AS (
    SELECT id, pair, fetched_at,
           json_extract(payload, '$.rates."' || split_part(pair, '/', 2) || '"')::DOUBLE AS rate
    FROM pl
    WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND json_type(payload, '$.rates."' || split_part(pair, '/', 2) || '"')
          IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER')
)"""

THINNED_CTE = """
first_q AS (
    SELECT pair, id, fetched_at, rate FROM (
        SELECT *, row_number() OVER (PARTITION BY pair ORDER BY fetched_at, id) AS rn FROM q WHERE rate > 0
    ) WHERE rn = 1
),
kept AS (
    SELECT pair, id, fetched_at, rate FROM first_q
    UNION ALL
    SELECT n.pair, n.id, n.fetched_at, n.rate
    FROM kept k, LATERAL (
        SELECT * FROM q WHERE q.rate > 0 AND q.pair = k.pair
          AND q.fetched_at >= k.fetched_at + INTERVAL 60 MINUTE
        ORDER BY q.fetched_at, q.id LIMIT 1
    ) n
)"""

PARSED_RATE_QUOTES_SQL = "WITH " + PARSED_QUOTES_CTE + """
SELECT id, pair, fetched_at, rate FROM q WHERE rate > 0"""

LATEST_RATE_SQL = "WITH " + PARSED_QUOTES_CTE + """
SELECT pair, id, fetched_at, rate FROM (
    SELECT *, row_number() OVER (PARTITION BY pair ORDER BY fetched_at DESC, id DESC) AS rn
    FROM q WHERE rate > 0
) WHERE rn = 1"""

THINNED_QUOTES_SQL = "WITH RECURSIVE " + PARSED_QUOTES_CTE + "," + THINNED_CTE + """
SELECT pair, id, fetched_at, rate FROM kept"""

RATE_GAPS_SQL = "WITH " + PARSED_QUOTES_CTE + """
SELECT pair, prev AS gap_start, fetched_at AS gap_end,
       (epoch_us(fetched_at) - epoch_us(prev)) / 60000000.0 AS gap_minutes
FROM (
    SELECT pair, fetched_at, lag(fetched_at) OVER (PARTITION BY pair ORDER BY fetched_at, id) AS prev
    FROM q WHERE rate > 0
) WHERE epoch_us(fetched_at) - epoch_us(prev) >= 3600000000"""

DAILY_RATE_STATS_SQL = "WITH " + PARSED_QUOTES_CTE + """
SELECT pair, timezone('UTC', fetched_at)::DATE AS day, count(*) AS quotes,
       list_sort(list(rate)) AS rates, min(rate) AS min_rate, max(rate) AS max_rate
FROM q WHERE rate > 0 GROUP BY 1, 2"""

FILLED_LOT_RATES_SQL = "WITH RECURSIVE " + PARSED_QUOTES_CTE.replace(
    "FROM pl\n", "FROM pl\n"
) + "," + THINNED_CTE + """,
adds AS (
    SELECT DISTINCT ON (seq) seq, lot_id, exchange_rate, received_at FROM lot_changes WHERE op = 'add'
),
php AS (SELECT * FROM kept WHERE pair = 'AUD/PHP'),
pick AS (
    SELECT a.seq, a.lot_id, a.exchange_rate, a.received_at, p.id AS qid, p.rate AS qrate,
           p.fetched_at AS qts,
           row_number() OVER (PARTITION BY a.seq ORDER BY p.fetched_at DESC, p.id DESC) AS rn
    FROM adds a LEFT JOIN php p ON p.fetched_at <= a.received_at
)
SELECT seq, lot_id,
       CASE WHEN exchange_rate IS NOT NULL AND exchange_rate <> 0 THEN exchange_rate ELSE qrate END AS rate,
       CASE WHEN exchange_rate IS NOT NULL AND exchange_rate <> 0 THEN 'explicit'
            WHEN qid IS NULL THEN NULL
            WHEN epoch_us(received_at) - epoch_us(qts) < 3600000000 THEN 'cache'
            ELSE 'fallback' END AS source,
       CASE WHEN exchange_rate IS NOT NULL AND exchange_rate <> 0 THEN NULL ELSE qid END AS quote_id
FROM pick WHERE rn = 1"""
