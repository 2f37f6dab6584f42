"""DuckDB statements that state what the history-check, calendar and look-up jobs return.

Tables are registered as views under their own names.
"""

from __future__ import annotations

from tickwise.operators.features_sql import DISTINCT_ASSETS_SQL
from tickwise.sources.fixed_width_sql import LOAD_HISTORY_FILES_SQL

QUOTE_COLUMNS = (
    "date, bdi_code, ticker, company, type, market, currency, open, high, low, avg, close, "
    "best_buy, best_sell, trades, volume, turnover, isin"
)
SERIES_ORDER = ", ".join(f"{c.strip()} ASC NULLS LAST" for c in QUOTE_COLUMNS.split(","))

HISTORY_STATS_SQL = """
SELECT count(*) AS total_records, min(date) AS earliest, max(date) AS latest FROM quote_history
"""

LAST_AVAILABLE_DATE_SQL = "SELECT max(date) AS latest FROM quote_history"

HISTORY_KEY_CONFLICTS_SQL = f"""
WITH d AS (SELECT {QUOTE_COLUMNS}, count(*) AS n FROM quote_history GROUP BY ALL)
SELECT date, ticker, bdi_code, market, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM d GROUP BY date, ticker, bdi_code, market HAVING sum(n) > 1
"""

NON_EMPTY_COLUMNS_SQL = """
WITH c AS (SELECT * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM quote_history) ON COLUMNS(*)
           INTO NAME column_name VALUE "values"))
SELECT column_name, "values", "values" > 0 AS kept FROM c
"""

ONE_HOT_VOCABULARY_SQL = """
WITH v AS (
  SELECT 'type' AS column_name, type AS value FROM quote_history
  UNION ALL SELECT 'market', market FROM quote_history
  UNION ALL SELECT 'currency', currency FROM quote_history
), c AS (
  SELECT column_name, value, count(*) AS rows FROM v WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, value, column_name || '_' || value AS indicator, rows
FROM c
WHERE column_name IN (SELECT column_name FROM c GROUP BY column_name HAVING count(*) < 20)
"""

LATEST_ROW_SQL = f"""
SELECT {QUOTE_COLUMNS} FROM quote_history
WHERE ticker IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY {SERIES_ORDER.replace('ASC NULLS LAST', 'DESC NULLS FIRST')}) = 1
"""

SESSION_QUOTES_SQL = f"SELECT {QUOTE_COLUMNS} FROM quote_history WHERE date = DATE '2024-12-30'"

_CLOSED = "SELECT DISTINCT date FROM holidays WHERE scope IN ('national', 'exchange')"

SESSION_CALENDAR_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-10-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)
), flagged AS (
  SELECT day, isodow(day) <= 5 AND day NOT IN ({_CLOSED}) AS open FROM days
), prev AS (
  SELECT day, open,
         max(CASE WHEN open THEN day END) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS previous_business_day
  FROM flagged
)
SELECT * FROM prev WHERE day BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
"""

PREVIOUS_BUSINESS_DAY_SQL = f"""
WITH r AS (
  SELECT DISTINCT request_id,
         coalesce(target_date, CAST(timezone('UTC', requested_at) AS DATE)) AS target
  FROM snapshot_requests
), c AS (
  SELECT r.request_id, r.target, CAST(r.target - INTERVAL (k) DAY AS DATE) AS cand
  FROM r, range(1, 400) t(k)
)
SELECT request_id, any_value(target) AS target,
       max(cand) FILTER (WHERE isodow(cand) <= 5 AND cand NOT IN ({_CLOSED})) AS business_day
FROM c GROUP BY request_id
"""

ARCHIVE_MANIFEST_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS session_date FROM range(DATE '2025-04-01', DATE '2025-05-01', INTERVAL 1 DAY) t(d)
), s AS (
  SELECT session_date, strftime(session_date, '%d%m%Y') AS stem FROM days
  WHERE isodow(session_date) <= 5 AND session_date NOT IN ({_CLOSED})
), f AS (SELECT regexp_extract(path, '([^/]*)$', 1) AS name FROM quote_archives)
SELECT session_date, stem || '.zip' AS archive_name,
       (SELECT count(*) FROM f WHERE starts_with(f.name, s.stem)) AS archives,
       (SELECT count(*) FROM f WHERE starts_with(f.name, s.stem)) > 0 AS present
FROM s
"""

_REQ = """
SELECT request_id, upper(trim(ticker, ' ' || chr(9))) AS t, any_value(target_date) AS target_date
FROM snapshot_requests
WHERE ticker IS NOT NULL AND upper(trim(ticker, ' ' || chr(9))) <> ''
GROUP BY request_id, ticker
"""

_HIST = f"""
SELECT *, trim(ticker, ' ' || chr(9)) AS t,
       row_number() OVER (PARTITION BY trim(ticker, ' ' || chr(9)) ORDER BY {SERIES_ORDER}) AS position
FROM quote_history WHERE ticker IS NOT NULL AND date IS NOT NULL
"""

TICKER_ROWS_SQL = f"""
SELECT r.request_id, {', '.join('h.' + c.strip() for c in QUOTE_COLUMNS.split(','))}
FROM ({_REQ}) r JOIN quote_history h ON trim(h.ticker, ' ' || chr(9)) = r.t
"""

LOOKBACK_ROWS_SQL = f"""
SELECT r.request_id, {', '.join('h.' + c.strip() for c in QUOTE_COLUMNS.split(','))}
FROM ({_REQ}) r JOIN ({_HIST}) h ON h.t = r.t
WHERE r.target_date IS NOT NULL AND h.date BETWEEN r.target_date - INTERVAL 30 DAY AND r.target_date
"""

LAST_N_BEFORE_SQL = f"""
WITH b AS (
  SELECT r.request_id, h.*, row_number() OVER (PARTITION BY r.request_id ORDER BY h.position DESC) AS back
  FROM ({_REQ}) r JOIN ({_HIST}) h ON h.t = r.t
  WHERE r.target_date IS NOT NULL AND h.date < r.target_date
)
SELECT request_id, CAST(26 - back - (25 - least(25, max(back) OVER (PARTITION BY request_id))) AS INTEGER) AS rank,
       {QUOTE_COLUMNS}
FROM b WHERE back <= 25
"""

HISTORY_CONTEXT_SQL = f"""
WITH j AS (
  SELECT r.request_id, r.target_date, h.*,
         row_number() OVER (PARTITION BY r.request_id, h.date < r.target_date ORDER BY h.position DESC) AS back
  FROM ({_REQ}) r JOIN ({_HIST}) h ON h.t = r.t
  WHERE r.target_date IS NOT NULL AND h.date <= r.target_date
), c AS (
  SELECT * FROM j
  WHERE date >= target_date - INTERVAL 30 DAY OR (date < target_date AND back <= 25)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY position) AS position,
       {QUOTE_COLUMNS}
FROM c
"""

_VALID_SEARCH = """
SELECT request_id, coalesce(page, 1) AS page, coalesce(page_size, 20) AS page_size,
       CASE WHEN length(trim(search, ' ' || chr(9))) > 0 THEN upper(trim(search, ' ' || chr(9))) END AS term
FROM search_requests
WHERE coalesce(page, 1) >= 1 AND coalesce(page_size, 20) BETWEEN 1 AND 100
  AND NOT (coalesce(length(trim(search, ' ' || chr(9))), 0) BETWEEN 1 AND 2)
"""

_MATCHES = f"""
SELECT v.*, d.ticker, d.company
FROM ({_VALID_SEARCH}) v JOIN ({DISTINCT_ASSETS_SQL}) d
  ON v.term IS NULL OR contains(upper(d.ticker), v.term) OR contains(upper(d.company), v.term)
"""

SEARCH_ASSETS_SQL = f"SELECT request_id, ticker, company FROM ({_MATCHES}) WHERE term IS NOT NULL"

PAGINATION_SUMMARY_SQL = f"""
WITH n AS (SELECT request_id, count(*) AS c FROM ({_MATCHES}) GROUP BY request_id)
SELECT v.request_id, CAST(v.page AS INTEGER) AS page, CAST(v.page_size AS INTEGER) AS page_size,
       coalesce(n.c, 0) AS total_count,
       CAST(ceil(coalesce(n.c, 0) / v.page_size) AS BIGINT) AS total_pages,
       v.page < ceil(coalesce(n.c, 0) / v.page_size) AS has_next, v.page > 1 AS has_prev
FROM ({_VALID_SEARCH}) v LEFT JOIN n USING (request_id)
"""

PAGINATE_ASSETS_SQL = f"""
WITH r AS (
  SELECT request_id, coalesce(page, 1) AS page, coalesce(page_size, 20) AS page_size FROM search_requests
  WHERE coalesce(page, 1) >= 1 AND coalesce(page_size, 20) BETWEEN 1 AND 100
), d AS (SELECT ticker, company, row_number() OVER (ORDER BY ticker, company) AS rk FROM ({DISTINCT_ASSETS_SQL}))
SELECT r.request_id, CAST(d.rk - (r.page - 1) * r.page_size AS INTEGER) AS position, d.ticker, d.company
FROM r JOIN d ON d.rk BETWEEN (r.page - 1) * r.page_size + 1 AND r.page * r.page_size
"""

_KEY_MATCH = " AND ".join(
    f"w.{c} IS NOT DISTINCT FROM h.{c}" for c in ("date", "ticker", "bdi_code", "market")
)


def _upsert(batch_sql: str, order: str) -> str:
    return f"""
WITH b AS ({batch_sql}),
w AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY date, ticker, bdi_code, market ORDER BY {order}) = 1)
SELECT {QUOTE_COLUMNS} FROM quote_history h WHERE NOT EXISTS (SELECT 1 FROM w WHERE {_KEY_MATCH})
UNION ALL
SELECT {QUOTE_COLUMNS} FROM w
"""


UPSERT_MONTHLY_FILES_SQL = _upsert(LOAD_HISTORY_FILES_SQL, "file_name DESC, line_no DESC")
