"""DuckDB statements that state what the market, asset and quality jobs return.

Tables are registered as views under their own names.
"""

from __future__ import annotations

from tickwise.plans.checks_sql import QUOTE_COLUMNS, SERIES_ORDER

_SHARES = f"""
    SELECT ticker, date, close, turnover FROM quote_history
    WHERE bdi_code = '02' AND date IS NOT NULL AND close > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {SERIES_ORDER})
          = count(*) OVER (PARTITION BY ticker, date)
"""

MARKET_BETA_SQL = f"""
WITH r AS (
  SELECT ticker, date, turnover, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r
  FROM ({_SHARES})
), m AS (
  SELECT date, sum(r * coalesce(turnover, 0)) / sum(coalesce(turnover, 0)) AS m
  FROM r WHERE r IS NOT NULL GROUP BY date HAVING sum(coalesce(turnover, 0)) <> 0
)
SELECT ticker, count(*) AS sessions,
       CASE WHEN var_samp(m) <> 0 THEN covar_samp(r, m) / var_samp(m) END AS beta,
       CASE WHEN var_samp(m) * var_samp(r) <> 0 THEN corr(r, m) END AS correlation,
       stddev_samp(r) AS volatility
FROM r JOIN m USING (date) WHERE r IS NOT NULL GROUP BY ticker HAVING count(*) >= 20
"""

ASSET_METADATA_SQL = f"""
WITH d AS (
  SELECT ticker, date, company, isin FROM quote_history
  WHERE date IS NOT NULL AND company IS NOT NULL AND isin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {SERIES_ORDER})
        = count(*) OVER (PARTITION BY ticker, date)
), n AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
          - row_number() OVER (PARTITION BY ticker, company, isin ORDER BY date) AS island FROM d
), p AS (
  SELECT ticker, company, isin, min(date) AS valid_from, count(*) AS sessions
  FROM n GROUP BY ticker, company, isin, island
)
SELECT ticker, company, isin, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY ticker ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
       sessions
FROM p
"""

VALIDATE_QUOTES_SQL = f"""
WITH c AS (
  SELECT *,
    date IS NULL OR company IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL AS missing,
    coalesce(least(open, high, low, close) <= 0, false) AS price,
    coalesce(high < low, false) OR coalesce(open < low, false) OR coalesce(open > high, false)
      OR coalesce(avg < low, false) OR coalesce(avg > high, false)
      OR coalesce(close < low, false) OR coalesce(close > high, false) AS range,
    coalesce(isodow(date) > 5, false)
      OR coalesce(date IN (SELECT date FROM holidays WHERE scope IN ('national', 'exchange')), false) AS closed,
    row_number() OVER (k ORDER BY {SERIES_ORDER}) < count(*) OVER k AS repeated
  FROM quote_history WINDOW k AS (PARTITION BY date, ticker, bdi_code, market)
)
SELECT {QUOTE_COLUMNS}, concat_ws(',', CASE WHEN missing THEN 'missing' END, CASE WHEN price THEN 'price' END,
  CASE WHEN range THEN 'range' END, CASE WHEN closed THEN 'closed' END, CASE WHEN repeated THEN 'repeated' END) AS reasons
FROM c WHERE missing OR price OR range OR closed OR repeated
"""

PRICE_BARS_SQL = f"""
WITH q AS (
  SELECT * FROM quote_history WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date, ticker, bdi_code, market ORDER BY {SERIES_ORDER})
        = count(*) OVER (PARTITION BY date, ticker, bdi_code, market)
), p AS (
  SELECT *, 'week' AS period, CAST(date_trunc('week', date) AS DATE) AS period_start FROM q
  UNION ALL SELECT *, 'month', CAST(date_trunc('month', date) AS DATE) FROM q
)
SELECT ticker, period, period_start, count(DISTINCT date) AS sessions,
  first(open ORDER BY {SERIES_ORDER}) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
  CASE WHEN sum(volume) <> 0 THEN sum(turnover) / sum(volume) END AS avg,
  last(close ORDER BY {SERIES_ORDER}) FILTER (close IS NOT NULL) AS close,
  CAST(sum(trades) AS BIGINT) AS trades, CAST(sum(volume) AS BIGINT) AS volume, sum(turnover) AS turnover
FROM p GROUP BY ticker, period, period_start
"""

BUSINESS_DAY_FALLBACK_SQL = """
WITH r AS (
  SELECT DISTINCT request_id, coalesce(target_date, CAST(requested_at AS DATE)) AS target FROM snapshot_requests
)
SELECT request_id, target, (SELECT max(date) FROM quote_history WHERE date < target) AS business_day FROM r
"""

LIQUIDITY_METRICS_SQL = f"""
WITH q AS (
  SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM quote_history
  WHERE bdi_code = '02' AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {SERIES_ORDER})
        = count(*) OVER (PARTITION BY ticker, date)
), l AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS before FROM q
), d AS (SELECT month, count(DISTINCT date) AS days FROM q GROUP BY month
), m AS (
  SELECT ticker, month, count(*) AS sessions, round(sum(coalesce(turnover, 0)), 2) AS turnover,
    median((best_sell - best_buy) / ((best_sell + best_buy) / 2)) FILTER (best_buy > 0 AND best_sell > 0) AS spread,
    avg(abs(close / before - 1) / turnover) FILTER (close > 0 AND before > 0 AND turnover > 0) AS illiquidity
  FROM l GROUP BY ticker, month
)
SELECT ticker, month, sessions, sessions / days AS presence, turnover, spread, illiquidity,
       rank() OVER (PARTITION BY month ORDER BY turnover DESC) AS rank
FROM m JOIN d USING (month)
"""
