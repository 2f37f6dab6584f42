"""DuckDB statements that state what the series and feature jobs return.

They run over the input tables registered as views under their own names and
serve as independent checks of the Spark jobs. Each statement spells out the
series order, the division rule (x / 0 is +-Infinity, 0 / 0 is NULL) and
the rolling rule (n finite inputs needed) on its own.
"""

from __future__ import annotations

_ORDER = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in [
        "date", "bdi_code", "market", "ticker", "company", "type", "currency", "open", "high",
        "low", "avg", "close", "best_buy", "best_sell", "trades", "volume", "turnover", "isin",
    ]
)
_W = f"PARTITION BY ticker ORDER BY {_ORDER}"


def _div(a: str, b: str) -> str:
    return (
        f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL "
        f"WHEN ({b}) = 0 THEN CASE WHEN ({a}) = 0 THEN NULL ELSE sign({a}) * 'inf'::DOUBLE END "
        f"ELSE ({a})::DOUBLE / ({b}) END)"
    )


def _fin(x: str) -> str:
    return f"(CASE WHEN isinf(({x})::DOUBLE) OR isnan(({x})::DOUBLE) THEN NULL ELSE ({x})::DOUBLE END)"


def _roll(agg: str, x: str, n: int) -> str:
    frame = f"OVER ({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"(CASE WHEN count({_fin(x)}) {frame} = {n} THEN {agg}({_fin(x)}) {frame} END)"


def _lag(x: str, k: int = 1) -> str:
    return f"lag({x}, {k}) OVER ({_W})"


_KEYED = "SELECT * FROM quote_history WHERE ticker IS NOT NULL AND date IS NOT NULL"

SERIES_POSITIONS_SQL = f"""
SELECT ticker, row_number() OVER ({_W}) AS position, date, bdi_code, market, close
FROM ({_KEYED})
"""

RETURN_FEATURES_SQL = f"""
WITH b AS (
  SELECT *, row_number() OVER ({_W}) AS position, {_div('close - open', 'open')} AS daily_return
  FROM ({_KEYED})
)
SELECT ticker, position, date, bdi_code, market, daily_return,
       {_roll('stddev_samp', 'daily_return', 5)} AS rolling_volatility_5,
       {_div(f'close - {_lag("close", 5)}', _lag('close', 5))} AS price_momentum_5
FROM b
"""

TREND_FEATURES_SQL = f"""
SELECT ticker, row_number() OVER ({_W}) AS position, date, bdi_code, market,
       {_roll('avg', 'close', 10)} AS moving_avg_10,
       {_roll('avg', 'close', 20)} + 2 * {_roll('stddev_samp', 'close', 20)} AS bollinger_upper,
       CASE WHEN high = {_roll('max', 'high', 20)} THEN 1 ELSE 0 END AS high_breakout_20
FROM ({_KEYED})
"""

OSCILLATOR_FEATURES_SQL = f"""
WITH b AS (
  SELECT *, row_number() OVER ({_W}) AS position, close - {_lag('close')} AS d
  FROM ({_KEYED})
), g AS (
  SELECT *, CASE WHEN d > 0 THEN d ELSE 0.0 END AS gain, CASE WHEN d < 0 THEN -d ELSE 0.0 END AS loss
  FROM b
), m AS (
  SELECT *, {_roll('avg', 'gain', 14)} AS gm, {_roll('avg', 'loss', 14)} AS lm,
         {_roll('min', 'close', 14)} AS lo, {_roll('max', 'close', 14)} AS hi
  FROM g
)
SELECT ticker, position, date, bdi_code, market,
       100 - 100 / (1 + {_div('gm', 'lm')}) AS rsi_14,
       {_div('100 * (close - lo)', 'hi - lo')} AS stochastic_14
FROM m
"""

VOLUME_FEATURES_SQL = f"""
WITH b AS (
  SELECT *, row_number() OVER ({_W}) AS position,
         last_value(volume IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM ({_KEYED})
)
SELECT ticker, position, date, bdi_code, market,
       {_div('v', _lag('v'))} - 1 AS volume_change,
       {_roll('avg', 'volume', 10)} AS avg_volume_10
FROM b
"""

QUOTE_FLAGS_SQL = f"""
SELECT ticker, date, bdi_code, market,
       best_sell - best_buy AS best_buy_sell_spread,
       {_div('close - best_buy', 'best_buy')} AS close_to_best_buy,
       CASE WHEN contains(market, 'NM') THEN 1 ELSE 0 END AS market_type_NM,
       CASE WHEN contains(type, 'ON') THEN 1 ELSE 0 END AS asset_type_ON,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week
FROM quote_history
"""

PRICE_RATIOS_SQL = f"""
SELECT ticker, date, bdi_code, market,
       {_div('high', 'low')} AS hl_ratio, {_div('close', 'open')} AS co_ratio,
       {_div('close', 'high')} AS ch_ratio, {_div('close', 'low')} AS cl_ratio,
       {_div('turnover', 'volume')} AS turnover_per_vol
FROM quote_history
"""

CLOSE_RETURN_FEATURES_SQL = f"""
WITH b AS (
  SELECT *, row_number() OVER ({_W}) AS position,
         last_value(close IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
         {_div('close', _lag('close'))} AS ratio
  FROM ({_KEYED})
), r AS (
  SELECT *, {_div('c', _lag('c'))} - 1 AS close_return,
         CASE WHEN ratio = 0 THEN '-inf'::DOUBLE WHEN ratio > 0 THEN ln(ratio) END AS log_return
  FROM b
)
SELECT ticker, position, date, bdi_code, market, close_return, log_return,
       {_roll('stddev_samp', 'close_return', 5)} AS volatility_5
FROM r
"""

MOVING_AVERAGE_FEATURES_SQL = f"""
SELECT ticker, row_number() OVER ({_W}) AS position, date, bdi_code, market,
       {_roll('avg', 'close', 5)} AS ma_5,
       {_roll('avg', 'close', 5)} - {_roll('avg', 'close', 10)} AS momentum,
       {_roll('avg', 'volume', 5)} AS volume_5ma,
       {_lag('close')} AS close_lag1,
       {_lag('volume')} AS volume_lag1
FROM ({_KEYED})
"""

BREAKOUT_WATCH_SQL = f"""
WITH t AS ({TREND_FEATURES_SQL}),
p AS (SELECT ticker, row_number() OVER ({_W}) AS position, date, close FROM ({_KEYED}))
SELECT t.ticker, t.date, p.close, t.high_breakout_20, t.moving_avg_10
FROM t JOIN p USING (ticker, position)
QUALIFY row_number() OVER (PARTITION BY t.ticker ORDER BY t.position DESC) = 1
"""

# EMA by an explicit recursion over positions, with the gap rule for missing closes.
EMA_MACD_SQL = f"""
WITH RECURSIVE s AS (
  SELECT ticker, position, date, bdi_code, market, close,
         position - 1 - coalesce(max(CASE WHEN close IS NOT NULL THEN position END)
             OVER (PARTITION BY ticker ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS g
  FROM (SELECT *, row_number() OVER ({_W}) AS position FROM ({_KEYED}))
), e AS (
  SELECT ticker, position, close AS e12, close AS e26 FROM s WHERE position = 1
  UNION ALL
  SELECT s.ticker, s.position,
    CASE WHEN s.close IS NULL THEN e.e12 WHEN e.e12 IS NULL THEN s.close
         ELSE (pow(11.0 / 13, s.g + 1) * e.e12 + (2.0 / 13) * s.close) / (pow(11.0 / 13, s.g + 1) + 2.0 / 13) END,
    CASE WHEN s.close IS NULL THEN e.e26 WHEN e.e26 IS NULL THEN s.close
         ELSE (pow(25.0 / 27, s.g + 1) * e.e26 + (2.0 / 27) * s.close) / (pow(25.0 / 27, s.g + 1) + 2.0 / 27) END
  FROM e JOIN s ON s.ticker = e.ticker AND s.position = e.position + 1
)
SELECT s.ticker, s.position, s.date, s.bdi_code, s.market, e.e12 AS ema_12, e.e26 AS ema_26, e.e12 - e.e26 AS macd
FROM s JOIN e USING (ticker, position)
"""

_FEATURES_ALL = f"""
SELECT p.date, p.ticker, p.company, r.daily_return, r.rolling_volatility_5, t.moving_avg_10, m.macd,
       o.rsi_14, v.volume_change, v.avg_volume_10, q.best_buy_sell_spread, q.close_to_best_buy,
       q.market_type_NM, q.asset_type_ON, q.day_of_week, r.price_momentum_5, t.high_breakout_20,
       t.bollinger_upper, o.stochastic_14, p.position
FROM (SELECT *, row_number() OVER ({_W}) AS position FROM ({_KEYED})) p
JOIN ({RETURN_FEATURES_SQL}) r USING (ticker, position)
JOIN ({TREND_FEATURES_SQL}) t USING (ticker, position)
JOIN ({EMA_MACD_SQL}) m USING (ticker, position)
JOIN ({OSCILLATOR_FEATURES_SQL}) o USING (ticker, position)
JOIN ({VOLUME_FEATURES_SQL}) v USING (ticker, position)
JOIN (SELECT *, row_number() OVER ({_W}) AS position, best_sell - best_buy AS best_buy_sell_spread,
             {_div('close - best_buy', 'best_buy')} AS close_to_best_buy,
             CASE WHEN contains(market, 'NM') THEN 1 ELSE 0 END AS market_type_NM,
             CASE WHEN contains(type, 'ON') THEN 1 ELSE 0 END AS asset_type_ON,
             CAST(isodow(date) - 1 AS INTEGER) AS day_of_week
      FROM ({_KEYED})) q USING (ticker, position)
"""

_COMPLETE = " AND ".join(
    f"{c} IS NOT NULL"
    for c in [
        "daily_return", "rolling_volatility_5", "moving_avg_10", "macd", "rsi_14", "volume_change",
        "avg_volume_10", "best_buy_sell_spread", "close_to_best_buy", "market_type_NM",
        "asset_type_ON", "day_of_week", "price_momentum_5", "high_breakout_20", "bollinger_upper",
        "stochastic_14",
    ]
)

_FEATURE_OUT = (
    "date, ticker, company, daily_return, rolling_volatility_5, moving_avg_10, macd, rsi_14, "
    "volume_change, avg_volume_10, best_buy_sell_spread, close_to_best_buy, market_type_NM, "
    "asset_type_ON, day_of_week, price_momentum_5, high_breakout_20, bollinger_upper, stochastic_14"
)

FEATURE_TABLE_SQL = f"SELECT {_FEATURE_OUT} FROM ({_FEATURES_ALL}) WHERE {_COMPLETE}"

LATEST_FEATURES_SQL = f"""
SELECT {_FEATURE_OUT} FROM ({_FEATURES_ALL}) WHERE {_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY position DESC) = 1
"""

DISTINCT_ASSETS_SQL = f"""
SELECT DISTINCT ticker, company FROM ({FEATURE_TABLE_SQL})
WHERE ticker IS NOT NULL AND company IS NOT NULL
"""
