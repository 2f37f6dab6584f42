"""Market, asset, quality and option jobs against independent statements, and the laws they keep."""

import datetime as dt
import math
from collections import defaultdict
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tests.brute import parse_line
from tests.frames import assert_same_rows, data_dir, duckdb_frame
from tickwise import jobs
from tickwise.functions.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, QUOTE_KEY
from tickwise.plans import assets, calendar, market, options, quality
from tickwise.plans import market_sql as M
from tickwise.sources.history_table import read_history

CASES = [
    ("market_beta", M.MARKET_BETA_SQL, ["ticker"]),
    ("liquidity_metrics", M.LIQUIDITY_METRICS_SQL, ["ticker", "month"]),
    ("asset_metadata", M.ASSET_METADATA_SQL, ["ticker", "valid_from"]),
    ("validate_quotes", M.VALIDATE_QUOTES_SQL, None),
    ("price_bars", M.PRICE_BARS_SQL, ["ticker", "period", "period_start"]),
    ("business_day_fallback", M.BUSINESS_DAY_FALLBACK_SQL, ["request_id"]),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, size, name, sql, key):
    folder = data_dir(size)
    assert_same_rows(getattr(jobs, name)(spark, folder), duckdb_frame(folder, sql), key=key)


def _quote(day, ticker="AB", close=1.0, **others):
    row = dict.fromkeys(HISTORY_COLUMNS) | {"date": day, "ticker": ticker, "bdi_code": "02", "close": close, "company": "C"}
    row |= {"open": close, "high": close, "low": close, "isin": "I", "turnover": 1.0, "volume": 1} | others
    return tuple(row[c] for c in HISTORY_COLUMNS)


def _history(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_scaled_closes_and_repeated_rows_leave_beta_alone(spark):
    history = jobs.history(spark, data_dir("sf0.01"))
    ticker = history.where("bdi_code = '02'").groupBy("ticker").count().orderBy(F.desc("count")).first()[0]
    scaled = history.withColumn("close", F.when(F.col("ticker") == ticker, F.col("close") * 8).otherwise(F.col("close")))
    betas = []
    for quotes in (history, scaled.unionByName(scaled)):
        returns = market.share_returns(quotes)
        betas.append(market.market_beta(returns, market.market_returns(returns)))
    assert_same_rows(betas[0], betas[1].toPandas(), key=["ticker"])


def test_a_share_that_never_moves_has_no_correlation(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(n) for n in range(25)]
    rows = [_quote(d, "FLAT", 2.0) for d in days] + [_quote(d, "MOVE", 2.0 + n % 3) for n, d in enumerate(days)]
    returns = market.share_returns(_history(spark, rows))
    got = {r.ticker: r for r in market.market_beta(returns, market.market_returns(returns)).collect()}
    assert (got["FLAT"].beta, got["FLAT"].correlation, got["FLAT"].volatility) == (0.0, None, 0.0)
    assert got["MOVE"].correlation == pytest.approx(1)


def test_a_name_that_returns_starts_a_new_period(spark):
    names = ["Old", "Old", "New", None, "Old", "old"]
    days = [dt.date(2025, 1, n) for n in (2, 3, 6, 7, 9, 20)]
    rows = [_quote(d, company=name) for d, name in zip(days, names, strict=True)]
    got = assets.asset_periods(_history(spark, rows * 2)).orderBy("valid_from").collect()
    assert [(r.company, r.valid_from.day, r.valid_to and r.valid_to.day, r.sessions) for r in got] == [
        ("Old", 2, 5, 2), ("New", 6, 8, 1), ("Old", 9, 19, 1), ("old", 20, None, 1),
    ]


def _groups(pairs):
    """Smallest ticker of each ticker's group, by merging sets."""
    group = {ticker: {ticker} for ticker, _ in pairs}
    carriers = defaultdict(set)
    for ticker, isin in pairs:
        if isin and isin.strip(" "):
            carriers[isin].add(ticker)
    for tickers in carriers.values():
        merged = set().union(*(group[t] for t in tickers))
        group.update(dict.fromkeys(merged, merged))
    return {ticker: (min(members), len(members)) for ticker, members in group.items()}


@pytest.mark.parametrize("size", ["sf0.01", "odd", "chain"])
def test_linked_tickers_are_those_that_share_isins(spark, size):
    if size == "chain":  # each code shares an ISIN with the next one only
        rows = [_quote(dt.date(2025, 1, 2), f"T{(i * 37) % 100:03}", isin=f"I{i + k}") for i in range(60) for k in (0, 1)]
        history = _history(spark, [*rows, _quote(None, "ALONE", isin=" "), _quote(None, "NONE", isin=None)])
    else:
        history = jobs.history(spark, data_dir(size))
    got = {r.ticker: r for r in assets.linked_tickers(history).collect()}
    rows = history.select("ticker", "isin", "date").collect()
    assert {t: (r.security, r.tickers) for t, r in got.items()} == _groups([(r.ticker, r.isin) for r in rows])
    dates = defaultdict(list)
    for row in rows:
        dates[row.ticker] += [row.date] if row.date else []
    assert all((r.first_date, r.last_date) == (min(dates[t], default=None), max(dates[t], default=None)) for t, r in got.items())


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_quality_gate_loses_nothing_and_passes_its_own_output(spark, tmp_path, size):
    folder = data_dir(size)
    history, holidays = jobs.history(spark, folder), jobs.table(spark, folder, "holidays")
    clean, bad = quality.split_quotes(history, holidays, str(tmp_path / "checked"))
    kept, quarantined = read_history(spark, clean), quality.read_quarantine(spark, bad)
    both = kept.unionByName(quarantined.drop("reasons"))
    assert both.count() == history.count()
    assert both.exceptAll(history).isEmpty()
    assert kept.groupBy(*QUOTE_KEY).count().where("count > 1").isEmpty()
    assert quality.checked_quotes(kept, holidays).where("reasons <> ''").isEmpty()
    assert quality.read_quarantine(spark, str(tmp_path / "none")).isEmpty()


def test_only_rows_of_repeated_keys_are_compared(spark):
    day = dt.date(2025, 1, 2)
    rows = [_quote(day, "ONCE"), *[_quote(day, "COPY")] * 3, _quote(day, "FIXED", 1.0), _quote(day, "FIXED", 2.0)]
    rows += [_quote(None, "UNDATED", 1.0), _quote(None, "UNDATED", None), _quote(day, "OTHER", market="030"), _quote(day, "OTHER")]
    holidays = spark.createDataFrame([], "date date, name string, scope string")
    checked = quality.checked_quotes(_history(spark, rows), holidays)
    found = sorted((r.ticker, r.close or 0.0, r.reasons) for r in checked.collect())
    assert found == [
        ("COPY", 1.0, ""), ("COPY", 1.0, "repeated"), ("COPY", 1.0, "repeated"), ("FIXED", 1.0, "repeated"), ("FIXED", 2.0, ""),
        ("ONCE", 1.0, ""), ("OTHER", 1.0, ""), ("OTHER", 1.0, ""), ("UNDATED", 0.0, "missing"), ("UNDATED", 1.0, "missing,repeated"),
    ]
    assert quality.checked_quotes(_history(spark, []), holidays).isEmpty()
    plan = checked._jdf.queryExecution().executedPlan().toString()
    unique = plan[plan.rindex("Union") : plan.rindex("Generate explode")]
    assert "LeftAnti" in unique and "Exchange hashpartitioning" not in unique


def test_a_week_across_the_year_end_is_one_bar(spark):
    days = [dt.date(2024, 12, 30), dt.date(2025, 1, 2), dt.date(2025, 1, 3), dt.date(2025, 1, 6)]
    rows = [_quote(d, close=float(n + 1), volume=10 * n) for n, d in enumerate(days)]
    bars = {(r.period, r.period_start): r for r in market.price_bars(_history(spark, rows + rows[:1])).collect()}
    week = bars["week", days[0]]
    assert (week.sessions, week.open, week.close, week.high, week.volume) == (3, 1.0, 3.0, 3.0, 30)
    assert bars["month", dt.date(2024, 12, 1)].avg is None
    totals = defaultdict(int)
    for (period, _), row in bars.items():
        totals[period] += row.volume
    assert totals["week"] == totals["month"] == 60


def test_business_day_without_holiday_list_is_the_latest_stored_one(spark):
    history = _history(spark, [_quote(dt.date(2025, m, d)) for m, d in ((1, 2), (1, 3), (3, 8))] + [_quote(None)])
    asked = [(1, dt.date(2025, 1, 3)), (2, dt.date(2025, 3, 8)), (3, dt.date(2030, 1, 1)), (4, dt.date(2025, 1, 2))]
    requests = spark.createDataFrame([(n, d, None) for n, d in asked] * 2, "request_id long, target_date date, requested_at timestamp")
    none = jobs.table(spark, data_dir("odd"), "holidays").limit(0)
    want = {1: dt.date(2025, 1, 2), 2: dt.date(2025, 1, 3), 3: dt.date(2025, 3, 8), 4: None}
    for holidays in (none, None):
        got = calendar.previous_business_day(requests, holidays, history).collect()
        assert {r.request_id: r.business_day for r in got} == want and len(got) == 4


def test_a_run_without_holiday_list_still_loads_the_day_before(spark):
    none = jobs.table(spark, data_dir("odd"), "holidays").limit(0)
    assert calendar.previous_business_day_of(spark, dt.date(2025, 4, 28), none) == dt.date(2025, 4, 25)


# --- options ------------------------------------------------------------------------


def _worth(spot, strike, days, call, volatility):
    """Textbook value of an option, in whole units of money."""
    spread = volatility * math.sqrt(days / 365)
    d = math.log(spot / strike) / spread + spread / 2
    below = NormalDist().cdf
    value = spot * below(d) - strike * below(d - spread)
    return value if call else value - spot + strike


CONTRACTS = [(s, k, n, c, v) for s, k in ((30.0, 30.0), (30.0, 25.5), (9.1, 14.2), (500.0, 120.0)) for n in (1, 40, 700) for c in (True, False) for v in (0.2, 0.9, 3.0)]


def _volatilities(spark, rows):
    frame = spark.createDataFrame(rows, "n int, price double, spot double, strike double, days int, call boolean")
    return dict(frame.select("n", options.implied_volatility("price", "spot", "strike", "days", "call")).collect())


def test_implied_volatility_gives_back_the_price(spark):
    rows = [(n, round(_worth(*c), 2), *c[:4]) for n, c in enumerate(CONTRACTS)]
    got = _volatilities(spark, rows)
    solved = 0
    for n, price, spot, strike, days, call in rows:
        floor = max(spot - strike if call else strike - spot, 0)
        if round(floor * 100) < round(price * 100):
            assert _worth(spot, strike, days, call, got[n]) == pytest.approx(price, abs=1e-8)
            solved += 1
        else:
            assert got[n] is None
    assert solved > 40


def test_no_volatility_where_none_or_any_fits(spark):
    rows = [
        (0, 5.0, 30.0, 25.0, 10, True),  # what exercising pays
        (1, 30.0, 30.0, 25.0, 10, True),  # the share's own price
        (2, 25.0, 30.0, 25.0, 10, False),  # the strike
        (3, 5.0, 30.0, 30.0, 0, True),  # day of expiry
        (4, 30.0, 30.0, 0.0, 10, True),  # strike 0: any volatility
        (5, None, 30.0, 25.0, 10, True),
        (6, 5.0, None, 25.0, 10, True),
        (7, 5.0, 30.0, 25.0, None, True),
        (8, 0.0, 30.0, 40.0, 10, True),
    ]
    assert set(_volatilities(spark, rows).values()) == {None}
    assert all(v > 0 for v in _volatilities(spark, [(0, 5.01, 30.0, 25.0, 10, True), (1, 29.99, 30.0, 25.0, 10, True)]).values())


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_option_chain_matches_a_plain_version(spark, size):
    latest = {}
    for row in jobs.table(spark, data_dir(size), "quote_lines").collect():
        quote = parse_line(row.value)
        if quote:
            strike = row.value[188:201].strip(" \t\r")
            quote["strike"] = int(strike) / 100 if strike.isascii() and strike.isdigit() else None
            try:
                quote["expiry"] = dt.datetime.strptime(row.value[202:210].strip(), "%Y%m%d").date()
            except ValueError:
                quote["expiry"] = None
            key = tuple(quote[k] for k in QUOTE_KEY)
            latest[key] = max(latest.get(key, ()), (row.file_name, row.line_no, quote), key=lambda x: x[:2])
    quotes = [q for _, _, q in latest.values() if q["date"]]
    shares = defaultdict(list)
    for q in quotes:
        if q["bdi_code"] == "02" and q["ticker"] and q["type"]:
            shares[q["date"], q["ticker"][:4], q["type"].split()[0]].append((q["ticker"], q["market"] is None, q["market"] or "", q["close"]))
    want = {}
    for q in quotes:
        if q["bdi_code"] in ("78", "82"):
            share = min(shares.get((q["date"], (q["ticker"] or "")[:4], (q["type"] or " ").split(" ")[0]), []), default=None, key=lambda s: s[:3])
            spot = share and share[3]
            moneyness = spot / q["strike"] if spot is not None and q["strike"] else None
            days = (q["expiry"] - q["date"]).days if q["expiry"] else None
            want[q["date"], q["ticker"], q["bdi_code"], q["market"]] = (q["close"], q["strike"], q["expiry"], days, share and share[0], spot, moneyness)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.option_chain(spark, data_dir(size)).collect()}
    assert {k: v[:7] for k, v in got.items()} == want
    known = 0  # many made-up prices are ones that no volatility explains
    for (_, _, board, _), (close, strike, _, days, _, spot, _, volatility) in got.items():
        if volatility is not None:
            assert _worth(spot, strike, days, board == "78", volatility) == pytest.approx(close, abs=1e-7)
            known += 1
    assert known > 1000 or size == "odd"
