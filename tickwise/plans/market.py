"""Returns of shares and of the market as a whole, and price bars over weeks and months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.schema import QUOTE_KEY
from tickwise.operators.series import last_of_each

ROUND_LOT = "02"
MIN_SESSIONS = 20


def share_quotes(history: DataFrame) -> DataFrame:
    """One round-lot quote per ticker and session: the last in series order."""
    return last_of_each(history.where((F.col("bdi_code") == ROUND_LOT) & F.col("date").isNotNull()), ["ticker", "date"])


def share_returns(history: DataFrame) -> DataFrame:
    """Return of every share and session against its previous close (NULL on its first row).

    Closes of 0 or less are left out, so a return spans them. Each ticker has one row per
    session, so its series stays small however often quotes are repeated.
    """
    quotes = last_of_each(
        history.where((F.col("bdi_code") == ROUND_LOT) & F.col("date").isNotNull() & (F.col("close") > 0)),
        ["ticker", "date"],
        ["ticker", "date", "close", "turnover"],
    )
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    return quotes.select("ticker", "date", (F.col("close") / before - 1).alias("r"), "turnover")


def market_returns(returns: DataFrame) -> DataFrame:
    """Mean return of every session, weighted by money traded; sessions without any trade have none."""
    weight = F.coalesce("turnover", F.lit(0.0))
    known = returns.where("r is not null").groupBy("date")
    sums = known.agg(F.sum(F.col("r") * weight).alias("_gain"), F.sum(weight).alias("_money"), F.count(F.lit(1)).alias("shares"))
    return sums.where("_money <> 0").select("date", (F.col("_gain") / F.col("_money")).alias("market_return"), "shares")


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / F.when(b != 0, b))


def market_beta(returns: DataFrame, market: DataFrame, min_sessions: int = MIN_SESSIONS) -> DataFrame:
    """Beta, correlation and volatility of each share over the sessions it has in common with the market.

    Shares with fewer than ``min_sessions`` of them are left out. Where the market or the
    share never moves, what it would be measured by is zero and the result NULL.
    """
    both = returns.where("r is not null").join(market.select("date", "market_return"), "date")
    per = both.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.covar_samp("r", "market_return").alias("_cov"),
        F.var_samp("market_return").alias("_var"),
        F.stddev_samp("market_return").alias("_dev"),
        F.stddev_samp("r").alias("volatility"),
    )
    return per.where(F.col("sessions") >= min_sessions).select(
        "ticker",
        "sessions",
        _ratio(F.col("_cov"), F.col("_var")).alias("beta"),
        _ratio(F.col("_cov"), F.col("_dev") * F.col("volatility")).alias("correlation"),
        "volatility",
    )


def price_bars(history: DataFrame) -> DataFrame:
    """Weekly and monthly bars of every ticker: first open, highest high, lowest low, last close and sums.

    Of quotes stored under one key only the last counts. Quotes are brought together by
    day first, so that weeks and months are made of few rows. A week starts on Monday and
    is not cut at the end of a month or year. ``avg`` is the money paid per share.
    """
    quotes = last_of_each(history.where("date is not null"), QUOTE_KEY)
    place = F.struct("bdi_code", F.col("market").isNull().alias("no_market"), "market")
    first = lambda c, order: F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c)
    last = lambda c, order: F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c)
    sums = [F.sum(c).alias(c) for c in ("trades", "volume", "turnover")]
    high_low = [F.max("high").alias("high"), F.min("low").alias("low")]
    days = quotes.groupBy("ticker", "date").agg(first("open", place), last("close", place), *high_low, *sums)
    starts = F.expr("stack(2, 'week', date(date_trunc('week', date)), 'month', date(date_trunc('month', date)))")
    bars = (
        days.select("*", starts.alias("period", "period_start"))
        .groupBy("ticker", "period", "period_start")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            first("open", F.col("date")),
            last("close", F.col("date")),
            *high_low,
            *sums,
        )
    )
    return bars.select(
        "ticker", "period", "period_start", "sessions", "open", "high", "low",
        _ratio(F.col("turnover"), F.col("volume")).alias("avg"), "close", "trades", "volume", "turnover",
    )


def liquidity_metrics(history: DataFrame) -> DataFrame:
    """How well each share trades in each month, and its rank by money traded.

    ``presence`` is the share of the month's sessions with a quote of it; ``spread`` the
    median gap between ask and bid against their middle; ``illiquidity`` the mean move of
    the price per unit of money traded. The last two are NULL where no quote tells.
    Money is added up in whole cents, so that equal sums rank alike.
    """
    c = F.col
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    quotes = share_quotes(history).withColumns({"month": F.trunc("date", "month"), "before": before})
    both = (c("best_buy") > 0) & (c("best_sell") > 0)
    traded = (c("close") > 0) & (c("before") > 0) & (c("turnover") > 0)
    per = quotes.groupBy("ticker", "month").agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.sum(F.round(F.coalesce("turnover", F.lit(0.0)) * 100).cast("decimal(28,0)")) / 100).cast("double").alias("turnover"),
        F.median(F.when(both, _ratio(c("best_sell") - c("best_buy"), (c("best_sell") + c("best_buy")) / 2))).alias("spread"),
        F.avg(F.when(traded, _ratio(F.abs(_ratio(c("close"), c("before")) - 1), c("turnover")))).alias("illiquidity"),
    )
    days = quotes.groupBy("month").agg(F.count_distinct("date").alias("days"))
    # a month has one row per share; shares with equal sums are counted before they are ranked
    sums = per.groupBy("month", "turnover").agg(F.count(F.lit(1)).alias("n"))
    richer = Window.partitionBy("month").orderBy(F.desc("turnover")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sums.select("month", "turnover", (F.coalesce(F.sum("n").over(richer), F.lit(0)) + 1).alias("rank"))
    return per.join(days, "month").join(ranks, ["month", "turnover"]).select(
        "ticker", "month", "sessions", (c("sessions") / c("days")).alias("presence"),
        "turnover", "spread", "illiquidity", "rank",
    )
