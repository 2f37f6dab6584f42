"""Option chains: traded calls and puts beside the share they are written on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.schema import QUOTE_KEY
from tickwise.plans.ingest import MONTHLY_ORDER
from tickwise.plans.market import ROUND_LOT
from tickwise.sources.fixed_width import field_columns, is_quote_line, parse_trade_date, raw_field, scale_implied_decimals
from tickwise.sources.history_table import latest_per_key

CALL, PUT = "78", "82"
STRIKE = (188, 201)
EXPIRY = (202, 210)
DAYS_A_YEAR = 365
HALVINGS = 64


@F.pandas_udf(T.DoubleType())
def implied_volatility(price: pd.Series, spot: pd.Series, strike: pd.Series, days: pd.Series, call: pd.Series) -> pd.Series:
    """The yearly volatility at which a European option is worth ``price``, without interest or dividends.

    The value grows with the volatility, from what exercising at once would pay (not
    reached) to the price of the share for a call, or the strike for a put (not reached
    either). So there is one volatility if the price lies strictly between, in whole cents,
    and none otherwise; nor is there one on or after the day of expiry.

    The part of the price above that payout equals the price of an option out of the money
    on the lower of spot and strike, which keeps its digits where the option itself is dear.
    """
    import math

    import numpy as np

    price, spot, strike = (np.rint(column.to_numpy(float) * 100) for column in (price, spot, strike))
    days, call = days.to_numpy(float), call.to_numpy(bool)
    low, high = np.minimum(spot, strike), np.maximum(spot, strike)
    extra = price - np.maximum(np.where(call, spot - strike, strike - spot), 0)
    solvable = (extra > 0) & (extra < low) & (days > 0)
    low, high, extra = low[solvable], high[solvable], extra[solvable]
    distance = np.log(low / high)
    erfc = np.frompyfunc(math.erfc, 1, 1)

    def below(d: np.ndarray) -> np.ndarray:
        return erfc(-d / math.sqrt(2)).astype(float) / 2

    least, most = np.zeros(len(low)), np.full(len(low), 64.0)  # volatility over the whole time to expiry
    for _ in range(HALVINGS):
        middle = (least + most) / 2
        value = low * below(distance / middle + middle / 2) - high * below(distance / middle - middle / 2)
        least, most = np.where(value < extra, middle, least), np.where(value < extra, most, middle)
    out = np.full(len(days), np.nan)
    out[solvable] = (least + most) / 2 / np.sqrt(days[solvable] / DAYS_A_YEAR)
    return pd.Series(out).astype(object).where(solvable, None)


def option_quotes(lines: DataFrame) -> DataFrame:
    """Quotes of monthly files with the strike and expiry of their line; of lines with one key the last file and line."""
    value = F.col("value")
    strike = scale_implied_decimals(raw_field(value, *STRIKE)).alias("strike")
    expiry = parse_trade_date(raw_field(value, *EXPIRY)).alias("expiry")
    parsed = lines.where(is_quote_line(value)).select(*MONTHLY_ORDER, *field_columns(value), strike, expiry)
    return latest_per_key(parsed, MONTHLY_ORDER, QUOTE_KEY, ["strike", "expiry"])


def option_chain(lines: DataFrame) -> DataFrame:
    """Every traded call and put of every session, with its share's price and the volatility its price implies.

    The share is the round lot of the same session whose code begins with the same four
    characters and whose type begins with the same word; of several, the first one.
    """
    c = F.col
    quotes = option_quotes(lines).where("date is not null").withColumns(
        {"issuer": F.substring("ticker", 1, 4), "kind": F.regexp_extract("type", r"^\S+", 0)}
    )
    place = F.struct("ticker", c("market").isNull(), "market")
    shares = (
        quotes.where(c("bdi_code") == ROUND_LOT)
        .groupBy("date", "issuer", "kind")
        .agg(F.min_by(F.struct("ticker", "close"), place).alias("share"))
    )
    options = quotes.where(c("bdi_code").isin(CALL, PUT)).join(shares, ["date", "issuer", "kind"], "left")
    rows = options.select(
        "date", "ticker", "bdi_code", "market", "close", "strike", "expiry",
        F.datediff("expiry", "date").alias("days"),
        c("share.ticker").alias("underlying"),
        c("share.close").alias("spot"),
    )
    return rows.select(
        "*",
        (c("spot") / F.when(c("strike") != 0, c("strike"))).alias("moneyness"),
        implied_volatility("close", "spot", "strike", "days", c("bdi_code") == CALL).alias("implied_volatility"),
    )
