"""Technical features of quote series.

All windowed features run per series (``keys``, the ticker by default) in
series order and count rows, not days. Every family below stands alone, so
that a job computes only the columns it publishes. The published feature
table combines them in :func:`build_features` with a single shuffle on the
series key.

Numeric rules (see :mod:`tickwise.functions.columns`): x / 0 is +-Infinity,
0 / 0 is NULL, an n-row rolling value needs n finite inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwise.functions.columns import CARRY_PREFIX, INF, forward_fill, rolling, safe_div
from tickwise.functions.schema import FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS
from tickwise.operators.ema import with_ema
from tickwise.operators.rolling import with_rolling
from tickwise.operators.series import DEFAULT_KEYS, keyed, numbered_by_day, series_window
from tickwise.operators.split_series import (
    BLOCK,
    BLOCK_ROWS,
    HALO,
    HALO_ROWS,
    block_carries,
    block_states,
    block_summaries,
    with_blocks,
)
from tickwise.sources.storage import materialize

SERIES_ID = ["ticker", "position", "date", "bdi_code", "market"]


# --- row-wise features ---------------------------------------------------


def daily_return(close: Column | None = None, open_: Column | None = None) -> Column:
    """Intraday return (close - open) / open."""
    close = F.col("close") if close is None else close
    open_ = F.col("open") if open_ is None else open_
    return safe_div(close - open_, open_)


def quote_flag_columns(market_column: str = "market") -> dict[str, Column]:
    """Spread, distance of close from the bid, segment and share-type flags, weekday.

    ``market_column`` is the column tested for the 'NM' segment code; the
    default tests ``market``.
    """
    return {
        "best_buy_sell_spread": F.col("best_sell") - F.col("best_buy"),
        "close_to_best_buy": safe_div(F.col("close") - F.col("best_buy"), F.col("best_buy")),
        "market_type_NM": F.when(F.col(market_column).contains("NM"), 1).otherwise(0).cast("int"),
        "asset_type_ON": F.when(F.col("type").contains("ON"), 1).otherwise(0).cast("int"),
        "day_of_week": F.weekday(F.col("date")).cast("int"),
    }


def quote_flags(history: DataFrame, market_column: str = "market") -> DataFrame:
    """Row-wise quote features for every stored row."""
    cols = quote_flag_columns(market_column)
    return history.select(
        "ticker", "date", "bdi_code", "market", *[c.alias(n) for n, c in cols.items()]
    )


def price_ratios(history: DataFrame) -> DataFrame:
    """Opt-in price ratios and money traded per share for every stored row."""
    c = F.col
    return history.select(
        "ticker",
        "date",
        "bdi_code",
        "market",
        safe_div(c("high"), c("low")).alias("hl_ratio"),
        safe_div(c("close"), c("open")).alias("co_ratio"),
        safe_div(c("close"), c("high")).alias("ch_ratio"),
        safe_div(c("close"), c("low")).alias("cl_ratio"),
        safe_div(c("turnover"), c("volume")).alias("turnover_per_vol"),
    )


# --- windowed features ---------------------------------------------------


def _filled(df: DataFrame, column: str, w: WindowSpec) -> Column:
    """Forward-filled ``column``; a ``_carry_<column>`` column, when present, fills
    what lies before the first value of a window partition (used when a series is
    split into blocks)."""
    filled = forward_fill(F.col(column), w)
    carry = CARRY_PREFIX + column
    return F.coalesce(filled, F.col(carry)) if carry in df.columns else filled


@dataclass(frozen=True)
class Family:
    """Features of a series in three steps, so that the rolling values of all families are found together.

    ``first`` adds columns that need the row itself or single earlier rows; ``rolled`` names rolling
    values of columns, {name: (statistic, column, rows)}; ``last`` makes features of them, of which
    ``reads`` are the other columns.
    """

    first: Callable[[DataFrame, WindowSpec], DataFrame]
    rolled: dict[str, tuple[str, str, int]] = field(default_factory=dict)
    last: Callable[[], dict[str, Column]] = dict
    reads: tuple[str, ...] = ()


AGGREGATES = {"avg": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}


def add_windowed(df: DataFrame, family: Family, w: WindowSpec) -> DataFrame:
    """All columns of a family by window functions, for rows that a window has to read again."""
    out = family.first(df, w)
    rolled = {name: rolling(AGGREGATES[how], F.col(c), n, w) for name, (how, c, n) in family.rolled.items()}
    return out.withColumns(rolled).withColumns(family.last()) if rolled else out


def _by_window(family: Family) -> Family:
    """The family with all its columns ready before rolling values are found."""
    return Family(lambda df, w: add_windowed(df, family, w))


def _first_returns(df: DataFrame, w: WindowSpec) -> DataFrame:
    c5 = F.lag("close", 5).over(w)
    return df.withColumns({"daily_return": daily_return(), "price_momentum_5": safe_div(F.col("close") - c5, c5)})


# daily_return, its 5-row deviation, and the 5-row price momentum
RETURNS = Family(
    _first_returns,
    {"_dev_return_5": ("stddev", "daily_return", 5)},
    lambda: {"rolling_volatility_5": F.col("_dev_return_5")},
)

# 10-row mean, upper Bollinger band and 20-row high breakout flag
TREND = Family(
    lambda df, w: df,
    {
        "_close_10": ("avg", "close", 10),
        "_close_20": ("avg", "close", 20),
        "_dev_close_20": ("stddev", "close", 20),
        "_high_20": ("max", "high", 20),
    },
    lambda: {
        "moving_avg_10": F.col("_close_10"),
        "bollinger_upper": F.col("_close_20") + 2 * F.col("_dev_close_20"),
        "high_breakout_20": F.when(F.col("high") == F.col("_high_20"), 1).otherwise(0).cast("int"),
    },
    ("high",),
)


def _first_moves(df: DataFrame, w: WindowSpec) -> DataFrame:
    out = df.withColumn("_move", F.col("close") - F.lag("close", 1).over(w))
    d = F.col("_move")
    return out.withColumns(
        {
            "_gain": F.when(d > 0, d).otherwise(F.lit(0.0)),
            "_loss": F.when(d < 0, -d).otherwise(F.lit(0.0)),
        }
    )


def _oscillators() -> dict[str, Column]:
    lo, hi = F.col("_low_14"), F.col("_high_14")
    return {
        "rsi_14": 100 - 100 / (1 + safe_div(F.col("_gain_14"), F.col("_loss_14"))),
        "stochastic_14": safe_div(100 * (F.col("close") - lo), hi - lo),
    }


# RSI from simple 14-row means of gains and losses, and the 14-row stochastic
OSCILLATORS = Family(
    _first_moves,
    {
        "_gain_14": ("avg", "_gain", 14),
        "_loss_14": ("avg", "_loss", 14),
        "_low_14": ("min", "close", 14),
        "_high_14": ("max", "close", 14),
    },
    _oscillators,
    ("close",),
)


def _first_volumes(df: DataFrame, w: WindowSpec) -> DataFrame:
    out = df.withColumn("_v", _filled(df, "volume", w))
    return out.withColumn("volume_change", safe_div(F.col("_v"), F.lag("_v", 1).over(w)) - 1).drop("_v")


# change of the forward-filled volume against the previous row; 10-row mean
VOLUMES = Family(
    _first_volumes,
    {"_volume_10": ("avg", "volume", 10)},
    lambda: {"avg_volume_10": F.col("_volume_10")},
)


def _first_close_returns(df: DataFrame, w: WindowSpec) -> DataFrame:
    out = df.withColumn("_c", _filled(df, "close", w))
    ratio = safe_div(F.col("close"), F.lag("close", 1).over(w))
    log_return = (
        F.when(ratio == 0, F.lit(-INF)).when(ratio > 0, F.ln(ratio)).otherwise(F.lit(None))
    )
    return out.withColumns(
        {
            "close_return": safe_div(F.col("_c"), F.lag("_c", 1).over(w)) - 1,
            "log_return": log_return.cast("double"),
        }
    ).drop("_c")


# opt-in close-to-close return, log return and the 5-row deviation of returns
CLOSE_RETURNS = Family(
    _first_close_returns,
    {"_dev_close_return_5": ("stddev", "close_return", 5)},
    lambda: {"volatility_5": F.col("_dev_close_return_5")},
)

# opt-in 5-row close mean, its gap to the 10-row mean, 5-row volume mean, lags
MOVING_AVERAGES = Family(
    lambda df, w: df.withColumns({f"{c}_lag1": F.lag(c, 1).over(w) for c in ("close", "volume")}),
    {
        "_close_5": ("avg", "close", 5),
        "_mean_close_10": ("avg", "close", 10),
        "_volume_5": ("avg", "volume", 5),
    },
    lambda: {
        "ma_5": F.col("_close_5"),
        "momentum": F.col("_close_5") - F.col("_mean_close_10"),
        "volume_5ma": F.col("_volume_5"),
    },
)


# --- series frames: plain plan, or blocks for very long series ---------------

EMA_SPANS = {"ema_12": 12, "ema_26": 26}
HOT_BROADCAST_ROWS = 100_000


def _single_frame(rows: DataFrame, keys: list[str], families: list[Family], columns: list[str], ema: bool) -> DataFrame:
    spec = series_window(keys)
    out = rows.withColumn("position", F.row_number().over(spec).cast("long"))
    for family in families:
        out = family.first(out, spec)
    rolled = {name: how for family in families for name, how in family.rolled.items()}
    spans = EMA_SPANS if ema else {}
    if rolled or spans:
        kept = [*keys, "position", *[c for c in columns if c in out.columns], *["close"] * ema]
        kept = dict.fromkeys(kept + [c for family in families for c in family.reads])
        inputs = dict.fromkeys(c for _, c, _ in rolled.values() if c not in kept)
        out = with_rolling(out.select(*kept, *inputs), keys, "position", rolled, list(inputs), spans=spans)
        out = out.withColumns({name: c for family in families for name, c in family.last().items()})
    out = out.select(*columns, *spans)
    return out.withColumn("macd", F.col("ema_12") - F.col("ema_26")) if ema else out


def _split_ema(out: DataFrame, keys: list[str]) -> DataFrame:
    """EMA over blocks: summarise each block, scan the blocks, run each block seeded."""
    out = materialize(out)
    out = out.repartition(*keys, BLOCK).sortWithinPartitions(*keys, BLOCK, "position")
    states = materialize(block_states(block_summaries(out, keys, EMA_SPANS), keys, EMA_SPANS))
    small = states.count() <= HOT_BROADCAST_ROWS
    seeded = out.join(F.broadcast(states) if small else states, [*keys, BLOCK], "left")
    seeded = seeded.sortWithinPartitions(*keys, BLOCK, "position")
    seeds = {name: f"_seed_{name}" for name in EMA_SPANS}
    out = with_ema(seeded, [*keys, BLOCK], "position", "close", EMA_SPANS, seeds, "_seed_gap")
    return out.withColumn("macd", F.col("ema_12") - F.col("ema_26"))


def _split_frame(
    rows: DataFrame, keys: list[str], families: list[Family], columns: list[str], ema: bool, block_rows: int, ahead: int
) -> DataFrame:
    numbered = numbered_by_day(rows, keys)
    carries = block_carries(numbered, keys, block_rows, ["volume", "close"])
    tagged = with_blocks(numbered, block_rows, ahead=ahead).join(carries, [*keys, BLOCK], "left")
    spec = Window.partitionBy(*keys, BLOCK).orderBy("position")
    out = tagged
    for family in families:
        out = add_windowed(out, family, spec)
    out = out.filter(~F.col(HALO)).select(*columns, BLOCK)
    if ema:
        out = _split_ema(out, keys)
    return out.drop(BLOCK)


def series_frame(
    history: DataFrame,
    families: list[Family],
    columns: list[str],
    keys: Sequence[str] = DEFAULT_KEYS,
    ema: bool = False,
    split_rows: int | None = BLOCK_ROWS,
    ahead: int = 0,
) -> DataFrame:
    """Keyed rows with ``position`` and the given feature families, projected to ``columns``.

    Series of up to ``split_rows`` rows take the plain plan: one exchange on
    ``keys``, one sort, windows for single earlier rows, and one pass over their
    sorted output for all rolling values and (with ``ema``) the EMA. Longer series, found with a cheap count per key,
    are cut into blocks of ``split_rows`` rows that run in parallel (see
    :mod:`tickwise.operators.split_series`); ``None`` turns the check off for
    inputs whose series are known to be short. ``ahead`` is the number of later
    rows that the families read.
    """
    keys = list(keys)
    rows = keyed(history)
    if split_rows is None:
        return _single_frame(rows, keys, families, columns, ema)
    if split_rows <= HALO_ROWS:
        raise ValueError(f"split_rows must exceed {HALO_ROWS}")
    hot = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > split_rows)
    hot = hot.select(*keys)
    n_hot = hot.count()
    if n_hot == 0:
        return _single_frame(rows, keys, families, columns, ema)
    hot = F.broadcast(hot) if n_hot <= HOT_BROADCAST_ROWS else hot
    plain = _single_frame(rows.join(hot, keys, "left_anti"), keys, families, columns, ema)
    split = _split_frame(rows.join(hot, keys, "left_semi"), keys, families, columns, ema, split_rows, ahead)
    return plain.unionByName(split.select(*plain.columns))


# --- query-shaped families -------------------------------------------------


def return_features(history: DataFrame, split_rows: int | None = BLOCK_ROWS) -> DataFrame:
    cols = [*SERIES_ID, "daily_return", "rolling_volatility_5", "price_momentum_5"]
    return series_frame(history, [RETURNS], cols, split_rows=split_rows)


def trend_features(history: DataFrame, split_rows: int | None = BLOCK_ROWS) -> DataFrame:
    cols = [*SERIES_ID, "moving_avg_10", "bollinger_upper", "high_breakout_20"]
    return series_frame(history, [TREND], cols, split_rows=split_rows)


def oscillator_features(history: DataFrame, split_rows: int | None = BLOCK_ROWS) -> DataFrame:
    cols = [*SERIES_ID, "rsi_14", "stochastic_14"]
    return series_frame(history, [OSCILLATORS], cols, split_rows=split_rows)


def volume_features(history: DataFrame, split_rows: int | None = BLOCK_ROWS) -> DataFrame:
    cols = [*SERIES_ID, "volume_change", "avg_volume_10"]
    return series_frame(history, [VOLUMES], cols, split_rows=split_rows)


def close_return_features(history: DataFrame, split_rows: int | None = BLOCK_ROWS) -> DataFrame:
    cols = [*SERIES_ID, "close_return", "log_return", "volatility_5"]
    return series_frame(history, [CLOSE_RETURNS], cols, split_rows=split_rows)


def moving_average_features(history: DataFrame, split_rows: int | None = BLOCK_ROWS) -> DataFrame:
    cols = [*SERIES_ID, "ma_5", "momentum", "volume_5ma", "close_lag1", "volume_lag1"]
    return series_frame(history, [MOVING_AVERAGES], cols, split_rows=split_rows)


def ema_macd(history: DataFrame, split_rows: int | None = BLOCK_ROWS) -> DataFrame:
    out = series_frame(history, [], [*SERIES_ID, "close"], ema=True, split_rows=split_rows)
    return out.select(*SERIES_ID, "ema_12", "ema_26", "macd")


def breakout_watch(history: DataFrame, split_rows: int | None = BLOCK_ROWS) -> DataFrame:
    """Newest row of each ticker with its 20-row breakout flag and 10-row mean.

    The newest row per ticker is a ``max_by`` on position, which combines
    before any shuffle.
    """
    cols = ["ticker", "position", "date", "close", "high_breakout_20", "moving_avg_10"]
    rows = series_frame(history, [TREND], cols, split_rows=split_rows)
    packed = F.struct("date", "close", "high_breakout_20", "moving_avg_10")
    last = rows.groupBy("ticker").agg(F.max_by(packed, F.col("position")).alias("row"))
    return last.select("ticker", "row.date", "row.close", "row.high_breakout_20", "row.moving_avg_10")


# --- the feature table ------------------------------------------------------


def _published(keys: list[str]) -> list[str]:
    ident = list(dict.fromkeys(keys + ["position", "date", "ticker", "company", "bdi_code", "close"]))
    return ident + [c for c in FEATURE_COLUMNS if c != "macd"]


def feature_rows(
    history: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    market_column: str = "market",
    split_rows: int | None = BLOCK_ROWS,
    ahead: int = 0,
    later: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """All 16 features for every keyed row, before incomplete rows are dropped.

    Keeps ``keys``, ``position``, ``date``, ``ticker``, ``company``, ``bdi_code`` and
    ``close``; see :func:`series_frame` for the plans and ``split_rows``. For each column
    of ``later`` there is also ``later_<column>``, its value in the series' row ``ahead``
    rows later, found in the same pass. Columns of ``history`` named in ``carried`` are kept too.
    """

    flags = Family(lambda df, _: df.withColumns(quote_flag_columns(market_column)))
    outcomes = Family(lambda df, w: df.withColumns({f"later_{c}": F.lead(c, ahead).over(w) for c in later}))
    # what a later row is asked for has to be there before the rolling values are found
    made = [_by_window(f) if set(later) & set(f.last()) else f for f in (RETURNS, TREND, OSCILLATORS, VOLUMES)]
    families = [flags, *made, outcomes]
    columns = [*_published(list(keys)), *[f"later_{c}" for c in later], *carried]
    out = series_frame(history, families, columns, keys, ema=True, split_rows=split_rows, ahead=ahead)
    return out.drop("ema_12", "ema_26")


def listed_rows(history: DataFrame, split_rows: int | None = BLOCK_ROWS) -> DataFrame:
    """(ticker, company) of every row the feature table keeps, without the EMA.

    A row with all window features has a finite close of its own (its 10-row
    mean needs one), so its EMA, and hence its MACD, is always present: the
    window features alone decide which rows the feature table keeps. Jobs
    that only need the kept rows' identity (the asset directory) skip the
    averages this way.
    """

    flags = Family(lambda df, _: df.withColumns(quote_flag_columns()))
    families = [flags, RETURNS, TREND, OSCILLATORS, VOLUMES]
    window_cols = [c for c in FEATURE_COLUMNS if c != "macd"]
    rows = series_frame(history, families, ["ticker", "company", *window_cols], split_rows=split_rows)
    cond = F.lit(True)
    for c in window_cols:
        cond = cond & F.col(c).isNotNull()
    return rows.filter(cond).select("ticker", "company")


def complete_features(rows: DataFrame) -> DataFrame:
    """Rows where none of the 16 features is NULL; infinities count as present."""
    cond = F.lit(True)
    for c in FEATURE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return rows.filter(cond)


def build_features(history: DataFrame, market_column: str = "market", carried: Sequence[str] = ()) -> DataFrame:
    """The feature table: complete feature rows of every ticker and session, with the columns ``carried`` of ``history``.

    A clean series of n rows keeps max(0, n - 19) rows; the output schema never
    depends on the data.
    """
    rows = complete_features(feature_rows(history, market_column=market_column, carried=carried))
    return rows.select(*FEATURE_TABLE_COLUMNS, *carried)


def latest_features(history: DataFrame) -> DataFrame:
    """Each ticker's newest complete feature row.

    The rows arrive partitioned by ticker from the feature pass, so the
    ``max_by`` aggregate adds no shuffle.
    """
    rows = complete_features(feature_rows(history))
    packed = F.struct(*[F.col(c) for c in FEATURE_TABLE_COLUMNS])
    latest = rows.groupBy("ticker").agg(F.max_by(packed, F.col("position")).alias("row"))
    return latest.select(*[F.col("row").getField(c).alias(c) for c in FEATURE_TABLE_COLUMNS])
