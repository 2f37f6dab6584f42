"""Schemas and the fixed-width layout of exchange quote files.

The history table keeps one row per quote in 18 columns. The feature table
keeps the identity of a quote plus 16 technical features. Both are declared
here once so that readers, writers and jobs agree on names, order and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("bdi_code", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("avg", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("best_buy", T.DoubleType()),
        T.StructField("best_sell", T.DoubleType()),
        T.StructField("trades", T.LongType()),
        T.StructField("volume", T.LongType()),
        T.StructField("turnover", T.DoubleType()),
        T.StructField("isin", T.StringType()),
    ]
)

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# Quote key used for upserts and conflict checks; NULL matches NULL.
QUOTE_KEY = ["date", "ticker", "bdi_code", "market"]

# The 16 published features, in the order of the feature table.
FEATURE_COLUMNS = [
    "daily_return",
    "rolling_volatility_5",
    "moving_avg_10",
    "macd",
    "rsi_14",
    "volume_change",
    "avg_volume_10",
    "best_buy_sell_spread",
    "close_to_best_buy",
    "market_type_NM",
    "asset_type_ON",
    "day_of_week",
    "price_momentum_5",
    "high_breakout_20",
    "bollinger_upper",
    "stochastic_14",
]

INT_FEATURES = {"market_type_NM", "asset_type_ON", "day_of_week", "high_breakout_20"}

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("company", T.StringType()),
    ]
    + [
        T.StructField(c, T.IntegerType() if c in INT_FEATURES else T.DoubleType())
        for c in FEATURE_COLUMNS
    ]
)

FEATURE_TABLE_COLUMNS = [f.name for f in FEATURE_SCHEMA.fields]

# Fixed-width layout of a quote line: (column, 0-based start, end exclusive).
# These are the character positions of the exchange's historical quote file.
QUOTE_LINE_LAYOUT = [
    ("date", 2, 10),
    ("bdi_code", 10, 12),
    ("ticker", 12, 24),
    ("company", 27, 39),
    ("type", 39, 49),
    ("market", 49, 52),
    ("currency", 52, 56),
    ("open", 56, 69),
    ("high", 69, 82),
    ("low", 82, 95),
    ("avg", 95, 108),
    ("close", 108, 121),
    ("best_buy", 121, 134),
    ("best_sell", 134, 147),
    ("trades", 147, 152),
    ("volume", 152, 170),
    ("turnover", 170, 188),
    ("isin", 230, 242),
]

# Fields stored in cents in the file and divided by 100 on read.
CENT_FIELDS = {"open", "high", "low", "avg", "close", "best_buy", "best_sell", "turnover"}
# Fields read as whole numbers.
COUNT_FIELDS = {"trades", "volume"}

# Trailer record: record type '99' and the file's record count at 1-based 32..42.
TRAILER_RECORD_TYPE = "99"
TRAILER_COUNT_START = 32
TRAILER_COUNT_LENGTH = 11
