"""Checks on stored history and incoming quote files.

All checks are aggregations that combine partially before any shuffle, so a
single hot ticker, key or file costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.schema import (
    CENT_FIELDS,
    COUNT_FIELDS,
    FEATURE_COLUMNS,
    HISTORY_COLUMNS,
    QUOTE_KEY,
    TRAILER_COUNT_LENGTH,
    TRAILER_COUNT_START,
    TRAILER_RECORD_TYPE,
)
from tickwise.plans.calendar import with_open_flag
from tickwise.sources.fixed_width import field_columns, is_quote_line

ONE_HOT_COLUMNS = ("type", "market", "currency")
ONE_HOT_MAX_VALUES = 20


def history_key_conflicts(history: DataFrame) -> DataFrame:
    """Quote keys stored more than once: row count and number of distinct versions.

    versions = 1 means exact repeats; more means the copies disagree. Two
    aggregation levels (per distinct row, then per key) keep it linear.
    """
    per_row = history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*QUOTE_KEY).agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("versions")
    )
    return per_key.filter(F.col("rows") > 1).select(
        "date", "ticker", "bdi_code", "market", "rows", "versions"
    )


def non_empty_columns(history: DataFrame) -> DataFrame:
    """Per history column: non-null value count and whether it is kept.

    Columns that are empty over the whole input can be dropped before feature
    work. One aggregate pass counts every column.
    """
    counts = history.agg(*[F.count(F.col(c)).cast("long").alias(c) for c in HISTORY_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in HISTORY_COLUMNS)
    long_form = counts.selectExpr(f"stack({len(HISTORY_COLUMNS)}, {pairs}) as (column_name, values)")
    return long_form.withColumn("kept", F.col("values") > 0)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """``df`` without the columns that hold no value at all."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    return df.select(*[c for c in df.columns if counts[c] > 0])


def one_hot_vocabulary(history: DataFrame, columns=ONE_HOT_COLUMNS, max_values: int = ONE_HOT_MAX_VALUES) -> DataFrame:
    """Indicator columns one-hot encoding would add, with row counts per value.

    A column qualifies when it has fewer than ``max_values`` distinct non-null
    values. Values are compared exactly.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long_form = history.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, value)")
    per_value = long_form.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    sizes = per_value.groupBy("column_name").agg(F.count(F.lit(1)).alias("_distinct"))
    kept = per_value.join(sizes, "column_name").filter(F.col("_distinct") < max_values)
    return kept.select(
        "column_name",
        "value",
        F.concat(F.col("column_name"), F.lit("_"), F.col("value")).alias("indicator"),
        "rows",
    )


def file_parse_summary(lines: DataFrame) -> DataFrame:
    """Per quote file: line counts, dropped and partly unreadable quote lines, trailer check."""
    v = F.col("value")
    by_name = dict(zip(HISTORY_COLUMNS, field_columns(v)))
    numeric = [by_name[c] for c in HISTORY_COLUMNS if c in CENT_FIELDS or c in COUNT_FIELDS]
    any_null_number = F.lit(False)
    for c in numeric:
        any_null_number = any_null_number | c.isNull()
    quote = is_quote_line(v)
    trailer = F.substring(v, 1, 2) == TRAILER_RECORD_TYPE
    count_text = F.substring(v, TRAILER_COUNT_START, TRAILER_COUNT_LENGTH)
    trailer_count = F.when(
        F.length(count_text) == TRAILER_COUNT_LENGTH,
        F.when(count_text.rlike(r"^[0-9]+\z"), count_text.try_cast("long")),
    )
    agg = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count(F.when(quote, 1)).cast("long").alias("quote_rows"),
        F.count(F.when(quote & by_name["date"].isNull(), 1)).cast("long").alias("null_date_rows"),
        F.count(F.when(quote & any_null_number, 1)).cast("long").alias("null_number_rows"),
        F.max_by(trailer_count, F.when(trailer, F.col("line_no"))).alias("trailer_count"),
    )
    return agg.select(
        "file_name",
        "lines",
        "quote_rows",
        "null_date_rows",
        "null_number_rows",
        "trailer_count",
        (F.col("trailer_count") == F.col("lines")).alias("count_matches"),
    )


def session_quotes(history: DataFrame, session: dt.date, exclude: bool = False) -> DataFrame:
    """Quotes of one session, or (``exclude``) every dated quote of other sessions.

    The date filter reaches the Parquet scan.
    """
    d = F.lit(session).cast("date")
    cond = (F.col("date") != d) if exclude else (F.col("date") == d)
    return history.filter(cond).select(*HISTORY_COLUMNS)


def default_market(df: DataFrame, fill: str = "000") -> DataFrame:
    """``market`` with NULLs set to ``fill``; the column is added when absent."""
    if "market" not in df.columns:
        return df.withColumn("market", F.lit(fill))
    return df.withColumn("market", F.coalesce(F.col("market"), F.lit(fill)))


def add_one_hot_columns(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add one 0/1 column per row of ``vocabulary`` (from :func:`one_hot_vocabulary`).

    The vocabulary holds fewer than 20 values per column by construction, so it
    is collected; each indicator compares its column with the value exactly
    (NULL gives 0). Names may hold spaces or '$'; select them with backticks.
    """
    cols = {}
    for row in vocabulary.select("column_name", "value", "indicator").orderBy("column_name", "value").collect():
        match = F.col(row["column_name"]).eqNullSafe(F.lit(row["value"]))
        cols[row["indicator"]] = F.when(match, 1).otherwise(0).cast("int")
    return df.withColumns(cols) if cols else df


def history_gaps(history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Open sessions between a ticker's first and last stored date with no quote of it.

    Finds days a load missed. Each ticker's span is expanded to calendar days
    (work grows with tickers x span, one row per day, never pairs of quotes),
    closed days are removed with the holiday list, and stored (ticker, date)
    pairs are removed with an anti-join on the distinct stored days.
    """
    dated = history.filter(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    stored = dated.select("ticker", "date").distinct()
    spans = stored.groupBy("ticker").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    days = spans.select("ticker", F.explode(F.sequence("_first", "_last")).alias("session_date"))
    open_days = with_open_flag(days, "session_date", holidays).filter("open").drop("open")
    missing = open_days.join(
        stored.withColumnRenamed("date", "session_date"), ["ticker", "session_date"], "left_anti"
    )
    return missing.select("ticker", "session_date")


def feature_drift(features: DataFrame) -> DataFrame:
    """Per ticker and month of the feature table: rows, rows with an infinite feature, share.

    Infinite features come from zero bids, zero volumes or zero opens in the
    source rows, so a month with a high share points at bad quotes. One
    aggregate, combined partially before the shuffle.
    """
    inf = F.lit(float("inf"))
    any_inf = F.lit(False)
    for c in FEATURE_COLUMNS:
        any_inf = any_inf | (F.abs(F.col(c).cast("double")) == inf)
    month = F.date_format(F.col("date"), "yyyy-MM")
    out = features.groupBy("ticker", month.alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(any_inf, 1)).cast("long").alias("infinite_rows"),
    )
    return out.withColumn("infinite_share", F.col("infinite_rows") / F.col("rows"))
