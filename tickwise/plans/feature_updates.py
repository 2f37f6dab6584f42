"""Bring a stored feature table up to date after new files changed the history.

Only tickers with a changed quote are computed anew, and only their rows from the first
changed session on are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.schema import FEATURE_SCHEMA, FEATURE_TABLE_COLUMNS, HISTORY_COLUMNS, QUOTE_KEY
from tickwise.operators.features import build_features
from tickwise.plans.ingest import ARCHIVE_ORDER, MONTHLY_ORDER, parse_monthly_files
from tickwise.sources.archives import stamped_archive_rows
from tickwise.sources.history_table import as_history, latest_per_key, month_of, replace_keys
from tickwise.sources.month_swap import MONTH, finish_swaps, replace_months, write_by_month

TABLE_SCHEMA = T.StructType([*FEATURE_SCHEMA.fields, T.StructField(MONTH, T.StringType())])


def delivered_quotes(lines: DataFrame, archives: DataFrame) -> DataFrame:
    """The quotes that stand after monthly files and then archives are loaded, one per key."""
    monthly = latest_per_key(parse_monthly_files(lines), MONTHLY_ORDER)
    return replace_keys(monthly, latest_per_key(stamped_archive_rows(archives), ARCHIVE_ORDER))


def _by_sessions(quotes: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Quotes of sessions that ``other`` has too (``left_semi``) or has not (``left_anti``).

    Sessions are calendar days, of which there are few however many quotes there are, so they are broadcast.
    """
    return quotes.join(F.broadcast(other.select("date").distinct()), "date", how)


def first_changes(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per ticker, the first session on which ``delivered`` changes ``history``; unchanged tickers are left out.

    Quotes of a session that is not stored yet are changes. In other sessions, only stored
    rows whose key was delivered again can differ. Equal rows cancel each other out, repeats
    counted.
    """
    new = _by_sessions(delivered, history, "left_anti").select("ticker", "date")
    again = _by_sessions(delivered, history, "left_semi")
    keys = again.select(*[F.col(k).alias(f"_{k}") for k in QUOTE_KEY])
    same = F.lit(True)
    for k in QUOTE_KEY:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    stored = _by_sessions(history, delivered, "left_semi")
    replaced = stored.join(keys, same, "left_semi").withColumn("_n", F.lit(1))
    both = replaced.unionByName(again.withColumn("_n", F.lit(-1)))
    differ = both.groupBy(*HISTORY_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0").select("ticker", "date")
    changed = differ.unionByName(new).dropna(subset=["ticker", "date"])
    return changed.groupBy("ticker").agg(F.min("date").alias("first_change"))


def updated_features(history: DataFrame, delivered: DataFrame, changes: DataFrame) -> DataFrame:
    """Feature rows of changed tickers from their first changed session on.

    Stored quotes of sessions without a delivery stay as they are and are not looked up in it.
    """
    merged = replace_keys(_by_sessions(history, delivered, "left_semi"), delivered)
    current = merged.unionByName(as_history(_by_sessions(history, delivered, "left_anti")))
    rows = build_features(current.join(changes, "ticker"), carried=["first_change"])
    return rows.where("date >= first_change").select(*FEATURE_TABLE_COLUMNS)


def create_monthly_features(features: DataFrame, path: str) -> None:
    """Store a feature table by month, so that parts of it can be replaced."""
    write_by_month(features.withColumn(MONTH, month_of(F.col("date"))), path)


def read_monthly_features(spark: SparkSession, path: str) -> DataFrame:
    """The rows of such a table."""
    return _stored(spark, path).where("ticker is not null").select(*FEATURE_TABLE_COLUMNS)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def replace_features(spark: SparkSession, path: str, changes: DataFrame, updates: DataFrame) -> None:
    """Put ``updates`` in place of the rows of changed tickers from their first changed session on.

    Months before the first change of all are not touched. A month may lose its last row;
    a row without ticker, which readers skip, stands for each rewritten month so that it
    is replaced even then.
    """
    finish_swaps(spark, path, TABLE_SCHEMA)
    start = changes.agg(month_of(F.min("first_change"))).first()[0]
    if start is None:
        return
    stored = _stored(spark, path).where(F.col(MONTH) >= start)
    kept = (
        stored.where("ticker is not null")
        .join(changes, "ticker", "left")
        .where("first_change is null or date < first_change")
        .select(*TABLE_SCHEMA.names)
    )
    marks = stored.select(MONTH).distinct()
    rows = kept.unionByName(updates.withColumn(MONTH, month_of(F.col("date")))).unionByName(marks, allowMissingColumns=True)
    replace_months(rows, path)
