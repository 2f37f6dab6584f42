"""The quote history table: a Parquet folder partitioned by month.

Upserts rewrite only the months a batch touches: stored rows whose key the batch
does not carry, plus the batch's winning rows. Every other month's files stay
untouched. A run that breaks off while months are exchanged is made good by the
next one (:mod:`tickwise.sources.month_swap`). One writer at a time is assumed.

Quote key: (date, ticker, bdi_code, market), NULL equal to NULL. Within a
batch, of rows sharing a key the one with the greatest ordering value wins.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, QUOTE_KEY
from tickwise.sources.month_swap import MONTH, finish_swaps, replace_months, write_by_month
from tickwise.sources.storage import fresh_path, path_exists, remove_own_path

log = logging.getLogger(__name__)

LANDED = "landed"  # sorts archive rows as they landed; not part of the history
TABLE_SCHEMA = T.StructType(
    [*HISTORY_SCHEMA.fields, T.StructField(LANDED, T.StringType()), T.StructField(MONTH, T.StringType())]
)


def month_of(date: Column) -> Column:
    """Partition value of a date: 'yyyy-MM' (NULL dates share one partition)."""
    return F.date_format(date, "yyyy-MM")


def as_history(df: DataFrame) -> DataFrame:
    """The 18 history columns, by name, cast to the table types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields])


def read_history(spark: SparkSession, path: str, months: Sequence[str] | None = None) -> DataFrame:
    """The stored history; with ``months`` only those partitions are listed and read."""
    df = spark.read.schema(TABLE_SCHEMA).parquet(path)
    if months is not None:
        df = df.filter(F.col(MONTH).isin(list(months)))
    return df.select(*HISTORY_COLUMNS)


def create_history_table(df: DataFrame, path: str) -> None:
    """Create the table from ``df``; if it already exists, change nothing."""
    (
        as_history(df)
        .withColumn(MONTH, month_of(F.col("date")))
        .hint("rebalance", MONTH)
        .sortWithinPartitions(MONTH, "ticker")
        .write.mode("ignore")
        .partitionBy(MONTH)
        .parquet(path)
    )


def create_empty_like(spark: SparkSession, path: str) -> None:
    """Create an empty table with the history schema, if none exists."""
    empty = spark.createDataFrame([], HISTORY_SCHEMA)
    create_history_table(empty, path)


def latest_per_key(
    batch: DataFrame, order: Sequence[str], key: Sequence[str] = QUOTE_KEY, extra: Sequence[str] = ()
) -> DataFrame:
    """One row per key: the one with the greatest ``order`` values, with ``extra`` columns kept.

    A ``max_by`` aggregate: partial results combine before the shuffle, so a
    key repeated very often costs no more than its partial winners.
    """
    columns = [*HISTORY_COLUMNS, *extra]
    packed = F.struct(*[F.col(c) for c in columns])
    ranked = F.struct(*[F.col(c) for c in order])
    won = batch.groupBy(*key).agg(F.max_by(packed, ranked).alias("row"))
    return won.select(*[F.col("row").getField(c).alias(c) for c in columns])


def _merged_by_stamp(stored: DataFrame, winners: DataFrame, key: Sequence[str]) -> DataFrame:
    """``stored`` with the winners in place of rows of the same key, except rows that landed later."""

    def against(other: DataFrame) -> tuple[DataFrame, Column]:
        renamed = other.select(*[F.col(c).alias(f"other_{c}") for c in [*key, LANDED]])
        return renamed, reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in key])

    new, same = against(winners)
    outdated = F.coalesce(F.col(LANDED) <= F.col(f"other_{LANDED}"), F.lit(True))
    old, same_old = against(stored.where(F.col(LANDED).isNotNull()))
    return stored.join(new, same & outdated, "left_anti").unionByName(
        winners.join(old, same_old & (F.col(f"other_{LANDED}") > F.col(LANDED)), "left_anti")
    )


def replace_keys(stored: DataFrame, winners: DataFrame, key: Sequence[str] = QUOTE_KEY) -> DataFrame:
    """Stored rows whose key the winners do not carry, plus the winners."""
    keys = winners.select(*key).distinct()
    cond = None
    for c in key:
        part = stored[c].eqNullSafe(keys[c])
        cond = part if cond is None else cond & part
    kept = stored.join(keys, cond, "left_anti")
    return as_history(kept).unionByName(as_history(winners))


def merged_history(
    stored: DataFrame, batch: DataFrame, order: Sequence[str], key: Sequence[str] = QUOTE_KEY
) -> DataFrame:
    """The history after applying ``batch``, as a DataFrame (no write)."""
    return replace_keys(stored, latest_per_key(batch, order, key), key)


@dataclass
class HistoryStats:
    total_records: int
    earliest: object
    latest: object


def history_stats(history: DataFrame) -> DataFrame:
    """One row: total_records, earliest and latest non-null date."""
    return history.agg(
        F.count(F.lit(1)).cast("long").alias("total_records"),
        F.min("date").alias("earliest"),
        F.max("date").alias("latest"),
    )


def last_available_date(history: DataFrame) -> DataFrame:
    """One row: the latest non-null date, or NULL."""
    return history.agg(F.max("date").alias("latest"))


def collect_stats(history: DataFrame) -> HistoryStats:
    row = history_stats(history).first()
    return HistoryStats(row["total_records"], row["earliest"], row["latest"])


def upsert_history(
    spark: SparkSession,
    batch: DataFrame,
    order: Sequence[str],
    path: str,
    key: Sequence[str] = QUOTE_KEY,
    stamp: Column | None = None,
) -> list[str]:
    """Apply ``batch`` to the table at ``path``; return the months rewritten.

    With ``stamp`` the table remembers when each row landed, and a row of the
    batch does not replace a stored one of a greater stamp.

    Creates the table with the batch's rows if it does not exist, and first completes
    what an earlier run left half-way.
    """
    started = time.time()
    batch = batch.withColumn(LANDED, F.lit(None).cast("string") if stamp is None else stamp)
    winners = latest_per_key(batch, order, key, [LANDED]).withColumn(MONTH, month_of(F.col("date")))
    staged_winners = fresh_path(spark, "upsert-batch")
    winners.write.partitionBy(MONTH).parquet(staged_winners)
    try:
        winners = spark.read.schema(TABLE_SCHEMA).parquet(staged_winners)
        months = [
            r[MONTH] for r in winners.select(MONTH).distinct().collect()
        ]
        if path_exists(spark, path) and finish_swaps(spark, path, TABLE_SCHEMA):
            log.warning("upsert: completed an earlier load of %s that had broken off", path)
        if not months:
            log.info("upsert: empty batch, nothing to do")
            return []
        if not path_exists(spark, path):
            write_by_month(winners, path)
            log.info("upsert: created %s with %d month(s)", path, len(months))
            return sorted(m for m in months if m is not None)
        touched = [m for m in months if m is not None]
        stored = read_history_partitions(spark, path, touched, None in months)
        merged = _merged_by_stamp(stored, winners.select(*HISTORY_COLUMNS, LANDED), key)
        replace_months(merged.withColumn(MONTH, month_of(F.col("date"))), path)
        log.info(
            "upsert: rewrote %d month(s) of %s in %.2f s", len(months), path, time.time() - started
        )
        return sorted(touched) + ([None] if None in months else [])
    finally:
        remove_own_path(spark, staged_winners)


def read_history_partitions(
    spark: SparkSession, path: str, months: Sequence[str], with_null_month: bool
) -> DataFrame:
    """Rows of the listed months (and of the NULL-date partition when asked)."""
    df = spark.read.schema(TABLE_SCHEMA).parquet(path)
    cond = F.col(MONTH).isin(list(months))
    if with_null_month:
        cond = cond | F.col(MONTH).isNull()
    return df.filter(cond).select(*HISTORY_COLUMNS, LANDED)
