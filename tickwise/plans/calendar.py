"""Business days of the exchange.

A day is open when it is Monday to Friday and not a listed holiday of scope
'national' or 'exchange' (regional holidays trade). The previous business
day of a date is the latest open day strictly before it.

The search looks back over a bounded set of candidate days per distinct
date. The bound is exact, not a guess: any 7 consecutive days hold 5
weekdays, so ``7 * (H // 5 + 2)`` days back always contain an open day when
H holidays are listed. The holiday list is small (tens of rows a year) and
is broadcast after its size is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import utc_date

CLOSED_SCOPES = ("national", "exchange")
BROADCAST_LIMIT_ROWS = 1_000_000


def closed_dates(holidays: DataFrame) -> DataFrame:
    """Distinct dates on which the exchange is closed by a holiday."""
    return (
        holidays.filter(F.col("scope").isin(*CLOSED_SCOPES))
        .select(F.col("date").alias("closed_date"))
        .distinct()
    )


def _small(df: DataFrame) -> tuple[DataFrame, int]:
    n = df.count()
    return (F.broadcast(df) if n <= BROADCAST_LIMIT_ROWS else df), n


def is_weekday(day: Column) -> Column:
    return F.weekday(day) < 5


def with_open_flag(days: DataFrame, day: str, holidays: DataFrame, out: str = "open") -> DataFrame:
    """Add ``out``: the day is a weekday and not a closing holiday."""
    closed, _ = _small(closed_dates(holidays))
    flagged = days.join(closed, F.col(day) == F.col("closed_date"), "left")
    return flagged.withColumn(
        out, is_weekday(F.col(day)) & F.col("closed_date").isNull()
    ).drop("closed_date")


def with_previous_business_day(
    df: DataFrame, day: str, holidays: DataFrame, out: str = "business_day"
) -> DataFrame:
    """Add ``out``: the latest open day strictly before ``day`` (NULL if ``day`` is NULL)."""
    closed, n_closed = _small(closed_dates(holidays))
    depth = 7 * (n_closed // 5 + 2)
    targets = df.select(F.col(day).alias("_target")).filter(F.col("_target").isNotNull()).distinct()
    candidates = targets.select(
        "_target", F.explode(F.sequence(F.lit(1), F.lit(depth))).alias("_back")
    ).withColumn("_cand", F.date_sub(F.col("_target"), F.col("_back")))
    candidates = candidates.filter(is_weekday(F.col("_cand")))
    candidates = candidates.join(closed, F.col("_cand") == F.col("closed_date"), "left_anti")
    best = candidates.groupBy("_target").agg(F.max("_cand").alias(out))
    return df.join(best, F.col(day) == F.col("_target"), "left").drop("_target")


def day_range(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per calendar day in [start, end]."""
    days = (end - start).days + 1
    return (
        spark.range(0, max(days, 0))
        .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))
    )


def session_calendar(
    spark: SparkSession, holidays: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Each day of [start, end]: open flag and previous business day."""
    days = day_range(spark, start, end)
    days = with_open_flag(days, "day", holidays)
    out = with_previous_business_day(days, "day", holidays, "previous_business_day")
    return out.select("day", "open", "previous_business_day")


def open_days(spark: SparkSession, holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Open days of [start, end] as ``session_date``."""
    days = with_open_flag(day_range(spark, start, end, "session_date"), "session_date", holidays)
    return days.filter("open").drop("open")


def with_latest_session(df: DataFrame, day: str, history: DataFrame, out: str = "business_day") -> DataFrame:
    """Add ``out``: the latest date of ``history`` strictly before ``day`` (NULL if there is none).

    Dates are compared inside their month; what lies before is the last session of an
    earlier month, of which there are few.
    """
    sessions = history.select(F.col("date").alias("_day")).where("_day is not null").distinct()
    sessions = sessions.withColumn("_session", F.col("_day"))
    targets = df.select(F.col(day).alias("_day")).where("_day is not null").distinct()
    days = targets.join(sessions, "_day", "full").withColumn("_month", F.trunc("_day", "month"))
    before = lambda w, c: F.max(c).over(w.rowsBetween(Window.unboundedPreceding, -1))
    months = days.groupBy("_month").agg(F.max("_session").alias("_last"))
    months = months.select("_month", before(Window.orderBy("_month"), "_last").alias("_earlier"))
    same_month = before(Window.partitionBy("_month").orderBy("_day"), "_session")
    found = days.withColumn("_same", same_month).join(months, "_month")
    found = found.select("_day", F.coalesce("_same", "_earlier").alias(out))
    return df.join(found, F.col(day) == F.col("_day"), "left").drop("_day")


def _targets(requests: DataFrame) -> DataFrame:
    """One row per request: its ``target_date``, or the UTC date of ``requested_at`` when that is NULL."""
    target = F.coalesce(F.col("target_date"), utc_date(F.col("requested_at"))).alias("target")
    return requests.dropDuplicates(["request_id"]).select("request_id", target)


def business_day_fallback(requests: DataFrame, history: DataFrame) -> DataFrame:
    """For each distinct request: its target and the latest stored session before it, holidays unknown."""
    return with_latest_session(_targets(requests), "target", history).select("request_id", "target", "business_day")


def previous_business_day(
    requests: DataFrame, holidays: DataFrame | None, history: DataFrame | None = None
) -> DataFrame:
    """For each distinct request: its target and the last business day before it.

    With ``history``, a missing or empty holiday list is made up for by the stored sessions.
    """
    if history is not None and (holidays is None or holidays.isEmpty()):
        return business_day_fallback(requests, history)
    out = with_previous_business_day(_targets(requests), "target", holidays)
    return out.select("request_id", "target", "business_day")


def previous_business_day_of(spark: SparkSession, run_date: dt.date, holidays: DataFrame) -> dt.date | None:
    """The business day before one date, as a Python value (for scheduling a run).

    Stored sessions are no help here: a day not loaded yet is what the run is for.
    """
    one = spark.createDataFrame([(run_date,)], "run_date date")
    row = with_previous_business_day(one, "run_date", holidays).first()
    return row["business_day"] if row else None
