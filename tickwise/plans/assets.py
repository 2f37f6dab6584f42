"""What is known of each asset over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.series import last_of_each
from tickwise.sources.storage import materialize


def asset_periods(history: DataFrame) -> DataFrame:
    """The company and ISIN of every ticker, with the period in which it carried them.

    A period lasts until the day before the next one of the ticker; the last one is open
    (``valid_to`` NULL). A pair that comes back after another one starts a new period.
    Quotes without date, company or ISIN tell nothing. ``sessions`` counts the dates with
    a quote. Each ticker has one row per date here, so its series stays small.
    """
    known = history.dropna(subset=["date", "company", "isin"])
    days = last_of_each(known, ["ticker", "date"], ["ticker", "date", "company", "isin"])
    in_order = Window.partitionBy("ticker").orderBy("date")
    pair = F.struct("company", "isin")
    changed = ~F.lag(pair).over(in_order).eqNullSafe(pair)
    periods = (
        days.withColumn("_new", changed.cast("int"))
        .withColumn("_period", F.sum("_new").over(in_order))
        .groupBy("ticker", "_period", "company", "isin")
        .agg(F.min("date").alias("valid_from"), F.count(F.lit(1)).alias("sessions"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("ticker").orderBy("_period"))
    return periods.select(
        "ticker", "company", "isin", "valid_from", F.date_sub(following, 1).alias("valid_to"), "sessions"
    )


def _securities(pairs: DataFrame) -> DataFrame:
    """The smallest ticker that each ticker of ``pairs`` (``ticker``, ``isin``) is linked with, over any number of steps.

    In each pass a ticker takes the smallest name found through its ISINs, and then the one
    that this name has taken itself, so that long chains close in a few passes.
    """
    names = pairs.select("ticker", F.col("ticker").alias("security")).distinct()
    while True:
        by_isin = pairs.join(names, "ticker").groupBy("isin").agg(F.min("security").alias("security"))
        near = pairs.join(by_isin, "isin").groupBy("ticker").agg(F.min("security").alias("near"))
        taken = near.select(F.col("ticker").alias("near"), F.col("near").alias("security"))
        found = materialize(near.join(taken, "near").select("ticker", "security"))
        if found.exceptAll(names).isEmpty():
            return found
        names = found


def linked_tickers(history: DataFrame) -> DataFrame:
    """Which trading codes stand for one security: those that carried the same ISIN, or are linked through others.

    ``security`` is the smallest code of the group and ``tickers`` the group's size. A
    missing or blank ISIN links nothing. ``first_date`` and ``last_date`` tell when the
    code itself was quoted.
    """
    pairs = materialize(history.where("ticker is not null and trim(isin) <> ''").select("ticker", "isin").distinct())
    dates = history.where("ticker is not null").groupBy("ticker").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    named = dates.join(_securities(pairs), "ticker", "left").withColumn("security", F.coalesce("security", "ticker"))
    sizes = named.groupBy("security").agg(F.count(F.lit(1)).alias("tickers"))
    return named.join(sizes, "security").select("ticker", "security", "tickers", "first_date", "last_date")
