"""How well each feature orders the shares of a session by their coming return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.schema import FEATURE_COLUMNS
from tickwise.operators.features import complete_features, feature_rows
from tickwise.plans.market import ROUND_LOT
from tickwise.sources.storage import kept

AHEAD = 5
MIN_SHARES = 10


def return_examples(history: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """Features of each share and session with ``coming``, its return over the next ``ahead`` quotes, where it has one.

    Series without a round-lot quote (options, odd lots) give no example and are left out before
    features are computed. The tickers that stay are stored first, so that the join is planned by their true size.
    """
    shares = kept(history.where(F.col("bdi_code") == ROUND_LOT).select("ticker").distinct(), "round-lot-tickers")
    series = history.join(shares, "ticker", "left_semi")
    rows = complete_features(feature_rows(series, ahead=ahead, later=["close"])).where(F.col("bdi_code") == ROUND_LOT)
    last = (
        rows.groupBy("ticker", "date")
        .agg(F.max_by(F.struct("close", "later_close", *FEATURE_COLUMNS), "position").alias("row"))
        .select("date", "row.*")
    )
    coming = F.round(F.when(F.col("close") != 0, F.try_divide("later_close", "close") - 1), 9)
    values = [F.round(F.col(c).cast("double"), 9).alias(c) for c in FEATURE_COLUMNS]
    return last.select("date", coming.alias("coming"), *values).dropna(subset=["coming"])


def _mean_rank(name: str) -> Column:
    """Rank within the session and feature; equal values share the mean of their ranks."""
    in_order = Window.partitionBy("date", "feature").orderBy(name)
    return (F.rank().over(in_order) + F.count(F.lit(1)).over(in_order)) / 2


def feature_relevance(examples: DataFrame, min_shares: int = MIN_SHARES) -> DataFrame:
    """Per feature, the mean and deviation over sessions of its rank correlation with the coming return.

    A session counts if it has ``min_shares`` examples and neither side is constant.
    Each feature of a session is ranked on its own, so a task never sorts all features at once.
    """
    pairs = [F.struct(F.lit(k).alias("feature"), F.col(c).alias("value")) for k, c in enumerate(FEATURE_COLUMNS)]
    values = examples.select("date", "coming", F.inline(F.array(*pairs)))
    ranks = values.select("date", "feature", _mean_rank("value").alias("value"), _mean_rank("coming").alias("coming"))
    n = F.count(F.lit(1))
    spread = lambda a, b: F.sum(F.col(a) * F.col(b)) - n * (n + 1) * (n + 1) / 4
    sessions = ranks.groupBy("date", "feature").agg(
        n.alias("n"),
        spread("value", "value").alias("own"),
        spread("coming", "coming").alias("other"),
        spread("value", "coming").alias("joint"),
    )
    correlations = sessions.where(F.col("n") >= min_shares).select(
        "feature", F.try_divide("joint", F.sqrt(F.col("own") * F.col("other"))).alias("correlation")
    )
    summary = []
    for k, c in enumerate(FEATURE_COLUMNS):
        of_feature = F.when(F.col("feature") == k, F.col("correlation"))
        summary.append(
            F.struct(
                F.lit(c).alias("feature"),
                F.count(of_feature).alias("sessions"),
                F.avg(of_feature).alias("mean_correlation"),
                F.stddev_samp(of_feature).alias("deviation"),
            )
        )
    return correlations.agg(F.array(*summary).alias("features")).select(F.inline("features"))
