"""Forecast each ticker's volatility over its next five quotes from its features."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.schema import FEATURE_COLUMNS
from tickwise.operators.features import complete_features, feature_rows
from tickwise.sources.storage import kept

log = logging.getLogger(__name__)

AHEAD = 5
TARGET = "rolling_volatility_5"
LARGEST = 1e6


def examples(history: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """Complete feature rows with ``actual``, the volatility ``ahead`` rows later, and that row's date ``known_on``.

    They are found in the pass over the series that computes the features, and stored once, since training,
    scoring and the error all read them.
    """
    rows = complete_features(feature_rows(history, ahead=ahead, later=[TARGET, "date"]))
    outcome = [F.col(f"later_{TARGET}").alias("actual"), F.col("later_date").alias("known_on")]
    return kept(rows.select("ticker", "position", "date", *FEATURE_COLUMNS, *outcome), "volatility-examples")


def _input(name: str) -> Column:
    """A feature on a scale on which large values do not drown small ones; infinite ones count as very large."""
    value = F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.col(name).cast("double")))
    return F.signum(value) * F.log1p(F.abs(value) * 100)


def model_inputs(rows: DataFrame) -> DataFrame:
    """``rows`` with one ``in_`` column per feature."""
    return rows.withColumns({f"in_{c}": _input(c) for c in FEATURE_COLUMNS})


def train(rows: DataFrame, split: dt.date) -> PipelineModel | None:
    """A linear model fitted to all examples whose outcome was known before ``split``; None if there are none.

    It takes one pass that adds up products of features, whatever the number of examples.
    """
    known = model_inputs(rows.where((F.col("known_on") < F.lit(split)) & F.col("actual").isNotNull()))
    if known.isEmpty():
        return None
    vector = VectorAssembler(inputCols=[f"in_{c}" for c in FEATURE_COLUMNS], outputCol="features")
    line = LinearRegression(featuresCol="features", labelCol="actual", predictionCol="forecast", solver="normal", regParam=1e-6)
    return Pipeline(stages=[vector, line]).fit(known)


def forecast(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """``predicted`` volatility of every row: never negative, and the present one where there is no model."""
    if model is None:
        predicted = F.least(F.col(TARGET), F.lit(LARGEST))
    else:
        rows, predicted = model.transform(model_inputs(rows)), F.greatest(F.col("forecast"), F.lit(0.0))
    return rows.select("ticker", "position", "date", "actual", predicted.alias("predicted"))


def forecast_error(scored: DataFrame, rows: DataFrame, split: dt.date) -> DataFrame:
    """One row: held-out rows with an outcome, the root mean squared error, and that of forecasting the mean."""
    known = rows.where(F.col("known_on") < F.lit(split)).agg(F.avg("actual").alias("mean"))
    square = lambda guess: F.sqrt(F.avg(F.pow(F.col("actual") - guess, F.lit(2))))
    return scored.where("actual is not null").join(F.broadcast(known)).agg(
        F.count(F.lit(1)).alias("rows"), square(F.col("predicted")).alias("error"), square(F.col("mean")).alias("error_of_mean")
    )
