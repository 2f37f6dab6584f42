"""The volatility forecast: what it may learn from, and how well it does."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.frames import assert_same_rows, data_dir
from tickwise import jobs
from tickwise.operators.features import return_features
from tickwise.plans import forecast

SPLIT = jobs.FORECAST_SPLIT


@pytest.fixture(scope="module")
def history(spark):
    return jobs.history(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def rows(history):
    return forecast.examples(history).cache()


def test_outcome_is_the_volatility_five_rows_later(history, rows):
    later = return_features(history).select("ticker", (F.col("position") - 5).alias("position"), F.col("rolling_volatility_5").alias("later"))
    both = rows.join(later, ["ticker", "position"], "left")
    assert both.where(~F.col("actual").eqNullSafe(F.col("later"))).isEmpty()
    assert not both.where("actual is null").isEmpty()


def test_beats_the_mean_and_can_be_loaded_again(rows, tmp_path):
    model = forecast.train(rows, SPLIT)
    held_out = rows.where(F.col("date") >= F.lit(SPLIT))
    scored = forecast.forecast(model, held_out)
    error = forecast.forecast_error(scored, rows, SPLIT).first()
    assert error.rows > 1000 and error.error <= 0.95 * error.error_of_mean
    assert scored.where("predicted is null or isnan(predicted) or predicted < 0 or predicted > 1e6").isEmpty()
    model.write().save(str(tmp_path / "model"))
    assert_same_rows(forecast.forecast(PipelineModel.load(str(tmp_path / "model")), held_out), scored.toPandas(), ["ticker", "position"])


def test_later_quotes_do_not_change_a_forecast(history, rows):
    until = dt.date(2024, 11, 1)
    wanted = rows.where(F.col("date").between(F.lit(SPLIT), F.lit(until)))
    before = forecast.examples(history.where(F.col("date") <= F.lit(until)))
    got = forecast.forecast(forecast.train(before, SPLIT), before.where(F.col("date") >= F.lit(SPLIT)))
    want = forecast.forecast(forecast.train(rows, SPLIT), wanted)
    assert_same_rows(got.drop("actual"), want.drop("actual").toPandas(), ["ticker", "position"])


def test_without_anything_to_learn_from_volatility_stays_as_it_is(rows):
    assert forecast.train(rows, dt.date(2000, 1, 1)) is None
    assert forecast.forecast(None, rows).where("predicted is null").isEmpty()
    assert forecast.forecast(None, rows.limit(0)).isEmpty()


def test_examples_are_read_without_joins_or_shuffles(history):
    plan = forecast.examples(history)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
