"""Rank correlations of features with coming returns against pandas."""

import datetime as dt

import numpy as np
import pytest

from tests.frames import data_dir
from tickwise import jobs
from tickwise.functions.schema import FEATURE_COLUMNS, HISTORY_COLUMNS, HISTORY_SCHEMA
from tickwise.plans.relevance import feature_relevance, return_examples


def test_relevance_equals_pandas(spark):
    examples = return_examples(jobs.history(spark, data_dir("sf0.01"))).checkpoint()
    found = {r.feature: r for r in feature_relevance(examples).collect()}
    assert list(found) == FEATURE_COLUMNS
    sessions = [day for _, day in examples.toPandas().groupby("date") if len(day) >= 10]
    for name in FEATURE_COLUMNS:
        ranks = [(day[name].rank(), day["coming"].rank()) for day in sessions]
        expected = [a.corr(b) for a, b in ranks if a.nunique() > 1 and b.nunique() > 1]
        assert found[name].sessions == len(expected)
        if expected:
            assert found[name].mean_correlation == pytest.approx(np.mean(expected), abs=1e-9)
    nothing = feature_relevance(examples.limit(0)).collect()
    assert [(r.sessions, r.mean_correlation, r.deviation) for r in nothing] == [(0, None, None)] * len(FEATURE_COLUMNS)


def test_features_of_a_session_are_ranked_apart(spark):
    columns = ", ".join(f"{c} double" for c in ["coming", *FEATURE_COLUMNS])
    plan = feature_relevance(spark.createDataFrame([], f"date date, {columns}"))._jdf.queryExecution().toString()
    windows = [line for line in plan.splitlines() if " Window [" in line]
    assert windows and all("[date#" in line and ", feature#" in line for line in windows)


def test_series_without_round_lots_are_left_out_before_features_are_computed(spark):
    def series(ticker, codes):
        for n in range(40):
            prices = dict.fromkeys(("open", "high", "low", "best_buy", "best_sell"), 2.0)
            day = {"date": dt.date(2025, 1, 1) + dt.timedelta(n), "ticker": ticker, "bdi_code": codes[n % len(codes)]}
            yield tuple((dict.fromkeys(HISTORY_COLUMNS) | day | prices | {"close": 1.0 + n % 7, "volume": 5}).values())

    rows = [*series("MIXED", ["02", "96", None]), *series("ODD", ["96"]), *series("NONE", [None]), *series(None, ["02"])]
    examples = return_examples(spark.createDataFrame(rows, HISTORY_SCHEMA))
    found = {r.date: r.coming for r in examples.collect()}
    # the quotes between round lots still count as rows of the series
    expected = {dt.date(2025, 1, 1) + dt.timedelta(n): (1 + (n + 5) % 7) / (1 + n % 7) - 1 for n in range(21, 35, 3)}
    assert found == pytest.approx(expected)
    plan = examples._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan[plan.rindex("Window [") :]
