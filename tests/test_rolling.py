import datetime as dt

from pyspark.sql import functions as F

from tickwise.functions.columns import rolling
from tickwise.functions.schema import HISTORY_SCHEMA
from tickwise.operators.features import AGGREGATES, build_features
from tickwise.operators.rolling import with_rolling
from tickwise.operators.series import series_window
from tickwise.sources.fixed_width import parse_quote_lines


def quotes(spark):
    """Invented series of 1 to 60 rows with missing, infinite and equal prices."""
    rows = []
    for k, n in enumerate((60, 1, 5, 23, 4, 37)):
        for i in range(n):
            close = None if i % 17 == 11 else float("inf") if i == 40 else 7.1 if i < 9 else (i * 37 % 23) / 7
            rows.append({"ticker": f"T{k}", "date": dt.date(2024, 1, 1) + dt.timedelta(i), "close": close, "volume": i * k})
    return spark.createDataFrame([[r.get(f.name) for f in HISTORY_SCHEMA] for r in rows], HISTORY_SCHEMA)


def test_rolling_values_equal_window_functions_across_batches(spark):
    w = series_window()
    df = quotes(spark).withColumn("position", F.row_number().over(w).cast("long"))
    rolled = {f"{how}_{c}_{n}": (how, c, n) for how in AGGREGATES for c in ("close", "volume") for n in (2, 5, 20)}
    by_window = df.select("ticker", "position", *[rolling(AGGREGATES[how], F.col(c), n, w).alias(k) for k, (how, c, n) in rolled.items()])
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(size, 7)
    try:
        found = with_rolling(df.select("ticker", "position", "close", "volume"), ["ticker"], "position", rolled, ["close", "volume"])
        found = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.unset(size)
    assert found == sorted(map(tuple, by_window.collect()))


def test_feature_table_adds_up_no_frame_anew_for_every_row(spark):
    plan = build_features(quotes(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "specifiedwindowframe(RowFrame, -19" not in plan


def test_each_field_of_a_quote_line_is_cut_once(spark):
    lines = spark.createDataFrame([("x",)], "value string")
    plan = parse_quote_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("substring(value#") == 18 + 1  # and the date once more, to tell quote lines
