"""Long series split into blocks give the same features as the single-task plan."""

import pytest

from tests.frames import assert_same_rows, data_dir
from tickwise import jobs
from tickwise.operators import features as fe

FAMILIES = [
    ("feature_rows", ["ticker", "position"]),
    ("return_features", ["ticker", "position"]),
    ("trend_features", ["ticker", "position"]),
    ("oscillator_features", ["ticker", "position"]),
    ("volume_features", ["ticker", "position"]),
    ("close_return_features", ["ticker", "position"]),
    ("moving_average_features", ["ticker", "position"]),
    ("ema_macd", ["ticker", "position"]),
    ("breakout_watch", ["ticker"]),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,key", FAMILIES, ids=[f[0] for f in FAMILIES])
def test_split_plan_matches_single_plan(spark, size, name, key):
    history = jobs.history(spark, data_dir(size))
    job = getattr(fe, name)
    single = job(history, split_rows=None).toPandas()
    # Blocks of 30 rows: every series of the test data spans several blocks.
    split = job(history, split_rows=30)
    assert_same_rows(split, single, key=key)


def test_split_rows_must_exceed_halo(spark):
    history = jobs.history(spark, data_dir("odd"))
    with pytest.raises(ValueError):
        fe.feature_rows(history, split_rows=10)


def test_bucket_numbering_matches_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tickwise.operators.series import number_within

    # Three groups, one holding most rows; buckets of 3 consecutive order values.
    rows = [("big", i) for i in range(200)] + [("small", i) for i in range(0, 40, 3)] + [("one", 7)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = number_within(df, ["g"], F.floor(F.col("v") / 3), [F.col("v")], "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("v")).cast("long"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_later_rows_are_found_across_blocks(spark):
    history = jobs.history(spark, data_dir("sf0.01"))
    later = {"ahead": 5, "later": ["close", "date"]}
    single = fe.feature_rows(history, split_rows=None, **later).toPandas()
    assert single["later_close"].notna().any()
    assert_same_rows(fe.feature_rows(history, split_rows=30, **later), single, key=["ticker", "position"])
