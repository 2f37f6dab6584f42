"""Loads that break off half-way, archives with two members of one name, and incremental features."""

import datetime as dt
import io
import warnings
import zipfile

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows, data_dir
from tickwise import jobs
from tickwise.functions.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from tickwise.operators.features import build_features
from tickwise.plans import feature_updates as updates
from tickwise.sources import month_swap
from tickwise.sources.archives import archive_lines
from tickwise.sources.history_table import create_history_table, read_history, upsert_history


def _quotes(spark, close, days):
    rows = [tuple((dict.fromkeys(HISTORY_COLUMNS) | {"date": d, "ticker": "AB", "close": close}).values()) for d in days]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_the_next_run_completes_a_load_that_broke_off(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "history")
    days = [dt.date(2025, month, 2) for month in (1, 2, 3)]
    create_history_table(_quotes(spark, 1.0, days), path)
    swap_in = month_swap._swap_in

    def break_off(session, staged, to, schema):
        half = str(tmp_path / "half")
        session.read.schema(schema).parquet(staged).where("month = '2025-01'").write.partitionBy("month").parquet(half)
        swap_in(session, half, to, schema)
        raise RuntimeError("power cut")

    monkeypatch.setattr(month_swap, "_swap_in", break_off)
    with pytest.raises(RuntimeError):
        upsert_history(spark, _quotes(spark, 2.0, days[:2]), ["close"], path)
    monkeypatch.undo()
    assert sorted(r.close for r in read_history(spark, path).collect()) == [1.0, 1.0, 2.0]
    for _ in range(2):  # an empty load is enough, and a second one changes nothing
        upsert_history(spark, _quotes(spark, 2.0, days).limit(0), ["close"], path)
        assert sorted(r.close for r in read_history(spark, path).collect()) == [1.0, 2.0, 2.0]
    upsert_history(spark, _quotes(spark, 3.0, days), ["close"], path)
    assert [r.close for r in read_history(spark, path).collect()] == [3.0] * 3


def test_first_of_two_members_with_one_name_is_read(spark):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive, warnings.catch_warnings():
        warnings.simplefilter("ignore")
        archive.writestr("A.TXT", "final\n")
        archive.writestr("A.TXT", "preliminary\n")
    frame = spark.createDataFrame([("x.zip", bytearray(content.getvalue()))], "path string, content binary")
    assert [r.value for r in archive_lines(frame).collect()] == ["final"]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_updated_features_equal_a_full_rebuild(spark, tmp_path, size):
    folder, path = data_dir(size), str(tmp_path / "features")
    history = jobs.history(spark, folder)
    updates.create_monthly_features(build_features(history), path)
    delivered = updates.delivered_quotes(jobs.table(spark, folder, "quote_lines"), jobs.table(spark, folder, "quote_archives")).cache()
    changes = updates.first_changes(history, delivered).cache()
    rows = updates.updated_features(history, delivered, changes)
    updates.replace_features(spark, path, changes, rows)
    rebuilt = jobs.refresh_feature_table(spark, folder)
    assert_same_rows(updates.read_monthly_features(spark, path), rebuilt.toPandas())
    assert 0 < changes.count() < history.select("ticker").distinct().count()
    again = updates.replace_keys(history, delivered)
    assert updates.first_changes(again, delivered).isEmpty()


def test_first_changes_of_stored_and_new_sessions(spark):
    days = [dt.date(2025, 1, n) for n in (2, 3, 6)]

    def quotes(*rows):
        return spark.createDataFrame([tuple((dict.fromkeys(HISTORY_COLUMNS) | dict(zip(("ticker", "date", "close"), r))).values()) for r in rows], HISTORY_SCHEMA)

    stored = quotes(("SAME", days[0], 1.0), ("TWICE", days[1], 1.0), ("TWICE", days[1], 1.0), ("FIXED", days[1], 1.0), ("OLD", days[0], 1.0), ("NODAY", None, 1.0))
    delivered = quotes(
        ("SAME", days[0], 1.0), ("TWICE", days[1], 1.0), ("FIXED", days[1], 2.0), ("FIXED", days[2], 2.0), ("ADDED", days[0], None),
        ("LATER", days[2], 1.0), ("NODAY", None, 2.0), (None, days[2], 1.0),
    )
    found = {r.ticker: r.first_change for r in updates.first_changes(stored, delivered).collect()}
    assert found == {"TWICE": days[1], "FIXED": days[1], "ADDED": days[0], "LATER": days[2]}
    assert updates.first_changes(stored, delivered.limit(0)).isEmpty()


def test_computed_features_are_not_shuffled_again(spark):
    quotes = _quotes(spark, 1.0, [dt.date(2025, 1, 2)])
    changes = spark.createDataFrame([("AB", dt.date(2025, 1, 2))], "ticker string, first_change date")
    plan = updates.updated_features(quotes, quotes, changes)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("MapInArrow")]


def test_months_that_lose_all_features_are_emptied(spark, tmp_path):
    days = [dt.date(2025, 1, 1) + dt.timedelta(n) for n in range(45)]
    columns = {"high": 2.0, "low": 1.0, "open": 1.0, "best_buy": 1.0, "best_sell": 1.0, "volume": 5, "company": "C", "bdi_code": "02"}
    rising = [dict.fromkeys(HISTORY_COLUMNS) | columns | {"date": d, "ticker": "AB", "close": 1.0 + n % 7} for n, d in enumerate(days)]
    history = spark.createDataFrame([tuple(r.values()) for r in rising], HISTORY_SCHEMA)
    path = str(tmp_path / "features")
    updates.create_monthly_features(build_features(history), path)
    assert read_months(spark, path) == {1, 2}
    cut = history.where(F.col("date") >= "2025-02-01").withColumn("close", F.lit(None).cast("double"))
    changes = updates.first_changes(history, cut)
    updates.replace_features(spark, path, changes, updates.updated_features(history, cut, changes))
    assert read_months(spark, path) == {1}


def read_months(spark, path):
    return {r.date.month for r in updates.read_monthly_features(spark, path).collect()}
