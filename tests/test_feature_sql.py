"""Feature jobs against independent DuckDB statements over the sf0.01 tables."""

import pytest

from tests.frames import assert_same_rows, data_dir, duckdb_frame
from tickwise import jobs
from tickwise.operators import features_sql as S

CASES = [
    ("series_positions", S.SERIES_POSITIONS_SQL, ["ticker", "position"]),
    ("return_features", S.RETURN_FEATURES_SQL, ["ticker", "position"]),
    ("trend_features", S.TREND_FEATURES_SQL, ["ticker", "position"]),
    ("oscillator_features", S.OSCILLATOR_FEATURES_SQL, ["ticker", "position"]),
    ("volume_features", S.VOLUME_FEATURES_SQL, ["ticker", "position"]),
    ("close_return_features", S.CLOSE_RETURN_FEATURES_SQL, ["ticker", "position"]),
    ("moving_average_features", S.MOVING_AVERAGE_FEATURES_SQL, ["ticker", "position"]),
    ("ema_macd", S.EMA_MACD_SQL, ["ticker", "position"]),
    ("quote_flags", S.QUOTE_FLAGS_SQL, None),
    ("price_ratios", S.PRICE_RATIOS_SQL, None),
    ("breakout_watch", S.BREAKOUT_WATCH_SQL, ["ticker"]),
    ("build_feature_table", S.FEATURE_TABLE_SQL, ["ticker", "date", "company", "daily_return", "macd", "volume_change"]),
    ("latest_features", S.LATEST_FEATURES_SQL, ["ticker"]),
    ("distinct_assets", S.DISTINCT_ASSETS_SQL, None),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, size, name, sql, key):
    folder = data_dir(size)
    got = getattr(jobs, name)(spark, folder)
    assert_same_rows(got, duckdb_frame(folder, sql), key=key)
