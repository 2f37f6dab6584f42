"""Parsing, history checks, calendar, look-up and directory jobs against DuckDB statements."""

import pytest

from tests.frames import assert_same_rows, data_dir, duckdb_frame
from tickwise import jobs
from tickwise.plans import checks_sql as C
from tickwise.sources import fixed_width_sql as P

CASES = [
    ("load_history_files", P.LOAD_HISTORY_FILES_SQL, ["file_name", "line_no"]),
    ("file_parse_summary", P.FILE_PARSE_SUMMARY_SQL, None),
    ("history_stats", C.HISTORY_STATS_SQL, None),
    ("last_available_date", C.LAST_AVAILABLE_DATE_SQL, None),
    ("history_key_conflicts", C.HISTORY_KEY_CONFLICTS_SQL, None),
    ("non_empty_columns", C.NON_EMPTY_COLUMNS_SQL, None),
    ("one_hot_vocabulary", C.ONE_HOT_VOCABULARY_SQL, None),
    ("latest_row", C.LATEST_ROW_SQL, ["ticker"]),
    ("session_quotes", C.SESSION_QUOTES_SQL, None),
    ("session_calendar", C.SESSION_CALENDAR_SQL, None),
    ("previous_business_day", C.PREVIOUS_BUSINESS_DAY_SQL, None),
    ("archive_manifest", C.ARCHIVE_MANIFEST_SQL, None),
    ("ticker_rows", C.TICKER_ROWS_SQL, None),
    ("lookback_rows", C.LOOKBACK_ROWS_SQL, None),
    ("last_n_before", C.LAST_N_BEFORE_SQL, ["request_id", "rank"]),
    ("history_context", C.HISTORY_CONTEXT_SQL, ["request_id", "position"]),
    ("upsert_monthly_files", C.UPSERT_MONTHLY_FILES_SQL, None),
    ("search_assets", C.SEARCH_ASSETS_SQL, None),
    ("pagination_summary", C.PAGINATION_SUMMARY_SQL, None),
    ("paginate_assets", C.PAGINATE_ASSETS_SQL, ["request_id", "position"]),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, size, name, sql, key):
    folder = data_dir(size)
    got = getattr(jobs, name)(spark, folder)
    assert_same_rows(got, duckdb_frame(folder, sql), key=key)
