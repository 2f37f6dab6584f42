"""Jobs without a DuckDB statement, checked against plain-Python versions."""

import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.frames import assert_same_rows, data_dir, duckdb_frame
from tickwise import jobs
from tickwise.operators.features_sql import DISTINCT_ASSETS_SQL

SIZES = ["sf0.01", "odd"]


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def _history(folder):
    h = _table(folder, "quote_history")
    h["date"] = [None if pd.isna(d) else d for d in h["date"]]
    return h.astype(object).where(pd.notna(h), None)


def _rows_frame(rows, columns):
    return pd.DataFrame([[r.get(c) for c in columns] for r in rows], columns=columns)


def _requests(folder):
    reqs = _table(folder, "snapshot_requests").drop_duplicates("request_id")
    out = []
    for r in reqs.itertuples(index=False):
        t = brute.normalise(r.ticker)
        if t is not None:
            target = None if pd.isna(r.target_date) else r.target_date
            out.append((r.request_id, t, target))
    return out


def _by_ticker(rows):
    groups = {}
    for r in rows:
        if r["ticker"] is not None:
            groups.setdefault(r["ticker"].strip(" \t"), []).append(r)
    return {t: brute.series_sort(rs) for t, rs in groups.items()}


@pytest.mark.parametrize("size", SIZES)
def test_parse_daily_archives(spark, size):
    folder = data_dir(size)
    rows = brute.archive_rows(_table(folder, "quote_archives"))
    expected = _rows_frame(rows, ["path", "line_no"] + brute.HISTORY)
    assert_same_rows(jobs.parse_daily_archives(spark, folder), expected, key=["path", "line_no"])


@pytest.mark.parametrize("size", SIZES)
def test_ingest_daily_archives(spark, size):
    folder = data_dir(size)
    rows = brute.apply_archives(_history(folder), _table(folder, "quote_archives"))
    expected = _rows_frame(rows, brute.HISTORY)
    assert_same_rows(jobs.ingest_daily_archives(spark, folder), expected)


OUT = ["request_id", "ticker", "target_date", "date", "company"] + brute.FEATURES


@pytest.mark.parametrize("size", SIZES)
def test_features_as_of(spark, size):
    folder = data_dir(size)
    series = _by_ticker([dict(zip(brute.HISTORY, r)) for r in _history(folder)[brute.HISTORY].itertuples(index=False, name=None)])
    expected = []
    for rid, t, target in _requests(folder):
        if target is None or t not in series:
            continue
        f = brute.features_as_of(series[t], target)
        if f is not None:
            expected.append({"request_id": rid, "ticker": t, "target_date": target, **f})
    got = jobs.features_as_of(spark, folder)
    assert_same_rows(got, _rows_frame(expected, OUT), key=["request_id"])


@pytest.mark.parametrize("size", SIZES)
def test_asset_snapshots(spark, size):
    folder = data_dir(size)
    rows = brute.apply_archives(_history(folder), _table(folder, "quote_archives"))
    series = _by_ticker(rows)
    expected = []
    for rid, t, target in _requests(folder):
        if t not in series:
            continue
        dates = [r["date"] for r in series[t] if r["date"] is not None]
        target = target or (max(dates) if dates else None)
        if target is None:
            continue
        f = brute.features_as_of(series[t], target)
        if f is not None:
            expected.append({"request_id": rid, "ticker": t, "target_date": target, **f})
    got = jobs.asset_snapshots(spark, folder)
    assert_same_rows(got, _rows_frame(expected, OUT), key=["request_id"])


@pytest.mark.parametrize("size", SIZES)
def test_quote_with_fallback(spark, size):
    folder = data_dir(size)
    fresh = brute.archive_rows(_table(folder, "quote_archives"))
    newest = max(r["date"] for r in fresh if r["date"] is not None)
    best = {}
    for r in fresh:
        if r["date"] != newest or r["ticker"] is None:
            continue
        t = r["ticker"].strip(" \t")
        rank = (r["modification_time"], r["path"], r["line_no"])
        if t not in best or rank > best[t][0]:
            best[t] = (rank, r)
    series = _by_ticker([dict(zip(brute.HISTORY, r)) for r in _history(folder)[brute.HISTORY].itertuples(index=False, name=None)])
    expected = []
    for rid, t, _ in _requests(folder):
        if t in best:
            expected.append({"request_id": rid, "source": "file", **best[t][1]})
        else:
            dated = [r for r in series.get(t, []) if r["date"] is not None]
            if dated:
                expected.append({"request_id": rid, "source": "history", **dated[-1]})
    got = jobs.quote_with_fallback(spark, folder)
    assert_same_rows(got, _rows_frame(expected, ["request_id", "source"] + brute.HISTORY), key=["request_id"])


def _page_args(r):
    page = 1 if pd.isna(r.page) else int(r.page)
    size = 20 if pd.isna(r.page_size) else int(r.page_size)
    search = None if r.search is None else r.search.strip(" \t")
    if page < 1:
        return page, size, None, "invalid page"
    if size < 1 or size > 100:
        return page, size, None, "invalid page size"
    if search is not None and 1 <= len(search) <= 2:
        return page, size, None, "invalid search term"
    return page, size, (search.upper() if search else None), None


@pytest.mark.parametrize("size", SIZES)
def test_list_assets(spark, size):
    folder = data_dir(size)
    entries = duckdb_frame(folder, DISTINCT_ASSETS_SQL)
    entries = sorted(zip(entries["ticker"], entries["company"]), key=lambda p: (p[0].encode(), p[1].encode()))
    expected = []
    for r in _table(folder, "search_requests").itertuples(index=False):
        page, psize, term, error = _page_args(r)
        if error:
            expected.append({"request_id": r.request_id, "error": error})
            continue
        hits = [p for p in entries if term is None or term in p[0].upper() or term in p[1].upper()]
        pages = math.ceil(len(hits) / psize)
        meta = {
            "request_id": r.request_id, "page": page, "page_size": psize, "total_count": len(hits),
            "total_pages": pages, "has_next": page < pages, "has_prev": page > 1, "search_term": term,
        }
        chunk = hits[(page - 1) * psize: page * psize]
        if not chunk:
            expected.append(dict(meta))
        for i, (tk, co) in enumerate(chunk, start=1):
            expected.append({**meta, "position": i, "ticker": tk, "company": co})
    cols = ["request_id", "position", "ticker", "company", "page", "page_size", "total_count",
            "total_pages", "has_next", "has_prev", "search_term", "error"]
    got = jobs.list_assets(spark, folder)
    assert_same_rows(got, _rows_frame(expected, cols), key=["request_id", "position"])


@pytest.mark.parametrize("size", SIZES)
def test_daily_update(spark, size):
    import datetime as dt

    folder = data_dir(size)
    hol = _table(folder, "holidays")
    closed = {d for d, s in zip(hol["date"], hol["scope"]) if s in ("national", "exchange")}
    session = dt.date(2025, 4, 24) - dt.timedelta(days=1)
    while session.weekday() >= 5 or session in closed:
        session -= dt.timedelta(days=1)
    archives = _table(folder, "quote_archives")
    stem = session.strftime("%d%m%Y")
    todays = archives[[p.rsplit("/", 1)[-1].startswith(stem) for p in archives["path"]]]
    loaded = len(brute.archive_rows(todays))
    rows = brute.apply_archives(_history(folder), todays)
    dates = [r["date"] for r in rows if r["date"] is not None]
    expected = pd.DataFrame(
        [[session, loaded, len(rows), min(dates), max(dates)]],
        columns=["session_date", "rows_loaded", "total_records", "earliest", "latest"],
    )
    assert_same_rows(jobs.daily_update(spark, folder), expected)


@pytest.mark.parametrize("size", SIZES)
def test_history_gaps(spark, size):
    import datetime as dt

    folder = data_dir(size)
    hol = _table(folder, "holidays")
    closed = {d for d, s in zip(hol["date"], hol["scope"]) if s in ("national", "exchange")}
    h = _history(folder)
    seen = {}
    for t, d in zip(h["ticker"], h["date"]):
        if t is not None and d is not None:
            seen.setdefault(t, set()).add(d)
    expected = []
    for t, days in seen.items():
        d = min(days)
        while d <= max(days):
            if d.weekday() < 5 and d not in closed and d not in days:
                expected.append((t, d))
            d += dt.timedelta(days=1)
    got = jobs.history_gaps(spark, folder)
    assert_same_rows(got, pd.DataFrame(expected, columns=["ticker", "session_date"]))


@pytest.mark.parametrize("size", SIZES)
def test_feature_drift(spark, size):
    from tickwise.operators.features_sql import FEATURE_TABLE_SQL

    folder = data_dir(size)
    feats = duckdb_frame(folder, FEATURE_TABLE_SQL)
    per = {}
    for rec in feats.to_dict("records"):
        key = (rec["ticker"], rec["date"].strftime("%Y-%m"))
        inf = any(isinstance(rec[c], float) and math.isinf(rec[c]) for c in brute.FEATURES)
        rows, bad = per.get(key, (0, 0))
        per[key] = (rows + 1, bad + int(inf))
    expected = pd.DataFrame(
        [(t, m, r, b, b / r) for (t, m), (r, b) in per.items()],
        columns=["ticker", "month", "rows", "infinite_rows", "infinite_share"],
    )
    assert_same_rows(jobs.feature_drift(spark, folder), expected)
