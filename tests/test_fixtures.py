"""Hand-derived cases: small inputs built here, with expected values worked out by hand."""

import datetime as dt
import io
import math
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from tickwise.functions.schema import HISTORY_SCHEMA
from tickwise.operators.ema import with_ema
from tickwise.operators.features import build_features
from tickwise.plans import calendar, directory, lookups
from tickwise.sources.archives import archive_problems, parse_archives
from tickwise.sources.fixed_width import parse_quote_lines
from tickwise.sources.history_table import create_history_table, read_history, upsert_history
from tickwise.sources.storage import fresh_path

# An invented quote line; its pieces join to the 242-character layout.
LINE = (
    "01" "20250310" "02" "ACME3       " "010" "ACME S/A    " "ON      NM" "   " "R$  "
    "0000000001000" "0000000001100" "0000000000950" "0000000001025" "0000000001050"
    "0000000001049" "0000000001051" "00007" "000000000000000200" "000000000000205000"
    "000000000000000000000000000000000000000000" "BRACMEACNOR0"
)


def weekdays(start, n):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def ramp(spark, n=25, change=None):
    rows = []
    for i, d in enumerate(weekdays(dt.date(2025, 1, 6), n), start=1):
        r = dict(date=d, bdi_code="02", ticker="RAMP3", company="RAMP SA", type="ON", market=None,
                 currency="R$", open=float(i), high=i + 1.0, low=i - 0.5, avg=float(i), close=float(i),
                 best_buy=i - 0.5, best_sell=i + 0.5, trades=1, volume=100 * i, turnover=100.0 * i,
                 isin="BRRAMPACNOR0")
        if change:
            change(i, r)
        rows.append(tuple(r[f.name] for f in HISTORY_SCHEMA.fields))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def features_by_row(spark, **kw):
    out = build_features(ramp(spark, **kw)).orderBy("date").collect()
    first = dt.date(2025, 1, 6)
    days = weekdays(first, 25)
    return {days.index(r["date"]) + 1: r.asDict() for r in out}


def test_ramp_row_20(spark):
    rows = features_by_row(spark)
    assert sorted(rows) == [20, 21, 22, 23, 24, 25]
    r = rows[20]
    expected = {
        "daily_return": 0.0, "rolling_volatility_5": 0.0, "moving_avg_10": 15.5,
        "macd": 12.5 * (1 - (25 / 27) ** 19) - 5.5 * (1 - (11 / 13) ** 19), "rsi_14": 100.0,
        "volume_change": 1 / 19, "avg_volume_10": 1550.0, "best_buy_sell_spread": 1.0,
        "close_to_best_buy": 0.5 / 19.5, "market_type_NM": 0, "asset_type_ON": 1, "day_of_week": 4,
        "price_momentum_5": 5 / 15, "high_breakout_20": 1, "bollinger_upper": 10.5 + 2 * math.sqrt(35),
        "stochastic_14": 100.0,
    }
    assert r["date"] == dt.date(2025, 1, 31)
    for k, v in expected.items():
        assert r[k] == pytest.approx(v, rel=1e-9, abs=1e-12), k


def test_ramp_too_short(spark):
    assert build_features(ramp(spark, n=19)).count() == 0


def test_ramp_flat_close_has_no_rows(spark):
    def flat(i, r):
        r.update(open=10.0, close=10.0)

    assert build_features(ramp(spark, change=flat)).count() == 0


def test_ramp_falling(spark):
    def falling(i, r):
        r.update(close=26.0 - i)

    rows = features_by_row(spark, change=falling)
    assert sorted(rows) == [20, 21, 22, 23, 24, 25]
    assert all(r["rsi_14"] == 0 and r["stochastic_14"] == 0 for r in rows.values())


def test_ramp_alternating(spark):
    def alternate(i, r):
        r.update(close=11.0 if i % 2 else 10.0)

    rows = features_by_row(spark, change=alternate)
    assert sorted(rows) == [20, 21, 22, 23, 24, 25]
    assert all(r["rsi_14"] == pytest.approx(50.0) for r in rows.values())


def test_zero_bid_gives_infinity(spark):
    def zero_bid(i, r):
        if i == 20:
            r.update(best_buy=0.0)

    rows = features_by_row(spark, change=zero_bid)
    assert sorted(rows) == [20, 21, 22, 23, 24, 25]
    assert rows[20]["close_to_best_buy"] == math.inf


def test_zero_volume_gives_infinite_change(spark):
    def zero_volume(i, r):
        if i == 19:
            r.update(volume=0)

    rows = features_by_row(spark, change=zero_volume)
    assert sorted(rows) == [20, 21, 22, 23, 24, 25]
    assert rows[20]["volume_change"] == math.inf


def test_zero_open_blanks_five_rows(spark):
    def zero_open(i, r):
        if i == 20:
            r.update(open=0.0)

    assert sorted(features_by_row(spark, change=zero_open)) == [25]


def test_missing_close(spark):
    def missing(i, r):
        if i == 3:
            r.update(close=None)

    assert sorted(features_by_row(spark, change=missing)) == [23, 24, 25]


def test_input_order_and_partitions_do_not_matter(spark):
    base = ramp(spark)
    a = build_features(base).orderBy("date").collect()
    b = build_features(base.orderBy(F.desc("date")).repartition(7)).orderBy("date").collect()
    assert a == b


def test_parse_literal_line(spark):
    lines = spark.createDataFrame([("f", 1, LINE)], "file_name string, line_no long, value string")
    row = parse_quote_lines(lines, keep=["file_name"]).first()
    assert len(LINE) == 242
    assert row["date"] == dt.date(2025, 3, 10)
    assert (row["bdi_code"], row["ticker"], row["company"], row["type"]) == ("02", "ACME3", "ACME S/A", "ON      NM")
    assert row["market"] is None and row["currency"] == "R$"
    assert [row[c] for c in ["open", "high", "low", "avg", "close", "best_buy", "best_sell"]] == [
        10.0, 11.0, 9.5, 10.25, 10.5, 10.49, 10.51]
    assert (row["trades"], row["volume"], row["turnover"], row["isin"]) == (7, 200, 2050.0, "BRACMEACNOR0")


def test_parse_odd_lines(spark):
    bad_date = LINE[:2] + "20250230" + LINE[10:]
    letters = LINE[:56] + "00000000010X0" + LINE[69:]
    cut = LINE[:188]
    header = "00COTAHIST.2025BOVESPA 20250310"
    trailer = "99COTAHIST.2025BOVESPA 2025031000000000005"
    data = [(i, v) for i, v in enumerate([header, bad_date, letters, cut, trailer, ""], start=1)]
    lines = spark.createDataFrame(data, "line_no long, value string")
    rows = {r["line_no"]: r for r in parse_quote_lines(lines, keep=["line_no"]).collect()}
    assert sorted(rows) == [2, 3, 4]
    assert rows[2]["date"] is None and rows[2]["close"] == 10.5
    assert rows[3]["open"] is None and rows[3]["high"] == 11.0
    assert rows[4]["isin"] is None and rows[4]["turnover"] == 2050.0


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def test_archives(spark):
    latin = LINE[:27] + "AÇÚCAR S/A  " + LINE[39:]
    archives = [
        ("a/two.zip", _zip([("readme.pdf", b"x"), ("COTAHIST_D1.TXT", (LINE + "\r\n").encode("latin-1")),
                            ("COTAHIST_D2.TXT", (LINE[:108] + "0000000009999" + LINE[121:]).encode("latin-1"))])),
        ("a/lower.zip", _zip([("cotahist.txt", LINE.encode("latin-1"))])),
        ("a/broken.zip", _zip([("C.TXT", LINE.encode("latin-1"))])[:40]),
        ("a/latin.zip", _zip([("C.TXT", ("\r".join([latin, LINE])).encode("latin-1"))])),
    ]
    df = spark.createDataFrame(archives, "path string, content binary")
    rows = parse_archives(df).collect()
    by_path = {}
    for r in rows:
        by_path.setdefault(r["path"], []).append(r)
    assert sorted(by_path) == ["a/latin.zip", "a/two.zip"]
    assert [r["close"] for r in by_path["a/two.zip"]] == [10.5]
    latin_rows = sorted(by_path["a/latin.zip"], key=lambda r: r["line_no"])
    assert [r["line_no"] for r in latin_rows] == [1, 2]
    assert latin_rows[0]["company"] == "AÇÚCAR S/A" and latin_rows[0]["close"] == 10.5
    problems = {r["path"]: r["reason"] for r in archive_problems(df).collect()}
    assert sorted(problems) == ["a/broken.zip", "a/lower.zip"]


def _history_rows(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _quote(d, ticker, close, market=None):
    return (d, "02", ticker, "CO", "ON", market, "R$", 1.0, 1.0, 1.0, 1.0, close, 1.0, 1.0, 1, 10, 10.0, "BR")


def test_upsert_rewrites_only_touched_months(spark):
    path = fresh_path(spark, "history-test")
    jan, feb, mar = dt.date(2025, 1, 2), dt.date(2025, 2, 3), dt.date(2025, 3, 3)
    stored = _history_rows(spark, [_quote(jan, "AAA3", 1.0), _quote(feb, "AAA3", 2.0),
                                   _quote(feb, "BBB3", 3.0), _quote(feb, "BBB3", 3.0), _quote(mar, "AAA3", 4.0)])
    create_history_table(stored, path)
    jan_dir = os.path.join(path.replace("file:", ""), "month=2025-01")
    before = {f: os.path.getmtime(os.path.join(jan_dir, f)) for f in os.listdir(jan_dir)}
    batch = spark.createDataFrame(
        [("f1", 1, *_quote(feb, "AAA3", 20.0)), ("f1", 2, *_quote(feb, "AAA3", 21.0)),
         ("f1", 3, *_quote(feb, "CCC3", 5.0, "030")), ("f1", 4, *_quote(None, "DDD3", 6.0))],
        "file_name string, line_no long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in HISTORY_SCHEMA.fields),
    )
    months = upsert_history(spark, batch, ["file_name", "line_no"], path)
    assert months == ["2025-02", None]
    after = {f: os.path.getmtime(os.path.join(jan_dir, f)) for f in os.listdir(jan_dir)}
    assert before == after
    got = sorted((str(r["date"]), r["ticker"], r["close"]) for r in read_history(spark, path).collect())
    expected = sorted([("2025-01-02", "AAA3", 1.0), ("2025-02-03", "AAA3", 21.0), ("2025-02-03", "BBB3", 3.0),
                       ("2025-02-03", "BBB3", 3.0), ("2025-02-03", "CCC3", 5.0), ("None", "DDD3", 6.0),
                       ("2025-03-03", "AAA3", 4.0)])
    assert got == expected
    upsert_history(spark, batch, ["file_name", "line_no"], path)
    again = sorted((str(r["date"]), r["ticker"], r["close"]) for r in read_history(spark, path).collect())
    assert again == expected


def test_upsert_creates_missing_table_and_ignores_empty_batch(spark):
    path = fresh_path(spark, "history-test")
    empty = spark.createDataFrame([], "file_name string, line_no long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in HISTORY_SCHEMA.fields))
    assert upsert_history(spark, empty, ["file_name", "line_no"], path) == []
    batch = empty.unionByName(spark.createDataFrame([("f", 1, *_quote(dt.date(2025, 1, 2), "AAA3", 1.0))], empty.schema))
    upsert_history(spark, batch, ["file_name", "line_no"], path)
    assert read_history(spark, path).count() == 1


def test_previous_business_day_skips_holidays(spark):
    holidays = spark.createDataFrame(
        [(dt.date(2025, 4, 18), "a", "national"), (dt.date(2025, 4, 21), "b", "exchange"),
         (dt.date(2025, 1, 1), "c", "national"), (dt.date(2025, 3, 3), "d", "regional")],
        "date date, name string, scope string",
    )
    targets = spark.createDataFrame(
        [(dt.date(2025, 4, 22),), (dt.date(2025, 1, 2),), (dt.date(2025, 3, 4),), (None,)], "day date")
    got = {r["day"]: r["business_day"] for r in calendar.with_previous_business_day(targets, "day", holidays).collect()}
    assert got == {dt.date(2025, 4, 22): dt.date(2025, 4, 17), dt.date(2025, 1, 2): dt.date(2024, 12, 31),
                   dt.date(2025, 3, 4): dt.date(2025, 3, 3), None: None}


def test_pages_of_a_search(spark):
    # Invented directory entries for the test.
    feats = spark.createDataFrame(
        [(f"ZZ{i:02d}3", "ZETA CORP") for i in range(45)] + [("AB'C3", "50% OFF"), (None, "X"), ("Q1", None)],
        "ticker string, company string",
    )
    reqs = spark.createDataFrame(
        [(1, "zeta", 1, 20), (2, " ZETA\t", 3, 20), (3, "zeta", 4, 20), (4, "nothing", 1, 20),
         (5, "ze", 1, 20), (6, None, 0, 20), (7, None, 1, 0), (8, None, 1, 101), (9, "'C3", None, None),
         (10, "0%", 1, 1), (11, "50%", 1, 1)],
        "request_id long, search string, page int, page_size int",
    )
    summary = {r["request_id"]: r for r in directory.pagination_summary(feats, reqs).collect()}
    assert (summary[1]["total_count"], summary[1]["total_pages"], summary[1]["has_next"]) == (45, 3, True)
    assert (summary[2]["has_next"], summary[2]["has_prev"]) == (False, True)
    assert summary[4]["total_count"] == 0 and summary[4]["total_pages"] == 0
    assert summary[9]["total_count"] == 1 and summary[11]["total_count"] == 1
    assert set(summary) == {1, 2, 3, 4, 9, 11}
    rows = directory.list_assets(feats, reqs).collect()
    errors = {r["request_id"]: r["error"] for r in rows if r["error"]}
    assert errors == {5: "invalid search term", 6: "invalid page", 7: "invalid page size",
                      8: "invalid page size", 10: "invalid search term"}
    page3 = sorted((r["position"], r["ticker"]) for r in rows if r["request_id"] == 2)
    assert page3 == [(i - 39, f"ZZ{i:02d}3") for i in range(40, 45)]
    empty = [r for r in rows if r["request_id"] == 3]
    assert len(empty) == 1 and empty[0]["position"] is None and empty[0]["total_count"] == 45


def test_feature_plan_has_one_exchange(spark, tmp_path):
    path = str(tmp_path / "history.parquet")
    ramp(spark).write.parquet(path)
    df = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    plan = build_features(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(ticker), IsNotNull(date)]" in plan


def test_ema_refuses_unsorted_input(spark):
    df = spark.createDataFrame([("A", 2, 1.0), ("A", 1, 2.0)], "ticker string, position long, close double")
    with pytest.raises(Exception, match="increasing"):
        with_ema(df.coalesce(1), ["ticker"], "position", "close", {"e": 3}).collect()


def test_daily_update_refuses_empty_session(spark):
    from tickwise.plans.ingest import daily_update
    from tickwise.sources.storage import path_exists

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    archives = spark.read.parquet(os.path.join(folder, "quote_archives.parquet"))
    table = fresh_path(spark, "history-test")
    with pytest.raises(ValueError, match="no quote rows"):
        daily_update(spark, archives, dt.date(2031, 1, 2), table, fresh_path(spark, "quarantine-test"))
    assert not path_exists(spark, table)


def test_ingest_quarantines_unusable_archives(spark):
    from tickwise.plans.ingest import ingest_archives

    good = _zip([("C.TXT", LINE.encode("latin-1"))])
    bad = good[:40]
    archives = spark.createDataFrame(
        [("l/10032025.zip", dt.datetime(2025, 3, 11, 21, 0), len(good), good),
         ("l/11032025.zip", dt.datetime(2025, 3, 12, 21, 0), len(bad), bad)],
        "path string, modification_time timestamp, length long, content binary",
    )
    table, quarantine = fresh_path(spark, "history-test"), fresh_path(spark, "quarantine-test")
    report = ingest_archives(spark, archives, table, quarantine)
    assert report.quarantined == 1 and report.stats.total_records == 1
    rows = spark.read.parquet(quarantine).collect()
    assert [r["path"] for r in rows] == ["l/11032025.zip"] and "ZIP" in rows[0]["reason"]


def test_small_column_operators(spark):
    from tickwise.operators.series import append_quotes
    from tickwise.plans.validation import add_one_hot_columns, default_market, one_hot_vocabulary
    from tickwise.sources.fixed_width import coerce_numeric, parse_trade_date, scale_implied_decimals

    df = spark.createDataFrame(
        [("20250230", "0001025", "12*4", "ON      NM", None), ("20250310", "", "7", "PN", "030")],
        "d string, cents string, n string, type string, market string",
    )
    row = df.select(
        parse_trade_date(F.col("d")).alias("d"), scale_implied_decimals(F.col("cents")).alias("c"),
        coerce_numeric(F.col("n")).alias("n"),
    ).collect()
    assert (row[0]["d"], row[0]["c"], row[0]["n"]) == (None, 10.25, None)
    assert (row[1]["d"], row[1]["c"], row[1]["n"]) == (dt.date(2025, 3, 10), None, 7)
    assert [r["market"] for r in default_market(df).orderBy("d").collect()] == ["000", "030"]
    assert default_market(df.drop("market")).select("market").distinct().collect()[0]["market"] == "000"
    hist = df.withColumn("currency", F.lit("R$"))
    hot = add_one_hot_columns(hist, one_hot_vocabulary(hist)).orderBy("d").collect()
    assert hot[0]["type_ON      NM"] == 1 and hot[0]["type_PN"] == 0 and hot[0]["market_030"] == 0
    assert hot[1]["market_030"] == 1 and hot[1]["currency_R$"] == 1
    both = append_quotes(df.select("d", "n"), df.select("d", "type"))
    assert both.count() == 4 and both.columns == ["d", "n", "type"]


def test_archive_lines_do_not_depend_on_chunk_size(spark):
    from tickwise.sources.archives import archive_lines

    text = "a\r\nbb\rccc\n\r\n" + LINE + "\r\r\nlast"
    df = spark.createDataFrame([("x.zip", _zip([("X.TXT", text.encode("latin-1"))]))], "path string, content binary")
    expected = [(1, "a"), (2, "bb"), (3, "ccc"), (4, ""), (5, LINE), (6, ""), (7, "last")]
    for size in (1, 2, 3, 7, 1 << 20):
        got = sorted((r["line_no"], r["value"]) for r in archive_lines(df, chunk_bytes=size).collect())
        assert got == expected, size


def test_look_ups_bound_the_dates_they_scan(spark, tmp_path):
    ramp(spark).write.parquet(str(tmp_path / "history"))
    history = spark.read.parquet(str(tmp_path / "history"))
    asked = spark.createDataFrame([("a", "ramp3 ", dt.date(2025, 2, 5))], "request_id string, ticker string, target_date date")
    found = lookups.lookback_rows(history, asked, days_back=10)
    assert found.count() == 8
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(date,2025-02-05)" in plan and "GreaterThanOrEqual(date,2025-01-26)" in plan
    assert lookups.lookback_rows(history, asked.limit(0)).count() == 0
    assert lookups.last_n_before(history, asked.limit(0)).count() == 0


def test_average_leaves_other_columns_as_they_are(spark):
    rows = [("A", 1, 1.0, float("nan")), ("A", 2, None, None), ("B", 1, 3.0, 0.5)]
    df = spark.createDataFrame(rows, "ticker string, position long, close double, other double").coalesce(1)
    out = with_ema(df, ["ticker"], "position", "close", {"e": 3}).collect()
    assert [str(r.other) for r in out] == ["nan", "None", "0.5"]
    assert [r.e for r in out] == [1.0, 1.0, 3.0]
