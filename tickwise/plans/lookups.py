"""Point-in-time look-ups for whole request tables (watch lists).

A request names a ticker as typed and a target date. Rather than running one
query per request, every job here handles the whole request table at once:

1. Requests are normalised (trimmed of blanks and tabs, upper-cased) and
   de-duplicated by ``request_id``.
2. Only the requested tickers' history up to the latest target date is read
   further; the date bound reaches the scan.
3. The number of stored rows per (ticker, date) is counted once and stored.
   Each requested series is numbered in series order from those counts (so a
   very long series is spread over its sessions, not held by one task).
4. For each request, the rows it needs form one contiguous run of
   positions; its bounds come from the stored counts, among which each
   distinct probe day is placed.
5. The runs are expanded and equi-joined on (ticker, position).

The history is thus scanned twice: for the counts and for the rows. A look-back
of a number of days needs no positions: its days are joined directly, in one scan.

The work grows with the rows the requests need, not with
requests x history, and the join spreads a busy ticker over many positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import normalise_ticker, strip
from tickwise.functions.schema import FEATURE_COLUMNS, HISTORY_COLUMNS
from tickwise.operators.features import complete_features, feature_rows
from tickwise.operators.series import order_key, series_order
from tickwise.sources.storage import materialize

BROADCAST_LIMIT_ROWS = 1_000_000
CONTEXT_DAYS = 30
CONTEXT_ROWS = 25

_T = "_t"


def _checked_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``limit`` rows."""
    return F.broadcast(df) if df.count() <= limit else df


def prepare_requests(requests: DataFrame, keep: Sequence[str] = ("target_date",)) -> DataFrame:
    """One row per request_id with a usable ticker: request_id, ticker, *keep.

    The result is checkpointed once: every branch of a look-up reads it, and
    it holds one small row per request.
    """
    reqs = requests.dropDuplicates(["request_id"])
    reqs = reqs.select("request_id", normalise_ticker(F.col("ticker")).alias("ticker"), *keep)
    return materialize(reqs.filter(F.col("ticker").isNotNull()))


def requested_history(history: DataFrame, requests: DataFrame) -> DataFrame:
    """History rows of requested tickers, with the trimmed ticker in ``_t``."""
    tickers = _checked_broadcast(requests.select(F.col("ticker").alias(_T)).distinct())
    hist = history.withColumn(_T, strip(F.col("ticker")))
    return hist.join(tickers, _T, "left_semi")


def dated_between(history: DataFrame, requests: DataFrame, days_back: int | None = None) -> DataFrame:
    """History up to the latest target date, and from ``days_back`` days before the earliest one if given.

    The bounds are literals, so that files and row groups outside them are skipped.
    """
    first, last = requests.agg(F.unix_date(F.min("target_date")), F.unix_date(F.max("target_date"))).first()
    within = history.filter(F.col("date") <= F.date_from_unix_date(F.lit(last).cast("int")))
    if days_back is None or first is None:
        return within
    return within.filter(F.col("date") >= F.date_from_unix_date(F.lit(first - days_back)))


def day_counts(hist_t: DataFrame) -> DataFrame:
    """Stored rows per (``_t``, date), ``n``, and of the ticker's earlier dates, ``before``; written once."""
    earlier = Window.partitionBy(_T).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    counts = hist_t.filter(F.col("date").isNotNull()).groupBy(_T, "date").agg(F.count(F.lit(1)).alias("n"))
    return materialize(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))


def numbered(hist_t: DataFrame, counts: DataFrame) -> DataFrame:
    """Dated rows of each requested series with their position (1 = oldest).

    Positions come from ``day_counts``, so a ticker with a very long history is
    spread over its sessions instead of one task.
    """
    on_day = Window.partitionBy(_T, "date").orderBy(*series_order((_T, "date")))
    placed = hist_t.join(counts.select(_T, "date", "before"), [_T, "date"])
    return placed.withColumn("position", F.col("before") + F.row_number().over(on_day)).drop("before")


def rows_before(counts: DataFrame, days: DataFrame) -> DataFrame:
    """For each distinct (``_t``, day): stored rows dated before it and up to it.

    Each distinct probe day is placed among the ``day_counts`` once, so the window
    runs over one row per (ticker, session) however many requests ask about the same day.
    """
    marks = days.select(_T, "date").distinct().withColumn("asked", F.lit(True))
    both = counts.join(marks, [_T, "date"], "full")
    upto = Window.partitionBy(_T).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    le = F.coalesce(F.sum("n").over(upto), F.lit(0))
    return (
        both.select(_T, "date", "asked", (le - F.coalesce("n", F.lit(0))).alias("lt"), le.alias("le"))
        .filter("asked")
        .drop("asked")
    )


def _bounds(day_rows: DataFrame, reqs: DataFrame, probes: dict[str, tuple[Column, bool]]) -> DataFrame:
    """Add one count per named probe: rows before (or up to, if inclusive) its day.

    All probes of all requests are resolved with one join to the per-day
    counts and one pivot back to a row per request.
    """
    marks = None
    for name, (day, inclusive) in probes.items():
        part = reqs.select(
            "request_id",
            F.col("ticker").alias(_T),
            F.lit(name).alias("probe"),
            day.alias("date"),
            F.lit(inclusive).alias("inclusive"),
        )
        marks = part if marks is None else marks.unionByName(part)
    counts = rows_before(day_rows, marks)
    found = marks.join(counts, [_T, "date"], "left").select(
        "request_id",
        "probe",
        F.coalesce(F.when(F.col("inclusive"), F.col("le")).otherwise(F.col("lt")), F.lit(0)).alias("n"),
    )
    per_request = found.groupBy("request_id").pivot("probe", list(probes)).agg(F.first("n"))
    out = reqs.join(per_request, "request_id", "left")
    for name in probes:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
    return out


def _expand(ranges: DataFrame, numbered_hist: DataFrame) -> DataFrame:
    """Rows of each request's [lo, hi] position run, with the request columns."""
    runs = ranges.filter(F.col("hi") >= F.col("lo")).withColumn(
        "position", F.explode(F.sequence(F.col("lo"), F.col("hi")))
    )
    runs = runs.withColumnRenamed("ticker", "_req_ticker")
    joined = runs.join(numbered_hist, (runs["_req_ticker"] == numbered_hist[_T]) & (runs["position"] == numbered_hist["position"]))
    return joined.drop(numbered_hist["position"]).drop(_T)


def ticker_rows(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Every stored row (NULL dates included) of each request's ticker."""
    reqs = prepare_requests(requests, keep=())
    hist_t = requested_history(history, reqs)
    joined = reqs.join(hist_t, reqs["ticker"] == hist_t[_T])
    return joined.select("request_id", *[hist_t[c] for c in HISTORY_COLUMNS])


def lookback_rows(history: DataFrame, requests: DataFrame, days_back: int = CONTEXT_DAYS) -> DataFrame:
    """Stored rows of each request's ticker dated in [target - days_back, target]."""
    reqs = prepare_requests(requests).filter(F.col("target_date").isNotNull())
    hist_t = requested_history(dated_between(history, reqs, days_back), reqs)
    days = F.sequence(F.date_sub("target_date", days_back), F.col("target_date"))
    wanted = reqs.select("request_id", F.col("ticker").alias(_T), F.explode(days).alias("date"))
    return wanted.join(hist_t, [_T, "date"]).select("request_id", *HISTORY_COLUMNS)


def last_n_before(history: DataFrame, requests: DataFrame, n: int = CONTEXT_ROWS) -> DataFrame:
    """The n newest stored rows of each request's ticker dated before the target.

    ``rank`` numbers them from 1 = oldest.
    """
    reqs = prepare_requests(requests).filter(F.col("target_date").isNotNull())
    hist_t = requested_history(dated_between(history, reqs), reqs)
    counts = day_counts(hist_t)
    b = _bounds(counts, reqs, {"target_lt": (F.col("target_date"), False)})
    ranges = b.select(
        "request_id",
        "ticker",
        F.greatest(F.col("target_lt") - n + 1, F.lit(1)).alias("lo"),
        F.col("target_lt").alias("hi"),
    )
    rows = _expand(ranges, numbered(hist_t, counts))
    rows = rows.withColumn("rank", (F.col("position") - F.col("lo") + 1).cast("int"))
    return rows.select("request_id", "rank", *HISTORY_COLUMNS)


def context_ranges(
    counts: DataFrame,
    reqs: DataFrame,
    days_back: int = CONTEXT_DAYS,
    min_rows: int = CONTEXT_ROWS,
) -> DataFrame:
    """Position run of each request's context.

    The context of (ticker, T) is every row dated in [T - days_back, T] plus
    the ``min_rows`` newest rows dated before T, each row once: positions
    from min(#rows before T - days_back, #rows before T - min_rows) + 1 to
    #rows up to T. ``has_target`` tells whether a row is dated T.
    """
    t = F.col("target_date")
    b = _bounds(
        counts,
        reqs,
        {
            "window_lt": (F.date_sub(t, days_back), False),
            "target_lt": (t, False),
            "target_le": (t, True),
        },
    )
    lo = F.least(F.col("window_lt"), F.greatest(F.col("target_lt") - min_rows, F.lit(0))) + 1
    return b.select(
        "request_id",
        "ticker",
        "target_date",
        lo.alias("lo"),
        F.col("target_le").alias("hi"),
        (F.col("target_le") > F.col("target_lt")).alias("has_target"),
    )


def history_context(
    history: DataFrame,
    requests: DataFrame,
    days_back: int = CONTEXT_DAYS,
    min_rows: int = CONTEXT_ROWS,
) -> DataFrame:
    """Each request's context rows; ``position`` 1 is the oldest."""
    reqs = prepare_requests(requests).filter(F.col("target_date").isNotNull())
    hist_t = requested_history(dated_between(history, reqs), reqs)
    counts = day_counts(hist_t)
    ranges = context_ranges(counts, reqs, days_back, min_rows)
    rows = _expand(ranges, numbered(hist_t, counts))
    rows = rows.withColumn("position", F.col("position") - F.col("lo") + 1)
    return rows.select("request_id", "position", *HISTORY_COLUMNS)


def _features_on_context(
    hist_t: DataFrame, reqs: DataFrame, days_back: int, min_rows: int
) -> DataFrame:
    counts = day_counts(hist_t)
    ranges = context_ranges(counts, reqs, days_back, min_rows).filter("has_target")
    rows = _expand(ranges.drop("target_date"), numbered(hist_t, counts))
    rows = rows.select("request_id", *HISTORY_COLUMNS)
    feats = complete_features(feature_rows(rows, keys=["request_id"], split_rows=None))
    packed = F.struct("date", "company", *FEATURE_COLUMNS)
    best = feats.groupBy("request_id").agg(F.max_by(packed, F.col("position")).alias("row"))
    best = best.select("request_id", *[F.col("row").getField(c).alias(c) for c in ["date", "company", *FEATURE_COLUMNS]])
    out = reqs.join(best, "request_id")
    return out.select("request_id", "ticker", "target_date", "date", "company", *FEATURE_COLUMNS)


def features_as_of(
    history: DataFrame,
    requests: DataFrame,
    days_back: int = CONTEXT_DAYS,
    min_rows: int = CONTEXT_ROWS,
) -> DataFrame:
    """Features of each request's ticker on its target date, from its context alone.

    Returns the context's last row when all 16 features are present, else
    the newest complete row before it, else nothing. A ticker with no row on
    the target date gives nothing. EMAs restart at the context's first row.
    """
    reqs = prepare_requests(requests).filter(F.col("target_date").isNotNull())
    hist_t = requested_history(dated_between(history, reqs), reqs)
    return _features_on_context(hist_t, reqs, days_back, min_rows)


def snapshots(
    history: DataFrame,
    requests: DataFrame,
    days_back: int = CONTEXT_DAYS,
    min_rows: int = CONTEXT_ROWS,
) -> DataFrame:
    """Watch-list look-up: features as of the requested date, or the ticker's latest."""
    reqs = prepare_requests(requests)
    hist_t = requested_history(history, reqs)
    latest = (
        hist_t.filter(F.col("date").isNotNull())
        .groupBy(F.col(_T).alias("ticker"))
        .agg(F.max("date").alias("_latest"))
    )
    reqs = reqs.join(latest, "ticker", "left").select(
        "request_id",
        "ticker",
        F.coalesce(F.col("target_date"), F.col("_latest")).alias("target_date"),
    )
    reqs = materialize(reqs.filter(F.col("target_date").isNotNull()))
    return _features_on_context(dated_between(hist_t, reqs), reqs, days_back, min_rows)


def quote_with_fallback(history: DataFrame, fresh_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's quote from the freshest daily file, else its latest stored one.

    ``fresh_rows`` are parsed archive rows with path, line_no and
    modification_time. Only rows on the newest date among them count; of a
    ticker's rows there, the one from the latest-landed archive (then path,
    then line) is taken, with source 'file'. Otherwise the ticker's last
    stored dated row in series order is taken, with source 'history'.
    """
    reqs = prepare_requests(requests, keep=())
    newest = fresh_rows.agg(F.max("date").alias("_newest"))
    fresh = fresh_rows.join(F.broadcast(newest), F.col("date") == F.col("_newest"))
    fresh = fresh.withColumn(_T, strip(F.col("ticker")))
    fresh = fresh.join(_checked_broadcast(reqs.select(F.col("ticker").alias(_T)).distinct()), _T, "left_semi")
    packed = F.struct(*[F.col(c) for c in HISTORY_COLUMNS])
    rank = F.struct("modification_time", "path", "line_no")
    from_file = fresh.groupBy(_T).agg(F.max_by(packed, rank).alias("row"), F.lit("file").alias("source"))

    hist_t = requested_history(history, reqs).filter(F.col("date").isNotNull())
    from_hist = hist_t.groupBy(_T).agg(
        F.max_by(packed, order_key()).alias("row"), F.lit("history").alias("source")
    )
    chosen = from_file.unionByName(from_hist).withColumn(
        "_pref", F.when(F.col("source") == "file", 0).otherwise(1)
    )
    best = chosen.groupBy(_T).agg(F.min_by(F.struct("source", "row"), F.col("_pref")).alias("pick"))
    out = reqs.join(best, reqs["ticker"] == best[_T])
    return out.select(
        "request_id",
        F.col("pick.source").alias("source"),
        *[F.col("pick.row").getField(c).alias(c) for c in HISTORY_COLUMNS],
    )
