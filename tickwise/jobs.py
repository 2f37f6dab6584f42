"""Runnable jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the input tables
(``quote_history``, ``quote_lines``, ``quote_archives``, ``holidays``,
``snapshot_requests``, ``search_requests``, one Parquet dataset each) and
returns its result as a DataFrame. Jobs that maintain tables (history,
features, quarantine) write them under the session's shared checkpoint
folder, in a fresh folder per run, and return what they stored.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.schema import FEATURE_TABLE_COLUMNS, HISTORY_SCHEMA
from tickwise.operators import features as feat
from tickwise.operators.series import latest_rows as _latest_rows
from tickwise.operators.series import series_positions as _series_positions
from tickwise.plans import assets, calendar, directory, forecast, ingest, lookups, market, options, quality, relevance, revisions, validation
from tickwise.plans import feature_updates as updates
from tickwise.plans.feature_table import json_records, read_feature_table, write_feature_table
from tickwise.sources.archives import archive_problems, parse_archives, stamped_archive_rows
from tickwise.sources.history_table import (
    create_history_table,
    history_stats as _history_stats,
    last_available_date as _last_available_date,
    merged_history,
    read_history,
)
from tickwise.sources.storage import fresh_path, materialize
from tickwise.sources.storage import kept as _kept

log = logging.getLogger(__name__)

ARCHIVE_PERIOD = (dt.date(2025, 4, 1), dt.date(2025, 4, 30))
CALENDAR_PERIOD = (dt.date(2024, 1, 1), dt.date(2025, 6, 30))
DAILY_RUN_DATE = dt.date(2025, 4, 24)
SESSION = dt.date(2024, 12, 30)
FORECAST_SPLIT = dt.date(2024, 10, 1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history, read with the declared schema (by name)."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{folder.rstrip('/')}/quote_history.parquet")


# --- series and features -------------------------------------------------------


def series_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored quote numbered within its ticker's series."""
    return _series_positions(history(spark, folder))


def return_features(spark: SparkSession, folder: str) -> DataFrame:
    """Intraday return, its 5-row volatility and 5-row momentum per quote."""
    return feat.return_features(history(spark, folder))


def trend_features(spark: SparkSession, folder: str) -> DataFrame:
    """10-row mean, upper Bollinger band and 20-row breakout flag per quote."""
    return feat.trend_features(history(spark, folder))


def oscillator_features(spark: SparkSession, folder: str) -> DataFrame:
    """14-row RSI and stochastic per quote."""
    return feat.oscillator_features(history(spark, folder))


def ema_macd(spark: SparkSession, folder: str) -> DataFrame:
    """EMA 12, EMA 26 and MACD per quote."""
    return feat.ema_macd(history(spark, folder))


def volume_features(spark: SparkSession, folder: str) -> DataFrame:
    """Volume change and 10-row average volume per quote."""
    return feat.volume_features(history(spark, folder))


def quote_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Spread, close against bid, segment and share-type flags, weekday."""
    return feat.quote_flags(history(spark, folder))


def close_return_features(spark: SparkSession, folder: str) -> DataFrame:
    """Opt-in close-to-close and log returns with their 5-row volatility."""
    return feat.close_return_features(history(spark, folder))


def moving_average_features(spark: SparkSession, folder: str) -> DataFrame:
    """Opt-in 5-row means, momentum gap and lags."""
    return feat.moving_average_features(history(spark, folder))


def price_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Opt-in price ratios and turnover per share."""
    return feat.price_ratios(history(spark, folder))


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and store the feature table of the whole history; return the stored rows."""
    path = fresh_path(spark, "features")
    write_feature_table(history(spark, folder), path, mode="ignore")
    return read_feature_table(spark, path)


def latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticker's newest complete feature row."""
    return feat.latest_features(history(spark, folder))


def breakout_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers' newest rows with the 20-session breakout flag and 10-session mean."""
    return feat.breakout_watch(history(spark, folder))


def records_json(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows as JSON records (ticker, date, record)."""
    rows = feat.build_features(history(spark, folder))
    return json_records(rows.select(*FEATURE_TABLE_COLUMNS), keys=["ticker", "date"])


# --- history checks -------------------------------------------------------------


def history_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and date range of the history."""
    return _history_stats(history(spark, folder))


def last_available_date(spark: SparkSession, folder: str) -> DataFrame:
    """Latest stored session."""
    return _last_available_date(history(spark, folder))


def history_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quote keys stored more than once and whether the copies agree."""
    return validation.history_key_conflicts(history(spark, folder))


def non_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which history columns hold values."""
    return validation.non_empty_columns(history(spark, folder))


def one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator columns of a one-hot encoding of type, market and currency."""
    return validation.one_hot_vocabulary(history(spark, folder))


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Open sessions inside each ticker's stored span that have no quote of it."""
    return validation.history_gaps(history(spark, folder), table(spark, folder, "holidays"))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and month: feature rows and the share holding an infinite value."""
    return validation.feature_drift(feat.build_features(history(spark, folder)))


def latest_row(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's newest stored quote."""
    return _latest_rows(history(spark, folder))


def session_quotes(
    spark: SparkSession, folder: str, session: dt.date = SESSION, exclude: bool = False
) -> DataFrame:
    """All stored quotes of one session, or with ``exclude`` all others."""
    return validation.session_quotes(history(spark, folder), session, exclude)


# --- files and archives ------------------------------------------------------------


def load_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the monthly files and create a history table from them."""
    path = fresh_path(spark, "history")
    return ingest.load_history_files(table(spark, folder, "quote_lines"), path)


def file_parse_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: line counts, unreadable lines and trailer check."""
    return validation.file_parse_summary(table(spark, folder, "quote_lines"))


def parse_daily_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Quote rows of every landed archive with path and line number."""
    archives = table(spark, folder, "quote_archives")
    return parse_archives(archives)


def archive_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed archives that cannot be used, with the reason."""
    return archive_problems(table(spark, folder, "quote_archives"))


def _working_history(spark: SparkSession, folder: str) -> str:
    """A fresh history table holding a copy of the stored history."""
    path = fresh_path(spark, "history")
    create_history_table(history(spark, folder), path)
    return path


def upsert_monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    """History after merging the monthly files by quote key."""
    path = _working_history(spark, folder)
    ingest.upsert_monthly_files(spark, table(spark, folder, "quote_lines"), path)
    return read_history(spark, path)


def ingest_daily_archives(spark: SparkSession, folder: str) -> DataFrame:
    """History after loading every landed archive in landing order."""
    path = _working_history(spark, folder)
    ingest.ingest_archives(
        spark, table(spark, folder, "quote_archives"), path, fresh_path(spark, "quarantine")
    )
    return read_history(spark, path)


def refresh_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merge monthly files then archives into the history and rebuild the features."""
    path = _working_history(spark, folder)
    ingest.upsert_monthly_files(spark, table(spark, folder, "quote_lines"), path)
    ingest.ingest_archives(
        spark, table(spark, folder, "quote_archives"), path, fresh_path(spark, "quarantine")
    )
    out = fresh_path(spark, "features")
    write_feature_table(read_history(spark, path), out, mode="overwrite")
    return read_feature_table(spark, out)


def feature_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the feature rows that new files change in the stored table; return the new rows."""
    stored, path = history(spark, folder), fresh_path(spark, "features")
    updates.create_monthly_features(feat.build_features(stored), path)
    delivered = materialize(
        updates.delivered_quotes(table(spark, folder, "quote_lines"), table(spark, folder, "quote_archives"))
    )
    changes = materialize(updates.first_changes(stored, delivered))
    rows = _kept(updates.updated_features(stored, delivered, changes), "feature-updates")
    updates.replace_features(spark, path, changes, rows)
    return rows


def daily_update(spark: SparkSession, folder: str, run_date: dt.date = DAILY_RUN_DATE) -> DataFrame:
    """Scheduled load of the archives of the business day before ``run_date``, with statistics."""
    holidays = table(spark, folder, "holidays")
    session = calendar.previous_business_day_of(spark, run_date, holidays)
    path = _working_history(spark, folder)
    return ingest.daily_update(
        spark, table(spark, folder, "quote_archives"), session, path, fresh_path(spark, "quarantine")
    )


def archive_manifest(
    spark: SparkSession, folder: str, start: dt.date = ARCHIVE_PERIOD[0], end: dt.date = ARCHIVE_PERIOD[1]
) -> DataFrame:
    """Expected sessions of a period (April 2025) and whether their archives landed."""
    sessions = calendar.open_days(spark, table(spark, folder, "holidays"), start, end)
    return ingest.archive_manifest(table(spark, folder, "quote_archives"), sessions)


# --- calendar -----------------------------------------------------------------------


def previous_business_day(spark: SparkSession, folder: str) -> DataFrame:
    """Business day before each request's target; without a holiday list, the stored session before it."""
    return calendar.previous_business_day(
        table(spark, folder, "snapshot_requests"), table(spark, folder, "holidays"), history(spark, folder)
    )


def business_day_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Latest stored session before each request's target, for when no holiday list is at hand."""
    return calendar.business_day_fallback(table(spark, folder, "snapshot_requests"), history(spark, folder))


def session_calendar(
    spark: SparkSession, folder: str, start: dt.date = CALENDAR_PERIOD[0], end: dt.date = CALENDAR_PERIOD[1]
) -> DataFrame:
    """Open days and previous business days of a period (2024-01-01 to 2025-06-30)."""
    return calendar.session_calendar(spark, table(spark, folder, "holidays"), start, end)


# --- market and assets ------------------------------------------------------------------


def validate_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Split the history into a clean and a quarantine table; return the quarantined quotes with their reasons."""
    holidays = table(spark, folder, "holidays")
    _, quarantine = quality.split_quotes(history(spark, folder), holidays, fresh_path(spark, "checked"))
    return quality.read_quarantine(spark, quarantine)


def quote_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return a log of the quotes that monthly files and archives changed."""
    monthly = ingest.parse_monthly_files(table(spark, folder, "quote_lines"))
    archived = stamped_archive_rows(table(spark, folder, "quote_archives"))
    return _kept(revisions.quote_revisions(history(spark, folder), monthly, archived), "quote-revisions")


def asset_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the company and ISIN each ticker carried in each period."""
    return _kept(assets.asset_periods(history(spark, folder)), "asset-periods")


def linked_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the trading codes that stand for one security."""
    return _kept(assets.linked_tickers(history(spark, folder)), "linked-tickers")


def price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and monthly price bars of every ticker."""
    return market.price_bars(history(spark, folder))


def market_beta(spark: SparkSession, folder: str, min_sessions: int = market.MIN_SESSIONS) -> DataFrame:
    """Beta, correlation and volatility of every share against the market, whose returns are stored."""
    returns = _kept(market.share_returns(history(spark, folder)), "share-returns")
    return market.market_beta(returns, _kept(market.market_returns(returns), "market-returns"), min_sessions)


def liquidity_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Trading days, money traded, spread and price impact of every share and month."""
    return market.liquidity_metrics(history(spark, folder))


def feature_relevance(spark: SparkSession, folder: str, min_shares: int = relevance.MIN_SHARES) -> DataFrame:
    """Rank correlation of each feature with the return over the next five quotes."""
    return relevance.feature_relevance(relevance.return_examples(history(spark, folder)), min_shares)


def option_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Traded options of every session with strike, expiry, share price and implied volatility."""
    return options.option_chain(table(spark, folder, "quote_lines"))


def volatility_forecast(spark: SparkSession, folder: str, split: dt.date = FORECAST_SPLIT) -> DataFrame:
    """Forecast volatility for all feature rows from ``split`` on; the model and its error are stored."""
    rows = forecast.examples(history(spark, folder))
    model = forecast.train(rows, split)
    if model:
        model.write().save(fresh_path(spark, "volatility-model"))
    scored = _kept(forecast.forecast(model, rows.where(F.col("date") >= F.lit(split))), "volatility-forecast")
    error = _kept(forecast.forecast_error(scored, rows, split), "volatility-error")
    log.info("volatility forecast from %s on: %s", split, error.first())
    return scored


# --- look-ups -----------------------------------------------------------------------


def ticker_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row of each requested ticker."""
    return lookups.ticker_rows(history(spark, folder), table(spark, folder, "snapshot_requests"))


def lookback_rows(spark: SparkSession, folder: str, days_back: int = lookups.CONTEXT_DAYS) -> DataFrame:
    """Each request's rows of the last 30 days up to its target date."""
    return lookups.lookback_rows(history(spark, folder), table(spark, folder, "snapshot_requests"), days_back)


def last_n_before(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's 25 newest rows before its target date."""
    return lookups.last_n_before(history(spark, folder), table(spark, folder, "snapshot_requests"))


def history_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's target quote with its recent history."""
    return lookups.history_context(history(spark, folder), table(spark, folder, "snapshot_requests"))


def features_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Point-in-time features of each request, computed on its context."""
    return lookups.features_as_of(history(spark, folder), table(spark, folder, "snapshot_requests"))


def quote_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's quote from the freshest archive, else from history."""
    fresh = stamped_archive_rows(table(spark, folder, "quote_archives"))
    return lookups.quote_with_fallback(
        history(spark, folder), fresh, table(spark, folder, "snapshot_requests")
    )


def asset_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Watch-list features over the history with the daily archives applied.

    Only rows of requested tickers are merged (the same merge the table load
    writes; the ticker is part of its key) and checkpointed once, so the
    look-up's branches read them without parsing the archives again.
    """
    asked = table(spark, folder, "snapshot_requests")
    requests = lookups.prepare_requests(asked)
    stored = lookups.requested_history(history(spark, folder), requests)
    fresh = lookups.requested_history(stamped_archive_rows(table(spark, folder, "quote_archives")), requests)
    current = materialize(merged_history(stored, fresh, ingest.ARCHIVE_ORDER))
    return lookups.snapshots(current, asked)


# --- directory ----------------------------------------------------------------------


def _features(spark: SparkSession, folder: str) -> DataFrame:
    """Identity of the rows the feature table keeps (the directory's source)."""
    return feat.listed_rows(history(spark, folder))


def distinct_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The asset directory."""
    return directory.directory(_features(spark, folder))


def search_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Matching directory entries of each valid search."""
    return directory.search_assets(_features(spark, folder), table(spark, folder, "search_requests"))


def pagination_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Page metadata of each valid search."""
    return directory.pagination_summary(
        _features(spark, folder), table(spark, folder, "search_requests")
    )


def paginate_assets(spark: SparkSession, folder: str) -> DataFrame:
    """One page of the whole directory per request."""
    return directory.paginate_assets(_features(spark, folder), table(spark, folder, "search_requests"))


def list_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every directory request: page rows, metadata or refusal."""
    return directory.list_assets(_features(spark, folder), table(spark, folder, "search_requests"))

