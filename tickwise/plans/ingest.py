"""Loading quote files and archives into the history table.

* Monthly files (text lines) are parsed and merged by quote key; within a
  batch the line with the greatest (file_name, line_no) wins.
* Daily archives are applied in landing order (modification_time, then
  path); within an archive the later line wins. Applying them one by one is
  the same as keeping, per key, the row of the latest archive and line, so
  all archives go through one merge.
* Unusable archives are written to a quarantine table with a reason.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import date_ddmmyyyy, file_name_of
from tickwise.sources.archives import archive_problems, stamped_archive_rows
from tickwise.sources.fixed_width import parse_quote_lines
from tickwise.sources.history_table import (
    HistoryStats,
    collect_stats,
    create_history_table,
    read_history,
    upsert_history,
)

log = logging.getLogger(__name__)

MONTHLY_ORDER = ["file_name", "line_no"]
ARCHIVE_ORDER = ["modification_time", "path", "line_no"]


def landing_stamp() -> Column:
    """Text that sorts archive rows as they landed: time, path, line."""
    time = F.lpad(F.unix_micros("modification_time").cast("string"), 20, "0")
    return F.concat_ws("\t", time, "path", F.lpad(F.col("line_no").cast("string"), 12, "0"))


def parse_monthly_files(lines: DataFrame) -> DataFrame:
    """Quote rows of monthly files: file_name, line_no, then the 18 history columns."""
    return parse_quote_lines(lines, keep=["file_name", "line_no"])


def load_history_files(lines: DataFrame, table_path: str) -> DataFrame:
    """Parse monthly files and create the history table from them if it is absent."""
    parsed = parse_monthly_files(lines)
    create_history_table(parsed, table_path)
    return parsed


def upsert_monthly_files(spark: SparkSession, lines: DataFrame, table_path: str) -> list[str]:
    """Merge parsed monthly files into the history table; returns the months rewritten."""
    return upsert_history(spark, parse_monthly_files(lines), MONTHLY_ORDER, table_path)


@dataclass
class IngestReport:
    months: list
    quarantined: int
    stats: HistoryStats


def quarantine(archives: DataFrame, path: str) -> int:
    """Append unusable archives (path, reason, time of the check) to ``path``."""
    problems = archive_problems(archives).withColumn("checked_at", F.current_timestamp())
    problems = problems.cache()
    n = problems.count()
    if n:
        problems.write.mode("append").parquet(path)
        log.warning("%d archive(s) quarantined; paths and reasons are in %s", n, path)
    problems.unpersist()
    return n


def ingest_archives(
    spark: SparkSession, archives: DataFrame, table_path: str, quarantine_path: str
) -> IngestReport:
    """Load landed archives into the history table in landing order.

    Archives without quote lines change nothing. Reports the row count and
    date range after the load.
    """
    bad = quarantine(archives, quarantine_path)
    rows = stamped_archive_rows(archives)
    months = upsert_history(spark, rows, ARCHIVE_ORDER, table_path, stamp=landing_stamp())
    stats = collect_stats(read_history(spark, table_path))
    log.info(
        "archives loaded: %d month(s) rewritten, %d quarantined, %d rows, %s..%s",
        len(months),
        bad,
        stats.total_records,
        stats.earliest,
        stats.latest,
    )
    return IngestReport(months, bad, stats)


def archives_of_session(archives: DataFrame, session: dt.date) -> DataFrame:
    """Archives whose file name starts with the session as DDMMYYYY."""
    prefix = session.strftime("%d%m%Y")
    return archives.filter(file_name_of(F.col("path")).startswith(prefix))


def daily_update(
    spark: SparkSession,
    archives: DataFrame,
    session: dt.date,
    table_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Load one session's archives; refuse an empty batch; report statistics.

    Raises ``ValueError`` (and leaves the table unchanged) when the session's
    archives yield no quote row.
    """
    todays = archives_of_session(archives, session)
    quarantine(todays, quarantine_path)
    rows = stamped_archive_rows(todays).cache()
    loaded = rows.count()
    if loaded == 0:
        rows.unpersist()
        raise ValueError(f"no quote rows for session {session}; history left unchanged")
    upsert_history(spark, rows, ARCHIVE_ORDER, table_path, stamp=landing_stamp())
    rows.unpersist()
    stats = collect_stats(read_history(spark, table_path))
    log.info("daily update %s: %d rows loaded; %s", session, loaded, stats)
    return spark.createDataFrame(
        [(session, loaded, stats.total_records, stats.earliest, stats.latest)],
        "session_date date, rows_loaded bigint, total_records bigint, earliest date, latest date",
    )


def archive_manifest(archives: DataFrame, sessions: DataFrame) -> DataFrame:
    """For each expected session: its archive name and how many archives landed for it.

    Only file names are read (the content column is pruned from the scan).
    """
    landed = archives.select(F.substring(file_name_of(F.col("path")), 1, 8).alias("_prefix"))
    counts = landed.groupBy("_prefix").agg(F.count(F.lit(1)).alias("_n"))
    named = sessions.withColumn("_prefix", date_ddmmyyyy(F.col("session_date")))
    out = named.join(counts, "_prefix", "left")
    archives_n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return out.select(
        "session_date",
        F.concat(F.col("_prefix"), F.lit(".zip")).alias("archive_name"),
        archives_n.alias("archives"),
        (archives_n > 0).alias("present"),
    )
