"""Revision log: which later deliveries changed a quote, and how."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.schema import HISTORY_COLUMNS, QUOTE_KEY
from tickwise.operators.series import last_of_each
from tickwise.sources.storage import materialize

VALUES = [c for c in HISTORY_COLUMNS if c not in QUOTE_KEY]


def _last_lines(rows: DataFrame, source: list[str]) -> DataFrame:
    """Of the lines one file has for a quote, the last."""
    dated = rows.dropna(subset=["date", "ticker"])
    return dated.groupBy(*QUOTE_KEY, *source).agg(F.max_by(F.struct(*VALUES), "line_no").alias("quote"))


def quote_revisions(history: DataFrame, monthly: DataFrame, archived: DataFrame) -> DataFrame:
    """One row for every delivery that differs from the version of the quote before it.

    Versions follow each other: the stored quote, then the monthly files (``monthly``
    has ``file_name`` and ``line_no``) by name, then the archives (``archived`` has
    ``path``, ``modification_time`` and ``line_no``) as they landed. Quotes are told
    apart by date, ticker, BDI code and market, where NULL equals NULL. ``changed``
    names the columns that differ. Only stored quotes that were delivered again are
    looked at further.
    """
    files = _last_lines(monthly, ["file_name"]).withColumnRenamed("file_name", "source").withColumn("stage", F.lit(1))
    archives = _last_lines(archived, ["modification_time", "path"]).withColumnRenamed("path", "source")
    delivered = materialize(files.unionByName(archives.withColumn("stage", F.lit(2)), allowMissingColumns=True))

    keys = delivered.select(*[F.col(k).alias(f"_{k}") for k in QUOTE_KEY]).distinct()
    same = F.lit(True)
    for k in QUOTE_KEY:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    stored = last_of_each(history.join(keys, same, "left_semi"), QUOTE_KEY)
    first = stored.select(*QUOTE_KEY, F.struct(*VALUES).alias("quote"), F.lit(0).alias("stage"))

    versions = first.unionByName(delivered, allowMissingColumns=True)
    in_turn = Window.partitionBy(*QUOTE_KEY).orderBy("stage", "modification_time", "source")
    differing = [F.when(~F.col(f"quote.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in VALUES]
    revised = (
        versions.withColumn("old", F.lag("quote").over(in_turn))
        .where("old IS NOT NULL")
        .withColumn("changed", F.concat_ws(",", *differing))
        .where("changed <> ''")
    )
    return revised.select(
        *QUOTE_KEY,
        F.row_number().over(in_turn).alias("revision"),
        "source",
        "changed",
        F.col("old.close").alias("old_close"),
        F.col("quote.close").alias("new_close"),
        F.col("old.volume").alias("old_volume"),
        F.col("quote.volume").alias("new_volume"),
    )
