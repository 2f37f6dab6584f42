"""The quality gate of the history: quotes that break a basic rule are set apart with the reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, QUOTE_KEY
from tickwise.operators.series import order_key
from tickwise.plans.calendar import with_open_flag
from tickwise.sources.history_table import MONTH, month_of
from tickwise.sources.storage import kept, path_exists

CLEAN = "clean"


def _any(*conditions: Column) -> Column:
    """True if one of the conditions holds; those that compare with NULL do not."""
    out = F.lit(False)
    for condition in conditions:
        out = out | F.coalesce(condition, F.lit(False))
    return out


def _same_key() -> Column:
    """The row's key equals the one in the columns ``_date``, ``_ticker`` and so on (NULL equal to NULL)."""
    return reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in QUOTE_KEY])


def _repeated_keys(history: DataFrame) -> DataFrame:
    """Keys that several rows have, as ``_date``, ``_ticker`` and so on; only the key columns are read."""
    rows = history.groupBy(*QUOTE_KEY).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return rows.select(*[F.col(k).alias(f"_{k}") for k in QUOTE_KEY])


def _with_outdated(history: DataFrame) -> DataFrame:
    """Add ``_outdated``: a later row, in series order, has the same key; of identical copies one is kept.

    Identical rows are counted before anything else, so that repeats cost no more than one row.
    """
    c = F.col
    rows = history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    # the place of a row among those of its key is told by the columns outside the key
    place = order_key([name for name in HISTORY_COLUMNS if name not in QUOTE_KEY])
    last = rows.groupBy(*QUOTE_KEY).agg(F.max(place).alias("_last"), F.count(F.lit(1)).alias("_versions"))
    last = last.where("_versions > 1").select(*[c(k).alias(f"_{k}") for k in QUOTE_KEY], "_last")
    rows = rows.join(last, _same_key(), "left")
    copies = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), c("_copies"))))
    outdated = (c("_last").isNotNull() & ~place.eqNullSafe(c("_last"))) | (c("_copy") > 1)
    return copies.select(*HISTORY_COLUMNS, outdated.alias("_outdated"))


def checked_quotes(history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every quote with ``reasons``, the names of the rules it breaks, joined by commas; '' if it breaks none.

    - missing: no date, company, open, high, low or close
    - price: open, high, low or close of 0 or less
    - range: high below low, or open, avg or close outside of them
    - closed: a weekend, or a national or exchange holiday
    - repeated: a later row, in series order, has the same key (NULL equal to NULL); of
      identical copies one is kept

    Only rows whose key is there more than once are compared with each other. These keys are
    stored first, so that the joins are planned by their true size.
    """
    c = F.col
    repeated = kept(_repeated_keys(history), "repeated-keys")
    single = history.join(repeated, _same_key(), "left_anti").select(*HISTORY_COLUMNS, F.lit(False).alias("_outdated"))
    rows = single.unionByName(_with_outdated(history.join(repeated, _same_key(), "left_semi")))
    rows = with_open_flag(rows, "date", holidays, "_open")
    rules = {
        "missing": _any(*[c(n).isNull() for n in ("date", "company", "open", "high", "low", "close")]),
        "price": _any(*[c(n) <= 0 for n in ("open", "high", "low", "close")]),
        "range": _any(c("high") < c("low"), *[(c(n) < c("low")) | (c(n) > c("high")) for n in ("open", "avg", "close")]),
        "closed": _any(~c("_open")),
        "repeated": c("_outdated"),
    }
    reasons = F.concat_ws(",", *[F.when(rule, name) for name, rule in rules.items()])
    return rows.select(*HISTORY_COLUMNS, reasons.alias("reasons"))


def split_quotes(history: DataFrame, holidays: DataFrame, path: str) -> tuple[str, str]:
    """Write every quote either to a clean history table or to a quarantine table, in one pass.

    Returns the folders of both. They are partitioned by month like any history table;
    the quarantine also holds the reasons.
    """
    checked = checked_quotes(history, holidays).withColumns({CLEAN: F.col("reasons") == "", MONTH: month_of(F.col("date"))})
    checked.hint("rebalance", CLEAN, MONTH).sortWithinPartitions(CLEAN, MONTH, "ticker").write.partitionBy(CLEAN, MONTH).parquet(path)
    return f"{path}/{CLEAN}=true", f"{path}/{CLEAN}=false"


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined quotes and their reasons; no rows if nothing had to be set apart."""
    schema = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("reasons", T.StringType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
