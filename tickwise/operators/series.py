"""Per-ticker time series: ordering, positions and newest rows.

Every rolling feature walks a ticker's quotes in one fixed order: date,
bdi_code, market, then the remaining history columns in table order, all
ascending with NULLs last. Repeated identical rows therefore sit next to each
other and get consecutive positions, and the order never depends on how the
input happens to be partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwise.functions.schema import HISTORY_COLUMNS

# Sort columns of a series, most significant first.
SERIES_ORDER = ["date", "bdi_code", "market"] + [
    c for c in HISTORY_COLUMNS if c not in ("date", "bdi_code", "market")
]

DEFAULT_KEYS = ("ticker",)


def series_order(keys: Sequence[str] = DEFAULT_KEYS) -> list[Column]:
    """Sort expressions of the series order, leaving out the partition keys."""
    return [F.col(c).asc_nulls_last() for c in SERIES_ORDER if c not in keys]


def series_window(keys: Sequence[str] = DEFAULT_KEYS) -> WindowSpec:
    """Window over each series in series order."""
    return Window.partitionBy(*keys).orderBy(*series_order(keys))


def order_key(columns: Sequence[str] = tuple(SERIES_ORDER)) -> Column:
    """A struct that sorts like the series order (NULLs last), for ``max_by``.

    Each column contributes (is-null flag, value) so that NULL sorts after every
    value, as in the window order.
    """
    parts = []
    for c in columns:
        parts.append(F.col(c).isNull().alias(f"{c}_null"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)


def keyed(history: DataFrame) -> DataFrame:
    """Rows that belong to a series: ticker and date both present."""
    return history.filter(F.col("ticker").isNotNull() & F.col("date").isNotNull())


def number_within(
    rows: DataFrame, keys: Sequence[str], bucket, order, name: str = "position"
) -> DataFrame:
    """Number rows 1, 2, ... per ``keys`` in ``order``, without one task per key.

    ``bucket`` is a column that never decreases along ``order`` (a date, or a
    coarse slice of a rank). Rows are counted per (keys, bucket), the counts
    are summed over earlier buckets, and a row number inside each
    (keys, bucket) is added: a key with a huge share of the rows is spread
    over its buckets.
    """
    keys = list(keys)
    rows = rows.withColumn("_bucket", bucket)
    per = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = rows.join(per, [*keys, "_bucket"])
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return joined.withColumn(name, (F.col("_off") + F.row_number().over(within)).cast("long")).drop(
        "_off", "_bucket"
    )


def numbered_by_day(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``position`` in series order, counting rows per (key, date)."""
    rest = [F.col(c).asc_nulls_last() for c in SERIES_ORDER if c not in keys and c != "date"]
    return number_within(rows, keys, F.col("date"), rest)


def series_positions(history: DataFrame) -> DataFrame:
    """Every keyed quote with its position in the ticker's series.

    Counted per (ticker, date), so a ticker with a huge share of the rows is
    numbered by many tasks.
    """
    out = numbered_by_day(keyed(history), DEFAULT_KEYS)
    return out.select("ticker", "position", "date", "bdi_code", "market", "close")


def latest_rows(
    history: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, columns: Sequence[str] = HISTORY_COLUMNS
) -> DataFrame:
    """Last row of each series in series order.

    Written as a ``max_by`` aggregate rather than a ranking window: the
    aggregate combines partially before the shuffle, so a ticker with a very
    large share of the rows costs one small record per task instead of one
    oversized window partition.
    """
    rows = keyed(history)
    packed = F.struct(*[F.col(c) for c in columns]).alias("row")
    # the newest date is a hash aggregate; only that day's rows are compared in full
    newest = rows.groupBy(*keys).agg(F.max("date").alias("date"))
    latest = rows.join(newest, [*keys, "date"]).groupBy(*keys).agg(F.max_by(packed, order_key()).alias("row"))
    return latest.select(*[F.col("row").getField(c).alias(c) for c in columns])


def append_quotes(*frames: DataFrame) -> DataFrame:
    """Stack quote frames by column name; missing columns are NULL, repeats stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def last_of_each(rows: DataFrame, keys: Sequence[str], columns: Sequence[str] = HISTORY_COLUMNS) -> DataFrame:
    """Of rows sharing ``keys`` (NULL equal to NULL), the last one in series order."""
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), order_key()).alias("row"))
    return last.select("row.*")
