"""Intermediate tables in the shared folder, and exact row numbers without one big task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.sources.storage import fresh_path

_IN_PARTITION = (1 << 33) - 1


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it from there.

    It is computed once, however many branches read it, and a lost executor
    costs a read of the files, not the work behind them.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with the gapless position (from 0) of every row in ``order``.

    Rows are sorted over range partitions and numbered inside each; only one
    count per partition is brought together. ``order`` should tell all rows
    apart, else a run of equal rows shares a partition.
    """
    in_order = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(in_order.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_row", 33)
    before = (
        rows.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    )
    return (
        rows.withColumn("_part", part)
        .join(F.broadcast(before), "_part")
        .withColumn(name, F.col("_before") + F.col("_row").bitwiseAND(F.lit(_IN_PARTITION)))
        .drop("_part", "_before", "_row")
    )
