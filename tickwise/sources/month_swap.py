"""Replace whole months of a table so that a run that breaks off can be made good.

Plain Parquet has no transactions, and several months cannot be exchanged at once. So the
new months are first written in full beside the table, then a record in the table names
that copy, and only then are the months overwritten. A record that is still there says
that some months may be old and some new: the next run copies them all again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwise.sources.storage import folder_names, fresh_path, read_text, remove_own_path, write_text

MONTH = "month"
RECORDS = "_swaps"  # readers of the table skip names that begin with an underscore
DONE = ".done"


def write_by_month(df: DataFrame, path: str) -> None:
    """Write a new table whose months have as many files as their size asks for, ordered by ticker."""
    df.hint("rebalance", MONTH).sortWithinPartitions(MONTH, "ticker").write.partitionBy(MONTH).parquet(path)


def _swap_in(spark: SparkSession, staged: str, path: str, schema: StructType) -> None:
    """Put the months of ``staged`` in place of those at ``path``; others stay as they are."""
    (
        spark.read.schema(schema)
        .parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(path)
    )


def replace_months(months: DataFrame, path: str) -> None:
    """Put ``months``, whole months with a ``month`` column, in place of those at ``path``."""
    spark = months.sparkSession
    staged, record = fresh_path(spark, "months"), f"{path}/{RECORDS}/{uuid.uuid4().hex}"
    write_by_month(months, staged)
    write_text(spark, record, staged)
    _swap_in(spark, staged, path, months.schema)
    remove_own_path(spark, record)
    remove_own_path(spark, staged)


def finish_swaps(spark: SparkSession, path: str, schema: StructType) -> int:
    """Complete replacements that an earlier run left half-way; returns their number.

    One run at a time may write to a table. The earlier run's copy is left where it is.
    """
    names = set(folder_names(spark, f"{path}/{RECORDS}"))
    broken = sorted(name for name in names if not name.endswith(DONE) and name + DONE not in names)
    for name in broken:
        record = f"{path}/{RECORDS}/{name}"
        _swap_in(spark, read_text(spark, record), path, schema)
        write_text(spark, record + DONE, "")
    return len(broken)
