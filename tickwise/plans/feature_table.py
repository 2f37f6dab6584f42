"""The stored feature table and record exports."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.schema import FEATURE_SCHEMA, FEATURE_TABLE_COLUMNS
from tickwise.operators.features import build_features

log = logging.getLogger(__name__)


def write_feature_table(history: DataFrame, path: str, mode: str = "ignore", market_column: str = "market") -> float:
    """Compute the features of ``history`` and store them at ``path``.

    ``mode`` 'ignore' creates the table only if it is absent (an existing table
    is left as it is); 'overwrite' replaces it. Returns and logs the elapsed
    build time in seconds.
    """
    if mode not in ("ignore", "overwrite"):
        raise ValueError("mode must be 'ignore' or 'overwrite'")
    started = time.time()
    features = build_features(history, market_column=market_column)
    features.write.mode(mode).parquet(path)
    elapsed = time.time() - started
    log.info("feature table %s (%s) built in %.2f s", path, mode, elapsed)
    return elapsed


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEATURE_SCHEMA).parquet(path).select(*FEATURE_TABLE_COLUMNS)


def json_records(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows as JSON objects in a ``record`` column, next to optional key columns.

    Infinite values are written as the JSON strings "Infinity"/"-Infinity"
    rather than being dropped, and missing values as null.
    """
    keys = keys or []
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(*keys, record.alias("record"))


def export_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines files (one object per line)."""
    df.write.mode("errorifexists").json(path)
