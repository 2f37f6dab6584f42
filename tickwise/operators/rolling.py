"""Rolling values of sorted series, found in the pass that computes their moving averages.

A window function adds up the whole frame again for every row. Here each task walks its
sorted rows in Arrow batches and adds shifted columns instead, so a 20-row value costs 20
vector operations a batch. The last rows of a batch are carried into the next. Values are
added oldest first, as a window function does, and so agree with it to the last bit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickwise.operators.ema import ema_stream


def _rolling_stream(position: str, rolled: dict[str, tuple[str, str, int]], drop: list[str]):
    """Build the per-partition function (a closure, so workers need no import)."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        def average(parts):
            total = 0.0
            for x in parts:
                total = total + x
            return total / len(parts)

        def deviation(parts):
            mean = squares = 0.0
            for n, x in enumerate(parts, 1):
                delta = x - mean
                mean = mean + delta / n
                squares = squares + delta * (delta - delta / n)
            return np.sqrt(squares / (len(parts) - 1))

        statistics = {"avg": average, "stddev": deviation, "min": np.minimum.reduce, "max": np.maximum.reduce}
        back = max((n for _, _, n in rolled.values()), default=1) - 1
        earlier = {column: np.full(back, np.nan) for _, column, _ in rolled.values()}
        last = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            pos = batch.column(position).to_numpy(zero_copy_only=False)
            if np.any((pos != 1) & (pos != np.append(last, pos[:-1]) + 1)):
                raise ValueError(f"a series is not in {position} order")
            last = pos[-1]
            values, missing = {}, {}
            for column, before in earlier.items():
                x = batch.column(column).cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
                x = np.concatenate([before, np.where(np.isinf(x), np.nan, x)])
                values[column], missing[column] = x, np.append(0, np.cumsum(np.isnan(x)))
            result = {c: batch.column(c) for c in batch.schema.names if c not in drop}
            for name, (statistic, column, n) in rolled.items():
                x, gaps, start = values[column], missing[column], back + 1 - n
                with np.errstate(all="ignore"):
                    found = statistics[statistic]([x[start + k : start + k + len(pos)] for k in range(n)])
                whole = (pos >= n) & (gaps[back + 1 :] == gaps[start : start + len(pos)])
                result[name] = pa.array(found, pa.float64(), mask=~whole)
            earlier = {column: x[len(x) - back :] for column, x in values.items()}
            yield pa.RecordBatch.from_pydict(result)

    return run


def with_rolling(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    rolled: dict[str, tuple[str, str, int]],
    drop: Sequence[str] = (),
    value: str = "close",
    spans: dict[str, int] | None = None,
) -> DataFrame:
    """Add rolling values, {name: (statistic, column, rows)}, and EMAs of ``value``, {name: span}.

    Statistics are ``avg``, ``stddev``, ``min`` and ``max``. A value is NULL unless all its
    rows are there and finite. ``df`` must come partitioned by ``keys`` and sorted by series,
    whose rows ``position`` numbers from 1. The columns ``drop`` are only read.
    """
    spans = spans or {}
    fields = [f for f in df.schema.fields if f.name not in drop]
    schema = T.StructType(fields + [T.StructField(name, T.DoubleType()) for name in [*rolled, *spans]])
    rolling = _rolling_stream(position, dict(rolled), list(drop))
    if not spans:
        return df.mapInArrow(rolling, schema)
    averages = ema_stream(list(keys), position, value, dict(spans))

    def both(batches):
        return averages(rolling(batches))

    return df.mapInArrow(both, schema)
