"""Exponential moving averages per series, as an exact streaming recursion.

The EMA is a recursion (each value depends on the previous one), which no
built-in window function expresses. It runs in pandas through
``mapInArrow`` (the other columns pass through unread) directly on the output of the series window pass: that
output is already partitioned by the series key and sorted in series order,
so no extra shuffle or sort is needed. Each task walks its partition in
Arrow batches and carries the running state of the series that crosses a
batch boundary into the next batch, so memory stays bounded by the batch
size however long a series is, and the result is the exact recursion.
Within a batch all series are computed in one vectorised ``groupby().ewm()``
call; a series that resumes from a known state (carried from the previous
batch, or seeded by the caller for a later block of a long series) is
started by prepending that state: the last average, then the missing values
seen since.

Recurrence, for a = 2 / (span + 1): the first non-null value starts the
average; a later non-null value x after g missing ones gives
e = ((1 - a) ** (g + 1) * e_prev + a * x) / ((1 - a) ** (g + 1) + a);
a missing value keeps e. This is pandas' ``ewm(span, adjust=False)``.

The order of rows is checked as they stream: a series that is not contiguous
or not in increasing position raises instead of giving wrong values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def ema_stream(
    keys: list[str],
    position: str,
    value: str,
    spans: dict[str, int],
    seeds: dict[str, str] | None = None,
    seed_gap: str | None = None,
    drop: Sequence[str] = (),
):
    """Build the per-partition function (a closure, so workers need no import)."""

    def run(batches):
        import numpy as np
        import pandas as pd
        import pyarrow as pa

        seen = set()
        current = None  # key of the series running at the end of the last batch
        last_pos = None
        carry = {}  # name -> (last average or NaN, missing values since)

        def floats(column):
            return column.cast(pa.float64()).to_numpy(zero_copy_only=False)

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            pos = batch.column(position).to_numpy(zero_copy_only=False)
            x = floats(batch.column(value))

            # Runs of equal keys; check contiguity and order.
            change = np.zeros(n, dtype=bool)
            change[0] = True
            for k in keys:
                codes = batch.column(k).dictionary_encode(null_encoding="encode").indices.to_numpy()
                change[1:] |= codes[1:] != codes[:-1]
            starts = np.flatnonzero(change)
            ends = np.append(starts[1:], n)
            names = list(zip(*[batch.column(k).take(pa.array(starts)).to_pylist() for k in keys]))
            continues = names[0] == current
            if continues and pos[0] <= last_pos:
                raise ValueError(f"series {current!r} is not in increasing {position} order")
            for k in names[1:] if continues else names:
                if k in seen:
                    raise ValueError(f"series {k!r} is not contiguous in its partition")
                seen.add(k)
            if np.any((np.diff(pos) <= 0) & ~change[1:]):
                raise ValueError(f"a series is not in increasing {position} order")

            series = np.repeat(np.arange(len(starts)), ends - starts)
            gaps = floats(batch.column(seed_gap)) if seeds else None
            tail = x[starts[-1]:]
            observed = np.flatnonzero(~np.isnan(tail))
            result = {c: batch.column(c) for c in batch.schema.names if c not in drop}
            for name, span in spans.items():
                states = {}  # series of this batch that resume -> (last average, missing values since)
                if seeds:
                    e0 = floats(batch.column(seeds[name]))
                    for j in np.flatnonzero(~np.isnan(e0[starts])):
                        gap = gaps[starts[j]]
                        states[j] = (e0[starts[j]], 0 if np.isnan(gap) else int(gap))
                if continues:
                    states[0] = carry[name]
                states = {j: state for j, state in states.items() if not np.isnan(state[0])}
                values, groups, own = x, series, slice(None)
                if states:
                    before = [[e, *[np.nan] * gap] for e, gap in states.values()]
                    resumed = np.repeat(list(states), [len(b) for b in before])
                    values = np.insert(x, starts[resumed], np.concatenate(before))
                    groups = np.insert(series, starts[resumed], resumed)
                    own = np.insert(np.ones(n, dtype=bool), starts[resumed], False)
                # groups come in order, so the averages do too
                e = pd.Series(values).groupby(groups, sort=False).ewm(span=span, adjust=False).mean().to_numpy()[own]
                result[name] = pa.array(e, pa.float64(), from_pandas=True)

                # Carry the state of the batch's last series into the next batch.
                if observed.size:
                    gap = int(len(tail) - 1 - observed[-1])
                else:
                    gap = states[len(starts) - 1][1] + len(tail) if len(starts) - 1 in states else 0
                carry[name] = (e[-1], gap)
            current = names[-1]
            last_pos = pos[-1]
            yield pa.RecordBatch.from_pydict(result)

    return run


def with_ema(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    spans: dict[str, int],
    seeds: dict[str, str] | None = None,
    seed_gap: str | None = None,
) -> DataFrame:
    """Add one EMA column per entry of ``spans`` ({name: span}).

    ``df`` must come partitioned by ``keys`` and sorted by ``keys`` then
    ``position`` within each partition, as the output of a series window
    is; the function checks this while it runs. ``seeds`` ({name: column})
    and ``seed_gap`` optionally give each series a starting state (the
    average before its first row and the missing values since); these
    columns are dropped from the output.
    """
    drop = (list(seeds.values()) + [seed_gap]) if seeds else []
    schema = T.StructType(
        [f for f in df.schema.fields if f.name not in drop]
        + [T.StructField(name, T.DoubleType()) for name in spans]
    )
    fn = ema_stream(list(keys), position, value, dict(spans), dict(seeds) if seeds else None, seed_gap, drop)
    return df.mapInArrow(fn, schema)
