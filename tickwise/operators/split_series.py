"""Features of very long series, split across tasks.

A window partitioned by ticker puts a whole series in one task. For a ticker
with a very large share of the rows that one task would run for hours, so
such series are cut into blocks of ``block_rows`` rows that run in parallel,
with exact results:

1. Positions come from per-(ticker, date) row counts (a partial aggregate,
   see :func:`tickwise.operators.series.numbered_by_day`),
   their running sum over dates, and a row number inside each (ticker, date);
   the busy ticker is thus spread over its sessions.
2. Each block also receives the last ``HALO_ROWS`` rows of the block before
   it, which is as far back as any bounded window feature looks (20-row
   windows); those rows are computed but not published.
3. Forward-filled values (volume, close) that come from before a block's
   first row are carried in from a small per-block table.
4. The EMA runs in two passes: each block is summarised by the affine map it
   applies to the incoming average; a scan over the few blocks of a ticker
   gives every block its exact incoming state; then each block runs the
   recursion from that state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.columns import CARRY_PREFIX

BLOCK_ROWS = 1_000_000
# Earlier rows any bounded window feature reads (20-row windows).
HALO_ROWS = 19

BLOCK = "_blk"
HALO = "_halo"


def _block_of(block_rows: int):
    return F.floor((F.col("position") - 1) / F.lit(block_rows)).cast("long")


def with_blocks(df: DataFrame, block_rows: int, halo: int = HALO_ROWS, ahead: int = 0) -> DataFrame:
    """Tag rows with their block; rows near a block's end also go to the next block as halo.

    The first ``ahead`` rows of a block also go to the one before, for features that look ahead.
    """
    blk = _block_of(block_rows)
    offset = F.pmod(F.col("position") - 1, F.lit(block_rows))
    own = F.struct(blk.alias("b"), F.lit(False).alias("h"))
    nxt = F.when(offset >= block_rows - halo, F.struct((blk + 1).alias("b"), F.lit(True).alias("h")))
    prev = F.when((offset < ahead) & (blk > 0), F.struct((blk - 1).alias("b"), F.lit(True).alias("h")))
    tagged = df.withColumn("_tag", F.explode(F.array_compact(F.array(own, nxt, prev))))
    return tagged.withColumn(BLOCK, F.col("_tag.b")).withColumn(HALO, F.col("_tag.h")).drop("_tag")


def block_carries(
    numbered: DataFrame, keys: Sequence[str], block_rows: int, columns: Sequence[str], halo: int = HALO_ROWS
) -> DataFrame:
    """Per block: the last non-null value of each column before the block's halo starts."""
    keys = list(keys)
    blk = _block_of(block_rows)
    early = F.pmod(F.col("position") - 1, F.lit(block_rows)) < block_rows - halo
    aggs = []
    for c in columns:
        present = F.col(c).isNotNull()
        aggs.append(F.max_by(F.col(c), F.when(present & early, F.col("position"))).alias(f"{c}_early"))
        aggs.append(F.max_by(F.col(c), F.when(present, F.col("position"))).alias(f"{c}_whole"))
    per = numbered.groupBy(*keys, blk.alias(BLOCK)).agg(*aggs)
    w = Window.partitionBy(*keys).orderBy(BLOCK)
    older = w.rowsBetween(Window.unboundedPreceding, -2)
    out = per.select(
        *keys,
        BLOCK,
        *[
            F.coalesce(
                F.lag(f"{c}_early", 1).over(w), F.last(f"{c}_whole", ignorenulls=True).over(older)
            ).alias(CARRY_PREFIX + c)
            for c in columns
        ],
    )
    return out


def _summariser(keys: list[str], spans: dict[str, int]):
    """Per block: rows, leading and trailing missing values, first value, affine map."""

    def run(batches):
        import numpy as np
        import pandas as pd

        group = None
        buf = []

        def summary(gkey, xs):
            x = np.concatenate(xs)
            obs = np.flatnonzero(~np.isnan(x))
            row = list(gkey) + [len(x)]
            if obs.size == 0:
                return row + [len(x), None, len(x)] + [None, None] * len(spans)
            rest = x[obs[0] + 1:]
            row += [int(obs[0]), float(x[obs[0]]), int(len(x) - 1 - obs[-1])]
            for span in spans.values():
                if rest.size == 0:
                    row += [1.0, 0.0]
                    continue
                p_in = np.concatenate([[1.0], np.where(np.isnan(rest), np.nan, 0.0)])
                q_in = np.concatenate([[0.0], rest])
                p = pd.Series(p_in).ewm(span=span, adjust=False).mean().iloc[-1]
                q = pd.Series(q_in).ewm(span=span, adjust=False).mean().iloc[-1]
                row += [float(p), float(q)]
            return row

        def frame(rows):
            cols = keys + [BLOCK, "n", "lead", "first", "trail"]
            for name in spans:
                cols += [f"p_{name}", f"q_{name}"]
            return pd.DataFrame(rows, columns=cols)

        for pdf in batches:
            if pdf.empty:
                continue
            n = len(pdf)
            gk = np.empty(n, dtype=object)
            gk[:] = list(zip(*[pdf[k].tolist() for k in keys + [BLOCK]]))
            x = pdf["close"].to_numpy(dtype="float64", na_value=np.nan)
            change = np.ones(n, dtype=bool)
            if n > 1:
                change[1:] = gk[1:] != gk[:-1]
            starts = np.flatnonzero(change)
            ends = np.append(starts[1:], n)
            out = []
            for a, b in zip(starts, ends):
                if group is not None and gk[a] != group:
                    out.append(summary(group, buf))
                    buf = []
                group = gk[a]
                buf.append(x[a:b])
            if out:
                yield frame(out)
        if group is not None:
            yield frame([summary(group, buf)])

    return run


def _scanner(keys: list[str], spans: dict[str, int]):
    """Walk a ticker's block summaries in order; give each block its incoming state."""

    def run(pdf):
        import math

        import pandas as pd

        pdf = pdf.sort_values(BLOCK)
        state = {name: (math.nan, 0) for name in spans}
        rows = []
        for rec in pdf.to_dict("records"):
            row = {k: rec[k] for k in keys}
            row[BLOCK] = rec[BLOCK]
            gap_in = None
            for name, span in spans.items():
                e, gap = state[name]
                row[f"_seed_{name}"] = None if math.isnan(e) else e
                gap_in = gap
                if rec["first"] is None or pd.isna(rec["first"]):
                    state[name] = (e, gap + int(rec["n"]) if not math.isnan(e) else 0)
                    continue
                a = 2.0 / (span + 1)
                x1 = float(rec["first"])
                if math.isnan(e):
                    e1 = x1
                else:
                    c = (1.0 - a) ** (gap + int(rec["lead"]) + 1)
                    e1 = e if e == x1 else (c * e + a * x1) / (c + a)
                e_out = float(rec[f"p_{name}"]) * e1 + float(rec[f"q_{name}"])
                state[name] = (e_out, int(rec["trail"]))
            row["_seed_gap"] = gap_in
            rows.append(row)
        return pd.DataFrame(rows, columns=keys + [BLOCK] + [f"_seed_{n}" for n in spans] + ["_seed_gap"])

    return run


def block_states(blocks: DataFrame, keys: Sequence[str], spans: dict[str, int]) -> DataFrame:
    """Incoming EMA state of every block (one row per block; few rows per ticker)."""
    keys = list(keys)
    fields = [blocks.schema[k] for k in keys] + [T.StructField(BLOCK, T.LongType())]
    fields += [T.StructField(f"_seed_{n}", T.DoubleType()) for n in spans]
    fields += [T.StructField("_seed_gap", T.LongType())]
    return blocks.groupBy(*keys).applyInPandas(_scanner(keys, spans), T.StructType(fields))


def block_summaries(rows: DataFrame, keys: Sequence[str], spans: dict[str, int]) -> DataFrame:
    """One summary row per block of rows sorted by (keys, block, position)."""
    keys = list(keys)
    fields = [rows.schema[k] for k in keys] + [
        T.StructField(BLOCK, T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("lead", T.LongType()),
        T.StructField("first", T.DoubleType()),
        T.StructField("trail", T.LongType()),
    ]
    for name in spans:
        fields += [T.StructField(f"p_{name}", T.DoubleType()), T.StructField(f"q_{name}", T.DoubleType())]
    cols = keys + [BLOCK, "position", "close"]
    return rows.select(*cols).mapInPandas(_summariser(keys, spans), T.StructType(fields))
