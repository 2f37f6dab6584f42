"""Plain-Python versions of the jobs, written independently, used as expectations.

They are slow and single-process on purpose: short loops over small test
tables, following the job descriptions literally.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile

import numpy as np
import pandas as pd

HISTORY = [
    "date", "bdi_code", "ticker", "company", "type", "market", "currency", "open", "high", "low",
    "avg", "close", "best_buy", "best_sell", "trades", "volume", "turnover", "isin",
]
LAYOUT = [
    ("date", 2, 10), ("bdi_code", 10, 12), ("ticker", 12, 24), ("company", 27, 39),
    ("type", 39, 49), ("market", 49, 52), ("currency", 52, 56), ("open", 56, 69),
    ("high", 69, 82), ("low", 82, 95), ("avg", 95, 108), ("close", 108, 121),
    ("best_buy", 121, 134), ("best_sell", 134, 147), ("trades", 147, 152),
    ("volume", 152, 170), ("turnover", 170, 188), ("isin", 230, 242),
]
CENTS = {"open", "high", "low", "avg", "close", "best_buy", "best_sell", "turnover"}
COUNTS = {"trades", "volume"}
KEY = ["date", "ticker", "bdi_code", "market"]
FEATURES = [
    "daily_return", "rolling_volatility_5", "moving_avg_10", "macd", "rsi_14", "volume_change",
    "avg_volume_10", "best_buy_sell_spread", "close_to_best_buy", "market_type_NM",
    "asset_type_ON", "day_of_week", "price_momentum_5", "high_breakout_20", "bollinger_upper",
    "stochastic_14",
]


def parse_line(line: str) -> dict | None:
    if not re.fullmatch(r"[0-9]{8}", line[2:10]):
        return None
    row = {}
    for name, a, b in LAYOUT:
        text = line[a:b].strip(" \t\r")
        if text == "":
            row[name] = None
        elif name == "date":
            try:
                row[name] = dt.datetime.strptime(text, "%Y%m%d").date()
            except ValueError:
                row[name] = None
        elif name in CENTS:
            row[name] = int(text) / 100 if re.fullmatch(r"[0-9]+", text) else None
        elif name in COUNTS:
            row[name] = int(text) if re.fullmatch(r"[0-9]+", text) else None
        else:
            row[name] = text
    return row


def archive_lines(content: bytes) -> list[str] | None:
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        names = z.namelist()
        member = next((n for n in names if n.endswith(".TXT")), None)
        if member is None:
            return None
        text = z.read(member).decode("latin-1")
    except (zipfile.BadZipFile, OSError, EOFError, ValueError):
        return None
    return re.split(r"\r\n|\n|\r", text)


def archive_rows(archives: pd.DataFrame) -> list[dict]:
    out = []
    for rec in archives.itertuples(index=False):
        lines = archive_lines(rec.content)
        if lines is None:
            continue
        for no, line in enumerate(lines, start=1):
            row = parse_line(line)
            if row is not None:
                row.update(path=rec.path, line_no=no, modification_time=rec.modification_time)
                out.append(row)
    return out


def _k(row: dict) -> tuple:
    return tuple(row[c] for c in KEY)


def apply_archives(history: pd.DataFrame, archives: pd.DataFrame) -> list[dict]:
    """Apply archives one by one in landing order, replacing rows by key."""
    rows = [dict(zip(HISTORY, r)) for r in history[HISTORY].itertuples(index=False, name=None)]
    rows = [{c: (None if _missing(v) else v) for c, v in r.items()} for r in rows]
    ordered = archives.sort_values(["modification_time", "path"], kind="stable")
    for rec in ordered.itertuples(index=False):
        lines = archive_lines(rec.content)
        if lines is None:
            continue
        batch = {}
        for line in lines:
            row = parse_line(line)
            if row is not None:
                batch[_k(row)] = row
        if not batch:
            continue
        rows = [r for r in rows if _k(r) not in batch] + list(batch.values())
    return rows


def _missing(v) -> bool:
    return v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def series_sort(rows: list[dict]) -> list[dict]:
    order = ["date", "bdi_code", "market"] + [c for c in HISTORY if c not in ("date", "bdi_code", "market")]

    def key(r):
        return tuple((r[c] is None, r[c] if r[c] is not None else 0) for c in order)

    return sorted(rows, key=key)


def _div(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        return None
    if b == 0:
        return None if a == 0 else math.copysign(math.inf, a)
    return a / b


def _roll(values, i, n, fn):
    if i + 1 < n:
        return None
    win = values[i + 1 - n: i + 1]
    if any(v is None or math.isinf(v) or math.isnan(v) for v in win):
        return None
    return fn(win)


def _mean(w):
    return float(np.mean(w))


def _std(w):
    return float(np.std(w, ddof=1))


def series_features(rows: list[dict]) -> list[dict]:
    """The 16 features of one series already in series order."""
    n = len(rows)
    close = [r["close"] for r in rows]
    out = []
    dr = [_div(None if r["close"] is None or r["open"] is None else r["close"] - r["open"], r["open"]) for r in rows]
    vol = [r["volume"] for r in rows]
    filled, last = [], None
    for v in vol:
        last = v if v is not None else last
        filled.append(last)
    gains, losses = [], []
    for i in range(n):
        d = None if i == 0 or close[i] is None or close[i - 1] is None else close[i] - close[i - 1]
        gains.append(d if d is not None and d > 0 else 0.0)
        losses.append(-d if d is not None and d < 0 else 0.0)
    ema = {}
    for span in (12, 26):
        a = 2 / (span + 1)
        e, old, vals = None, 1.0, []
        for x in close:
            if e is not None:
                old *= 1 - a
                if x is not None:
                    if e != x:
                        e = (old * e + a * x) / (old + a)
                    old = 1.0
            elif x is not None:
                e = x
            vals.append(e)
        ema[span] = vals
    for i, r in enumerate(rows):
        c5 = close[i - 5] if i >= 5 else None
        lo = _roll(close, i, 14, min)
        hi = _roll(close, i, 14, max)
        g = _roll(gains, i, 14, _mean)
        lm = _roll(losses, i, 14, _mean)
        ratio = _div(g, lm)
        high20 = _roll([x["high"] for x in rows], i, 20, max)
        m20 = _roll(close, i, 20, _mean)
        s20 = _roll(close, i, 20, _std)
        f = {
            "daily_return": dr[i],
            "rolling_volatility_5": _roll(dr, i, 5, _std),
            "moving_avg_10": _roll(close, i, 10, _mean),
            "macd": None if ema[12][i] is None else ema[12][i] - ema[26][i],
            "rsi_14": None if ratio is None else 100 - 100 / (1 + ratio),
            "volume_change": None if i == 0 else (None if _div(filled[i], filled[i - 1]) is None else _div(filled[i], filled[i - 1]) - 1),
            "avg_volume_10": _roll(vol, i, 10, _mean),
            "best_buy_sell_spread": None if r["best_sell"] is None or r["best_buy"] is None else r["best_sell"] - r["best_buy"],
            "close_to_best_buy": _div(None if r["close"] is None or r["best_buy"] is None else r["close"] - r["best_buy"], r["best_buy"]),
            "market_type_NM": 1 if r["market"] is not None and "NM" in r["market"] else 0,
            "asset_type_ON": 1 if r["type"] is not None and "ON" in r["type"] else 0,
            "day_of_week": r["date"].weekday(),
            "price_momentum_5": _div(None if close[i] is None or c5 is None else close[i] - c5, c5),
            "high_breakout_20": 1 if r["high"] is not None and high20 is not None and r["high"] == high20 else 0,
            "bollinger_upper": None if m20 is None or s20 is None else m20 + 2 * s20,
            "stochastic_14": _div(None if close[i] is None or lo is None else 100 * (close[i] - lo), None if hi is None else hi - lo),
        }
        out.append(f)
    return out


def complete(f: dict) -> bool:
    return all(f[c] is not None for c in FEATURES)


def normalise(ticker) -> str | None:
    if ticker is None:
        return None
    t = ticker.strip(" \t").upper()
    return t or None


def context(rows: list[dict], target: dt.date, days: int = 30, n: int = 25) -> list[dict]:
    """Rows of one ticker (series order) dated in [target - days, target] or among the n newest before."""
    dated = [r for r in rows if r["date"] is not None and r["date"] <= target]
    before = [i for i, r in enumerate(dated) if r["date"] < target]
    newest = set(before[-n:])
    start = target - dt.timedelta(days=days)
    return [r for i, r in enumerate(dated) if r["date"] >= start or i in newest]


def features_as_of(rows: list[dict], target: dt.date) -> dict | None:
    """Feature row of a ticker on ``target`` computed on its context, or None."""
    ctx = context(rows, target)
    if not any(r["date"] == target for r in ctx):
        return None
    feats = series_features(ctx)
    for r, f in reversed(list(zip(ctx, feats))):
        if complete(f):
            return {"date": r["date"], "company": r["company"], **f}
    return None
