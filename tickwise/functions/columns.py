"""Column helpers shared by every job.

They pin down the numeric rules the features depend on, independently of the
session's ANSI setting:

* ``safe_div``: x / 0 is +-Infinity, 0 / 0 and anything with NULL is NULL.
* ``rolling``: an n-row rolling value exists only when all n inputs in the
  frame are present and finite; infinities count as missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

INF = float("inf")

# Prefix of columns that carry a forward-filled value into a block of a split series.
CARRY_PREFIX = "_carry_"

# Characters stripped around typed codes and fixed-width fields.
BLANKS = " \t"
FIELD_BLANKS = " \t\r"


def safe_div(a: Column, b: Column) -> Column:
    """a / b with IEEE signs for a zero divisor and NULL for 0 / 0."""
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b == 0, F.when(a == 0, F.lit(None).cast("double")).otherwise(F.signum(a) * F.lit(INF)))
        .otherwise(a.cast("double") / F.when(b != 0, b).cast("double"))
    )


def finite(x: Column) -> Column:
    """The value as a double, with NaN and +-Infinity turned into NULL."""
    d = x.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(INF)), F.lit(None).cast("double")).otherwise(d)


def rolling(agg: Callable[[Column], Column], x: Column, n: int, spec: WindowSpec) -> Column:
    """``agg`` over the last ``n`` rows of ``spec``, NULL unless all n are finite."""
    frame = spec.rowsBetween(1 - n, Window.currentRow)
    xf = finite(x)
    return F.when(F.count(xf).over(frame) == n, agg(xf).over(frame))


def running(spec: WindowSpec) -> WindowSpec:
    """Frame from the first row of the partition to the current row."""
    return spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def forward_fill(x: Column, spec: WindowSpec) -> Column:
    """Latest non-null value of ``x`` up to the current row."""
    return F.last(x, ignorenulls=True).over(running(spec))


def strip(c: Column, chars: str = BLANKS) -> Column:
    """Remove leading and trailing ``chars`` (blanks and tabs by default)."""
    return F.btrim(c, F.lit(chars))


def normalise_ticker(c: Column) -> Column:
    """A typed ticker trimmed of blanks and tabs and upper-cased; NULL if empty."""
    t = F.upper(strip(c))
    return F.when(t != "", t)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def date_ddmmyyyy(d: Column) -> Column:
    """A date written as DDMMYYYY, the naming scheme of daily archives."""
    return F.date_format(d, "ddMMyyyy")


def file_name_of(path: Column) -> Column:
    """Text after the last '/' of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)
