"""Fixed-width quote files.

A quote file has one header line, one line per quote and one trailer line.
Lines are cut by character position (see ``QUOTE_LINE_LAYOUT``) with plain
``substring`` expressions, so parsing stays inside whole-stage codegen and
splits across as many tasks as the text has
partitions.

Rules: a line is a quote when its characters 3 to 10 are eight ASCII digits
(header, trailer, blank and malformed-date lines drop out); each field loses
blanks, tabs and carriage returns at both ends; an empty field, or one the
line does not reach, is NULL; an impossible date is NULL and the row stays;
a number field holding anything but digits is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import FIELD_BLANKS
from tickwise.functions.schema import (
    CENT_FIELDS,
    COUNT_FIELDS,
    HISTORY_COLUMNS,
    QUOTE_LINE_LAYOUT,
)

_DIGITS = r"^[0-9]+\z"


def stripped_field(value: Column, start: int, end: int) -> Column:
    """Characters [start, end) of a line (0-based), stripped."""
    return F.btrim(F.substring(value, start + 1, end - start), F.lit(FIELD_BLANKS))


def filled(text: Column) -> Column:
    """The text; NULL when empty."""
    return F.when(text != "", text)


def raw_field(value: Column, start: int, end: int) -> Column:
    """Characters [start, end) of a line (0-based), stripped; NULL when empty."""
    return filled(stripped_field(value, start, end))


def is_quote_line(value: Column) -> Column:
    """True for lines whose date field (characters 3 to 10) is eight ASCII digits."""
    return F.substring(value, 3, 8).rlike(r"^[0-9]{8}$")


def parse_trade_date(text: Column) -> Column:
    """A yyyyMMdd text as a date; an impossible date is NULL (the row stays)."""
    return F.try_to_date(text, "yyyyMMdd")


def coerce_numeric(text: Column, type_: str = "long") -> Column:
    """Digits as a number of ``type_``; anything else (letters, signs, '*') is NULL."""
    return F.when(text.rlike(_DIGITS), text.try_cast("long").cast(type_))


def scale_implied_decimals(text: Column, places: int = 2) -> Column:
    """Digits with ``places`` implied decimals (cents) as a double; junk is NULL."""
    return coerce_numeric(text, "double") / (10**places)


def typed_field(name: str, text: Column) -> Column:
    """The text of a field with the type of its history column."""
    if name == "date":
        return parse_trade_date(text)
    if name in CENT_FIELDS:
        return scale_implied_decimals(text)
    return coerce_numeric(text) if name in COUNT_FIELDS else text


def field_columns(value: Column) -> list[Column]:
    """The 18 history columns cut from a line, typed as in ``HISTORY_SCHEMA``."""
    return [typed_field(name, raw_field(value, start, end)).alias(name) for name, start, end in QUOTE_LINE_LAYOUT]


def parse_quote_lines(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Quote rows of a table of text lines.

    ``keep`` lists input columns carried in front of the 18 history columns
    (for example the file name and line number). Fields are cut in a projection of
    their own, since typing a field reads its text several times.
    """
    keep = keep or []
    v = F.col(value)
    cut = [stripped_field(v, start, end).alias(f"_{name}") for name, start, end in QUOTE_LINE_LAYOUT]
    fields = [typed_field(name, filled(F.col(f"_{name}"))).alias(name) for name, _, _ in QUOTE_LINE_LAYOUT]
    return lines.filter(is_quote_line(v)).select(*keep, *cut).select(*keep, *fields)


def read_quote_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of plain-text quote files as (file_name, value).

    Spark splits large files across tasks. Line numbers are not kept; files
    delivered inside ZIP archives go through :mod:`tickwise.sources.archives`,
    which numbers lines and decodes Latin-1.
    """
    lines = spark.read.text(paths)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), "value")


__all__ = [
    "HISTORY_COLUMNS",
    "coerce_numeric",
    "field_columns",
    "is_quote_line",
    "parse_quote_lines",
    "parse_trade_date",
    "raw_field",
    "read_quote_files",
    "scale_implied_decimals",
]
