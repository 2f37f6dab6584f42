"""DuckDB statements that state what the quote-file parsing jobs return."""

from __future__ import annotations

_BLANKS = "' ' || chr(9) || chr(13)"

# (column, 1-based start, length) of the quote line layout.
_FIELDS = [
    ("date", 3, 8), ("bdi_code", 11, 2), ("ticker", 13, 12), ("company", 28, 12),
    ("type", 40, 10), ("market", 50, 3), ("currency", 53, 4), ("open", 57, 13),
    ("high", 70, 13), ("low", 83, 13), ("avg", 96, 13), ("close", 109, 13),
    ("best_buy", 122, 13), ("best_sell", 135, 13), ("trades", 148, 5), ("volume", 153, 18),
    ("turnover", 171, 18), ("isin", 231, 12),
]
_CENTS = {"open", "high", "low", "avg", "close", "best_buy", "best_sell", "turnover"}
_COUNTS = {"trades", "volume"}


def _field(name: str, start: int, length: int) -> str:
    text = f"nullif(trim(substring(value, {start}, {length}), {_BLANKS}), '')"
    if name == "date":
        return f"CAST(try_strptime({text}, '%Y%m%d') AS DATE) AS date"
    if name in _CENTS:
        return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN CAST({text} AS BIGINT) / 100.0 END AS {name}"
    if name in _COUNTS:
        return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN CAST({text} AS BIGINT) END AS {name}"
    return f"{text} AS {name}"


_PARSED = ",\n       ".join(_field(*f) for f in _FIELDS)
_IS_QUOTE = "regexp_full_match(substring(value, 3, 8), '[0-9]{8}')"

LOAD_HISTORY_FILES_SQL = f"""
SELECT file_name, line_no,
       {_PARSED}
FROM quote_lines
WHERE {_IS_QUOTE}
"""

_NUMERIC_NULL = " OR ".join(f"{n} IS NULL" for n, _, _ in _FIELDS if n in _CENTS or n in _COUNTS)

FILE_PARSE_SUMMARY_SQL = f"""
WITH p AS (
  SELECT file_name, line_no, value, {_IS_QUOTE} AS is_quote,
         substring(value, 1, 2) = '99' AS is_trailer,
         CASE WHEN length(substring(value, 32, 11)) = 11 AND regexp_full_match(substring(value, 32, 11), '[0-9]+')
              THEN CAST(substring(value, 32, 11) AS BIGINT) END AS tc
  FROM quote_lines
), f AS (
  SELECT p.*, q.* EXCLUDE (file_name, line_no)
  FROM p LEFT JOIN ({LOAD_HISTORY_FILES_SQL}) q USING (file_name, line_no)
), t AS (
  SELECT file_name, tc FROM p WHERE is_trailer
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no DESC) = 1
)
SELECT f.file_name, count(*) AS lines,
       count(*) FILTER (WHERE is_quote) AS quote_rows,
       count(*) FILTER (WHERE is_quote AND date IS NULL) AS null_date_rows,
       count(*) FILTER (WHERE is_quote AND ({_NUMERIC_NULL})) AS null_number_rows,
       any_value(t.tc) AS trailer_count,
       any_value(t.tc) = count(*) AS count_matches
FROM f LEFT JOIN t USING (file_name)
GROUP BY f.file_name
"""
