"""Cleaning rules that parse manually entered spreadsheet cells into typed values.

None of them raises: an unparseable cell returns null, and the caller decides how to handle it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    flatten,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    try_to_date,
    when,
)

# Strings treated as null in workbooks and CSV files (the pandas defaults).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Cell formats: "(Sat) 5 Sep 2020 (W36)", "Norte CF (12)" and, with "$" and "," removed, "12500.00 ".
_DECORATED_DATE_PATTERN = r"(?Us)\(\w+\)\s(.+)\s"
_DAY_MONTH_YEAR_PATTERN = r"(?U)\A\s*([0-9]{1,2}\s+[A-Za-z]{3}\s+(?!0000)[0-9]{4})\s*\z"
_DATE_FORMAT = "d MMM yyyy"
# The lookbehind tries each run of name characters once, so matching stays linear on long cells.
_NAME_WITH_COUNT_PATTERN = r"(?U)(?<![\p{L}\d_\s])([\p{L}\d_\s]+)\s\(\d*\)"
_SCORE_PATTERN = r"(?U)\A\s*+(\+?[0-9]++)\s*+-\s*+(\+?[0-9]++)\s*+(?:-|\z)"
_DECIMAL_PATTERN = r"(?U)\A\s*([+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++))\s*\z"
# Nearly all cells match these stricter patterns, and substring extraction costs a third as much.
_FAST_PATH_DATE_PATTERN = (
    r"\A\([A-Za-z]{3}\) [0-9]{1,2}+ [A-Za-z]{3} [1-9][0-9]{3} [!-~]*+\z"
)
_FAST_PATH_NAME_PATTERN = r"\A\w[\w ]*+(?<= )\([0-9]*+\)"

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
# Additional date formats that a load can opt in to: name -> (regex, Spark datetime patterns).
DATE_FORMATS = {
    "day_first": (rf"(\d\d? [A-Za-z]+ {_YEAR_PATTERN})", ("d MMM yyyy", "d MMMM yyyy")),
    "month_first": (
        rf"([A-Za-z]+ \d\d?, {_YEAR_PATTERN})",
        ("MMM d, yyyy", "MMMM d, yyyy"),
    ),
    "iso": (rf"({_YEAR_PATTERN}-\d\d?-\d\d?)(?: \d\d:\d\d:\d\d)?", ("yyyy-M-d",)),
    "slashed": (rf"(\d\d?/\d\d?/{_YEAR_PATTERN})", ("M/d/yyyy",)),
}


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match; return null, not an empty string, if there is none."""
    return get(regexp_extract_all(text, lit(pattern)), 0)


def null_if_token(cell: Column) -> Column:
    """Replace cells that exactly match one of ``NULL_TOKENS`` with null."""
    return when(~cell.isin(*NULL_TOKENS), cell)


def is_decorated_date(cell: Column) -> Column:
    """Check whether the cell has a weekday in parentheses and a trailing token after the date."""
    return cell.isNotNull() & cell.rlike(_DECORATED_DATE_PATTERN)


def _normalize_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def match_date(cell: Column, spellings: Sequence[str] = ()) -> Column:
    """The day in "(Sat) 5 Sep 2020 (W36)", in any case and spacing.

    Null for a cell without that decoration, for impossible days, and for other text within it,
    unless ``spelled_date`` reads it in one of the ``spellings``.
    """
    fast_path = substr(substring_index(cell, " ", 4), lit(len("(Sat) ") + 1))
    slow_path = _normalize_whitespace(
        _regexp_extract_or_null(
            _regexp_extract_or_null(cell, _DECORATED_DATE_PATTERN),
            _DAY_MONTH_YEAR_PATTERN,
        )
    )
    parsed_date = try_to_date(
        when(cell.rlike(_FAST_PATH_DATE_PATTERN), fast_path).otherwise(slow_path),
        _DATE_FORMAT,
    )
    return (
        coalesce(parsed_date, parse_date_with_formats(cell, spellings)["day"])
        if spellings
        else parsed_date
    )


def parse_date_with_formats(cell: Column, spellings: Sequence[str]) -> Column:
    """Return a struct of the date (``day``) and first matching format (``spelling``), or null.

    Each format in ``spellings`` is a key of ``DATE_FORMATS`` or a Spark pattern such as
    "dd.MM.yyyy". The text between the weekday prefix and the trailing token is tried first, then
    the cell with its parenthesised parts removed.
    """

    def try_parse(text: Column, date_format: str) -> Column:
        regex, patterns = DATE_FORMATS.get(date_format, ("(.+)", (date_format,)))
        dates = (
            try_to_date(_regexp_extract_or_null(text, rf"\A{regex}\z"), pattern)
            for pattern in patterns
        )
        return struct(coalesce(*dates).alias("day"), lit(date_format).alias("spelling"))

    if not spellings:
        return lit(None).cast("struct<day: date, spelling: string>")
    candidates = _regexp_extract_or_null(cell, _DECORATED_DATE_PATTERN), regexp_replace(
        cell, r"\([^()]*+\)", ""
    )
    attempts = transform(
        array(*map(_normalize_whitespace, candidates)),
        lambda text: array(
            *(try_parse(text, date_format) for date_format in spellings)
        ),
    )
    return get(
        F.filter(flatten(attempts), lambda attempt: attempt["day"].isNotNull()), 0
    )


def team_name(cell: Column) -> Column:
    """Extract the team name that precedes the match count; return null if there is no count.

    Names cannot contain punctuation, so "St. Ives (2)" returns "Ives".
    """
    fast_path = substring_index(cell, "(", 1)
    return trim(
        when(cell.rlike(_FAST_PATH_NAME_PATTERN), fast_path).otherwise(
            _regexp_extract_or_null(cell, _NAME_WITH_COUNT_PATTERN)
        )
    )


def score_pair(cell: Column) -> Column:
    """Parse "3-1" into a struct of ``home`` and ``away``; return null unless both are integers.

    As with dates and amounts, any Unicode whitespace is accepted as padding, and nothing else is.
    """

    def to_score_struct(home: Column, away: Column) -> Column:
        home = home.try_cast("int").alias("home")
        away = away.try_cast("int").alias("away")
        return when(home.isNotNull() & away.isNotNull(), struct(home, away))

    fast_path = to_score_struct(substring(cell, 1, 1), substring(cell, 3, 1))
    slow_path = to_score_struct(
        *(regexp_extract(cell, _SCORE_PATTERN, group) for group in (1, 2))
    )
    use_fast_path = (octet_length(cell) == 3) & (substring(cell, 2, 1) == "-")
    return when(use_fast_path, fast_path).otherwise(slow_path)


def money(cell: Column) -> Column:
    """Parse an amount like "$1,234.505 " as a decimal, rounded half away from zero to cents."""
    return _regexp_extract_or_null(
        translate(cell, "$,", ""), _DECIMAL_PATTERN
    ).try_cast("decimal(18,2)")
