"""Report date parsing and period labels, all independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    expr,
    extract,
    isnotnull,
    lit,
    lpad,
    regexp_extract,
    substring,
    trunc,
    try_to_date,
    weekofyear,
    when,
)

from starmart.functions.columns import as_column, named, quoted

# Spark's cast alone would also accept "2021", "2021-03" and " 2021-3-5". Checking the two dashes
# and the first and last digits rejects those, at half the cost of a regular expression.
_DATE_PREFIX_SQL = """
    CASE WHEN {text} >= '0001' AND locate('-', {text}) = 5 AND locate('-', {text}, 6) = 8
              AND substr({text}, 10, 1) BETWEEN '0' AND '9'
         THEN try_cast(substr({text}, 1, 10) AS DATE) END
"""

# Period label format for each grain of the time hierarchy.
PERIOD_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}


def parse_date_prefix(column: str, formats: Sequence[str] = ()) -> Column:
    """Parse a string column's leading ``yyyy-MM-dd`` date, or return null if invalid.

    ``formats`` lists fallback formats to try in order; see :func:`parse_date`.
    """
    iso_date = expr(_DATE_PREFIX_SQL.format(text=quoted(column)))
    fallbacks = [
        parse_date(substring(named(column), 1, len(fmt)), [fmt]) for fmt in formats
    ]
    return coalesce(iso_date, *fallbacks) if fallbacks else iso_date


def period_label(date_col: Column | str, grain: str) -> Column:
    """Format a date as a day, month or year label, such as ``2021-03`` for the grain ``month``."""
    return date_format(as_column(date_col), PERIOD_FORMATS[grain])


def month_of(column: str, formats: Sequence[str] = ()) -> Column:
    """Return the ``yyyy-MM`` of a string column's leading date, or null if invalid."""
    if formats:
        return coalesce(
            month_of(column), period_label(parse_date_prefix(column, formats), "month")
        )
    return when(isnotnull(parse_date_prefix(column)), substring(named(column), 1, 7))


def year_of(column: str) -> Column:
    """Return the ``yyyy`` of a string column's leading date, or null if invalid."""
    return year_of_month(month_of(column))


def year_of_month(month: Column | str) -> Column:
    """Extract ``yyyy`` from a ``yyyy-MM`` label."""
    return substring(as_column(month), 1, 4)


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(as_column(date_col), "week")


def iso_week(date_col: Column | str) -> Column:
    """Return the ISO 8601 week with its week-based year, such as ``2020-W53`` for 2021-01-01."""
    date_col = as_column(date_col)
    year = extract(lit("YEAROFWEEK"), date_col)
    week = weekofyear(date_col)
    return concat(lpad(year, 4, "0"), lit("-W"), lpad(week, 2, "0"))


def parse_date(text: Column | str, formats: Sequence[str]) -> Column:
    """Parse a date using the first matching format, or return null if none matches.

    Any time component, starting at the first space or ``T``, is ignored. Formats consist of
    ``yyyy``, ``MM``, ``dd`` and separators. Fields must be zero-padded, and an invalid date
    does not roll over into the next month.
    """
    if not formats:
        raise ValueError("give at least one date format")
    date_text = regexp_extract(as_column(text), r"^[^ T]*", 0)
    candidates = [
        when(date_text.rlike(_date_format_to_regex(fmt)), try_to_date(date_text, fmt))
        for fmt in formats
    ]
    return coalesce(*candidates)


def _date_format_to_regex(pattern: str) -> str:
    field_regexes = {"yyyy": r"(?!0000)\d{4}", "MM": r"\d\d", "dd": r"\d\d"}
    parts = [match.group() for match in re.finditer(r"(.)\1*", pattern)]
    if (
        sorted(part for part in parts if part.isalnum()) != sorted(field_regexes)
        or " " in pattern
    ):
        raise ValueError(
            f"{pattern!r} must hold yyyy, MM and dd once each, and no space"
        )
    return (
        "^"
        + "".join(field_regexes.get(part, re.escape(part)) for part in parts)
        + r"\z"
    )
