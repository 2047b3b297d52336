"""Parsing of manually entered dates, and calendar periods for grouping reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    date_format,
    date_sub,
    floor,
    format_string,
    lit,
    lower,
    next_day,
    regexp_replace,
    split,
    substring,
    transform,
    when,
    year,
)

_MONTH_NAMES = "january february march april may june july august september october november december".split()
_SHORT_NAMES = [name[:3] for name in _MONTH_NAMES]
_YEAR = r"(?<year>(?!0000)\d{4})"
_MONTH = r"(?<month>\d\d?)"
_DAY = r"(?<day>\d\d?)"

# The four date formats of the legacy export: 2021-3-9, "March 9, 2021", 3/9/2021 and 9-Mar-2021.
LEGACY_DATE_FORMATS = (
    f"{_YEAR}-{_MONTH}-{_DAY}",
    f"(?<month>{'|'.join(_MONTH_NAMES)}) {_DAY}, {_YEAR}",
    f"{_MONTH}/{_DAY}/{_YEAR}",
    f"{_DAY}-(?<month>{'|'.join(_SHORT_NAMES)})-{_YEAR}",
)


def parse_mixed_date(text: Column) -> Column:
    """Parse a string that fully matches one of the legacy formats. Return null for other strings and invalid dates.

    Even ``try_to_date`` may raise on or accept a near match, depending on the session's time parser policy.
    """
    patterns = [rf"(?i)\A{pattern}\z" for pattern in LEGACY_DATE_FORMATS]
    normalized = [
        when(text.rlike(p), regexp_replace(text, p, "${year} ${month} ${day}"))
        for p in patterns
    ]

    def to_date(parts: Column) -> Column:
        month_number = array_position(
            lit(_SHORT_NAMES), lower(substring(parts[1], 1, 3))
        )
        month = when(month_number > 0, month_number.cast("string")).otherwise(parts[1])
        return concat_ws("-", parts[0], month, parts[2]).try_cast("date")

    # Wrap the parts in a single-element array so that they are evaluated once rather than at every reference.
    return transform(array(split(coalesce(*normalized), " ")), to_date)[0]


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, which sorts chronologically."""
    return date_format(date_col, "yyyy-MM")


def month_start(month_col: str) -> Column:
    """Return the first day of the month for a ``yyyy-MM`` column."""
    return col(month_col).cast("date")


def month_index(month_col: str) -> Column:
    """Convert a ``yyyy-MM`` column to a sequential index for month arithmetic."""
    start_date = month_start(month_col)
    return year(start_date) * 12 + F.month(start_date) - 1


def month_index_to_label(index: Column) -> Column:
    return format_string("%04d-%02d", floor(index / 12), index % 12 + 1)


def week_end(date_col: str) -> Column:
    """Return the Sunday that ends the Monday-to-Sunday week of a date or timestamp."""
    return next_day(date_sub(col(date_col).cast("date"), 1), "Sunday")
