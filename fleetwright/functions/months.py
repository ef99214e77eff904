"""Calendar month helpers. Months are stored as ``YYYY-MM`` and indexed as ``year * 12 + month``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH = re.compile(r"([0-9]{4})-(0[1-9]|1[0-2])")


def parse_month(label: str) -> int:
    """Parse a ``YYYY-MM`` label into a month index."""
    match = _MONTH.fullmatch(label)
    if match is None:
        raise ValueError(f"expected a month as YYYY-MM, got {label!r}")
    return int(match[1]) * 12 + int(match[2])


def format_month(index: int) -> str:
    """Format a month index as ``YYYY-MM``."""
    year, month = divmod(index - 1, 12)
    return f"{year:04d}-{month + 1:02d}"


def month_range(start: str, end: str) -> list[str]:
    """Return the month labels from ``start`` to ``end``, inclusive."""
    return [
        format_month(index) for index in range(parse_month(start), parse_month(end) + 1)
    ]


def month_start(index: int) -> Column:
    """Return the start of a month as a ``timestamp_ntz`` literal, for predicate pushdown."""
    return F.lit(f"{format_month(index)}-01").cast("timestamp_ntz")


def to_month_index(timestamp: Column | str) -> Column:
    """Return the month index of a date or ``timestamp_ntz``, regardless of session time zone."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def month_index(label: Column | str) -> Column:
    """Convert a ``YYYY-MM`` column to a month index."""
    year = F.substring_index(label, "-", 1).cast("int")
    return year * 12 + F.substring_index(label, "-", -1).cast("int")


def month_label(index: Column) -> Column:
    """Format a month index column as ``YYYY-MM``."""
    first_day = F.add_months(F.lit("1970-01-01"), index - parse_month("1970-01"))
    return F.substring_index(first_day.cast("string"), "-", 2)
