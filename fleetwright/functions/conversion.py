"""Parse string columns from raw files into typed values. Invalid values become null.

Spark's built-in casts are too permissive: they read ``12d`` as 12.0, ``yes`` as true and
``2021`` as a date. Each conversion therefore validates the string format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.functions.exact import finite_or_null

_DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)"
_PLAIN_DECIMAL = rf"\A{_DECIMAL}\z"
_NUMBER = rf"\A\s*{_DECIMAL}(?:[eE][+-]?\d{{1,3}})?\s*\z"
_DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"

# Spreadsheet serial dates count days from this epoch, up to the end of the year 9999.
_SERIAL_EPOCH = "1899-12-30"
_FIRST_SERIAL, _LAST_SERIAL = -693_593, 2_958_465
_SECONDS_PER_DAY = 86_400


def plain_decimal_or_null(text: Column) -> Column:
    """Return the text if it is digits with an optional sign and decimal point, otherwise null."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text)


def to_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double."""
    return F.when(text.rlike(_NUMBER), finite_or_null(text.try_cast("double")))


def to_long(text: Column) -> Column:
    """Parse a long without precision loss. Accepts ``12.0`` and ``1.2E1``, but not ``12.5``."""
    decimal_value = F.when(text.rlike(_NUMBER), text.try_cast("decimal(38,19)"))
    return F.coalesce(
        text.try_cast("long"),
        F.when(decimal_value % 1 == 0, decimal_value.try_cast("long")),
    )


def to_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean."""
    return F.when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))


def to_timestamp_ntz(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` as a ``timestamp_ntz``."""
    return F.when(text.rlike(_DATE_AND_TIME), text.try_cast("timestamp_ntz"))


def serial_to_timestamp(days: Column) -> Column:
    """Convert a spreadsheet serial date to a ``timestamp_ntz``, rounded to the nearest second."""
    seconds = F.rint(days * _SECONDS_PER_DAY)
    in_range = seconds.between(
        _FIRST_SERIAL * _SECONDS_PER_DAY, (_LAST_SERIAL + 1) * _SECONDS_PER_DAY - 1
    )
    elapsed = F.when(in_range, seconds.cast("long")).cast("interval second")
    return F.lit(_SERIAL_EPOCH).cast("timestamp_ntz") + elapsed
