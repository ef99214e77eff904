"""DuckDB SQL expression builders shared by the ``*_sql`` modules."""

from __future__ import annotations


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def to_decimal(expr: str) -> str:
    """Return SQL that casts a double to ``DECIMAL(24, 6)`` to remove representation error."""
    return f"CAST({expr} AS DECIMAL(24, 6))"


def divide_half_even(numerator: str, denominator: str = "1", scale: int = 2) -> str:
    """Return SQL that divides decimals or integers, rounding half-even in integer arithmetic."""
    num = f"(CAST(({numerator}) * 1000000 AS HUGEINT) * {10**scale})"
    den = f"nullif(CAST(({denominator}) * 1000000 AS HUGEINT), 0)"
    quotient = f"(abs({num}) // abs({den}))"
    remainder = f"(abs({num}) % abs({den}))"
    round_up = f"CAST(2 * {remainder} + {quotient} % 2 > abs({den}) AS INTEGER)"
    return f"(CAST(sign({num}) * sign({den}) * ({quotient} + {round_up}) AS DOUBLE) / {10**scale})"


def mean(expr: str, scale: int = 2) -> str:
    """Return SQL for the mean of the non-null values, rounded half-even."""
    return divide_half_even(f"sum({to_decimal(expr)})", f"count({expr})", scale)


def total(expr: str) -> str:
    """Return SQL for an exact decimal sum, cast to double."""
    return f"CAST(sum({to_decimal(expr)}) AS DOUBLE)"


def stddev(expr: str) -> str:
    """Return SQL for the sample standard deviation of two-decimal amounts, rounded to cents."""
    cents = f"CAST({to_decimal(expr)} * 100 AS HUGEINT)"
    n = f"count({expr})"
    numerator = (
        f"CAST({n} * sum({cents} * {cents}) - sum({cents}) * sum({cents}) AS DOUBLE)"
    )
    return f"(round_even(sqrt({numerator} / nullif({n} * ({n} - 1), 0)), 0) / 100)"


def round_half_even(expr: str, scale: int) -> str:
    """Return SQL that rounds a floating-point value half-even to ``scale`` decimal places."""
    return f"(round_even(round(({expr}) * {10**scale}, {12 - scale}), 0) / {10**scale} + 0.0)"


def month_index(expr: str) -> str:
    """Return SQL that converts a ``YYYY-MM`` string to ``year * 12 + month``."""
    return (
        f"(CAST(left({expr}, 4) AS INTEGER) * 12 + CAST(right({expr}, 2) AS INTEGER))"
    )


def rank_bin(order_by: str, bins: int, partition_clause: str = "") -> str:
    """Return SQL for each row's 1-based quantile bin when ranked by ``order_by``."""
    row_number = f"row_number() OVER ({partition_clause} ORDER BY {order_by})"
    denominator = f"greatest(count(*) OVER ({partition_clause}) - 1, 1)"
    return f"CAST(greatest(1, ceil({bins} * ({row_number} - 1) / {denominator})) AS INTEGER)"
