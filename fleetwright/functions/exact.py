"""Deterministic sums, means and rounding for doubles, using decimal semantics.

The mean of monetary amounts is often exactly on a half cent. With floating-point sums, its last
digit would then depend on task completion order. Amounts are instead rounded to six decimals and
summed as integers, with half-even rounding, so results are independent of partitioning.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_MILLION = 1e6
_MILLIONTH = Decimal("0.000001")
_LARGEST_EXACT_AMOUNT = 1e13


def as_fraction(number: float) -> Fraction:
    """Convert a float to a fraction via its decimal representation, so 0.35 is exactly 7/20."""
    return Fraction(str(number))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = _to_column(value)
    return F.when(F.abs(value) < math.inf, value)


def cents(amount: Column | str) -> Column:
    """Convert a two-decimal amount to cents as a double: exact to 2 ** 53, no integer overflow."""
    return F.rint(_to_column(amount) * 100)


def remove_float_noise(amount: Column) -> Column:
    """Round a computed amount to six decimals to remove floating-point error."""
    return F.rint(amount * _MILLION) / _MILLION + 0.0


def round_amount(amount: Column | str) -> Column:
    """Round an amount to cents using half-even rounding."""
    return F.rint(F.rint(_to_column(amount) * _MILLION) / (_MILLION / 100)) / 100 + 0.0


def round_statistic(value: Column, places: int) -> Column:
    """Round a statistic half-even, after removing floating-point error beyond twelve decimals."""
    return F.bround(F.bround(value, 12), places)


def ratio(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """Divide two integer or decimal columns, rounding half-even; null if the result is undefined.

    An even integer part is split off with integer arithmetic, which leaves a remainder small enough
    for a double to round correctly, however large the numerator is.
    """
    scaled = _to_column(numerator) * 10**places
    divisor = F.nullifzero(denominator)
    doubled_divisor = divisor * 2
    even_part = F.call_function("div", scaled, doubled_divisor) * 2
    return (
        even_part + F.rint((scaled % doubled_divisor).cast("double") / divisor)
    ) / 10**places


def cents_ratio(numerator: Column | str, denominator: Column, places: int) -> Column:
    """Apply :func:`ratio` to sums of :func:`cents`; magnitudes >= 2 ** 53 use float division."""
    operands = (_to_column(numerator), denominator)
    long_operands = [
        F.when(F.abs(value) < 2**53, value).cast("long") for value in operands
    ]
    return F.coalesce(
        ratio(*long_operands, places), F.bround(F.try_divide(*operands), places)
    )


def share_of(amount: Column | str, fraction: Fraction) -> Column:
    """Multiply a two-decimal amount by a fraction and round to cents."""
    return cents_ratio(
        cents(amount) * fraction.numerator, F.lit(fraction.denominator * 100.0), 2
    )


def exact_sum(amount: Column | str) -> Column:
    """Aggregate function: sum finite amounts as a decimal, or return null if there are none.

    Whole units and millionths are summed in two long accumulators. This is about ten times faster
    than casting each row to a decimal, and neither accumulator overflows below trillions of rows.
    A sum outside the range of a long raises an error.
    """
    amount = _to_column(amount)
    units = F.floor(amount)
    millionths = F.rint((amount - units) * _MILLION).cast("long")
    return F.sum(units) + F.sum(millionths) * _MILLIONTH


def split_sum(amount: Column | str) -> tuple[Column, Column]:
    """Return two aggregates: the exact sum of in-range amounts (or 0) and a float sum of the rest.

    Raw columns may contain values that would overflow a decimal. These are summed separately
    rather than dropped or clipped, and their sum is null if there are none.
    """
    amount = _to_column(amount)
    in_range = F.abs(amount) < _LARGEST_EXACT_AMOUNT
    return F.zeroifnull(exact_sum(F.when(in_range, amount))), F.sum(
        F.when(~in_range, amount)
    )


def split_ratio(
    in_range_sum: Column, out_of_range_sum: Column, count: Column, places: int
) -> Column:
    """Divide a :func:`split_sum` result by a count, rounding the in-range part half-even."""
    return ratio(in_range_sum, count, places) + F.zeroifnull(
        F.try_divide(out_of_range_sum, count)
    )


def total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum as a double, or 0 if there are no amounts."""
    in_range_sum, out_of_range_sum = split_sum(amount)
    return in_range_sum.cast("double") + F.zeroifnull(out_of_range_sum)


def mean(amount: Column | str) -> Column:
    """Aggregate function: return the unrounded mean of the non-null amounts."""
    return F.try_divide(total(amount), F.count(amount))


def rounded_mean(amount: Column | str, places: int = 2) -> Column:
    """Aggregate function: return the mean of the non-null amounts, rounded half-even."""
    return split_ratio(*split_sum(amount), F.count(amount), places)


def rounded_stddev(amount: Column | str) -> Column:
    """Aggregate function: return the sample standard deviation, rounded to two decimals.

    Returns null for fewer than two amounts. For whole cents, variance times ``n * (n - 1)`` is an
    integer. Rounding that product removes float error that could break a half-cent tie either way.
    """
    count = F.count(amount).cast("double")
    pair_count = count * (count - 1)
    amount_cents = F.rint(_to_column(amount) * _MILLION) / (_MILLION / 100)
    return (
        F.rint(
            F.sqrt(
                F.try_divide(F.rint(F.var_samp(amount_cents) * pair_count), pair_count)
            )
        )
        / 100
    )
