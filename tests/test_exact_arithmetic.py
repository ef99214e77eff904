"""Validate sums and rounding against exact rational arithmetic."""

import math
import random
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetwright.functions import exact
from fleetwright.functions.months import (
    format_month,
    month_index,
    month_label,
    parse_month,
)
from fleetwright.settings import Scenario, Training, Windows
from tests.support import make_df, collect_rows


def test_ratios_round_half_to_even_for_any_sign_and_magnitude(spark):
    pairs = [
        (num, denom) for num in range(-45, 46) for denom in (-200, -8, 3, 7, 8, 40, 200)
    ]
    pairs += [(2_593_695 * n, 1000 * n) for n in (10**9 + 7, 3 * 10**10 + 1)]
    df = make_df(spark, "top bigint, bottom bigint", pairs)
    expected = [(float(round(Fraction(num, denom), 2)),) for num, denom in pairs]
    assert collect_rows(df.select(exact.ratio("top", "bottom", 2))) == expected


def test_ratio_is_null_for_zero_denominator_or_null_input(spark):
    df = make_df(
        spark, "top bigint, bottom bigint", [(1, 0), (0, 0), (1, None), (None, 1)]
    )
    assert collect_rows(df.select(exact.ratio("top", "bottom", 3))) == [(None,)] * 4


def test_amounts_round_by_their_decimal_value(spark):
    amounts = [1.005, 1.015, 2.675, -2.665, 0.1 + 0.2, -0.001]
    result = make_df(spark, "x double", zip(amounts)).select(exact.round_amount("x"))
    formatted = [str(value) for (value,) in collect_rows(result)]
    assert formatted == ["1.0", "1.02", "2.68", "-2.66", "0.3", "0.0"]


def test_non_finite_values_become_null(spark):
    df = make_df(spark, "x double", zip([math.nan, math.inf, -math.inf, None, -1.5]))
    assert collect_rows(df.select(exact.finite_or_null("x"))) == [(None,)] * 4 + [
        (-1.5,)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_group_statistics_are_exact_under_any_partitioning(spark, partitions):
    rng = random.Random(1)
    groups = defaultdict(list)
    for group in range(600):
        base_cents = rng.randint(-10_000, 9_000_000)
        groups[group] = [base_cents] * rng.randint(1, 3) + [
            base_cents + rng.randint(1, 500_000)
        ]
    records = [
        (group, cents / 100) for group, values in groups.items() for cents in values
    ]
    statistics = (
        make_df(spark, "g bigint, x double", records)
        .repartition(partitions)
        .groupBy("g")
        .agg(exact.total("x"), exact.rounded_mean("x"), exact.rounded_stddev("x"))
    )
    for group, total, mean, stddev in collect_rows(statistics):
        values, n = groups[group], len(groups[group])
        variance = Decimal(n * sum(v * v for v in values) - sum(values) ** 2) / (
            n * (n - 1)
        )
        assert total == sum(values) / 100
        assert mean == round(Fraction(sum(values), n)) / 100
        assert stddev == int(variance.sqrt().to_integral_value(ROUND_HALF_EVEN)) / 100


def test_sum_preserves_cents_beyond_double_precision(spark):
    amounts = spark.range(1_000_000).select(F.lit(1_000_000_000.01).alias("x"))
    assert amounts.agg(exact.exact_sum("x")).first()[0] == Decimal("1000000000010000")


def test_total_tolerates_out_of_range_values(spark):
    amounts = make_df(spark, "x double", zip([1e300, 0.1, 0.2, -1e300]))
    assert amounts.agg(exact.total("x")).first()[0] == 0.3


def test_month_labels_and_indexes_round_trip(spark):
    labels = ["0001-01", "1969-12", "2021-12", "2022-01", "9999-12"]
    df = make_df(spark, "month string", zip(labels))
    result = df.select(
        month_index("month").alias("i"), month_label(month_index("month"))
    )
    assert collect_rows(result) == [(parse_month(label), label) for label in labels]
    assert [format_month(parse_month(label)) for label in labels] == labels


def test_shift_offsets_all_window_boundaries():
    assert Windows().shifted(-8) == Windows("2020-05", "2021-10", "2021-11", "2022-06")
    assert (Windows().observed_months, Windows().horizon_months) == (18, 8)
    assert Windows().shifted(8).anchor_year == 2023


@pytest.mark.parametrize(
    "settings, values",
    [
        (Windows, {"outcome_start": "2022-06"}),
        (Windows, {"observe_end": "2022-13"}),
        (Scenario, {"cap_quantile": 99}),
        (Training, {"test_share": 1}),
    ],
)
def test_invalid_settings_are_rejected(settings, values):
    with pytest.raises(ValueError):
        settings(**values)
