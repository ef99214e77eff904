"""Verify that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from fleetwright.operators import estimates as operators
from fleetwright.operators.tiers import SCORE_COLUMNS
from fleetwright.queries import activity_sql, estimates, fleet_sql
from fleetwright.settings import CAR_TYPE_SEGMENTS
from tests.by_hand import to_pandas
from tests.support import assert_same_rows, collect_rows, run_sql


def assert_rank_within(values, estimate, quantile, relative_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def assert_caps_match_percentiles(caps, amounts):
    assert [row[0] for row in caps] == [50, 90, 95, 99]
    for percentile, month_count, cap, capped_count, excess in caps:
        assert_rank_within(amounts, cap, percentile / 100, 0.001)
        assert (month_count, capped_count) == (len(amounts), (amounts > cap).sum())
        assert excess == pytest.approx((amounts - cap).clip(lower=0).sum())


def test_maintenance_caps(spark, data_dir):
    amounts = to_pandas(run_sql(fleet_sql.MONTHLY_MAINTENANCE, data_dir)).maintenance
    assert_caps_match_percentiles(
        collect_rows(estimates.approx_maintenance_cap(spark, data_dir)), amounts
    )


def test_maintenance_caps_merge_sketches_across_partitions(spark):
    monthly_df = spark.range(0, 300_000, numPartitions=60).selectExpr(
        "id * id % 999983 / 100 AS maintenance"
    )
    assert_caps_match_percentiles(
        collect_rows(operators.approx_maintenance_caps(monthly_df)),
        to_pandas(monthly_df).maintenance,
    )
    assert operators.approx_maintenance_caps(monthly_df.limit(0)).isEmpty()


def test_rent_benchmark(spark, data_dir):
    listings = to_pandas(run_sql(fleet_sql.LISTING_TABLE, data_dir))
    segments = listings.car_type.map(CAR_TYPE_SEGMENTS).fillna("C")
    prices = listings.groupby(segments).rental_price_per_day
    result = collect_rows(estimates.approx_rent_benchmark(spark, data_dir))
    assert {segment: size for segment, size, _, _ in result} == dict(prices.count())
    for segment, _, daily_rent, monthly_rent in result:
        assert_rank_within(prices.get_group(segment).dropna(), daily_rent, 0.5, 0.005)
        assert monthly_rent == daily_rent * 30


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_city_demand(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    key = ["city_id", "month"]
    exact = (
        to_pandas(run_sql(fleet_sql.CITY_ACTIVITY, input_dir))
        .set_index(key)
        .sort_index()
    )
    result = (
        to_pandas(estimates.approx_city_demand(spark, input_dir))
        .set_index(key)
        .sort_index()
    )
    assert result.invoice_cnt.equals(exact.invoice_cnt)
    assert (
        (result.fleet_size - exact.fleet_size).abs()
        <= (0.05 * exact.fleet_size).clip(2)
    ).all()
    np.testing.assert_allclose(
        result.demand_index, result.fleet_size / result.fleet_size.mean()
    )


def test_city_demand_at_high_cardinality(spark):
    invoices = spark.range(1_200_000).selectExpr(
        "id % 10 AS city_id",
        "id % 400000 AS carid",
        "TIMESTAMP_NTZ '2021-01-01' AS invoice_date",
        "1D AS grand_total",
    )
    fleet_sizes = to_pandas(operators.approx_city_demand(invoices)).fleet_size
    assert list(fleet_sizes) == pytest.approx([40_000] * 10, rel=0.05)


def test_rfm_scores_are_exact_below_sample_size(spark, data_dir):
    expected = run_sql(activity_sql.RFM_TIERS, data_dir)
    assert_same_rows(
        estimates.approx_rfm_scores(spark, data_dir).select(expected.column_names),
        expected,
    )


def test_rfm_rank_error_is_within_one_percent_for_large_fleet(spark):
    count = 400_000
    features = spark.range(count).selectExpr(
        "CAST(id AS STRING) AS vehicle_id",
        "IF(id % 3 > 0, 0, id % 18) AS recency_months",
        "1L AS frequency",
        "id * 7919 % 5000 / 10 AS monetary",
    )
    scored = to_pandas(operators.approx_tiers(features))
    sort_orders = [("recency_months", False), ("frequency", True), ("monetary", True)]
    for score_col, (metric, ascending) in zip(SCORE_COLUMNS, sort_orders):
        scores = scored.sort_values(
            [metric, "vehicle_id"], ascending=[ascending, True]
        )[score_col]
        assert scores.is_monotonic_increasing
        assert list(scores.searchsorted([2, 3, 4]) / count) == pytest.approx(
            [0.25, 0.5, 0.75], abs=0.01
        )
