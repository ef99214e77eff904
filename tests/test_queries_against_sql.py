"""Tests that every query expressible in SQL returns the same rows as its DuckDB reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetwright.queries import (
    activity,
    activity_sql,
    churn,
    churn_sql,
    fleet,
    fleet_sql,
    loading,
    loading_sql,
    prices,
    prices_sql,
    profit,
    profit_sql,
    rentals,
    rentals_sql,
    streams,
    streams_sql,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql

SQL_BY_QUERY = {
    loading.refresh_curated_tables: loading_sql.LOAD_REPORT,
    loading.constraint_audit: loading_sql.CONSTRAINT_AUDIT,
    loading.invoice_reconciliation: loading_sql.INVOICE_RECONCILIATION,
    loading.incremental_cost_merge: fleet_sql.COST_MONTHLY,
    loading.merge_listing_updates: loading_sql.MERGED_LISTINGS,
    fleet.vehicle_asset: fleet_sql.VEHICLE_ASSET,
    fleet.disposal: fleet_sql.DISPOSAL,
    fleet.monthly_maintenance: fleet_sql.MONTHLY_MAINTENANCE,
    fleet.city_parking_tiers: fleet_sql.CITY_PARKING_TIERS,
    fleet.city_factor: fleet_sql.CITY_FACTOR,
    fleet.listing_table: fleet_sql.LISTING_TABLE,
    fleet.segment_rent_benchmark: fleet_sql.SEGMENT_RENT_BENCHMARK,
    fleet.cost_monthly: fleet_sql.COST_MONTHLY,
    fleet.vehicle_monthly_tco: fleet_sql.VEHICLE_MONTHLY_TCO,
    fleet.tco_csv_handoff: fleet_sql.TCO_CSV_HANDOFF,
    fleet.segment_raw_cost: fleet_sql.SEGMENT_RAW_COST,
    fleet.top_cost_cities: fleet_sql.TOP_COST_CITIES,
    profit.profitability_review: profit_sql.SEGMENT_PROFITABILITY,
    profit.vehicle_monthly_profit: profit_sql.VEHICLE_MONTHLY_PROFIT,
    profit.vehicle_lifetime_profit: profit_sql.VEHICLE_LIFETIME_PROFIT,
    profit.segment_profitability: profit_sql.SEGMENT_PROFITABILITY,
    profit.city_profitability: profit_sql.CITY_PROFITABILITY,
    profit.profit_extremes: profit_sql.PROFIT_EXTREMES,
    profit.segment_cost_breakdown: profit_sql.SEGMENT_COST_BREAKDOWN,
    profit.segment_city_profitability: profit_sql.SEGMENT_CITY_PROFITABILITY,
    profit.vehicle_cost_audit: profit_sql.VEHICLE_COST_AUDIT,
    profit.scenario_sensitivity: profit_sql.SCENARIO_SENSITIVITY,
    rentals.rental_activity: rentals_sql.RENTAL_ACTIVITY,
    rentals.rental_completion: rentals_sql.RENTAL_COMPLETION,
    rentals.rental_turnaround: rentals_sql.RENTAL_TURNAROUND,
    rentals.rental_chains: rentals_sql.RENTAL_CHAINS,
    prices.clean_listings: prices_sql.CLEAN_LISTINGS,
    prices.price_factor_analysis: prices_sql.PRICE_FACTORS,
    prices.spearman_matrix: prices_sql.SPEARMAN_MATRIX,
    prices.config_lift: prices_sql.CONFIG_PRICE_LIFT,
    prices.price_factor_highlights: prices_sql.PRICE_FACTOR_HIGHLIGHTS,
    prices.group_median_price: prices_sql.GROUP_MEDIAN_PRICE,
    prices.regression_metrics: prices_sql.REGRESSION_METRICS,
    prices.price_feature_encoding: prices_sql.PRICE_FEATURE_ENCODING,
    activity.monthly_activity: activity_sql.MONTHLY_ACTIVITY,
    activity.rfm_features: activity_sql.RFM_FEATURES,
    activity.trend_features: activity_sql.TREND_FEATURES,
    activity.asset_features: activity_sql.ASSET_FEATURES,
    activity.cohort_summary: activity_sql.COHORT_SUMMARY,
    activity.rfm_describe: activity_sql.RFM_DESCRIBE,
    activity.rfm_by_churn: activity_sql.RFM_BY_CHURN,
    activity.rfm_tiers: activity_sql.RFM_TIERS,
    activity.tier_profile: activity_sql.TIER_PROFILE,
    activity.rolling_rfm_snapshots: activity_sql.ROLLING_RFM_SNAPSHOTS,
    activity.tier_migration: activity_sql.TIER_MIGRATION,
    churn.classification_metrics: churn_sql.CLASSIFICATION_METRICS,
    churn.roc_curve: churn_sql.ROC_CURVE,
    churn.decile_lift: churn_sql.DECILE_LIFT,
    churn.capture_at_k: churn_sql.CAPTURE_AT_K,
    churn.churn_model_input: churn_sql.CHURN_MODEL_INPUT,
    streams.stream_monthly_maintenance: fleet_sql.MONTHLY_MAINTENANCE,
    streams.stream_vehicle_asset: fleet_sql.VEHICLE_MASTER,
    streams.stream_city_activity: fleet_sql.CITY_ACTIVITY,
    streams.stream_cost_alerts: streams_sql.COST_ALERTS,
    streams.stream_dormant_vehicles: streams_sql.DORMANT_VEHICLES,
}


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, tables, awkward_dir):
    """Yield a future per selected query, run concurrently as they mostly wait on tables this small.

    The edge-case dataset runs with the query plans used for large tables.
    """
    session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items() if tables == awkward_dir else ():
        session.conf.set(key, value)
    tests = [item for item in request.session.items if item.module is request.module]
    selected = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        query: pool.submit(lambda q: q(session, tables).toArrow(), query)
        for query in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(tables, results, query):
    assert_same_rows(results[query].result(), run_sql(SQL_BY_QUERY[query], tables))
