"""Check physical plans for scalability regressions."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from fleetwright.jobs import curated
from fleetwright.jobs.cost_merge import CostTables
from fleetwright.operators.activity import rfm_features
from fleetwright.queries import activity, churn, fleet, loading, prices, profit, rentals
from fleetwright.sources import landed


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_file_scans(path, plans):
    return len(re.findall(rf"FileScan .*/{path}\]", plans))


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.fixture
def plans_of(spark, tiny_data_dir, monkeypatch):
    """Provide a function that runs a query and returns the plans of its result and all writes."""
    plans = []

    def with_plan_capture(write):
        def capture_and_write(writer, *args, **kwargs):
            plans.append(get_executed_plan(writer._df))
            write(writer, *args, **kwargs)

        return capture_and_write

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return lambda query: "\n".join(
        [get_executed_plan(query(spark, tiny_data_dir)), *plans]
    )


@pytest.mark.parametrize(
    "query",
    [
        fleet.city_factor,
        profit.profitability_review,
        profit.scenario_sensitivity,
        prices.price_factor_analysis,
        prices.price_model_training,
        rentals.rental_chains,
        activity.tier_migration,
        churn.roc_curve,
        churn.stratified_split,
        loading.ingest_listing_csv,
    ],
    ids=lambda query: query.__name__,
)
def test_no_cross_join_forced_broadcast_python_udf_or_exact_quantile(
    as_if_large, plans_of, query
):
    forbidden_pattern = (
        r"Cartesian|NestedLoop|Broadcast|EvalPython|MapIn|percentile\(|median\("
    )
    assert re.findall(forbidden_pattern, plans_of(query)) == []


def test_monthly_maintenance_prunes_columns_and_shuffles_once_after_partial_aggregation(
    plans_of,
):
    plan = plans_of(fleet.monthly_maintenance)
    assert (
        "ReadSchema: struct<carid:bigint,invoice_date:timestamp_ntz,grand_total:double>"
        in plan
    )
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_summaries_prune_unused_vehicle_columns(plans_of):
    columns_read = " ".join(
        re.findall("ReadSchema: .*", plans_of(profit.segment_profitability))
    )
    assert (
        re.findall(r"work_note|brand|fuel_type|\bmodel:|paint_color", columns_read)
        == []
    )


def test_profit_job_joins_vehicle_months_once_and_writes_no_disposals(plans_of):
    plans = plans_of(profit.profitability_review)
    assert len(re.findall(r"FileScan .*/vehicle_asset\]", plans)) == 1
    assert "disposal_date" not in plans + plans_of(activity.asset_features)


def test_vehicle_master_avoids_window_functions(plans_of):
    plan = plans_of(fleet.vehicle_asset)
    assert (
        "Window" not in plan and "partial_min" in plan and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "query, pushed",
    [
        (activity.rfm_features, "LessThan(invoice_date,2022-07-01T00:00)"),
        (prices.clean_listings, "LessThan(rental_price_per_day,500.0)"),
    ],
)
def test_predicates_are_pushed_down(plans_of, query, pushed):
    assert pushed in plans_of(query)


def test_features_prune_partitions_outside_observation_window(
    spark, tiny_data_dir, folder
):
    curated.store_fleet_tables(landed.invoices(spark, tiny_data_dir), folder)
    plan = get_executed_plan(rfm_features(curated.COST_MONTHLY.read(spark, folder)))
    assert re.search(r"PartitionFilters: \[[^\]]*<= 2022-06", plan)


@pytest.mark.parametrize("query", [activity.rfm_tiers, prices.holdout_split])
def test_scoring_and_splitting_do_not_shuffle_input_rows(spark, tiny_data_dir, query):
    assert "partitioning(" not in get_executed_plan(query(spark, tiny_data_dir))


def test_trend_features_shuffle_vehicle_months_before_partial_aggregation(plans_of):
    plan = plans_of(activity.trend_features)
    (shuffle_input,) = re.findall(
        r"Exchange hashpartitioning\(vehicle_id.*\n(.*)", plan
    )
    assert "partial_" not in shuffle_input and plan.count("Exchange") == 2


def test_merge_scans_batch_once_each_for_vehicles_cities_and_spend(
    as_if_large, plans_of
):
    plans = plans_of(loading.incremental_cost_merge)
    assert count_file_scans("maintenance_invoices.parquet", plans) == 3 * 3
    assert re.findall("LeftSemi|FullOuter|_lookup_vehicle_id", plans) == []


def test_small_batch_looks_up_existing_rows_with_broadcast_join(plans_of, folder):
    def merge_twice(spark, data_dir):
        tables = CostTables(spark, folder)
        invoices = landed.invoices(spark, data_dir)
        tables.merge("most", invoices.filter("invoice_id % 50 > 0"))
        tables.merge("few", invoices.filter("invoice_id % 50 = 0"))
        return tables.cost_monthly()

    plans = plans_of(merge_twice)
    for join_key, join_type in [
        ("carid", "Semi"),
        ("vehicle_id", "Outer"),
        ("vehicle_id", "Semi"),
    ]:
        assert re.search(
            rf"BroadcastHashJoin .*_lookup_{join_key}.*, Left{join_type}", plans
        )


def test_restatement_reuses_tiers_and_monthly_profit(plans_of):
    plans = plans_of(profit.cost_assumption_restatement)
    assert count_file_scans("maintenance_invoices.parquet", plans) == 3
    assert (
        count_file_scans("cost_monthly", plans)
        == count_file_scans("vehicle_asset", plans)
        == 2
    )
    assert count_file_scans("vehicle_monthly_profit", plans) == 0
