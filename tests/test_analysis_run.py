"""End-to-end tests for the nine analysis jobs: outputs, cross-job consistency and resumption."""

import json
import math
import os
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from fleetwright.jobs import curated, economics, ingest, monthly, risk
from fleetwright.jobs.analysis import JOBS, JOBS_BY_NAME, Analysis
from fleetwright.queries import activity_sql, profit, profit_sql, shared
from fleetwright.settings import Scenario, Segmentation, Settings, Training
from fleetwright.sources import inventory, landed
from fleetwright.sources.datasets import CsvExport, MissingOutputError
from tests import by_hand
from tests.support import assert_same_rows, collect_rows, run_sql, collect_sorted_rows

FAST_SETTINGS = Settings(
    segmentation=Segmentation(starts=2),
    training=Training(forest_trees=10, boosting_trees=5),
)


def read_csv_export(analysis, name):
    """Read a CSV export as an external tool would, concatenating part files in name order."""
    parts = sorted(Path(analysis.folder, name).glob("part-*.csv"))
    return pd.concat(map(pd.read_csv, parts), ignore_index=True)


def read_json_export(analysis, name):
    return json.loads(
        "".join(part.read_text() for part in Path(analysis.folder, name).glob("part-*"))
    )


def get_latest_runs(analysis):
    """Return the completion record of each job's latest run, keyed by job name."""
    return {
        path.stem: path.read_text()
        for path in Path(analysis.folder, "_jobs").glob("*.json")
    }


def run_and_get_rerun_jobs(analysis, **options):
    previous_runs = get_latest_runs(analysis)
    analysis.run(**options)
    return {
        name
        for name, record in get_latest_runs(analysis).items()
        if record != previous_runs.get(name)
    }


@pytest.fixture(scope="module")
def finished(spark, data_dir, tmp_path_factory):
    analysis = Analysis(
        spark, data_dir, str(tmp_path_factory.mktemp("analysis")), FAST_SETTINGS
    )
    analysis.run()
    return analysis


@pytest.fixture
def copy(finished, folder):
    shutil.copytree(finished.folder, folder)
    return replace(finished, folder=folder)


def test_second_run_skips_all_jobs_and_reports_stored_row_counts(finished, data_dir):
    assert run_and_get_rerun_jobs(finished) == set()
    steps, jobs, row_counts = zip(*collect_sorted_rows(finished.run()))
    assert (steps, jobs) == (tuple(range(1, 10)), tuple(job.name for job in JOBS))
    n_vehicles = run_sql(activity_sql.RFM_FEATURES, data_dir).num_rows
    n_listings = read_csv_export(finished, "rent_by_mileage_bin")["count"].sum()
    n_levels = len(read_csv_export(finished, "price_factors"))
    assert row_counts == (
        7,
        4,
        n_levels,
        math.ceil(n_listings / 5),
        1,
        n_vehicles,
        n_vehicles,
        6,
        1,
    )


@pytest.mark.parametrize(
    "name, column, ascending",
    [
        ("segment_profitability", "avg_est_profit", True),
        ("city_profitability", "avg_est_profit", True),
        ("rent_by_car_type", "median_rent", False),
        ("config_lift", "lift_vs_overall", False),
        ("ridge_coefficients", "abs_coef", False),
        ("tier_profile", "churn_rate", False),
        ("cluster_profile", "churn_rate", False),
        ("churn_metrics", "auc", False),
        ("permutation_importance", "auc_drop", False),
        ("logistic_coefficients", "abs_coef", False),
        ("risk_list", "churn_probability", False),
    ],
)
def test_csv_exports_are_sorted(finished, name, column, ascending):
    values = read_csv_export(finished, name)[column]
    assert values.equals(values.sort_values(ascending=ascending, ignore_index=True))


def test_price_metrics_json_matches_csv_export(finished):
    metrics = read_csv_export(finished, "price_metrics").set_index("model")
    assert metrics.mape_pct["Ridge"] < metrics.mape_pct["Baseline"]
    expected = metrics[["mape_pct", "rmse", "mae", "r2"]].to_dict()
    assert read_json_export(finished, "price_metrics_json") == expected


def test_economics_report_matches_its_sources(spark, finished, data_dir):
    report_df = economics.ECONOMICS_SUMMARY.read(spark, finished.folder)
    report_df = report_df.select(*economics.HEADLINE_FIGURES)
    extremes = run_sql(profit_sql.PROFIT_EXTREMES, data_dir)
    assert_same_rows(report_df.select(extremes.column_names), extremes)
    baseline_mape, ridge_mape = (
        read_csv_export(finished, "price_metrics").sort_values("model").mape_pct
    )
    expected = (
        baseline_mape,
        ridge_mape,
        baseline_mape - ridge_mape,
        (baseline_mape - ridge_mape) / baseline_mape,
    )
    assert collect_rows(report_df)[0][-4:] == pytest.approx(expected)
    assert_same_rows(profit.economics_report(spark, data_dir), report_df)


def test_economics_summary_and_tables_include_all_regression_metrics(
    spark, finished, data_dir
):
    metric_names = ["mape_pct", "rmse", "mae", "r2"]
    metrics = (
        read_csv_export(finished, "price_metrics")
        .set_index("model")
        .sort_index()[metric_names]
    )
    summary = read_json_export(finished, "economics_summary")
    for (model, metric), value in metrics.stack().items():
        assert summary[f"{model.lower()}_{metric}"] == value

    tables = read_csv_export(finished, "economics_summary_tables").set_index(
        ["section", "subject"]
    )
    assert tables.loc["model"].dropna(axis=1).to_dict() == metrics.to_dict()
    segments = read_csv_export(finished, "segment_profitability").set_index("segment")
    segment_metrics = segments[
        ["vehicle_cnt", "avg_total_cost", "avg_est_profit", "profit_margin"]
    ]
    assert tables.loc["segment"].dropna(axis=1).to_dict() == segment_metrics.to_dict()
    for city in ("best_city", "worst_city"):
        expected = {
            "avg_est_profit": {str(summary[f"{city}_id"]): summary[f"{city}_profit"]}
        }
        assert tables.loc[city].dropna(axis=1).to_dict() == expected
    stored_df = economics.ECONOMICS_TABLES.read(spark, finished.folder)
    assert_same_rows(profit.economics_summary_tables(spark, data_dir), stored_df)


def test_saved_best_model_scores_training_and_later_cohorts(spark, copy, data_dir):
    monthly_costs_df = curated.COST_MONTHLY.read(spark, copy.folder)
    vehicles_df = curated.VEHICLE_ASSET.read(spark, copy.folder)
    model_path = f"{copy.folder}/{risk.CHURN_MODEL_FOLDER}"
    for anchor in ("2022-06", "2023-02"):
        monthly.score_fleet(
            monthly_costs_df, vehicles_df, model_path, copy.folder, anchor
        )
    training_cohort, later_cohort = (
        read_csv_export(copy, f"fleet_risk/{anchor}")
        for anchor in ("2022-06", "2023-02")
    )

    risk_list = read_csv_export(copy, "risk_list")
    joined = risk_list.merge(
        training_cohort, on=["vehicle_id", "feature_set", "model", "asset_tier"]
    )
    assert len(joined) == len(risk_list) == math.ceil(len(training_cohort) / 5)
    assert list(joined.churn_probability_x) == pytest.approx(
        list(joined.churn_probability_y), abs=1e-4
    )
    assert later_cohort.churn_probability.is_monotonic_decreasing
    assert list(later_cohort.risk_rank) == list(range(1, len(later_cohort) + 1))
    assert list(later_cohort.risk_decile) == list(
        by_hand.assign_deciles(len(later_cohort))
    )
    tiers = by_hand.to_pandas(run_sql(activity_sql.ROLLING_RFM_SNAPSHOTS, data_dir))
    tiers = tiers.astype({"vehicle_id": int})
    assert len(
        later_cohort.merge(tiers, on=["anchor_month", "vehicle_id", "asset_tier"])
    ) == len(later_cohort)


def test_churn_outputs_are_consistent(finished):
    metrics = read_csv_export(finished, "churn_metrics").set_index(
        ["feature_set", "model"]
    )
    assert list(metrics.is_best) == [True] + [False] * 5
    auc_gain = metrics.auc["RFM_plus_trend"].max() - metrics.auc["RFM_only"].max()
    assert list(metrics.trend_gain) == pytest.approx([auc_gain] * 6)
    curves = read_csv_export(finished, "roc_points").groupby(["feature_set", "model"])
    aucs = {
        name: (roc.fpr.diff() * roc.tpr.rolling(2).mean()).sum() for name, roc in curves
    }
    assert aucs == pytest.approx(dict(metrics.auc), abs=0.00051)

    risk_list = read_csv_export(finished, "risk_list")
    assert set(zip(risk_list.feature_set, risk_list.model)) == {metrics.index[0]}
    assert list(risk_list.risk_rank) == list(range(1, metrics.test_vehicles.max() + 1))
    risk_list_auc = by_hand.auc(risk_list.churned_actual, risk_list.churn_probability)
    assert risk_list_auc == pytest.approx(metrics.auc.max(), abs=0.001)
    joined = risk_list.merge(
        read_csv_export(finished, "asset_segments"), on=["vehicle_id", "asset_tier"]
    )
    assert joined.churned.equals(risk_list.churned_actual)


def test_risk_report_matches_its_sources(finished):
    features, tiers, clusters, metrics, lift, importance = (
        read_csv_export(finished, dataset.name)
        for dataset in (
            risk.FEATURES,
            risk.TIER_PROFILE,
            risk.CLUSTER_PROFILE,
            risk.CHURN_METRICS,
            risk.DECILE_LIFT,
            risk.IMPORTANCE,
        )
    )
    assert read_json_export(finished, "risk_summary") == {
        "vehicles": len(features),
        "churn_rate": features.churned.mean(),
        "riskiest_tier": tiers.asset_tier.iloc[0],
        "safest_tier": tiers.asset_tier.iloc[-1],
        "tier_gap": round(tiers.churn_rate.max() - tiers.churn_rate.min(), 3),
        "riskiest_cluster": clusters.cluster[0],
        "riskiest_cluster_rate": clusters.churn_rate[0],
        "best_feature_set": metrics.feature_set[0],
        "best_model": metrics.model[0],
        "best_auc": metrics.auc[0],
        "top_decile_rate": lift.churn_rate[0],
        "top_decile_lift": lift.lift[0],
        "top30_capture": lift.cum_capture_rate[2],
        "top_features": importance.drop(columns="std").head(8).to_dict("records"),
    }


def test_changed_setting_reruns_only_dependent_jobs(copy):
    low_utilisation = replace(
        copy, settings=replace(FAST_SETTINGS, scenario=Scenario(utilisation=0.2))
    )
    assert run_and_get_rerun_jobs(low_utilisation) == {
        "profitability_review",
        "economics_report",
    }
    assert read_csv_export(low_utilisation, "segment_profitability").is_loss.all()
    assert (
        read_json_export(low_utilisation, "economics_summary")["best_segment_profit"]
        < 0
    )


def test_job_reruns_when_source_is_changed_but_not_when_deleted(
    spark, tiny_data_dir, awkward_dir, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(
        "fleetwright.jobs.analysis.JOBS", [JOBS_BY_NAME["price_factor_analysis"]]
    )
    analysis = Analysis(spark, str(tmp_path), folder)
    listings_path = landed.table_path(tmp_path, landed.LISTINGS)
    for source_dir in (tiny_data_dir, awkward_dir):
        shutil.copyfile(landed.table_path(source_dir, landed.LISTINGS), listings_path)
        assert run_and_get_rerun_jobs(analysis) == {"price_factor_analysis"}
    Path(listings_path).unlink()
    assert run_and_get_rerun_jobs(analysis) == set()


def test_source_fingerprint_changes_on_same_size_edit_or_rename(spark, tmp_path):
    file = tmp_path / "march" / "listings.csv"
    file.parent.mkdir()
    fingerprints = []
    for mtime, price in enumerate(["89", "19"]):
        file.write_text(price)
        os.utime(file, (mtime, mtime))
        fingerprints.append(inventory.fingerprint(spark, str(tmp_path)))
    assert inventory.fingerprint(spark, str(tmp_path)) == fingerprints[1]
    file.rename(file.with_name("other.csv"))
    assert len({*fingerprints, inventory.fingerprint(spark, str(tmp_path))}) == 3


def test_interrupted_job_blocks_downstream_reads_until_rerun(
    finished, copy, monkeypatch
):
    original_write = CsvExport.write

    def interrupt_coefficients_write(dataset, *args):
        if dataset is economics.RIDGE_COEFFICIENTS:
            raise InterruptedError
        original_write(dataset, *args)

    reseeded = replace(copy, settings=replace(FAST_SETTINGS, training=Training(seed=1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CsvExport, "write", interrupt_coefficients_write)
        reseeded.run(only="price_model_training")
    with pytest.raises(MissingOutputError, match="price_model_training"):
        copy.run(only="economics_report")

    assert run_and_get_rerun_jobs(copy) == {"price_model_training", "economics_report"}
    assert read_json_export(copy, "economics_summary") == read_json_export(
        finished, "economics_summary"
    )


def test_missing_success_marker_invalidates_job_and_downstream_jobs(copy):
    Path(copy.folder, "tier_profile", "_SUCCESS").unlink()
    unfinished = {job.name for job in JOBS if not copy.is_finished(job.name)}
    assert unfinished == {"asset_segmentation", "churn_model_selection", "risk_report"}


@pytest.mark.parametrize(
    "job", [economics.economics_report, risk.risk_report, risk.asset_features]
)
def test_job_fails_when_upstream_outputs_are_missing(spark, folder, job):
    with pytest.raises(MissingOutputError):
        job(spark, folder)


def test_price_jobs_run_with_and_without_raw_listing_files(
    spark, tiny_data_dir, folder
):
    names = (landed.INVOICE_WORKBOOKS, landed.LISTING_FILES, landed.RENTAL_WORKBOOKS)
    deliveries = ingest.Deliveries(
        *[landed.table_path(tiny_data_dir, name) for name in names]
    )
    with_files = Analysis(spark, deliveries, folder)
    with_files.run(only="refresh_curated_tables")
    with_files.run(only="price_factor_analysis")
    by_car_type = read_csv_export(with_files, "rent_by_car_type")
    assert len(read_csv_export(with_files, "config_lift")) == 14

    without_files = replace(
        with_files, source=replace(deliveries, listings=f"{folder}/gone")
    )
    without_files.run(only="price_factor_analysis")
    without_files.run(only="price_model_training")
    assert read_csv_export(without_files, "rent_by_car_type").equals(by_car_type)
    assert read_csv_export(without_files, "config_lift").empty
    assert "has_gps" not in set(
        read_csv_export(without_files, "ridge_coefficients").feature
    )


def test_snapshot_refresh_overwrites_only_the_requested_partition(
    spark, tiny_data_dir, folder
):
    def list_partition_files(month):
        return set(
            Path(monthly.SNAPSHOTS.path(folder), f"anchor_month={month}").iterdir()
        )

    panel_df = shared.load_maintenance_panel(spark, tiny_data_dir)
    snapshots = monthly.refresh_snapshots(
        panel_df, folder, "2022-06", "2022-07"
    ).toArrow()
    june_files = list_partition_files("2022-06")
    july_files = list_partition_files("2022-07")
    monthly.refresh_snapshots(
        panel_df.where("month <= '2022-06'"), folder, "2022-06", "2022-06"
    )
    assert (
        list_partition_files("2022-06") != june_files
        and list_partition_files("2022-07") == july_files
    )
    assert_same_rows(monthly.SNAPSHOTS.read(spark, folder), snapshots)
