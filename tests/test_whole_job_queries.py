"""Tests that queries which independently fit and select a churn model give consistent results."""

from functools import partial
from unittest.mock import Mock

import pytest

from fleetwright.models.churn_inputs import CATEGORICAL_FEATURES, FEATURE_SETS
from fleetwright.operators import costs, vehicles
from fleetwright.plans.parallel import run_concurrently
from fleetwright.queries import activity_sql, churn, loading
from tests import by_hand
from tests.by_hand import to_pandas
from tests.support import run_sql

QUERIES = (
    churn.best_model_scoring,
    churn.churn_model_selection,
    churn.churn_random_forest,
    churn.permutation_importance,
    churn.risk_list,
    churn.risk_report,
    loading.fleet_analysis_run,
)


@pytest.fixture(scope="module")
def results(spark, tiny_data_dir):
    def run_query(query):
        return query, to_pandas(query(spark, tiny_data_dir))

    return dict(
        run_concurrently(spark, *[partial(run_query, query) for query in QUERIES])
    )


@pytest.fixture(scope="module")
def best(results):
    (row,) = results[churn.churn_model_selection].query("is_best").itertuples()
    return row


def test_job_reproduces_random_forest_auc_from_stored_inputs(results):
    holdout = results[churn.churn_random_forest].query("split == 'test'")
    aucs = results[churn.churn_model_selection].set_index(["feature_set", "model"]).auc
    expected = by_hand.auc(holdout.churned, holdout.churn_probability)
    assert aucs["RFM_plus_trend", "RandomForest"] == pytest.approx(
        expected, abs=0.00051
    )


def test_risk_list_ranks_holdout_vehicles_using_best_model(
    results, best, tiny_data_dir
):
    risk_list = results[churn.risk_list].sort_values("risk_rank", ignore_index=True)
    holdout = results[churn.churn_random_forest].query("split == 'test'")
    assert sorted(risk_list.vehicle_id) == sorted(holdout.vehicle_id)
    assert set(zip(risk_list.feature_set, risk_list.model)) == {
        (best.feature_set, best.model)
    }
    risk_list_auc = by_hand.auc(risk_list.churned_actual, risk_list.churn_probability)
    assert risk_list_auc == pytest.approx(best.auc, abs=0.005)

    by_probability = risk_list.sort_values(
        ["churn_probability", "vehicle_id"], ascending=[False, True]
    )
    assert list(by_probability.risk_rank) == list(range(1, len(risk_list) + 1))
    tiers = to_pandas(run_sql(activity_sql.RFM_TIERS, tiny_data_dir))
    assert len(risk_list.merge(tiers, on=["vehicle_id", "asset_tier"])) == len(
        risk_list
    )


def test_saved_best_model_reproduces_risk_list_probabilities(results):
    scored = results[churn.best_model_scoring]
    risk_list = results[churn.risk_list]
    assert set(scored.anchor_month) == {"2022-06", "2023-02"}
    join_keys = ["vehicle_id", "feature_set", "model", "asset_tier"]
    joined = risk_list.merge(scored.query("anchor_month == '2022-06'"), on=join_keys)
    assert len(joined) == len(risk_list)
    assert (joined.churn_probability_x - joined.churn_probability_y).abs().max() <= 1e-4


def test_history_is_built_once_for_training_and_scoring(spark, empty_dir, monkeypatch):
    monkeypatch.setattr(vehicles, "vehicle_asset", Mock(wraps=vehicles.vehicle_asset))
    monkeypatch.setattr(
        costs, "maintenance_between", Mock(wraps=costs.maintenance_between)
    )
    churn.best_model_scoring(spark, empty_dir)
    assert (
        vehicles.vehicle_asset.call_count == costs.maintenance_between.call_count == 1
    )


def test_permutation_importance_covers_all_features_of_best_model(results, best):
    importances = results[churn.permutation_importance]
    assert sorted(importances.feature) == sorted(
        FEATURE_SETS[best.feature_set] + CATEGORICAL_FEATURES
    )
    assert importances.auc_drop.is_monotonic_decreasing and importances.auc_drop[0] > 0


def test_risk_report_and_full_run_agree_on_model_and_cohort(results, best):
    (report,) = results[churn.risk_report].itertuples()
    reported_best = (report.best_feature_set, report.best_model, report.best_auc)
    assert reported_best == (best.feature_set, best.model, best.auc)
    row_counts = results[loading.fleet_analysis_run].set_index("job").row_count
    assert len(row_counts) == 9
    assert row_counts.asset_features == row_counts.asset_segmentation == report.vehicles
