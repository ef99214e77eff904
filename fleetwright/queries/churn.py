"""Vehicle churn queries: model training, evaluation and risk lists."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetwright.jobs import monthly, risk
from fleetwright.models import (
    churn,
    churn_inputs,
    classifiers,
    evaluation,
    importance,
    splits,
)
from fleetwright.models.classifiers import PROBABILITY_COL, Classifier, TrainingSet
from fleetwright.operators import activity, tiers, vehicles
from fleetwright.plans.parallel import run_concurrently, ensure_parallelism
from fleetwright.plans.scratch import materialize, create_scratch_dir
from fleetwright.plans.summaries import union_all
from fleetwright.queries.shared import WINDOWS, load_maintenance_panel, run_feature_job
from fleetwright.sources import landed


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, accuracy, precision, recall and F1 for the rule-based baseline."""
    return evaluation.classification_metrics(
        _compute_baseline_scores(spark, data_dir), "score", "churned"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's false and true positive rates at every threshold."""
    return evaluation.roc_curve(
        _compute_baseline_scores(spark, data_dir), "score", "churned"
    )


def decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and cumulative capture rate for each baseline score decile."""
    return evaluation.decile_lift(
        _compute_baseline_scores(spark, data_dir), "score", "churned"
    )


def capture_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's top-decile churn rate and lift, and its top-30% capture rate."""
    return evaluation.ranking_reach(decile_lift(spark, data_dir))


def churn_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the churn model input: 17 numeric features, two categorical features and the label."""
    return churn_inputs.build_model_input(_build_features(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of vehicles, stratified by churn label."""
    return _build_train_test_split(spark, data_dir).select(
        "vehicle_id", "churned", "split"
    )


def churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's churn probability with regularised logistic regression."""
    return _fit_and_score(spark, data_dir, classifiers.logistic)


def churn_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's churn probability with a random forest."""
    return _fit_and_score(spark, data_dir, classifiers.random_forest)


def churn_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's churn probability with gradient-boosted trees."""
    return _fit_and_score(spark, data_dir, classifiers.gradient_boosting)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic churn model's coefficients, sorted by descending magnitude."""
    train_df = splits.get_train_rows(_build_train_test_split(spark, data_dir))
    return classifiers.logistic(TrainingSet.of(train_df)).coefficient_table(spark)


def logistic_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance (drop in test AUC) for the logistic model."""
    split_df = _build_train_test_split(spark, data_dir)
    classifier = classifiers.logistic(TrainingSet.of(splits.get_train_rows(split_df)))
    return importance.permutation_importance(splits.get_test_rows(split_df), classifier)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance (drop in test AUC) for the best candidate model."""
    selection = churn.select_model(_build_train_test_split(spark, data_dir))
    return importance.permutation_importance(
        selection.held_out, selection.best_classifier
    )


def risk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set vehicles ranked by the best model, with their tier and churn label."""
    tiered_df = tiers.with_tiers(_build_features(spark, data_dir))
    split_df = churn.split_vehicles(
        churn_inputs.build_model_input(tiered_df, WINDOWS, "asset_tier")
    )
    risk_df = risk.store_risk_list(
        churn.select_model(split_df), create_scratch_dir(spark)
    )
    return risk_df.select(*risk.RISK_COLUMNS)


def best_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the best model and use it to score and rank the fleet at the end of both windows."""
    folder = create_scratch_dir(spark)
    panel_df, vehicles_df = _load_history(spark, data_dir, WINDOWS.observe_start)
    features_df = materialize(
        activity.asset_features(panel_df, vehicles_df).drop("brand")
    )
    split_df = churn.split_vehicles(churn_inputs.build_model_input(features_df))
    model_path = risk.store_best_model(churn.select_model(split_df), folder)
    return union_all(
        monthly.score_fleet(panel_df, vehicles_df, model_path, folder, anchor_month)
        for anchor_month in (WINDOWS.observe_end, WINDOWS.outcome_end)
    )


def churn_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the churn job to select the best of three model types on two feature sets."""
    return _run_churn_job(spark, data_dir, create_scratch_dir(spark))


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn, the highest-risk tier and cluster, the best model and its ranking metrics."""
    folder = create_scratch_dir(spark)
    _run_churn_job(spark, data_dir, folder)
    return risk.risk_report(spark, folder).drop("top_features")


def monthly_risk_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the fleet at the end of the outcome window and flag the top 30% by churn risk."""
    panel_df, vehicles_df = _load_history(spark, data_dir, WINDOWS.observe_start)
    return monthly.refresh_review_list(
        panel_df, vehicles_df, create_scratch_dir(spark), WINDOWS.outcome_end
    )


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a model trained eight months earlier against the observed cohort."""
    train_windows = WINDOWS.shifted(-WINDOWS.horizon_months)
    panel_df, vehicles_df = _load_history(spark, data_dir, train_windows.observe_start)
    return churn.backtest(
        *monthly.build_train_and_score_cohorts(panel_df, vehicles_df, WINDOWS)
    )


def _compute_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = activity.labelled_features(load_maintenance_panel(spark, data_dir))
    return features_df.select(
        "vehicle_id", "churned", churn_inputs.baseline_churn_score().alias("score")
    )


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    vehicles_df = vehicles.vehicle_asset(landed.invoices(spark, data_dir))
    return materialize(
        activity.asset_features(
            load_maintenance_panel(spark, data_dir), vehicles_df
        ).drop("brand")
    )


def _build_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.split_vehicles(churn_model_input(spark, data_dir))


def _fit_and_score(
    spark: SparkSession, data_dir: str, fit: Callable[[TrainingSet], Classifier]
) -> DataFrame:
    split_df = _build_train_test_split(spark, data_dir)
    classifier = fit(TrainingSet.of(splits.get_train_rows(split_df)))
    scored_df = classifier.score(ensure_parallelism(split_df, "vehicle_id"))
    return scored_df.select("vehicle_id", "split", "churned", PROBABILITY_COL)


def _load_history(
    spark: SparkSession, data_dir: str, first_month: str
) -> list[DataFrame]:
    vehicles_df = vehicles.vehicle_asset(landed.invoices(spark, data_dir))
    return run_concurrently(
        spark,
        lambda: materialize(
            load_maintenance_panel(spark, data_dir, first_month).drop("month")
        ),
        lambda: materialize(vehicles_df.select("vehicle_id", *activity.ATTRIBUTES)),
    )


def _run_churn_job(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    run_feature_job(spark, data_dir, folder)
    risk.asset_segmentation(spark, folder)
    return risk.churn_model_selection(spark, folder)
