"""Risk jobs: vehicle features, segmentation, churn models and the summary report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetwright import schemas
from fleetwright.jobs import curated
from fleetwright.models import churn, churn_inputs, clustering, evaluation
from fleetwright.models.classifiers import PROBABILITY_COL
from fleetwright.models.importance import permutation_importance
from fleetwright.models.linear import COEFFICIENT_SCHEMA
from fleetwright.models.stored import SelectedModel
from fleetwright.operators import activity, reports, tiers
from fleetwright.plans.parallel import run_concurrently
from fleetwright.plans.scratch import materialize
from fleetwright.schemas import columns_of_type
from fleetwright.settings import Segmentation, Training, Windows
from fleetwright.sources import filesystem
from fleetwright.sources.datasets import CsvExport, JsonExport

log = logging.getLogger(__name__)

FEATURES = CsvExport(
    "asset_features",
    {
        "vehicle_id": "string",
        "frequency": "bigint",
        **columns_of_type(
            "double",
            "monetary",
            "avg_maintenance",
            "max_maintenance",
            "std_maintenance",
        ),
        **columns_of_type("bigint", "recency_months", "tenure_months"),
        "active_density": "double",
        **{
            f"{measure}_{span}": dtype
            for span in activity.TREND_SPANS
            for measure, dtype in (("active_months", "bigint"), ("maint", "double"))
        },
        **columns_of_type("double", "maint_trend_ratio", "active_trend_ratio"),
        **{name: schemas.VEHICLE_ASSET[name] for name in activity.ATTRIBUTES},
        "churned": "int",
    },
)

TIER_SCHEMA = {
    **columns_of_type("int", *tiers.SCORE_COLUMNS, "rfm_total"),
    "asset_tier": "string",
}
SEGMENTS = CsvExport(
    "asset_segments",
    {**FEATURES.schema, **TIER_SCHEMA, "log_monetary": "double", "cluster": "int"},
)
_PROFILE = {
    "vehicle_cnt": "bigint",
    **columns_of_type(
        "double", "avg_recency", "avg_frequency", "avg_monetary", "churn_rate"
    ),
}
TIER_PROFILE = CsvExport("tier_profile", {"asset_tier": "string", **_PROFILE})
CLUSTER_PROFILE = CsvExport("cluster_profile", {"cluster": "int", **_PROFILE})
CLUSTER_QUALITY = CsvExport(
    "cluster_quality",
    {
        **columns_of_type("bigint", "vehicles", "sample_size"),
        **columns_of_type("double", "silhouette", "inertia"),
    },
)
SEGMENTATION_OUTPUTS = (SEGMENTS, TIER_PROFILE, CLUSTER_PROFILE, CLUSTER_QUALITY)

_CANDIDATE = columns_of_type("string", *churn.CANDIDATE_COLUMNS)
CHURN_METRICS = CsvExport(
    "churn_metrics",
    {
        **_CANDIDATE,
        **columns_of_type("bigint", "train_vehicles", "test_vehicles"),
        **columns_of_type("double", *churn.EVALUATION_METRICS),
        "is_best": "boolean",
        "trend_gain": "double",
    },
)
DECILE_LIFT = CsvExport(
    "decile_lift",
    {
        "decile": "int",
        **columns_of_type("bigint", "vehicles", "churned"),
        **columns_of_type(
            "double", "avg_prob", "churn_rate", "lift", "cum_capture_rate"
        ),
    },
)
IMPORTANCE = CsvExport(
    "permutation_importance",
    {
        "feature": "string",
        **columns_of_type("double", "auc_drop", "std"),
        "importance_rank": "int",
    },
)
LOGISTIC_COEFFICIENTS = CsvExport("logistic_coefficients", COEFFICIENT_SCHEMA)
ROC_POINTS = CsvExport(
    "roc_points",
    {
        **_CANDIDATE,
        "point": "bigint",
        **columns_of_type("double", "threshold", "fpr", "tpr"),
    },
)
RISK_COLUMNS = {
    "vehicle_id": "string",
    **_CANDIDATE,
    "asset_tier": "string",
    "churned_actual": "int",
    PROBABILITY_COL: "double",
    "risk_rank": "bigint",
}
_INPUT_TYPES = {
    **SEGMENTS.schema,
    **columns_of_type("bigint", "vehicle_age", "city_fleet_size"),
}
_INPUTS = churn_inputs.NUMERIC_FEATURES + churn_inputs.CATEGORICAL_FEATURES
RISK_LIST = CsvExport(
    "risk_list", {**RISK_COLUMNS, **{name: _INPUT_TYPES[name] for name in _INPUTS}}
)
CHURN_OUTPUTS = (
    CHURN_METRICS,
    DECILE_LIFT,
    IMPORTANCE,
    LOGISTIC_COEFFICIENTS,
    ROC_POINTS,
    RISK_LIST,
)
CHURN_MODEL_FOLDER = "churn_model"

RISK_SUMMARY = JsonExport(
    "risk_summary",
    {
        "vehicles": "bigint",
        "churn_rate": "double",
        **columns_of_type("string", "riskiest_tier", "safest_tier"),
        "tier_gap": "double",
        "riskiest_cluster": "int",
        "riskiest_cluster_rate": "double",
        **columns_of_type("string", "best_feature_set", "best_model"),
        **columns_of_type(
            "double", "best_auc", "top_decile_rate", "top_decile_lift", "top30_capture"
        ),
        "top_features": "array<struct<importance_rank:int,feature:string,auc_drop:double>>",
    },
)


def asset_features(
    spark: SparkSession, folder: str, windows: Windows = Windows()
) -> DataFrame:
    """Export labelled features for each observed vehicle from the curated tables in ``folder``."""
    monthly_costs = curated.COST_MONTHLY.read(spark, folder)
    vehicles = curated.VEHICLE_ASSET.read(spark, folder)
    features = FEATURES.publish(
        activity.asset_features(monthly_costs, vehicles, windows), folder
    )
    log.info(
        "%d vehicles observed, churn rate %s",
        *activity.cohort_summary(features).first(),
    )
    return features


def asset_segmentation(
    spark: SparkSession, folder: str, settings: Segmentation = Segmentation()
) -> DataFrame:
    """Add RFM scores, tiers and clusters to the saved features, and profile each tier and cluster.

    ``settings`` sets the bin count, cluster count and seed. Returns the segmented vehicles.
    """
    features = materialize(FEATURES.read(spark, folder))
    vehicles = clustering.with_tiers_and_clusters(features, settings)
    cluster_metrics, *_ = run_concurrently(
        spark,
        lambda: CLUSTER_QUALITY.publish(
            clustering.evaluate_clusters(vehicles, settings), folder
        ),
        lambda: SEGMENTS.write(vehicles, folder),
        lambda: TIER_PROFILE.write(tiers.group_profile(vehicles, "asset_tier"), folder),
        lambda: CLUSTER_PROFILE.write(tiers.group_profile(vehicles, "cluster"), folder),
    )
    log.info("the clusters have a silhouette of %s", cluster_metrics.first().silhouette)
    return SEGMENTS.read(spark, folder)


def churn_model_selection(
    spark: SparkSession,
    folder: str,
    training: Training = Training(),
    windows: Windows = Windows(),
) -> DataFrame:
    """Fit all candidate churn models on the saved segments, then save, explain and apply the best.

    ``training`` sets the seed and test fraction. ``windows`` must match the windows used to build
    the features. Returns the evaluation metrics for each candidate.
    """
    segments = materialize(SEGMENTS.read(spark, folder))
    vehicles = churn_inputs.build_model_input(segments, windows, "asset_tier")
    selection = churn.select_model(churn.split_vehicles(vehicles, training), training)
    logistic_model = selection.classifiers[churn_inputs.RFM_PLUS_TREND, "Logistic"]

    def store_importance() -> None:
        importances = permutation_importance(
            selection.held_out, selection.best_classifier, seed=training.seed
        )
        IMPORTANCE.write(importances, folder)

    def store_lift() -> None:
        lift = evaluation.decile_lift(selection.best_scores, PROBABILITY_COL, "churned")
        DECILE_LIFT.write(lift, folder)

    run_concurrently(
        spark,
        store_importance,
        store_lift,
        lambda: CHURN_METRICS.write(
            selection.metrics.orderBy(*churn.candidate_sort_order()), folder
        ),
        lambda: LOGISTIC_COEFFICIENTS.write(
            logistic_model.coefficient_table(spark), folder
        ),
        lambda: store_risk_list(selection, folder),
        lambda: store_best_model(selection, folder),
        lambda: ROC_POINTS.write(churn.roc_points(selection), folder),
    )
    return CHURN_METRICS.read(spark, folder)


def store_risk_list(selection: churn.ModelSelection, folder: str) -> DataFrame:
    """Export the test set vehicles and their features by descending risk, and read them back."""
    return RISK_LIST.publish(churn.risk_list(selection).orderBy("risk_rank"), folder)


def store_best_model(selection: churn.ModelSelection, folder: str) -> str:
    """Save the best model without refitting it and return its path."""
    path = filesystem.join(folder, CHURN_MODEL_FOLDER)
    best_model = SelectedModel(*selection.best, selection.best_classifier)
    best_model.save(selection.scores.sparkSession, path)
    return path


def risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return key metrics and top features from the outputs of the other risk jobs."""
    summary = reports.combine_single_rows(
        activity.cohort_summary(FEATURES.read(spark, folder)),
        reports.risk_extremes(
            TIER_PROFILE.read(spark, folder), CLUSTER_PROFILE.read(spark, folder)
        ),
        reports.best_candidate(CHURN_METRICS.read(spark, folder)),
        evaluation.ranking_reach(DECILE_LIFT.read(spark, folder)),
        reports.top_features(IMPORTANCE.read(spark, folder)),
    )
    return RISK_SUMMARY.publish(summary, folder)
