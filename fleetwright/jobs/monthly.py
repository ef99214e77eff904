"""Monthly refresh jobs, partitioned by anchor month. A rerun overwrites only its own partitions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.months import month_range
from fleetwright.jobs.risk import TIER_SCHEMA
from fleetwright.models import churn, churn_inputs
from fleetwright.models.classifiers import PROBABILITY_COL
from fleetwright.models.stored import SelectedModel
from fleetwright.operators import activity, snapshots, tiers
from fleetwright.plans.parallel import run_concurrently
from fleetwright.plans.scratch import materialize
from fleetwright.schemas import columns_of_type
from fleetwright.settings import Settings, Windows
from fleetwright.sources.datasets import CsvExport, MonthlyPartitionedTable

SNAPSHOTS = MonthlyPartitionedTable(
    "rfm_snapshots",
    {
        **columns_of_type("string", "anchor_month", "vehicle_id"),
        **columns_of_type("bigint", "recency_months", "frequency"),
        "monetary": "double",
        **TIER_SCHEMA,
    },
    partition_by=("anchor_month",),
)
REVIEW_LISTS = MonthlyPartitionedTable(
    "review_lists",
    {
        **columns_of_type("string", "anchor_month", "vehicle_id"),
        "recency_months": "bigint",
        **columns_of_type("double", "residual_value", PROBABILITY_COL),
        "risk_decile": "int",
        "needs_review": "boolean",
    },
    partition_by=("anchor_month",),
)
FLEET_RISK = {
    **columns_of_type(
        "string", "anchor_month", "vehicle_id", "feature_set", "model", "asset_tier"
    ),
    PROBABILITY_COL: "double",
    "risk_rank": "bigint",
    "risk_decile": "int",
    "needs_review": "boolean",
}


def refresh_snapshots(
    monthly_costs: DataFrame,
    folder: str,
    first_anchor: str,
    last_anchor: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write and return snapshots of every vehicle's tier as of each anchor month."""
    window_months = settings.windows.observed_months
    bins = settings.segmentation.bins
    snapshots_df = snapshots.rolling_snapshots(
        monthly_costs, first_anchor, last_anchor, window_months, bins
    )
    return SNAPSHOTS.replace_months(
        snapshots_df, folder, month_range(first_anchor, last_anchor)
    )


def build_train_and_score_cohorts(
    monthly_costs: DataFrame, vehicles: DataFrame, windows: Windows
) -> tuple[DataFrame, DataFrame]:
    """Return the latest labelled cohort for training and the anchor-month cohort for scoring."""

    def build_cohort(cohort_windows: Windows) -> DataFrame:
        features = materialize(
            activity.asset_features(monthly_costs, vehicles, cohort_windows)
        )
        return materialize(churn_inputs.build_model_input(features, cohort_windows))

    training_cohort, scoring_cohort = run_concurrently(
        monthly_costs.sparkSession,
        partial(build_cohort, windows.shifted(-windows.horizon_months)),
        partial(build_cohort, windows),
    )
    return training_cohort, scoring_cohort


def refresh_review_list(
    monthly_costs: DataFrame,
    vehicles: DataFrame,
    folder: str,
    anchor_month: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the fleet's churn risk as of ``anchor_month``, excluding later invoice amounts."""
    windows = settings.windows.anchored_at(anchor_month)
    training_cohort, scoring_cohort = build_train_and_score_cohorts(
        monthly_costs, vehicles, windows
    )
    ranked = churn.build_review_list(
        training_cohort,
        scoring_cohort.drop("churned"),
        training=settings.training,
        costs=settings.costs,
    )
    review_list = ranked.withColumn("anchor_month", F.lit(anchor_month))
    return REVIEW_LISTS.replace_months(review_list, folder, [anchor_month]).drop(
        "anchor_month"
    )


def score_fleet(
    monthly_costs: DataFrame,
    vehicles: DataFrame,
    model_path: str,
    folder: str,
    anchor_month: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Score the fleet as of ``anchor_month`` with a saved model and export it by descending risk."""
    selected = SelectedModel.load(monthly_costs.sparkSession, model_path)
    windows = settings.windows.anchored_at(anchor_month)
    features = materialize(activity.asset_features(monthly_costs, vehicles, windows))
    tiered = tiers.with_tiers(features, settings.segmentation.bins)
    scored = selected.classifier.score(
        churn_inputs.build_model_input(tiered, windows, "asset_tier")
    )
    ranked = churn.rank_by_risk(
        materialize(scored.select("vehicle_id", "asset_tier", PROBABILITY_COL))
    )
    metadata = {
        "anchor_month": anchor_month,
        "feature_set": selected.feature_set,
        "model": selected.model,
    }
    fleet_risk = ranked.withColumns(
        {column: F.lit(value) for column, value in metadata.items()}
    )
    export = CsvExport(f"fleet_risk/{anchor_month}", FLEET_RISK)
    return export.publish(fleet_risk.orderBy("risk_rank"), folder)
