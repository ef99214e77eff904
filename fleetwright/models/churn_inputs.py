"""Feature sets and the input table for churn models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.plans.lookup import join_lookup
from fleetwright.settings import Windows

# Numeric features: basic behaviour and vehicle attributes, followed by the trend features.
BASIC_FEATURES = (
    "recency_months",
    "frequency",
    "log_monetary",
    "avg_maintenance",
    "max_maintenance",
    "vehicle_age",
    "purchase_price",
    "city_fleet_size",
)
TREND_FEATURES = (
    "tenure_months",
    "active_density",
    "std_maintenance",
    "active_months_last3m",
    "active_months_last6m",
    "maint_last3m",
    "maint_last6m",
    "maint_trend_ratio",
    "active_trend_ratio",
)
NUMERIC_FEATURES = BASIC_FEATURES + TREND_FEATURES
CATEGORICAL_FEATURES = ("segment", "fuel_type")

RFM_ONLY = "RFM_only"
RFM_PLUS_TREND = "RFM_plus_trend"
FEATURE_SETS = {RFM_ONLY: BASIC_FEATURES, RFM_PLUS_TREND: NUMERIC_FEATURES}


def log_monetary() -> Column:
    """Return ``ln(1 + monetary)``, or null where credits reduce the spend to -1 or less."""
    return F.log1p("monetary")


def with_city_fleet_size(features_df: DataFrame) -> DataFrame:
    """Add ``city_fleet_size``, the vehicle count per home city, or null if the city is null.

    Uses an aggregation and a join, since a window by city would sort the largest city in one task.
    """
    with_city_df = features_df.filter(F.isnotnull("city_id"))
    city_counts_df = with_city_df.groupBy("city_id").agg(
        F.count("*").alias("city_fleet_size")
    )
    return join_lookup(features_df, city_counts_df, ["city_id"])


def build_model_input(
    features_df: DataFrame, windows: Windows = Windows(), *extra_cols: str
) -> DataFrame:
    """Select the features, label and ``extra_cols``, dropping rows missing a numeric feature."""
    derived_cols = {
        "log_monetary": log_monetary(),
        "vehicle_age": windows.anchor_year - F.col("model_year"),
    }
    return (
        with_city_fleet_size(features_df)
        .withColumns(derived_cols)
        .fillna("Unknown", list(CATEGORICAL_FEATURES))
        .dropna(subset=list(NUMERIC_FEATURES))
        .select(
            "vehicle_id",
            *NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES,
            "churned",
            *extra_cols,
        )
    )


def baseline_churn_score() -> Column:
    """Return a heuristic baseline score that weighs inactivity against frequency and spend."""
    inactivity = (F.col("recency_months") + 1) * 1000
    activity = F.col("frequency") * 1000 + F.floor(F.greatest("monetary", F.lit(0.0)))
    return inactivity / (inactivity + activity)
