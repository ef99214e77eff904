"""Per-vehicle recency, frequency, monetary (RFM) and trend features, and the churn label.

A vehicle has churned if it has no invoice in the outcome window. The disposal table is not used:
like recency, it is derived from the last invoice, so using it would leak the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.exact import (
    cents,
    cents_ratio,
    ratio,
    round_amount,
    rounded_mean,
    rounded_stddev,
)
from fleetwright.functions.months import parse_month
from fleetwright.operators.costs import filter_month_range
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.quantiles import quantiles
from fleetwright.plans.summaries import over_global_window, summary_rows
from fleetwright.settings import Windows

RFM_COLUMNS = ("recency_months", "frequency", "monetary")
ATTRIBUTES = (
    "segment",
    "model_year",
    "city_id",
    "purchase_price",
    "fuel_type",
    "brand",
)
TREND_SPANS = ("last3m", "last6m", "early9m", "late9m")


def _in_observation_window() -> Column:
    return F.col("months_before_anchor") >= 0


def _filter_to_windows(
    vehicle_months: DataFrame, windows: Windows, with_outcome: bool
) -> DataFrame:
    """Filter the vehicle-months to the observation window and, optionally, the outcome window."""
    end_month = windows.outcome_end if with_outcome else windows.observe_end
    month_idx = F.col("month_idx")
    panel = filter_month_range(vehicle_months, windows.observe_start, end_month)
    with_age = panel.withColumn("months_before_anchor", windows.anchor - month_idx)
    return with_age.filter(
        _in_observation_window() | (month_idx >= parse_month(windows.outcome_start))
    )


def monthly_activity(
    vehicle_months: DataFrame, vehicles: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Return the vehicle-months in both windows, with their period and vehicle attributes."""
    panel = _filter_to_windows(vehicle_months, windows, with_outcome=True)
    return panel.join(vehicles, "vehicle_id").select(
        "vehicle_id",
        "month",
        F.when(_in_observation_window(), "observe")
        .otherwise("outcome")
        .alias("period"),
        "month_idx",
        "months_before_anchor",
        "maintenance",
        *ATTRIBUTES,
    )


def _aggregate_activity(vehicle_months: DataFrame) -> DataFrame:
    """Compute the aggregates for all features in one pass; Spark prunes the unused ones."""
    # Outcome-window months get a null age and amount, so they affect only the label.
    is_observed = _in_observation_window()
    # Repartition first: a vehicle has few rows, spread across all partitions, and they are cheaper
    # to shuffle than its many partial aggregates.
    panel = vehicle_months.repartition("vehicle_id").select(
        "vehicle_id",
        F.when(is_observed, F.col("months_before_anchor").cast("long")).alias("age"),
        F.when(is_observed, F.col("maintenance")).alias("amount"),
    )
    age, spend_cents = F.col("age"), cents("amount")
    span_aggs = []
    for span, in_span in zip(TREND_SPANS, (age < 3, age < 6, age >= 9, age < 9)):
        span_aggs += [
            F.count_if(in_span).alias(f"active_months_{span}"),
            F.sum(F.when(in_span, spend_cents).otherwise(0)).alias(f"cents_{span}"),
        ]
    totals = panel.groupBy("vehicle_id").agg(
        F.count(age).alias("frequency"),
        F.sum(spend_cents).alias("cents"),
        F.max("amount").alias("max_maintenance"),
        F.zeroifnull(rounded_stddev("amount")).alias("std_maintenance"),
        F.min(age).alias("recency_months"),
        (F.max(age) + 1).alias("tenure_months"),
        F.bool_and(age.isNotNull()).cast("int").alias("churned"),
        *span_aggs,
    )
    return totals.filter(F.col("frequency") > 0)


def _rfm_columns() -> list[Column | str]:
    return [
        "frequency",
        (F.col("cents") / 100).alias("monetary"),
        cents_ratio("cents", F.col("frequency") * 100, 2).alias("avg_maintenance"),
        "max_maintenance",
        "std_maintenance",
        "recency_months",
        "tenure_months",
        ratio("frequency", "tenure_months", 3).alias("active_density"),
    ]


def _trend_columns() -> list[Column | str]:
    def trend_ratio(metric: str, smoothing: int) -> Column:
        return cents_ratio(
            F.col(f"{metric}_late9m") + smoothing,
            F.col(f"{metric}_early9m") + smoothing,
            3,
        )

    columns: list[Column | str] = []
    for span in TREND_SPANS:
        columns += [
            f"active_months_{span}",
            (F.col(f"cents_{span}") / 100).alias(f"maint_{span}"),
        ]
    return [
        *columns,
        trend_ratio("cents", 100).alias("maint_trend_ratio"),
        trend_ratio("active_months", 1).alias("active_trend_ratio"),
    ]


def rfm_features(vehicle_months: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Return maintenance recency, frequency and monetary features for each observed vehicle."""
    totals = _aggregate_activity(
        _filter_to_windows(vehicle_months, windows, with_outcome=False)
    )
    return totals.select("vehicle_id", *_rfm_columns())


def trend_features(
    vehicle_months: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Return each observed vehicle's recent activity and its last nine months relative to the rest."""
    totals = _aggregate_activity(
        _filter_to_windows(vehicle_months, windows, with_outcome=False)
    )
    return totals.select("vehicle_id", *_trend_columns())


def labelled_features(
    vehicle_months: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Compute all behavioural features and the ``churned`` label in a single aggregation."""
    totals = _aggregate_activity(
        _filter_to_windows(vehicle_months, windows, with_outcome=True)
    )
    return totals.select("vehicle_id", *_rfm_columns(), *_trend_columns(), "churned")


def asset_features(
    vehicle_months: DataFrame, vehicles: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Return one row per observed vehicle with its features, attributes and churn label."""
    features = labelled_features(vehicle_months, windows)
    enriched = features.join(
        vehicles.select("vehicle_id", *ATTRIBUTES), "vehicle_id", "left"
    )
    return enriched.select(*features.drop("churned").columns, *ATTRIBUTES, "churned")


def cohort_summary(features: DataFrame) -> DataFrame:
    """Return a single row with the number of observed vehicles and their churn rate."""
    return features.agg(
        F.count("*").alias("vehicles"), F.avg("churned").alias("churn_rate")
    )


def rfm_means(decimals: int) -> list[Column]:
    """Return aggregate expressions for mean recency, frequency and monetary value."""
    aliases = ("avg_recency", "avg_frequency", "avg_monetary")
    return [
        rounded_mean(col, decimals).alias(alias)
        for col, alias in zip(RFM_COLUMNS, aliases)
    ]


def rfm_by_churn(features: DataFrame) -> DataFrame:
    """Return the count, cohort share and RFM means of churned and retained vehicles."""
    groups = features.groupBy("churned").agg(
        F.count("*").alias("vehicle_cnt"), *rfm_means(2)
    )
    share = F.col("vehicle_cnt") / over_global_window(F.sum("vehicle_cnt"))
    return groups.select(
        "churned", "vehicle_cnt", share.alias("cohort_share"), *groups.columns[2:]
    )


def rfm_describe(features: DataFrame) -> DataFrame:
    """Return summary statistics, including exact quartiles, for each RFM feature."""
    rfm = features.select(*[F.col(name).cast("double") for name in RFM_COLUMNS])
    stat_exprs = [
        {
            "feature": F.lit(name),
            "count": F.count(name),
            "mean": rounded_mean(name),
            "std": rounded_stddev(name),
            "min": F.min(name),
            "max": F.max(name),
        }
        for name in RFM_COLUMNS
    ]
    stats = summary_rows(rfm, stat_exprs)
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    unpivoted = rfm.unpivot([], list(RFM_COLUMNS), "feature", "value")
    quartiles = quantiles(unpivoted, "value", probabilities, ["feature"])
    rounded_quartiles = [round_amount(name).alias(name) for name in probabilities]
    summary = join_lookup(stats, quartiles, ["feature"])
    return summary.select(
        "feature", "count", "mean", "std", "min", *rounded_quartiles, "max"
    )
