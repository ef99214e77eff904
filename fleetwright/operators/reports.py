"""Single-row headline metrics for the economics and risk reports, derived from summary tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.exact import remove_float_noise
from fleetwright.functions.extremes import arg_max, arg_min
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.summaries import alias_columns


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    return reduce(lambda left, right: join_lookup(left, right, on=[]), dfs)


def profit_extremes(segments: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the most and least profitable segment and city."""
    profit_col = "avg_est_profit"
    best_segment = arg_max(profit_col, "segment", "profit_margin")
    worst_segment = arg_min(profit_col, "segment")
    best_city = arg_max(profit_col, "city_id")
    worst_city = arg_min(profit_col, "city_id")
    segment_aggs = {
        "best_segment": best_segment["segment"],
        "best_segment_profit": best_segment[profit_col],
        "best_segment_margin": best_segment["profit_margin"],
        "worst_segment": worst_segment["segment"],
        "worst_segment_profit": worst_segment[profit_col],
    }
    city_aggs = {
        "best_city_id": best_city["city_id"],
        "best_city_profit": best_city[profit_col],
        "worst_city_id": worst_city["city_id"],
        "worst_city_profit": worst_city[profit_col],
    }
    return combine_single_rows(
        segments.agg(*alias_columns(segment_aggs)),
        cities.agg(*alias_columns(city_aggs)),
    )


def price_model_gain(
    comparison: DataFrame, baseline: str, model: str, metrics: Sequence[str]
) -> DataFrame:
    """Return both price models' error metrics and the absolute and relative MAPE reduction."""
    errors = {
        f"{prefix}_{metric}": F.max(F.when(F.col("model") == name, F.col(metric)))
        for prefix, name in (("baseline", baseline), ("ridge", model))
        for metric in metrics
    }
    mape_drop = remove_float_noise(
        errors["baseline_mape_pct"] - errors["ridge_mape_pct"]
    )
    relative_drop = F.try_divide(mape_drop, errors["baseline_mape_pct"])
    return comparison.agg(
        *alias_columns(
            {**errors, "mape_drop": mape_drop, "relative_drop": relative_drop}
        )
    )


def economics_tables(
    segments: DataFrame, extremes: DataFrame, comparison: DataFrame
) -> DataFrame:
    """Union segment, best/worst city and price model rows, keyed by ``section`` and ``subject``."""
    sections = {
        "segment": segments.withColumnRenamed("segment", "subject"),
        "model": comparison.withColumnRenamed("model", "subject"),
    }
    for city in ("best_city", "worst_city"):
        city_df = extremes.select(F.col(f"{city}_id").cast("string"), f"{city}_profit")
        sections[city] = city_df.toDF("subject", "avg_est_profit").dropna(
            subset="subject"
        )
    dfs = [df.withColumn("section", F.lit(name)) for name, df in sections.items()]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return combined.orderBy("section", "subject")


def risk_extremes(tiers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the riskiest and safest tiers, their churn rate gap, and the riskiest cluster."""
    rate_col = "churn_rate"
    riskiest = arg_max(rate_col, "asset_tier")
    safest = arg_min(rate_col, "asset_tier")
    cluster = arg_max(rate_col, "cluster")
    tier_aggs = {
        "riskiest_tier": riskiest["asset_tier"],
        "safest_tier": safest["asset_tier"],
        "tier_gap": remove_float_noise(riskiest[rate_col] - safest[rate_col]),
    }
    cluster_aggs = {
        "riskiest_cluster": cluster["cluster"],
        "riskiest_cluster_rate": cluster[rate_col],
    }
    return combine_single_rows(
        tiers.agg(*alias_columns(tier_aggs)), clusters.agg(*alias_columns(cluster_aggs))
    )


def best_candidate(metrics: DataFrame) -> DataFrame:
    """Return the selected churn model, its feature set and its AUC."""
    columns = [
        F.max(name).alias(f"best_{name}") for name in ("feature_set", "model", "auc")
    ]
    return metrics.filter("is_best").agg(*columns)


def top_features(importance: DataFrame, limit: int = 8) -> DataFrame:
    """Collect the top features and their ``auc_drop`` into one array, sorted by importance rank."""
    entry = F.struct("importance_rank", "feature", "auc_drop")
    top_n = importance.filter(F.col("importance_rank") <= limit)
    return top_n.agg(F.sort_array(F.collect_list(entry)).alias("top_features"))
