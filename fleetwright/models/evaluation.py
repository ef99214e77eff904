"""Model-agnostic evaluation metrics for prediction and score columns.

Rows are first aggregated by score, so ties collapse to a single row and all ranking is exact.
Labels must be 0 or 1. Rows with a missing score or label are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.exact import finite_or_null, mean, ratio, round_statistic
from fleetwright.plans.ordering import with_rank_bin, with_running_totals
from fleetwright.plans.summaries import over_global_window, alias_columns, summary_rows


def regression_metrics(
    df: DataFrame, actual_col: str, prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Compute MAPE, RMSE, MAE and R-squared for each model name and its prediction column.

    Rows without a finite actual value are dropped. MAPE also excludes actual values of 0.
    """
    actual = F.col(actual_col)
    variance = F.when(F.min(actual) < F.max(actual), F.var_pop(actual))

    def build_metrics(model: str, error: Column) -> dict[str, Column]:
        mse = F.avg(error * error)
        return {
            "model": F.lit(model),
            "listings": F.count("*"),
            "mape_pct": round_statistic(
                F.avg(F.abs(F.try_divide(error, actual))) * 100, 2
            ),
            "rmse": round_statistic(F.sqrt(mse), 2),
            "mae": round_statistic(mean(F.abs(error)), 2),
            "r2": round_statistic(1 - mse / variance, 3),
        }

    metrics = [
        build_metrics(model, actual - F.col(column))
        for model, column in prediction_cols.items()
    ]
    return summary_rows(df.filter(finite_or_null(actual).isNotNull()), metrics)


def _clean_scored_rows(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    return df.dropna(subset=[score_col, label_col]).withColumn(
        label_col, F.col(label_col).cast("int")
    )


def _cumulative_label_counts(
    df: DataFrame, score_col: str, label_col: str, by: Sequence[str]
) -> DataFrame:
    """Count positives and negatives per distinct score, with running totals by descending score."""
    counts_df = (
        _clean_scored_rows(df, score_col, label_col)
        .groupBy(*by, F.col(score_col).cast("double").alias("threshold"))
        .agg(
            F.count_if(F.col(label_col) == 1).alias("positives"),
            F.count_if(F.col(label_col) == 0).alias("negatives"),
            F.lit(1).alias("points"),
        )
    )
    count_cols = ["positives", "negatives", "points"]
    return with_running_totals(counts_df, [F.desc("threshold")], count_cols, by)


def roc_curve(
    df: DataFrame, score_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute false and true positive rates at each distinct score, with the origin as point 0."""
    counts_df = _cumulative_label_counts(df, score_col, label_col, by)
    rates = {"fpr": "negatives", "tpr": "positives"}
    points_df = counts_df.select(
        *by,
        F.col("points_running").alias("point"),
        "threshold",
        *[
            F.try_divide(f"{n}_running", f"{n}_total").alias(rate)
            for rate, n in rates.items()
        ],
    )
    origins_df = counts_df.groupBy(*by).agg(
        F.lit(0).cast("long").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        *[F.when(F.sum(n) > 0, 0.0).alias(rate) for rate, n in rates.items()],
    )
    return origins_df.unionByName(points_df)


def classification_metrics(
    df: DataFrame,
    score_col: str,
    label_col: str,
    threshold: float = 0.5,
    by: Sequence[str] = (),
    places: int | None = 3,
) -> DataFrame:
    """Compute exact AUC, plus confusion counts, accuracy, precision, recall and F1 at a threshold.

    AUC is null unless both classes are present; other metrics are 0 if their denominator is 0.
    Pass ``places=None`` to disable rounding.
    """
    predicted_positive = F.col("threshold") >= threshold
    positives = F.col("positives")
    negatives = F.col("negatives")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, value)))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        if places is None:
            return F.try_divide(numerator.cast("double"), denominator.cast("double"))
        return ratio(numerator, denominator, places)

    # Doubled Mann-Whitney U: each negative adds 2 per higher-scored positive and 1 per tied one.
    # Use decimals because the pair count overflows a long at a few billion rows.
    doubled_u = negatives.cast("decimal(15,0)") * (
        F.col("positives_running") * 2 - positives
    )
    confusion = {
        "tp": sum_if(positives, predicted_positive),
        "fp": sum_if(negatives, predicted_positive),
        "fn": sum_if(positives, ~predicted_positive),
        "tn": sum_if(negatives, ~predicted_positive),
    }
    counts_df = (
        _cumulative_label_counts(df, score_col, label_col, by)
        .groupBy(*by)
        .agg(*alias_columns(confusion), F.sum(doubled_u).alias("half_wins"))
    )
    tp, fp, fn, tn = map(F.col, confusion)
    metrics = {
        "auc": safe_divide(
            F.col("half_wins"), (tp + fn).cast("decimal(15,0)") * ((fp + tn) * 2)
        ),
        "accuracy": F.zeroifnull(safe_divide(tp + tn, tp + fp + fn + tn)),
        "precision": F.zeroifnull(safe_divide(tp, tp + fp)),
        "recall": F.zeroifnull(safe_divide(tp, tp + fn)),
        "f1": F.zeroifnull(safe_divide(tp * 2, tp * 2 + fp + fn)),
    }
    return counts_df.select(*by, *confusion, *alias_columns(metrics))


def decile_lift(
    df: DataFrame, score_col: str, label_col: str, key_col: str = "vehicle_id"
) -> DataFrame:
    """Compute churn rate, lift and cumulative capture rate per decile, highest scores first."""
    scores_df = _clean_scored_rows(
        df.select(key_col, score_col, label_col), score_col, label_col
    )
    deciles_df = (
        with_rank_bin(scores_df, "decile", [F.desc(score_col), key_col], bins=10)
        .groupBy("decile")
        .agg(
            F.count("*").alias("vehicles"),
            F.sum(label_col).alias("churned"),
            round_statistic(F.avg(score_col), 3).alias("avg_prob"),
        )
        .withColumn("churn_rate", ratio("churned", "vehicles", 3))
    )
    total_vehicles = over_global_window(F.sum("vehicles"))
    total_churned = over_global_window(F.sum("churned"))
    cumulative_churned = over_global_window(F.sum("churned"), "decile")
    # Derive lift from the rounded churn rate so it can be checked against the reported value.
    derived_cols = {
        "lift": ratio(
            F.col("churn_rate").cast("decimal(4,3)") * total_vehicles, total_churned, 2
        ),
        "cum_capture_rate": ratio(cumulative_churned, total_churned, 3),
    }
    return deciles_df.withColumns(derived_cols).orderBy("decile")


def ranking_reach(lift_df: DataFrame, top_deciles: int = 3) -> DataFrame:
    """Return one row with decile 1's churn rate and lift, and the top deciles' capture rate."""
    decile = F.col("decile")
    return lift_df.agg(
        F.max(F.when(decile == 1, F.col("churn_rate"))).alias("top_decile_rate"),
        F.max(F.when(decile == 1, F.col("lift"))).alias("top_decile_lift"),
        F.max(F.when(decile <= top_deciles, F.col("cum_capture_rate"))).alias(
            f"top{top_deciles}0_capture"
        ),
    )
