"""Predict the daily rental price from a car's type, fuel, power, mileage and equipment.

The ridge model has to beat the baseline a pricing desk would use: the median price per car type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.exact import remove_float_noise
from fleetwright.functions.months import month_label, to_month_index
from fleetwright.models.encoding import Encoder
from fleetwright.models.evaluation import regression_metrics
from fleetwright.models.linear import LinearModel, fit_ridge
from fleetwright.models.splits import get_test_rows, holdout_split, get_train_rows
from fleetwright.operators.listings import get_equipment_flags, plausible_listings
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.parallel import run_concurrently
from fleetwright.plans.quantiles import medians, collect_quantiles, quantiles
from fleetwright.plans.scratch import materialize
from fleetwright.plans.summaries import over_global_window
from fleetwright.schemas import PRICE
from fleetwright.settings import Training

CATEGORICAL_FEATURES = ("car_type", "fuel")
BASELINE, RIDGE = "Baseline", "Ridge"
ERROR_METRICS = ("mape_pct", "rmse", "mae", "r2")


def get_numeric_features(listings: DataFrame) -> list[str]:
    """Return the numeric feature names: power, log mileage and any equipment flags present."""
    return ["engine_power", "log_mileage", *get_equipment_flags(listings)]


def split_listings(listings: DataFrame, training: Training = Training()) -> DataFrame:
    """Return the plausible listings with their features, price and train/test ``split``."""
    features = plausible_listings(listings).select(
        "listing_id", *get_numeric_features(listings), *CATEGORICAL_FEATURES, PRICE
    )
    return holdout_split(features, "listing_id", training.test_share, training.seed)


def fit_price_model(cleaned: DataFrame, alpha: float = 1.0) -> LinearModel:
    """Fit a ridge regression of the daily rental price."""
    return fit_ridge(
        cleaned, PRICE, get_numeric_features(cleaned), CATEGORICAL_FEATURES, alpha
    )


def with_type_median(
    listings: DataFrame, reference: DataFrame, output_col: str
) -> DataFrame:
    """Add the median price of ``reference`` listings of the same car type, or null if none."""
    type_medians = medians(
        reference.filter(F.isnotnull("car_type")), PRICE, output_col, ["car_type"]
    )
    return join_lookup(listings, type_medians, ["car_type"])


def with_baseline_prices(listings: DataFrame, reference: DataFrame) -> DataFrame:
    """Add ``overall_median``, and ``car_type_median``, which falls back to it for unseen types."""
    with_medians, (median,) = run_concurrently(
        listings.sparkSession,
        lambda: with_type_median(listings, reference, "car_type_median"),
        lambda: collect_quantiles(reference, PRICE, 0.5),
    )
    overall_median = F.lit(median).cast("double")
    return with_medians.withColumns(
        {
            "overall_median": overall_median,
            "car_type_median": F.coalesce("car_type_median", overall_median),
        }
    )


def train_and_predict(
    split_df: DataFrame, alpha: float = 1.0
) -> tuple[LinearModel, DataFrame]:
    """Fit the baseline and ridge models on the training set only, and predict on the test set."""
    train = get_train_rows(split_df)
    model, test_with_baseline = run_concurrently(
        split_df.sparkSession,
        lambda: fit_price_model(train, alpha),
        lambda: with_baseline_prices(get_test_rows(split_df), train),
    )
    predictions = model.with_value(test_with_baseline, "y_pred_model").select(
        "listing_id",
        *model.encoder.columns,
        F.col(PRICE).alias("y_true"),
        F.col("car_type_median").alias("y_pred_baseline"),
        "y_pred_model",
    )
    errors = {
        f"error_{name}": F.col("y_true") - F.col(f"y_pred_{name}")
        for name in ("baseline", "model")
    }
    return model, predictions.withColumns(errors)


def compare_models(predictions: DataFrame) -> DataFrame:
    """Return each model's test metrics and its MAPE reduction relative to the baseline."""
    prediction_cols = {BASELINE: "y_pred_baseline", RIDGE: "y_pred_model"}
    metrics = regression_metrics(predictions, "y_true", prediction_cols)
    mape = F.col("mape_pct")
    baseline_mape = over_global_window(F.max(F.when(F.col("model") == BASELINE, mape)))
    mape_drop = remove_float_noise(baseline_mape - mape)
    return metrics.withColumnRenamed("listings", "test_listings").withColumns(
        {
            "mape_drop": mape_drop,
            "mape_drop_pct": F.try_divide(mape_drop * 100, baseline_mape),
        }
    )


def pivot_metrics(comparison: DataFrame) -> DataFrame:
    """Return a single row in which each error metric is a map from model name to value."""

    def collect_by_model(metric: str) -> Column:
        entries = F.sort_array(F.collect_list(F.struct("model", metric)))
        return F.map_from_entries(entries).alias(metric)

    return comparison.agg(*map(collect_by_model, ERROR_METRICS))


def encode_updates(cleaned: DataFrame, updates: DataFrame) -> DataFrame:
    """Scale and one-hot encode listing updates with an encoder fitted on the cleaned listings."""
    encoder = Encoder.fit(cleaned, get_numeric_features(cleaned), CATEGORICAL_FEATURES)
    return reduce(encoder.with_one_hot, CATEGORICAL_FEATURES, updates).select(
        "update_id",
        *[encoder.scaled(name).alias(f"z_{name}") for name in encoder.means],
        *[f"{name}_onehot" for name in CATEGORICAL_FEATURES],
    )


def predict_price_ranges(
    cleaned: DataFrame, model: LinearModel, low: float = 0.1, high: float = 0.9
) -> DataFrame:
    """Predict a price and a range for each listing, and flag asking prices outside the range.

    The range spans the ``low`` to the ``high`` quantile of the model's residuals.
    """
    actual = F.col(PRICE)
    predicted = F.col("reference_price")
    scored = model.with_value(cleaned, "reference_price").select(
        "listing_id", actual, predicted
    )
    low_error, high_error = collect_quantiles(
        scored.withColumn("error", actual - predicted), "error", low, high
    )
    with_bounds = scored.withColumns(
        {
            "low_price": predicted + F.lit(low_error),
            "high_price": predicted + F.lit(high_error),
        }
    )
    verdict = F.when(actual < F.col("low_price"), "below").when(
        actual > F.col("high_price"), "above"
    )
    return with_bounds.withColumn("verdict", verdict.otherwise("within"))


def errors_by_month(updates: DataFrame, model: LinearModel) -> DataFrame:
    """Return the model's MAPE, RMSE, mean error and error quantiles for each update month."""
    error = F.col("error")
    errors = materialize(
        model.with_value(updates, "predicted").select(
            month_label(to_month_index("updated_at")).alias("month"),
            PRICE,
            (F.col(PRICE) - F.col("predicted")).alias("error"),
        )
    )
    metrics = errors.groupBy("month").agg(
        F.count("*").alias("update_cnt"),
        (F.avg(F.abs(error) / F.col(PRICE)) * 100).alias("mape_pct"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("mean_error"),
    )
    probabilities = {"error_p10": 0.1, "error_p50": 0.5, "error_p90": 0.9}
    error_quantiles = quantiles(errors, "error", probabilities, ["month"])
    return join_lookup(metrics, error_quantiles, ["month"]).orderBy("month")
