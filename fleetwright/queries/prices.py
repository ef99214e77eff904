"""Daily rent queries: price factor analysis and price prediction models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright.jobs import economics
from fleetwright.models import evaluation, pricing, splits
from fleetwright.operators import listings, price_factors
from fleetwright.plans.parallel import run_concurrently
from fleetwright.plans.scratch import create_scratch_dir
from fleetwright.schemas import PRICE
from fleetwright.sources import landed


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid listings with log mileage, mileage quartile and equipment score."""
    return listings.clean_listings(landed.listings(spark, data_dir))


def price_factor_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price factor job and return daily rents by car type, fuel and mileage quartile."""
    return economics.price_factor_analysis(
        landed.listings(spark, data_dir), create_scratch_dir(spark)
    )


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation matrix of daily rent and the numeric price factors."""
    return price_factors.spearman_matrix(_load_plausible_listings(spark, data_dir))


def config_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price premium or discount for listings with and without each equipment option."""
    return price_factors.config_lift(_load_plausible_listings(spark, data_dir))


def price_factor_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three correlates, most and least expensive car type and top-lift equipment."""
    cleaned_df = _load_plausible_listings(spark, data_dir)
    correlations_df, summary_df, lift_df = run_concurrently(
        spark,
        lambda: price_factors.spearman_matrix(cleaned_df),
        lambda: price_factors.factor_summary(cleaned_df, ["car_type"]),
        lambda: price_factors.config_lift(cleaned_df),
    )
    return price_factors.factor_highlights(correlations_df, summary_df, lift_df)


def group_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the median rent for each listing's car type as a baseline price."""
    cleaned_df = _load_plausible_listings(spark, data_dir).select(
        "listing_id", "car_type", PRICE
    )
    return pricing.with_type_median(cleaned_df, cleaned_df, "rule_price")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for both median baselines on all listings that have a price."""
    raw_df = landed.listings(spark, data_dir)
    predictions_df = pricing.with_baseline_prices(
        raw_df, listings.plausible_listings(raw_df)
    )
    baseline_columns = {name: name for name in ("overall_median", "car_type_median")}
    return evaluation.regression_metrics(predictions_df, PRICE, baseline_columns)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the cleaned listings."""
    return _build_train_test_split(spark, data_dir).select("listing_id", "split")


def price_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and encode listing updates using preprocessing fitted on the existing listings."""
    return pricing.encode_updates(
        _load_plausible_listings(spark, data_dir), _load_clean_updates(spark, data_dir)
    )


def price_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price model job and return both models' test set predictions."""
    predictions_df = economics.price_model_training(
        landed.listings(spark, data_dir), create_scratch_dir(spark)
    )
    return predictions_df.select("listing_id", *economics.PREDICTION_COLUMNS)


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge price model's coefficients, sorted by descending magnitude."""
    train_df = splits.get_train_rows(_build_train_test_split(spark, data_dir))
    return pricing.fit_price_model(train_df).coefficient_table(spark)


def price_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ridge model with the car type median baseline on the test set."""
    _, predictions_df = pricing.train_and_predict(
        _build_train_test_split(spark, data_dir)
    )
    return economics.store_price_metrics(predictions_df, create_scratch_dir(spark))


def price_reference_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price and reference range per listing and flag out-of-range asking prices."""
    cleaned_df = _load_plausible_listings(spark, data_dir)
    return pricing.predict_price_ranges(cleaned_df, pricing.fit_price_model(cleaned_df))


def price_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly prediction error on listing updates to monitor model drift."""
    model = pricing.fit_price_model(_load_plausible_listings(spark, data_dir))
    return pricing.errors_by_month(_load_clean_updates(spark, data_dir), model)


def _load_plausible_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.plausible_listings(landed.listings(spark, data_dir))


def _load_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.clean_listing_updates(landed.listing_updates(spark, data_dir))


def _build_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.split_listings(landed.listings(spark, data_dir))
