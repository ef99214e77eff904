"""Economics jobs: profitability, price factors, price model training and the summary report."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.jobs import curated
from fleetwright.models import pricing
from fleetwright.models.linear import COEFFICIENT_SCHEMA
from fleetwright.operators import costs, price_factors, profit, reports
from fleetwright.operators.listings import clean_listings
from fleetwright.plans.parallel import run_concurrently
from fleetwright.plans.scratch import materialize, release
from fleetwright.schemas import FLAGS, columns_of_type
from fleetwright.settings import Scenario, Training
from fleetwright.sources import filesystem
from fleetwright.sources.datasets import CsvExport, JsonExport

log = logging.getLogger(__name__)

OWNERSHIP_DETAIL = CsvExport("vehicle_monthly_tco", schemas.OWNERSHIP_COST)

PROFIT_DETAIL = CsvExport(
    "vehicle_monthly_profit",
    {
        **schemas.OWNERSHIP_COST,
        **columns_of_type(
            "double", "maintenance_capped", "total_cost_capped", "maintenance_cap"
        ),
        **columns_of_type("double", "est_monthly_revenue", "est_monthly_profit"),
    },
)
SEGMENT_PROFITABILITY = CsvExport(
    "segment_profitability",
    {
        "segment": "string",
        **columns_of_type("bigint", "vehicle_cnt", "record_cnt"),
        **columns_of_type(
            "double", "avg_depreciation", "avg_maintenance", "avg_total_cost"
        ),
        **columns_of_type(
            "double", "avg_est_revenue", "avg_est_profit", "profit_margin"
        ),
        "is_loss": "boolean",
    },
)
CITY_PROFITABILITY = CsvExport(
    "city_profitability",
    {
        **columns_of_type("bigint", "city_id", "vehicle_cnt"),
        **columns_of_type(
            "double", "avg_maintenance", "avg_total_cost", "avg_est_profit"
        ),
    },
)
COST_BREAKDOWN = CsvExport(
    "segment_cost_breakdown",
    {
        "segment": "string",
        **columns_of_type("double", "avg_depreciation", "avg_maintenance"),
        **columns_of_type("double", "avg_insurance", "avg_parking", "avg_other"),
    },
)
PROFITABILITY_OUTPUTS = (
    SEGMENT_PROFITABILITY,
    PROFIT_DETAIL,
    CITY_PROFITABILITY,
    COST_BREAKDOWN,
)

_RENT_SUMMARY = {
    "count": "bigint",
    **columns_of_type("double", "avg_rent", "median_rent", "std_rent"),
}
FACTOR_SUMMARY = CsvExport(
    "price_factors", {**columns_of_type("string", "factor", "level"), **_RENT_SUMMARY}
)
RENT_BY_FACTOR = {
    factor: CsvExport(f"rent_by_{factor}", {factor: "string", **_RENT_SUMMARY})
    for factor in price_factors.FACTORS
}
SPEARMAN_MATRIX = CsvExport(
    "spearman_matrix",
    {"feature": "string", **columns_of_type("double", *price_factors.NUMERIC_FEATURES)},
)
CONFIG_LIFT = CsvExport(
    "config_lift",
    {
        **columns_of_type("string", "feature", "value"),
        "count": "bigint",
        **columns_of_type("double", "median_rent", "lift_vs_overall"),
    },
)
PRICE_FACTOR_OUTPUTS = (
    FACTOR_SUMMARY,
    *RENT_BY_FACTOR.values(),
    SPEARMAN_MATRIX,
    CONFIG_LIFT,
)

PREDICTION_COLUMNS = (
    "y_true",
    "y_pred_baseline",
    "y_pred_model",
    "error_baseline",
    "error_model",
)
PRICE_PREDICTIONS = CsvExport(
    "price_predictions",
    {
        "listing_id": "bigint",
        **columns_of_type("double", "engine_power", "log_mileage"),
        **columns_of_type("int", *FLAGS),
        **columns_of_type("string", *pricing.CATEGORICAL_FEATURES),
        **columns_of_type("double", *PREDICTION_COLUMNS),
    },
)
PRICE_METRICS = CsvExport(
    "price_metrics",
    {
        "model": "string",
        "test_listings": "bigint",
        **columns_of_type(
            "double", *pricing.ERROR_METRICS, "mape_drop", "mape_drop_pct"
        ),
    },
)
PRICE_METRICS_JSON = JsonExport(
    "price_metrics_json", columns_of_type("map<string,double>", *pricing.ERROR_METRICS)
)
RIDGE_COEFFICIENTS = CsvExport("ridge_coefficients", COEFFICIENT_SCHEMA)
PRICE_MODEL_OUTPUTS = (
    PRICE_PREDICTIONS,
    PRICE_METRICS,
    PRICE_METRICS_JSON,
    RIDGE_COEFFICIENTS,
)
PRICE_MODEL_FILE = "price_model.json"

HEADLINE_FIGURES = {
    "best_segment": "string",
    **columns_of_type("double", "best_segment_profit", "best_segment_margin"),
    "worst_segment": "string",
    "worst_segment_profit": "double",
    "best_city_id": "bigint",
    "best_city_profit": "double",
    "worst_city_id": "bigint",
    "worst_city_profit": "double",
    **columns_of_type(
        "double", "baseline_mape_pct", "ridge_mape_pct", "mape_drop", "relative_drop"
    ),
}
ECONOMICS_SUMMARY = JsonExport(
    "economics_summary",
    {
        **HEADLINE_FIGURES,
        **columns_of_type("double", "baseline_rmse", "baseline_mae", "baseline_r2"),
        **columns_of_type("double", "ridge_rmse", "ridge_mae", "ridge_r2"),
    },
)
ECONOMICS_TABLES = CsvExport(
    "economics_summary_tables",
    {
        **columns_of_type("string", "section", "subject"),
        "vehicle_cnt": "bigint",
        **columns_of_type(
            "double", "avg_total_cost", "avg_est_profit", "profit_margin"
        ),
        **columns_of_type("double", *pricing.ERROR_METRICS),
    },
)


def export_ownership_cost(ownership: DataFrame, folder: str) -> DataFrame:
    """Export the ownership cost detail to CSV and read it back.

    Spreadsheets cannot distinguish empty strings from nulls, so both are exported as null.
    """
    return OWNERSHIP_DETAIL.publish(ownership.replace("", None), folder)


def monthly_profit(
    spark: SparkSession, folder: str, scenario: Scenario = Scenario()
) -> DataFrame:
    """Estimate profit per vehicle-month from the curated tables in ``folder``."""
    monthly_costs = curated.COST_MONTHLY.read(spark, folder)
    ownership = costs.ownership_cost(
        monthly_costs, curated.VEHICLE_ASSET.read(spark, folder)
    )
    benchmark = curated.RENT_BENCHMARK.read(spark, folder)
    (cap,) = profit.maintenance_caps(monthly_costs, scenario.cap_quantile)
    log.info("monthly maintenance is capped at %s", cap)
    return profit.estimate_profit(ownership, benchmark, cap, scenario.utilisation)


def profitability_review(
    spark: SparkSession,
    folder: str,
    scenario: Scenario = Scenario(),
    stored_detail: DataFrame | None = None,
) -> DataFrame:
    """Export profitability by segment and city from the curated tables in ``folder``.

    ``scenario`` sets the utilisation and the cap quantile. Returns the summary by segment.
    Pass ``stored_detail`` to reuse a materialized :func:`monthly_profit` result for the same
    scenario; the caller remains responsible for releasing it.
    """
    detail = stored_detail
    if detail is None:
        detail = materialize(monthly_profit(spark, folder, scenario))
    totals, _ = run_concurrently(
        spark,
        lambda: materialize(profit.profit_totals(detail)),
        lambda: PROFIT_DETAIL.write(detail, folder),
    )
    run_concurrently(
        spark,
        lambda: SEGMENT_PROFITABILITY.write(
            profit.segment_profitability(totals), folder
        ),
        lambda: CITY_PROFITABILITY.write(profit.city_profitability(totals), folder),
        lambda: COST_BREAKDOWN.write(profit.segment_cost_breakdown(totals), folder),
    )
    release(totals)
    if stored_detail is None:
        release(detail)
    return SEGMENT_PROFITABILITY.read(spark, folder)


def price_factor_analysis(listings: DataFrame, folder: str) -> DataFrame:
    """Clean the listings, export the price factor analysis and return rent statistics by level."""
    spark = listings.sparkSession
    cleaned = materialize(clean_listings(listings))

    def store_rent_by_factor(factor: str) -> None:
        levels = FACTOR_SUMMARY.read(spark, folder).filter(F.col("factor") == factor)
        sorted_levels = levels.orderBy(F.desc("median_rent"), "level")
        RENT_BY_FACTOR[factor].write(
            sorted_levels.withColumnRenamed("level", factor), folder
        )

    def store_summaries() -> None:
        FACTOR_SUMMARY.write(price_factors.factor_summary(cleaned), folder)
        run_concurrently(
            spark, *[partial(store_rent_by_factor, factor) for factor in RENT_BY_FACTOR]
        )

    run_concurrently(
        spark,
        store_summaries,
        lambda: SPEARMAN_MATRIX.write(price_factors.spearman_matrix(cleaned), folder),
        lambda: CONFIG_LIFT.write(price_factors.config_lift(cleaned), folder),
        lambda: log.info("%d listings remain after cleaning", cleaned.count()),
    )
    return FACTOR_SUMMARY.read(spark, folder)


def store_price_metrics(predictions: DataFrame, folder: str) -> DataFrame:
    """Compare the two price models and export the metrics as CSV and JSON."""
    comparison = PRICE_METRICS.publish(pricing.compare_models(predictions), folder)
    PRICE_METRICS_JSON.write(pricing.pivot_metrics(comparison), folder)
    return comparison


def price_model_training(
    listings: DataFrame, folder: str, training: Training = Training()
) -> DataFrame:
    """Fit the baseline and ridge models, then save the model, predictions and error metrics.

    ``training`` sets the seed, test fraction and alpha. Returns the test set predictions.
    """
    spark = listings.sparkSession
    split = pricing.split_listings(listings, training)
    model, predictions = pricing.train_and_predict(split, training.ridge_alpha)
    model.save(spark, filesystem.join(folder, PRICE_MODEL_FILE))
    missing_flags = {
        flag: F.lit(None).cast("int") for flag in FLAGS if flag not in split.columns
    }
    run_concurrently(
        spark,
        lambda: PRICE_PREDICTIONS.write(predictions.withColumns(missing_flags), folder),
        lambda: store_price_metrics(predictions, folder),
        lambda: RIDGE_COEFFICIENTS.write(model.coefficient_table(spark), folder),
    )
    return PRICE_PREDICTIONS.read(spark, folder)


def economics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return key metrics from the outputs of the profitability and price model jobs.

    The supporting tables are exported alongside the summary.
    """
    segments = SEGMENT_PROFITABILITY.read(spark, folder)
    metrics = PRICE_METRICS.read(spark, folder)
    extremes = reports.profit_extremes(segments, CITY_PROFITABILITY.read(spark, folder))
    gain = reports.price_model_gain(
        metrics, pricing.BASELINE, pricing.RIDGE, pricing.ERROR_METRICS
    )
    summary = ECONOMICS_SUMMARY.publish(
        reports.combine_single_rows(extremes, gain), folder
    )
    ECONOMICS_TABLES.write(reports.economics_tables(segments, summary, metrics), folder)
    return summary
