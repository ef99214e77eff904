"""Scenario profit by vehicle, segment and city."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwright.jobs import accounts, curated, economics
from fleetwright.operators import profit, reports, scenarios
from fleetwright.operators.profit import ProfitInputs
from fleetwright.plans.parallel import run_concurrently
from fleetwright.plans.scratch import materialize, create_scratch_dir
from fleetwright.queries.shared import WINDOWS
from fleetwright.settings import CostModel, Settings
from fleetwright.sources import landed

_REVISED_COSTS = CostModel().revised(
    list_prices={"B": 21000, "E": 48000},
    default_list_price=26000,
    insurance={"D": 195},
    default_insurance=160,
    parking={"large": 210},
    life_months=48,
    residual_rate=0.3,
    disposal_cutoff=date(2022, 7, 1),
)


def profitability_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profit job and return profit per active month by segment, lowest first."""
    return _run_profit_job(spark, data_dir, create_scratch_dir(spark))


def economics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the economics report: best and worst segment and city, and price model improvement."""
    summary_df = _run_economics_jobs(spark, data_dir, create_scratch_dir(spark))
    return summary_df.select(*economics.HEADLINE_FIGURES)


def economics_summary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the economics report's tables: segments, top and bottom cities, and price models."""
    scratch_dir = create_scratch_dir(spark)
    _run_economics_jobs(spark, data_dir, scratch_dir)
    return economics.ECONOMICS_TABLES.read(spark, scratch_dir)


def vehicle_lifetime_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's lifetime profit and payback month, including uninvoiced months."""
    scratch_dir = create_scratch_dir(spark)
    curated.store_profit_inputs(*_read_landed_tables(spark, data_dir), scratch_dir)
    return accounts.lifetime_profit(spark, scratch_dir, WINDOWS.outcome_end)


def cost_assumption_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default and revised costs (higher prices, shorter useful life) for each vehicle."""
    settings = Settings(costs=_REVISED_COSTS)
    return accounts.restate_costs(
        *_read_landed_tables(spark, data_dir), create_scratch_dir(spark), settings
    )


def vehicle_monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and capped costs, scenario revenue and profit for each vehicle-month."""
    return _inputs(spark, data_dir).monthly_profit()


def segment_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit job's segment summary without writing its tables and exports."""
    return profit.segment_profitability(_totals(spark, data_dir))


def city_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean capped cost and profit per vehicle-month by home city, lowest profit first."""
    return profit.city_profitability(_totals(spark, data_dir))


def profit_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least profitable segment and city as a single row."""
    totals_df = materialize(_totals(spark, data_dir))
    return reports.profit_extremes(
        profit.segment_profitability(totals_df), profit.city_profitability(totals_df)
    )


def segment_cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean monthly cost by component for each segment with a rent benchmark."""
    return profit.segment_cost_breakdown(_totals(spark, data_dir))


def segment_city_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost and profit by segment and city, with the city's tier and segment mix."""
    inputs = _inputs(spark, data_dir)
    return profit.segment_city_profitability(inputs.monthly_profit(), inputs.tiers)


def vehicle_cost_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the least profitable segment's vehicles for one-off versus recurring high costs."""
    detail_df = materialize(
        vehicle_monthly_profit(spark, data_dir).drop("brand", "model")
    )
    return profit.vehicle_cost_audit(detail_df)


def scenario_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment profit for 27 combinations of utilisation, useful life and maintenance cap."""
    return scenarios.scenario_sensitivity(*_read_landed_tables(spark, data_dir))


def _inputs(spark: SparkSession, data_dir: str) -> ProfitInputs:
    return ProfitInputs.from_raw(*_read_landed_tables(spark, data_dir))


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit.profit_totals(vehicle_monthly_profit(spark, data_dir))


def _read_landed_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return landed.invoices(spark, data_dir), landed.listings(spark, data_dir)


def _run_profit_job(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    curated.store_profit_inputs(
        *_read_landed_tables(spark, data_dir), folder, with_disposal=False
    )
    return economics.profitability_review(spark, folder)


def _run_economics_jobs(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    run_concurrently(
        spark,
        lambda: _run_profit_job(spark, data_dir, folder),
        lambda: economics.price_model_training(
            landed.listings(spark, data_dir), folder
        ),
    )
    return economics.economics_report(spark, folder)
