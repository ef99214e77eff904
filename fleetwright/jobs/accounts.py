"""On-demand jobs outside the main pipeline: lifetime profit, restatement and reconciliation."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.functions.costs import purchase_price
from fleetwright.jobs import curated, economics
from fleetwright.operators import costs, profit, reconciliation, returns
from fleetwright.plans.scratch import materialize, release
from fleetwright.schemas import columns_of_type
from fleetwright.settings import CostModel, Scenario, Settings
from fleetwright.sources import filesystem
from fleetwright.sources.datasets import CsvExport, ParquetTable

LIFETIME_PROFIT = CsvExport(
    "vehicle_lifetime_profit",
    {
        **columns_of_type("string", "vehicle_id", "segment"),
        "disposed": "boolean",
        "held_months": "bigint",
        **schemas.COST_COMPONENTS,
        **columns_of_type("double", "est_revenue", "est_profit"),
        "payback_month": "string",
    },
)
RESTATEMENT = CsvExport(
    "vehicle_restatement",
    {
        **columns_of_type("string", "vehicle_id", "segment"),
        **columns_of_type(
            "double", "purchase_price", "depreciation", "insurance", "parking"
        ),
        **schemas.DISPOSAL,
        "active_months": "bigint",
        **columns_of_type("double", "est_profit", "profit_change"),
    },
)
ASSUMPTIONS_FILE = "assumptions.json"

INVOICE_EXCEPTIONS = ParquetTable(
    "invoice_exceptions",
    {
        **columns_of_type("bigint", "invoice_id", "carid"),
        **columns_of_type("timestamp_ntz", "invoice_date", "received_at"),
        **columns_of_type("string", "month", "reason"),
        "amount": "double",
        "copies": "bigint",
    },
)
RECONCILIATION = CsvExport(
    "invoice_reconciliation",
    {
        "month": "string",
        **{
            f"{status}_{metric}": data_type
            for status in ("delivered", "excluded", "booked", "resent")
            for metric, data_type in (("rows", "bigint"), ("amount", "double"))
        },
        "capped_off_amount": "double",
    },
)


def lifetime_profit(
    spark: SparkSession,
    folder: str,
    closing_month: str,
    scenario: Scenario = Scenario(),
) -> DataFrame:
    """Export each vehicle's profit up to a closing month, from the curated tables in ``folder``."""
    vehicle_profit = returns.lifetime_profit(
        economics.monthly_profit(spark, folder, scenario),
        curated.VEHICLE_ASSET.read(spark, folder),
        curated.DISPOSAL.read(spark, folder),
        closing_month,
    )
    return LIFETIME_PROFIT.publish(vehicle_profit, folder)


def restate_costs(
    invoices: DataFrame,
    listings: DataFrame,
    folder: str,
    settings: Settings,
    baseline_model: CostModel = CostModel(),
) -> DataFrame:
    """Rerun the load and profit jobs with new assumptions, which are saved with the results.

    Returns the per-vehicle changes relative to ``baseline_model``.
    """
    spark = invoices.sparkSession
    tiers = curated.store_profit_inputs(
        invoices, listings, folder, settings.costs, settings.market
    )
    monthly_profit = materialize(
        economics.monthly_profit(spark, folder, settings.scenario)
    )
    economics.profitability_review(
        spark, folder, settings.scenario, stored_detail=monthly_profit
    )
    assumptions = {
        name: asdict(getattr(settings, name))
        for name in ("costs", "market", "scenario")
    }
    assumptions_json = json.dumps(
        {**assumptions, "compared_with": asdict(baseline_model)}, indent=2, default=str
    )
    filesystem.write_text(
        spark, filesystem.join(folder, ASSUMPTIONS_FILE), assumptions_json
    )

    vehicles = curated.VEHICLE_ASSET.read(spark, folder)
    baseline_price = purchase_price(
        F.col("segment"), F.col("model_year"), baseline_model
    )
    price_cols = {
        "revised_price": F.col("purchase_price"),
        "purchase_price": baseline_price,
    }
    # City tiers depend only on the invoices, so they are valid for both cost models.
    baseline_costs = costs.with_fixed_costs(
        vehicles.withColumns(price_cols), tiers, baseline_model
    )
    changes = returns.restated_profit(
        monthly_profit,
        baseline_costs.withColumn("purchase_price", F.col("revised_price")),
        curated.DISPOSAL.read(spark, folder),
    )
    restated = RESTATEMENT.publish(changes, folder)
    release(monthly_profit)
    return restated


def reconcile_invoices(
    invoices: DataFrame, folder: str, scenario: Scenario = Scenario()
) -> DataFrame:
    """Reconcile the cost table in ``folder`` against the invoices, and write the exceptions."""
    monthly_costs = curated.COST_MONTHLY.read(invoices.sparkSession, folder)
    (cap,) = profit.maintenance_caps(monthly_costs, scenario.cap_quantile)
    exceptions = INVOICE_EXCEPTIONS.publish(
        reconciliation.find_invoice_exceptions(invoices), folder
    )
    monthly_summary = reconciliation.reconcile(invoices, exceptions, monthly_costs, cap)
    return RECONCILIATION.publish(monthly_summary, folder)
