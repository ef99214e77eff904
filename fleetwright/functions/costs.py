"""Per-vehicle scenario costs, based on segment, model year and city tier."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.functions.exact import as_fraction, round_amount, share_of
from fleetwright.functions.mapping import map_lookup
from fleetwright.settings import CostModel


def _lookup_by_segment(
    segment: Column, amounts: Mapping[str, float], default: float
) -> Column:
    return map_lookup(F.upper(segment), amounts, default).cast("double")


def purchase_price(segment: Column, model_year: Column, model: CostModel) -> Column:
    """Return the segment's list price adjusted for model year, or null if the year is null."""
    factor = (model_year - model.list_price_year) * model.price_step_per_year + 1
    list_price = _lookup_by_segment(
        segment, model.list_prices, model.default_list_price
    )
    price = list_price * F.greatest(factor, F.lit(model.lowest_price_factor))
    return F.when(model_year.isNotNull(), round_amount(price))


def monthly_depreciation(price: Column, model: CostModel) -> Column:
    """Return monthly straight-line depreciation from purchase price to residual value."""
    return share_of(price, (1 - as_fraction(model.residual_rate)) / model.life_months)


def residual_value(price: Column, model: CostModel) -> Column:
    """Return the vehicle's assumed resale value."""
    return share_of(price, as_fraction(model.residual_rate))


def monthly_insurance(segment: Column, model: CostModel) -> Column:
    """Look up the premium by segment (case-insensitive). Unknown segments use the default."""
    return _lookup_by_segment(segment, model.insurance, model.default_insurance)


def monthly_parking(tier: Column, model: CostModel) -> Column:
    """Look up the parking cost by city tier. Null or unknown tiers use the medium rate."""
    return map_lookup(tier, model.parking, model.parking["medium"]).cast("double")
