"""Listing cleaning and feature derivation for price analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.plans.quantiles import collect_quantiles
from fleetwright.schemas import FLAGS, FLAGS_DELIVERED, PRICE

# Daily prices at or above this value are treated as data entry errors.
PRICE_UPPER_BOUND = 500
MILEAGE_BINS = ("Q1_low", "Q2", "Q3", "Q4_high")

_INFINITY = float("inf")


def get_equipment_flags(listings: DataFrame) -> list[str]:
    """Return the equipment flag columns in ``listings``. The stored listing table has none."""
    return [flag for flag in FLAGS if flag in listings.columns]


def has_valid_mileage_and_power() -> Column:
    """Check that mileage and power are in range. NaN sorts above infinity, so it fails too."""
    mileage = F.col("mileage")
    power = F.col("engine_power")
    return (mileage >= 0) & (mileage < _INFINITY) & (power > 0) & (power < _INFINITY)


def with_price_factors(listings: DataFrame) -> DataFrame:
    """Cast the equipment flags to 0 or 1, and add ``log_mileage`` and ``config_score``.

    The score is the sum of the flags. It is null unless the source provided all seven.
    """
    flags = get_equipment_flags(listings)
    encoded = listings.withColumns(
        {flag: F.zeroifnull(F.col(flag).cast("int")) for flag in flags}
    )
    score = (
        sum(map(F.col, flags)) if len(flags) == len(FLAGS) else F.lit(None).cast("int")
    )
    if FLAGS_DELIVERED in listings.columns:
        score = F.when(F.size(FLAGS_DELIVERED) == len(FLAGS), score)
    return encoded.withColumns(
        {"log_mileage": F.log1p("mileage"), "config_score": score}
    )


def plausible_listings(listings: DataFrame) -> DataFrame:
    """Filter to listings with a valid price, mileage and power, and add their price factors."""
    price = F.col(PRICE)
    is_valid = (price > 0) & (price < PRICE_UPPER_BOUND) & has_valid_mileage_and_power()
    return with_price_factors(listings.filter(is_valid))


def with_mileage_bin(listings: DataFrame) -> DataFrame:
    """Add each listing's mileage quartile. Ties are assigned to the lowest matching bin."""
    edges = collect_quantiles(listings, "mileage", 0.25, 0.5, 0.75)
    mileage = F.col("mileage")
    bin_exprs = [
        F.when(mileage <= F.lit(edge), label)
        for edge, label in zip(edges, MILEAGE_BINS)
    ]
    return listings.withColumn(
        "mileage_bin", F.coalesce(*bin_exprs, F.lit(MILEAGE_BINS[-1]))
    )


def clean_listings(listings: DataFrame) -> DataFrame:
    """Return the valid listings with all price factors, including the mileage quartile."""
    return with_mileage_bin(plausible_listings(listings)).select(
        "listing_id",
        "mileage",
        "engine_power",
        "fuel",
        "car_type",
        *get_equipment_flags(listings),
        PRICE,
        "log_mileage",
        "mileage_bin",
        "config_score",
    )


def clean_listing_updates(updates: DataFrame) -> DataFrame:
    """Clean updates using the listing rules, excluding withdrawals and duplicates."""
    valid_updates = plausible_listings(updates.filter(~F.col("withdrawn")))
    return valid_updates.drop("withdrawn", "model_key", "paint_color").distinct()
