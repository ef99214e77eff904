"""Market rents. The fleet and listings have no vehicles in common, so they join only on segment.

Benchmarks use all listings without cleaning; only the price analyses clean them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.functions.exact import finite_or_null, round_amount
from fleetwright.functions.mapping import map_lookup
from fleetwright.plans.quantiles import medians
from fleetwright.schemas import PRICE
from fleetwright.settings import Market


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def listing_table(listings: DataFrame) -> DataFrame:
    """Return all listings without equipment flags, replacing non-finite values with null."""
    return nullify_non_finite(listings.select(*schemas.LISTING_TABLE))


def segment_prices(listings: DataFrame, market: Market = Market()) -> DataFrame:
    """Return each listing's fleet ``segment`` (by car type) and ``price`` (null if non-finite)."""
    segment = map_lookup(F.col("car_type"), market.segments, market.default_segment)
    return listings.select(
        segment.alias("segment"), finite_or_null(PRICE).alias("price")
    )


def segment_rent_benchmark(listings: DataFrame, market: Market = Market()) -> DataFrame:
    """Return the median daily rent, median monthly rent and sample size for each segment."""
    prices = segment_prices(listings, market)
    sample_sizes = prices.groupBy("segment").agg(F.count("price").alias("sample_size"))
    return sample_sizes.join(
        medians(prices, "price", "median", ["segment"]), "segment", "left"
    ).select(
        "segment",
        round_amount("median").alias("median_daily_rent"),
        round_amount(F.col("median") * market.days_per_month).alias(
            "median_monthly_rent"
        ),
        "sample_size",
    )


def market_monthly_rent(listings: DataFrame, market: Market = Market()) -> float | None:
    """Return the monthly rent at the overall median daily price, or None if there are no prices."""
    monthly_rent = round_amount(F.col("median") * market.days_per_month)
    return medians(listings, PRICE, "median").agg(F.max(monthly_rent)).first()[0]
