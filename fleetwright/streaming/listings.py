"""Streaming price predictions for listing updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.exact import finite_or_null
from fleetwright.models.linear import LinearModel
from fleetwright.operators.listings import (
    has_valid_mileage_and_power,
    with_price_factors,
)
from fleetwright.schemas import PRICE
from fleetwright.streaming.sinks import LiveTable, Sink


def start_price_scoring(updates: DataFrame, sink: Sink, model_path: str) -> LiveTable:
    """Score each new or changed listing with the saved rental price model, once per update.

    A listing does not need an asking price to be scored, and the stream never updates the model.
    """
    model = LinearModel.load(updates.sparkSession, model_path)
    active_listings = with_price_factors(
        updates.filter(~F.col("withdrawn") & has_valid_mileage_and_power())
    )
    scores = model.with_value(active_listings, "predicted_price").select(
        "update_id",
        "listing_id",
        finite_or_null(PRICE).alias("asking_price"),
        "predicted_price",
    )
    return sink.append(scores.dropDuplicates(["update_id"]))
