"""Queries over rental market bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright.operators import rentals
from fleetwright.sources import landed


def rental_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bookings with the curated column names."""
    return rentals.rental_activity(landed.rentals(spark, data_dir))


def rental_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking completion and checkout delay metrics by check-in type."""
    return rentals.rental_completion(rental_activity(spark, data_dir))


def rental_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each back-to-back rental was delayed by the previous rental's checkout."""
    return rentals.rental_turnaround(rental_activity(spark, data_dir))


def rental_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental's position in its chain of back-to-back rentals."""
    return rentals.rental_chains(rental_activity(spark, data_dir))
