"""Rental booking metrics: completion, checkout delays and back-to-back turnaround.

Rows with the same ``rental_id`` are duplicates. The curated table keeps them; analyses deduplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.operators.market import nullify_non_finite
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.quantiles import medians
from fleetwright.plans.scratch import materialize, release
from fleetwright.plans.summaries import union_all

CHECKOUT_DELAY_COL = "delay_at_checkout_in_minutes"
PREVIOUS_RENTAL_COL = "previous_ended_rental_id"
RENTAL_GAP_COL = "time_delta_with_previous_rental_minutes"


def rental_activity(rentals: DataFrame) -> DataFrame:
    """Map raw rentals to the curated schema without filtering any rows."""
    renamed = rentals.withColumnRenamed(
        "time_delta_with_previous_rental_in_minutes", RENTAL_GAP_COL
    )
    return nullify_non_finite(renamed.select(*schemas.RENTAL_ACTIVITY))


def rental_completion(activity: DataFrame) -> DataFrame:
    """Return the completion rate and checkout delay statistics for each check-in type."""
    bookings = materialize(
        activity.select(
            "rental_id", "car_id", "checkin_type", "state", CHECKOUT_DELAY_COL
        ).distinct()
    )
    is_ended = F.col("state") == "ended"
    delay = F.when(is_ended, F.col(CHECKOUT_DELAY_COL))
    completion_stats = bookings.groupBy("checkin_type").agg(
        F.count("*").alias("rental_cnt"),
        F.count_distinct("car_id").alias("car_cnt"),
        F.count_if(is_ended).alias("ended_cnt"),
        F.count_if(F.col("state") == "canceled").alias("canceled_cnt"),
        (F.count_if(is_ended) / F.count("*")).alias("ended_share"),
        F.try_divide(F.count_if(delay > 0), F.count(delay)).alias("late_share"),
    )
    median_delays = medians(
        bookings.filter(is_ended), CHECKOUT_DELAY_COL, "median_delay", ["checkin_type"]
    )
    return join_lookup(completion_stats, median_delays, ["checkin_type"])


def rental_turnaround(activity: DataFrame) -> DataFrame:
    """Compute how far the previous checkout delay overran each back-to-back rental's planned gap."""
    next_rentals = (
        activity.filter(F.col(PREVIOUS_RENTAL_COL) != F.col("rental_id"))
        .select(
            "rental_id",
            "car_id",
            "state",
            PREVIOUS_RENTAL_COL,
            F.col(RENTAL_GAP_COL).alias("gap_minutes"),
        )
        .distinct()
    )
    previous_delays = activity.select(
        F.col("rental_id").alias(PREVIOUS_RENTAL_COL),
        F.col(CHECKOUT_DELAY_COL).alias("previous_delay_minutes"),
    ).distinct()
    overrun = F.col("previous_delay_minutes") - F.col("gap_minutes")
    return join_lookup(
        next_rentals, previous_delays, [PREVIOUS_RENTAL_COL], "inner"
    ).withColumn("overrun_minutes", F.when(overrun <= 0, 0.0).otherwise(overrun))


def rental_chains(activity: DataFrame) -> DataFrame:
    """Return each rental's root, depth and cumulative idle time in its back-to-back chain.

    Chains are traversed by pointer jumping: each iteration at least doubles the distance covered,
    so a million-rental chain takes about twenty iterations, and no chain is held in a single task.
    Rentals that are in a cycle, or lead into one, have no root and get nulls.
    """
    rentals = materialize(
        activity.select("rental_id", PREVIOUS_RENTAL_COL, RENTAL_GAP_COL).distinct()
    )
    rental_ids = rentals.select(F.col("rental_id").alias("ancestor"))
    edges = rentals.filter(F.isnotnull(PREVIOUS_RENTAL_COL)).select(
        "rental_id",
        F.col(PREVIOUS_RENTAL_COL).alias("ancestor"),
        F.lit(1).cast("long").alias("depth"),
        F.zeroifnull(RENTAL_GAP_COL).alias("idle_minutes"),
        F.lit(False).alias("at_start"),
    )
    paths = materialize(join_lookup(edges, rental_ids, ["ancestor"], "inner"))
    pending_paths, resolved_paths = paths, []

    # If any pending path can reach a root, the nearest one does so in the next iteration. An
    # iteration without progress therefore means that all remaining paths lead into cycles.
    previous_count = None
    pending_count = paths.count()
    while pending_count not in (0, previous_count):
        previous_paths = paths
        paths = materialize(
            _extend_paths(pending_paths, union_all([pending_paths, *resolved_paths]))
        )
        release(previous_paths)
        resolved_paths.append(materialize(paths.filter("at_start")))
        pending_paths = paths.filter(~F.col("at_start"))
        previous_count = pending_count
        pending_count = pending_paths.count()
    paths = union_all([pending_paths, *resolved_paths])

    is_root = F.isnull("at_start")
    is_resolved = F.col("at_start")
    root_id = F.when(is_root, F.col("rental_id")).when(is_resolved, F.col("ancestor"))
    return rentals.join(paths, "rental_id", "left").select(
        "rental_id",
        root_id.alias("first_rental_id"),
        F.when(is_root, 0).when(is_resolved, F.col("depth")).alias("depth"),
        F.when(is_root, 0.0)
        .when(is_resolved, F.col("idle_minutes"))
        .alias("idle_minutes"),
    )


def _extend_paths(pending_paths: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each pending path by its ancestor's path. An ancestor without a path is a root."""
    ancestor_paths = paths.select(
        F.col("rental_id").alias("ancestor"),
        F.struct("ancestor", "depth", "idle_minutes", "at_start").alias("onward"),
    )
    return join_lookup(pending_paths, ancestor_paths, ["ancestor"]).select(
        "rental_id",
        F.coalesce("onward.ancestor", "ancestor").alias("ancestor"),
        (F.col("depth") + F.zeroifnull("onward.depth")).alias("depth"),
        (F.col("idle_minutes") + F.zeroifnull("onward.idle_minutes")).alias(
            "idle_minutes"
        ),
        F.coalesce("onward.at_start", F.lit(True)).alias("at_start"),
    )
