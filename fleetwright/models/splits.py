"""Deterministic, exact-size train/test splits that depend only on the row keys and a seed.

``randomSplit`` guarantees neither: its sizes vary, and its result depends on the partitioning. Here
each key is hashed, and refining a histogram of the hashes finds the cutoff key without a sort. The
split is then a row filter, and rows with the same key always end up in the same split.
"""

from __future__ import annotations

import logging
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetwright.functions.exact import as_fraction
from fleetwright.plans.parallel import run_concurrently
from fleetwright.plans.sampling import uniform_hash
from fleetwright.plans.summaries import over_global_window

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"

# Histogram buckets per pass over the remaining hash range. One pass is enough for 16 million rows.
_CELLS = 4096


def holdout_split(
    rows: DataFrame, key: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split``: 'test' for the given share of the rows, rounded up, and 'train' otherwise."""
    test_size = _test_size(rows.count(), test_share)
    return _with_split(rows, _in_first_n_shuffled(rows, test_size, key, seed))


def stratified_split(
    rows: DataFrame, key: str, label_col: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Like :func:`holdout_split`, but preserve the class balance of a 0/1 label in both splits."""
    is_positive = F.col(label_col) == 1
    n_rows, n_positives = rows.agg(F.count("*"), F.count_if(is_positive)).first()
    test_size = _test_size(n_rows, test_share)
    # With two classes, largest-remainder allocation is equivalent to rounding.
    test_positives = round(Fraction(test_size * n_positives, max(n_rows, 1)))
    log.info(
        "%d rows for training and %d for testing, of which %.1f%% have %s = 1",
        n_rows - test_size,
        test_size,
        100 * test_positives / max(test_size, 1),
        label_col,
    )
    positive_in_test, negative_in_test = run_concurrently(
        rows.sparkSession,
        lambda: _in_first_n_shuffled(
            rows.filter(is_positive), test_positives, key, seed
        ),
        lambda: _in_first_n_shuffled(
            rows.filter(~is_positive), test_size - test_positives, key, seed
        ),
    )
    return _with_split(
        rows, F.when(is_positive, positive_in_test).otherwise(negative_in_test)
    )


def get_train_rows(rows: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return rows.filter(F.col("split") == TRAIN)


def get_test_rows(rows: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return rows.filter(F.col("split") == TEST)


def split_summary(vehicles: DataFrame) -> DataFrame:
    """Return a single row with the train and test sizes and the test set's churn rate."""
    is_test = F.col("split") == TEST
    return vehicles.agg(
        F.count_if(~is_test).alias("train_vehicles"),
        F.count_if(is_test).alias("test_vehicles"),
        F.avg(F.when(is_test, F.col("churned"))).alias("test_churn_rate"),
    )


def _test_size(n_rows: int, test_share: float) -> int:
    return math.ceil(n_rows * as_fraction(test_share))


def _shuffle_order(key: Column, seed: int) -> list[Column]:
    """Return the sort keys of a seeded random order: the key's hash, then the key as tiebreaker."""
    return [uniform_hash("split", seed, key), key]


def _in_first_n_shuffled(rows: DataFrame, places: int, key: str, seed: int) -> Column:
    """Return a predicate that matches the first ``places`` rows in seeded hash order."""
    row_hash, row_key = _shuffle_order(F.col(key), seed)
    cutoff = _find_key_at_position(
        rows.select(row_hash, row_key).toDF("draw", "key"), places
    )
    cutoff_hash, cutoff_key = _shuffle_order(
        F.lit(cutoff).cast(rows.schema[key].dataType), seed
    )
    within_cutoff = (row_hash < cutoff_hash) | (
        (row_hash == cutoff_hash) & (row_key <= cutoff_key)
    )
    return cutoff_key.isNotNull() & within_cutoff


def _find_key_at_position(hashed_keys: DataFrame, position: int) -> object:
    """Return the key at a 1-based position in hash order, or None if it is out of range."""
    n_buckets, needs_refinement = 1, True
    while needs_refinement:
        n_buckets *= _CELLS
        bucket_id = F.floor(F.col("draw") * n_buckets)
        histogram = hashed_keys.groupBy(bucket_id.alias("cell")).agg(
            F.count("*").alias("size"),
            (F.min("draw") < F.max("draw")).alias("is_mixed"),
        )
        bucket = _find_group_at_position(histogram, position, "cell")
        if bucket is None:
            return None
        hashed_keys = hashed_keys.filter(bucket_id == bucket.cell)
        position = position - bucket.before
        needs_refinement = bucket.is_mixed and bucket.size > _CELLS
    key_counts = hashed_keys.groupBy("draw", "key").agg(F.count("*").alias("size"))
    return _find_group_at_position(key_counts, position, "draw", "key").key


def _find_group_at_position(
    groups: DataFrame, position: int, *order: str
) -> Row | None:
    """Return the group containing a row position, with the number of rows ``before`` that group.

    Uses a global window, so ``groups`` must be small.
    """
    offsets = groups.withColumn(
        "before", over_global_window(F.sum("size"), *order) - F.col("size")
    )
    return offsets.filter(
        (position - F.col("before")).between(1, F.col("size"))
    ).first()


def _with_split(rows: DataFrame, is_test: Column) -> DataFrame:
    return rows.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))
