"""Deterministic sampling by seeded key hash, independent of file layout and task retries."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform_hash(namespace: str, seed: int, *keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1). Different namespaces give independent values."""
    hashed = F.xxhash64(F.lit(f"{namespace}:{seed}"), *keys)
    return F.shiftrightunsigned(hashed, 11) / float(2**53)


def derive_seed(seed: int, fit_index: int) -> int:
    """Derive a per-fit seed. Consecutive seeds would overlap, as MLlib adds the partition index."""
    return random.Random(f"{seed}:{fit_index}").getrandbits(62)


def sample_approx(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample roughly ``size`` rows, or all rows if there are fewer. ``key`` must be unique."""
    return df.filter(uniform_hash("sample", seed, key) < size / max(df.count(), 1))


def sample_exact(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer. ``key`` must be unique."""
    # Pre-filter with a generous oversample so that each task need not send a full top-N.
    candidates = sample_approx(df, key, 2 * size + 100, seed)
    return candidates.orderBy(uniform_hash("sample", seed, key), key).limit(size)
