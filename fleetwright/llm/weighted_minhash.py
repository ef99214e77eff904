"""Weighted MinHash and Jaccard similarity via improved consistent weighted sampling (Ioffe, 2010)."""

from __future__ import annotations

import numpy as np

_SHINGLE_BATCH_SIZE = 256
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64, a bijective hash of 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def compute_signature(
    shingles: np.ndarray, weights: np.ndarray, n_samples: int, seed: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of ``n_samples`` hashes.

    Two vectors match on each hash with probability equal to their weighted Jaccard similarity.
    Random draws are derived by hashing the shingle and sample index, so they need no lookup table
    and are identical in every task. Variable names follow Ioffe's notation.
    """
    salts = splitmix64(
        splitmix64(np.arange(n_samples, dtype=np.uint64)) ^ np.uint64(seed)
    )[:, None]
    sample_idx = np.arange(n_samples)
    min_log_a = np.full(n_samples, np.inf)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        r_bits = splitmix64(shingles[batch] ^ salts)
        c_bits = splitmix64(r_bits)
        r = _gamma(r_bits)
        c = _gamma(c_bits)
        beta = _uniform(splitmix64(c_bits))[0]
        t = np.floor(np.log(weights[batch]) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=1)
        hashes = splitmix64(
            r_bits[sample_idx, min_idx]
            + t[sample_idx, min_idx].astype(np.int64).view(np.uint64)
        )
        signature = np.where(log_a[sample_idx, min_idx] < min_log_a, hashes, signature)
        min_log_a = np.minimum(log_a[sample_idx, min_idx], min_log_a)
    return signature


def band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one int64 key per LSH band. Per-sample salts keep different bands from colliding."""
    return signature.reshape(n_bands, -1).sum(axis=1).view(np.int64)


def intersection_weight(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the minimum weight of each shared shingle. Both vectors must be sorted and non-empty."""
    indices = np.searchsorted(other_shingles, shingles).clip(
        max=len(other_shingles) - 1
    )
    return np.minimum(weights, other_weights[indices])[
        other_shingles[indices] == shingles
    ].sum(dtype=float)


def _uniform(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Derive two uniform draws in the open interval (0, 1) from each hash."""
    draws = (bits.view(np.uint32) + 0.5) / 2.0**32
    return draws[:, ::2], draws[:, 1::2]


def _gamma(bits: np.ndarray) -> np.ndarray:
    """Derive a Gamma(2, 1) draw from each hash."""
    return -np.log(np.multiply(*_uniform(bits)))
