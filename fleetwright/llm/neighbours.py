"""Nearest neighbours by inner product, as a block matrix join over int8-quantised vectors.

Queries and candidates are hashed into blocks of bounded size, and each pair of blocks is one tile.
Each tile multiplies the vectors' int8 codes and bounds the error of each product using the norms
of the quantisation residuals. Only pairs whose upper bound reaches the query's k-th best lower
bound are rescored from the original vectors. The per-tile top-k results are then merged with
heaps. The bounds are rigorous, so pruning never drops a true neighbour.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.columns import column
from fleetwright.llm.tasks import (
    arrow_table,
    assign_block,
    repartition_by_block,
    ship_library,
)
from fleetwright.plans.scratch import materialize

_CODE_LIMIT = 127
_MAX_PRODUCTS_PER_BATCH = 2**20
_QUERIES_PER_MERGE = 2048
# Relative tolerance added to the error bounds to cover double-precision rounding.
_ROUNDING_TOLERANCE = 1e-9

_TILE_TOP_K_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 2**20,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the inner product of the original vectors in double precision. Ranks start at 1,
    and ties go to the smaller id. A query is never matched with a candidate that has the same id
    or a different dimension, and gets all eligible candidates if there are fewer than ``k``.

    Rows are dropped if their integer id is null, or their vector is null, empty, all zeros, or
    contains a null or non-finite value. Duplicate ids are resolved by keeping the greatest vector.
    A block holds about ``block_values`` vector elements, which bounds task memory without
    affecting the result.
    """
    spark = candidates.sparkSession
    ship_library(spark)
    parallelism = spark.sparkContext.defaultParallelism
    queries, n_queries, n_query_values = _select_valid_vectors(
        queries, id_column, vector_column
    )
    candidates, _, n_candidate_values = _select_valid_vectors(
        candidates, id_column, vector_column
    )
    n_row_blocks = math.ceil(n_query_values / block_values) or 1
    n_col_blocks = max(
        math.ceil(n_candidate_values / block_values),
        math.ceil(parallelism / n_row_blocks),
    )

    def group_by_tile(
        df: DataFrame,
        block_column: str,
        n_blocks: int,
        replica_column: str,
        n_replicas: int,
    ):
        replica_ids = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        tiled_df = df.withColumn(block_column, assign_block("id", n_blocks)).withColumn(
            replica_column, replica_ids
        )
        tiled_df = repartition_by_block(
            tiled_df, n_row_blocks * n_col_blocks, "row", "column"
        )
        return tiled_df.groupBy("row", "column", "length")

    tile_top_k_df = (
        group_by_tile(queries, "row", n_row_blocks, "column", n_col_blocks)
        .cogroup(group_by_tile(candidates, "column", n_col_blocks, "row", n_row_blocks))
        .applyInArrow(partial(_search_tile, k), _TILE_TOP_K_SCHEMA)
    )
    n_partitions = max(parallelism, math.ceil(n_queries / _QUERIES_PER_MERGE))
    return tile_top_k_df.repartition(n_partitions, "query_id").mapInArrow(
        partial(_merge, k), _NEIGHBOURS_SCHEMA
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int, int]:
    """Return the valid vectors deduplicated by id, their row count and their total element count."""
    vectors_df = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    vectors_df = materialize(
        vectors_df.filter(
            F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
        )
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", F.size("vector"))
    )
    n_vectors, n_values = vectors_df.agg(F.count("*"), F.sum("length")).first()
    return vectors_df, n_vectors, n_values or 0


class QuantisedVectors:
    """Vectors quantised to int8 with a per-vector scale, plus the norms that bound the error."""

    def __init__(self, vectors: np.ndarray):
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        scaled = vectors / max_abs * _CODE_LIMIT
        self.codes = np.rint(scaled).astype(np.int8)
        self.scales = max_abs.ravel() / _CODE_LIMIT
        self.lengths = np.linalg.norm(scaled, axis=1) * self.scales
        residual_norms = np.linalg.norm(scaled - self.codes, axis=1) * self.scales
        self.errors = residual_norms + _ROUNDING_TOLERANCE * self.lengths
        # BLAS only multiplies floats. Integers are exact up to 2**24 in float32, 2**53 in float64.
        fits_float32 = vectors.shape[1] * _CODE_LIMIT**2 <= 2**24
        self._factors = self.codes.astype(np.float32 if fits_float32 else np.float64)

    def product_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return Cauchy-Schwarz lower and upper bounds on all pairwise inner products."""
        estimate = (
            (self._factors @ other._factors.T) * other.scales * self.scales[:, None]
        )
        norms = np.column_stack([self.lengths, self.errors])
        error = norms @ np.stack([other.errors, other.lengths + other.errors])
        return estimate - error, estimate + error


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of the ``limit`` smallest ids per distinct vector, as those win ties."""
    vector_bytes = vectors.view(np.dtype((np.void, vectors.strides[0]))).ravel()
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    return order[
        np.arange(len(ids)) - np.searchsorted(group_ids[order], group_ids[order])
        < limit
    ]


def _search_tile(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    results = (
        list(_top_k_in_tile(k, queries, candidates))
        if len(queries) and len(candidates)
        else []
    )
    return arrow_table(_TILE_TOP_K_SCHEMA, results)


def _top_k_in_tile(k: int, queries: pa.Table, candidates: pa.Table) -> Iterator[tuple]:
    ids, vectors = _to_matrix(candidates)
    # Keep k + 1 candidates throughout, since one of them may be the query itself.
    retained_indices = _limit_duplicate_vectors(ids, vectors, k + 1)
    ids = ids[retained_indices]
    vectors = vectors[retained_indices]
    quantised = QuantisedVectors(vectors)
    threshold_index = max(len(ids) - k - 1, 0)
    batch_size = math.ceil(_MAX_PRODUCTS_PER_BATCH / len(ids))
    for start in range(0, len(queries), batch_size):
        query_ids, query_vectors = _to_matrix(queries.slice(start, batch_size))
        lower, upper = QuantisedVectors(query_vectors).product_bounds(quantised)
        needs_rescoring = (
            upper >= np.partition(lower, threshold_index, axis=1)[:, [threshold_index]]
        )
        for query_id, query, mask in zip(
            query_ids.tolist(), query_vectors, needs_rescoring
        ):
            indices = np.flatnonzero(mask)
            indices = indices[ids[indices] != query_id]
            # Sum sequentially so that identical vectors get identical scores in every tile.
            scores = np.cumsum(vectors[indices] * query, axis=1)[:, -1]
            top_k = np.lexsort((ids[indices], -scores))[:k]
            yield query_id, ids[indices[top_k]], scores[top_k]


def _merge(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the per-tile results into a ranked top ``k``, using one min-heap per query."""
    heaps: dict[int, list[tuple[float, int]]] = defaultdict(list)
    for batch in batches:
        for query_id, ids, scores in zip(*batch.to_pydict().values()):
            heap = heaps[query_id]
            for vec_id, score in zip(ids, scores):
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec_id))
                elif (score, -vec_id) > heap[0]:
                    heapq.heapreplace(heap, (score, -vec_id))
                else:
                    break
    ranked_rows = [
        (query_id, rank, -negated_id, score)
        for query_id, heap in heaps.items()
        for rank, (score, negated_id) in enumerate(sorted(heap, reverse=True), start=1)
    ]
    yield from arrow_table(_NEIGHBOURS_SCHEMA, ranked_rows).to_batches()
