"""Test that quantised nearest-neighbour search exactly matches brute-force search."""

import math

import numpy as np
from pyspark.sql import functions as F

from fleetwright.llm import queries, queries_sql
from fleetwright.llm.neighbours import QuantisedVectors, nearest_neighbours
from tests.llm.support import run_sql
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<float>"


def test_nearest_neighbours_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries_sql.NEAREST_NEIGHBOURS_SQL, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(queries.nearest_neighbours(spark, data_dir), expected)


def test_matches_brute_force_across_blocks_with_skewed_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_t(2, (900, 12)) * rng.lognormal(0, 1, (900, 1))
    vectors[::3] = 50 * vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    actual_df = nearest_neighbours(
        df.filter("vec_id % 2 = 0"), df, k=5, block_values=2000
    )

    expected = []
    for query_id in range(0, 900, 2):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [i for i in np.argsort(-scores, kind="stable") if i != query_id][:5]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_k, start=1)
        ]
    assert collect_sorted_rows(actual_df) == expected


def test_dot_product_bounds_hold_and_prune_most_pairs():
    vectors = np.random.default_rng(1).normal(size=(2000, 64))
    lower, upper = QuantisedVectors(vectors[:50]).product_bounds(
        QuantisedVectors(vectors)
    )
    exact = vectors[:50] @ vectors.T
    assert (lower <= exact).all() and (exact <= upper).all()
    assert (upper >= np.sort(lower, axis=1)[:, [-20]]).mean() < 0.02


def test_handles_invalid_vectors_duplicates_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [-2.0, 5.0]),
        (4, [1.0] * 5000),
    ]
    rows += [(None, [1.0, 1.0]), *enumerate(invalid_vectors, start=10)]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"id": F.lit(0), "score": F.lit(0)}
    )
    assert collect_sorted_rows(nearest_neighbours(df.filter("vec_id != 3"), df)) == [
        (1, 1, 2, -2.0),
        (1, 2, 3, -2.0),
        (2, 1, 3, 9.0),
        (2, 2, 1, -2.0),
    ]


def test_handles_empty_inputs(spark):
    single_row_df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    empty_df = spark.createDataFrame([], SCHEMA)
    assert (
        nearest_neighbours(single_row_df, empty_df).count()
        == nearest_neighbours(empty_df, single_row_df).count()
        == 0
    )
