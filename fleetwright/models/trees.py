"""Vectorised inference for fitted MLlib tree ensembles.

MLlib serialises all node objects into every task and traverses them row by row. A forest of deep
trees has hundreds of thousands of nodes. Here they are broadcast once, as a few arrays, and each
task scores a whole block of rows against a few trees at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.sources import filesystem

# Rows and trees per block, sized to fit in the CPU cache.
_BLOCK_ROWS, _BLOCK_TREES = 1500, 8

# Block sizes for swap scoring, where each row expands to about a hundred variants.
_SWAP_BLOCK_ROWS, _SWAP_BLOCK_TREES = 64, 20

# Tree levels to descend before filtering out the rows that have reached a leaf.
_LEVELS_PER_PASS = 6

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _FlattenedTrees(NamedTuple):
    """Node arrays, indexed so that siblings are adjacent, and their distinct split conditions.

    ``question`` holds each node's split ID. A split tests ``low < x <= high`` on one input column.
    A row moves to ``child`` if the test is false, and to ``child + 1`` if it is true. A leaf is its
    own child and uses split 0, which is always false.
    """

    roots: np.ndarray
    child: np.ndarray
    question: np.ndarray
    value: np.ndarray
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray


def read_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved MLlib ensemble as one row per node."""
    return spark.read.parquet(filesystem.join(path, "data")).select(
        "treeID", "nodeData.*"
    )


def broadcast_trees(
    nodes: DataFrame, leaf_value: Column, n_numeric: int, n_levels: Sequence[int]
) -> Broadcast:
    """Flatten and broadcast trees fitted on numeric features followed by one-hot features."""
    table = nodes.select(
        "treeID",
        "id",
        "leftChild",
        "rightChild",
        "split.featureIndex",
        F.get("split.leftCategoriesOrThreshold", 0).alias("cut"),
        leaf_value.alias("value"),
    ).toArrow()
    table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_id, left, right, feature, threshold, value = (
        col.to_numpy() for col in table.columns
    )
    internal = np.flatnonzero(left >= 0)
    roots = np.flatnonzero(node_id == 0)
    feature = feature[internal]
    threshold = threshold[internal]

    column_offsets = np.cumsum([0, *[1] * n_numeric, *n_levels])
    column = np.searchsorted(column_offsets, feature, side="right") - 1
    is_one_hot = column >= n_numeric
    level = feature - column_offsets[column]
    splits = [
        column,
        np.where(is_one_hot, level - 1, threshold),
        np.where(is_one_hot, level, np.inf),
    ]
    split_ids, unique_splits = pd.MultiIndex.from_arrays(splits).factorize()

    children = (
        np.column_stack([left[internal], right[internal]])
        + (internal - node_id[internal])[:, None]
    )
    # For a one-hot feature, the threshold is the value (0 or 1) that goes to the left child.
    children = np.where(
        (is_one_hot & (threshold == 1))[:, None], children[:, ::-1], children
    )
    order = np.append(roots, children)
    child = np.argsort(order)
    node_split = np.zeros(len(order), np.int64)
    child[internal], node_split[internal] = (
        len(roots) + 2 * np.arange(len(internal)),
        split_ids + 1,
    )

    column, low, high = np.array([(0, np.inf, np.inf), *unique_splits]).T
    node_arrays = (child[order], node_split[order], value[order])
    flat_trees = (np.arange(len(roots)), *node_arrays, column.astype(int), low, high)
    return nodes.sparkSession.sparkContext.broadcast(flat_trees)


def leaf_sum(trees: Broadcast, features: Sequence[Column]) -> Column:
    """Sum a row's leaf values over all trees, given its numeric features, then category indices.

    An unseen category index matches no level. Null and NaN features raise an error.
    """

    def sum_leaves(*columns: pd.Series) -> pd.Series:
        values = _fill_missing(np.array([column.to_numpy(float) for column in columns]))
        blocks = np.split(
            values, range(_BLOCK_ROWS, values.shape[1], _BLOCK_ROWS), axis=1
        )
        flat_trees = _FlattenedTrees(*trees.value)
        return pd.Series(
            np.concatenate([_score_block(flat_trees, block) for block in blocks])
        )

    # Mark as nondeterministic, or Spark would inline the UDF into downstream filters and score twice.
    return F.pandas_udf(sum_leaves, "double").asNondeterministic()(*features)


def swapped_leaf_sums(trees: Broadcast, features: Column, n_columns: int) -> Column:
    """Return the :func:`leaf_sum` of a row, followed by that of one variant per donor and column.

    Each variant replaces a single column with the donor row's value. ``features`` is one array:
    the row's ``n_columns`` values, followed by those of each donor.
    """

    def sum_leaves(arrays: pd.Series) -> pd.Series:
        values = _fill_missing(np.array(arrays.tolist(), float)).reshape(
            len(arrays), -1, n_columns
        )
        blocks = np.split(
            values, range(_SWAP_BLOCK_ROWS, len(values), _SWAP_BLOCK_ROWS)
        )
        flat_trees = _FlattenedTrees(*trees.value)
        return pd.Series(
            [sums for block in blocks for sums in _score_swaps(flat_trees, block)]
        )

    return F.pandas_udf(sum_leaves, "array<double>").asNondeterministic()(features)


def _fill_missing(values: np.ndarray) -> np.ndarray:
    if np.isnan(values).any():
        raise ValueError("the inputs of a tree model must not be null or NaN")
    return values


def _evaluate_splits(trees: _FlattenedTrees, values: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of split outcomes with shape ``(n_splits, n_rows)``."""
    outcomes = np.zeros((len(trees.column), values.shape[1]), bool)
    for column, x in enumerate(values):
        mask = trees.column == column
        outcomes[mask] = (x > trees.low[mask, None]) & (x <= trees.high[mask, None])
    return outcomes


def _score_block(trees: _FlattenedTrees, values: np.ndarray) -> np.ndarray:
    """Score a block, deduplicating rows by split outcomes, which permuted variants often share."""
    outcomes = _evaluate_splits(trees, values)
    packed = np.packbits(np.ascontiguousarray(outcomes.T), axis=1)
    patterns = packed.view(f"V{packed.shape[1]}").ravel()
    _, unique_idx, inverse_idx = np.unique(
        patterns, return_index=True, return_inverse=True
    )
    return _walk(trees, outcomes.take(unique_idx, axis=1))[inverse_idx]


def _walk(trees: _FlattenedTrees, answers: np.ndarray) -> np.ndarray:
    n_rows = answers.shape[1]
    answers = answers.ravel()
    offsets = trees.question * n_rows
    total = np.zeros(n_rows)
    for roots in np.split(
        trees.roots, range(_BLOCK_TREES, len(trees.roots), _BLOCK_TREES)
    ):
        rows = np.tile(np.arange(n_rows), len(roots))
        leaves = _descend(trees.child, offsets, answers, roots.repeat(n_rows), rows)
        # Accumulate tree by tree so that the floating-point sum does not depend on the block size.
        for leaf_values in trees.value.take(leaves).reshape(len(roots), n_rows):
            total += leaf_values
    return total


def _descend(
    child: np.ndarray,
    lines: np.ndarray,
    answers: np.ndarray,
    nodes: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Return the leaf that each row reaches from its starting node.

    ``lines`` holds each node's offset into ``answers``, the flattened matrix of split outcomes.
    """
    for _ in range(_LEVELS_PER_PASS):
        # All indices are in range, and mode="wrap" is faster than bounds checking.
        indices = lines.take(nodes, mode="wrap")
        indices += rows
        nodes = child.take(nodes, mode="wrap")
        nodes += answers.take(indices, mode="wrap")
    active = np.flatnonzero(lines.take(nodes, mode="wrap") > 0)
    if len(active):
        nodes[active] = _descend(
            child, lines, answers, nodes.take(active), rows.take(active)
        )
    return nodes


def _score_swaps(trees: _FlattenedTrees, values: np.ndarray) -> np.ndarray:
    """Score each row and its variants, reusing the row's leaf where their decision paths match.

    A variant is traversed only if its donor value flips a split on the row's path, and only from
    that split. Variants are indexed by column, row and donor.
    """
    n_rows, n_donors, n_columns = values[:, 1:].shape
    n_splits = len(trees.column)
    n_variants = n_columns * n_rows * n_donors
    outcomes = _evaluate_splits(trees, values.reshape(-1, n_columns).T).reshape(
        n_splits, n_rows, -1
    )
    base_outcomes = outcomes[:, :, 0].copy()
    donor_outcomes = outcomes[:, :, 1:]
    differs = (donor_outcomes != base_outcomes[:, :, None]).reshape(
        base_outcomes.size, n_donors
    )
    variant_outcomes = base_outcomes.repeat(n_donors, axis=1)[:, None].repeat(
        n_columns, axis=1
    )
    variant_outcomes[np.arange(n_splits), trees.column] = donor_outcomes.reshape(
        n_splits, -1
    )
    variant_outcomes = variant_outcomes.ravel()
    offsets = trees.question * n_variants

    base_sums = np.zeros(n_rows)
    variant_sums = np.zeros(n_variants)
    sentinel = len(trees.child)
    for block_start in range(0, len(trees.roots), _SWAP_BLOCK_TREES):
        roots = trees.roots[block_start : block_start + _SWAP_BLOCK_TREES]
        leaves, (tree, row, split_ids, siblings) = _trace_decision_paths(
            trees, base_outcomes, roots
        )
        divergences = np.flatnonzero(differs.take(split_ids * n_rows + row, axis=0))
        step = divergences // n_donors
        donor = divergences - step * n_donors
        variant_idx = (
            tree * n_variants + (trees.column.take(split_ids) * n_rows + row) * n_donors
        )
        # Node indices increase along a path, so the minimum is where the variant first diverges.
        starts = np.full(len(roots) * n_variants, sentinel)
        np.minimum.at(starts, variant_idx.take(step) + donor, siblings.take(step))
        diverged = np.flatnonzero(starts < sentinel)
        new_leaves = _descend(
            trees.child,
            offsets,
            variant_outcomes,
            starts.take(diverged),
            diverged % n_variants,
        )

        base_values = trees.value.take(leaves).reshape(len(roots), n_rows)
        variant_values = np.tile(base_values.repeat(n_donors, axis=1), n_columns)
        variant_values.put(diverged, trees.value.take(new_leaves))
        for tree_base_values, tree_variant_values in zip(base_values, variant_values):
            base_sums += tree_base_values
            variant_sums += tree_variant_values
    return np.column_stack(
        [base_sums, variant_sums.reshape(n_columns, -1).T.reshape(n_rows, -1)]
    )


def _trace_decision_paths(
    trees: _FlattenedTrees, answers: np.ndarray, roots: np.ndarray
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Return each row's leaf per tree, and every step's tree, row, split ID and child not taken."""
    n_rows = answers.shape[1]
    leaves, steps = roots.repeat(n_rows), []
    active = np.arange(len(leaves))
    tree, row = np.divmod(active, n_rows)
    while len(active):
        nodes = leaves.take(active)
        split_ids = trees.question.take(nodes)
        child = trees.child.take(nodes)
        outcome = answers.take(split_ids * n_rows + row.take(active))
        leaves[active] = child + outcome
        steps.append((active, split_ids, child + ~outcome))
        active = active[split_ids > 0]
    path_idx, split_ids, siblings = map(np.concatenate, zip(*steps))
    return leaves, (tree.take(path_idx), row.take(path_idx), split_ids, siblings)
