"""Tests for scoring decision trees stored as flat arrays."""

import numpy as np

from fleetwright.models import trees


def test_rows_with_identical_split_outcomes_share_one_traversal(monkeypatch):
    original_walk, row_counts = trees._walk, []

    def walk_and_count(flat_trees, split_outcomes):
        row_counts.append(split_outcomes.shape[1])
        return original_walk(flat_trees, split_outcomes)

    monkeypatch.setattr(trees, "_walk", walk_and_count)
    stump = trees._FlattenedTrees(
        roots=np.array([0]),
        child=np.array([1, 1, 2]),
        question=np.array([1, 0, 0]),
        value=np.array([0.5, 0.25, 0.75]),
        column=np.array([0, 0]),
        low=np.array([np.inf, 2.0]),
        high=np.array([np.inf, np.inf]),
    )
    scores = trees._score_block(stump, np.array([[3.0, 1.0, 2.0, np.inf, -np.inf]]))
    assert scores.tolist() == [0.75, 0.25, 0.25, 0.75, 0.25] and row_counts == [2]


def test_permuted_row_traversal_starts_where_it_diverges_from_original_path(
    monkeypatch,
):
    original_descend, start_nodes = trees._descend, []

    def descend_and_record(child, offsets, split_outcomes, nodes, rows):
        start_nodes.extend(nodes.tolist())
        return original_descend(child, offsets, split_outcomes, nodes, rows)

    monkeypatch.setattr(trees, "_descend", descend_and_record)
    two_split_tree = trees._FlattenedTrees(
        roots=np.array([0]),
        child=np.array([1, 1, 3, 3, 4]),
        question=np.array([1, 0, 2, 0, 0]),
        value=np.array([0, 0.25, 0, 0.5, 0.75]),
        column=np.array([0, 0, 0]),
        low=np.array([np.inf, 2.0, 4.0]),
        high=np.full(3, np.inf),
    )
    row_and_donors = np.array([[[5.0, 0.0], [1.0, 9.0], [3.0, 9.0], [6.0, 9.0]]])
    scores = trees._score_swaps(two_split_tree, row_and_donors)
    assert scores.tolist() == [
        [0.75, 0.25, 0.75, 0.5, 0.75, 0.75, 0.75]
    ] and start_nodes == [1, 3]
    assert trees._score_swaps(two_split_tree, row_and_donors[:, :1]).tolist() == [
        [0.75]
    ]
