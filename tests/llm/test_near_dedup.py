"""Test near-duplicate clustering against a brute-force pairwise TF-IDF comparison."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from fleetwright.llm import bucket_links, queries, tasks, weighted_minhash
from fleetwright.llm.components import connected_components
from fleetwright.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    read_sample_table,
    words,
)
from tests.support import make_df, collect_sorted_rows


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def reference_duplicate_clusters(texts):
    first_index = {text: texts.index(text) for text in texts}
    counts, postings = {}, defaultdict(list)
    for text, node in first_index.items():
        tokens = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.lower())
        starts = range(max(len(tokens) - 4, bool(tokens)))
        counts[node] = Counter(tuple(tokens[i : i + 5]) for i in starts)
        for shingle in counts[node]:
            postings[shingle].append(node)
    doc_weights = {
        node: 1 / median([len(postings[key]) for key in tf.elements()] or [1])
        for node, tf in counts.items()
    }
    total_doc_weight = sum(doc_weights.values())
    idf = {
        key: 1
        + math.log((1 + total_doc_weight) / (1 + sum(map(doc_weights.get, nodes))))
        for key, nodes in postings.items()
    }
    norms = {
        node: sum(idf[key] * n for key, n in tf.items()) for node, tf in counts.items()
    }
    overlaps = Counter()
    for key, nodes in postings.items():
        for left, right in combinations(nodes, 2):
            overlaps[left, right] += idf[key] * min(
                counts[left][key], counts[right][key]
            )
    edges = [
        (a, b) for (a, b), w in overlaps.items() if w >= 0.8 * (norms[a] + norms[b] - w)
    ]
    roots = reference_connected_components(counts, edges)
    return [roots[first_index[text]] for text in texts]


def generate_near_duplicates(count, seed):
    """Yield variants of one text from a small set of edits, so many pairs are near the threshold."""
    rng, base = random.Random(seed), words(150, seed)
    for _ in range(count):
        edit_positions = set(rng.sample(range(5, 150, 10), rng.randint(1, 5)))
        yield " ".join(
            "other" if i in edit_positions else word for i, word in enumerate(base)
        )


def test_near_dedup_query_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *collect_by_id(read_sample_table(data_dir, "documents"), "doc_id", "text")
    )
    expected = [ids[i] for i in reference_duplicate_clusters(texts)]
    assert len(set(expected)) < len(set(texts))
    assert collect_by_id(queries.near_dedup(spark, data_dir), "class_id") == expected


def test_skewed_buckets_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(bucket_links, "_PIVOT_GROWTH", 4)
    texts = [
        *generate_near_duplicates(150, 1),
        *generate_near_duplicates(30, 2),
        *(random_text(40, seed) for seed in range(10, 60)),
    ]
    texts += texts[:20]
    expected = reference_duplicate_clusters(texts)
    assert len(set(expected)) == 55
    clusters_df = near_duplicate_classes(
        make_documents_df(spark, texts), SimilarityConfig(block_bytes=10_000)
    )
    assert collect_by_id(clusters_df, "class_id") == expected


def test_clusters_are_unchanged_when_blocks_exceed_max_partitions(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_PARTITIONS", 3)
    texts = [
        *generate_near_duplicates(30, 1),
        "",
        "?!",
        *(random_text(40, seed) for seed in range(10, 20)),
    ]
    clusters_df = near_duplicate_classes(
        make_documents_df(spark, texts), SimilarityConfig(block_bytes=50)
    )
    assert collect_by_id(clusters_df, "class_id") == reference_duplicate_clusters(texts)


def test_comparison_count_is_linear_for_large_clusters_in_one_bucket(
    spark, monkeypatch
):
    compare, pair_counts = bucket_links._compare, []

    def compare_and_count(pairs_df, vectors_df):
        compared_df = compare(pairs_df, vectors_df)
        pair_counts.append(compared_df.count())
        return compared_df

    monkeypatch.setattr(bucket_links, "_compare", compare_and_count)
    base_texts = [
        f"{random_text(400, 0)} {random_text(35, seed)}" for seed in (1, 2, 3)
    ]
    texts = [f"{base_text} copy{i}" for base_text in base_texts for i in range(500)]
    clusters_df = near_duplicate_classes(make_documents_df(spark, texts))
    assert (
        collect_by_id(clusters_df, "class_id") == [0] * 500 + [500] * 500 + [1000] * 500
    )
    assert len(pair_counts) > 1 and sum(pair_counts) < 12 * len(texts)


def test_detects_near_duplicates_regardless_of_cluster_size(spark):
    def generate_cluster(size, seed):
        base = words(200, seed)
        yield " ".join(base)
        for variant in range(size - 1):
            edits = dict.fromkeys(range(10 + variant % 40, 170, 40), f"edit{variant}")
            yield " ".join(edits.get(i, word) for i, word in enumerate(base))

    texts = [
        *generate_cluster(600, 1),
        *generate_cluster(2, 2),
        *(random_text(40, seed) for seed in range(10, 410)),
    ]
    clusters_df = near_duplicate_classes(make_documents_df(spark, texts))
    assert collect_by_id(clusters_df, "class_id") == [0] * 600 + [600] * 2 + list(
        range(602, 1002)
    )


def test_shared_boilerplate_is_downweighted(spark):
    texts = [f"{random_text(100, seed)} {random_text(50, 0)}" for seed in range(1, 201)]
    clusters_df = near_duplicate_classes(
        make_documents_df(spark, [*texts, random_text(100, 1)])
    )
    assert collect_by_id(clusters_df, "class_id") == [*range(200), 0]


def test_pivot_links_to_similar_member_when_hub_is_dissimilar(spark):
    # Ranges of 100 shingles are linked if they start at most 11 apart. The last node is the hub.
    starts = [20, 60, 10, 1, 0]
    weights = np.ones(100, np.float32).tobytes()
    rows = [
        (
            node,
            np.arange(start, start + 100, dtype=np.uint64).tobytes(),
            weights,
            100.0,
            100.0,
            0,
        )
        for node, start in enumerate(starts)
    ]
    memberships_df = spark.createDataFrame(
        rows,
        "node long, shingles binary, weights binary, shared double, total double, bucket long",
    )
    assert collect_sorted_rows(
        bucket_links.link_buckets(memberships_df, memberships_df, 0.8, 1)
    ) == [(2, 0), (3, 0), (4, 0)]


def make_bucket_memberships(spark, vectors, buckets):
    """Build one row per (node, bucket) from each node's shingle weights and bucket list."""
    rows = []
    for node, (vector, node_buckets) in enumerate(zip(vectors, buckets)):
        shingles, weights = zip(*sorted(vector.items()))
        packed = (
            np.array(shingles, np.uint64).tobytes(),
            np.array(weights, np.float32).tobytes(),
        )
        rows += [
            (node, *packed, float(sum(weights)), float(sum(weights)), bucket)
            for bucket in node_buckets
        ]
    return spark.createDataFrame(
        rows,
        "node long, shingles binary, weights binary, shared double, total double, bucket long",
    )


def test_pivots_just_below_hub_threshold_are_not_paired_with_every_member(
    spark, monkeypatch
):
    compare, pair_counts = bucket_links._compare, []

    def count_and_compare(pairs_df, vectors_df):
        pair_counts.append(pairs_df.count())
        return compare(pairs_df, vectors_df)

    def make_shingles(start):
        return set(range(start, start + 5))

    monkeypatch.setattr(bucket_links, "_compare", count_and_compare)
    # Linking requires 178 of 200 shared shingles. Near misses share 176 with the hub (last node).
    hub = set(range(200))
    near_misses = [{*range(24, 219), *make_shingles(5000 + 5 * i)} for i in range(60)]
    members = [
        hub - make_shingles(100 + i % 90) | make_shingles(1000 + 5 * i)
        for i in range(200)
    ]
    shingle_sets = [
        *near_misses,
        *members,
        hub - make_shingles(0) | make_shingles(5000),
        hub,
    ]
    memberships_df = make_bucket_memberships(
        spark,
        [dict.fromkeys(shingles, 1) for shingles in shingle_sets],
        [[0, 1]] * 60 + [[0]] * 202,
    )
    roots_df = bucket_links.link_buckets(
        memberships_df, memberships_df.filter("bucket = 0"), 0.8, 1
    )
    assert collect_sorted_rows(roots_df) == [
        (node, 0) for node in range(1, len(shingle_sets))
    ]
    assert sum(pair_counts) < 3 * len(shingle_sets)


def test_edit_search_across_blocks_links_exactly_the_similar_pivots(spark, monkeypatch):
    monkeypatch.setattr(bucket_links, "_BLOCK_ENTRIES", 60)
    tasks.ship_library(spark)
    rng = random.Random(4)
    base = {shingle: rng.randint(1, 4) for shingle in range(1, 41)}
    vectors = [
        base | {rng.randint(1, 50): rng.randint(0, 6) for _ in range(i // 8)}
        for i in range(120)
    ]
    vectors = [+Counter(vector) for vector in vectors]
    memberships_df = make_bucket_memberships(
        spark, vectors, [[node % 2] for node in range(120)]
    ).selectExpr("*", "total * 4 / 9 - 1e-7 AS due", "0L AS hub", "0D AS need")
    pivots_df = memberships_df.filter("node >= 80").selectExpr(
        "bucket", "node", "hub", "0D AS offer"
    )
    vectors_df = memberships_df.select("node", "shingles", "weights", "due")
    edges_df = bucket_links._links_to_members(
        pivots_df, memberships_df.filter("node < 80"), vectors_df
    )
    actual = set(collect_sorted_rows(edges_df))
    expected = {
        (member, pivot)
        for member, left in enumerate(vectors[:80])
        for pivot, right in enumerate(vectors[80:], start=80)
        if member % 2 == pivot % 2
        and 5 * (left & right).total() >= 4 * (left | right).total()
    }
    linked_pivots = {pivot for _, pivot in expected}
    assert 5 < len(linked_pivots) < 40
    assert actual <= expected and {pivot for _, pivot in actual} == linked_pivots


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = random_text(120_000, 1)
    texts = [
        None,
        "",
        "?!",
        "!?",
        "Two words",
        "two, WORDS",
        "two",
        long_text,
        f"{long_text} end",
    ]
    texts.append(long_text[:400_000] + random_text(70_000, 2))
    clusters_df = near_duplicate_classes(make_documents_df(spark, texts))
    assert collect_by_id(clusters_df, "class_id") == [0, 0, 2, 3, 4, 4, 6, 7, 7, 9]


def test_keeps_one_unmodified_row_per_cluster(spark):
    text = random_text(200, 3)
    texts = [f"{text} end", text, text, text, text, "alone", "alone"]
    extra_columns = dict.fromkeys(["keep", "node", "_place", "_id"], list("abbcdee"))
    docs_df = make_documents_df(
        spark, texts, doc_id=[4, -2, -2, None, 9, 5, 5], **extra_columns
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "keep") == [
        (-2, "b"),
        (5, "e"),
        (None, "c"),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    shingles = np.sort(rng.integers(0, 2**63, 600).astype(np.uint64))
    left, right = rng.gamma(2, size=(2, 600))
    intersection = weighted_minhash.intersection_weight(
        shingles, left, shingles[100:], right[100:]
    )
    assert intersection == pytest.approx(np.minimum(left, right)[100:].sum())
    left_signature = weighted_minhash.compute_signature(shingles, left, 4000, seed=1)
    right_signature = weighted_minhash.compute_signature(
        shingles[100:], right[100:], 4000, seed=1
    )
    similarity = intersection / (left.sum() + right[100:].sum() - intersection)
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.025
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 700),
    ]
    roots_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), links_per_task=100
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(roots_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
