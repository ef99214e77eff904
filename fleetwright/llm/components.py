"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.tasks import arrow_table, ship_library
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.scratch import materialize, release

_EDGES_SCHEMA = "node long, root long"


def connected_components(links: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Map each linked ``node`` to its component's smallest node, ``root``. Roots are omitted.

    ``links`` has two integer columns. Each iteration hash-partitions the edges into blocks,
    contracts each block to stars and merges the results: a node with several roots links them to
    the smallest, and every edge is redirected to its root's root (pointer jumping). Path lengths
    halve in each iteration, and no task ever needs all the edges of a node.
    """
    ship_library(links.sparkSession)
    edges = links.toDF("node", "root")
    num_edges = edges.count()
    while True:
        block = F.pmod(
            F.xxhash64("node", "root"),
            F.lit(math.ceil(num_edges / links_per_task) or 1),
        )
        blocks = edges.select("node", "root", block.alias("block")).groupBy("block")
        stars = materialize(
            blocks.applyInArrow(_contract_edges, _EDGES_SCHEMA).distinct()
        )
        release(edges)
        edges = materialize(_join_stars(stars))
        num_edges, num_changed = edges.agg(F.count("*"), F.count_if("moved")).first()
        if not num_changed:
            release(edges)
            return stars
        release(stars)


def _join_stars(stars: DataFrame) -> DataFrame:
    min_roots = materialize(stars.groupBy("node").agg(F.min("root").alias("lowest")))
    joined = join_lookup(
        join_lookup(stars, min_roots, ["node"]),
        min_roots.toDF("root", "above"),
        ["root"],
    )
    is_min_root = F.col("root") == F.col("lowest")
    return joined.select(
        F.when(is_min_root, F.col("node")).otherwise(F.col("lowest")).alias("node"),
        F.coalesce("above", "root").alias("root"),
        (~is_min_root | F.isnotnull("above")).alias("moved"),
    )


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Contract one block of edges to stars using union-find."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for endpoints in zip(edges["node"].to_pylist(), edges["root"].to_pylist()):
        low, high = sorted(map(find_root, endpoints))
        if low != high:
            parent[high] = low
    return arrow_table(
        _EDGES_SCHEMA, [(node, find_root(node)) for node in list(parent)]
    )
