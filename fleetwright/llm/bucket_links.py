"""Link similar texts within MinHash buckets, even if a skewed bucket holds a third of the corpus.

Two texts reach a weighted Jaccard similarity of t if their intersection weight is at least
t / (1 + t) of their combined total weight. The ``due`` column holds each text's contribution to
this required overlap: t / (1 + t) of its own total.

1. Compare each bucket's members with its representative. This resolves nearly all buckets.
2. Where several clusters remain, sample a growing number of pivots from outside the largest. Each
   pivot is compared with every other cluster's representative (its hub), then removed from the
   bucket.
3. A pivot's overlap with a member is bounded by its overlap with the hub plus the member's weight
   outside the hub. Prune the cluster if this bound is below the required overlap for every member.
4. Otherwise, encode pivots and members as edits: per-shingle weight differences from the hub. A
   pair is linked if the weight of its shared edits reaches the sum of its two ``gap`` values. Each
   task indexes a block of members by edit and probes it with a block of pivots. One link per pivot
   and block is enough.

The bounds are exact, so no link within a bucket is lost. For large clusters pruned in step 3, the
cost is linear in their combined size. Step 4 does not produce a row per pair, but it does cross
join each hub's pivot blocks with its member blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fleetwright.llm.components import connected_components
from fleetwright.llm.shingle_weights import unpacked
from fleetwright.llm.tasks import arrow_table
from fleetwright.llm.weighted_minhash import intersection_weight
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.sampling import uniform_hash
from fleetwright.plans.scratch import materialize, release

_PIVOT_GROWTH = 64
_PAIR_COLUMNS = ["node", "other_node"]
_COMPARISON_SCHEMA = "node long, other_node long, common double, is_link boolean"
_EDITS_SCHEMA = (
    "node long, other_node long, is_pivot boolean, buckets array<long>, "
    "gap double, edit array<long>, weight array<double>"
)
_LINKS_SCHEMA = "node long, other_node long"

# Target number of edits and bucket ids per member or pivot block (a few megabytes).
_BLOCK_ENTRIES = 250_000


def link_buckets(
    memberships: DataFrame, vectors: DataFrame, threshold: float, seed: int
) -> DataFrame:
    """Return the cluster ``root`` of each ``node`` that verified pairs connect to a smaller node.

    ``memberships`` has one row per ``bucket`` and ``node``, with the node's ``shared`` and ``total``
    weight. ``vectors`` is the materialized output of :func:`.shingle_weights.shared_vectors`.
    """
    required_overlap = (F.col("total") * (threshold / (1 + threshold))).alias("due")
    memberships = memberships.select("bucket", "node", "shared", required_overlap)
    vectors = vectors.select("node", "shingles", "weights", required_overlap)
    roots = connected_components(_links_to_centres(memberships, vectors))

    pivots_per_bucket = _PIVOT_GROWTH
    while not (unresolved := _find_unresolved_buckets(memberships, roots)).isEmpty():
        is_sampled = uniform_hash("pivot", seed, "node") * F.col("outsiders") < float(
            pivots_per_bucket
        )
        is_pivot = (F.col("root") != F.col("largest")) & is_sampled
        unresolved_vectors = materialize(
            join_lookup(vectors, unresolved.select("node").distinct(), ["node"], "semi")
        )
        links = _links_to_pivots(
            unresolved, unresolved.filter(is_pivot), unresolved_vectors
        )
        release(unresolved_vectors)
        if not links.isEmpty():
            roots = connected_components(roots.union(links))
        memberships = unresolved.filter(
            ~is_pivot & (F.col("outsiders") > pivots_per_bucket)
        )
        if memberships.isEmpty():
            break
        pivots_per_bucket *= _PIVOT_GROWTH
    return roots


def _select_representative() -> Column:
    """Select the group member with the largest fraction of its weight shared with other texts."""
    return F.max(F.struct(F.col("shared") / F.col("due"), "node", "shared", "due"))


def _links_to_centres(memberships: DataFrame, vectors: DataFrame) -> DataFrame:
    centres = (
        memberships.groupBy("bucket")
        .agg(_select_representative().alias("centre"), F.count("*").alias("size"))
        .filter("size > 1")
        .select("bucket", "centre.node", "centre.shared", "centre.due")
    )
    singleton_root = {"root": F.col("node")}
    candidate_pairs = _generate_candidate_pairs(
        memberships.withColumns(singleton_root), centres.withColumns(singleton_root)
    )
    return _compare(candidate_pairs, vectors).filter("is_link").select(_PAIR_COLUMNS)


def _find_unresolved_buckets(memberships: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the rows of buckets that span multiple clusters.

    ``largest`` is the largest cluster's root, and ``outsiders`` counts the members outside it.
    """
    memberships = join_lookup(
        memberships.select("bucket", "node", "shared", "due"), roots, ["node"]
    )
    memberships = memberships.withColumn("root", F.coalesce("root", "node"))
    unresolved_buckets = (
        memberships.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root")).root.alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    return materialize(
        join_lookup(memberships, unresolved_buckets, ["bucket"], "inner")
    )


def _links_to_pivots(
    memberships: DataFrame, pivots: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Link each pivot to every cluster that has a similar text in one of the pivot's buckets."""
    members = _assign_hubs(memberships, vectors)
    clusters = members.groupBy("bucket", "root", F.col("hub").alias("node")).agg(
        F.max("shared").alias("shared"),
        F.min("due").alias("due"),
        F.min("need").alias("need"),
    )
    candidate_pairs = _generate_candidate_pairs(pivots, clusters)
    hub_scores = _compare(candidate_pairs, vectors)

    overlap_surplus = F.col("common") - F.col("due")
    near_misses = materialize(
        candidate_pairs.join(hub_scores, _PAIR_COLUMNS)
        .filter(~F.col("is_link") & (overlap_surplus >= F.col("other_need")))
        .select(
            "bucket",
            "node",
            F.col("other_node").alias("hub"),
            overlap_surplus.alias("offer"),
        )
    )
    links = hub_scores.filter("is_link").select(_PAIR_COLUMNS)
    if not near_misses.isEmpty():
        links = links.union(_links_to_members(near_misses, members, vectors))
    release(members, near_misses)
    return links


def _links_to_members(
    pivots: DataFrame, members: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Link each pivot that nearly matched a ``hub`` to a similar member of its cluster, if any."""
    max_surplus = pivots.groupBy("bucket", "hub").agg(F.max("offer").alias("offer"))
    candidates = join_lookup(members, max_surplus, ["bucket", "hub"], "inner").filter(
        "offer >= need"
    )
    hub_pairs = (
        pivots.withColumn("is_pivot", F.lit(True))
        .union(candidates.select(*pivots.columns, F.lit(False)))
        .groupBy("node", F.col("hub").alias("other_node"), "is_pivot")
        .agg(F.collect_set("bucket").alias("buckets"))
    )
    hub_edits = materialize(
        _join_vectors(hub_pairs, vectors).mapInArrow(_compute_hub_edits, _EDITS_SCHEMA)
    )
    links = materialize(
        _group_into_tiles(hub_edits).applyInArrow(_search_tile, _LINKS_SCHEMA)
    )
    release(hub_edits)
    return links


def _group_into_tiles(hub_edits: DataFrame) -> GroupedData:
    """Group rows into one tile per hub (``other_node``), pivot block and member block."""
    is_pivot = F.col("is_pivot")
    num_entries = F.size("edit") + F.size("buckets")
    block_counts = hub_edits.groupBy("other_node").agg(
        F.ceil(F.sum(F.when(is_pivot, num_entries)) / _BLOCK_ENTRIES).alias(
            "pivot_blocks"
        ),
        F.ceil(F.sum(F.when(~is_pivot, num_entries)) / _BLOCK_ENTRIES).alias(
            "member_blocks"
        ),
    )
    tiled = join_lookup(hub_edits, block_counts.dropna(), ["other_node"], "inner")
    for side, is_this_side in (("pivot", is_pivot), ("member", ~is_pivot)):
        num_blocks = F.col(f"{side}_blocks")
        hashed_block = F.array(F.pmod(F.xxhash64("node"), num_blocks))
        all_blocks = F.sequence(F.lit(0), num_blocks - 1)
        tiled = tiled.withColumn(
            f"{side}_block",
            F.explode(F.when(is_this_side, hashed_block).otherwise(all_blocks)),
        )
    return tiled.groupBy("other_node", "pivot_block", "member_block")


def _assign_hubs(memberships: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add each member's ``hub`` and ``need``, the required overlap that must come from the hub."""
    hubs = memberships.groupBy("root").agg(
        _select_representative().node.alias("other_node")
    )
    hub_scores = _compare(join_lookup(memberships, hubs, ["root"]), vectors)
    required_hub_overlap = F.col("due") - (F.col("shared") - F.col("common"))
    members = materialize(
        join_lookup(memberships, hub_scores, ["node"])
        .withColumns({"hub": F.col("other_node"), "need": required_hub_overlap})
        .select("bucket", "node", "root", "shared", "due", "hub", "need")
    )
    release(hub_scores)
    return members


def _generate_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``bucket``, keeping cross-cluster pairs whose weights could reach the threshold.

    The remaining columns of ``right`` are prefixed with ``other_``.
    """
    renamed = {name: f"other_{name}" for name in right.columns if name != "bucket"}
    return (
        join_lookup(left, right.withColumnsRenamed(renamed), ["bucket"], "inner")
        .filter(F.col("root") != F.col("other_root"))
        .filter(F.least("shared", "other_shared") >= F.col("due") + F.col("other_due"))
    )


def _compare(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the intersection weight (``common``) and ``is_link`` flag of each distinct pair."""
    with_vectors = _join_vectors(pairs.select(_PAIR_COLUMNS).distinct(), vectors)
    return materialize(with_vectors.mapInArrow(_score_pairs, _COMPARISON_SCHEMA))


def _join_vectors(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join each pair to the vectors of its ``node`` and ``other_node``.

    ``other_node`` is the potentially skewed join key. It is joined last, when the rows already
    carry a vector, so that adaptive query execution sees a hot key's true size and splits it.
    """
    # Rename after the joins so that both can reuse the same shuffle of the vectors.
    renamed = [
        F.col(f"other.{name}").alias(f"other_{name}") for name in vectors.columns
    ]
    return (
        pairs.alias("pair")
        .join(vectors.alias("own"), F.col("pair.node") == F.col("own.node"))
        .join(vectors.alias("other"), F.col("pair.other_node") == F.col("other.node"))
        .select("own.*", *renamed, *pairs.drop(*_PAIR_COLUMNS).columns)
    )


def _score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(unpacked(batch), unpacked(batch, "other_"))
        overlap = np.array(
            [intersection_weight(*left, *right) for left, right in pairs]
        )
        is_link = overlap >= batch["due"].to_numpy() + batch["other_due"].to_numpy()
        scored = batch.select(_PAIR_COLUMNS).append_column("common", pa.array(overlap))
        yield scored.append_column("is_link", pa.array(is_link))


def _compute_hub_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each node's per-shingle weight differences from its hub (``other_node``).

    The overlap of two texts is the hub's weight, minus the hub weight missing from each, plus their
    shared edits. A text's ``gap`` is therefore its required overlap (``due``) plus its missing
    weight, minus half the hub's weight.
    """
    for batch in batches:
        gaps, edits, edit_weights = [], [], []
        rows = zip(unpacked(batch), unpacked(batch, "other_"), batch["due"].to_numpy())
        for (shingles, weights), (hub_shingles, hub_weights), required_overlap in rows:
            all_shingles, inverse = np.unique(
                np.append(shingles, hub_shingles), return_inverse=True
            )
            delta = np.bincount(inverse, np.append(weights, -hub_weights))
            gaps.append(
                required_overlap - delta[delta < 0].sum() - hub_weights.sum() / 2
            )
            keys = np.where(delta < 0, ~all_shingles, all_shingles).view(np.int64)
            edits.append(keys[delta != 0])
            edit_weights.append(np.abs(delta[delta != 0]))
        yield (
            batch.select([*_PAIR_COLUMNS, "is_pivot", "buckets"])
            .append_column("gap", pa.array(gaps, pa.float64()))
            .append_column("edit", pa.array(edits, pa.list_(pa.int64())))
            .append_column("weight", pa.array(edit_weights, pa.list_(pa.float64())))
        )


def _search_tile(tile: pa.Table) -> pa.Table:
    """Link each pivot to the first member that shares a bucket and enough edit weight with it."""
    pivots = tile.filter(tile["is_pivot"])
    members = tile.filter(pc.invert(tile["is_pivot"]))
    edits = pc.list_flatten(members["edit"]).to_numpy()
    order = np.argsort(edits)
    edits = edits[order]
    weights = pc.list_flatten(members["weight"]).to_numpy()[order]
    member_indices = np.arange(len(members)).repeat(
        pc.list_value_length(members["edit"])
    )[order]
    gaps = members["gap"].to_numpy()
    buckets = members["buckets"].to_pylist()

    links = []
    for pivot in pivots.to_pylist():
        pivot_edits = np.array(pivot["edit"], np.int64)
        ends = np.searchsorted(edits, pivot_edits, side="right")
        counts = ends - np.searchsorted(edits, pivot_edits)
        positions = np.arange(counts.sum()) + (ends - counts.cumsum()).repeat(counts)
        overlap = np.minimum(weights[positions], np.repeat(pivot["weight"], counts))
        matches = np.flatnonzero(
            np.bincount(member_indices[positions], overlap, len(gaps))
            >= gaps + pivot["gap"]
        )
        is_disjoint = set(pivot["buckets"]).isdisjoint
        first_match = next(
            (member for member in matches if not is_disjoint(buckets[member])), None
        )
        if first_match is not None:
            links.append((members["node"][first_match].as_py(), pivot["node"]))
    return arrow_table(_LINKS_SCHEMA, links)
