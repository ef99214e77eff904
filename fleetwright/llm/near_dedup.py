"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Collapse exact duplicates, so each text counts once regardless of how often it was crawled.
2. Convert the distinct texts to TF-IDF vectors, with near duplicates also counting roughly once in
   the frequencies. Compute signatures for texts that could match and band them into LSH buckets.
3. Link texts within a bucket if their exact weighted Jaccard similarity meets the threshold.
4. Form one class from each connected component, including all exact duplicates of its texts.

One bucket may hold a third of the corpus; see :mod:`.bucket_links` for how all-pairs comparison is
avoided.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.llm import weighted_minhash
from fleetwright.llm.bucket_links import link_buckets
from fleetwright.llm.columns import (
    column,
    filter_by_ids,
    text_or_empty,
    unique_column_name,
)
from fleetwright.llm.shingle_weights import shared_vectors, unpacked
from fleetwright.llm.tasks import assign_block, repartition_by_block, ship_library
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.scratch import materialize, release

# Weights are stored in single precision; a pair exactly at the threshold must still be linked.
_ROUNDING_TOLERANCE = 1e-7
_ROW_BYTES = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity required to link a pair.
        shingle_words: Words per shingle.
        bands: Number of LSH bands. A pair with similarity s shares no bucket with probability
            ``(1 - s ** band_rows) ** bands``: by default 7e-5 at 0.8 and 5e-10 at 0.9.
        band_rows: MinHash samples per band.
        seed: Random seed for sampling.
        block_bytes: Bytes of text a task processes at a time. Does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 5
    seed: int = 42
    block_bytes: int = 6 * 2**20


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per integer ``doc_id``, with ``class_id``, ``keep`` and ``n_rows``.

    ``class_id`` is the smallest id in the document's class, and ``keep`` is true for that id.
    Case, whitespace and ASCII punctuation are ignored, and texts are compared without truncation.

    Null text is treated as empty. Texts with no words match only their exact duplicates. Rows with
    a null id are ignored. Rows that share an id form one document and are counted in ``n_rows``; if
    their texts differ, the one with the greatest SHA-256 digest is used.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    ).dropna(subset="doc_id")
    doc_nodes = _group_exact_duplicates(rows)
    n_texts, total_bytes = doc_nodes.agg(
        F.count_if(F.col("doc_id") == F.col("node")), F.sum(F.col("bytes") + _ROW_BYTES)
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, math.ceil((total_bytes or 0) / similarity.block_bytes))
    threshold = similarity.threshold - _ROUNDING_TOLERANCE

    texts = _distinct_texts(rows, doc_nodes, n_blocks)
    vectors = shared_vectors(
        texts,
        n_texts,
        n_blocks,
        similarity.shingle_words,
        threshold,
        similarity.block_bytes,
    )
    roots = link_buckets(
        _assign_lsh_buckets(vectors, similarity), vectors, threshold, similarity.seed
    )
    release(vectors)

    class_id = F.coalesce("root", "node")
    return join_lookup(doc_nodes, roots, ["node"]).select(
        "doc_id",
        class_id.alias("class_id"),
        (class_id == F.col("doc_id")).alias("keep"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unchanged row per :func:`near_duplicate_classes` class, plus rows with a null id."""
    classes = near_duplicate_classes(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    affected_ids = materialize(
        classes.filter("NOT keep OR n_rows > 1").select("doc_id", "keep")
    )
    unaffected_docs = filter_by_ids(
        docs, id_column, affected_ids.select("doc_id"), "anti"
    )
    duplicate_ids = affected_ids.filter("keep").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    rank_column = unique_column_name(docs, "place")
    window = Window.partitionBy(column(id_column)).orderBy(
        _digest(text_or_empty(text_column)).desc(), F.struct("*").cast("string")
    )
    ranked_docs = filter_by_ids(docs, id_column, duplicate_ids, "semi").withColumn(
        rank_column, F.row_number().over(window)
    )
    return unaffected_docs.union(
        ranked_docs.filter(F.col(rank_column) == 1).drop(rank_column)
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _group_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``node``, the smallest id with identical text."""
    digests = materialize(
        rows.select(
            "doc_id",
            _digest(rows.text).alias("digest"),
            F.octet_length("text").alias("n"),
        )
        .groupBy("doc_id")
        .agg(F.max("digest"), F.sum("n"), F.count("*"))
        .toDF("doc_id", "digest", "bytes", "n_rows")
    )
    min_ids = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    doc_nodes = materialize(
        join_lookup(digests, min_ids.filter("n > 1").drop("n"), ["digest"]).select(
            "doc_id", F.coalesce("first", "doc_id").alias("node"), "bytes", "n_rows"
        )
    )
    release(digests)
    return doc_nodes


def _distinct_texts(rows: DataFrame, doc_nodes: DataFrame, n_blocks: int) -> DataFrame:
    """Return each node's text by block. Duplicate flags are unioned in so texts shuffle once."""
    duplicate_flags = doc_nodes.filter("doc_id != node").select(
        "doc_id", F.lit(True).alias("is_copy")
    )
    with_flags = rows.unionByName(duplicate_flags, allowMissingColumns=True)
    return (
        repartition_by_block(
            with_flags.withColumn("block", assign_block("doc_id", n_blocks)),
            n_blocks,
            "block",
        )
        .groupBy("block", F.col("doc_id").alias("node"))
        .agg(
            F.max_by("text", _digest(F.col("text"))).alias("text"),
            F.max("is_copy").alias("copy"),
        )
        .filter(F.isnull("copy"))
        .drop("copy")
    )


def _assign_lsh_buckets(vectors: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``node`` and band, with ``bucket`` and ``shared``/``total`` weights."""
    signatures = vectors.mapInArrow(
        partial(_compute_signatures, similarity),
        "node long, shared double, total double, buckets array<long>",
    )
    return (
        materialize(signatures)
        .withColumn("bucket", F.explode("buckets"))
        .drop("buckets")
    )


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_samples = similarity.bands * similarity.band_rows
    for batch in batches:
        # Represent each text's unshared weight as one synthetic shingle unique to that text.
        synthetic_shingles = weighted_minhash.splitmix64(
            batch["node"].to_numpy().view(np.uint64)
        )
        unshared_weights = batch["total"].to_numpy() - batch["shared"].to_numpy()
        bucket_keys = []
        for (shingles, weights), shingle, weight in zip(
            unpacked(batch), synthetic_shingles, unshared_weights
        ):
            if weight > 0:
                shingles = np.append(shingles, shingle)
                weights = np.append(weights, weight)
            signature = weighted_minhash.compute_signature(
                shingles, weights, n_samples, similarity.seed
            )
            bucket_keys.append(weighted_minhash.band_keys(signature, similarity.bands))
        buckets = pa.array(bucket_keys, pa.list_(pa.int64()))
        yield batch.select(["node", "shared", "total"]).append_column(
            "buckets", buckets
        )
