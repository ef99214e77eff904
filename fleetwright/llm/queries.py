"""Queries that apply each corpus operator to a full table, called as ``query(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). The ``TOKENIZER_DIR`` environment variable points to the tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.llm import bpe, neighbours
from fleetwright.llm.decontamination import mark_contamination
from fleetwright.llm.html_extraction import extract_main_text
from fleetwright.llm.language_id import fit_language_model, identify_language
from fleetwright.llm.line_dedup import remove_boilerplate
from fleetwright.llm.near_dedup import near_duplicate_classes
from fleetwright.llm.quality import QualityModel, fit_quality_model, score_quality
from fleetwright.llm.token_counts import ChunkingConfig, count_tokens
from fleetwright.sources import filesystem, landed

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(landed.table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``TOKENIZER_DIR``."""
    return filesystem.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned_df = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = count_tokens(
        docs, tokenizer_path(WORD_TOKENIZER), ChunkingConfig(drops_spaces=True)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    articles_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles_df.withColumn("n_chars", F.length("text").cast("long"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors_df.filter(F.col("vec_id") % 20 == 0), vectors_df, k=20
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model, keep=("doc_id", "held_out"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, tokenizer_path(BYTE_TOKENIZER), with_decoded=True).select(
        "doc_id",
        "n_tokens",
        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` third's labels from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    return score_quality(
        docs, quality_model(spark, docs, data_dir), keep=("doc_id", "held_out")
    )


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the classifier, using as positives the ``docs`` labelled high quality and not held out."""
    labels_df = read_table(spark, data_dir, "labels")
    return fit_quality_model(
        docs, labels_df.filter((F.col("quality") == 1) & ~_in_fold(1, of=3))
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)
