"""Convert crawled documents to token ids: filter, clean, deduplicate, decontaminate and encode.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. Each stage reads the full output of
the previous stage, materialized as Parquet. All stages but the last preserve their input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.llm import bpe, queries
from fleetwright.llm.decontamination import mark_contamination
from fleetwright.llm.line_dedup import BoilerplateConfig, remove_boilerplate
from fleetwright.llm.near_dedup import drop_near_duplicates
from fleetwright.llm.quality import score_quality
from fleetwright.plans.scratch import materialize, release
from fleetwright.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    aliased_docs = _alias_extra_columns(docs)
    scored = score_quality(
        aliased_docs,
        queries.quality_model(spark, docs, sf_dir),
        keep=aliased_docs.columns,
    )
    return _restore_input_columns(scored.filter("predicted = 1"), docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. Exact duplicates are left intact so the next stage
    can keep one of them. Documents without boilerplate, including null texts, are unchanged.
    """
    cleaned = remove_boilerplate(
        _alias_extra_columns(docs), BoilerplateConfig(spare_copies=True)
    )
    is_changed = F.col("n_removed") > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", F.coalesce(F.when(is_changed, length), "n_chars")
        )
    return _restore_input_columns(
        cleaned.filter(~is_changed | F.col("text").rlike(r"\S")), docs
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null text are kept."""
    marked = mark_contamination(
        _alias_extra_columns(docs), queries.read_table(spark, sf_dir, "benchmark")
    )
    return _restore_input_columns(marked.filter(~F.col("contaminated")), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids``, ``n_tokens`` and a round-trip flag."""
    tokenizer = queries.tokenizer_path(queries.BYTE_TOKENIZER)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = bpe.encode(texts, tokenizer, with_decoded=True, keep=texts.columns)
    round_trips = (F.col("decoded") == F.col("text")).alias("round_trips")
    return encoded.select("doc_id", "ids", "n_tokens", round_trips)


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Alias non-standard columns to avoid name collisions with operator output columns."""
    indexed_columns = enumerate(docs.columns)
    return docs.toDF(
        *[
            name if name in DOCUMENT_COLUMNS else f"extra_{i}"
            for i, name in indexed_columns
        ]
    )


def _restore_input_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(_alias_extra_columns(docs).columns).toDF(*docs.columns)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the encoded corpus."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the encoded corpus, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
