"""Recursive file listings as DataFrames, including files that Spark does not scan.

Each file is identified by its path relative to the root folder.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.plans.summaries import create_small_table
from fleetwright.sources import filesystem

RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}
EMPTY_FILE_REASON = "the file is empty"
HIDDEN_FILE_REASON = (
    "Spark does not open a file of this name, or in a folder of this name; rename it"
)

# Metadata files that writers and file browsers create alongside the data.
_METADATA_FILE_PATTERN = re.compile(r"/(_SUCCESS|\.DS_Store|\.[^/]*\.crc)\Z")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HIDDEN_FILES_SCHEMA = {"path": "string", "length": "bigint", "modified": "bigint"}


def relative_file_name(spark: SparkSession, folder: str, path: Column) -> Column:
    """Convert a full path to a ``file_name`` relative to ``folder``."""
    without_scheme = F.regexp_replace(path, r"\A[^/]*(//[^/]*)?", "")
    start = len(filesystem.base_folder(spark, folder)) + 2
    return F.substr(without_scheme, F.lit(start)).alias("file_name")


def uri_to_path(uri_column: str) -> Column:
    """Decode a column of percent-encoded URIs into paths, preserving literal plus signs."""
    return F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))


def scan_files(spark: SparkSession, folder: str, reader=None) -> DataFrame:
    """Scan the files that Spark can open. Their ``content`` is only read if it is selected."""
    file_reader = (
        (reader or spark.read)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**RECURSIVE_LOOKUP_OPTIONS)
    )
    return file_reader.load(str(folder)).select(
        relative_file_name(spark, folder, F.col("path")), "*"
    )


def find_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``reason`` for each file that :func:`scan_files` skips."""
    scanned = scan_files(spark, folder)
    hidden = _hidden_files_df(spark, folder).select(
        "path", F.lit(HIDDEN_FILE_REASON).alias("reason")
    )
    candidates = hidden.unionByName(
        _get_listed_paths(scanned).withColumn("reason", F.lit(EMPTY_FILE_REASON))
    )
    return (
        candidates.select(relative_file_name(spark, folder, F.col("path")), "reason")
        .join(scanned.select("file_name"), "file_name", "left_anti")
        .groupBy("file_name")
        .agg(F.min("reason").alias("reason"))
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, length and modification time of a file, or of all files in a folder."""
    scanned = scan_files(spark, path)
    files = (
        scanned.select(
            "path", "length", F.unix_millis("modificationTime").alias("modified")
        )
        .unionByName(_hidden_files_df(spark, path))
        .unionByName(_get_listed_paths(scanned), allowMissingColumns=True)
    )
    return str(
        files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(28)"))).first()[0]
    )


def _get_listed_paths(scanned: DataFrame) -> DataFrame:
    """Return the ``path`` of each file in Spark's file index, keeping the listing in the JVM."""
    spark = scanned.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scanned._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    return uris_df.select(uri_to_path("value").alias("path"))


def _hidden_files_df(spark: SparkSession, folder: str) -> DataFrame:
    files = [
        file
        for file in filesystem.list_hidden_files(spark, folder)
        if not _METADATA_FILE_PATTERN.search(file[0])
    ]
    return create_small_table(spark, files, _HIDDEN_FILES_SCHEMA)
