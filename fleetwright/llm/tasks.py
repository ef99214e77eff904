"""Helpers for running this package's Python code in Spark tasks, in batches of bounded size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetwright.llm.columns import column, text_or_empty
from fleetwright.plans.parallel import estimate_size_bytes
from fleetwright.plans.scratch import create_scratch_dir
from fleetwright.sources import filesystem

BATCH_BYTES = 2 * 2**20
# Spark tracks a shuffle block for every map task and partition, which limits the partition count.
MAX_PARTITIONS = 2**16

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_to: set[str] = set()
_ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it was loaded from an archive."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    path = filesystem.join(
        create_scratch_dir(spark), f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    )
    filesystem.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(filesystem.qualify_path(spark, path))
    _shipped_to.add(sc.applicationId)


def read_model_file(spark: SparkSession, path: str) -> str:
    """Read a text file from a driver-local path, or from a URI on any filesystem Spark supports."""
    if "://" not in str(path):
        return Path(path).read_text(encoding="utf-8")
    filesystem.require_exists(spark, path)
    return filesystem.read_text(spark, path)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if the estimated input splits would use under half of them."""
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    n_splits = estimate_size_bytes(rows) // spark._jconf.filesMaxPartitionBytes()
    return rows.repartition(parallelism) if 2 * n_splits < parallelism else rows


def split_batch(batch: pa.RecordBatch, text_column: str) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices of about ``BATCH_BYTES`` of text each."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch[text_column]).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(
        np.diff(cumulative_bytes // BATCH_BYTES, prepend=-1)
    ).tolist()
    for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, stop - start)


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[..., Sequence],
    result_ddl: str,
    text_column: str,
    keep: Sequence[str],
    also: Sequence[str] = (),
) -> DataFrame:
    """Map each input row to its ``keep`` columns followed by the columns in ``result_ddl``.

    ``batch_fn`` takes a non-empty list of full texts, with nulls replaced by empty strings, and
    returns one sequence or Arrow array per result column. It receives an extra list argument for
    each column in ``also``. The input is shuffled only if cores would otherwise be idle.
    """
    ship_library(docs.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_columns = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    input_df = repartition_if_small(docs).select(
        *[
            column(name).alias(f"kept_{i}")
            for i, name in enumerate(passthrough_columns)
        ],
        text_or_empty(text_column).alias("text"),
        *[column(name).alias(f"also_{i}") for i, name in enumerate(also)],
    )
    schema = StructType(
        [*input_df.schema.fields[: len(passthrough_columns)], *result_schema.fields]
    )
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batch(batch, "text"):
                inputs = [
                    values.to_pylist()
                    for values in sub_batch.columns[len(passthrough_columns) :]
                ]
                outputs = map(pa.array, batch_fn(*inputs), arrow_types)
                yield pa.record_batch(
                    [*sub_batch.columns[: len(passthrough_columns)], *outputs],
                    names=schema.names,
                )

    return input_df.mapInArrow(process_batches, schema).toDF(
        *passthrough_columns, *result_schema.names
    )


def arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, using the same DDL schema string that is passed to Spark."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))


def repartition_by_block(rows: DataFrame, n_blocks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into about one partition per block, capped at ``MAX_PARTITIONS``."""
    return rows.repartition(min(n_blocks, MAX_PARTITIONS), *keys)


def assign_block(key: str, n_blocks: int) -> Column:
    """Hash the ``key`` column to a uniformly distributed block id in ``[0, n_blocks)``."""
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")
