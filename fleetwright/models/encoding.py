"""Feature encoding: standardise numeric columns and one-hot encode categorical columns."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.plans.lookup import with_mapped_column
from fleetwright.plans.parallel import run_concurrently
from fleetwright.plans.scratch import checkpoint

NULL_LEVEL = "nan"

# Training partitions stay small until there is enough parallelism, then grow. Few are needed: fits
# run concurrently, and each launches two tasks per partition for hundreds of iterations.
_SMALL_PARTITION_ROWS = 25_000
_ENOUGH_PARTITIONS = 8
_LARGE_PARTITION_ROWS = 250_000

# Spark skips codegen for aggregations with over 100 buffer fields; each column summary uses seven.
_SUMMARY_BATCH_SIZE = 10


def category_level(column: str) -> Column:
    """Return the category level, treating null as its own level. Strings are matched exactly."""
    return F.coalesce(column, F.lit(NULL_LEVEL))


@dataclass(frozen=True)
class Encoder:
    """Scaling parameters and category levels, fitted once and applied unchanged to other data.

    Scaling uses the population standard deviation; MLlib's ``StandardScaler`` only supports the
    sample standard deviation. No level is dropped, and unseen levels are encoded as all zeros.
    """

    learned_rows: int
    means: Mapping[str, float]
    deviations: Mapping[str, float]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
    ) -> Encoder:
        """Fit an encoder on ``df``. Numeric columns must be finite and non-null."""
        stats_exprs = [
            F.struct(F.min(name), F.max(name), F.avg(name), F.stddev_pop(name))
            for name in numeric_cols
        ]
        agg_exprs = [F.count("*"), *stats_exprs]
        batch_starts = range(0, len(agg_exprs), _SUMMARY_BATCH_SIZE)
        levels, *batch_results = run_concurrently(
            df.sparkSession,
            lambda: _collect_category_levels(df, categorical_cols),
            *[
                df.agg(*agg_exprs[i : i + _SUMMARY_BATCH_SIZE]).first
                for i in batch_starts
            ],
        )
        row_count, *summaries = chain.from_iterable(batch_results)
        means, stddevs = {}, {}
        for name, (min_value, max_value, mean, stddev) in zip(numeric_cols, summaries):
            # Merging partial aggregates can give a constant column a tiny non-zero stddev.
            means[name] = float(min_value or 0) if min_value == max_value else mean
            stddevs[name] = 0.0 if min_value == max_value else stddev
        return cls(row_count, means, stddevs, levels)

    def only(self, columns: Collection[str]) -> Encoder:
        """Return a copy of this encoder restricted to ``columns``."""

        def filter_columns(by_column: Mapping) -> dict:
            return {name: value for name, value in by_column.items() if name in columns}

        return Encoder(
            self.learned_rows,
            *map(filter_columns, (self.means, self.deviations, self.levels)),
        )

    def varies(self, name: str) -> bool:
        """Return whether a column had more than one distinct value in the training data."""
        return (
            len(self.levels[name]) > 1
            if name in self.levels
            else self.deviations[name] > 0
        )

    @property
    def columns(self) -> list[str]:
        """The names of the raw input columns."""
        return [*self.means, *self.levels]

    @property
    def input_names(self) -> list[str]:
        """The encoded feature names, in feature vector order."""
        indicators = [
            f"{name}_{level}"
            for name, levels in self.levels.items()
            for level in levels
        ]
        return [*self.means, *indicators]

    def scaled(self, name: str) -> Column:
        """Return the z-score of a numeric column. Constant columns are only centred."""
        return (F.col(name) - self.means[name]) / (self.deviations[name] or 1.0)

    def with_place(self, df: DataFrame, name: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the 0-based index of the category level, or -1 if unseen."""
        level_to_index = {level: i for i, level in enumerate(self.levels[name])}
        return with_mapped_column(
            df, output_col, category_level(name), level_to_index, -1
        )

    def with_one_hot(self, df: DataFrame, name: str) -> DataFrame:
        """Add ``<name>_onehot``, a one-hot array with levels in code point order."""
        indexed_df = self.with_place(df, name, "_place")
        zeros = F.array_repeat(F.lit(0), len(self.levels[name]))
        one_hot = F.transform(zeros, lambda _, i: (i == F.col("_place")).cast("int"))
        return indexed_df.withColumn(f"{name}_onehot", one_hot.cast("array<int>")).drop(
            "_place"
        )

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add ``features``, an MLlib vector of all encoded features."""
        scaled_cols = {f"_scaled_{name}": self.scaled(name) for name in self.means}
        encoded_df = df.withColumns(scaled_cols)
        for name in self.levels:
            encoded_df = self._with_indicators(encoded_df, name)
        input_cols = [*scaled_cols, *[f"_hot_{name}" for name in self.levels]]
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        return assembler.transform(encoded_df).select(*df.columns, "features")

    def _with_indicators(self, df: DataFrame, name: str) -> DataFrame:
        # MLlib rejects empty attribute names, so prefix each level with its column name.
        labels = [f"{name}_{level}" for level in self.levels[name]]
        labelled_df = df.withColumn(
            f"_label_{name}", F.concat(F.lit(f"{name}_"), category_level(name))
        )
        indexer = StringIndexerModel.from_labels(
            labels, f"_label_{name}", f"_index_{name}", "keep"
        )
        indexed_df = indexer.transform(labelled_df)
        # The last index is reserved for unseen levels, so dropping it encodes them as all zeros.
        one_hot = OneHotEncoder(
            inputCol=f"_index_{name}", outputCol=f"_hot_{name}", dropLast=True
        )
        return one_hot.fit(indexed_df).transform(indexed_df)


def _collect_category_levels(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    if not columns:
        return {}
    levels_df = df.select(*[category_level(name).alias(name) for name in columns])
    distinct_levels = (
        levels_df.unpivot([], list(columns), "name", "level").distinct().toArrow()
    )
    pairs = list(
        zip(distinct_levels["name"].to_pylist(), distinct_levels["level"].to_pylist())
    )
    return {
        name: sorted(level for column, level in pairs if column == name)
        for name in columns
    }


def build_training_vectors(
    df: DataFrame, encoder: Encoder, key_col: str, *extra_cols: Column
) -> DataFrame:
    """Encode the data ``encoder`` was fitted on as checkpointed vectors for iterative training."""
    partitioned_df = repartition_deterministically(df, key_col, encoder.learned_rows)
    return checkpoint(
        encoder.with_vector(partitioned_df).select("features", *extra_cols)
    )


def repartition_deterministically(
    df: DataFrame,
    key_col: str,
    row_count: int,
    small_partition_rows: int = _SMALL_PARTITION_ROWS,
) -> DataFrame:
    """Repartition by key and sort each partition, deriving the partition count from ``row_count``.

    MLlib seeds its random sampling per partition, so this makes a seeded fit reproducible across
    file layouts and clusters.
    """
    n_partitions = max(
        2,
        min(math.ceil(row_count / small_partition_rows), _ENOUGH_PARTITIONS),
        math.ceil(row_count / _LARGE_PARTITION_ROWS),
    )
    return df.repartition(n_partitions, key_col).sortWithinPartitions(key_col)
