"""Logistic, random forest and gradient-boosted churn classifiers with a common interface."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark import Broadcast
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.models import trees
from fleetwright.models.churn_inputs import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from fleetwright.models.encoding import (
    Encoder,
    repartition_deterministically,
    build_training_vectors,
)
from fleetwright.models.linear import LinearModel, fit_logistic
from fleetwright.plans.sampling import sample_exact
from fleetwright.plans.scratch import checkpoint, create_scratch_dir
from fleetwright.settings import Training
from fleetwright.sources import filesystem

PROBABILITY_COL = "churn_probability"

# A forest costs hundreds of times more per row than a linear model, so use smaller partitions.
_FOREST_PARTITION_ROWS = 2000

# Checkpoint frequently, because every task is sent all splits chosen since the last checkpoint.
_FOREST_CHECKPOINT_INTERVAL = 2

# Maximum tree depth supported by MLlib.
_MAX_DEPTH = 30

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class Classifier(Protocol):
    """A fitted churn model."""

    @property
    def encoder(self) -> Encoder:
        """The feature scaling and category levels used to fit the model."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``churn_probability`` to ``df``, which must contain the encoder's input columns."""


@dataclass(frozen=True)
class LogisticClassifier:
    """A logistic regression classifier with interpretable coefficients."""

    log_odds: LinearModel

    @property
    def encoder(self) -> Encoder:
        return self.log_odds.encoder

    def score(self, df: DataFrame) -> DataFrame:
        log_odds_df = self.log_odds.with_value(df, PROBABILITY_COL)
        return log_odds_df.withColumn(
            PROBABILITY_COL, 1 / (1 + F.exp(-F.col(PROBABILITY_COL)))
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return coefficients to 4 decimals, by descending magnitude. Positive means more churn."""
        return self.log_odds.coefficient_table(spark).withColumn(
            "coef", F.bround("coef", 4)
        )


@dataclass(frozen=True)
class TreeClassifier:
    """A random forest or gradient-boosted tree classifier."""

    encoder: Encoder
    ensemble: ProbabilisticClassificationModel
    flat_trees: Broadcast

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        encoder: Encoder,
        ensemble: ProbabilisticClassificationModel,
        model_path: str | None = None,
    ) -> TreeClassifier:
        """Broadcast an ensemble for scoring. MLlib only exposes tree nodes in the saved model."""
        if model_path is None:
            model_path = filesystem.join(create_scratch_dir(spark), "trees")
            ensemble.save(model_path)
        if isinstance(ensemble, GBTClassificationModel):
            leaf_value = F.col("prediction") * F.get(
                F.lit(ensemble.treeWeights), "treeID"
            )
        else:
            retained, churned = (F.get("impurityStats", label) for label in (0, 1))
            leaf_value = F.zeroifnull(F.try_divide(churned, retained + churned))
        nodes_df = trees.read_tree_nodes(spark, model_path)
        n_levels = [*map(len, encoder.levels.values())]
        flat_trees = trees.broadcast_trees(
            nodes_df, leaf_value, len(encoder.means), n_levels
        )
        return cls(encoder, ensemble, flat_trees)

    def score(self, df: DataFrame) -> DataFrame:
        indexed_df, features = self._with_inputs(df)
        raw_score = trees.leaf_sum(self.flat_trees, features)
        return indexed_df.select(*df.columns, self._probability(raw_score))

    def score_swaps(
        self, df: DataFrame, group_col: str, donor_col: str, label_col: str
    ) -> DataFrame:
        """Score each group's first row and every variant with one feature taken from a donor row.

        ``donor_col`` is the 0-based row index within a group; all groups must be the same size.
        Returns the swapped ``feature`` (null for donor 0), donor, first row's label and score.
        """
        indexed_df, features = self._with_inputs(df)
        members = F.sort_array(
            F.collect_list(F.struct(donor_col, F.array(*features).alias("inputs")))
        )
        grouped_df = indexed_df.groupBy(group_col).agg(
            F.max(F.when(F.col(donor_col) == 0, F.col(label_col))).alias(label_col),
            F.flatten(members["inputs"]).alias("_inputs"),
        )
        raw_scores = trees.swapped_leaf_sums(
            self.flat_trees, F.col("_inputs"), len(features)
        )
        variants_df = grouped_df.select(label_col, raw_scores.alias("_totals")).select(
            label_col, F.posexplode("_totals").alias("_variant", "_total")
        )
        index = F.col("_variant")
        n_features = len(features)
        return variants_df.select(
            F.when(
                index > 0, F.get(F.lit(self.encoder.columns), (index - 1) % n_features)
            ).alias("feature"),
            F.ceil(index / n_features).cast("int").alias(donor_col),
            label_col,
            self._probability(F.col("_total")),
        )

    def _with_inputs(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        indexed_df = df
        features = [self.encoder.scaled(name) for name in self.encoder.means]
        for name in self.encoder.levels:
            indexed_df = self.encoder.with_place(indexed_df, name, f"_place_{name}")
            features.append(F.col(f"_place_{name}"))
        return indexed_df, features

    def _probability(self, raw_score: Column) -> Column:
        if isinstance(self.ensemble, GBTClassificationModel):
            probability = 1 - 1 / (1 + F.exp(2 * raw_score))
        else:
            probability = raw_score / self.ensemble.getNumTrees
        return probability.alias(PROBABILITY_COL)


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data that can be reused to fit multiple models."""

    encoder: Encoder
    vectors: DataFrame
    churn_rate: float

    @classmethod
    def of(
        cls, df: DataFrame, numeric_cols: Sequence[str] = NUMERIC_FEATURES
    ) -> TrainingSet:
        """Fit an encoder on the vehicles and build their training vectors."""
        full_encoder = Encoder.fit(df, [*numeric_cols, "churned"], CATEGORICAL_FEATURES)
        encoder = full_encoder.only([*numeric_cols, *CATEGORICAL_FEATURES])
        if encoder.learned_rows == 0:
            return cls(encoder, df, 0.0)
        label = (
            F.col("churned")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        vectors_df = build_training_vectors(
            df, encoder, "vehicle_id", F.col("vehicle_id"), label
        )
        return cls(encoder, vectors_df, full_encoder.means["churned"])

    @property
    def foregone(self) -> LogisticClassifier | None:
        """A constant classifier if no vehicles or all vehicles churned, otherwise None."""
        if 0 < self.churn_rate < 1:
            return None
        log_odds = math.inf if self.churn_rate else -math.inf
        return LogisticClassifier(LinearModel.constant(self.encoder, log_odds))


def logistic(data: TrainingSet, training: Training = Training()) -> LogisticClassifier:
    """Fit a logistic regression with an L2 penalty."""
    if data.foregone:
        return data.foregone
    return LogisticClassifier(
        fit_logistic(data.vectors, data.encoder, training.logistic_c)
    )


def random_forest(data: TrainingSet, training: Training = Training()) -> Classifier:
    """Fit a forest of deep trees on bootstrap samples, with a random feature subset per split."""
    if data.foregone:
        return data.foregone
    vectors_df = data.vectors
    row_count = data.encoder.learned_rows
    if row_count > training.forest_max_rows:
        row_count = training.forest_max_rows
        vectors_df = sample_exact(vectors_df, "vehicle_id", row_count, training.seed)
    vectors_df = checkpoint(
        repartition_deterministically(
            vectors_df, "vehicle_id", row_count, _FOREST_PARTITION_ROWS
        )
    )
    forest = RandomForestClassifier(
        numTrees=training.forest_trees,
        minInstancesPerNode=training.forest_leaf_rows,
        maxDepth=_MAX_DEPTH,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        checkpointInterval=_FOREST_CHECKPOINT_INTERVAL,
        seed=training.seed,
    )
    return TreeClassifier.of(
        vectors_df.sparkSession, data.encoder, forest.fit(vectors_df)
    )


def gradient_boosting(data: TrainingSet, training: Training = Training()) -> Classifier:
    """Fit shallow gradient-boosted trees with log loss."""
    if data.foregone:
        return data.foregone
    booster = GBTClassifier(
        maxIter=training.boosting_trees,
        maxDepth=training.boosting_depth,
        stepSize=training.boosting_rate,
        seed=training.seed,
    )
    return TreeClassifier.of(
        data.vectors.sparkSession, data.encoder, booster.fit(data.vectors)
    )


MODELS = {
    "Logistic": logistic,
    "RandomForest": random_forest,
    "GradientBoosting": gradient_boosting,
}
