"""Ridge and logistic regression: fitted by MLlib, applied as a plain column expression."""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.models.encoding import Encoder, category_level
from fleetwright.plans.lookup import with_mapped_column
from fleetwright.plans.summaries import create_small_table
from fleetwright.sources import filesystem

COEFFICIENT_SCHEMA = {
    "feature": "string",
    "coef": "double",
    "abs_coef": "double",
    "coef_rank": "int",
}

# The optimum is unique, so run the solvers to full convergence.
_SOLVER_PARAMS = {
    "standardization": False,
    "elasticNetParam": 0.0,
    "maxIter": 1000,
    "tol": 1e-9,
}

# Gives probabilities to six decimal places. Any tighter, and rounding error fails the line search.
_LOGISTIC_TOLERANCE = 1e-7

# Maximum feature count for MLlib's single-pass normal equation solver.
_MAX_NORMAL_SOLVER_FEATURES = 4096

# PCA is not worthwhile for high-cardinality features, as it makes sparse vectors dense, nor for so
# few rows that the regularisation penalty dominates the loss.
_MAX_PCA_FEATURES = 300
_MIN_ROWS_PER_PCA_FEATURE = 10

# Explained variance ratios up to this value are treated as floating-point noise.
_ZERO_VARIANCE_TOLERANCE = 1e-14

# Without native libraries, MLlib's SVD keeps static state and is not thread-safe.
_DECOMPOSITION_LOCK = threading.Lock()


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one coefficient per encoded feature.

    A model fitted on empty data has no intercept and predicts null.
    """

    encoder: Encoder
    coefficients: Sequence[float]
    intercept: float | None

    @classmethod
    def constant(cls, encoder: Encoder, value: float | None) -> LinearModel:
        """Return an intercept-only model, for empty or degenerate training data."""
        return cls(encoder, [0.0] * len(encoder.input_names), value)

    def with_value(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the linear predictor to a batch or streaming DataFrame, without building vectors."""
        weights = iter(self.coefficients)
        with_weights = df
        prediction = F.lit(self.intercept).cast("double")
        for column in self.encoder.means:
            prediction += self.encoder.scaled(column) * next(weights)
        for column, levels in self.encoder.levels.items():
            level_weights = {level: next(weights) for level in levels}
            with_weights = with_mapped_column(
                with_weights,
                f"_weight_{column}",
                category_level(column),
                level_weights,
                0.0,
            )
            prediction += F.col(f"_weight_{column}")
        return with_weights.select(*df.columns, prediction.alias(output_col))

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return each feature's coefficient, largest magnitude first, excluding the intercept."""
        pairs = zip(self.encoder.input_names, self.coefficients)
        ranked = sorted(pairs, key=lambda pair: (-abs(pair[1]), pair[0]))
        rows = [
            (name, coef, abs(coef), rank)
            for rank, (name, coef) in enumerate(ranked, start=1)
        ]
        return create_small_table(spark, rows, COEFFICIENT_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its encoder as a single JSON file."""
        filesystem.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by :meth:`save`."""
        filesystem.require_exists(spark, path)
        return cls.from_dict(json.loads(filesystem.read_text(spark, path)))

    @classmethod
    def from_dict(cls, data: dict) -> LinearModel:
        """Build a model from a dict of its fields."""
        return cls(Encoder(**data["encoder"]), data["coefficients"], data["intercept"])


def fit_ridge(
    df: DataFrame,
    target: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    alpha: float,
) -> LinearModel:
    """Fit a ridge regression, minimising ``sum(error ** 2) + alpha * sum(coef ** 2)``."""
    stats = Encoder.fit(df, [*numeric, target], categorical)
    encoder = stats.only([*numeric, *categorical])
    mean = stats.means[target]
    stddev = stats.deviations[target]
    # A constant feature has a coefficient of 0 and would make MLlib fall back from its exact solver.
    non_constant = encoder.only(
        [name for name in encoder.columns if encoder.varies(name)]
    )
    if not (non_constant.columns and stats.varies(target)):
        return LinearModel.constant(encoder, mean if stats.learned_rows else None)

    # MLlib averages the loss and scales the penalty as if the target had unit variance, so fit on
    # the standardised target and rescale the result.
    vectors = non_constant.with_vector(df).select(
        "features", stats.scaled(target).alias("label")
    )
    model = _fit_to_convergence(_build_ridge_estimator(non_constant, alpha), vectors)
    weights = dict(
        zip(non_constant.input_names, (model.coefficients.toArray() * stddev).tolist())
    )
    coefficients = [weights.get(name, 0.0) for name in encoder.input_names]
    return LinearModel(encoder, coefficients, model.intercept * stddev + mean)


def _build_ridge_estimator(encoder: Encoder, alpha: float) -> LinearRegression:
    n = encoder.learned_rows
    if len(encoder.input_names) <= _MAX_NORMAL_SOLVER_FEATURES:
        return LinearRegression(solver="normal", regParam=alpha / n, **_SOLVER_PARAMS)
    # L-BFGS scales the target by its sample, not population, standard deviation.
    reg_param = alpha / math.sqrt(n * (n - 1))
    return LinearRegression(solver="l-bfgs", regParam=reg_param, **_SOLVER_PARAMS)


def fit_logistic(vectors: DataFrame, encoder: Encoder, c: float) -> LinearModel:
    """Fit a logistic regression, minimising ``c * sum(log_loss) + sum(coef ** 2) / 2``.

    Both classes must be present, and the model predicts the log odds of class 1. The features are
    strongly correlated, which costs L-BFGS hundreds of passes, and more on larger tables. Fitting
    on the principal components takes a few dozen, and the rotation changes neither loss nor penalty.
    """
    rotated, components = _rotate_to_principal_axes(vectors, encoder)
    reg_param = 1 / (c * encoder.learned_rows)
    estimator = LogisticRegression(
        family="binomial", regParam=reg_param, **_SOLVER_PARAMS
    )
    model = _fit_to_convergence(estimator.setTol(_LOGISTIC_TOLERANCE), rotated)
    weights = model.coefficients.toArray()
    coefficients = weights if components is None else components @ weights
    return LinearModel(encoder, coefficients.tolist(), model.intercept)


def _fit_to_convergence(
    estimator: LinearRegression | LogisticRegression, vectors: DataFrame
) -> Model:
    model = estimator.fit(vectors)
    if model.summary.totalIterations >= estimator.getMaxIter():
        raise RuntimeError(
            f"the fit did not converge in {estimator.getMaxIter()} iterations"
        )
    return model


def _rotate_to_principal_axes(
    vectors: DataFrame, encoder: Encoder
) -> tuple[DataFrame, np.ndarray | None]:
    """Return the PCA-projected vectors and a matrix with one principal component per column.

    If PCA is skipped, return the original vectors and None.
    """
    n_features = len(encoder.input_names)
    if (
        n_features > _MAX_PCA_FEATURES
        or encoder.learned_rows < n_features * _MIN_ROWS_PER_PCA_FEATURE
    ):
        return vectors, None
    with _DECOMPOSITION_LOCK:
        pca = PCA(k=n_features, inputCol="features", outputCol="rotated").fit(vectors)
    # Zero-variance components, such as the sum of a one-hot encoding, have an optimal weight of 0.
    nonzero_idx = np.flatnonzero(
        pca.explainedVariance.toArray() > _ZERO_VARIANCE_TOLERANCE
    ).tolist()
    if not nonzero_idx:
        return vectors, None
    slicer = VectorSlicer(inputCol="rotated", outputCol="features", indices=nonzero_idx)
    rotated = slicer.transform(pca.transform(vectors).drop("features"))
    return rotated, pca.pc.toArray()[:, nonzero_idx]
