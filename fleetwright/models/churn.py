"""Churn model selection and vehicle risk ranking.

Predicted probabilities are uncalibrated and only intended for ranking a review list.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.costs import residual_value
from fleetwright.functions.exact import remove_float_noise
from fleetwright.models.churn_inputs import FEATURE_SETS, RFM_ONLY, RFM_PLUS_TREND
from fleetwright.models.classifiers import (
    MODELS,
    PROBABILITY_COL,
    Classifier,
    TrainingSet,
    logistic,
)
from fleetwright.models.evaluation import classification_metrics, roc_curve
from fleetwright.models.splits import (
    get_test_rows,
    split_summary,
    stratified_split,
    get_train_rows,
)
from fleetwright.operators.activity import cohort_summary
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.ordering import rank_bin, with_position
from fleetwright.plans.parallel import run_concurrently
from fleetwright.plans.scratch import materialize
from fleetwright.plans.summaries import over_global_window, union_all
from fleetwright.settings import CostModel, Training

# A candidate is a (feature set, model type) pair. Ties are broken by order in CANDIDATES.
Candidate = tuple[str, str]
CANDIDATES: tuple[Candidate, ...] = tuple(product(FEATURE_SETS, MODELS))
CANDIDATE_COLUMNS = ("feature_set", "model")
EVALUATION_METRICS = ("auc", "accuracy", "precision", "recall", "f1")
REVIEW_DECILES = 3


@dataclass(frozen=True)
class ModelSelection:
    """Results of fitting and evaluating all candidates on the same train/test split."""

    held_out: DataFrame
    classifiers: Mapping[Candidate, Classifier]
    scores: DataFrame
    metrics: DataFrame
    best: Candidate

    @property
    def best_classifier(self) -> Classifier:
        """The classifier with the highest rounded AUC."""
        return self.classifiers[self.best]

    @property
    def best_scores(self) -> DataFrame:
        """The best candidate's predicted probabilities on the test set."""
        feature_set, model = self.best
        return self.scores.filter(
            (F.col("feature_set") == feature_set) & (F.col("model") == model)
        )


def split_vehicles(
    vehicles_df: DataFrame, training: Training = Training()
) -> DataFrame:
    """Add a train/test ``split`` column to the model input, stratified by churn label."""
    input_df = materialize(vehicles_df)
    return stratified_split(
        input_df, "vehicle_id", "churned", training.test_share, training.seed
    )


def select_model(
    split_df: DataFrame, training: Training = Training()
) -> ModelSelection:
    """Fit each model type on each feature set with bounded concurrency, and select the best."""
    spark = split_df.sparkSession
    train_df = get_train_rows(split_df)
    test_df = get_test_rows(split_df)
    encode_tasks = [
        partial(TrainingSet.of, train_df, cols) for cols in FEATURE_SETS.values()
    ]
    training_sets = dict(zip(FEATURE_SETS, run_concurrently(spark, *encode_tasks)))

    def fit_and_score(feature_set: str, model: str) -> tuple[Classifier, DataFrame]:
        classifier = MODELS[model](training_sets[feature_set], training)
        scores_df = classifier.score(test_df).select(
            "vehicle_id", "churned", PROBABILITY_COL
        )
        candidate_cols = {"feature_set": F.lit(feature_set), "model": F.lit(model)}
        return classifier, materialize(scores_df).withColumns(candidate_cols)

    fit_tasks = [partial(fit_and_score, *candidate) for candidate in CANDIDATES]
    classifiers, score_dfs = zip(
        *run_concurrently(spark, *fit_tasks, at_once=training.concurrent_fits)
    )
    scores_df = union_all(score_dfs)
    metrics_df = materialize(compare_candidates(scores_df, split_df))
    best = tuple(
        metrics_df.filter("is_best").select(*CANDIDATE_COLUMNS).first() or CANDIDATES[0]
    )
    return ModelSelection(
        test_df, dict(zip(CANDIDATES, classifiers)), scores_df, metrics_df, best
    )


def candidate_sort_order() -> list[Column]:
    """Return sort keys that rank candidates by descending AUC, then by declaration order."""
    return [
        F.desc("auc"),
        F.array_position(F.lit(list(FEATURE_SETS)), F.col("feature_set")),
        F.array_position(F.lit(list(MODELS)), F.col("model")),
    ]


def compare_candidates(scores_df: DataFrame, split_df: DataFrame) -> DataFrame:
    """Compute test metrics per candidate, with ``is_best`` and the AUC gain from trend features."""
    metrics_df = classification_metrics(
        scores_df, PROBABILITY_COL, "churned", by=CANDIDATE_COLUMNS
    )
    trend_auc, rfm_auc = (
        over_global_window(F.max(F.when(F.col("feature_set") == name, F.col("auc"))))
        for name in (RFM_PLUS_TREND, RFM_ONLY)
    )
    return join_lookup(metrics_df, split_summary(split_df), on=[]).select(
        *CANDIDATE_COLUMNS,
        "train_vehicles",
        "test_vehicles",
        *EVALUATION_METRICS,
        (over_global_window(F.row_number(), *candidate_sort_order()) == 1).alias(
            "is_best"
        ),
        remove_float_noise(trend_auc - rfm_auc).alias("trend_gain"),
    )


def roc_points(selection: ModelSelection) -> DataFrame:
    """Compute each candidate's ROC curve on the test set."""
    curves_df = roc_curve(
        selection.scores, PROBABILITY_COL, "churned", by=CANDIDATE_COLUMNS
    )
    return curves_df.orderBy(*CANDIDATE_COLUMNS, "point")


def risk_list(selection: ModelSelection) -> DataFrame:
    """Rank the test vehicles by the best model's churn probability, keeping their columns."""
    scores_df = selection.best_scores.select(
        "vehicle_id",
        *CANDIDATE_COLUMNS,
        F.bround(PROBABILITY_COL, 4).alias(PROBABILITY_COL),
    )
    vehicles_df = scores_df.join(selection.held_out.drop("split"), "vehicle_id")
    ranked_df = with_position(
        vehicles_df, [F.desc(PROBABILITY_COL), "vehicle_id"]
    ).drop("population")
    return ranked_df.withColumnsRenamed(
        {"churned": "churned_actual", "position": "risk_rank"}
    )


def build_review_list(
    labelled_df: DataFrame,
    current_df: DataFrame,
    review_deciles: int = REVIEW_DECILES,
    training: Training = Training(),
    costs: CostModel = CostModel(),
) -> DataFrame:
    """Score the current fleet with a logistic regression trained on the latest labelled cohort.

    Flags the highest-risk deciles for review and includes each vehicle's residual value at risk.
    """
    scored_df = logistic(TrainingSet.of(labelled_df), training).score(current_df)
    residual_col = residual_value(F.col("purchase_price"), costs).alias(
        "residual_value"
    )
    vehicles_df = scored_df.select(
        "vehicle_id", "recency_months", residual_col, PROBABILITY_COL
    )
    return rank_by_risk(vehicles_df, review_deciles).drop("risk_rank")


def rank_by_risk(
    scored_df: DataFrame, review_deciles: int = REVIEW_DECILES
) -> DataFrame:
    """Add ``risk_rank`` and ``risk_decile`` (1 is the highest risk), and ``needs_review``."""
    decile = rank_bin(F.col("position"), F.col("population"), bins=10)
    return with_position(scored_df, [F.desc(PROBABILITY_COL), "vehicle_id"]).select(
        *scored_df.columns,
        F.col("position").alias("risk_rank"),
        decile.alias("risk_decile"),
        (decile <= review_deciles).alias("needs_review"),
    )


def backtest(
    train_df: DataFrame, test_df: DataFrame, training: Training = Training()
) -> DataFrame:
    """Train a logistic regression per feature set on an earlier cohort and test on a later one."""

    def fit_and_score(feature_set: str) -> DataFrame:
        classifier = logistic(
            TrainingSet.of(train_df, FEATURE_SETS[feature_set]), training
        )
        scored_df = classifier.score(test_df).withColumn(
            "feature_set", F.lit(feature_set)
        )
        return scored_df.select("feature_set", "churned", PROBABILITY_COL)

    score_dfs = run_concurrently(
        train_df.sparkSession, *[partial(fit_and_score, name) for name in FEATURE_SETS]
    )
    metrics_df = classification_metrics(
        union_all(score_dfs),
        PROBABILITY_COL,
        "churned",
        by=["feature_set"],
        places=None,
    )
    for split, cohort_df in (("train", train_df), ("test", test_df)):
        summary_df = cohort_summary(cohort_df).toDF(
            f"{split}_vehicles", f"{split}_churn_rate"
        )
        metrics_df = join_lookup(metrics_df, summary_df, on=[])
    summary_cols = (
        "train_vehicles",
        "test_vehicles",
        "train_churn_rate",
        "test_churn_rate",
    )
    return metrics_df.select("feature_set", *summary_cols, *EVALUATION_METRICS)
