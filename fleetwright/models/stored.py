"""Persistence for the selected churn model, so later cohorts can be scored without retraining."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from fleetwright.models.classifiers import (
    Classifier,
    LogisticClassifier,
    TreeClassifier,
)
from fleetwright.models.encoding import Encoder
from fleetwright.models.linear import LinearModel
from fleetwright.sources import filesystem

_MANIFEST_FILE = "model.json"
_ENSEMBLE_CLASSES = {
    "RandomForest": RandomForestClassificationModel,
    "GradientBoosting": GBTClassificationModel,
}


@dataclass(frozen=True)
class SelectedModel:
    """A fitted classifier, with the names of its feature set and model type."""

    feature_set: str
    model: str
    classifier: Classifier

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model and its encoder, replacing any previous model.

        Tree ensembles are written to a new directory and the manifest is updated last, so an
        interrupted save leaves the previous model usable.
        """
        manifest = {"feature_set": self.feature_set, "model": self.model}
        if isinstance(self.classifier, LogisticClassifier):
            manifest["log_odds"] = asdict(self.classifier.log_odds)
        else:
            manifest["encoder"] = asdict(self.classifier.encoder)
            manifest["trees"] = f"trees-{uuid.uuid4().hex}"
            self.classifier.ensemble.save(filesystem.join(model_dir, manifest["trees"]))
        filesystem.write_text(
            spark, filesystem.join(model_dir, _MANIFEST_FILE), json.dumps(manifest)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SelectedModel:
        """Load a model written by :meth:`save`, raising an error if none exists."""
        manifest_path = filesystem.join(model_dir, _MANIFEST_FILE)
        filesystem.require_exists(spark, manifest_path)
        manifest = json.loads(filesystem.read_text(spark, manifest_path))
        if "trees" in manifest:
            trees_path = filesystem.join(model_dir, manifest["trees"])
            trees = _ENSEMBLE_CLASSES[manifest["model"]].load(trees_path)
            classifier = TreeClassifier.of(
                spark, Encoder(**manifest["encoder"]), trees, trees_path
            )
        else:
            classifier = LogisticClassifier(LinearModel.from_dict(manifest["log_odds"]))
        return cls(manifest["feature_set"], manifest["model"], classifier)
