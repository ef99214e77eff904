"""Tests for the positive-unlabelled (PU) text quality classifier."""

import zlib

import numpy as np
import pytest

from fleetwright.llm import quality, queries
from fleetwright.llm.quality import (
    QualityTrainingConfig,
    fit_quality_model,
    score_quality,
)
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    read_sample_table,
)


def test_quality_scores_query_holdout_accuracy(spark, data_dir):
    labels = dict(
        collect_by_id(read_sample_table(data_dir, "labels"), "doc_id", "quality")
    )
    scored_df = queries.quality_scores(spark, data_dir)
    rows = collect_by_id(scored_df, "doc_id", "held_out", "score", "predicted")
    assert len(rows) == read_sample_table(data_dir, "documents").num_rows
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        predictions = [row[3] for row in rows if row[1] and labels.get(row[0]) == label]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


@pytest.mark.parametrize("prior", [0.3, 0.85, 1.0])
def test_recovers_prior_and_labels_of_known_mixture(prior):
    rng = np.random.default_rng(0)
    trusted, unlabelled = rng.normal(size=(2, 4000, 5))
    is_positive = rng.random(4000) < prior
    unlabelled[~is_positive, :2] += 4
    model = quality.fit_pu_classifier(trusted, unlabelled, QualityTrainingConfig())
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert (
        np.mean((unlabelled @ model.weights + model.intercept >= 0) == is_positive)
        > 0.98
    )


def test_classifies_accurately_with_small_trusted_set(spark, tiny_data_dir):
    labels = dict(
        collect_by_id(read_sample_table(tiny_data_dir, "labels"), "doc_id", "quality")
    )
    rows = collect_by_id(
        queries.quality_scores(spark, tiny_data_dir), "doc_id", "predicted"
    )
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, predicted in rows
                if doc_id in labels
            ]
        )
        > 0.95
    )


def test_gradient_reverses_when_negative_class_risk_is_below_zero():
    trusted = np.array([[3.0]])
    weights = np.array([1.0])
    assert quality.risk_gradient(weights, trusted, np.array([[-3.0]]), prior=0.5) > 0
    assert (
        quality.risk_gradient(weights, trusted, np.array([[3.0], [-3.0]]), prior=0.5)
        < 0
    )


def test_handles_edge_case_texts_duplicates_and_column_name_collisions(spark):
    # The low-quality texts are synthetic: a single uppercase word, repeated.
    texts = [
        random_text(50 + i, i) if i % 4 else "BUY!! " * (50 + i) for i in range(400)
    ]
    colliding_columns = dict.fromkeys(["id", "trusted", "score"], ["x"] * 402)
    docs_df = make_documents_df(
        spark,
        [*texts, None, texts[1]],
        doc_id=[*range(400), None, 1],
        **colliding_columns,
    )
    trusted_df = docs_df.filter("doc_id % 4 = 1")
    model = fit_quality_model(
        docs_df, trusted_df, QualityTrainingConfig(max_documents=300)
    )
    assert model.prior == pytest.approx(0.75, abs=0.06)

    clean_text = random_text(200, -1)
    spam_text = clean_text + " BUY!!" * 500_000
    unseen_df = make_documents_df(
        spark, [None, "", " \n", clean_text, clean_text, spam_text], score=[""] * 6
    )
    scored = score_quality(unseen_df, model, keep=unseen_df.columns).toArrow()
    assert collect_by_id(scored, "predicted") == [0, 0, 0, 1, 1, 0]
    assert collect_by_id(scored, "score")[:3] == [0, 0, 0]


def test_empty_training_set_gives_neutral_score(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_quality_model(empty_df, empty_df)
    assert score_quality(empty_df, model).count() == 0
    scored_df = score_quality(make_documents_df(spark, ["a"]), model)
    assert collect_by_id(scored_df, "score", "predicted") == [(0.5, 1)]
