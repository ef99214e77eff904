"""Tests for the language ID GRU's gradients and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest

from fleetwright.llm import queries
from fleetwright.llm.gru import PAD, Network
from fleetwright.llm.language_id import (
    LanguageTrainingConfig,
    fit_language_model,
    identify_language,
)
from tests.llm.support import collect_by_id, make_documents_df, read_sample_table

# Two synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {"up": ["abc", "def", "ghé"], "down": ["cba", "fed", "éhg"]}
FAST_TRAINING = LanguageTrainingConfig(max_documents=30, steps=80, sequence_bytes=32)


def generate_text(language, n_syllables, seed=0):
    return "".join(random.Random(seed).choices(SYLLABLES[language], k=n_syllables))


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["up", "down"] * 40
    texts = [
        generate_text(language, 60, seed) for seed, language in enumerate(languages)
    ]
    return make_documents_df(
        spark, [*texts, None, "123", "abc"], lang=[*languages, "up", "digits", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, FAST_TRAINING)


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = collect_by_id(read_sample_table(data_dir, "documents"), "doc_id", "lang")
    predictions = collect_by_id(
        queries.language_id(spark, data_dir), "held_out", "lang_pred", "score"
    )
    assert [row[0] for row in predictions] == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id, _ in labels
    ]
    assert all(0 <= score <= 1 for _, _, score in predictions)
    assert (
        np.mean(
            [row[1] == lang for row, (_, lang) in zip(predictions, labels) if row[0]]
        )
        > 0.97
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*[weights.astype(float) for weights in Network.random(3, 2, rng)])
    symbols = rng.integers(0, 4, (7, 3))
    labels = np.array([0, 1, 1])
    symbols[4:, 0] = PAD
    for weights, gradient in zip(
        network, network.loss_and_gradients(symbols, labels)[1]
    ):
        delta = 1e-6 * rng.normal(size=weights.shape) * (gradient != 0)
        weights += delta
        loss_plus = network.loss_and_gradients(symbols, labels)[0]
        weights -= 2 * delta
        loss_minus = network.loss_and_gradients(symbols, labels)[0]
        weights += delta
        assert delta.any()
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5, abs=0
        )


def test_padding_does_not_affect_probabilities(model):
    symbols = np.array([[*b"abcdef", PAD, PAD, PAD]]).T
    padded_probs = model.network.probabilities(symbols)
    assert padded_probs[:6] == pytest.approx(model.network.probabilities(symbols[:6]))
    assert not padded_probs[6:].any()


def test_labels_each_byte_of_mixed_language_text(model):
    up_text = generate_text("up", 200, 1)
    down_text = generate_text("down", 200, 2)
    expected = ["up"] * len(up_text.encode()) + ["down"] * len(down_text.encode())
    assert np.mean(np.array(model.label_bytes(up_text + down_text)) == expected) > 0.9


def test_handles_edge_case_rows_and_column_name_collision(spark, model):
    mostly_down = generate_text("up", 100_000) + generate_text("down", 300_000)
    texts = [
        None,
        "",
        "12 ?! 😀",
        mostly_down,
        generate_text("up", 9),
        generate_text("up", 9),
    ]
    docs_df = make_documents_df(spark, texts, score=["x"] * len(texts))
    predictions = collect_by_id(
        identify_language(docs_df, model, keep=docs_df.columns), "lang_pred", "score"
    )
    assert predictions[:4] == [
        *[("und", 0.0)] * 3,
        ("down", pytest.approx(0.75, abs=0.02)),
    ]
    assert predictions[4][0] == predictions[5][0] == "up"


def test_fit_is_independent_of_partitioning(labelled, model):
    refit_model = fit_language_model(labelled.repartition(5), FAST_TRAINING)
    assert refit_model.languages == model.languages == ("down", "up")
    assert all(map(np.array_equal, refit_model.network, model.network))


def test_handles_empty_training_set(spark):
    empty_df = make_documents_df(spark, [], lang=[])
    untrained_model = fit_language_model(empty_df)
    assert identify_language(empty_df, untrained_model).count() == 0
    assert collect_by_id(
        identify_language(make_documents_df(spark, ["abc"]), untrained_model),
        "lang_pred",
    ) == ["und"]
