"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample of excerpts, which Spark stratifies evenly by language.
It then classifies every byte of every text. Probabilities are mean-pooled over a text's bytes, so a
menu or quotation in another language contributes only in proportion to its length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.adam import Adam
from fleetwright.llm.columns import column, text_or_empty
from fleetwright.llm.gru import PAD, Network
from fleetwright.llm.tasks import map_texts
from fleetwright.plans.sampling import uniform_hash

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling settings and hyperparameters for training the network.

    Attributes:
        max_documents: Maximum number of labelled rows to train on, split evenly across languages.
        excerpt_chars: Length of the excerpt taken from each sampled row, at a random offset.
        sequence_bytes: Length of the training sequences drawn from the excerpts at each step.
        units: Hidden state size per direction.
    """

    max_documents: int = 20_000
    excerpt_chars: int = 512
    sequence_bytes: int = 64
    units: int = 16
    steps: int = 300
    batch_size: int = 64
    learning_rate: float = 0.03
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. ``network`` is None if there are no languages.

    Texts are split into consecutive windows of ``window_bytes`` and scored in batches, so a long
    text costs no more per byte than a short one. Windows are aligned to the start of each text,
    which makes its prediction independent of the other rows.
    """

    languages: tuple[str, ...]
    network: Network | None
    window_bytes: int = 256

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return each text's predicted language, with its mean probability and share of bytes."""
        predictions = [UNDETERMINED] * len(texts)
        scores, shares = np.zeros((2, len(texts)))
        valid_indices = [
            i for i, text in enumerate(texts) if self.languages and _LETTER.search(text)
        ]
        if valid_indices:
            mean_probs, byte_shares = self._pool(
                [texts[i].encode() for i in valid_indices]
            )
            for i, probabilities, language_shares in zip(
                valid_indices, mean_probs, byte_shares
            ):
                best = probabilities.argmax()
                predictions[i] = self.languages[best]
                scores[i], shares[i] = (
                    min(probabilities[best], 1.0),
                    language_shares[best],
                )
        return predictions, scores, shares

    def label_bytes(self, text: str) -> list[str]:
        """Return the most likely language for each byte of a text."""
        encoded = text.encode()
        labels = self.network.probabilities(
            _split_into_windows([encoded], self.window_bytes)[0].T
        ).argmax(1)
        return [self.languages[label] for label in labels.T.ravel()[: len(encoded)]]

    def _pool(self, encoded_texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        windows, offsets = _split_into_windows(encoded_texts, self.window_bytes)
        sums = np.empty((2, len(windows), len(self.languages)))
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            probabilities = self.network.probabilities(windows[batch].T)
            max_probs = probabilities.max(axis=1, keepdims=True)
            sums[0, batch] = probabilities.sum(axis=0).T
            sums[1, batch] = (
                ((probabilities == max_probs) & (max_probs > 0)).sum(axis=0).T
            )
        lengths = np.array([len(encoded) for encoded in encoded_texts])
        mean_probs, byte_shares = (
            np.add.reduceat(sums, offsets, axis=1) / lengths[:, None]
        )
        return mean_probs, byte_shares


def fit_language_model(
    labelled_docs: DataFrame,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model on rows with a language label and at least one letter; duplicates count once.

    The sample depends only on the texts, not on row order or partitioning. If no rows qualify, the
    returned model has no languages.
    """
    sample = _sample_excerpts(labelled_docs, config, text_column, language_column)
    if not sample:
        return LanguageModel((), None)
    languages = sorted({language for language, _ in sample})
    excerpts = [
        [text.encode() for lang, text in sample if lang == target]
        for target in languages
    ]

    rng = np.random.default_rng(config.seed)
    network = Network.random(config.units, len(languages), rng)
    optimiser = Adam(network)
    seq_len = config.sequence_bytes
    for step in range(config.steps):
        labels = rng.integers(len(languages), size=config.batch_size)
        sequences = []
        for label, (excerpt_draw, offset_draw) in zip(
            labels, rng.random((len(labels), 2))
        ):
            excerpt = excerpts[label][int(excerpt_draw * len(excerpts[label]))]
            start = int(offset_draw * max(len(excerpt) - seq_len + 1, 1))
            sequences.append(excerpt[start : start + seq_len])
        _, gradients = network.loss_and_gradients(
            _split_into_windows(sequences, seq_len)[0].T, labels
        )
        optimiser.descend(gradients, config.learning_rate * (1 - step / config.steps))
    return LanguageModel(tuple(languages), network)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns with ``lang_pred``, ``score`` and ``byte_share``.

    ``score`` is the predicted language's mean probability over all bytes of the text, and
    ``byte_share`` is the fraction of bytes classified as that language. Ties are broken by language
    name. Texts that are null or contain no letters get ``und`` with both values 0, as do all texts
    if the model has no languages. Duplicate rows are preserved.
    """
    result_schema = "lang_pred string, score double, byte_share double"
    return map_texts(docs, model.predict, result_schema, text_column, keep)


def _sample_excerpts(
    labelled_docs: DataFrame,
    config: LanguageTrainingConfig,
    text_column: str,
    language_column: str,
) -> list[tuple[str, str]]:
    rows = labelled_docs.select(
        column(language_column).cast("string").alias("language"),
        text_or_empty(text_column).alias("text"),
    ).dropna(subset="language")
    counts = rows.groupBy("language").count().toArrow().to_pydict()
    if not counts["language"]:
        return []
    n_docs = F.map_from_arrays(F.lit(counts["language"]), F.lit(counts["count"]))[
        F.col("language")
    ]
    # Expected rank of each row in a random ordering of its language's rows.
    rank = uniform_hash("language sample", config.seed, "text") * n_docs
    n_offsets = F.greatest(F.length("text") - config.excerpt_chars + 1, F.lit(1))
    start = (uniform_hash("excerpt", config.seed, "text") * n_offsets).cast("int") + 1
    excerpt = F.substring("text", start, F.lit(config.excerpt_chars))
    return (
        rows.filter(rank < config.max_documents / len(counts["language"]))
        .filter(F.col("text").rlike(_LETTER.pattern))
        .select(rank.alias("place"), "language", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("place", "language", "excerpt")
        .select("language", "excerpt")
        .take(config.max_documents)
    )


def _split_into_windows(
    encoded_texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows of ``width`` tokens and the index of each text's first window."""
    offsets = np.cumsum(
        [0, *(math.ceil(len(encoded) / width) for encoded in encoded_texts)]
    )
    tokens = np.full(offsets[-1] * width, PAD, np.int16)
    for encoded, start in zip(encoded_texts, offsets * width):
        tokens[start : start + len(encoded)] = np.frombuffer(encoded, np.uint8)
    return tokens.reshape(-1, width), offsets[:-1]
