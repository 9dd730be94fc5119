"""Compression-based quality scoring: compare a text's size under zstandard dictionaries of good and bad text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from jobatlas.llm.batches import MEGABYTE
from jobatlas.llm.classifying import Sample, labelled_sample, sigmoid, with_scores

# Approximate compression block size. In longer blocks, back-references within the text would outweigh the dictionary.
BLOCK_BYTES = 4096

_COMPRESSION_LEVEL = 3
_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries for bad and good text, and logistic regression weights that map compressed sizes to a probability."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _compression_features(
                texts.cast(pa.binary()).to_pylist(), self.dictionaries
            )
            @ self.weights
        )


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 24 * MEGABYTE,
    dictionary_bytes: int = 64 * 1024,
) -> QualityModel:
    """Train a model on (doc_id, label) rows (1 = good), sampling untruncated texts up to `max_rows` and `max_bytes`.

    If either class is missing, the model gives every text a constant score close to the positive rate.
    """
    return fit_quality(
        labelled_sample(documents, labels, max_rows, max_bytes), dictionary_bytes
    )


def fit_quality(sample: Sample, dictionary_bytes: int) -> QualityModel:
    """Fit the model using out-of-fold features for the regression, since a dictionary overfits its training texts."""
    texts = np.array([text.encode() for text in sample.texts], object)
    labels = sample.labels

    def train_dictionaries(mask: np.ndarray) -> tuple[bytes, bytes]:
        return tuple(
            _train_dictionary(texts[mask & (labels == label)], dictionary_bytes)
            for label in (0, 1)
        )

    positive_rate = sample.positive_share
    features = _compression_features(texts, (b"", b""))
    if not sample.has_both_labels:
        return QualityModel((b"", b""), sample.log_odds * np.eye(features.shape[1])[0])
    fold = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    for held_out in range(_FOLDS):
        features[fold == held_out] = _compression_features(
            texts[fold == held_out], train_dictionaries(fold != held_out)
        )
    # The sample is roughly class-balanced; these weights restore the true class distribution.
    sample_weight = np.where(
        labels == 1,
        positive_rate / labels.mean(),
        (1 - positive_rate) / (1 - labels.mean()),
    )
    return QualityModel(
        train_dictionaries(fold >= 0),
        _fit_logistic_regression(features, labels, sample_weight),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite the `score` and `predicted` columns without a shuffle.

    The score depends only on the full text, so null ids and duplicate rows pass through. A null text is scored
    as an empty string, which favors neither dictionary. Empty input returns an empty result.
    """
    return with_scores(documents, model.score)


def _blocks(text: bytes) -> list[bytes]:
    n_blocks = -(-len(text) // BLOCK_BYTES)
    return [
        text[len(text) * i // n_blocks : len(text) * (i + 1) // n_blocks]
        for i in range(n_blocks)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw text when there is too little training data."""
    blocks = [block for text in texts for block in _blocks(text)]
    if sum(map(len, blocks)) <= max(size, 16 * BLOCK_BYTES):
        return b"".join(blocks)
    return zstandard.train_dictionary(
        size, blocks, k=200, d=6, split_point=1.0, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    """Return compressed sizes excluding frame headers, which carry no information about the text."""
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    header_size = len(compress(b""))
    return np.array(
        [
            sum(len(compress(block)) - header_size for block in _blocks(text))
            for text in texts
        ],
        float,
    )


def _compression_features(
    texts: Sequence[bytes], dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Build per-text features: intercept, normalized compressed size difference, log compression ratio and a length term.

    The difference shrinks for text that is very short, or so repetitive that it needs no dictionary. The
    length and compression ratio features let the regression account for this.
    """
    bad_size, good_size = (
        _compressed_sizes(texts, dictionary) + 1 for dictionary in dictionaries
    )
    raw_size = np.array([len(text) + 1 for text in texts], float)
    size_diff = 10 * (bad_size - good_size) / (bad_size + good_size)
    inv_sqrt_length = 10 / np.sqrt(raw_size + 10)
    return np.stack(
        [
            np.ones_like(raw_size),
            size_diff,
            np.log(good_size / raw_size),
            inv_sqrt_length,
        ],
        axis=1,
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    ridge: float = 0.1,
) -> np.ndarray:
    """Fit by Newton's method, halving any step that would increase the loss, until the loss converges."""

    def loss(weights: np.ndarray) -> float:
        return (
            sample_weight @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        predicted = sigmoid(features @ weights)
        hessian = features.T * (
            sample_weight * predicted * (1 - predicted)
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            features.T @ (sample_weight * (predicted - labels)) + ridge * weights,
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < 1e-9:
            return weights
        weights = weights - step
