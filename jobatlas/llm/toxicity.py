"""Toxicity scoring using a bidirectional GRU with attention pooling over character and word inputs.

Each word is represented by its embedding concatenated with the max-pooled embeddings of its character
n-grams, so unseen forms of a known stem are recognised. A text's score is the maximum over its overlapping
windows, so toxic content is not diluted in long documents. Labels are per document, so training also uses
the window that currently scores highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from jobatlas.llm.batches import (
    MEGABYTE,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
)
from jobatlas.llm.classifying import Sample, labelled_sample, with_scores
from jobatlas.llm.corpus import wrap_rows_in_struct, sanitize_text
from jobatlas.llm.recurrent import Adam, Network
from jobatlas.llm.words import Words, mix64, split_normalized_words

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_EMBEDDING_SIZE = 4
_HIDDEN_SIZE = 8
_WINDOWS_PER_BATCH = 1024
# Number of (clean, toxic) texts per training batch.
_BATCH_TEXTS = (12, 4)
_TABLE_RATE_FACTOR = 10


class _EncodedTexts(NamedTuple):
    """Texts encoded for the network: word and n-gram keys per distinct word, and windows of word ids."""

    word_keys: np.ndarray
    gram_keys: np.ndarray
    gram_bounds: np.ndarray
    windows: np.ndarray
    window_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _EncodedTexts:
        """Encode texts as sliding windows, aligning the last window with the end of its text.

        Only texts shorter than one window are padded, using the id -1.
        """
        words = split_normalized_words(texts)
        word_ids, word_keys = pd.factorize(words.hashes())
        occurrence_idx = np.empty(len(word_keys), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))

        last_start = np.maximum(words.counts - WINDOW_WORDS, 0)
        num_windows = np.where(words.counts > 0, -(-last_start // WINDOW_STRIDE) + 1, 0)
        text_idx = np.repeat(np.arange(len(texts)), num_windows)
        start = np.minimum(
            concat_ranges(np.zeros_like(num_windows), num_windows) * WINDOW_STRIDE,
            last_start[text_idx],
        )
        positions = words.bounds[text_idx] + start + np.arange(WINDOW_WORDS)[:, None]
        windows = np.where(
            positions < words.bounds[text_idx + 1],
            word_ids.take(positions, mode="clip"),
            -1,
        )
        return cls(
            word_keys, *_character_ngrams(words, occurrence_idx), windows, text_idx
        )


def _character_ngrams(
    words: Words, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys for each selected word's 3- to 8-byte prefixes and later 5-byte n-grams, plus per-word offsets."""
    start = words.start[indices]
    length = words.end[indices] - words.start[indices]
    num_prefixes = np.clip(length - 2, 1, 6)
    counts = num_prefixes + np.maximum(length - 5, 0)
    word = np.repeat(np.arange(len(indices)), counts)
    ngram_idx = concat_ranges(np.zeros_like(counts), counts)
    offset = np.maximum(ngram_idx - num_prefixes[word] + 1, 0)
    packed = words.packed_bytes(
        start[word] + offset,
        np.where(offset, 5, np.minimum(ngram_idx + 3, length[word])),
    )
    return mix64(np.where(offset, ~packed, packed)), lengths_to_offsets(counts)


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of word and n-gram keys, its embedding table and the network.

    `table` has one column per vocabulary key and a final column for all out-of-vocabulary keys.
    """

    vocabulary: pd.Index
    table: np.ndarray
    network: Network

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum probability over each text's windows, or 0 for a text with no words."""
        encoded = _EncodedTexts.of(texts)
        scores = np.zeros(len(texts))
        logits = self._window_logits(self._embed(encoded)[0], encoded.windows)
        np.maximum.at(scores, encoded.window_text, 1 / (1 + np.exp(-logits)))
        return scores

    def learn(
        self, texts: pa.Array, labels: np.ndarray, optimizer: Adam, rate: float
    ) -> None:
        """Run one gradient descent step on the highest-scoring window of each text."""
        encoded = _EncodedTexts.of(texts)
        if not len(encoded.window_text):
            return
        vectors, word_columns, ngram_columns = self._embed(encoded)
        by_score = np.lexsort(
            [-self._window_logits(vectors, encoded.windows), encoded.window_text]
        )
        top_idx = by_score[np.unique(encoded.window_text, return_index=True)[1]]
        windows = encoded.windows[:, top_idx]
        grads, input_grads = self.network.gradients(
            *_build_inputs(vectors, windows), labels[encoded.window_text[top_idx]]
        )
        optimizer.step(grads, rate)

        updates = np.zeros_like(vectors)
        np.add.at(updates.T, windows, _TABLE_RATE_FACTOR * rate * input_grads.mT)
        word_ids = np.unique(windows[windows >= 0])
        counts = np.diff(encoded.gram_bounds)[word_ids]
        columns = ngram_columns[concat_ranges(encoded.gram_bounds[word_ids], counts)]
        word = np.repeat(word_ids, counts)
        is_max = self.table[:, columns] == vectors[_EMBEDDING_SIZE:, word]
        np.subtract.at(
            self.table.T, word_columns[word_ids], updates[:_EMBEDDING_SIZE, word_ids].T
        )
        np.subtract.at(
            self.table.T, columns, (is_max * updates[_EMBEDDING_SIZE:, word]).T
        )
        self.table[:, -1] = 0

    def _embed(
        self, encoded: _EncodedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an embedding per distinct word plus a zero padding vector, and the word and n-gram table columns."""
        words, ngrams = (
            self.vocabulary.get_indexer(keys)
            for keys in (encoded.word_keys, encoded.gram_keys)
        )
        pooled = np.maximum.reduceat(
            self.table.take(ngrams, axis=1), encoded.gram_bounds[:-1], axis=1
        )
        return (
            np.pad(
                np.concatenate([self.table.take(words, axis=1), pooled]),
                [(0, 0), (0, 1)],
            ),
            words,
            ngrams,
        )

    def _window_logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = np.empty(windows.shape[1])
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            logits[batch] = self.network.logits(
                *_build_inputs(vectors, windows[:, batch])
            )
        return logits


def _build_inputs(
    vectors: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return vectors.take(windows, axis=1).swapaxes(0, 1), windows >= 0


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 16 * MEGABYTE,
    steps: int = 200,
) -> ToxicityModel:
    """Fit a model to (doc_id, label) rows, using a sample of whole texts capped at `max_rows` and `max_bytes`.

    Training is deterministic. If either class is missing, training is skipped and every text with at least
    one word scores approximately the positive class rate.
    """
    model = fit_toxicity(labelled_sample(documents, labels, max_rows, max_bytes), steps)
    release_memory()
    return model


def fit_toxicity(sample: Sample, steps: int) -> ToxicityModel:
    rng = np.random.default_rng(0)
    network = Network.random(2 * _EMBEDDING_SIZE, _HIDDEN_SIZE, rng)
    if not sample.has_both_labels:
        network.output[:], network.output_bias[:] = 0, sample.log_odds
        return ToxicityModel(
            pd.Index([], np.uint64), np.zeros((_EMBEDDING_SIZE, 1), np.float32), network
        )

    # With random weights, the top-scoring window would rarely be the toxic one and the model would overfit to its
    # words. Initialize the first feature with each key's toxicity score and connect one unit per direction to it.
    vocabulary, key_scores = _score_toxic_keys(sample)
    table = rng.normal(0, 0.01, (_EMBEDDING_SIZE, len(vocabulary))).astype(np.float32)
    table[0] += 3 * key_scores
    network.feed[:, 2 * _HIDDEN_SIZE, [0, _EMBEDDING_SIZE]] = 0.5
    network.attention[[0, _HIDDEN_SIZE]] = network.output[[0, _HIDDEN_SIZE]] = 4
    network.output_bias[:] = -1

    model = ToxicityModel(vocabulary, np.pad(table, [(0, 0), (0, 1)]), network)
    optimizer = Adam(network)
    texts = pa.array(sample.texts, pa.string())
    by_label = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    for step in range(steps):
        batch = np.concatenate(
            [
                rng.choice(rows, count)
                for rows, count in zip(by_label, _BATCH_TEXTS, strict=True)
            ]
        )
        model.learn(
            texts.take(batch),
            sample.labels[batch],
            optimizer,
            rate=0.01 * (1 - step / steps),
        )
    # Prior correction: the class ratio in the training batches differs from that of the corpus.
    network.output_bias[:] += sample.log_odds - np.log(
        _BATCH_TEXTS[1] / _BATCH_TEXTS[0]
    )
    return model


def _score_toxic_keys(sample: Sample) -> tuple[pd.Index, np.ndarray]:
    """Return the keys found in multiple toxic texts, with scores that approach 1 for keys rare in clean texts."""

    def iter_text_keys(label: int) -> Iterator[np.ndarray]:
        # Deduplicate by minimum shingle hash, which near-duplicates usually share, to avoid inflating their key counts.
        texts = (
            pa.array([text], pa.string())
            for text in compress(sample.texts, sample.labels == label)
        )
        deduped = {
            min(split_normalized_words(text).grams(8)[0].tolist(), default=i): text
            for i, text in enumerate(texts)
        }
        for encoded in map(_EncodedTexts.of, deduped.values()):
            yield pd.unique(np.append(encoded.word_keys, encoded.gram_keys))

    keys, toxic_counts = np.unique(
        np.concatenate(list(iter_text_keys(1))), return_counts=True
    )
    vocabulary = pd.Index(keys[toxic_counts > 1])
    toxic_counts = toxic_counts[toxic_counts > 1]
    # Smooth with a pseudocount of two clean texts per key so that rare keys do not score too highly.
    total_counts = np.append(toxic_counts + 2, 0)
    for keys in iter_text_keys(0):
        total_counts[vocabulary.get_indexer(keys)] += 1
    return vocabulary, (toxic_counts / total_counts[:-1]) ** 8


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` and `predicted` columns without a shuffle, overwriting existing columns of the same names.

    The score depends only on the full text, so null ids and duplicate rows pass through. A null text, or
    one without letters or digits, scores 0. Empty input gives empty output.
    """
    return with_scores(documents, model.score)


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that the model classifies as toxic, leaving the others unchanged."""
    return (
        score_toxicity(wrap_rows_in_struct(documents, text=sanitize_text()), model)
        .where("predicted = 0")
        .select("row.*")
    )
