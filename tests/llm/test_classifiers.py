"""Tests for the toxicity and quality classifiers on held-out data. The toxic word used here is made up."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobatlas.llm.classifying import Sample, labelled_sample
from jobatlas.llm.quality import score_quality, train_quality
from jobatlas.llm.queries import quality_scores, read_table, toxicity_scores
from jobatlas.llm.recurrent import Network
from jobatlas.llm.toxicity import (
    WINDOW_WORDS,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    train_toxicity,
)
from tests.builders import make_df, collect_sorted
from tests.llm.samples import make_documents, edge_case_rows, random_text

CLASSIFIERS = [(train_toxicity, score_toxicity), (train_quality, score_quality)]


def make_labels(spark, rows):
    return make_df(spark, "doc_id long, label int", rows)


def insert_word(text, position, word):
    words = text.split()
    return " ".join([*words[:position], word, *words[position:]])


@pytest.fixture(scope="module")
def rudeness():
    texts = [
        insert_word(
            random_text(n, 60, 300), n % 60, f"grumbl{n % 14}" if n % 2 else "fine"
        )
        for n in range(200)
    ]
    return fit_toxicity(Sample(texts, np.arange(200) % 2, 0.5), steps=100)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network._make(
        5 * weights.astype(float) for weights in Network.random(3, 2, rng)
    )
    inputs = rng.normal(size=(5, 3, 4))
    word_mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    labels = np.array([0, 1, 1, 0])
    weight_gradients, input_gradients = network.gradients(inputs, word_mask, labels)
    for values, gradient in zip(
        [*network, inputs], [*weight_gradients, input_gradients], strict=True
    ):
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(
                    np.logaddexp(
                        0, (1 - 2 * labels) * network.logits(inputs, word_mask)
                    ).mean()
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_detects_unseen_toxic_word_variant_at_any_position(rudeness):
    short_text = random_text(1000, 3 * WINDOW_WORDS + 5, 300)
    long_text = random_text(1001, 60_000, 300)
    toxic_texts = [
        insert_word(short_text, position, "GRUMBLers!")
        for position in range(3 * WINDOW_WORDS + 6)
    ]
    toxic_texts += [
        insert_word(long_text, position, "grumbling")
        for position in (0, 31_234, 60_000)
    ]
    assert rudeness.score(pa.array(toxic_texts)).min() >= 0.5
    assert rudeness.score(pa.array([short_text, long_text, "w1", ""])).max() < 0.5


def test_drop_toxic_preserves_non_toxic_rows(spark, rudeness):
    documents_df = make_documents(
        spark,
        [
            (1, None),
            (2, random_text(2, 40, 300)),
            (3, insert_word(random_text(3, 40, 300), 9, "grumbl1")),
        ],
    )
    assert (
        collect_sorted(drop_toxic(documents_df, rudeness))
        == collect_sorted(documents_df)[:2]
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "least_recall"),
    [(toxicity_scores, "toxic", 0, 5, 0.85), (quality_scores, "quality", 1, 3, 0.9)],
)
def test_held_out_accuracy(
    spark, large_sample_dir, query, label, fold, folds, least_recall
):
    labels_df = read_table(spark, large_sample_dir, "labels")
    scored = query(spark, large_sample_dir).join(labels_df, "doc_id", "left").toPandas()
    assert len(scored) == read_table(spark, large_sample_dir, "documents").count()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    held_out = scored[scored.held_out].dropna()
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() > 0.97
        and is_correct.groupby(held_out[label]).mean().min() > least_recall
    )
    assert ((held_out.score - held_out[label]) ** 2).mean() < 0.025


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    baseline_df = quality_scores(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "labels").join(baseline_df, "doc_id")
    flipped_labels_df = labels_df.select(
        "doc_id", F.expr("if(held_out, 1 - quality, quality) AS quality")
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    documents_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted(quality_scores(spark, str(tmp_path))) == collect_sorted(
        baseline_df
    )


def test_sample_respects_limits_without_truncating_texts(large):
    rows = [(doc_id, random_text(doc_id, 20)) for doc_id in range(200)]
    documents_df = make_documents(large, rows)
    labels_df = make_labels(large, [(doc_id, int(doc_id < 4)) for doc_id in range(300)])
    row_limited = labelled_sample(documents_df, labels_df, max_rows=20, max_bytes=10**6)
    assert (
        sorted(row_limited.labels) == [0] * 10 + [1] * 4
        and row_limited.positive_share == 0.02
    )
    byte_limited = labelled_sample(documents_df, labels_df, max_rows=20, max_bytes=600)
    assert 400 < sum(map(len, byte_limited.texts)) <= 600 and set(
        byte_limited.texts
    ) < {text for _, text in rows}


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_handles_edge_case_rows_and_labels(spark, train, score):
    labels_df = make_labels(
        spark,
        [
            (1, 0),
            (2, 1),
            (3, None),
            (4, 1),
            (7, 0),
            (7, 1),
            (8, 0),
            (6, 9),
            (None, 1),
            (99, 0),
        ],
    )
    documents_df = make_documents(spark, edge_case_rows())
    scored = score(documents_df, train(documents_df, labels_df)).collect()
    assert [(row.doc_id, row.text) for row in scored] == edge_case_rows()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert scored[0].score == scored[1].score and scored[6].score == pytest.approx(
        scored[10].score, abs=1e-5
    )


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
@pytest.mark.parametrize(("labels", "predicted"), [([], 0), ([(1, 1)], 1)])
def test_predictions_are_constant_with_fewer_than_two_classes(
    spark, train, score, labels, predicted
):
    documents_df = make_documents(spark, [(1, "one text"), (2, "another")])
    assert (
        collect_sorted(
            score(documents_df, train(documents_df, make_labels(spark, labels))),
            "predicted",
        )
        == [(predicted,)] * 2
    )
