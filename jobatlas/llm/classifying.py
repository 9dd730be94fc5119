"""Shared text classifier utilities: size-limited training samples and batch scoring without a shuffle."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.llm.batches import limit_batch_bytes, text_slices
from jobatlas.llm.corpus import select_ids_and_texts, sample_by_hash, sanitize_text
from jobatlas.operators.lookup import lookup_join
from jobatlas.sources.folders import materialize


class Sample(NamedTuple):
    """Sampled distinct texts and their labels, plus the positive rate across all distinct labelled texts."""

    texts: list[str]
    labels: np.ndarray
    positive_share: float

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def log_odds(self) -> float:
        """Log-odds of the positive class, smoothed to stay finite when only one class is present."""
        return np.log((self.positive_share + 1e-6) / (1 - self.positive_share + 1e-6))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Sample full texts for (doc_id, label) rows, capping each class at half of `max_rows` and `max_bytes`.

    Texts are selected in hash order, so the sample is independent of partitioning.
    Labels other than 0 and 1, including null, are ignored. A text with both labels counts as 1.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    ).filter(F.col("label").isin(0, 1))
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    texts = select_ids_and_texts(documents).withColumn("text_hash", F.xxhash64("text"))
    text_sizes = texts.select(
        "doc_id", "text_hash", F.octet_length("text").alias("bytes")
    )
    deduped = materialize(
        lookup_join(text_sizes, valid_labels, ["doc_id"], "inner")
        .groupBy("text_hash", "bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    )
    sampled = {}
    for label in (0, 1):
        remaining_bytes = max_bytes // 2
        candidates = deduped.filter(
            (F.col("label") == label) & (F.col("bytes") <= remaining_bytes)
        )
        for row in sample_by_hash(candidates, "text_hash", max_rows // 2):
            if row.bytes <= remaining_bytes:
                sampled[row.doc_id, row.text_hash] = label
                remaining_bytes -= row.bytes
    keys = pa.table(
        list(np.array(list(sampled), np.int64).reshape(-1, 2).T),
        ["doc_id", "text_hash"],
    )
    keys_df = documents.sparkSession.createDataFrame(keys)
    rows = (
        texts.join(F.broadcast(keys_df), ["doc_id", "text_hash"], "left_semi")
        .distinct()
        .collect()
    )
    rows.sort(key=lambda row: row.text_hash)
    pos_rate = deduped.agg(F.coalesce(F.avg("label"), F.lit(0.0))).collect()[0][0]
    return Sample(
        [row.text for row in rows],
        np.array([sampled[row.doc_id, row.text_hash] for row in rows]),
        pos_rate,
    )


def with_scores(
    documents: DataFrame, score_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Add `score` and `predicted` (1 if score >= 0.5, else 0), replacing any existing columns with those names."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [np.empty(0), *(score_fn(texts[rows]) for rows in text_slices(texts))]
            )
        )

    limit_batch_bytes(documents.sparkSession)
    # Mark the UDF as nondeterministic so a filter on the score does not make Spark evaluate it twice.
    scorer = F.arrow_udf(score_batch, "double").asNondeterministic()
    return documents.withColumn("score", scorer(sanitize_text())).withColumn(
        "predicted", F.expr("int(score >= 0.5)")
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
