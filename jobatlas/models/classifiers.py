"""Text classifiers that impute missing posting attributes.

Both are logistic regressions on hashed token features. Feature hashing needs no vocabulary, so the
model size is independent of the corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.schemas import JOB_KEY
from jobatlas.sources.folders import materialize

EMPLOYMENT_TYPES = ("full time", "contract", "part time", "internship")
TRAIN_BEFORE = date(2024, 7, 1)
FEATURES = 2**14
# Convergence tolerance on the relative change in loss. Training has no effective iteration limit.
TOLERANCE = 1e-6


def predict_employment_type(
    jobs: DataFrame, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the most likely employment type of each posting outside the training set."""
    words = _words("job_title", "job_description")
    scored = _predict_label_probabilities(
        jobs, "employment_type", EMPLOYMENT_TYPES, words, train_before
    )
    argmax_position = F.array_position(
        "probabilities", F.array_max("probabilities")
    ).cast("int")
    predicted = F.element_at(F.lit(list(EMPLOYMENT_TYPES)), argmax_position)
    return scored.select(*JOB_KEY, "employment_type", predicted.alias("predicted_type"))


def predict_remote_flag(
    jobs: DataFrame, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability of remote work for each posting outside the training set."""
    words = _words("job_location", "job_description")
    scored = _predict_label_probabilities(
        jobs, "remote", ("false", "true"), words, train_before
    )
    remote_probability = F.col("probabilities")[1]
    prediction_cols = {
        "remote_probability": remote_probability,
        "predicted_remote": remote_probability >= 0.5,
    }
    return scored.withColumns(prediction_cols).select(
        *JOB_KEY, "remote", *prediction_cols
    )


def _words(short_field: str, long_field: str) -> Column:
    """Tokenize two fields, uppercasing the short one so that its tokens become separate features."""
    text = F.concat_ws(" ", F.upper(short_field), long_field)
    return F.split(text, r"[^\p{L}\p{N}]+")


def _predict_label_probabilities(
    jobs: DataFrame,
    target: str,
    labels: Sequence[str],
    words: Column,
    train_before: date,
) -> DataFrame:
    """Train on labelled postings before `train_before` and score the rest, with `probabilities` in `labels` order."""
    is_training = F.col(target).isin(*labels) & (
        F.col("date_posted") < F.lit(train_before).cast("timestamp_ntz")
    )
    train_df = jobs.filter(is_training)
    inference_df = jobs.filter(~is_training.eqNullSafe(True))
    # Safe to collect: the training set only contains the few values in `labels`.
    distinct_labels = {row[0] for row in train_df.select(target).distinct().collect()}
    train_labels = [label for label in labels if label in distinct_labels]
    if len(train_labels) < 2:
        # Too few classes to fit: assign probability 1 to the only observed label, or to the first if there is none.
        fallback_label = (train_labels or labels)[0]
        return inference_df.withColumn(
            "probabilities", F.lit([float(label == fallback_label) for label in labels])
        )

    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True
    )
    label = F.array_position(F.lit(train_labels), F.col(target)) - 1
    examples = hashing_tf.transform(
        train_df.select(words.alias("words"), label.alias("label"))
    )
    # The L1 term of the elastic net penalty zeroes out the many uninformative features.
    estimator = LogisticRegression(
        maxIter=2**31 - 1, tol=TOLERANCE, regParam=0.02, elasticNetParam=0.5
    )
    model = estimator.fit(materialize(examples.drop("words")))
    scored = model.transform(
        hashing_tf.transform(
            inference_df.select(*JOB_KEY, target, words.alias("words"))
        )
    )
    probs = vector_to_array("probability")
    ordered_probs = (
        probs[train_labels.index(label)] if label in train_labels else F.lit(0.0)
        for label in labels
    )
    return scored.withColumn("probabilities", F.array(*ordered_probs))
