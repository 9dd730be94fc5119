"""Tests for model quality on held-out data and model behaviour on sparse or degenerate inputs."""

from __future__ import annotations

import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobatlas.models import classifiers, market_clusters
from jobatlas.models.classifiers import (
    EMPLOYMENT_TYPES,
    predict_employment_type,
    predict_remote_flag,
)
from jobatlas.models.forecast import forecast_city_postings
from jobatlas.models.free_text_places import geocode_free_text
from jobatlas.models.market_clusters import SHARES, cluster_city_markets
from jobatlas.models.role_families import group_role_titles
from jobatlas.operators.geocoding import Gazetteer
from jobatlas.queries import predictions
from jobatlas.schemas import GAZETTEER_ENTRY, JOB
from jobatlas.sources.datasets import read_dataset, read_gazetteer
from tests.builders import GAZETTEER, make_df, job, collect_sorted
from tests.comparison import sql_rows

LATER = datetime(2024, 7, 1)


def gain_over_majority_baseline(pairs):
    """Return the accuracy of (label, prediction) pairs minus the majority-class baseline accuracy."""
    labels = [label for label, _ in pairs]
    return (
        sum(label == prediction for label, prediction in pairs)
        - max(map(labels.count, set(labels)))
    ) / len(pairs)


def test_employment_type_beats_majority_baseline_on_holdout(spark, sample_dir):
    pairs = collect_sorted(
        predictions.predict_employment_type(spark, sample_dir),
        "employment_type",
        "predicted_type",
    )
    assert {prediction for _, prediction in pairs} <= set(EMPLOYMENT_TYPES)
    assert (
        gain_over_majority_baseline(
            [pair for pair in pairs if pair[0] in EMPLOYMENT_TYPES]
        )
        > 0.2
    )


def test_remote_flag_beats_majority_baseline_on_holdout(spark, sample_dir):
    scored_rows = predictions.predict_remote_flag(spark, sample_dir).collect()
    assert all(0 <= row.remote_probability <= 1 for row in scored_rows)
    assert all(
        row.predicted_remote == (row.remote_probability >= 0.5) for row in scored_rows
    )
    labelled_pairs = [
        (row.remote == "true", row.predicted_remote)
        for row in scored_rows
        if row.remote != "none"
    ]
    assert gain_over_majority_baseline(labelled_pairs) > 0.2


def test_prediction_uses_text_without_label_leakage(spark):
    descriptions = {
        "contract": "paid at a day rate",
        "internship": "earns course credit",
    }
    rows = [
        job(f"{label} {n}", employment_type=label, job_description=descriptions[label])
        for label in descriptions
        for n in range(20)
    ]
    rows += [
        job(
            "mislabelled",
            employment_type="contract",
            job_description=descriptions["internship"],
            date_posted=LATER,
        ),
        job(
            "undated",
            employment_type="internship",
            job_description=descriptions["contract"],
            date_posted=None,
        ),
        job("wordless", employment_type="none", job_title="", job_description=""),
    ]
    predicted = dict(
        collect_sorted(
            predict_employment_type(make_df(spark, JOB, rows)),
            "job_id",
            "predicted_type",
        )
    )
    assert predicted.pop("wordless") in descriptions
    assert predicted == {"mislabelled": "internship", "undated": "contract"}


@pytest.mark.parametrize(
    ("training", "probability"), [([], 0.0), ([job("a", remote="true")], 1.0)]
)
def test_prediction_handles_empty_or_single_class_training_data(
    spark, training, probability
):
    scored_df = predict_remote_flag(
        make_df(spark, JOB, [*training, job("b", remote="none")])
    )
    assert collect_sorted(scored_df, "job_id", "remote_probability") == [
        ("b", probability)
    ]


def test_market_clusters_are_a_converged_kmeans_solution(spark, sample_dir):
    markets_pdf = predictions.cluster_city_markets(spark, sample_dir).toPandas()
    points = markets_pdf[list(SHARES)].to_numpy()
    clusters = markets_pdf["cluster"].to_numpy()
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), clusters]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() < 0.65 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("flags", [[], ["true", "true"], ["true", "true", "false"]])
def test_clustering_handles_fewer_distinct_markets_than_clusters(spark, flags):
    rows = [
        job(f"{i} {n}", city_geopy=f"city {i}", remote=flag)
        for i, flag in enumerate(flags)
        for n in range(5)
    ]
    excluded_rows = [
        job("too few"),
        *(job(f"unplaced {n}", city_geopy="nan") for n in range(5)),
    ]
    result = collect_sorted(
        cluster_city_markets(make_df(spark, JOB, rows + excluded_rows)),
        "remote_share",
        "cluster",
    )
    assert len(result) == len(flags)
    assert (
        len(set(result)) == len({cluster for _, cluster in result}) == len(set(flags))
    )


def test_forecast_beats_the_historical_mean(spark, large_sample_dir):
    baseline_sql = """
        WITH history AS (FROM {{parts/placed_jobs}} WHERE date_posted < '2024-07-01')
        SELECT city, country, count(*) / (SELECT datediff('month', min(date_posted), DATE '2024-07-01') FROM history)
        FROM history GROUP BY city, country"""
    mean_by_city = {
        (city, country): mean_jobs
        for city, country, mean_jobs in sql_rows(large_sample_dir, baseline_sql)
    }
    rows = predictions.forecast_city_postings(spark, large_sample_dir).collect()
    assert len(rows) == 6 * len(mean_by_city)
    squared_error = sum((row.forecast_jobs - row.actual_jobs) ** 2 for row in rows)
    assert squared_error < 0.75 * sum(
        (mean_by_city[row.city, row.country] - row.actual_jobs) ** 2 for row in rows
    )


def test_forecast_of_constant_series_ignores_postings_after_cutoff(spark):
    history = [
        job(f"{month} {n}", date_posted=datetime(2024, month, 28))
        for month in range(1, 7)
        for n in range(3)
    ]
    held_out = [
        job("a", date_posted=LATER),
        job("b", date_posted=LATER, city_geopy="new"),
        job("c", date_posted=None),
    ]
    result = collect_sorted(
        forecast_city_postings(make_df(spark, JOB, history + held_out))
    )
    assert result == [
        ("alby", "norland", date(2024, month, 1), pytest.approx(3), month == 7)
        for month in range(7, 13)
    ]
    assert forecast_city_postings(make_df(spark, JOB, held_out)).count() == 0


def test_titles_group_by_wording_and_by_skills(spark):
    data_titles = (
        ["data engineer"] * 200
        + ["etl developer"] * 50
        + ["Ingénieur Données", "pipe fitter"]
    )
    ml_titles = ["ml engineer"] * 99 + ["sr. machine learning eng, ads team"]
    families = {
        "data engineer": ("['etl', 'sql']", data_titles),
        "machine learning engineer": ("['torch', 'sql']", ml_titles),
        "cook": ("none", ["cook", "junior cook (urgent)"]),
    }
    title_keywords = [
        (title, keywords)
        for keywords, titles in families.values()
        for title in [*titles, "none", ""]
    ]
    jobs_df = make_df(
        spark,
        JOB,
        [
            job(str(n), job_title=title, keywords=keywords)
            for n, (title, keywords) in enumerate(title_keywords)
        ],
    )
    expected = {
        (title, family, len(titles))
        for family, (_, titles) in families.items()
        for title in titles
    }
    assert collect_sorted(
        group_role_titles(jobs_df), "job_title", "role_family", "family_jobs"
    ) == sorted(expected)


def test_free_text_geocoding_resolves_exact_phrase_and_fuzzy_matches(spark):
    extra_entries = [
        ("brix, norland", "Brix, Norland"),
        ("dale, north shire", "Dale, Norland"),
        ("su", "Sudland"),
    ]
    cases = {
        "alby": ("alby", "norland", "exact"),
        "12 brix lane, alby": ("alby", "norland", "phrase"),
        "greater cotton area (on-site)": ("cötton", "norland", "phrase"),
        "alb": ("alby", "norland", "phrase"),
        "brix / alby": ("brix city", "sudland", "phrase"),
        "brix, north shire": ("brix", "norland", "phrase"),
        "our office in brix norland": ("brix", "norland", "phrase"),
        "1 " + "very " * 5_000 + "near alby": ("alby", "norland", "phrase"),
        "cottn": ("cötton", "norland", "fuzzy"),
        "remote - su": (None, "sudland", "phrase"),
        "alby, sudland": (None, "sudland", "phrase"),
        **dict.fromkeys(
            ["", "na", "remote", "anywhere 🌍", "atlantis"], (None, None, "unresolved")
        ),
    }
    postings_df = make_df(spark, "location string", zip([*cases, "ALBY", "None", None]))
    result_df = geocode_free_text(
        postings_df,
        Gazetteer(make_df(spark, GAZETTEER_ENTRY, GAZETTEER + extra_entries)),
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted(
            result_df, "job_location", "city", "country", "method"
        )
    } == cases


def test_free_text_geocoding_resolves_held_out_and_misspelled_locations(
    spark, sample_dir
):
    places_with_country_sql = "FROM {{parts/gazetteer_places}} WHERE query LIKE '%, ' || country ORDER BY query"
    rng = random.Random(8)
    held_out = rng.sample(sql_rows(sample_dir, places_with_country_sql), 300)
    expected = {}
    for query, *place in held_out:
        # The typos and street addresses are synthetic.
        typo_index = rng.randrange(len(query))
        mistyped = query[:typo_index] + "x" + query[typo_index + 1 :]
        variants = (
            query,
            mistyped,
            f"7 mill road, {query}",
            f"{query} (remote possible)",
        )
        expected.update(dict.fromkeys(variants, tuple(place)))
    entries_df = read_dataset(spark, sample_dir, "gazetteer").where(
        ~F.col("query").isin([row[0] for row in held_out])
    )
    result_df = geocode_free_text(
        make_df(spark, "location string", zip(expected)), Gazetteer(entries_df)
    )
    correct_count = sum(
        expected[row.job_location] == (row.city, row.country)
        for row in result_df.collect()
    )
    assert correct_count > 0.97 * len(expected)


def test_free_text_geocoding_agrees_with_stored_geocoder_responses(spark, sample_dir):
    expected = dict(
        sql_rows(sample_dir, "SELECT query, address FROM {{learn_gazetteer_entries}}")
    )
    result_df = geocode_free_text(
        make_df(spark, "location string", zip(expected)),
        read_gazetteer(spark, sample_dir),
    )
    predicted = collect_sorted(
        result_df.select("job_location", F.concat_ws(", ", "city", "country"))
    )
    assert sum(expected[text] == address for text, address in predicted) > 0.9 * len(
        expected
    )


def test_role_family_is_matched_anywhere_in_title(spark):
    family_by_title = {
        "data engineer": "data engineer",
        "acme - data engineer": "data engineer",
        "remote - data engineer": "data engineer",
        "engineer, machine learning": "machine learning engineer",
        "ml engineer": "machine learning engineer",
        " ii": None,
        "none (remote)": None,
    }
    jobs_df = make_df(
        spark,
        JOB,
        [job(title, job_title=title, keywords="none") for title in family_by_title],
    )
    assert (
        dict(collect_sorted(group_role_titles(jobs_df), "job_title", "role_family"))
        == family_by_title
    )


def test_classifier_converges_before_max_iterations(spark, sample_dir, monkeypatch):
    original_fit = classifiers.LogisticRegression.fit
    models = []

    def fit_and_capture(estimator, df):
        models.append(original_fit(estimator, df))
        return models[-1]

    monkeypatch.setattr(classifiers.LogisticRegression, "fit", fit_and_capture)
    predictions.predict_remote_flag(spark, sample_dir)
    *_, previous_loss, final_loss = models[0].summary.objectiveHistory
    assert models[0].summary.totalIterations < models[
        0
    ].getMaxIter() and final_loss == pytest.approx(previous_loss, rel=1e-5)


def test_clustering_raises_clear_error_when_restarts_are_exhausted(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(market_clusters, "MAX_STARTS", 2)
    monkeypatch.setattr("pyspark.ml.clustering.KMeansSummary.clusterSizes", [1, 0])
    with pytest.raises(RuntimeError, match="ask for fewer"):
        cluster_city_markets(read_dataset(spark, sample_dir, "stored_jobs"))
