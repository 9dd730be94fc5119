"""Model-based queries over the postings in `stored_jobs`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobatlas.models import (
    classifiers,
    forecast,
    market_clusters,
    regressions,
    role_families,
)
from jobatlas.operators.parallel import repartition_small_input
from jobatlas.sources.datasets import read_dataset


def expected_jobs_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cities have more openings than their population predicts."""
    population = read_dataset(spark, data_dir, "city_population")
    return regressions.expected_jobs_by_population(
        read_dataset(spark, data_dir, "stored_jobs"), population
    )


def remote_growth_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the growth rate of remote work for each job title."""
    return regressions.remote_growth_by_role(
        read_dataset(spark, data_dir, "stored_jobs")
    )


def predict_employment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a posting's employment type from its text."""
    return classifiers.predict_employment_type(
        repartition_small_input(read_dataset(spark, data_dir, "stored_jobs"))
    )


def predict_remote_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a posting is remote, based on its location and text."""
    return classifiers.predict_remote_flag(
        repartition_small_input(read_dataset(spark, data_dir, "stored_jobs"))
    )


def cluster_city_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four groups with similar job markets."""
    return market_clusters.cluster_city_markets(
        read_dataset(spark, data_dir, "stored_jobs")
    )


def forecast_city_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual posting counts per city for July to December 2024."""
    return forecast.forecast_city_postings(read_dataset(spark, data_dir, "stored_jobs"))


def group_role_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each job title to its seniority, role and role family."""
    return role_families.group_role_titles(read_dataset(spark, data_dir, "stored_jobs"))
