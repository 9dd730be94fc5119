"""Serving tables: postings and cities with standardized place names, and posting counts per city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.places import geocoded_place
from jobatlas.operators.parallel import run_concurrently
from jobatlas.schemas import PLACE
from jobatlas.sources.store import Store


def serving_jobs(jobs: DataFrame) -> DataFrame:
    """Select the analyst-facing columns from the cleaned postings."""
    detail_columns = (
        "company_name",
        "employment_type",
        "job_title",
        "job_description",
        "job_location",
        "keywords",
    )
    return jobs.select(
        "date_posted", "job_id", "remote", *geocoded_place(), *detail_columns
    )


def serving_population(population: DataFrame) -> DataFrame:
    """Select the analyst-facing columns from the population table."""
    return population.select(
        "population",
        "pop2024",
        "pop2023",
        *geocoded_place(),
        "growthrate",
        "type",
        "rank",
    )


def jobs_per_location(jobs: DataFrame, cities: DataFrame) -> DataFrame:
    """Count postings for each listed city that has any. Duplicate (city, country) rows each get the full count."""
    # Aggregate before the join to avoid skew: one city accounts for a third of all postings.
    return join_population(
        jobs.groupBy(*PLACE).agg(F.count("*").alias("num_of_jobs")), cities
    )


def join_population(job_counts: DataFrame, cities: DataFrame) -> DataFrame:
    """Join (city, country, num_of_jobs) to cities with a non-null population, ordered by ascending population."""
    joined = cities.filter(F.col("population").isNotNull()).join(
        job_counts, list(PLACE)
    )
    return joined.select(*cities.columns, "num_of_jobs").orderBy(
        "population", F.desc("num_of_jobs")
    )


def rebuild_serving_tables(warehouse: Store) -> None:
    """Rebuild the three serving tables from `jobs_clean` and `population`."""
    jobs, cities = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            "serving_jobs", serving_jobs(warehouse.read("jobs_clean"))
        ),
        lambda: warehouse.replace(
            "serving_population", serving_population(warehouse.read("population"))
        ),
    )
    warehouse.replace("jobs_per_location", jobs_per_location(jobs, cities))
