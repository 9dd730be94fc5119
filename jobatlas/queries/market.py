"""Job market queries over `stored_jobs` and `city_population`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobatlas.reports import (
    cities,
    duplicates,
    estimates,
    roles,
    searches,
    totals,
    trends,
)
from jobatlas.sources.datasets import read_dataset


def _read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_jobs")


def _read_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "city_population")


def best_row_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the city list to one row per standardized city and country."""
    return cities.best_row_per_city(_read_population(spark, data_dir))


def count_by_city_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per geocoded city and country, including places missing from the city list."""
    return cities.jobs_per_place(_read_jobs(spark, data_dir)).withColumnRenamed(
        "num_of_jobs", "count"
    )


def top_cities_by_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by posting count, with their populations."""
    return cities.top_cities_by_jobs(
        _read_jobs(spark, data_dir), _read_population(spark, data_dir)
    )


def jobs_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute postings per 100,000 residents for each city."""
    return cities.jobs_per_capita(
        _read_jobs(spark, data_dir), _read_population(spark, data_dir)
    )


def city_job_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's growth in postings and population from 2023 to 2024."""
    return cities.city_job_growth(
        _read_jobs(spark, data_dir), _read_population(spark, data_dir)
    )


def jobs_by_city_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute openings per capita and remote share for each city size bucket."""
    return cities.jobs_by_city_size(
        _read_jobs(spark, data_dir), _read_population(spark, data_dir)
    )


def top_roles_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent job titles in each city."""
    return cities.top_roles_per_city(_read_jobs(spark, data_dir))


def employer_concentration_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each city's postings are among employers."""
    return cities.employer_concentration_by_city(_read_jobs(spark, data_dir))


def approx_employers_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employers per city, per country and overall."""
    return estimates.approx_employers_per_place(_read_jobs(spark, data_dir))


def remote_jobs_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count remote postings per month, with their share and change."""
    return trends.remote_jobs_trend(_read_jobs(spark, data_dir))


def jobs_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare posting counts between the current and previous reporting years."""
    return trends.jobs_per_period(_read_jobs(spark, data_dir))


def employment_types_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of employment types for each year."""
    return trends.employment_types_by_year(_read_jobs(spark, data_dir))


def running_count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting with the running count for its employment type."""
    return trends.running_count_by_type(_read_jobs(spark, data_dir))


def employment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postings numbered in date order."""
    return trends.employment_timeline(_read_jobs(spark, data_dir))


def job_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings and employers by year, country, employment type and remote flag, with all subtotals."""
    return totals.job_market_totals(_read_jobs(spark, data_dir))


def most_common_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent job titles."""
    return roles.most_common_roles(_read_jobs(spark, data_dir))


def approx_frequent_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, find the job titles that account for roughly 0.5% or more of postings."""
    return estimates.approx_frequent_roles(_read_jobs(spark, data_dir))


def keyword_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly demand for each skill."""
    return roles.keyword_demand_by_month(_read_jobs(spark, data_dir))


def frequent_keyword_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four skills that appear in at least 1% of postings."""
    return roles.frequent_keyword_sets(_read_jobs(spark, data_dir))


def retitled_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that are stored under multiple titles."""
    return duplicates.retitled_postings(_read_jobs(spark, data_dir))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies that an employer repeatedly reposts."""
    return duplicates.repost_chains(_read_jobs(spark, data_dir))


def same_job_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster job IDs that refer to the same vacancy."""
    return duplicates.same_job_clusters(_read_jobs(spark, data_dir))


def saved_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each saved search against the stored postings."""
    saved_searches = read_dataset(spark, data_dir, "saved_searches")
    return searches.saved_search_matches(saved_searches, _read_jobs(spark, data_dir))


def cities_for_search(
    spark: SparkSession, data_dir: str, query: str | None = "data engineer"
) -> DataFrame:
    """Report jobs matching `query` per capita, by city."""
    return searches.cities_for_search(
        _read_jobs(spark, data_dir), _read_population(spark, data_dir), query
    )


def city_skill_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the skills that are overrepresented in each city's postings."""
    return roles.city_skill_specialties(_read_jobs(spark, data_dir))


def vacancies_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vacancies per city, deduplicating reposts and copies."""
    return duplicates.vacancies_per_city(_read_jobs(spark, data_dir))


def job_board_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vacancies that each job board lists exclusively or first."""
    return duplicates.job_board_overlap(_read_jobs(spark, data_dir))
