"""Data marts for the reporting store.

The marts read the replica tables, where `job_location` and `city` hold standardized city names.
Dashboards depend on their exact values, quirks included; the affected marts' docstrings point to
the report that answers the same question correctly.
"""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.dates import (
    DEFAULT_YEARS,
    ReportingYears,
    month_number,
    year_number,
)
from jobatlas.operators.parallel import run_concurrently
from jobatlas.plans.sql_folder import build_sql_folder
from jobatlas.sources.store import Store

MARTS = (
    "city_with_most_jobs",
    "common_employment_type",
    "job_location_type",
    "job_yearly_comparison",
)

# SQL versions of the four marts above, plus `city_employment_mix`. Also a template for custom SQL folders.
MART_SQL_DIR = files(__package__) / "mart_sql"


def work_location(remote: Column) -> Column:
    """Map the remote flag to 'remote work' or 'office work', or null if the flag is missing."""
    return F.when(remote == "true", "remote work").when(
        remote == "false", "office work"
    )


def job_location_type(jobs: DataFrame) -> DataFrame:
    """Count remote, office and unflagged postings."""
    return jobs.groupBy(work_location(F.col("remote")).alias("work_location")).agg(
        F.count("*").alias("num_of_job")
    )


def common_employment_type(jobs: DataFrame) -> DataFrame:
    """Count postings per employment type. The column is named `max` as it equals the maximum running count."""
    return jobs.groupBy("employment_type").agg(F.count("*").alias("max"))


def job_yearly_comparison(
    jobs: DataFrame, years: ReportingYears = DEFAULT_YEARS
) -> DataFrame:
    """Return each posting's year, month (as `yr`) and the posting count of its reporting year, assigned by text label.

    See `reports.trends.jobs_per_period` for one row per year based on calendar boundaries.
    """
    date_posted = F.col("date_posted")
    jobs_with_period = jobs.select(
        year_number(date_posted).alias("job_post_year"),
        month_number(date_posted).alias("yr"),
        years.by_label(date_posted).alias("period"),
    )
    period_counts = jobs_with_period.groupBy("period").agg(
        F.count("*").alias("num_of_yearly_job")
    )
    # Use a broadcast join: with only three periods, a window would shuffle the whole table into three tasks.
    return jobs_with_period.join(F.broadcast(period_counts), "period").drop("period")


def city_with_most_jobs(
    jobs: DataFrame, cities: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Return the most populous cities, each with its squared posting count times the number of same-named cities.

    This equals the row count of a self-join on city name, computed without materializing the pairs.
    See `reports.cities.top_cities_by_jobs` for plain counts.
    """
    pair_count = F.col("postings") * F.col("postings") * F.col("namesakes")
    top_cities = cities.filter(F.col("rank") <= max_rank).join(
        _count_city_name_matches(jobs, cities), "city"
    )
    return top_cities.select("city", "rank", pair_count.alias("num_of_job")).orderBy(
        F.desc("num_of_job")
    )


def city_with_most_jobs_all(jobs: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the legacy `city_with_most_jobs`: (postings * same-named cities) squared, for every city name."""
    match_count = F.col("postings") * F.col("namesakes")
    pair_counts = _count_city_name_matches(jobs, cities).select(
        "city", (match_count * match_count).alias("num_of_job")
    )
    return pair_counts.orderBy(F.desc("num_of_job"))


def _count_city_name_matches(jobs: DataFrame, cities: DataFrame) -> DataFrame:
    """Count the postings and cities for each city name present in both inputs, ignoring country."""
    posting_counts = jobs.groupBy(F.col("job_location").alias("city")).agg(
        F.count("*").alias("postings")
    )
    return posting_counts.join(
        cities.groupBy("city").agg(F.count("*").alias("namesakes")), "city"
    )


def rebuild_marts(reporting_store: Store) -> None:
    """Rebuild the four marts from the replica tables."""
    jobs = reporting_store.read("replica_jobs")
    cities = reporting_store.read("replica_population")
    run_concurrently(
        reporting_store.spark,
        lambda: reporting_store.replace(
            "city_with_most_jobs", city_with_most_jobs(jobs, cities)
        ),
        lambda: reporting_store.replace(
            "common_employment_type", common_employment_type(jobs)
        ),
        lambda: reporting_store.replace("job_location_type", job_location_type(jobs)),
        lambda: reporting_store.replace(
            "job_yearly_comparison", job_yearly_comparison(jobs)
        ),
    )


def build_marts(folder: str | Traversable, reporting_store: Store) -> list[str]:
    """Create or replace one mart per SQL file in `folder` and return their names. Marts may depend on each other."""
    replicas = {
        name: reporting_store.read(name)
        for name in ("replica_jobs", "replica_population")
    }
    return build_sql_folder(folder, replicas, reporting_store)


def summarize_marts(reporting_store: Store) -> DataFrame:
    """Return the distinct rows of the four stored marts in a common schema: (mart, label, rank, value, copies)."""

    def normalize_mart(
        mart: str, label: str | Column, value: str, rank: str | Column
    ) -> DataFrame:
        return (
            reporting_store.read(mart)
            .select(F.lit(mart), label, rank, value)
            .toDF("mart", "label", "rank", "value")
        )

    null_rank = F.lit(None).cast("bigint")
    year_month = F.concat(
        F.col("job_post_year").cast("string"), F.lit("-"), F.col("yr").cast("string")
    )
    combined = (
        normalize_mart("city_with_most_jobs", "city", "num_of_job", "rank")
        .union(
            normalize_mart(
                "common_employment_type", "employment_type", "max", null_rank
            )
        )
        .union(
            normalize_mart(
                "job_location_type", "work_location", "num_of_job", null_rank
            )
        )
        .union(
            normalize_mart(
                "job_yearly_comparison", year_month, "num_of_yearly_job", null_rank
            )
        )
    )
    return combined.groupBy(*combined.columns).agg(F.count("*").alias("copies"))
