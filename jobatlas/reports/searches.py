"""Job posting search reports, for a single query or for all saved searches at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.text import MISSING
from jobatlas.operators.cleaning import get_latest_postings
from jobatlas.operators.search import (
    SavedSearches,
    matches_search,
    posting_matches,
    build_search_text,
)
from jobatlas.reports.cities import RESIDENTS_UNIT, jobs_per_place, populated_cities
from jobatlas.schemas import PLACE


def search_jobs(
    deliveries: DataFrame, query: str | None, location: str | None = None
) -> DataFrame:
    """Return the postings whose latest delivery matches the search."""
    is_match = posting_matches(query, location)
    # Match before deduplicating so that descriptions and the payload of non-matching rows are not shuffled.
    hit = F.when(
        is_match, F.struct("role", "company_name", "location", "remote", "url")
    ).alias("hit")
    return (
        get_latest_postings(deliveries, hit)
        .filter(F.col("hit").isNotNull())
        .select("id", "delivery_id", "hit.*")
    )


def saved_search_matches(searches: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the matching posting and employer counts and the latest posting date for each saved search."""
    keep_cols = ["company_name", "remote", "date_posted"]
    job_text = build_search_text("job_title", "job_description")
    location_text = build_search_text("job_location")
    per_employer = (
        SavedSearches(searches)
        .match(jobs, job_text, location_text, keep_cols)
        .groupBy("search_id", "company_name")
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(F.col("remote") == "true").alias("remote_jobs"),
            F.max("date_posted").alias("newest"),
        )
    )
    per_search = per_employer.groupBy("search_id").agg(
        F.sum("jobs").alias("num_of_jobs"),
        F.sum("remote_jobs").alias("num_remote"),
        F.count_if(F.col("company_name") != MISSING).alias("num_of_companies"),
        F.max("newest").alias("newest_posted"),
    )
    all_searches = searches.select("search_id").join(per_search, "search_id", "left")
    return all_searches.fillna(0, ["num_of_jobs", "num_remote", "num_of_companies"])


def cities_for_search(
    jobs: DataFrame, population: DataFrame, query: str | None
) -> DataFrame:
    """Return each city's matching posting count, employer count and postings per 100,000 residents.

    Remote postings are excluded because they do not require living in the listed city.
    """
    is_match = matches_search(
        build_search_text("job_title", "job_description"),
        build_search_text("job_location"),
        query,
    )
    onsite_jobs = jobs.filter((F.col("remote") != "true") & is_match)
    counts = jobs_per_place(
        onsite_jobs,
        F.count_distinct(F.nullif("company_name", F.lit(MISSING))).alias("employers"),
    )
    cities = (
        populated_cities(population)
        .filter(F.col("population") > 0)
        .join(counts, list(PLACE))
    )
    rate = RESIDENTS_UNIT * F.col("num_of_jobs") / F.col("population")
    return cities.select(
        *PLACE, "population", "num_of_jobs", "employers", rate.alias("jobs_per_100k")
    )
