"""Queries that geocode locations and prepare city lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobatlas.models import free_text_places
from jobatlas.operators.cleaning import get_latest_postings
from jobatlas.plans import cities, postings
from jobatlas.reports import locations
from jobatlas.sources.csv_files import export_csv
from jobatlas.sources.datasets import read_dataset, read_gazetteer
from jobatlas.sources.store import Store


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct feed locations as input for a geocoding service."""
    return locations.distinct_locations(read_dataset(spark, data_dir, "job_feed"))


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct feed location to a standardized city and country."""
    return locations.resolve_locations(
        read_dataset(spark, data_dir, "job_feed"), read_gazetteer(spark, data_dir)
    )


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations missing from the gazetteer, with the number of postings each affects."""
    return locations.unresolved_locations(
        read_dataset(spark, data_dir, "job_feed"), read_gazetteer(spark, data_dir)
    )


def suggest_location_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest gazetteer match for each misspelled location."""
    feed_records = read_dataset(spark, data_dir, "job_feed")
    return locations.suggest_location_aliases(
        feed_records, read_gazetteer(spark, data_dir)
    )


def learn_gazetteer_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer gazetteer entries from past geocoding results in the stored postings."""
    jobs = read_dataset(spark, data_dir, "stored_jobs")
    return locations.learn_gazetteer_entries(jobs, read_gazetteer(spark, data_dir))


def geocode_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each location to its most likely place, including street addresses, lists and misspellings."""
    feed_records = read_dataset(spark, data_dir, "job_feed")
    return free_text_places.geocode_free_text(
        feed_records, read_gazetteer(spark, data_dir)
    )


def filter_onsite_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings whose latest version is on-site according to both its remote flag and its location."""
    feed_records = read_dataset(spark, data_dir, "job_feed")
    return locations.onsite_postings(
        get_latest_postings(feed_records, "role", "company_name", "location", "remote")
    )


def geocode_onsite_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feed records, enriched with the location mapping built from the on-site records."""
    return locations.geocode_onsite_jobs(
        read_dataset(spark, data_dir, "job_feed"), read_gazetteer(spark, data_dir)
    )


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which resolved locations match a city in the population table."""
    feed_records = read_dataset(spark, data_dir, "job_feed")
    population = read_dataset(spark, data_dir, "city_population")
    return locations.location_coverage(
        feed_records, read_gazetteer(spark, data_dir), population
    )


def location_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report location data quality for each job board."""
    feed_records = read_dataset(spark, data_dir, "job_feed")
    return locations.location_quality_by_source(
        feed_records, read_gazetteer(spark, data_dir)
    )


def split_multi_city_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stored postings that list multiple cities across those cities."""
    jobs = read_dataset(spark, data_dir, "stored_jobs")
    return locations.split_multi_city_locations(jobs, read_gazetteer(spark, data_dir))


def merge_place_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the aliases used for the same place over time."""
    return locations.merge_place_aliases(read_dataset(spark, data_dir, "stored_jobs"))


def regeocode_stored_jobs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Re-geocode a copy of the stored postings with the current gazetteer, and return the corrections."""
    warehouse = Store(spark, store_dir)
    warehouse.adopt("jobs_clean", read_dataset(spark, data_dir, "stored_jobs"))
    return postings.regeocode(warehouse, read_gazetteer(spark, data_dir))


def scan_population_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load CSV lines from downloaded city lists into a typed table, quarantining invalid lines."""
    return cities.load_city_lists(
        read_dataset(spark, data_dir, "city_csv_lines"), Store(spark, store_dir)
    )


def standardize_population(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Standardize the city listing's names against the gazetteer and export it as CSV."""
    city_listing = read_dataset(spark, data_dir, "city_listing")
    standardized = cities.standardize_cities(
        city_listing, read_gazetteer(spark, data_dir)
    )
    return export_csv(standardized, Store(spark, store_dir).path("cities_standardized"))
