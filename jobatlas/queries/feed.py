"""Queries that parse, validate and analyze the job API data in `feed_pages` and `job_feed`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas.operators.cleaning import clean_postings
from jobatlas.operators.keyed import drop_sparse_duplicates
from jobatlas.operators.parallel import repartition_small_input
from jobatlas.plans import postings, validation
from jobatlas.reports import crawls, estimates, feed, searches
from jobatlas.schemas import DELIVERY_KEY
from jobatlas.sources.datasets import read_dataset, read_gazetteer
from jobatlas.sources.store import Store


def scan_job_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse valid pages into one row per posting, with keywords joined by '|'. Invalid pages are quarantined."""
    responses = drop_sparse_duplicates(
        read_dataset(spark, data_dir, "feed_pages"), ["page_id"]
    )
    parsed_postings = postings.unpack_pages(responses, Store(spark, store_dir))
    return parsed_postings.withColumn("keywords", F.array_join("keywords", "|"))


def page_has_more(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each response is valid and whether more pages follow it."""
    return crawls.page_states(read_dataset(spark, data_dir, "feed_pages"))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's last page and whether all pages up to it were received."""
    return crawls.crawl_completeness(read_dataset(spark, data_dir, "feed_pages"))


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly schema drift: the posting fields that the API sends, omits, adds or changes the type of."""
    return crawls.page_schema_drift(
        repartition_small_input(read_dataset(spark, data_dir, "feed_pages"))
    )


def validate_postings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split the feed into valid and invalid records, and return the rule violations."""
    return validation.validate(
        read_dataset(spark, data_dir, "job_feed"), Store(spark, store_dir)
    )


def clean_jobs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Clean the feed records, quarantining those with a missing ID or an unparseable date."""
    feed_records = read_dataset(spark, data_dir, "job_feed")
    postings.quarantine_postings(feed_records, Store(spark, store_dir))
    return clean_postings(
        drop_sparse_duplicates(feed_records, DELIVERY_KEY),
        read_gazetteer(spark, data_dir),
        DELIVERY_KEY,
    )


def search_jobs(
    spark: SparkSession,
    data_dir: str,
    query: str | None = "data engineer",
    location: str | None = None,
) -> DataFrame:
    """Return the postings whose latest version matches the search."""
    return searches.search_jobs(
        read_dataset(spark, data_dir, "job_feed"), query, location
    )


def record_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each posting in the feed already exists in the warehouse."""
    return feed.flag_existing_keys(
        read_dataset(spark, data_dir, "job_feed"),
        read_dataset(spark, data_dir, "stored_jobs"),
    )


def posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's version history with validity intervals."""
    return feed.posting_versions(read_dataset(spark, data_dir, "job_feed"))


def posting_field_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields are edited after a posting appears, and how often its date stays unchanged."""
    return feed.posting_field_edits(read_dataset(spark, data_dir, "job_feed"))


def postings_missed_by_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that a first-page-only refresh misses or leaves stale."""
    return feed.postings_missed_by_refresh(read_dataset(spark, data_dir, "job_feed"))


def refresh_depth_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of postings that a refresh would cover at each page depth."""
    return feed.refresh_depth_coverage(read_dataset(spark, data_dir, "job_feed"))


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long postings stay open on each job board."""
    return feed.posting_lifetimes(read_dataset(spark, data_dir, "job_feed"))


def open_postings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open postings per job board and day."""
    return feed.open_postings_per_day(read_dataset(spark, data_dir, "job_feed"))


def approx_postings_seen_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings per job board over a rolling 30-day window."""
    return estimates.approx_postings_seen(
        read_dataset(spark, data_dir, "job_feed"), days=30
    )


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time postings take to reach the feed."""
    return estimates.approx_feed_delay_quantiles(
        read_dataset(spark, data_dir, "job_feed")
    )
