"""Streaming jobs that process all available input in the data directory and then stop.

When rerun with the same `store_dir`, a job resumes and reads only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobatlas.schemas import JOB
from jobatlas.sources.datasets import read_dataset, read_gazetteer, stream_dataset
from jobatlas.sources.store import Store
from jobatlas.streaming import alerts, ingest, monitors


def stream_ingest_jobs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest API pages into `jobs_clean`, and return the table."""
    warehouse = Store(spark, store_dir)
    responses = stream_dataset(spark, data_dir, "feed_pages")
    ingest.ingest_pages(
        responses, read_gazetteer(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read("jobs_clean").select(*JOB.names)


def stream_jobs_per_location(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the posting counts per city as feed records arrive, and return the counts."""
    store = Store(spark, store_dir)
    feed_stream = stream_dataset(spark, data_dir, "job_feed")
    jobs = read_dataset(spark, data_dir, "stored_jobs")
    population = read_dataset(spark, data_dir, "city_population")
    gazetteer = read_gazetteer(spark, data_dir)
    ingest.track_jobs_per_location(
        feed_stream, jobs, gazetteer, population, store
    ).awaitTermination()
    return store.read("jobs_per_location")


def stream_new_postings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Emit one alert per posting that is not already in the warehouse, and return all alerts."""
    store = Store(spark, store_dir)
    feed_stream = stream_dataset(spark, data_dir, "job_feed")
    alerts.alert_new_postings(
        feed_stream, read_dataset(spark, data_dir, "stored_jobs"), store
    ).awaitTermination()
    return store.read("new_postings")


def stream_search_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Emit one alert per saved search and matching posting, and return all alerts."""
    store = Store(spark, store_dir)
    feed_stream = stream_dataset(spark, data_dir, "job_feed")
    alerts.alert_saved_searches(
        feed_stream, read_dataset(spark, data_dir, "saved_searches"), store
    ).awaitTermination()
    return store.read("search_alerts")


def stream_remote_trend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track and return each job board's volume and remote share over a seven-day sliding window."""
    store = Store(spark, store_dir)
    monitors.track_remote_trend(
        stream_dataset(spark, data_dir, "job_feed"), store
    ).awaitTermination()
    return store.read("remote_trend").drop("num_flagged")


def stream_run_monitor(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Monitor the run log, and return the runs that failed or timed out."""
    store = Store(spark, store_dir)
    monitors.monitor_runs(
        stream_dataset(spark, data_dir, "run_log"), store
    ).awaitTermination()
    return monitors.run_alerts(store)
