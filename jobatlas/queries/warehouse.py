"""Warehouse maintenance jobs. The `jobs_clean` table is initialized as a copy of `stored_jobs`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobatlas.operators.cleaning import clean_postings
from jobatlas.operators.keyed import with_upsert_actions
from jobatlas.operators.parallel import run_concurrently
from jobatlas.plans import postings, serving
from jobatlas.plans.archive import archive_closed_jobs
from jobatlas.plans.city_counts import CityCounts, identify_batch
from jobatlas.plans.databases import load_deliveries
from jobatlas.plans.sql_folder import SERVING_SQL_DIR, build_sql_folder
from jobatlas.schemas import DELIVERY_ORDER, JOB_KEY
from jobatlas.sources.csv_files import export_csv
from jobatlas.sources.database import Database
from jobatlas.sources.datasets import read_dataset, read_gazetteer
from jobatlas.sources.store import Store

# Spark config key and default value for the name of the postings table in the user's database.
POSTINGS_TABLE_SETTING = "spark.jobatlas.postingsTable", "postings"


def upsert_raw_jobs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill the all-string `jobs_raw` table from the feed month by month, and return the table."""
    warehouse = Store(spark, store_dir)
    postings.backfill_raw(read_dataset(spark, data_dir, "job_feed"), warehouse)
    return warehouse.read("jobs_raw")


def upsert_clean_jobs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the full feed into `jobs_clean`, and return the table with each row's upsert action."""
    warehouse = Store(spark, store_dir)
    feed_records = read_dataset(spark, data_dir, "job_feed")
    existing_jobs = warehouse.adopt(
        "jobs_clean", read_dataset(spark, data_dir, "stored_jobs")
    ).read()
    _, upserted_jobs = run_concurrently(
        spark,
        lambda: postings.quarantine_postings(feed_records, warehouse),
        lambda: postings.upsert_clean(
            feed_records, read_gazetteer(spark, data_dir), warehouse
        ),
    )
    return with_upsert_actions(
        warehouse.read("jobs_clean"), existing_jobs, upserted_jobs, JOB_KEY
    )


def archive_closed_postings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the feed, archive postings not seen in it for 14 days, and return each posting's archive status."""
    warehouse = Store(spark, store_dir)
    run_concurrently(
        spark,
        lambda: upsert_clean_jobs(spark, data_dir, warehouse.root),
        lambda: warehouse.adopt(
            "population", read_dataset(spark, data_dir, "city_population")
        ),
    )
    all_jobs = archive_closed_jobs(read_dataset(spark, data_dir, "job_feed"), warehouse)
    return all_jobs.select(
        *JOB_KEY, "date_posted", "city_geopy", "country_geopy", "last_seen", "archived"
    )


def load_existing_database_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Upsert the feed into an existing database table using its columns and primary key, and return the table.

    `spark.jobatlas.postingsTable` sets the table name, and `database` defaults to `spark.jobatlas.jdbc.url`.
    Feed records that cannot be loaded are quarantined in the store.
    """
    database, table_name = database or Database.required(spark), spark.conf.get(
        *POSTINGS_TABLE_SETTING
    )
    feed_records = read_dataset(spark, data_dir, "job_feed")
    run_concurrently(
        spark,
        lambda: postings.quarantine_postings(feed_records, Store(spark, store_dir)),
        lambda: load_deliveries(
            feed_records, read_gazetteer(spark, data_dir), database, table_name
        ),
    )
    return database.read(table_name)


def update_city_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the feed as one batch to the stored per-city counts, and return the counts with their changes.

    The update is idempotent: reapplying a feed is a no-op, and if the feed has grown, only new records count.
    """
    city_counts = CityCounts(Store(spark, store_dir))
    city_counts.start_from(read_dataset(spark, data_dir, "stored_jobs"))
    feed_records = read_dataset(spark, data_dir, "job_feed")
    city_counts.apply(
        clean_postings(feed_records, read_gazetteer(spark, data_dir), DELIVERY_ORDER),
        identify_batch(feed_records),
    )
    return city_counts.counts.read()


def serving_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst-facing view of the stored postings."""
    return serving.serving_jobs(read_dataset(spark, data_dir, "stored_jobs"))


def jobs_per_location(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return each city's posting count and population."""
    cities = serving.serving_population(
        read_dataset(spark, data_dir, "city_population")
    )
    job_counts = serving.jobs_per_location(serving_jobs(spark, data_dir), cities)
    return Store(spark, store_dir).replace("jobs_per_location", job_counts)


def materialize_sql_folder(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the serving tables from their SQL files, replacing earlier builds, and return `serving_jobs`."""
    store = Store(spark, store_dir)
    datasets = {"jobs_clean": "stored_jobs", "population": "city_population"}
    sources = {
        name: read_dataset(spark, data_dir, dataset)
        for name, dataset in datasets.items()
    }
    build_sql_folder(SERVING_SQL_DIR, sources, store)
    return store.read("serving_jobs")


def export_jobs_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the stored postings as CSV, and return the exported data."""
    return export_csv(
        read_dataset(spark, data_dir, "stored_jobs"),
        Store(spark, store_dir).path("jobs_csv"),
    )
