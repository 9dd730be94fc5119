"""The main ELT job: ingest API data, rebuild the serving tables, and refresh the reporting store.

Every step is an atomic upsert or overwrite, so a run that fails at any point can be recovered
by rerunning it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from logging import Logger

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas import schemas
from jobatlas.operators.parallel import run_concurrently, repartition_small_input
from jobatlas.operators.search import posting_matches
from jobatlas.plans.ledger import RunLog
from jobatlas.plans.marts import MARTS
from jobatlas.plans.postings import (
    quarantine_postings,
    unpack_pages,
    upsert_clean,
    upsert_raw,
)
from jobatlas.plans.replication import (
    read_extracts,
    refresh_from_files,
    refresh_reporting,
)
from jobatlas.plans.serving import rebuild_serving_tables
from jobatlas.plans.sql_folder import build_sql_folder
from jobatlas.settings import Settings
from jobatlas.sources.csv_files import read_csv
from jobatlas.sources.database import Database
from jobatlas.sources.datasets import read_gazetteer_at
from jobatlas.sources.folders import scratch_scope
from jobatlas.sources.pages import read_responses
from jobatlas.sources.store import Store

WAREHOUSE_TABLES = (
    "jobs_raw",
    "jobs_clean",
    "population",
    "serving_jobs",
    "serving_population",
    "jobs_per_location",
)
REPORTING_TABLES = ("replica_jobs", "replica_population", *MARTS)


class EltPipeline:
    """A configured ELT pipeline with its warehouse, reporting and run log stores."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.warehouse = Store(spark, settings.warehouse_path)
        self.reporting = Store(spark, settings.reporting_path)
        self.ledger = RunLog(Store(spark, settings.ledger_path))
        # Empty marker table that exists from the start of the initial load until its clean postings are written.
        self._first_load = self.warehouse.table("unfinished_first_load")

    def run(self, *, serve: bool = True, report: bool = True) -> None:
        """Update the warehouse and then the reporting store, recording both as one run in the run log."""
        with self.ledger.run(
            self.settings.name, self.settings.to_json()
        ) as log, scratch_scope():
            if serve:
                self._ingest(log)
                self._serve(log)
            if report:
                self._report(log)

    def is_first_load(self) -> bool:
        """Return whether a full load is needed: the raw table is missing or the initial load did not finish."""
        return (
            self._first_load.exists() or not self.warehouse.table("jobs_raw").exists()
        )

    def row_counts(self) -> DataFrame:
        """Return (table_name, row_count) for each standard table that exists."""
        tables = {
            **{name: self.warehouse.table(name) for name in WAREHOUSE_TABLES},
            **{name: self.reporting.table(name) for name in REPORTING_TABLES},
            "run_log": self.ledger.table,
        }
        counts = (
            table.read().agg(
                F.lit(name).alias("table_name"), F.count("*").alias("row_count")
            )
            for name, table in tables.items()
            if table.exists()
        )
        return reduce(DataFrame.union, counts)

    def _ingest(self, log: Logger) -> None:
        first_load = self.is_first_load()
        log.info("Reading all pages" if first_load else "Reading first pages")
        if first_load:
            self._first_load.create(schemas.RAW_POSTING)
        postings, arrival_key = self._read_feed(first_load)
        order_by = ("fetched_at", *arrival_key)

        log.info("Saving raw postings")
        run_concurrently(
            self.spark,
            lambda: quarantine_postings(postings, self.warehouse, arrival_key),
            lambda: upsert_raw(postings, self.warehouse, order_by),
        )

        log.info("Saving the city list")
        cities = read_csv(self.spark, self.settings.cities_path, schemas.CITY)
        self.warehouse.table("population").overwrite(cities)

        log.info("Saving clean postings")
        upsert_clean(
            postings,
            read_gazetteer_at(self.spark, self.settings.gazetteer_path),
            self.warehouse,
            order_by,
        )
        self._first_load.drop()

    def _read_feed(self, first_load: bool) -> tuple[DataFrame, Sequence[str]]:
        """Return the postings to load and their arrival key. Incremental loads read only page 1, the newest."""
        settings = self.settings
        page_filter = F.lit(first_load) | (F.col("page") == 1)
        if settings.page_format is None:
            deliveries = self.spark.read.schema(schemas.DELIVERY).parquet(
                settings.feed_path
            )
            postings = deliveries.filter(page_filter)
            key = schemas.DELIVERY_KEY
        else:
            responses = repartition_small_input(
                read_responses(self.spark, settings.feed_path, settings.page_format)
            )
            postings = unpack_pages(responses.filter(page_filter), self.warehouse)
            key = schemas.PAGE_POSTING_KEY
        return (
            postings.filter(
                posting_matches(settings.search_query, settings.search_location)
            ),
            key,
        )

    def _serve(self, log: Logger) -> None:
        log.info("Rebuilding serving tables")
        rebuild_serving_tables(self.warehouse)
        if self.settings.sql_folder:
            log.info("Building the SQL folder")
            sources = {name: self.warehouse.read(name) for name in WAREHOUSE_TABLES}
            build_sql_folder(self.settings.sql_folder, sources, self.warehouse)

    def _report(self, log: Logger) -> None:
        log.info("Refreshing replicas and marts")
        settings = self.settings
        extracts = (
            read_extracts(self.spark, settings.extracts_folder)
            if settings.extracts_folder
            else {}
        )
        jobs = self.warehouse.read("jobs_clean")
        population = self.warehouse.read("population")
        refresh_reporting(jobs, population, self.reporting, settings.extract_type)
        custom = refresh_from_files(
            self.warehouse,
            self.reporting,
            extracts,
            settings.marts_folder,
            REPORTING_TABLES,
        )
        if database := Database.from_settings(self.spark):
            log.info("Publishing replicas and marts to the database")
            for name in (*REPORTING_TABLES, *custom):
                table = self.reporting.table(name)
                database.load(
                    table.read(),
                    name,
                    table.key,
                    "upsert" if table.key else "overwrite",
                )
