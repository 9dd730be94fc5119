"""Streaming ingestion that maintains the clean jobs table and posting counts per city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobatlas.operators.cleaning import clean_postings
from jobatlas.operators.geocoding import Gazetteer
from jobatlas.operators.parallel import run_concurrently, repartition_small_input
from jobatlas.plans.city_counts import CityCounts
from jobatlas.plans.postings import quarantine_postings, unpack_pages, upsert_clean
from jobatlas.plans.serving import serving_population, join_population
from jobatlas.schemas import DELIVERY_ORDER, JOB, PAGE_POSTING_KEY, PLACE
from jobatlas.sources.store import Store
from jobatlas.sources.tables import Batch
from jobatlas.streaming.runner import start


def ingest_pages(
    responses: DataFrame,
    gazetteer: Gazetteer,
    warehouse: Store,
    every: str | None = None,
    predicate: Column | None = None,
) -> StreamingQuery:
    """Upsert streamed API responses into `jobs_clean`, quarantining invalid records. `predicate` filters the postings.

    Each row stores its arrival order, so a late-arriving older page never overwrites a newer one.
    This also makes reprocessing a page idempotent and avoids reading the table in each micro-batch.
    """
    table = warehouse.table("jobs_clean")
    table.create(JOB)

    def upsert_postings(batch_df: DataFrame, batch: Batch) -> None:
        postings = unpack_pages(repartition_small_input(batch_df), warehouse).filter(
            F.lit(True) if predicate is None else predicate
        )
        quarantine_postings(postings, warehouse, PAGE_POSTING_KEY)
        upsert_clean(
            postings, gazetteer, warehouse, ("fetched_at", *PAGE_POSTING_KEY), batch
        )

    return start(responses, upsert_postings, table, every)


def track_jobs_per_location(
    deliveries: DataFrame,
    jobs: DataFrame,
    gazetteer: Gazetteer,
    population: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `jobs_per_location`, seeded from the clean `jobs`. A location change decrements the old city's count."""
    city_counts = CityCounts(store)
    table = store.table("jobs_per_location")

    def publish_counts(batch: Batch | None = None) -> None:
        counts = city_counts.counts.read().select(
            *PLACE, F.col("jobs_after").alias("num_of_jobs")
        )
        nonzero_counts = counts.filter(F.col("num_of_jobs") > 0)
        table.overwrite(
            join_population(nonzero_counts, serving_population(population)), batch=batch
        )

    def update_counts(batch_df: DataFrame, batch: Batch) -> None:
        run_concurrently(
            store.spark,
            lambda: quarantine_postings(batch_df, store),
            lambda: city_counts.apply(
                clean_postings(batch_df, gazetteer, keep=DELIVERY_ORDER), batch
            ),
        )
        publish_counts(batch)

    city_counts.start_from(jobs)
    if not table.exists():
        publish_counts()
    return start(deliveries, update_counts, table, every)
