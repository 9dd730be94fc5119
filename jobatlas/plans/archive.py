"""Archive closed postings from the clean table, so that the serving tables contain only active jobs.

The API does not mark postings as closed; it just stops returning them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.operators.cleaning import accepted_postings, clean_key
from jobatlas.plans.serving import rebuild_serving_tables
from jobatlas.schemas import JOB_KEY
from jobatlas.sources.folders import materialize
from jobatlas.sources.store import Store

CLOSED_AFTER_DAYS = 14


def get_last_seen_times(deliveries: DataFrame) -> DataFrame:
    """Return the `last_seen` timestamp for each job and title, considering only valid deliveries."""
    return (
        accepted_postings(deliveries)
        .groupBy(*clean_key())
        .agg(F.max("fetched_at").alias("last_seen"))
    )


def archive_closed_jobs(
    deliveries: DataFrame, warehouse: Store, lookback_days: int = CLOSED_AFTER_DAYS
) -> DataFrame:
    """Move closed postings to `jobs_archive` and rebuild the serving tables.

    A posting is closed if it is absent from the feed's last `lookback_days` calendar days, so `deliveries`
    must contain all pages for those days. If it is empty, nothing is moved. An archived posting that
    reappears is restored, which rewrites the archive. An interrupted run can be completed by rerunning it.
    Returns the rows of both tables, with `archived` and `last_seen` columns.
    """
    if lookback_days < 1:
        raise ValueError(
            "A posting must be missed for one day at least to count as closed."
        )
    clean = warehouse.table("jobs_clean")
    archive = warehouse.table("jobs_archive")
    archive.create(clean.read().schema)
    last_seen_times = materialize(get_last_seen_times(deliveries))
    if last_fetch_date := deliveries.agg(F.max("fetched_at").cast("date")).first()[0]:
        active_keys = last_seen_times.filter(
            F.datediff(F.lit(last_fetch_date), "last_seen") < lookback_days
        )
        archive.hand_over(active_keys, to=clean)
        clean.keep_only(active_keys, others_to=archive)
    rebuild_serving_tables(warehouse)
    live = clean.read().withColumn("archived", F.lit(False))
    closed = archive.read().withColumn("archived", F.lit(True))
    return live.unionByName(closed).join(last_seen_times, list(JOB_KEY), "left")
