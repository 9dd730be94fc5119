"""Exactly-once streaming alerts for new postings and saved search matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobatlas.operators.search import SavedSearches, build_search_text
from jobatlas.sources.folders import materialize
from jobatlas.sources.store import Store
from jobatlas.sources.tables import Batch
from jobatlas.streaming.runner import deduplicate_stream, start


def alert_new_postings(
    deliveries: DataFrame, jobs: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Deduplicate deliveries by job ID and append those not in the clean `jobs` to `new_postings`.

    Known IDs are written to a bucketed table on each startup, so a micro-batch reads only the buckets it needs.
    """
    postings = deliveries.filter(F.col("id").isNotNull()).select(
        F.lower("id").alias("job_id"),
        "delivery_id",
        "fetched_at",
        "role",
        "company_name",
        "location",
    )
    table = store.table("new_postings")
    table.create(postings.schema)
    known_ids = Store(store.spark).table("known_ids", found_by=["job_id"])
    known_ids.overwrite(jobs.select("job_id").distinct())
    known_ids.compact()

    def append_new_postings(batch_df: DataFrame, batch: Batch) -> None:
        # Join after deduplication so each ID is looked up once, however often it is delivered.
        candidates = materialize(batch_df)
        table.append(
            candidates.join(known_ids.lookup(candidates), "job_id", "left_anti"),
            batch=batch,
        )

    return start(
        deduplicate_stream(postings, ["job_id"]), append_new_postings, table, every
    )


def alert_saved_searches(
    deliveries: DataFrame, searches: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append a (search_id, id) row to `search_alerts` the first time a posting matches a saved search."""
    postings = deliveries.filter(F.col("id").isNotNull())
    matches = SavedSearches(searches).match(
        postings,
        build_search_text("role", "text"),
        build_search_text("location"),
        ["id"],
    )
    table = store.table("search_alerts")
    table.create(matches.schema)

    def append_alerts(batch_df: DataFrame, batch: Batch) -> None:
        table.append(batch_df, batch=batch)

    return start(
        deduplicate_stream(matches, ["search_id", "id"]), append_alerts, table, every
    )
