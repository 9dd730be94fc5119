"""Streaming monitors for feed volume and pipeline run health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobatlas.reports.runs import RUN_DEADLINE, run_verdicts
from jobatlas.schemas import RUN_EVENT_KEY, RUN_KEY, RUN_VERDICT
from jobatlas.sources.folders import materialize
from jobatlas.sources.store import Store
from jobatlas.sources.tables import Batch
from jobatlas.streaming.runner import deduplicate_stream, start

_TREND_COUNTS = ("deliveries", "num_remote", "num_flagged")


def track_remote_trend(
    deliveries: DataFrame, store: Store, every: str | None = None, window_days: int = 7
) -> StreamingQuery:
    """Maintain `remote_trend`: delivery counts and remote share per job board over sliding windows.

    A window starts at each midnight UTC and spans `window_days` days.
    """
    projected = deliveries.select(
        "delivery_id", F.col("fetched_at").cast("date").alias("day"), "source", "remote"
    )
    table = store.table("remote_trend")
    table.create(_period_totals(_period_counts(projected, window_days)).schema)

    def update_totals(batch_df: DataFrame, batch: Batch) -> None:
        current_totals = table.read().drop("remote_share")
        table.overwrite(
            _period_totals(
                _period_counts(batch_df, window_days).unionByName(current_totals)
            ),
            batch=batch,
        )

    return start(
        deduplicate_stream(projected, projected.columns), update_totals, table, every
    )


def _period_counts(deliveries: DataFrame, window_days: int) -> DataFrame:
    """Pre-aggregate by day, then explode the daily counts, rather than each delivery, into sliding windows."""
    counts = (F.count("*"), F.count_if("remote"), F.count("remote"))
    daily = deliveries.groupBy("day", "source").agg(
        *(count.alias(name) for name, count in zip(_TREND_COUNTS, counts))
    )
    exploded = daily.withColumn(
        "earlier", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    return exploded.select(
        F.date_sub("day", "earlier").alias("period_start"), "source", *_TREND_COUNTS
    )


def _period_totals(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("period_start", "source").agg(
        *(F.sum(name).alias(name) for name in _TREND_COUNTS)
    )
    return totals.withColumn("remote_share", F.try_divide("num_remote", "num_flagged"))


def monitor_runs(
    run_log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the status of each run attempt in the `run_alerts` table; query it with `run_alerts()`.

    Run log events may arrive out of order, so each micro-batch re-evaluates the affected runs from
    their full event history. A late-arriving success event therefore clears its alert.
    """
    events_table = store.table("run_events", found_by=RUN_KEY)
    alerts_table = store.table("run_alerts", [*RUN_KEY, "started_at"])
    alerts_table.create(RUN_VERDICT)

    def update_alerts(batch_df: DataFrame, batch: Batch) -> None:
        new_events = materialize(batch_df)
        events_table.append(new_events, batch=batch)
        alerts_table.upsert(
            run_verdicts(materialize(events_table.lookup(new_events))),
            batch=batch,
            check_key=False,
        )

    return start(run_log.select(*RUN_EVENT_KEY), update_alerts, alerts_table, every)


def run_alerts(store: Store, now: Column | None = None) -> DataFrame:
    """Return 'failed' and 'overdue' run attempts. If `now` is given, a run is overdue only after its deadline."""
    alerts = store.read("run_alerts").filter(F.col("alert").isNotNull())
    if now is None:
        return alerts
    return alerts.filter(
        (F.col("alert") == "failed") | (F.col("started_at") + F.lit(RUN_DEADLINE) < now)
    )
