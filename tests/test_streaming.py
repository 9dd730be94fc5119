"""Tests that streaming results match batch results regardless of arrival order, batch boundaries or crashes."""

from __future__ import annotations

import os
import random
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from jobatlas.queries import catalog, streams
from jobatlas.queries.definitions import definition
from jobatlas.sources.datasets import stream_dataset
from jobatlas.sources.tables import Table
from jobatlas.streaming.monitors import monitor_runs, run_alerts
from tests.awkward_data import build_edge_case_tables
from tests.builders import (
    hours_after_start,
    make_run_event,
    write_tables,
    collect_sorted,
)
from tests.comparison import assert_matches_sql


@contextmanager
def crash_after_loading(table_name: str) -> Iterator[None]:
    """Inject and expect a stream failure after the table commit but before Spark checkpoints the batch."""
    original_publish = Table._publish

    def publish_and_crash(table, manifest, layers, batch=None):
        original_publish(table, manifest, layers, batch)
        if batch and table.path.endswith(table_name):
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(Table, "_publish", publish_and_crash)
        yield


def run_in_batches(spark, tmp_path, query, source_table, crash_after):
    """Write the source rows in three randomized batches and run the query after each, crashing the second run."""
    tables = build_edge_case_tables()
    rows = tables.pop(source_table)
    random.Random(6).shuffle(rows)
    store_dir = str(tmp_path / "store")
    data_dir = write_tables(tmp_path, **tables, **{source_table: rows[0::3]})
    query(spark, data_dir, store_dir)
    write_tables(tmp_path, **{source_table: rows[1::3]})
    with crash_after_loading(crash_after):
        query(spark, data_dir, store_dir)
    existing_files = set(tmp_path.glob("*.parquet/*"))
    write_tables(tmp_path, **{source_table: rows[2::3]})
    # Backdate the last file to simulate a late arrival with an old modification time.
    os.utime(*set(tmp_path.glob("*.parquet/*")) - existing_files, times=(1_000, 1_000))
    return query(spark, data_dir, store_dir)


@pytest.mark.parametrize(
    ("name", "streamed", "crash_after"),
    [
        ("stream_ingest_jobs", "feed_pages", "jobs_clean"),
        ("stream_jobs_per_location", "job_feed", "city_counts"),
        ("stream_remote_trend", "job_feed", "remote_trend"),
        ("stream_search_alerts", "job_feed", "search_alerts"),
        ("stream_run_monitor", "run_log", "run_events"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, name, streamed, crash_after
):
    result_df = run_in_batches(spark, tmp_path, catalog()[name], streamed, crash_after)
    assert_matches_sql(result_df, str(tmp_path), definition(name))


def test_each_new_posting_is_emitted_once_with_one_of_its_deliveries(spark, tmp_path):
    emitted_rows = collect_sorted(
        run_in_batches(
            spark, tmp_path, streams.stream_new_postings, "job_feed", "new_postings"
        )
    )
    tables = build_edge_case_tables()
    deliveries = {
        (
            row["id"].lower(),
            row["delivery_id"],
            row["fetched_at"],
            row["role"],
            row["company_name"],
            row["location"],
        )
        for row in tables["job_feed"]
        if row["id"] is not None
    }
    new_job_ids = {row[0] for row in deliveries} - {
        row["job_id"] for row in tables["stored_jobs"]
    }
    assert [row[0] for row in emitted_rows] == sorted(new_job_ids)
    assert set(emitted_rows) <= deliveries


def test_run_monitor_alerts_after_deadline_and_clears_on_late_success(
    spark, tmp_path, store
):
    def get_alerts_at(hours):
        return collect_sorted(
            run_alerts(
                store, F.lit(hours_after_start(hours).isoformat()).cast("timestamp_ntz")
            ),
            "run_id",
            "alert",
        )

    data_dir = write_tables(
        tmp_path,
        run_log=[
            make_run_event(1, "start", 0),
            make_run_event(2, "start", 0),
            make_run_event(2, "fail", 5),
        ],
    )
    query = monitor_runs(
        stream_dataset(spark, data_dir, "run_log"), store, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert get_alerts_at(0.25) == [(2, "failed")]
        assert get_alerts_at(1) == [(1, "overdue"), (2, "failed")]
        write_tables(
            tmp_path,
            run_log=[make_run_event(1, "success", 30), make_run_event(1, "start", 0)],
        )
        query.processAllAvailable()
        assert get_alerts_at(1) == [(2, "failed")]
    finally:
        query.stop()
