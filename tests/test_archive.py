"""Tests for archiving and restoring closed postings, using a small set of synthetic deliveries."""

from __future__ import annotations

from datetime import datetime

import pytest

from jobatlas.plans.archive import archive_closed_jobs
from jobatlas.schemas import CITY, DELIVERY, JOB
from jobatlas.sources.tables import Table
from tests.builders import city, make_delivery, make_df, job, collect_sorted

# The latest delivery cannot be loaded, but still determines the as-of date.
FEED = [
    make_delivery(1, id="Closed", fetched_at=datetime(2025, 1, 6, 23, 59)),
    make_delivery(2, id="Open", fetched_at=datetime(2025, 1, 7), page=9),
    make_delivery(3, id="Open", role="Cook", fetched_at=datetime(2025, 1, 2)),
    make_delivery(
        4, id="Closed", date_posted="soon", fetched_at=datetime(2025, 1, 20, 12)
    ),
]
ARCHIVED = [("closed", "data engineer"), ("old", "data engineer"), ("open", "cook")]


@pytest.fixture
def warehouse(spark, store):
    store.adopt("jobs_clean", make_df(spark, JOB, [job("old")]))
    store.adopt("population", make_df(spark, CITY, [city(1)]))
    return store


def test_empty_feed_archives_no_jobs(spark, warehouse):
    all_jobs_df = archive_closed_jobs(make_df(spark, DELIVERY, []), warehouse)
    assert collect_sorted(all_jobs_df, "job_id", "last_seen", "archived") == [
        ("old", None, False)
    ]
