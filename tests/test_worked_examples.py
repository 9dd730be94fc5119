"""Test reports on small synthetic datasets against hand-calculated results rather than a reference implementation."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from jobatlas.queries import catalog
from tests.builders import (
    hours_after_start,
    make_delivery,
    make_run_event,
    job,
    write_tables,
    collect_sorted,
)


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query_name, columns, **tables: collect_sorted(
        catalog()[query_name](spark, write_tables(tmp_path, **tables)), *columns.split()
    )


def day(offset_days, **timedelta_kwargs):
    return datetime(2024, 1, 1) + timedelta(days=offset_days, **timedelta_kwargs)


# Three postings of the same vacancy (a and b match on URL, b and c on description), plus two unique postings.
DUPLICATE_POSTINGS = [
    job("a", source="early", url="same", date_posted=day(0)),
    job("b", source="late", url="same", job_description="same", date_posted=day(1)),
    job("c", source="late", job_description="same", date_posted=day(2)),
    job("d", source="late"),
    job("e", source="late", city_geopy="brix"),
]


def test_posting_lifetimes(answer):
    # One of four postings closes on day 0. Another is censored (still open) on day 2, leaving two at risk on day 5, when one closes.
    fetch_days_by_id = {"once": [0], "five": [0, 5], "open": [28, 30], "long": [0, 30]}
    feed = [
        make_delivery(0, id=job_id, fetched_at=hours_after_start(24 * fetch_day))
        for job_id, days in fetch_days_by_id.items()
        for fetch_day in days
    ]
    expected = [(0, 4, 1, 0.75), (2, 3, 0, 0.75), (5, 2, 1, 0.375), (30, 1, 0, 0.375)]
    assert (
        answer("posting_lifetimes", "days at_risk closed still_open", job_feed=feed)
        == expected
    )


def test_job_board_overlap(answer):
    actual = answer(
        "job_board_overlap",
        "source vacancies exclusive shared_but_first",
        stored_jobs=DUPLICATE_POSTINGS,
    )
    assert actual == [("early", 1, 0, 1), ("late", 3, 2, 0)]


def test_vacancies_per_city(answer):
    actual = answer(
        "vacancies_per_city",
        "city num_of_jobs vacancies jobs_per_vacancy",
        stored_jobs=DUPLICATE_POSTINGS,
    )
    assert actual == [("alby", 4, 2, 2.0), ("brix", 1, 1, 1.0)]


def test_posting_versions(answer):
    feed = [
        make_delivery(4),
        make_delivery(1),
        make_delivery(2),
        make_delivery(2),
        make_delivery(3, role=None),
        make_delivery(5, text="Edited."),
    ]
    assert answer(
        "posting_versions", "version valid_from valid_to deliveries role", job_feed=feed
    ) == [
        (1, hours_after_start(1), hours_after_start(3), 2, "Data Engineer"),
        (2, hours_after_start(3), hours_after_start(4), 1, None),
        (3, hours_after_start(4), hours_after_start(5), 1, "Data Engineer"),
        (4, hours_after_start(5), None, 1, "Data Engineer"),
    ]


def test_repost_chains(answer):
    dates_by_id = {
        "b": day(0),
        "a": day(0),
        "c": day(30),
        "alone": day(60, microseconds=1),
        "e": day(99),
        "f": day(100),
    }
    jobs = [
        *(job(job_id, date_posted=date) for job_id, date in dates_by_id.items()),
        job("undated", date_posted=None),
    ]
    actual = answer(
        "repost_chains",
        "first_job_id first_posted last_posted postings",
        stored_jobs=jobs,
    )
    assert actual == [("a", day(0), day(30), 3), ("e", day(99), day(100), 2)]


def test_job_market_totals(answer):
    jobs = [
        job("a"),
        job("a", job_title="cook"),
        job("b", company_name="none", date_posted=None),
    ]
    actual = answer(
        "job_market_totals",
        "totalled job_post_year num_of_rows num_of_jobs employers",
        stored_jobs=jobs,
    )
    expected_by_year = [
        (grouping_id, *row)
        for grouping_id in range(8)
        for row in [(None, 1, 1, 0), (2024, 2, 1, 1)]
    ]
    assert actual == expected_by_year + [
        (grouping_id, None, 3, 2, 1) for grouping_id in range(8, 16)
    ]


def test_run_outcomes(answer):
    tied_events = [
        make_run_event(1, "start", 0),
        make_run_event(1, "success", 2),
        make_run_event(1, "fail", 2),
    ]
    restart_events = [
        make_run_event(7, "start", 20),
        make_run_event(7, "fail", 21),
        make_run_event(7, "start", 22),
        make_run_event(7, "success", 23.5),
    ]
    run_log = [
        *tied_events,
        make_run_event(5, "start", 10),
        *restart_events,
        make_run_event(8, "fail", 30),
    ]
    assert answer(
        "run_outcomes",
        "run_id starts outcome duration_seconds bad_streak",
        run_log=run_log,
    ) == [
        (1, 1, "fail", 120.0, 1),
        (5, 1, "unfinished", None, 2),
        (7, 2, "success", 210.0, 0),
        (8, 0, "fail", None, 1),
    ]
