"""Tests that sketch estimates stay within their error bounds, measured against exact results."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from jobatlas.queries import feed, market
from tests.awkward_data import build_edge_case_tables
from tests.builders import (
    hours_after_start,
    make_delivery,
    job,
    write_tables,
    collect_sorted,
)
from tests.comparison import sql_rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the edge-case rows plus enough distinct values to force every sketch to approximate."""
    rng = random.Random(7)
    tables = build_edge_case_tables()

    def make_random_job(index):
        title = f"title {int(rng.paretovariate(0.6))}" if index % 2 else f"rare {index}"
        location = {
            "city_geopy": f"city {index % 7}",
            "country_geopy": f"country {index % 3}",
        }
        employer = f"employer {rng.randrange(30_000)}"
        return job(f"many {index}", job_title=title, company_name=employer, **location)

    def make_random_delivery(index):
        fetched_at = hours_after_start(rng.randrange(24 * 70))
        date_posted = (
            fetched_at - timedelta(hours=rng.expovariate(0.02) - 1)
        ).isoformat()
        posting = {
            "id": str(rng.randrange(40_000)),
            "source": ("A", None)[index % 2],
            "date_posted": date_posted,
        }
        return make_delivery(1_000 + index, fetched_at=fetched_at, **posting)

    return write_tables(
        tmp_path_factory.mktemp("many"),
        stored_jobs=[*tables["stored_jobs"], *map(make_random_job, range(60_000))],
        job_feed=[*tables["job_feed"], *map(make_random_delivery, range(60_000))],
    )


def assert_close_counts(estimated_rows, exact_rows):
    exact_counts = {row[:-1]: row[-1] for row in exact_rows}
    assert len(estimated_rows) == len(exact_counts)
    for *key, estimate in estimated_rows:
        assert estimate == pytest.approx(exact_counts[tuple(key)], rel=0.05, abs=2)


def test_distinct_employer_counts_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT ['city', 'country', '', 'all'][1 + grouping(country, city)], country, city,
               count(*), count(DISTINCT company_name)
        FROM {{parts/placed_jobs}} WHERE company_name <> 'none' GROUP BY ROLLUP (country, city)"""
    assert_close_counts(
        collect_sorted(market.approx_employers_per_place(spark, data_dir)),
        sql_rows(data_dir, exact_sql),
    )


def test_rolling_30_day_posting_counts_within_tolerance(spark, data_dir):
    exact_sql = """
        WITH seen AS (SELECT source, id, fetched_at::DATE AS day FROM job_feed WHERE id IS NOT NULL)
        SELECT days.source, days.day, count(DISTINCT id)
        FROM (SELECT DISTINCT source, day FROM seen) AS days
        JOIN seen ON seen.source IS NOT DISTINCT FROM days.source AND days.day - seen.day BETWEEN 0 AND 29
        GROUP BY ALL"""
    assert_close_counts(
        collect_sorted(feed.approx_postings_seen_30_days(spark, data_dir)),
        sql_rows(data_dir, exact_sql),
    )


def test_delay_quantiles_within_tolerance(spark, data_dir):
    exact_sql = """
        WITH postings AS (
            FROM job_feed WHERE id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, delivery_id) = 1
        )
        SELECT source, (epoch_us(fetched_at) - epoch_us(posted_at)) / 3.6e9 AS hours
        FROM {{parts/dated_postings}} WHERE hours IS NOT NULL ORDER BY hours"""
    delays = defaultdict(list)
    for source, hours in sql_rows(data_dir, exact_sql):
        delays[source].append(hours)
    estimated_rows = collect_sorted(feed.approx_feed_delay_quantiles(spark, data_dir))
    assert {row[:2] for row in estimated_rows} == {
        (source, len(hours)) for source, hours in delays.items()
    }
    for source, count, *estimates in estimated_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            allowed_delays = delays[source][
                max(math.floor((quantile - 0.005) * count) - 1, 0) : math.ceil(
                    (quantile + 0.005) * count
                )
            ]
            assert allowed_delays[0] - 1e-9 <= estimate <= allowed_delays[-1] + 1e-9


def test_frequent_title_counts_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT year(date_posted) AS year, job_title, count(*), sum(count(*)) OVER (PARTITION BY year)
        FROM stored_jobs WHERE date_posted IS NOT NULL AND job_title NOT IN ('none', '') GROUP BY year, job_title"""
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted(market.approx_frequent_roles(spark, data_dir))
    }
    for year, title, count, total in sql_rows(data_dir, exact_sql):
        if estimate := estimates.pop((year, title), None):
            assert count >= 0.004 * total and estimate == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.005 * total
    assert not estimates
