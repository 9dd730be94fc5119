"""Tests that every query with a SQL definition returns the same results as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from jobatlas.queries import catalog
from jobatlas.queries.definitions import list_defined_queries, definition
from jobatlas.sources.buckets import BUCKETS_SETTING
from tests.awkward_data import build_edge_case_tables
from tests.builders import write_tables, make_large_input_session
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons in a thread pool, since one query cannot saturate the cores on data this small."""

    def compare(name, data):
        session, data_dir = spark.newSession(), sample_dir
        if data == "awkward":
            session = make_large_input_session(spark)
            data_dir = awkward_dir
        assert_matches_sql(
            catalog()[name](session, data_dir), data_dir, definition(name)
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    thread_pool = ThreadPoolExecutor(4)
    yield {
        item: thread_pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", list_defined_queries())
def test_query_matches_sql_definition(request, comparisons, name, data):
    comparisons[request.node].result()


@pytest.mark.parametrize(
    "name", ["upsert_raw_jobs", "update_city_counts", "scan_population_csv"]
)
def test_query_is_idempotent_on_bucketed_store(spark, awkward_dir, tmp_path, name):
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, "3")
    for _ in range(2):
        assert_matches_sql(
            catalog()[name](session, awkward_dir, str(tmp_path)),
            awkward_dir,
            definition(name),
        )
