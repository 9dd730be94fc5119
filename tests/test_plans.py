"""Tests that physical query plans include the optimizations needed to scale to large inputs."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from jobatlas.operators.cleaning import clean_postings
from jobatlas.operators.keyed import drop_sparse_duplicates
from jobatlas.plans import serving
from jobatlas.queries import feed, market
from jobatlas.schemas import DELIVERY, JOB
from jobatlas.sources.buckets import BUCKET_BYTES_SETTING, BUCKETS_SETTING
from jobatlas.sources.datasets import read_dataset, read_gazetteer
from jobatlas.sources.folders import materialize
from jobatlas.sources.store import Store
from tests.builders import make_df, job, collect_sorted


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_input_columns(df):
    """Return the input columns of each shuffle in the physical plan."""
    return re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", get_query_plan(df), re.MULTILINE
    )


def test_jobs_per_location_prunes_columns_and_aggregates_before_shuffle(
    spark, sample_dir
):
    jobs_df = serving.serving_jobs(read_dataset(spark, sample_dir, "stored_jobs"))
    cities_df = serving.serving_population(
        read_dataset(spark, sample_dir, "city_population")
    )
    counts_df = serving.jobs_per_location(jobs_df, cities_df)
    assert (
        "ReadSchema: struct<city_geopy:string,country_geopy:string>"
        in get_query_plan(counts_df)
    )
    assert all(
        "count" in columns or "num_of_jobs" in columns
        for columns in get_shuffle_input_columns(counts_df)
    )


def test_cleaning_and_geocoding_avoid_shuffles_and_python_udfs(spark, sample_dir):
    cleaned_df = clean_postings(
        read_dataset(spark, sample_dir, "job_feed"), read_gazetteer(spark, sample_dir)
    )
    assert get_shuffle_input_columns(
        cleaned_df
    ) == [] and "Python" not in get_query_plan(cleaned_df)


@pytest.mark.parametrize("query", [feed.search_jobs, feed.posting_versions])
def test_feed_queries_shuffle_once_without_descriptions(spark, sample_dir, query):
    (columns,) = get_shuffle_input_columns(query(spark, sample_dir))
    assert "text#" not in columns


def test_top_role_queries_apply_limits_per_partition(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_query_plan(market.top_roles_per_city(spark, sample_dir)),
    )
    assert "TakeOrderedAndProject" in get_query_plan(
        market.most_common_roles(spark, sample_dir)
    )


def test_bucketed_table_merges_upserts_without_shuffling_base_data(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = Store(session, str(tmp_path / "it's here")).table("jobs_clean")
    table.upsert(make_df(session, JOB, map(job, "abcdef")))
    table.insert(make_df(session, JOB, [job("g")]))
    table.upsert(
        make_df(session, JOB, [job("a", remote="true"), job("g", remote="true")])
    )
    expected = [(job_id, str(job_id in "ag").lower()) for job_id in "abcdefg"]
    assert collect_sorted(table.read(), "job_id", "remote") == expected

    table.compact()
    table.upsert(make_df(session, JOB, [job("b")]))
    assert collect_sorted(table.read(), "job_id", "remote") == expected
    (columns,) = get_shuffle_input_columns(table.read())
    assert "job_description" not in columns
    assert session.catalog.listTables() == []


def sum_plan_metric(df, metric_name):
    """Execute the DataFrame and sum a metric over its physical plan. Adaptive query execution must be disabled."""

    def sum_subtree(node):
        node_metric = node.metrics().get(metric_name)
        children = node.children()
        children_total = sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )
        return children_total + (
            node_metric.get().value() if node_metric.isDefined() else 0
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_subtree(fresh_df._jdf.queryExecution().executedPlan())


def test_sparse_deduplication_shuffles_only_duplicate_rows(spark):
    df = materialize(
        spark.range(1000, numPartitions=64).selectExpr(
            "id % 990 AS key", "string(id % 990) AS text"
        )
    )
    deduplicated_df = drop_sparse_duplicates(df, ["key"])
    assert collect_sorted(deduplicated_df) == [(key, str(key)) for key in range(990)]
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(
        deduplicated_df
    ) and "BroadcastHashJoin LeftSemi" in get_query_plan(deduplicated_df)


def test_lookup_scan_size_stays_bounded_as_table_grows(large):
    large.conf.set("spark.sql.adaptive.enabled", "false")
    large.conf.set(BUCKET_BYTES_SETTING, "30000")
    bytes_read = []
    for row_count in (5_000, 50_000):
        table = Store(large).table("pairs", ["key"])
        table.overwrite(
            large.range(row_count).selectExpr("id AS key", "md5(string(id)) AS value")
        )
        table.compact()
        table.upsert(
            make_df(large, "key long, value string", [(7, "new"), (8, "unasked")])
        )
        matches_df = table.lookup(make_df(large, "key int", [(7,), (7,), (1,), (-1,)]))
        assert collect_sorted(matches_df) == [
            (1, "c4ca4238a0b923820dcc509a6f75849b"),
            (7, "new"),
        ]
        bytes_read.append(sum_plan_metric(matches_df, "filesSize"))
    assert 0 < bytes_read[1] < 2 * bytes_read[0]


def test_saved_searches_drop_description_before_explode(large, sample_dir):
    matches_df = market.saved_search_matches(large, sample_dir)
    plan = get_query_plan(matches_df)
    (explode_args,) = re.findall(r"^Arguments: explode.*$", plan, re.MULTILINE)
    assert not any(
        "job_description" in columns
        for columns in [explode_args, *get_shuffle_input_columns(matches_df)]
    )
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1
