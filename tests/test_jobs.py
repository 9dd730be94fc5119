"""End-to-end tests for the batch jobs on a small set of synthetic postings."""

from __future__ import annotations

import json
from dataclasses import replace
from graphlib import CycleError
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from jobatlas.cli import main
from jobatlas.operators.cleaning import clean_postings
from jobatlas.plans import serving
from jobatlas.plans.city_counts import CityCounts
from jobatlas.plans.ledger import RunLog
from jobatlas.plans.sql_folder import SERVING_SQL_DIR, build_sql_folder
from jobatlas.queries import warehouse
from jobatlas.reports.runs import run_failure_causes
from jobatlas.reports.searches import search_jobs
from jobatlas.schemas import CITY, DELIVERY, DELIVERY_ORDER, JOB, RAW_POSTING
from jobatlas.sources.tables import Batch, Table
from tests.builders import (
    GAZETTEER,
    city,
    make_delivery,
    make_df,
    job,
    write_tables,
    collect_sorted,
)


def read_column_in_file_order(table, column):
    files = sorted(Path(*table.folders()).glob("*.parquet"))
    return [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]


def test_upsert_clean_jobs_returns_persisted_rows(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path,
        stored_jobs=[job("b")],
        job_feed=[make_delivery(1)],
        gazetteer=GAZETTEER,
    )
    merged_df = warehouse.upsert_clean_jobs(spark, data_dir)
    assert collect_sorted(merged_df, "job_id", "action") == [
        ("a1", "inserted"),
        ("b", "kept"),
    ]
    monkeypatch.setattr(Table, "_settled", lambda _table, _manifest, layers: layers[:1])
    assert collect_sorted(warehouse.upsert_clean_jobs(spark, data_dir), "job_id") == [
        ("b",)
    ]


def test_city_counts_apply_each_feed_once(spark, tmp_path):
    def update_counts(name, *deliveries):
        data_dir = write_tables(
            tmp_path / name,
            stored_jobs=[job("a1")],
            job_feed=deliveries,
            gazetteer=GAZETTEER,
        )
        counts_df = warehouse.update_city_counts(
            spark, data_dir, str(tmp_path / "store")
        )
        return collect_sorted(counts_df, "city", "added", "jobs_after")

    second_feed = (
        make_delivery(2, id="C"),
        make_delivery(3, id="D"),
        make_delivery(4, id="B", location="Brix"),
    )
    assert update_counts("first", make_delivery(1, id="B")) == [("alby", 1, 2)]
    assert (
        update_counts("second", *second_feed)
        == update_counts("again", *reversed(second_feed))
        == [("alby", 2, 3), ("brix city", 0, 1)]
    )


def test_cli_lists_and_runs_queries(spark, tmp_path, capsys):
    main(["list"])
    assert "jobs_per_capita" in capsys.readouterr().out
    data_dir = write_tables(tmp_path, stored_jobs=[job("a")], city_population=[city(1)])
    main(["query", "jobs_per_capita", data_dir, "--output", str(tmp_path / "result")])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result"))) == [
        ("alby", "norland", 1000, 1, 100.0)
    ]


def test_missing_config_exits_with_clear_error(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["run", str(tmp_path / "absent.toml")])
    assert (
        exc_info.value.code == 2
        and "absent.toml does not exist" in capsys.readouterr().err
    )


def test_run_log_preserves_events_from_concurrent_writers(store, monkeypatch):
    first_log = RunLog(store)
    second_log = RunLog(store)
    original_write_files = first_log.table._write_files

    def write_after_concurrent_commit(df, path):
        monkeypatch.undo()
        second_log.record("other", 7, "start", "{}")
        original_write_files(df, path)

    monkeypatch.setattr(first_log.table, "_write_files", write_after_concurrent_commit)
    first_log.record("nightly", 1, "start", "{}")
    assert collect_sorted(store.read("run_log"), "etl_name", "run_id") == [
        ("nightly", 1),
        ("other", 7),
    ]
    assert [first_log.next_run_id(name) for name in ("nightly", "other", "new")] == [
        2,
        8,
        1,
    ]


def test_search_matches_only_latest_posting_version(spark):
    versions = [
        make_delivery(1, id="moved"),
        make_delivery(2, id="moved", location="Brix"),
    ]
    deliveries_df = make_df(
        spark,
        DELIVERY,
        [
            *versions,
            make_delivery(3, id="cook", role="Cook"),
            make_delivery(4, location=None),
        ],
    )
    assert collect_sorted(search_jobs(deliveries_df, "THINGS\tdata", "BRI"), "id") == [
        ("moved",)
    ]
    assert collect_sorted(search_jobs(deliveries_df, " ", "alby"), "id") == [("cook",)]
    assert search_jobs(deliveries_df, None, "").count() == 3


def test_geocoding_distinguishes_matched_null_nan_and_unknown(spark, gazetteer):
    locations = [
        "\tALBY (alb)",
        None,
        "None",
        "NA",
        "Alby (or remote)",
        "Nowhere",
        "Atlantis",
    ]
    deliveries_df = make_df(
        spark,
        DELIVERY,
        [make_delivery(n, location=text) for n, text in enumerate(locations)],
    )
    cities = collect_sorted(
        clean_postings(deliveries_df, gazetteer, ["delivery_id"]),
        "delivery_id",
        "city_geopy",
    )
    assert [name for _, name in cities] == [
        "alby",
        None,
        None,
        "nan",
        "nan",
        "unknown",
        "unknown",
    ]


def test_city_counts_ignore_replayed_batch(spark, store, gazetteer):
    city_counts = CityCounts(store)
    city_counts.start_from(make_df(spark, JOB, [job("a1"), job("b")]))
    changes_df = clean_postings(
        make_df(spark, DELIVERY, [make_delivery(1, location="Brix")]),
        gazetteer,
        DELIVERY_ORDER,
    )
    for _ in range(2):
        city_counts.apply(changes_df, Batch("test", 1))
        assert collect_sorted(city_counts.counts.read()) == [
            ("alby", "norland", 2, 0, 0, 1, 1),
            ("brix city", "sudland", 0, 0, 1, 0, 1),
        ]
    city_counts.apply(changes_df, Batch("test", 2))
    assert collect_sorted(city_counts.counts.read(), "city", "jobs_after") == [
        ("alby", 1),
        ("brix city", 1),
    ]


def test_serving_sql_matches_dataframe_implementation(spark, store):
    jobs_df = make_df(spark, JOB, [job("a"), job("b"), job("c", city_geopy=None)])
    cities_df = make_df(
        spark, CITY, [city(1), city(2), city(3, population=None), city(4, None)]
    )
    cities_df.createOrReplaceTempView("listed_cities")
    for _ in range(2):
        build_order = build_sql_folder(
            SERVING_SQL_DIR,
            {"jobs_clean": jobs_df, "population": "listed_cities"},
            store,
        )
    assert build_order[-1] == "jobs_per_location"
    serving_dfs = serving.serving_jobs(jobs_df), serving.serving_population(cities_df)
    assert collect_sorted(store.read("serving_jobs")) == collect_sorted(serving_dfs[0])
    assert collect_sorted(store.read("serving_population")) == collect_sorted(
        serving_dfs[1]
    )
    assert collect_sorted(store.read("jobs_per_location")) == collect_sorted(
        serving.jobs_per_location(*serving_dfs)
    )


def test_sql_folder_validates_dependencies_before_building(store, tmp_path):
    (tmp_path / "a.sql").write_text("SELECT '{{a}}' AS braces")
    build_sql_folder(str(tmp_path), {}, store)
    assert collect_sorted(store.read("a")) == [("{a}",)]

    (tmp_path / "b.sql").write_text("SELECT * FROM {c}")
    with pytest.raises(ValueError, match="b.sql reads unknown tables: c"):
        build_sql_folder(str(tmp_path), {}, store)
    (tmp_path / "c.sql").write_text("SELECT * FROM {b}")
    with pytest.raises(CycleError):
        build_sql_folder(str(tmp_path), {}, store)
