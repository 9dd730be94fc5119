"""Tests for feed page parsing, CSV I/O and database I/O. The malformed pages and lines are synthetic."""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from jobatlas.plans.cities import load_city_lists
from jobatlas.schemas import CSV_LINE, LISTED_CITY, RESPONSE
from jobatlas.sources.city_lists import HEADER
from jobatlas.sources.csv_files import export_csv, read_csv
from jobatlas.sources.database import (
    SETTINGS_PREFIX,
    Database,
    embedded_database,
    build_merge_statement,
)
from jobatlas.sources.pages import explode_postings, parse_pages
from jobatlas.sources.store import Store
from jobatlas.sources.tables import InvalidKeyError, KeyConflictError
from tests.builders import make_df, make_posting, make_response, collect_sorted


def test_invalid_pages_are_tagged_with_rejection_reason(spark):
    cases = [
        (
            None,
            {
                "results": [
                    make_posting(
                        role="[Remote] {x}", logo="true", keywords=["3d", None]
                    ),
                    {},
                ]
            },
        ),
        (None, {}),
        ("http_error", {"status_code": 503}),
        ("not_a_json_object", {"body": None}),
        ("not_a_json_object", {"body": '{"results": [{"id": "cut'}),
        ("not_a_json_object", {"body": '{"results":[{"id":"a"}]},"x":1'}),
        ("not_a_json_object", {"body": '{"results":[{"id":"b"}]},"closed":true} junk'}),
        ("no_results", {"body": '{"detail": "wait"}'}),
        ("posting_misfit", {"results": [make_posting(), None]}),
        ("posting_misfit", {"results": [make_posting(keywords="sql")]}),
        ("posting_misfit", {"results": [make_posting(keywords=[["sql"]])]}),
        ("posting_misfit", {"results": [make_posting(remote=1)]}),
        ("posting_misfit", {"results": [make_posting(url=True)]}),
    ]
    responses_df = make_df(
        spark,
        RESPONSE,
        [make_response(page_id, **fields) for page_id, (_, fields) in enumerate(cases)],
    )
    assert collect_sorted(parse_pages(responses_df), "page_id", "reason") == [
        (n, reason) for n, (reason, _) in enumerate(cases)
    ]


def test_page_parsing_tolerates_schema_drift(spark):
    responses_df = make_df(
        spark,
        RESPONSE,
        [
            make_response(
                1, [{"id": 12, "salary": {"to": 1}}, {"company_num_employees": 2.5}]
            )
        ],
    )
    postings_df = explode_postings(parse_pages(responses_df))
    assert collect_sorted(postings_df, "position", "id", "company_num_employees") == [
        (1, "12", None),
        (2, None, "2.5"),
    ]


def test_invalid_city_lines_are_quarantined_with_reason(spark, store):
    reason_by_line = {
        HEADER: None,
        '1,2,3,"Alby, ""Old""",Norland,0.5,W,1': None,
        "1,2,3,Again,Norland,0.5,W,1": "repeated_rank",
        "1,2,3,Alby": "field_count",
        '1,2,3,Al"by,Norland,0.5,W,2': "stray_quote",
        "n/a,2,3,Alby,Norland,0.5,W,3": "unreadable_number",
        "1,2,3,Alby,Norland,0.5,W,": "missing_rank",
    }
    loaded_df = load_city_lists(
        make_df(
            spark,
            CSV_LINE,
            [(n, "a.csv", n, line) for n, line in enumerate(reason_by_line, 1)],
        ),
        store,
    )
    assert collect_sorted(loaded_df) == [
        ("a.csv", 2, 1, 2, 3, 'Alby, "Old"', "Norland", 0.5, "W", 1)
    ]
    quarantined = dict(
        collect_sorted(store.read("quarantined_city_lines"), "line", "reason")
    )
    assert quarantined == {
        line: reason for line, reason in reason_by_line.items() if reason
    }


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text('",\\\r\n\t #\x00é😀a', max_size=6),
        min_size=60,
        max_size=80,
    )
)
@example([None, "", "none", "nan", "\\N", "x" * 200_000])
def test_csv_export_round_trips_losslessly(spark, texts):
    rows = [
        (text, i, datetime(2024, 3, 10, 2, 30, 0, i), text)
        for i, text in enumerate(texts)
    ]
    exported_df = export_csv(
        make_df(spark, "a string, n int, t timestamp_ntz, z string", rows),
        Store(spark).path("csv"),
    )
    assert sorted(map(tuple, exported_df.collect()), key=lambda row: row[1]) == rows


def test_csv_export_replaces_previous_export_with_standard_csv(spark, store):
    for text in ("old", 'say "hi",\nthen go'):
        export_csv(make_df(spark, "n int, text string", [(1, text)]), store.path("csv"))
    assert (
        spark.read.csv(
            store.path("csv"), header=True, multiLine=True, escape='"'
        ).count()
        == 1
    )
    (csv_path,) = Path(store.path("csv")).rglob("*.csv")
    with csv_path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["n", "text"],
            ["1", 'say "hi",\nthen go'],
        ]


def test_csv_export_archives_previous_export_and_rejects_unrelated_directory(
    spark, tmp_path
):
    first_export_df = export_csv(spark.range(3), str(tmp_path / "numbers"))
    assert collect_sorted(
        export_csv(first_export_df.filter("id > 0"), str(tmp_path / "numbers"))
    ) == [(1,), (2,)]
    assert spark.read.csv(str(tmp_path / "numbers.earlier/*"), header=True).count() == 3
    with pytest.raises(FileExistsError, match="not an export"):
        export_csv(spark.range(3), str(tmp_path))


def test_external_csv_columns_are_mapped_by_header(spark, tmp_path):
    csv_path = tmp_path / "cities.csv"
    header = b"Rank,City,country,note,population,pop2024,pop2023,growthRate,type\r\n"
    csv_path.write_bytes(header + b"1,Alby,,x,5,5,4,0.25,w\r\n")
    assert collect_sorted(read_csv(spark, str(csv_path), LISTED_CITY)) == [
        (5, 5, 4, "Alby", None, 0.25, "w", 1)
    ]

    csv_path.write_bytes(header + b"first,Alby,,x,5,5,4,0.25,w\r\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, str(csv_path), LISTED_CITY).collect()

    csv_path.write_bytes(b"rank,city\n1,Alby\n")
    with pytest.raises(ValueError, match="lacks population"):
        read_csv(spark, str(csv_path), LISTED_CITY)


def test_database_upsert_preserves_exact_keys_and_text(spark):
    schema = "id string, text string, posted timestamp_ntz"
    posted_at = datetime(2024, 3, 10, 2, 30, 0, 7)
    first_batch = [
        ("a", "old", posted_at),
        ("a ", "é😀' " * 20_000, posted_at),
        ("", "", None),
    ]
    second_batch = [
        ("a", None, None),
        ("A", "x" * 70_000, posted_at),
        ("", "long " * 20_000, None),
    ]
    with embedded_database(spark) as database:
        assert not database.exists("my_jobs")
        for batch in (first_batch, second_batch, second_batch):
            database.load(make_df(spark, schema, batch), "my_jobs", ["id"])
        with pytest.raises(InvalidKeyError):
            database.load(make_df(spark, schema, second_batch * 2), "my_jobs", ["id"])
        assert collect_sorted(database.read("my_jobs")) == [
            second_batch[2],
            second_batch[1],
            second_batch[0],
            first_batch[1],
        ]
        assert database.read("my_jobs").rdd.getNumPartitions() == database.connections


def test_database_insert_and_overwrite_are_atomic(spark):
    def make_ids_df(*values):
        return make_df(spark, "id int", zip(values))

    with embedded_database(spark) as database:
        database.load(make_ids_df(1, 2), "ids", ["id"], "insert")
        with pytest.raises(KeyConflictError):
            database.load(make_ids_df(2, 3), "ids", ["id"], "insert")
        with pytest.raises(Py4JJavaError):
            database.load(
                make_ids_df(3).withColumnRenamed("id", "other"),
                "ids",
                method="overwrite",
            )
        assert collect_sorted(database.read("ids")) == [(1,), (2,)]
        database.load(make_ids_df(3), "ids", ["id"], "overwrite")
        assert collect_sorted(database.read("ids")) == [(3,)]
        database.drop("ids")
        assert not database.exists("ids")


def test_database_reads_externally_created_table(spark):
    with embedded_database(spark) as database:
        database.execute(
            "CREATE TABLE TOWNS (NUMBER INT)",
            "INSERT INTO TOWNS VALUES -5, 7, 900, NULL",
        )
        assert collect_sorted(database.read("TOWNS", split_by="NUMBER")) == [
            (None,),
            (-5,),
            (7,),
            (900,),
        ]


def test_database_upserts_into_externally_created_table(spark):
    schema = "job_id string, job_title string, remote string"
    key_columns = ["job_id", "job_title"]
    source_rows = [
        (f"it's {i:02}", "cook", None if i % 2 else "true") for i in range(40)
    ]
    with embedded_database(spark) as database:
        database.execute(
            "CREATE TABLE jobs (job_id VARCHAR(9), job_title VARCHAR(9), remote VARCHAR(9), "
            "PRIMARY KEY (job_id, job_title))",
            "INSERT INTO jobs VALUES ('it''s 01', 'cook', 'false'), ('kept', 'cook', 'false')",
        )
        database.load(make_df(spark, schema, source_rows), "jobs", key_columns)
        with pytest.raises(Py4JJavaError, match="duplicate key"):
            database.load(
                make_df(spark, schema, [("kept ", "cook", "true")]), "jobs", key_columns
            )
        stored_df = database.read("jobs")
        assert stored_df.columns == [*key_columns, "remote"] and collect_sorted(
            stored_df
        ) == [*source_rows, ("kept", "cook", "false")]
        assert sorted(stored_df.rdd.glom().map(len).collect()) == [5] * 7 + [6]

        database.load(make_df(spark, schema, source_rows), "mart", method="overwrite")
        assert spark.read.jdbc(database.url, '"mart"').columns == [
            *key_columns,
            "remote",
        ]
        assert collect_sorted(database.read("mart")) == source_rows


def test_merge_skips_unchanged_rows():
    with duckdb.connect() as connection:
        connection.execute(
            "CREATE TABLE target AS FROM (VALUES ('a', NULL), ('b', 'x'), ('c', 'x')) AS _(id, text)"
        )
        connection.execute(
            "CREATE TABLE batch AS FROM (VALUES ('a', NULL), ('b', NULL), ('d', 'x')) AS _(id, text)"
        )
        merge_sql = build_merge_statement(
            "target",
            "batch",
            StructType().add("id", "string").add("text", "string"),
            ["id"],
        )
        assert connection.execute(merge_sql).fetchall() == [(2,)]
        assert dict(connection.execute("FROM target").fetchall()) == {
            "a": None,
            "b": None,
            "c": "x",
            "d": "x",
        }


def test_database_load_tolerates_duplicate_task_commits(spark):
    class DoubleCommitDatabase(Database):
        def _append(self, df, table):
            super()._append(df, table)
            super()._append(df, table)

    with embedded_database(spark) as database:
        double_commit_db = DoubleCommitDatabase(spark, database.url)
        double_commit_db.load(make_df(spark, "id int", [(1,), (2,)]), "keyed", ["id"])
        double_commit_db.load(
            make_df(spark, "id int", [(1,), (1,)]), "with_copies", method="overwrite"
        )
        assert collect_sorted(database.read("keyed")) == [(1,), (2,)]
        assert collect_sorted(database.read("with_copies")) == [(1,), (1,)]


def test_database_is_configured_from_session_settings(spark):
    assert Database.from_settings(spark) is None
    session = spark.newSession()
    # These are dummy credentials.
    for name, value in {
        "url": "jdbc:postgresql://db.example/jobs",
        "password": "made-up",
        "connections": "3",
    }.items():
        session.conf.set(SETTINGS_PREFIX + name, value)
    database = Database.from_settings(session)
    assert (database.properties, database.connections) == ({"password": "made-up"}, 3)
    assert "made-up" not in repr(database)
