"""Tests for jobs that use externally created database tables. All rows are synthetic."""

from __future__ import annotations

import pytest

from jobatlas.cli import main
from jobatlas.queries.warehouse import (
    POSTINGS_TABLE_SETTING,
    load_existing_database_table,
)
from jobatlas.schemas import CITY, CITY_KEY, DELIVERY, JOB, JOB_KEY
from jobatlas.sources.database import (
    SETTINGS_PREFIX,
    SOURCE_SETTINGS_PREFIX,
    open_database,
    embedded_database,
)
from tests.builders import city, make_df, job, collect_sorted

OFFERS = [("a1", "cook", None, "mine"), ("z", "clerk", "brix city", None)]


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded_db:
        embedded_db.execute(
            "CREATE TABLE offers (job_id VARCHAR(4) PRIMARY KEY, job_title VARCHAR(13), city_geopy CLOB, note CLOB)",
            "INSERT INTO offers VALUES ('a1', 'cook', NULL, 'mine')",
            "INSERT INTO offers VALUES ('z', 'clerk', 'brix city', NULL)",
        )
        yield embedded_db


def test_cli_replicates_between_configured_databases(
    spark, database, capsys, monkeypatch
):
    session = spark.newSession()
    monkeypatch.setattr("jobatlas.cli.build_session", lambda: session)
    database.load(
        make_df(spark, JOB, [job("a", city_geopy="brix city"), job("a ")]),
        "stored_jobs",
        JOB_KEY,
    )
    database.load(make_df(spark, CITY, [city(1)]), "towns", CITY_KEY)
    with embedded_database(spark) as destination_db:
        session.conf.set(SOURCE_SETTINGS_PREFIX + "url", database.url)
        session.conf.set(SETTINGS_PREFIX + "url", destination_db.url)
        main(["replicate", "--cities", "towns"])
        replica_rows = collect_sorted(
            destination_db.read("stored_jobs"), "job_id", "job_location", "url"
        )
    assert replica_rows == [("a", "brix city", None), ("a ", "alby", None)]
    assert "growthrate" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("missing", "given"),
    [
        (SOURCE_SETTINGS_PREFIX, SETTINGS_PREFIX),
        (SETTINGS_PREFIX, SOURCE_SETTINGS_PREFIX),
    ],
    ids=["source", "destination"],
)
def test_open_database_requires_jdbc_url_on_cluster(spark, monkeypatch, missing, given):
    monkeypatch.setattr(
        "jobatlas.sources.database.runs_on_one_machine", lambda _: False
    )
    # This is a placeholder URL; the test never connects to it.
    session = spark.newSession()
    url = "jdbc:postgresql://db.example/jobs"
    session.conf.set(given + "url", url)
    with pytest.raises(RuntimeError, match=f"set {missing}url"), open_database(
        session, missing
    ):
        pass
    session.conf.set(missing + "url", url + "_other")
    with open_database(session, missing) as configured_db:
        assert configured_db.url == url + "_other"
