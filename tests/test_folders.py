"""Tests for replicas and marts built from a directory of definition files, using a small synthetic dataset."""

from __future__ import annotations

import pytest
from jobatlas.plans import marts
from jobatlas.sources.datasets import read_dataset
from tests.builders import city, collect_sorted


def test_sql_files_and_python_functions_build_identical_marts(spark, store, sample_dir):
    def snapshot_marts():
        return {
            name: (store.read(name).dtypes, collect_sorted(store.read(name)))
            for name in marts.MARTS
        }

    store.adopt("replica_jobs", read_dataset(spark, sample_dir, "stored_jobs"))
    store.adopt(
        "replica_population", read_dataset(spark, sample_dir, "city_population")
    )
    assert set(marts.build_marts(marts.MART_SQL_DIR, store)) == {
        *marts.MARTS,
        "city_employment_mix",
    }
    sql_marts = snapshot_marts()
    marts.rebuild_marts(store)
    assert sql_marts == snapshot_marts() and all(rows for _, rows in sql_marts.values())
