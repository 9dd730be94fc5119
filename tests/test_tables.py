"""Tests for keyed tables: load method semantics and atomicity of failed loads."""

from __future__ import annotations

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobatlas.sources import folders
from jobatlas.sources.buckets import BUCKET_BYTES_SETTING
from jobatlas.sources.folders import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from jobatlas.sources.store import Store
from jobatlas.sources.tables import (
    ARRIVAL,
    MAX_LAYERS,
    Batch,
    ConcurrentWriteError,
    InvalidKeyError,
    KeyConflictError,
    Table,
    UnknownMethodError,
)
from tests.builders import make_df, collect_sorted

SCHEMA = "key int, value string"
EXISTING_ROWS = [(1, "a"), (2, "b")]


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, SCHEMA, pairs).coalesce(1)


@pytest.fixture
def table(store, rows):
    table = store.table("pairs", ["key"])
    table.insert(rows(*EXISTING_ROWS))
    return table


def test_upsert_replaces_whole_rows_and_is_idempotent(table, rows):
    for _ in range(2):
        table.load(rows((2, None), (3, "c")))
        assert collect_sorted(table.read()) == [(1, "a"), (2, None), (3, "c")]


@pytest.mark.parametrize("load", [Table.upsert, Table.bulk_upsert])
def test_missing_columns_become_null(table, rows, load):
    load(table, rows((2, "unused")).select("key"))
    assert collect_sorted(table.read()) == [(1, "a"), (2, None)]


def test_overwrite_can_read_from_target_table(table):
    snapshot_df = table.read()
    table.load(snapshot_df.filter("key = 2"), "overwrite")
    assert collect_sorted(table.read()) == [(2, "b")]
    assert collect_sorted(snapshot_df) == EXISTING_ROWS


@pytest.mark.parametrize(
    ("method", "batch", "error"),
    [
        ("insert", [(2, "x"), (3, "c")], KeyConflictError),
        ("insert", [(3, "c"), (3, "d")], InvalidKeyError),
        ("upsert", [(3, "c"), (3, "d")], InvalidKeyError),
        ("upsert", [(None, "c")], InvalidKeyError),
        ("overwrite", [(3, "c"), (3, "c")], InvalidKeyError),
        ("merge", [(3, "c")], UnknownMethodError),
    ],
)
def test_rejected_load_leaves_table_unchanged(table, rows, method, batch, error):
    with pytest.raises(error):
        table.load(rows(*batch), method)
    assert collect_sorted(table.read()) == EXISTING_ROWS


@pytest.mark.parametrize("method", ["insert", "upsert", "overwrite"])
def test_mid_load_failure_leaves_table_unchanged(spark, table, method):
    failing_col = F.when(F.col("id") == 99, F.raise_error("lost")).otherwise("x")
    with pytest.raises(PySparkException, match="lost"):
        table.load(
            spark.range(3, 100).select(
                F.col("id").cast("int").alias("key"), failing_col.alias("value")
            ),
            method,
        )
    assert collect_sorted(table.read()) == EXISTING_ROWS


def test_rejects_unknown_column_and_mismatched_or_missing_key(store, table, rows):
    with pytest.raises(ValueError, match="extra"):
        table.upsert(rows((3, "c")).withColumn("extra", F.lit(1)))
    with pytest.raises(ValueError, match="The key of"):
        store.table("pairs", ["value"]).read()
    with pytest.raises(ValueError, match="has no key"):
        store.table("other").upsert(rows((3, "c")))
    assert store.table("pairs").key == ("key",)


def test_create_and_drop(store, rows):
    table = store.table("pairs", ["key"])
    assert not table.exists()
    table.create(rows().schema)
    assert table.read().dtypes == rows().dtypes and table.read().count() == 0
    table.insert(rows(*EXISTING_ROWS))
    table.create(rows().schema)
    assert collect_sorted(table.read()) == EXISTING_ROWS
    table.drop()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.insert(rows((1, "again")))
    assert collect_sorted(table.read()) == [(1, "again")]


def test_added_columns_are_null_in_existing_rows(table, rows):
    table.add_columns(StructType.fromDDL("value string, extra int"))
    table.upsert(rows((2, "x")).withColumn("extra", F.lit(7)))
    assert collect_sorted(table.read()) == [(1, "a", None), (2, "x", 7)]


def test_append_is_idempotent_per_writer_and_batch_id(store, rows):
    table = store.table("events")
    for writer, batch_id in [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]:
        table.append(rows((batch_id, writer)), batch=Batch(writer, batch_id))
    assert collect_sorted(table.read()) == [(0, "a"), (0, "b"), (1, "a")]


def test_detects_concurrent_write(store, table, rows):
    class ConcurrentWriteTable(Table):
        def _write_files(self, batch, path):
            super()._write_files(batch, path)
            table.upsert(rows((3, "first")))

    with pytest.raises(ConcurrentWriteError):
        ConcurrentWriteTable(store.spark, table.path).upsert(rows((4, "second")))
    assert collect_sorted(table.read()) == [*EXISTING_ROWS, (3, "first")]


def test_small_upserts_never_rewrite_a_large_table(spark, store, rows):
    table = store.table("pairs", ["key"])
    table.overwrite(
        spark.range(50_000).selectExpr(
            "cast(id AS int) AS key", "md5(cast(id AS string)) AS value"
        )
    )
    base_folder = table.folders()[0]
    for i in range(MAX_LAYERS + 2):
        table.upsert(rows((i % 3, f"edit {i}")), check_key=False)
    assert table.folders()[0] == base_folder and len(table.folders()) < MAX_LAYERS
    assert collect_sorted(table.read().filter("key < 3")) == [
        (0, "edit 15"),
        (1, "edit 16"),
        (2, "edit 17"),
    ]

    table.compact()
    assert spark.read.parquet(*table.folders()).count() == 50_000
    assert base_folder in table.unused_paths() and not set(table.folders()) & set(
        table.unused_paths()
    )


@pytest.mark.parametrize(
    "bucket_bytes", [10**6, 500], ids=["in layers", "folded at once"]
)
def test_upsert_keeps_latest_arrival_regardless_of_load_order(large, bucket_bytes):
    large.conf.set(BUCKET_BYTES_SETTING, str(bucket_bytes))
    table = Store(large).table("pairs", ["key"])
    table.upsert(make_df(large, SCHEMA, [(1, "undated"), (4, "undated")]))
    for batch in (
        [(1, "new", 5), (2, "old", 1), (3, "new", 5)],
        [(1, "old", 4), (2, "new", 2)],
    ):
        table.upsert(make_df(large, f"{SCHEMA}, {ARRIVAL} int", batch))
    table.upsert(make_df(large, SCHEMA, [(3, "corrected")]))
    table.upsert(make_df(large, f"{SCHEMA}, {ARRIVAL} int", [(3, "old", 4)]))
    assert collect_sorted(table.read()) == [
        (1, "new"),
        (2, "new"),
        (3, "corrected"),
        (4, "undated"),
    ]
    assert (len(table.folders()) == 5) == (bucket_bytes > 500)


WRITE_METHODS = st.sampled_from(["insert", "upsert", "upsert", "overwrite"])
BATCHES = st.dictionaries(
    st.integers(0, 6), st.none() | st.text("ab ", max_size=2), max_size=3
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(WRITE_METHODS, BATCHES), min_size=3, max_size=5))
def test_any_load_sequence_matches_dict_model(spark, loads):
    table = Store(spark).table("pairs", ["key"])
    expected = {}
    for method, batch in loads:
        batch_df = make_df(spark, SCHEMA, batch.items())
        if method == "insert" and batch.keys() & expected.keys():
            with pytest.raises(KeyConflictError):
                table.load(batch_df, method)
        else:
            table.load(batch_df, method)
            expected = batch if method == "overwrite" else expected | batch
    assert collect_sorted(table.read()) == sorted(expected.items())


def test_scratch_folder_is_under_shared_folder_and_deleted_on_scope_exit(spark):
    materialized_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_folder = create_scratch_folder(spark, "test")
        assert (
            scratch_folder.startswith(get_shared_folder(spark))
            and Path(scratch_folder.removeprefix("file:")).exists()
        )
    assert not Path(scratch_folder.removeprefix("file:")).exists()
    assert materialized_df.count() == 3


def test_cluster_without_shared_folder_raises(spark, monkeypatch):
    monkeypatch.setattr(folders, "CHECKPOINT_SETTING", "spark.jobatlas.neverSet")
    monkeypatch.setattr(folders, "runs_on_one_machine", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="every executor"):
        get_shared_folder(spark)
