"""Tests for the corpus queries and pipeline: SQL parity, empty inputs, query plans and per-stage output."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobatlas.llm import definitions, queries
from jobatlas.llm.winnowing import Winnowing
from jobatlas.sources.folders import materialize
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_matches_sql
from tests.llm.samples import make_documents, replace_random_words, random_text
from tests.test_plans import get_query_plan, get_shuffle_input_columns

SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def write_data_folder(spark, path, **tables):
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, tables.get(name, [])).coalesce(1).write.parquet(
            str(path / f"{name}.parquet")
        )
    return str(path)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("query", "statement", "further_columns"),
    [
        (
            queries.license_mentions,
            definitions.BASE_LICENSE_MENTIONS_SQL,
            ["labels", "score"],
        ),
        (queries.repeated_passages, definitions.REPEATED_PASSAGES_SQL, []),
    ],
    ids=["license_mentions", "repeated_passages"],
)
def test_query_matches_sql_definition(
    spark, sample_dir, query, statement, further_columns
):
    assert_matches_sql(
        query(spark, sample_dir).drop(*further_columns), sample_dir, statement
    )


def test_fingerprint_and_license_plans_avoid_python_udfs_and_text_shuffles(
    spark, sample_dir
):
    fingerprints_df = Winnowing().fingerprint_documents(
        queries.read_table(spark, sample_dir, "documents")
    )
    for df in (fingerprints_df, queries.license_mentions(spark, sample_dir)):
        assert not re.search(
            "Python|Arrow|Pandas|RDD|NestedLoop|Cartesian", get_query_plan(df)
        )
        assert not any(
            re.search(r"\b(text|words)#", columns)
            for columns in get_shuffle_input_columns(df)
        )


def test_each_stage_removes_targeted_content_and_preserves_other_data(spark, tmp_path):
    # "grumbler" is a synthetic stand-in for a toxic word.
    labelled_rows = [
        (
            n,
            f"{random_text(n, 30, 300)} {'grumbler' * (n % 2)} {random_text(n + 500, 30, 300)}",
        )
        for n in range(120)
    ]
    labels = [(doc_id, 1, doc_id % 2) for doc_id in range(120)]
    text_a, text_b, text_c, benchmark_text = (
        random_text(1000 + i, 200, 300) for i in range(4)
    )
    passage = " ".join(text_a.split()[:55])
    data_dir = write_data_folder(
        spark,
        tmp_path,
        documents=labelled_rows,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    texts = [
        text_a,
        f"{text_c} grumbler",
        replace_random_words(text_a, 1, 2),
        f"{text_b}\n{passage}",
        passage,
        f"{text_c} {benchmark_text}",
        None,
    ]
    docs_df = make_documents(
        spark, [*enumerate(texts), (0, text_a), (None, "")]
    ).withColumn("n_chars", F.char_length("text"))
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [None, 0, 0, 2, 3, 4, 5, 6],
        [None, 0, 3, 4, 5, 6],
        [None, 0, 3, 5, 6],
        [None, 0, 3, 6],
    ]
    expected = [
        (None, "", 0),
        (0, text_a, len(text_a)),
        (3, text_b, len(text_b)),
        (6, None, None),
    ]
    assert collect_sorted(docs_df, "doc_id", "text", "n_chars", "n_words") == [
        (*row, "extra") for row in expected
    ]
    assert collect_sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir), "doc_id"
    ) == [(None,), (0,), (3,), (6,)]
