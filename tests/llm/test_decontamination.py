"""Tests for greedy string tiling against a brute-force reference, and for full, reordered, partial or absent leaks."""

from __future__ import annotations

import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from jobatlas.llm import decontamination
from jobatlas.llm.decontamination import drop_contaminated, find_contamination
from jobatlas.llm.queries import benchmark_leaks, read_table
from jobatlas.llm.tiling import greedy_tiles
from jobatlas.sources.folders import materialize
from tests.builders import make_df, collect_sorted
from tests.llm.samples import (
    make_documents,
    sort_rows,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def make_benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", rows))


def reference_greedy_tiling(pattern, text, min_match):
    """Compute tiles by brute force, scanning all position pairs for the longest unmarked match on each iteration."""
    pattern = [*pattern, None]
    text = [*text, None]
    tiles = []
    while True:
        matches = []
        for pattern_start, text_start in product(range(len(pattern)), range(len(text))):
            length = 0
            while (
                pattern[pattern_start + length] is not None
                and pattern[pattern_start + length] == text[text_start + length]
            ):
                length += 1
            matches.append((pattern_start, text_start, length))
        pattern_start, text_start, length = max(matches, key=lambda match: match[2])
        if length < min_match:
            return sorted(tiles)
        tiles.append((pattern_start, text_start, length))
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=45),
    st.lists(st.integers(0, 2), max_size=45),
    st.integers(1, 4),
)
def test_rolling_hash_tiling_matches_reference(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


def test_seeded_tiling_matches_full_text_tiling(large):
    items = [(n, random_text(n, 25, 4)) for n in range(4)]
    rows = [(n, random_text(100 + n, 70, 4)) for n in range(15)]
    result_rows = find_contamination(
        make_documents(large, rows), make_benchmark(large, items)
    ).collect()
    tiles_by_pair = {
        (doc_id, item_id): reference_greedy_tiling(item_text.split(), text.split(), 4)
        for (doc_id, text), (item_id, item_text) in product(rows, items)
    }
    expected = {
        pair: tiles
        for pair, tiles in tiles_by_pair.items()
        if sum(tile[2] for tile in tiles) >= 12.5
    }
    assert 0 < len(expected) < len(tiles_by_pair)
    assert {
        (row.doc_id, leak.item_id): leak.tiles
        for row in result_rows
        for leak in row.leaks
    } == expected


def test_detects_reordered_and_reformatted_items(spark):
    words = random_text(1, 40).split()
    quarters = [" ".join(words[start : start + 10]) for start in range(0, 40, 10)]
    rows = [
        (1, f"{random_text(2, 500)} {' '.join(words)}"),
        (2, " and so ".join(reversed(quarters))),
        (3, "“" + "”,\n“".join(words).upper() + "”"),
        (4, f"{quarters[3]} {random_text(3, 900)} {quarters[0]}"),
        (5, " ".join([quarters[1]] * 9)),
        (6, " ".join(reversed(words))),
    ]
    documents_df = make_documents(spark, rows)
    benchmark_df = make_benchmark(spark, [(70, " ".join(words))])
    expected = [
        (1, 70, 1.0),
        (2, 70, 1.0),
        (3, 70, 1.0),
        (4, 70, 0.5),
        (5, None, 0.0),
        (6, None, 0.0),
    ]
    assert (
        collect_sorted(
            find_contamination(documents_df, benchmark_df),
            "doc_id",
            "item_id",
            "coverage",
        )
        == expected
    )
    assert (
        collect_sorted(drop_contaminated(documents_df, benchmark_df))
        == collect_sorted(documents_df)[4:]
    )


def test_common_phrase_creates_no_candidate_pairs_but_counts_towards_coverage(
    spark, monkeypatch
):
    def materialize_spy(df):
        materialized_df = materialize(df)
        if {"key", "item"} <= set(df.columns):
            pair_counts.append(materialized_df.count())
        return materialized_df

    pair_counts, phrase = [], random_text(0, 14)
    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [
        (item_id, f"{phrase} {random_text(item_id, 22)}") for item_id in range(1, 100)
    ]
    rows = [
        (0, f"{random_text(7, 4)} and {phrase}"),
        *((n, f"{random_text(n, 9)} {phrase}") for n in range(100, 200)),
    ]
    result_df = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert collect_sorted(
        result_df.filter("contaminated"), "doc_id", "item_id", "coverage"
    ) == [(0, 7, 0.5)]
    assert set(pair_counts) == {1}


def test_sample_corpus(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for (text,) in collect_sorted(
            read_table(spark, sample_dir, "benchmark"), "text"
        )
    ]
    rows = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items))) for doc_id, text in rows
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted(benchmark_leaks(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )


def test_handles_edge_case_rows_and_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "w1"),
        *((item_id, random_text(7, 60)) for item_id in (4, 4, 5)),
        (None, random_text(9, 9)),
    ]
    result_df = find_contamination(
        make_documents(spark, edge_case_rows()), make_benchmark(spark, items)
    )
    top_item_by_text = {random_text(7, 60): 5, random_text(9, 60): None}
    expected = sort_rows(
        (doc_id, text in top_item_by_text, top_item_by_text.get(text))
        for doc_id, text in edge_case_rows()
    )
    assert collect_sorted(result_df, "doc_id", "contaminated", "item_id") == expected


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = find_contamination(
        make_documents(spark, [(1, random_text(1, 9))]), make_benchmark(spark, [])
    )
    assert collect_sorted(result_df) == [(1, False, None, 0.0, [])]
