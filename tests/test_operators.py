"""Tests for the distributed operators against brute-force reference implementations in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from jobatlas.operators.components import connected_components, shared_value_links
from jobatlas.operators.itemsets import frequent_itemsets
from jobatlas.operators.lookup import lookup_join, prefilter_by_keys
from jobatlas.operators.ordered import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    running_count,
    running_max,
    running_sum,
)
from jobatlas.operators.parallel import run_concurrently, repartition_small_input
from jobatlas.operators.search import SavedSearches, build_search_text
from jobatlas.operators.similar_text import edit_distance_join
from jobatlas.operators.skew import build_hot_key_predicate
from jobatlas.schemas import SAVED_SEARCH
from jobatlas.sources.folders import materialize
from tests.builders import make_df, collect_sorted


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def skewed(large):
    """Return a skewed DataFrame of 30,000 rows, a third of them with key 0."""
    return large.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def test_hot_key_predicate_matches_only_skewed_key(skewed):
    assert collect_sorted(
        skewed.filter(build_hot_key_predicate(skewed, ["key"])).select("key").distinct()
    ) == [(0,)]
    assert build_hot_key_predicate(skewed, ["id"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_join_matches_standard_join(large, skewed, how):
    lookup_df = make_df(
        large,
        "key bigint, label string",
        [(0, "hot"), (0, "twice"), (1, "cold"), (None, "null")],
    )
    assert collect_sorted(
        lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted(skewed.join(lookup_df, "key", how))


def test_large_lookup_join_distributes_hot_key_across_partitions(large, skewed):
    lookup_df = make_df(large, "key bigint, label string", [(0, "hot")])
    assert max_partition_size(lookup_join(skewed, lookup_df, ["key"])) < 5_000


def test_prefilter_applies_only_to_small_batches(spark, large):
    def collect_prefiltered(session):
        return collect_sorted(
            prefilter_by_keys(
                session.range(3),
                make_df(session, "id bigint", [(1,), (1,), (-1,)]),
                ["id"],
            )
        )

    assert collect_prefiltered(spark) == [(1,)]
    assert collect_prefiltered(large) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("group", [["group"], []])
def test_ordered_scans_propagate_state_across_slices(large, group):
    rng = random.Random(1)

    def make_row(position):
        # Non-null values are rare enough in the hot groups that some slices are entirely null.
        group_key = rng.choice(["hot", None, f"cold {position % 500}"])
        has_value = rng.random() < (0.001 if group_key in ("hot", None) else 0.5)
        return group_key, position, rng.randrange(100) if has_value else None

    rows = [make_row(position) for position in range(9_000)]
    groups = OrderedGroups.of(
        make_df(large, "group string, at int, value int", rows * 2),
        group,
        ["at"],
        distinct=True,
    )
    assert groups.hot.select("_slice").distinct().count() > 4

    value_col = F.col("value")
    scanned = groups.scan(
        number=running_count(),
        before=previous_non_null(value_col),
        after=next_non_null(value_col),
        top=running_max(value_col),
    )
    result_df = scanned.scan(total=running_sum(F.col("number"))).rows()

    rows_by_group, expected = defaultdict(list), []
    for group_key, position, value in rows:
        rows_by_group[group_key if group else ""].append((position, value))
    for group_rows in rows_by_group.values():
        non_null_rows = [
            (position, value) for position, value in group_rows if value is not None
        ]
        for (row_number, (position, _)), total in zip(
            enumerate(group_rows, start=1), accumulate(range(1, len(group_rows) + 1))
        ):
            previous_value = next(
                (
                    value
                    for other_position, value in reversed(non_null_rows)
                    if other_position < position
                ),
                None,
            )
            next_value = next(
                (
                    value
                    for other_position, value in non_null_rows
                    if other_position > position
                ),
                None,
            )
            max_value = max(
                (
                    value
                    for other_position, value in non_null_rows
                    if other_position <= position
                ),
                default=None,
            )
            expected.append(
                (position, row_number, previous_value, next_value, max_value, total)
            )
    assert collect_sorted(
        result_df, "at", "number", "before", "after", "top", "total"
    ) == sorted(expected)


def test_runs_continue_across_slices(large):
    run_lengths_by_group = {
        "hot": [1, 2_500, 1, 1, 700, 1_800, 2],
        "cold": [2, 1],
        "single": [1],
    }
    rows, expected = [], []
    for group_key, run_lengths in run_lengths_by_group.items():
        for run_number, (length, end) in enumerate(
            zip(run_lengths, accumulate(run_lengths)), start=1
        ):
            rows += [
                (group_key, position, run_number % 2)
                for position in range(end - length, end)
            ]
            expected.append(
                (
                    group_key,
                    run_number,
                    length,
                    end - length,
                    end - 1,
                    end if run_number < len(run_lengths) else None,
                )
            )
    groups = OrderedGroups.of(
        make_df(large, "group string, at int, colour int", rows), ["group"], ["at"]
    )
    result_df = groups.runs(
        F.struct("at", "colour"),
        lambda previous, current: previous["colour"] != current["colour"],
    )
    assert groups.hot is not None
    assert collect_sorted(
        result_df, "group", "run_number", "run_length", "first.at", "at", "next.at"
    ) == sorted(expected)


def reference_connected_components(edges):
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_connected_components_resolve_long_chains_across_tasks(large):
    rng = random.Random(2)
    chain = rng.sample([f"{letter}{i}" for letter in "aé😀ｚ" for i in range(40)], 160)
    star_edges = [("hub", f"spoke {i}") for i in range(100)]
    random_edges = [
        (str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(200)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        *random_edges,
        *random_edges,
        ("", "hub"),
        ("alone", "alone"),
    ]
    assert collect_sorted(
        connected_components(make_df(large, "node string, other string", edges))
    ) == reference_connected_components(edges)


def test_connected_components_when_edges_exceed_task_memory_limit(spark, monkeypatch):
    monkeypatch.setattr("jobatlas.operators.components.LINKS_IN_MEMORY", 10_000)
    edges_df = spark.range(24_000).selectExpr(
        "id AS node", "if(id % 3 = 0, id, id - 1) AS other"
    )
    assert collect_sorted(connected_components(edges_df)) == [
        (node, node - node % 3) for node in range(24_000) if node % 3
    ]


def test_connected_components_of_empty_graph(spark):
    assert (
        connected_components(make_df(spark, "node string, other string", [])).count()
        == 0
    )


def test_shared_value_produces_one_edge_per_node(spark):
    nodes_df = spark.range(5_000).select(
        F.col("id").alias("node"), F.lit("same").alias("value")
    )
    assert shared_value_links(nodes_df).count() == 5_000


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right, start=1):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[column] + 1,
                    previous_costs[column - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_threshold(spark, max_edits):
    rng = random.Random(3)
    texts, names = (
        {"".join(rng.choices("abé😀", k=rng.randrange(10))) for _ in range(250)}
        for _ in range(2)
    )
    pairs = (
        (text, name, edit_distance(text, name)) for text in texts for name in names
    )
    expected = [pair for pair in pairs if pair[2] <= max_edits]
    input_dfs = make_df(spark, "text string", zip(texts)), make_df(
        spark, "name string", zip(names)
    )
    assert collect_sorted(
        edit_distance_join(*input_dfs, "text", "name", max_edits).distinct()
    ) == sorted(expected)


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(4)
    baskets = [rng.sample("abcdefgé", rng.randrange(7)) for _ in range(300)] + [
        list("uvwxyz")
    ] * 20
    counts = Counter(
        itemset
        for items in baskets
        for size in range(1, 5)
        for itemset in combinations(sorted(items), size)
    )
    result_df = frequent_itemsets(
        make_df(spark, "items array<string>", zip([*baskets, None])), "items", 20, 4
    )
    assert collect_sorted(result_df) == sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 20
    )


@pytest.mark.parametrize("block_bytes", [10**6, 3_000], ids=["one block", "several"])
def test_saved_searches_match_literal_substrings(spark, block_bytes):
    rng = random.Random(5)

    def make_random_text(length_limit):
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices("aaaÉé%_ \t", k=rng.randrange(length_limit)))
        )

    searches = [
        (search_id, make_random_text(9), make_random_text(5))
        for search_id in range(150)
    ]
    postings = [
        (posting_id, make_random_text(10), make_random_text(60), make_random_text(12))
        for posting_id in range(80)
    ]
    expected = [
        (search_id, posting_id)
        for search_id, query, location_filter in searches
        for posting_id, role, body, location in postings
        if (location_filter or "").lower() in (location or "").lower()
        and all(
            term in (role or "").lower() or term in (body or "").lower()
            for term in (query or "").lower().split()
        )
    ]
    saved_searches = SavedSearches(make_df(spark, SAVED_SEARCH, searches), block_bytes)
    postings_df = make_df(
        spark, "id int, role string, text string, location string", postings
    )
    assert (
        collect_sorted(
            saved_searches.match(
                postings_df,
                build_search_text("role", "text"),
                build_search_text("location"),
                ["id"],
            )
        )
        == expected
    )


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_input(
            materialize(spark.range(100, numPartitions=1))
        ).rdd.getNumPartitions()
        == parallelism
    )
    partitioned_df = materialize(spark.range(1_000, numPartitions=parallelism))
    assert repartition_small_input(partitioned_df) is partitioned_df


def test_run_concurrently_finishes_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
