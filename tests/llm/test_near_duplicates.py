"""Tests for near-duplicate detection against an all-pairs comparison, and SuperMinHash against a reference version."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from jobatlas.llm import near_duplicates
from jobatlas.llm.near_duplicates import (
    NearDuplicateMatcher,
    drop_near_duplicates,
    group_near_duplicates,
)
from jobatlas.llm.queries import near_duplicate_groups, read_table
from jobatlas.llm.superminhash import shingle_sets, compute_signatures
from jobatlas.llm.words import GOLDEN_RATIO_64, mix64
from tests.builders import collect_sorted
from tests.llm.samples import (
    ascii_lower,
    make_documents,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    random_text,
    split_on_whitespace,
)


def shingles(text, shingle_size):
    words = split_on_whitespace(ascii_lower(text))
    return (
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def reference_duplicate_groups(rows, shingle_size):
    doc_shingles = {
        doc_id: set(map(hash, shingles(text, shingle_size))) for doc_id, text in rows
    }
    roots = {doc_id: doc_id for doc_id in doc_shingles}
    for left_id, right_id in combinations(doc_shingles, 2):
        smaller, larger = sorted(
            (doc_shingles[left_id], doc_shingles[right_id]), key=len
        )
        if (
            smaller
            and 5 * len(smaller) >= 4 * len(larger)
            and 9 * len(smaller & larger) >= 4 * (len(smaller) + len(larger))
        ):
            roots_to_merge = {roots[left_id], roots[right_id]}
            roots = {
                doc_id: min(roots_to_merge) if root in roots_to_merge else root
                for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(doc_shingles[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in doc_shingles
    )


def reference_signature(elements, n_slots):
    signature = [2**64] * n_slots
    for element in elements:
        permutation = list(range(n_slots))
        for rank, random_bits in enumerate(
            mix64(
                element + GOLDEN_RATIO_64 * np.arange(1, n_slots + 1, dtype=np.uint64)
            ).tolist()
        ):
            swap_index = rank + ((random_bits >> 40) * (n_slots - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 48 | random_bits % 2**40
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    counts = np.array([1, 2, 0, 9, 400])
    elements = np.random.default_rng(1).integers(
        2**64, size=counts.sum(), dtype=np.uint64
    )
    signatures = compute_signatures(elements, counts, 24).tolist()
    for row_index, row_elements in enumerate(
        np.split(elements, np.cumsum(counts)[:-1])
    ):
        assert not len(row_elements) or signatures[row_index] == reference_signature(
            row_elements, 24
        )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(2).integers(
        2**64, size=(2000, 60), dtype=np.uint64
    )
    n_slots = 160
    left, right = (
        compute_signatures(subset.ravel(), np.full(2000, 45), n_slots)
        for subset in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / n_slots


def test_shingle_counts():
    texts = ["", " ", "A", "a b c", "a\tB c  d", "a a a a a a", "É é É é É", "x\xa0y z"]
    assert shingle_sets(pa.array(texts), 4)[1].tolist() == [
        len(shingles(text, 4)) for text in texts
    ]


def test_sample_corpus(spark, sample_dir):
    rows = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert collect_sorted(
        near_duplicate_groups(spark, sample_dir)
    ) == reference_duplicate_groups(rows, 4)


@pytest.mark.parametrize(
    "ruling_out_cost", [0, 10**6], ids=["ruling out", "all blocks"]
)
def test_skewed_buckets_do_not_miss_matches(large, monkeypatch, ruling_out_cost):
    """Check a large group straddling the similarity threshold, transitive matches, and a pair exactly at the threshold."""
    monkeypatch.setattr(near_duplicates, "_RULING_OUT_COST", ruling_out_cost)
    base_text = random_text(1, 150)
    edit_chain = [random_text(2, 150)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 1000 + step, 3))
    below_threshold_texts = [
        replace_random_words(base_text, 500 + n, 7) for n in range(15)
    ]
    texts = [
        *below_threshold_texts,
        *(replace_random_words(base_text, n, n % 6) for n in range(200)),
        *edit_chain[::-1],
    ]
    texts += [replace_random_words(text, 700, 1) for text in below_threshold_texts]
    texts += [
        random_text(3, 43),
        random_text(3, 53),
        random_text(4, 42),
        random_text(4, 53),
        "Two words",
        "two  WORDS",
    ]
    rows = list(enumerate(texts))
    result_df = group_near_duplicates(
        make_documents(large, rows),
        NearDuplicateMatcher(shingle_words=4, block_shingles=5000),
    )
    assert collect_sorted(result_df) == reference_duplicate_groups(rows, 4)


def test_verification_scales_linearly_for_near_duplicates_and_templated_pages(
    spark, monkeypatch
):
    def verify_spy(matcher, tiles, candidates):
        tile_counts.append(tiles.count())
        return original_verify(matcher, tiles, candidates)

    tile_counts = []
    original_verify = near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    texts = [
        f"{random_text(0, 100)} {random_text(seed, 16)}" for seed in range(10, 1010)
    ]
    texts += [
        replace_random_words(random_text(1, 120), seed, 1) for seed in range(1000)
    ]
    result_df = group_near_duplicates(
        make_documents(spark, enumerate(texts)),
        NearDuplicateMatcher(block_shingles=10_000),
    )
    assert collect_sorted(result_df, "doc_id", "component_id") == [
        (doc_id, min(doc_id, 1000)) for doc_id in range(2000)
    ]
    assert sum(tile_counts) <= 2 * len(texts)


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    max_text_by_id = dict(sort_rows(row for row in rows if row[0] is not None))
    expected = [
        (None, 0, None, True),
        (None, 56, None, True),
        *reference_duplicate_groups(max_text_by_id.items(), 5),
    ]
    assert (
        collect_sorted(group_near_duplicates(make_documents(spark, rows))) == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 80)
    documents_df = make_documents(
        spark,
        [
            (3, text),
            (2, replace_random_words(text, 1, 1)),
            (2, replace_random_words(text, 1, 1)),
            (4, None),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "kept") == [
        (None, "extra"),
        (2, "extra"),
        (4, "extra"),
    ]
