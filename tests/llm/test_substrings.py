"""Tests for substring deduplication against a brute-force reference that indexes every word window."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobatlas.llm.queries import read_table, repeated_passages
from jobatlas.llm.repeat_leads import SEGMENT_WINDOWS, find_repeat_candidates
from jobatlas.llm.substrings import remove_repeated_passages
from jobatlas.llm.suffix_automaton import SuffixAutomaton
from tests.builders import collect_sorted
from tests.llm.samples import (
    make_documents,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    random_text,
    split_on_whitespace,
)


def windows(text, window_size):
    words = split_on_whitespace(text)
    return [
        tuple(words[pos : pos + window_size])
        for pos in range(len(words) - window_size + 1)
    ]


def find_duplicate_window_starts(rows, window_size):
    """Return, for each row, the start positions of windows that also occur in a document with a lower ID."""
    min_doc_id = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id.update(dict.fromkeys(windows(text, window_size), doc_id))
    return [
        [
            pos
            for pos, window in enumerate(windows(text, window_size))
            if doc_id is not None and min_doc_id[window] < doc_id
        ]
        for doc_id, text in rows
    ]


def remove_repeats_brute_force(rows, window_size):
    for (doc_id, text), starts in zip(
        rows, find_duplicate_window_starts(rows, window_size)
    ):
        words, removed = split_on_whitespace(text), {
            pos for start in starts for pos in range(start, start + window_size)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def summary(deduplicated_df):
    rows = deduplicated_df.select("doc_id", "n_words", "n_removed", "text").collect()
    return sort_rows(
        (*row[:3], " ".join(split_on_whitespace(row.text))) for row in rows
    )


def make_overlapping_documents():
    """Build documents with shuffled IDs: a widely shared passage, near-duplicates and texts from a three-word vocabulary."""
    shared_passage = random_text(1, 300)
    base_text = random_text(2, 500)
    texts = [
        f"{random_text(10 + i, i * 7)}\n{shared_passage} {random_text(90 + i, 20)}"
        for i in range(40)
    ]
    texts += [replace_random_words(base_text, seed, 4) for seed in range(10)] + [
        random_text(seed, 400, 3) for seed in range(10)
    ]
    return list(zip(random.Random(3).sample(range(-30, 30), 60), texts))


SHORT_TEXTS = st.lists(st.sampled_from("ab"), max_size=14).map(" ".join)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), SHORT_TEXTS), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_automaton_finds_exactly_the_windows_shared_with_lower_doc_ids(
    rows, window_size
):
    automaton = SuffixAutomaton.build(
        [(doc_id, text.encode()) for doc_id, text in rows[1:]], window_size
    )
    spans = automaton.repeated_spans(rows[0][0], rows[0][1].encode())
    expected = {
        pos
        for start in find_duplicate_window_starts(rows, window_size)[0]
        for pos in range(start, start + window_size)
    }
    assert [pos for start, end in spans for pos in range(start, end)] == sorted(
        expected
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in remove_repeats_brute_force(rows, 13)
    ]
    assert collect_sorted(repeated_passages(spark, sample_dir)) == expected


def test_deduplicates_across_broadcast_and_non_broadcast_shards(large):
    rows = make_overlapping_documents()
    deduplicated_df = remove_repeated_passages(
        make_documents(large, rows), min_words=8, shard_segments=3
    )
    assert summary(deduplicated_df) == sort_rows(remove_repeats_brute_force(rows, 8))


def test_candidates_cover_all_duplicates_across_multiple_shuffles(spark):
    rows = make_overlapping_documents()
    candidates = find_repeat_candidates(
        make_documents(spark, rows).select("doc_id", "text"),
        8,
        task_bytes=16_000,
        fan_out=3,
    ).collect()
    windows_by_doc = {doc_id: windows(text, 8) for doc_id, text in rows}
    covered = {
        (candidate.doc_id, pos)
        for candidate in candidates
        for pos in range(candidate.first, candidate.last + 1)
        if windows_by_doc[candidate.doc_id][pos]
        in windows_by_doc[candidate.source_id][candidate.segment * SEGMENT_WINDOWS :][
            :SEGMENT_WINDOWS
        ]
    }
    assert covered == {
        (row[0], pos)
        for row, starts in zip(rows, find_duplicate_window_starts(rows, 8))
        for pos in starts
    }


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\ny a  b\tc z\n"),
        (3, "x \n a b c "),
        (4, "a b c"),
        (5, "q r s q r s"),
        (6, None),
    ]
    deduplicated_df = remove_repeated_passages(make_documents(spark, rows), min_words=3)
    expected_texts = ["a b c", " x\n\ny z\n", "x", "", "q r s q r s", None]
    expected_spans = [[], [(2, 5)], [(1, 4)], [(0, 3)], [], []]
    assert collect_sorted(
        deduplicated_df, "doc_id", "text", "removed_spans", "cut"
    ) == list(zip(range(1, 7), expected_texts, expected_spans, ["extra"] * 6))


def test_edge_case_rows_match_brute_force(spark):
    long_word_text = f"{'y' * 20_000} {random_text(11, 20)}"
    rows = [
        *edge_case_rows(),
        (9, random_text(9, 30)),
        (10, random_text(8, 30)),
        (11, long_word_text),
        (12, long_word_text),
    ]
    assert summary(
        remove_repeated_passages(make_documents(spark, rows), 13)
    ) == sort_rows(remove_repeats_brute_force(rows, 13))


def test_rejects_zero_min_words(spark):
    with pytest.raises(ValueError, match="min_words"):
        remove_repeated_passages(make_documents(spark, []), 0)
