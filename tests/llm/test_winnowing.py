"""Tests for winnowing: parity with a sequential reference implementation and match detection guarantees."""

from __future__ import annotations

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from jobatlas.llm.winnowing import (
    CHARACTERS,
    Winnowing,
    format_fingerprints,
    jaccard_similarity,
    shared_positions,
)
from tests.builders import make_df, collect_sorted
from tests.llm.samples import make_documents, edge_case_rows, random_text


def rotate_left(value, bits):
    return (value << bits | value >> (64 - bits)) % 2**64


def reference_fingerprints(text, winnowing):
    """Compute a rolling hash over the tokens and select the rightmost minimum hash in each window."""
    tokens = re.findall(winnowing.tokens, text or "", re.ASCII)
    token_hashes = [xxhash.xxh64_intdigest(token.encode(), seed=42) for token in tokens]
    token_hashes += [0] * (winnowing.gram - len(token_hashes)) * bool(token_hashes)
    hashes, rolling_hash = [], 0
    for pos, token_hash in enumerate(token_hashes):
        outgoing_hash = (
            token_hashes[pos - winnowing.gram] if pos >= winnowing.gram else 0
        )
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ rotate_left(outgoing_hash, winnowing.gram)
            ^ token_hash
        )
        if pos >= winnowing.gram - 1:
            hashes.append(rolling_hash - 2**64 * (rolling_hash >> 63))
    starts = range(max(len(hashes) - winnowing.window + 1, bool(hashes)))
    windows = (
        range(start, min(start + winnowing.window, len(hashes))) for start in starts
    )
    return [
        (pos, hashes[pos])
        for pos in sorted(
            {min(reversed(window), key=hashes.__getitem__) for window in windows}
        )
    ]


@pytest.mark.parametrize(
    "winnowing", [Winnowing(), Winnowing(1, 1), Winnowing(5, 4, CHARACTERS)]
)
def test_fingerprints_match_reference_with_many_ties(spark, winnowing):
    rows = [(i, random_text(i, i, 2)) for i in range(60)] + [(60, "a " * 30)]
    fingerprints_df = winnowing.fingerprint_documents(make_documents(spark, rows))
    assert collect_sorted(fingerprints_df, "doc_id", "fingerprints") == [
        (doc_id, reference_fingerprints(text, winnowing)) for doc_id, text in rows
    ]


def test_fingerprints_match_reference_for_edge_cases(spark):
    actual = (
        Winnowing()
        .fingerprint_documents(make_documents(spark, edge_case_rows()))
        .collect()
    )
    assert [(row.doc_id, row.fingerprints) for row in actual] == [
        (doc_id, reference_fingerprints(text, Winnowing()))
        for doc_id, text in edge_case_rows()
    ]
    assert Winnowing().fingerprint_documents(make_documents(spark, [])).count() == 0


def test_passage_detection_respects_guarantee_and_noise_thresholds(spark):
    def pad_with_noise(seed, passage):
        return f"{random_text(seed, seed % 17, 10**9)} {passage} {random_text(-seed - 10**6, 20, 10**9)}"

    pairs = [
        (
            n,
            k,
            pad_with_noise(n, random_text(n, k)),
            pad_with_noise(n + 500, random_text(n, k)),
        )
        for n in range(99)
        for k in (3, 9)
    ]
    left, right = map(Winnowing(gram=4, window=6).fingerprints, ("left", "right"))
    df = make_df(spark, "n int, size int, left string, right string", pairs)
    for seed, passage_length, positions in df.select(
        "n", "size", shared_positions(left, right)
    ).collect():
        assert bool(positions) == (passage_length == 9)
        assert all(seed % 17 <= pos <= seed % 17 + 5 for pos in positions)


def test_jaccard_similarity_and_fingerprint_formatting(spark):
    pairs = [
        (0, "", None),
        (1, "a b", " a\nb "),
        (2, "a b", ""),
        (3, random_text(1, 2000), random_text(1, 1000)),
    ]
    left, right = map(Winnowing().fingerprints, ("left", "right"))
    df = make_df(spark, "n int, left string, right string", pairs)
    actual = collect_sorted(
        df.select(
            "n",
            F.round(jaccard_similarity(left, right), 1),
            format_fingerprints(left) == format_fingerprints(right),
        )
    )
    assert actual == [(0, 1.0, True), (1, 1.0, True), (2, 0.0, False), (3, 0.5, False)]
