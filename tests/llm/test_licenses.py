"""Tests for license scanning: exact phrase matching against a brute-force search, and matching of edited notices."""

from __future__ import annotations

import random
import re

from jobatlas.llm.license_templates import BASE_PHRASES, NOTICES, Template
from jobatlas.llm.licenses import WORD, scan_licenses
from tests.builders import collect_sorted
from tests.llm.samples import (
    ascii_lower,
    make_documents,
    sort_rows,
    edge_case_rows,
    random_text,
)


def reference_license_search(doc_id, text):
    words = re.findall(WORD, ascii_lower(text))
    phrases = [template.text.split() for template in BASE_PHRASES]
    spans = [
        (
            start,
            start + len(phrase) - 1,
            template_id,
            BASE_PHRASES[template_id].label,
            1.0,
        )
        for start in range(len(words))
        for template_id, phrase in enumerate(phrases)
        if words[start : start + len(phrase)] == phrase
    ]
    return doc_id, len(words), spans


def test_phrase_spans_match_reference_search(spark):
    rng = random.Random(1)
    fragments = [
        "gnu general",
        "general public",
        "public license",
        *"GNU License cc BY mit MİT apache é".split(),
    ]
    texts = (
        "".join(rng.choice(fragments) + rng.choice(" -_\n\xa0") for _ in range(length))
        for length in range(200)
    )
    rows = [
        *enumerate(texts, 100),
        *edge_case_rows(),
        (20, "cc by " * 5000),
        (20, "cc by " * 5000),
    ]
    result_df = scan_licenses(make_documents(spark, rows), BASE_PHRASES)
    assert collect_sorted(result_df, "doc_id", "n_words", "spans") == sort_rows(
        reference_license_search(*row) for row in set(rows)
    )


def test_merges_nearby_diagonals_but_not_distant_or_out_of_order_ones(large):
    words = random_text(1, 40, 10**6).split()
    texts = [
        ["intro", *words],
        [*words[:13], "two", "more", *words[13:26], *words[27:]],
        [*words[:20], *["filler"] * 30, *words[20:]],
        [*words[20:], *words[:20]],
        words * 2,
    ]
    templates = [Template("own", " ".join(words), min_coverage=0.7)]
    result_df = scan_licenses(
        make_documents(large, enumerate(map(" ".join, texts))), templates
    )
    assert collect_sorted(result_df, "doc_id", "spans", "score") == [
        (0, [(1, 40, 0, "own", 1.0)], 1.0),
        (1, [(0, 40, 0, "own", 39 / 40)], 39 / 40),
        (2, [], 0.0),
        (3, [], 0.0),
        (4, [(0, 39, 0, "own", 1.0), (40, 79, 0, "own", 1.0)], 1.0),
    ]


def test_labels_notices_that_omit_the_license_name(spark):
    notice = next(template.text for template in NOTICES if template.label == "mit")
    rows = [
        (1, f"{random_text(1, 50)}\n# {notice.replace('person', 'good person')}"),
        (2, "Licensed under CC BY-NC 4.0."),
    ]
    result_df = scan_licenses(make_documents(spark, rows))
    assert collect_sorted(result_df, "doc_id", "labels") == [
        (1, ["mit"]),
        (2, ["cc-by", "cc-by-nc"]),
    ]
