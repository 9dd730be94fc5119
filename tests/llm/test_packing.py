"""Tests for sequence packing: tokenizer parity, exactly-once token placement and packing efficiency."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobatlas.llm.packing import (
    best_two_fit,
    tokenize_and_split,
    assemble_sequences,
    pack_pieces,
)
from jobatlas.llm.queries import TOKENIZER_FILE, packed_pieces, read_table
from jobatlas.llm.tokens import BatchEncoder, TokenizerFile
from tests.builders import collect_sorted
from tests.llm.samples import make_documents, sort_rows, edge_case_rows, random_text


def tokenizer_file(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    fragments = [
        *"   \n\t\r\x1c\x85\xa0  　ab1'.é€😀\x00",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 40)) for i in range(3000)]
    texts += [
        f"a{char}b 1{char}{char}2 .{char}\n {char}" for char in map(chr, range(0x2100))
    ]
    file = TokenizerFile.read(tokenizer_file(name))
    assert (file.ranks is not None) == (name == TOKENIZER_FILE)
    ids, offsets = BatchEncoder(file).encode(pa.array(texts))
    expected = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_best_two_fit_replaces_smallest_item_with_better_fitting_pair():
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        sorted(lengths[item] for item in bin_items)
        for bin_items in best_two_fit(lengths, 10)
    ] == [[2, 3, 5], [2, 4, 4]]
    with pytest.raises(ValueError, match="between 1 and 4"):
        list(best_two_fit(lengths, 4))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_each_bin_is_closed_only_when_no_item_or_pair_improves_it(lengths):
    remaining = list(range(len(lengths)))
    for bin_items in best_two_fit(lengths, 20):
        for packed_item in bin_items:
            remaining.remove(packed_item)
        free_space, smallest = 20 - sum(lengths[item] for item in bin_items), min(
            lengths[item] for item in bin_items
        )
        assert free_space >= 0 and all(lengths[item] > free_space for item in remaining)
        assert not any(
            0 < lengths[a] + lengths[b] - smallest <= free_space
            for a in remaining
            for b in remaining
            if a < b
        )
    assert not remaining


def test_packs_sample_corpus_correctly_and_efficiently(spark, sample_dir):
    rows = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    actual = collect_sorted(packed_pieces(spark, sample_dir))
    assert [row[:5] for row in actual] == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows, 2048)
    ]
    sequence_lengths = {}
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[5:]):
        assert (
            offset == sequence_lengths.get(sequence_id, 0) and offset + length <= 2048
        )
        sequence_lengths[sequence_id] = offset + length
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 2048 + 2


def test_edge_case_sequences_contain_each_chunk_exactly_once(spark):
    rows = [
        *edge_case_rows(),
        *((100 + i, random_text(i, i)) for i in range(150)),
        (99, " a" * 255),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(make_documents(spark, rows), tokenizer_file(), 128),
        128,
        pool_pieces=1500,
    )
    expected = sort_rows(reference_chunks(rows, 128))
    assert (
        collect_sorted(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    sequences = assemble_sequences(packed_df).collect()
    assert all(
        len(sequence.ids) == 4 * sequence.length <= 4 * 128 for sequence in sequences
    )
    unpacked = [
        (doc_id, sequence.ids[4 * start : 4 * end])
        for sequence in sequences
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        )
    ]
    assert sort_rows(unpacked) == sort_rows((chunk[0], chunk[4]) for chunk in expected)
