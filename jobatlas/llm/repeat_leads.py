"""Find candidate duplicate spans and their sources in earlier documents by hashing every sliding window of words.

`substrings` uses the candidates to decide which passages to index in an automaton and which automaton to
match each document against, so its cost is linear in the corpus size rather than quadratic.

There is one window per word, and one Spark row per window would be several times the size of the text.
Windows and candidates are therefore batched into compressed blocks for the shuffle.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.llm.batches import (
    MEGABYTE,
    Batches,
    map_batches,
    batches_to_rows,
    text_chunks,
)
from jobatlas.llm.corpus import required_partitions
from jobatlas.llm.words import mix64, split_on_whitespace

# Windows per segment. Segment s of a document begins with the window at word s * SEGMENT_WINDOWS.
SEGMENT_WINDOWS = 128

# Within tasks, windows and candidates are integer matrices with one row per field.
_WINDOW_FIELDS = ("hash", "doc_id", "position")
_CANDIDATE_FIELDS = ("doc_id", "first", "last", "source_id", "segment")
_CANDIDATE_DDL = ", ".join(f"{name} long" for name in _CANDIDATE_FIELDS)
_SHUFFLE_BLOCK_DDL = "part int, fields int, content binary"


def find_repeat_candidates(
    texts: DataFrame,
    window_words: int,
    task_bytes: int = 3 * MEGABYTE,
    fan_out: int = 5000,
) -> DataFrame:
    """Return (doc_id, first, last, source_id, segment) where windows `first` to `last` may duplicate the source segment.

    Every window that also occurs in a lower-id document is covered by a candidate, unless its 64-bit hash collides
    with a different window in a document with an even lower id. A task holds the windows of about `task_bytes` of
    text at a time. It deduplicates them locally and emits each hash for one document, so frequent passages cause no skew.

    Windows are partitioned by hash, then candidates by document. With more than `fan_out` partitions, each
    uses a multi-stage shuffle over successively narrower partition ranges, which keeps shuffle blocks large.
    """
    n_partitions = required_partitions(
        texts.agg(F.sum(F.octet_length("text"))).collect()[0][0], task_bytes
    )
    widths = [1]
    while widths[0] * fan_out < n_partitions:
        widths.insert(0, widths[0] * fan_out)

    def combine_and_emit(
        windows: np.ndarray,
        candidates: np.ndarray,
        window_width: int | None,
        candidate_width: int,
    ) -> Batches:
        source_windows, new_candidates = _deduplicate_windows(windows)
        if window_width:
            yield _build_shuffle_blocks(
                source_windows, source_windows[0], n_partitions, window_width
            )
        candidates = _merge_candidates(np.hstack([candidates, new_candidates]))
        yield _build_shuffle_blocks(
            candidates,
            mix64(candidates[0].view(np.uint64)),
            n_partitions,
            candidate_width,
        )

    def hash_windows(batches: Batches) -> Batches:
        for chunk in text_chunks(batches, task_bytes):
            windows = np.hstack(
                [
                    _hash_windows(subchunk, window_words)
                    for subchunk in text_chunks([chunk])
                ]
            )
            yield from combine_and_emit(
                windows, _empty_array(_CANDIDATE_FIELDS), widths[0], widths[0]
            )

    def combine_blocks(
        window_width: int | None, candidate_width: int, batches: Batches
    ) -> Batches:
        return combine_and_emit(
            *_decode_shuffle_blocks(batches), window_width, candidate_width
        )

    def finalize_candidates(batches: Batches) -> Batches:
        yield pa.record_batch(
            list(_merge_candidates(_decode_shuffle_blocks(batches)[1])),
            _CANDIDATE_FIELDS,
        )

    # Sort for determinism, so that a retried task produces the same shuffle blocks.
    blocks = map_batches(
        texts.sortWithinPartitions("doc_id", "text"), hash_windows, _SHUFFLE_BLOCK_DDL
    )
    for stage in [
        *((width, widths[0]) for width in widths[1:]),
        *((None, width) for width in widths),
    ]:
        blocks = map_batches(
            blocks.repartitionById(n_partitions, "part"),
            partial(combine_blocks, *stage),
            _SHUFFLE_BLOCK_DDL,
        )
    return map_batches(
        blocks.repartitionById(n_partitions, "part"),
        finalize_candidates,
        _CANDIDATE_DDL,
    )


def _hash_windows(texts: pa.RecordBatch, window_words: int) -> np.ndarray:
    hashes, row, position = split_on_whitespace(texts["text"]).grams(window_words)
    return np.stack([hashes.view(np.int64), texts["doc_id"].to_numpy()[row], position])


def _deduplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows of each hash's lowest-id document, sorted by hash, and candidates linking other documents to it.

    That source may later turn out to duplicate a lower-id document at every occurrence of the window. A candidate
    spans from a first to a last window, so it is enough to keep those two occurrences in each segment.
    """
    order = np.argsort(windows[0])
    is_first = _change_mask(windows[:1, order])
    keep_mask = is_first & np.roll(is_first, -1)
    duplicate_idx = np.flatnonzero(~keep_mask)
    order[duplicate_idx] = order[duplicate_idx][
        np.lexsort(windows[::-1].take(order[duplicate_idx], axis=1))
    ]
    hashes, doc_id, position = windows.take(order[duplicate_idx], axis=1)
    source_idx = np.maximum.accumulate(
        np.where(is_first[duplicate_idx], np.arange(len(duplicate_idx)), 0)
    )
    source_id = doc_id[source_idx]
    segment = position // SEGMENT_WINDOWS
    is_segment_start = _change_mask(np.stack([hashes, doc_id, segment]))
    keep_mask[duplicate_idx] = (doc_id == source_id) & (
        is_segment_start | np.roll(is_segment_start, -1)
    )
    candidates = np.stack([doc_id, position, position, source_id, segment[source_idx]])
    return windows.take(order[keep_mask], axis=1), candidates.compress(
        source_id < doc_id, axis=1
    )


def _merge_candidates(candidates: np.ndarray) -> np.ndarray:
    """Merge candidates into one per (document segment, source segment) pair, sorted by document."""
    doc_id, first, last, source_id, segment = candidates
    keys = np.stack([segment, source_id, first // SEGMENT_WINDOWS, doc_id])
    order = np.lexsort(keys)
    starts = np.flatnonzero(_change_mask(keys.take(order, axis=1)))
    merged = candidates.take(order[starts], axis=1)
    merged[1], merged[2] = np.minimum.reduceat(
        first[order], starts
    ), np.maximum.reduceat(last[order], starts)
    return merged


def _change_mask(matrix: np.ndarray) -> np.ndarray:
    """Return a mask of the columns that differ from the previous column."""
    differs = np.ones(matrix.shape[1], bool)
    differs[1:] = (matrix[:, 1:] != matrix[:, :-1]).any(axis=0)
    return differs


def _empty_array(fields: tuple[str, ...]) -> np.ndarray:
    return np.empty((len(fields), 0), np.int64)


def _build_shuffle_blocks(
    matrix: np.ndarray, hashes: np.ndarray, n_partitions: int, width: int
) -> pa.RecordBatch:
    """Build one block per range of `width` partitions that the hashes map to, routed to a partition in that range."""
    hashes = hashes.view(np.uint64)
    range_start = ((hashes >> 32) * n_partitions >> 32) // width * width
    order = np.argsort(range_start, kind="stable")
    starts = np.flatnonzero(_change_mask(range_start[None, order]))
    contents = [
        _compress_array(matrix.take(order[start:end], axis=1))
        for start, end in pairwise([*starts, len(order)])
    ]
    first_partition = range_start[order[starts]]
    salt = mix64(np.add.reduceat(hashes[order], starts))
    return pa.record_batch(
        {
            "part": (
                first_partition
                + salt % np.minimum(width, n_partitions - first_partition)
            ).astype(np.int32),
            "fields": np.full(len(starts), len(matrix), np.int32),
            "content": pa.array(contents, pa.binary()),
        }
    )


def _compress_array(matrix: np.ndarray) -> bytes:
    """Delta-encode the sorted first field in place, then compress each byte plane as a separate zstandard block."""
    matrix[0] = np.diff(matrix[0], prepend=0)
    planes = np.ascontiguousarray(np.ascontiguousarray(matrix.T).view(np.uint8).T)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(matrix.nbytes)
    blocks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, compressor.flush()])


def _decode_shuffle_blocks(blocks: Batches) -> list[np.ndarray]:
    """Decode a task's shuffle blocks into a window matrix and a candidate matrix."""
    by_field_count = {
        len(fields): [_empty_array(fields)]
        for fields in (_WINDOW_FIELDS, _CANDIDATE_FIELDS)
    }
    for _, n_fields, content in batches_to_rows(blocks):
        planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(
            8 * n_fields, -1
        )
        matrix = np.ascontiguousarray(planes.T).view(np.int64).T.copy()
        matrix[0] = np.cumsum(matrix[0])
        by_field_count[n_fields].append(matrix)
    return [np.hstack(matrices) for matrices in by_field_count.values()]
