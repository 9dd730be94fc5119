"""Substring deduplication using suffix automata built over reference shards.

The reference set consists of the text segments that later documents appear to repeat (see `repeat_leads`),
split into shards of bounded size. Text is streamed through a shard's automaton to compute matching
statistics. These compare the actual words and are the sole basis for deciding what is removed.

The shard with the most repeated segments is broadcast, and whole documents are matched against it map-side.
The number of other shards grows with the corpus, so they are never collected on one machine: each is built
in a task, and its candidate spans are shuffled to that task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.llm.batches import (
    Batches,
    rows_to_batches,
    map_batches,
    batches_to_rows,
    text_chunks,
    text_slices,
)
from jobatlas.llm.corpus import (
    wrap_rows_in_struct,
    select_ids_and_texts,
    required_partitions,
    releasing_shuffles,
    sanitize_text,
)
from jobatlas.llm.repeat_leads import SEGMENT_WINDOWS, find_repeat_candidates
from jobatlas.llm.suffix_automaton import SuffixAutomaton
from jobatlas.llm.words import Words, split_on_whitespace
from jobatlas.operators.lookup import lookup_join
from jobatlas.sources.folders import materialize

# Longer segments are not broadcast, which also bounds the broadcast shard's size in bytes.
MAX_BROADCAST_SEGMENT_BYTES = 8192

# Excerpt roles: input for building an automaton, a probe to match against one, or a span that already matched.
_REFERENCE, _PROBE, _MATCHED = range(3)
_BROADCAST_SHARD = -1
_EXCERPT = pa.schema(
    {"shard": pa.int32(), "role": pa.int32()}
    | dict.fromkeys(["doc_id", "text_hash", "start", "end"], pa.int64())
    | {"words": pa.binary()}
)
_EXCERPT_DDL = "shard int, role int, doc_id long, text_hash long, start long, end long, words binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_RESULT_DDL = "rest string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, shard_segments: int = 1000
) -> DataFrame:
    """Remove from each `text` every run of at least `min_words` words that also occurs in a lower-id document.

    Words are split on ASCII whitespace and compared without normalization, always against the original
    input rather than the deduplicated output. The remaining text keeps its layout. Each row is returned with
    all its columns plus `n_words`, `n_removed` and `removed_spans` ([start, end) word offsets), which
    overwrite existing columns of the same names.

    A null text has no words and stays null. Duplicates within a document, or between rows sharing an id, are
    kept. A row with a null id is neither modified nor used as a reference. Empty input gives empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_ids_and_texts(documents).filter(F.col("doc_id").isNotNull())
    with releasing_shuffles(documents.sparkSession):
        candidates = materialize(find_repeat_candidates(texts, min_words))
        matched = _matched_spans(texts, candidates, min_words, shard_segments)
        span_bounds = F.flatten(F.sort_array(F.collect_set(F.array("start", "end"))))
        spans = materialize(
            matched.groupBy("doc_id", "text_hash").agg(span_bounds.alias("edges"))
        )
    documents = documents.drop("n_words", "n_removed", "removed_spans")
    rows = wrap_rows_in_struct(
        documents,
        doc_id=F.col("doc_id").cast("long"),
        text_hash=F.xxhash64(sanitize_text()),
    )
    result = F.arrow_udf(
        _remove_spans_from_texts, _REMOVAL_RESULT_DDL
    ).asNondeterministic()(sanitize_text("row.text"), "edges")
    processed = lookup_join(rows, spans, ["doc_id", "text_hash"]).select(
        "row", result.alias("cut")
    )
    deduplicated = processed.withColumn(
        "row", F.col("row").withField("text", F.coalesce("cut.rest", "row.text"))
    )
    return deduplicated.select(
        "row.*", "cut.n_words", "cut.n_removed", "cut.removed_spans"
    )


def _matched_spans(
    texts: DataFrame, candidates: DataFrame, min_words: int, shard_segments: int
) -> DataFrame:
    """Return (doc_id, text_hash, start, end) for each span matched by the automata. Spans may overlap."""
    spark = texts.sparkSession
    repeats = F.sum(F.col("last") - F.col("first") + min_words).alias("repeats")
    segments = materialize(candidates.groupBy("source_id", "segment").agg(repeats))
    num_shards = required_partitions(segments.count(), shard_segments)

    top_segments = segments.orderBy(F.desc("repeats"), "source_id", "segment").limit(
        shard_segments
    )
    top_excerpts = _extract_excerpts(
        texts, _reference_requests(top_segments, F.lit(0)), min_words, automaton=None
    )
    passages = materialize(_filter_broadcastable(top_excerpts))
    automaton = SuffixAutomaton.build(
        [(row.source_id, bytes(row.words)) for row in passages.collect()], min_words
    )
    broadcast = spark.sparkContext.broadcast(tuple(automaton))

    join_keys = ["source_id", "segment"]
    broadcast_keys = F.broadcast(
        passages.select(*join_keys, F.lit(_BROADCAST_SHARD).alias("shard"))
    )
    hashed_shard = F.pmod(F.hash(*join_keys), F.lit(num_shards))
    probes = candidates.join(broadcast_keys, join_keys, "left").select(
        "doc_id",
        F.array(
            F.coalesce("shard", hashed_shard), F.lit(_PROBE), "first", "last"
        ).alias("order"),
    )
    requests = _reference_requests(
        segments.join(broadcast_keys, join_keys, "left_anti"), hashed_shard
    ).union(probes)
    by_shard = (
        _extract_excerpts(texts, requests, min_words, broadcast)
        .repartition("shard")
        .sortWithinPartitions("shard", "role")
    )

    def match_partition(batches: Batches) -> Batches:
        return rows_to_batches(
            _match_in_shards(batches_to_rows(batches), min_words), _EXCERPT
        )

    return map_batches(by_shard, match_partition, _EXCERPT_DDL)


def _reference_requests(segments: DataFrame, shard: Column) -> DataFrame:
    first_window = F.col("segment") * SEGMENT_WINDOWS
    request = F.array(
        shard, F.lit(_REFERENCE), first_window, first_window + SEGMENT_WINDOWS - 1
    )
    return segments.select(F.col("source_id").alias("doc_id"), request.alias("order"))


def _filter_broadcastable(references: DataFrame) -> DataFrame:
    """Return (source_id, segment, words) for segments within the size limit and identical across duplicate ids."""
    segment = F.floor(F.col("start") / SEGMENT_WINDOWS).alias("segment")
    variants = references.groupBy(F.col("doc_id").alias("source_id"), segment).agg(
        F.min("words").alias("words"), F.max("words").alias("other")
    )
    is_broadcastable = (F.col("words") == F.col("other")) & (
        F.octet_length("words") <= MAX_BROADCAST_SEGMENT_BYTES
    )
    return variants.filter(is_broadcastable).drop("other")


def _extract_excerpts(
    texts: DataFrame, requests: DataFrame, min_words: int, automaton: Broadcast | None
) -> DataFrame:
    """Extract the excerpts specified by [shard, role, first window, last window] requests.

    A document with a request for the broadcast shard is matched against `automaton` immediately.
    """

    def iter_excerpts(batches: Batches) -> Iterator[tuple]:
        broadcast_automaton = SuffixAutomaton(*automaton.value) if automaton else None
        for chunk in text_chunks(batches):
            words = split_on_whitespace(chunk["text"])
            columns = [
                chunk[name].to_pylist() for name in ("doc_id", "text_hash", "orders")
            ]
            for row, (doc_id, text_hash, specs, count) in enumerate(
                zip(*columns, words.counts.tolist(), strict=True)
            ):
                if count and any(shard == _BROADCAST_SHARD for shard, *_ in specs):
                    for start, end in broadcast_automaton.repeated_spans(
                        doc_id, _span_bytes(words, row, 0, count)
                    ):
                        # Matched spans only pass through the shuffle, so any evenly distributed key works.
                        yield doc_id % 2**31, _MATCHED, doc_id, text_hash, start, end, None
                for shard, role, first, last in specs:
                    end = min(last + min_words, count)
                    if shard != _BROADCAST_SHARD and first < end:
                        yield shard, role, doc_id, text_hash, first, end, _span_bytes(
                            words, row, first, end
                        )

    requests_by_doc = materialize(
        requests.groupBy("doc_id").agg(F.collect_list("order").alias("orders"))
    )
    joined = lookup_join(texts, requests_by_doc, ["doc_id"], "inner").withColumn(
        "text_hash", F.xxhash64("text")
    )
    return map_batches(
        joined,
        lambda batches: rows_to_batches(iter_excerpts(batches), _EXCERPT),
        _EXCERPT_DDL,
    )


def _span_bytes(words: Words, row: int, start: int, end: int) -> bytes:
    offset = words.bounds[row]
    return words.data[
        words.start[offset + start] : words.end[offset + end - 1]
    ].tobytes()


def _match_in_shards(rows: Iterator[tuple], min_words: int) -> Iterator[tuple]:
    """Build each shard's automaton from its references, which must come first, and match its probes against it."""
    automaton = SuffixAutomaton.build([], min_words)
    for (shard, role), group in groupby(rows, lambda row: row[:2]):
        if role == _REFERENCE:
            automaton = SuffixAutomaton.build(
                {(doc_id, words) for _, _, doc_id, *_, words in group}, min_words
            )
        elif role == _PROBE:
            for _, _, doc_id, text_hash, offset, _, words in group:
                for start, end in automaton.repeated_spans(doc_id, words):
                    yield shard, _MATCHED, doc_id, text_hash, offset + start, offset + end, None
        else:
            yield from group


def _remove_spans_from_texts(texts: pa.Array, edges: pa.Array) -> pa.Array:
    """Return each text's remainder (null if unchanged), word count, removed word count and merged removed spans."""
    remainders, word_counts, removed_spans = [], [], []
    for rows in text_slices(texts):
        words = split_on_whitespace(texts[rows])
        merged = [
            _merge_spans(zip(flat[::2], flat[1::2], strict=True)) if flat else []
            for flat in edges[rows].to_pylist()
        ]
        remainders += [
            _remove_spans(words, row, spans) if spans else None
            for row, spans in enumerate(merged)
        ]
        word_counts += words.counts.tolist()
        removed_spans += merged
    columns = {
        "rest": pa.array(remainders, pa.string()),
        "n_words": pa.array(word_counts, pa.int64()),
        "n_removed": pa.array(
            [sum(end - start for start, end in spans) for spans in removed_spans],
            pa.int64(),
        ),
        "removed_spans": pa.array(removed_spans, _SPANS_TYPE),
    }
    return pa.record_batch(columns).to_struct_array()


def _merge_spans(sorted_spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(words: Words, row: int, spans: list[tuple[int, int]]) -> bytes:
    """Remove each span and its trailing whitespace, or its leading whitespace if the span ends the text."""
    text_end = words.text_start[row + 1] - 1
    word_starts = np.append(
        words.start[words.bounds[row] : words.bounds[row + 1]], text_end
    )
    offsets = [words.text_start[row], *word_starts[np.ravel(spans)], text_end]
    remainder = b"".join(
        words.data[start:end]
        for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )
    return remainder.rstrip() if offsets[-2] == text_end else remainder
