"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

`tokenize_and_split` produces the pieces, `pack_pieces` assigns each a sequence and an offset, and
`assemble_sequences` concatenates them.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobatlas.llm.batches import (
    MEGABYTE,
    Batches,
    lengths_to_offsets,
    map_batches,
    concat_ranges,
    text_chunks,
)
from jobatlas.llm.corpus import select_ids_and_texts, required_partitions
from jobatlas.llm.tokens import BatchEncoder, TokenizerFile
from jobatlas.sources.folders import materialize

SEQUENCE_TOKENS = 2048


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, and split into `capacity`-token pieces; only the first may be shorter.

    Returns (doc_id, piece, start, length, ids), with token ids encoded as little-endian uint32. A null or
    empty text yields one piece containing only the EOS token. Duplicate rows and rows with a null id are
    processed normally, and extra columns are ignored. Only the driver reads `tokenizer_file`.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        tuple(TokenizerFile.read(tokenizer_file))
    )

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = None
        for chunk in text_chunks(batches, 3 * MEGABYTE):
            encoder = encoder or BatchEncoder(TokenizerFile(*tokenizer.value))
            ids, offsets = encoder.encode(chunk["text"])
            yield _build_piece_batch(
                chunk["doc_id"],
                np.insert(ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
                capacity,
            )

    return select_ids_and_texts(documents).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    row = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = token_counts[row] - (piece_counts[row] - 1 - piece) * capacity
    length = np.minimum(end, capacity)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(length)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row),
            "piece": piece.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(row), buffers).cast(
                pa.binary()
            ),
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = 20_000
) -> DataFrame:
    """Add or overwrite `sequence_id` and `offset` on the output of `tokenize_and_split`.

    Pieces are distributed round-robin, regardless of id or length, into partitions of about `pool_pieces`
    rows, and one task packs each partition. All partitions have a similar length distribution, so partitioning
    costs less than one extra sequence per partition. Empty input returns an empty result.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    partitioned = materialized.repartition(
        required_partitions(materialized.count(), pool_pieces)
    ).sortWithinPartitions("length", "doc_id", "piece")
    with_base_id = partitioned.withColumn(
        "sequence_id", F.shiftleft(F.spark_partition_id().cast("long"), 32)
    )

    def pack_partition(batches: Batches) -> Batches:
        if not (buffered := list(batches)):
            return
        table = pa.Table.from_batches(buffered)
        lengths = table["length"].to_pylist()
        sequence_id = table["sequence_id"].to_numpy().copy()
        offset = np.zeros(len(lengths), np.int64)
        for bin_index, bin_items in enumerate(best_two_fit(lengths, capacity)):
            next_offset = 0
            for item in bin_items:
                sequence_id[item] += bin_index
                offset[item] = next_offset
                next_offset += lengths[item]
        packed = table.drop_columns("sequence_id").append_column(
            "sequence_id", pa.array(sequence_id)
        )
        yield from packed.append_column("offset", pa.array(offset)).to_batches()

    return map_batches(
        with_base_id,
        pack_partition,
        StructType(list(with_base_id.schema.toNullable())).add("offset", "long"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, concatenated `ids`, and its pieces' `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the indexes of the items in each bin.

    Each bin is filled greedily with the longest item that fits. While capacity remains, its smallest item is
    replaced by the best-fitting pair of unpacked items, provided that the pair leaves less space unused.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    unpacked = _UnpackedItems(lengths)
    while unpacked.sizes:
        bin_items, free_space = [], capacity
        while True:
            while size := unpacked.longest_within(free_space):
                bin_items.append(unpacked.take(size))
                free_space -= size
            smallest = min(bin_items, key=lengths.__getitem__)
            pair = (
                unpacked.best_pair(free_space + lengths[smallest]) if free_space else ()
            )
            if sum(pair) <= lengths[smallest]:
                break
            bin_items.remove(smallest)
            bin_items.extend(unpacked.take(size) for size in pair)
            unpacked.put_back(smallest, lengths[smallest])
            free_space -= sum(pair) - lengths[smallest]
        yield bin_items


class _UnpackedItems:
    """Unpacked items indexed by length. `sizes` lists the available lengths in ascending order."""

    def __init__(self, lengths: Sequence[int]):
        self._items = defaultdict(list)
        for item, length in enumerate(lengths):
            self._items[length].append(item)
        self.sizes = sorted(self._items)

    def longest_within(self, free_space: int) -> int:
        index = bisect_right(self.sizes, free_space)
        return self.sizes[index - 1] if index else 0

    def take(self, size: int) -> int:
        if len(self._items[size]) == 1:
            del self.sizes[bisect_right(self.sizes, size) - 1]
        return self._items[size].pop()

    def put_back(self, item: int, size: int) -> None:
        if not self._items[size]:
            insort(self.sizes, size)
        self._items[size].append(item)

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the lengths of the best-fitting pair, or () if none fits. Ties favor balanced pairs to save short items."""
        best = ()
        for low in reversed(range(bisect_right(self.sizes, free_space // 2))):
            pair = self.longest_within(free_space - self.sizes[low]), self.sizes[low]
            if sum(pair) > sum(best) and (
                pair[0] > pair[1] or len(self._items[pair[0]]) > 1
            ):
                best = pair
                if sum(best) == free_space:
                    break
        return best
