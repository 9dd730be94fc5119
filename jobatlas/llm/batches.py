"""Python inside tasks: regrouping Arrow batches, so that memory follows a byte budget and not a row count."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MEGABYTE = 1024**2
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def limit_batch_bytes(spark: SparkSession) -> None:
    """Unless the session has a limit of its own, send Python 2 MB at a time. Both sides hold several copies of a batch.

    Spark reads the setting only when a plan runs, so it stays set.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(2 * MEGABYTE))


def release_memory() -> None:
    """Hand back to the system what Arrow and NumPy have freed; their allocators would keep it."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """`mapInArrow` on small batches. Spark keeps its Python workers, so each task hands back the memory it freed."""

    def run(batches: Batches) -> Batches:
        yield from step(batches)
        release_memory()

    run.__name__ = getattr(step, "func", step).__name__
    limit_batch_bytes(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def text_slices(texts: pa.Array, budget: int = MEGABYTE) -> Iterator[slice]:
    """Runs of rows that hold about `budget` bytes of text. No text is cut, so a run may exceed it by one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return _equal_value_slices((np.cumsum(sizes) - sizes) // budget)


def text_chunks(batches: Iterable[pa.RecordBatch], budget: int = MEGABYTE) -> Batches:
    """The same rows in batches whose `text` column holds about `budget` bytes."""
    held, size = [], 0
    for batch in batches:
        for rows in text_slices(batch["text"], max(1, budget // 4)):
            held.append(batch[rows])
            size += held[-1]["text"].nbytes
            if size >= budget:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def iter_sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """One batch for each value of an integer column that the rows are sorted by. Groups must be of bounded size."""
    parts = (
        batch[rows]
        for batch in batches
        for rows in _equal_value_slices(batch[key].to_numpy())
    )
    for _, group in groupby(parts, lambda part: part[key][0].as_py()):
        yield pa.concat_batches(list(group))


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows as tuples, made from about a megabyte at a time."""
    for batch in batches:
        step = max(1, len(batch) * MEGABYTE // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns),
                strict=True,
            )


def rows_to_batches(
    rows: Iterator[Sequence], schema: pa.Schema, size: int = 2048
) -> Batches:
    while some := list(islice(rows, size)):
        yield pa.record_batch(
            [list(column) for column in zip(*some, strict=True)], schema
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several adjoining runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _equal_value_slices(values: np.ndarray) -> Iterator[slice]:
    cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(cuts) if start < end)
