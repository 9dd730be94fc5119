"""Web archive storage: WARC files with deduplicated payloads, and a capture index for looking up pages by URL."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas.llm.batches import (
    MEGABYTE,
    Batches,
    rows_to_batches,
    map_batches,
    batches_to_rows,
)
from jobatlas.llm.capture_index import (
    CAPTURE_DDL,
    all_captures,
    find_captures,
    find_site_captures,
    write_index,
)
from jobatlas.llm.shared_files import SharedFiles
from jobatlas.llm.warc_records import (
    Capture,
    Record,
    build_info_record,
    parse_record,
    build_response_record,
    build_revisit_record,
)
from jobatlas.operators.lookup import lookup_join
from jobatlas.operators.skew import get_shuffle_partitions
from jobatlas.sources.folders import Folder, materialize

# File offsets are bucketed into ranges of this size so that nearby records are read by the same task.
_READ_RANGE_BYTES = 2 * MEGABYTE

_CAPTURE = pa.schema(
    {
        "url": pa.string(),
        "filename": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD = pa.schema(
    dict.fromkeys(Record._fields, pa.string())
    | {"page_id": pa.int64(), "payload": pa.binary()}
)
_RECORD_DDL = """page_id long, url string, record_type string, record_id string, refers_to_record string,
    payload_digest string, payload binary"""


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 512 * MEGABYTE,
) -> None:
    """Write a WARC record for each (page_id, url, html) row to `folder`/warc, and the index to `folder`/index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest page_id gets a response
    record and the others get revisit records. Null ids sort last, the URL breaks ties, and duplicate rows produce
    duplicate records. A null html is an empty payload. Extra columns are ignored, and empty input gives an empty
    archive. The folder must not already contain an archive. Only files referenced by the index belong to it.
    """
    spark = pages.sparkSession
    if Folder(spark, f"{folder}/index").exists():
        raise FileExistsError(f"{folder} already holds an archive")
    warc_path = Folder(spark, f"{folder}/warc").full_path
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        records = ((row[1], _encode(*row, date)) for row in batches_to_rows(batches))
        for file_idx, first in enumerate(records):
            stem, entries = (
                f"part-{TaskContext.get().partitionId():05}-{file_idx:03}",
                [],
            )
            content = _iter_file_content(
                build_info_record(date, stem),
                chain([first], records),
                file_bytes,
                entries,
            )
            filename = SharedFiles(warc_path).publish(stem, ".warc.gz", content)
            yield from rows_to_batches(
                ((url, filename, offset, length) for url, offset, length in entries),
                _CAPTURE,
            )

    captures = map_batches(
        _with_originals(pages, min_revisit_bytes),
        write_partition,
        f"url string, {CAPTURE_DDL}",
    )
    write_index(materialize(captures), f"{folder}/index")


def fetch_pages(urls: DataFrame, folder: str) -> DataFrame:
    """Return all captures of each `url` as `warc_records.Record` rows, reading only their byte ranges.

    A null URL matches pages archived without a URL. Returned URLs are percent-encoded where a header requires it.
    """
    return _read_records(find_captures(urls, f"{folder}/index"), folder)


def fetch_sites(hosts: DataFrame, folder: str) -> DataFrame:
    """Return the records for all captures of each `host` and its subdomains."""
    return _read_records(find_site_captures(hosts, f"{folder}/index"), folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records for all pages in the archive."""
    return _read_records(all_captures(spark, f"{folder}/index"), folder)


def resolve_revisits(records: DataFrame, payload_columns: list[str]) -> DataFrame:
    """Fill each revisit's `payload_columns` from its response in `records`, whose page_id is added as `refers_to`."""
    records = materialize(records)
    ref_ids = (
        records.select(F.col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    responses = lookup_join(
        records, materialize(ref_ids), ["record_id"], "left_semi"
    ).dropDuplicates(["record_id"])
    original = F.struct("page_id", *payload_columns).alias("original")
    originals = materialize(
        responses.select(F.col("record_id").alias("refers_to_record"), original)
    )
    filled_columns = {
        name: F.coalesce(F.col("original")[name], name) for name in payload_columns
    }
    resolved = lookup_join(records, originals, ["refers_to_record"]).withColumns(
        filled_columns
    )
    return resolved.select(
        *records.columns, F.col("original.page_id").alias("refers_to")
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the per-page arguments for `_encode`. Only digests are shuffled to find duplicate payloads."""
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    sort_key = F.struct(F.col("page_id").isNull().alias("has_no_id"), "page_id", "url")
    by_sha1 = payloads.filter(F.length("payload") >= min_revisit_bytes).groupBy("sha1")
    duplicates = (
        by_sha1.agg(F.min(sort_key).alias("original"), F.count("*").alias("count"))
        .filter("count > 1")
        .drop("count")
    )
    joined = lookup_join(payloads, materialize(duplicates), ["sha1"])
    return joined.select(
        "page_id",
        "url",
        "payload",
        "sha1",
        F.when(F.col("original") != sort_key, F.col("original")),
    )


def _encode(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: str,
    original: dict | None,
    date: str,
) -> bytes:
    capture = Capture(page_id, url, bytes.fromhex(sha1), date)
    if original is None:
        return build_response_record(capture, payload)
    return build_revisit_record(
        capture,
        capture._replace(page_id=original["page_id"], url=original["url"]),
        len(payload),
    )


def _iter_file_content(
    info: bytes, records: Iterator[tuple], file_bytes: int, entries: list[tuple]
) -> Iterator[bytes]:
    """Yield `info`, then records until the file is full, appending each one's (url, offset, length) to `entries`."""
    yield info
    offset = len(info)
    for url, record in records:
        yield record
        entries.append((url, offset, len(record)))
        offset += len(record)
        if offset >= file_bytes:
            return


def _read_records(captures: DataFrame, folder: str) -> DataFrame:
    warc_path = Folder(captures.sparkSession, f"{folder}/warc").full_path

    def read_partition(batches: Batches) -> Batches:
        with SharedFiles(warc_path) as files:
            yield from rows_to_batches(
                (
                    parse_record(files.read(*capture))
                    for capture in batches_to_rows(batches)
                ),
                _RECORD,
                256,
            )

    bucket = F.floor(F.col("offset") / _READ_RANGE_BYTES)
    partitioned = captures.drop("key").repartition(
        get_shuffle_partitions(captures.sparkSession), "filename", bucket
    )
    return partitioned.sortWithinPartitions("filename", "offset").mapInArrow(
        read_partition, _RECORD_DDL
    )
