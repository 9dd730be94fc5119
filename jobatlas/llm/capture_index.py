"""A two-level index from URLs to the byte ranges of their archive records.

Captures are sorted by a key that starts with the reversed host, so a site's pages are contiguous. They are
stored as `key {json}` lines in gzip blocks, alongside a sparse directory holding the last key of each block.
A lookup binary-searches the directory, reads a block by byte range, and searches within it. The index is
sharded, with one directory per shard, so neither the full index nor the full directory is loaded into memory.
"""

from __future__ import annotations

import gzip
import json
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas.llm.batches import Batches, rows_to_batches, map_batches, batches_to_rows
from jobatlas.llm.corpus import required_partitions, sanitize_text
from jobatlas.llm.shared_files import SharedFiles
from jobatlas.sources.folders import Folder

# Bounds the shard list used to route lookups. At this limit, shards grow beyond their target size instead.
MAX_SHARDS = 20_000

CAPTURE_DDL = "filename string, offset long, length long"
_SHARD_DDL = "first_key string, last_key string, blocks string, directory string"
_URL = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)\b)?([^/?#]*)/?([^?#]*)\??([^#]*)"


def url_key(url: Column | str) -> Column:
    """`https://www.Example.com/a?y=2&x=1#top` becomes `com,example)/a?x=1&y=2`, and a null URL `)/`.

    Scheme, user, `www`, default port, fragment, case and the order of arguments make no difference.
    """
    normalized_url = F.regexp_replace(
        F.lower(F.trim(sanitize_text(url))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalized_url, _URL, group) for group in (1, 2, 3, 4)
    )
    sorted_query = F.nullif(
        F.array_join(F.sort_array(F.split(query, "&")), "&"), F.lit("")
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.concat_ws(
        "?", F.concat(reversed_host, port, F.lit(")/"), path), sorted_query
    )


def write_index(
    captures_df: DataFrame,
    folder: str,
    block_lines: int = 1000,
    shard_lines: int = 1_000_000,
) -> None:
    """Index (url, filename, offset, length) rows in a new folder. A URL's captures may span blocks and shards."""
    spark = captures_df.sparkSession
    index_path = Folder(spark, folder).full_path

    def write_shard(batches: Batches) -> Batches:
        rows, directory = batches_to_rows(batches), []
        if not (first_block := list(islice(rows, block_lines))):
            return

        def compress_blocks() -> Iterator[bytes]:
            block, offset = first_block, 0
            while block:
                gzipped = gzip.compress(
                    "".join(f"{key} {capture}\n" for key, capture in block).encode(),
                    6,
                    mtime=0,
                )
                directory.append([block[-1][0], offset, len(gzipped)])
                yield gzipped
                block, offset = list(islice(rows, block_lines)), offset + len(gzipped)

        files = SharedFiles(index_path)
        filenames = {"blocks": files.publish("blocks", ".cdxj.gz", compress_blocks())}
        filenames["directory"] = files.publish(
            "directory", ".json", [json.dumps(directory).encode()]
        )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "first_key": first_block[0][0],
                    "last_key": directory[-1][0],
                    **filenames,
                }
            ]
        )

    row_count = captures_df.count()
    min_shards = min(
        spark.sparkContext.defaultParallelism,
        required_partitions(row_count, block_lines),
    )
    num_shards = min(
        max(required_partitions(row_count, shard_lines), min_shards), MAX_SHARDS
    )
    byte_range = F.to_json(F.struct("filename", "offset", "length"))
    lines_df = captures_df.select(url_key("url").alias("key"), byte_range.alias("at"))
    sorted_df = lines_df.repartitionByRange(
        num_shards, "key", "at"
    ).sortWithinPartitions("key", "at")
    map_batches(sorted_df, write_shard, _SHARD_DDL).write.parquet(f"{folder}/shards")


def find_captures(urls_df: DataFrame, folder: str) -> DataFrame:
    """Return one (key, filename, offset, length) row per capture matching the key of any input `url`."""
    return _find_lines(
        urls_df.select(F.concat(url_key("url"), F.lit(" ")).alias("prefix")), folder
    )


def find_site_captures(hosts_df: DataFrame, folder: str) -> DataFrame:
    """Return distinct (key, filename, offset, length) rows for all captures of each `host` and its subdomains."""
    host_key = F.substring_index(url_key("host"), ")", 1)
    prefixes_df = hosts_df.select(
        F.explode(F.array(*(F.concat(host_key, F.lit(c)) for c in "),:"))).alias(
            "prefix"
        )
    )
    return _find_lines(prefixes_df, folder).distinct()


def all_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Return (key, filename, offset, length) for every capture using a full scan of the index."""
    paths = [
        f"{folder}/{blocks_file}"
        for _, _, blocks_file, _ in _read_shards(spark, folder)
    ]
    parts = F.split("value", " ", limit=2)
    return _parse_captures(
        spark.read.text(paths).select(parts[0].alias("key"), parts[1].alias("at"))
    )


def _read_shards(spark: SparkSession, folder: str) -> list[tuple[str, str, str, str]]:
    return sorted(
        map(tuple, spark.read.schema(_SHARD_DDL).parquet(f"{folder}/shards").collect())
    )


def _parse_captures(lines_df: DataFrame) -> DataFrame:
    return lines_df.select("key", F.inline(F.array(F.from_json("at", CAPTURE_DDL))))


def _find_lines(prefixes_df: DataFrame, folder: str) -> DataFrame:
    """Look up captures by routing each prefix to the shards whose key range may contain it.

    Prefixes are sorted within each shard so that each block is read only once.
    """
    spark = prefixes_df.sparkSession
    index_path = Folder(spark, folder).full_path
    shards = _read_shards(spark, folder)

    def route_prefixes(batches: Batches) -> Batches:
        first_keys, last_keys = ([f"{shard[i]} " for shard in shards] for i in (0, 1))
        routed_rows = (
            (shard_id, prefix)
            for (prefix,) in batches_to_rows(batches)
            for shard_id in range(
                bisect_left(last_keys, prefix),
                bisect_left(first_keys, _prefix_upper_bound(prefix)),
            )
        )
        return rows_to_batches(
            routed_rows, pa.schema({"shard": pa.int32(), "prefix": pa.string()})
        )

    def search_shards(batches: Batches) -> Batches:
        with SharedFiles(index_path) as files:
            for shard_id, lookups in groupby(batches_to_rows(batches), itemgetter(0)):
                shard = Shard(files, *shards[shard_id][2:])
                matches = (
                    line.split(" ", 1)
                    for _, prefix in lookups
                    for line in shard.lines_starting(prefix)
                )
                yield from rows_to_batches(
                    matches, pa.schema({"key": pa.string(), "at": pa.string()})
                )

    routed_df = map_batches(
        prefixes_df.distinct(), route_prefixes, "shard int, prefix string"
    )
    sorted_df = routed_df.repartitionById(
        max(len(shards), 1), "shard"
    ).sortWithinPartitions("shard", "prefix")
    return _parse_captures(
        map_batches(sorted_df, search_shards, "key string, at string")
    )


def _prefix_upper_bound(prefix: str) -> str:
    """Return the smallest string greater than every string that starts with `prefix`."""
    return prefix[:-1] + chr(ord(prefix[-1]) + 1)


class Shard:
    """Reader for one shard that holds its block directory and caches the most recently read block."""

    def __init__(self, files: SharedFiles, blocks: str, directory: str):
        self._files, self._blocks = files, blocks
        self._directory = json.loads(files.read(directory))
        self._number, self._lines = None, []

    def lines_starting(self, prefix: str) -> Iterator[str]:
        first_block_idx = bisect_left(
            self._directory, prefix, key=lambda entry: f"{entry[0]} "
        )
        for block_idx in range(first_block_idx, len(self._directory)):
            if block_idx != self._number:
                block = self._files.read(self._blocks, *self._directory[block_idx][1:])
                self._number, self._lines = (
                    block_idx,
                    gzip.decompress(block).decode().split("\n")[:-1],
                )
            end = bisect_left(self._lines, _prefix_upper_bound(prefix))
            yield from self._lines[bisect_left(self._lines, prefix) : end]
            if end < len(self._lines):
                return
