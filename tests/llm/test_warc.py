"""Tests for WARC archives: lossless round trips, the file format and the byte ranges read by index lookups."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobatlas.llm.capture_index import Shard, find_captures, url_key, write_index
from jobatlas.llm.queries import archived_pages, read_table
from jobatlas.llm.shared_files import SharedFiles
from jobatlas.llm.warc import (
    fetch_pages,
    fetch_sites,
    read_archive,
    resolve_revisits,
    write_archive,
)
from jobatlas.llm.warc_records import Capture, parse_record, build_response_record
from tests.builders import make_df, collect_sorted
from tests.llm.samples import sort_rows, make_pages

# Synthetic test data, including a payload and a URL that mimic WARC record syntax.
RECORD_LIKE_TEXT = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\né😀\x00"
)
EDGE_CASE_PAGES = [
    (5, "http://a.example/", "same"),
    (2, "https://www.a.example/", "same"),
    (2, "https://www.a.example/", "same"),
    (None, "http://m.a.example:81/x", "same"),
    (3, None, None),
    (4, "", ""),
    (6, "http://b.example/é \r\nWARC-Type: revisit", RECORD_LIKE_TEXT),
    (7, "no url at all", "x" * 3_000_000),
    (7, "http://ab.example", "other"),
]


def test_archives_sample_pages_with_duplicates_as_revisits(spark, sample_dir):
    payloads = [
        (page_id, html.encode())
        for page_id, html in collect_sorted(
            read_table(spark, sample_dir, "pages"), "page_id", "html"
        )
    ]
    first_page_ids = {payload: page_id for page_id, payload in reversed(payloads)}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if first_page_ids[payload] == page_id
            else ("revisit", first_page_ids[payload])
        )
        for page_id, payload in payloads
    ]
    assert collect_sorted(archived_pages(spark, sample_dir)) == expected


def test_edge_case_pages_round_trip(large, tmp_path):
    pages_df = make_pages(large, EDGE_CASE_PAGES)
    archive_dir = str(tmp_path / "an archive 100%")
    write_archive(pages_df, archive_dir, file_bytes=900)
    resolved_df = resolve_revisits(fetch_pages(pages_df, archive_dir), ["payload"])
    refers_to = {5: 2, None: 2, 4: 3}
    expected = sort_rows(
        (page_id, (html or "").encode(), refers_to.get(page_id))
        for page_id, _, html in EDGE_CASE_PAGES
    )
    assert collect_sorted(resolved_df, "page_id", "payload", "refers_to") == expected
    assert collect_sorted(read_archive(large, archive_dir)) == collect_sorted(
        fetch_pages(pages_df, archive_dir)
    )
    site_pages_df = fetch_sites(
        make_df(large, "host string", [("a.example",), ("m.a.example",)]), archive_dir
    )
    assert collect_sorted(site_pages_df, "page_id") == [(None,), (2,), (2,), (5,)]
    with pytest.raises(FileExistsError):
        write_archive(pages_df, archive_dir)


def test_writes_standard_warc_without_deduplicating_small_payloads(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", "long enough" if n % 2 else "tiny")
        for n in range(4)
    ]
    write_archive(
        make_pages(spark, rows).coalesce(1), str(tmp_path), min_revisit_bytes=5
    )
    (warc_file,) = Path(tmp_path, "warc").iterdir()
    content = gzip.decompress(warc_file.read_bytes())
    records = []
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        records.append(dict(re.findall(r"\r\n(.+?): ([^\r]+)", header.decode())))
        length = int(records[-1]["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and content[length : length + 4] == b"\r\n\r\n"
        )
        content = content[length + 4 :]
    assert [record["WARC-Type"] for record in records] == [
        "warcinfo",
        "response",
        "response",
        "response",
        "revisit",
    ]
    assert records[4]["WARC-Refers-To"] == records[2]["WARC-Record-ID"]


def test_parse_record_rejects_corrupted_payload():
    record = build_response_record(
        Capture(1, None, hashlib.sha1(b"right").digest(), "2025-01-01T00:00:00Z"),
        b"right",
    )
    with pytest.raises(ValueError, match="damaged"):
        # The payload is corrupted on purpose.
        parse_record(gzip.compress(gzip.decompress(record).replace(b"right", b"wrong")))


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.com/a?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://guest@blog.example.com:80": "com,example,blog)/",
        "http://example.com:8080/a b/": "com,example:8080)/a%20b/",
        "example.com?": "com,example)/",
        None: ")/",
    }
    assert (
        dict(
            collect_sorted(
                make_df(spark, "url string", zip(expected_keys)).select(
                    "url", url_key("url")
                )
            )
        )
        == expected_keys
    )


def test_index_lookups_span_blocks_and_shards_and_read_only_required_ranges(
    spark, tmp_path
):
    url = F.when(F.col("id") % 3 == 0, "http://h5.example/").otherwise(
        F.format_string("http://h%d.example/", "id")
    )
    captures_df = spark.range(600).select(
        url.alias("url"), F.lit("f").alias("filename"), F.col("id").alias("offset")
    )
    write_index(
        captures_df.withColumn("length", F.lit(1)),
        str(tmp_path),
        block_lines=7,
        shard_lines=60,
    )
    urls_df = make_df(
        spark,
        "url string",
        [(f"https://h{host_id}.example",) for host_id in (1, 5, 599, 3, 98, 98, 9999)],
    )
    assert collect_sorted(find_captures(urls_df, str(tmp_path)), "offset") == sorted(
        zip({*range(0, 600, 3), 1, 5, 98, 599})
    )

    class SharedFilesSpy(SharedFiles):
        def read(self, name, *byte_range):
            read_ranges.append(list(byte_range))
            return super().read(name, *byte_range)

    read_ranges = []
    first_shard = min(spark.read.parquet(str(tmp_path / "shards")).collect())
    lines = (
        gzip.decompress((tmp_path / first_shard.blocks).read_bytes())
        .decode()
        .splitlines()
    )
    assert lines == sorted(lines)
    with SharedFilesSpy(tmp_path.as_uri()) as files:
        assert list(
            Shard(files, first_shard.blocks, first_shard.directory).lines_starting(
                lines[16].split("{")[0]
            )
        ) == [lines[16]]
    assert read_ranges == [
        [],
        json.loads((tmp_path / first_shard.directory).read_text())[2][1:],
    ]
