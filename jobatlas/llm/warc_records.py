"""Build and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, so it can be read by byte range."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC-Target-URI is required, so pages without a URL use this placeholder.
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_URL_PUNCTUATION = "%!#$&'()*+,/:;=?@[]"


class Capture(NamedTuple):
    """The fields that identify a record. Record IDs are deterministic, so task retries write identical output."""

    page_id: int | None
    url: str | None
    sha1: bytes
    date: str

    @property
    def target(self) -> str:
        return quote(self.url, safe=_URL_PUNCTUATION) if self.url else NO_URL

    @property
    def record_id(self) -> str:
        name = f"{self.target} {self.page_id} {self.date} {self.sha1.hex()}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


class Record(NamedTuple):
    """A parsed record. A revisit has no payload; `refers_to_record` is the ID of the response that stores it."""

    page_id: int | None
    url: str | None
    record_type: str
    record_id: str
    refers_to_record: str | None
    payload_digest: str
    payload: bytes | None


def build_info_record(date: str, name: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {date}').urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: jobatlas\r\nformat: WARC File Format 1.1\r\n"
    )


def build_response_record(capture: Capture, payload: bytes) -> bytes:
    return _build_record(
        _capture_fields("response", capture), _http_header(len(payload)) + payload
    )


def build_revisit_record(
    capture: Capture, original: Capture, payload_length: int
) -> bytes:
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": original.date,
        "WARC-Truncated": "length",
    }
    return _build_record(
        _capture_fields("revisit", capture) | revisit_fields,
        _http_header(payload_length),
    )


def parse_record(gzip_member: bytes) -> Record:
    """Parse a response or revisit record. Raises ValueError on a content length or payload digest mismatch."""
    header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    length = int(fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        body[:length].partition(_BLANK_LINE)[2]
        if fields["WARC-Type"] == "response"
        else None
    )
    if body[length:] != _BLANK_LINE or (
        payload is not None and _base32(hashlib.sha1(payload).digest()) != digest
    ):
        raise ValueError(f"The record {fields['WARC-Record-ID']} is damaged")
    return Record(
        int(fields["Page-ID"]) if "Page-ID" in fields else None,
        None if fields["WARC-Target-URI"] == NO_URL else fields["WARC-Target-URI"],
        fields["WARC-Type"],
        fields["WARC-Record-ID"],
        fields.get("WARC-Refers-To"),
        digest,
        payload,
    )


def _capture_fields(record_type: str, capture: Capture) -> dict[str, object]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{_base32(capture.sha1)}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }


def _http_header(payload_length: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_length
    )


def _build_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return gzip.compress(header + block + _BLANK_LINE, compresslevel=4, mtime=0)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
