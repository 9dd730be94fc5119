"""Byte-level access to shared storage from within tasks, which Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from urllib.parse import quote

import xxhash
from pyarrow.fs import FileSystem


class SharedFiles:
    """Reads and writes files under a folder URI with a Spark-style scheme: file, hdfs, s3a, gs or abfs."""

    def __init__(self, folder: str):
        self._files, self._root = FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", folder), safe=":/@")
        )
        self._open_name, self._open_file = None, None

    def __enter__(self) -> SharedFiles:
        return self

    def __exit__(self, *_: object) -> None:
        self._close()

    def publish(self, stem: str, suffix: str, chunks: Iterable[bytes]) -> str:
        """Write a file atomically and return its name.

        The name includes a content hash, so a retried task writes either an identical file or one with a
        different name. It never changes data that an index already references.
        """
        temp_path = f"{self._root}/.{uuid.uuid4().hex}.draft"
        digest = xxhash.xxh3_128()
        self._files.create_dir(self._root)
        with self._files.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for chunk in chunks:
                file.write(chunk)
                digest.update(chunk)
        filename = f"{stem}-{digest.hexdigest()}{suffix}"
        self._files.move(temp_path, f"{self._root}/{filename}")
        return filename

    def read(self, filename: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read a byte range, or the whole file by default. The file stays open for the next read."""
        if filename != self._open_name:
            self._close()
            self._open_name, self._open_file = filename, self._files.open_input_file(
                f"{self._root}/{filename}"
            )
        return self._open_file.read_at(
            self._open_file.size() if length is None else length, offset
        )

    def _close(self) -> None:
        if self._open_file is not None:
            self._open_file.close()
