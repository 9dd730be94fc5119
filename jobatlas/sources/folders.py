"""Folder operations on Hadoop-compatible file systems, and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from jobatlas.session import runs_on_one_machine

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers lack. Used for metadata only."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None if there is no match."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def names(self) -> list[str]:
        entries = self._files.listStatus(self._root) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically. Raises FileExistsError if the file already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def move_to(self, path: str) -> None:
        """Move the folder to `path`. Raises FileExistsError if the destination already exists."""
        target_path = self._hadoop_path(path)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._root, target_path
        ):
            raise FileExistsError(path)

    def new_scratch_folder(self, label: str) -> str:
        """Create a uniquely named subfolder, deleted when the active `scratch_scope` or the application exits."""
        name = f"jobatlas-{label}-{uuid.uuid4().hex}"
        scratch_path = self._child(name)
        self._files.mkdirs(scratch_path)
        if scope := _scratch_scope.get():
            scope.callback(self._files.delete, scratch_path, True)
        else:
            self._files.deleteOnExit(scratch_path)
        return f"{self.path}/{name}"

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(self._root, name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Single-machine sessions fall back to a local temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temp folder that is created on first use and deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="jobatlas-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder in shared storage and return its path."""
    return Folder(spark, get_shared_folder(spark)).new_scratch_folder(label)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they do not accumulate in streaming jobs."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back, so it can be reused without recomputation.

    Unlike a cache, the result survives executor loss. Unlike an RDD checkpoint, it is columnar
    and has size statistics, which enables pruning and better join planning downstream.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
