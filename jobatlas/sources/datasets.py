"""Input tables in a data directory, each stored as `<name>.parquet` (a single file or a directory of files)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobatlas import schemas
from jobatlas.operators.geocoding import Gazetteer

SCHEMAS = {
    "job_feed": schemas.DELIVERY,
    "feed_pages": schemas.RESPONSE,
    "stored_jobs": schemas.JOB,
    "replica_jobs": schemas.JOB,
    "run_log": schemas.RUN_EVENT,
    "city_csv_lines": schemas.CSV_LINE,
    "city_population": schemas.CITY,
    "city_listing": schemas.LISTED_CITY,
    "gazetteer": schemas.GAZETTEER_ENTRY,
    "saved_searches": schemas.SAVED_SEARCH,
}

# Unique keys, for the tables that have one.
KEYS = {
    "stored_jobs": schemas.JOB_KEY,
    "replica_jobs": schemas.JOB_KEY,
    "run_log": schemas.RUN_EVENT_KEY,
    "city_csv_lines": ("line_id",),
    "city_population": schemas.CITY_KEY,
    "gazetteer": ("query",),
    "saved_searches": ("search_id",),
}

STREAM_OPTIONS = {
    # Process a backlog in micro-batches of roughly this size to limit reprocessing after a failure.
    "maxBytesPerTrigger": 256 * 1024**3,
    # By default, Spark skips late-arriving files that are more than a week older than the newest file.
    "maxFileAge": "36500d",
}


@dataclass(frozen=True)
class Dataset:
    """An input table that can be used in place of a stored `Table` as a replication source."""

    spark: SparkSession
    data_dir: str
    name: str

    @property
    def key(self) -> tuple[str, ...]:
        return KEYS.get(self.name, ())

    def read(self) -> DataFrame:
        return read_dataset(self.spark, self.data_dir, self.name)


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_gazetteer(spark: SparkSession, data_dir: str) -> Gazetteer:
    return read_gazetteer_at(spark, dataset_path(data_dir, "gazetteer"))


def read_gazetteer_at(spark: SparkSession, path: str) -> Gazetteer:
    return Gazetteer(spark.read.schema(schemas.GAZETTEER_ENTRY).parquet(path))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a streaming DataFrame that picks up new files as they arrive."""
    # The file stream source rejects a literal path to a single file but accepts a glob that matches it.
    glob_pattern = dataset_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**STREAM_OPTIONS)
        .parquet(glob_pattern)
    )
