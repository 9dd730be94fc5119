"""Bucketed Parquet directories, which can be joined on their bucket key without a shuffle.

Spark only tracks bucketing in its catalog, so each read or write temporarily registers its directory
as an external table. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobatlas.operators.skew import get_shuffle_partitions
from jobatlas.session import runs_on_one_machine
from jobatlas.sources.folders import Folder

BUCKETS_SETTING = "spark.jobatlas.buckets"
BUCKET_BYTES_SETTING = "spark.jobatlas.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 * 1024**2

# To use all cores, small tables are split into buckets as small as this.
_MIN_BUCKET_BYTES = 256 * 1024


def bucket_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))


def compute_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the bucket count for `size_bytes` of Parquet data, unless the session config overrides it."""
    min_buckets = min(
        size_bytes // _MIN_BUCKET_BYTES, spark.sparkContext.defaultParallelism
    )
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, "0")) or max(
        size_bytes // bucket_bytes(spark) + 1, min_buckets
    )
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate the bucket count from plan statistics, capped by parallelism because Spark overestimates join sizes."""
    spark = df.sparkSession
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    max_buckets = (
        spark.sparkContext.defaultParallelism
        if runs_on_one_machine(spark)
        else get_shuffle_partitions(spark)
    )
    return compute_bucket_count(
        spark, min(estimated_bytes, max_buckets * bucket_bytes(spark) - 1)
    )


def bucket_id_from_key(key: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.hash(*key), F.lit(num_buckets))


def bucket_id_from_file_name() -> Column:
    """Extract the bucket ID from the file name. Filtering on it prunes files before Spark opens them."""
    return F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")


def write_bucketed(
    df: DataFrame, path: str, key: Sequence[str], num_buckets: int
) -> None:
    """Write a new directory with one sorted file per bucket."""
    writer = (
        df.repartition(num_buckets, *key).write.bucketBy(num_buckets, *key).sortBy(*key)
    )
    with _temp_table_name(df.sparkSession) as name:
        writer.saveAsTable(
            name, format="parquet", path=Folder(df.sparkSession, path).full_path
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a directory written by `write_bucketed`. The key and bucket count must match those used to write it."""
    columns = ", ".join(f"`{name}`" for name in key)
    location = Folder(spark, path).full_path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"jobatlas_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
