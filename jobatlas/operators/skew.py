"""Data skew detection: find hot keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Splitting a key with fewer rows than this costs more than it saves.
MIN_HOT_ROWS = 2_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_hot_key_predicate(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate for keys that would each fill half a shuffle partition, or None if there are none.

    Key counts come from a sample, which affects only how rows are routed, never the result.
    At most about two keys per partition can be hot, which bounds the data collected to the driver.
    """
    total_rows = df.count()
    if total_rows < MIN_HOT_ROWS:
        return None
    if not key:
        return F.lit(True)
    threshold = max(
        total_rows / (2 * get_shuffle_partitions(df.sparkSession)), MIN_HOT_ROWS
    )
    key_hash = F.xxhash64(*key)
    sample_counts = (
        df.select(key_hash.alias("key"))
        .sample(MIN_HOT_ROWS / threshold, seed=0)
        .groupBy("key")
        .count()
    )
    hot_hashes = [
        row.key
        for row in sample_counts.filter(F.col("count") >= MIN_HOT_ROWS).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
