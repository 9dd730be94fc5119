"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from jobatlas.operators.skew import build_hot_key_predicate, get_shuffle_partitions

BROADCAST_SETTING = "spark.jobatlas.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024**2

# Salts are hashed to partitions, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 8


class Lookup:
    """A lookup table whose size is estimated once and reused across joins.

    A table of up to `spark.jobatlas.broadcastBytes` is broadcast, which avoids shuffling the input.
    Above that threshold both sides are shuffled, and hot keys are salted across all partitions.
    """

    def __init__(
        self,
        entries: DataFrame,
        key: Sequence[str],
        bounded_by: DataFrame | None = None,
    ):
        """`bounded_by` replaces `entries` for size estimation. It must be cheaper to compute and at least as large."""
        self.entries = entries
        self.key = list(key)
        self._measured = entries if bounded_by is None else bounded_by

    @cached_property
    def is_small(self) -> bool:
        threshold = int(
            self.entries.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        return _estimate_size_bytes(self._measured) <= threshold

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Return the equivalent of `df.join(entries, key, how)` for an inner, left, semi or anti join."""
        if self.is_small:
            return df.join(F.broadcast(self.entries), self.key, how)
        is_hot = None if df.isStreaming else build_hot_key_predicate(df, self.key)
        if is_hot is None:
            return df.join(self.entries, self.key, how)
        num_salts = F.when(
            is_hot, SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        ).otherwise(1)
        # The salt does not depend on row order, so a retried task sends each row to the same partition.
        salted_df = df.withColumn(
            "_salt", F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
        )
        replicated_entries = self.entries.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_entries, [*self.key, "_salt"], how).drop(
            "_salt"
        )


def lookup_join(
    df: DataFrame, entries: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with a single-use `Lookup`. Either side may be evaluated twice, so both should be cheap to compute."""
    return Lookup(entries, key).attach(df, how)


def prefilter_by_keys(
    table_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a large table to the join keys of a batch if they can be broadcast; otherwise return it unchanged.

    Spark shuffles the entire right side of a left or anti join, however small the left side is.
    Prefiltering reduces that shuffle for a small batch; a large batch needs the full shuffle anyway.
    """
    batch_keys = Lookup(batch_df.select(*key), key)
    return batch_keys.attach(table_df, "left_semi") if batch_keys.is_small else table_df


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size: eight bytes per value, plus the length of string, binary and nested values."""
    row_size = F.lit(8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_size += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return df.agg(F.sum(row_size)).collect()[0][0] or 0
