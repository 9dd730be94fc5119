"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jobatlas.operators.lookup import Lookup
from jobatlas.sources.folders import materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_ids_and_texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def document_key() -> Column:
    """Build a join key that distinguishes documents with duplicate ids. Using a struct makes the join null-safe."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )


def wrap_rows_in_struct(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a `row` struct so the added helper columns cannot collide with the caller's column names."""
    return documents.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, choosing the text that sorts last. All rows with a null id are kept.

    Duplicates are detected from the id column alone, and only rows with duplicate ids are shuffled.
    """
    counts = documents.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = materialize(counts.filter(F.col("count") > 1).select("doc_id"))
    if duplicate_ids.isEmpty():
        return documents
    duplicate_lookup = Lookup(duplicate_ids, ["doc_id"])
    wrapped = wrap_rows_in_struct(
        documents, doc_id=F.col("doc_id"), text=sanitize_text()
    )
    deduped = (
        duplicate_lookup.attach(wrapped, "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by("row", "text").alias("row"))
    )
    return (
        duplicate_lookup.attach(wrapped, "left_anti")
        .select("row.*")
        .union(deduped.select("row.*"))
    )


def sample_by_hash(df: DataFrame, hash_column: str, max_rows: int) -> list[Row]:
    """Collect a deterministic sample of up to `max_rows` distinct rows with the smallest 64-bit hashes.

    A plain top-k would send `max_rows` rows from every task, so rows are first filtered by an estimated hash cutoff.
    """
    distinct_count = df.agg(F.approx_count_distinct(hash_column)).collect()[0][0]
    cutoff = (
        min((2 * max_rows + 100) * 2**64 // max(distinct_count, 1), 2**64 - 1) - 2**63
    )
    return (
        df.filter(F.col(hash_column) <= cutoff)
        .distinct()
        .orderBy(hash_column)
        .limit(max_rows)
        .collect()
    )


def required_partitions(total_size: int | None, max_per_partition: int) -> int:
    """Return the number of partitions (at least one) needed so that none exceeds `max_per_partition`."""
    return max(1, -(-(total_size or 0) // max_per_partition))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each query finishes instead of waiting for garbage collection.

    Use for queries whose results are written out. Peak disk usage is then the largest shuffle, not the sum of all.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
