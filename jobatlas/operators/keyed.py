"""Key-based deduplication and upsert helpers.

Deduplication uses aggregates instead of windows, so each task reduces a hot key to one row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobatlas.operators.lookup import Lookup
from jobatlas.operators.parallel import has_few_input_splits


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _one_per_key(df, key, lambda row: F.max_by(row, F.struct(*order_by)))


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _one_per_key(df, key, lambda row: F.min_by(row, F.struct(*order_by)))


def drop_duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. Aggregating the row as one struct takes half the time of `dropDuplicates`."""
    return _one_per_key(df, key, F.any_value)


def drop_sparse_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like `drop_duplicate_rows`, for stored data with few duplicates: shuffle only the rows whose key repeats."""
    hashed_df = df.withColumn("_key", F.xxhash64(*key))
    dup_keys = Lookup(
        hashed_df.groupBy("_key").count().filter("count > 1").select("_key"), ["_key"]
    )
    # An input with few splits benefits from the full shuffle, which distributes it across all cores.
    if has_few_input_splits(df) or not dup_keys.is_small:
        return drop_duplicate_rows(df, key)
    unique_df, dup_df = (
        dup_keys.attach(hashed_df, how).select(*df.columns)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(drop_duplicate_rows(dup_df, key))


def _one_per_key(
    df: DataFrame, key: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    aggregated_df = df.groupBy(*key).agg(
        agg_func(F.struct(*value_cols)).alias("_chosen")
    )
    return aggregated_df.select(
        *(name if name in key else f"_chosen.{name}" for name in df.columns)
    )


def with_upsert_actions(
    merged: DataFrame, existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Label each row of an upsert result with its `action`: 'inserted', 'updated' or 'kept'."""
    existing_keys = existing.select(*key, F.lit("updated").alias("action"))
    actions = (
        incoming.select(*key)
        .join(existing_keys, list(key), "left")
        .fillna({"action": "inserted"})
    )
    return (
        merged.join(actions, list(key), "left")
        .fillna({"action": "kept"})
        .select(*merged.columns, "action")
    )


def flag_existing(
    df: DataFrame, existing: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in `existing`. The join never duplicates rows."""
    existing_keys = existing.select(*key).distinct().withColumn(flag_col, F.lit(True))
    return df.join(existing_keys, list(key), "left").select(
        *df.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`. Missing columns become null; unknown ones raise ValueError."""
    source_types = {field.name: field.dataType for field in df.schema}
    unknown_cols = source_types.keys() - set(schema.names)
    if unknown_cols:
        raise ValueError(
            f"The table has no column named {', '.join(sorted(unknown_cols))}."
        )

    def conform_column(name: str) -> str | Column:
        target_type = schema[name].dataType
        if source_types.get(name) == target_type:
            return name
        return (
            (F.col(name) if name in source_types else F.lit(None))
            .cast(target_type)
            .alias(name)
        )

    return df.select(*map(conform_column, schema.names))
