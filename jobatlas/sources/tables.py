"""Parquet tables with primary keys and atomic writes.

Plain Parquet has no upsert, and Spark's overwrite deletes the old files before the new ones exist.
Instead, every load writes a new folder of Parquet files, called a *layer*, and then commits a small
versioned manifest that lists the active layers:

    jobs_clean/_manifests/0000000007.json
    jobs_clean/data/<layer>/part-*.parquet

A failed load commits nothing, so readers never see a partial write. Upserts are merge-on-read: only the
batch is written, and `read` lets newer layers supersede older rows. Stored files are never modified or deleted.

To avoid shuffling the whole table during that merge, the base layer of a keyed table is bucketed,
and a large load is immediately compacted with layers of similar size. A read shuffles only the
delta layers on top of the base, and `lookup` uses bucket pruning.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobatlas.operators.keyed import conform_to_schema, last_per_key
from jobatlas.operators.lookup import Lookup, lookup_join, prefilter_by_keys
from jobatlas.sources.buckets import (
    bucket_bytes,
    compute_bucket_count,
    bucket_id_from_file_name,
    bucket_id_from_key,
    estimate_bucket_count,
    read_bucketed,
    write_bucketed,
)
from jobatlas.sources.folders import Folder, materialize

LOAD_METHODS = ("insert", "upsert", "overwrite")

# Optional arrival-order column, which `read` drops. Among rows with the same key, the latest arrival
# takes precedence regardless of load order. Null sorts before any other value.
ARRIVAL = "_arrival"

# A load that exceeds this layer count also compacts the newest layers into one.
MAX_LAYERS = 16


class InvalidKeyError(ValueError):
    """Raised when a batch contains a null or duplicate key."""


class KeyConflictError(ValueError):
    """Raised when an insert contains keys that already exist in the table."""

    def __init__(self, path: str, conflict_count: int):
        super().__init__(f"{path} already has {conflict_count} of the offered keys.")
        self.clashes = conflict_count


class UnknownMethodError(ValueError):
    """Raised when a load method is not supported."""


class ConcurrentWriteError(RuntimeError):
    """Raised when a load is not committed because another writer modified the table concurrently."""


class Batch(NamedTuple):
    """Idempotency key for a load. Batch numbers must increase monotonically for each writer."""

    writer: str
    number: int


class Layer(NamedTuple):
    folder: str
    size: int
    replaces_rows: bool
    buckets: int


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. `schema` is None if the table does not exist."""

    version: int = 0
    schema: dict | None = None
    key: Sequence[str] = ()
    layers: Sequence[Layer] = ()
    batches: dict[str, int] = field(default_factory=dict)
    found_by: Sequence[str] = ()

    @property
    def bucket_key(self) -> Sequence[str]:
        return self.found_by or self.key

    @property
    def has_arrivals(self) -> bool:
        return ARRIVAL in StructType.fromJson(self.schema).names

    def includes(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.writer, -1) >= batch.number


class Table:
    """A versioned Parquet table. The optional `key` is a primary key, which loads keep unique and non-null.

    A table without a primary key can set `found_by` to the columns used for bucketing and `lookup`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        found_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._declared_key = tuple(key)
        self._found_by = tuple(found_by)

    @property
    def key(self) -> tuple[str, ...]:
        """The stored primary key, or the declared one if the table does not exist."""
        return tuple(self._manifest().key)

    def exists(self) -> bool:
        return self._manifest().schema is not None

    def includes(self, batch: Batch) -> bool:
        """Return whether `batch` has already been committed."""
        return self._manifest().includes(batch)

    def last_batches(self) -> set[Batch]:
        """Return the latest committed batch for each writer."""
        return set(map(Batch._make, self._manifest().batches.items()))

    def read(self) -> DataFrame:
        """Return a snapshot of the current table version, unaffected by later loads."""
        manifest = self._stored_manifest()
        return self._rows(manifest, manifest.layers).drop(ARRIVAL)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, reading only their buckets. `keys` should be cheap to recompute."""
        return self._lookup(self._stored_manifest(), keys).drop(ARRIVAL)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        manifest = self._manifest()
        if manifest.schema is None:
            self._publish(replace(manifest, schema=schema.jsonValue()), [])

    def add_columns(self, columns: StructType) -> None:
        """Add any missing `columns` to the table schema. They are null in existing rows."""
        manifest = self._stored_manifest()
        if (evolved_manifest := _evolve_schema(manifest, columns)) != manifest:
            self._publish(evolved_manifest, manifest.layers)

    def drop(self) -> None:
        """Drop the table if it exists, without deleting its files; see `unused_paths`."""
        manifest = self._manifest()
        if manifest.schema is not None:
            self._publish(Manifest(manifest.version), [])

    def overwrite(
        self, df: DataFrame, *, batch: Batch | None = None, check_key: bool = True
    ) -> None:
        """Replace the table's data and schema with those of `df`.

        Here and in `upsert`, `check_key=False` skips key validation and its shuffle. Use it when
        `df` was just grouped by the key or comes from a table with the same key.
        """
        manifest = replace(self._manifest(), schema=df.schema.jsonValue(), layers=())
        if not manifest.includes(batch):
            self._publish(manifest, [self._write(manifest, df, check_key)], batch)

    def append(self, df: DataFrame, *, batch: Batch | None = None) -> None:
        """Append rows without validating keys. The caller must ensure that they are new."""
        manifest = self._manifest_for(df)
        if not manifest.includes(batch):
            self._publish(
                manifest,
                [*manifest.layers, self._write(manifest, df, buckets=0)],
                batch,
            )

    def insert(self, df: DataFrame) -> None:
        """Insert rows with new keys. Raises KeyConflictError and inserts nothing if any key already exists."""
        manifest = self._keyed(self._manifest_for(df))
        layer = self._write(manifest, df, check_key=True)
        if manifest.layers:
            existing = self._scan(manifest, manifest.layers)
            incoming = self._scan(manifest, [layer])
            conflicting_keys = existing.select(*manifest.key).join(
                incoming, list(manifest.key), "left_semi"
            )
            if conflict_count := conflicting_keys.distinct().count():
                raise KeyConflictError(self.path, conflict_count)
        self._publish(manifest, [*manifest.layers, layer])

    def upsert(
        self, df: DataFrame, *, batch: Batch | None = None, check_key: bool = True
    ) -> DataFrame:
        """Insert rows with new keys and fully replace those with existing keys, even with null values.

        Returns the rows written by this load. Without an `ARRIVAL` column, rows inherit it from the row they replace.
        """
        manifest = self._keyed(self._manifest_for(df))
        if manifest.includes(batch):
            return self._scan(manifest, []).drop(ARRIVAL)
        if manifest.has_arrivals and ARRIVAL not in df.columns:
            df = materialize(df)
            df = df.join(
                self._lookup(manifest, df).select(*manifest.key, ARRIVAL),
                list(manifest.key),
                "left",
            )
        layer = self._write(manifest, df, check_key, replaces_rows=True)
        self._publish(manifest, [*manifest.layers, layer], batch)
        return self._scan(manifest, [layer]).drop(ARRIVAL)

    def bulk_upsert(self, df: DataFrame, *, check_key: bool = True) -> None:
        """Upsert a batch about as large as the table, using copy-on-write instead of merge-on-read."""
        manifest = self._keyed(self._manifest_for(df))
        if manifest.layers:
            existing = self._rows(manifest, manifest.layers)
            key = list(manifest.key)
            # Few existing rows are retained. Anti-join on the keys first to avoid shuffling full rows.
            retained_keys = materialize(
                existing.select(*key).join(df, key, "left_anti")
            )
            df = conform_to_schema(df, existing.schema).unionByName(
                lookup_join(existing, retained_keys, key, "left_semi")
            )
        self._publish(manifest, [self._write(manifest, df, check_key, buckets=0)])

    def load(self, df: DataFrame, method: str = "upsert") -> None:
        """Load `df` using the given method: 'insert', 'upsert' or 'overwrite'."""
        validate_load_method(method)
        {"insert": self.insert, "upsert": self.upsert, "overwrite": self.overwrite}[
            method
        ](df)

    def hand_over(self, keys: DataFrame, to: Table) -> None:
        """Move the rows matching `keys` to a table with the same primary key, preserving `ARRIVAL`.

        Rows are upserted into the target before this table is rewritten without them, so an interrupted
        move loses no data and can be completed by retrying. Nothing is written if no rows match.
        """
        self._move(keys, to, leaving="left_semi", staying="left_anti")

    def keep_only(self, keys: DataFrame, others_to: Table) -> None:
        """Retain the rows matching `keys` and move the rest to `others_to`; see `hand_over`."""
        self._move(keys, others_to, leaving="left_anti", staying="left_semi")

    def compact(self) -> None:
        """Compact the table into a single layer that any Parquet reader can read directly."""
        manifest = self._manifest()
        if manifest.layers:
            self._publish(manifest, self._folded(manifest, manifest.layers, 0))

    def folders(self) -> list[str]:
        """Return the paths of the active layers, oldest first."""
        return [self._data_path(layer.folder) for layer in self._manifest().layers]

    def unused_paths(self) -> list[str]:
        """Return paths orphaned by old versions and failed loads. Safe to delete only while no jobs are running."""
        data, manifests = (
            Folder(self.spark, f"{self.path}/{subfolder}")
            for subfolder in ("data", "_manifests")
        )
        unused_data = {self._data_path(name) for name in data.names()} - set(
            self.folders()
        )
        return sorted(unused_data) + [
            f"{manifests.path}/{name}" for name in manifests.names()[:-1]
        ]

    def _move(self, keys: DataFrame, target: Table, leaving: str, staying: str) -> None:
        manifest = self._keyed(self._stored_manifest())
        df = self._rows(manifest, manifest.layers)
        key_lookup = Lookup(keys.select(*manifest.key), manifest.key)
        if (
            not manifest.layers
            or key_lookup.attach(df.select(*manifest.key), leaving).isEmpty()
        ):
            return
        moved = key_lookup.attach(df, leaving).select(*df.columns)
        # Keep an unknown arrival null. Without the column, the upsert would inherit it from a newer target row.
        target.upsert(
            conform_to_schema(
                moved, StructType.fromJson(target._manifest_for(moved).schema)
            ),
            check_key=False,
        )
        self._publish(
            manifest,
            [self._write(replace(manifest, layers=()), key_lookup.attach(df, staying))],
        )

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _read_files(self, schema: StructType, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _data_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _manifest(self) -> Manifest:
        name = self._folder.last_name("_manifests/*.json")
        manifest = (
            Manifest(**json.loads(self._folder.read_text(f"_manifests/{name}")))
            if name
            else Manifest()
        )
        if manifest.schema is None:
            return replace(manifest, key=self._declared_key, found_by=self._found_by)
        if self._declared_key not in ((), tuple(manifest.key)):
            raise ValueError(
                f"The key of {self.path} is {manifest.key}, not {list(self._declared_key)}."
            )
        return replace(manifest, layers=[Layer(*layer) for layer in manifest.layers])

    def _stored_manifest(self) -> Manifest:
        manifest = self._manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return manifest

    def _manifest_for(self, df: DataFrame) -> Manifest:
        manifest = self._manifest()
        if manifest.schema is None:
            return replace(manifest, schema=df.schema.jsonValue())
        return _evolve_schema(
            manifest,
            StructType([column for column in df.schema if column.name == ARRIVAL]),
        )

    def _keyed(self, manifest: Manifest) -> Manifest:
        if not manifest.key:
            raise ValueError(f"{self.path} has no key; append to it or overwrite it.")
        return manifest

    def _scan(self, manifest: Manifest, layers: Sequence[Layer]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if not layers:
            return conform_to_schema(
                self.spark.range(0).limit(0).drop("id"), schema.toNullable()
            )
        paths = [self._data_path(layer.folder) for layer in layers]
        if not layers[0].buckets:
            return self._read_files(schema, paths)
        base_df = read_bucketed(
            self.spark, paths[0], schema, manifest.bucket_key, layers[0].buckets
        )
        return (
            base_df.union(self._read_files(schema, paths[1:])) if paths[1:] else base_df
        )

    def _lookup(self, manifest: Manifest, keys: DataFrame) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        key = list(manifest.bucket_key)
        keys = keys.select(*(F.col(name).cast(schema[name].dataType) for name in key))
        bucket_counts = sorted(
            {layer.buckets for layer in manifest.layers if layer.buckets > 1}
        )
        bucket_ids = (
            keys.agg(
                *(F.collect_set(bucket_id_from_key(key, n)) for n in bucket_counts)
            ).first()
            if bucket_counts
            else ()
        )

        def scan_layer(layer: Layer) -> DataFrame:
            df = self._read_files(schema, [self._data_path(layer.folder)])
            return (
                df.filter(
                    bucket_id_from_file_name().isin(
                        bucket_ids[bucket_counts.index(layer.buckets)]
                    )
                )
                if layer.buckets > 1
                else df
            )

        def scan(layers: Sequence[Layer]) -> DataFrame:
            return prefilter_by_keys(
                reduce(
                    DataFrame.union, map(scan_layer, layers), self._scan(manifest, [])
                ),
                keys,
                key,
            )

        return (
            _merge_on_read(manifest, manifest.layers, scan)
            .join(keys.distinct(), key, "left_semi")
            .select(*schema.names)
        )

    def _rows(self, manifest: Manifest, layers: Sequence[Layer]) -> DataFrame:
        return _merge_on_read(manifest, layers, partial(self._scan, manifest))

    def _write(
        self,
        manifest: Manifest,
        df: DataFrame,
        check_key: bool = False,
        replaces_rows: bool = False,
        buckets: int | None = None,
    ) -> Layer:
        """Write `df` as a new layer. By default, it is bucketed only if it is the first layer in `manifest`."""
        if buckets is None:
            buckets = (
                estimate_bucket_count(df)
                if manifest.bucket_key and not manifest.layers
                else 0
            )
        if df.schema.jsonValue() != manifest.schema:
            df = conform_to_schema(
                df, StructType.fromJson(manifest.schema).toNullable()
            )
        folder = uuid.uuid4().hex
        if buckets:
            write_bucketed(df, self._data_path(folder), manifest.bucket_key, buckets)
        else:
            self._write_files(df, self._data_path(folder))
        layer = Layer(
            folder, self._folder.size_of(f"data/{folder}"), replaces_rows, buckets
        )
        if check_key and manifest.key:
            validate_primary_key(self._scan(manifest, [layer]), manifest.key)
        return layer

    def _folded(
        self, manifest: Manifest, layers: Sequence[Layer], start: int
    ) -> list[Layer]:
        """Compact `layers[start:]` into one layer and return the updated layer list."""
        to_compact = layers[start:]
        buckets = (
            compute_bucket_count(self.spark, sum(layer.size for layer in to_compact))
            if manifest.bucket_key
            else 0
        )
        df = self._rows(manifest, to_compact)
        replaces_rows = any(layer.replaces_rows for layer in to_compact)
        return [
            *layers[:start],
            self._write(manifest, df, replaces_rows=replaces_rows, buckets=buckets),
        ]

    def _settled(self, manifest: Manifest, layers: list[Layer]) -> list[Layer]:
        """Run any compaction triggered by the newest layer and return the resulting layers."""
        if manifest.bucket_key and len(layers) > 1:
            # `append` and `bulk_upsert` defer bucketing until an upsert needs it.
            if layers[-1].replaces_rows and not layers[0].buckets:
                return self._folded(manifest, layers, 0)
            if layers[-1].size > bucket_bytes(self.spark) and not layers[-1].buckets:
                return self._folded(
                    manifest, layers, _find_compaction_start(layers, len(layers) - 1)
                )
        if len(layers) > MAX_LAYERS:
            return self._folded(
                manifest, layers, _find_compaction_start(layers, len(layers) - 2)
            )
        return layers

    def _publish(
        self, manifest: Manifest, layers: list[Layer], batch: Batch | None = None
    ) -> None:
        layers = self._settled(manifest, layers)
        batches = (
            {**manifest.batches, batch.writer: batch.number}
            if batch
            else manifest.batches
        )
        new_manifest = replace(
            manifest, version=manifest.version + 1, layers=layers, batches=batches
        )
        try:
            self._folder.publish_text(
                f"_manifests/{new_manifest.version:010d}.json",
                json.dumps(asdict(new_manifest)),
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another writer; repeat the load."
            ) from exc


def _merge_on_read(
    manifest: Manifest,
    layers: Sequence[Layer],
    scan: Callable[[Sequence[Layer]], DataFrame],
) -> DataFrame:
    """Merge layers into the latest row per key. Only deltas are deduplicated; the base is just anti-joined."""
    delta_start = next(
        (i for i, layer in enumerate(layers) if i and layer.replaces_rows), None
    )
    if delta_start is None:
        return scan(layers)
    order_cols = [ARRIVAL, "_layer"] if manifest.has_arrivals else ["_layer"]
    base_df = scan(layers[:delta_start]).withColumn("_layer", F.lit(0))
    deltas = [
        scan([layers[i]]).withColumn("_layer", F.lit(i))
        for i in range(delta_start, len(layers))
    ]
    delta_df = reduce(DataFrame.union, deltas)

    def drop_superseded(df: DataFrame, other_df: DataFrame) -> DataFrame:
        other_key = (F.col(name).alias(f"_rival_{name}") for name in manifest.key)
        other_df = other_df.select(*other_key, F.struct(*order_cols).alias("_turn"))
        same_key = [F.col(name) == F.col(f"_rival_{name}") for name in manifest.key]
        is_newer = (
            [F.col("_turn") > F.struct(*order_cols)] if manifest.has_arrivals else []
        )
        return df.join(other_df, same_key + is_newer, "left_anti")

    latest_df = (
        last_per_key(delta_df, manifest.key, order_cols)
        if len(deltas) > 1
        else delta_df
    )
    if manifest.has_arrivals:
        latest_df = drop_superseded(
            latest_df, base_df.filter(F.col(ARRIVAL).isNotNull())
        )
    return latest_df.unionByName(drop_superseded(base_df, delta_df)).drop("_layer")


def _evolve_schema(manifest: Manifest, columns: StructType) -> Manifest:
    current_schema = StructType.fromJson(manifest.schema)
    new_columns = [
        column
        for column in columns.toNullable()
        if column.name not in current_schema.names
    ]
    return replace(
        manifest, schema=StructType([*current_schema, *new_columns]).jsonValue()
    )


def _find_compaction_start(layers: Sequence[Layer], start: int) -> int:
    """Return the index of the first layer to compact.

    An older layer is included once the newer ones total half its size, so large layers are rarely rewritten.
    """
    while start and layers[start - 1].size <= 2 * sum(
        layer.size for layer in layers[start:]
    ):
        start -= 1
    return start


def validate_load_method(method: str) -> None:
    if method not in LOAD_METHODS:
        raise UnknownMethodError(
            f"Unknown load method {method!r}; use one of {', '.join(LOAD_METHODS)}."
        )


def validate_primary_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise InvalidKeyError if a key is duplicated or any key column is null."""
    is_invalid = reduce(
        lambda acc, name: acc | F.col(name).isNull(), key, F.col("_rows") > 1
    )
    example = (
        df.groupBy(*key)
        .agg(F.count("*").alias("_rows"))
        .filter(is_invalid)
        .drop("_rows")
        .first()
    )
    if example is not None:
        raise InvalidKeyError(
            f"The batch has a null or repeated key, such as {example.asDict()}."
        )
