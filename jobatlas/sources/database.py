"""Parallel JDBC reads and writes for keyed tables in a relational database.

Spark's JDBC writer cannot upsert, and a failure leaves a partial write. Executors therefore append to
a staging table, which the database applies to the target in a single transaction. The statements are
standard SQL supported by Apache Derby and PostgreSQL 15 or later. Externally created tables are loaded
and read as is, including those whose identifiers the database has folded to upper case.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from jobatlas.session import runs_on_one_machine
from jobatlas.settings import SettingsError
from jobatlas.sources.folders import materialize, scratch_scope
from jobatlas.sources.tables import (
    KeyConflictError,
    validate_load_method,
    validate_primary_key,
)

# Config prefixes for the target database and the replication source database.
SETTINGS_PREFIX = "spark.jobatlas.jdbc."
SOURCE_SETTINGS_PREFIX = "spark.jobatlas.sourceJdbc."

# Derby ignores trailing spaces when comparing strings, so 'a' and 'a ' would be the same key. When `load`
# creates a Derby table with a string key column, it therefore adds this hash of the key to the primary key.
KEY_HASH = "_key_hash"

# JDBC type codes of the columns that support range-partitioned reads.
_INTEGER_TYPES = {-5, 4, 5}
_TEXT_TYPES = {1, 12}
# JDBC type codes of the columns declared with a precision and scale.
_DECIMAL_TYPES = {2, 3}
_UNLIMITED_SIZE = 2**31 - 1

_COLUMN_TYPES = {
    "boolean": "BOOLEAN",
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


class _StoredType(NamedTuple):
    """A column type as reported by the JDBC metadata."""

    code: int
    name: str
    size: int
    scale: int

    @property
    def limits_length(self) -> bool:
        return self.code in _TEXT_TYPES and 0 < self.size < _UNLIMITED_SIZE

    def __str__(self) -> str:
        if self.code in _DECIMAL_TYPES and self.size:
            return f"{self.name}({self.size}, {self.scale})"
        return f"{self.name}({self.size})" if self.limits_length else self.name


@dataclass(frozen=True)
class Database:
    """A JDBC database, accessed by at most `connections` concurrent tasks."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, prefix: str = SETTINGS_PREFIX
    ) -> Database | None:
        """Return the database configured by the `url` setting under `prefix`, or None if it is unset.

        `user`, `password` and all other settings under the prefix except `connections` become JDBC properties.
        """
        settings = {
            name.removeprefix(prefix): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(prefix)
        }
        url = settings.pop("url", None)
        connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url, settings, connections) if url else None

    @classmethod
    def required(cls, spark: SparkSession, prefix: str = SETTINGS_PREFIX) -> Database:
        """Like `from_settings`, but raise `SettingsError` if no database is configured."""
        if database := cls.from_settings(spark, prefix):
            return database
        raise SettingsError(f"Set {prefix}url to the database's JDBC URL.")

    def exists(self, table: str) -> bool:
        return self._stored_name(table) is not None

    def columns(self, table: str) -> list[str]:
        """Return the table's column names, normalized as in `read`."""
        name = self._required_name(table)
        return _normalize_column_names(
            self._column_types(name), is_folded=name != table
        )

    def key(self, table: str) -> list[str]:
        """Return the table's primary key columns, if any, normalized as in `read`."""
        name = self._required_name(table)
        return _normalize_column_names(self._primary_key(name), is_folded=name != table)

    def create(self, table: str, schema: StructType, key: Sequence[str] = ()) -> None:
        """Create an empty table with exactly the given schema and primary key."""
        self._create(table, self._columns(schema, key), key)

    def create_like(self, table: str, source: Database) -> None:
        """Create an empty table with the same columns, types and primary key as in `source`, unless it exists.

        Types are copied as declared between databases of the same dialect; otherwise the closest types are used.
        """
        if self.exists(table):
            return
        if self._make == source._make:
            name = source._required_name(table)
            columns_ddl = ", ".join(
                f"{_quote_identifier(column)} {col_type}"
                for column, col_type in source._column_types(name).items()
            )
            self._create(name, columns_ddl, source._primary_key(name))
        else:
            self.create(table, source.read(table).schema, source.key(table))

    def drop(self, table: str) -> None:
        if name := self._stored_name(table):
            self.execute(f"DROP TABLE {_quote_identifier(name)}")

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.execute(sql)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def load(
        self, df: DataFrame, table: str, key: Sequence[str] = (), method: str = "upsert"
    ) -> None:
        """Load `df` with `Table.load` semantics, creating the table if needed. Only 'overwrite' works without a key."""
        validate_load_method(method)
        if not key and method != "overwrite":
            raise ValueError(f"To {method} into {table}, name its key.")
        name = self._stored_name(table)
        target_types = self._column_types(name) if name else {}
        needs_hash = self._is_derby and any(
            df.schema[key_col].dataType == StringType() for key_col in key
        )
        hash_cols = (
            {KEY_HASH: F.xxhash64(*key or df.columns)}
            if (KEY_HASH in target_types if name else needs_hash)
            else {}
        )
        renames = {
            column: column.upper()
            for column in df.columns - target_types.keys()
            if column.upper() in target_types
        }
        df, key = df.withColumns(hash_cols).withColumnsRenamed(renames), [
            renames.get(key_col, key_col) for key_col in key
        ]
        with scratch_scope():
            with_row_ids = materialize(
                df.withColumn("_row", F.monotonically_increasing_id())
            )
            if key:
                validate_primary_key(with_row_ids, key)
            _validate_text_lengths(
                with_row_ids,
                {
                    column: col_type.size
                    for column, col_type in target_types.items()
                    if col_type.limits_length
                },
            )
            if name is None:
                self.create(table, df.schema, [*hash_cols, *key])
            varchar_cols = [
                column
                for column, col_type in target_types.items()
                if col_type.code in _TEXT_TYPES
            ]
            with self._staged(with_row_ids, key, varchar_cols) as staging:
                self._move(
                    staging,
                    _quote_identifier(name or table),
                    df.schema,
                    [*hash_cols, *key],
                    method,
                )

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table in parallel, split into roughly equal ranges of the integer or string column `split_by`.

        The default is the first primary key column if eligible, otherwise the first eligible column, if any.
        If the database has folded the table name to upper case, column names are returned in lower case.
        """
        name = self._required_name(table)
        type_codes = {
            column: col_type.code
            for column, col_type in self._column_types(name).items()
        }
        candidate_cols = (*self._primary_key(name)[:1], *type_codes)
        eligible_cols = (
            column
            for column in candidate_cols
            if type_codes[column] in _INTEGER_TYPES | _TEXT_TYPES
        )
        partition_col = split_by or next(eligible_cols, None)
        predicates = (
            self._ranges(name, partition_col, type_codes[partition_col] in _TEXT_TYPES)
            if partition_col
            else ["1 = 1"]
        )
        options = {
            **self.properties,
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
        }
        df = self.spark.read.jdbc(
            self.url, _quote_identifier(name), predicates=predicates, properties=options
        ).drop(KEY_HASH)
        return df.toDF(*_normalize_column_names(df.columns, is_folded=name != table))

    @property
    def _make(self) -> str:
        return self.url.split(":")[1]

    @property
    def _is_derby(self) -> bool:
        return self._make == "derby"

    def _create(self, name: str, columns_ddl: str, key: Sequence[str] = ()) -> None:
        constraint = f", PRIMARY KEY ({_format_column_list(key)})" if key else ""
        self.execute(
            f"CREATE TABLE {_quote_identifier(name)} ({columns_ddl}{constraint})"
        )

    def _required_name(self, table: str) -> str:
        if name := self._stored_name(table):
            return name
        raise FileNotFoundError(f"The database has no table {table}.")

    def _stored_name(self, table: str) -> str | None:
        return next(
            (name for name in (table, table.upper()) if self._column_types(name)), None
        )

    def _column_types(self, name: str) -> dict[str, _StoredType]:
        with self._connect() as connection:
            # JDBC treats the name as a LIKE pattern in which '_' is a wildcard, so filter for an exact match.
            with closing(
                connection.getMetaData().getColumns(
                    None, connection.getSchema(), name, None
                )
            ) as result_set:
                table_columns = (
                    result_set
                    for _ in iter(result_set.next, False)
                    if result_set.getString("TABLE_NAME") == name
                )
                return {
                    column.getString("COLUMN_NAME"): _StoredType(
                        column.getInt("DATA_TYPE"),
                        column.getString("TYPE_NAME"),
                        column.getInt("COLUMN_SIZE"),
                        column.getInt("DECIMAL_DIGITS"),
                    )
                    for column in table_columns
                }

    def _primary_key(self, name: str) -> list[str]:
        with self._connect() as connection:
            with closing(
                connection.getMetaData().getPrimaryKeys(
                    None, connection.getSchema(), name
                )
            ) as result_set:
                key_parts = [
                    (result_set.getInt("KEY_SEQ"), result_set.getString("COLUMN_NAME"))
                    for _ in iter(result_set.next, False)
                ]
        return [column for _, column in sorted(key_parts)]

    def _ranges(self, table: str, column: str, is_text: bool) -> list[str]:
        """Build range predicates that cover each row exactly once, querying each boundary from the previous one."""
        table = _quote_identifier(table)
        column = _quote_identifier(column)
        rows_per_partition = (
            self._number(f"SELECT count(*) FROM {table}") // self.connections
        )
        predicates = []
        remaining_filter = f"{column} IS NOT NULL"
        while len(predicates) < self.connections - 1:
            ordered_query = f"SELECT {column} FROM {table} WHERE {remaining_filter} ORDER BY {column}"
            boundary = self._value(
                f"{ordered_query} OFFSET {rows_per_partition} ROWS FETCH FIRST 1 ROW ONLY"
            )
            if boundary is None:
                break
            literal = (
                "'" + boundary.replace("'", "''") + "'" if is_text else int(boundary)
            )
            predicates.append(f"{remaining_filter} AND {column} < {literal}")
            remaining_filter = f"{column} >= {literal}"
        return [*predicates, f"{remaining_filter} OR {column} IS NULL"]

    @contextmanager
    def _passing_table(self, columns_ddl: str) -> Iterator[str]:
        name = f"staging_{uuid.uuid4().hex}"
        self._create(name, columns_ddl)
        try:
            yield name
        finally:
            self.drop(name)

    @contextmanager
    def _staged(
        self, df: DataFrame, key: Sequence[str], varchar_cols: Sequence[str]
    ) -> Iterator[str]:
        """Yield the quoted name of a staging table holding `df`, deduplicated by `_row` and dropped on exit."""
        staging_ddl = self._columns(df.schema, key)
        narrowed_ddl = self._columns(df.schema, [*key, *varchar_cols])
        with self._passing_table(f'{staging_ddl}, "_attempt" BIGINT') as name:
            staging = _quote_identifier(name)
            self._append(df, name)
            # If an executor is lost just after a task commits, the retried task stages duplicate rows.
            if self._number(f"SELECT count(*) FROM {staging}") > df.count():
                self.execute(
                    f'CREATE INDEX "{name}_rows" ON {staging} ("_row", "_attempt")',
                    f'DELETE FROM {staging} WHERE "_attempt" > '
                    f'(SELECT min("_attempt") FROM {staging} copies WHERE copies."_row" = {staging}."_row")',
                )
            if staging_ddl == narrowed_ddl:
                yield staging
                return
            # Spark cannot write nulls to a Derby VARCHAR column, so convert CLOB to VARCHAR in the database.
            with self._passing_table(narrowed_ddl) as narrowed_table:
                self.execute(
                    f"INSERT INTO {_quote_identifier(narrowed_table)} SELECT {_format_column_list(df.columns)} FROM {staging}"
                )
                yield _quote_identifier(narrowed_table)

    def _move(
        self,
        source: str,
        target: str,
        schema: StructType,
        key: Sequence[str],
        method: str,
    ) -> None:
        """Apply the staged rows to the target table in a single transaction."""
        insert_sql = f"INSERT INTO {target} ({_format_column_list(schema.names)}) SELECT {_format_column_list(schema.names)} FROM {source}"
        join_condition = _key_match_condition(schema, key)
        if method == "upsert":
            # Derby cannot compare CLOBs, so unchanged rows are rewritten there.
            self.execute(
                build_merge_statement(
                    target, source, schema, key, skip_equal=not self._is_derby
                )
            )
        elif method == "overwrite":
            self.execute(f"DELETE FROM {target}", insert_sql)
        elif num_conflicts := self._number(
            f"SELECT count(*) FROM {source} staged JOIN {target} stored ON {join_condition}"
        ):
            raise KeyConflictError(target, num_conflicts)
        else:
            self.execute(insert_sql)

    def _number(self, query: str) -> int:
        return int(self._value(query))

    def _value(self, query: str) -> str | None:
        """Return the first column of the query's first row as a string, or None if there are no rows."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(query)
            return result_set.getString(1) if result_set.next() else None

    def _append(self, df: DataFrame, table: str) -> None:
        # Give each write of a row its own attempt ID. Spark's random functions would repeat their values
        # on a task retry, and an identity column makes the writers contend for one counter.
        with_attempt_ids = df.withColumn(
            "_attempt", F.expr("xxhash64(reflect('java.util.UUID', 'randomUUID'))")
        )
        with_attempt_ids.write.format("jdbc").options(
            **self._options(table), batchsize=10_000
        ).mode("append").save()

    def _columns(self, schema: StructType, varchar_cols: Sequence[str]) -> str:
        return ", ".join(
            f"{_quote_identifier(column.name)} {self._type(column, varchar_cols)}"
            for column in schema
        )

    def _options(self, table: str) -> dict[str, str | int]:
        return {
            **self.properties,
            "url": self.url,
            "dbtable": _quote_identifier(table),
            "numPartitions": self.connections,
        }

    def _type(self, column: StructField, varchar_cols: Sequence[str]) -> str:
        if isinstance(column.dataType, DecimalType):
            return column.dataType.simpleString()
        if column.dataType != StringType():
            return _COLUMN_TYPES[column.dataType.simpleString()]
        if not self._is_derby:
            return "TEXT"
        # Derby cannot index a CLOB or merge it into a VARCHAR.
        return "VARCHAR(32672)" if column.name in varchar_cols else "CLOB"

    def _connect(self, url_suffix: str = "") -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(
            java.sql.DriverManager.getConnection(self.url + url_suffix, properties)
        )


@contextmanager
def embedded_database(
    spark: SparkSession, prefix: str = SETTINGS_PREFIX
) -> Iterator[Database]:
    """Yield a new in-memory Derby database for local experimentation. It does not open a port.

    It is only visible to the driver JVM, so on a cluster this raises an error asking for the `url` setting
    under `prefix`. The database is dropped on exit.
    """
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            f"Executors cannot share an embedded database; set {prefix}url."
        )
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", os.devnull
    )
    database = Database(spark, f"jdbc:derby:memory:jobatlas_{uuid.uuid4().hex}")
    try:
        with database._connect(";create=true"):
            yield database
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            database._connect(";drop=true")


def open_database(
    spark: SparkSession, prefix: str = SETTINGS_PREFIX
) -> AbstractContextManager[Database]:
    """Return a context manager for the configured database, falling back to a temporary embedded one."""
    configured = Database.from_settings(spark, prefix)
    return nullcontext(configured) if configured else embedded_database(spark, prefix)


def _normalize_column_names(columns: Iterable[str], is_folded: bool) -> list[str]:
    return [
        column.lower() if is_folded else column
        for column in columns
        if column != KEY_HASH
    ]


def _validate_text_lengths(df: DataFrame, max_lengths: Mapping[str, int]) -> None:
    """Reject strings that exceed their column's length, since the database would silently truncate trailing spaces."""
    overflows = [
        F.when(F.max(F.char_length(name)) > max_lengths[name], name)
        for name in df.columns
        if name in max_lengths
    ]
    if overflows and (
        oversized_cols := df.agg(F.concat_ws(", ", *overflows)).first()[0]
    ):
        raise ValueError(f"The batch has texts that are too long for {oversized_cols}.")


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _format_column_list(names: Sequence[str], prefix: str = "") -> str:
    return ", ".join(prefix + _quote_identifier(name) for name in names)


def _key_match_condition(schema: StructType, key: Sequence[str]) -> str:
    """Build the join condition, also comparing lengths so that keys differing only in trailing spaces never match."""
    string_keys = [name for name in key if schema[name].dataType == StringType()]
    length_checks = (
        f"length(stored.{name}) = length(staged.{name})"
        for name in map(_quote_identifier, string_keys)
    )
    return " AND ".join(
        [
            *(f"stored.{name} = staged.{name}" for name in map(_quote_identifier, key)),
            *length_checks,
        ]
    )


def build_merge_statement(
    target: str,
    source: str,
    schema: StructType,
    key: Sequence[str],
    skip_equal: bool = True,
) -> str:
    value_cols = [name for name in schema.names if name not in key]
    assignments = ", ".join(
        f"{name} = staged.{name}" for name in map(_quote_identifier, value_cols)
    )
    change_condition = f"AND ({_format_column_list(value_cols, 'stored.')}) IS DISTINCT FROM ({_format_column_list(value_cols, 'staged.')})"
    update_clause = (
        f"WHEN MATCHED {change_condition if skip_equal else ''} THEN UPDATE SET {assignments}"
        if assignments
        else ""
    )
    insert_clause = f"WHEN NOT MATCHED THEN INSERT ({_format_column_list(schema.names)}) VALUES ({_format_column_list(schema.names, 'staged.')})"
    return f"MERGE INTO {target} AS stored USING {source} AS staged ON {_key_match_condition(schema, key)} {update_clause} {insert_clause}"
