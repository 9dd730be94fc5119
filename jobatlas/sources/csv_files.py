"""Read and write CSV files with a header, using options that round-trip values losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from jobatlas.sources.folders import Folder

# Quotes are escaped by doubling and whitespace is preserved. Null is an empty field and the empty string is "".
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An explicit line separator makes the reader preserve carriage returns inside values.
_EXPORT_OPTIONS = {
    **CSV_DIALECT,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so limit the size of each file.
ROWS_PER_FILE = 500_000

# Marker file that distinguishes an export from an unrelated directory. CSV readers skip names that start with '_'.
_EXPORT_MARKER = "_EXPORT"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files."""
    df.write.options(**_EXPORT_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` from CSV files, matching header names regardless of case and order.

    A malformed record fails the read.
    """
    header = [
        name.lower() for name in spark.read.options(**CSV_DIALECT).csv(path).columns
    ]
    if missing := [name for name in schema.names if name not in header]:
        raise ValueError(f"The header of {path} lacks {', '.join(missing)}.")
    file_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in header
        ]
    )
    return (
        _strict_reader(spark, file_schema)
        .options(**CSV_DIALECT)
        .csv(path)
        .select(*schema.names)
    )


def _strict_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    # Spark reads any field equal to `nullValue` as null. With a sentinel that never occurs in the data,
    # only unquoted empty fields become null, and "" stays an empty string.
    reader = spark.read.schema(schema).option("nullValue", uuid.uuid4().hex)
    return reader.options(multiLine=True, mode="FAILFAST", enforceSchema=False)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Export `df` as a directory of CSV files, replacing any previous export, and return the data read back.

    Files are staged in a sibling directory, so a failed write leaves the previous export intact. Nothing is deleted:
    the previous export is archived under `<path>.earlier`. A non-empty directory that is not an export is rejected.
    """
    spark = df.sparkSession
    export_dir = Folder(spark, path)
    if export_dir.names() and _EXPORT_MARKER not in export_dir.names():
        raise FileExistsError(f"{export_dir.path} exists and is not an export.")
    staging_dir = Folder(spark, f"{export_dir.path}.draft-{uuid.uuid4().hex}")
    write_csv(df, staging_dir.path)
    staging_dir.publish_text(_EXPORT_MARKER, df.schema.json())
    if export_dir.exists():
        export_dir.move_to(f"{export_dir.path}.earlier/{uuid.uuid4().hex}")
    staging_dir.move_to(export_dir.path)
    return (
        _strict_reader(spark, df.schema).options(**_EXPORT_OPTIONS).csv(export_dir.path)
    )
