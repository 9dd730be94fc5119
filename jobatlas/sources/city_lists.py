"""Line-by-line parsing and validation of downloaded city CSV files."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from jobatlas.schemas import LISTED_CITY, TEXT
from jobatlas.sources.csv_files import CSV_DIALECT

HEADER = "population,pop2024,pop2023,city,country,growthRate,type,rank"

# Spark's CSV parser tolerates stray quotes and padded numbers, so both are validated separately.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_ANY_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FULL_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(LISTED_CITY) - 1}}}\z"
)
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"

_RAW_RECORD_SCHEMA = ", ".join(f"`{name}` string" for name in LISTED_CITY.names)


def parse_city_lines(lines: DataFrame) -> DataFrame:
    """Add the eight typed fields to each line, plus a rejection `reason` that is null for valid lines.

    Empty lines and header lines are dropped wherever they appear.
    """
    line = F.col("line")
    records = lines.filter(~line.isin("", HEADER)).withColumn(
        "record", F.from_csv(line, _RAW_RECORD_SCHEMA, CSV_DIALECT)
    )
    numeric_fields = [field for field in LISTED_CITY if field.dataType != TEXT]
    has_valid_numbers = reduce(
        and_,
        (
            _text(field).isNull() | _cast_field(field).isNotNull()
            for field in numeric_fields
        ),
    )
    reason = (
        F.when(
            ~line.rlike(_FULL_RECORD_PATTERN),
            F.when(line.rlike(_ANY_RECORD_PATTERN), "field_count").otherwise(
                "stray_quote"
            ),
        )
        .when(~has_valid_numbers, "unreadable_number")
        .when(_text(LISTED_CITY["rank"]).isNull(), "missing_rank")
    )
    typed_cols = (_cast_field(field).alias(field.name) for field in LISTED_CITY)
    return records.select(*lines.columns, *typed_cols, reason.alias("reason"))


def _text(field: StructField) -> Column:
    return F.col(f"record.{field.name}")


def _cast_field(field: StructField) -> Column:
    text = _text(field)
    if field.dataType == TEXT:
        return text
    return F.when(
        text.rlike(
            _DECIMAL_PATTERN if field.dataType == DoubleType() else _INTEGER_PATTERN
        ),
        text.try_cast(field.dataType),
    )
