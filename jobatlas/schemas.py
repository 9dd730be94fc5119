"""Explicit schemas and keys. The library never infers a schema from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
# Timestamps are stored as UTC without a time zone, so results do not depend on the session time zone.
UTC_TIME = TimestampNTZType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


# A posting as returned by the job API.
POSTING = _struct(
    id=TEXT,
    role=TEXT,
    company_name=TEXT,
    company_num_employees=TEXT,
    employment_type=TEXT,
    location=TEXT,
    remote=BooleanType(),
    logo=TEXT,
    url=TEXT,
    text=TEXT,
    date_posted=TEXT,
    keywords=ArrayType(TEXT),
    source=TEXT,
)

# The raw table stores every field as a string.
RAW_POSTING = _struct(**dict.fromkeys(POSTING.names, TEXT))

# One row for each time the API delivered a posting.
DELIVERY = _concat_schemas(
    _struct(delivery_id=BIGINT, fetch_id=BIGINT, fetched_at=UTC_TIME, page=INT), POSTING
)

# A complete API response; `body` is the raw JSON.
RESPONSE = _struct(
    page_id=BIGINT,
    crawl_id=BIGINT,
    fetched_at=UTC_TIME,
    page=INT,
    status_code=INT,
    body=TEXT,
)

# A cleaned and geocoded posting.
JOB = _struct(
    job_id=TEXT,
    job_title=TEXT,
    company_name=TEXT,
    company_num_employees=TEXT,
    employment_type=TEXT,
    job_location=TEXT,
    remote=TEXT,
    logo=TEXT,
    url=TEXT,
    job_description=TEXT,
    date_posted=UTC_TIME,
    keywords=TEXT,
    source=TEXT,
    city_geopy=TEXT,
    country_geopy=TEXT,
)

# A city as downloaded, in the column order of the CSV lists.
LISTED_CITY = _struct(
    population=INT,
    pop2024=INT,
    pop2023=INT,
    city=TEXT,
    country=TEXT,
    growthrate=DoubleType(),
    type=TEXT,
    rank=BIGINT,
)

# A listed city with the normalized city and country used as the join key to postings.
CITY = _concat_schemas(
    LISTED_CITY, _struct(location=TEXT, city_geopy=TEXT, country_geopy=TEXT)
)

CSV_LINE = _struct(line_id=BIGINT, file_name=TEXT, line_no=INT, line=TEXT)
GAZETTEER_ENTRY = _struct(query=TEXT, address=TEXT)
SAVED_SEARCH = _struct(search_id=BIGINT, search_query=TEXT, location=TEXT)
RUN_EVENT = _struct(
    etl_name=TEXT,
    run_id=BIGINT,
    logged_at=UTC_TIME,
    status=TEXT,
    config=TEXT,
    logs=TEXT,
)
RUN_VERDICT = _struct(
    etl_name=TEXT, run_id=BIGINT, started_at=UTC_TIME, alert=TEXT, ended_at=UTC_TIME
)

JOB_KEY = ("job_id", "job_title")
CITY_KEY = ("rank",)
RUN_KEY = ("etl_name", "run_id")
RUN_EVENT_KEY = (*RUN_KEY, "logged_at", "status")
PLACE = ("city", "country")

# Keys that identify one delivery of a posting. Deliveries are ordered by `fetched_at`, with these as tiebreakers.
DELIVERY_KEY = ("delivery_id",)
PAGE_POSTING_KEY = ("page_id", "position")
DELIVERY_ORDER = ("fetched_at", *DELIVERY_KEY)
