"""Builders for synthetic test rows. Each builder provides defaults for the fields a test does not set."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobatlas.operators.lookup import BROADCAST_SETTING
from jobatlas.sources.datasets import SCHEMAS, dataset_path

START = datetime(2025, 1, 1)

GAZETTEER = [
    {"query": query, "address": address}
    for query, address in {
        "alby": "Alby, Norland",
        "alby (alb)": "Alby, Norland",
        "alby, norland": "Alby, Norland",
        "brix": "Dock, Brix City, Shire, Sudland",
        "brix, sudland": "Dock, Brix City, Shire, Sudland",
        "cötton": "\tCötton ,  Norland ",
        "norland": "Norland",
        "nowhere": None,
        "remote": "Remote, Sudland",
        "na": "Na, Sudland",
        "none": "None, Sudland",
    }.items()
]


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_posting(**fields) -> dict:
    return {
        "id": "A1",
        "role": "Data Engineer",
        "company_name": "Acme",
        "company_num_employees": "60",
        "employment_type": "Full Time",
        "location": "Alby",
        "remote": False,
        "logo": None,
        "url": "https://jobs.example/A1",
        "text": "Build things.",
        "date_posted": "2025-01-01T00:00:00Z",
        "keywords": ["SQL"],
        "source": "Board",
        **fields,
    }


def make_delivery(delivery_id: int, **fields) -> dict:
    metadata = {
        "delivery_id": delivery_id,
        "fetch_id": delivery_id,
        "fetched_at": hours_after_start(delivery_id),
        "page": 1,
    }
    return {**metadata, **make_posting(**fields)}


def make_response(page_id: int, results: Iterable = (), **fields) -> dict:
    body = json.dumps({"next": fields.pop("next", None), "results": list(results)})
    metadata = {
        "page_id": page_id,
        "crawl_id": 1,
        "fetched_at": hours_after_start(page_id),
        "page": 1,
    }
    return {**metadata, "status_code": 200, "body": body, **fields}


def job(job_id: str, **fields) -> dict:
    return {
        "job_id": job_id,
        "job_title": "data engineer",
        "company_name": "acme",
        "company_num_employees": "60",
        "employment_type": "full time",
        "job_location": "alby",
        "remote": "false",
        "logo": "none",
        "url": f"https://jobs.example/{job_id}",
        "job_description": f"about {job_id}",
        "date_posted": datetime(2024, 1, 1),
        "keywords": "['sql']",
        "source": "board",
        "city_geopy": "alby",
        "country_geopy": "norland",
        **fields,
    }


def city(
    rank: int, name: str | None = "alby", country: str | None = "norland", **fields
) -> dict:
    population_fields = {
        "population": 1000,
        "pop2024": 1000,
        "pop2023": 800,
        "growthrate": 0.25,
    }
    name_fields = {
        "city": name,
        "country": country,
        "city_geopy": name,
        "country_geopy": country,
    }
    return {
        "rank": rank,
        "type": "w",
        "location": f"{name}, {country}",
        **population_fields,
        **name_fields,
        **fields,
    }


def make_run_event(run_id: int, status: str, minutes: float, **fields) -> dict:
    return {
        "etl_name": "load",
        "run_id": run_id,
        "status": status,
        "logged_at": hours_after_start(minutes / 60),
        **fields,
    }


def make_large_input_session(spark: SparkSession) -> SparkSession:
    """Create a session that simulates large inputs by disabling broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named table in `data_dir` and return the directory path."""
    for name, rows in tables.items():
        table_dir = Path(dataset_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores file names with a leading dot, so a running stream never reads a partially written file.
        pq.write_table(_to_arrow_table(SCHEMAS[name], rows), table_dir / ".landing")
        (table_dir / ".landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
