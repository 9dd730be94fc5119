"""Read landed responses from the paginated job API and extract their postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from jobatlas.functions.json_text import (
    blank_string_values,
    parse_json_strict,
    json_value_type,
)
from jobatlas.schemas import POSTING, RESPONSE, TEXT
from jobatlas.sources.datasets import STREAM_OPTIONS

HTTP_OK = 200

# The envelope common to all API responses, with each result left as raw JSON text.
_RAW_PAGE_SCHEMA = StructType().add("next", TEXT).add("results", ArrayType(TEXT))
_POSTING_PAGE_SCHEMA = StructType().add("results", ArrayType(POSTING))
_TEXT_FIELDS = [field.name for field in POSTING if field.dataType == TEXT]


def read_responses(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read all landed responses under `path` from JSON Lines or Parquet. Fails fast on a corrupt file."""
    return (
        spark.read.schema(RESPONSE)
        .option("mode", "FAILFAST")
        .format(file_format)
        .load(path)
    )


def stream_responses(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read the responses landing under `path` as a streaming DataFrame."""
    reader = spark.readStream.schema(RESPONSE).options(
        mode="FAILFAST", **STREAM_OPTIONS
    )
    return reader.format(file_format).load(path)


def parse_successful_response() -> Column:
    """Parse an HTTP 200 body into (next, results), leaving results as raw JSON. Valid if `results` is not null."""
    return F.when(
        F.col("status_code") == HTTP_OK,
        parse_json_strict(F.col("body"), _RAW_PAGE_SCHEMA),
    )


def parse_pages(responses: DataFrame) -> DataFrame:
    """Parse and validate responses. Valid pages get `postings`; invalid ones keep their `body` and get a `reason`.

    Missing keys become null, extra keys are ignored and numbers in string fields are cast to strings.
    Any other schema mismatch invalidates the whole page.
    """
    body = F.col("body")
    is_ok = F.col("status_code") == HTTP_OK
    parsed = responses.withColumn(
        "postings",
        F.when(is_ok, parse_json_strict(body, _POSTING_PAGE_SCHEMA)["results"]),
    )
    postings = F.col("postings")
    page = parse_json_strict(body, _RAW_PAGE_SCHEMA)
    reason = (
        F.when(~is_ok, "http_error")
        .when(
            postings.isNotNull(),
            F.when(_has_type_mismatch(postings, body), "posting_misfit"),
        )
        .when(page.isNull(), "not_a_json_object")
        .when(page["results"].isNull(), "no_results")
        .otherwise("posting_misfit")
    )
    is_valid = F.col("reason").isNull()
    return parsed.withColumn("reason", reason).withColumns(
        {"postings": F.when(is_valid, postings), "body": F.when(~is_valid, body)}
    )


def filter_bad_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that failed validation, with their original response and failure reason."""
    return pages.filter(F.col("reason").isNotNull()).drop("postings")


def explode_postings(pages: DataFrame) -> DataFrame:
    """Explode valid parsed pages into one row per posting, with a 1-based `position` within the page."""
    exploded = pages.select("*", F.posexplode("postings").alias("offset", "posting"))
    position = (F.col("offset") + 1).alias("position")
    return exploded.select(
        "page_id", position, "crawl_id", "fetched_at", "page", "posting.*"
    )


def _has_type_mismatch(postings: Column, body: Column) -> Column:
    """Check for null postings, numeric keywords, and booleans, arrays or objects that were parsed as strings.

    A cheap prefix check finds candidates. Only those few pages are parsed again, with string values
    blanked, to rule out false positives such as the valid string '[Remote] Analyst'.
    """

    def get_text_values(posting: Column) -> Column:
        return F.array(*(posting[name] for name in _TEXT_FIELDS))

    def is_possible_mismatch(posting: Column) -> Column:
        has_json_prefix = F.exists(
            get_text_values(posting),
            lambda text: text.startswith("[") | text.startswith("{"),
        )
        has_boolean_text = F.arrays_overlap(
            get_text_values(posting), F.lit(["true", "false"])
        )
        has_suspect_keyword = F.exists(
            posting["keywords"],
            lambda keyword: keyword.rlike(r"\A(?:[\[{\d-]|true|false)"),
        )
        return (
            posting.isNull() | has_json_prefix | has_boolean_text | has_suspect_keyword
        )

    def is_mismatch(posting: Column) -> Column:
        has_invalid_field = F.exists(
            get_text_values(posting),
            lambda x: ~json_value_type(x).isin("string", "number"),
        )
        has_invalid_keyword = F.exists(
            posting["keywords"], lambda x: json_value_type(x) != "string"
        )
        return posting.isNull() | has_invalid_field | has_invalid_keyword

    blanked_postings = parse_json_strict(
        blank_string_values(body), _POSTING_PAGE_SCHEMA
    )["results"]
    return F.when(
        F.exists(postings, is_possible_mismatch),
        F.exists(blanked_postings, is_mismatch),
    )
