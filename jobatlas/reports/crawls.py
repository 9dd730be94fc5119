"""Data quality reports for the paginated API: crawl completeness and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from jobatlas.functions.dates import month_start
from jobatlas.functions.json_text import (
    JSON_OBJECT,
    deduplicate_entries,
    blank_string_values,
    json_value_type,
)
from jobatlas.operators.lookup import lookup_join
from jobatlas.schemas import TEXT
from jobatlas.sources.folders import materialize
from jobatlas.sources.pages import parse_successful_response

JSON_KINDS = ("array", "boolean", "number", "object", "string")


def page_states(responses: DataFrame) -> DataFrame:
    """Return one row per response, flagging whether it is `usable` and, if so, whether the feed `has_more` pages."""
    is_usable = F.col("answer.results").isNotNull()
    has_more = F.when(is_usable, F.col("answer.next").isNotNull())
    parsed = responses.withColumn("answer", parse_successful_response())
    return parsed.select(
        "page_id",
        "crawl_id",
        "page",
        is_usable.alias("usable"),
        has_more.alias("has_more"),
    ).distinct()


def crawl_completeness(responses: DataFrame) -> DataFrame:
    """Report each crawl's last page and whether every page up to it was read, counting successful retries."""
    page, was_read = F.col("page"), F.col("was_read")
    pages = materialize(
        page_states(responses)
        .groupBy("crawl_id", "page")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~F.col("usable")).alias("failures"),
            F.bool_or("usable").alias("was_read"),
            F.bool_or(~F.col("has_more")).alias("is_end"),
        )
    )
    last_pages = (
        pages.filter("is_end").groupBy("crawl_id").agg(F.min(page).alias("last_page"))
    )
    last_page = F.col("last_page")
    missing_pages = F.when(last_page < 1, 0).otherwise(last_page) - F.count_if(
        was_read & page.between(1, last_page)
    )
    crawls = (
        lookup_join(pages, last_pages, ["crawl_id"])
        .groupBy("crawl_id", "last_page")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("failures").alias("failed_requests"),
            F.count_if(was_read).alias("pages_read"),
            missing_pages.alias("missing_pages"),
            F.when(
                last_page.isNotNull(), F.count_if(was_read & (page > last_page))
            ).alias("pages_after_end"),
            missing_pages.eqNullSafe(0).alias("complete"),
        )
    )
    count_cols = ("requests", "failed_requests", "pages_read")
    return crawls.select(
        "crawl_id",
        *count_cols,
        "last_page",
        "missing_pages",
        "pages_after_end",
        "complete",
    )


def page_schema_drift(responses: DataFrame) -> DataFrame:
    """Report monthly present, absent and null counts and JSON types per posting field, including unexpected ones."""
    # With string values blanked, most postings are identical, so each distinct shape is parsed only once.
    results = F.from_json(
        blank_string_values(F.col("body")), StructType().add("results", ArrayType(TEXT))
    )["results"]
    pages = responses.select(
        "page_id",
        month_start(F.col("fetched_at")).alias("month"),
        F.when(parse_successful_response()["results"].isNotNull(), results).alias(
            "shapes"
        ),
    )
    exploded = pages.distinct().select(
        "month", F.explode_outer("shapes").alias("shape")
    )
    shape_counts = materialize(
        exploded.filter(json_value_type(F.col("shape")) == "object")
        .groupBy("month", "shape")
        .count()
    )

    parsed = shape_counts.withColumn("posting", F.from_json("shape", JSON_OBJECT))
    entries = parsed.select(
        "month", "count", F.inline(deduplicate_entries(F.col("posting")))
    )
    value_type = json_value_type(F.col("value"))
    field_stats = entries.groupBy("month", F.col("key").alias("field")).agg(
        F.sum("count").alias("present"),
        F.sum(F.when(value_type.isNull(), F.col("count")).otherwise(0)).alias("nulls"),
        F.concat_ws(
            ",", *(F.when(F.bool_or(value_type == name), name) for name in JSON_KINDS)
        ).alias("kinds"),
    )
    # Safe to broadcast: the totals have one row per calendar month.
    totals = F.broadcast(
        shape_counts.groupBy("month").agg(F.sum("count").alias("postings"))
    )
    absent = (F.col("postings") - F.col("present")).alias("absent")
    return field_stats.join(totals, "month").select(
        "month", "field", "present", absent, "nulls", "kinds"
    )
