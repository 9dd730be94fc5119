"""Approximate reports based on fixed-size sketches, which tasks build locally to avoid shuffling raw values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.dates import parse_iso_time, seconds_between, year_number
from jobatlas.functions.places import geocoded_place, is_known_place
from jobatlas.functions.text import MISSING, is_present
from jobatlas.operators.keyed import first_per_key
from jobatlas.schemas import DELIVERY_ORDER, PLACE

# 2**14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB per sketch.
DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# This many counters bound the error in a title's count to 0.035% of the total row count.
TITLE_COUNTERS = 10_000


def _distinct_sketch(column: str) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(column), DISTINCT_PRECISION)


def approx_employers_per_place(jobs: DataFrame) -> DataFrame:
    """Estimate distinct employers per city, then merge the city sketches for country and overall totals."""
    jobs_with_employer = jobs.filter(
        is_known_place() & (F.col("company_name") != MISSING)
    )
    city_sketches = jobs_with_employer.groupBy(*geocoded_place()).agg(
        F.count("*").alias("jobs"), _distinct_sketch("company_name").alias("sketch")
    )
    level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("city") == 1, "country")
        .otherwise("city")
    )
    rolled_up = city_sketches.rollup(*reversed(PLACE)).agg(
        level.alias("level"),
        F.sum("jobs").alias("num_of_jobs"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("employers"),
    )
    return rolled_up.select("level", "country", "city", "num_of_jobs", "employers")


def approx_postings_seen(deliveries: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct postings over a trailing window of `days` days, for each job board and day with deliveries."""
    daily_sketches = (
        deliveries.filter(F.col("id").isNotNull())
        .groupBy("source", F.col("fetched_at").cast("date").alias("seen_on"))
        .agg(_distinct_sketch("id").alias("sketch"))
    )
    rolling_sketches = (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy("source", F.date_add("seen_on", "age").alias("day"))
        .agg(F.hll_union_agg("sketch").alias("sketch"), F.min("age").alias("newest"))
    )
    estimate = F.hll_sketch_estimate("sketch").alias(f"postings_{days}d")
    return rolling_sketches.filter(F.col("newest") == 0).select(
        "source", "day", estimate
    )


def approx_feed_delay_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay in hours between `date_posted` and first delivery, per job board.

    An incremental load on `date_posted` needs a lookback of about this length to capture late-arriving postings.
    """
    deliveries_with_id = deliveries.filter(F.col("id").isNotNull()).select(
        "id", *DELIVERY_ORDER, "source", "date_posted"
    )
    delay_hours = (
        seconds_between(parse_iso_time(F.col("date_posted")), F.col("fetched_at")).cast(
            "double"
        )
        / 3600
    )
    delays = first_per_key(deliveries_with_id, ["id"], DELIVERY_ORDER).select(
        "source", delay_hours.alias("hours")
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "hours", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    per_source = delays.groupBy("source").agg(
        F.count("hours").alias("postings"),
        *(
            quantiles[index].alias(f"p{percentile}_hours")
            for index, percentile in enumerate(percentiles)
        ),
    )
    return per_source.filter(F.col("postings") > 0)


def approx_frequent_roles(jobs: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find titles estimated to make up at least `min_share` of a year's postings, without counting the long tail."""
    valid_jobs = jobs.filter(
        F.col("date_posted").isNotNull() & is_present(F.col("job_title"))
    )
    # Upper bound on the number of titles that can reach min_share, even with overestimated counts.
    max_titles = 2 * math.ceil(1 / min_share)
    top_titles = F.call_function(
        "approx_top_k",
        F.col("job_title"),
        F.lit(max_titles),
        F.lit(max(TITLE_COUNTERS, 10 * max_titles)),
    )
    per_year = valid_jobs.groupBy(
        year_number(F.col("date_posted")).alias("job_post_year")
    ).agg(top_titles.alias("titles"), F.count("*").alias("year_jobs"))
    titles = per_year.select(
        "job_post_year",
        F.inline("titles").alias("job_title", "estimated_jobs"),
        "year_jobs",
    )
    return titles.filter(F.col("estimated_jobs") >= min_share * F.col("year_jobs"))
