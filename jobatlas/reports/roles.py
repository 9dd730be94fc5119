"""Reports on demand for roles and skills."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.functions.dates import month_start
from jobatlas.functions.keywords import keywords_from_text
from jobatlas.functions.places import geocoded_place, is_known_place
from jobatlas.functions.text import is_present
from jobatlas.operators.itemsets import frequent_itemsets
from jobatlas.operators.lookup import lookup_join
from jobatlas.operators.ranking import top_k_rows
from jobatlas.schemas import PLACE
from jobatlas.sources.folders import materialize


def most_common_roles(jobs: DataFrame, k: int = 10) -> DataFrame:
    """Return the k most frequent job titles, without normalizing them. Ties are broken by title, ascending."""
    counts = (
        jobs.filter(is_present(F.col("job_title")))
        .groupBy("job_title")
        .agg(F.count("*").alias("num_of_jobs"))
    )
    return top_k_rows(counts, [F.desc("num_of_jobs"), F.asc("job_title")], k)


def keyword_demand_by_month(jobs: DataFrame) -> DataFrame:
    """Count postings per month and keyword, with their share of the monthly total and month-over-month change."""
    jobs_with_month = jobs.filter(F.col("date_posted").isNotNull()).withColumn(
        "month", month_start(F.col("date_posted"))
    )
    mentions = jobs_with_month.select(
        "month", F.explode(keywords_from_text(F.col("keywords"))).alias("keyword")
    )
    counts = mentions.groupBy("month", "keyword").agg(F.count("*").alias("num_of_jobs"))
    totals = jobs_with_month.groupBy("month").agg(F.count("*").alias("month_jobs"))

    keyword_window = Window.partitionBy("keyword").orderBy("month")
    is_consecutive_month = F.lag("month").over(keyword_window) == F.add_months(
        "month", -1
    )
    previous_month_count = F.when(
        is_consecutive_month, F.lag("num_of_jobs").over(keyword_window)
    ).otherwise(0)
    # Safe to broadcast: the totals have one row per calendar month.
    return counts.join(F.broadcast(totals), "month").select(
        "month",
        "keyword",
        "num_of_jobs",
        (F.col("num_of_jobs") / F.col("month_jobs")).alias("share"),
        (F.col("num_of_jobs") - previous_month_count).alias("change"),
    )


def city_skill_specialties(
    jobs: DataFrame, min_jobs: int = 5, min_quotient: float = 1.5
) -> DataFrame:
    """Find the skills that are overrepresented in each place's postings.

    `quotient` is the location quotient: the skill's share of the place's postings divided by its share in all places.
    """
    geocoded_jobs = jobs.filter(is_known_place()).select(*geocoded_place(), "keywords")
    mentions = geocoded_jobs.select(
        *PLACE, F.explode(keywords_from_text(F.col("keywords"))).alias("keyword")
    )
    counts = materialize(
        mentions.groupBy(*PLACE, "keyword").agg(F.count("*").alias("num_of_jobs"))
    )
    keyword_totals = counts.groupBy("keyword").agg(
        F.sum("num_of_jobs").alias("keyword_jobs")
    )
    place_totals = geocoded_jobs.groupBy(*PLACE).agg(F.count("*").alias("place_jobs"))
    denominator = F.col("place_jobs").cast("double") * F.col("keyword_jobs")
    quotient = (
        F.col("num_of_jobs") * float(geocoded_jobs.count()) / denominator
    ).alias("quotient")
    frequent_skills = lookup_join(
        counts.filter(F.col("num_of_jobs") >= min_jobs),
        materialize(place_totals),
        PLACE,
        "inner",
    )
    scored = frequent_skills.join(keyword_totals, "keyword").select(
        *PLACE, "keyword", "num_of_jobs", quotient
    )
    return scored.filter(F.col("quotient") >= min_quotient)


def frequent_keyword_sets(
    jobs: DataFrame, min_support: float = 0.01, min_jobs: int = 5, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of two to `max_size` keywords that meet both `min_support` and `min_jobs`."""
    total = jobs.count()
    min_count = max(min_jobs, math.ceil(Fraction(str(min_support)) * total))
    baskets = jobs.select(keywords_from_text(F.col("keywords")).alias("keywords"))
    itemsets = frequent_itemsets(baskets, "keywords", min_count, max_size).filter(
        F.size("itemset") >= 2
    )
    return itemsets.select(
        F.array_join("itemset", "|").alias("keyword_set"),
        F.size("itemset").alias("set_size"),
        F.col("baskets").alias("num_of_jobs"),
        F.try_divide("baskets", F.lit(total)).alias("support"),
    )
