"""Reports on job postings by city, relative to city population.

Postings are always aggregated by place before joining the city list, so large cities do not skew the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.functions.places import (
    geocoded_place,
    has_city_and_country,
    is_known_place,
)
from jobatlas.functions.text import MISSING, is_present
from jobatlas.operators.ranking import top_k_rows
from jobatlas.schemas import PLACE

RESIDENTS_UNIT = 100_000.0


def best_row_per_city(population: DataFrame) -> DataFrame:
    """Deduplicate the city list by geocoded (city, country) so that joins do not double-count postings.

    Keeps the row with the highest population, breaking ties by the smallest `rank`.
    """
    details = F.struct("population", "pop2024", "pop2023", "growthrate", "type", "rank")
    sort_key = F.struct(
        F.col("population").isNull(), -F.col("population").cast("bigint"), "rank"
    )
    deduplicated = (
        population.filter(has_city_and_country())
        .groupBy(*geocoded_place())
        .agg(
            F.min_by(details, sort_key).alias("best"), F.count("*").alias("listed_rows")
        )
    )
    columns = (
        "population",
        "pop2024",
        "pop2023",
        *PLACE,
        "growthrate",
        "type",
        "rank",
        "listed_rows",
    )
    return deduplicated.select("*", "best.*").select(*columns)


def populated_cities(population: DataFrame) -> DataFrame:
    """Return one row per (city, country) with a non-null population."""
    return best_row_per_city(population.filter(F.col("population").isNotNull()))


def jobs_per_place(jobs: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Compute `num_of_jobs` and any extra aggregates per non-null (city, country), including 'nan' and 'unknown'."""
    return (
        jobs.filter(has_city_and_country())
        .groupBy(*geocoded_place())
        .agg(F.count("*").alias("num_of_jobs"), *agg_exprs)
    )


def cities_with_jobs(jobs: DataFrame, population: DataFrame) -> DataFrame:
    """Return cities that have a known population and at least one posting, with their `num_of_jobs`."""
    return populated_cities(population).join(jobs_per_place(jobs), list(PLACE))


def top_cities_by_jobs(
    jobs: DataFrame, population: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top k cities by posting count with their populations, breaking ties by the smallest `rank`."""
    top_cities = top_k_rows(
        cities_with_jobs(jobs, population), [F.desc("num_of_jobs"), F.asc("rank")], k
    )
    return top_cities.select(*PLACE, "population", "num_of_jobs", "position")


def jobs_per_capita(jobs: DataFrame, population: DataFrame) -> DataFrame:
    """Compute postings per 100,000 residents. A higher rate means less competition for each job."""
    rate = F.when(
        F.col("population") > 0,
        RESIDENTS_UNIT * F.col("num_of_jobs") / F.col("population"),
    )
    return cities_with_jobs(jobs, population).select(
        *PLACE, "population", "num_of_jobs", rate.alias("jobs_per_100k")
    )


def city_job_growth(jobs: DataFrame, population: DataFrame) -> DataFrame:
    """Compare posting growth with population growth from 2023 to 2024, the years the city list covers."""
    date_posted = F.col("date_posted")
    counts = jobs_per_place(
        jobs.filter((date_posted >= "2023-01-01") & (date_posted < "2025-01-01")),
        F.count_if(F.year(date_posted) == 2023).alias("jobs_2023"),
        F.count_if(F.year(date_posted) == 2024).alias("jobs_2024"),
    )

    def growth_rate(previous_col: str, current_col: str) -> Column:
        return F.try_divide(
            F.col(current_col).cast("bigint") - F.col(previous_col), F.col(previous_col)
        )

    cities = (
        populated_cities(population)
        .join(counts, list(PLACE), "left")
        .fillna(0, ["jobs_2023", "jobs_2024"])
    )
    return cities.select(
        *PLACE,
        "jobs_2023",
        "jobs_2024",
        growth_rate("jobs_2023", "jobs_2024").alias("job_growth"),
        growth_rate("pop2023", "pop2024").alias("population_growth"),
    )


def jobs_by_city_size(jobs: DataFrame, population: DataFrame) -> DataFrame:
    """Compute postings per 100,000 residents and remote share, grouping cities by population order of magnitude."""
    counts = jobs_per_place(
        jobs, F.count_if(F.col("remote") == "true").alias("num_remote")
    )
    cities = (
        populated_cities(population)
        .filter(F.col("population") >= 1)
        .join(counts, list(PLACE), "left")
    )
    # Count digits because a floating-point logarithm could put a power of ten in the bucket below.
    size_floor = F.rpad(
        F.lit("1"), F.length(F.col("population").cast("string")), F.lit("0")
    ).cast("bigint")
    residents = F.sum("population")
    num_of_jobs = F.coalesce(F.sum("num_of_jobs"), F.lit(0))
    return cities.groupBy(size_floor.alias("size_floor")).agg(
        F.count("*").alias("cities"),
        residents.alias("residents"),
        num_of_jobs.alias("num_of_jobs"),
        (RESIDENTS_UNIT * num_of_jobs / residents).alias("jobs_per_100k"),
        F.try_divide(F.sum("num_remote"), num_of_jobs).alias("remote_share"),
    )


def top_roles_per_city(jobs: DataFrame, k: int = 3) -> DataFrame:
    """Return the top k job titles per place, with each one's share of the place's postings that have a title."""
    jobs_with_title = jobs.filter(is_known_place() & is_present(F.col("job_title")))
    counts = jobs_with_title.groupBy(*geocoded_place(), "job_title").agg(
        F.count("*").alias("num_of_jobs")
    )
    totals = counts.groupBy(*PLACE).agg(F.sum("num_of_jobs").alias("place_jobs"))
    # Spark applies the top-k limit in each task before the shuffle, so places with many titles do not cause skew.
    position = F.row_number().over(
        Window.partitionBy(*PLACE).orderBy(F.desc("num_of_jobs"), "job_title")
    )
    top_roles = (
        counts.withColumn("position", position)
        .filter(F.col("position") <= k)
        .join(totals, list(PLACE))
    )
    share = F.col("num_of_jobs") / F.col("place_jobs")
    return top_roles.select(
        *PLACE, "position", "job_title", "num_of_jobs", share.alias("share")
    )


def employer_concentration_by_city(jobs: DataFrame) -> DataFrame:
    """Return each place's top employer and Herfindahl-Hirschman index.

    The index is the sum of the employers' squared posting shares; 1 means a single employer.
    """
    jobs_with_employer = jobs.filter(
        is_known_place() & (F.col("company_name") != MISSING)
    )
    per_employer = jobs_with_employer.groupBy(*geocoded_place(), "company_name").agg(
        F.count("*").alias("postings")
    )
    postings = F.col("postings")
    total = F.sum("postings")
    return per_employer.groupBy(*PLACE).agg(
        total.alias("num_of_jobs"),
        F.count("*").alias("employers"),
        F.min_by("company_name", F.struct(-postings, "company_name")).alias(
            "top_employer"
        ),
        (F.max(postings) / total).alias("top_share"),
        (F.sum(F.pow(postings, 2)) / F.pow(total, 2)).alias("concentration"),
    )
