"""Least-squares linear regressions using Spark's regression aggregates, so no group's rows are ever collected."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.text import is_present
from jobatlas.reports.cities import cities_with_jobs
from jobatlas.schemas import PLACE
from jobatlas.sources.folders import materialize

DAYS_PER_YEAR = 365.25


def expected_jobs_by_population(jobs: DataFrame, population: DataFrame) -> DataFrame:
    """Fit posting counts as a power law of population, and compare each city's actual and expected counts.

    `elasticity` is the exponent. An `opportunity` above 1 means more postings than expected.
    """
    populated_cities = cities_with_jobs(jobs, population).filter(
        F.col("population") > 0
    )
    cities = materialize(populated_cities.select(*PLACE, "population", "num_of_jobs"))
    x, y = F.ln("population"), F.ln("num_of_jobs")
    has_variance = F.min("population") < F.max("population")
    coefs = cities.agg(
        F.when(has_variance, F.regr_slope(y, x)),
        F.when(has_variance, F.regr_intercept(y, x)),
    ).first()
    slope, intercept = (F.lit(value).cast("double") for value in coefs)
    expected = F.exp(intercept + slope * x)
    return cities.withColumns(
        {
            "elasticity": slope,
            "expected_jobs": expected,
            "opportunity": F.col("num_of_jobs") / expected,
        }
    )


def remote_growth_by_role(
    jobs: DataFrame, base_year: int = 2024, min_jobs: int = 5
) -> DataFrame:
    """Estimate each title's yearly change in remote share and its fitted share at the start of `base_year`."""
    has_flag_and_date = (
        F.col("remote").isin("true", "false") & F.col("date_posted").isNotNull()
    )
    x = (
        F.datediff(F.col("date_posted").cast("date"), F.lit(date(base_year, 1, 1)))
        / DAYS_PER_YEAR
    )
    y = (F.col("remote") == "true").cast("double")
    trends = (
        jobs.filter(has_flag_and_date & is_present(F.col("job_title")))
        .groupBy("job_title")
        .agg(
            F.count("*").alias("num_of_jobs"),
            F.avg(y).alias("remote_share"),
            F.when(F.min(y) == F.max(y), 0.0)
            .otherwise(F.regr_slope(y, x))
            .alias("yearly_change"),
            F.regr_intercept(y, x).alias(f"share_at_{base_year}"),
            (F.min(x) < F.max(x)).alias("dates_differ"),
        )
    )
    return trends.filter(
        (F.col("num_of_jobs") >= min_jobs) & F.col("dates_differ")
    ).drop("dates_differ")
