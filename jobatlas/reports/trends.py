"""Job market trends over time.

Window functions here run over monthly or yearly aggregates, so their partitions stay small. Row numbers
for individual postings are computed with `OrderedGroups`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.functions.dates import (
    DEFAULT_YEARS,
    ReportingYears,
    month_number,
    month_start,
    year_number,
)
from jobatlas.operators.ordered import OrderedGroups, running_count
from jobatlas.schemas import JOB_KEY


def remote_jobs_trend(jobs: DataFrame) -> DataFrame:
    """Return the monthly count and share of remote postings, and the change from the previous month with postings."""
    monthly_counts = (
        jobs.filter(F.col("date_posted").isNotNull())
        .groupBy(month_start(F.col("date_posted")).alias("month"))
        .agg(
            F.count("*").alias("num_of_jobs"),
            F.count_if(F.col("remote") == "true").alias("num_remote"),
        )
    )
    num_remote = F.col("num_remote")
    change = num_remote - F.lag(num_remote).over(Window.orderBy("month"))
    return monthly_counts.withColumns(
        {"remote_share": num_remote / F.col("num_of_jobs"), "remote_change": change}
    )


def jobs_per_period(
    jobs: DataFrame, years: ReportingYears = DEFAULT_YEARS
) -> DataFrame:
    """Count postings in the current and previous reporting years, grouping all others under 'null'."""
    period = years.by_calendar(F.col("date_posted"))
    return jobs.groupBy(period.alias("yr")).agg(F.count("*").alias("num_of_yearly_job"))


def employment_types_by_year(jobs: DataFrame) -> DataFrame:
    """Count postings per employment type and year, with the yearly share, yearly rank and running total."""
    counts = (
        jobs.filter(F.col("date_posted").isNotNull())
        .groupBy(
            year_number(F.col("date_posted")).alias("job_post_year"), "employment_type"
        )
        .agg(F.count("*").alias("num_of_jobs"))
    )
    year_window = Window.partitionBy("job_post_year")
    cumulative_window = Window.partitionBy("employment_type").orderBy("job_post_year")
    return counts.withColumns(
        {
            "share": F.col("num_of_jobs") / F.sum("num_of_jobs").over(year_window),
            "position": F.rank().over(year_window.orderBy(F.desc("num_of_jobs"))),
            "cumulative_jobs": F.sum("num_of_jobs").over(cumulative_window),
        }
    )


def running_count_by_type(jobs: DataFrame) -> DataFrame:
    """Return each posting with its running count within its employment type, ordered by date."""
    postings = jobs.select(*JOB_KEY, "employment_type", "date_posted")
    by_type = OrderedGroups.of(postings, ["employment_type"], _date_sort_keys())
    return by_type.scan(cumulative_of_employment_type=running_count()).rows()


def employment_timeline(jobs: DataFrame) -> DataFrame:
    """Return all postings with year, month and employment type; `position` is the row number in date order."""
    postings = jobs.select(*JOB_KEY, "employment_type", "date_posted")
    numbered = (
        OrderedGroups.of(postings, [], _date_sort_keys())
        .scan(position=running_count())
        .rows()
    )
    date_posted = F.col("date_posted")
    date_parts = (
        year_number(date_posted).alias("job_post_year"),
        month_number(date_posted).alias("job_post_month"),
    )
    return numbered.select("position", *date_parts, "employment_type", *JOB_KEY)


def _date_sort_keys() -> list[str | Column]:
    """Return sort keys that order by date, nulls last, with the job key as tiebreaker."""
    return [F.col("date_posted").isNull(), "date_posted", *JOB_KEY]
