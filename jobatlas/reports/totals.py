"""The dashboard cube: exact counts for every combination of four dimensions, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.functions.dates import year_number
from jobatlas.functions.text import MISSING
from jobatlas.operators.skew import get_shuffle_partitions

DIMENSIONS = ("job_post_year", "country", "employment_type", "remote")
SUBTOTAL_KEY = ("totalled", *DIMENSIONS)


def job_market_totals(jobs: DataFrame) -> DataFrame:
    """Count rows, distinct jobs and distinct employers for each of the 16 grouping sets.

    `totalled` is a bitmask (8, 4, 2, 1) of the rolled-up dimensions, which distinguishes subtotals from nulls.

    A plain cube with two distinct counts would shuffle every posting 48 times. Here rows are
    only exploded after the last large shuffle. Nearly every job has a single row, so the distinct
    job count is computed as the row count minus the extra rows of duplicated job IDs.
    """
    facts = jobs.select(
        year_number(F.col("date_posted")).alias("job_post_year"),
        F.col("country_geopy").alias("country"),
        "employment_type",
        "remote",
        "job_id",
        "company_name",
    )
    row_count = F.col("rows")
    by_employer = _rows_per_subtotal(
        _count_cells_by_owner(facts, "company_name"), "company_name"
    ).select(
        *SUBTOTAL_KEY,
        row_count,
        row_count.alias("jobs"),
        (F.col("company_name") != MISSING).alias("is_employer"),
    )
    by_job = _count_cells_by_owner(facts, "job_id").withColumn(
        "titles", F.sum("count").over(Window.partitionBy("job_id"))
    )
    duplicated_jobs = _rows_per_subtotal(by_job.filter(F.col("titles") > 1), "job_id")
    duplicate_adjustments = duplicated_jobs.select(
        *SUBTOTAL_KEY, F.lit(0), 1 - row_count, F.lit(False)
    )
    return (
        by_employer.union(duplicate_adjustments)
        .groupBy(*SUBTOTAL_KEY)
        .agg(
            F.sum(row_count).alias("num_of_rows"),
            F.sum("jobs").alias("num_of_jobs"),
            F.count_if("is_employer").alias("employers"),
        )
    )


def _count_cells_by_owner(facts: DataFrame, owner_col: str) -> DataFrame:
    """Count rows per `owner_col` and cube cell, then repartition by `owner_col`. Aggregating first limits skew."""
    return (
        facts.groupBy(owner_col, *DIMENSIONS)
        .count()
        .repartition(get_shuffle_partitions(facts.sparkSession), owner_col)
    )


def _rows_per_subtotal(cell_counts: DataFrame, owner_col: str) -> DataFrame:
    """Sum counts per `owner_col` and subtotal. The input is partitioned by `owner_col`, so no shuffle is needed."""
    exploded = cell_counts.withColumn(
        "totalled", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(DIMENSIONS) - 1)))
    )
    grouping_cols = (
        F.when(F.getbit("totalled", F.lit(bit)) == 0, F.col(name)).alias(name)
        for bit, name in enumerate(reversed(DIMENSIONS))
    )
    return exploded.groupBy(owner_col, "totalled", *grouping_cols).agg(
        F.sum("count").alias("rows")
    )
