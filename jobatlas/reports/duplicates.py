"""Reports on duplicate postings: vacancies that were retitled, reposted or listed under multiple ids."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.functions.digests import digest
from jobatlas.functions.places import geocoded_place, is_known_place
from jobatlas.functions.text import MISSING, is_present
from jobatlas.operators.components import connected_components, shared_value_links
from jobatlas.operators.lookup import lookup_join
from jobatlas.operators.ordered import OrderedGroups
from jobatlas.schemas import JOB_KEY, PLACE
from jobatlas.sources.folders import materialize

VACANCY_KEY = ("company_name", "job_title", "job_location")


def retitled_postings(jobs: DataFrame) -> DataFrame:
    """Find jobs stored under multiple titles. The marts count these once per title."""
    # Filter by count first so that collect_list only runs on the few jobs with multiple titles.
    retitled = jobs.groupBy("job_id").count().filter(F.col("count") > 1)
    return (
        jobs.join(retitled, "job_id", "left_semi")
        .groupBy("job_id")
        .agg(
            F.count("*").alias("num_titles"),
            F.array_join(F.sort_array(F.collect_list("job_title")), " | ").alias(
                "titles"
            ),
            F.min("date_posted").alias("first_posted"),
            F.max("date_posted").alias("last_posted"),
        )
    )


def repost_chains(
    jobs: DataFrame, max_gap: timedelta = timedelta(days=30)
) -> DataFrame:
    """Find chains of two or more postings with the same employer, title and location, and gaps of at most `max_gap`."""
    date_posted = F.col("date_posted")
    has_required_fields = (
        date_posted.isNotNull()
        & (F.col("company_name") != MISSING)
        & (F.col("job_title") != MISSING)
    )
    postings = jobs.filter(has_required_fields).select(
        *VACANCY_KEY, "date_posted", "job_id"
    )
    chains = OrderedGroups.of(postings, VACANCY_KEY, ["date_posted", "job_id"]).runs(
        F.struct("date_posted", "job_id"),
        lambda previous, current: current["date_posted"] - previous["date_posted"]
        > F.lit(max_gap),
    )
    return chains.filter(F.col("run_length") >= 2).select(
        *VACANCY_KEY,
        F.col("first.date_posted").alias("first_posted"),
        date_posted.alias("last_posted"),
        F.col("first.job_id").alias("first_job_id"),
        F.col("run_length").alias("postings"),
    )


def linked_jobs(jobs: DataFrame) -> DataFrame:
    """Map each duplicate `job_id` to its `cluster_id`, the smallest id for the same vacancy.

    Ids are linked transitively by matching URL, or by matching employer and description.
    The smallest id in each cluster has no row of its own.
    """
    url = F.col("url")
    company = F.col("company_name")
    description = F.col("job_description")
    match_keys = F.array(
        F.when(is_present(url), digest("url")),
        F.when(
            is_present(company) & is_present(description),
            digest("company_name", "job_description"),
        ),
    )
    node_values = materialize(
        jobs.select(
            F.col("job_id").alias("node"), F.explode(match_keys).alias("value")
        ).dropna()
    )
    return connected_components(shared_value_links(node_values)).select(
        F.col("node").alias("job_id"), F.col("root").alias("cluster_id")
    )


def same_job_clusters(jobs: DataFrame) -> DataFrame:
    """Return every job id with its cluster's smallest id and size. Unlinked ids form singleton clusters."""
    linked = linked_jobs(jobs)
    cluster_sizes = linked.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    roots = cluster_sizes.withColumn("job_id", F.col("cluster_id"))
    clustered = lookup_join(linked, cluster_sizes, ["cluster_id"], "inner").unionByName(
        roots
    )
    all_jobs = jobs.select("job_id").distinct().join(clustered, "job_id", "left")
    return all_jobs.select(
        "job_id",
        F.coalesce("cluster_id", "job_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def vacancies_per_city(jobs: DataFrame) -> DataFrame:
    """Count postings and distinct vacancies per place to show how much duplicates inflate the totals."""
    geocoded_jobs = _with_vacancy_id(
        jobs.filter(is_known_place()).select(*JOB_KEY, *geocoded_place()), jobs
    )
    postings = F.count("*")
    vacancies = F.count_distinct("vacancy")
    return geocoded_jobs.groupBy(*PLACE).agg(
        postings.alias("num_of_jobs"),
        vacancies.alias("vacancies"),
        (postings / vacancies).alias("jobs_per_vacancy"),
    )


def job_board_overlap(jobs: DataFrame) -> DataFrame:
    """Count each job board's total, exclusive and first-posted shared vacancies, to show if it is worth ingesting."""
    listings = _with_vacancy_id(jobs.select(*JOB_KEY, "source", "date_posted"), jobs)
    per_board = listings.groupBy("vacancy", "source").agg(
        F.min("date_posted").alias("posted")
    )
    # After aggregation, each window partition has only one row per job board.
    vacancy_window = Window.partitionBy("vacancy")
    flagged = per_board.withColumns(
        {
            "is_shared": F.count("*").over(vacancy_window) > 1,
            "is_first": F.col("posted") == F.min("posted").over(vacancy_window),
        }
    )
    return flagged.groupBy("source").agg(
        F.count("*").alias("vacancies"),
        F.count_if(~F.col("is_shared")).alias("exclusive"),
        F.count_if(F.col("is_shared") & F.col("is_first")).alias("shared_but_first"),
    )


def _with_vacancy_id(df: DataFrame, jobs: DataFrame) -> DataFrame:
    return lookup_join(df, linked_jobs(jobs), ["job_id"]).withColumn(
        "vacancy", F.coalesce("cluster_id", "job_id")
    )
