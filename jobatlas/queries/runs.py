"""Queries over the ETL run history in `run_log`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobatlas.plans.ledger import next_run_ids
from jobatlas.reports import runs
from jobatlas.sources.datasets import read_dataset


def next_run_id(
    spark: SparkSession, data_dir: str, configured: Sequence[str] = ("new_load",)
) -> DataFrame:
    """Return the next run ID for each ETL job in the run log, and for `configured` jobs that have never run."""
    return next_run_ids(read_dataset(spark, data_dir, "run_log"), configured)


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's outcome and duration, and the number of consecutive unsuccessful runs ending with it."""
    return runs.run_outcomes(read_dataset(spark, data_dir, "run_log"))


def run_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by error and last step reached."""
    return runs.run_failure_causes(read_dataset(spark, data_dir, "run_log"))


def run_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down run duration by step."""
    return runs.run_step_durations(read_dataset(spark, data_dir, "run_log"))


def run_config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the config changes between consecutive runs of each ETL job."""
    return runs.run_config_changes(read_dataset(spark, data_dir, "run_log"))
