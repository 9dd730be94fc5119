"""Parallelism helpers for repartitioning small inputs and running independent writes concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def has_few_input_splits(df: DataFrame) -> bool:
    """Return whether the input consists of a few small files, which would leave most cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.rdd.getNumPartitions() <= num_cores and 2 * len(df.inputFiles()) <= num_cores
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition across all cores only if the input has few splits. Use before expensive per-row work."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if has_few_input_splits(df)
        else df
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then raises the first error, if any.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
