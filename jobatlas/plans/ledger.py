"""Run log: records one event when a run starts, and another with its logs when it succeeds or fails."""

from __future__ import annotations

import io
import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.logs import LINE_FORMAT
from jobatlas.schemas import RUN_EVENT
from jobatlas.sources.store import Store
from jobatlas.sources.tables import ConcurrentWriteError

# Multiple ETL jobs share the run log, so appends are retried on write conflicts.
MAX_APPEND_ATTEMPTS = 5


def next_run_ids(run_log: DataFrame, configured: Sequence[str] = ()) -> DataFrame:
    """Return the maximum run ID plus one for each ETL job, or 1 for `configured` jobs that have never run."""
    etl_names = F.lit(list(configured)).cast("array<string>")
    seed_runs = run_log.sparkSession.range(1, numPartitions=1).select(
        F.explode(etl_names), F.lit(0)
    )
    runs = run_log.select("etl_name", "run_id").union(seed_runs)
    return runs.groupBy("etl_name").agg((F.max("run_id") + 1).alias("next_run_id"))


class RunLog:
    """A store's append-only `run_log` table."""

    def __init__(self, store: Store):
        self.table = store.table("run_log")

    def next_run_id(self, etl_name: str) -> int:
        if not self.table.exists():
            return 1
        last_run_id = (
            self.table.read()
            .filter(F.col("etl_name") == etl_name)
            .agg(F.max("run_id"))
            .first()[0]
        )
        return (last_run_id or 0) + 1

    def record(
        self,
        etl_name: str,
        run_id: int,
        status: str,
        config: str,
        logs: str | None = None,
    ) -> None:
        """Append a run event with the current UTC timestamp."""
        values = (
            etl_name,
            run_id,
            datetime.now(UTC).replace(tzinfo=None).isoformat(),
            status,
            config,
            logs,
        )
        columns = (
            F.lit(value).cast(field.dataType).alias(field.name)
            for value, field in zip(values, RUN_EVENT)
        )
        event = self.table.spark.range(1, numPartitions=1).select(*columns)
        for attempts_left in reversed(range(MAX_APPEND_ATTEMPTS)):
            try:
                return self.table.append(event)
            except ConcurrentWriteError:
                if not attempts_left:
                    raise

    @contextmanager
    def run(self, etl_name: str, config: str) -> Iterator[logging.Logger]:
        """Record the `with` block as one run and capture its logs. Exceptions are recorded and re-raised."""
        run_id = self.next_run_id(etl_name)
        logger, log_buffer = _create_run_logger(etl_name)
        self.record(etl_name, run_id, "start", config)
        try:
            logger.info("Run opened")
            yield logger
        except BaseException as error:
            logger.exception(
                "%s: %s", type(error).__name__, str(error).strip().partition("\n")[0]
            )
            self.record(etl_name, run_id, "fail", config, log_buffer.getvalue())
            raise
        logger.info("Run closed")
        self.record(etl_name, run_id, "success", config, log_buffer.getvalue())


def _create_run_logger(etl_name: str) -> tuple[logging.Logger, io.StringIO]:
    """Create a per-run logger that buffers output with UTC timestamps and propagates to the package logger."""
    formatter = logging.Formatter(LINE_FORMAT)
    formatter.converter = time.gmtime
    handler = logging.StreamHandler(io.StringIO())
    handler.setFormatter(formatter)
    logger = logging.Logger(etl_name, logging.INFO)
    logger.parent = logging.getLogger("jobatlas")
    logger.addHandler(handler)
    return logger, handler.stream
