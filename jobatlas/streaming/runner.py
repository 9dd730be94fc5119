"""Shared streaming utilities: query startup, idempotent micro-batch processing and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobatlas.operators.skew import get_shuffle_partitions
from jobatlas.session import runs_on_one_machine
from jobatlas.sources.folders import scratch_scope
from jobatlas.sources.tables import Batch, Table

# State never expires, so use RocksDB, which can grow beyond memory, with changelog checkpointing to
# upload only the changes. Row count tracking is disabled because it costs a read for every write.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], None],
    target: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `batch_handler` for each micro-batch.

    The handler's last step must write to `target` with the given `Batch`. After a failure, Spark
    replays the last micro-batch with the same ID, which lets tables apply it exactly once.

    With a trigger interval in `every`, such as '1 minute', the query runs until stopped; otherwise it
    processes all available data and exits. It resumes from a checkpoint inside the target's folder.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(
            batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            ),
            batch_id,
        )
        if target.includes(batch):
            # The batch is already committed, but Spark only saves streaming state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                batch_handler(batch_df, batch)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _apply_state_defaults(stream.sparkSession):
        return writer.option("checkpointLocation", f"{target.path}/_checkpoint").start()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for unset session configs, so a query copies them at startup."""
    # The state partition count is fixed on the first run, when the cluster may still have few executors.
    cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        cores
        if runs_on_one_machine(spark)
        else max(cores, get_shuffle_partitions(spark))
    )
    defaults = {**STATE_DEFAULTS, "spark.sql.shuffle.partitions": str(num_partitions)}
    unset_configs = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_configs:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_configs:
            spark.conf.unset(name)


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per key, only in the micro-batch where the key first appears.

    `dropDuplicates` would send every duplicate of a hot key to one task, whereas partial aggregation
    reduces them before the shuffle. A key is new if all its rows have the same batch timestamp. There
    is no watermark, because rows can be arbitrarily late and a key may reappear at any time.
    """
    value_cols = [name for name in stream.columns if name not in key]
    value_aggs = [F.min(F.struct(*value_cols)).alias("_row")] if value_cols else []
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    aggregated = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*key)
        .agg(is_new, *value_aggs)
    )
    return aggregated.filter("_is_new").select(
        *(name if name in key else f"_row.{name}" for name in stream.columns)
    )
