"""Per-city posting counts, updated incrementally from batches of changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.places import geocoded_place
from jobatlas.operators.keyed import last_per_key
from jobatlas.operators.parallel import run_concurrently
from jobatlas.schemas import DELIVERY_ORDER, JOB_KEY, PLACE
from jobatlas.sources.folders import materialize
from jobatlas.sources.store import Store
from jobatlas.sources.tables import Batch

MEASURES = ("jobs_before", "added", "moved_in", "moved_out")

_ARRIVAL_TYPE = "struct<fetched_at: timestamp_ntz, delivery_id: bigint>"
_INITIAL_BATCH = Batch("start", 0)


class CityCounts:
    """Maintains `city_counts` and the state table `job_places`, which tracks where each posting is counted.

    `city_counts` stores each place's current count, `jobs_after`, and the deltas from the last batch.
    """

    def __init__(self, store: Store):
        self.counts = store.table("city_counts")
        self._places = store.table("job_places", JOB_KEY)

    def start_from(self, jobs: DataFrame) -> None:
        """Initialize both tables from the clean postings that precede the first batch. Later calls are no-ops."""
        places = jobs.select(
            *JOB_KEY, _place_struct(), F.lit(None).cast(_ARRIVAL_TYPE).alias("arrival")
        )
        counts = _sum_entries_by_place(
            places.select(_measure_entry("place", "jobs_before", F.lit(1)))
        )
        run_concurrently(
            jobs.sparkSession,
            lambda: self._places.overwrite(
                places, batch=_INITIAL_BATCH, check_key=False
            ),
            lambda: self.counts.overwrite(counts, batch=_INITIAL_BATCH),
        )

    def apply(self, changes: DataFrame, batch: Batch) -> None:
        """Apply a batch of clean deliveries, ignoring any that are not newer than the stored state.

        `city_counts` is committed before `job_places`, so retrying a batch that failed between the
        two writes computes the same moves and skips the write that is already committed.
        """
        if self._places.includes(batch):
            return
        if (
            incomplete_batches := self.counts.last_batches()
            - self._places.last_batches()
            - {batch}
        ):
            raise RuntimeError(
                f"{incomplete_batches.pop()} stopped half way; apply it again before any other batch."
            )
        moves = materialize(self._moves(changes))
        is_new = F.col("old_place").isNull()
        has_moved = F.col("old_place") != F.col("place")
        deltas = F.array(
            _measure_entry("place", "added", is_new.cast("int")),
            _measure_entry("place", "moved_in", has_moved.cast("int")),
            _measure_entry("old_place", "moved_out", has_moved.cast("int")),
        )
        current_counts = self.counts.read().withColumn("place", F.struct(*PLACE))
        baseline = current_counts.select(
            _measure_entry("place", "jobs_before", F.col("jobs_after"))
        )
        self.counts.overwrite(
            _sum_entries_by_place(baseline.union(moves.select(F.explode(deltas)))),
            batch=batch,
        )
        self._places.upsert(moves.drop("old_place"), batch=batch, check_key=False)

    def _moves(self, changes: DataFrame) -> DataFrame:
        """Return each posting's latest change, unless stale, with its `old_place` (null for a new posting)."""
        updates = changes.select(
            *JOB_KEY, _place_struct(), F.struct(*DELIVERY_ORDER).alias("arrival")
        )
        latest = materialize(last_per_key(updates, JOB_KEY, ["arrival"]))
        existing = self._places.lookup(latest).withColumnsRenamed(
            {"place": "old_place", "arrival": "old_arrival"}
        )
        joined = latest.join(existing, list(JOB_KEY), "left")
        is_newer = F.col("old_arrival").isNull() | (
            F.col("arrival") > F.col("old_arrival")
        )
        return joined.filter(is_newer).drop("old_arrival")


def identify_batch(deliveries: DataFrame) -> Batch:
    """Derive a deterministic batch ID from the feed's row count and checksum, so that replays are idempotent."""
    count, checksum = deliveries.agg(
        F.count("*"), F.sum(F.xxhash64(*DELIVERY_ORDER).cast("decimal(20)"))
    ).first()
    return Batch(f"feed of {count} deliveries with checksum {checksum}", 0)


def _place_struct() -> Column:
    return F.struct(*geocoded_place()).alias("place")


def _measure_entry(place_col: str, measure: str, job_count: Column) -> Column:
    """Build an `entry` struct that contributes `job_count` to one measure of a place."""
    fields = (F.col(f"{place_col}.{name}").alias(name) for name in PLACE)
    return F.struct(
        *fields, F.lit(measure).alias("measure"), job_count.cast("bigint").alias("jobs")
    ).alias("entry")


def _sum_entries_by_place(entries: DataFrame) -> DataFrame:
    valid_entries = (
        entries.select("entry.*").filter(F.col("jobs") > 0).dropna(subset=PLACE)
    )
    sums = (
        F.sum(F.when(F.col("measure") == name, F.col("jobs")).otherwise(0)).alias(name)
        for name in MEASURES
    )
    jobs_after = (
        F.col("jobs_before") + F.col("added") + F.col("moved_in") - F.col("moved_out")
    )
    return valid_entries.groupBy(*PLACE).agg(*sums).withColumn("jobs_after", jobs_after)
