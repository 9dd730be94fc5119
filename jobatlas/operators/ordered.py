"""Running aggregates over ordered groups of any size.

A Spark window sorts each group in a single task, which fails when one employment type or pinned
posting accounts for a third of the table. `OrderedGroups` uses a plain window for ordinary groups
and range-partitions hot groups into slices of roughly equal size. The window then runs within each
slice, and a small table of partial aggregates carries the running value across slices. Results
are exact regardless of the range boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.operators.skew import build_hot_key_predicate
from jobatlas.sources.folders import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class Scan:
    """The definition of a running aggregate (prefix scan).

    `accumulate` is the window aggregate, `summarize` aggregates a slice given (value, order), and
    `combine` merges (result within the slice, result of the preceding slices).
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool = True
    backwards: bool = False


def running_sum(value: Column) -> Scan:
    """Build a scan for the sum of a non-null value up to and including the current row."""
    return Scan(
        value,
        F.sum,
        lambda col, _: F.sum(col),
        lambda partial, carry: partial + F.coalesce(carry, F.lit(0)),
    )


def running_count(condition: Column | None = None) -> Scan:
    """Build a scan counting matches up to and including the current row; without a condition, the row number."""
    return running_sum(
        F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def running_max(value: Column) -> Scan:
    """Build a scan for the maximum value up to and including the current row."""
    return Scan(value, F.max, lambda col, _: F.max(col), F.greatest)


def previous_non_null(value: Column) -> Scan:
    """Build a scan for the last non-null value before the current row."""
    return _nearest_non_null(value, F.max_by, backwards=False)


def next_non_null(value: Column) -> Scan:
    """Build a scan for the first non-null value after the current row."""
    return _nearest_non_null(value, F.min_by, backwards=True)


def _nearest_non_null(
    value: Column, agg_func: Callable[[Column, Column], Column], backwards: bool
) -> Scan:
    return Scan(
        value,
        accumulate=lambda col: F.last(col, ignorenulls=True),
        summarize=lambda col, sort_key: agg_func(
            col, F.when(col.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
        includes_row=False,
        backwards=backwards,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Groups in ascending order, nulls first. `ordinary` groups stay whole; `hot` groups are range-partitioned."""

    group: Sequence[str]
    order: Sequence[Column]
    ordinary: DataFrame
    hot: DataFrame | None = None
    is_shuffled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str | Column],
        *,
        distinct: bool = False,
    ) -> OrderedGroups:
        """Split `df` into ordinary and hot groups.

        `order_by` must be unique within each group, after deduplication if `distinct` is set.
        The grouping columns are read several times, so `df` should not be the output of a shuffle.
        """
        sort_cols = [F.col(col) if isinstance(col, str) else col for col in order_by]
        is_hot = build_hot_key_predicate(df, group_by)
        ordinary = df if is_hot is None else df.filter(~is_hot)
        if distinct:
            # Repartitioning by group lets deduplication and the window share one shuffle.
            ordinary = (
                ordinary.repartition(*group_by) if group_by else ordinary
            ).distinct()
        if is_hot is None:
            return cls(group_by, sort_cols, ordinary)
        hot = df.filter(is_hot).distinct() if distinct else df.filter(is_hot)
        # Spark resamples range boundaries on every evaluation, so materialize the rows to keep the slices stable.
        sliced = materialize(
            hot.repartitionByRange(*group_by, *sort_cols).withColumn(
                _SLICE, F.spark_partition_id()
            )
        )
        return cls(group_by, sort_cols, ordinary, sliced)

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column for each named scan. Chained scans share one shuffle."""
        ordinary = self._scan_within(self.ordinary, self.group, scans)
        return replace(
            self, ordinary=ordinary, hot=self._scan_hot(scans), is_shuffled=True
        )

    def rows(self) -> DataFrame:
        """Return all rows with their scan columns."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(_SLICE))
        )

    def runs(
        self, value: Column, is_gap: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Split each group into runs (gaps and islands) wherever `is_gap` is true for two consecutive values.

        `value` must be non-null. Returns the last row of each run, with a 1-based `run_number`,
        `run_length`, the `first` value of the run, and the `next` value after it.
        """
        lag = F.col("_before")
        lead = F.col("next")
        row_num = F.col("_number")
        is_first = lag.isNull() | is_gap(lag, value)
        is_last = lead.isNull() | is_gap(value, lead)
        run_start = F.when(
            is_first, F.struct(row_num.alias("number"), value.alias("value"))
        )
        scanned = self.scan(
            next=next_non_null(value),
            _before=previous_non_null(value),
            _number=running_count(),
        ).scan(run_number=running_count(is_first), _opening=running_max(run_start))
        run_cols = {
            "run_length": row_num - F.col("_opening.number") + 1,
            "first": F.col("_opening.value"),
        }
        return (
            scanned.rows()
            .filter(is_last)
            .withColumns(run_cols)
            .drop("_before", "_number", "_opening")
        )

    def _scan_within(
        self, df: DataFrame, group_by: Sequence[str], scans: dict[str, Scan]
    ) -> DataFrame:
        scan_cols = {
            name: _running_aggregate(scan, scan.value, group_by, self.order)
            for name, scan in scans.items()
        }
        return df.withColumns(scan_cols)

    def _scan_hot(self, scans: dict[str, Scan]) -> DataFrame | None:
        if self.hot is None:
            return None
        key = [_SLICE, *self.group]
        partials = self.hot.groupBy(*key).agg(
            *(
                scan.summarize(scan.value, F.struct(*self.order)).alias(name)
                for name, scan in scans.items()
            )
        )
        carry_cols = (
            _running_aggregate(
                replace(scan, includes_row=False),
                F.col(name),
                self.group,
                [F.col(_SLICE)],
            ).alias(name)
            for name, scan in scans.items()
        )
        # Safe to broadcast: there is one row per (slice, group), so at most one per slice plus one per hot group.
        carry_df = F.broadcast(
            partials.select(F.struct(*key), F.struct(*carry_cols)).toDF(
                "_piece", "_carried"
            )
        )

        by_slice = (
            self.hot
            if self.is_shuffled
            else self.hot.repartitionById(len(self.hot.inputFiles()), _SLICE)
        )
        joined = self._scan_within(by_slice, key, scans).join(
            carry_df, F.struct(*key) == F.col("_piece"), "left"
        )
        combined_cols = {
            name: scan.combine(F.col(name), F.col(f"_carried.{name}"))
            for name, scan in scans.items()
        }
        return joined.withColumns(combined_cols).drop("_piece", "_carried")


def _running_aggregate(
    scan: Scan, value: Column, group_by: Sequence[str], order_by: Sequence[Column]
) -> Column:
    # Spark recomputes an unbounded-following frame for every row, so reverse the sort order instead.
    sort_cols = [col.desc() if scan.backwards else col for col in order_by]
    frame_end = Window.currentRow if scan.includes_row else -1
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return scan.accumulate(value).over(window)
