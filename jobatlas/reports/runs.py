"""Reports on the ETL run log: outcomes, failure causes, step durations and config changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.dates import seconds_between
from jobatlas.functions.json_text import (
    JSON_OBJECT,
    deduplicate_entries,
    blank_string_values,
    parse_json_strict,
    json_value_type,
)
from jobatlas.functions.logs import last_message, log_entries
from jobatlas.operators.keyed import first_per_key
from jobatlas.operators.lookup import lookup_join
from jobatlas.operators.ordered import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    running_count,
    running_max,
    running_sum,
)
from jobatlas.schemas import RUN_KEY
from jobatlas.sources.folders import materialize

RUN_DEADLINE = timedelta(minutes=30)


def _is_start() -> Column:
    return F.col("status") == "start"


def _is_end() -> Column:
    return F.col("status").isin("success", "fail")


def run_outcomes(run_log: DataFrame) -> DataFrame:
    """Return each run's outcome ('success', 'fail' or 'unfinished') and duration.

    `bad_streak` counts the ETL job's consecutive unsuccessful runs, up to and including this one.
    """

    def last_logged_at(status: str) -> Column:
        return F.max(F.when(F.col("status") == status, F.col("logged_at")))

    started_at = F.min(F.when(_is_start(), F.col("logged_at")))
    ended_at = F.greatest(last_logged_at("success"), last_logged_at("fail"))
    outcome = (
        F.when(ended_at.isNull(), "unfinished")
        .when(ended_at == last_logged_at("fail"), "fail")
        .otherwise("success")
    )
    runs = run_log.groupBy(*RUN_KEY).agg(
        F.count_if(_is_start()).alias("starts"),
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        outcome.alias("outcome"),
        seconds_between(started_at, ended_at).cast("double").alias("duration_seconds"),
    )
    numbered_runs = (
        OrderedGroups.of(materialize(runs), ["etl_name"], ["run_id"])
        .scan(number=running_count())
        .scan(
            last_success=running_max(
                F.when(F.col("outcome") == "success", F.col("number")).otherwise(0)
            )
        )
        .rows()
    )
    return numbered_runs.select(
        *runs.columns, (F.col("number") - F.col("last_success")).alias("bad_streak")
    )


def run_verdicts(run_log: DataFrame, deadline: timedelta = RUN_DEADLINE) -> DataFrame:
    """Match each start event to the first end event within `deadline`.

    `alert` is 'failed', 'overdue', or null on success.
    """
    events = run_log.filter(_is_start() | _is_end()).select(
        *RUN_KEY, "logged_at", "status"
    )
    # On timestamp ties, sort starts first so they match simultaneous end events, then 'fail' before 'success'.
    ordered_events = OrderedGroups.of(
        events, RUN_KEY, ["logged_at", _is_end(), "status"], distinct=True
    )
    next_end = next_non_null(F.when(_is_end(), F.struct("logged_at", "status")))
    starts = ordered_events.scan(end=next_end).rows().filter(_is_start())
    within_deadline = F.col("end.logged_at") - F.col("logged_at") <= F.lit(deadline)
    return starts.select(
        *RUN_KEY,
        F.col("logged_at").alias("started_at"),
        F.when(within_deadline, F.when(F.col("end.status") == "fail", "failed"))
        .otherwise("overdue")
        .alias("alert"),
        F.when(within_deadline, F.col("end.logged_at")).alias("ended_at"),
    )


def run_failure_causes(run_log: DataFrame) -> DataFrame:
    """Group failures by their last error message (with numbers masked) and the last step reached."""
    failures = run_log.filter(F.col("status") == "fail").withColumn(
        "entries", log_entries(F.col("logs"))
    )
    cause = F.regexp_replace(last_message(F.col("entries"), "ERROR"), "[0-9]+", "#")
    last_step = last_message(F.col("entries"), "INFO")
    failure_details = failures.select(
        "etl_name", "logged_at", cause.alias("cause"), last_step.alias("last_step")
    )
    return (
        failure_details.fillna("unknown", ["cause", "last_step"])
        .groupBy("cause", "last_step")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("etl_name").alias("loads"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def run_step_durations(run_log: DataFrame) -> DataFrame:
    """Summarize step durations in successful runs, measured from each log entry to the next.

    Quantiles are exact. They are computed from a histogram, so no task holds all samples for a step.
    """
    entries = F.col("entries")

    def to_step_duration(entry: Column, index: Column) -> Column:
        seconds = seconds_between(entry["time"], F.get(entries, index + 1)["time"])
        return F.struct(
            entry["message"].alias("step"), (seconds * 1000).cast("bigint").alias("ms")
        )

    success_logs = run_log.filter(F.col("status") == "success").select(
        log_entries(F.col("logs")).alias("entries")
    )
    histogram = materialize(
        success_logs.select(F.inline(F.transform(entries, to_step_duration)))
        .dropna()
        .groupBy("step", "ms")
        .count()
    )
    totals = histogram.groupBy("step").agg(F.sum("count").alias("samples"))
    cumulative = (
        OrderedGroups.of(histogram, ["step"], ["ms"])
        .scan(at_or_below=running_sum(F.col("count")))
        .rows()
    )

    def quantile(percentile: int) -> Column:
        return F.min(
            F.when(
                F.col("at_or_below") * 100 >= F.col("samples") * percentile, F.col("ms")
            )
        )

    return (
        lookup_join(cumulative, totals, ["step"], "inner")
        .groupBy("step", "samples")
        .agg(
            F.sum(F.col("ms") * F.col("count")).alias("total_ms"),
            quantile(50).alias("median_ms"),
            quantile(95).alias("p95_ms"),
            F.max("ms").alias("max_ms"),
        )
    )


def run_config_changes(run_log: DataFrame) -> DataFrame:
    """List the settings added, removed or changed between consecutive runs of each ETL job."""
    config = F.col("config")
    blanked_values = F.map_values(F.from_json(blank_string_values(config), JSON_OBJECT))
    has_only_strings = F.forall(
        blanked_values, lambda value: json_value_type(value).eqNullSafe("string")
    )
    starts = run_log.filter(
        _is_start()
        & parse_json_strict(config, JSON_OBJECT).isNotNull()
        & has_only_strings
    )
    runs = first_per_key(
        starts.select(*RUN_KEY, "logged_at", "config"), RUN_KEY, ["logged_at"]
    )
    ordered_runs = OrderedGroups.of(materialize(runs), ["etl_name"], ["run_id"])
    with_previous = ordered_runs.scan(
        before=previous_non_null(F.struct("run_id", "config"))
    ).rows()

    def parse_config(column: str) -> Column:
        return F.map_from_entries(deduplicate_entries(F.from_json(column, JSON_OBJECT)))

    changed_runs = with_previous.filter(config != F.col("before.config"))
    parsed = changed_runs.withColumns(
        {"old": parse_config("before.config"), "new": parse_config("config")}
    )
    setting_values = parsed.withColumn(
        "setting", F.explode(F.array_union(F.map_keys("old"), F.map_keys("new")))
    ).select(
        *RUN_KEY,
        "setting",
        F.col("before.run_id").alias("previous_run_id"),
        F.try_element_at("old", "setting").alias("old_value"),
        F.try_element_at("new", "setting").alias("new_value"),
    )
    return setting_values.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
