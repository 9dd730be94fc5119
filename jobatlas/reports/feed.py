"""Reports on the delivery history of postings, which the upserted tables do not retain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.functions.digests import digest, hash_if_long
from jobatlas.operators.cleaning import clean_key
from jobatlas.operators.keyed import flag_existing
from jobatlas.operators.lookup import lookup_join
from jobatlas.operators.ordered import OrderedGroups, previous_non_null
from jobatlas.schemas import DELIVERY_ORDER, JOB_KEY, POSTING
from jobatlas.sources.folders import materialize

VERSION_FIELDS = ("role", "location", "employment_type", "remote")


def posting_versions(deliveries: DataFrame) -> DataFrame:
    """Build each posting's version history with validity intervals (SCD Type 2). Any field change starts a version."""
    content_hash = digest(*POSTING.names).alias("content")
    projected = deliveries.filter(F.col("id").isNotNull()).select(
        "id", *DELIVERY_ORDER, *VERSION_FIELDS, content_hash
    )
    versions = OrderedGroups.of(projected, ["id"], DELIVERY_ORDER, distinct=True).runs(
        F.struct("fetched_at", "content"),
        lambda previous, current: previous["content"] != current["content"],
    )
    return versions.select(
        "id",
        F.col("run_number").cast("int").alias("version"),
        F.col("first.fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        F.col("run_length").alias("deliveries"),
        *VERSION_FIELDS,
    )


def posting_field_edits(deliveries: DataFrame) -> DataFrame:
    """Count each field's changes between consecutive deliveries of a posting, and the postings affected.

    `silent_edits` leave `date_posted` unchanged, so incremental replication on that column misses them.
    """
    fields = [name for name in POSTING.names if name != "id"]
    compare_cols = (
        hash_if_long(F.col(name)).alias(name) if name == "text" else name
        for name in fields
    )
    projected = deliveries.filter(F.col("id").isNotNull()).select(
        "id", *DELIVERY_ORDER, F.struct(*compare_cols).alias("now")
    )
    with_previous = (
        OrderedGroups.of(projected, ["id"], DELIVERY_ORDER, distinct=True)
        .scan(before=previous_non_null(F.col("now")))
        .rows()
    )

    def is_unchanged(name: str) -> Column:
        return F.col(f"now.{name}").eqNullSafe(F.col(f"before.{name}"))

    changed_field = F.explode(
        F.array_compact(
            F.array(*(F.when(~is_unchanged(name), name) for name in fields))
        )
    )
    edits = with_previous.filter(F.col("before").isNotNull()).select(
        "id",
        changed_field.alias("field"),
        is_unchanged("date_posted").alias("is_silent"),
    )
    return edits.groupBy("field").agg(
        F.count("*").alias("edits"),
        F.count_if("is_silent").alias("silent_edits"),
        F.count_distinct("id").alias("postings"),
    )


def postings_missed_by_refresh(deliveries: DataFrame) -> DataFrame:
    """Find postings left missing ('never_loaded') or stale ('behind') by an initial load plus first-page refreshes."""
    first_fetch_id = deliveries.agg(
        F.min(F.struct("fetched_at", "fetch_id"))["fetch_id"]
    ).first()[0]
    is_loaded = (F.col("page") == 1) | (F.col("fetch_id") == F.lit(first_fetch_id))
    sort_key = F.struct(*DELIVERY_ORDER)
    postings = (
        deliveries.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max(sort_key)["delivery_id"].alias("latest_delivery_id"),
            F.max(F.when(is_loaded, sort_key))["delivery_id"].alias(
                "loaded_delivery_id"
            ),
            F.min("page").alias("best_page"),
        )
    )
    latest_id = F.col("latest_delivery_id")
    loaded_id = F.col("loaded_delivery_id")
    state = (
        F.when(loaded_id.isNull(), "never_loaded").otherwise("behind").alias("state")
    )
    return postings.filter(~loaded_id.eqNullSafe(latest_id)).select(
        "id", state, latest_id, loaded_id, "best_page"
    )


def refresh_depth_coverage(deliveries: DataFrame) -> DataFrame:
    """Count postings by the lowest page number they appeared on, with cumulative coverage at each refresh depth."""
    min_pages = (
        deliveries.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("page").alias("pages"))
    )
    # The unpartitioned windows below only process one row per page number.
    depths = min_pages.groupBy("pages").agg(F.count("*").alias("postings"))
    covered = F.sum("postings").over(Window.orderBy("pages"))
    return depths.withColumns(
        {
            "covered": covered,
            "coverage": covered / F.sum("postings").over(Window.partitionBy()),
        }
    )


def posting_lifetimes(deliveries: DataFrame, grace_days: int = 14) -> DataFrame:
    """Estimate the share of each job board's postings still open more than `days` days after they were first seen.

    A posting seen within `grace_days` of the last fetch date may still be open. Treating it as
    closed would underestimate lifetimes, so it is right-censored, as in the Kaplan-Meier estimator.
    """
    fetch_date = F.col("fetched_at").cast("date")
    last_fetch_date = deliveries.agg(F.max(fetch_date)).first()[0]
    listings = (
        deliveries.filter(F.col("id").isNotNull())
        .groupBy("source", "id")
        .agg(
            F.datediff(F.max(fetch_date), F.min(fetch_date)).alias("days"),
            (F.datediff(F.lit(last_fetch_date), F.max(fetch_date)) >= grace_days).alias(
                "has_closed"
            ),
        )
    )
    # The windows below only process one row per job board and lifetime in days.
    lifetimes = listings.groupBy("source", "days").agg(
        F.count("*").alias("ended"), F.count_if("has_closed").alias("closed")
    )
    source_window = Window.partitionBy("source")
    risk_table = lifetimes.withColumn(
        "at_risk", F.sum("ended").over(source_window.orderBy(F.desc("days")))
    )
    survival_rate = F.product(1 - F.col("closed") / F.col("at_risk")).over(
        source_window.orderBy("days")
    )
    return risk_table.select(
        "source", "days", "at_risk", "closed", survival_rate.alias("still_open")
    )


def open_postings_per_day(deliveries: DataFrame) -> DataFrame:
    """Count open postings per job board and day, treating a posting as open from its first to its last fetch date.

    Only open and close events are aggregated; the days between are filled in from a running sum.
    """
    fetch_date = F.col("fetched_at").cast("date")
    listings = deliveries.filter(F.col("id").isNotNull()).groupBy("source", "id")
    spans = listings.agg(F.array(F.min(fetch_date), F.max(fetch_date)).alias("span"))
    changes = (
        spans.select("source", F.posexplode("span").alias("end", "day"))
        .groupBy("source", "day")
        .agg(
            F.count_if(F.col("end") == 0).alias("opened"),
            F.count_if(F.col("end") == 1).alias("closed"),
        )
    )
    source_window = Window.partitionBy("source").orderBy("day")
    intervals = changes.withColumns(
        {
            "still_open": F.sum(F.col("opened") - F.col("closed")).over(source_window),
            "days": F.coalesce(
                F.datediff(F.lead("day").over(source_window), "day"), F.lit(1)
            ),
        }
    )
    calendar = intervals.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    opened, closed = (
        F.when(F.col("later") == 0, F.col(name)).otherwise(0)
        for name in ("opened", "closed")
    )
    return calendar.select(
        "source",
        F.date_add("day", "later").alias("day"),
        (F.col("still_open") + closed).alias("open_postings"),
        opened.alias("opened"),
        closed.alias("closed"),
    )


def flag_existing_keys(deliveries: DataFrame, jobs: DataFrame) -> DataFrame:
    """For each delivered job id and title, flag whether the id and the composite key exist in the warehouse."""
    delivered_keys = materialize(
        deliveries.filter(F.col("id").isNotNull()).select(*clean_key()).distinct()
    )
    delivered_ids = delivered_keys.select("job_id").distinct()
    existing_ids = materialize(
        flag_existing(delivered_ids, jobs, ["job_id"], "id_exists").filter("id_exists")
    )
    with_id_flag = lookup_join(delivered_keys, existing_ids, ["job_id"]).fillna(
        {"id_exists": False}
    )
    return flag_existing(with_id_flag, jobs, JOB_KEY, "key_exists")
