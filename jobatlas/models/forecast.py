"""Top-down forecasts of monthly posting counts per place.

Most places have too few postings to fit individual models. Instead, the market total is forecast
with a damped trend and allocated to places by their recency-weighted share.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.places import geocoded_place, is_known_place
from jobatlas.schemas import PLACE
from jobatlas.sources.folders import materialize

# Half-lives, in months, of the observation weights for the market trend and for each place's share.
TREND_HALF_LIFE = 3
SHARE_HALF_LIFE = 18
# Fraction of the previous month's growth that carries over to each forecast month.
DAMPING = 0.7


def forecast_city_postings(
    jobs: DataFrame, first_month: date = date(2024, 7, 1), months: int = 6
) -> DataFrame:
    """Return forecast and actual posting counts for `months` months from `first_month`, fitted on earlier data only."""
    date_posted = F.col("date_posted")
    offset = (
        (F.year(date_posted) - first_month.year) * 12
        + F.month(date_posted)
        - first_month.month
    )
    eligible_jobs = jobs.filter(is_known_place() & (offset < months))
    monthly_counts = materialize(
        eligible_jobs.groupBy(*geocoded_place(), offset.alias("ahead")).count()
    )
    offset, count = F.col("ahead"), F.col("count")
    # Safe to collect: one row per calendar month of history.
    market_totals = dict(
        monthly_counts.filter(offset < 0).groupBy("ahead").agg(F.sum(count)).collect()
    )
    market_weight = sum(
        total * 2 ** (month / SHARE_HALF_LIFE) for month, total in market_totals.items()
    )

    places = monthly_counts.groupBy(*PLACE).agg(
        F.sum(F.when(offset < 0, count * F.pow(2.0, offset / SHARE_HALF_LIFE))).alias(
            "weight"
        ),
        F.array(
            *(
                F.sum(F.when(offset == month, count).otherwise(0))
                for month in range(months)
            )
        ).alias("actual"),
    )
    rows = places.filter(F.col("weight").isNotNull()).select(
        "*", F.posexplode("actual").alias("ahead", "actual_jobs")
    )
    share = F.col("weight") / (market_weight or 1.0)
    return rows.select(
        *PLACE,
        F.add_months(F.lit(first_month.replace(day=1)), offset).alias("month"),
        (
            share * F.get(F.lit(_forecast_market_totals(market_totals, months)), offset)
        ).alias("forecast_jobs"),
        "actual_jobs",
    )


def _forecast_market_totals(history: Mapping[int, int], months: int) -> list[float]:
    """Forecast totals for month offsets 0, 1, ... from offsets ..., -2, -1. Missing months count as zero."""
    offsets = np.arange(min(history, default=-1), 0)
    totals = np.array([history.get(month, 0) for month in offsets], dtype=float)
    trend, level = 0.0, totals[-1]
    if len(offsets) > 2:
        trend, level = np.polyfit(
            offsets + 1, totals, 1, w=np.sqrt(2.0 ** (offsets / TREND_HALF_LIFE))
        )
    return np.maximum(
        level + trend * np.cumsum(DAMPING ** np.arange(1, months + 1)), 0.0
    ).tolist()
