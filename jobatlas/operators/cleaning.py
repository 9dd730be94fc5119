"""Transform API postings into the raw and clean warehouse schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.dates import parse_iso_time
from jobatlas.functions.keywords import keywords_to_text
from jobatlas.functions.places import SKIPPED
from jobatlas.functions.text import MISSING, lower_text
from jobatlas.operators.geocoding import Gazetteer
from jobatlas.operators.keyed import last_per_key
from jobatlas.schemas import DELIVERY_ORDER, JOB_KEY, POSTING

# Maps API field names to clean table column names, where they differ.
COLUMN_RENAMES = {
    "id": "job_id",
    "role": "job_title",
    "location": "job_location",
    "text": "job_description",
}


def has_bad_date() -> Column:
    """Check whether `date_posted` is present but unparseable. Null dates are valid."""
    return (
        F.col("date_posted").isNotNull() & parse_iso_time(F.col("date_posted")).isNull()
    )


def rejection_reason() -> Column:
    """Return the reason a posting fails validation ('null_id' or 'bad_date'), or null if it is valid."""
    return F.when(F.col("id").isNull(), "null_id").when(has_bad_date(), "bad_date")


def accepted_postings(postings: DataFrame) -> DataFrame:
    return postings.filter(rejection_reason().isNull())


def rejected_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that `clean_postings` rejects, with all original columns and a `reason`."""
    return postings.withColumn("reason", rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def clean_key() -> list[Column]:
    """Return expressions for the clean table's key columns, `job_id` and `job_title`."""
    return [
        lower_text(F.col(name)).alias(COLUMN_RENAMES[name]) for name in ("id", "role")
    ]


def clean_postings(
    postings: DataFrame, gazetteer: Gazetteer, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns and the 15 clean columns: renamed, lowercased and geocoded, with dates in UTC.

    Postings without a location get a null city and country, to distinguish them from those skipped by geocoding.
    """
    return _apply_cleaning(accepted_postings(postings), gazetteer, keep)


def clean_latest_postings(
    postings: DataFrame, gazetteer: Gazetteer, order_by: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Clean the latest record for each job ID and title, retaining the `order_by` columns.

    Deduplication runs first, so superseded records are never cleaned or geocoded.
    """
    keyed = accepted_postings(postings).select(*order_by, *POSTING.names, *clean_key())
    return _apply_cleaning(last_per_key(keyed, JOB_KEY, order_by), gazetteer, order_by)


def _apply_cleaning(
    postings: DataFrame, gazetteer: Gazetteer, keep: Sequence[str]
) -> DataFrame:
    def clean_column(name: str) -> Column:
        if name == "date_posted":
            return parse_iso_time(F.col(name))
        return lower_text(
            keywords_to_text(F.col(name)) if name == "keywords" else F.col(name)
        )

    jobs = postings.select(
        *keep,
        *(
            clean_column(name).alias(COLUMN_RENAMES.get(name, name))
            for name in POSTING.names
        ),
    )
    location = F.col("job_location")
    return gazetteer.geocode(
        jobs, location, skipped=F.when(location != MISSING, SKIPPED)
    )


def raw_postings(postings: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the 13 source fields as uncleaned strings: `remote` as 'true' or 'false', `keywords` as a JSON array."""
    string_cols = {
        "remote": F.col("remote").cast("string"),
        "keywords": F.to_json("keywords"),
    }
    return postings.select(*POSTING.names, *extra_cols).withColumns(string_cols)


def get_latest_postings(deliveries: DataFrame, *columns: str | Column) -> DataFrame:
    """Return `id`, the `DELIVERY_ORDER` columns and `columns` from the latest delivery of each posting."""
    projected = deliveries.filter(F.col("id").isNotNull()).select(
        "id", *DELIVERY_ORDER, *columns
    )
    return last_per_key(projected, ["id"], DELIVERY_ORDER)
