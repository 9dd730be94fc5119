"""Prepare city lists for joining postings to population data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.places import (
    REMOTE,
    UNKNOWN,
    city_country_label,
    mentions_remote,
)
from jobatlas.operators.geocoding import Gazetteer
from jobatlas.operators.keyed import first_per_key
from jobatlas.plans.serving import serving_population
from jobatlas.schemas import CITY, CSV_LINE, LISTED_CITY
from jobatlas.sources.city_lists import parse_city_lines
from jobatlas.sources.csv_files import export_csv, read_csv
from jobatlas.sources.folders import materialize
from jobatlas.sources.store import Store


def geocode_cities(cities: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Lower-case a city list, then add a 'city, country' `location` and its geocoded city and country."""
    lowercased = cities.withColumns(
        {name: F.lower(name) for name in ("city", "country", "type")}
    )
    labelled = lowercased.withColumn(
        "location", city_country_label(F.col("city"), F.col("country"))
    )
    location = F.col("location")
    skipped_value = F.when(mentions_remote(location), REMOTE).otherwise(UNKNOWN)
    return gazetteer.geocode(labelled, location, skipped_value).select(*CITY.names)


def prepare_city_list(csv_path: str, gazetteer: Gazetteer, store: Store) -> DataFrame:
    """Geocode a downloaded CSV city list and return the prepared list that the main job loads.

    Writes three CSV folders: `cities_geocoded` with all rows, `cities_not_found` with the
    locations that need a gazetteer entry, and `cities_prepared` with the matched rows.
    """
    cities = read_csv(store.spark, csv_path, LISTED_CITY)
    geocoded = export_csv(
        geocode_cities(cities, gazetteer), store.path("cities_geocoded")
    )
    is_matched = F.col("city_geopy") != UNKNOWN
    export_csv(
        geocoded.filter(~is_matched).select("location").dropna().distinct(),
        store.path("cities_not_found"),
    )
    return export_csv(geocoded.filter(is_matched), store.path("cities_prepared"))


def standardize_cities(cities: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Replace each row's city and country with the gazetteer values, looked up by city name only."""
    return serving_population(
        gazetteer.geocode(cities.withColumn("type", F.lower("type")), F.lower("city"))
    )


def load_city_lists(lines: DataFrame, store: Store) -> DataFrame:
    """Parse the lines of downloaded files, overwrite the typed `city_lists` table, and return it.

    Deduplicates by file and rank, keeping the first valid line. Invalid and duplicate lines are
    written to `quarantined_city_lines` with a rejection reason.
    """
    parsed = materialize(parse_city_lines(lines))
    deduplicated = first_per_key(
        parsed.filter(F.col("reason").isNull()),
        ["file_name", "rank"],
        ["line_no", "line_id"],
    )
    stored = store.replace(
        "city_lists",
        deduplicated.select("line_id", "file_name", "line_no", *LISTED_CITY.names),
    )
    rejected = parsed.join(stored, "line_id", "left_anti").select(
        *CSV_LINE.names, "reason"
    )
    store.replace(
        "quarantined_city_lines", rejected.fillna({"reason": "repeated_rank"})
    )
    return stored.drop("line_id")
