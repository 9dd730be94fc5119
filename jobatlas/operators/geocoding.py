"""Standardise free-text locations with a gazetteer join instead of one geocoding call per location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.places import (
    SKIPPED,
    UNKNOWN,
    address_city,
    address_country,
    names_no_place,
)
from jobatlas.functions.text import strip
from jobatlas.operators.lookup import Lookup


class Gazetteer:
    """A lookup table of (query, address), where `query` is a unique, lower-case, trimmed location string.

    A null address means that geocoding returned no result for the query.
    """

    def __init__(self, entries: DataFrame):
        address = F.col("address")
        self.entries = entries.filter(address.isNotNull())
        self.places = self.entries.select(
            "query",
            address_city(address).alias("city"),
            address_country(address).alias("country"),
        )
        lookup_df = self.places.toDF("_query", "found_city", "found_country")
        # Neither city nor country is longer than the address, so the size can be bounded without parsing it.
        self._lookup = Lookup(
            lookup_df,
            ["_query"],
            bounded_by=self.entries.withColumn("country", address),
        )

    def find(self, df: DataFrame, location: Column) -> DataFrame:
        """Add `found_city` and `found_country` for a lower-cased location; null if skipped or not found."""
        keyed_df = df.withColumn(
            "_query", F.when(~names_no_place(location), strip(location))
        )
        return self._lookup.attach(keyed_df).drop("_query")

    def geocode(
        self, df: DataFrame, location: Column, skipped: Column | str = SKIPPED
    ) -> DataFrame:
        """Set `city_geopy` and `country_geopy` from a lower-cased location. No rows are added or dropped.

        Both are set to `skipped` if the location is not a geographic place, and to 'unknown' if it is not found.
        """
        default = F.when(names_no_place(location), skipped).otherwise(UNKNOWN)
        cols = {
            "city_geopy": F.coalesce("found_city", default),
            "country_geopy": F.coalesce("found_country", default),
        }
        return (
            self.find(df, location)
            .withColumns(cols)
            .drop("found_city", "found_country")
        )
