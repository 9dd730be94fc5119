"""Expressions for location strings, addresses and the normalized (city, country) pair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobatlas.functions.text import MISSING, strip

# Sentinel values for both city and country when geocoding was skipped or found no match.
SKIPPED = "nan"
UNKNOWN = "unknown"

REMOTE = "remote"

# Keywords that identify an address component as the settlement, matched as substrings.
SETTLEMENT_WORDS = ("city", "town", "village", "municipality")

# Delimiters in a location string that lists multiple places.
PLACE_SEPARATORS = r"[,;/|()]| or | and "


def mentions_remote(location: Column) -> Column:
    """Check whether a lowercased location mentions remote work."""
    return location.contains(REMOTE)


def names_no_place(location: Column) -> Column:
    """Check whether to skip geocoding a lowercased location: 'remote' and 'none' would match real villages."""
    return location.isNull() | location.isin("na", MISSING) | mentions_remote(location)


def is_onsite(is_remote: Column, location: Column) -> Column:
    """Check whether both the remote flag and the lowercased location indicate on-site work. Never null."""
    return F.coalesce(~is_remote & ~mentions_remote(location), F.lit(False))


def address_country(address: Column) -> Column:
    """Extract the last comma-separated component of an address, trimmed and lowercased."""
    return F.lower(strip(F.substring_index(address, ",", -1)))


def address_city(address: Column) -> Column:
    """Extract the city component of an address, trimmed and lowercased.

    With three or more components, prefer the third-last and then the second-last if it contains
    a settlement keyword. Otherwise, fall back to the first component.
    """

    def match_settlement(from_end: int) -> Column:
        component = F.substring_index(
            F.substring_index(address, ",", -from_end), ",", 1
        )
        return F.when(F.lower(component).rlike("|".join(SETTLEMENT_WORDS)), component)

    settlement = F.when(
        address.like("%,%,%"), F.coalesce(match_settlement(3), match_settlement(2))
    )
    return F.lower(strip(F.coalesce(settlement, F.substring_index(address, ",", 1))))


def city_country_label(city: Column, country: Column) -> Column:
    """Return 'city, country', or null if either input is null."""
    return F.concat(city, F.lit(", "), country)


def geocoded_place() -> list[Column]:
    """Return the geocoded columns of a posting or city, aliased to `city` and `country`."""
    return [F.col("city_geopy").alias("city"), F.col("country_geopy").alias("country")]


def has_city_and_country() -> Column:
    """Check whether the geocoded city and country are both non-null."""
    return F.col("city_geopy").isNotNull() & F.col("country_geopy").isNotNull()


def is_known_place() -> Column:
    """Check whether the geocoded city and country are both non-null and neither is a sentinel value."""
    return (
        has_city_and_country()
        & ~F.col("city_geopy").isin(SKIPPED, UNKNOWN)
        & ~F.col("country_geopy").isin(SKIPPED, UNKNOWN)
    )
