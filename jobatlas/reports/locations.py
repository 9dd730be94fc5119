"""Reports on the geocoding of free-text locations and gaps in gazetteer coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.places import (
    PLACE_SEPARATORS,
    SKIPPED,
    UNKNOWN,
    city_country_label,
    geocoded_place,
    is_onsite,
    is_known_place,
    mentions_remote,
    names_no_place,
)
from jobatlas.functions.text import MISSING, strip
from jobatlas.operators.cleaning import get_latest_postings
from jobatlas.operators.components import connected_components, shared_value_links
from jobatlas.operators.geocoding import Gazetteer
from jobatlas.operators.keyed import first_per_key
from jobatlas.operators.lookup import lookup_join
from jobatlas.operators.similar_text import edit_distance_join
from jobatlas.reports.cities import populated_cities
from jobatlas.schemas import JOB_KEY, PLACE
from jobatlas.sources.folders import materialize


def distinct_locations(postings: DataFrame) -> DataFrame:
    """Return the distinct non-missing locations as `job_location`, lowercased but not trimmed."""
    locations = postings.select(F.lower("location").alias("job_location"))
    return locations.filter(F.col("job_location") != MISSING).distinct()


def resolve_locations(postings: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Map each distinct location to its geocoded city and country."""
    return gazetteer.geocode(distinct_locations(postings), F.col("job_location"))


def location_coverage(
    postings: DataFrame, gazetteer: Gazetteer, population: DataFrame
) -> DataFrame:
    """Flag whether each resolved location's city is in the city list."""
    resolved = resolve_locations(postings, gazetteer).filter(
        ~F.col("city_geopy").isin(SKIPPED, UNKNOWN)
    )
    joined = resolved.select("job_location", *geocoded_place()).join(
        populated_cities(population), list(PLACE), "left"
    )
    return joined.select(
        "job_location",
        *PLACE,
        "rank",
        "population",
        F.col("rank").isNotNull().alias("covered"),
    )


def onsite_postings(postings: DataFrame) -> DataFrame:
    """Return postings that are on-site according to both the `remote` flag and the location text."""
    return postings.filter(is_onsite(F.col("remote"), F.lower("location")))


def geocode_onsite_jobs(deliveries: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return all deliveries, adding a geocoded city and country for locations used by any on-site posting."""
    location = F.lower("location")
    onsite_flag = is_onsite(F.col("remote"), location).alias("onsite")
    flagged = deliveries.select(
        "delivery_id", "id", location.alias("location"), onsite_flag
    )
    onsite_locations = flagged.filter("onsite").select("location").distinct()
    location_map = materialize(
        gazetteer.geocode(onsite_locations, F.col("location"), skipped=UNKNOWN)
    )
    geocoded = lookup_join(flagged.distinct(), location_map, ["location"])
    return geocoded.select(*flagged.columns, "city_geopy", "country_geopy")


def unresolved_locations(deliveries: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """List the trimmed locations missing from the gazetteer, with counts of affected deliveries and postings."""
    per_posting = (
        _filter_unresolved(
            deliveries.select("delivery_id", "id", "fetched_at", "location"), gazetteer
        )
        .distinct()
        .groupBy("location", "id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    return per_posting.groupBy("location").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("id").alias("postings"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def suggest_location_aliases(
    postings: DataFrame, gazetteer: Gazetteer, max_edits: int = 2, min_length: int = 5
) -> DataFrame:
    """Suggest the closest gazetteer entry by edit distance for each unresolved location.

    Locations shorter than `min_length` are skipped because they match too many entries.
    """
    locations = postings.select("location").distinct()
    unresolved = (
        _filter_unresolved(locations, gazetteer)
        .filter(F.length("location") >= min_length)
        .distinct()
    )
    candidates = edit_distance_join(
        unresolved, gazetteer.entries, "location", "query", max_edits
    )
    best_matches = first_per_key(candidates, ["location"], ["distance", "query"])
    return best_matches.select(
        "location", F.col("query").alias("suggested_query"), "distance", "address"
    )


def learn_gazetteer_entries(jobs: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Derive missing (query, address) gazetteer entries from previously geocoded postings.

    This can bootstrap an empty gazetteer. If a location has conflicting addresses, the most frequent
    is chosen, and `agreement` is its share of the location's geocoded `postings`.
    """
    location = F.lower("job_location")
    city = F.col("city_geopy")
    country = F.col("country_geopy")
    geocode_counts = (
        jobs.filter(is_known_place())
        .groupBy("job_location", city, country)
        .count()
        .filter(~names_no_place(location))
    )
    address = F.when(city == country, country).otherwise(
        city_country_label(city, country)
    )
    address_counts = (
        gazetteer.find(geocode_counts, location)
        .filter(F.col("found_city").isNull())
        .groupBy(strip(location).alias("query"), address.alias("address"))
        .agg(F.sum("count").alias("votes"))
    )
    return address_counts.groupBy("query").agg(
        F.min_by("address", F.struct(-F.col("votes"), "address")).alias("address"),
        F.sum("votes").alias("postings"),
        (F.max("votes") / F.sum("votes")).alias("agreement"),
    )


def _filter_unresolved(postings: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return rows whose gazetteer lookup finds no match, with the location lowercased and trimmed."""
    location = F.lower("location")
    lookup_results = gazetteer.find(
        postings.filter(~names_no_place(location)), location
    )
    unmatched = lookup_results.filter(F.col("found_city").isNull())
    return unmatched.select(*postings.columns).withColumn("location", strip(location))


def location_quality_by_source(
    deliveries: DataFrame, gazetteer: Gazetteer
) -> DataFrame:
    """Count geocoding outcomes and conflicts between location and `remote` in each job board's latest postings."""
    latest_postings = get_latest_postings(deliveries, "source", "location", "remote")
    location_counts = latest_postings.groupBy(
        "source", F.lower("location").alias("location"), "remote"
    ).count()
    location = F.col("location")
    is_missing = location.isNull() | (location == MISSING)
    is_resolved = F.col("found_city").isNotNull()

    def count_postings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        gazetteer.find(location_counts, location)
        .groupBy("source")
        .agg(
            F.sum("count").alias("postings"),
            count_postings_if(is_missing).alias("missing"),
            count_postings_if(~is_missing & names_no_place(location)).alias("skipped"),
            count_postings_if(is_resolved).alias("resolved"),
            count_postings_if(~is_resolved & ~names_no_place(location)).alias(
                "unresolved"
            ),
            (count_postings_if(is_resolved) / F.sum("count")).alias("resolved_share"),
            count_postings_if(~F.col("remote") & mentions_remote(location)).alias(
                "flag_conflicts"
            ),
        )
    )


def split_multi_city_locations(jobs: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Explode multi-city postings into one row per city, with weights that sum to 1 for each posting."""
    location = F.lower("job_location")
    location_parts = (
        jobs.filter(location.rlike(PLACE_SEPARATORS))
        .select(*JOB_KEY, F.explode(F.split(location, PLACE_SEPARATORS)).alias("piece"))
        .withColumn("piece", strip(F.col("piece")))
        .filter(F.col("piece") != "")
    )
    # Exclude country-only matches, where the city equals the country.
    cities = gazetteer.find(location_parts, F.col("piece")).filter(
        F.col("found_city") != F.col("found_country")
    )
    place = F.struct(
        F.col("found_city").alias("city"), F.col("found_country").alias("country")
    )
    multi_city_jobs = (
        cities.groupBy(*JOB_KEY)
        .agg(F.collect_set(place).alias("pairs"))
        .filter(F.size("pairs") >= 2)
    )
    return multi_city_jobs.select(
        *JOB_KEY, F.inline("pairs"), (1 / F.size("pairs")).alias("weight")
    )


def merge_place_aliases(jobs: DataFrame) -> DataFrame:
    """Group aliases of the same place, using the one with the most postings as the canonical name.

    Two cities in the same country are aliases if the same location text was ever geocoded to both.
    """
    geocode_counts = materialize(
        jobs.filter(is_known_place()).groupBy(*geocoded_place(), "job_location").count()
    )
    node = F.to_json(F.array(*PLACE)).alias("node")
    node_values = geocode_counts.select(
        node, F.struct("country", "job_location").alias("value")
    )
    aliases = connected_components(shared_value_links(node_values))
    places = (
        geocode_counts.groupBy(*PLACE)
        .agg(F.sum("count").alias("num_of_jobs"))
        .select("*", node)
    )
    with_root = places.join(aliases, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    groups = with_root.groupBy("root").agg(
        F.min_by("city", F.struct(-F.col("num_of_jobs"), "city")).alias("main_city"),
        F.count("*").alias("group_size"),
        F.sum("num_of_jobs").alias("group_jobs"),
    )
    return with_root.join(groups, "root").select(
        *PLACE, "num_of_jobs", "main_city", "group_size", "group_jobs"
    )
