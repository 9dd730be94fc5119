"""Geocode free-text locations that an exact lookup misses: street addresses, lists, typos and mixed phrases.

The gazetteer is indexed by normalized place name. Each location is split into segments, and their
word n-grams are looked up in the index, with fuzzy matching by edit distance for segments that are
not themselves a known name. The highest-ranked candidate place is selected for each location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.functions.digests import digest
from jobatlas.functions.places import PLACE_SEPARATORS, names_no_place
from jobatlas.functions.text import fold
from jobatlas.operators.geocoding import Gazetteer
from jobatlas.operators.lookup import Lookup
from jobatlas.operators.similar_text import edit_distance_join
from jobatlas.reports.locations import distinct_locations
from jobatlas.schemas import PLACE
from jobatlas.sources.folders import materialize

# Stop words that appear around a place name but are not part of it.
FILLER_WORDS = (
    "remote",
    "remotely",
    "fully",
    "possible",
    "hybrid",
    "on site",
    "onsite",
    "anywhere",
    "greater",
    "area",
)
# Street name suffixes.
STREET_WORDS = (
    "street",
    "st",
    "road",
    "rd",
    "lane",
    "ln",
    "avenue",
    "ave",
    "boulevard",
    "blvd",
    "drive",
    "way",
)

MAX_EDITS = 2
# A name with fewer unedited characters than this must match a whole segment exactly.
MIN_INTACT = 4
# Score penalty per edit, measured in matching characters.
EDIT_PENALTY = 2


def geocode_free_text(postings: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return one row per lowercased location with its most likely place.

    `precision` is 'city', or 'country' with a null city. `method` is 'exact' for a gazetteer entry, 'phrase'
    for a name within the text, 'fuzzy' for a match at edit distance `edits`, and 'unresolved' otherwise.
    """
    location = F.col("job_location")
    # Each location explodes into many phrases, so key them by digest rather than by the potentially long text.
    locations = distinct_locations(postings).withColumn(
        "text_id", digest("job_location")
    )
    lookup_results = materialize(gazetteer.find(locations, location))
    is_exact = F.col("found_city").isNotNull()
    best_matches = _select_best_mentions(
        _find_mentions(
            _split_locations(lookup_results.filter(~is_exact)),
            materialize(_build_name_index(gazetteer)),
        )
    )

    city = F.coalesce("found_city", "city")
    country = F.coalesce("found_country", "country")
    method = (
        F.when(is_exact, "exact")
        .when(F.col("edits") == 0, "phrase")
        .when(F.col("edits") > 0, "fuzzy")
    )
    return lookup_results.join(best_matches, "text_id", "left").select(
        location,
        F.nullif(city, country).alias("city"),
        country.alias("country"),
        F.when(city == country, "country")
        .when(city != country, "city")
        .alias("precision"),
        method.otherwise("unresolved").alias("method"),
        F.col("name").alias("matched_name"),
        "edits",
    )


def _normalize_name(text: Column) -> Column:
    """Strip accents, punctuation and filler words from a name, and collapse whitespace."""
    words = F.regexp_replace(
        F.regexp_replace(fold(text), "['’.]", ""), r"[^\p{L}\p{M}\p{N}]+", " "
    )
    return F.trim(
        F.regexp_replace(words, rf"(?:^| )(?:{'|'.join(FILLER_WORDS)})(?= |$)", "")
    )


def _build_name_index(gazetteer: Gazetteer) -> DataFrame:
    """Map normalized names to candidate places, as (name, city, country, is_default, entries) rows.

    The query 'springfield (spi), illinois' yields 'springfield' and 'spi' as aliases for its city,
    and 'illinois' as an alias for its country. `is_default` marks the place a name resolves to without
    context, and `entries` is a proxy for how well known the place is.
    """
    query = F.col("query")
    city = F.col("city")
    country = F.col("country")
    first_segment = F.split(query, PLACE_SEPARATORS)[0]

    def build_alias(
        text: Column, target_city: Column, is_default: Column | bool = False
    ) -> Column:
        return F.struct(
            text.alias("text"),
            target_city.alias("city"),
            country,
            F.lit(is_default).alias("is_default"),
        )

    aliases = F.array(
        build_alias(first_segment, city, first_segment == query),
        build_alias(F.regexp_extract(query, r"\((.*?)\)", 1), city),
        build_alias(F.regexp_extract(query, r",([^,(]*)", 1), country),
        build_alias(city, city),
        build_alias(country, country, is_default=True),
    )
    aliases_df = (
        gazetteer.places.filter(~names_no_place(query))
        .select(F.inline(aliases))
        .filter(F.col("text") != "")
    )
    return (
        aliases_df.groupBy(*aliases_df.columns)
        .count()
        .groupBy(_normalize_name(F.col("text")).alias("name"), *PLACE)
        .agg(
            F.bool_or("is_default").alias("is_default"), F.sum("count").alias("entries")
        )
    )


def _split_locations(locations: DataFrame) -> DataFrame:
    """Split locations into ordered, normalized segments. Strip streets, which are often named after other towns."""
    segments = locations.select(
        "text_id",
        F.posexplode(F.split("job_location", PLACE_SEPARATORS)).alias("at", "text"),
    )
    street_pattern = rf"^\d+\w? .+? (?:{'|'.join(STREET_WORDS)})(?: |$)"
    normalized = F.regexp_replace(_normalize_name(F.col("text")), street_pattern, "")
    return materialize(
        segments.select("text_id", "at", normalized.alias("piece"))
    ).filter(F.col("piece") != "")


def _find_mentions(segments: DataFrame, index: DataFrame) -> DataFrame:
    """Return candidate places and edit distances for each `phrase` (words `first` to `last` of a segment)."""
    name_lookup = Lookup(index, ["name"])
    max_words = index.agg(F.max(F.size(F.split("name", " ")))).first()[0] or 1
    exact = name_lookup.attach(
        _candidate_phrases(segments, max_words).withColumn("name", F.col("phrase")),
        "inner",
    )

    unmatched = name_lookup.attach(
        segments.withColumn("name", F.col("piece")), "left_anti"
    )
    # Each edit can insert a space, adding one word to a name.
    fuzzy = edit_distance_join(
        _candidate_phrases(unmatched, max_words + MAX_EDITS),
        index,
        "phrase",
        "name",
        MAX_EDITS,
    )
    valid_fuzzy = fuzzy.filter(
        (F.col("distance") > 0) & (F.length("name") - F.col("distance") >= MIN_INTACT)
    )
    return exact.withColumn("edits", F.lit(0)).unionByName(
        valid_fuzzy.withColumnRenamed("distance", "edits")
    )


def _candidate_phrases(segments: DataFrame, max_words: int) -> DataFrame:
    """Explode each segment into all n-grams of up to `max_words` words."""
    words = F.col("words")
    first = F.col("first")
    last = F.col("last")
    phrase = F.array_join(F.slice(words, first, last - first + 1), " ")
    return (
        segments.withColumn("words", F.split("piece", " "))
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.size(words))))
        .withColumn(
            "last",
            F.explode(F.sequence(first, F.least(first + max_words - 1, F.size(words)))),
        )
        .select(
            "text_id",
            "at",
            first,
            last,
            phrase.alias("phrase"),
            (phrase == F.col("piece")).alias("is_whole"),
        )
    )


def _select_best_mentions(mentions: DataFrame) -> DataFrame:
    """Select the highest-ranked mention for each location.

    A city whose country is confirmed by another mention ranks first, then an explicitly named country,
    then any standalone name. A fuzzy match on part of a segment is only accepted in the first case.
    """
    is_city = F.col("city") != F.col("country")
    is_exact = F.col("edits") == 0
    is_whole = F.col("is_whole")

    def confirms_country(other: Column) -> Column:
        is_disjoint = (
            (other["at"] != F.col("at"))
            | (other["first"] > F.col("last"))
            | (other["last"] < F.col("first"))
        )
        return is_disjoint & (other["country"] == F.col("country"))

    # Each window partition holds only the mentions of a single location.
    country_mention = F.when(~is_city, F.struct("at", "first", "last", "country"))
    candidates = mentions.withColumn(
        "countries", F.collect_set(country_mention).over(Window.partitionBy("text_id"))
    )
    support_tier = (
        F.when(is_city & F.exists("countries", confirms_country), 0)
        .when(~is_city & is_exact & is_whole & F.col("is_default"), 1)
        .when(is_whole | (is_exact & (F.length("name") >= MIN_INTACT)), 2)
    )
    score = F.length("phrase") - EDIT_PENALTY * F.col("edits")
    sort_key = F.struct(
        "support",
        "at",
        -score,
        ~F.col("is_default"),
        ~is_city,
        -F.col("entries"),
        *PLACE,
        "name",
    )
    best_match = F.min_by(F.struct(*PLACE, "name", "edits"), sort_key).alias("best")
    accepted = candidates.withColumn("support", support_tier).filter(
        F.col("support").isNotNull()
    )
    return accepted.groupBy("text_id").agg(best_match).select("text_id", "best.*")
