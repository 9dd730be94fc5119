"""Keyword search over postings, using the job API's query and location parameters.

A posting matches if its title or description contains every query term and its location contains
the requested location. Matching is case-insensitive, all characters are literal, and an empty
parameter applies no filter.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from jobatlas.functions.text import split_words

# Approximate size of each block of searches sent to the executors.
SEARCH_BLOCK_BYTES = 16 * 1024**2


def build_search_text(*cols: str) -> Column:
    """Concatenate and lower-case columns, skipping nulls. The space separator stops terms matching across columns."""
    return F.lower(F.concat_ws(" ", *cols))


def matches_search(
    text: Column, place: Column, query: str | None, location: str | None = None
) -> Column:
    """Build a predicate for one search over `text` and `place` columns produced by `build_search_text`."""
    location_filters = [place.contains(location.lower())] if location else []
    term_filters = [text.contains(term) for term in (query or "").lower().split()]
    return reduce(and_, location_filters + term_filters, F.lit(True))


def posting_matches(query: str | None, location: str | None = None) -> Column:
    """Build a predicate for one search over raw API postings."""
    return matches_search(
        build_search_text("role", "text"),
        build_search_text("location"),
        query,
        location,
    )


class SavedSearches:
    """Searches given as (search_id, search_query, location), evaluated in one pass over the postings per block.

    Each posting is scanned once for all terms in a block, and searches are then matched against the terms found.
    The text is not passed downstream and nothing is shuffled, so common terms or locations cannot cause skew.
    """

    def __init__(self, df: DataFrame, block_bytes: int = SEARCH_BLOCK_BYTES):
        terms = F.array_distinct(split_words(build_search_text("search_query")))
        self._searches = df.select(
            "search_id",
            terms.alias("terms"),
            build_search_text("location").alias("wanted"),
        )
        total_bytes = (
            df.agg(
                F.sum(
                    F.octet_length(build_search_text("search_query", "location")) + 64
                )
            ).first()[0]
            or 0
        )
        self._blocks = total_bytes // block_bytes + 1

    def match(
        self, postings: DataFrame, text: Column, place: Column, cols: Sequence[str]
    ) -> DataFrame:
        """Return `search_id` and `cols` for each matching (search, posting) pair. `postings` may be streaming."""
        block_id = F.pmod(F.xxhash64(*self._searches.columns), F.lit(self._blocks))
        blocks = (
            self._searches.filter(block_id == i).collect() for i in range(self._blocks)
        )
        dfs = (
            postings.select(
                _matching_search_ids(block, text, place).alias("search_id"), *cols
            )
            for block in blocks
        )
        return reduce(DataFrame.union, dfs).withColumn(
            "search_id", F.explode("search_id")
        )


def _matching_search_ids(searches: list[Row], text: Column, place: Column) -> Column:
    """Return the IDs of the searches that a posting matches. Searches are indexed by location and rarest term."""
    term_counts = Counter(term for search in searches for term in search.terms)
    index = defaultdict(lambda: defaultdict(list))
    for search_id, terms, location in searches:
        rarest_term = min(
            terms, key=lambda term: (term_counts[term], -len(term)), default=""
        )
        index[location][rarest_term].append((search_id, frozenset(terms)))

    # Nested helpers are serialized with the task, so executors do not need this package installed.
    def find_all(
        values: pa.Array, automaton: ahocorasick.Automaton
    ) -> Iterator[set[str]]:
        for value in values.to_pylist():
            yield (
                {"", *(pattern for _, pattern in automaton.iter(value))}
                if len(automaton)
                else {""}
            )

    def match(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        term_trie = ahocorasick.Automaton()
        location_trie = ahocorasick.Automaton()
        for automaton, patterns in ((term_trie, term_counts), (location_trie, index)):
            for pattern in patterns:
                automaton.add_word(pattern, pattern)
            automaton.make_automaton()
        for texts, places in batches:
            search_ids = [
                [
                    search_id
                    for location in locations
                    for rarest_term in index[location].keys() & terms
                    for search_id, required_terms in index[location][rarest_term]
                    if required_terms <= terms
                ]
                for terms, locations in zip(
                    find_all(texts, term_trie),
                    find_all(places, location_trie),
                    strict=True,
                )
            ]
            yield pa.array(search_ids, pa.list_(pa.int64()))

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again to filter out unmatched postings.
    return F.arrow_udf(match, "array<long>").asNondeterministic()(
        F.make_valid_utf8(text), F.make_valid_utf8(place)
    )
