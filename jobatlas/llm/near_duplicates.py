"""Near-duplicate clustering: SuperMinHash signatures, LSH banding, exact Jaccard verification, and union-find.

Documents whose signatures match in a band share a bucket and are candidates. Candidate pairs are never
materialized, as a bucket may hold a third of the corpus. Instead, documents are grouped into *tiles* of bounded
size, where a task verifies the candidates that are not yet connected and emits at most one edge per document.

1. Identical shingle sets are deduplicated before banding.
2. Each candidate is assigned to a tile by the minimum id in its buckets. This connects a cluster of near
   duplicates in linear time.
3. Buckets that still span multiple components and tiles are then compared exhaustively, one block pair at a
   time, skipping pairs within a component. When that would be expensive, e.g. when many pages share a
   template, documents with too many unique shingles to reach the threshold are pruned first.

Every candidate pair is therefore verified, transitively connected, or proven to be below the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_batches,
    concat_ranges,
    iter_sorted_groups,
    text_chunks,
)
from jobatlas.llm.corpus import (
    wrap_rows_in_struct,
    select_ids_and_texts,
    deduplicate_by_id,
    releasing_shuffles,
)
from jobatlas.llm.superminhash import band_keys, shingle_sets, compute_signatures
from jobatlas.operators.components import connected_components
from jobatlas.operators.lookup import lookup_join
from jobatlas.sources.folders import materialize

# Per-document overhead added to the shingle count when sizing blocks. It also caps the documents per block.
_DOCUMENT_WEIGHT = 200
# Pruning costs about as much as replicating each document to this many tiles. It never changes the result.
_RULING_OUT_COST = 8


@dataclass(frozen=True)
class NearDuplicateMatcher:
    """Matches documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    There are no false positives. Banding misses a pair of similarity s with probability
    `(1 - s ** band_rows) ** bands`: by default three in a million at 0.8, and less than one in 10 ** 12 at 0.9.
    A task holds two blocks of about `block_shingles` in memory at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 400_000

    def sign(self, batches: Batches) -> Batches:
        """Compute the shingle count, shingle set digest and per-band LSH buckets for each (doc_id, text) row."""
        for chunk in text_chunks(batches):
            shingles, counts = shingle_sets(chunk["text"], self.shingle_words)
            keys = band_keys(
                compute_signatures(shingles, counts, self.bands * self.band_rows),
                self.bands,
            )
            digests = [
                xxhash.xxh3_128_hexdigest(shingles[start:end])
                for start, end in pairwise(lengths_to_offsets(counts))
            ]
            buckets = pa.FixedSizeListArray.from_arrays(
                keys.view(np.int64).ravel(), self.bands
            )
            columns = [
                chunk["doc_id"],
                counts,
                digests,
                buckets.cast(pa.list_(pa.int64())),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "set_digest", "buckets"]
            )

    def list_shingles(self, batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            shingles, counts = shingle_sets(chunk["text"], self.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(chunk["doc_id"], counts),
                    "shingle": shingles.view(np.int64),
                }
            )

    def link(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Union the components of a tile's matching candidates and return edges to their new roots."""
        shingles, sizes = shingle_sets(tile["text"], self.shingle_words)
        distinct, shingle_ids = np.unique(shingles, return_inverse=True)
        offsets = lengths_to_offsets(sizes)
        in_current_doc = np.zeros(len(distinct), bool)
        buckets = tile["buckets"].flatten().to_numpy().reshape(len(tile), self.bands)
        numerator, denominator = (
            Fraction(str(self.threshold)).limit_denominator(10**6).as_integer_ratio()
        )
        component = tile["component_id"].to_numpy()
        root = component.copy()
        for i in range(len(tile) - 1):
            others = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
            others = others[(buckets[others] == buckets[i]).any(axis=1)]
            if not len(others):
                continue
            current_shingles = shingle_ids[offsets[i] : offsets[i + 1]]
            in_current_doc[current_shingles] = True
            hits = in_current_doc[
                shingle_ids[concat_ranges(offsets[others], sizes[others])]
            ]
            in_current_doc[current_shingles] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            matches = others[
                denominator * overlap
                >= numerator * (sizes[i] + sizes[others] - overlap)
            ]
            if len(matches):
                roots_to_merge = root[np.append(matches, i)]
                root[np.isin(root, roots_to_merge)] = roots_to_merge.min()
        changed = root != component
        return pa.record_batch({"node": component[changed], "other": root[changed]})


DEFAULT_MATCHER = NearDuplicateMatcher()


def group_near_duplicates(
    documents: DataFrame, matcher: NearDuplicateMatcher = DEFAULT_MATCHER
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (the minimum id in its component) and `kept`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A null or blank text has no shingles
    and no matches. Rows are deduplicated by id, keeping the maximum text. A row with a null id has no
    matches and is kept. Extra columns are ignored, and empty input returns an empty result.
    """
    return _assign_components(
        matcher, select_ids_and_texts(deduplicate_by_id(documents))
    )


def drop_near_duplicates(
    documents: DataFrame, matcher: NearDuplicateMatcher = DEFAULT_MATCHER
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, preserving all columns."""
    documents = deduplicate_by_id(documents)
    duplicate_ids = materialize(
        _assign_components(matcher, select_ids_and_texts(documents))
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return lookup_join(
        wrap_rows_in_struct(documents, doc_id=F.col("doc_id")),
        duplicate_ids,
        ["doc_id"],
        "left_anti",
    ).select("row.*")


def _assign_components(matcher: NearDuplicateMatcher, texts: DataFrame) -> DataFrame:
    with releasing_shuffles(texts.sparkSession):
        schema = "doc_id long, n_shingles long, set_digest string, buckets array<long>"
        signatures = materialize(map_batches(texts, matcher.sign, schema))
        eligible = signatures.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        exact_duplicates = materialize(_find_identical_sets(eligible))
        representatives = lookup_join(
            eligible, exact_duplicates.select("doc_id"), ["doc_id"], "left_anti"
        )
        root_mappings = [
            exact_duplicates.toDF("node", "root"),
            *_connect(matcher, texts, representatives),
        ]
    assignments = signatures.select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    for roots in root_mappings:
        assignments = _merge_components(assignments, roots)
    return assignments.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.expr("doc_id <=> component_id AS kept"),
    )


def _connect(
    matcher: NearDuplicateMatcher, texts: DataFrame, representatives: DataFrame
) -> list[DataFrame]:
    """Return (node, root) tables that, applied in order, map each representative to its component's minimum id."""
    members = materialize(_shared_buckets(representatives))
    doc_families = members.groupBy("doc_id", "weight").agg(
        F.min("least").alias("family")
    )
    initial_blocks = materialize(
        _assign_slices(matcher, doc_families).withColumn(
            "component_id", F.col("doc_id")
        )
    )
    buckets = representatives.select("doc_id", "buckets")
    candidates = lookup_join(
        texts, initial_blocks.select("doc_id"), ["doc_id"], "left_semi"
    ).join(buckets, "doc_id")
    candidates = materialize(candidates)
    # Hash-partition each multi-block family twice, with different salts, so that its blocks get connected.
    tiles = F.array_distinct(
        F.array(_block("family", "slice"), _block("family", _slice(deal=1)))
    )
    roots = _verified(
        matcher, initial_blocks.withColumn("tile", F.explode(tiles)), candidates
    )
    assignments = _merge_components(initial_blocks, roots).select(
        "doc_id", "component_id", _block("family", "slice").alias("home")
    )
    unresolved = materialize(_unresolved_members(members.join(assignments, "doc_id")))
    if unresolved.isEmpty():
        return [roots]
    blocks, family_pairs = _blocks(matcher, unresolved)
    if _mean_replication_factor(blocks, family_pairs) > _RULING_OUT_COST:
        blocks, family_pairs = _blocks(
            matcher,
            materialize(
                _unresolved_members(_prune_candidates(matcher, unresolved, candidates))
            ),
        )
    return [roots, _verified(matcher, _block_pairs(blocks, family_pairs), candidates)]


def _prune_candidates(
    matcher: NearDuplicateMatcher, members: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Keep the members that could still reach the similarity threshold with another member of their bucket.

    A document's *novelty* is the ratio of its unique shingles (found in no other member) to its shared ones.
    The novelties of two documents with similarity s sum to at most (1 - s) / s.
    """
    texts = candidates.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    ).select("doc_id", "text")
    shingles = map_batches(texts, matcher.list_shingles, "doc_id long, shingle long")
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    novelty = F.try_divide("own", F.col("weight") - _DOCUMENT_WEIGHT - F.col("own"))
    members = materialize(
        members.join(unique_counts, "doc_id", "left")
        .fillna({"own": 0})
        .withColumn("novelty", novelty)
    )
    min_novelties = materialize(
        members.groupBy("bucket").agg(F.min("novelty").alias("least_novelty"))
    )
    upper_bound = (1 - matcher.threshold) / matcher.threshold + 1e-6
    return lookup_join(members, min_novelties, ["bucket"], "inner").filter(
        F.col("novelty") + F.col("least_novelty") <= upper_bound
    )


def _assign_slices(matcher: NearDuplicateMatcher, documents: DataFrame) -> DataFrame:
    """Add `slices`, the number of blocks that a document's `family` needs, and `slice`, its block index."""
    documents = materialize(documents)
    slice_counts = documents.groupBy("family").agg(
        F.ceil(F.sum("weight") / matcher.block_shingles).alias("slices")
    )
    joined = lookup_join(
        documents, materialize(slice_counts.filter(F.col("slices") > 1)), ["family"]
    )
    return joined.fillna({"slices": 1}).withColumn("slice", _slice(deal=0))


def _blocks(
    matcher: NearDuplicateMatcher, unresolved: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each document's family and block assignment, and the pairs of families that share a bucket.

    `family` is the blocking key: the component id for large components, otherwise the minimum id in a document's buckets.
    """
    documents = unresolved.groupBy("doc_id", "component_id", "weight").agg(
        F.min("least").alias("least")
    )
    documents = materialize(documents)
    components = documents.groupBy("component_id").agg(
        (F.sum("weight") > matcher.block_shingles / 2).alias("is_large")
    )
    flagged = lookup_join(
        documents, materialize(components.filter("is_large")), ["component_id"]
    )
    family = F.struct(
        F.col("is_large").isNotNull().alias("is_connected"),
        F.when(F.col("is_large"), F.col("component_id"))
        .otherwise(F.col("least"))
        .alias("id"),
    )
    blocks = materialize(
        _assign_slices(
            matcher,
            flagged.select("doc_id", "component_id", "weight", family.alias("family")),
        )
    )
    bucket_families = (
        unresolved.select("doc_id", "bucket")
        .join(blocks, "doc_id")
        .select("bucket", "family", "slices")
    )
    bucket_families = materialize(bucket_families.distinct())
    family_pairs = (
        bucket_families.join(
            bucket_families.toDF("bucket", "partner", "partner_slices"), "bucket"
        )
        .filter((F.col("family") != F.col("partner")) | ~F.col("family.is_connected"))
        .select("family", "partner", "partner_slices")
        .distinct()
    )
    return blocks, materialize(family_pairs)


def _mean_replication_factor(blocks: DataFrame, family_pairs: DataFrame) -> float:
    """Compute the mean number of tiles that `_block_pairs` would replicate a document to, from per-family counts."""
    tile_counts = family_pairs.groupBy("family").agg(
        F.sum("partner_slices").alias("visits")
    )
    families = tile_counts.join(blocks.groupBy("family").count(), "family")
    return (
        families.agg(
            F.sum(F.col("visits") * F.col("count")) / F.sum("count")
        ).collect()[0][0]
        or 0
    )


def _block_pairs(blocks: DataFrame, family_pairs: DataFrame) -> DataFrame:
    """Replicate documents into one tile per pair of blocks whose families share a bucket."""
    replicated = lookup_join(blocks, family_pairs, ["family"], "inner")
    replicated = replicated.withColumn(
        "partner_slice", F.explode(F.sequence(F.lit(0), F.col("partner_slices") - 1))
    )
    pair = F.array(_block("family", "slice"), _block("partner", "partner_slice"))
    return replicated.withColumn("tile", F.xxhash64(F.sort_array(pair)))


def _verified(
    matcher: NearDuplicateMatcher, tiles: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Verify the candidates within each tile and return (node, root) for the merged components."""

    def link_tiles(batches: Batches) -> Batches:
        return (
            matcher.link(tile)
            for tile in iter_sorted_groups(batches, "tile")
            if len(tile) > 1
        )

    tile_docs = lookup_join(
        candidates,
        materialize(tiles.select("doc_id", "component_id", "tile")),
        ["doc_id"],
        "inner",
    )
    edges = map_batches(
        tile_docs.repartition("tile").sortWithinPartitions("tile"),
        link_tiles,
        "node long, other long",
    )
    return connected_components(edges)


def _find_identical_sets(signatures: DataFrame) -> DataFrame:
    """Return (doc_id, original) for each document with the same shingle set as a lower-id document."""
    sets = signatures.groupBy("set_digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("count")
    )
    duplicate_sets = materialize(sets.filter(F.col("count") > 1).drop("count"))
    joined = lookup_join(
        signatures.select("doc_id", "set_digest"),
        duplicate_sets,
        ["set_digest"],
        "inner",
    )
    return joined.filter(F.col("doc_id") != F.col("original")).select(
        "doc_id", "original"
    )


def _shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, weight, least) for buckets with multiple documents; `least` is the bucket's minimum id."""
    weight = (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    members = representatives.select(
        "doc_id", weight, F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("count")
    )
    return lookup_join(
        members,
        materialize(buckets.filter(F.col("count") > 1).drop("count")),
        ["bucket"],
        "inner",
    )


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components and were not fully compared in a single tile."""
    members = materialize(members)
    is_unresolved = (F.min("component_id") < F.max("component_id")) & (
        F.min("home") < F.max("home")
    )
    buckets = (
        members.groupBy("bucket")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
        .select("bucket")
    )
    return lookup_join(members, materialize(buckets), ["bucket"], "left_semi")


def _merge_components(documents: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(
        documents, roots.withColumnRenamed("node", "component_id"), ["component_id"]
    )
    return joined.withColumn("component_id", F.coalesce("root", "component_id")).drop(
        "root"
    )


def _slice(deal: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(deal)), F.col("slices"))


def _block(family_col: str, slice_index: Column | str) -> Column:
    return F.xxhash64(family_col, slice_index)
