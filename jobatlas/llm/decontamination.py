"""Detect benchmark contamination in training documents with greedy string tiling, which tolerates reordering.

A *seed* is an n-gram of `min_match` words. Documents and benchmark items are joined on seeds, and each pair
with enough shared seeds is tiled. An item has leaked when the tiles cover enough of its words. Tiles consist
of shared seeds, so tiling needs no document text: the corpus is read once and no text is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.llm.batches import Batches, map_batches, text_chunks
from jobatlas.llm.corpus import wrap_rows_in_struct, document_key, sanitize_text
from jobatlas.llm.tiling import Tile, greedy_tiles
from jobatlas.llm.words import split_normalized_words
from jobatlas.operators.lookup import lookup_join
from jobatlas.sources.folders import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# A fixed-size bitmap (16 MB) filters out most non-benchmark seeds before the join.
_FILTER_BITS = 27
_TILES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["item_word", "doc_word", "length"], pa.int32()))
)
_TILES_DDL = "array<struct<item_word: int, doc_word: int, length: int>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `leaks` and the top leak's `item_id` and `coverage` for each row.

    `benchmark` has columns (item_id, text). A leak is a (coverage, item_id, tiles) struct for an item whose word
    coverage is at least `min_coverage`. Ties go to the highest item id. Matching ignores case and punctuation.

    On either side, null texts and texts shorter than `min_match` words never match. Duplicate rows and rows with
    a null id are evaluated on their own text. Extra columns are ignored. An empty benchmark flags no rows.
    """
    keys = documents.select(document_key().alias("key"))
    with_leaks = lookup_join(
        keys, _find_leaks(documents, benchmark, min_match, min_coverage), ["key"]
    )
    top_leak = F.col("leaks")[0]
    return with_leaks.select(
        "key.doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        top_leak.item_id.alias("item_id"),
        F.coalesce(top_leak.coverage, F.lit(0.0)).alias("coverage"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    contaminated_keys = _find_leaks(
        documents, benchmark, min_match, min_coverage
    ).select("key")
    return lookup_join(
        wrap_rows_in_struct(documents, key=document_key()),
        contaminated_keys,
        ["key"],
        "left_anti",
    ).select("row.*")


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return (key, leaks) for each contaminated document."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError("min_match must be positive, and min_coverage a share above 0")
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    items = materialize(items.withColumn("item", F.xxhash64("item_id", "text")))
    item_seeds = materialize(_extract_seeds(items.select("item", "text"), min_match))
    item_words = materialize(_hash_item_words(items))
    texts = documents.select(document_key().alias("key"), sanitize_text().alias("text"))
    doc_seeds = materialize(
        _extract_seeds(texts, min_match, _build_seed_bitmap(item_seeds)).distinct()
    )
    matched_seeds = materialize(
        lookup_join(
            item_seeds,
            materialize(doc_seeds.groupBy("seed").count()),
            ["seed"],
            "inner",
        )
    )

    selective_seeds = materialize(
        _prune_frequent_seeds(matched_seeds, item_words, min_match, min_coverage)
    )
    candidates = materialize(
        lookup_join(doc_seeds, selective_seeds, ["seed"], "inner")
        .select("key", "item")
        .distinct()
    )
    candidate_seeds = lookup_join(
        candidates,
        matched_seeds.groupBy("item", "seed").agg(F.min("at").alias("item_at")),
        ["item"],
        "inner",
    )
    seeds_by_pair = candidate_seeds.join(doc_seeds, ["key", "seed"]).groupBy(
        "key", "item"
    )
    pairs = materialize(
        seeds_by_pair.agg(
            F.sort_array(F.collect_list(F.array("at", "item_at"))).alias("seeds")
        )
    )
    pairs = lookup_join(pairs, item_words, ["item"], "inner")
    eligible_pairs = pairs.filter(
        F.size("seeds") * min_match / F.size("words") >= min_coverage
    )

    def compute_tiles(words: pa.Array, seeds: pa.Array) -> pa.Array:
        return pa.array(
            [
                _tiles_from_seeds(*(scalar.as_py() for scalar in pair), min_match)
                for pair in zip(words, seeds)
            ],
            _TILES_TYPE,
        )

    tiled = eligible_pairs.withColumn(
        "tiles",
        F.arrow_udf(compute_tiles, _TILES_DDL).asNondeterministic()("words", "seeds"),
    )
    covered_count = F.aggregate(
        "tiles.length", F.lit(0), lambda total, length: total + length
    )
    leaked = tiled.withColumn("coverage", covered_count / F.size("words")).filter(
        F.col("coverage") >= min_coverage
    )
    leaks = F.sort_array(
        F.collect_list(F.struct("coverage", "item_id", "tiles")), asc=False
    )
    return materialize(leaked.groupBy("key").agg(leaks.alias("leaks")))


def _prune_frequent_seeds(
    matched_seeds: DataFrame, item_words: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return (seed, item), dropping each item's most frequent seeds that together cannot reach `min_coverage`.

    Frequency is counted over the corpus. Every leak contains at least one remaining seed, so a common phrase
    does not have to pair every document that contains it with every item that contains it.
    """
    covered_words = matched_seeds.withColumn(
        "word", F.explode(F.sequence("at", F.col("at") + min_match - 1))
    )
    by_word = covered_words.groupBy("item", "word").agg(F.max("count").alias("count"))
    by_item = by_word.groupBy("item").agg(
        F.sort_array(F.collect_list("count"), asc=False).alias("counts")
    )
    cutoff_counts = F.filter(
        "counts", lambda _, index: (index + 1) / F.size("words") >= min_coverage
    )
    limits = materialize(
        by_item.join(item_words, "item").select(
            "item", F.get(cutoff_counts, 0).alias("limit")
        )
    )
    return (
        matched_seeds.join(limits, "item")
        .filter(F.col("count") <= F.col("limit"))
        .select("seed", "item")
        .distinct()
    )


def _extract_seeds(
    texts: DataFrame, min_match: int, bitmap: np.ndarray | None = None
) -> DataFrame:
    """Explode (key, text) into (key, at, seed) rows. If `bitmap` is given, keep only seeds whose bit is set."""
    key_column, key_type = texts.dtypes[0]
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def generate_seeds(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            hashes, row_indices, positions = split_normalized_words(
                chunk["text"]
            ).grams(min_match)
            if broadcast_bitmap.value is not None:
                bit = (hashes >> 64 - _FILTER_BITS).view(np.int64)
                hits = np.flatnonzero(
                    broadcast_bitmap.value[bit >> 6] >> (bit & 63) & 1
                )
                hashes = hashes[hits]
                row_indices = row_indices[hits]
                positions = positions[hits]
            yield pa.record_batch(
                {
                    key_column: chunk[key_column].take(row_indices),
                    "at": positions,
                    "seed": hashes.view(np.int64),
                }
            )

    return map_batches(
        texts, generate_seeds, f"{key_column} {key_type}, at long, seed long"
    )


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    bits = seeds.select(F.shiftrightunsigned("seed", 64 - _FILTER_BITS).alias("bit"))
    bitmasks = (
        bits.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(2**_FILTER_BITS // 64, np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitmap


def _hash_item_words(items: DataFrame) -> DataFrame:
    def hash_words(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        return pa.ListArray.from_arrays(
            words.bounds.astype(np.int32), words.hashes().view(np.int64)
        )

    return items.select(
        "item", "item_id", F.arrow_udf(hash_words, "array<long>")("text").alias("words")
    )


def _tiles_from_seeds(
    item_words: list[int], seeds: list[list[int]], min_match: int
) -> list[Tile]:
    """Tile an item against the document spans rebuilt from their shared [document position, item position] seeds."""
    doc_words, positions, end = [], [], 0
    for doc_pos, item_pos in seeds:
        if doc_pos > end:
            doc_words.append(None)
            positions.append(None)
        overlap = max(end - doc_pos, 0)
        end = doc_pos + min_match
        doc_words += item_words[item_pos + overlap : item_pos + min_match]
        positions += range(doc_pos + overlap, end)
    return [
        tile._replace(text_start=positions[tile.text_start])
        for tile in greedy_tiles(item_words, doc_words, min_match)
    ]
