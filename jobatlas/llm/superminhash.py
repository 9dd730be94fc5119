"""Word shingle sets and their SuperMinHash signatures (Ertl, 2017), computed for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobatlas.llm.batches import lengths_to_offsets, concat_ranges
from jobatlas.llm.words import GOLDEN_RATIO_64, mix64, ngram_hashes, split_on_whitespace

_UNSET = np.iinfo(np.uint64).max
# Each element in a batch needs its own permutation of all slots, so cap the batch size to bound memory.
_ELEMENTS_PER_BATCH = 100_000


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the number of hashes per text.

    ASCII letters are lowercased. A text with fewer than `shingle_size` words produces a single shingle, or
    none if it has no words.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    counts = np.maximum(words.counts + padding - shingle_size + 1, 0)
    shingles = ngram_hashes(hashes, shingle_size)[
        concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], np.diff(
        lengths_to_offsets(is_first_occurrence)[offsets]
    )


def compute_signatures(
    elements: np.ndarray, set_sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return one signature per set. Two signatures match in a slot with probability equal to the Jaccard similarity.

    Each element generates its own permutation of the slots and draws a value between j and j + 1 for the slot
    at rank j; each slot keeps the minimum. Because an element uses each rank only once, slots are distributed
    across elements more evenly than with independent hashes, which lowers the variance.
    """
    signatures = np.full((len(set_sizes), num_slots), _UNSET)
    set_ids = np.repeat(np.arange(len(set_sizes)), set_sizes)
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        first_set, last_set = set_ids[batch][[0, -1]]
        _update_signatures(
            signatures[first_set : last_set + 1],
            elements[batch],
            set_ids[batch] - first_set,
        )
    return signatures


def _update_signatures(
    signatures: np.ndarray, seeds: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update signatures in place with vectorized Fisher-Yates shuffles, one rank at a time.

    The top 16 bits of each signature value hold its rank.
    """
    num_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(seeds)
    )
    offsets = np.arange(len(seeds)) * num_slots
    for rank in range(num_slots):
        # Early stopping: a set is finished when all its slots hold values of lower ranks.
        is_active = (signatures.max(axis=1) >> 48 >= rank)[set_ids]
        if not is_active.all():
            seeds = seeds[is_active]
            set_ids = set_ids[is_active]
            offsets = offsets[is_active]
        if not len(seeds):
            return
        seeds = seeds + GOLDEN_RATIO_64
        random_bits = mix64(seeds)
        swap_idx = (
            offsets
            + rank
            + ((random_bits >> 40) * (num_slots - rank) >> 24).astype(np.int64)
        )
        slot = permutations[swap_idx]
        permutations[swap_idx] = permutations[offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + slot,
            random_bits & (2**40 - 1) | rank << 48,
        )


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each signature. Bands are seeded separately so their keys differ."""
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for band_row in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys + band_row)
    return keys
