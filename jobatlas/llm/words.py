"""Vectorized tokenization and n-gram hashing on Arrow buffers, without creating Python strings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from jobatlas.llm.batches import concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_SPACE = np.frombuffer(b" " * 8, np.uint8)
_SHORT_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A tokenized batch. Word j is `data[start[j]:end[j]]`, and text i spans words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    text_start: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def packed_bytes(self, start: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a little-endian uint64."""
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        return uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        length = self.end - self.start
        hashes = mix64(
            self.packed_bytes(self.start, length)
            + length.astype(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(length > 8)
        for i in range(8, _SHORT_WORD_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                + self.packed_bytes(self.start[pending] + i, length[pending] - i)
            )
            pending = pending[length[pending] > i + 8]
        for word_idx in pending.tolist():
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.start[word_idx] : self.end[word_idx]]
            )
        return hashes

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, row index and starting word offset of each `size`-word n-gram within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        ngram_starts = concat_ranges(self.bounds[:-1], counts)
        row_indices = np.repeat(np.arange(len(counts)), counts)
        return (
            ngram_hashes(self.hashes(), size)[ngram_starts],
            row_indices,
            ngram_starts - self.bounds[row_indices],
        )


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window of `size` word hashes."""
    num_ngrams = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + num_ngrams]
    return mix64(hashes)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, without normalization."""
    data, text_start = _space_padded_bytes(texts)
    return _words(data, text_start, (data != 32) & (data - 9 > 4))


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words, ignoring punctuation and whitespace."""
    data, text_start = _space_padded_bytes(pc.utf8_lower(texts))
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
    # Exclude by UTF-8 prefix: Latin-1 symbols (U+0080-00BF), general and CJK punctuation (U+2000-203F, U+3000-303F).
    symbol_starts = np.flatnonzero(data == 0xC2)
    punctuation_candidates = np.flatnonzero(data - 0xE2 < 2)
    is_word_byte[symbol_starts[:, None] + np.arange(2)] = False
    is_word_byte[
        punctuation_candidates[data[punctuation_candidates + 1] == 0x80, None]
        + np.arange(3)
    ] = False
    return _words(data, text_start, is_word_byte)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 buffer and the per-text offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _space_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of all texts, each surrounded by spaces, and their start offsets."""
    data, bounds = text_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
    )
    return np.concatenate([_SPACE[:1], data, _SPACE]), bounds + 1


def _words(data: np.ndarray, text_start: np.ndarray, is_word_byte: np.ndarray) -> Words:
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    start = boundaries[0::2] + 1
    end = boundaries[1::2] + 1
    return Words(data, start, end, np.searchsorted(start, text_start), text_start)
