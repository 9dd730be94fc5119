"""Batch encoding of texts to token ids using a `tokenizers` file."""

from __future__ import annotations

import json
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from jobatlas.llm.batches import lengths_to_offsets, concat_ranges, text_slices
from jobatlas.llm.words import text_bytes

# Possible lead bytes of a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])
# The byte-level pre-tokenizer regex, and the bytes that appear in the vocabulary without remapping.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Short runs of Latin, Greek, Cyrillic and common punctuation, which all Unicode versions classify identically.
_PLAIN_WORD = r"^[\x{0}-\x{4FF}\x{2010}-\x{2027}]{1,100}$"
_ENCODE_BYTES = 64 * 1024


class TokenizerFile(NamedTuple):
    """Tokenizer data sent to tasks: the JSON definition, added tokens and `_byte_ranks` result, if any."""

    definition: str
    added_tokens: list[str]
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        definition = Path(path).read_text(encoding="utf-8")
        added_tokens = [
            token["content"] for token in json.loads(definition)["added_tokens"]
        ]
        return cls(definition, added_tokens, _byte_ranks(definition))


class BatchEncoder:
    """Produces the same ids as `tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A plain byte-level BPE always starts a new token at the space before a word. Texts are split there and each
    distinct word is encoded once per batch. Plain words are encoded with tiktoken, which applies the same merges
    several times faster. All other tokenizers encode whole texts.
    """

    def __init__(self, file: TokenizerFile):
        self._tokenizer = Tokenizer.from_str(file.definition)
        self._added_tokens = file.added_tokens
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = file.ranks is not None
        if self._by_word:
            self._merger = Encoding(
                "own",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=file.ranks,
                special_tokens={},
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            spaces = np.flatnonzero(data[:-1] == 32)
            is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_encoded = pieces.dictionary_encode()
        ids, counts = self._encode_each(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        token_ids = ids[
            concat_ranges(lengths_to_offsets(counts)[indices], counts[indices])
        ]
        return (
            token_ids,
            lengths_to_offsets(counts[indices])[
                np.searchsorted(boundaries, text_offsets)
            ],
        )

    def _encode_in_full(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_each(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain_mask = (
            pc.match_substring_regex(pieces, _PLAIN_WORD).to_numpy(False)
            & self._by_word
        )
        for token in self._added_tokens:
            plain_mask &= ~pc.match_substring(pieces, token).to_numpy(False)
        ids, counts = [np.empty(0, np.uint32)], []
        for rows in text_slices(pieces, _ENCODE_BYTES):
            ids_per_piece = [
                (
                    self._merger.encode_ordinary(piece)
                    if is_plain
                    else self._encode_in_full(piece)
                )
                for piece, is_plain in zip(
                    pieces[rows].to_numpy(False), plain_mask[rows].tolist(), strict=True
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(ids_per_piece), np.uint32))
            counts.extend(map(len, ids_per_piece))
        return np.concatenate(ids), np.array(counts, np.int64)


def _byte_ranks(definition: str) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if merging by lowest id may differ from following the merge list.

    The two are equivalent for a byte-level BPE with no extra processing, whose ids are in merge order and whose
    tokens all encode to themselves: each token can then only be formed from the pair in its merge rule.
    """
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), config.get("normalizer"))
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(code_point): byte for code_point, byte in enumerate(unprintable_bytes, 256)
    }
    tokens = [
        *char_to_byte,
        *("".join(merge).replace(" ", "") for merge in model["merges"]),
    ]
    tokenize = Tokenizer.from_str(definition).model.tokenize
    if any([piece.value for piece in tokenize(token)] != [token] for token in tokens):
        return None
    ids = [model["vocab"][token] for token in tokens]
    if any(prev_id >= next_id for prev_id, next_id in pairwise(ids[256:])):
        return None
    return {
        bytes(map(char_to_byte.get, token)): token_id
        for token, token_id in zip(tokens, ids, strict=True)
    }
