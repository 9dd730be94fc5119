"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, 2**61 - 1
_FIRST_SEARCH_LENGTH = 20


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int | None], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens, down to `min_match`. Ties go to the earliest match.

    Tiles do not overlap in either sequence and may appear in any order. None never matches and is also used
    to mark tiled tokens.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = max(_FIRST_SEARCH_LENGTH, min_match)
    while True:
        heap = sorted(_maximal_matches(pattern, text, search_length))
        while heap:
            neg_length, pattern_pos, text_pos = heapq.heappop(heap)
            length = -neg_length
            is_unmarked = [
                None not in (pattern[pattern_pos + i], text[text_pos + i])
                for i in range(length)
            ]
            if all(is_unmarked):
                tiles.append(Tile(pattern_pos, text_pos, length))
                pattern[pattern_pos : pattern_pos + length] = text[
                    text_pos : text_pos + length
                ] = [None] * length
                continue
            for unmarked, run in groupby(range(length), is_unmarked.__getitem__):
                offsets = list(run)
                if unmarked and len(offsets) >= search_length:
                    heapq.heappush(
                        heap,
                        (
                            -len(offsets),
                            pattern_pos + offsets[0],
                            text_pos + offsets[0],
                        ),
                    )
        if search_length == min_match:
            return sorted(tiles)
        search_length = max(search_length // 2, min_match)


def _maximal_matches(
    pattern: list, text: list, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, pattern start, text start) for each maximal match of at least `min_length` tokens."""

    def tokens_match(pattern_pos: int, text_pos: int) -> bool:
        in_bounds = 0 <= pattern_pos < len(pattern) and 0 <= text_pos < len(text)
        return (
            in_bounds
            and pattern[pattern_pos] is not None
            and pattern[pattern_pos] == text[text_pos]
        )

    starts_by_hash = defaultdict(list)
    for pattern_pos, window_hash in _rolling_hashes(pattern, min_length):
        starts_by_hash[window_hash].append(pattern_pos)
    for text_pos, window_hash in (
        _rolling_hashes(text, min_length) if starts_by_hash else ()
    ):
        for pattern_pos in starts_by_hash.get(window_hash, ()):
            if not tokens_match(pattern_pos - 1, text_pos - 1):
                length = 0
                while tokens_match(pattern_pos + length, text_pos + length):
                    length += 1
                if length >= min_length:
                    yield -length, pattern_pos, text_pos


def _rolling_hashes(tokens: list, length: int) -> Iterator[tuple[int, int]]:
    """Yield (start, Karp-Rabin hash) for each window of `length` consecutive unmarked tokens."""
    base_power = pow(_BASE, length, _MODULUS)
    value = run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            value = run_length = 0
            continue
        run_length += 1
        value = (
            value * _BASE
            + token
            - (tokens[i - length] * base_power if run_length > length else 0)
        ) % _MODULUS
        if run_length >= length:
            yield i - length + 1, value
