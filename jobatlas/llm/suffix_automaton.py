"""Word-level suffix automaton (Blumer et al., 1985) over a shard of reference passages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as parallel lists indexed by state.

    Each state has transitions (`edges`), a suffix link (`link`), the length of its longest substring (`length`)
    and the lowest id of any document containing its last `min_words` words (`owner`).
    """

    min_words: int
    edges: list[dict]
    link: list[int]
    length: list[int]
    owner: list[int]

    @classmethod
    def build(
        cls, passages: Iterable[tuple[int, bytes]], min_words: int
    ) -> SuffixAutomaton:
        """Build from (doc_id, text) pairs, inserted in ascending id order so each state records its lowest doc_id."""
        edges, link, length, owner = [{}], [-1], [0], [0]
        last = 0
        for passage_idx, (doc_id, text) in enumerate(sorted(passages)):
            # The passage index is a sentinel that equals no word, so matches cannot cross passage boundaries.
            for word in (*text.split(), passage_idx):
                state, last = last, len(edges)
                edges.append({})
                link.append(0)
                length.append(length[state] + 1)
                owner.append(doc_id)
                while state >= 0 and word not in edges[state]:
                    edges[state][word] = last
                    state = link[state]
                if state < 0:
                    continue
                target = link[last] = edges[state][word]
                if length[target] > length[state] + 1:
                    clone = len(edges)
                    edges.append(edges[target].copy())
                    link.append(link[target])
                    length.append(length[state] + 1)
                    owner.append(owner[target])
                    link[target] = link[last] = clone
                    while state >= 0 and edges[state].get(word) == target:
                        edges[state][word] = clone
                        state = link[state]
        # Propagate owners along suffix links: only the last `min_words` words matter, and they may occur earlier.
        for state in sorted(range(1, len(edges)), key=length.__getitem__):
            if length[link[state]] >= min_words:
                owner[state] = owner[link[state]]
        return cls(min_words, edges, link, length, owner)

    def matching_statistics(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield (length, state) for the longest reference match ending at each word."""
        edges = self.edges
        link = self.link
        length = self.length
        state = match_length = 0
        for word in words:
            while state and word not in edges[state]:
                state = link[state]
                match_length = length[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            yield match_length, state

    def repeated_spans(self, doc_id: int, text: bytes) -> list[list[int]]:
        """Return the maximal [start, end) word spans covered by runs of `min_words` words from lower-id documents."""
        spans = []
        min_words = self.min_words
        owner = self.owner
        for end, (match_length, state) in enumerate(
            self.matching_statistics(text.split()), 1
        ):
            if match_length >= min_words and owner[state] < doc_id:
                if spans and spans[-1][1] >= end - min_words:
                    spans[-1][1] = end
                else:
                    spans.append([end - min_words, end])
        return spans
