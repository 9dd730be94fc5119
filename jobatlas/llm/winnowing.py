"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions only.

Every run of `gram` tokens is hashed, and of every `window` adjoining hashes the least is kept with its
position. Two texts that share `gram + window - 1` tokens in a row are then certain to share a fingerprint
inside that passage, and no shared run of fewer than `gram` tokens is ever noticed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.llm.corpus import sanitize_text
from jobatlas.llm.expressions import bind, rolling_hash

# A token is a word, or one character of the scripts that put no spaces between words: Thai, Lao and CJK.
WORDS = r"[^\s฀-໿⺀-鿿]+|\S"
CHARACTERS = r"\S"

_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class Winnowing:
    """The lengths of a k-gram and of a window, and the pattern of a token. White space never counts; case does."""

    gram: int = 4
    window: int = 6
    tokens: str = WORDS

    def __post_init__(self) -> None:
        if not (1 <= self.gram < 64 and self.window >= 1):
            raise ValueError(
                "gram must lie between 1 and 63, and window must be positive"
            )

    def fingerprints(self, text: Column | str) -> Column:
        """The selected (position, hash) pairs of a text, in order. Positions count tokens from 0.

        A null or blank text has none. One with too few tokens for a k-gram or a window has a single one.
        """
        token_hashes = F.transform(
            F.regexp_extract_all(sanitize_text(text), F.lit(self.tokens), 0),
            _token_hash,
        )
        return bind(
            token_hashes, lambda tokens: bind(self._gram_hashes(tokens), self._select)
        )

    def fingerprint_documents(self, documents: DataFrame) -> DataFrame:
        """The rows with a column `fingerprints`, which replaces any of that name. Nothing is shuffled.

        Each row is read on its own, so null ids and repeated rows pass through and no rows give no rows.
        """
        return documents.withColumn("fingerprints", self.fingerprints("text"))

    def _gram_hashes(self, tokens: Column) -> Column:
        count = F.when(F.size(tokens) == 0, 0).otherwise(
            F.greatest(F.size(tokens) - self.gram + 1, F.lit(1))
        )
        return bind(
            F.concat(tokens, F.array_repeat(F.lit(0).cast("long"), self.gram - 1)),
            lambda padded: F.transform(
                F.slice(padded, 1, count),
                lambda first, at: rolling_hash(
                    [first, *(padded[at + step] for step in range(1, self.gram))]
                ),
            ),
        )

    def _select(self, hashes: Column) -> Column:
        # A rank is a hash whose low bits count the position downwards, so the rightmost of equal hashes is least.
        ranks = F.transform(
            hashes, lambda value, at: value.bitwiseOR(_POSITION_MASK) - at
        )
        windows = F.greatest(F.size(hashes) - self.window + 1, F.lit(1))
        least = bind(
            ranks,
            lambda rank: F.transform(
                F.slice(rank, 1, windows),
                lambda _, at: F.array_min(F.slice(rank, at + 1, self.window)),
            ),
        )
        positions = F.transform(
            F.array_distinct(least),
            lambda rank: (_POSITION_MASK - rank.bitwiseAND(_POSITION_MASK)).cast("int"),
        )
        return F.transform(
            positions,
            lambda at: F.struct(at.alias("position"), hashes[at].alias("hash")),
        )


def format_fingerprints(fingerprints: Column) -> Column:
    """Fingerprints as one string of `position:hash` entries, the hash in hexadecimal."""
    entries = F.transform(
        fingerprints,
        lambda one: F.concat(one.position.cast("string"), F.lit(":"), F.hex(one.hash)),
    )
    return F.array_join(entries, " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two texts' fingerprint hashes; 1 if neither has any."""
    shared = F.array_intersect(left.hash, right.hash)
    either = F.array_union(left.hash, right.hash)
    return F.coalesce(F.try_divide(F.size(shared), F.size(either)), F.lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Where in the left text the k-grams stand that are fingerprints of both texts."""
    return bind(
        F.array_intersect(left.hash, right.hash),
        lambda shared: F.filter(
            left, lambda one: F.array_contains(shared, one.hash)
        ).position,
    )


def _token_hash(token: Column) -> Column:
    return F.xxhash64(token)
