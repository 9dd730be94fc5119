"""Hash digests for long values that are only compared for equality."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*columns: str) -> Column:
    """Hash the given columns to 32 bytes, so rows can be compared without shuffling long descriptions.

    JSON encoding preserves field boundaries and distinguishes null from ''. SHA-256 has no known collisions.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def hash_if_long(text: Column) -> Column:
    """Return the raw bytes of a string shorter than 256 bytes, otherwise its SHA-256 digest."""
    return F.when(F.octet_length(text) < 256, text.cast("binary")).otherwise(
        F.unhex(F.sha2(text, 256))
    )
