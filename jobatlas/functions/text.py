"""Text normalization for the warehouse: lowercase strings, with a placeholder for missing values."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "none"

# All Unicode whitespace characters (U+3000 is the highest). Spark's `trim` only removes ASCII spaces by default.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Maps lowercase accented Latin letters to their ASCII base letters.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    if letter.islower() and (parts := unicodedata.normalize("NFD", letter))[0].isascii()
}


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_words(text: Column) -> Column:
    """Split text on whitespace and drop empty tokens."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")


def lower_text(value: Column) -> Column:
    """Cast a scalar to a lowercase string, replacing null with 'none'."""
    return F.coalesce(F.lower(value.cast("string")), F.lit(MISSING))


def is_present(text: Column) -> Column:
    """Check that normalized text is neither empty nor the 'none' placeholder."""
    return ~text.isin(MISSING, "")


def fold(text: Column) -> Column:
    """Lowercase the text and remove accents from Latin letters."""
    return F.translate(
        F.lower(text),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
