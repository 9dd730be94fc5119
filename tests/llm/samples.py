"""Small test corpora. All texts are synthetic, including the malformed ones."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """row key score predicted label n_words n_removed component_id kept words hash at bucket tile root
    text_hash edges cut fingerprints sequence_id offset length start leaks original sha1 payload _salt""".split()


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"e{seed}x{position}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, very long texts and words, boundary IDs, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "é😀 İK\xa0K \x00 漢字"),
        (5, random_text(5, 200_000)),
        (6, "x" * 300_000),
        (7, random_text(7, 60)),
        (7, random_text(7, 60)),
        (8, random_text(8, 60)),
        (8, random_text(9, 60)),
        (None, random_text(7, 60)),
        (None, None),
        (-(2**63), random_text(10, 60)),
        (2**63 - 1, random_text(10, 60)),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def make_pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must tolerate and must not read."""
    return df.coalesce(3).withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "odd name.x"]}
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted`, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
