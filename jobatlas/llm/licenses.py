"""Detect licenses by diagonal voting, using only built-in Spark functions.

Each word k-gram shared by a document and a template votes for a diagonal: its position in the document
minus its position in the template. An unmodified notice puts all votes on one diagonal, while insertions
and deletions shift later votes to a nearby one. Texts are read once and only votes are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobatlas.llm.corpus import document_key, sanitize_text
from jobatlas.llm.expressions import rolling_hash
from jobatlas.llm.license_templates import TEMPLATES, Template
from jobatlas.operators.lookup import lookup_join

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_size: int = 3,
    max_shift: int = 6,
) -> DataFrame:
    """Return `doc_id`, `n_words`, verified `spans`, their sorted `labels` and `score` (best coverage) per document.

    A span is (first_word, last_word, template, label, coverage), with zero-based word positions and `template`
    an index into `templates`. Words are sequences of digits, letters and non-ASCII characters, with A to Z
    lowercased. Diagonals at most `max_shift` apart are merged, except for exact-match templates.

    A null or empty text has no words, no spans and a score of 0. Rows with the same id (including null) and
    text are deduplicated. Extra columns are ignored, and empty input produces empty output.
    """
    phrases = [
        re.findall(WORD, re.sub("[A-Z]", lambda match: match[0].lower(), template.text))
        for template in templates
    ]
    if not phrases or not all(phrases):
        raise ValueError("A scan needs templates, and each of them needs a word")
    template_grams = _template_grams(
        documents.sparkSession, templates, phrases, gram_size, max_shift
    )
    doc_grams = _document_grams(
        documents, sorted({min(gram_size, len(words)) for words in phrases})
    )
    # Keep each document's first row even if unmatched, so documents with no votes stay in the output.
    votes = lookup_join(doc_grams, template_grams, ["hash"]).filter(
        F.col("template").isNotNull() | (F.col("at") == 0)
    )
    spans = _merge_diagonals(votes).select(
        "key", "n_words", "template", _chain_votes("votes").alias("chain")
    )
    coverage = F.col("chain.covered") / F.col("template.length")
    span = F.struct(
        F.col("chain.first").alias("first_word"),
        (F.col("chain.end") - 1).alias("last_word"),
        F.col("template.number").alias("template"),
        F.col("template.label").alias("label"),
        coverage.alias("coverage"),
    )
    verified_spans = F.sort_array(
        F.collect_list(F.when(coverage >= F.col("template.min_coverage"), span))
    )
    spans_by_doc = spans.groupBy("key", "n_words").agg(verified_spans.alias("spans"))
    return spans_by_doc.select(
        "key.doc_id",
        "n_words",
        "spans",
        F.sort_array(F.array_distinct("spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def _template_grams(
    spark: SparkSession,
    templates: Sequence[Template],
    phrases: list[list[str]],
    gram_size: int,
    max_shift: int,
) -> DataFrame:
    """Return (hash, template, template_at, expected) per template k-gram. A template under k words yields one row."""
    entries = [
        F.struct(
            F.struct(
                F.lit(index).alias("number"),
                F.lit(template.label).alias("label"),
                F.lit(len(words)).alias("length"),
                F.lit(float(template.min_coverage)).alias("min_coverage"),
                F.lit(
                    0 if template.min_coverage >= 1 else min(max_shift, len(words) // 2)
                ).alias("max_shift"),
            ).alias("template"),
            F.split(F.lit(" ".join(words)), " ").alias("words"),
        )
        for index, (template, words) in enumerate(zip(templates, phrases, strict=True))
    ]
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - gram_size, F.lit(0)))
    grams = (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*entries)))
        .withColumn("template_at", F.explode(starts))
        .select(
            "template",
            "template_at",
            F.slice("words", F.col("template_at") + 1, gram_size).alias("expected"),
        )
    )
    word_hashes = [F.xxhash64(F.get("expected", offset)) for offset in range(gram_size)]
    hashes_by_size = F.array(
        *(rolling_hash(word_hashes[:size]) for size in range(1, gram_size + 1))
    )
    return grams.withColumn("hash", F.element_at(hashes_by_size, F.size("expected")))


def _document_grams(documents: DataFrame, sizes: list[int]) -> DataFrame:
    """Return (key, n_words, at, found, hash) per position and k-gram size. `found` holds the words starting at `at`."""
    lowercased = F.translate(sanitize_text(), _UPPER_CASE, _UPPER_CASE.lower())
    tokenized = documents.select(
        document_key().alias("key"),
        F.regexp_extract_all(lowercased, F.lit(WORD), 0).alias("words"),
    )
    with_counts = tokenized.withColumn("n_words", F.size("words").cast("long"))
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(f"word{offset}")
        for offset in range(sizes[-1])
    ]
    word_windows = with_counts.select(
        "key", "n_words", F.posexplode_outer(F.arrays_zip(*shifted)).alias("at", "run")
    )
    words = [F.col(f"run.word{offset}") for offset in range(sizes[-1])]
    hashes = F.array(
        *(rolling_hash([F.xxhash64(word) for word in words[:size]]) for size in sizes)
    )
    grams = word_windows.withColumn("hash", F.explode(hashes))
    return grams.select(
        "key",
        "n_words",
        F.zeroifnull("at").alias("at"),
        F.array(*words).alias("found"),
        "hash",
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Group votes into bands of nearby diagonals, comparing the actual words to exclude hash collisions."""
    size = F.size("expected")
    vote = F.when(
        F.slice("found", 1, size) == F.col("expected"),
        F.struct("at", "template_at", size.alias("size")),
    )
    diagonals = (
        votes.select("key", "n_words", "template", vote.alias("vote"))
        .groupBy(
            "key",
            "n_words",
            "template",
            (F.col("vote.at") - F.col("vote.template_at")).alias("diagonal"),
        )
        .agg(F.collect_set("vote").alias("votes"))
    )
    window = Window.partitionBy("key").orderBy("template.number", "diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "template.max_shift"
    )
    banded = diagonals.withColumn("is_apart", is_new_band).withColumn(
        "band", F.count_if("is_apart").over(window)
    )
    merged_votes = F.sort_array(F.flatten(F.collect_list("votes")))
    return banded.groupBy("key", "n_words", "template", "band").agg(
        merged_votes.alias("votes")
    )


def _chain_votes(votes_column: str) -> Column:
    """Chain the votes that advance in both document and template, and return their span and covered word count."""

    def make_chain(
        first: Column, end: Column, template_end: Column, covered: Column
    ) -> Column:
        fields = {
            "first": first,
            "end": end,
            "template_end": template_end,
            "covered": covered,
        }
        return F.struct(
            *(value.cast("int").alias(name) for name, value in fields.items())
        )

    def extend_chain(acc: Column, vote: Column) -> Column:
        end = vote["at"] + vote["size"]
        template_end = vote["template_at"] + vote["size"]
        gain = F.least(
            vote["size"], end - acc["end"], template_end - acc["template_end"]
        )
        extended = make_chain(
            F.coalesce(acc["first"], vote["at"]),
            end,
            template_end,
            acc["covered"] + gain,
        )
        return F.when(gain > 0, extended).otherwise(acc)

    return F.aggregate(
        votes_column,
        make_chain(F.lit(None), F.lit(0), F.lit(0), F.lit(0)),
        extend_chain,
    )
