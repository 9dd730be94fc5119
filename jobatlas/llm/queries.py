"""Queries that run each corpus operator on a data directory with `documents`, `labels`, `benchmark` and `pages`."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas.llm.corpus import sanitize_text
from jobatlas.llm.decontamination import find_contamination
from jobatlas.llm.extraction import extract_main_text, train_extraction
from jobatlas.llm.license_templates import BASE_PHRASES
from jobatlas.llm.licenses import scan_licenses
from jobatlas.llm.near_duplicates import NearDuplicateMatcher, group_near_duplicates
from jobatlas.llm.packing import tokenize_and_split, pack_pieces
from jobatlas.llm.quality import score_quality, train_quality
from jobatlas.llm.substrings import remove_repeated_passages
from jobatlas.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from jobatlas.llm.warc import fetch_pages, resolve_revisits, write_archive
from jobatlas.llm.winnowing import Winnowing
from jobatlas.sources.datasets import dataset_path
from jobatlas.sources.folders import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"

# (fold held out from training, number of folds) for each classifier.
TOXICITY_HELD_OUT = 0, 5
QUALITY_HELD_OUT = 1, 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag the held-out fold (one of five)."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(*TOXICITY_HELD_OUT).alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = _training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the held-out fold (one of three)."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality(
        documents, _training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    )
    scored = score_quality(documents, model)
    return scored.select(
        "doc_id", _in_fold(*QUALITY_HELD_OUT).alias("held_out"), "score", "predicted"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, by default in scratch space, and read each one back by looking up its URL in the index."""
    pages = read_table(spark, data_dir, "pages")
    folder = archive_dir or create_scratch_folder(spark, "archive")
    write_archive(pages, folder)
    records = (
        fetch_pages(pages, folder)
        .withColumn("payload_bytes", F.length("payload").cast("long"))
        .drop("payload")
    )
    resolved = resolve_revisits(records, ["payload_bytes"])
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using a model trained on pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extraction(pages.select("html")))
    return extracted.select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report the item with the highest coverage."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        "coverage",
        "item_id",
        F.size("leaks").alias("n_items"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and `kept` flag, using 4-word shingles and a threshold of 0.8."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), NearDuplicateMatcher(shingle_words=4)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprints and their positions."""
    return (
        Winnowing()
        .fingerprint_documents(read_table(spark, data_dir, "documents"))
        .select("doc_id", "fingerprints")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece after packing into 2048-token sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed pieces with a checksum instead of token ids. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    pieces = tokenize_and_split(
        documents,
        str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match positions for the four base phrases and the labels of all licenses it names or quotes."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span.template < len(BASE_PHRASES))
    return scanned.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").cast("long").alias("first_word"),
        F.array_max("base.first_word").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans found in an earlier document; return each document's word counts and remaining-text digest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words=13
    )
    normalized_text = F.trim(
        F.regexp_replace(
            sanitize_text(), r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


QUERIES = (
    archived_pages,
    page_texts,
    toxicity_scores,
    quality_scores,
    license_mentions,
    document_fingerprints,
    near_duplicate_groups,
    repeated_passages,
    benchmark_leaks,
    packed_pieces,
)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership using the CRC-32 of the id cast to string. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(*held_out))
    return labels.select("doc_id", F.col(label_col).alias("label"))
