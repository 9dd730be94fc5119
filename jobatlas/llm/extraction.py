"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words have positive scores and tags negative scores, and one linear scan finds the span of blocks with the
highest sum. The weights are fitted to labelled pages so that the labelled span scores highest on each page.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.llm.batches import limit_batch_bytes
from jobatlas.llm.corpus import sample_by_hash, sanitize_text
from jobatlas.llm.html_blocks import Block, parse_blocks
from jobatlas.llm.html_layouts import layout_examples

Weights = Mapping[tuple[str, str, str], float]

# Default weights for word and tag features that have no learned weight.
_INITIAL_WEIGHTS = {"word": 1.0, "tag": -1.0}
_FIT_STEPS = 150


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add a `text` column extracted from `html`, replacing any existing one. Requires no shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. Ties go to the first span. Boilerplate inside the span, such as an ad between paragraphs,
    is dropped, as is any block with a negative score of its own, such as a bare link.

    A null page or a page without content yields an empty string. Rows are processed independently, so null ids
    and duplicate rows pass through, and empty input produces empty output.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), weights) for html in htmls], pa.string()
        )

    limit_batch_bytes(pages.sparkSession)
    return pages.withColumn(
        "text", F.arrow_udf(extract, "string")(sanitize_text("html"))
    )


def main_text(html: str, weights: Weights) -> str:
    def score_features(features: Counter) -> float:
        return sum(
            weights.get(feature, _INITIAL_WEIGHTS[feature[0]]) * count
            for feature, count in features.items()
        )

    blocks = parse_blocks(html)
    start, end = find_max_subarray(
        [
            score_features(features)
            for block in blocks
            for features in (block.before, block.features)
        ]
    )
    return "\n".join(
        block.text
        for block in blocks[start // 2 : end // 2]
        if score_features(block.features) > 0
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return [start, end) of the maximum-sum subarray (Kadane's algorithm); empty if no score is positive."""
    best_span, best_sum = (0, 0), 0.0
    start, running_sum = 0, 0.0
    for index, score in enumerate(scores):
        if running_sum < 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = (start, index + 1)
            best_sum = running_sum
    return best_span


def train_extraction(
    labelled_pages: DataFrame, max_pages: int = 300, max_page_bytes: int = 200_000
) -> Weights:
    """Fit weights to the built-in layouts plus up to `max_pages` rows, each no larger than `max_page_bytes`.

    Rows have `html` and an optional `main_text` label with one block per line. If the label is missing, it is
    inferred for pages with exactly one article element. Other unlabelled pages are ignored.
    """
    label = (
        F.make_valid_utf8("main_text")
        if "main_text" in labelled_pages.columns
        else F.lit(None).cast("string")
    )
    pages = labelled_pages.select(
        sanitize_text("html").alias("html"), label.alias("main_text")
    )
    is_labelled = F.col("main_text").isNotNull() | (
        F.regexp_count("html", F.lit(r"<(?i:article)[\s>]")) == 1
    )
    eligible_pages = pages.filter(
        (F.octet_length(F.concat_ws("", "html", "main_text")) <= max_page_bytes)
        & is_labelled
    )
    sample = sample_by_hash(
        eligible_pages.withColumn("hash", F.xxhash64("html", "main_text")),
        "hash",
        max_pages,
    )
    return fit_weights(
        chain(layout_examples(), ((row.html, row.main_text) for row in sample))
    )


def fit_weights(examples: Iterable[tuple[str, str | None]]) -> Weights:
    """Minimise the structured hinge loss. Weights are updated in log space, which preserves their signs."""
    pages = [
        (blocks, _main_text_mask(blocks, text))
        for html, text in examples
        if (blocks := parse_blocks(html))
    ]
    feature_rows = [
        features
        for blocks, _ in pages
        for block in blocks
        for features in (block.before, block.features)
    ]
    feature_names = sorted(set(chain.from_iterable(feature_rows)))
    counts = np.array(
        [
            [features.get(name, 0) for name in feature_names]
            for features in feature_rows
        ],
        np.float32,
    )
    is_main = np.concatenate([mask for _, mask in pages])
    # Require a margin of 1 for each block that a span incorrectly includes or excludes.
    margins = np.where(is_main, -1.0, 1.0) * (np.arange(len(feature_rows)) % 2)
    page_ends = np.cumsum([len(mask) for _, mask in pages]).tolist()
    weights = np.array([_INITIAL_WEIGHTS[name[0]] for name in feature_names])
    for step in range(_FIT_STEPS):
        scores = (counts @ weights + margins).tolist()
        is_selected = np.zeros(len(feature_rows), bool)
        for page_start, page_end in zip([0, *page_ends], page_ends, strict=False):
            start, end = find_max_subarray(scores[page_start:page_end])
            is_selected[page_start + start : page_start + end] = True
        false_neg = counts[is_main & ~is_selected].sum(axis=0)
        false_pos = counts[is_selected & ~is_main].sum(axis=0)
        if not (false_neg + false_pos).any():
            break
        log_update = (
            0.3
            * (1 - step / _FIT_STEPS)
            * np.sign(weights)
            * (false_neg - false_pos)
            / (false_neg + false_pos + 1)
        )
        weights = np.sign(weights) * np.clip(
            np.abs(weights) * np.exp(log_update), 0.001, 1000
        )
    return dict(zip(feature_names, weights.tolist(), strict=True))


def _main_text_mask(blocks: Sequence[Block], label: str | None) -> np.ndarray:
    """Return a mask of the span that best matches the label. Entries alternate between preceding tags and blocks."""
    lines = {" ".join(line.split()) for line in (label or "").split("\n")}

    def score_block(block: Block) -> int:
        is_main = (
            any(zone == "inside" for _, _, zone in block.features)
            if label is None
            else block.text in lines
        )
        return len(block.text) if is_main else -1

    start, end = find_max_subarray(map(score_block, blocks))
    mask = np.zeros(2 * len(blocks), bool)
    mask[2 * start + 1 : 2 * end] = True
    return mask
