"""An exact edit-distance join that avoids comparing all pairs.

Based on Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011). Each name is
split into `max_edits + 1` segments, so any matching text contains at least one segment unchanged
and near its original position. An equi-join on segments generates the candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.operators.lookup import lookup_join


def edit_distance_join(
    texts: DataFrame, names: DataFrame, text_col: str, name_col: str, max_edits: int
) -> DataFrame:
    """Join each text to every name within `max_edits` insertions, deletions and substitutions.

    Returns the columns of both sides plus `distance`, measured in code points. A pair appears
    once per matching segment, so callers must aggregate or deduplicate.
    """
    num_segments = max_edits + 1
    index = (
        names.withColumns(
            {"_length": F.length(name_col), "_name_letters": _char_bitmask(name_col)}
        )
        .withColumn("_part", F.explode(F.lit(list(range(num_segments)))))
        .withColumn(
            "_segment", _extract_segment(F.col(name_col), num_segments, F.lit(0))
        )
    )
    # Texts are small but expensive to process, so Spark's size-based partitioning would leave most cores idle.
    probes = (
        texts.repartition(
            texts.sparkSession.sparkContext.defaultParallelism, *texts.columns
        )
        .withColumn("_text_letters", _char_bitmask(text_col))
        .select("*", F.inline(_segment_probes(max_edits)))
        .withColumn("_length", F.length(text_col) - F.col("_longer"))
        .withColumn(
            "_segment", _extract_segment(F.col(text_col), num_segments, F.col("_shift"))
        )
    )
    candidates = lookup_join(probes, index, ["_length", "_part", "_segment"], "inner")
    # An edit removes at most one character and adds at most one, so a cheap bitmask check prunes most candidates.
    has_similar_chars = (
        F.bit_count(F.col("_text_letters").bitwiseXOR(F.col("_name_letters")))
        <= 2 * max_edits
    )
    distance = F.when(
        has_similar_chars, F.levenshtein(text_col, name_col, max_edits)
    ).alias("distance")
    return candidates.select(*texts.columns, *names.columns, distance).filter(
        F.col("distance") >= 0
    )


def _char_bitmask(text_col: str) -> Column:
    """Hash the set of characters in a string into a 64-bit mask."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    return F.aggregate(
        F.split(text_col, ""),
        zero,
        lambda acc, char: acc.bitwiseOR(
            F.call_function("shiftleft", one, F.ascii(char))
        ),
    )


def _extract_segment(text: Column, num_segments: int, shift: Column) -> Column:
    """Return the substring at the position of segment `_part` in a name of `_length` characters, offset by `shift`."""

    def segment_start(segment_idx: Column) -> Column:
        return F.floor(segment_idx * F.col("_length") / num_segments).cast("int")

    start = segment_start(F.col("_part"))
    end = segment_start(F.col("_part") + 1)
    return F.substring(text, start + shift + 1, end - start)


def _segment_probes(max_edits: int) -> Column:
    """Return every (text length minus name length, segment index, shift) at which an unchanged segment can occur.

    At least one unchanged segment has no more edits than segments before it, and likewise after it.
    """
    offsets = range(-max_edits, max_edits + 1)
    return F.array(
        *(
            F.struct(
                F.lit(len_diff).alias("_longer"),
                F.lit(segment_idx).alias("_part"),
                F.lit(shift).alias("_shift"),
            )
            for len_diff in offsets
            for segment_idx in range(max_edits + 1)
            for shift in offsets
            if abs(shift) <= segment_idx
            and abs(len_diff - shift) <= max_edits - segment_idx
        )
    )
