"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a single frequent basket of sixty items would produce
2**60 itemsets. This implementation adds one item per level and extends only frequent itemsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.operators.lookup import Lookup
from jobatlas.sources.folders import materialize


def frequent_itemsets(
    baskets: DataFrame, items_col: str, min_count: int, max_size: int
) -> DataFrame:
    """Return each sorted `itemset` of up to `max_size` items whose `baskets` count is at least `min_count`.

    `items_col` must contain arrays without duplicates. Each intermediate row represents the baskets
    that contain the prefix `itemset` and have the items in `rest` left to extend it with.
    """
    empty_itemset = F.array().cast(baskets.schema[items_col].dataType)
    grouped_baskets = baskets.groupBy(
        empty_itemset.alias("itemset"), F.sort_array(items_col).alias("rest")
    )
    prefixes = materialize(grouped_baskets.agg(F.count("*").alias("baskets")))
    levels = []
    for size in range(1, max_size + 1):
        candidates = prefixes.select(
            "itemset", F.explode("rest").alias("item"), "baskets"
        )
        support_counts = candidates.groupBy("itemset", "item").agg(
            F.sum("baskets").alias("baskets")
        )
        frequent = materialize(support_counts.filter(F.col("baskets") >= min_count))
        levels.append(
            frequent.select(
                F.array_append("itemset", F.col("item")).alias("itemset"), "baskets"
            )
        )
        if size < max_size:
            prefixes = _extend_itemsets(prefixes, frequent)
    return reduce(DataFrame.union, levels)


def _extend_itemsets(prefixes: DataFrame, frequent: DataFrame) -> DataFrame:
    """Extend each itemset by each of its frequent items, keeping only the greater frequent items in `rest`."""
    # A frequent item occurs in a minimum fraction of all baskets, which bounds the length of these lists.
    extensions = frequent.groupBy("itemset").agg(
        F.collect_list("item").alias("allowed")
    )
    # Pruning infrequent items makes most baskets identical, so the next level has far fewer rows to process.
    pruned = materialize(
        Lookup(extensions, ["itemset"], bounded_by=frequent)
        .attach(prefixes, "inner")
        .groupBy(
            "itemset", F.sort_array(F.array_intersect("allowed", "rest")).alias("rest")
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
    return pruned.select("*", F.posexplode("rest").alias("at", "item")).select(
        F.array_append("itemset", F.col("item")).alias("itemset"),
        F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        "baskets",
    )
