"""Connected components of a graph represented as a DataFrame of edges.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), with two optimizations. Each task first merges the components within
its own partition. Leaf nodes attached to a single root are then pruned, so later iterations only
process the few nodes that bridge stars, regardless of star size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.operators.lookup import Lookup, lookup_join
from jobatlas.sources.folders import materialize

# Approximate maximum number of edges that a task buffers in memory.
LINKS_IN_MEMORY = 2_000_000


def shared_value_links(node_values: DataFrame) -> DataFrame:
    """Build edges between nodes that share a value, given (node, value) rows.

    Each node is linked only to the minimum node for its value, so n nodes produce n - 1 edges.
    """
    node_ranges = node_values.groupBy("value").agg(
        F.min("node").alias("other"), F.max("node").alias("greatest")
    )
    hubs = materialize(
        node_ranges.filter(F.col("other") < F.col("greatest")).drop("greatest")
    )
    return lookup_join(node_values, hubs, ["value"], "inner").select("node", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Convert (node, other) edges to (node, root) rows, where root is the minimum node of the component.

    Roots and isolated nodes are omitted.
    """
    non_loops = edges.filter(F.col("node") != F.col("other"))
    return _compute_components(
        non_loops.select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("root"),
        )
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    """Merge edges directed from `node` to a smaller `root` into stars, then recurse on the bridging nodes."""
    stars = materialize(_merge_within_tasks(edges.distinct()).distinct())
    bridging_nodes = materialize(_find_bridging_nodes(stars))
    if bridging_nodes.isEmpty():
        return stars
    bridging_lookup = Lookup(bridging_nodes, ["node"])
    core = _compute_components(
        _small_star(
            materialize(_large_star(bridging_lookup.attach(stars, "left_semi")))
        )
    )
    final_roots = core.select(F.col("node").alias("root"), F.col("root").alias("final"))
    leaves = lookup_join(
        bridging_lookup.attach(stars, "left_anti"), final_roots, ["root"]
    )
    return materialize(core.union(leaves.select("node", F.coalesce("final", "root"))))


def _find_bridging_nodes(stars: DataFrame) -> DataFrame:
    """Return the nodes that connect stars: those with multiple roots, or that both have a root and are a root."""
    endpoints = stars.select("node", F.lit(True).alias("has_root")).union(
        stars.select("root", F.lit(False))
    )
    node_flags = endpoints.groupBy("node").agg(
        (F.bool_or("has_root") & (F.count("*") > 1)).alias("is_tie")
    )
    return node_flags.filter("is_tie").select("node")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node to its root's minimum neighbour, if that is smaller than the root."""
    root_min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, root_min_neighbours, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other roots to its minimum root."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _min_neighbours(edges), ["node"], "inner")
    return joined.select(source_node.alias("node"), F.col("least").alias("root"))


def _merge_within_tasks(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with stars that preserve connectivity."""

    # The helpers are nested so that they are pickled by value and executors don't need this package installed.
    def build_stars(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        nodes = (
            pa.chunked_array(table["node"].chunks + table["root"].chunks)
            .unique()
            .sort()
        )
        src, dst = (
            pc.index_in(table[column], nodes).to_numpy() for column in ("node", "root")
        )
        # Vectorized union-find over nodes indexed in sorted order: attach each root to its minimum adjacent
        # root, apply path compression, and repeat until no edge spans two trees.
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.table(
            {"node": nodes.take(leaves), "root": nodes.take(root[leaves])}
        ).to_batches(65_536)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= LINKS_IN_MEMORY:
                yield from build_stars(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield from build_stars(buffer)

    return edges.mapInArrow(merge_partition, edges.schema.toNullable())
