"""Distributed connected components, computed by contracting the graph until it fits in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from sunweave.operators.lookup import Lookup
from sunweave.storage import Workspace

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, workspace: Workspace, level: int = 0
) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for each endpoint of the edges (``left``, ``right``).

    Uses random-mate contraction: each level flips a coin per node and merges each tails node into an adjacent heads
    node. This removes at least a quarter of the nodes on average, regardless of the graph's shape. It relies on
    aggregations and salted joins, so high-degree nodes do not cause skew.
    """
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    edges_df = workspace.store(
        edges_df.filter("left != right").select(*endpoints).distinct()
    )
    if edges_df.count() <= LINKS_PER_TASK:
        return workspace.store(
            edges_df.coalesce(1).mapInArrow(
                _label_local_components, "node long, component long"
            )
        )

    def is_heads(column: str) -> Column:
        return xxhash64(lit(level), column) >= 0

    merges_df = workspace.store(
        edges_df.union(edges_df.select("right", "left"))
        .filter(~is_heads("left") & is_heads("right"))
        .groupBy(col("left").alias("node"))
        .agg(F.min("right").alias("component"))
    )
    left_relabeled_df = workspace.store(_relabel_skewed(edges_df, "left", merges_df))
    components_df = connected_components(
        _relabel_skewed(left_relabeled_df, "right", merges_df), workspace, level + 1
    )
    # A node that absorbed all of its neighbours has no edges left, but still needs an output row.
    merged_nodes_df = merges_df.union(
        merges_df.select("component", "component").distinct()
    )
    return workspace.store(
        _relabel_skewed(merged_nodes_df, "component", components_df)
        .unionByName(components_df)
        .distinct()
    )


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace each node in a non-skewed ``column`` with its component. Unmatched nodes are left unchanged."""
    joined_df = df.join(_build_label_mapping(components_df, column), column, "left")
    return joined_df.withColumn(column, coalesce("_new", column)).select(*df.columns)


def _relabel_skewed(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Skew-tolerant version of :func:`relabel`, for columns where one node may account for most rows."""
    joined_df = Lookup(_build_label_mapping(components_df, column), [column]).attach(df)
    return joined_df.withColumn(column, coalesce("_new", column)).drop("_new")


def _build_label_mapping(components_df: DataFrame, column: str) -> DataFrame:
    return components_df.select(
        col("node").alias(column), col("component").alias("_new")
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label components in memory with vectorized union-find.

    Attaches the larger root of each edge to the smaller and compresses paths, until no edge connects two trees.
    """
    edge_arrays = [
        np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.hstack(edge_arrays).ravel(), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parents]})
