"""Regression trees over binned features, and their conversion to an MLlib model for scoring and persistence."""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from sunweave.models.bundles import Bundle, unbundle_features
from sunweave.session import create_small_df
from sunweave.storage import Workspace

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass
class Node:
    """A tree node with its row ``count`` and target ``total``. Its children are at ``left`` and ``left + 1``."""

    count: float
    total: float
    left: int = 0
    feature: int = 0
    left_bins: Sequence[int] = ()
    gain: float = 0.0


class LeafRouter:
    """Routes rows to their leaves with vectorized lookups. ``nodes`` must be in breadth-first order."""

    def __init__(self, nodes: Sequence[Node], n_bins: int):
        self.features, self.lines = np.unique(
            [node.feature for node in nodes], return_inverse=True
        )
        self.means = np.array([node.total / max(node.count, 1) for node in nodes])
        self.steps = np.repeat(
            np.arange(len(nodes), dtype=np.int32)[:, None], n_bins, axis=1
        )
        depths = [0] * len(nodes)
        for node_id, node in enumerate(nodes):
            if node.left:
                self.steps[node_id] = node.left + 1
                self.steps[node_id, node.left_bins] = node.left
                depths[node.left] = depths[node.left + 1] = depths[node_id] + 1
        self.depth = max(depths)

    def leaves(self, bundles: Sequence[Bundle]) -> np.ndarray:
        """Return each row's leaf index, given ``bundles`` of binned features."""
        bins = unbundle_features(bundles, self.features)
        n_rows = bins.shape[1]
        row_indices = np.arange(n_rows)
        feature_offsets = self.lines * n_rows
        node_ids = self.steps[0].take(bins[self.lines[0]]).astype(np.intp)
        for _ in range(1, self.depth):
            flat_indices = feature_offsets.take(node_ids)
            flat_indices += row_indices
            node_ids *= self.steps.shape[1]
            node_ids += bins.take(flat_indices)
            node_ids[:] = self.steps.take(node_ids)
        return node_ids


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[tuple[float, Sequence[Node]]],
    thresholds: Sequence[np.ndarray],
    categorical: Collection[int],
    params: dict,
) -> GBTRegressionModel:
    """Convert weighted trees to an MLlib model via its on-disk format. ``thresholds`` holds each feature's bin edges.

    A node's impurity covers only the variance explained by its subtree's splits, which suffices for feature importances.
    """

    def build_metadata(class_name: str, param_map: dict, **extra_fields) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": class_name,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "timestamp": 0,
                "paramMap": param_map,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    def encode_split(node: Node) -> tuple:
        if node.feature in categorical:
            return (
                node.feature,
                sorted(map(float, node.left_bins)),
                len(thresholds[node.feature]) + 1,
            )
        return node.feature, [float(thresholds[node.feature][max(node.left_bins)])], -1

    node_rows = []
    for tree_id, (_, nodes) in enumerate(trees):
        subtree_gains = [0.0] * len(nodes)
        for node_id, node in reversed(list(enumerate(nodes))):
            count = max(node.count, 1)
            split_fields = (-1.0, -1, -1, (-1, [], -1))
            if node.left:
                subtree_gains[node_id] = (
                    node.gain + subtree_gains[node.left] + subtree_gains[node.left + 1]
                )
                split_fields = (
                    node.gain / count,
                    node.left,
                    node.left + 1,
                    encode_split(node),
                )
            impurity_stats = [
                node.count,
                node.total,
                node.total**2 / count + subtree_gains[node_id],
            ]
            node_rows.append(
                (
                    tree_id,
                    (
                        node_id,
                        node.total / count,
                        subtree_gains[node_id] / count,
                        impurity_stats,
                        int(node.count),
                        *split_fields,
                    ),
                )
            )

    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=len(thresholds), numTrees=len(trees)
    )
    tree_metadata = [
        (tree_id, build_metadata("DecisionTreeRegressionModel", {}), weight)
        for tree_id, (weight, _) in enumerate(trees)
    ]
    with Workspace(spark, "trees") as workspace:
        path = workspace.new_path()
        create_small_df(spark, [(model_metadata,)], "value string").coalesce(
            1
        ).write.text(f"{path}/metadata")
        create_small_df(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        ).write.parquet(f"{path}/treesMetadata")
        create_small_df(spark, node_rows, _NODE_SCHEMA).write.parquet(f"{path}/data")
        return GBTRegressionModel.load(path)
