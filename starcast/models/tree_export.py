"""Export trained trees to MLlib so that scoring and persistence run in the JVM."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from starcast.models.histograms import Tree
from starcast.operators.frames import create_small_df
from starcast.storage import files
from starcast.storage.scratch import scratch_path, short_lived_scratch

# Trees are written in this MLlib version's persistence format, which later versions also read.
_FORMAT_VERSION = "4.1.0"
_TREES_SCHEMA = "_1 int, _2 string, _3 double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double,"
    " impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int,"
    " rightChild: int, split: struct<featureIndex: int,"
    " leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    rates: Sequence[float],
    n_features: int,
    params: Mapping[str, Any],
) -> GBTRegressionModel:
    """Build a GBT model that sums the tree predictions, weighted by `rates`.

    Node impurities are unknown and are stored as NaN.
    """
    weights = [1.0] + [float(params["stepSize"])] * (len(trees) - 1)
    tree_meta = _metadata(
        "DecisionTreeRegressionModel", {"maxDepth": params["maxDepth"]}
    )
    gbt_meta = _metadata(
        "GBTRegressionModel", params, numFeatures=n_features, numTrees=len(trees)
    )
    node_rows = [
        (i, node)
        for i, tree in enumerate(trees)
        for node in _iter_node_rows(tree, rates[i] / weights[i])
    ]
    with short_lived_scratch(spark):
        path = scratch_path(spark, "trees")
        files.write_new(spark, f"{path}/metadata/part-00000", gbt_meta.encode())
        tree_rows = [(i, tree_meta, weight) for i, weight in enumerate(weights)]
        create_small_df(spark, tree_rows, _TREES_SCHEMA).coalesce(1).write.parquet(
            f"{path}/treesMetadata"
        )
        create_small_df(spark, node_rows, _NODES_SCHEMA).coalesce(1).write.parquet(
            f"{path}/data"
        )
        return GBTRegressionModel.load(path)


def _metadata(class_name: str, params: Mapping[str, Any], **extra_metadata: int) -> str:
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": _FORMAT_VERSION,
            "uid": class_name,
            "paramMap": {"impurity": "variance", **params},
            "defaultParamMap": {},
            **extra_metadata,
        }
    )


def _iter_node_rows(tree: Tree, scale: float) -> Iterator[tuple]:
    """Yield an MLlib `nodeData` tuple for each node, with IDs assigned in preorder."""

    def traverse_preorder(i: int) -> list[int]:
        left = tree.nodes[i].left
        return (
            [i]
            if left is None
            else [i, *traverse_preorder(left), *traverse_preorder(left + 1)]
        )

    node_ids = {i: node_id for node_id, i in enumerate(traverse_preorder(0))}
    nan = float("nan")
    for i, node_id in node_ids.items():
        node = tree.nodes[i]
        split_fields = -1.0, -1, -1, (-1, [], -1)
        if node.left is not None:
            child_ids = node_ids[node.left], node_ids[node.left + 1]
            split_fields = (
                node.gain * scale**2,
                *child_ids,
                (node.feature, [node.cut + 0.5], -1),
            )
        prediction = node.mean * scale
        impurity_stats = [node.weight, node.weight * prediction, nan]
        yield node_id, prediction, nan, impurity_stats, int(node.weight), *split_fields
