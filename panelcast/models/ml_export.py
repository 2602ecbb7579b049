"""Export trees fitted on cells to Spark ML for prediction, feature importances and persistence."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from panelcast.session import run_concurrently, small_table
from panelcast.sources.folders import new_run_folder

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)
_TREE_SCHEMA = "treeID int, metadata string, weights double"


@dataclass(frozen=True)
class SplitCandidate:
    """A split's index in the feature vector and the inclusive upper bound of its left branch."""

    feature: int | None
    threshold: float


def as_ml_model(
    spark: SparkSession,
    trees: Sequence[dict],
    candidates: Sequence[SplitCandidate],
    options: dict,
) -> GBTRegressionModel:
    """Write the trees in Spark ML's persistence format and load them as a GBT model."""
    # After the first, Spark ML's trees predict twice the residual, so halve the learning rate.
    step_size = options["learning_rate"] / 2
    model_dir = new_run_folder(spark, "scratch")
    params = {
        "featuresCol": "vector",
        "labelCol": "cnt",
        "predictionCol": "cnt_p",
        "impurity": "variance",
        "maxDepth": options["max_depth"],
    }

    def build_metadata(class_name: str, **extra: int) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": uuid4().hex,
        }
        metadata |= {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            {**metadata, "paramMap": params, "defaultParamMap": {}, **extra}
        )

    num_features = len({candidate.feature for candidate in candidates} - {None})
    model_meta = build_metadata(
        "GBTRegressionModel", numFeatures=num_features, numTrees=len(trees)
    )
    tree_meta = build_metadata("DecisionTreeRegressionModel")
    tree_ids = range(len(trees))
    nodes = [
        (i, node)
        for i in tree_ids
        for node in _iter_reachable_nodes(trees[i], candidates, 2 if i else 1)
    ]
    metadata_writer, trees_writer, nodes_writer = (
        small_table(spark, rows, schema).coalesce(1).write
        for rows, schema in [
            ([(model_meta,)], "value string"),
            ([(i, tree_meta, step_size if i else 1.0) for i in tree_ids], _TREE_SCHEMA),
            (nodes, _NODE_SCHEMA),
        ]
    )
    run_concurrently(
        spark,
        [
            lambda: metadata_writer.text(f"{model_dir}/metadata"),
            lambda: trees_writer.parquet(f"{model_dir}/treesMetadata"),
            lambda: nodes_writer.parquet(f"{model_dir}/data"),
        ],
    )
    return GBTRegressionModel.read().session(spark).load(model_dir)


def _iter_reachable_nodes(
    tree: dict, candidates: Sequence[SplitCandidate], scale: int
) -> Iterator[tuple]:
    """Yield reachable nodes in breadth-first order. Impurity is not tracked and is set to 0."""
    splits, queue = tree["step"][0], [0]
    for node_id, node in enumerate(queue):
        total, count = tree["totals"][:, node].tolist()
        mean = scale * total / max(count, 1)
        node_stats = (
            node_id,
            mean,
            0.0,
            [count, count * mean, count * mean**2],
            round(count),
        )
        if node < len(splits) and tree["gains"][node] > 0:
            candidate = candidates[splits[node]]
            gain = scale**2 * tree["gains"][node] / count
            split = candidate.feature, [candidate.threshold], -1
            yield *node_stats, gain, len(queue), len(queue) + 1, split
            queue += [2 * node + 1, 2 * node + 2]
        else:
            yield *node_stats, -1.0, -1, -1, (-1, [], -1)
