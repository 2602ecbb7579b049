"""Explain predictions as per-feature contributions along each row's decision paths.

A node's value is its tree's mean output over the training rows that reach it. At each split, the
difference between the child's value and the parent's is attributed to the split feature. The root
values and all contributions therefore sum to the prediction.

Spark computes the node values and cogroups trees and rows by office. All rows in a leaf share a
path, so a task computes contributions once per leaf, which avoids joining rows to trees.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.domain import OFFICE
from panelcast.models import office_trees
from panelcast.models.per_office import OfficeModels
from panelcast.models.training import non_null_feature_array
from panelcast.operators.days import repartition_by_office

_EXPLANATION_SCHEMA = (
    "cnt_p double, base_value double, contributions array<double>, top_feature string"
)


def explain(models: OfficeModels, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each row's ``keys`` and raw ``cnt_p``, split into ``base_value`` + ``contributions``.

    The base value is the model's mean prediction over its training rows. Contributions follow the
    model's feature order, and ``top_feature`` is the feature with the largest absolute
    contribution, with ties broken by feature order.

    Rows for offices without a model are dropped. A missing feature value raises an error.
    """
    keys, names, depth = list(keys), models.features, models.settings.max_depth
    leaves = np.arange(2**depth)
    paths = [((leaves + 2**depth) >> (depth - level)) - 1 for level in range(depth + 1)]

    def to_matrix(table: pa.Table, column: str, width: int) -> np.ndarray:
        return (
            table[column].combine_chunks().flatten().to_numpy(False).reshape(-1, width)
        )

    def explain_office(trees: pa.Table, rows: pa.Table) -> pa.Table:
        trees, rows = trees.sort_by("tree"), rows if len(trees) else rows.slice(0, 0)
        inputs = np.ascontiguousarray(to_matrix(rows, "inputs", len(names)).T)
        splits = [
            to_matrix(trees, column, len(leaves) - 1)
            for column in ("features", "thresholds")
        ]
        node_values = to_matrix(trees, "values", 2 * len(leaves) - 1)
        leaf_indices_by_tree = office_trees.iter_leaf_indices(inputs, *splits)
        cnt_p = np.zeros(len(rows))
        base_value = 0.0
        contributions = np.zeros((len(rows), len(names)))
        for features, thresholds, values, leaf_indices in zip(
            *splits, node_values, leaf_indices_by_tree
        ):
            leaf_contributions = np.zeros((len(leaves), len(names)))
            for node, child in zip(paths, paths[1:]):
                # An infinite threshold marks a node with no split.
                delta = np.where(
                    thresholds[node] < np.inf, values[child] - values[node], 0
                )
                leaf_contributions[leaves, features[node]] += delta
            contributions += leaf_contributions.take(leaf_indices, axis=0, mode="wrap")
            cnt_p += values[paths[-1]].take(leaf_indices, mode="wrap")
            base_value += values[0]
        offsets = np.arange(len(rows) + 1) * len(names)
        explanation = {
            "cnt_p": cnt_p,
            "base_value": np.full(len(rows), base_value),
            "contributions": pa.ListArray.from_arrays(offsets, contributions.ravel()),
            "top_feature": pa.array(names).take(np.abs(contributions).argmax(axis=1)),
        }
        return pa.table({column: rows[column] for column in keys} | explanation)

    schema = StructType(
        [*df.select(keys).schema, *StructType.fromDDL(_EXPLANATION_SCHEMA)]
    )
    trees = repartition_by_office(_trees_with_node_values(models)).select(
        *OFFICE, F.inline("trees")
    )
    inputs = non_null_feature_array(df, names).alias("inputs")
    rows_by_office = df.select(*dict.fromkeys([*OFFICE, *keys]), inputs).groupBy(OFFICE)
    return (
        trees.groupBy(OFFICE)
        .cogroup(rows_by_office)
        .applyInArrow(explain_office, schema)
    )


def summarize_contributions(
    explanations: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's mean and mean absolute contribution, and how often it ranks first."""

    def summarize_feature(index: int, feature: str) -> Column:
        contribution = F.col("contributions")[index]
        row_count = F.count("*")
        return F.struct(
            F.lit(feature).alias("feature"),
            F.try_divide(F.sum(contribution), row_count).alias("mean_contribution"),
            F.try_divide(F.sum(F.abs(contribution)), row_count).alias("mean_magnitude"),
            F.try_divide(F.count_if(F.col("top_feature") == feature), row_count).alias(
                "top_share"
            ),
        )

    feature_stats = F.array(
        *(summarize_feature(*entry) for entry in enumerate(features))
    )
    summary = explanations.agg(F.when(F.count("*") > 0, feature_stats).alias("summary"))
    return summary.select(F.inline("summary"))


def _trees_with_node_values(models: OfficeModels) -> DataFrame:
    """Return each office's ``trees``, with ``features``, ``thresholds`` and all node ``values``."""
    depth = models.settings.max_depth
    leaf_counts = F.coalesce(
        "leaf_rows", F.raise_error("Refit this model to explain it")
    )

    def build_tree_struct(leaves: Column, index: Column) -> Column:
        levels = (
            _level_values(leaves, leaf_counts[index], depth, level)
            for level in range(depth)
        )
        return F.struct(
            index.alias("tree"),
            F.col("split_features")[index].alias("features"),
            F.col("thresholds")[index].alias("thresholds"),
            F.concat(*levels, leaves).alias("values"),
        )

    return models.table.select(
        *OFFICE, F.transform("leaves", build_tree_struct).alias("trees")
    )


def _level_values(leaves: Column, counts: Column, depth: int, level: int) -> Column:
    """Compute each node's value at ``level`` as the mean of its leaves, weighted by row count."""
    span = 2 ** (depth - level)
    weighted = F.zip_with(leaves, counts, lambda value, n: value * n)

    def sum_leaves(node: Column, by_leaf: Column) -> Column:
        subtree_values = F.slice(by_leaf, node * span + 1, span)
        return F.aggregate(subtree_values, F.lit(0.0), lambda acc, x: acc + x)

    nodes = F.sequence(F.lit(0), F.lit(2**level - 1))
    return F.transform(
        nodes,
        lambda node: F.try_divide(sum_leaves(node, weighted), sum_leaves(node, counts)),
    )
