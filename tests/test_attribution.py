"""Test per-prediction feature attributions against a row-by-row tree traversal."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelcast.models.attribution import explain, summarize_contributions
from panelcast.models.boosting import TreeSettings
from panelcast.models.per_office import MODEL_SCHEMA, OfficeModels
from tests.support import values

FEATURE_NAMES = ["a", "b", "idle", "c"]


def compute_reference_attributions(model, train_inputs, test_inputs):
    """Return the base value and contributions, averaging each node's value over its training rows."""
    base_value = 0
    contributions = np.zeros(test_inputs.shape)
    for features, thresholds, leaves in zip(
        model.split_features, model.thresholds, model.leaves
    ):

        def get_decision_path(row, node=0):
            if node >= len(features):
                return [node]
            return [
                node,
                *get_decision_path(
                    row, 2 * node + 1 + (row[features[node]] > thresholds[node])
                ),
            ]

        paths = [get_decision_path(row) for row in train_inputs]
        node_values = {
            node: np.mean(
                [leaves[path[-1] - len(features)] for path in paths if node in path]
            )
            for node in set().union(*paths)
        }
        base_value += node_values[0]
        for row, row_contributions in zip(test_inputs, contributions):
            for parent, child in zip(
                get_decision_path(row), get_decision_path(row)[1:]
            ):
                row_contributions[features[parent]] += (
                    node_values[child] - node_values[parent]
                )
    return base_value, contributions


@pytest.mark.parametrize(
    "settings",
    [TreeSettings(1, 5), TreeSettings(3, 8), TreeSettings(5, 4, 0.3, 0.6, 0.5)],
)
def test_contributions_match_reference_and_sum_to_prediction(
    spark, table, settings, tmp_path
):
    rng = np.random.default_rng(4)
    inputs = rng.integers(0, 6, (300, 4)) * [1, 1, 0, 1]
    inputs[250:] *= 2
    labels = inputs[:, 0] * inputs[:, 1] + rng.integers(0, 3, 300) * inputs[:, 3]
    rows = [
        (1, date(2015, 1, 1), i, int(labels[i]), *inputs[i].tolist())
        for i in range(300)
    ]
    schema = "office_id bigint, date_t date, brand int, cnt int, a int, b int, idle int, c int"
    OfficeModels.fit(table(rows[:200], schema), FEATURE_NAMES, settings).save(
        str(tmp_path)
    )
    models = OfficeModels.load(spark, str(tmp_path))
    test_df = table(rows[200:], schema)

    explained_pdf = explain(models, test_df, ["brand"]).orderBy("brand").toPandas()
    base_value, contributions = compute_reference_attributions(
        models.table.first(), inputs[:200], inputs[200:]
    )

    assert np.stack(explained_pdf.contributions) == pytest.approx(contributions)
    assert not np.stack(explained_pdf.contributions)[
        :, FEATURE_NAMES.index("idle")
    ].any()
    assert list(explained_pdf.base_value) == pytest.approx([base_value] * 100)
    assert list(explained_pdf.cnt_p) == pytest.approx(
        list(base_value + contributions.sum(axis=1))
    )
    assert list(zip(explained_pdf.brand, explained_pdf.cnt_p)) == values(
        models.predict(test_df, ["brand"])
    )
    assert list(explained_pdf.top_feature) == [
        FEATURE_NAMES[i] for i in np.abs(contributions).argmax(axis=1)
    ]


@pytest.fixture(scope="module")
def stumps(table):
    """Build one decision stump per feature, each with a mean of 10 and a 3:1 left/right row split."""
    model_row = (
        1,
        [[1], [0]],
        [[0.0], [0.0]],
        [[12.0, 4.0], [8.0, 16.0]],
        [[3, 1]] * 2,
        [1.0, 1.0],
    )
    return OfficeModels(
        table([model_row], MODEL_SCHEMA), ["a", "b"], TreeSettings(1, 2)
    )


def test_explain_handles_tied_contributions_and_office_without_model(table, stumps):
    df = table([(1, 1, 1), (1, 0, 1), (2, 0, 0)], "office_id bigint, a int, b int")
    explained_df = explain(stumps, df, ["a"])
    assert values(explained_df) == [
        (0, 12, 20, [-2, -6], "b"),
        (1, 20, 20, [6, -6], "a"),
    ]
    assert values(summarize_contributions(explained_df, ["a", "b"])) == [
        ("a", 2, 4, 0.5),
        ("b", -6, 6, 0.5),
    ]


def test_rejects_null_features_and_models_without_row_counts(table, stumps):
    df = table([(1, 1, None), (1, 1, 1)], "office_id bigint, a int, b int")
    with pytest.raises(PySparkException, match="feature b"):
        explain(stumps, df, ["a"]).collect()
    null_counts_df = stumps.table.withColumn(
        "leaf_rows", F.nullif("leaf_rows", "leaf_rows")
    )
    with pytest.raises(PySparkException, match="Refit"):
        explain(replace(stumps, table=null_counts_df), df.dropna(), ["a"]).collect()


def test_row_tree_pairs_are_not_shuffled(table, stumps):
    explained_df = explain(
        stumps, table([(1, 1, 1)], "office_id bigint, a int, b int"), ["a"]
    )
    plan = explained_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")


def test_explain_avoids_per_row_aggregation(table, stumps):
    df = table([(1, 1, 1)], "office_id bigint, a int, b int")
    explained_df = explain(stumps, df, ["a"])
    assert (
        "Aggregate" not in explained_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        values(
            summarize_contributions(
                explain(stumps, df.where("a > 1"), ["a"]), ["a", "b"]
            )
        )
        == []
    )
