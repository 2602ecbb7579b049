"""Tests for subsampled office models, staged scoring and hyperparameter search."""

from dataclasses import asdict, replace

import numpy as np
import pandas as pd
import pytest
from panelcast.models import office_trees
from panelcast.models.boosting import TreeSettings
from panelcast.models.per_office import OfficeModels
from panelcast.plans.forecast import run_office_forecasts
from panelcast.sources.folders import materialize
from tests.made_up_offices import build_office_tables
from tests.support import read_csv, values

FEATURE_NAMES = ["few", "flag", "many", "other", "smooth"]
SUBSAMPLED_TREE_SETTINGS = TreeSettings(
    max_depth=3, trees=6, learning_rate=0.3, row_share=0.7, feature_share=0.65
)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    features = {
        name: rng.integers(0, cardinality, 900)
        for name, cardinality in zip(FEATURE_NAMES, [5, 2, 40, 7, 500])
    }
    pdf = pd.DataFrame(features)
    noise = rng.normal(0, 3, 900)
    return pdf.assign(cnt=pdf.eval("9 * few * flag + many + smooth / 20") + noise)


@pytest.fixture(scope="module")
def train(spark, rows):
    """Return training data for three 30-day offices and a one-day office that no fold can score."""
    keyed_df = spark.createDataFrame(rows.reset_index()).selectExpr(
        "* EXCEPT (index)",
        "index % 3 AS office_id",
        "int(index DIV 3 % 10) AS brand",
        "date_add(DATE '2015-01-01', int(index DIV 30)) AS date_t",
    )
    single_day_df = keyed_df.where("office_id = 0 AND date_t = '2015-01-01'").replace(
        0, 9, "office_id"
    )
    return materialize(keyed_df.union(single_day_df))


def fit_reference_boosting(rows, settings):
    """Return fitted values from boosting with an exhaustive split search on the sampled rows."""
    rng = np.random.default_rng(settings.seed)
    labels = rows.cnt.to_numpy()
    fitted = np.zeros(len(rows))
    for tree_index in range(settings.trees):
        sample_mask, residuals = (
            rng.random(len(rows)) < settings.row_share,
            labels - fitted,
        )
        centred_residuals, nodes = residuals - residuals.mean(), [
            np.ones(len(rows), bool)
        ]
        base_feature_mask = np.arange(len(FEATURE_NAMES)) < int(
            settings.feature_share * len(FEATURE_NAMES)
        )
        for feature_mask in rng.permuted(
            [base_feature_mask] * settings.max_depth, axis=1
        ):
            columns = rows[FEATURE_NAMES].to_numpy().T[feature_mask]
            split_masks = [
                column <= threshold
                for column in columns
                for threshold in np.unique(column)
            ]

            def split_score(children):
                return sum(
                    centred_residuals[child & sample_mask].sum() ** 2
                    / ((child & sample_mask).sum() + 1)
                    for child in children
                )

            candidates = (
                [[node], *([node & mask, node & ~mask] for mask in split_masks)]
                for node in nodes
            )
            nodes = [
                child for splits in candidates for child in max(splits, key=split_score)
            ]
        for leaf in nodes:
            leaf_residuals = residuals[leaf & sample_mask]
            leaf_update = (
                settings.learning_rate
                * leaf_residuals.sum()
                / (len(leaf_residuals) + 1)
            )
            fitted[leaf] += leaf_update if tree_index else leaf_residuals.mean()
    return fitted


@pytest.mark.parametrize(
    "settings",
    [
        SUBSAMPLED_TREE_SETTINGS,
        replace(SUBSAMPLED_TREE_SETTINGS, row_share=1, feature_share=1),
    ],
)
def test_boosting_matches_brute_force(rows, settings):
    model = office_trees.boost(rows, FEATURE_NAMES, asdict(settings))
    assert office_trees.predict(rows, FEATURE_NAMES, model) == pytest.approx(
        fit_reference_boosting(rows, settings)
    )
    assert {sum(tree) for tree in model["leaf_rows"]} == {len(rows)}


def test_features_are_sampled_per_tree_level(rows):
    model = office_trees.boost(
        rows,
        FEATURE_NAMES,
        asdict(replace(SUBSAMPLED_TREE_SETTINGS, feature_share=0.2, trees=20)),
    )
    used_features = np.where(
        np.isfinite(model["thresholds"]), model["split_features"], -1
    )
    assert all(
        len(set(level) - {-1}) <= 1
        for tree in used_features
        for level in np.split(tree, [1, 3])
    )
    assert any(len(set(tree) - {-1}) == 3 for tree in used_features)


def test_sampling_depends_on_seed_not_partitioning(train):
    baseline, repartitioned, reseeded = (
        values(
            OfficeModels.fit(
                df, FEATURE_NAMES, replace(SUBSAMPLED_TREE_SETTINGS, seed=seed)
            ).table
        )
        for df, seed in [(train, 1), (train.repartition(7), 1), (train, 2)]
    )
    assert baseline == repartitioned != reseeded


def test_rejects_out_of_range_sampling_fraction():
    with pytest.raises(ValueError, match="shares"):
        TreeSettings(row_share=0)
