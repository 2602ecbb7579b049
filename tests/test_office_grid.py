"""Tests that office models fit the same trees with per-day aggregation as they do row by row."""

from dataclasses import asdict

import numpy as np
import pandas as pd
import pytest

from panelcast.models import office_trees
from panelcast.models.boosting import TreeSettings
from panelcast.models.split_grid import SplitGrid


@pytest.fixture(scope="module")
def panel():
    """Return a synthetic panel of 200 days and ten brands, with missing and duplicate keys."""
    rng = np.random.default_rng(1)
    day, brand = np.divmod(np.sort(rng.integers(0, 2000, 2500)), 10)
    pdf = pd.DataFrame(
        {"day_number": day, "brand": brand, "dow": day % 7, "sales": day // 30}
    )
    pdf = pdf.assign(usual=pdf.dow * pdf.brand, noise=rng.normal(size=len(pdf)))
    return pdf.assign(cnt=pdf.eval("usual + 3 * sales + 5 * noise"))


def assert_same_trees(pdf, feature_names, settings):
    daily_model = office_trees.boost(pdf, feature_names, asdict(settings))
    row_wise_model = office_trees.boost(
        pdf.drop(columns="day_number"), feature_names, asdict(settings)
    )
    assert daily_model == row_wise_model | {
        "gains": pytest.approx(row_wise_model["gains"])
    }


def test_node_totals_aggregate_over_days_and_brands_instead_of_rows(panel, monkeypatch):
    widths = set()
    original_left_totals = SplitGrid.left_totals

    def spy_left_totals(grid, members, tables):
        widths.add(members.shape[1])
        return original_left_totals(grid, members, tables)

    monkeypatch.setattr(SplitGrid, "left_totals", spy_left_totals)
    office_trees.boost(panel, ["brand", "dow", "sales"], asdict(TreeSettings()))
    assert widths == {200 + 10}


@pytest.mark.parametrize(
    "names",
    [
        ["brand", "dow"],
        ["sales", "usual"],
        ["dow", "noise"],
        ["brand"],
        ["dow", "sales"],
    ],
)
def test_daily_aggregation_matches_row_wise_trees(panel, names):
    assert_same_trees(panel, names, TreeSettings(trees=5))


def test_trees_added_after_convergence_do_not_change_predictions(panel):
    model = office_trees.boost(panel, ["dow"], asdict(TreeSettings(trees=5)))
    means = panel.groupby("dow").cnt.transform("mean").to_numpy()
    assert office_trees.predict(panel, ["dow"], model) == pytest.approx(
        means, rel=1e-12
    )


def test_daily_aggregation_matches_row_wise_trees_with_subsampling(panel):
    assert_same_trees(
        panel, ["brand", "dow", "sales", "usual"], TreeSettings(5, 20, 0.1, 0.7, 0.8)
    )


def test_weekday_statistics_do_not_inflate_grid_size(monkeypatch):
    day, brand = np.divmod(np.arange(2000), 10)
    pdf = pd.DataFrame(
        {"day_number": day, "brand": brand, "dow": day % 7, "sales": day // 30}
    )
    pdf["usual"] = pdf.dow * 10 + pdf.brand
    pdf["cnt"] = np.random.default_rng(2).normal(pdf.usual % 9 + pdf.sales)
    feature_names = ["brand", "dow", "sales", "usual"]
    sizes = set()
    original_left_totals = SplitGrid.left_totals
    assert_same_trees(pdf, feature_names, TreeSettings(trees=8))
    assert_same_trees(pdf, feature_names, TreeSettings(4, 8, 0.1, 0.7, 0.8))

    def spy_left_totals(grid, members, tables):
        sizes.add(tables[0].size)
        return original_left_totals(grid, members, tables)

    monkeypatch.setattr(SplitGrid, "left_totals", spy_left_totals)
    office_trees.boost(pdf, feature_names, asdict(TreeSettings(trees=2)))
    assert sizes == {7 * 10 * 29}
