"""Test that office models fitted on daily rows match those fitted on rows exploded by brand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from panelcast.domain import FEATURES
from panelcast.models.boosting import TreeSettings
from panelcast.models.per_office import OfficeModels
from panelcast.models.validation import rolling_backtest
from panelcast.operators.days import aggregate_reports_by_day
from panelcast.plans import (
    daily_totals,
    forecast,
    preparation,
    reconciled,
    refresh,
)
from panelcast.queries import forecasts
from tests.made_up_offices import build_office_tables, list_weekdays
from tests.support import build_reports, values

TABLES = build_office_tables(
    {1: 5, 2: 50}, list_weekdays("2013-01-01", "2013-02-28"), 30
)
TWO_TREES = TreeSettings(trees=2)


@pytest.fixture(scope="module")
def known(source):
    return preparation.split_at_horizon(preparation.prepare_spine(source(**TABLES)))[0]


@pytest.fixture
def unfolded(monkeypatch):
    """Record, for each fit, whether the physical plan explodes daily rows into brand rows."""
    explode_flags, original_fit = [], OfficeModels.fit

    def fit_spy(*args):
        models = original_fit(*args)
        explode_flags.append(
            "Generate" in models.table._jdf.queryExecution().executedPlan().toString()
        )
        return models

    monkeypatch.setattr(OfficeModels, "fit", fit_spy)
    return explode_flags


@pytest.mark.parametrize(
    "features, settings",
    [
        (FEATURES, TWO_TREES),
        (["is_b5", "dow", "brand"], TreeSettings(3, 4, 0.2, 0.7, 0.8)),
    ],
)
def test_models_match_for_daily_and_exploded_rows(known, features, settings):
    daily_models = OfficeModels.fit(known, features, settings)
    exploded_models = OfficeModels.fit(
        preparation.office_rows(known), features, settings
    )
    assert values(daily_models.table) == values(exploded_models.table)


def test_forecast_trains_without_explode(known, unfolded, tmp_path):
    assert (
        forecast.train_and_save(known, str(tmp_path), FEATURES, TWO_TREES).table.count()
        == 2
    )
    assert unfolded == [False]


def test_refresh_aggregates_reports_by_day_once(spark, source, unfolded, tmp_path):
    tables, reads = source(**TABLES), []

    def source_spy(name):
        reads.append(name)
        return tables(name)

    incremental = refresh.IncrementalForecast(spark, str(tmp_path), TWO_TREES)
    incremental.refresh(source_spy)
    assert (reads.count("registrations"), reads.count("released_counts")) == (1, 1)
    assert incremental.answers().count() == len(
        TABLES["forecast_requests"]
    ) and unfolded == [False]


def test_inferred_start_forecast_aggregates_reports_by_day_once(source, tmp_path):
    tables, reads = source(**TABLES), []

    def source_spy(name):
        reads.append(name)
        return tables(name)

    start = date(2013, 1, 1)
    forecast_df = forecast.run_forecast_from_inferred_start(
        source_spy, str(tmp_path), start, start, TWO_TREES
    )
    assert reads.count("registrations") == 1 and forecast_df.count() == len(
        TABLES["forecast_requests"]
    )


def test_released_counts_do_not_affect_reported_days_or_weekdays(source):
    tables = source(
        registrations=build_reports(
            (1, 1, 2, 3, 10), (1, 1, 4, 3, 11), (1, 1, 6, 5, 1), (1, 2, 9, 1, 1)
        ),
        horizon_keys=[(1, "A", 1, 7, 1), (1, "A", 2, 5, 1)],
        released_counts=build_reports((1, 1, 1, 8), (1, 2, 1, 9)),
    )
    timeline_df, reported_df = preparation.build_undated_timeline(tables)
    assert values(timeline_df, "date_no", "day_of_week", "cnt") == [
        (1, 7, 20),
        (2, 5, 9),
    ]
    expected_df = aggregate_reports_by_day(tables("registrations")).select(
        reported_df.columns
    )
    assert values(reported_df) == values(expected_df) == [(1, 1, 4)]


def test_fitted_values_explode_only_for_prediction(spark, known, unfolded, monkeypatch):
    monkeypatch.setattr(forecasts, "prepare_spine", lambda _: known)
    assert forecasts.fitted_values(spark, "").count() == 10 * known.count()
    assert unfolded == [False]


def test_brand_and_total_models_are_fitted_on_daily_rows(known, unfolded, tmp_path):
    reconciled_df = reconciled._predict_and_reconcile(
        known, known, str(tmp_path), TWO_TREES, False
    )
    assert reconciled_df.count() == 11 * known.count() and unfolded == [False, False]


def test_backtests_match_for_daily_and_exploded_rows(known, unfolded):
    daily_metrics, exploded_metrics = (
        rolling_backtest(df, [date(2013, 2, 1)], settings=TWO_TREES).first()
        for df in (known, preparation.explode_feature_spine(known))
    )
    assert daily_metrics[1:] == pytest.approx(exploded_metrics[1:], rel=1e-12)
    assert daily_metrics.valid_rows and not any(unfolded)


def has_generate_node(df):
    return "Generate" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("unknown, asked", [(0.0, [1, 2]), (None, [2])])
def test_predictions_match_for_daily_and_exploded_rows(known, unknown, asked):
    models = OfficeModels.fit(known.where("office_id = 1"), FEATURES, TWO_TREES)
    days_df = known.where(known.office_id.isin(asked))
    output_cols = ["office_id", "date_t", "brand", "day_of_week", "is_b5", "cnt"]
    daily_pred_df = models.predict(days_df, output_cols, unknown)
    exploded_pred_df = models.predict(
        preparation.office_rows(days_df), output_cols, unknown
    )
    assert (
        values(daily_pred_df) == values(exploded_pred_df)
        and daily_pred_df.schema == exploded_pred_df.schema
    )
    assert not has_generate_node(daily_pred_df)
    with pytest.raises(ValueError, match="lack these features: doy"):
        models.predict(days_df.drop("doy"), output_cols)


def test_saved_models_score_spine_without_explode(known, tmp_path):
    forecast.train_and_save(known, str(tmp_path), FEATURES, TWO_TREES)
    scored_df = forecast.score_with_saved(known, str(tmp_path))
    expected_df = forecast.score_with_saved(
        preparation.office_rows(known), str(tmp_path)
    )
    assert values(scored_df) == values(expected_df) and not has_generate_node(scored_df)


def test_requests_are_scored_without_explode(source, known):
    tables = source(**TABLES)
    models = OfficeModels.fit(known, FEATURES, TWO_TREES)
    forecast_df = forecast.answer_from(
        models, preparation.prepare_spine(tables), tables
    )
    assert forecast_df.dropna().count() == len(TABLES["forecast_requests"])
    assert not has_generate_node(forecast_df)


def test_daily_totals_sum_requested_brands_without_explode(
    source, tmp_path, monkeypatch
):
    explode_flags = []
    original_save = daily_totals.save_table

    def save_spy(df, path):
        explode_flags.append(has_generate_node(df))
        return original_save(df, path)

    monkeypatch.setattr(daily_totals, "save_table", save_spy)
    keys = [key for key in TABLES["horizon_keys"] if key[4] <= 1 + key[2] % 10]
    tables = source(**TABLES | {"horizon_keys": keys + keys[:5]})
    totals_df = daily_totals.run_daily_totals(tables, str(tmp_path), TWO_TREES).drop(
        "baseline"
    )

    horizon_df = preparation.filter_due_days(preparation.prepare_spine(tables))
    requested_df = forecast.score_with_saved(horizon_df, f"{tmp_path}/models").where(
        "brand <= 1 + date_no % 10"
    )
    expected_df = requested_df.groupBy("office_id", "date_no").agg(
        F.count("*"), F.sum("cnt")
    )
    assert values(totals_df) == values(expected_df) and explode_flags == [False]
