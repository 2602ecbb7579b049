"""End-to-end tests for the forecast jobs: request coverage, accuracy and output files."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.domain import FEATURES, PANEL_KEY, START_DATE, WIDE_GRID
from panelcast.models.boosting import fit
from panelcast.models.per_office import OfficeModels
from panelcast.plans import preparation
from panelcast.plans.forecast import run_brand_group_forecast
from panelcast.queries import dates, experiments, features_sql, forecasts, streams
from panelcast.sources.folders import Records
from panelcast.sources.tables import create_parquet_source
from tests.support import (
    assert_matches_sql,
    get_latest_run_folder,
    read_csv,
    read_part_files,
    values,
)

KEY_COLUMNS = ["office_id", "date_no", "brand"]


@pytest.fixture(scope="module")
def features(odd_sql):
    """Return the feature table plus `usual`, the mean training count per series and weekday."""
    return odd_sql.sql(f"""
        SELECT *,
            avg(cnt) FILTER (NOT is_horizon) OVER (PARTITION BY office_id, brand, dow) AS usual
        FROM ({features_sql.FEATURE_TABLE})
    """).df()


@pytest.fixture(scope="module")
def train(features):
    return features[~features.is_horizon]


@pytest.fixture(scope="module")
def requests(odd_sql):
    return odd_sql.sql(
        "SELECT * EXCLUDE (cnt) FROM forecast_requests ORDER BY request_id"
    ).df()


@pytest.fixture(scope="module")
def answerable(features, requests):
    return requests.merge(
        features.query("is_horizon and dow_diff > 0")[[*KEY_COLUMNS, "usual"]]
    )


@pytest.fixture(scope="module")
def established(train):
    """Return offices with over a year of history. Handcrafted ones have few days and extreme counts."""
    return (
        train.groupby("office_id")
        .date_t.nunique()
        .loc[lambda n_days: n_days > 365]
        .index
    )


def assert_total_near_baseline(counts, baseline):
    assert counts.min() >= 0
    assert counts.corr(baseline) >= 0.8
    assert 0.6 <= counts.sum() / baseline.sum() <= 1.6


def assert_answers_exported(predictions, answerable, run_dir):
    predictions = predictions.toPandas().sort_values("request_id", ignore_index=True)
    assert list(predictions.request_id) == list(answerable.request_id)
    assert_total_near_baseline(predictions.cnt, answerable.usual)
    for office, office_rows in predictions.groupby("office_id"):
        expected = office_rows[["date_no", "brand", "cnt"]].to_csv(
            sep="\t", header=False, index=False
        )
        assert read_part_files(run_dir / f"results/office_id={office}") == expected


def test_forecast_run_end_to_end(spark, odd_dir, features, train, requests, answerable):
    forecast_df = forecasts.forecast_run(spark, odd_dir)
    run_dir = get_latest_run_folder(spark, "forecast_run")

    assert_answers_exported(forecast_df, answerable, run_dir)
    assert len(read_csv(run_dir / "unanswered")) == len(requests) - len(answerable)
    row_counts = {
        stage.name: len(read_csv(stage)) for stage in (run_dir / "stages").iterdir()
    }
    assert (
        row_counts["history_days"] + row_counts["horizon_days"]
        == row_counts["date_map"]
    )
    assert (
        row_counts["date_map"]
        < row_counts["daily_spine"]
        < row_counts["features"]
        == len(features)
    )
    assert len(read_csv(run_dir / "fitted_values")) == len(train)
    assert sorted(read_csv(run_dir / "importances").feature) == sorted(FEATURES)
    assert OfficeModels.load(spark, f"{run_dir}/models").features == list(FEATURES)
    assert Records(spark, f"{run_dir}/models").get("winner")["mean_r2"] is not None
    assert pd.read_parquet(run_dir / "rejected/registrations").reason.nunique() == 3


@pytest.mark.parametrize(
    "query", [forecasts.forecast_per_office, forecasts.derive_correction_rules]
)
def test_forecast_variants_cover_same_requests(spark, odd_dir, answerable, query):
    assert_answers_exported(
        query(spark, odd_dir), answerable, get_latest_run_folder(spark, query.__name__)
    )


def test_full_grid_search_evaluates_all_candidates_and_forecasts_with_best(
    spark, small_dir, answerable
):
    predictions = forecasts.forecast_from_full_grid(spark, small_dir).toPandas()
    search_results = read_csv(
        get_latest_run_folder(spark, "forecast_from_full_grid") / "standings"
    )
    assert (
        len(search_results.query("rung == 1").dropna().drop_duplicates(list(WIDE_GRID)))
        == 1080
    )
    best_trial = search_results.sort_values(["rung", "mean_r2"]).iloc[-1]
    assert (predictions[list(WIDE_GRID)] == best_trial[list(WIDE_GRID)]).all(axis=None)
    r2_by_office = predictions.groupby("office_id").mean_r2.first()
    assert (
        r2_by_office.mean() == pytest.approx(best_trial.mean_r2)
        and r2_by_office.median() >= 0.6
    )
    merged = predictions.merge(answerable)
    assert merged.cnt.corr(merged.usual) >= 0.85


@pytest.mark.parametrize(
    "query",
    [forecasts.forecast_with_repaired_dates, forecasts.forecast_with_aligned_dates],
)
def test_forecasts_with_corrected_dates_track_weekday_means(
    spark, odd_dir, train, established, query
):
    predictions = (
        query(spark, odd_dir).withColumn("dow", F.weekday("date_t")).toPandas()
    )
    baseline = train.groupby(
        ["office_id", "brand", "dow"], as_index=False
    ).usual.first()
    merged = predictions[predictions.office_id.isin(established)].merge(baseline)
    totals = merged.groupby("office_id")[["cnt", "usual"]].sum()
    assert merged.cnt.corr(merged.usual) >= 0.85
    assert (totals.cnt / totals.usual).between(0.6, 1.6).mean() >= 0.9


def test_reconciled_brands_sum_to_total_and_beat_weekday_means(
    spark, odd_dir, features
):
    predictions = forecasts.forecast_reconciled(spark, odd_dir).withColumn(
        "dow", F.weekday("date_t")
    )
    predictions = predictions.toPandas()
    day_key = ["office_id", "date_t"]
    by_brand = predictions.pivot(index=day_key, columns="brand", values="cnt_p")
    assert list(by_brand.pop(0)) == pytest.approx(list(by_brand.sum(axis=1)))
    assert list(predictions.cnt.isna()) == list(predictions.is_horizon)

    train_rows = features.query("year < 2016 and not is_horizon")
    scoring_rows = features.query("dow_diff > 0 and (is_horizon or year >= 2016)")
    assert (
        len(predictions) * 10
        == scoring_rows.office_id.isin(train_rows.office_id).sum() * 11
    )
    totals = (
        train_rows.groupby([*day_key, "dow"], as_index=False).cnt.sum().assign(brand=0)
    )
    means = (
        pd.concat([train_rows, totals])
        .groupby(["office_id", "brand", "dow"])
        .cnt.mean()
    )
    holdout = predictions[~predictions.is_horizon].join(
        means.rename("usual"), on=means.index.names
    )
    squared_errors = holdout[["usual", "base_p", "cnt_p"]].sub(holdout.cnt, axis=0) ** 2
    metrics = Records(
        spark, str(get_latest_run_folder(spark, "forecast_reconciled"))
    ).get("validation")
    for level, level_errors in squared_errors.groupby(
        np.where(holdout.brand == 0, "totals", "brands")
    ):
        assert metrics[level]["mse_before"] == pytest.approx(level_errors.base_p.mean())
        assert metrics[level]["mse_after"] == pytest.approx(level_errors.cnt_p.mean())
        assert level_errors.cnt_p.mean() < level_errors.usual.mean()


def test_contributions_sum_to_prediction_and_working_weekend_effect_is_positive(
    spark, odd_dir, features, train
):
    explained = forecasts.explain_forecasts(spark, odd_dir).drop("date_t").toPandas()
    scoring_rows = features.query("is_horizon and dow_diff > 0")
    explained = explained.merge(scoring_rows, on=KEY_COLUMNS)
    contributions = pd.DataFrame(np.stack(explained.contributions), columns=FEATURES)
    assert len(explained) == scoring_rows.office_id.isin(train.office_id).sum()
    assert list(explained.base_value + contributions.sum(axis=1)) == pytest.approx(
        list(explained.cnt_p), abs=1e-5
    )
    assert list(explained.top_feature) == list(contributions.abs().idxmax(axis=1))
    assert explained.cnt_p.corr(explained.usual) >= 0.8
    assert contributions.is_wda[explained.is_wda].mean() > 0


def test_inferred_start_dates_are_saved_and_used(spark, odd_dir, features, answerable):
    predictions = forecasts.forecast_from_inferred_start(spark, odd_dir).toPandas()
    saved_starts = pd.read_parquet(
        get_latest_run_folder(spark, "forecast_from_inferred_start") / "start_dates"
    )
    assert len(predictions.merge(saved_starts, on=["office_id", "anchor"])) == len(
        predictions
    )
    best_starts = (
        dates.start_date_search(spark, odd_dir)
        .toPandas()
        .groupby("office_id")
        .anchor.min()
    )
    assert list(predictions.anchor) == list(predictions.office_id.map(best_starts))
    date_pairs = predictions.merge(
        features[[*KEY_COLUMNS, "date_t"]], on=KEY_COLUMNS, suffixes=("", "_usual")
    )
    offset = pd.to_datetime(date_pairs.anchor) - pd.Timestamp(START_DATE)
    assert list(pd.to_datetime(date_pairs.date_t)) == list(
        date_pairs.date_t_usual + offset
    )
    merged = predictions.merge(answerable)
    assert_total_near_baseline(merged.cnt, merged.usual)


def test_daily_totals(spark, odd_dir, odd_sql, features):
    requested_keys = odd_sql.sql(
        f"SELECT DISTINCT {', '.join(KEY_COLUMNS)} FROM horizon_keys WHERE stage = 'B'"
    )
    scoring_rows = requested_keys.df().merge(
        features.query("is_horizon and dow_diff > 0")
    )
    expected = scoring_rows.groupby(KEY_COLUMNS[:2], as_index=False).usual.agg(
        ["size", "sum"]
    )

    totals = (
        forecasts.forecast_daily_totals(spark, odd_dir)
        .orderBy(KEY_COLUMNS[:2])
        .toPandas()
    )

    assert list(totals.brands) == list(expected["size"])
    assert_total_near_baseline(totals.cnt, expected["sum"])
    office, office_totals = next(iter(totals.groupby("office_id")))
    output = read_part_files(
        get_latest_run_folder(spark, "forecast_daily_totals")
        / f"results/office_id={office}"
    )
    assert output == office_totals[["date_no", "cnt"]].to_csv(
        sep="\t", header=False, index=False
    )


def test_fitted_values_explain_most_of_the_variance(spark, odd_dir, train):
    fitted = forecasts.fitted_values(spark, odd_dir).toPandas()
    assert (len(fitted), fitted.cnt.sum()) == (len(train), train.cnt.sum())
    assert ((fitted.cnt - fitted.cnt_p) ** 2).mean() <= 0.6 * train.cnt.var()


def test_saved_model_predicts_lower_counts_for_gap_filled_dates(
    spark, odd_dir, features
):
    scored = forecasts.score_with_saved_model(spark, odd_dir).toPandas()
    merged = scored.assign(date_t=pd.to_datetime(scored.date_t)).merge(
        features, on=PANEL_KEY
    )
    assert len(scored) == merged.is_horizon.sum() == features.is_horizon.sum()
    assert merged.cnt_p.corr(merged.usual) >= 0.75
    assert (
        scored.cnt_p[scored.date_no == 0].mean()
        < scored.cnt_p[scored.date_no > 0].mean() / 2
    )


def test_streamed_requests_are_processed_exactly_once(
    spark, odd_dir, requests, answerable
):
    responses = (
        streams.stream_answer_requests(spark, odd_dir).orderBy("request_id").toPandas()
    )
    assert list(responses.request_id) == list(requests.request_id)
    assert responses[~responses.answered][["date_t", "cnt"]].isna().all(axis=None)
    answered = responses[responses.answered].reset_index()
    assert list(answered.request_id) == list(answerable.request_id)
    assert_total_near_baseline(answered.cnt, answerable.usual)


def test_extended_model_beats_series_means(spark, odd_dir, train):
    predictions = experiments.extended_feature_model(spark, odd_dir).toPandas()
    means = (
        train.query("year < 2016")
        .groupby(["office_id", "brand"])
        .cnt.mean()
        .rename("mean")
    )
    holdout = train.query("year >= 2016").join(means, on=["office_id", "brand"])
    assert (len(predictions), predictions.cnt.sum()) == (
        len(holdout),
        holdout.cnt.sum(),
    )
    assert ((predictions.cnt - predictions.cnt_p) ** 2).sum() < (
        (holdout.cnt - holdout["mean"]) ** 2
    ).sum()


def test_full_method_beats_series_means_and_applies_override_rules(
    spark, odd_dir, odd_sql, features, train, answerable
):
    predictions = (
        forecasts.forecast_full_method(spark, odd_dir).orderBy("request_id").toPandas()
    )
    assert list(predictions.request_id) == list(answerable.request_id)
    assert_total_near_baseline(predictions.model_cnt, answerable.usual)
    expected = predictions.model_cnt.copy()
    rules = odd_sql.sql("FROM override_rules WHERE cnt >= 0 ORDER BY rule_id").df()
    for rule in rules.itertuples():
        in_range = predictions.date_no.between(rule.first_no, rule.last_no)
        rule_mask = (predictions.office_id == rule.office_id) & in_range
        expected[
            rule_mask & (pd.isna(rule.brand) or predictions.brand == rule.brand)
        ] = rule.cnt
    assert list(predictions.cnt) == list(expected) and predictions.rule_id.notna().any()

    run_dir = get_latest_run_folder(spark, "forecast_full_method")
    means = (
        train.query("year < 2016")
        .groupby(["office_id", "brand"])
        .cnt.mean()
        .rename("mean")
    )
    holdout = train.query("year >= 2016").join(means, on=["office_id", "brand"])
    metrics = Records(spark, str(run_dir)).get("validation")
    assert metrics["rows"] == len(holdout)
    assert metrics["mse"] < ((holdout.cnt - holdout["mean"]) ** 2).mean()
    assert "rain_mm" in set(read_csv(run_dir / "importances").feature)

    workdays = features.query("is_horizon and dow < 5 and is_holiday == 0")
    merged = predictions.drop(columns="date_t").merge(
        workdays[[*KEY_COLUMNS, "date_t", "usual"]]
    )
    merged = merged.merge(odd_sql.sql(features_sql.CLEAN_WEATHER).df())
    wet, dry = (
        merged.query(condition) for condition in ("rain_mm >= 10", "rain_mm == 0")
    )
    assert (
        wet.model_cnt.sum() / wet.usual.sum()
        <= 0.96 * dry.model_cnt.sum() / dry.usual.sum()
    )
    assert predictions.model_cnt.corr(answerable.usual) >= 0.85


def test_first_round_beats_baseline_without_released_counts(spark, odd_dir):
    totals = forecasts.first_round_from_files(spark, odd_dir).toPandas()
    run_dir = get_latest_run_folder(spark, "first_round_from_files")
    assert {path.name for path in (run_dir / "handout").iterdir()} == {
        "history",
        "horizon_a",
    }
    baseline_mse = ((totals.baseline - totals.actual_cnt) ** 2).mean()
    assert totals.squared_error.mean() <= 0.85 * baseline_mse
    (overall,) = (
        read_csv(run_dir / "scoring/errors").query("office_id.isna()").itertuples()
    )
    assert overall.forecast_mse == pytest.approx(
        ((totals.cnt - totals.actual_cnt) ** 2).mean()
    )
    assert overall.baseline_mse == pytest.approx(baseline_mse)


def test_two_year_forecast_beats_weekday_means(spark, odd_dir, train, established):
    predictions = forecasts.forecast_two_years_ahead(spark, odd_dir).toPandas()
    assert set(predictions.groupby(["office_id", "brand"]).days_ahead.nunique()) == {
        730
    }
    with_actuals = predictions.assign(date_t=pd.to_datetime(predictions.date_t)).merge(
        train, on=PANEL_KEY
    )
    mse = (
        with_actuals[["cnt_p", "baseline"]].sub(with_actuals.cnt, axis=0).pow(2).mean()
    )
    assert predictions.cnt_p.min() >= 0 and mse.cnt_p <= 0.9 * mse.baseline
    second_year = predictions[
        (predictions.days_ahead > 365) & predictions.office_id.isin(established)
    ]
    assert second_year.cnt_p.corr(second_year.baseline) >= 0.8


def test_grid_search_scores_every_row_once_per_depth(spark, odd_dir, train):
    folds = experiments.grid_search(spark, odd_dir).toPandas()
    assert dict(folds.groupby("max_depth").valid_rows.sum()) == dict.fromkeys(
        [3, 4, 5], len(train)
    )
    assert list(folds.mean_r2[folds.is_best]) == [folds.mean_r2.max()] * 3
    assert folds.mean_r2.max() >= 0.4


def test_forward_selection_evaluates_all_candidates_and_saves_selected_features(
    spark, small_dir
):
    baseline, *steps = (
        experiments.forward_feature_selection(spark, small_dir)
        .orderBy("step")
        .collect()
    )
    selected, best_mse = ["brand", "doy", "sale_quantity"], baseline.mse
    assert [step.feature for step in steps] == [
        name for name in FEATURES if name not in selected
    ]
    for step in steps:
        assert step.kept == (step.mse < best_mse)
        if step.kept:
            selected, best_mse = [*selected, step.feature], step.mse
        assert step.n_features == len(selected)
    assert best_mse <= 0.85 * baseline.mse
    store = Records(
        spark, str(get_latest_run_folder(spark, "forward_feature_selection"))
    )
    assert store.get("selected_features") == {"names": selected}


def test_each_brand_group_is_forecast_with_separate_model(
    spark, odd_dir, train, answerable, tmp_path
):
    best_trials = (
        experiments.grid_search_by_brand_group(spark, odd_dir)
        .where("is_best")
        .toPandas()
    )
    assert sorted(best_trials.train_rows * 10 / len(train)) == [1, 1, 1, 2, 5]
    assert best_trials.mean_r2.min() >= 0.3
    search_dir = get_latest_run_folder(spark, "grid_search_by_brand_group")
    assert len(list(search_dir.glob("*/models/*/model.json"))) == 5

    forecast_df = run_brand_group_forecast(
        create_parquet_source(spark, odd_dir), str(tmp_path), str(search_dir)
    )
    assert_answers_exported(forecast_df, answerable, tmp_path)
    depths = values(forecast_df.select("brand_group", "max_depth").distinct())
    assert depths == sorted(zip(best_trials.brand_group, best_trials.max_depth))
    totals = (
        forecast_df.toPandas()
        .merge(answerable)
        .groupby("brand_group")[["cnt", "usual"]]
        .sum()
    )
    assert (totals.cnt / totals.usual).between(0.6, 1.6).all()


def test_sales_and_weekday_rank_high_in_feature_importance(spark, odd_dir):
    ranking = experiments.feature_ranking(spark, odd_dir).orderBy("rank").toPandas()
    assert sorted(ranking.feature) == sorted(FEATURES)
    assert ranking.importance.is_monotonic_decreasing
    assert "sale_quantity" in set(ranking.feature[:6])
    assert {"dow", "dow_diff"} & set(ranking.feature[:6])


def test_training_rows_match_feature_table(spark, odd_dir, odd_sql):
    expected_sql = f"FROM ({features_sql.FEATURE_TABLE}) WHERE NOT is_horizon"
    assert_matches_sql(
        preparation.build_training_rows(create_parquet_source(spark, odd_dir)),
        odd_sql,
        expected_sql,
    )


def test_removing_leaky_features_increases_error(spark, odd_dir, train):
    variants = (
        experiments.feature_ablation(spark, odd_dir).toPandas().set_index("variant")
    )
    holdout = train.query("year >= 2016")
    assert list(variants.n_features) == [19, 17, 17, 14]
    assert set(variants.valid_rows) == {len(holdout)}
    assert (
        variants.mse["all"] <= 0.65 * holdout.cnt.var()
        and variants.ratio["no_leaks"] > 1
    )


def test_backtest_beats_training_mean_at_every_cutoff(spark, odd_dir, train):
    for cutoff, *row_counts, baseline_mse, model_mse in values(
        experiments.rolling_backtest(spark, odd_dir)
    ):
        start = pd.Timestamp(cutoff)
        y_train = train.cnt[train.date_t < start]
        y_valid = train.cnt[
            train.date_t.between(start, start + pd.DateOffset(months=6), "left")
        ]
        assert row_counts == [len(y_train), len(y_valid)]
        assert baseline_mse == pytest.approx(((y_valid - y_train.mean()) ** 2).mean())
        assert model_mse <= 0.65 * baseline_mse


def test_office_models_beat_brand_means(spark, odd_dir, train):
    for office, *row_counts, baseline_mse, model_mse in values(
        experiments.per_office_models(spark, odd_dir)
    ):
        office_rows = train[train.office_id == office]
        train_rows = office_rows[office_rows.year < 2016]
        holdout = office_rows[office_rows.year >= 2016]
        means = holdout.brand.map(train_rows.groupby("brand").cnt.mean())
        assert row_counts == [len(train_rows), len(holdout)]
        assert baseline_mse == pytest.approx(((holdout.cnt - means) ** 2).mean())
        assert model_mse < baseline_mse
