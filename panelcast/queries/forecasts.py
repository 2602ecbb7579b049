"""Forecasting queries based on gradient-boosted trees."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.domain import COUNT_KEY, DAY_KEY, OFFICE, WIDE_GRID
from panelcast.models.per_office import OfficeModels
from panelcast.operators.days import current_counts, distinct_keys
from panelcast.operators.labels import LABELLED_STAGE, stage_keys
from panelcast.plans import (
    comparison,
    daily_totals,
    experiments,
    forecast,
    full_method,
    long_range,
)
from panelcast.plans.aligned import run_aligned_forecast
from panelcast.plans.preparation import Dating, prepare_spine, split_at_horizon
from panelcast.plans.reconciled import run_reconciled_forecast
from panelcast.plans.refresh import IncrementalForecast
from panelcast.plans.tuned import run_tuned_forecast
from panelcast.sources.delimited import DelimitedSource, write_tab_files
from panelcast.sources.exports import write_stage
from panelcast.sources.folders import materialize, new_run_folder
from panelcast.sources.tables import filter_source_as_of, create_parquet_source

FIRST_DELIVERY = date(2018, 6, 18)


def forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast pipeline from raw inputs to result files with one count per request."""
    source = create_parquet_source(spark, data_dir)
    run_dir = new_run_folder(spark, "forecast_run")
    return forecast.run_forecast(source, run_dir).select(
        "request_id", *COUNT_KEY, "cnt"
    )


def forecast_per_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the requested keys and write result files, skipping the full run's diagnostics."""
    source = create_parquet_source(spark, data_dir)
    run_dir = new_run_folder(spark, "forecast_per_office")
    forecasts = forecast.run_office_forecasts(source, run_dir)
    return forecasts.select("request_id", *COUNT_KEY, "date_t", "cnt")


def forecast_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each horizon day's total across brands and write two-column result files."""
    source = create_parquet_source(spark, data_dir)
    run_dir = new_run_folder(spark, "forecast_daily_totals")
    return daily_totals.run_daily_totals(source, run_dir).drop("baseline")


def forecast_from_inferred_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the unknown start date of each history, then run the forecast."""
    run_dir = new_run_folder(spark, "forecast_from_inferred_start")
    forecasts = forecast.run_forecast_from_inferred_start(
        create_parquet_source(spark, data_dir), run_dir
    )
    return forecasts.select("request_id", *COUNT_KEY, "anchor", "date_t", "cnt")


def derive_correction_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive correction rules from systematic model errors and apply them to the forecasts."""
    run_dir = new_run_folder(spark, "derive_correction_rules")
    return forecast.run_corrected_forecast(
        create_parquet_source(spark, data_dir), run_dir
    ).select(
        "request_id", *COUNT_KEY, "date_t", "pattern", "model_cnt", "adjustment", "cnt"
    )


def forecast_with_repaired_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with missing weeks restored and a weekday-aligned horizon, so holidays line up."""
    run_dir = new_run_folder(spark, "forecast_with_repaired_dates")
    date_config = Dating(seam="weekday", repair_weeks=True)
    forecasts = forecast.run_office_forecasts(
        create_parquet_source(spark, data_dir), run_dir, dating=date_config
    )
    return forecasts.select("request_id", *COUNT_KEY, "date_t", "weeks_added", "cnt")


def forecast_full_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with level-shift adjustment and all extra features, then apply manual overrides."""
    source = create_parquet_source(spark, data_dir)
    run_dir = new_run_folder(spark, "forecast_full_method")
    forecasts = full_method.run_full_method(source, run_dir)
    return forecasts.select(
        "request_id", *COUNT_KEY, "date_t", "model_cnt", "rule_id", "cnt"
    )


def forecast_by_brand_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save a model per brand group, then reload them to forecast the requested keys."""
    run_dir = new_run_folder(spark, "forecast_by_brand_group")
    source = create_parquet_source(spark, data_dir)
    search_dir = f"{run_dir}/searches"
    experiments.search_by_brand_group(source, search_dir, experiments.depth_grid())
    forecasts = forecast.run_brand_group_forecast(source, run_dir, search_dir)
    return forecasts.select("request_id", *COUNT_KEY, "brand_group", "max_depth", "cnt")


def forecast_from_full_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search all 1,080 hyperparameter combinations, then refit the best and forecast."""
    run_dir = new_run_folder(spark, "forecast_from_full_grid")
    forecasts = run_tuned_forecast(create_parquet_source(spark, data_dir), run_dir)
    return forecasts.select("request_id", *COUNT_KEY, *WIDE_GRID, "mean_r2", "cnt")


def forecast_with_aligned_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast using the best-fit calendar alignment, tolerating gaps and incorrect weekdays."""
    run_dir = new_run_folder(spark, "forecast_with_aligned_dates")
    forecasts = run_aligned_forecast(create_parquet_source(spark, data_dir), run_dir)
    return forecasts.select("request_id", *COUNT_KEY, "date_t", "cnt")


def forecast_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily totals and per-brand counts separately, then reconcile them."""
    run_dir = new_run_folder(spark, "forecast_reconciled")
    return run_reconciled_forecast(create_parquet_source(spark, data_dir), run_dir)


def compare_forecast_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all methods on the past horizon and rank them per office against the actuals."""
    source = create_parquet_source(spark, data_dir)
    run_dir = new_run_folder(spark, "compare_forecast_methods")
    comparison.replay_methods(source, run_dir)
    return comparison.score_methods(source("released_counts"), run_dir, run_dir)


def forecast_by_best_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each office's requested keys with its best-performing method from the backtest."""
    run_dir = new_run_folder(spark, "forecast_by_best_method")
    source = create_parquet_source(spark, data_dir)
    comparison_dir = f"{run_dir}/comparison"
    comparison.replay_methods(source, comparison_dir)
    comparison.score_methods(source("released_counts"), comparison_dir, comparison_dir)
    return comparison.run_best_methods(source, run_dir, comparison_dir)


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the models, then compute feature contributions for each forecast."""
    spine = prepare_spine(create_parquet_source(spark, data_dir))
    run_dir = new_run_folder(spark, "explain_forecasts")
    forecast.train_and_save(spine, f"{run_dir}/models")
    return forecast.explain_with_saved(spine, f"{run_dir}/models", run_dir)


def forecast_two_years_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every calendar day of the next two years using only the history and calendars."""
    run_dir = new_run_folder(spark, "forecast_two_years_ahead")
    return long_range.run_long_range_forecast(
        create_parquet_source(spark, data_dir), run_dir
    )


def first_round_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history and first horizon to TSV, then forecast and score daily totals.

    The forecast reads the exported files. Released counts are only used to score its results.
    """
    run_dir = new_run_folder(spark, "first_round_from_files")
    parquet_source = create_parquet_source(spark, data_dir)
    export_dir = f"{run_dir}/handout"
    horizon_keys = distinct_keys(
        stage_keys(parquet_source("horizon_keys"), LABELLED_STAGE)
    )
    write_tab_files(
        current_counts(parquet_source("registrations")),
        f"{export_dir}/history",
        "history",
    )
    write_tab_files(horizon_keys, f"{export_dir}/horizon_a", "horizon")
    tsv_source = DelimitedSource(spark, export_dir, f"{run_dir}/rejected_lines")

    def read_input(name: str) -> DataFrame:
        return (
            parquet_source(name)
            if name in ("monthly_volumes", "work_calendar")
            else tsv_source(name)
        )

    daily_totals.run_daily_totals(
        read_input, run_dir, dating=Dating(stage=LABELLED_STAGE)
    )
    daily_scores = daily_totals.score_daily_totals(
        parquet_source("released_counts"), run_dir, f"{run_dir}/scoring"
    )
    return daily_scores.select(
        *DAY_KEY, "brands", "cnt", "baseline", "actual_cnt", "squared_error"
    )


def refresh_changed_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast as of the first delivery date, then refresh only offices whose counts changed."""
    run_dir = new_run_folder(spark, "refresh_changed_forecasts")
    source = create_parquet_source(spark, data_dir)
    incremental_forecast = IncrementalForecast(spark, run_dir)
    incremental_forecast.refresh(filter_source_as_of(source, FIRST_DELIVERY))
    initial_forecasts = incremental_forecast.answers().select(
        "request_id", F.col("cnt").alias("cnt_before")
    )
    changes = incremental_forecast.refresh(source)
    write_stage(
        incremental_forecast.unanswered(source("forecast_requests")),
        f"{run_dir}/unanswered",
    )
    return (
        incremental_forecast.answers()
        .join(initial_forecasts.hint("merge"), "request_id", "left")
        .join(changes, OFFICE, "left")
        .fillna({"changed_keys": 0})
        .select("request_id", *COUNT_KEY, "changed_keys", "cnt_before", "cnt")
    )


def fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the models and save their in-sample predictions alongside the actual counts."""
    run_dir = new_run_folder(spark, "fitted_values")
    train = split_at_horizon(prepare_spine(create_parquet_source(spark, data_dir)))[0]
    models = OfficeModels.fit(train).save(f"{run_dir}/models")
    fitted_df = materialize(forecast.fitted_values(models, train))
    write_stage(fitted_df, f"{run_dir}/fitted_values")
    return fitted_df


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the models, then score the full horizon."""
    spine = prepare_spine(create_parquet_source(spark, data_dir))
    run_dir = new_run_folder(spark, "score_with_saved_model")
    forecast.train_and_save(spine, run_dir)
    return forecast.score_with_saved(split_at_horizon(spine)[1], run_dir)
