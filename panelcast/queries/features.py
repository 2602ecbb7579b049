"""Queries for the dense panel, the feature table and additional model features."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.domain import COUNT_KEY, SERIES_KEY, STATISTICS_CUTOFF
from panelcast.operators import features, panel, volumes, weather
from panelcast.operators.days import brand_rows
from panelcast.operators.events import EVENT_FEATURES, with_events
from panelcast.operators.timeline import build_dated_days, build_partitioned_dated_days
from panelcast.plans import datasets, preparation
from panelcast.plans.staged_run import StagedRun
from panelcast.sources.exports import PANEL_COMPRESSION, write_stage
from panelcast.sources.folders import new_run_folder
from panelcast.sources.tables import create_parquet_source, read_table


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per office, calendar date and brand; save the spine and unknown brands."""
    source = create_parquet_source(spark, data_dir)
    run_dir = new_run_folder(spark, "dense_panel")
    return datasets.publish_panel(source, run_dir)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense panel with the 19 standard features and save it as gzipped CSV."""
    features_df = preparation.explode_feature_spine(
        preparation.prepare_spine(create_parquet_source(spark, data_dir))
    )
    write_stage(
        features_df,
        f"{new_run_folder(spark, 'feature_table')}/features",
        PANEL_COMPRESSION,
    )
    return features_df


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export model-agnostic numeric features and labels with train, valid and score splits."""
    source = create_parquet_source(spark, data_dir)
    run_dir = new_run_folder(spark, "training_matrix")
    return datasets.publish_training_matrix(source, run_dir)


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop a run in the panel stage and resume using only its saved state."""
    run_dir = new_run_folder(spark, "resume_stopped_run")
    StagedRun(spark, run_dir).start(
        data_dir, should_stop=lambda stage: stage == "panel"
    )
    resumed_run = StagedRun(spark, run_dir)
    resumed_run.resume()
    return resumed_run.summary()


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date parts, ISO week, and holiday and working-weekend flags to the date spine."""
    source = create_parquet_source(spark, data_dir)
    spine = panel.daily_spine(build_dated_days(source("registrations")))
    date_part_cols = ["year", "month", "day", "doy", "dow", "week"]
    return features.with_calendar_features(spine, source("work_calendar")).select(
        "office_id",
        "date_t",
        "date_no",
        *date_part_cols,
        "is_workday",
        "is_holiday",
        "is_wda",
    )


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add festival and one-off event flags, and days to and since the lunar new year."""
    source = create_parquet_source(spark, data_dir)
    spine = panel.daily_spine(build_dated_days(source("registrations")))
    return with_events(spine, source("special_days")).select(
        "office_id", "date_t", *EVENT_FEATURES
    )


def extend_monthly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each sales series to the end of the horizon with the mean of its last three months."""
    return volumes.extend_volumes(read_table(spark, data_dir, "monthly_volumes"))


def join_monthly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly registration totals to same-month sales and the latest prior sales."""
    source = create_parquet_source(spark, data_dir)
    days = build_dated_days(source("registrations"))
    return volumes.monthly_totals_with_volumes(days, source("monthly_volumes"))


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per office and date; quarantine readings with no valid date."""
    readings = read_table(spark, data_dir, "weather_days")
    run_dir = new_run_folder(spark, "clean_weather")
    weather.undated_readings(readings).write.parquet(f"{run_dir}/undated")
    return weather.current_weather(readings)


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join counts to weather by office and date, keeping days with no reading."""
    source = create_parquet_source(spark, data_dir)
    days = weather.with_weather(
        build_dated_days(source("registrations")), source("weather_days")
    )
    return brand_rows(days).select(
        *COUNT_KEY, "date_t", "cnt", "has_weather", *weather.MEASUREMENTS
    )


def weekday_statistical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add count statistics per series and weekday, computed from data before the cutoff."""
    counts = brand_rows(
        build_partitioned_dated_days(read_table(spark, data_dir, "registrations"))
    )
    return features.with_statistics(
        counts, [*SERIES_KEY, "day_of_week"], STATISTICS_CUTOFF
    ).select(*COUNT_KEY, "date_t", "cnt", "basis_rows", *features.STATISTICS)


def trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 7-day and 364-day lags and a trailing 30-day mean to each series."""
    spine = panel.daily_spine(
        build_partitioned_dated_days(read_table(spark, data_dir, "registrations"))
    )
    counts = panel.dense_panel(spine).select(*SERIES_KEY, "date_t", "cnt")
    return features.with_trailing_counts(counts)
