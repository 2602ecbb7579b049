"""Exploratory analysis of the history: sizes, distributions, seasonality and external effects."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.domain import OFFICE
from panelcast.models.clustering import cluster_profiles, seasonal_profiles
from panelcast.operators import distributions, effects, profile
from panelcast.operators.days import (
    brand_rows,
    current_counts,
    aggregate_reports_by_day,
    repartition_by_office,
)
from panelcast.operators.labels import LABELLED_STAGE, FORECAST_STAGE, stage_keys
from panelcast.operators.panel import daily_spine
from panelcast.operators.timeline import build_dated_days
from panelcast.plans.exploration import explore
from panelcast.sources.folders import (
    checkpoint,
    materialize,
    new_run_folder,
    save_table,
)
from panelcast.sources.tables import create_parquet_source, read_table, get_table_path

FORECAST_INPUTS = (
    "registrations",
    "horizon_keys",
    "released_counts",
    "forecast_requests",
    "monthly_volumes",
)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for each history chart and return summary statistics per office."""
    return explore(
        create_parquet_source(spark, data_dir),
        new_run_folder(spark, "exploration_report"),
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the numeric columns of the raw reports, with exact quartiles."""
    reports = read_table(spark, data_dir, "registrations")
    return distributions.describe(reports, ["date_no", "day_of_week", "brand", "cnt"])


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored data type and completeness of each column in the forecast inputs."""
    tables = {
        name: spark.read.parquet(get_table_path(data_dir, name))
        for name in FORECAST_INPUTS
    }
    return profile.profile_columns(tables).select(
        "table_name", "column_name", "position", "type_name", "n_rows", "non_missing"
    )


def dataset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sizes of each office's training data and forecast horizons."""
    source = create_parquet_source(spark, data_dir)
    keys = source("horizon_keys")
    return profile.dataset_sizes(
        {
            "history": source("registrations"),
            "horizon_a": stage_keys(keys, LABELLED_STAGE),
            "horizon_b": stage_keys(keys, FORECAST_STAGE),
        }
    )


def box_plot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-number summary of each office's reported counts to show their skew."""
    reports = read_table(spark, data_dir, "registrations")
    frequencies = checkpoint(distributions.value_frequencies(reports, "cnt", OFFICE))
    return distributions.box_plot(frequencies, "cnt", OFFICE)


def count_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and share of each count value, with a 30-value moving average."""
    return distributions.smoothed_shares(_load_frequencies(spark, data_dir), "cnt")


def frequency_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean frequency and smoothed peak of each office's count distribution."""
    return distributions.frequency_markers(_load_counts(spark, data_dir))


def count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all counts with 30 equal-width bins."""
    return distributions.histogram(_load_frequencies(spark, data_dir), "cnt")


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper-tail quantiles of each office's reported counts."""
    reports = read_table(spark, data_dir, "registrations")
    estimates = distributions.approximate_quantiles(reports, "cnt", OFFICE)
    return estimates.select("office_id", "percent", "n", "estimate")


def approx_upload_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct day and key counts, both per upload date and cumulatively."""
    return profile.upload_coverage(read_table(spark, data_dir, "registrations"))


def weekday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each office's open days and counts by weekday."""
    return profile.weekday_stats(_load_counts(spark, data_dir))


def weekday_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save sorted, indexed series partitioned by weekday, so each can be read independently."""
    days = materialize(
        aggregate_reports_by_day(read_table(spark, data_dir, "registrations"))
    )
    path = f"{new_run_folder(spark, 'weekday_series')}/series"
    return save_table(profile.weekday_series(days), path, partition_by="day_of_week")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the head, tail and an interior slice of the sorted history."""
    return profile.preview(
        aggregate_reports_by_day(read_table(spark, data_dir, "registrations"))
    )


def opening_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each office's first 50 counts with calendar dates, for a stream graph."""
    return profile.opening_series(_days(spark, data_dir))


def brand_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily counts into the five brand groups, with each group's share."""
    return profile.brand_group_totals(
        aggregate_reports_by_day(read_table(spark, data_dir, "registrations"))
    )


def day_kind_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of holidays, weekends and make-up workdays on each office's totals."""
    calendar = read_table(spark, data_dir, "work_calendar")
    return effects.day_type_effect(daily_spine(_days(spark, data_dir)), calendar)


def festival_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean daily totals for the days before and after each festival."""
    special_days = read_table(spark, data_dir, "special_days")
    return effects.festival_profile(daily_spine(_days(spark, data_dir)), special_days)


def daily_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly and yearly seasonality by autocorrelation of each office's daily totals."""
    return effects.autocorrelation(daily_spine(_days(spark, data_dir)))


def brand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise brand correlations per office to inform brand grouping."""
    days = repartition_by_office(
        aggregate_reports_by_day(read_table(spark, data_dir, "registrations"))
    )
    return effects.brand_correlation(days).select(
        "office_id", "brand_a", "brand_b", "days", "days_together", "correlation"
    )


def weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each office's totals on dry and rainy days to assess rainfall as a feature."""
    return effects.rain_effect(
        _days(spark, data_dir), read_table(spark, data_dir, "weather_days")
    )


def cluster_brand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all brand series into five clusters by seasonal profile."""
    return cluster_profiles(seasonal_profiles(brand_rows(_days(spark, data_dir))))


def _load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_counts(read_table(spark, data_dir, "registrations"), by_office=True)


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dated_days(read_table(spark, data_dir, "registrations"))


def _load_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = current_counts(read_table(spark, data_dir, "registrations"))
    return checkpoint(distributions.value_frequencies(counts, "cnt"))
