"""Per-series preprocessing queries: level shifts, outliers, scaling and binning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.domain import COUNT_KEY, DAY_KEY
from panelcast.operators import series
from panelcast.operators.days import (
    brand_rows,
    current_counts,
    aggregate_reports_by_day,
    repartition_by_office,
)
from panelcast.operators.labels import aggregate_actuals_by_day, union_segments
from panelcast.operators.timeline import build_partitioned_dated_days
from panelcast.plans.datasets import publish_level_adjusted_counts
from panelcast.sources.folders import new_run_folder
from panelcast.sources.tables import create_parquet_source, read_table


def adjust_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct two brands' level shift on a known date by rescaling their earlier counts."""
    counts = brand_rows(
        build_partitioned_dated_days(read_table(spark, data_dir, "registrations"))
    )
    return series.adjust_level_shift(counts.select(*COUNT_KEY, "date_t", "cnt"))


def adjust_unknown_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect all level shifts in each series and rescale earlier counts to the latest level."""
    run_dir = new_run_folder(spark, "adjust_unknown_level_shifts")
    return publish_level_adjusted_counts(
        create_parquet_source(spark, data_dir), run_dir
    )


def detect_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day and magnitude of the strongest level shift in each series."""
    counts = current_counts(
        read_table(spark, data_dir, "registrations"), by_office=True
    )
    return series.detect_level_shift(counts)


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts outside their series' IQR fences, along with their capped values."""
    counts = current_counts(
        read_table(spark, data_dir, "registrations"), by_office=True
    )
    return series.find_outliers(counts).drop("day_of_week")


def normalize_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize historical and released counts using statistics from each series' history."""
    source = create_parquet_source(spark, data_dir)
    days = union_segments(
        history=aggregate_reports_by_day(source("registrations")),
        released=aggregate_actuals_by_day(source("released_counts")),
    )
    days = repartition_by_office(days.select("segment", *DAY_KEY, "brand_counts"))
    counts = brand_rows(days).select("segment", *COUNT_KEY, "cnt")
    return series.normalize(counts, is_training=F.col("segment") == "history")


def discretize_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin counts by fixed edges and by per-brand deciles computed across all offices."""
    counts = current_counts(read_table(spark, data_dir, "registrations"))
    binned_df = series.with_decile_bins(series.with_fixed_bins(counts))
    return binned_df.select(*COUNT_KEY, "cnt", "fixed_bin", "decile_bin")
