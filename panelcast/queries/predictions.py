"""Queries that evaluate and correct existing predictions, plus a baseline forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.domain import COUNT_KEY
from panelcast.functions.numbers import whole_count
from panelcast.models import baseline
from panelcast.operators import overrides, scoring
from panelcast.operators.days import current_counts
from panelcast.operators.labels import aggregate_actuals_by_day
from panelcast.plans.preparation import recover_timeline
from panelcast.sources.tables import Source, create_parquet_source


def prediction_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean squared error against the actuals, per brand and overall."""
    return scoring.error_by_brand(
        *_load_predictions_and_actuals(create_parquet_source(spark, data_dir))
    )


def prediction_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's predictions to daily totals and compare them with the actual totals."""
    source = create_parquet_source(spark, data_dir)
    predictions = scoring.first_predictions(source("outside_predictions"), ["run_name"])
    totals = scoring.totals_per_day(predictions, ["run_name"])
    scored_df = scoring.with_total_error(
        totals, aggregate_actuals_by_day(source("released_counts"))
    )
    return scored_df.select(*totals.columns, "actual_cnt", "squared_error")


def residual_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's residuals by brand and day type to identify systematic errors."""
    source = create_parquet_source(spark, data_dir)
    return scoring.summarize_residuals(
        *_load_predictions_and_actuals(source),
        recover_timeline(source),
        source("work_calendar")
    )


def apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual override rules to the forecasts within each rule's day range."""
    source = create_parquet_source(spark, data_dir)
    forecasts = scoring.first_predictions(source("outside_predictions")).select(
        *COUNT_KEY, whole_count(F.col("cnt_p")).alias("model_cnt")
    )
    return overrides.apply_overrides(forecasts, source("override_rules"))


def weekday_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each horizon key using the historical mean for its series and weekday."""
    source = create_parquet_source(spark, data_dir)
    counts = current_counts(source("registrations"))
    horizon_keys = source("horizon_keys").distinct()
    return baseline.weekday_mean_forecast(counts, horizon_keys).drop("day_of_week")


def _load_predictions_and_actuals(source: Source) -> tuple[DataFrame, DataFrame]:
    predictions = scoring.aggregate_predictions_by_day(source("outside_predictions"))
    return predictions, aggregate_actuals_by_day(source("released_counts"))
