"""Evaluate predictions against subsequently released actual counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.domain import COUNT_KEY, DAY_KEY
from panelcast.functions.brands import aggregate_per_brand
from panelcast.functions.numbers import squared, whole_count
from panelcast.operators.days import brand_rows
from panelcast.operators.workdays import with_workdays

MAX_ABS_PREDICTION = 1e9
ALL_BRANDS = 0

_FIRST_PREDICTION = "min_by(cnt_p, prediction_id)"


def first_predictions(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate predictions by key, keeping the valid ``cnt_p`` with the lowest prediction ID.

    Pass ``["run_name"]`` as ``group_cols`` to deduplicate within each run.
    """
    first_prediction = F.expr(_FIRST_PREDICTION).alias("cnt_p")
    return (
        _filter_valid_predictions(predictions)
        .groupBy(*group_cols, *COUNT_KEY)
        .agg(first_prediction)
    )


def aggregate_predictions_by_day(predictions: DataFrame) -> DataFrame:
    """Collect the first valid prediction for each known brand into one array per run and day."""
    first_by_brand = aggregate_per_brand(_FIRST_PREDICTION).alias("brand_predictions")
    return (
        _filter_valid_predictions(predictions)
        .groupBy("run_name", *DAY_KEY)
        .agg(first_by_brand)
    )


def join_predictions_to_actuals(
    predictions: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Join daily predictions to actuals and explode to keys with both ``cnt_p`` and ``cnt``."""
    return brand_rows(predictions.join(actuals, DAY_KEY))


def mean_squared_error(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the number of ``pairs`` and the ``mse`` between ``cnt_p`` and ``cnt`` per group."""
    return pairs.groupBy(*group_cols).agg(F.count("*").alias("pairs"), _mse())


def error_by_brand(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute each run's MSE and ``coverage`` of the actuals, per brand and overall (brand 0)."""
    brand_or_all = F.coalesce("brand", F.lit(ALL_BRANDS))
    errors = (
        join_predictions_to_actuals(predictions, actuals)
        .rollup("run_name", "brand")
        .agg(F.count("*").alias("pairs"), _mse())
        .where(F.col("run_name").isNotNull())
        .withColumn("brand", brand_or_all)
    )
    actual_row_counts = (
        brand_rows(actuals)
        .rollup("brand")
        .agg(F.count("*").alias("actuals"))
        .withColumn("brand", brand_or_all)
    )
    return errors.join(actual_row_counts, "brand").selectExpr(
        "run_name", "brand", "pairs", "mse", "pairs / actuals AS coverage"
    )


def totals_per_day(
    predictions: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Convert predictions to integer counts and sum them across ``brands`` for each day."""
    return predictions.groupBy(*group_cols, *DAY_KEY).agg(
        F.count("*").alias("brands"),
        F.sum(whole_count(F.col("cnt_p"))).alias("cnt"),
        *extra_aggs
    )


def with_total_error(totals: DataFrame, actuals: DataFrame) -> DataFrame:
    """Add ``actual_cnt`` and ``squared_error`` to predicted daily totals, where actuals exist."""
    actual_totals = actuals.select(*DAY_KEY, F.col("cnt").alias("actual_cnt"))
    squared_error = squared(F.col("cnt") - F.col("actual_cnt"))
    return totals.join(actual_totals, DAY_KEY, "left").withColumn(
        "squared_error", squared_error
    )


def summarize_residuals(
    predictions: DataFrame, actuals: DataFrame, timeline: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Summarize each run's residuals by brand and day type."""
    day_types = with_workdays(timeline, calendar).select(*DAY_KEY, "day_kind")
    return (
        join_predictions_to_actuals(predictions, actuals.join(day_types, DAY_KEY))
        .groupBy("run_name", "brand", "day_kind")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("cnt").alias("mean_actual"),
            F.avg("cnt_p").alias("mean_predicted"),
            _mse(),
            F.count_if(F.col("cnt_p") > F.col("cnt")).alias("too_high"),
        )
    )


def _filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.where(F.abs("cnt_p") < MAX_ABS_PREDICTION)


def _mse() -> Column:
    return F.avg(squared(F.col("cnt_p") - F.col("cnt"))).alias("mse")
