"""Exploratory feature analysis: calendar effects, weather effects and count correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.domain import BRANDS, OFFICE
from panelcast.functions.brands import (
    explode_brands,
    get_brand_element,
    brand_element_exprs,
)
from panelcast.functions.dates import is_weekend
from panelcast.functions.numbers import correlation
from panelcast.operators.events import event_windows
from panelcast.operators.weather import HEAVY_RAIN_MM, with_weather
from panelcast.operators.workdays import with_workdays

# Daily lags up to two weeks, then four weeks, 52 weeks and one year.
SEASONAL_LAGS = (*range(1, 15), 28, 364, 365)


def day_type_effect(spine: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each office's mean daily total by day type and its ``ratio`` to the workday mean."""
    workday_mean = F.when(F.col("day_kind") == "workday", F.col("mean_total"))
    baseline = F.max(workday_mean).over(Window.partitionBy(OFFICE))
    return (
        with_workdays(spine, calendar)
        .groupBy("office_id", "day_kind")
        .agg(F.count("*").alias("dates"), F.avg("cnt").alias("mean_total"))
        .withColumn("ratio", F.try_divide("mean_total", baseline))
    )


def festival_profile(
    spine: DataFrame, special_days: DataFrame, max_offset: int = 14
) -> DataFrame:
    """Compute the mean daily total by event and day offset, across all offices and years.

    Totals are pre-aggregated by date, so the event join sees one row per date regardless of the
    number of offices.
    """
    daily_totals = spine.groupBy("date_t").agg(
        F.count("*").alias("offices"), F.sum("cnt").alias("cnt")
    )
    return (
        daily_totals.join(event_windows(special_days, max_offset), "date_t")
        .groupBy("event_name", "offset_days")
        .agg(
            F.sum("offices").alias("office_days"),
            (F.sum("cnt") / F.sum("offices")).alias("mean_total"),
        )
    )


def autocorrelation(spine: DataFrame, lags: Sequence[int] = SEASONAL_LAGS) -> DataFrame:
    """Compute the autocorrelation of each office's daily totals at each lag (``lag_days``)."""
    date_window = Window.partitionBy(OFFICE).orderBy("date_t")
    lagged = spine.withColumns(
        {str(lag): F.lag("cnt", lag).over(date_window) for lag in lags}
    )
    lag_cnt = F.col("earlier")
    return (
        lagged.unpivot(
            ["office_id", "cnt"], [str(lag) for lag in lags], "lag", "earlier"
        )
        .groupBy("office_id", F.col("lag").cast("int").alias("lag_days"))
        .agg(
            F.count(lag_cnt).alias("pairs"),
            correlation(lag_cnt, F.when(lag_cnt.isNotNull(), F.col("cnt"))).alias(
                "correlation"
            ),
        )
    )


def brand_correlation(days: DataFrame) -> DataFrame:
    """Compute pairwise correlations of daily brand counts per office, with missing counts as 0.

    Each brand aggregates one row of the office's 10x10 correlation matrix, avoiding a self-join.
    """
    brand_a_count = F.col("own")
    pair_stats = []
    for brand, element in zip(BRANDS, brand_element_exprs("brand_counts"), strict=True):
        coefficient = correlation(F.col("value"), F.expr(f"coalesce({element}, 0)"))
        pair_stats.append(
            F.struct(
                F.lit(brand).alias("brand_b"),
                F.expr(f"count(own, {element})").alias("days_together"),
                coefficient.alias("correlation"),
            )
        )
    return (
        days.withColumn("brand", explode_brands())
        .withColumn("own", get_brand_element("brand_counts"))
        .withColumn("value", F.coalesce(brand_a_count, F.lit(0)))
        .groupBy("office_id", F.col("brand").alias("brand_a"))
        .agg(F.count("*").alias("days"), F.array(*pair_stats).alias("entries"))
        .select("office_id", "brand_a", "days", F.inline("entries"))
        .where("brand_a < brand_b")
    )


def rain_effect(days: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each office's mean daily total by rain class (dry, light, heavy), Monday to Friday."""
    rain = F.col("rain_mm")
    rain_class = (
        F.when(rain == 0, "dry").when(rain < HEAVY_RAIN_MM, "light").otherwise("heavy")
    )
    return (
        with_weather(days.where(~is_weekend(F.col("day_of_week"))), readings)
        .where(rain >= 0)
        .groupBy("office_id", rain_class.alias("rain_class"))
        .agg(F.count("*").alias("days"), F.avg("cnt").alias("mean_total"))
    )
