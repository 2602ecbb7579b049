"""Feature engineering: calendar, brand, sales, lag and rolling features."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.domain import FEATURES, PANEL_KEY, SERIES_KEY, VALIDATION_START
from panelcast.functions.brands import group_flags
from panelcast.functions.dates import date_parts
from panelcast.operators.volumes import with_volumes
from panelcast.operators.workdays import with_workdays

SPLITS = ("train", "valid", "score")
STATISTICS = ("mean_cnt", "std_cnt", "median_cnt")

# Sentinel for missing features. It is below all real values, so one tree split can isolate it.
UNKNOWN = -1000


def with_calendar_features(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the date parts of ``date_t`` and weekend, month, holiday and working-weekend flags."""
    flags = {
        "is_sa": F.col("dow") == 5,
        "is_su": F.col("dow") == 6,
        "is_jan": F.col("month") == 1,
        "is_feb": F.col("month") == 2,
    }
    return (
        with_workdays(df, calendar).withColumns(date_parts("date_t")).withColumns(flags)
    )


def with_date_features(
    df: DataFrame, calendar: DataFrame, monthly_sales: DataFrame
) -> DataFrame:
    """Add the standard date-level features shared by all brands, dropping months without sales.

    Apply this to the date spine rather than the panel so the joins process a tenth of the rows.
    """
    return with_volumes(with_calendar_features(df, calendar), monthly_sales)


def with_brand_features(panel: DataFrame) -> DataFrame:
    """Add the brand-group flags."""
    return panel.withColumns(group_flags(F.col("brand")))


def with_trailing_counts(
    panel: DataFrame, lags: Sequence[int] = (7, 364), window_days: int = 30
) -> DataFrame:
    """Add lagged counts and a rolling mean of the preceding dates to each series of a dense panel.

    A value is null if its lookback extends before the start of the series.
    """
    date_window = Window.partitionBy(SERIES_KEY).orderBy("date_t")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Unlike a sliding frame, differencing running sums costs the same for any window size.
    rolling_sum = F.col("earlier_total") - F.lag("earlier_total", window_days).over(
        date_window
    )
    return (
        panel.withColumns(
            {f"lag_{lag}": F.lag("cnt", lag).over(date_window) for lag in lags}
        )
        .withColumn("earlier_total", F.sum("cnt").over(running_window) - F.col("cnt"))
        .withColumn(f"mean_{window_days}", rolling_sum / window_days)
        .drop("earlier_total")
    )


def with_statistics(df: DataFrame, by: Sequence[str], cutoff: date) -> DataFrame:
    """Add each group's count, mean, standard deviation and median of ``cnt`` before ``cutoff``.

    ``by`` must include the office, so that each window partition is bounded by one timeline.
    """
    pre_cutoff_cnt = F.when(F.col("date_t") < cutoff, F.col("cnt"))
    group_window = Window.partitionBy(*by)
    return df.withColumns(
        {
            "basis_rows": F.count(pre_cutoff_cnt).over(group_window),
            "mean_cnt": F.avg(pre_cutoff_cnt).over(group_window),
            "std_cnt": F.stddev_samp(pre_cutoff_cnt).over(group_window),
            "median_cnt": F.percentile(pre_cutoff_cnt, 0.5).over(group_window),
        }
    )


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles, casting true to 1 and false to 0."""
    return F.array(*(F.col(name).cast("double") for name in features))


def training_matrix(
    df: DataFrame, features: Sequence[str] = FEATURES, cutoff: date = VALIDATION_START
) -> DataFrame:
    """Build numeric features and labels, assigning each row to the train, valid or score split.

    Scoring rows get a null label so the model never trains on their placeholder zeros.
    """
    is_horizon = F.col("is_horizon")
    split = (
        F.when(is_horizon, "score")
        .when(F.col("date_t") < cutoff, "train")
        .otherwise("valid")
    )
    return df.select(
        *PANEL_KEY,
        split.alias("split"),
        feature_array(features).alias("features"),
        F.when(~is_horizon, F.col("cnt").cast("double")).alias("label"),
    )
