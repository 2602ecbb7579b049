"""Recover calendar dates from masked day numbers.

Closed days are not numbered, so the gap between consecutive rows is inferred from their weekdays
and assumed to be 1 to 7 days. Closures of a week or more therefore drop whole weeks, which
``anchors.repair_lost_weeks`` can restore.

Windows in this module operate on daily series, never on raw reports. A timeline has at most one
row per calendar day, which bounds the window size regardless of an office's data volume.
"""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.domain import DAY_KEY, OFFICE, START_DATE
from panelcast.functions.dates import day_of_week, weekday_step
from panelcast.operators.days import aggregate_reports_by_day, repartition_by_office

REPORTS_PER_TASK = 1_000_000


def day_order_window(group_cols: Sequence[str] = OFFICE) -> WindowSpec:
    """Return a window partitioned by timeline and ordered by ``date_no``."""
    return Window.partitionBy(*group_cols).orderBy("date_no")


def full_timeline_window(group_cols: Sequence[str] = OFFICE) -> WindowSpec:
    """Return an unbounded window per timeline that reuses the sort of ``day_order_window``."""
    return day_order_window(group_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_steps(days: DataFrame, group_cols: Sequence[str] = OFFICE) -> DataFrame:
    """Add ``dow_diff``, the days since the previous row: 0 for the first row, otherwise 1 to 7."""
    gap_days = weekday_step(
        F.col("day_of_week"), F.lag("day_of_week").over(day_order_window(group_cols))
    )
    return days.withColumn("dow_diff", F.coalesce(gap_days, F.lit(0)))


def with_ordinals(days: DataFrame, group_cols: Sequence[str] = OFFICE) -> DataFrame:
    """Add ``ordinal``, the zero-based index of each day within its timeline."""
    return days.withColumn(
        "ordinal",
        (F.row_number().over(day_order_window(group_cols)) - 1).cast("bigint"),
    )


def days_elapsed(group_cols: Sequence[str] = OFFICE) -> Column:
    """Return the days since the start of the timeline as the cumulative sum of ``dow_diff``."""
    running_window = day_order_window(group_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum("dow_diff").over(running_window).cast("int")


def with_dates(
    steps: DataFrame,
    start_date: date | Column = START_DATE,
    group_cols: Sequence[str] = OFFICE,
) -> DataFrame:
    """Derive ``date_t`` from ``dow_diff``. ``start_date`` is a constant date or a date column."""
    return steps.withColumn(
        "date_t", F.date_add(F.lit(start_date), days_elapsed(group_cols))
    )


def build_dated_days(reports: DataFrame, start_date: date = START_DATE) -> DataFrame:
    """Aggregate a report log into a daily series with ``dow_diff`` and ``date_t``."""
    return with_dates(with_steps(aggregate_reports_by_day(reports)), start_date)


def build_partitioned_dated_days(
    reports: DataFrame,
    start_date: date = START_DATE,
    reports_per_task: int = REPORTS_PER_TASK,
) -> DataFrame:
    """Build the same series as ``build_dated_days``, partitioned for brand-level windows.

    The partition count allows for the tenfold row increase when days are exploded by brand.
    This triggers a count of ``reports``, so they should come from a persisted table.
    """
    days = repartition_by_office(
        aggregate_reports_by_day(reports), ceil(reports.count() / reports_per_task)
    )
    return with_dates(with_steps(days), start_date)


def append_horizon(
    history: DataFrame, horizon: DataFrame, horizon_gap_days: int = 1
) -> DataFrame:
    """Append the horizon days that follow each office's history, and add ``dow_diff``.

    The horizon is assumed to start ``horizon_gap_days`` after the history ends, regardless of
    weekday. Horizon rows are flagged with ``is_horizon`` and have a placeholder ``cnt`` of 0.
    """
    days = history.withColumn("is_horizon", F.lit(False)).unionByName(
        horizon.withColumns({"is_horizon": F.lit(True), "cnt": F.lit(0)}),
        allowMissingColumns=True,
    )
    is_horizon = F.col("is_horizon")
    last_history_day = F.max(F.when(~is_horizon, F.col("date_no"))).over(
        full_timeline_window()
    )
    timeline = (
        days.withColumn("last_known", last_history_day)
        .where(~is_horizon | (F.col("date_no") > F.col("last_known")))
        .drop("last_known")
    )
    is_horizon_start = is_horizon & ~F.lag(is_horizon).over(day_order_window())
    return with_steps(timeline).withColumn(
        "dow_diff",
        F.when(is_horizon_start, horizon_gap_days).otherwise(F.col("dow_diff")),
    )


def merge_with_horizon(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Merge history and horizon into one series, deriving every ``dow_diff`` from the weekdays.

    Unlike ``append_horizon``, this supports a horizon that overlaps the history or starts after a
    gap. On overlapping days, the weekday from the history takes precedence.
    """
    history_days = history.select(*DAY_KEY, F.col("day_of_week").alias("known"))
    horizon_days = horizon.select(*DAY_KEY, F.col("day_of_week").alias("asked"))
    days = history_days.join(horizon_days, DAY_KEY, "full").select(
        *DAY_KEY,
        F.coalesce("known", "asked").alias("day_of_week"),
        F.col("known").isNotNull().alias("in_history"),
        F.col("asked").isNotNull().alias("in_horizon"),
    )
    return with_steps(days)


def with_repairs(days: DataFrame, repaired_days: DataFrame) -> DataFrame:
    """Forward-fill ``weeks_added`` from the repaired days and shift ``date_t`` by that many weeks.

    ``weeks_restored`` is the number of weeks inserted immediately before each day.
    """
    running_window = day_order_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weeks = F.col("weeks_added")
    return (
        days.join(repaired_days.select(*DAY_KEY, "weeks_added"), DAY_KEY, "left")
        .withColumn(
            "weeks_added",
            F.zeroifnull(F.last(weeks, ignorenulls=True).over(running_window)),
        )
        .withColumn(
            "weeks_restored", weeks - F.lag(weeks, 1, 0).over(day_order_window())
        )
        .withColumn("date_t", F.date_add("date_t", 7 * weeks))
    )


def mask_and_recover(days: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Evaluate date recovery against ground-truth timelines with one row per ``true_date``.

    Adds the masked ``date_no``, the recovered ``date_t`` and the recovery error ``weeks_lost``.
    """
    date_window = Window.partitionBy(*group_cols).orderBy("true_date")
    masked = days.withColumns(
        {
            "date_no": F.row_number().over(date_window),
            "day_of_week": day_of_week("true_date"),
            "start": F.first("true_date").over(date_window),
        }
    )
    recovered = with_dates(with_steps(masked, group_cols), F.col("start"), group_cols)
    weeks_lost = (F.datediff("true_date", "date_t") / 7).cast("int")
    return recovered.select(
        *days.columns, "date_no", "date_t", weeks_lost.alias("weeks_lost")
    )
