"""Work calendar lookups and data quality checks for recovered dates.

The calendar lists exceptions as ``(date_t, is_workday)``, one row per date. Unlisted dates default
to a Monday-to-Friday work week.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.domain import OFFICE
from panelcast.functions.dates import day_of_week, is_weekend
from panelcast.operators.panel import daily_spine


def with_workdays(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Classify each row's ``date_t`` using the work calendar.

    ``is_holiday`` is 1 for non-working weekdays, and ``is_wda`` is true for make-up workdays that
    fall on a weekend. ``day_kind`` is workday, holiday, weekend or worked_weekend.
    """
    is_weekend_day = is_weekend(day_of_week("date_t"))
    is_workday = F.col("is_workday")
    day_kind = (
        F.when(is_weekend_day & is_workday, "worked_weekend")
        .when(is_weekend_day, "weekend")
        .when(is_workday, "workday")
        .otherwise("holiday")
    )
    return (
        df.join(calendar.select("date_t", "is_workday"), "date_t", "left")
        .withColumn("is_workday", F.coalesce(is_workday, ~is_weekend_day))
        .withColumns(
            {
                "is_holiday": (~is_weekend_day & ~is_workday).cast("int"),
                "is_wda": is_weekend_day & is_workday,
                "day_kind": day_kind,
            }
        )
    )


def holidays(calendar: DataFrame) -> DataFrame:
    """Return the ``date_t`` of every non-working weekday (Monday to Friday)."""
    holiday_rows = calendar.where(
        ~F.col("is_workday") & ~is_weekend(day_of_week("date_t"))
    )
    return holiday_rows.select("date_t")


def find_closure_periods(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the date gaps between consecutive open days, with the number of workdays in each."""
    closures = days.where(F.col("dow_diff") > 1).select(
        "office_id",
        F.date_sub("date_t", F.col("dow_diff") - 1).alias("first_date"),
        F.date_sub("date_t", 1).alias("last_date"),
        (F.col("dow_diff") - 1).alias("days"),
    )
    closed_dates = closures.withColumn(
        "date_t", F.explode(F.sequence("first_date", "last_date"))
    )
    return (
        with_workdays(closed_dates, calendar)
        .groupBy(closures.columns)
        .agg(F.count_if("is_workday").cast("int").alias("workdays"))
    )


def audit_timelines(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count anomalies per office that suggest its recovered dates are incorrect.

    Checks for seven-day gaps, skipped day numbers, inconsistent weekdays across brands, open days
    that fall on holidays (``conflicts``) and workdays with no data.
    """
    is_observed = ~F.col("is_filler")
    date_no = F.when(is_observed, F.col("date_no").cast("bigint"))
    weekday_matches = F.col("day_of_week") == day_of_week("date_t")
    has_mixed_weekdays = F.array_min("brand_weekdays") != F.array_max("brand_weekdays")
    return (
        with_workdays(daily_spine(days), calendar)
        .groupBy(OFFICE)
        .agg(
            F.count(date_no).alias("days"),
            F.max("date_t").alias("last_date"),
            F.min_by(weekday_matches, "date_t").alias("start_fits"),
            F.count_if(F.col("dow_diff") == 7).alias("full_week_steps"),
            (F.max(date_no) - F.min(date_no) + 1 - F.count(date_no)).alias(
                "skipped_numbers"
            ),
            F.count_if(has_mixed_weekdays).alias("mixed_days"),
            F.count_if(is_observed & (F.col("is_holiday") == 1)).alias("conflicts"),
            F.count_if(~is_observed & F.col("is_workday")).alias("missed_workdays"),
        )
    )
