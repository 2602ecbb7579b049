"""Gap-fill sparse daily data into a date spine, and expand it into a date-by-brand panel.

Both steps generate their output from one input row at a time, so neither requires a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.brands import explode_brands, get_brand_element

# Default column values for gap-filled dates.
_GAP_FILL_VALUES = {
    "date_no": 0,
    "dow_diff": 0,
    "cnt": 0,
    "day_of_week": None,
    "brand_counts": None,
    "brand_weekdays": None,
}


def daily_spine(days: DataFrame) -> DataFrame:
    """Return one row per date from the first through the last day of each timeline.

    Each input row generates the missing dates that precede it, based on ``dow_diff`` plus any
    ``weeks_restored``. Generated rows are flagged with ``is_filler`` and inherit timeline-level
    columns such as ``is_horizon``.
    """
    gap_days = F.col("dow_diff")
    if "weeks_restored" in days.columns:
        gap_days += 7 * F.col("weeks_restored")
    days_back = F.explode(F.sequence(F.greatest(gap_days - 1, F.lit(0)), F.lit(0)))
    is_filler = F.col("days_back") > 0
    fill_exprs = {
        name: F.when(is_filler, value).otherwise(F.col(name))
        for name, value in _GAP_FILL_VALUES.items()
        if name in days.columns
    }
    return (
        days.withColumn("days_back", days_back)
        .withColumns({**fill_exprs, "is_filler": is_filler})
        .withColumn("date_t", F.date_sub("date_t", "days_back"))
        .drop("days_back")
    )


def dense_panel(spine: DataFrame) -> DataFrame:
    """Return one row per spine date and brand, filling missing ``cnt`` values with 0."""
    return (
        spine.withColumn("brand", explode_brands())
        .withColumn("cnt", F.coalesce(get_brand_element("brand_counts"), F.lit(0)))
        .drop("brand_counts", "brand_weekdays")
    )
