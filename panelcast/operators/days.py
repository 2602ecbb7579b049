"""Daily aggregates: one row per office and day, with the latest count for each brand.

For most jobs this is the only step that reads the raw log. It is a single aggregation with
fixed-size buffers and a map-side combine, so it is robust to skew in the number of reports per
office or key. The output has at most one row per office and calendar day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.domain import BRANDS, COUNT_KEY, DAY_KEY, OFFICE
from panelcast.functions.brands import (
    brand_mask,
    explode_brands,
    get_brand_element,
    aggregate_per_brand,
    sum_brand_elements,
    brand_element_exprs,
)
from panelcast.operators.cleaning import valid_rows

# Maps each optional per-brand array column to its column name after exploding.
SLOT_COLUMNS = {
    "brand_counts": "cnt",
    "brand_weekdays": "day_of_week",
    "brand_reports": "report_id",
    "brand_origins": "origin",
    "brand_releases": "release_id",
    "brand_versions": "versions",
    "brand_predictions": "cnt_p",
}


def aggregate_reports_by_day(reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate batch or streaming reports by day, using each key's highest valid ``report_id``.

    ``brand_counts`` and ``brand_weekdays`` have one element per brand, null if it has no count.
    ``day_of_week`` comes from the lowest brand present and ``cnt`` is the daily total. Any
    ``extra_aggs`` are computed over the day's valid reports.
    """
    # Pack the weekday into three bits below the count to halve the number of aggregation buffers.
    latest = aggregate_per_brand("max_by(cnt * 8L + day_of_week, report_id)")
    packed = brand_element_exprs("latest")
    counts = ", ".join(f"shiftright({element}, 3)" for element in packed)
    weekdays = ", ".join(f"int({element} & 7)" for element in packed)
    return (
        valid_rows(reports)
        .groupBy(DAY_KEY)
        .agg(latest.alias("latest"), *extra_aggs)
        .selectExpr(
            "* EXCEPT (latest)",
            f"array({counts}) AS brand_counts",
            f"array({weekdays}) AS brand_weekdays",
            f"coalesce({weekdays}) AS day_of_week",
        )
        .withColumn("cnt", sum_brand_elements("brand_counts"))
    )


def latest_report_ids() -> Column:
    """Return an extra aggregate for ``aggregate_reports_by_day``: each brand's latest report id."""
    return aggregate_per_brand("max(report_id)").alias("brand_reports")


def brand_rows(days: DataFrame) -> DataFrame:
    """Explode per-brand arrays into one row per day and brand, dropping rows with a null element."""
    array_columns = [name for name in SLOT_COLUMNS if name in days.columns]
    return (
        days.withColumn("brand", explode_brands())
        .withColumns(
            {SLOT_COLUMNS[name]: get_brand_element(name) for name in array_columns}
        )
        .dropna(subset=[SLOT_COLUMNS[name] for name in array_columns])
        .drop(*array_columns)
    )


def repartition_by_office(days: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition by office before exploding brands, to avoid shuffling ten times the rows later.

    The partition count is explicit, or Spark would coalesce partitions based on their size before
    the explode. It is the larger of ``spark.sql.shuffle.partitions`` and ``min_partitions``.
    """
    num_partitions = int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return days.repartition(max(num_partitions, min_partitions), *OFFICE)


def current_counts(reports: DataFrame, by_office: bool = False) -> DataFrame:
    """Return the latest count for each office, day and brand with a valid report.

    Set ``by_office`` to repartition by office if the next step groups by office or by series.
    """
    days = (
        repartition_by_office(aggregate_reports_by_day(reports))
        if by_office
        else aggregate_reports_by_day(reports)
    )
    return brand_rows(days).select(*COUNT_KEY, "day_of_week", "cnt")


def with_membership(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``is_member``, indicating whether each row's key is in ``keys``. Brands must be known.

    The keys are shuffled as one brand bitmask per day. If ``df`` has no ``brand`` column, it is
    treated as daily rows and ``is_member`` is an array with one element per brand.
    """
    masks = (
        valid_rows(keys.select(COUNT_KEY))
        .groupBy(DAY_KEY)
        .agg(brand_mask().alias("mask"))
    )
    brand_flags = F.array(*(F.expr(f"getbit(mask, {brand}) <=> 1") for brand in BRANDS))
    is_member = (
        F.expr("getbit(mask, brand) <=> 1") if "brand" in df.columns else brand_flags
    )
    return df.join(masks.hint("merge"), DAY_KEY, "left").select(
        *df.columns, is_member.alias("is_member")
    )


def horizon_days(horizon_keys: DataFrame) -> DataFrame:
    """Return days with a valid horizon key, each with the minimum weekday of its lowest brand."""
    weekday = F.expr("min_by(day_of_week, brand * 8 + day_of_week)")
    return valid_rows(horizon_keys).groupBy(DAY_KEY).agg(weekday.alias("day_of_week"))


def distinct_keys(horizon_keys: DataFrame) -> DataFrame:
    """Return the deduplicated valid keys of one horizon stage with their weekdays."""
    weekdays = aggregate_per_brand("max(day_of_week)").alias("brand_weekdays")
    return brand_rows(valid_rows(horizon_keys).groupBy(DAY_KEY).agg(weekdays))
