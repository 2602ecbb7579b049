"""Label a past forecast horizon with released actuals and merge it into the history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.domain import COUNT_KEY, DAY_KEY, OFFICE
from panelcast.functions.brands import (
    get_brand_element,
    aggregate_per_brand,
    sum_brand_elements,
    brand_element_exprs,
)
from panelcast.operators.cleaning import valid_rows
from panelcast.operators.days import (
    brand_rows,
    aggregate_reports_by_day,
    latest_report_ids,
    with_membership,
)

LABELLED_STAGE = "A"
FORECAST_STAGE = "B"

_SENTINEL_REPORT_ID = -(2**63)


def stage_keys(horizon_keys: DataFrame, stage: str) -> DataFrame:
    """Return the horizon keys for the given stage."""
    return horizon_keys.where(F.col("stage") == stage).select(*COUNT_KEY, "day_of_week")


def aggregate_actuals_by_day(releases: DataFrame) -> DataFrame:
    """Aggregate batch or streaming releases into daily ``brand_counts`` and total ``cnt``.

    The actual for each key is its valid count with the highest ``release_id``.
    """
    days = valid_rows(releases).groupBy(DAY_KEY).agg(_latest_releases())
    return days.withColumn("cnt", sum_brand_elements("brand_counts"))


def aggregate_labels_by_day(
    horizon_keys: DataFrame, releases: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate released counts and the weekdays of the labelled stage's valid keys by day.

    The inputs, batch or streaming, are unioned and aggregated once. This deduplicates them,
    selects the latest release and matches the two sides in a single shuffle.
    """
    keys = valid_rows(stage_keys(horizon_keys, LABELLED_STAGE))
    return (
        keys.unionByName(valid_rows(releases), allowMissingColumns=True)
        .groupBy(DAY_KEY)
        .agg(
            _latest_releases(),
            aggregate_per_brand("max(day_of_week)").alias("brand_weekdays"),
            *extra_aggs
        )
    )


def label_horizon(horizon_keys: DataFrame, releases: DataFrame) -> DataFrame:
    """Attach released counts to the labelled stage's valid keys, dropping keys without one."""
    return brand_rows(aggregate_labels_by_day(horizon_keys, releases)).select(
        *COUNT_KEY, "day_of_week", "cnt"
    )


def append_labelled_reports(registrations: DataFrame, labelled: DataFrame) -> DataFrame:
    """Append labelled rows to the report log with a sentinel id so real reports take precedence."""
    label_reports = labelled.withColumn("report_id", F.lit(_SENTINEL_REPORT_ID))
    return registrations.select(*label_reports.columns).unionByName(label_reports)


def lowest_reported_brand() -> Column:
    """Return an extra daily aggregate for the lowest brand with a real report.

    Use it on the output of ``append_labelled_reports``. It is null for days with only labels.
    """
    return F.min(F.when(F.col("report_id") > _SENTINEL_REPORT_ID, F.col("brand")))


def find_new_labels(labelled: DataFrame, history: DataFrame) -> DataFrame:
    """Return labelled rows whose key is not in the history, tagged with their ``origin``."""
    new_labels = with_membership(labelled, history).where("NOT is_member")
    return new_labels.select(*labelled.columns, F.lit("released").alias("origin"))


def merged_days(registrations: DataFrame, labelled: DataFrame) -> DataFrame:
    """Aggregate the latest counts by day, backfilling missing keys from the labelled rows.

    ``brand_origins`` records the source of each count: ``history`` or ``released``.
    """
    days = aggregate_reports_by_day(
        append_labelled_reports(registrations, labelled), latest_report_ids()
    )

    def get_origin(report_id: Column) -> Column:
        is_label = report_id == _SENTINEL_REPORT_ID
        return F.when(is_label, "released").when(~is_label, "history")

    origins = F.array(
        *(
            get_origin(F.expr(element))
            for element in brand_element_exprs("brand_reports")
        )
    )
    return days.withColumn("brand_origins", origins).drop("brand_reports")


def merged_history(registrations: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return the latest counts backfilled from the labelled rows, each with its ``origin``."""
    merged = brand_rows(merged_days(registrations, labelled))
    return merged.select(*COUNT_KEY, "day_of_week", "cnt", "origin")


def label_coverage(
    registrations: DataFrame, horizon_keys: DataFrame, releases: DataFrame
) -> DataFrame:
    """Count each office's keys by whether they were requested, released and already in history."""
    requested_keys = stage_keys(horizon_keys, LABELLED_STAGE).select(
        *COUNT_KEY, F.lit(True).alias("asked")
    )
    keys = (
        requested_keys.unionByName(valid_rows(releases), allowMissingColumns=True)
        .groupBy(COUNT_KEY)
        .agg(
            (F.count("asked") > 0).alias("asked"),
            F.max_by("cnt", "release_id").alias("actual"),
        )
    )
    history = aggregate_reports_by_day(registrations).select(*DAY_KEY, "brand_counts")
    actual = F.col("actual")
    history_cnt = get_brand_element("brand_counts")
    is_labelled = F.col("asked") & actual.isNotNull()
    return (
        keys.join(history, DAY_KEY, "left")
        .groupBy(OFFICE)
        .agg(
            F.count_if(is_labelled).alias("labelled"),
            F.count_if(actual.isNull()).alias("unlabelled"),
            F.count_if(~F.col("asked")).alias("unasked"),
            F.count_if(is_labelled & history_cnt.isNotNull()).alias("overlapping"),
            F.count_if(is_labelled & (history_cnt != actual)).alias("disagreeing"),
        )
    )


def skip_first_row(labelled: DataFrame) -> DataFrame:
    """Drop each office's first labelled row, which usually duplicates its last history key."""
    row_number = F.row_number().over(
        Window.partitionBy(OFFICE).orderBy("date_no", "brand")
    )
    return (
        labelled.withColumn("place", row_number).where(F.col("place") > 1).drop("place")
    )


def union_segments(**segments: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and tagging each row's ``segment``."""
    result, *remaining = (
        df.withColumn("segment", F.lit(name)) for name, df in segments.items()
    )
    for df in remaining:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def _latest_releases() -> Column:
    return aggregate_per_brand("max_by(bigint(cnt), release_id)").alias("brand_counts")
