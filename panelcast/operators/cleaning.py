"""Row validation, deduplication and data quality metrics for the raw report log."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.domain import COUNT_KEY, DAY_KEY, OFFICE
from panelcast.functions.brands import brand_mask, is_known_brand


def valid_rows(rows: DataFrame) -> DataFrame:
    """Return rows with a valid weekday, brand and count, checking only the columns present."""
    return rows.where(reduce(operator.and_, _validation_checks(rows).values()))


def invalid_rows(rows: DataFrame) -> DataFrame:
    """Return the rows rejected by ``valid_rows``, with the first failed check as ``reason``."""
    return rows.withColumn("reason", _first_failed_check(rows)).where(
        F.col("reason").isNotNull()
    )


def unknown_brand_rows(rows: DataFrame) -> DataFrame:
    """Return rows with a null or unknown brand, which are excluded from all panels."""
    return rows.where(F.col("brand").isNull() | ~is_known_brand(F.col("brand")))


def latest_reports(registrations: DataFrame) -> DataFrame:
    """Return each key's latest valid report by id, with the number of valid ``versions``."""
    return (
        valid_rows(registrations)
        .groupBy(COUNT_KEY)
        .agg(
            F.max("report_id").alias("report_id"),
            F.max_by("day_of_week", "report_id").alias("day_of_week"),
            F.max_by("cnt", "report_id").cast("bigint").alias("cnt"),
            F.count_distinct("report_id").alias("versions"),
        )
    )


def count_report_outcomes(registrations: DataFrame) -> DataFrame:
    """Count each office's raw rows by outcome: ``repeat``, a failed check, ``replaced`` or ``kept``.

    Ranking reports is unnecessary: exactly one is kept per key, so the kept count is the number of
    distinct brands per day. All other valid reports count as replaced.
    """
    reports = registrations.groupBy(
        "office_id", "report_id", _first_failed_check(registrations).alias("fault")
    ).agg(F.count("*").alias("copies"))
    counts_by_reason = reports.groupBy("office_id", "fault").agg(
        F.count("*").alias("reports"), F.sum(F.col("copies") - 1).alias("repeats")
    )
    kept_counts = (
        valid_rows(registrations)
        .groupBy(DAY_KEY)
        .agg(F.bit_count(brand_mask()).alias("brands"))
        .groupBy(OFFICE)
        .agg(F.sum("brands").alias("kept"))
    )
    drop_reason = F.coalesce("fault", F.lit("replaced"))
    outcomes = _unpivot_outcome_counts(
        counts_by_reason, F.lit("repeat"), "repeats", drop_reason, "reports"
    ).union(
        _unpivot_outcome_counts(
            kept_counts, F.lit("kept"), "kept", F.lit("replaced"), -F.col("kept")
        )
    )
    return (
        outcomes.groupBy("office_id", "verdict")
        .agg(F.sum("n_rows").alias("n_rows"))
        .where(F.col("n_rows") > 0)
        .withColumn(
            "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(OFFICE))
        )
    )


def first_values(registrations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's first non-null value per day by ``report_id``, without validation.

    ``reports`` and ``weekdays_seen`` count the day's distinct reports and weekdays.
    """
    first_value_aggs = (
        F.min_by(name, F.when(F.col(name).isNotNull(), F.col("report_id"))).alias(name)
        for name in columns
    )
    by_day = registrations.groupBy(DAY_KEY)
    values = by_day.agg(
        *first_value_aggs, F.count_distinct("day_of_week").alias("weekdays_seen")
    )
    return values.join(
        by_day.agg(F.count_distinct("report_id").alias("reports")), DAY_KEY
    )


def _validation_checks(rows: DataFrame) -> dict[str, Column]:
    checks = {
        "day_of_week": ("bad_weekday", F.col("day_of_week").between(1, 7)),
        "brand": ("bad_brand", is_known_brand(F.col("brand"))),
        "cnt": ("bad_count", F.col("cnt") >= 0),
    }
    return dict(check for column, check in checks.items() if column in rows.columns)


def _first_failed_check(rows: DataFrame) -> Column:
    failures = (
        F.when(is_valid, None).otherwise(reason)
        for reason, is_valid in _validation_checks(rows).items()
    )
    return F.coalesce(*failures)


def _unpivot_outcome_counts(
    totals: DataFrame, *outcomes_and_counts: Column | str
) -> DataFrame:
    entries = F.explode(F.create_map(*outcomes_and_counts))
    return totals.select("office_id", entries.alias("verdict", "n_rows"))
