"""Queries that build a clean history from the raw report log and the released counts."""

from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.domain import COUNT_KEY, DAY_KEY
from panelcast.operators import cleaning, labels
from panelcast.operators.days import current_counts, distinct_keys
from panelcast.plans import counts_table, datasets
from panelcast.sources.folders import new_run_folder
from panelcast.sources.tables import create_parquet_source, read_table

# Upload dates on which the second and third report batches start.
BATCH_STARTS = (date(2018, 4, 16), date(2018, 5, 1))


def clean_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the latest valid count per office, day and brand, and quarantine invalid reports."""
    source = create_parquet_source(spark, data_dir)
    run_dir = new_run_folder(spark, "clean_registrations")
    return datasets.publish_clean_counts(source, run_dir)


def registration_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reports per office by outcome: duplicate, invalid, superseded or kept."""
    return cleaning.count_report_outcomes(read_table(spark, data_dir, "registrations"))


def first_values_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw reports by office and day, taking each column's first non-null value."""
    reports = read_table(spark, data_dir, "registrations")
    return cleaning.first_values(reports, ["day_of_week", "brand", "cnt"]).selectExpr(
        *DAY_KEY,
        "day_of_week",
        "brand",
        "bigint(cnt) AS cnt",
        "reports",
        "weekdays_seen"
    )


def upsert_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reports into the counts table in batches and return per-batch merge metrics."""
    reports = read_table(spark, data_dir, "registrations")
    table = counts_table.counts_table(
        spark, new_run_folder(spark, "upsert_counts_table")
    )
    start_conditions = [
        F.col("received_at").cast("date") >= start for start in BATCH_STARTS
    ]
    batch_metrics = [
        counts_table.merge_reports(
            table, reports.where(batch_started & ~next_batch_started)
        ).select(F.lit(batch_id).alias("batch"), "*")
        for batch_id, (batch_started, next_batch_started) in enumerate(
            pairwise([F.lit(True), *start_conditions, F.lit(False)]), 1
        )
    ]
    return counts_table.with_running_totals(reduce(DataFrame.union, batch_metrics))


def merge_released_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the history and merge in the labelled horizon without duplicating overlapping keys."""
    source = create_parquet_source(spark, data_dir)
    table = counts_table.history_table(
        spark, new_run_folder(spark, "merge_released_history")
    )
    table.append(
        current_counts(source("registrations")).withColumn("origin", F.lit("history"))
    )
    labelled_df = labels.label_horizon(
        source("horizon_keys"), source("released_counts")
    )
    counts_table.merge_labelled(table, labelled_df)
    return table.read()


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the released counts with their horizon keys and with the history."""
    source = create_parquet_source(spark, data_dir)
    return labels.label_coverage(
        source("registrations"), source("horizon_keys"), source("released_counts")
    )


def stack_history_and_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history, labelled rows (except each office's first) and forecast horizon."""
    source = create_parquet_source(spark, data_dir)
    horizon_keys = source("horizon_keys")
    return labels.union_segments(
        history=current_counts(source("registrations")),
        released=labels.skip_first_row(
            labels.label_horizon(horizon_keys, source("released_counts"))
        ),
        horizon=distinct_keys(labels.stage_keys(horizon_keys, labels.FORECAST_STAGE)),
    ).select("segment", *COUNT_KEY, "day_of_week", "cnt")
