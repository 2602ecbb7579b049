"""Queries for recovering calendar dates, inferring start dates and validating the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.domain import DAY_KEY, OFFICE
from panelcast.operators import anchors, timeline, workdays
from panelcast.operators.days import aggregate_reports_by_day, horizon_days
from panelcast.plans import datasets
from panelcast.plans.aligned import publish_aligned_dates
from panelcast.plans.start_date import search_start_dates
from panelcast.sources.exports import read_stage, write_stage
from panelcast.sources.folders import new_run_folder
from panelcast.sources.tables import create_parquet_source, read_table


def write_day_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's weekday, total and weekday difference to a stage file, and read it back."""
    steps = timeline.with_steps(
        aggregate_reports_by_day(read_table(spark, data_dir, "registrations"))
    )
    series = timeline.with_ordinals(steps).select(
        *DAY_KEY, "ordinal", "day_of_week", "cnt", "dow_diff"
    )
    path = f"{new_run_folder(spark, 'write_day_series')}/day_series"
    write_stage(series, path)
    return read_stage(spark, path, series.schema)


def recover_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover history and horizon dates, saving both daily series and the date mapping."""
    source = create_parquet_source(spark, data_dir)
    folder = new_run_folder(spark, "recover_dates")
    return datasets.publish_timeline(source, folder)


def recover_dates_weekday_seam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover dates from weekdays alone when history and horizon share a day or have a gap."""
    source = create_parquet_source(spark, data_dir)
    history = aggregate_reports_by_day(source("registrations"))
    horizon = horizon_days(source("horizon_keys"))
    return timeline.with_dates(timeline.merge_with_horizon(history, horizon))


def attach_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the date mapping as text, then publish the counts with dates from the saved mapping."""
    source = create_parquet_source(spark, data_dir)
    folder = new_run_folder(spark, "attach_dates")
    return datasets.publish_dated_counts(source, folder)


def start_date_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each office's start date by minimising the open days that fall on holidays."""
    folder = new_run_folder(spark, "start_date_search")
    return search_start_dates(create_parquet_source(spark, data_dir), folder)


def anchor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate start date's conflict count and the running minimum."""
    source = create_parquet_source(spark, data_dir)
    steps = timeline.with_steps(aggregate_reports_by_day(source("registrations")))
    return anchors.with_best_so_far(
        anchors.score_anchors(steps, source("work_calendar"))
    )


def dates_from_inferred_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover dates from each office's best start date, with its margin over the runner-up."""
    source = create_parquet_source(spark, data_dir)
    steps = timeline.with_steps(aggregate_reports_by_day(source("registrations")))
    selected_anchors = anchors.choose_anchor(
        anchors.score_anchors(steps, source("work_calendar"))
    )
    dated_days = timeline.with_dates(
        steps.join(selected_anchors, OFFICE), F.col("anchor")
    )
    return dated_days.select(*DAY_KEY, "anchor", "margin", "date_t")


def timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics for each office's recovered dates."""
    source = create_parquet_source(spark, data_dir)
    days = timeline.build_dated_days(source("registrations"))
    return workdays.audit_timelines(days, source("work_calendar"))


def repair_lost_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct recovered dates for whole weeks missed during a long closure."""
    source = create_parquet_source(spark, data_dir)
    days = timeline.build_dated_days(source("registrations"))
    return anchors.repair_lost_weeks(days, source("work_calendar"))


def align_dates_to_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find best-fit dates, allowing for an unknown start, long closures and incorrect weekdays."""
    folder = new_run_folder(spark, "align_dates_to_calendar")
    return publish_aligned_dates(create_parquet_source(spark, data_dir), folder).drop(
        "on_holiday"
    )


def closure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods with no registrations and the number of workdays in each."""
    source = create_parquet_source(spark, data_dir)
    days = timeline.build_dated_days(source("registrations"))
    return workdays.find_closure_periods(days, source("work_calendar"))


def shipment_date_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate date recovery against the known ship dates of each part brand."""
    source = create_parquet_source(spark, data_dir)
    # Pre-aggregate by part and date to avoid join skew from frequently shipped parts.
    shipment_counts = (
        source("lineitem")
        .selectExpr("l_partkey AS p_partkey", "date(l_shipdate) AS true_date")
        .dropna()
        .groupBy("p_partkey", "true_date")
        .count()
    )
    days = (
        shipment_counts.join(source("part").where("p_brand IS NOT NULL"), "p_partkey")
        .groupBy("p_brand", "true_date")
        .agg(F.sum("count").alias("lines"))
    )
    return timeline.mask_and_recover(days, ["p_brand"]).select(
        "p_brand", "date_no", "true_date", "date_t", "lines", "weeks_lost"
    )
