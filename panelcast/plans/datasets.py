"""Jobs that publish intermediate datasets for downstream consumers."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.domain import COUNT_KEY, DAY_KEY, FEATURES, START_DATE, VALIDATION_START
from panelcast.functions.dates import format_slash_date
from panelcast.operators.cleaning import (
    invalid_rows,
    latest_reports,
    unknown_brand_rows,
)
from panelcast.operators.days import brand_rows, repartition_by_office
from panelcast.operators.features import SPLITS, training_matrix
from panelcast.operators.labels import union_segments
from panelcast.operators.level_shifts import (
    PENALTY_WEIGHT,
    MIN_SEGMENT_LENGTH,
    find_level_shifts,
    remove_level_shifts,
)
from panelcast.operators.panel import daily_spine, dense_panel
from panelcast.operators.timeline import build_dated_days
from panelcast.operators.workdays import with_workdays
from panelcast.plans import preparation
from panelcast.session import run_concurrently
from panelcast.sources.exports import read_stage, stage_write_actions, write_stage
from panelcast.sources.folders import Records, materialize, save_table
from panelcast.sources.tables import Source

PANEL_INPUTS = ("registrations", "horizon_keys", "released_counts")


def publish_clean_counts(source: Source, output_dir: str) -> DataFrame:
    """Write the latest ``counts``, and write invalid reports to ``quarantine`` with a reason."""
    reports = source("registrations")
    counts, _ = run_concurrently(
        reports.sparkSession,
        [
            partial(save_table, latest_reports(reports), f"{output_dir}/counts"),
            partial(save_table, invalid_rows(reports), f"{output_dir}/quarantine"),
        ],
    )
    return counts


def publish_timeline(source: Source, output_dir: str) -> DataFrame:
    """Recover history and horizon dates, and write both daily series and the date map."""
    days = materialize(
        preparation.recover_timeline(source).select(preparation.TIMELINE_COLUMNS)
    )
    run_concurrently(
        days.sparkSession,
        stage_write_actions(preparation.timeline_stages(days), output_dir),
    )
    return days


def publish_dated_counts(source: Source, output_dir: str) -> DataFrame:
    """Write the history's ``date_map`` as text, and return the counts joined to the saved map."""
    days = materialize(build_dated_days(source("registrations")))
    date_map = days.select(preparation.DATE_MAP_COLUMNS)
    path = f"{output_dir}/date_map"
    write_stage(date_map, path)
    saved_map = read_stage(days.sparkSession, path, date_map.schema)
    counts = days.select(*DAY_KEY, "brand_counts", "brand_weekdays")
    return brand_rows(counts.join(saved_map.hint("merge"), DAY_KEY)).select(
        *COUNT_KEY,
        "day_of_week",
        "cnt",
        "date_t",
        format_slash_date("date_t").alias("date_text"),
    )


def publish_level_adjusted_counts(
    source: Source,
    output_dir: str,
    penalty_weight: float = PENALTY_WEIGHT,
    min_segment_length: int = MIN_SEGMENT_LENGTH,
    start_date: date = START_DATE,
) -> DataFrame:
    """Write the level ``shifts`` of each historical series, and return counts with them removed."""
    days = with_workdays(
        build_dated_days(source("registrations"), start_date), source("work_calendar")
    )
    days = materialize(days.select(*DAY_KEY, "date_t", "is_workday", "brand_counts"))
    shifts = find_level_shifts(
        brand_rows(repartition_by_office(days)), penalty_weight, min_segment_length
    )
    counts = brand_rows(days).select(*COUNT_KEY, "date_t", "cnt")
    return remove_level_shifts(counts, save_table(shifts, f"{output_dir}/shifts"))


def publish_panel(source: Source, output_dir: str) -> DataFrame:
    """Write the ``daily_spine`` and the inputs' ``unknown_brands``, and return the dense panel."""
    unknown_brands = union_segments(
        **{name: unknown_brand_rows(source(name)) for name in PANEL_INPUTS}
    )
    timeline, _ = run_concurrently(
        unknown_brands.sparkSession,
        [
            lambda: materialize(preparation.recover_timeline(source)),
            lambda: unknown_brands.write.parquet(f"{output_dir}/unknown_brands"),
        ],
    )
    spine = daily_spine(timeline)
    write_stage(spine.select(preparation.DATE_MAP_COLUMNS), f"{output_dir}/daily_spine")
    return dense_panel(spine).select(preparation.PANEL_COLUMNS)


def publish_training_matrix(
    source: Source,
    output_dir: str,
    features: Sequence[str] = FEATURES,
    cutoff: date = VALIDATION_START,
) -> DataFrame:
    """Write the training ``matrix`` partitioned by split, followed by the ordered feature names."""
    feature_table = preparation.explode_feature_spine(preparation.prepare_spine(source))
    matrix = training_matrix(feature_table, features, cutoff)

    def write_split(name: str) -> None:
        split_df = matrix.where(F.col("split") == name).drop("split")
        split_df.write.parquet(f"{output_dir}/matrix/split={name}")

    # Write each split separately, since a partitioned write would first sort every feature vector.
    run_concurrently(
        matrix.sparkSession, [partial(write_split, name) for name in SPLITS]
    )
    Records(matrix.sparkSession, output_dir).put("features", {"names": list(features)})
    return matrix
