"""Recover dates by aligning with the work calendar, and forecast using the aligned dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.domain import DAY_KEY, FEATURES, FIRST_CANDIDATE, LAST_CANDIDATE
from panelcast.models.boosting import TreeSettings
from panelcast.models.per_office import OFFICE_SETTINGS
from panelcast.operators.alignment import (
    AlignmentCosts,
    align_days,
    summarize_alignment,
)
from panelcast.operators.days import aggregate_reports_by_day
from panelcast.operators.timeline import day_order_window
from panelcast.plans.delivery import answered, deliver
from panelcast.plans.forecast import answer_from, train_and_save
from panelcast.plans.preparation import Dating, build_feature_spine, recover_timeline
from panelcast.session import run_concurrently
from panelcast.sources.exports import stage_write_actions
from panelcast.sources.folders import materialize
from panelcast.sources.tables import Source


def publish_aligned_dates(
    source: Source,
    output_dir: str,
    min_start: date = FIRST_CANDIDATE,
    max_start: date = LAST_CANDIDATE,
    costs: AlignmentCosts = AlignmentCosts(),
) -> DataFrame:
    """Recover each history's dates, assuming it starts from ``min_start`` through ``max_start``.

    Writes the ``date_map`` and a per-office anomaly ``summary`` as text to a new ``output_dir``.
    """
    days = aggregate_reports_by_day(source("registrations"))
    return _save_alignment(
        align_days(days, source("work_calendar"), min_start, max_start, costs),
        output_dir,
    )


def run_aligned_forecast(
    source: Source,
    output_dir: str,
    min_start: date = FIRST_CANDIDATE,
    max_start: date = LAST_CANDIDATE,
    costs: AlignmentCosts = AlignmentCosts(),
    settings: TreeSettings = OFFICE_SETTINGS,
    dating: Dating = Dating(),
) -> DataFrame:
    """Forecast the requested keys after jointly aligning the history and horizon.

    Alignment resolves unknown start dates, closures, incorrect weekdays and the gap before the
    horizon, so ``dating`` only controls which days are included and how far sales are extended.
    """
    days = materialize(recover_timeline(source, dating).drop("date_t"))
    aligned = _save_alignment(
        align_days(days, source("work_calendar"), min_start, max_start, costs),
        output_dir,
    )
    gap_days = F.zeroifnull(
        F.datediff("date_t", F.lag("date_t").over(day_order_window()))
    )
    timeline = days.join(aligned.select(*DAY_KEY, "date_t"), DAY_KEY).withColumn(
        "dow_diff", gap_days
    )
    spine = materialize(build_feature_spine(timeline, source, dating))
    models = train_and_save(spine, f"{output_dir}/models", FEATURES, settings)
    return answered(deliver(answer_from(models, spine, source), output_dir))


def _save_alignment(aligned: DataFrame, output_dir: str) -> DataFrame:
    aligned = materialize(aligned)
    stages = {"date_map": aligned, "summary": summarize_alignment(aligned)}
    run_concurrently(aligned.sparkSession, stage_write_actions(stages, output_dir))
    return aligned
