"""Start date inference for histories with masked dates."""

from datetime import date

from pyspark.sql import DataFrame

from panelcast.domain import DAY_KEY, FIRST_CANDIDATE, LAST_CANDIDATE
from panelcast.operators.anchors import best_anchors, score_anchors, uncovered_offices
from panelcast.operators.days import aggregate_reports_by_day
from panelcast.operators.timeline import with_steps
from panelcast.sources.exports import write_stage
from panelcast.sources.folders import materialize
from panelcast.sources.tables import Source


def search_start_dates(
    source: Source,
    folder: str,
    min_date: date = FIRST_CANDIDATE,
    max_date: date = LAST_CANDIDATE,
) -> DataFrame:
    """Return each office's start dates with the fewest calendar conflicts, including ties.

    Candidates range from ``min_date`` to ``max_date`` inclusive. Offices whose result is unreliable
    because the calendar does not cover every evaluated date are written to ``uncovered_offices``.
    """
    calendar = source("work_calendar")
    steps = with_steps(aggregate_reports_by_day(source("registrations")))
    steps = materialize(steps.select(*DAY_KEY, "day_of_week", "dow_diff"))
    write_stage(
        uncovered_offices(steps, calendar, min_date, max_date),
        f"{folder}/uncovered_offices",
    )
    return best_anchors(score_anchors(steps, calendar, min_date, max_date))
