"""Test date alignment against exhaustive search and on histories with injected errors."""

import random
import tracemalloc
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import alignment
from panelcast.operators.alignment import AlignmentCosts, align_days
from panelcast.plans.aligned import run_aligned_forecast
from panelcast.queries.dates import align_dates_to_calendar
from tests.made_up_offices import (
    assert_forecasts_accurate,
    build_office_tables,
    list_weekdays,
)
from tests.support import get_latest_run_folder, read_csv, values

DAYS_SCHEMA = "office_id bigint, date_no int, day_of_week int"
START_DATE = date(2013, 1, 1)


def is_workday(day, calendar):
    return calendar.get(day, day.isoweekday() < 6)


def get_calendar_violations(prev_day, day, weekday, calendar):
    gap_days = (
        (prev_day + timedelta(n) for n in range(1, (day - prev_day).days))
        if prev_day
        else []
    )
    on_holiday = day.isoweekday() < 6 and not is_workday(day, calendar)
    return (
        day.isoweekday() != weekday,
        on_holiday,
        sum(is_workday(d, calendar) for d in gap_days),
    )


def compute_alignment_cost(wrong_weekday, on_holiday, skipped_workdays, costs):
    day_cost = costs.wrong_weekday * wrong_weekday + costs.holiday * on_holiday
    return (
        day_cost
        + costs.skipped_workday * skipped_workdays
        + costs.closure * (skipped_workdays > 0)
    )


def brute_force_align_dates(weekdays, calendar, start_dates, costs):
    """Search all alignments in date order, increasing the cost budget until one is feasible."""

    def generate_alignments(prefix, budget):
        if len(prefix) == len(weekdays):
            yield prefix
            return
        prev_day = prefix[-1][0] if prefix else None
        for day in (
            (prev_day + timedelta(n) for n in range(1, 30)) if prev_day else start_dates
        ):
            violations = get_calendar_violations(
                prev_day, day, weekdays[len(prefix)], calendar
            )
            if compute_alignment_cost(*violations, costs) <= budget:
                yield from generate_alignments(
                    [*prefix, (day, *violations)],
                    budget - compute_alignment_cost(*violations, costs),
                )

    return next(
        (aligned_days, cost)
        for cost in range(99)
        for aligned_days in generate_alignments([], cost)
    )


@pytest.mark.parametrize(
    "costs, tight",
    [
        (AlignmentCosts(), False),
        (AlignmentCosts(), True),
        (AlignmentCosts(7, 3, 0, 2), True),
    ],
)
def test_alignment_matches_exhaustive_search(source, table, monkeypatch, costs, tight):
    if tight:
        monkeypatch.setattr(alignment, "_USUAL_SKIPS", 0)
        monkeypatch.setattr(alignment, "_COSTS_AT_ONCE", 30)
    rng = random.Random(5)
    calendar = {
        START_DATE + timedelta(n): rng.random() < 0.3
        for n in rng.sample(range(-5, 45), 20)
    }
    start_dates = [START_DATE + timedelta(n) for n in range(3)]
    histories = {n: rng.choices(range(1, 8), k=rng.randint(1, 6)) for n in range(60)}
    rows = [
        (n, 3 * i - 4, day)
        for n, weekdays in histories.items()
        for i, day in enumerate(weekdays)
    ]
    expected = []
    for office_id, weekdays in histories.items():
        aligned_days, cost = brute_force_align_dates(
            weekdays, calendar, start_dates, costs
        )
        expected += [
            (office_id, 3 * i - 4, weekdays[i], *day, cost)
            for i, day in enumerate(aligned_days)
        ]

    calendar_df = source(work_calendar=calendar.items())("work_calendar")
    assert (
        values(
            align_days(
                table(rows[::-1], DAYS_SCHEMA),
                calendar_df,
                START_DATE,
                start_dates[-1],
                costs,
            )
        )
        == expected
    )


@pytest.fixture(scope="module")
def faulty_office():
    """Build an office starting in 2011, with a 16-day closure and a wrong weekday on day 41."""
    weekday_dates = list_weekdays("2011-03-02", "2012-02-29")
    holidays = random.Random(3).sample(weekday_dates[1:], 30)
    closure_days = list_weekdays("2011-08-02", "2011-08-17")
    days = [day for day in weekday_dates if day not in holidays + closure_days]
    tables = build_office_tables({1: 20}, days, len(days) - 30)
    tables["registrations"] = [
        (*row[:3], (row[3] + 2) % 7 + 1, *row[4:]) if row[2] == 41 else row
        for row in tables["registrations"]
    ]
    return days, tables | {"work_calendar": [(day, False) for day in holidays]}


def test_recovers_dates_despite_unknown_start_closure_and_wrong_weekday(
    source, faulty_office, tmp_path
):
    days, tables = faulty_office
    forecasts_df = run_aligned_forecast(source(**tables), str(tmp_path))

    date_map = read_csv(tmp_path / "date_map").sort_values("date_no")
    assert list(date_map.date_t) == [day.isoformat() for day in days]
    assert list(date_map.date_no[date_map.weekday_wrong]) == [41]
    (summary,) = read_csv(tmp_path / "summary").itertuples()
    assert summary.wrong_weekdays == summary.closures == 1
    assert values(forecasts_df, "date_t") == [
        (day,) for day in days[-30:] for _ in range(10)
    ]
    # The model infers Mondays from the preceding gap, so it mispredicts Tuesdays after a Monday holiday.
    after_monday_holiday = (F.weekday("date_t") == 1) & ~F.date_sub("date_t", 1).isin(
        days
    )
    assert_forecasts_accurate(forecasts_df.where(~after_monday_holiday), {1: 20}, days)


def test_handles_empty_input_and_rejects_invalid_arguments(source, table):
    days_df = table([], DAYS_SCHEMA)
    calendar_df = source()("work_calendar")
    assert align_days(days_df, calendar_df).isEmpty()
    with pytest.raises(ValueError, match="before"):
        align_days(days_df, calendar_df, START_DATE, START_DATE - timedelta(1))
    with pytest.raises(ValueError, match="free"):
        AlignmentCosts(skipped_workday=0)


def test_query_aligns_every_day_and_reports_correct_cost(spark, odd_dir, odd_sql):
    aligned_pdf = (
        align_dates_to_calendar(spark, odd_dir).toPandas().sort_values("date_no")
    )
    calendar = dict(odd_sql.sql("FROM work_calendar").fetchall())
    for _, office_pdf in aligned_pdf.groupby("office_id"):
        steps = zip(
            [None, *office_pdf.date_t], office_pdf.date_t, office_pdf.day_of_week
        )
        cost = sum(
            compute_alignment_cost(
                *get_calendar_violations(*step, calendar), AlignmentCosts()
            )
            for step in steps
        )
        assert office_pdf.date_t.is_unique and office_pdf.date_t.is_monotonic_increasing
        assert set(office_pdf.total_cost) == {cost}
        assert len(office_pdf) < 500 or office_pdf.date_t.iloc[0] == START_DATE
    assert len(
        read_csv(get_latest_run_folder(spark, "align_dates_to_calendar") / "date_map")
    ) == len(aligned_pdf)


@pytest.mark.parametrize(
    "costs, megabytes", [(AlignmentCosts(), 20), (AlignmentCosts(*[9999] * 4), 35)]
)
def test_aligns_five_years_within_memory_limit_without_overflow(costs, megabytes):
    candidates = alignment._CandidateDates(1, {}, 2200, 1300 + 256, costs)
    tracemalloc.start()
    try:
        day_offsets, total_cost = candidates.cheapest(np.arange(1300) % 5 + 1)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (list(day_offsets), total_cost) == (
        [day // 5 * 7 + day % 5 for day in range(1300)],
        0,
    )
    assert peak_bytes < megabytes * 1e6
