"""Tests for date recovery, the dense panel and the start-date search, using a hand-computed example."""

from datetime import date, timedelta
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.operators import anchors, timeline
from panelcast.operators.days import aggregate_reports_by_day, horizon_days
from panelcast.operators.panel import daily_spine, dense_panel
from panelcast.plans import preparation
from panelcast.plans.start_date import search_start_dates
from panelcast.queries import dates, shared_sql
from tests.support import read_csv, build_reports, values

HISTORY = build_reports(
    (1, 1, 2, 1, 10),
    (1, 1, 2, 2, 20),
    (1, 2, 5, 1, 30),
    (1, 3, 6, 1, 5),
    (1, 3, 6, 2, 7),
    (1, 4, 1, 2, 40),
    (1, 5, 1, 1, 50),
)
HORIZON = [(1, "B", 6, 2, 1), (1, "B", 6, 2, 2), (1, "B", 7, 4, 1)]
CALENDAR = [(date(2013, 1, day), day > 4) for day in (1, 2, 3, 5, 6)]


@pytest.fixture
def worked(source):
    return source(
        registrations=HISTORY,
        horizon_keys=HORIZON,
        work_calendar=CALENDAR,
        monthly_volumes=[(1, 2013, 1, 100.0, 1)],
    )


def test_recover_timeline_computes_dates_steps_and_totals(worked):
    days = values(preparation.recover_timeline(worked), "date_t", "dow_diff", "cnt")
    assert [(day.day, step, total) for day, step, total in days] == [
        (1, 0, 30),
        (4, 3, 30),
        (5, 1, 12),
        (7, 2, 40),
        (14, 7, 50),
        (15, 1, 0),
        (17, 2, 0),
    ]


def test_feature_table_is_dense_and_flags_only_calendar_exceptions(worked):
    features_df = preparation.explode_feature_spine(preparation.prepare_spine(worked))
    train, horizon = (df.toPandas() for df in preparation.split_at_horizon(features_df))
    assert (len(train), len(horizon), train.cnt.sum(), horizon.cnt.sum()) == (
        140,
        30,
        162,
        0,
    )
    assert set(train.day[train.is_holiday == 1]) == {1, 2, 3}
    assert set(train.day[train.is_wda]) == {5, 6}


def test_step_to_horizon_is_one_day_unless_derived_from_weekdays(source):
    tables = source(
        registrations=build_reports((1, 1, 5, 1, 3)), horizon_keys=[(1, "B", 2, 1, 1)]
    )
    friday = aggregate_reports_by_day(tables("registrations"))
    monday = horizon_days(tables("horizon_keys"))
    assert values(timeline.append_horizon(friday, monday), "dow_diff") == [(0,), (1,)]
    assert values(timeline.merge_with_horizon(friday, monday), "dow_diff") == [
        (0,),
        (3,),
    ]


@given(
    st.lists(st.tuples(st.integers(1, 7), st.integers(1, 10)), min_size=1),
    st.integers(1, 5),
)
def test_recovers_original_panel_from_masked_dates(
    source, gaps_and_brands, num_partitions
):
    gaps, brands = zip(*gaps_and_brands, strict=True)
    true_dates = [date(2015, 12, 20) + timedelta(offset) for offset in accumulate(gaps)]
    rows = [
        (1, 3 * n, day.isoweekday(), brands[n], n + 1)
        for n, day in enumerate(true_dates)
    ]
    reports_df = source(registrations=build_reports(*rows))(
        "registrations"
    ).repartition(num_partitions)

    panel = dense_panel(
        daily_spine(timeline.build_dated_days(reports_df, true_dates[0]))
    )

    panel_rows = values(panel, "date_t", "brand", "cnt")
    assert len(panel_rows) == 10 * ((true_dates[-1] - true_dates[0]).days + 1)
    expected = [(day, brands[n], n + 1) for n, day in enumerate(true_dates)]
    assert [row for row in panel_rows if row[2]] == expected


def test_date_recovery_loses_whole_weeks_after_long_closure(table):
    days = table(
        [("x", date(2013, 1, day)) for day in (7, 14, 22, 23)],
        "k string, true_date date",
    )
    recovered = values(timeline.mask_and_recover(days, ["k"]), "date_no", "weeks_lost")
    assert recovered == [(1, 0), (2, 0), (3, 1), (4, 1)]


def test_anchors_are_scored_and_ties_are_kept(worked):
    steps = timeline.with_steps(aggregate_reports_by_day(worked("registrations")))
    first = date(2012, 12, 13)
    last = date(2013, 1, 14)
    scores = anchors.score_anchors(steps, worked("work_calendar"), first, last)
    tuesdays = [date(2012, 12, 18) + timedelta(weeks=n) for n in range(4)]

    trace = values(
        anchors.with_best_so_far(scores), "anchor", "conflicts", "best_so_far"
    )
    assert trace == list(zip(tuesdays, [0, 0, 1, 0], [0, 0, 0, 0], strict=True))
    assert values(anchors.best_anchors(scores), "anchor") == [
        (tuesdays[n],) for n in (0, 1, 3)
    ]
    assert values(anchors.choose_anchor(scores), "anchor", "margin") == [
        (tuesdays[0], 0)
    ]


def test_search_is_empty_when_range_excludes_starting_weekday(worked, tmp_path):
    assert search_start_dates(
        worked, str(tmp_path), date(2013, 1, 2), date(2013, 1, 7)
    ).isEmpty()


@pytest.mark.parametrize(
    ("first", "last", "uncovered"),
    [
        (date(2012, 12, 26), date(2013, 12, 17), []),
        (date(2012, 12, 25), date(2013, 12, 17), [1]),
        (date(2012, 12, 26), date(2013, 12, 24), [1]),
    ],
)
def test_search_reports_offices_outside_calendar(
    worked, tmp_path, first, last, uncovered
):
    search_start_dates(worked, str(tmp_path), first, last)
    assert list(read_csv(tmp_path / "uncovered_offices").office_id) == uncovered


def brute_force_repair_dates(days, holidays, min_gain):
    """Repair a list of dates by greedily shifting suffixes one week later.

    Each iteration tries every suffix after the first date and applies the shift with the
    fewest holiday conflicts. Stops when no shift reduces conflicts by at least `min_gain`.
    """

    def count_conflicts(candidate):
        return sum(day in holidays for day in candidate)

    while True:
        shifted_days = [day + timedelta(7) for day in days]
        candidates = [
            days[:start] + shifted_days[start:] for start in range(len(days) - 1, 0, -1)
        ]
        best = min(candidates, key=count_conflicts, default=days)
        if count_conflicts(days) - count_conflicts(best) < min_gain:
            return days
        days = best


def assert_repairs_match_brute_force(repaired_df, recovered_rows, holidays, min_gain):
    expected = []
    for office in sorted({office for office, _ in recovered_rows}):
        before = [day for row_office, day in recovered_rows if row_office == office]
        after = brute_force_repair_dates(before, holidays, min_gain)
        expected += [
            (office, new, (new - old).days // 7)
            for old, new in zip(before, after, strict=True)
        ]
    assert values(repaired_df, "office_id", "date_t", "weeks_added") == expected
    return max(weeks for _, _, weeks in expected)


def test_repair_with_multiple_shifts_matches_brute_force(source):
    start = date(2013, 1, 1)
    days_off = {start + timedelta(n) for n in range(400) if n % 50 >= 38}
    closures = {1: [], 2: [range(10, 17)], 3: [range(60, 67), range(210, 217)]}
    rows = [
        (office, n, day.isoweekday(), 1, 1)
        for office, closure_periods in closures.items()
        for n in range(400)
        if not any(n in period for period in closure_periods)
        and ((day := start + timedelta(n)) not in days_off or day.weekday() == 5)
    ]
    tables = source(
        registrations=build_reports(*rows), work_calendar=[(d, False) for d in days_off]
    )
    days = timeline.build_dated_days(tables("registrations"))

    repaired_df = anchors.repair_lost_weeks(days, tables("work_calendar"), min_gain=3)

    holidays = {day for day in days_off if day.weekday() < 5}
    recovered_rows = values(days, "office_id", "date_t")
    assert (
        assert_repairs_match_brute_force(repaired_df, recovered_rows, holidays, 3) == 2
    )


def test_repair_query_matches_brute_force(spark, odd_dir, odd_sql):
    recovered_sql = (
        f"WITH {shared_sql.DAYS} SELECT office_id, date_t FROM days ORDER BY ALL"
    )
    holidays_sql = (
        "SELECT date_t FROM work_calendar WHERE NOT is_workday AND isodow(date_t) < 6"
    )
    assert_repairs_match_brute_force(
        dates.repair_lost_weeks(spark, odd_dir),
        odd_sql.sql(recovered_sql).fetchall(),
        {day for (day,) in odd_sql.sql(holidays_sql).fetchall()},
        min_gain=8,
    )
