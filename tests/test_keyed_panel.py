"""Tests for panels and forecasts whose keys and groups are supplied as tables."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from panelcast.domain import BRAND_GROUPS
from panelcast.operators.days import current_counts
from panelcast.operators.keyed_panel import (
    build_keyed_panel,
    build_key_table,
    with_group_flags,
    with_recovered_dates,
    find_unmatched_counts,
)
from panelcast.operators.panel import daily_spine, dense_panel
from panelcast.operators.timeline import build_dated_days
from panelcast.plans.keyed import run_keyed_forecast
from panelcast.queries.shipments import forecast_from_key_table, panel_from_key_table
from panelcast.sources.tables import read_table
from tests.support import values

COUNTS_SCHEMA = "series_key string, date_t date, cnt bigint"
KEYS_SCHEMA = "series_key string, key_group string"


def test_panel_with_500_keys_is_dense_and_preserves_totals(table):
    rng = random.Random(0)
    group_by_key = {f"model {n} é": f"group {n % 7}" for n in range(500)}
    dates = [date(1969, 11, 20) + timedelta(n) for n in range(150)]
    rows = [
        (rng.choice([*group_by_key][:450]), rng.choice(dates[::2]), n % 9)
        for n in range(3000)
    ]
    rows += [("model 0 é", dates[0], 1)] * 1500 + [
        (None, dates[-1], 5),
        ("model 1 é", None, 5),
    ]
    totals = Counter()
    observed_dates = {day for _, day, _ in rows}
    for key, day, count in rows:
        totals[key, day] += count

    panel_df = build_keyed_panel(
        table(rows, COUNTS_SCHEMA), table(group_by_key.items(), KEYS_SCHEMA)
    )
    assert values(panel_df) == [
        (key, group_by_key[key], day, day not in observed_dates, totals[key, day])
        for key in sorted(group_by_key)
        for day in dates
    ]
    plan = panel_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange hashpartitioning")


def test_panel_keyed_by_brand_matches_built_in_panel(spark, table, small_dir):
    reports_df = read_table(spark, small_dir, "registrations")
    reports_df = reports_df.where(reports_df.office_id == reports_df.first().office_id)
    brands = [
        (brand, group)
        for group, group_brands in BRAND_GROUPS.items()
        for brand in group_brands
    ]
    masked_df = current_counts(reports_df).withColumnRenamed("brand", "series_key")
    panel_df = build_keyed_panel(
        with_recovered_dates(masked_df), table(brands, "series_key int, g string")
    )
    expected_df = dense_panel(daily_spine(build_dated_days(reports_df)))
    columns = ["date_t", "is_filler", "cnt"]
    assert values(panel_df, "series_key", *columns) == values(
        expected_df, "brand", *columns
    )


def test_date_recovery_uses_most_frequent_weekday_per_day(table):
    rows = [
        (1, 1, 2),
        (1, 2, 1),
        (1, 2, 5),
        (1, 2, 5),
        (1, 3, 0),
        (1, 4, 7),
        (1, 4, 6),
        (2, 9, 4),
    ]
    masked_df = table(rows, "shop int, date_no int, day_of_week int")
    dated_df = (
        with_recovered_dates(masked_df, date(2013, 1, 1), ["shop"])
        .drop("day_of_week")
        .distinct()
    )
    assert [day and day.day for *_, day in values(dated_df)] == [1, 4, None, 5, 1]


def test_key_table_matches_keys_exactly_and_keeps_first_group(table):
    rows = [
        (2, "a", "x"),
        (1, "a", None),
        (3, "A", "y"),
        (4, "a ", "z"),
        (5, None, "x"),
    ]
    raw_keys_df = table(rows, "id int, name string, kind string")
    groups_df = table([(2, "x"), (1, "y"), (3, None)], "id int, kind string")
    keys_df = build_key_table(raw_keys_df, "name", "kind", order="id")
    assert values(with_group_flags(keys_df, groups_df, "kind", order="id")) == [
        ("A", "y", [True, False, False]),
        ("a", None, [False, False, False]),
        ("a ", "z", [False, False, False]),
    ]
    assert ("a", "x") in values(build_key_table(raw_keys_df, "name", "kind"))


def test_unmatched_counts_include_null_keys_null_dates_and_unknown_keys(table):
    day = date(2020, 1, 1)
    unmatched_rows = [(None, day, 1), ("a", None, 2), ("b", day, 3)]
    counts_df = table([*unmatched_rows, ("a", day, 4)], COUNTS_SCHEMA)
    assert (
        values(find_unmatched_counts(counts_df, table([("a", None)], KEYS_SCHEMA)))
        == unmatched_rows
    )


def test_empty_counts_or_keys_produce_empty_output(source, table, tmp_path):
    schema = f"{KEYS_SCHEMA}, group_flags array<boolean>"
    day = date(2020, 1, 1)
    for n, (counts, keys) in enumerate(
        [([], [("a", None, [])]), ([("a", day, 1)], [])]
    ):
        inputs = table(counts, COUNTS_SCHEMA), table(keys, schema)
        assert build_keyed_panel(*inputs).isEmpty()
        assert run_keyed_forecast(
            *inputs, source()("work_calendar"), f"{tmp_path}/{n}"
        ).isEmpty()


def test_forecast_captures_key_level_and_group_weekly_seasonality(
    source, table, tmp_path
):
    def expected_count(key_index, day):
        is_peak_day = day.weekday() == (0 if key_index % 2 else 5)
        return (key_index + 1) ** 2 * (4 if is_peak_day else 1) * (key_index < 24)

    dates = [date(2021, 1, 4) + timedelta(n) for n in range(84)]
    counts = [
        (f"k{n}", day, expected_count(n, day)) for n in range(24) for day in dates
    ]
    keys_df = table(
        [(f"k{n}", "odd" if n % 2 else "even") for n in range(25)], KEYS_SCHEMA
    )
    keys_df = with_group_flags(
        keys_df, keys_df.select("key_group").distinct(), "key_group", "key_group"
    )
    calendar_df = source()("work_calendar")

    forecasts = values(
        run_keyed_forecast(
            table(counts, COUNTS_SCHEMA), keys_df, calendar_df, str(tmp_path), days=7
        )
    )

    assert len(forecasts) == 25 * 7 and min(row[1] for row in forecasts) == dates[
        -1
    ] + timedelta(1)
    for key, day, _, predicted in forecasts:
        assert predicted == pytest.approx(expected_count(int(key[1:]), day), rel=0.15)


def test_shipment_forecast_stays_near_historical_mean(spark, odd_dir):
    history_pdf = panel_from_key_table(spark, odd_dir).toPandas()
    forecast_pdf = forecast_from_key_table(spark, odd_dir).toPandas()
    assert (
        len(forecast_pdf) == 28 * history_pdf.series_key.nunique()
        and forecast_pdf.date_t.min() > history_pdf.date_t.max()
    )
    assert 0.6 < forecast_pdf.cnt_p.mean() / history_pdf.cnt.mean() < 1.6


def test_panel_is_partitioned_by_group_before_explode(table):
    counts_df = table(
        [("a", date(2021, 1, 1), 2), ("b", date(2021, 6, 1), 3)], COUNTS_SCHEMA
    )
    keys_df = table([("a", "x"), ("b", "x"), ("c", None)], KEYS_SCHEMA)
    panel_df = build_keyed_panel(counts_df, keys_df, by="key_group")
    plan = (
        panel_df.groupBy("key_group")
        .sum("cnt")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.index("Generate") < plan.index("Exchange")
    assert values(panel_df) == values(build_keyed_panel(counts_df, keys_df))
