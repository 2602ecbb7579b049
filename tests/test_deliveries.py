"""Tests for forecast outputs, using synthetic offices with known expected counts."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from panelcast import cli
from panelcast.models.boosting import TreeSettings
from panelcast.plans import forecast
from panelcast.plans.experiments import search_by_brand_group
from panelcast.plans.preparation import Dating
from panelcast.plans.refresh import IncrementalForecast
from panelcast.sources.delimited import DelimitedSource
from tests.made_up_offices import (
    assert_forecasts_accurate,
    build_office_tables,
    list_weekdays,
)
from tests.support import read_csv, build_reports, read_part_files, values, write_files


def test_forecast_handles_100x_office_size_ratio_and_custom_start_date(
    source, tmp_path
):
    sizes = {1: 5, 2: 500}
    days = list_weekdays("2019-03-04", "2019-06-28")
    date_config = Dating(start=days[0], last_sales_month=(2019, 6))
    forecast_df = forecast.run_forecast(
        source(**build_office_tables(sizes, days, 62)),
        str(tmp_path),
        dating=date_config,
    )
    assert forecast_df.count() == 20 * (len(days) - 62)
    assert_forecasts_accurate(forecast_df, sizes, days)


def test_forecast_handles_nine_day_closure_and_weekend_before_horizon(source, tmp_path):
    closed_days = {date(2013, 2, 2) + timedelta(n) for n in range(9)}
    holidays = [date(2013, 1, 3) + timedelta(n) for n in range(0, 330, 13)]
    days = [
        day
        for day in list_weekdays("2013-01-01", "2013-11-29")
        if day not in {*closed_days, *holidays}
    ]
    tables = build_office_tables({1: 20}, days, days.index(date(2013, 11, 1)) + 1)
    inputs = source(**tables, work_calendar=[(day, False) for day in holidays])

    date_config = Dating(seam="weekday", repair_weeks=True)
    forecast_df = forecast.run_office_forecasts(
        inputs, str(tmp_path), TreeSettings(max_depth=5), date_config
    )

    assert_forecasts_accurate(forecast_df, {1: 20}, days)
    assert values(forecast_df.select("weeks_added").distinct()) == [(1,)]
    assert set(read_csv(tmp_path / "date_map").weeks_added) == {0, 1}


def test_saved_group_models_beat_series_means_on_horizon(source, tmp_path):
    days = list_weekdays("2013-01-01", "2013-03-29")
    inputs = source(**build_office_tables({1: 10}, days, 46))
    search_by_brand_group(
        inputs, f"{tmp_path}/tuned", [TreeSettings(max_depth=4, trees=2)]
    )
    forecast_df = forecast.run_brand_group_forecast(
        inputs, str(tmp_path), f"{tmp_path}/tuned"
    )
    # A series-mean baseline is 40% too high on most days and predicts under half of Monday's count.
    assert_forecasts_accurate(forecast_df, {1: 10}, days, tolerance=0.25)


def test_refresh_updates_only_changed_offices_and_matches_full_run(
    spark, source, tmp_path
):
    tables = build_office_tables(
        {1: 10, 2: 20, 3: 30}, list_weekdays("2013-01-01", "2013-02-15"), 26
    )
    incremental = IncrementalForecast(spark, f"{tmp_path}/live")
    assert values(incremental.refresh(source(**tables))) == [
        (1, 260),
        (2, 260),
        (3, 260),
    ]
    initial_rows = values(incremental.answers())
    initial_dirs = dict(values(incremental.result_folders()))

    retained_reports = [row for row in tables["registrations"] if row[1] != 3]
    new_reports = build_reports((2, 25, 1, 4, 9000), (1, 1, 2, 1, 10), first_id=10_000)
    updated_source = source(
        **tables | {"registrations": retained_reports + new_reports}
    )
    assert values(incremental.refresh(updated_source)) == [(2, 1), (3, 260)]

    result_dirs = dict(values(incremental.result_folders()))
    assert result_dirs[1] == initial_dirs[1] and result_dirs[2] != initial_dirs[2]
    assert [path.name for path in Path(result_dirs[2]).parent.glob("office_id=*")] == [
        "office_id=2"
    ]
    full_run_df = forecast.run_office_forecasts(updated_source, f"{tmp_path}/fresh")
    assert (
        initial_rows
        != values(incremental.answers())
        == values(full_run_df, *incremental.answers().columns)
    )
    assert read_part_files(result_dirs[2]) == read_part_files(
        tmp_path / "fresh/results/office_id=2"
    )
    assert {
        row.office_id
        for row in incremental.unanswered(updated_source("forecast_requests")).collect()
    } == {3}

    files_before = set((tmp_path / "live").rglob("*"))
    assert (
        IncrementalForecast(spark, f"{tmp_path}/live").refresh(updated_source).isEmpty()
    )
    assert set((tmp_path / "live").rglob("*")) == files_before
    with pytest.raises(ValueError, match="other settings"):
        IncrementalForecast(spark, f"{tmp_path}/live", TreeSettings(trees=1))


def test_refresh_detects_request_horizon_sales_and_calendar_changes(
    spark, source, tmp_path
):
    tables = build_office_tables(
        {1: 10, 2: 20}, list_weekdays("2013-01-01", "2013-02-15"), 26
    )
    incremental = IncrementalForecast(spark, f"{tmp_path}/live")
    incremental.refresh(source(**tables))
    for name, row, changed_offices in [
        ("forecast_requests", (9000, 1, 30, 1, None), [1]),
        ("horizon_keys", (2, "B", 35, 1, 1), [2]),
        ("monthly_volumes", (1, 2013, 2, 900.0, 1), [1]),
        ("work_calendar", (date(2013, 2, 11), False), [1, 2]),
    ]:
        tables[name] = [*tables.get(name, []), row]
        assert values(incremental.refresh(source(**tables))) == [
            (office, 0) for office in changed_offices
        ]
        full_run_df = forecast.run_office_forecasts(
            source(**tables), f"{tmp_path}/{name}"
        )
        assert values(incremental.answers()) == values(
            full_run_df, *incremental.answers().columns
        )


def test_generation_compaction_preserves_history_forecasts_and_files(
    spark, source, tmp_path
):
    tables = build_office_tables(
        {1: 10, 2: 20, 3: 30}, list_weekdays("2013-01-01", "2013-02-15"), 26
    )
    incremental = IncrementalForecast(spark, f"{tmp_path}/live", max_generations=2)
    incremental.refresh(source(**tables))
    unchanged_dir = dict(values(incremental.result_folders()))[3]

    for i, office in enumerate([1, 2, 1]):
        tables["registrations"] += build_reports(
            (office, 25, 1, 4, 900 + i), first_id=5000 + i
        )
        assert values(incremental.refresh(source(**tables))) == [(office, 1)]
        scanned_dirs = {
            Path(file).parent for file in incremental.answers().inputFiles()
        }
        assert sum(directory.name == "answers" for directory in scanned_dirs) == 2

    full_run_df = forecast.run_office_forecasts(source(**tables), f"{tmp_path}/fresh")
    assert values(incremental.answers()) == values(
        full_run_df, *incremental.answers().columns
    )
    result_dirs = dict(values(incremental.result_folders()))
    assert result_dirs[3] == unchanged_dir
    for office, directory in result_dirs.items():
        assert read_part_files(directory) == read_part_files(
            tmp_path / f"fresh/results/office_id={office}"
        )


def test_delimited_source_generates_unique_ids_across_offices(spark, tmp_path):
    write_files(
        tmp_path,
        {f"requests/office_id={n}/a.txt": "5\t1\t0\n5\t2\t0\n" for n in (10, 9)},
    )
    requests_df = DelimitedSource(spark, str(tmp_path), f"{tmp_path}/bad")(
        "forecast_requests"
    )
    expected = [(1, 9, 1), (2, 9, 2), (3, 10, 1), (4, 10, 2)]
    assert values(requests_df, "request_id", "office_id", "brand") == expected


def test_daily_totals_from_text_without_released_counts(spark, tmp_path):
    header = "date\tday_of_week\tbrand"
    history = "".join(
        f"{n}\t{n}\t{brand}\t7\n" for n in (1, 2, 3) for brand in range(1, 11)
    )
    input_files = {
        "history/office_id=1/a.txt": f"{header}\tcnt\n{history}",
        "horizon_a/office_id=1/a.txt": f"{header}\n4\t4\t1\n4\t4\t2\n5\t5\t9\n",
        "volumes/office_id=1/a.txt": "year,month,sale_quantity\n2020,12,500\n",
        "work_calendar.csv": "date_t,is_workday\n",
    }
    write_files(tmp_path / "in", input_files)
    date_args = [
        "--stage",
        "A",
        "--start",
        "2021-02-01",
        "--last-sales-month",
        "2021-02",
    ]
    cli.main(
        ["daily-totals", f"{tmp_path}/in", f"{tmp_path}/out", "--text", *date_args]
    )
    assert read_part_files(tmp_path / "out/results/office_id=1") == "4\t14\n5\t7\n"
