"""Query tests on small synthetic datasets with hand-computed expected values."""

from datetime import date
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.queries import (
    dates,
    exploration,
    features,
    files,
    forecasts,
    history,
    predictions,
    series,
)
from panelcast.sources.tables import SCHEMAS
from tests.support import UPLOADED_AT, get_latest_run_folder, build_reports, values


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that writes input tables to Parquet, runs a query and returns sorted rows."""

    def run_query(query, *columns, **tables):
        for name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            records = [dict(zip(schema.names, row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return values(query(spark, str(tmp_path)), *columns)

    return run_query


def test_mse_uses_first_valid_prediction_and_latest_released_count(run):
    released = build_reports(
        (1, 1, 1, 99),
        (1, 1, 1, 10),
        (1, 1, 1, -1),
        (1, 2, 1, 5),
        (1, 1, 2, 4),
        (1, 1, 3, 0),
    )
    predicted_counts = [
        (1, 1, 1, nan),
        (1, 1, 1, 1e9),
        (1, 1, 1, 13.0),
        (1, 1, 1, 10.0),
        (1, 1, 2, -1.0),
        (1, 9, 1, 7.0),
    ]
    prediction_rows = [(n, "run", *row) for n, row in enumerate(predicted_counts)] + [
        (9, "Run", 2, 1, 1, 1.0)
    ]
    actual = run(
        predictions.prediction_mse,
        released_counts=released,
        outside_predictions=prediction_rows,
    )
    assert actual == [
        ("run", 0, 2, 17.0, 0.5),
        ("run", 1, 1, 9.0, 0.5),
        ("run", 2, 1, 25.0, 1.0),
    ]


def test_normalization_uses_statistics_from_history_only(run):
    reports = build_reports(
        (1, 1, 2, 1, 10),
        (1, 2, 3, 1, 20),
        (1, 3, 4, 1, 30),
        (1, 1, 2, 2, 5),
        (1, 2, 3, 2, 5),
    )
    released = build_reports((1, 4, 1, 50), (1, 4, 3, 1))
    assert run(
        series.normalize_counts, registrations=reports, released_counts=released
    ) == [
        ("history", 1, 1, 1, 10, 0.0, -1.0),
        ("history", 1, 1, 2, 5, None, None),
        ("history", 1, 2, 1, 20, 0.5, 0.0),
        ("history", 1, 2, 2, 5, None, None),
        ("history", 1, 3, 1, 30, 1.0, 1.0),
        ("released", 1, 4, 1, 50, 2.0, 3.0),
        ("released", 1, 4, 3, 1, None, None),
    ]


def test_bins_include_lower_bound_and_equal_counts_share_a_decile(run):
    reports = build_reports(
        *((office, 1, 2, 1, n) for office, n in enumerate([4, 5, 5, 249, 250, 20])),
        (0, 1, 2, 2, 50),
    )
    columns = ["brand", "cnt", "fixed_bin", "decile_bin"]
    assert run(series.discretize_counts, *columns, registrations=reports) == [
        (1, 4, 0, 0),
        (1, 5, 1, 1),
        (1, 5, 1, 1),
        (1, 20, 2, 5),
        (1, 249, 4, 6),
        (1, 250, 5, 8),
        (2, 50, 3, 0),
    ]


def test_weekday_statistics_exclude_rows_after_cutoff(run):
    # The office is open on Tuesdays only, so day 105 is 2014-12-30 and day 106 falls in 2015.
    tuesdays = [(1, day, 2, 1, 0) for day in range(1, 107)]
    counts = {
        (1, 2): 2,
        (2, 2): 4,
        (3, 2): 4,
        (105, 2): 10,
        (106, 2): 900,
        (1, 3): 7,
        (106, 4): 1,
    }
    reports = build_reports(
        *tuesdays, *((1, day, 2, brand, n) for (day, brand), n in counts.items())
    )
    columns = ["brand", "basis_rows", "mean_cnt", "std_cnt", "median_cnt"]
    assert run(features.weekday_statistical_features, *columns, registrations=reports)[
        106:
    ] == [
        *[(2, 4, 5.0, pytest.approx(12**0.5), 4.0)] * 5,
        (3, 1, 7.0, None, 7.0),
        (4, 0, None, None, None),
    ]


WEATHER_READINGS = [
    (1, 1, "2013-01-01", 9.0, 1.0, 2.0, "rain", None),
    (2, 1, " 2013-1-1 ", nan, -inf, 0.0, " ÉCLair ", None),
    (2, 1, " 2013-1-1 ", nan, -inf, 0.0, " ÉCLair ", None),
    (3, 2, "2013-01-04", 5.0, None, None, "  ", None),
    (4, 1, "2013-02-30", 1.0, 1.0, 1.0, "sun", None),
    (5, 1, None, 1.0, 1.0, 1.0, "sun", None),
    (6, 1, "2013/01/04", 1.0, 1.0, 1.0, "sun", None),
]


def test_clean_weather_keeps_entire_latest_reading_and_quarantines_undated_rows(
    spark, run
):
    assert run(features.clean_weather, weather_days=WEATHER_READINGS) == [
        (1, date(2013, 1, 1), None, None, 0.0, "Éclair", 2),
        (2, date(2013, 1, 4), 5.0, None, None, None, 1),
    ]
    undated_df = spark.read.parquet(
        str(get_latest_run_folder(spark, "clean_weather") / "undated")
    )
    assert values(undated_df, "reading_id") == [(4,), (5,), (6,)]


def test_join_weather_keeps_unmatched_days(run):
    reports = build_reports((1, 1, 2, 1, 10), (1, 2, 5, 1, 20))
    assert run(
        features.join_weather, registrations=reports, weather_days=WEATHER_READINGS
    ) == [
        (1, 1, 1, date(2013, 1, 1), 10, True, None, None, 0.0),
        (1, 2, 1, date(2013, 1, 4), 20, False, None, None, None),
    ]


def test_first_values_may_come_from_different_reports(run):
    reports = build_reports(
        (1, 1, None, 77, None),
        (1, 1, 9, 1, None),
        (1, 1, 2, 2, -5),
        (1, 2, None, None, None),
    )
    assert run(
        history.first_values_per_day, registrations=reports[::-1] + reports[:2]
    ) == [
        (1, 1, 9, 77, -5, 3, 2),
        (1, 2, None, None, None, 1, 0),
    ]


def test_smoothed_peak_breaks_ties_by_smallest_count(run):
    counts = [*range(1, 33), 31, 31, 31, 31, 31, 31, 31, 31]
    reports = build_reports(
        *((1, day, 2, 1, n) for day, n in enumerate(counts)),
        (2, 1, 2, 1, 5),
        (2, 2, 2, 1, 5),
    )
    assert run(exploration.frequency_markers, registrations=reports) == [
        (1, 32, 1.25, pytest.approx(38 / 40 / 30), 31),
        (2, 1, 2.0, None, None),
    ]


def test_weekday_stats_group_counts_by_reported_weekday(run):
    reports = build_reports(
        (1, 1, 2, 1, 10),
        (1, 1, 2, 2, 20),
        (1, 1, 3, 3, 1),
        (1, 2, 2, 1, 6),
        (1, 3, 8, 1, 9),
    )
    assert run(exploration.weekday_stats, registrations=reports) == [
        (1, 2, 3, 6, 20, 12.0, 2, 6, 30, 18.0),
        (1, 3, 1, 1, 1, 1.0, 1, 1, 1, 1.0),
    ]


def test_preview_sections_may_overlap_and_be_truncated(run):
    reports = build_reports(
        *((n // 200, n % 200 // 10, 2, n % 10 + 1, n) for n in reversed(range(382)))
    )
    positions = {"head": range(5), "slice": range(380, 382), "tail": range(377, 382)}
    actual = run(
        exploration.preview_rows, "section", "position", "cnt", registrations=reports
    )
    assert actual == [
        (section, n, n) for section in positions for n in positions[section]
    ]


def test_stacking_skips_first_labelled_row_and_keeps_duplicate_keys_across_sources(run):
    keys = [
        (1, "A", 1, 2, 1),
        (1, "A", 2, 3, 1),
        (1, "A", 2, 3, 2),
        (1, "B", 2, 4, 2),
        (1, "B", 3, 0, 1),
    ]
    assert run(
        history.stack_history_and_horizon,
        registrations=build_reports((1, 2, 3, 2, 10)),
        horizon_keys=keys * 2,
        released_counts=build_reports((1, 2, 1, 20), (1, 2, 2, 30)),
    ) == [
        ("history", 1, 2, 2, 3, 10),
        ("horizon", 1, 2, 2, 4, None),
        ("released", 1, 2, 2, 3, 30),
    ]


def test_check_result_files_counts_all_validation_errors(run):
    bodies = [
        "\ufeff1\t1\t5\r\n\n1\t2\t0\n1\t1\t5",
        "date\tbrand\tcnt\n1\t1\t5\n1\t1\t6\n1\t2\t-1\n9\t9\t9\n1\t2\t 3\n",
        None,
    ]
    inbox = [
        (n, 1, "result", "result.txt", body, UPLOADED_AT)
        for n, body in enumerate(bodies)
    ]
    requests = [(1, 1, 1, 1, None), (2, 1, 1, 2, 0), (3, 1, 1, 2, 0), (4, 2, 9, 9, 0)]
    assert run(
        files.check_result_files, inbox_files=inbox, forecast_requests=requests
    ) == [
        (0, 1, 3, 0, False, 0, 0, 0, True),
        (1, 1, 3, 3, True, 1, 1, 1, False),
        (2, 1, 0, 0, False, 2, 0, 0, False),
    ]


def test_timeline_audit_counts_all_anomalies(run):
    # The days fall on Tuesday 1, Wednesday 2, Wednesday 9 and Thursday 10 January 2013.
    reports = build_reports(
        (1, 1, 2, 1, 1),
        (1, 2, 3, 1, 1),
        (1, 2, 5, 2, 1),
        (1, 5, 3, 1, 1),
        (1, 6, 4, 1, 1),
    )
    calendar = [
        (date(2013, 1, 2), False),
        (date(2013, 1, 3), False),
        (date(2013, 1, 5), True),
    ]
    assert run(dates.timeline_audit, registrations=reports, work_calendar=calendar) == [
        (1, 4, date(2013, 1, 10), True, 1, 2, 1, 1, 4)
    ]


# Tuesday 1, Friday 4 and, a full week later, Friday 11 January 2013.
THREE_DAY_REPORTS = build_reports(
    (1, 1, 2, 1, 10), (1, 1, 3, 2, 4), (1, 5, 5, 2, 7), (1, 6, 5, 1, 0)
)


def test_day_series_steps_seven_days_on_repeated_weekday_and_ignores_day_number_gaps(
    run,
):
    assert run(dates.write_day_series, registrations=THREE_DAY_REPORTS) == [
        (1, 1, 0, 2, 14, 0),
        (1, 5, 1, 5, 7, 3),
        (1, 6, 2, 5, 0, 7),
    ]


def test_attach_dates_preserves_reported_weekday(run):
    assert run(dates.attach_dates, registrations=THREE_DAY_REPORTS) == [
        (1, 1, 1, 2, 10, date(2013, 1, 1), "2013/01/01"),
        (1, 1, 2, 3, 4, date(2013, 1, 1), "2013/01/01"),
        (1, 5, 2, 5, 7, date(2013, 1, 4), "2013/01/04"),
        (1, 6, 1, 5, 0, date(2013, 1, 11), "2013/01/11"),
    ]


def build_weekly_reports(*counts):
    """Build one report per week for brand 1, starting on 2013-01-01."""
    return build_reports(
        *((1, date_no, 2, 1, cnt) for date_no, cnt in enumerate(counts, start=1))
    )


def test_join_monthly_volumes_keeps_unmatched_months_and_adds_latest_prior_sales(run):
    sales = [(1, 2012, 11, 50.0, 1), (1, 2013, 1, nan, 1), *[(1, 2013, 2, 70.0, 1)] * 2]
    reports = build_weekly_reports(*range(1, 11))
    assert run(
        features.join_monthly_volumes, registrations=reports, monthly_volumes=sales
    ) == [
        (1, 2013, 1, 15, None, 50.0, 2),
        (1, 2013, 2, 30, 70.0, 50.0, 3),
        (1, 2013, 3, 10, None, 70.0, 1),
    ]


def test_trailing_features_include_closed_days_and_exclude_current_day(run):
    columns = ["brand", "date_t", "cnt", "lag_7", "lag_364", "mean_30"]
    rows = run(
        features.trailing_features,
        *columns,
        registrations=build_weekly_reports(30, 60, 0, 0, 90, 15),
    )
    first_brand = {day: rest for brand, day, *rest in rows if brand == 1}
    assert len(rows) == 360
    assert first_brand[date(2013, 1, 7)] == [0, None, None, None]
    assert first_brand[date(2013, 1, 8)] == [60, 30, None, None]
    assert first_brand[date(2013, 1, 30)] == [0, 0, None, None]
    assert first_brand[date(2013, 1, 31)] == [0, 0, None, 6.0]
    assert first_brand[date(2013, 2, 5)] == [15, 90, None, 5.0]


def test_registration_quality_classifies_reports_by_first_matching_rule(run):
    reports = build_reports(
        (1, 1, 2, 1, 5),
        (1, 1, 2, 1, 6),
        (1, 1, 2, 1, -1),
        (1, 1, 8, 11, -1),
        (1, 1, 2, None, None),
    )
    assert run(
        history.registration_quality,
        registrations=[*reports, reports[1], reports[3], reports[3]],
    ) == [
        (1, "bad_brand", 1, 0.125),
        (1, "bad_count", 1, 0.125),
        (1, "bad_weekday", 1, 0.125),
        (1, "kept", 1, 0.125),
        (1, "repeat", 3, 0.375),
        (1, "replaced", 1, 0.125),
    ]


def test_flag_outliers_allows_boundary_values_and_groups_weekends_separately(run):
    reports = build_weekly_reports(4, 10, 12, 14, 21) + build_reports(
        (1, 9, 6, 1, 500), first_id=9
    )
    assert run(series.flag_outliers, registrations=reports) == [
        (1, 5, 1, 21, 4.0, 20.0, 20.0)
    ]


def test_dataset_sizes_count_raw_rows(run):
    reports = build_reports((1, 1, 2, 1, 5), (1, 1, 0, 2, -1), (2, 1, 2, 1, 5))
    keys = [(1, "A", 2, 3, 1), (1, "B", 3, 4, 1), (1, "a", 4, 5, 1), (1, None, 5, 6, 1)]
    assert run(exploration.dataset_sizes, registrations=reports, horizon_keys=keys) == [
        (1, "history", 2, 1, 0.5, 0.6),
        (1, "horizon_a", 1, 1, 0.25, 0.2),
        (1, "horizon_b", 1, 1, 0.25, 0.2),
        (2, "history", 1, 1, 1.0, 0.6),
    ]


def test_festival_window_includes_totals_from_preceding_fourteen_days(run):
    events = [(date(2013, 1, 17), name) for name in (" Fair ", "fair", "", None)]
    actual = run(
        exploration.festival_window_profile,
        registrations=THREE_DAY_REPORTS,
        special_days=events,
    )
    assert actual == [
        ("fair", offset, 1, 7.0 * (offset == -13)) for offset in range(-14, -5)
    ]


def test_weekly_pattern_has_perfect_autocorrelation_at_lag_seven(run):
    rows = run(
        exploration.daily_autocorrelation, registrations=build_weekly_reports(5, 5, 5)
    )
    by_lag = {
        lag: (pair_count, correlation) for _, lag, pair_count, correlation in rows
    }
    assert list(by_lag) == [*range(1, 15), 28, 364, 365]
    assert by_lag[1] == (14, pytest.approx(-1 / 6)) and by_lag[7] == (
        8,
        pytest.approx(1),
    )
    assert by_lag[14] == (1, None) and by_lag[28] == (0, None)


def test_weather_effect_treats_10mm_as_heavy_and_excludes_days_with_invalid_latest_reading(
    run,
):
    rain = [(1, 0.0), (8, 9.9), (15, 10.0), (22, 25.0), (29, 0.0), (29, nan)]
    readings = [
        (n, 1, f"2013-1-{day}", 9.0, 1.0, mm, None, None)
        for n, (day, mm) in enumerate(rain)
    ]
    reports = build_weekly_reports(50, 40, 30, 10, 99)
    assert run(
        exploration.weather_effect, registrations=reports, weather_days=readings
    ) == [
        (1, "dry", 1, 50.0),
        (1, "heavy", 2, 20.0),
        (1, "light", 1, 40.0),
    ]


def test_predictions_are_converted_to_integer_counts_before_summing(run):
    predicted_counts = [
        (1, 1, 1, 5.9),
        (1, 1, 2, -0.9),
        (1, 1, 77, -1.0),
        (1, 2, 1, 3.0),
    ]
    prediction_rows = [(n, "run", *row) for n, row in enumerate(predicted_counts)]
    released = build_reports((1, 1, 1, 9), (1, 1, 3, 11))
    actual = run(
        predictions.prediction_daily_totals,
        outside_predictions=prediction_rows,
        released_counts=released,
    )
    assert actual == [("run", 1, 1, 3, 17, 20, 9.0), ("run", 1, 2, 1, 3, None, None)]


def test_request_without_prediction_gets_no_line_in_forecast_file(run):
    prediction_rows = [
        (1, "a", 1, 1, 1, nan),
        (2, "b", 1, 1, 1, 5.9),
        (3, "a", 1, 2, 1, -1.0),
    ]
    requests = [
        (10, 1, 2, 1, 0),
        (11, 1, 9, 1, 0),
        (12, 1, 1, 1, 99),
        (13, 1, 2, 1, None),
    ]
    tables = {"outside_predictions": prediction_rows, "forecast_requests": requests}
    assert run(files.write_forecast_file, "request_id", "cnt", "line_no", **tables) == [
        (10, 12, 1),
        (11, None, None),
        (12, 5, 2),
        (13, 12, 3),
    ]


def test_released_counts_are_reconciled_with_horizon_and_history(run):
    tables = {
        "registrations": build_reports((1, 1, 2, 1, 5), (1, 1, 2, 2, 6)),
        "horizon_keys": [(1, "A", 1, 2, brand) for brand in (1, 1, 2, 3, 4, 11)],
        "released_counts": build_reports(
            (1, 1, 1, 5), (1, 1, 2, 7), (1, 1, 3, 0), (1, 9, 1, 1)
        ),
    }
    assert run(history.label_coverage, **tables) == [(1, 3, 2, 1, 2, 1)]


# Tuesday 1, Friday 4, Saturday 5 and Tuesday 8 January 2013. The 2nd is a holiday and the 5th a workday.
FIRST_WEEK_REPORTS = build_reports(
    (1, 1, 2, 1, 10),
    (1, 1, 2, 2, 20),
    (1, 1, 2, 10, 10),
    (1, 2, 5, 1, 20),
    (1, 3, 6, 1, 6),
) + build_reports((1, 4, 2, 4, 0), first_id=9)
FIRST_WEEK_CALENDAR = [(date(2013, 1, 2), False), (date(2013, 1, 5), True)]


def test_closures_count_only_working_days(run):
    assert run(
        dates.closure_spells,
        registrations=FIRST_WEEK_REPORTS,
        work_calendar=FIRST_WEEK_CALENDAR,
    ) == [
        (1, date(2013, 1, 2), date(2013, 1, 3), 2, 1),
        (1, date(2013, 1, 6), date(2013, 1, 7), 2, 1),
    ]


def test_day_type_effect_counts_closed_days_as_zero(run):
    actual = run(
        exploration.day_kind_effect,
        registrations=FIRST_WEEK_REPORTS,
        work_calendar=FIRST_WEEK_CALENDAR,
    )
    assert actual == [
        (1, "holiday", 1, 0, 0),
        (1, "weekend", 1, 0, 0),
        (1, "workday", 5, 12, 1),
        (1, "worked_weekend", 1, 6, 0.5),
    ]


def test_stream_graph_series_sorts_brands_numerically(run):
    assert run(exploration.opening_series, registrations=FIRST_WEEK_REPORTS)[1:4] == [
        (1, 1, "2013/01/01", 20, "2"),
        (1, 2, "2013/01/01", 10, "10"),
        (1, 3, "2013/01/04", 20, "1"),
    ]


def test_group_shares_are_null_when_daily_total_is_zero(run):
    assert run(exploration.brand_group_totals, registrations=FIRST_WEEK_REPORTS) == [
        (1, 1, "b12367", 2, 30, 0.75),
        (1, 1, "b410", 1, 10, 0.25),
        (1, 2, "b12367", 1, 20, 1),
        (1, 3, "b12367", 1, 6, 1),
        (1, 4, "b410", 1, 0, None),
    ]


def test_brand_correlation_uses_all_days_and_fills_missing_counts_with_zero(run):
    by_brand_pair = {
        r[1:3]: r[3:]
        for r in run(exploration.brand_correlation, registrations=FIRST_WEEK_REPORTS)
    }
    assert len(by_brand_pair) == 45 and by_brand_pair[1, 4] == (4, 0, None)
    assert by_brand_pair[2, 10] == (4, 1, pytest.approx(1))
    assert by_brand_pair[1, 2] == (4, 1, pytest.approx(20 / (212 * 300) ** 0.5))


def test_weekday_mean_forecast_falls_back_to_series_mean_then_brand_mean(run):
    keys = [
        (1, "B", 5, 5, 1),
        (1, "B", 6, None, 1),
        (2, "B", 1, 2, 2),
        (2, "B", 1, 2, 3),
    ]
    tables = {"registrations": FIRST_WEEK_REPORTS, "horizon_keys": keys * 2}
    actual = run(predictions.weekday_mean_forecast, "basis", "cnt", **tables)
    assert actual == [("brand", 20), ("none", None), ("series", 12), ("weekday", 20)]


def test_residuals_are_grouped_by_day_type(run):
    predicted_counts = [(1, 13.0), (2, 19.0), (3, 4.0), (9, 1.0)]
    assert run(
        predictions.residual_patterns,
        registrations=FIRST_WEEK_REPORTS,
        work_calendar=FIRST_WEEK_CALENDAR,
        horizon_keys=[],
        released_counts=build_reports(
            (1, 1, 1, 10), (1, 2, 1, 20), (1, 3, 1, 6), (1, 9, 1, 1)
        ),
        outside_predictions=[
            (day, "run", 1, day, 1, cnt) for day, cnt in predicted_counts
        ],
    ) == [
        ("run", 1, "workday", 2, 15, 16, 5, 1),
        ("run", 1, "worked_weekend", 1, 6, 4, 4, 0),
    ]


def test_level_shift_requires_thirty_observations_on_each_side_of_change_point(run):
    change_points = {1: 36, 2: 11}
    rows = [
        (1, n, 1, brand, 4 if n < change_points[brand] else 10)
        for brand in change_points
        for n in range(1, 71)
    ]
    assert run(
        series.detect_level_shift,
        registrations=build_reports(*rows, (1, 71, 6, 1, 999)),
    ) == [
        (1, 1, 36, 4, 10, 2.5),
        (1, 2, 31, 8, 10, 1.25),
    ]


def test_profile_columns_treats_nan_but_not_infinity_as_missing(run):
    volumes = [(1, 2013, 1, quantity, None) for quantity in (1.0, 1.0, nan, inf, None)]
    empty_tables = dict.fromkeys(
        ["registrations", "horizon_keys", "released_counts"], []
    )
    actual = run(
        exploration.profile_columns,
        monthly_volumes=volumes,
        forecast_requests=[],
        **empty_tables,
    )
    assert len(actual) == 28
    assert ("monthly_volumes", "sale_quantity", 4, "double", 5, 3) in actual
    assert ("registrations", "received_at", 7, "timestamp", 0, 0) in actual


@pytest.mark.parametrize(
    "query",
    [
        series.adjust_unknown_level_shifts,
        forecasts.forecast_with_aligned_dates,
        forecasts.forecast_reconciled,
        forecasts.explain_forecasts,
        forecasts.forecast_by_best_method,
    ],
)
def test_empty_input_returns_no_rows(run, query):
    assert run(query, **dict.fromkeys(SCHEMAS, [])) == []
