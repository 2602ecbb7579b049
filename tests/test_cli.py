"""Test the CLI commands, mostly on text files with known expected forecasts."""

from datetime import date

import pandas as pd
import pytest

from panelcast import cli
from panelcast.plans.forecast import run_forecast
from panelcast.plans.staged_run import StagedRun
from panelcast.streaming.counts import DailyTotalsStream, DateMapStream
from tests.support import read_csv, build_reports, read_part_files, values, write_files

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def text_inputs(tmp_path_factory):
    """Write synthetic files for an office with 100 registrations of brand 1 daily except Sundays."""
    folder = tmp_path_factory.mktemp("text")
    weekdays = [day.isoweekday() for day in pd.date_range("2013-01-01", "2013-03-31")]
    days = list(enumerate([weekday for weekday in weekdays if weekday < 7], start=1))

    def format_lines(template, selected_days):
        return "".join(template.format(*day) + "\n" for day in selected_days)

    header = "date\tday_of_week\tbrand"
    file_contents = {
        "history": f"{header}\tcnt\n" + format_lines("{0}\t{1}\t1\t100", days[:50]),
        "horizon_a": f"{header}\n" + format_lines("{0}\t{1}\t1", days[49:60]),
        "released": format_lines("{0}\t1\t100", days[49:60]),
        "horizon_b": f"{header}\n" + format_lines("{0}\t{1}\t1", days[60:]),
        "requests": "63\t1\t0\n62\t2\t0\n61\t1\t0\n",
        "volumes": "year,month,sale_quantity\n2013,1,500\n",
    }
    write_files(
        folder,
        {f"{kind}/office_id=7/file.txt": text for kind, text in file_contents.items()},
    )
    calendar_csv = "date_t,is_workday\n2012-12-31,false\n2013-03-04,false\n"
    write_files(folder, {"work_calendar.csv": calendar_csv})
    return str(folder)


def test_forecasts_from_text_files(source, text_inputs, tmp_path):
    cli.main(
        ["forecast", text_inputs, str(tmp_path), "--text", "--strict", "--trees", "1"]
    )
    assert (
        read_part_files(tmp_path / "results/office_id=7")
        == "63\t1\t100\n62\t2\t0\n61\t1\t100\n"
    )
    assert (tmp_path / "finished.json").exists()
    with pytest.raises(FileExistsError):
        run_forecast(source(), str(tmp_path))


def test_infers_start_date_from_text_files(text_inputs, tmp_path):
    date_range_args = ["--first", "2012-12-01", "--last", "2013-01-31"]
    cli.main(["start-date", text_inputs, str(tmp_path), "--text", *date_range_args])
    assert list(read_csv(tmp_path / "start_dates").anchor) == ["2013-01-01"]


def test_trains_and_scores_in_separate_jobs(text_inputs, tmp_path):
    cli.main(["train", text_inputs, f"{tmp_path}/model", "--text"])
    cli.main(
        ["score", text_inputs, str(tmp_path), "--text", "--model", f"{tmp_path}/model"]
    )
    predictions_pdf = read_csv(tmp_path / "predictions")
    expected = 100 * ((predictions_pdf.brand == 1) & (predictions_pdf.date_no > 0))
    assert list(predictions_pdf.cnt_p) == pytest.approx(list(expected), abs=1e-6)


def test_runs_grid_search_with_subsampling_and_explains_best_model(
    spark, text_inputs, tmp_path
):
    grid_args = [
        "--max-depth",
        "3",
        "--trees",
        "1",
        "3",
        "--learning-rate",
        "0.2",
        "--exhaustive",
    ]
    cli.main(["forecast-tuned", text_inputs, str(tmp_path), "--text", *grid_args])
    assert len(read_csv(tmp_path / "standings")) == 2 * 3 * 3
    assert read_part_files(tmp_path / "results/office_id=7").count("\n") == 3
    cli.main(
        [
            "explain",
            text_inputs,
            f"{tmp_path}/why",
            "--text",
            "--model",
            f"{tmp_path}/models",
        ]
    )
    assert read_csv(tmp_path / "why/contributions").top_share.sum() == pytest.approx(1)


def test_aligns_dates_with_custom_costs(text_inputs, tmp_path):
    options = [
        "--first",
        "2012-12-27",
        "--last",
        "2013-01-02",
        "--wrong-weekday-cost",
        "9",
    ]
    cli.main(["align-dates", text_inputs, str(tmp_path), "--text", *options])
    assert read_csv(tmp_path / "summary")[
        ["first_date", "total_cost"]
    ].values.tolist() == [["2013-01-01", 0]]


def test_builds_zero_filled_panel_from_supplied_keys(spark, table, tmp_path):
    keys_df = table(
        [("van", "heavy"), ("moped", "light")], "series_key string, key_group string"
    )
    counts_df = table(
        [("van", date(2020, 1, 1), 3)], "series_key string, date_t date, cnt bigint"
    )
    keys_df.write.parquet(f"{tmp_path}/keys.parquet")
    counts_df.write.parquet(f"{tmp_path}/counts.parquet")
    cli.main(["key-panel", str(tmp_path), f"{tmp_path}/out"])
    panel = values(
        spark.read.parquet(f"{tmp_path}/out/panel"), "series_key", "group_flags", "cnt"
    )
    assert panel == [("moped", [False, True], 0), ("van", [True, False], 3)]


def test_reads_selected_columns_from_csv_files(spark, tmp_path):
    write_files(
        tmp_path / "in", {"a.csv": 'n,note\n1,"two\nlines"\n', "b/c.csv": "x,n\r\n,2.5"}
    )
    cli.main(
        ["read-csv", f"{tmp_path}/in", f"{tmp_path}/out", "--columns", "n", "note"]
    )
    actual = values(spark.read.parquet(f"{tmp_path}/out/table"), "n", "note")
    assert actual == [(1.0, "two\nlines"), (2.5, None)]


def test_prepare_resumes_only_with_same_inputs_and_options(spark, small_dir, tmp_path):
    run = StagedRun(spark, str(tmp_path))
    run.start(small_dir, should_stop=lambda stage: stage == "dates")
    with pytest.raises(FileExistsError):
        cli.main(["prepare", "other/tables", str(tmp_path)])
    with pytest.raises(FileExistsError):
        cli.main(["prepare", small_dir, str(tmp_path), "--repair-weeks"])
    cli.main(["prepare", small_dir, str(tmp_path)])
    assert not run.read("features").isEmpty()


def test_stream_processes_available_data(spark, source, tmp_path):
    registrations_df = source(
        registrations=build_reports((1, 1, 2, 1, 10), (1, 1, 2, 2, 5))
    )("registrations")
    registrations_df.write.parquet(f"{tmp_path}/feeds/registrations")
    cli.main(["stream", f"{tmp_path}/feeds", f"{tmp_path}/out", "--job", "totals"])
    assert values(DailyTotalsStream(spark, f"{tmp_path}/out").table.read(), "cnt") == [
        (15,)
    ]


def test_date_stream_persists_configured_start_date(spark, source, tmp_path):
    registrations_df = source(
        registrations=build_reports((1, 1, 1, 1, 10), (1, 2, 4, 1, 5))
    )("registrations")
    registrations_df.write.parquet(f"{tmp_path}/feeds/registrations")
    command = ["stream", f"{tmp_path}/feeds", f"{tmp_path}/out", "--job", "dates"]
    cli.main([*command, "--start", "2019-03-04"])
    dates = values(DateMapStream(spark, f"{tmp_path}/out").table.read(), "date_t")
    assert dates == [(date(2019, 3, 4),), (date(2019, 3, 7),)]
    with pytest.raises(ValueError, match="another start"):
        cli.main(command)
