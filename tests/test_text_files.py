"""Tests for reading delimited files and writing stage and result files."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from panelcast.plans.ingest import load_tab_files
from panelcast.queries import files
from panelcast.sources.delimited import DelimitedSource
from panelcast.sources.exports import read_stage, write_results, write_stage
from panelcast.sources.lines import BYTE_ORDER_MARK, read_text_files
from tests.support import (
    get_latest_run_folder,
    read_csv,
    read_part_files,
    values,
    with_settings,
    write_files,
)

ANSWERS_SCHEMA = (
    "request_id bigint, office_id bigint, date_no int, brand int, cnt bigint"
)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [""] * 700 + [
        f"line {number}" if number % 7 else "" for number in range(1, 900)
    ]
    write_files(
        tmp_path,
        {"office_id=4/a.txt": "\r\n".join(lines), "office_id=4/b.txt": "last\n"},
    )
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_text_files(spark, str(tmp_path))
    expected = [
        (n, n, line, 701, "line 1") for n, line in enumerate(lines, start=1) if line
    ]
    assert values(
        lines_df, "sequence_no", "line_no", "line", "header_no", "header"
    ) == [
        *expected,
        (len(lines) + 1, 1, "last", 1, "last"),
    ]


def test_delimited_source_loads_valid_lines_and_quarantines_invalid_lines(
    spark, tmp_path
):
    # Synthetic files with intentionally malformed lines.
    header = "date\tday_of_week\tbrand\tcnt"
    write_files(
        tmp_path,
        {
            "history/office_id=1/1.txt": f"{BYTE_ORDER_MARK}{header}\r\n1\t2\t1\t10\r\n1\t2\t2\n",
            "history/office_id=1/2.txt": f"{header}\n1\t2\t1\t1.5\n1\t2\t1\t11",
            "history/office_id=2/1.txt": "brand\tcnt\tdate\tday_of_week\n1\t2\t1\t10\n",
            "volumes/office_id=1/a.csv": 'month,note,year,sale_quantity\n1,"a,b",2013,5.5\n2\n',
            "volumes/office_id=1/b.csv": "sale_quantity,year,month\n7,2013,3\n",
        },
    )
    source = DelimitedSource(spark, str(tmp_path), str(tmp_path / "bad"))

    assert values(source("registrations"), "report_id", "cnt") == [(2, 10), (6, 11)]
    assert values(source("monthly_volumes")) == [(1, 2013, 1, 5.5), (1, 2013, 3, 7.0)]
    quarantine_df = spark.read.parquet(str(tmp_path / "bad/history"))
    assert values(quarantine_df, "office_id", "line_no", "reason") == [
        (1, 2, "not_integer"),
        (1, 3, "field_count"),
        (2, 1, "header"),
        (2, 2, "header"),
    ]


def test_empty_input_loads_no_rows(spark, source, tmp_path):
    assert load_tab_files(source()("inbox_files"), ["history"], str(tmp_path)).isEmpty()
    (tmp_path / "released").mkdir()
    assert DelimitedSource(spark, str(tmp_path), f"{tmp_path}/bad")(
        "released_counts"
    ).isEmpty()


def test_invalid_sales_lines_are_quarantined_for_every_failure_reason(spark, odd_dir):
    files.read_volume_files(spark, odd_dir)
    folders = (get_latest_run_folder(spark, "read_volume_files") / "quarantine").glob(
        "reason=*"
    )
    reasons = sorted(folder.name.removeprefix("reason=") for folder in folders)
    assert reasons == ["field_count", "header", "not_a_number", "quoting"]


def test_stage_round_trips_and_rejects_mismatched_column_names(spark, table, tmp_path):
    rows = [(2**62, date(2013, 1, 1), 0.1 + 0.2, True), (-1, None, None, False)]
    stage_df = table(rows, "a bigint, b date, c double, d boolean")
    path = str(tmp_path / "stage")
    write_stage(stage_df, path)
    assert values(read_stage(spark, path, stage_df.schema)) == values(stage_df)
    with pytest.raises(Py4JJavaError, match="header"):
        read_stage(spark, path, "x bigint, b date, c double, d boolean").collect()


def test_large_office_is_written_by_multiple_tasks_in_sort_order(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "IF(id < 10, 2, 1) AS office_id", "-id AS place", "id"
    )
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_results(df, str(tmp_path / "out"), ["id"], "place")
    folder = tmp_path / "out/office_id=1"
    assert len(list(folder.glob("part-*"))) > 1
    assert read_part_files(folder).split() == [
        str(number) for number in range(2999, 9, -1)
    ]
