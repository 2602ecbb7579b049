"""Tests for reading named columns from CSV files, using synthetic and often malformed input."""

import csv
import io
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from panelcast.sources.csv_columns import read_csv_columns, scan_csv_columns
from tests.support import values, with_settings, write_files


@pytest.fixture(scope="module")
def read(table):
    def read_bodies(bodies, *args):
        return read_csv_columns(
            table(enumerate(bodies), "file_id bigint, body string"), *args
        )

    return read_bodies


@pytest.fixture
def scan(spark, tmp_path):
    """Return a helper that writes numbered CSV files and scans them with a given split size."""

    def scan_bodies(bodies, names, split_bytes):
        write_files(
            tmp_path, {str(file_id): body for file_id, body in enumerate(bodies)}
        )
        settings = {"maxPartitionBytes": str(split_bytes), "openCostInBytes": "0"}
        with with_settings(
            spark, {f"spark.sql.files.{k}": v for k, v in settings.items()}
        ):
            columns = scan_csv_columns(spark, str(tmp_path), names)
        file_id = F.substring_index("file_id", "/", -1).cast("bigint")
        return replace(columns, records=columns.records.withColumn("file_id", file_id))

    return scan_bodies


def test_round_trips_stdlib_csv_writer_output(read):
    rng = random.Random(0)
    names = ["a", "b,\n", 'c."', "d"]
    bodies = []
    expected = []
    for file_id in range(60):
        header, buffer = (
            rng.sample([*names, "x", "y"], rng.randint(2, 6)),
            io.StringIO(),
        )
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.DictWriter(buffer, header, quoting=quoting)
        writer.writeheader()
        for record_no in range(1, rng.randint(1, 8)):
            row = {
                name: "".join(rng.choices('é ,"\r\n', k=rng.randint(0, 5)))
                for name in header
            }
            writer.writerow(row)
            expected.append(
                (file_id, record_no, *(row.get(name) or None for name in names))
            )
        bodies.append(buffer.getvalue())
    columns = read(bodies, names)
    assert values(columns.table().toDF(*"012345")) == expected
    assert columns.table().columns[2:] == names and columns.rejections().isEmpty()


def test_infers_column_types_across_all_files(read):
    columns = {
        "whole": ("-007", "9" * 18, "bigint"),
        "mixed": ("1", "2.50", "double"),
        "gaps": ("n/a", '"3"', "bigint"),
        "huge": ("1", "9" * 19, "string"),
        "padded": ("1", " 2", "string"),
        "pointed": ("1.5", "2.", "string"),
        "wide": ("1", "２", "string"),
        "broken": ("1", '"2\n"', "string"),
        "blank": ("", '""', "string"),
    }
    first_row, second_row, types = zip(*columns.values())
    bodies = [
        f"{','.join(columns)}\n{','.join(row)}\nrejected"
        for row in (first_row, second_row)
    ]
    parsed = read(bodies, [*columns, "absent"])
    assert parsed.table().dtypes[2:] == [*zip(columns, types), ("absent", "string")]
    assert values(parsed.table(), "whole", "mixed", "gaps") == [
        (-7, 1, None),
        (10**18 - 1, 2.5, 3),
    ]
    assert values(
        parsed.cells().where("file_id = 1 AND column_name < 'n'").drop("file_id")
    )[2:] == [
        (1, "broken", "string", None, None, "2\n"),
        (1, "gaps", "bigint", 3, None, None),
        (1, "huge", "string", None, None, "9" * 19),
        (1, "mixed", "double", None, 2.5, None),
    ]


def test_rejects_malformed_records_and_files(read):
    bodies = [
        '\N{BYTE ORDER MARK}\r\n\nn,t\r\n1,a"b\n2,"c"d\n3\n\n4,"e\r\n\nf"\r\nn,t,u\n5,g\r\r\n',
        'n,t\n6,h\n7,"open\n8,""\n',
        'n,"t"x\n9,i',
        "n,T,n\n10,j,11",
        "n,t\n",
        "",
        None,
    ]
    columns = read(bodies, ["n", "t"])
    assert values(columns.table()) == [
        (0, 1, 4, "e\r\n\nf"),
        (0, 2, 5, "g\r"),
        (1, 1, 6, "h"),
        (3, 1, None, None),
    ]
    assert values(columns.rejections()) == [
        (0, 2, "quoting", '1,a"b'),
        (0, 3, "quoting", '2,"c"d'),
        (0, 4, "field_count", "3"),
        (0, 6, "field_count", "n,t,u"),
        (1, 3, "quoting", '7,"open\n8,""\n'),
        (2, 1, "header", 'n,"t"x'),
        (2, 2, "header", "9,i"),
    ]


def test_reads_long_files_and_long_fields(read):
    long_field = 'a "b",\n' * 50_000
    body = 'n,t\n0,"{}"\n'.format(long_field.replace('"', '""')) + "1,x\n" * 50_000
    parsed_df = read([body], ["t"]).table()
    assert values(parsed_df.where("record_no IN (1, 50001)"), "t") == [
        (long_field,),
        ("x",),
    ]


def test_null_values_are_configurable_and_column_names_must_be_unique(read):
    assert values(read(["n\n-\nn/a"], ["n"], ["-"]).table(), "n") == [(None,), ("n/a",)]
    assert read([], ["n"]).cells().isEmpty()
    with pytest.raises(ValueError, match="once"):
        read([], ["n", "n"])


def test_scan_with_small_splits_matches_whole_file_read(read, scan):
    rng = random.Random(1)
    fragments = [
        "1,2\n",
        'é,"3"\r\n',
        '4,"a\n\nb"\n',
        '",\n""",5\n',
        '"',
        ',"',
        '",',
        "\n",
        "\r",
        "x",
    ]
    headers = [
        "n,t\n",
        '\N{BYTE ORDER MARK}\r\n"t",n\r\n',
        'n,"x\ny"\n',
        'n,"t"x\n',
        "",
    ]
    bodies = [header + "".join(rng.choices(fragments, k=60)) for header in headers * 4]
    unsplit = read(bodies, ["n", "t"])
    split = scan(bodies, ["n", "t"], 45)

    valid_rows = values(unsplit.table())
    assert (
        len(valid_rows) > 100
        and values(split.table()) == valid_rows
        and split.types == unsplit.types
    )
    split_rejections = {(row[0], row[1]): row[2:] for row in values(split.rejections())}
    for file_id, position, reason, text in values(unsplit.rejections()):
        first_line = text.split("\n")[0].removesuffix("\r")
        assert split_rejections[file_id, position] in [
            (reason, text),
            (reason, first_line),
        ]


def test_quoted_field_spans_splits_and_unclosed_field_is_rejected_per_line(scan):
    long_field = "7,looks like a record\r\n" * 2000
    columns = scan(
        [f'n,t\n1,"{long_field}"\n2,b\n3,"open\n4,c\n\n5,d', "", "\n"], ["n", "t"], 4000
    )
    assert values(columns.table()) == [(0, 1, 1, long_field), (0, 2, 2, "b")]
    assert values(columns.rejections(), "place", "reason", "text") == [
        (4, "quoting", '3,"open'),
        (5, "quoting", "4,c"),
        (6, "quoting", "5,d"),
    ]


def test_empty_directory_returns_no_records(scan):
    assert scan([], ["n"], 100).table().isEmpty()
