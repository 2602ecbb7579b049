"""Helpers for building inputs and comparing results."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from panelcast.session import small_table
from panelcast.sources.folders import shared_folder
from panelcast.sources.tables import SCHEMAS

UPLOADED_AT = datetime(2018, 4, 10)


def build_reports(*rows, first_id=1):
    """Build registration rows with sequential IDs from (office, day number, weekday, brand, count)."""
    return [(first_id + i, *row, UPLOADED_AT) for i, row in enumerate(rows)]


def source_of(spark, **tables):
    return lambda name: small_table(spark, tables.get(name, []), SCHEMAS[name])


def values(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(folder):
    """Return a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


@contextmanager
def with_settings(spark, settings):
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def write_files(folder, file_contents):
    for name, text in file_contents.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def get_latest_run_folder(spark, job_name):
    """Return a query's most recently modified output folder."""
    return max(
        Path(shared_folder(spark), job_name).iterdir(),
        key=lambda path: path.stat().st_mtime,
    )


def read_part_files(folder):
    """Concatenate the contents of a folder's part files in filename order."""
    return "".join(path.read_text() for path in sorted(Path(folder).glob("part-*")))


def read_csv(folder):
    parts = [pd.read_csv(path) for path in sorted(Path(folder).glob("part-*"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def assert_matches_sql(df, connection, sql):
    """Assert that ``df`` matches the SQL result's columns, types and rows, within float tolerance."""
    actual, expected = df.toArrow(), connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
