"""Shared fixtures: the Spark session and test data directories."""

import os
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings

from panelcast.session import local_builder, small_table
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import connect_duckdb, source_of

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_dir = str(tmp_path_factory.mktemp("shared"))
    session = (
        local_builder().config("spark.checkpoint.dir", checkpoint_dir).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture(scope="session")
def source(spark):
    """Return a factory that builds a source from rows by table name. Omitted tables are empty."""
    return partial(source_of, spark)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def small_sql(small_dir):
    return connect_duckdb(small_dir)


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Return a directory containing the small tables plus handwritten edge-case rows."""
    output_dir = tmp_path_factory.mktemp("odd")
    for name, rows in EDGE_CASE_ROWS.items():
        base_table = pq.read_table(f"{small_dir}/{name}.parquet")
        records = [dict(zip(base_table.column_names, row, strict=True)) for row in rows]
        edge_cases = pa.Table.from_pylist(records, base_table.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, base_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_sql(odd_dir):
    return connect_duckdb(odd_dir)
