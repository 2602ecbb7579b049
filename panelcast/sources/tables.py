"""Input table schemas and readers."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

# A source maps a table name to a DataFrame, e.g. ``spark.table`` or a dictionary's ``get``.
Source = Callable[[str], DataFrame]

SCHEMAS = {
    "registrations": (
        "report_id bigint, office_id bigint, date_no int, day_of_week int, brand int, cnt int, "
        "received_at timestamp_ntz"
    ),
    "horizon_keys": "office_id bigint, stage string, date_no int, day_of_week int, brand int",
    "released_counts": (
        "release_id bigint, office_id bigint, date_no int, brand int, cnt int, "
        "released_at timestamp_ntz"
    ),
    "forecast_requests": "request_id bigint, office_id bigint, date_no int, brand int, cnt int",
    "outside_predictions": (
        "prediction_id bigint, run_name string, office_id bigint, date_no int, brand int, "
        "cnt_p double"
    ),
    "override_rules": (
        "rule_id bigint, office_id bigint, brand int, first_no int, last_no int, cnt int, "
        "reason string"
    ),
    "monthly_volumes": (
        "office_id bigint, sale_year int, sale_month int, sale_quantity double, dealer_count int"
    ),
    "weather_days": (
        "reading_id bigint, office_id bigint, date_text string, temp_high double, "
        "temp_low double, rain_mm double, sky string, bulletin string"
    ),
    "inbox_files": (
        "file_id bigint, office_id bigint, kind string, file_name string, body string, "
        "arrived_at timestamp_ntz"
    ),
    "work_calendar": "date_t date, is_workday boolean",
    "special_days": "date_t date, event_name string",
}

UPLOAD_TIME_COLUMNS = {"registrations": "received_at", "released_counts": "released_at"}


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the named Parquet table under ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, applying its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(get_table_path(folder, name))


def create_parquet_source(spark: SparkSession, folder: str) -> Source:
    """Create a source that reads the Parquet tables in ``folder``."""
    return partial(read_table, spark, folder)


def filter_source_as_of(source: Source, cutoff_date: date) -> Source:
    """Wrap a source to keep only the reports and releases uploaded before ``cutoff_date``."""

    def read(name: str) -> DataFrame:
        df = source(name)
        return (
            df.where(df[UPLOAD_TIME_COLUMNS[name]] < cutoff_date)
            if name in UPLOAD_TIME_COLUMNS
            else df
        )

    return read
