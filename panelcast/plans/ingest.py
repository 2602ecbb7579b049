"""Ingestion jobs that load input files and quarantine rejected records for the sender to fix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources import delimited
from panelcast.sources.csv_columns import CsvColumns, read_csv_columns, scan_csv_columns
from panelcast.sources.folders import save_table
from panelcast.sources.lines import (
    write_landing_lines,
    read_landing_lines,
    split_bodies,
)

QUARANTINE_COLUMNS = ["file_id", "line_no", "office_id", "reason", "line"]


def load_tab_files(files: DataFrame, kinds: Sequence[str], folder: str) -> DataFrame:
    """Stage TSV files of the given kinds in ``landing``, parse them and return the valid rows."""
    landing_folder = f"{folder}/landing"
    write_landing_lines(split_files_of_kinds(files, kinds), landing_folder)
    has_headers = any(delimited.LAYOUTS[kind].header for kind in kinds)
    lines = read_landing_lines(files.sparkSession, landing_folder, has_headers)
    parsed_df = delimited.parse_tab_lines(lines, kinds)
    quarantine(parsed_df, folder)
    return delimited.filter_accepted(parsed_df)


def load_volume_files(files: DataFrame, folder: str) -> DataFrame:
    """Parse the sales CSV files, quarantine rejected lines and return the valid rows."""
    parsed_df = delimited.parse_volume_lines(split_files_of_kinds(files, ["volumes"]))
    quarantine(parsed_df, folder)
    return delimited.filter_accepted(parsed_df)


def load_csv_columns(
    files: DataFrame, column_names: Sequence[str], folder: str
) -> CsvColumns:
    """Load the given columns from CSV files and write invalid records to ``quarantine``."""
    return _quarantine_records(read_csv_columns(files, column_names), folder)


def load_csv_folder(
    spark: SparkSession, input_folder: str, column_names: Sequence[str], folder: str
) -> CsvColumns:
    """Like ``load_csv_columns``, but for files of any size under ``input_folder``."""
    return _quarantine_records(
        scan_csv_columns(spark, input_folder, column_names), folder
    )


def quarantine(parsed_df: DataFrame, folder: str) -> DataFrame:
    """Write rejected lines to ``quarantine``, partitioned by reason, and return them.

    If a whole file is rejected, all of its lines are included with the reason ``header``.
    """
    rejected_df = delimited.filter_rejected(parsed_df).select(QUARANTINE_COLUMNS)
    return save_table(rejected_df, f"{folder}/quarantine", partition_by="reason")


def split_files_of_kinds(files: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Filter files by kind and split their contents into lines."""
    return split_bodies(files.where(F.col("kind").isin(*kinds)))


def _quarantine_records(csv_columns: CsvColumns, folder: str) -> CsvColumns:
    csv_columns.rejections().write.parquet(f"{folder}/quarantine")
    return csv_columns
