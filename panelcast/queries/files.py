"""Queries that ingest text files, and write and validate result files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.domain import OFFICE
from panelcast.operators import results
from panelcast.operators.ordering import running_totals
from panelcast.operators.scoring import first_predictions
from panelcast.plans import ingest
from panelcast.plans.delivery import deliver
from panelcast.sources.delimited import parse_tab_lines
from panelcast.sources.folders import materialize, new_run_folder
from panelcast.sources.tables import create_parquet_source, read_table

SALES_COLUMNS = ("sale_quantity", "year", "month", "dealers", "remark")


def read_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history and horizon files with their schemas, rejecting files with invalid headers."""
    files = read_table(spark, data_dir, "inbox_files")
    run_dir = new_run_folder(spark, "read_history_files")
    return ingest.load_tab_files(files, ["history", "horizon"], run_dir).select(
        "file_id", "office_id", "kind", "date_no", "day_of_week", "brand", "cnt"
    )


def read_headerless_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the headerless released-count and request files."""
    files = read_table(spark, data_dir, "inbox_files")
    run_dir = new_run_folder(spark, "read_headerless_files")
    return ingest.load_tab_files(files, ["released", "requests"], run_dir).select(
        "file_id", "office_id", "kind", "date_no", "brand", "cnt"
    )


def read_volume_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly sales files, resolving year, month and quantity from each file's header."""
    files = read_table(spark, data_dir, "inbox_files")
    return ingest.load_volume_files(
        files, new_run_folder(spark, "read_volume_files")
    ).select("file_id", "office_id", "sale_year", "sale_month", "sale_quantity")


def read_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load five columns from the sales files by name and infer their types."""
    files = read_table(spark, data_dir, "inbox_files").where(F.col("kind") == "volumes")
    run_dir = new_run_folder(spark, "read_csv_inferred")
    return ingest.load_csv_columns(files, SALES_COLUMNS, run_dir).cells()


def quarantine_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected TSV lines with their file, line number and rejection reason."""
    file_kinds = ["history", "horizon", "released", "requests"]
    lines = ingest.split_files_of_kinds(
        read_table(spark, data_dir, "inbox_files"), file_kinds
    )
    run_dir = new_run_folder(spark, "quarantine_file_lines")
    return ingest.quarantine(parse_tab_lines(lines, file_kinds), run_dir)


def check_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that result files have well-formed lines, exactly the requested keys and no header."""
    source = create_parquet_source(spark, data_dir)
    return results.check_result_files(
        source("inbox_files"), source("forecast_requests")
    ).select(
        "file_id",
        "office_id",
        "good_lines",
        "bad_lines",
        "has_header",
        "missing_keys",
        "extra_keys",
        "conflicting_keys",
        "ok",
    )


def write_forecast_file(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Join requests to external predictions, write result files and add output line numbers."""
    source = create_parquet_source(spark, data_dir)
    predictions = materialize(first_predictions(source("outside_predictions")))
    forecasts = results.answer_requests(source("forecast_requests"), predictions)
    forecasts = deliver(forecasts, new_run_folder(spark, "write_forecast_file"), strict)
    is_written = F.col("cnt").isNotNull()
    flagged_df = forecasts.withColumn("lines", is_written.cast("int"))
    return running_totals(flagged_df, OFFICE, "request_id", ["lines"]).select(
        "request_id",
        *forecasts.drop("request_id").columns,
        F.when(is_written, F.col("lines_before") + 1).alias("line_no"),
    )
