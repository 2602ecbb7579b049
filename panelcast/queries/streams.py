"""Backfills of the streaming jobs.

Each backfill replays whole tables as a stream in several batches, stopping and resuming the job
between batches, and returns the job's final stored output.
"""

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.forecast import train_and_save
from panelcast.plans.preparation import filter_due_days, prepare_spine
from panelcast.sources.folders import new_run_folder
from panelcast.sources.tables import create_parquet_source, read_table
from panelcast.streaming.counts import (
    DailyTotalsStream,
    DateMapStream,
    LabelledHistoryStream,
    PredictionErrorsStream,
)
from panelcast.streaming.feeds import StreamingJob, replay
from panelcast.streaming.files import FileIngestStream
from panelcast.streaming.requests import ForecastRequestStream


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each history file once on arrival and return the ingestion ledger."""
    stream = FileIngestStream(spark, new_run_folder(spark, "stream_file_ingest"))
    _backfill(spark, data_dir, stream, "inbox_files")
    return stream.ledger.read()


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily totals as reports arrive."""
    stream = DailyTotalsStream(spark, new_run_folder(spark, "stream_daily_totals"))
    _backfill(spark, data_dir, stream, "registrations")
    return stream.table.read()


def stream_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each office's date map as records with masked dates arrive."""
    stream = DateMapStream(spark, new_run_folder(spark, "stream_date_recovery"))
    _backfill(spark, data_dir, stream, "registrations")
    return stream.table.read()


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the streams of horizon keys and released counts to build labelled history."""
    stream = LabelledHistoryStream(spark, new_run_folder(spark, "stream_label_join"))
    _backfill(spark, data_dir, stream, "horizon_keys", "released_counts")
    return stream.table.read()


def stream_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track prediction error per run and office as actual counts are released and revised."""
    predictions = read_table(spark, data_dir, "outside_predictions")
    stream = PredictionErrorsStream(
        spark, new_run_folder(spark, "stream_prediction_error"), predictions
    )
    _backfill(spark, data_dir, stream, "released_counts")
    return stream.table.read()


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then use it to serve a stream of forecast requests."""
    folder = new_run_folder(spark, "stream_answer_requests")
    spine = prepare_spine(create_parquet_source(spark, data_dir))
    train_and_save(spine, f"{folder}/model")
    stream = ForecastRequestStream(
        spark, folder, f"{folder}/model", filter_due_days(spine)
    )
    _backfill(spark, data_dir, stream, "forecast_requests")
    return stream.table.read()


def _backfill(
    spark: SparkSession, data_dir: str, stream: StreamingJob, *tables: str
) -> None:
    source_tables = {name: read_table(spark, data_dir, name) for name in tables}
    replay(source_tables, f"{stream.folder}/feeds", stream)
