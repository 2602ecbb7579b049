"""Streaming ingestion of history files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelcast.session import run_concurrently
from panelcast.sources.delimited import (
    LAYOUTS,
    filter_accepted,
    parse_tab_lines,
    filter_rejected,
)
from panelcast.sources.lines import split_bodies, with_lines_and_header
from panelcast.sources.stored import StoredTable
from panelcast.sources.tables import Source


class FileIngestStream:
    """Appends valid lines to ``history``, rejects to ``quarantine`` and file stats to ``ledger``.

    Each table tracks its last committed batch ID, so a micro-batch retried after a failure writes
    only to the tables that have not committed it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def create_table(name: str, columns_ddl: str) -> StoredTable:
            schema = f"file_id bigint, office_id bigint, {columns_ddl}"
            return StoredTable(spark, f"{folder}/{name}", schema)

        self.folder = folder
        self.history = create_table(
            "history", "date_no int, day_of_week int, brand int, cnt bigint"
        )
        self.quarantine = create_table(
            "quarantine", "line_no int, reason string, line string"
        )
        self.ledger = create_table(
            "ledger",
            "status string, good_lines bigint, bad_lines bigint, total_cnt bigint",
        )

    def job(self, source: Source) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and starts it."""
        files_df = source("inbox_files").where(F.col("kind") == "history")
        writer = files_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.foreachBatch(self._load)

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_tab_lines(split_bodies(files_df), ["history"])
        appends = [
            partial(self.history.append, filter_accepted(parsed_df), batch_id),
            partial(self.quarantine.append, filter_rejected(parsed_df), batch_id),
        ]
        run_concurrently(files_df.sparkSession, appends)
        self.ledger.append(_build_ledger_rows(files_df, parsed_df), batch_id)


def _build_ledger_rows(files_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    header = F.col("header")
    status = (
        F.when(header.isNull(), "empty")
        .when(header == LAYOUTS["history"].header, "loaded")
        .otherwise("refused")
    )
    file_stats_df = parsed_df.groupBy("file_id").agg(
        F.count("cnt").alias("good_lines"),
        F.count("reason").alias("bad_lines"),
        F.sum("cnt").alias("total_cnt"),
    )
    status_df = with_lines_and_header(files_df).select(
        "file_id", "office_id", status.alias("status")
    )
    return status_df.join(file_stats_df, "file_id", "left").fillna(0)
