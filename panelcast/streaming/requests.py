"""Streaming job that serves forecast requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelcast.operators.results import answer_requests
from panelcast.plans.forecast import score_with_saved
from panelcast.sources.stored import StoredTable
from panelcast.sources.tables import Source

_KEY_SCHEMA = "office_id bigint, date_no int, brand int"


class ForecastRequestStream:
    """Appends one response per request, using saved models and features for open horizon days."""

    def __init__(
        self, spark: SparkSession, folder: str, model_folder: str, horizon: DataFrame
    ):
        """Precompute predictions once per ``folder``, so micro-batches only look up by office."""
        self.folder = folder
        schema = f"request_id bigint, {_KEY_SCHEMA}, answered boolean, date_t date, cnt bigint"
        self.table = StoredTable(spark, f"{folder}/answers", schema)
        schema = f"{_KEY_SCHEMA}, date_t date, cnt_p double"
        self._predictions = StoredTable(spark, f"{folder}/predictions", schema)
        self._predictions.append(score_with_saved(horizon, model_folder), batch=0)

    def job(self, source: Source) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and starts it.

        Micro-batches that were already committed are skipped.
        """
        writer = source("forecast_requests").writeStream.foreachBatch(self._answer)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")

    def _answer(self, requests_df: DataFrame, batch_id: int) -> None:
        responses_df = answer_requests(
            requests_df, self._predictions.read(offices=requests_df)
        )
        self.table.append(
            responses_df.withColumn("answered", F.col("cnt").isNotNull()), batch_id
        )
