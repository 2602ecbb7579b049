"""Streaming count aggregations, upserted into stored tables on every micro-batch.

Corrections can arrive arbitrarily late and must be fully applied, so there are no watermarks. State
is one row per day, distributed across Spark's state store. Each micro-batch reads only its offices'
buckets and writes only changed rows. Writes are idempotent, so retrying after a failure is safe.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelcast.domain import COUNT_KEY, DAY_KEY, START_DATE
from panelcast.functions.brands import count_non_null_elements, aggregate_per_brand
from panelcast.operators.days import brand_rows, aggregate_reports_by_day
from panelcast.operators.labels import aggregate_actuals_by_day, aggregate_labels_by_day
from panelcast.operators.scoring import (
    mean_squared_error,
    join_predictions_to_actuals,
    aggregate_predictions_by_day,
)
from panelcast.operators.timeline import with_dates, with_steps
from panelcast.session import cached, configure_rocksdb_state_store
from panelcast.sources.folders import Records
from panelcast.sources.stored import StoredTable
from panelcast.sources.tables import Source

_DAY_SCHEMA = "office_id bigint, date_no int, day_of_week int"


class DailyTotalsStream:
    """Maintains daily totals from new, duplicate, late and corrected reports."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = f"{_DAY_SCHEMA}, brands bigint, cnt bigint, last_report_id bigint"
        self.table = StoredTable(spark, f"{folder}/totals", schema, DAY_KEY)

    def job(self, source: Source) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and starts it."""
        daily_df = aggregate_reports_by_day(
            source("registrations"), F.max("report_id").alias("last_report_id")
        )
        totals_df = daily_df.withColumn(
            "brands", count_non_null_elements("brand_counts")
        ).select(self.table.columns)
        return _build_update_writer(totals_df, self.table.upsert, self.folder)


class DateMapStream:
    """Maps day numbers to calendar dates. A late day or corrected weekday updates later dates.

    Every office's history begins on ``start``, which cannot change once the stream has run.
    """

    def __init__(self, spark: SparkSession, folder: str, start: date = START_DATE):
        self.folder = folder
        self._start = start
        self._setup = Records(spark, folder)
        schema = f"{_DAY_SCHEMA}, dow_diff int, date_t date"
        self.table = StoredTable(spark, f"{folder}/dates", schema, DAY_KEY)

    def job(self, source: Source) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and starts it."""
        date_config = {"start": self._start.isoformat()}
        if "dating" not in self._setup:
            self._setup.put("dating", date_config)
        if self._setup.get("dating") != date_config:
            raise ValueError(
                f"{self.folder} holds dates that were counted from another start"
            )
        weekdays_df = aggregate_reports_by_day(source("registrations")).select(
            *DAY_KEY, "day_of_week"
        )
        return _build_update_writer(weekdays_df, self._redate, self.folder)

    def _redate(self, updates_df: DataFrame) -> None:
        """Recompute dates for the updated offices and upsert only the rows that changed."""
        date_fields = F.struct("day_of_week", "dow_diff", "date_t")
        with cached(updates_df):
            stored_df = self.table.read(offices=updates_df)
            days_df = updates_df.join(
                stored_df.select(*DAY_KEY, date_fields.alias("stored")), DAY_KEY, "full"
            )
            days_df = days_df.withColumn(
                "day_of_week", F.coalesce("day_of_week", "stored.day_of_week")
            )
            dates_df = with_dates(with_steps(days_df), self._start)
            self.table.upsert(dates_df.where(~date_fields.eqNullSafe(F.col("stored"))))


class LabelledHistoryStream:
    """Maintains the horizon keys that have a released count, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = (
            "office_id bigint, date_no int, brand int, day_of_week int, release_id bigint, "
            "cnt bigint, versions bigint"
        )
        self.table = StoredTable(spark, f"{folder}/labelled", schema, COUNT_KEY)

    def job(self, source: Source) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and starts it.

        Both inputs go through a single aggregation. A stream-stream join would match every
        duplicate key with every revision and could not retract a label. Releases are deduplicated
        map-side, and each day's state holds only its distinct release IDs.
        """
        daily_df = aggregate_labels_by_day(
            source("horizon_keys"),
            source("released_counts"),
            aggregate_per_brand("max(release_id)").alias("brand_releases"),
            F.transform(
                aggregate_per_brand("collect_set(release_id)"), F.array_size
            ).alias("brand_versions"),
        )
        return _build_update_writer(
            brand_rows(daily_df), self.table.upsert, self.folder
        )


class PredictionErrorsStream:
    """Maintains the mean squared error per run and office as counts are released and revised."""

    def __init__(self, spark: SparkSession, folder: str, predictions_df: DataFrame):
        self.folder = folder
        schema = "run_name string, office_id bigint, date_no int, brand_predictions array<double>"
        self._predictions = StoredTable(spark, f"{folder}/predictions", schema)
        self._predictions.append(aggregate_predictions_by_day(predictions_df), batch=0)
        schema = "run_name string, office_id bigint, pairs bigint, mse double"
        self.table = StoredTable(
            spark, f"{folder}/scores", schema, ["run_name", "office_id"]
        )
        schema = "office_id bigint, date_no int, brand_counts array<bigint>"
        self._actuals = StoredTable(spark, f"{folder}/actuals", schema, DAY_KEY)

    def job(self, source: Source) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and starts it."""
        return _build_update_writer(
            aggregate_actuals_by_day(source("released_counts")),
            self._rescore,
            self.folder,
        )

    def _rescore(self, updates_df: DataFrame) -> None:
        """Fully recompute scores for updated offices, so revisions accumulate no rounding error.

        The daily rows are many times larger in memory than on disk, so neither side is broadcast.
        """
        with cached(updates_df):
            self._actuals.upsert(updates_df)
            actuals_df = self._actuals.read(offices=updates_df)
            joined_df = join_predictions_to_actuals(
                self._predictions.read(offices=updates_df), actuals_df.hint("merge")
            )
            self.table.upsert(mean_squared_error(joined_df, self.table.key))


def _build_update_writer(
    aggregated_df: DataFrame, write_batch: Callable[[DataFrame], None], folder: str
) -> DataStreamWriter:
    configure_rocksdb_state_store(aggregated_df.sparkSession)
    return (
        aggregated_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(lambda updates_df, _: write_batch(updates_df))
    )
