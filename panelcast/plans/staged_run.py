"""Feature preparation in checkpointed stages, so that an interrupted run can be resumed.

Each attempt writes a stage to its own folder and then writes a commit record. Uncommitted files
are never read, even if they appear complete.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.domain import DAY_KEY, OFFICE
from panelcast.operators.days import aggregate_reports_by_day
from panelcast.operators.features import with_brand_features, with_date_features
from panelcast.operators.labels import label_horizon, merged_history
from panelcast.operators.panel import daily_spine, dense_panel
from panelcast.operators.volumes import extend_volumes
from panelcast.plans import preparation
from panelcast.plans.preparation import Dating
from panelcast.sources.folders import Records
from panelcast.sources.tables import Source, create_parquet_source

STAGES = ("history", "dates", "panel", "features")


class StagedRun:
    """A resumable run that persists all of its state in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._setup = Records(spark, folder)
        self._attempts = Records(spark, f"{folder}/attempts")
        self._finished = Records(spark, f"{folder}/finished")

    def start(
        self,
        data_dir: str,
        dating: Dating = Dating(),
        should_stop: Callable[[str], bool] | None = None,
    ) -> bool:
        """Start a run on the Parquet tables in ``data_dir``, or resume one with the same inputs.

        Fails if the run folder already contains a run with a different ``data_dir`` or ``dating``.
        """
        inputs = {"tables": data_dir, "dating": dating.as_record()}
        if self._setup.get("inputs") != inputs:
            self._setup.put("inputs", inputs)
        return self.resume(should_stop)

    def resume(self, should_stop: Callable[[str], bool] | None = None) -> bool:
        """Build the pending stages and return whether the run is complete.

        ``should_stop`` is called with each stage's name after its output is written. If it returns
        True, the attempt ends without committing that stage.
        """
        inputs = self._setup.get("inputs")
        if inputs is None:
            raise FileNotFoundError(f"No run was started in {self.folder}")
        source = create_parquet_source(self.spark, inputs["tables"])
        dating = Dating.from_record(inputs["dating"])
        pending = [stage for stage in STAGES if stage not in self._finished]
        attempt = self._attempts.last_number() + 1
        self._attempts.put(attempt, {"pending": pending})
        for stage in pending:
            df = self._build(stage, source, dating)
            location = f"{stage}/attempt-{attempt}"
            df.write.parquet(f"{self.folder}/{location}")
            if should_stop and should_stop(stage):
                return False
            record = {
                "attempt": attempt,
                "location": location,
                "schema": df.schema.jsonValue(),
            }
            self._finished.put(stage, record)
        return True

    def read(self, stage: str) -> DataFrame:
        """Read the output of a committed stage."""
        record = self._finished.get(stage)
        if record is None:
            raise FileNotFoundError(f"Stage {stage} of {self.folder} is not finished")
        reader = self.spark.read.schema(StructType.fromJson(record["schema"]))
        return reader.parquet(f"{self.folder}/{record['location']}")

    def summary(self) -> DataFrame:
        """Summarise a completed run by stage and office: row count, total and committed attempt."""
        stage_summaries = (
            self.read(stage)
            .groupBy(F.lit(stage).alias("stage"), *OFFICE)
            .agg(F.count("*").alias("n_rows"), F.sum("cnt").alias("total_cnt"))
            .withColumn("attempt", F.lit(self._finished.get(stage)["attempt"]))
            for stage in STAGES
        )
        return reduce(DataFrame.union, stage_summaries)

    def _build(self, stage: str, source: Source, dating: Dating) -> DataFrame:
        match stage:
            case "history":
                labelled = label_horizon(
                    source("horizon_keys"), source("released_counts")
                )
                return merged_history(source("registrations"), labelled)
            case "dates":
                timeline = preparation.recover_timeline_from_days(
                    self._days(), source, dating
                )
                return timeline.drop("is_due", "brand_counts")
            case "panel":
                counts = self._days().select(*DAY_KEY, "brand_counts")
                timeline = self.read("dates").join(counts, DAY_KEY, "left")
                return dense_panel(daily_spine(timeline)).select(
                    preparation.PANEL_COLUMNS
                )
            case _:
                monthly_volumes = extend_volumes(
                    source("monthly_volumes"), dating.last_sales_month
                )
                panel = with_date_features(
                    self.read("panel"), source("work_calendar"), monthly_volumes
                )
                return with_brand_features(panel).select(preparation.FEATURE_COLUMNS)

    def _days(self) -> DataFrame:
        """Aggregate the saved history by day. Its keys are unique, so no ranking is needed."""
        return aggregate_reports_by_day(
            self.read("history").withColumn("report_id", F.lit(0))
        )
