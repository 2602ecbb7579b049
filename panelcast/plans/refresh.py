"""An incremental forecast that is refreshed when any of its inputs change.

Each refresh writes a new *generation* containing the history, models, answers and result files of
the changed offices only. A small manifest table maps each office to its current generation. Nothing
is overwritten, and a generation becomes visible only after its commit record is written, so a
failed refresh leaves the previous delivery intact.

The current history and answers span a bounded number of generations: the smallest are compacted
into one before the limit is exceeded. Compaction does not move models or result files.
"""

from dataclasses import asdict
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.domain import COUNT_KEY, DAY_KEY, FEATURES, OFFICE
from panelcast.functions.brands import brand_element_exprs
from panelcast.models.boosting import TreeSettings
from panelcast.models.per_office import OFFICE_SETTINGS
from panelcast.operators.labels import label_horizon, merged_days, union_segments
from panelcast.operators.results import answer_requests
from panelcast.plans.delivery import deliver
from panelcast.plans.forecast import train_and_save
from panelcast.plans.preparation import (
    Dating,
    filter_due_days,
    build_feature_spine,
    recover_timeline_from_days,
)
from panelcast.session import small_table
from panelcast.sources.folders import Records, materialize, save_table
from panelcast.sources.stored import select_parts_to_compact
from panelcast.sources.tables import Source

_DAY_ARRAY_TYPES = {
    "brand_counts": "bigint",
    "brand_weekdays": "int",
    "brand_origins": "string",
}
_OTHER_INPUTS = {
    "horizon_keys": ("stage", "date_no", "day_of_week", "brand"),
    "forecast_requests": ("request_id", "date_no", "brand"),
    "monthly_volumes": ("sale_year", "sale_month", "sale_quantity"),
}
_SCHEMAS = {
    "history": "office_id bigint, date_no int, "
    + ", ".join(
        f"{name} array<{data_type}>" for name, data_type in _DAY_ARRAY_TYPES.items()
    ),
    "answers": "request_id bigint, office_id bigint, date_no int, brand int, cnt bigint",
    "offices": "office_id bigint, checksum decimal(30), generation string, stored_in string",
}


class IncrementalForecast:
    """A forecast stored in ``folder``. Must be reopened with the same ``settings`` and ``dating``.

    ``max_generations`` limits how many generations a read scans and does not affect the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: TreeSettings = OFFICE_SETTINGS,
        dating: Dating = Dating(),
        max_generations: int = 16,
    ):
        if max_generations < 2:
            raise ValueError("There must be room for two generations")
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.dating = dating
        self.max_generations = max_generations
        self._refreshes = Records(spark, f"{folder}/refreshes")
        config = {
            name: str(value)
            for name, value in (asdict(settings) | asdict(dating)).items()
        }
        config_store = Records(spark, folder)
        if "setup" not in config_store:
            config_store.put("setup", config)
        elif config_store.get("setup") != config:
            raise ValueError(f"The forecast in {folder} was made with other settings")

    def refresh(self, source: Source) -> DataFrame:
        """Retrain and deliver for offices whose history, horizon, requests or sales have changed.

        A calendar change affects every office. Returns the changed offices with the number of
        ``changed_keys`` in their history. Changes are detected with a checksum of each office's
        inputs, so the stored history of unchanged offices is never read.
        """
        labelled = label_horizon(source("horizon_keys"), source("released_counts"))
        history = materialize(merged_days(source("registrations"), labelled))
        days = history.select(*DAY_KEY, *_DAY_ARRAY_TYPES)
        stored_offices = self._offices()
        changed = materialize(
            _checksums(days, source)
            .join(
                stored_offices.select(*OFFICE, F.col("checksum").alias("before")),
                OFFICE,
                "full",
            )
            .where("NOT checksum <=> before")
            .drop("before")
        )

        def filter_changed(df: DataFrame) -> DataFrame:
            return (
                df.join(changed, OFFICE, "left_semi")
                if "office_id" in df.columns
                else df
            )

        change_counts = _count_changed_keys(
            self._read("history", filter_changed(stored_offices)), filter_changed(days)
        )
        if changed.isEmpty():
            return change_counts

        self._make_room()
        version, generation = self._next_generation()
        folder = self._folder_of(generation)
        filter_changed(days).write.parquet(f"{folder}/history")
        self._deliver(
            filter_changed(history), lambda name: filter_changed(source(name)), folder
        )
        updated = changed.withColumns(
            dict.fromkeys(["generation", "stored_in"], F.lit(generation))
        )
        unchanged = self._offices().join(changed, OFFICE, "left_anti")
        unchanged.unionByName(updated).write.parquet(f"{folder}/offices")
        change_counts = save_table(change_counts, f"{folder}/changes")
        self._refreshes.put(version, {"generation": generation})
        return change_counts

    def answers(self) -> DataFrame:
        """Return a snapshot of the current answers, unaffected by later refreshes."""
        return self._read("answers", self._offices()).where(F.col("cnt").isNotNull())

    def result_folders(self) -> DataFrame:
        """Return the ``folder`` containing each office's current result files, if it has any."""
        relative_path = F.format_string(
            "%s/results/office_id=%d", "generation", "office_id"
        )
        folder = F.concat(F.lit(self._folder_of("")), relative_path)
        return self._offices().select(*OFFICE, folder.alias("folder"))

    def unanswered(self, requests: DataFrame) -> DataFrame:
        """Return the requests that have no current answer."""
        request_keys = requests.select("request_id", *COUNT_KEY)
        return request_keys.join(
            self.answers().hint("merge"), "request_id", "left_anti"
        )

    def _deliver(self, history: DataFrame, source: Source, folder: str) -> None:
        timeline = recover_timeline_from_days(history, source, self.dating)
        spine = materialize(build_feature_spine(timeline, source, self.dating))
        models = train_and_save(spine, f"{folder}/models", FEATURES, self.settings)
        predictions = models.predict(filter_due_days(spine), COUNT_KEY, unknown=None)
        deliver(answer_requests(source("forecast_requests"), predictions), folder)

    def _make_room(self) -> None:
        """Compact the generations with the fewest current offices so one more fits the limit."""
        if self._refreshes.last_number() < self.max_generations:
            return
        offices = self._offices()
        active = (
            offices.groupBy("stored_in")
            .count()
            .orderBy(F.desc("count"), "stored_in")
            .collect()
        )
        if len(active) < self.max_generations:
            return
        num_retained = min(
            len(active) - len(select_parts_to_compact(active)), self.max_generations - 2
        )
        should_compact = F.col("stored_in").isin(
            [row.stored_in for row in active[num_retained:]]
        )

        version, generation = self._next_generation()
        folder = self._folder_of(generation)
        for table in ("history", "answers"):
            self._read(table, offices.where(should_compact)).write.parquet(
                f"{folder}/{table}"
            )
        stored_in = F.when(should_compact, generation).otherwise(F.col("stored_in"))
        offices.withColumn("stored_in", stored_in).write.parquet(f"{folder}/offices")
        self._refreshes.put(version, {"generation": generation})

    def _next_generation(self) -> tuple[int, str]:
        version = self._refreshes.last_number() + 1
        return version, f"{version}-{uuid4().hex}"

    def _folder_of(self, generation: str) -> str:
        return f"{self.folder}/generations/{generation}"

    def _offices(self) -> DataFrame:
        """Return each office's originating ``generation`` and the one it is now ``stored_in``."""
        latest_commit = self._refreshes.get(self._refreshes.last_number())
        offices = self._scan(
            "offices", [latest_commit["generation"]] if latest_commit else []
        )
        # Manifests written before compaction was introduced have no stored_in column.
        return offices.withColumn("stored_in", F.coalesce("stored_in", "generation"))

    def _read(self, table: str, offices: DataFrame) -> DataFrame:
        """Read the current rows for ``offices``, scanning only the generations that store them."""
        generations = [
            row.stored_in for row in offices.select("stored_in").distinct().collect()
        ]
        df = self._scan(table, generations)
        if not generations:
            return df
        relative_path = F.substring_index("_metadata.file_path", "/", -3)
        stored_in = F.substring_index(relative_path, "/", 1).alias("stored_in")
        current = df.select("*", stored_in).join(
            offices, [*OFFICE, "stored_in"], "left_semi"
        )
        return current.select(*df.columns)

    def _scan(self, table: str, generations: list[str]) -> DataFrame:
        if not generations:
            return small_table(self.spark, [], _SCHEMAS[table])
        paths = (f"{self._folder_of(generation)}/{table}" for generation in generations)
        return self.spark.read.schema(_SCHEMAS[table]).parquet(*paths)


def _checksums(days: DataFrame, source: Source) -> DataFrame:
    """Compute a checksum of all forecast inputs for each office that has history."""
    inputs = {"history": days} | {
        name: source(name).select(*OFFICE, *columns)
        for name, columns in _OTHER_INPUTS.items()
    }
    hashes = {
        name: df.select(*OFFICE, _row_hash(df, name)) for name, df in inputs.items()
    }
    calendar = source("work_calendar").select("date_t", "is_workday")
    calendar_hash = calendar.select(
        F.zeroifnull(F.sum(_row_hash(calendar, "work_calendar")))
    ).scalar()
    return (
        union_segments(**hashes)
        .groupBy(OFFICE)
        .agg(
            F.sum("hash").alias("own"),
            F.bool_or(F.col("segment") == "history").alias("is_known"),
        )
        .where("is_known")
        .select(
            *OFFICE,
            (F.col("own") + calendar_hash).cast("decimal(30)").alias("checksum"),
        )
    )


def _row_hash(df: DataFrame, table: str) -> Column:
    # xxhash64 skips nulls, so cast the row to a string to preserve their positions.
    serialized_row = F.struct(*df.columns).cast("string")
    return F.xxhash64(F.lit(table), serialized_row).cast("decimal(20)").alias("hash")


def _count_changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    def build_structs(alias: str) -> list[str]:
        columns = (brand_element_exprs(f"{alias}.{name}") for name in _DAY_ARRAY_TYPES)
        return [f"struct({', '.join(values)})" for values in zip(*columns)]

    diff_exprs = (
        f"int(NOT {old} <=> {new})"
        for old, new in zip(build_structs("a"), build_structs("b"))
    )
    return (
        before.alias("a")
        .join(after.alias("b"), DAY_KEY, "full")
        .groupBy(OFFICE)
        .agg(F.sum(F.expr(" + ".join(diff_exprs))).alias("changed_keys"))
    )
