"""Data preparation shared by all model jobs, from raw inputs to the feature table."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.domain import DAY_KEY, FEATURES, LAST_HORIZON_MONTH, OFFICE, START_DATE
from panelcast.functions.brands import get_brand_element
from panelcast.operators import timeline as timelines
from panelcast.operators.anchors import repair_lost_weeks
from panelcast.operators.days import (
    aggregate_reports_by_day,
    horizon_days,
    repartition_by_office,
)
from panelcast.operators.features import with_brand_features, with_date_features
from panelcast.operators.labels import (
    FORECAST_STAGE,
    label_horizon,
    lowest_reported_brand,
    stage_keys,
    append_labelled_reports,
)
from panelcast.operators.panel import daily_spine, dense_panel
from panelcast.operators.volumes import extend_volumes
from panelcast.sources.folders import materialize
from panelcast.sources.tables import Source

SEAMS = ("next_day", "weekday")

DAY_COLUMNS = ["office_id", "date_no", "day_of_week", "cnt", "dow_diff"]
TIMELINE_COLUMNS = [*DAY_COLUMNS, "date_t", "is_horizon"]
DATE_MAP_COLUMNS = ["office_id", "date_no", "date_t", "dow_diff"]
PANEL_COLUMNS = [
    "office_id",
    "date_t",
    "brand",
    "date_no",
    "dow_diff",
    "cnt",
    "is_horizon",
]
FEATURE_COLUMNS = ["office_id", "date_t", "date_no", "cnt", "is_horizon", *FEATURES]


@dataclass(frozen=True)
class Dating:
    """Configuration for mapping masked day numbers to calendar dates.

    ``start`` is the first date of every history, and sales are extended to ``last_sales_month``.
    ``seam`` controls the boundary between history and horizon. With ``next_day``, the horizon
    starts one day after the history. With ``weekday``, the days of all stages are merged and date
    offsets are derived from weekdays, so the horizon may overlap the history by a day or start
    after a gap. ``repair_weeks`` restores weeks missing due to closures, and ``stage`` selects the
    horizon to forecast.
    """

    start: date = START_DATE
    last_sales_month: tuple[int, int] = LAST_HORIZON_MONTH
    seam: str = SEAMS[0]
    repair_weeks: bool = False
    stage: str = FORECAST_STAGE

    def __post_init__(self):
        if self.seam not in SEAMS:
            raise ValueError(f"The seam must be one of {', '.join(SEAMS)}")

    def as_record(self) -> dict:
        """Serialize the configuration to a JSON-compatible dict."""
        json_fields = {
            "start": self.start.isoformat(),
            "last_sales_month": list(self.last_sales_month),
        }
        return asdict(self) | json_fields

    @classmethod
    def from_record(cls, record: dict) -> "Dating":
        """Deserialize a configuration produced by ``as_record``."""
        start = date.fromisoformat(record["start"])
        month = tuple(record["last_sales_month"])
        return cls(**record | {"start": start, "last_sales_month": month})


def pending_horizon_days(source: Source, stage: str = FORECAST_STAGE) -> DataFrame:
    """Return the horizon days of the stage to be forecast."""
    return horizon_days(stage_keys(source("horizon_keys"), stage))


def recover_timeline(
    source: Source, dating: Dating = Dating(), anchors: DataFrame | None = None
) -> DataFrame:
    """Build a dated timeline covering the history, released counts and horizon.

    If ``anchors`` is given, each office starts on its own ``anchor`` date. ``is_due`` flags days
    that can be requested: the horizon, plus the last observed day when ``seam`` is ``weekday``.
    """
    return recover_timeline_from_days(
        aggregate_reports_by_day(_known_reports(source)), source, dating, anchors
    )


def recover_timeline_from_days(
    daily_counts: DataFrame,
    source: Source,
    dating: Dating,
    anchors: DataFrame | None = None,
) -> DataFrame:
    """Like ``recover_timeline``, but for observed counts already aggregated by day."""
    return assign_dates(_steps(daily_counts, source, dating), source, dating, anchors)


def build_undated_timeline(
    source: Source, dating: Dating = Dating()
) -> tuple[DataFrame, DataFrame]:
    """Return the undated timeline for ``assign_dates`` and the reported days with their weekdays.

    Both read the same materialized table, so start date inference does not rescan the log.
    """
    daily_counts = aggregate_reports_by_day(
        _known_reports(source), lowest_reported_brand().alias("brand")
    )
    steps = _steps(
        daily_counts.withColumn("reported", get_brand_element("brand_weekdays")),
        source,
        dating,
    )
    steps = materialize(steps.drop("brand", "brand_weekdays"))
    reported_days = steps.select(*DAY_KEY, F.col("reported").alias("day_of_week"))
    return steps.drop("reported"), reported_days.dropna(subset="day_of_week")


def assign_dates(
    steps: DataFrame, source: Source, dating: Dating, anchors: DataFrame | None
) -> DataFrame:
    """Assign dates from each office's ``anchor``, or ``dating.start`` if ``anchors`` is None."""

    def with_dates(daily_df: DataFrame) -> DataFrame:
        if anchors is None:
            return timelines.with_dates(daily_df, dating.start)
        return timelines.with_dates(daily_df.join(anchors, OFFICE), F.col("anchor"))

    timeline = with_dates(steps).select(*TIMELINE_COLUMNS, "is_due", "brand_counts")
    if not dating.repair_weeks:
        return timeline
    history_df = with_dates(
        timelines.with_steps(aggregate_reports_by_day(source("registrations")))
    )
    return timelines.with_repairs(
        timeline, repair_lost_weeks(history_df, source("work_calendar"))
    )


def timeline_stages(timeline: DataFrame) -> dict[str, DataFrame]:
    """Return the history days, horizon days and date map, keyed by stage file name."""
    return {
        "history_days": timeline.where(~F.col("is_horizon")).select(DAY_COLUMNS),
        "horizon_days": timeline.where("is_horizon").select(DAY_COLUMNS),
        "date_map": timeline.select(DATE_MAP_COLUMNS),
    }


def build_feature_spine(
    timeline: DataFrame, source: Source, dating: Dating = Dating()
) -> DataFrame:
    """Build features with one row per office and date, storing brand counts in an array.

    Materialize this compact form when the features are needed more than once.
    """
    monthly_volumes = extend_volumes(source("monthly_volumes"), dating.last_sales_month)
    return with_date_features(
        daily_spine(timeline), source("work_calendar"), monthly_volumes
    )


def explode_feature_spine(spine: DataFrame) -> DataFrame:
    """Explode a feature spine into one row per office, date and brand."""
    return with_brand_features(dense_panel(spine)).select(FEATURE_COLUMNS)


def office_rows(spine: DataFrame) -> DataFrame:
    """Explode a spine for per-office models, keeping all columns.

    Repartitioning happens before the explode so that only the daily rows are shuffled.
    """
    return with_brand_features(dense_panel(repartition_by_office(spine)))


def prepare_spine(
    source: Source, dating: Dating = Dating(), anchors: DataFrame | None = None
) -> DataFrame:
    """Build and materialize the feature spine from the source tables."""
    return materialize(
        build_feature_spine(recover_timeline(source, dating, anchors), source, dating)
    )


def build_training_spine(source: Source, dating: Dating = Dating()) -> DataFrame:
    """Build a history-only feature spine for jobs that do not use the forecast horizon."""
    if dating.seam == "weekday":
        timeline = split_at_horizon(recover_timeline(source, dating))[0]
    else:
        steps = timelines.with_steps(aggregate_reports_by_day(_known_reports(source)))
        history_flags = dict.fromkeys(["is_horizon", "is_due"], F.lit(False))
        timeline = assign_dates(steps.withColumns(history_flags), source, dating, None)
    return build_feature_spine(timeline, source, dating)


def build_training_rows(source: Source, dating: Dating = Dating()) -> DataFrame:
    """Build the training rows. Only the spine is materialized; each action explodes it again."""
    return explode_feature_spine(materialize(build_training_spine(source, dating)))


def split_at_horizon(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into history rows with actual counts and horizon rows with placeholder counts."""
    return df.where(~F.col("is_horizon")), df.where("is_horizon")


def split_at_cutoff(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into rows dated before ``cutoff`` and rows dated on or after it."""
    return df.where(F.col("date_t") < cutoff), df.where(F.col("date_t") >= cutoff)


def drop_filler_dates(df: DataFrame) -> DataFrame:
    """Drop gap-filled dates, which have no day number that a request could reference."""
    return df.where("dow_diff > 0")


def filter_due_days(spine: DataFrame) -> DataFrame:
    """Filter a spine to the days that forecast requests can reference."""
    return spine.where("is_due AND NOT is_filler")


def _known_reports(source: Source) -> DataFrame:
    labelled_df = label_horizon(source("horizon_keys"), source("released_counts"))
    return append_labelled_reports(source("registrations"), labelled_df)


def _steps(daily_counts: DataFrame, source: Source, dating: Dating) -> DataFrame:
    if dating.seam == "weekday":
        return _join_by_weekdays(daily_counts, source)
    steps = timelines.append_horizon(
        daily_counts, pending_horizon_days(source, dating.stage)
    )
    return steps.withColumn("is_due", F.col("is_horizon"))


def _join_by_weekdays(daily_counts: DataFrame, source: Source) -> DataFrame:
    """Merge the history with all stages, flagging days after the last observation as horizon."""
    merged_days = timelines.merge_with_horizon(
        aggregate_reports_by_day(source("registrations")),
        horizon_days(source("horizon_keys")),
    )
    day = F.col("date_no")
    last_observed = F.max(F.when(F.col("cnt").isNotNull(), day)).over(
        timelines.full_timeline_window()
    )
    return (
        merged_days.join(daily_counts.drop("day_of_week"), DAY_KEY, "left")
        .withColumns(
            {"is_horizon": day > last_observed, "is_due": day >= last_observed}
        )
        .where(F.col("is_horizon").isNotNull())
        .fillna({"cnt": 0})
    )
