"""Long-range forecast for every calendar day, using only the history and calendars.

The standard features leak each office's future opening days and sales. Neither is available at
prediction time in production, so this job excludes them.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.domain import FEATURES, OFFICE, PANEL_KEY, START_DATE
from panelcast.functions.brands import get_brand_element
from panelcast.models.baseline import with_weekday_means
from panelcast.models.boosting import TreeSettings
from panelcast.models.per_office import OFFICE_SETTINGS, OfficeModels
from panelcast.models.validation import ABLATIONS
from panelcast.operators.events import EVENT_FEATURES, with_events
from panelcast.operators.features import UNKNOWN, with_calendar_features
from panelcast.operators.panel import daily_spine
from panelcast.operators.timeline import build_dated_days
from panelcast.plans.preparation import office_rows
from panelcast.sources.folders import materialize, save_table
from panelcast.sources.tables import Source

KNOWN_FUTURE_FEATURES = (
    *(name for name in FEATURES if name not in ABLATIONS["no_leaks"]),
    "is_workday",
    *EVENT_FEATURES,
)


def run_long_range_forecast(
    source: Source,
    folder: str,
    start: date = START_DATE,
    days_ahead: int = 730,
    settings: TreeSettings = OFFICE_SETTINGS,
) -> DataFrame:
    """Write a ``forecast`` table covering every brand on the dates after each office's history.

    ``cnt_p`` is the prediction clipped at 0, and ``baseline`` is the series' mean for that weekday.
    """
    if days_ahead < 1:
        raise ValueError("Forecast at least one day ahead")

    def with_features(daily_df: DataFrame) -> DataFrame:
        enriched_df = with_calendar_features(daily_df, source("work_calendar"))
        return with_events(enriched_df, source("special_days")).fillna(
            UNKNOWN, EVENT_FEATURES
        )

    spine = daily_spine(build_dated_days(source("registrations"), start))
    history_df = materialize(
        with_features(spine.select(*OFFICE, "date_t", "brand_counts"))
    )
    models = OfficeModels.fit(office_rows(history_df), KNOWN_FUTURE_FEATURES, settings)

    future_df = (
        history_df.groupBy(OFFICE)
        .agg(F.max("date_t").alias("last_known"))
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(days_ahead))))
        .withColumn("date_t", F.date_add("last_known", "days_ahead"))
        .withColumn("brand_counts", F.lit(None).cast("array<bigint>"))
    )
    scoring_df = office_rows(with_weekday_means(with_features(future_df), history_df))
    predictions = models.save(f"{folder}/models").predict(
        scoring_df.withColumn("baseline", get_brand_element("brand_means")),
        [*PANEL_KEY, "days_ahead", "baseline"],
    )
    cnt_p = F.greatest("cnt_p", F.lit(0.0)).alias("cnt_p")
    forecast_df = predictions.select(*PANEL_KEY, "days_ahead", cnt_p, "baseline")
    return save_table(forecast_df, f"{folder}/forecast")
