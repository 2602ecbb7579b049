"""Forecast jobs that read history, horizon, calendar and sales data and write result files."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.domain import (
    BRAND_GROUPS,
    COUNT_KEY,
    FEATURES,
    FIRST_CANDIDATE,
    LAST_CANDIDATE,
    OFFICE,
    PANEL_KEY,
)
from panelcast.functions.numbers import whole_count
from panelcast.models.attribution import explain, summarize_contributions
from panelcast.models.boosting import Forecaster, TreeSettings
from panelcast.models.corrections import apply_rules, derive_rules, with_patterns
from panelcast.models.per_office import (
    OFFICE_SETTINGS,
    OfficeModels,
    is_spine,
    tune_per_office,
)
from panelcast.models.tuning import winner_folder
from panelcast.operators.anchors import choose_anchor, score_anchors
from panelcast.operators.cleaning import invalid_rows
from panelcast.operators.panel import daily_spine
from panelcast.operators.results import answer_requests
from panelcast.operators.timeline import with_steps
from panelcast.operators.volumes import unusable_volumes
from panelcast.plans import preparation
from panelcast.plans.delivery import answered, deliver
from panelcast.plans.preparation import (
    Dating,
    filter_due_days,
    office_rows,
    prepare_spine,
)
from panelcast.session import run_concurrently
from panelcast.sources.exports import (
    PANEL_COMPRESSION,
    stage_write_actions,
    write_stage,
)
from panelcast.sources.folders import Records, materialize, save_table
from panelcast.sources.tables import Source


def run_forecast(
    source: Source,
    folder: str,
    grid: Sequence[TreeSettings] = (OFFICE_SETTINGS,),
    dating: Dating = Dating(),
    features: Sequence[str] = FEATURES,
    strict: bool = False,
    compression: str | None = PANEL_COMPRESSION,
) -> DataFrame:
    """Run the full forecast pipeline, write to a new ``folder`` and return the answered requests.

    Outputs are ``results``, ``unanswered``, the ``rejected`` input rows, all intermediate tables
    under ``stages``, the per-office ``models`` with cross-validation results, ``importances`` and
    ``fitted_values``. Stages and fitted values are compressed because, as text, they are many times
    larger than the inputs. Pass ``compression=None`` to write them uncompressed.

    A ``started`` marker reserves the folder before any work, and ``finished`` marks it complete.
    """
    spark = source("registrations").sparkSession
    metadata_store = Records(spark, folder)
    run_config = dating.as_record() | {"features": features}
    metadata_store.put(
        "started",
        {"at": _utc_timestamp(), "grid": list(map(asdict, grid)), **run_config},
    )
    timeline = materialize(preparation.recover_timeline(source, dating))
    spine = materialize(preparation.build_feature_spine(timeline, source, dating))
    train_df = office_rows(preparation.split_at_horizon(spine)[0])

    stages = {
        **preparation.timeline_stages(timeline),
        "daily_spine": daily_spine(timeline).select(preparation.DATE_MAP_COLUMNS),
        "features": preparation.explode_feature_spine(spine),
    }
    writes = [
        *stage_write_actions(stages, f"{folder}/stages", compression),
        *_quarantine_actions(source, folder),
    ]
    tune = partial(tune_per_office, train_df, features, grid, f"{folder}/models")
    models, *_ = run_concurrently(spark, [tune, *writes])

    fitted_df = fitted_values(models, train_df)
    results, *_ = run_concurrently(
        spark,
        [
            lambda: deliver(answer_from(models, spine, source), folder, strict),
            lambda: write_stage(fitted_df, f"{folder}/fitted_values", compression),
            lambda: write_stage(models.importances(), f"{folder}/importances"),
        ],
    )
    metadata_store.put(
        "finished", {"at": _utc_timestamp(), "settings": asdict(models.settings)}
    )
    return answered(results)


def run_office_forecasts(
    source: Source,
    folder: str,
    settings: TreeSettings = OFFICE_SETTINGS,
    dating: Dating = Dating(),
    anchors: DataFrame | None = None,
) -> DataFrame:
    """Run the forecast without diagnostics, writing only ``date_map``, ``models`` and the results.

    If ``dating.repair_weeks`` is set, the date map and results include each day's ``weeks_added``.
    """
    timeline = materialize(preparation.recover_timeline(source, dating, anchors))
    return _forecast_timeline(timeline, source, folder, settings, dating)


def run_forecast_from_inferred_start(
    source: Source,
    folder: str,
    earliest_start: date = FIRST_CANDIDATE,
    latest_start: date = LAST_CANDIDATE,
    settings: TreeSettings = OFFICE_SETTINGS,
    dating: Dating = Dating(),
) -> DataFrame:
    """Infer each office's start date within the given range, then run the forecast.

    The inferred dates are saved as ``start_dates``. Each result includes its office's ``anchor``.
    """
    steps, reported_days = preparation.build_undated_timeline(source, dating)
    scores = score_anchors(
        with_steps(reported_days), source("work_calendar"), earliest_start, latest_start
    )
    anchors = save_table(choose_anchor(scores), f"{folder}/start_dates").select(
        *OFFICE, "anchor"
    )
    timeline = preparation.assign_dates(steps, source, dating, anchors)
    return _forecast_timeline(timeline, source, folder, settings, dating).join(
        anchors, OFFICE
    )


def run_corrected_forecast(
    source: Source,
    folder: str,
    settings: TreeSettings = OFFICE_SETTINGS,
    dating: Dating = Dating(),
) -> DataFrame:
    """Run the forecast and apply correction ``rules`` derived from the training residuals."""
    spine = prepare_spine(source, dating)
    models = train_and_save(spine, f"{folder}/models", FEATURES, settings)

    def predict_with_patterns(daily_df: DataFrame) -> DataFrame:
        predictions = fitted_values(models, daily_df)
        return with_patterns(
            predictions, source("work_calendar"), source("special_days")
        )

    history_df = preparation.drop_filler_dates(preparation.split_at_horizon(spine)[0])
    rules = save_table(
        derive_rules(predict_with_patterns(history_df)), f"{folder}/rules"
    )
    corrected_df = apply_rules(
        predict_with_patterns(filter_due_days(spine)), rules
    ).drop("cnt_p")
    requests = source("forecast_requests").select("request_id", *COUNT_KEY)
    return answered(
        deliver(requests.join(corrected_df.hint("merge"), COUNT_KEY, "left"), folder)
    )


def run_brand_group_forecast(
    source: Source, folder: str, search_root: str, dating: Dating = Dating()
) -> DataFrame:
    """Score each request with the model that ``search_by_brand_group`` saved for its group.

    No models are trained. Results include the ``brand_group`` and its model's ``max_depth``.
    """
    features_df = preparation.explode_feature_spine(
        filter_due_days(prepare_spine(source, dating))
    )
    spark = features_df.sparkSession

    def predict_group(group: str) -> DataFrame:
        search_folder = f"{search_root}/{group}"
        model = Forecaster.load(
            spark, winner_folder(spark, search_folder) or search_folder
        )
        return model.predict(
            features_df.where(F.col("brand").isin(*BRAND_GROUPS[group]))
        ).select(
            *COUNT_KEY,
            "date_t",
            F.lit(group).alias("brand_group"),
            F.lit(model.settings.max_depth).alias("max_depth"),
            "cnt_p",
        )

    predictions = reduce(DataFrame.union, map(predict_group, BRAND_GROUPS))
    return answered(
        deliver(answer_requests(source("forecast_requests"), predictions), folder)
    )


def train_and_save(
    spine: DataFrame,
    model_folder: str,
    features: Sequence[str] = FEATURES,
    settings: TreeSettings = OFFICE_SETTINGS,
) -> OfficeModels:
    """Fit per-office models on the historical rows of a feature spine and save them."""
    train_df = preparation.split_at_horizon(spine)[0]
    return OfficeModels.fit(train_df, features, settings).save(model_folder)


def score_with_saved(df: DataFrame, model_folder: str) -> DataFrame:
    """Score rows with a saved model and return their keys, raw ``cnt_p`` and integer ``cnt``.

    ``model_folder`` holds either per-office models or a grid search whose best model is used for
    all offices. ``df`` may be a feature table or a spine, which is exploded into feature rows.
    """
    spark = df.sparkSession
    keys = [*PANEL_KEY, "date_no"]
    if best_model_folder := winner_folder(spark, model_folder):
        df = office_rows(df) if is_spine(df) else df
        predictions = (
            Forecaster.load(spark, best_model_folder).predict(df).select(*keys, "cnt_p")
        )
    else:
        predictions = OfficeModels.load(spark, model_folder).predict(df, keys)
    return predictions.withColumn("cnt", whole_count(F.col("cnt_p")))


def explain_with_saved(spine: DataFrame, model_folder: str, folder: str) -> DataFrame:
    """Compute feature contributions for a spine's due days using saved per-office models.

    Writes row-level ``explanations`` and a per-feature ``contributions`` summary to ``folder``.
    """
    models = OfficeModels.load(spine.sparkSession, model_folder)
    explanations = explain(
        models, office_rows(filter_due_days(spine)), [*PANEL_KEY, "date_no"]
    )
    explanations = save_table(explanations, f"{folder}/explanations")
    write_stage(
        summarize_contributions(explanations, models.features),
        f"{folder}/contributions",
    )
    return explanations


def fitted_values(models: OfficeModels, df: DataFrame) -> DataFrame:
    """Return each row's keys, actual count and raw prediction."""
    return models.predict(df, [*PANEL_KEY, "date_no", "cnt"])


def answer_from(
    models: OfficeModels,
    spine: DataFrame,
    source: Source,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return every request with its date, predicted integer ``cnt`` and ``extra_columns``."""
    predictions = models.predict(
        filter_due_days(spine), [*COUNT_KEY, "date_t", *extra_columns]
    )
    return answer_requests(source("forecast_requests"), predictions)


def _forecast_timeline(
    timeline: DataFrame,
    source: Source,
    folder: str,
    settings: TreeSettings,
    dating: Dating,
) -> DataFrame:
    """Train and forecast from ``timeline``, which is read twice and should be materialized."""
    repair_columns = ["weeks_added"] if dating.repair_weeks else []
    write_stage(
        timeline.select(*preparation.DATE_MAP_COLUMNS, *repair_columns),
        f"{folder}/date_map",
    )
    spine = materialize(preparation.build_feature_spine(timeline, source, dating))
    models = train_and_save(spine, f"{folder}/models", FEATURES, settings)
    return answered(deliver(answer_from(models, spine, source, repair_columns), folder))


def _utc_timestamp() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")


def _quarantine_actions(source: Source, folder: str) -> list[Callable[[], None]]:
    """Return actions that write invalid input rows under ``rejected``."""
    invalid_row_filters = {
        "registrations": invalid_rows,
        "horizon_keys": invalid_rows,
        "released_counts": invalid_rows,
        "monthly_volumes": unusable_volumes,
    }
    return [
        partial(filter_invalid(source(name)).write.parquet, f"{folder}/rejected/{name}")
        for name, filter_invalid in invalid_row_filters.items()
    ]
