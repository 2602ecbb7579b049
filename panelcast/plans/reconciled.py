"""Hierarchical forecast reconciliation, so that brand forecasts sum to the daily total.

Daily totals are less noisy than brand series, so models at each level capture patterns that the
other level misses. Reconciling them gives one coherent forecast that can be used at either level.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.domain import (
    BRAND_GROUPS,
    FEATURES,
    OFFICE,
    PANEL_KEY,
    SERIES_KEY,
    VALIDATION_START,
)
from panelcast.functions.numbers import squared
from panelcast.models.boosting import TreeSettings
from panelcast.models.per_office import OFFICE_SETTINGS, OfficeModels
from panelcast.operators.days import repartition_by_office
from panelcast.operators.reconciliation import reconcile
from panelcast.operators.scoring import ALL_BRANDS, mean_squared_error
from panelcast.plans import preparation
from panelcast.plans.preparation import Dating
from panelcast.session import run_concurrently
from panelcast.sources.folders import Records, save_table
from panelcast.sources.tables import Source

_BRAND_FEATURES = {"brand", *(f"is_{group}" for group in BRAND_GROUPS)}
TOTAL_FEATURES = tuple(name for name in FEATURES if name not in _BRAND_FEATURES)

_PASSTHROUGH_COLUMNS = [*PANEL_KEY, "date_no", "is_horizon", "cnt"]


def run_reconciled_forecast(
    source: Source,
    folder: str,
    cutoff: date = VALIDATION_START,
    settings: TreeSettings = OFFICE_SETTINGS,
    dating: Dating = Dating(),
    weighted: bool = False,
) -> DataFrame:
    """Predict each office's open days in the horizon and in the holdout starting at ``cutoff``.

    Each day has one row per brand and one for the total (brand 0), with the base prediction
    ``base_p``, the reconciled ``cnt_p`` and the actual ``cnt`` where available. Offices with no
    data before the cutoff cannot be validated and are excluded. If ``weighted``, each series is
    adjusted in proportion to its mean squared error on the training rows.

    Writes the ``held_out`` and ``forecast`` tables and their ``models`` to a new ``folder``, along
    with a ``validation`` record of holdout errors before and after reconciliation.
    """
    spine = preparation.prepare_spine(source, dating)
    pre_cutoff_df, _ = preparation.split_at_cutoff(
        preparation.split_at_horizon(spine)[0], cutoff
    )
    eligible_df = spine.join(pre_cutoff_df.select(*OFFICE).distinct(), OFFICE)
    history_df, horizon_df = preparation.split_at_horizon(eligible_df)

    def forecast_and_save(
        name: str, train_df: DataFrame, scoring_df: DataFrame
    ) -> DataFrame:
        model_folder = f"{folder}/models/{name}"
        predictions = _predict_and_reconcile(
            train_df,
            preparation.drop_filler_dates(scoring_df),
            model_folder,
            settings,
            weighted,
        )
        return save_table(predictions, f"{folder}/{name}")

    holdout_df, forecast_df = run_concurrently(
        spine.sparkSession,
        [
            partial(
                forecast_and_save,
                "held_out",
                pre_cutoff_df,
                preparation.split_at_cutoff(history_df, cutoff)[1],
            ),
            partial(forecast_and_save, "forecast", history_df, horizon_df),
        ],
    )
    validation_record = {"from": cutoff.isoformat(), **_errors_by_level(holdout_df)}
    Records(spine.sparkSession, folder).put("validation", validation_record)
    return holdout_df.union(forecast_df)


def _total_rows(spine: DataFrame) -> DataFrame:
    return repartition_by_office(spine).withColumn("brand", F.lit(ALL_BRANDS))


def _predict_and_reconcile(
    train_df: DataFrame,
    scoring_df: DataFrame,
    folder: str,
    settings: TreeSettings,
    weighted: bool,
) -> DataFrame:
    """Fit brand and total models on ``train_df`` and reconcile predictions for ``scoring_df``."""
    level_predictions = []
    for level, level_train_df, level_scoring_df, features in [
        ("brands", train_df, scoring_df, FEATURES),
        ("totals", _total_rows(train_df), _total_rows(scoring_df), TOTAL_FEATURES),
    ]:
        models = OfficeModels.fit(level_train_df, features, settings).save(
            f"{folder}/{level}"
        )
        predictions = models.predict(
            level_scoring_df, _PASSTHROUGH_COLUMNS
        ).withColumnRenamed("cnt_p", "base_p")
        if weighted:
            fitted_df = models.predict(level_train_df, [*SERIES_KEY, "cnt"])
            predictions = predictions.join(
                mean_squared_error(fitted_df, SERIES_KEY), SERIES_KEY
            )
        level_predictions.append(predictions)
    is_total = F.col("brand") == ALL_BRANDS
    variance = F.col("mse") if weighted else None
    return (
        reconcile(
            DataFrame.union(*level_predictions), [*OFFICE, "date_t"], is_total, variance
        )
        .withColumn("cnt", F.when(~F.col("is_horizon"), F.col("cnt")))
        .select(*_PASSTHROUGH_COLUMNS, "base_p", "cnt_p")
    )


def _errors_by_level(holdout_df: DataFrame) -> dict[str, dict]:
    level = F.when(F.col("brand") == ALL_BRANDS, "totals").otherwise("brands")
    metrics = F.struct(
        F.count("*").alias("rows"),
        F.avg(squared(F.col("base_p") - F.col("cnt"))).alias("mse_before"),
        F.avg(squared(F.col("cnt_p") - F.col("cnt"))).alias("mse_after"),
    )
    return {
        name: row.asDict()
        for name, row in holdout_df.groupBy(level).agg(metrics).collect()
    }
