"""Offline experiments with time-based splits: train on earlier dates and evaluate on later ones."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.domain import BRAND_GROUPS, FEATURES, VALIDATION_START
from panelcast.models.boosting import Score, TreeSettings, holdout_score, score_columns
from panelcast.models.per_office import OFFICE_SETTINGS, OfficeModels, is_spine
from panelcast.models.training import TrainingSet
from panelcast.operators.panel import dense_panel
from panelcast.session import CONCURRENT_ACTIONS, run_concurrently, small_table
from panelcast.sources.folders import materialize

BACKTEST_CUTOFFS = (date(2015, 1, 1), date(2015, 7, 1), date(2016, 1, 1))
MAIN_FEATURES = ("brand", "doy", "sale_quantity")

# Feature groups to ablate. The leaky features are unavailable at prediction time: a dow_diff of 0
# reveals that a date has no registrations, and monthly sales are only known after month end.
ABLATIONS = {
    "no_leaks": ("dow_diff", "sale_quantity"),
    "no_holidays": ("is_holiday", "is_wda"),
    "no_groups": tuple(f"is_{group}" for group in BRAND_GROUPS),
}


@dataclass(frozen=True)
class SelectionStep:
    """A candidate feature, its MSE, whether it was selected and the resulting feature count."""

    step: int
    feature: str
    mse: float | None
    kept: bool
    n_features: int


def rolling_backtest(
    df: DataFrame,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
    horizon_months: int = 6,
    settings: TreeSettings = OFFICE_SETTINGS,
) -> DataFrame:
    """Fit per-office models up to each cutoff and score the horizon against a global mean baseline.

    ``df`` holds either feature rows or their date spine, which has a tenth of the rows to shuffle.
    """
    df = materialize(df)

    def backtest(cutoff: date) -> tuple:
        date_col = F.col("date_t")
        train_df = df.where(date_col < cutoff)
        validation_df = df.where(
            (date_col >= cutoff)
            & (date_col < F.add_months(F.lit(cutoff), horizon_months))
        )
        labels_df = dense_panel(train_df) if is_spine(train_df) else train_df
        train_count, train_mean = labels_df.agg(F.count("*"), F.avg("cnt")).first()
        predictions_df = OfficeModels.fit(train_df, FEATURES, settings).predict(
            validation_df, ["cnt"]
        )
        score = Score(*predictions_df.agg(*score_columns()).first())
        if not train_count or not score.rows:
            return cutoff, train_count, score.rows, None, None
        return (
            cutoff,
            train_count,
            score.rows,
            score.variance + (score.mean - train_mean) ** 2,
            score.mse,
        )

    return small_table(
        df.sparkSession,
        run_concurrently(
            df.sparkSession, [partial(backtest, cutoff) for cutoff in cutoffs]
        ),
        "cutoff date, train_rows bigint, valid_rows bigint, baseline_mse double, model_mse double",
    )


def ablate_features(
    df: DataFrame,
    ablations: Mapping[str, Sequence[str]] = ABLATIONS,
    cutoff: date = VALIDATION_START,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return the validation MSE of the full feature set and each ablation, with their ``ratio``."""
    variants = {
        variant: [name for name in FEATURES if name not in excluded]
        for variant, excluded in {"all": (), **ablations}.items()
    }
    splits = _halves(TrainingSet.of(df, FEATURES), cutoff)
    scores = run_concurrently(
        df.sparkSession,
        [
            partial(_score_feature_set, splits, features, settings)
            for features in variants.values()
        ],
    )
    full_mse = scores[0].mse
    return small_table(
        df.sparkSession,
        [
            (
                variant,
                len(features),
                s.rows,
                s.mse,
                s.mse / full_mse if full_mse else None,
            )
            for (variant, features), s in zip(variants.items(), scores, strict=True)
        ],
        "variant string, n_features int, valid_rows bigint, mse double, ratio double",
    )


def select_forward(
    df: DataFrame,
    base_features: Sequence[str] = MAIN_FEATURES,
    candidates: Sequence[str] = FEATURES,
    cutoff: date = VALIDATION_START,
    settings: TreeSettings = TreeSettings(),
) -> tuple[list[str], list[SelectionStep]]:
    """Run forward feature selection, adding each candidate in order if it lowers validation MSE.

    Returns the selected features and the steps, the first of which scores ``base_features``. Idle
    cores evaluate upcoming candidates speculatively. Those scores are discarded if an earlier
    candidate is selected, so the result matches sequential evaluation.
    """
    pending = [name for name in dict.fromkeys(candidates) if name not in base_features]
    splits = _halves(TrainingSet.of(df, [*base_features, *pending]), cutoff)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_fit = 1 if splits[0].is_empty else splits[0].cells.tasks_per_fit
    concurrency = max(1, min(num_cores // tasks_per_fit, CONCURRENT_ACTIONS))
    selected = list(base_features)
    best_mse = _score_feature_set(splits, selected, settings).mse
    steps = [SelectionStep(0, "base", best_mse, True, len(selected))]
    while pending:
        trials = [
            partial(_score_feature_set, splits, [*selected, name], settings)
            for name in pending[:concurrency]
        ]
        for score in run_concurrently(df.sparkSession, trials):
            name = pending.pop(0)
            improved = score.mse is not None and score.mse < best_mse
            steps.append(
                SelectionStep(
                    len(steps), name, score.mse, improved, len(selected) + improved
                )
            )
            if improved:
                selected.append(name)
                best_mse = score.mse
                break
    return selected, steps


def _halves(dataset: TrainingSet, cutoff: date) -> tuple[TrainingSet, TrainingSet]:
    """Split at ``cutoff`` into train and validation sets, whose cells all feature subsets reuse."""
    before_cutoff = F.col("date_t") < cutoff
    return dataset.where(before_cutoff), dataset.where(~before_cutoff)


def _score_feature_set(
    halves: Sequence[TrainingSet], names: Sequence[str], settings: TreeSettings
) -> Score:
    return holdout_score(*(split.using(names) for split in halves), settings)
