"""Hyperparameter tuning for global and brand-group models, and validation of per-office models."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.domain import BRAND_GROUPS, FEATURES, VALIDATION_START, WIDE_GRID
from panelcast.models.boosting import TreeSettings
from panelcast.models.per_office import (
    OFFICE_SETTINGS,
    OfficeModels,
    validate_per_office,
)
from panelcast.models.training import TrainingSet
from panelcast.models.tuning import Search, date_folds, search, settings_grid
from panelcast.plans import preparation
from panelcast.plans.preparation import Dating, build_training_spine
from panelcast.session import run_concurrently
from panelcast.sources.folders import materialize
from panelcast.sources.tables import Source


def depth_grid(settings: TreeSettings = TreeSettings()) -> list[TreeSettings]:
    """Return a copy of ``settings`` for each candidate ``max_depth``."""
    return settings_grid({"max_depth": WIDE_GRID["max_depth"]}, settings)


def search_grid(
    source: Source, folder: str, grid: Sequence[TreeSettings], dating: Dating = Dating()
) -> Search:
    """Tune and save one model for all offices and brands."""
    return search(
        TrainingSet.of(preparation.build_training_rows(source, dating), FEATURES),
        grid,
        folder,
    )


def search_by_brand_group(
    source: Source, folder: str, grid: Sequence[TreeSettings], dating: Dating = Dating()
) -> dict[str, Search]:
    """Tune and save one model per brand group, using the same date-based folds for each."""
    spine = materialize(build_training_spine(source, dating))
    features_df = preparation.explode_feature_spine(spine)
    folds = date_folds(spine)

    def search_group(group: str) -> Search:
        group_df = features_df.where(F.col("brand").isin(*BRAND_GROUPS[group]))
        return search(
            TrainingSet.of(group_df, FEATURES), grid, f"{folder}/{group}", folds
        )

    searches = [partial(search_group, group) for group in BRAND_GROUPS]
    return dict(
        zip(BRAND_GROUPS, run_concurrently(spine.sparkSession, searches), strict=True)
    )


def validate_office_models(
    source: Source,
    folder: str,
    cutoff: date = VALIDATION_START,
    settings: TreeSettings = OFFICE_SETTINGS,
    dating: Dating = Dating(),
) -> DataFrame:
    """Fit and save per-office ``models`` on rows before ``cutoff``, then validate on the rest."""
    spine = materialize(build_training_spine(source, dating))
    train_df, validation_df = map(
        preparation.office_rows, preparation.split_at_cutoff(spine, cutoff)
    )
    models = OfficeModels.fit(train_df, FEATURES, settings).save(f"{folder}/models")
    return validate_per_office(train_df, validation_df, models)
