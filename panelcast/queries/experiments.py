"""Queries for hyperparameter tuning, feature selection and model evaluation."""

from dataclasses import astuple
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from panelcast.domain import FEATURES, WIDE_GRID
from panelcast.models import tuning, validation
from panelcast.models.boosting import fit
from panelcast.models.training import TrainingSet
from panelcast.plans import experiments, full_method
from panelcast.plans.preparation import build_training_rows, build_training_spine
from panelcast.session import small_table
from panelcast.sources.folders import Records, new_run_folder
from panelcast.sources.tables import create_parquet_source


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth with date-blocked cross-validation, then refit and save the best model."""
    source = create_parquet_source(spark, data_dir)
    folder = new_run_folder(spark, "grid_search")
    search = experiments.search_grid(source, folder, experiments.depth_grid())
    return small_table(
        spark,
        [
            (
                trial.settings.max_depth,
                fold,
                s.rows,
                s.r2,
                trial.mean_r2,
                trial is search.best,
            )
            for trial in search.trials
            for fold, s in enumerate(trial.scores)
        ],
        "max_depth int, fold int, valid_rows bigint, r2 double, mean_r2 double, is_best boolean",
    )


def wide_grid_search(
    spark: SparkSession, data_dir: str, max_trials: int = 4
) -> DataFrame:
    """Tune five hyperparameters on ``max_trials`` grid points; refit and save the best model."""
    candidates = tuning.within_budget(tuning.settings_grid(WIDE_GRID), max_trials)
    source = create_parquet_source(spark, data_dir)
    folder = new_run_folder(spark, "wide_grid_search")
    search = experiments.search_grid(source, folder, candidates)
    return small_table(
        spark,
        [
            (
                trial_no,
                *attrgetter(*WIDE_GRID)(trial.settings),
                trial.mean_r2,
                trial is search.best,
            )
            for trial_no, trial in enumerate(search.trials, start=1)
        ],
        "trial int, max_depth int, trees int, learning_rate double, row_share double, "
        "feature_share double, mean_r2 double, is_best boolean",
    )


def grid_search_by_brand_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth separately for each brand group and save the five models."""
    folder = new_run_folder(spark, "grid_search_by_brand_group")
    source = create_parquet_source(spark, data_dir)
    searches = experiments.search_by_brand_group(
        source, folder, experiments.depth_grid()
    )
    return small_table(
        spark,
        [
            (
                group,
                trial.settings.max_depth,
                trial.rows,
                trial.mean_r2,
                trial is search.best,
            )
            for group, search in searches.items()
            for trial in search.trials
        ],
        "brand_group string, max_depth int, train_rows bigint, mean_r2 double, is_best boolean",
    )


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the standard features by their importance in the fitted model."""
    return fit(
        TrainingSet.of(_load_training_rows(spark, data_dir), FEATURES)
    ).importances(spark)


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward selection from a fixed base feature set and save the selected features."""
    selected, steps = validation.select_forward(_load_training_rows(spark, data_dir))
    folder = new_run_folder(spark, "forward_feature_selection")
    Records(spark, folder).put("selected_features", {"names": selected})
    schema = "step int, feature string, mse double, kept boolean, n_features int"
    return small_table(spark, map(astuple, steps), schema)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ablation study on the leaky, holiday and brand-group features."""
    return validation.ablate_features(_load_training_rows(spark, data_dir))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate forecast error by training up to past cutoffs and scoring the next six months."""
    return validation.rolling_backtest(
        build_training_spine(create_parquet_source(spark, data_dir))
    )


def per_office_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and validate a separate model for every office."""
    source = create_parquet_source(spark, data_dir)
    folder = new_run_folder(spark, "per_office_models")
    return experiments.validate_office_models(source, folder)


def extended_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a model with level-shift adjustment and week, event, weather and mean features."""
    folder = new_run_folder(spark, "extended_feature_model")
    return full_method.validate_extended_model(
        create_parquet_source(spark, data_dir), folder
    )


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_training_rows(create_parquet_source(spark, data_dir))
