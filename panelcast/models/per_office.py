"""Per-office gradient-boosted tree models, used for the production forecasts.

Office sizes vary by 100x, so a global model spends most of its capacity on the large offices. Spark
ML fits one model per job, which does not scale to millions of offices. An office's panel has only
ten rows per calendar day regardless of volume, so rows are grouped by office and each model is fit
within one task. Each model is stored as one row and can be saved, filtered and joined as usual.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.domain import BRANDS, FEATURES, OFFICE, SERIES_KEY
from panelcast.functions.brands import (
    get_brand_element,
    brand_features,
    brand_element_exprs,
)
from panelcast.models import office_trees, split_grid
from panelcast.models.boosting import TreeSettings, score_columns
from panelcast.models.training import require_features
from panelcast.models.tuning import FOLDS
from panelcast.operators.days import repartition_by_office
from panelcast.operators.features import with_brand_features
from panelcast.operators.panel import dense_panel
from panelcast.sources.folders import Records, save_table

# Pickle the boosting modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(office_trees)
cloudpickle.register_pickle_by_value(split_grid)

# Adding a tree triggers no Spark job here, so use more trees with a lower learning rate.
OFFICE_SETTINGS = TreeSettings(trees=60, learning_rate=0.3)

MODEL_SCHEMA = (
    "office_id bigint, split_features array<array<int>>, "
    "thresholds array<array<double>>, leaves array<array<double>>, "
    "leaf_rows array<array<int>>, gains array<double>"
)
ROW_ORDER = ["day_number", "brand"]


@dataclass(frozen=True)
class OfficeModels:
    """A DataFrame with one model per office, plus their shared features and hyperparameters."""

    table: DataFrame
    features: list[str]
    settings: TreeSettings

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str] = FEATURES,
        settings: TreeSettings = OFFICE_SETTINGS,
        weekday_df: DataFrame | None = None,
    ) -> Self:
        """Fit an independent model per office. Training runs lazily when the table is first read.

        If ``train`` has no ``brand`` column, it is a date spine with ``brand_counts``. This yields
        the same models as its dense panel from a tenth of the rows. Brand-level features can then
        be supplied in ``weekday_df``, which has one row per office, ``dow`` and brand.
        """
        feature_cols = list(features)
        options = asdict(settings)
        if weekday_df is not None:
            return cls(
                _fit_weekdays(train, weekday_df, feature_cols, options),
                feature_cols,
                settings,
            )
        if is_spine(train):
            return cls(_fit_days(train, feature_cols, options), feature_cols, settings)

        def fit_office(pdf: pd.DataFrame) -> pd.DataFrame:
            model = office_trees.boost(
                pdf.sort_values(ROW_ORDER), feature_cols, options
            )
            return pd.DataFrame([{"office_id": pdf["office_id"].iloc[0], **model}])

        grouped = _select_training_rows(train, feature_cols).groupBy(OFFICE)
        return cls(
            grouped.applyInPandas(fit_office, MODEL_SCHEMA), feature_cols, settings
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, office_ids: Sequence[int] | None = None
    ) -> Self:
        """Load models written by ``save``, optionally filtered to ``office_ids``."""
        metadata = Records(spark, folder).get("office_models")
        if metadata is None:
            raise FileNotFoundError(f"No complete models in {folder}")
        models_df = spark.read.schema(MODEL_SCHEMA).parquet(f"{folder}/offices")
        if office_ids is not None:
            models_df = models_df.where(F.col("office_id").isin(*office_ids))
        return cls(
            models_df, metadata["features"], TreeSettings(**metadata["settings"])
        )

    def save(self, folder: str) -> Self:
        """Save to a new folder and return the saved copy. The metadata acts as a success marker."""
        models_df = save_table(self.table, f"{folder}/offices")
        metadata = {"features": self.features, "settings": asdict(self.settings)}
        Records(models_df.sparkSession, folder).put("office_models", metadata)
        return replace(self, table=models_df)

    def predict(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        unknown: float | None = 0.0,
        folded: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``keep_cols`` and the raw prediction ``cnt_p`` (``unknown`` if there is no model).

        Raises an error if a feature is missing. As in ``fit``, a date spine can replace its dense
        panel. It is exploded by brand only inside the tasks, along with its ``folded`` columns,
        which are arrays with one element per brand.
        """
        if is_spine(df):
            return self._predict_panel(df, list(keep_cols), unknown, list(folded))
        require_features(df, self.features)
        keep_cols, feature_cols = list(keep_cols), self.features

        def predict_office(pdf: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
            if model.empty:
                return pdf[keep_cols].assign(
                    cnt_p=math.nan if unknown is None else unknown
                )
            return pdf[keep_cols].assign(
                cnt_p=office_trees.predict(pdf, feature_cols, model.iloc[0])
            )

        schema = StructType(list(df.select(keep_cols).schema)).add("cnt_p", "double")
        grouped = df.select(
            *dict.fromkeys([*OFFICE, *keep_cols, *feature_cols])
        ).groupBy(OFFICE)
        return grouped.cogroup(self.table.groupBy(OFFICE)).applyInPandas(
            predict_office, schema
        )

    def importances(self) -> DataFrame:
        """Return each feature's normalized gain, averaged across offices, and its ``rank``."""
        total_gain = F.aggregate("gains", F.lit(0.0), lambda acc, gain: acc + gain)
        gain_map = F.map_from_arrays(F.lit(self.features), "gains")
        importance_df = (
            self.table.select(
                total_gain.alias("total"), F.explode(gain_map).alias("feature", "gain")
            )
            .groupBy("feature")
            .agg(F.zeroifnull(F.avg(F.try_divide("gain", "total"))).alias("importance"))
        )
        rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
        return importance_df.withColumn("rank", rank)

    def _predict_panel(
        self,
        spine: DataFrame,
        keep_cols: list[str],
        unknown: float | None,
        folded: list[str],
    ) -> DataFrame:
        panel = with_brand_features(dense_panel(spine))
        panel = panel.withColumns({name: get_brand_element(name) for name in folded})
        require_features(panel, self.features)
        schema = StructType(list(panel.select(keep_cols).schema)).add("cnt_p", "double")
        feature_cols = self.features
        brand_values = brand_features()
        arrow_schema = to_arrow_schema(schema)
        array_cols = [*folded, "cnt"] if "cnt" in keep_cols else folded
        daily_cols = [
            c
            for c in dict.fromkeys([*OFFICE, *keep_cols, *feature_cols])
            if c not in [*array_cols, *brand_values]
        ]

        def predict_office(days: pa.Table, model: pa.Table) -> pa.Table:
            day_idx, brand_idx = np.divmod(
                np.arange(len(days) * len(BRANDS)), len(BRANDS)
            )
            columns = {name: days[name].take(day_idx) for name in daily_cols}
            columns |= {
                name: np.take(values, brand_idx)
                for name, values in brand_values.items()
            }
            columns |= {
                name: days[name].combine_chunks().flatten() for name in array_cols
            }
            if len(model):
                columns["cnt_p"] = office_trees.predict(
                    columns, feature_cols, office_trees.extract_trees(model)
                )
            else:
                columns["cnt_p"] = pa.repeat(unknown, len(day_idx))
            return pa.table(columns).select(arrow_schema.names).cast(arrow_schema)

        spine = repartition_by_office(spine).withColumn(
            "cnt", _dense_brand_counts("bigint")
        )
        grouped = spine.select(*daily_cols, *array_cols).groupBy(OFFICE)
        return grouped.cogroup(self.table.groupBy(OFFICE)).applyInArrow(
            predict_office, schema
        )


def is_spine(df: DataFrame) -> bool:
    """Return whether ``df`` is a date spine with ``brand_counts`` instead of one row per brand."""
    return "brand_counts" in df.columns and "brand" not in df.columns


def cross_validate(
    train: DataFrame,
    features: Sequence[str],
    grid: Sequence[TreeSettings],
    num_folds: int = FOLDS,
) -> DataFrame:
    """Score each ``trial`` in the parameter grid per office and ``fold`` of consecutive dates."""
    feature_cols = list(features)
    trials = [asdict(settings) for settings in grid]

    def predict_out_of_fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ROW_ORDER)
        keep_cols = ["office_id", "fold", "cnt"]
        predictions = [pdf[keep_cols].head(0).assign(trial=0, cnt_p=0.0)]
        for fold, validation_pdf in pdf.groupby("fold"):
            train_pdf = pdf[pdf["fold"] != fold]
            for trial, options in enumerate(trials if len(train_pdf) else []):
                model = office_trees.boost(train_pdf, feature_cols, options)
                cnt_p = office_trees.predict(validation_pdf, feature_cols, model)
                predictions.append(
                    validation_pdf[keep_cols].assign(trial=trial, cnt_p=cnt_p)
                )
        return pd.concat(predictions)

    schema = "office_id bigint, fold int, cnt double, trial int, cnt_p double"
    return (
        assign_folds(train, feature_cols, num_folds)
        .groupBy(OFFICE)
        .applyInPandas(predict_out_of_fold, schema)
        .groupBy(*OFFICE, "trial", "fold")
        .agg(*score_columns())
        .withColumn("r2", 1 - F.try_divide("mse", "variance"))
    )


def tune_per_office(
    train: DataFrame, features: Sequence[str], grid: Sequence[TreeSettings], folder: str
) -> OfficeModels:
    """Run a grid search, then refit and save models for the trial with the highest mean R-squared.

    Offices are weighted equally, and ties go to the first trial. All ``scores`` and the best
    trial's record (``winner``) are also written to ``folder``.
    """
    scores_df = save_table(cross_validate(train, features, grid), f"{folder}/scores")
    mean_scores_df = scores_df.groupBy("trial").agg(
        F.round(F.avg("r2"), 12).alias("mean_r2")
    )
    best_trial, mean_r2 = mean_scores_df.orderBy(
        F.desc("mean_r2"), "trial"
    ).first() or (0, None)
    best_result = {"settings": asdict(grid[best_trial]), "mean_r2": mean_r2}
    Records(train.sparkSession, folder).put("winner", best_result)
    return OfficeModels.fit(train, features, grid[best_trial]).save(folder)


def validate_per_office(
    train: DataFrame, validation_df: DataFrame, models: OfficeModels
) -> DataFrame:
    """Return each office's validation MSE for its model and a per-brand training mean baseline."""
    predictions_df = models.predict(validation_df, [*SERIES_KEY, "cnt"])
    scores_df = predictions_df.groupBy(SERIES_KEY).agg(*score_columns())
    train_stats_df = train.groupBy(SERIES_KEY).agg(
        F.count("*").alias("train_rows"), F.avg("cnt").alias("known_mean")
    )
    return (
        scores_df.join(train_stats_df, SERIES_KEY)
        .withColumn("baseline", F.expr("variance + pow(mean - known_mean, 2)"))
        .groupBy(OFFICE)
        .agg(
            F.sum("train_rows").alias("train_rows"),
            F.sum("rows").alias("valid_rows"),
            F.expr("sum(rows * baseline) / sum(rows)").alias("baseline_mse"),
            F.expr("sum(rows * mse) / sum(rows)").alias("model_mse"),
        )
    )


def assign_folds(
    train: DataFrame, features: Sequence[str], num_folds: int = FOLDS
) -> DataFrame:
    """Select the training columns and add ``fold``, a block of consecutive dates per office."""
    date_window = Window.partitionBy(OFFICE).orderBy("day_number")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fold = F.floor(
        num_folds * (F.col("date_rank") - 1) / F.max("date_rank").over(unbounded_window)
    )
    return (
        _select_training_rows(train, list(features))
        .withColumn("date_rank", F.dense_rank().over(date_window))
        .withColumn("fold", fold.cast("int"))
        .drop("date_rank")
    )


def _fit_days(spine: DataFrame, feature_cols: list[str], options: dict) -> DataFrame:
    """Fit one model per office from a date spine and return the model table."""
    brand_values = brand_features()
    arrow_schema = to_arrow_schema(StructType.fromDDL(MODEL_SCHEMA))

    def fit_office(days: pa.Table) -> pa.Table:
        columns = office_trees.table_to_arrays(days.sort_by("day_number"))
        model = office_trees.boost(columns, feature_cols, options, brand_values)
        return pa.Table.from_pylist(
            [{"office_id": days["office_id"][0].as_py(), **model}], arrow_schema
        )

    return (
        _select_training_days(spine, feature_cols)
        .groupBy(OFFICE)
        .applyInArrow(fit_office, MODEL_SCHEMA)
    )


def _fit_weekdays(
    spine: DataFrame, weekday_df: DataFrame, feature_cols: list[str], options: dict
) -> DataFrame:
    """Like ``_fit_days``, but send brand features to each task once per weekday, not per date."""
    daily_cols = [
        name for name in feature_cols if name == "dow" or name not in weekday_df.columns
    ]
    brand_cols = [
        name
        for name in dict.fromkeys(["brand", *feature_cols])
        if name not in daily_cols
    ]
    arrow_schema = to_arrow_schema(StructType.fromDDL(MODEL_SCHEMA))

    def fit_office(brands: pa.Table, days: pa.Table) -> pa.Table:
        if not len(days):
            return arrow_schema.empty_table()
        columns = office_trees.table_to_arrays(days.sort_by("day_number"))
        brand_values = office_trees.table_to_arrays(brands)
        dows, columns["stratum"] = np.unique(columns["dow"], return_inverse=True)
        index_by_key = {
            key: i
            for i, key in enumerate(zip(brand_values["dow"], brand_values["brand"]))
        }
        indices = np.array(
            [[index_by_key[dow, brand] for brand in BRANDS] for dow in dows]
        )
        model = office_trees.boost(
            columns,
            feature_cols,
            options,
            {c: brand_values[c][indices] for c in brand_cols},
        )
        return pa.Table.from_pylist(
            [{"office_id": days["office_id"][0].as_py(), **model}], arrow_schema
        )

    grouped_brands = weekday_df.select(*OFFICE, "dow", *brand_cols).groupBy(OFFICE)
    grouped_days = _select_training_days(spine, ["dow", *daily_cols]).groupBy(OFFICE)
    return grouped_brands.cogroup(grouped_days).applyInArrow(fit_office, MODEL_SCHEMA)


def _select_training_rows(train: DataFrame, features: list[str]) -> DataFrame:
    require_features(train, features)
    return train.select(
        *dict.fromkeys([*SERIES_KEY, *features]),
        F.col("cnt").cast("double"),
        F.unix_date("date_t").alias("day_number"),
    )


def _select_training_days(spine: DataFrame, features: list[str]) -> DataFrame:
    daily_cols = [name for name in features if name not in brand_features()]
    require_features(spine, daily_cols)
    day_number = F.unix_date("date_t").alias("day_number")
    columns = dict.fromkeys([*OFFICE, *daily_cols])
    return repartition_by_office(spine).select(
        *columns, _dense_brand_counts("double"), day_number
    )


def _dense_brand_counts(data_type: str) -> Column:
    """Return a spine row's per-brand ``cnt`` array, zero-filled as in the dense panel."""
    counts_sql = ", ".join(
        f"{data_type}(coalesce({element}, 0))"
        for element in brand_element_exprs("brand_counts")
    )
    return F.expr(f"array({counts_sql})").alias("cnt")
