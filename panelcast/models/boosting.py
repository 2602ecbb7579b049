"""A gradient-boosted regression model shared by all offices, trained on binned rows (cells)."""

import logging
from dataclasses import asdict, dataclass, replace
from math import inf
from typing import Self

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.domain import SEED
from panelcast.functions.numbers import squared
from panelcast.models.ml_export import SplitCandidate, as_ml_model
from panelcast.models.training import TrainingSet, with_feature_vector
from panelcast.session import small_table
from panelcast.sources.folders import Records

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for boosting with squared error loss. The shares are subsampling rates.

    The defaults apply to every shared model, in hyperparameter searches and subsequent refits.
    Each tree level costs a pass over the cells, so they use fewer trees and a higher learning rate
    than usual.
    """

    max_depth: int = 3
    trees: int = 20
    learning_rate: float = 0.4
    row_share: float = 1.0
    feature_share: float = 1.0
    seed: int = SEED

    def __post_init__(self):
        if not (0 < self.row_share <= 1 and 0 < self.feature_share <= 1):
            raise ValueError("The sampled shares must be above 0 and at most 1")


@dataclass(frozen=True)
class Score:
    """A model's mean squared error on labelled rows, with the label mean and variance."""

    rows: int
    mean: float | None
    variance: float | None
    mse: float | None

    @property
    def r2(self) -> float | None:
        """The fraction of variance explained by the model, or ``None`` if undefined."""
        if self.mse is None or not self.variance:
            return None
        return 1 - self.mse / self.variance


@dataclass(frozen=True)
class Forecaster:
    """A fitted tree ensemble with its input features and training hyperparameters."""

    trees: GBTRegressionModel
    features: list[str]
    settings: TreeSettings

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the raw prediction ``cnt_p``. A missing feature value raises an error."""
        return self.trees.transform(with_feature_vector(df, self.features)).drop(
            "vector"
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's normalized gain and its ``rank``, with ties broken by name."""
        gains = zip(self.features, self.trees.featureImportances.toArray(), strict=True)
        ranking = sorted(gains, key=lambda entry: (-entry[1], entry[0]))
        rows = [
            (name, float(gain), rank)
            for rank, (name, gain) in enumerate(ranking, start=1)
        ]
        return small_table(spark, rows, "feature string, importance double, rank int")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save to a new folder. The metadata is written last and marks the model as complete."""
        self.trees.write().session(spark).save(f"{folder}/trees")
        metadata = {"features": self.features, "settings": asdict(self.settings)}
        Records(spark, folder).put("model", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""
        metadata = Records(spark, folder).get("model")
        if metadata is None:
            raise FileNotFoundError(f"No complete model in {folder}")
        return cls(
            GBTRegressionModel.read().session(spark).load(f"{folder}/trees"),
            metadata["features"],
            TreeSettings(**metadata["settings"]),
        )


def fit(train: TrainingSet, settings: TreeSettings = TreeSettings()) -> Forecaster:
    """Fit gradient-boosted trees. If the training set is empty, the model predicts 0."""
    spark = train.rows.sparkSession
    params = asdict(settings)
    if train.is_empty:
        logger.warning("There are no training rows, so every prediction will be 0")
        zero_columns = (f"0 AS `{name}`" for name in ["cnt", *train.features])
        train = TrainingSet(spark.range(1).selectExpr(*zero_columns), train.features)
    trees = train.cells.boost(train.features, params)
    feature_indices = {name: index for index, name in enumerate(train.features)}
    candidates = [
        SplitCandidate(feature_indices.get(name), threshold)
        for name, thresholds in zip(
            train.cells.features, train.cells.thresholds, strict=True
        )
        for threshold in [*thresholds.tolist(), inf]
    ]
    return Forecaster(
        as_ml_model(spark, trees, candidates, params), train.features, settings
    )


def holdout_score(
    train: TrainingSet, valid: TrainingSet, settings: TreeSettings
) -> Score:
    """Fit on ``train`` and evaluate on ``valid``. The MSE is ``None`` if either is empty."""
    return staged_scores(train, valid, settings)[-1]


def staged_scores(
    train: TrainingSet, valid: TrainingSet, settings: TreeSettings
) -> list[Score]:
    """Return the ``holdout_score`` after each of the ``settings.trees`` boosting iterations.

    One fit is enough: no tree depends on later ones, so each prefix is a complete smaller model.
    """
    row_count, *label_stats = valid.cells.labels
    staged_mse = [None] * settings.trees
    if row_count and not train.is_empty:
        trees = train.cells.boost(train.features, asdict(settings))
        if valid.cells.features != train.cells.features:
            valid = replace(valid, features=train.cells.features)
        staged_mse = valid.cells.squared_errors(trees, train.cells) / row_count
    return [
        Score(row_count, *map(_round_metric, [*label_stats, mse])) for mse in staged_mse
    ]


def score_columns() -> list[Column]:
    """Return the aggregate expressions over ``cnt`` and ``cnt_p`` that make up a ``Score``."""
    return [
        F.count("*").alias("rows"),
        F.avg("cnt").alias("mean"),
        F.var_pop("cnt").alias("variance"),
        F.avg(squared(F.col("cnt") - F.col("cnt_p"))).alias("mse"),
    ]


def _round_metric(value: float | None) -> float | None:
    """Round to 12 significant digits so equivalent models tie regardless of summation order."""
    return None if value is None else float(f"{value:.12g}")
