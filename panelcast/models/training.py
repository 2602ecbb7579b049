"""Training data for the global model shared by all offices."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.models.cells import SLOTS_PER_BLOCK, Cells
from panelcast.sources.folders import checkpoint


@dataclass
class TrainingSet:
    """All labelled rows with their exact feature values, aggregated once and reused across fits.

    ``cells`` depends only on the rows and ``slots_per_block``, so the same data produces the same
    model on any cluster.
    """

    rows: DataFrame
    features: list[str]
    slots_per_block: int = SLOTS_PER_BLOCK
    cells: Cells = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        require_features(self.rows, self.features)
        numeric_df = self.rows.selectExpr(
            *map(_non_null_feature_sql, [*self.features, "cnt"])
        )
        self.cells = Cells(numeric_df, self.features, self.slots_per_block)

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], rows_per_task: int | None = None
    ) -> Self:
        """Build a training set from the date, label and given feature columns of ``df``.

        The input is scanned several times, so it should be a saved table such as a date spine. For
        other inputs, set ``rows_per_task`` to checkpoint the rows in a deterministic order.
        """
        require_features(df, features)
        columns = ["date_t", *features, "cnt"]
        df = df.select(columns)
        if rows_per_task:
            num_partitions = max(math.ceil(df.count() / rows_per_task), 1)
            df = checkpoint(
                df.repartition(num_partitions, *columns).sortWithinPartitions(columns)
            )
        return cls(df, list(features))

    @cached_property
    def is_empty(self) -> bool:
        """Whether the training set has no rows."""
        return self.rows.isEmpty()

    def checksum(self) -> str:
        """Return an order-independent checksum of all dates, features and labels."""
        row_hash = F.xxhash64("date_t", *self.features, "cnt").cast("decimal(20)")
        return "{}:{}".format(*self.rows.agg(F.count("*"), F.sum(row_hash)).first())

    def where(self, condition: Column) -> Self:
        """Return a copy filtered by a condition on the date or feature columns."""
        return replace(self, rows=self.rows.where(condition))

    def using(self, features: Sequence[str]) -> Self:
        """Return a copy restricted to ``features``, reusing the aggregated cells if possible."""
        subset = replace(self, features=list(features))
        if set(features) <= set(self.cells.features):
            subset.cells = self.cells
        return subset


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise ``ValueError`` if any feature column is missing from ``df``."""
    if missing := [name for name in features if name not in df.columns]:
        raise ValueError(f"The rows lack these features: {', '.join(missing)}")


def non_null_feature_array(df: DataFrame, features: Sequence[str]) -> Column:
    """Return the features as an array of doubles. Nulls fail the job instead of becoming zeros."""
    require_features(df, features)
    return F.expr(f"array({', '.join(map(_non_null_feature_sql, features))})")


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``vector`` column built from ``non_null_feature_array``."""
    return df.withColumn(
        "vector", array_to_vector(non_null_feature_array(df, features))
    )


def _non_null_feature_sql(name: str) -> str:
    return f"coalesce(double(`{name}`), raise_error('A row lacks the feature {name}'))"
