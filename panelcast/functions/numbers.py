"""Numeric expressions that safely handle missing, infinite and constant input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.domain import NEGATIVE_REPLACEMENT


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def squared(value: Column) -> Column:
    """Square the value as a double to avoid integer overflow."""
    return value.cast("double") * value


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation, returning null instead of failing on a constant column.

    Both columns must be null on the same rows.
    """
    stddev_product = F.sqrt(F.var_pop(x) * F.var_pop(y))
    return F.try_divide(F.covar_pop(x, y), stddev_product)


def whole_count(prediction: Column, replacement: int = NEGATIVE_REPLACEMENT) -> Column:
    """Convert a raw prediction to a count: truncate toward zero, then replace negative values.

    The order matters: -0.9 gives 0, while -1.0 gives the replacement.
    """
    truncated = prediction.cast("bigint")
    return F.when(truncated < 0, replacement).otherwise(truncated)
