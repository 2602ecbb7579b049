"""Hierarchical reconciliation of independent forecasts for a total and its components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def reconcile(
    predictions: DataFrame,
    group_cols: Sequence[str],
    is_total: Column,
    variance: Column | None = None,
) -> DataFrame:
    """Add ``cnt_p``, which adjusts ``base_p`` so that each group's components sum to its total.

    The least-squares adjustment distributes the discrepancy evenly across the total and its
    components. If each row's error ``variance`` is given and not all are 0, the discrepancy is
    distributed in proportion to it, so reliable forecasts change least. Results may be negative.

    Each group is expected to have one total and a bounded number of components. Groups without a
    total keep their base forecasts.
    """
    window = Window.partitionBy(*group_cols)
    sign = F.when(is_total, -1).otherwise(1)
    discrepancy = F.when(
        F.bool_or(is_total).over(window), F.sum(-sign * F.col("base_p")).over(window)
    )
    adjustment = discrepancy / F.count("*").over(window)
    if variance is not None:
        weight = F.zeroifnull(variance)
        adjustment = F.coalesce(
            discrepancy * F.try_divide(weight, F.sum(weight).over(window)), adjustment
        )
    return predictions.withColumn(
        "cnt_p", F.col("base_p") + sign * F.zeroifnull(adjustment)
    )
