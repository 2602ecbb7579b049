"""Scalable cumulative sums for arbitrarily large groups.

A standard window sorts an entire group in a single task. This module instead buckets the integer
order column into aligned blocks, sums within each block, and adds the totals of preceding blocks.
No sampling is involved, so results are deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

# Number of low-order bits of the order column covered by each block level. The first level
# processes input rows, at most 65,536 per window; later levels process one total per block.
_BLOCK_BITS = {IntegerType(): (16,), LongType(): (16, 24)}


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add the exclusive cumulative sum and the group total for each value column.

    The new columns are ``<column>_before`` and ``<column>_total``. ``order_col`` must be an INT or
    BIGINT column that is unique within a group. Neither it nor ``group_cols`` may contain nulls.
    """
    order_type = df.schema[order_col].dataType
    if order_type not in _BLOCK_BITS:
        raise TypeError(
            f"Cannot cut {order_col} of type {order_type.simpleString()} into blocks"
        )
    return _blockwise_totals(
        df, list(group_cols), order_col, value_cols, _BLOCK_BITS[order_type]
    )


def _blockwise_totals(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_cols: Sequence[str],
    bits: Sequence[int],
) -> DataFrame:
    if not bits:
        return _window_totals(df, group_cols, order_col, value_cols)
    block_col = f"{order_col}_block"
    # Make the join key non-nullable. Otherwise Spark pushes a null filter down to one side of the
    # join, which prevents the two sides from reusing the upstream shuffles.
    df = df.withColumn(
        block_col, F.coalesce(F.shiftright(order_col, bits[0]), F.lit(0))
    )
    block_sums = df.groupBy(*group_cols, block_col).agg(
        *(F.sum(c).alias(c) for c in value_cols)
    )
    offsets = _blockwise_totals(
        block_sums, group_cols, block_col, value_cols, bits[1:]
    ).select(
        *group_cols,
        block_col,
        *(F.col(f"{c}_before").alias(f"{c}_offset") for c in value_cols),
        *(f"{c}_total" for c in value_cols),
    )
    return (
        _window_totals(df, [*group_cols, block_col], order_col, value_cols)
        .drop(*(f"{c}_total" for c in value_cols))
        .join(offsets, [*group_cols, block_col])
        .withColumns(
            {
                f"{c}_before": F.col(f"{c}_before") + F.col(f"{c}_offset")
                for c in value_cols
            }
        )
        .drop(block_col, *(f"{c}_offset" for c in value_cols))
    )


def _window_totals(
    df: DataFrame, group_cols: list[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for value_col in value_cols:
        totals[f"{value_col}_before"] = F.sum(value_col).over(running_window) - F.col(
            value_col
        )
        totals[f"{value_col}_total"] = F.sum(value_col).over(full_window)
    return df.withColumns(totals)
