"""Detect an unknown number of level shifts with PELT change point detection (Killick et al., 2012).

Each series holds the log-transformed workday counts of one office and brand, so shifts are
multiplicative. The search finds the exact segmentation that minimizes the sum of squared errors
plus a penalty per change point. A series has at most one count per calendar day, which bounds the
size of each task.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.domain import OFFICE, SERIES_KEY

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PENALTY_WEIGHT = 8.0
MIN_SEGMENT_LENGTH = 30

_SHIFT_SCHEMA = (
    "office_id bigint, brand int, segment int, shift_date date, level_before double, "
    "level_after double"
)
# Cost differences below this fraction of a series' total sum of squares are rounding error.
_TIE_TOLERANCE = 1e-10


def find_level_shifts(
    counts: DataFrame,
    weight: float = PENALTY_WEIGHT,
    shortest: int = MIN_SEGMENT_LENGTH,
) -> DataFrame:
    """Detect level shifts in each series of ``counts``, using only ``is_workday`` rows.

    ``shortest`` is the minimum segment length. For a series of n values, the penalty per change
    point is ``weight`` * ln(n) * variance. Missing counts are not treated as zeros, and a constant
    series has no shifts.

    Each output row has the number of the new ``segment`` (starting at 1), its first date as
    ``shift_date``, and the mean counts ``level_before`` and ``level_after``.
    """
    if weight < 0 or shortest < 1:
        raise ValueError("The weight must not be negative, and a segment needs a value")

    def detect_office_shifts(office_pdf: pd.DataFrame) -> pd.DataFrame:
        shifts = []
        for key, series in office_pdf.sort_values("date_t").groupby(SERIES_KEY):
            counts = series["cnt"].to_numpy(float)
            log_counts = np.log1p(counts)
            change_points = find_change_points(
                log_counts,
                weight * np.log(len(log_counts)) * log_counts.var(),
                shortest,
            )
            levels = [segment.mean() for segment in np.split(counts, change_points)]
            for i, change_point in enumerate(change_points):
                shift_date = series["date_t"].iloc[change_point]
                shifts.append((*key, i + 1, shift_date, levels[i], levels[i + 1]))
        return pd.DataFrame(shifts)

    workday_counts = counts.where("is_workday").select(*SERIES_KEY, "date_t", "cnt")
    return workday_counts.groupBy(OFFICE).applyInPandas(
        detect_office_shifts, _SHIFT_SCHEMA
    )


def remove_level_shifts(counts: DataFrame, shifts: DataFrame) -> DataFrame:
    """Rescale all counts, including non-workdays, to the level of their series' final segment.

    Adds the zero-based ``segment``, the ``shift_date`` that started it, the scaling ``factor`` and
    the ``adjusted`` count. The factor defaults to 1 where it is undefined.
    """
    shift = F.struct("shift_date", "level_before", "level_after")
    by_series = shifts.groupBy(SERIES_KEY).agg(
        F.sort_array(F.collect_list(shift)).alias("shifts")
    )
    past_shift_dates = F.filter("shifts.shift_date", lambda day: day <= F.col("date_t"))
    segment_level = F.get("shifts.level_before", "segment")
    factor = F.try_divide(
        F.try_element_at("shifts.level_after", F.lit(-1)), segment_level
    )
    return (
        counts.join(by_series, SERIES_KEY, "left")
        .withColumn("segment", F.zeroifnull(F.array_size(past_shift_dates)))
        .select(
            *counts.columns,
            "segment",
            F.get("shifts.shift_date", F.col("segment") - 1).alias("shift_date"),
            F.coalesce(factor, F.lit(1.0)).alias("factor"),
        )
        .withColumn("adjusted", F.expr("cnt * factor"))
    )


def find_change_points(values: np.ndarray, penalty: float, shortest: int) -> list[int]:
    """Return the start index of each segment after the first, given a ``penalty`` per change point.

    Ties are broken by fewest change points, then by the earliest differing change point. To
    support this, the series is solved backwards. Start indices are processed in batches of
    ``shortest``, since starts within a batch are too close together to depend on each other.
    """
    n = len(values)
    if n < 2 * shortest or values.min() == values.max():
        return []
    centred = values - values.mean()
    cumsum, cumsum_sq = (
        np.append(0, terms.cumsum()) for terms in (centred, centred**2)
    )
    tolerance = _TIE_TOLERANCE * cumsum_sq[-1]
    best_cost = np.zeros(n + 1)
    n_segments = np.zeros(n + 1, int)
    next_start = np.zeros(n, int)
    ends = np.array([n])
    for last_start in range(n - shortest, -1, -shortest):
        starts = np.arange(max(last_start - shortest + 1, 0), last_start + 1)
        lengths = ends - starts[:, None]
        totals = cumsum[ends] - cumsum[starts, None]
        costs = (
            cumsum_sq[ends]
            - cumsum_sq[starts, None]
            - totals**2 / lengths
            + best_cost[ends]
        )
        feasible_costs = np.where(lengths >= shortest, costs, np.inf)
        min_costs = feasible_costs.min(axis=1)
        is_tied = feasible_costs <= min_costs[:, None] + tolerance
        best_ends = ends[np.where(is_tied, n_segments[ends], n).argmin(axis=1)]
        best_cost[starts], n_segments[starts] = (
            min_costs + penalty,
            n_segments[best_ends] + 1,
        )
        next_start[starts] = best_ends
        # Prune ends dominated by a split at ``last_start``; they stay dominated for earlier starts.
        ends = np.append(
            starts, ends[costs[-1] <= best_cost[last_start] + 2 * tolerance]
        )
    change_points = [int(next_start[0])]
    while change_points[-1] < n:
        change_points.append(int(next_start[change_points[-1]]))
    return change_points[:-1]
