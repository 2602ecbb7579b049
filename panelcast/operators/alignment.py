"""Infer the dates of masked days by aligning them with the work calendar.

Accumulating weekday differences assumes that every weekday is correct and no gap exceeds a week, so
one typo or long closure shifts all later dates. This module allows any increasing date sequence,
penalizes each anomaly, and uses the Viterbi algorithm to find the minimum-cost sequence, including
its start date.

Each task aligns one office at a time, which has at most one row per day regardless of volume.
"""

import sys
from collections import deque
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.domain import DAY_KEY, FIRST_CANDIDATE, LAST_CANDIDATE, OFFICE
from panelcast.operators.days import repartition_by_office

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ALIGNED = (
    "office_id bigint, date_no int, day_of_week int, date_t int, weekday_wrong boolean, "
    "on_holiday boolean, workdays_skipped int, total_cost bigint"
)
_HIGHEST_PRICE = 10_000
_USUAL_SKIPS = 256
_COSTS_AT_ONCE = 1 << 23


@dataclass(frozen=True)
class AlignmentCosts:
    """Integer penalties for alignment anomalies.

    ``wrong_weekday`` applies to a weekday mismatch and ``holiday`` to a non-working Monday to
    Friday. Skipping workdays costs ``closure`` once per gap plus ``skipped_workday`` per workday.
    """

    wrong_weekday: int = 4
    holiday: int = 1
    closure: int = 2
    skipped_workday: int = 1

    def __post_init__(self):
        if not self.skipped_workday or any(
            n not in range(_HIGHEST_PRICE) for n in astuple(self)
        ):
            raise ValueError(
                f"Costs are whole numbers below {_HIGHEST_PRICE}; skips are not free"
            )


def align_days(
    days: DataFrame,
    calendar: DataFrame,
    first: date = FIRST_CANDIDATE,
    last: date = LAST_CANDIDATE,
    costs: AlignmentCosts = AlignmentCosts(),
) -> DataFrame:
    """Find each office's minimum-cost alignment starting between ``first`` and ``last`` inclusive.

    Returns each day's key, ``day_of_week`` and inferred ``date_t``, the anomaly columns
    ``weekday_wrong``, ``on_holiday`` and ``workdays_skipped``, and the office's ``total_cost``.
    Ties go to the lexicographically earliest date sequence.

    The calendar has one row per date, so it is small enough to collect into the task closure.
    """
    if last < first:
        raise ValueError("The last start date lies before the first")
    overrides_df = calendar.where(F.col("date_t") >= first).dropna()
    overrides = dict(
        overrides_df.select(F.datediff("date_t", F.lit(first)), "is_workday").collect()
    )
    num_starts = (last - first).days + 1

    def align_office(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date_no")
        weekdays = pdf["day_of_week"].to_numpy()
        max_skips = _USUAL_SKIPS
        while True:
            dates = _CandidateDates(
                first.isoweekday(), overrides, num_starts, len(pdf) + max_skips, costs
            )
            path, total_cost = dates.cheapest(weekdays)
            # Any alignment ending past the candidate range skips more than max_skips workdays.
            if total_cost <= max_skips * costs.skipped_workday:
                return pdf.assign(
                    **dates.describe(path, weekdays), total_cost=total_cost
                )
            max_skips = -(-total_cost // costs.skipped_workday)

    return (
        repartition_by_office(days.select(*DAY_KEY, "day_of_week"))
        .groupBy(OFFICE)
        .applyInPandas(align_office, _ALIGNED)
        .withColumn("date_t", F.date_add(F.lit(first), "date_t"))
    )


def summarize_alignment(aligned_df: DataFrame) -> DataFrame:
    """Return each office's date range, anomaly statistics and total alignment cost."""
    return aligned_df.groupBy(OFFICE).agg(
        F.min("date_t").alias("first_date"),
        F.max("date_t").alias("last_date"),
        F.count_if("weekday_wrong").alias("wrong_weekdays"),
        F.count_if("on_holiday").alias("open_holidays"),
        F.count_if(F.col("workdays_skipped") > 0).alias("closures"),
        F.max("workdays_skipped").alias("longest_closure"),
        F.max("total_cost").alias("total_cost"),
    )


class _CandidateDates:
    """Candidate dates as zero-based offsets, spanning all start dates plus ``extra_workdays``."""

    def __init__(
        self,
        first_weekday: int,
        overrides: dict[int, bool],
        num_starts: int,
        extra_workdays: int,
        costs: AlignmentCosts,
    ):
        max_size = num_starts + 7 * ((extra_workdays + len(overrides)) // 5 + 1)
        weekdays = (np.arange(max_size) + first_weekday - 1) % 7 + 1
        is_workday = weekdays < 6
        override_offsets = [offset for offset in overrides if offset < max_size]
        is_workday[override_offsets] = [
            overrides[offset] for offset in override_offsets
        ]
        size = (
            num_starts
            + np.searchsorted(is_workday[num_starts:].cumsum(), extra_workdays)
            + 1
        )

        self._starts, self._costs = num_starts, costs
        self._weekdays = weekdays[:size]
        self._holidays = (~is_workday & (weekdays < 6))[:size]
        self._workdays_before = (is_workday.cumsum() - is_workday)[:size]
        self._worked = is_workday[:size].tolist()
        self._kinds = list(zip(self._weekdays.tolist(), self._holidays.tolist()))

    def cheapest(self, weekdays: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the earliest minimum-cost path of date offsets and its cost."""
        costs = self._costs
        num_days = len(weekdays)
        dates = range(len(self._kinds))
        max_day_cost = costs.wrong_weekday + costs.holiday + costs.closure
        inf_cost = num_days * max_day_cost + len(dates) * costs.skipped_workday + 1
        # Feasible paths cost less than inf_cost, so even infeasible ones stay below 2 * inf_cost.
        dp_state = np.full(
            (2, num_days + 1), inf_cost, np.min_scalar_type(2 * inf_cost)
        )
        dp_state[:, -1] = 0
        emission_costs = {
            (weekday, is_holiday): np.array(
                costs.wrong_weekday * (weekdays != weekday)
                + costs.holiday * is_holiday,
                dp_state.dtype,
            )
            for weekday, is_holiday in set(self._kinds)
        }
        path = []
        total_cost = inf_cost
        remaining_cost = inf_cost
        gap_cost = 0
        for offset, suffix_costs in enumerate(
            self._remaining_costs(dates, emission_costs, dp_state)
        ):
            if offset < self._starts and suffix_costs.item(0) < total_cost:
                path = []
                total_cost = suffix_costs.item(0)
                remaining_cost = suffix_costs.item(0)
                gap_cost = 0
            if (
                len(path) < num_days
                and gap_cost + suffix_costs.item(len(path)) == remaining_cost
            ):
                remaining_cost = (
                    remaining_cost
                    - gap_cost
                    - emission_costs[self._kinds[offset]].item(len(path))
                )
                gap_cost = 0
                path.append(offset)
            elif self._worked[offset]:
                gap_cost = (gap_cost or costs.closure) + costs.skipped_workday
        return np.array(path), total_cost

    def describe(self, path: np.ndarray, weekdays: np.ndarray) -> dict[str, np.ndarray]:
        """Return the date offset and anomaly columns for an alignment path."""
        skipped = self._workdays_before[path[1:]] - self._workdays_before[path[:-1] + 1]
        return {
            "date_t": path,
            "weekday_wrong": self._weekdays[path] != weekdays,
            "on_holiday": self._holidays[path],
            "workdays_skipped": np.append(0, skipped),
        }

    def _remaining_costs(
        self, dates: range, emission_costs: dict, dp_state: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, per date, the minimum cost of assigning each day to it and aligning all later days.

        Costs are computed backward but consumed forward, so long ranges are bisected recursively to
        limit memory use.
        """
        if len(dates) > max(_COSTS_AT_ONCE // dp_state.shape[1], 1):
            first_half = dates[: len(dates) // 2]
            second_half = dates[len(dates) // 2 :]
            mid_state = dp_state.copy()
            deque(self._backwards(second_half, emission_costs, mid_state), 0)
            yield from self._remaining_costs(first_half, emission_costs, mid_state)
            yield from self._remaining_costs(second_half, emission_costs, dp_state)
        else:
            yield from reversed([*self._backwards(dates, emission_costs, dp_state)])

    def _backwards(
        self, dates: range, emission_costs: dict, dp_state: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield suffix costs for ``dates`` in reverse order, updating ``dp_state`` in place.

        ``dp_state`` holds the minimum cost of aligning each day and all later days after ``dates``.
        Row 0 assumes the previous day is on the last date; row 1 always includes a closure penalty.
        """
        next_day_costs = dp_state[0, 1:]
        open_costs = dp_state[0, :-1]
        closed_costs = dp_state[1, :-1]
        skip_penalty = np.full_like(open_costs, self._costs.skipped_workday)
        closure_penalty = np.full_like(open_costs, self._costs.closure)
        for offset in reversed(dates):
            suffix_costs = emission_costs[self._kinds[offset]] + next_day_costs
            if self._worked[offset]:
                closed_costs += skip_penalty
            np.minimum(
                suffix_costs,
                closed_costs if self._worked[offset] else open_costs,
                out=open_costs,
            )
            np.minimum(suffix_costs + closure_penalty, closed_costs, out=closed_costs)
            yield suffix_costs
