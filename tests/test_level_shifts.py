"""Tests for level shift detection against brute-force segmentation and a known shift."""

from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.domain import LEVEL_SHIFT_DATE, SHIFTED_BRANDS
from panelcast.operators.level_shifts import (
    find_change_points,
    find_level_shifts,
    remove_level_shifts,
)
from panelcast.queries.series import adjust_level_shift, adjust_unknown_level_shifts
from tests.support import get_latest_run_folder, values

COUNTS_SCHEMA = (
    "office_id bigint, brand int, date_t date, is_workday boolean, cnt bigint"
)


def deviation(segment):
    return ((segment - segment.mean()) ** 2).sum()


def generate_segmentations(size, min_length, start=0):
    yield []
    for point in range(start + min_length, size - min_length + 1):
        yield from (
            [point, *rest] for rest in generate_segmentations(size, min_length, point)
        )


@settings(max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=10),
    st.sampled_from([0, 0.25, 0.5, 1, 3]),
    st.integers(1, 4),
)
def test_change_points_match_brute_force_including_ties(series, penalty, min_length):
    series = np.array(series, float)

    def sort_key(change_points):
        cost = sum(map(deviation, np.split(series, change_points))) + penalty * len(
            change_points
        )
        return round(cost, 8), len(change_points), change_points

    expected = min(generate_segmentations(len(series), min_length), key=sort_key)
    assert find_change_points(series, penalty, min_length) == expected


@pytest.mark.parametrize("shortest", [1, 7, 30])
def test_pruning_preserves_optimal_segmentation(shortest):
    rng = np.random.default_rng(shortest)
    series = rng.normal(0, 2, 12).repeat(rng.integers(3, 45, 12))
    series += rng.normal(0, 1, len(series))
    best_by_start = {len(series): (0, [])}
    for start in range(len(series) - shortest, -1, -1):
        best_by_start[start] = min(
            (deviation(series[start:end]) + 4 + cost, [end, *boundaries])
            for end, (cost, boundaries) in best_by_start.items()
            if end - start >= shortest
        )
    assert find_change_points(series, 4, shortest) == best_by_start[0][1][:-1]


def test_handles_multiple_shifts_non_workday_and_zero_level(table):
    days = [date(2015, 1, 1) + timedelta(n) for n in range(10)]
    series = {
        1: [10] * 3 + [7] + [80] * 3 + [40] * 3,
        2: [0] * 7 + [9] * 3,
        3: [5] * 10,
    }
    rows = [
        (1, brand, days[n], n != 3, cnt)
        for brand in series
        for n, cnt in enumerate(series[brand])
    ]
    counts_df = table([*rows, (2, 1, days[3], False, 6)], COUNTS_SCHEMA)

    shifts_df = find_level_shifts(counts_df, weight=0.1, shortest=3)
    assert values(shifts_df) == [
        (1, 1, 1, days[4], 10, 80),
        (1, 1, 2, days[7], 80, 40),
        (1, 2, 1, days[7], 0, 9),
    ]
    adjusted_df = remove_level_shifts(counts_df, shifts_df)
    first_series_df = adjusted_df.where("office_id = 1 AND brand = 1").dropDuplicates(
        ["cnt"]
    )
    assert values(first_series_df, "segment", "shift_date", "factor", "adjusted") == [
        (0, None, 4, 28),
        (0, None, 4, 40),
        (1, days[4], 0.5, 40),
        (2, days[7], 1, 40),
    ]
    assert (
        values(adjusted_df.where("office_id = 2 OR brand > 1"), "factor") == [(1,)] * 21
    )
    assert find_level_shifts(counts_df, weight=50, shortest=3).isEmpty()
    assert find_level_shifts(counts_df, weight=0.1, shortest=5).isEmpty()


def test_known_level_shift_is_detected_automatically(spark, odd_dir):
    adjusted_df = adjust_unknown_level_shifts(spark, odd_dir)
    columns = ["office_id", "date_no", "brand", "date_t", "cnt"]
    assert values(adjusted_df, *columns) == values(
        adjust_level_shift(spark, odd_dir), *columns
    )

    shifts_path = get_latest_run_folder(spark, "adjust_unknown_level_shifts") / "shifts"
    shifts_pdf = spark.read.parquet(str(shifts_path)).toPandas()
    known_shifts_pdf = shifts_pdf[shifts_pdf.shift_date == LEVEL_SHIFT_DATE]
    assert set(known_shifts_pdf.brand) == set(SHIFTED_BRANDS)
    assert list(shifts_pdf.shift_date.mode()) == [LEVEL_SHIFT_DATE]
