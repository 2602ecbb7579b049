"""Synthetic office data with known expected forecasts."""

from collections import defaultdict

import pandas as pd
import pytest

from tests.support import build_reports, values


def get_expected_count(size, day, brand):
    return size * brand * (3 if day.isoweekday() == 1 else 1)


def build_office_tables(sizes, days, num_history_days):
    """Build input tables for offices open on ``days``, with counts for the first ``num_history_days``."""
    tables, registrations = defaultdict(list), []
    for office_id, size in sizes.items():
        tables["monthly_volumes"].append(
            (office_id, days[0].year, days[0].month, 500.0, 1)
        )
        for date_no, day in enumerate(days, start=1):
            for brand in range(1, 11):
                if date_no <= num_history_days:
                    registrations.append(
                        (
                            office_id,
                            date_no,
                            day.isoweekday(),
                            brand,
                            get_expected_count(size, day, brand),
                        )
                    )
                    continue
                tables["horizon_keys"].append(
                    (office_id, "B", date_no, day.isoweekday(), brand)
                )
                request_id = len(tables["forecast_requests"])
                tables["forecast_requests"].append(
                    (request_id, office_id, date_no, brand, None)
                )
    return {**tables, "registrations": build_reports(*registrations)}


def list_weekdays(start_date, end_date):
    return [day.date() for day in pd.bdate_range(start_date, end_date)]


def assert_forecasts_accurate(forecasts_df, sizes, days, tolerance=0.1):
    rows = values(forecasts_df, "office_id", "date_no", "brand", "date_t", "cnt")
    assert {row[0] for row in rows} == set(sizes)
    for office_id, date_no, brand, day, count in rows:
        assert day == days[date_no - 1]
        size = sizes[office_id]
        assert count == pytest.approx(
            get_expected_count(size, day, brand), tolerance, abs=size
        )
