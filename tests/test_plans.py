"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pytest

from panelcast.operators.days import aggregate_reports_by_day
from panelcast.queries import dates, exploration, features, series
from tests.support import with_settings


def execute_and_get_plan(df):
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    df.toArrow()
    return df._jdf.queryExecution().executedPlan().executedPlan()


@pytest.mark.parametrize(
    "query",
    [
        features.trailing_features,
        features.weekday_statistical_features,
        series.adjust_level_shift,
        series.detect_level_shift,
        series.flag_outliers,
        exploration.weekday_stats,
        exploration.brand_correlation,
    ],
)
def test_series_jobs_shuffle_only_daily_aggregates(spark, small_dir, query):
    plan = execute_and_get_plan(query(spark, small_dir)).toString()
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 2)
    assert plan.rindex("Generate") < plan.index("Exchange")


@pytest.mark.parametrize(
    "query",
    [
        dates.dates_from_inferred_start,
        exploration.preview_rows,
        series.discretize_counts,
    ],
)
def test_registrations_are_scanned_once_with_pushdown_and_column_pruning(
    spark, small_dir, query
):
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = execute_and_get_plan(query(spark, small_dir)).toString()
    # Subqueries also print their initial plan; only executed scans appear under ColumnarToRow.
    (scan,) = re.findall(r"ColumnarToRow\n(.*registrations\.parquet.*)", plan)
    assert "GreaterThanOrEqual(cnt,0)" in scan.split("PushedFilters")[1]
    assert "received_at" not in scan


def test_skewed_key_is_partially_aggregated_before_shuffle(spark):
    reports_df = spark.range(500_000, numPartitions=4).selectExpr(
        "id AS report_id",
        "IF(id < 10, id, 0) AS office_id",
        "1 AS date_no",
        "2 AS day_of_week",
        "1 AS brand",
        "id AS cnt",
    )
    daily_df = aggregate_reports_by_day(reports_df)
    shuffle = execute_and_get_plan(daily_df).plan().collectLeaves().head().shuffle()
    assert shuffle.metrics().apply("shuffleRecordsWritten").value() == 10 + 3
    assert daily_df.where("office_id = 0").first().cnt == 499_999
