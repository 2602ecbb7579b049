"""Tests that each query with an exact result matches its SQL on mixed normal and edge-case rows."""

import pytest

from panelcast.queries import (
    dates,
    dates_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    files,
    files_sql,
    history,
    history_sql,
    predictions,
    predictions_sql,
    series,
    series_sql,
    shipments,
    shipments_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

MODULES = [
    (history, history_sql),
    (files, files_sql),
    (dates, dates_sql),
    (features, features_sql),
    (series, series_sql),
    (shipments, shipments_sql),
    (exploration, exploration_sql),
    (predictions, predictions_sql),
    (streams, streams_sql),
]
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in MODULES
    for name, query in vars(query_module).items()
    if getattr(query, "__module__", None) == query_module.__name__
    and hasattr(sql_module, name.upper())
]
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql_without_cross_joins_or_row_wise_udfs(
    spark, odd_dir, odd_sql, query, sql
):
    result_df = query(spark, odd_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in UNSCALABLE_NODES if node in plan]
    assert_matches_sql(result_df, odd_sql, sql)
